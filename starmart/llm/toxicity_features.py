"""Dense features for toxicity detection. Each distinct token in a batch is processed only once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm import batches

# Common insults and second-person words in English, Spanish, French and German.
_INSULTS = """
    asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser
    moron pathetic scum shit stupid worthless
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
    abruti connard crétin imbécile merde salaud
    arschloch depp dummkopf scheiße trottel vollidiot
""".split()
_SECOND_PERSON = """
    you you're your yours yourself u tú te ti usted ustedes eres tu toi ton vous votre
    du dich dir dein deine euch
""".split()
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_OUTER_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”‘’…"
_OBFUSCATION_PATTERN = r"\pL[013457@$*]+\pL|^(\pL[.\-_]){2,}\pL"
_STEM_LENGTH = 5
_PROXIMITY_WINDOW = 3

FEATURES = (
    "abuse_density",
    "learned_density",
    "stem_density",
    "insult_density",
    "n_abusive",
    "second_person_density",
    "second_person_near_abuse",
    "capitals",
    "punctuation",
    "exclamations",
    "obfuscation",
    "n_words",
)


class Lexicon(NamedTuple):
    """Learned terms, each with a strength from 0 to 1 per lexicon version."""

    terms: pa.Array
    strengths: np.ndarray

    def look_up(self, terms: pa.Array) -> np.ndarray:
        """Return a row of strengths for each term, with zeros for out-of-vocabulary terms."""
        indices = pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        return np.pad(self.strengths, ((0, 1), (0, 0)))[indices]


def normalize_and_stem(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Trim punctuation, lowercase and deobfuscate the tokens, and return them with their stems."""
    normalized = pc.utf8_lower(pc.utf8_trim(tokens, _OUTER_PUNCTUATION))
    for char, replacement in {**_LEETSPEAK_MAP, ".": "", "-": "", "_": ""}.items():
        normalized = pc.replace_substring(normalized, char, replacement)
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)
    # Prefix stems with a caret so they do not collide with identically spelled words.
    return normalized, pc.binary_replace_slice(stems, 0, 0, "^")


def extract_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return a row of `FEATURES` for each full text, using that text's lexicon version."""
    vocabulary, codes, offsets = batches.split_words(texts)
    row_ids = batches.segment_ids_from_offsets(offsets)
    n_words = np.diff(offsets)

    def per_word(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[codes]

    def density(values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(values)
        return np.bincount(row_ids[nonzero], values[nonzero], len(texts)) / np.maximum(
            n_words, 1
        )

    normalized, stems = normalize_and_stem(vocabulary)
    word_scores, stem_scores = (
        lexicon.look_up(terms)[codes, versions[row_ids]]
        for terms in (normalized, stems)
    )
    is_insult = per_word(pc.is_in(normalized, pa.array(_INSULTS)))
    is_second_person = per_word(pc.is_in(normalized, pa.array(_SECOND_PERSON)))
    abuse_scores = np.maximum(np.maximum(word_scores, stem_scores), is_insult)
    is_near_second_person = np.zeros(len(codes), bool)
    for distance in range(1, _PROXIMITY_WINDOW + 1):
        same_text = row_ids[distance:] == row_ids[:-distance]
        is_near_second_person[distance:] |= is_second_person[:-distance] & same_text
        is_near_second_person[:-distance] |= is_second_person[distance:] & same_text
    trimmed = pc.utf8_trim(vocabulary, _OUTER_PUNCTUATION)
    features = {
        "abuse_density": density(abuse_scores),
        "learned_density": density(word_scores),
        "stem_density": density(stem_scores),
        "insult_density": density(is_insult),
        "n_abusive": np.bincount(row_ids[abuse_scores == 1], minlength=len(texts)),
        "second_person_density": density(is_second_person),
        "second_person_near_abuse": density(abuse_scores * is_near_second_person),
        "capitals": density(per_word(pc.utf8_is_upper(vocabulary))),
        "punctuation": density(
            per_word(pc.subtract(*map(pc.utf8_length, (vocabulary, trimmed))))
        ),
        "exclamations": density(per_word(pc.count_substring(vocabulary, "!"))),
        "obfuscation": density(
            per_word(pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN))
        ),
        "n_words": n_words,
    }
    return np.column_stack([features[name] for name in FEATURES])
