"""Language identification by a byte convolutional network, trained on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import batches
from starmart.llm.byte_network import (
    BATCH_SIZE,
    STRIDE,
    WINDOW_BYTES,
    ByteNetwork,
    extract_windows,
    train_network,
)
from starmart.llm.frames import (
    broadcast_if_small,
    deterministic_uniform,
    limit_arrow_batches,
)
from starmart.operators.joins import splittable_join
from starmart.storage.scratch import materialize, release

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BATCH_SIZE = 64
# The share of genuine windows that may look foreign; a text goes only if most of its windows do.
_MAX_FALSE_POSITIVE_RATE = 0.005
# Every text counts as having this many more familiar bytes, since a word or two prove nothing.
_SMOOTHING_BYTES = 6
# The code points of a-z, of the alphabets beyond Latin, and of the East Asian scripts.
_SCRIPT_RANGES = ((0x61, 0x7B), (0x370, 0x800), (0x900, 0x1800), (0x3040, 0xD7A4))


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages in ascending order, and their network; neither without labels.

    The network may have one more class, for text that is in none of the languages.
    """

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, text: str | Column = "text") -> Column:
        """A struct of `lang_pred` and `score` that depends on the text alone.

        The whole text, however long, is cut into windows. `score` is the language's probability,
        averaged over them by their lengths; of equal languages the first wins. A null text, a text
        without a letter, one that is more likely foreign than not, and any text if nothing was
        learned, is `und` with score 0.
        """

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[part]) for part in batches.slice_by_size(texts)]
            )

        limit_arrow_batches(SparkSession.active())
        return identify(F.make_valid_utf8(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.languages and len(rows):
            shares = self._shares(texts.take(rows))[:, : len(self.languages)]
            n_bytes = pc.binary_length(texts).fill_null(0).to_numpy()[rows]
            is_known = (
                2 * (1 - shares.sum(axis=1)) * n_bytes < n_bytes + _SMOOTHING_BYTES
            )
            rows, shares = rows[is_known], shares[is_known]
            names[rows] = np.array(self.languages, object)[shares.argmax(axis=1)]
            scores[rows] = shares.max(axis=1) / shares.sum(axis=1)
        columns = [pa.array(names, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _shares(self, texts: pa.Array) -> np.ndarray:
        data, offsets = batches.utf8_bytes(pc.utf8_lower(texts))
        first_windows = batches.offsets_from_sizes(-(-np.diff(offsets) // STRIDE))
        rows = batches.segment_ids_from_offsets(first_windows)
        starts = offsets[rows] + (np.arange(len(rows)) - first_windows[rows]) * STRIDE
        ends = offsets[rows + 1]
        votes = np.empty((len(rows), len(self.network.output_bias)))
        for first in range(0, len(rows), _WINDOW_BATCH_SIZE):
            some = slice(first, first + _WINDOW_BATCH_SIZE)
            votes[some] = self.network.probabilities(
                extract_windows(data, starts[some], ends[some])
            )
        votes *= np.minimum(ends - starts, STRIDE)[:, None]
        totals = np.add.reduceat(votes, first_windows[:-1])
        return totals / totals.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    filters_per_width: int = 16,
    steps: int = 600,
    reject_foreign: bool = False,
) -> LanguageModel:
    """Learn from the columns `text` and `lang`; no other column is read.

    The network is fitted on at most `max_examples` texts, drawn repeatably and shared evenly
    between the languages. The windows that its steps consume come from anywhere in those texts.
    Copies count once. Rows without a language or without a letter are left out. Dozens of languages
    need more filters and steps than the defaults.

    With `reject_foreign` it also learns to tell the languages from other scripts and from random
    letters. A close relative of a learned language may still pass for it.
    """
    labelled = labelled.select("text", "lang").filter("lang IS NOT NULL")
    sizes = materialize(labelled.groupBy("lang").count(), "languages")
    quota = max_examples / max(sizes.count(), 1)
    n_texts = sizes.agg(F.sum(F.least("count", F.lit(quota)))).first()[0] or 1
    draws = F.sequence(F.lit(1), F.lit(math.ceil(steps * BATCH_SIZE / n_texts)))
    stretch = F.lit(rf"(?s){_LETTER_PATTERN}.{{0,{2 * WINDOW_BYTES}}}")

    def pick(number: Column) -> Column:
        return F.col("stretches")[
            (deterministic_uniform("place", number) * F.size("stretches")).cast("int")
        ]

    examples = (
        splittable_join(labelled, broadcast_if_small(sizes), ["lang"])
        .withColumn("place", deterministic_uniform("text") * F.col("count"))
        .filter(F.col("place") < quota)
        .withColumn(
            "stretches", F.regexp_extract_all(F.make_valid_utf8("text"), stretch, 0)
        )
        .filter(F.col("text").rlike(_LETTER_PATTERN))
        .select("place", "lang", F.transform(draws, pick).alias("drawn"))
        .distinct()
        .orderBy("place", "lang", "drawn")
        .limit(max_examples)
        .collect()
    )
    release(sizes)
    if not examples:
        return LanguageModel()
    labels, stretches = zip(
        *((row.lang, text) for row in examples for text in row.drawn)
    )
    return _fit(labels, stretches, filters_per_width, steps, reject_foreign)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows whose text is in a learned language with at least `min_score`.

    Where there is a column `lang` and it is null, it gets that language; nothing else changes.
    Each row is judged on its `text` alone, so repeated rows, null ids and other columns pass
    through, and no rows give no rows. A model that learned nothing keeps every text with a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    # Behind a generator, the filter and the label share one prediction.
    judged = docs.select(
        F.struct("*").alias("document"), F.inline(F.array(model.predict("text")))
    )
    kept = judged.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    if "lang" in docs.columns:
        labelled = F.col("document").withField(
            "lang", F.coalesce("document.lang", "lang_pred")
        )
        kept = kept.withColumn("document", labelled)
    return kept.select("document.*")


def _fit(
    labels: Sequence[str],
    texts: Sequence[str],
    n_filters: int,
    steps: int,
    reject_foreign: bool,
) -> LanguageModel:
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    examples = genuine = pc.utf8_lower(pa.array(texts))
    if reject_foreign:
        some = genuine[::3].tolist()
        foreign = _scramble_texts(some)
        # A name, a key or a typing error must not make the text around it foreign.
        blemished = map(_mix_with_scrambled, some, foreign, count())
        examples = pa.concat_arrays([genuine, pa.array([*blemished, *foreign])])
        classes = np.concatenate(
            [classes, classes[::3], np.full(len(foreign), len(languages))]
        )
    data, offsets = batches.utf8_bytes(examples)
    network = train_network(data, offsets, classes, n_filters, steps)
    if reject_foreign:
        _calibrate_foreign_bias(network, data, offsets[: len(genuine) + 1])
    return LanguageModel(tuple(languages), network)


def _scramble_texts(texts: Sequence[str]) -> list[str]:
    """Texts in no language: each keeps its spacing and gets random letters of a random script."""
    random = np.random.default_rng(0)

    def scramble(text: str) -> str:
        letters = sorted(map(ord, filter(str.isalpha, set(text))))
        first, last = _SCRIPT_RANGES[max(random.integers(-2, len(_SCRIPT_RANGES)), 0)]
        start = random.integers(first, max(last - 64, first), endpoint=True)
        alphabet = random.integers(start, min(start + 64, last), random.integers(1, 40))
        return text.translate(
            dict(zip(letters, random.choice(alphabet, len(letters)).tolist()))
        )

    return list(map(scramble, texts))


def _mix_with_scrambled(text: str, foreign: str, number: int) -> str:
    """The text with 20 of every 64 characters taken from its scrambled version."""
    pairs = enumerate(zip(text, foreign), number % 32)
    return "".join(pair[place % 64 >= 44] for place, pair in pairs)


def _calibrate_foreign_bias(
    network: ByteNetwork, data: np.ndarray, offsets: np.ndarray
) -> None:
    """Lower the foreign class's bias until it claims at most `_FALSE_ALARMS` of these texts."""
    texts = np.random.default_rng(1).integers(
        len(offsets) - 1, size=(64, _WINDOW_BATCH_SIZE)
    )
    windows = (
        extract_windows(data, offsets[some], offsets[some + 1]) for some in texts
    )
    foreign = np.concatenate([network.probabilities(some)[:, -1] for some in windows])
    bar = np.clip(np.quantile(foreign, 1 - _MAX_FALSE_POSITIVE_RATE), 0.5, 0.999)
    network.output_bias[-1] -= np.log(bar / (1 - bar))
