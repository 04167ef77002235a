"""Small synthetic corpora and brute-force reference implementations of the exact operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from starmart.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    document text_key _key spans words count score guess component_id n_words new matches features
    paragraph vector label place toxic fault size block position conversation given rank a_ids rare
""".split()


def generate_words(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ru", "te", "zo", "ba", "ne", "shi", "vu"),
):
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    ]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def generate_edge_case_texts(seed, n_texts):
    """Return a null, an empty string and random combinations of tokenizer edge cases."""
    fragments = [
        *"the THE Straße café cafe\u0301 İi ΟΔΟΣ мир 世界 हिन्दी 🌿 2048 x1 's 'll ... -- _".split(),
        *[
            "<|endoftext|>",
            "<s>",
            "<0x41>",
            "\0",
            "\u00a0",
            "\u2003",
            "\u3000",
            "\x85",
            "a" * 60,
        ],
        *[
            " ",
            " ",
            " ",
            " ",
            "  ",
            "\n",
            "\n",
            "\r\n",
            "\t",
            ",",
            ".",
            "!",
            '"',
            "ab" * 9,
        ],
    ]
    rng = random.Random(seed)
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(n_texts)
    )
    return [None, "", *random_texts]


def replace_words(words, *positions):
    """Replace the words at the given positions with unique placeholders."""
    return [
        f"edit{positions}x{n}".replace(" ", "") if n in positions else w
        for n, w in enumerate(words)
    ]


def documents(spark, rows, ddl="doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, ddl)
    extra_columns = {
        name: F.lit("mine")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def split_words(content):
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def brute_force_dedup_words(rows, window):
    """Yield (doc_id, word count, remaining words), removing windows seen in a lower doc_id."""
    min_id_by_window = {}
    for doc_id, content in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        words = split_words(content)
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, content in rows:
        words, removed = split_words(content), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[tuple(words[start : start + window])] < doc_id
            ):
                removed.update(range(start, start + window))
        yield doc_id, len(words), [
            w for position, w in enumerate(words) if position not in removed
        ]


def shingle_set(content, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), content or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def brute_force_jaccard_groups(rows, width, threshold):
    """Compare all pairs and return (doc_id, shingle count, lowest ID in component) per row."""
    shingle_sets = [(doc_id, shingle_set(content, width)) for doc_id, content in rows]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingle_sets, 2)
        if None not in (src, dst)
        and a
        and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    component_ids = brute_force_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]
