"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

1. Prefix filtering: count every shingle across the corpus. Two similar sets must share one of
   their rarest few shingles, their *prefix*. Texts whose prefix shingles occur nowhere else are
   pruned, and identical texts are deduplicated.
2. Blocking: group sets that share a prefix shingle into *neighbourhoods*, split into pages of
   bounded size. Each page is indexed as one R-tree (`count_tree`), and a set probes every page that
   may contain a match. When many sets from other pages (`is_guest`) probe a page, they are split
   into batches (`shift`), each processed in its own task.
3. Verification: the tree bounds the overlaps, and the remaining candidate pairs are verified on
   their shingles. Pairs that are already connected are skipped, so a cluster of duplicates is
   never expanded into all of its pairs.

Texts are split into words on ASCII whitespace, with A-Z lowercased, and shingles are compared as
64-bit hashes. Throughout this module:

- A text with fewer words than a shingle forms a single shingle. Long texts are never truncated.
- A null or blank text has no shingles and never matches. Rows with a null `doc_id` never match.
- Rows with the same `doc_id` are treated as one document, with the matches of all its texts.
- Other columns are never read, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import batches, neighbourhoods
from starmart.llm.count_tree import (
    N_GROUPS,
    CountTree,
    count_vector,
    meets_jaccard_threshold,
)
from starmart.llm.findings import attach
from starmart.llm.frames import arrow_schema, map_groups, text_key
from starmart.llm.tally import FingerprintBatch, tally
from starmart.operators.components import connected_components
from starmart.operators.joins import splittable_join
from starmart.operators.merge import get_latest_per_key, union_all
from starmart.storage.scratch import materialize, release

PAGE_SHINGLES = 1 << 19

# Probe batch size, in pages. Each batch rebuilds its page's index; this size amortizes that cost.
_PROBE_PAGES = 4
_PROFILE_SCHEMA = "doc_id bigint, text_key binary, n_shingles bigint, is_shared binary, in_prefix binary"
_SHINGLE_SET_SCHEMA = (
    "node bigint, n_shingles bigint, shared binary, prefix array<bigint>"
)


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    page_shingles: int = PAGE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least `threshold`,
    and `component_id` is the lowest `doc_id` in the connected component. `page_shingles` limits
    how much one task indexes at a time and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    profiles = materialize(
        _build_shingle_profiles(texts, shingle_words, exact_threshold), "profiles"
    )
    candidates = profiles.filter("in_prefix IS NOT NULL AND doc_id IS NOT NULL")
    distinct_profiles = candidates.groupBy("text_key").agg(
        *[
            F.min(column).alias(column)
            for column in ("doc_id", "is_shared", "in_prefix")
        ]
    )
    distinct_profiles = materialize(distinct_profiles, "distinct-texts")
    shingle_sets = materialize(
        _build_candidate_sets(texts, distinct_profiles, shingle_words), "sets"
    )
    links = _find_links(shingle_sets, exact_threshold, page_shingles)
    exact_duplicate_links = splittable_join(
        candidates.selectExpr("text_key", "doc_id AS node"),
        distinct_profiles.selectExpr("text_key", "doc_id AS other"),
        ["text_key"],
    )
    components = connected_components(
        links.unionByName(exact_duplicate_links.drop("text_key"))
    )
    release(distinct_profiles, shingle_sets, links)
    components = components.withColumnRenamed("node", "doc_id")
    return splittable_join(profiles, components, ["doc_id"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest `doc_id` in each component unchanged.

    Ties on `doc_id` are broken by a hash of the row. Rows with a null `doc_id` are always kept.
    """
    duplicate_flags = (
        find_jaccard_components(docs, shingle_words, threshold)
        .groupBy("doc_id")
        .agg(
            F.expr("any(component_id < doc_id) AS goes"),
            F.expr("count(doc_id) > 1 AS repeats"),
        )
    )
    duplicate_flags = materialize(
        duplicate_flags.filter("goes OR repeats"), "duplicates"
    )
    unflagged_docs = attach(docs, duplicate_flags, ["doc_id"], "left_anti").select(
        "document.*"
    )
    tied_ids = duplicate_flags.filter("NOT goes")
    if tied_ids.isEmpty():
        return unflagged_docs
    tied_docs = attach(docs, tied_ids, ["doc_id"], "inner")
    deduplicated_docs = get_latest_per_key(
        tied_docs, ["doc_id"], ["xxhash64(to_json(document))"]
    )
    return unflagged_docs.union(deduplicated_docs.select("document.*"))


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = batches.split_words(pc.ascii_lower(texts))
    word_hashes = batches.hash_words(words)[:, 0]
    shingles = batches.hash_windows(word_hashes, shingle_words)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < shingle_words:
            shingle_sets.append(
                batches.hash_windows(word_hashes[start:stop], stop - start).view(
                    np.int64
                )
            )
        else:
            sorted_hashes = np.sort(
                shingles[start : stop - shingle_words + 1].view(np.int64)
            )
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _build_shingle_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each text's set size and, if it could have a match, bitmasks over its sorted shingles."""

    def fingerprint_batch(batch: pa.RecordBatch) -> FingerprintBatch:
        shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
        offsets = batches.offsets_from_sizes(
            [len(shingles) for shingles in shingle_sets]
        )
        return FingerprintBatch(
            offsets,
            np.concatenate(shingle_sets)[:, None],
            np.ones(offsets[-1], np.int64),
        )

    def build_masks(counts: np.ndarray) -> tuple[bytes | None, bytes | None]:
        min_overlap = ceil(len(counts) * threshold)
        is_shared = counts > 1
        if not 0 < min_overlap <= np.count_nonzero(is_shared):
            return None, None
        in_prefix = is_shared.copy()
        in_prefix[
            np.argsort(counts, kind="stable")[len(counts) - min_overlap + 1 :]
        ] = False
        return np.packbits(is_shared).tobytes(), np.packbits(in_prefix).tobytes()

    def build_profiles(
        doc_keys: pa.Table, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        is_shared, in_prefix = zip(*map(build_masks, np.split(counts, offsets[1:-1])))
        return (
            doc_keys.append_column("n_shingles", pa.array(np.diff(offsets)))
            .append_column("is_shared", pa.array(is_shared, pa.binary()))
            .append_column("in_prefix", pa.array(in_prefix, pa.binary()))
        )

    return tally(
        texts.select("doc_id", text_key(), "text"),
        fingerprint_batch,
        np.add,
        build_profiles,
        _PROFILE_SCHEMA,
    )


def _build_candidate_sets(
    texts: DataFrame, distinct_profiles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the shared shingles and prefix of each distinct text that could have a match."""
    schema = arrow_schema(_SHINGLE_SET_SCHEMA)

    def apply_mask(shingles: np.ndarray, mask: bytes) -> np.ndarray:
        return shingles[np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8)))]

    def iter_candidates(partition: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        seen = set()
        for batch in batches.iter_text_slices(partition):
            profiles = batches.iter_rows([batch.drop_columns("text")])
            for shingles, profile in zip(
                _build_shingle_sets(batch["text"], shingle_words), profiles
            ):
                doc_id, key, is_shared, in_prefix = profile
                if (doc_id, key) not in seen:
                    seen.add((doc_id, key))
                    shared = apply_mask(shingles, is_shared).tobytes()
                    yield doc_id, len(shingles), shared, apply_mask(shingles, in_prefix)

    return (
        attach(
            texts,
            distinct_profiles,
            ["doc_id", "text_key"],
            "inner",
            "2 * length(is_shared)",
        )
        .select("doc_id", "text_key", "is_shared", "in_prefix", "document.text")
        .mapInArrow(
            lambda partition: batches.to_batches(iter_candidates(partition), schema),
            _SHINGLE_SET_SCHEMA,
        )
    )


def _find_links(
    shingle_sets: DataFrame, threshold: Fraction, page_shingles: int
) -> DataFrame:
    """Materialize verified (node, other) links that give the same components as all matching pairs."""
    weight_expr = f"n_shingles + {N_GROUPS} AS weight"
    prefix_entries = shingle_sets.selectExpr(
        "node", weight_expr, "explode(prefix) AS key"
    )
    members = materialize(
        neighbourhoods.assign_neighbourhoods(prefix_entries), "neighbourhoods"
    )
    pages = materialize(neighbourhoods.assign_pages(members, page_shingles), "pages")
    intermediate_dfs, link_dfs = [members, pages], []
    large_neighbourhoods = neighbourhoods.crowds(pages)
    if not large_neighbourhoods.isEmpty():
        # A large neighbourhood is mostly one cluster of near-duplicates. Probe each set's own page
        # and one other first, so that the sets this connects need not be compared again.
        local_probes = neighbourhoods.build_local_page_assignments(
            large_neighbourhoods, "array_distinct(array(page, page div 2))"
        )
        local_probes = local_probes.withColumn("shift", F.lit(0))
        components = connected_components(
            _search_candidates(shingle_sets, local_probes, threshold)
        )
        regrouped_members = neighbourhoods.isolate_large_components(
            members, components, page_shingles
        )
        pages = materialize(
            neighbourhoods.assign_pages(regrouped_members, page_shingles), "pages"
        )
        link_dfs.append(components.withColumnRenamed("component", "other"))
        intermediate_dfs.append(pages)
    probes = materialize(neighbourhoods.visits(pages), "visits")
    probe_batches = neighbourhoods.assign_guest_batches(
        probes, _PROBE_PAGES * page_shingles
    )
    link_dfs.append(_search_candidates(shingle_sets, probe_batches, threshold))
    links = materialize(union_all(link_dfs), "links")
    release(*intermediate_dfs, probes)
    return links


def _search_candidates(
    shingle_sets: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    group_key = ["hood", "page", "shift"]
    assigned_sets = splittable_join(probes, shingle_sets.drop("prefix"), ["node"])
    assigned_sets = assigned_sets.select(
        *group_key, "is_guest", "node", "n_shingles", "shared"
    )
    search = partial(_search_page, threshold)
    return map_groups(
        assigned_sets,
        group_key,
        ["is_guest", "node"],
        search,
        "node bigint, other bigint",
    )


def _search_page(
    threshold: Fraction, _: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Index a page's own sets, then probe the index with them and with sets from other pages."""

    def decode_sets(group: Iterator[tuple]) -> Iterator[tuple[int, int, np.ndarray]]:
        for (_, node, size, shared), _ in groupby(group):
            yield node, size, np.frombuffer(shared, np.int64)

    groups = groupby(rows, itemgetter(0))
    is_probe_side, build_rows = next(groups)
    if is_probe_side:
        return
    page_index = _PageIndex(list(decode_sets(build_rows)), threshold)
    for _, probe_rows in groups:
        for node, size, shingles in decode_sets(probe_rows):
            yield from ((node, other) for other in page_index.link(size, shingles))
    yield from page_index.spanning_links()


class _PageIndex:
    """An R-tree over one page's shingle sets, with union-find to track their connected components."""

    def __init__(
        self, shingle_sets: list[tuple[int, int, np.ndarray]], threshold: Fraction
    ) -> None:
        self._nodes, self._sizes, self._shingles = zip(*shingle_sets)
        self._threshold = threshold
        points = np.stack([count_vector(shingles) for shingles in self._shingles])
        self._tree = CountTree(points, np.array(self._sizes))
        self._roots = np.arange(len(shingle_sets))
        for index, (_, size, shingles) in enumerate(shingle_sets):
            self.link(size, shingles, index)

    def link(
        self, size: int, shingles: np.ndarray, place: int | None = None
    ) -> list[int]:
        """Merge the components of all matching sets and return their lowest node, if any.

        For a set in this page, `place` is its index, and it is compared only with earlier sets.
        """
        candidates = self._tree.candidates(
            count_vector(shingles), size, self._threshold
        )
        roots = []
        if place is not None:
            candidates = candidates[candidates < place]
            roots = [place]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            merged = np.sort(
                np.concatenate([shingles, self._shingles[candidate]]), kind="stable"
            )
            overlap = np.count_nonzero(merged[1:] == merged[:-1])
            if meets_jaccard_threshold(
                overlap, size + self._sizes[candidate], self._threshold
            ):
                roots.append(self._roots[candidate])
                candidates = candidates[self._roots[candidates] != roots[-1]]
        for root in sorted(roots)[1:]:
            self._roots[self._roots == root] = min(roots)
        return [self._nodes[min(roots)]] if roots else []

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        for node, root in zip(self._nodes, self._roots):
            if node != self._nodes[root]:
                yield node, self._nodes[root]
