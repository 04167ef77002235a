"""Lossless CSV parsing into records and cells, with multiple tasks per file and no full shuffle.

Spark's built-in reader either cannot handle quoted line breaks or reads a whole file in one task,
and it normalizes line endings. This module reads files as lines, in input splits. Each split is
summarized by whether it ends inside quotes, for both possible initial quote states, and one pass
over the summaries resolves the actual initial states. Splits are then processed independently:

- In a *plain* split every line is one record, so lines are used as is.
- Any other split is parsed into records by the task that reads it.
- Only fragments of records that span a split boundary are shuffled and merged.

Records may end in LF, CRLF, CR or a mix of these, and quoted text is preserved byte for byte.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import union_all
from starmart.session import create_empty_df, create_small_df
from starmart.storage.files import FileSystem
from starmart.storage.scratch import materialize

# A quote character opens a quoted value only at the start of a cell.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"?)?+[^,\r\n]*+'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_CELL_PATTERN}[,\r\n])*+{_OPEN_QUOTE_PATTERN}\z"
_RECORD_PATTERN = re.compile(
    rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+".encode()
)

_HEADER_SAMPLE_BYTES = 1 << 14
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"


class MalformedCsvError(ValueError):
    """Raised when an export has an unterminated quote or its part files have different headers."""


class _Split(NamedTuple):
    """An input split: the lines of one file read by one task, with consecutive `slot` IDs."""

    split: int
    first_slot: int
    n_lines: int
    has_header: bool
    begins_open: bool
    is_plain: bool


class CsvExport(NamedTuple):
    """A CSV file or directory of part files, with its header and predominant line separator."""

    path: str
    header: list[str]
    line_end: str


def open_export(spark: SparkSession, path: str) -> CsvExport | None:
    """Detect the header and line separator from the first part file, without running a Spark job.

    Returns None if there is no file to read.
    """
    fs = FileSystem(spark, path)
    n_bytes = _HEADER_SAMPLE_BYTES
    while (sample := fs.read_start(path, n_bytes)) is not None:
        if len(sample) < n_bytes or re.search(b"[\r\n]", sample):
            return CsvExport(
                path,
                _titles(sample.decode(errors="replace")),
                _detect_line_separator(sample),
            )
        n_bytes *= 4
    return None


def read_records(
    spark: SparkSession, export: CsvExport, numbered: bool = True
) -> DataFrame:
    """Read each record into a `cells` array, skipping the header and empty lines.

    If `numbered`, add a 1-based `record_no`, with part files ordered by name.
    """
    path, _, line_sep = export
    lines = _read_lines(spark, path, line_sep)
    splits = _resolve_splits(lines, path)
    record_dfs, record_counts = [], {}

    if not all(split.is_plain for split in splits):
        parsed = _split_into_records(
            _with_split_positions(lines, splits).filter("NOT is_plain"), line_sep
        )
        has_fragments = any(split.begins_open for split in splits)
        if (
            has_fragments
            or numbered
            and not all(split.is_plain for split in splits[:-1])
        ):
            parsed = materialize(parsed, "records")
            record_counts = dict(parsed.groupBy("split").agg(F.max("place")).collect())
        parsed = parsed.join(_splits_to_df(spark, splits, record_counts), "split")
        record_dfs.append(_with_record_numbers(parsed.filter("NOT is_fragment")))
        if has_fragments:
            record_dfs.append(
                _merge_fragments(_with_record_numbers(parsed.filter("is_fragment")))
            )
    if any(split.is_plain for split in splits):
        record_dfs.append(
            _with_record_numbers(
                _with_split_positions(lines, splits, record_counts).filter("is_plain")
            )
        )

    records = (
        union_all(record_dfs)
        if record_dfs
        else create_empty_df(spark, "record_no bigint, text string")
    )
    # Wrap in a generator so each record is split only once, however often `cells` is referenced.
    cells = F.explode(F.array(_split_into_cells("text"))).alias("cells")
    return records.select(cells, *["record_no"] * numbered)


def _detect_line_separator(sample: bytes) -> str:
    """Return the predominant line separator in the sample.

    CR and LF yield the same records, but only the predominant one gives evenly sized splits.
    """
    masked_sample = _RECORD_PATTERN.sub(b" ", sample)
    return "\r" if masked_sample.count(b"\r ") > masked_sample.count(b"\n") else "\n"


def _titles(text: str) -> list[str]:
    header_line = re.match("[^\r\n]*", text.removeprefix("\ufeff"))[0]
    headers = next(csv.reader(io.StringIO(f"{header_line}\n", newline="")))
    if headers and headers[-1].endswith("\n"):
        raise MalformedCsvError("A header must end on its first line")
    return headers


def _read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    # Pin the split count: it defaults to the live core count, so executor loss would shift splits.
    if spark.conf.get(_SPLIT_COUNT_SETTING, None) is None:
        spark.conf.set(_SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    split_key = (
        "_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length"
    )
    return spark.read.text(path, lineSep=line_sep).selectExpr(
        "value",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
        "_metadata.file_path",
        "_metadata.file_block_start",
        f"xxhash64({split_key}) AS split",
        "monotonically_increasing_id() AS slot",
    )


def _resolve_splits(lines: DataFrame, path: str) -> list[_Split]:
    """Return the splits in file order, with their initial quote state resolved.

    There is one split per scan task, or one per small file.
    """
    summaries = sorted(_summarize_splits(lines).collect())
    if (
        len(
            {tuple(_titles(s.first_line)) for s in summaries if s.file_block_start == 0}
        )
        > 1
    ):
        raise MalformedCsvError(f"The parts of {path} have different headers")
    splits = []
    for file_path, file_summaries in groupby(summaries, itemgetter("file_path")):
        in_quotes = False
        for summary in file_summaries:
            extent = summary.split, summary.first_slot, summary.n_lines
            is_plain = summary.is_plain and not in_quotes
            splits.append(
                _Split(*extent, summary.file_block_start == 0, in_quotes, is_plain)
            )
            in_quotes = (
                in_quotes if summary.set_to is None else summary.set_to
            ) != summary.flips
        if in_quotes:
            raise MalformedCsvError(f"{file_path} ends inside a quoted cell")
    return splits


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one summary row per split. `is_plain` assumes the split starts outside quotes.

    Each line preserves the quote state, toggles it, or sets it unconditionally. A split's final
    state is `set_to` (or its initial state if no line sets it), inverted if the remaining lines
    toggle it an odd number of times (`flips`).
    """
    ends_in_quotes = f"""{{}} RLIKE r'{_ENDS_IN_QUOTES_PATTERN}'""".format
    opens_quote = f"""contains(value, '"') AND {ends_in_quotes("value")}"""
    stays_in_quotes = (
        f"""NOT contains(value, '"') OR {ends_in_quotes("concat(chr(34), value)")}"""
    )
    needs_parsing = (
        r"opens OR text = '' OR contains(text, '\r') OR contains(text, '\n')"
    )
    return (
        lines.selectExpr(
            "*",
            f"inline(array(({opens_quote}, {stays_in_quotes}))) AS (opens, stays_open)",
        )
        .groupBy("split")
        .agg(
            F.expr("first(file_path) AS file_path"),
            F.expr("first(file_block_start) AS file_block_start"),
            F.expr("min(slot) AS first_slot"),
            F.expr("count(*) AS n_lines"),
            F.expr("min_by(if(file_block_start = 0, value, NULL), slot) AS first_line"),
            F.expr(f"NOT any({needs_parsing}) AS is_plain"),
            F.expr(
                "max(if(opens = stays_open, struct(slot, opens), NULL)) AS last_set"
            ),
            F.expr(
                "collect_list(if(opens AND NOT stays_open, slot, NULL)) AS flipping"
            ),
        )
        .selectExpr(
            *"file_path file_block_start split first_slot n_lines first_line is_plain".split(),
            "last_set.opens AS set_to",
            "size(filter(flipping, slot -> slot > nvl(last_set.slot, -1))) % 2 = 1 AS flips",
        )
    )


def _splits_to_df(
    spark: SparkSession, splits: Sequence[_Split], record_counts: Mapping[int, int]
) -> DataFrame:
    """Return split metadata as a broadcast DataFrame.

    `shift` is the offset from a record's position within its split to its global record number.
    """
    rows, offset = [], 0
    for split_no, split in enumerate(splits):
        offset -= split.has_header
        rows.append((*split, split_no, offset))
        offset += split.n_lines if split.is_plain else record_counts.get(split.split, 0)
    ddl = (
        "split bigint, first_slot bigint, n_lines bigint, has_header boolean, "
        "begins_open boolean, is_plain boolean, split_no int, shift bigint"
    )
    return F.broadcast(create_small_df(spark, rows, ddl))


def _with_split_positions(
    lines: DataFrame,
    splits: Sequence[_Split],
    record_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join lines to their split metadata and add `place`, the 1-based position in the split."""
    raise_error_expr = (
        "raise_error('A CSV file or its splits changed while it was read')"
    )
    return (
        lines.join(
            _splits_to_df(lines.sparkSession, splits, record_counts or {}),
            "split",
            "left",
        )
        .withColumn("place", F.expr("slot - first_slot + 1"))
        .withColumn(
            "is_plain",
            F.expr(f"if(place BETWEEN 1 AND n_lines, is_plain, {raise_error_expr})"),
        )
    )


def _split_into_records(lines: DataFrame, line_sep: str) -> DataFrame:
    """Parse each split's lines into records, with their position in the split as `place`.

    A fragment that continues a record from the previous split has position 0.
    """

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bool, bytes]]:
        for batch in batches:
            split_ids, starts_in_quotes, values = (
                c.to_numpy(zero_copy_only=False) for c in batch.columns
            )
            boundaries = np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                block = line_sep.encode().join([*values[start:stop], b""])
                yield split_ids[start], starts_in_quotes[start], block

    def build_batch(
        split_id: int, position: int, records: list[bytes], is_incomplete: bool
    ) -> pa.RecordBatch:
        positions = position + np.arange(len(records))
        columns = [
            np.full(len(records), split_id),
            positions,
            (positions == 0) | is_incomplete,
            records,
        ]
        return pa.record_batch(columns, names=["split", "place", "is_fragment", "text"])

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (split_id, starts_in_quotes), split_blocks in groupby(
            iter_blocks(batches), itemgetter(0, 1)
        ):
            position, buffer = (0, [b""]) if starts_in_quotes else (1, [])
            for _, _, block in split_blocks:
                first, *rest = _RECORD_PATTERN.findall(
                    b'"' + block if buffer else block
                ) or [b""]
                if first:
                    buffer.append(first[1:] if buffer else first)
                # A match includes the block's trailing separator only if it is still inside quotes.
                if buffer and not first.endswith(block[-1:]):
                    records = [b"".join(buffer), *rest]
                    buffer = [records.pop()] if records[-1].endswith(block[-1:]) else []
                    yield build_batch(split_id, position, records, is_incomplete=False)
                    position += len(records)
            if buffer:
                yield build_batch(
                    split_id, position, [b"".join(buffer)], is_incomplete=True
                )

    ddl = "split bigint, place bigint, is_fragment boolean, text binary"
    return lines.selectExpr("split", "begins_open", "binary(value)").mapInArrow(
        parse_partition, ddl
    )


def _with_record_numbers(df: DataFrame) -> DataFrame:
    records = df.filter("place > 1 OR NOT has_header")
    return records.selectExpr(
        "place + shift AS record_no", "split_no", "string(text) AS text"
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span splits by concatenating their fragments in split order.

    A continuation fragment has the same `record_no` as the record it continues.
    """
    sorted_fragments = "sort_array(collect_list(struct(split_no, text))).text"
    return fragments.groupBy("record_no").agg(
        F.expr(f"array_join({sorted_fragments}, '') AS text")
    )


def _split_into_cells(column: str) -> Column:
    raw_cells = f"regexp_extract_all(concat({column}, ','), r'({_CELL_PATTERN}),', 1)"
    quoted_length = f"length(regexp_extract(cell, r'{_OPEN_QUOTE_PATTERN}', 0))"
    unescaped = f"""replace(substr(cell, 2, {quoted_length} - 1), '""', '"')"""
    unquoted = f"concat({unescaped}, substr(cell, {quoted_length} + 2))"
    return F.expr(f"""if(contains({column}, '"'),
               transform({raw_cells}, cell -> if(startswith(cell, '"'), {unquoted}, cell)),
               split({column}, ','))""")
