"""Test reading CSV files across input splits, using synthetic valid and malformed records."""

import csv
import gzip
import io
import random
import re

import pytest
from pyspark.errors import PySparkException
from starmart.sources.csv_records import open_export, read_records
from tests.support import get_final_plan, rows

PLAIN_RECORDS = [f'{n},"a, ""b""",{n * n}' for n in range(400)]


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.fixture
def read(spark, tmp_path):
    """Provide a function that writes part files and returns their records, checked against `csv.reader`."""

    def read_parts(*contents):
        expected = []
        for part_index, content in enumerate(contents):
            (tmp_path / f"part-{part_index}.csv").write_bytes(content.encode())
            expected += list(
                filter(None, csv.reader(io.StringIO(content, newline="")))
            )[1:]
        records_df = read_records(spark, open_export(spark, str(tmp_path)))
        assert rows(records_df, "record_no", "cells") == list(enumerate(expected, 1))
        return records_df

    return read_parts


def collect_materialized_rows(records_df):
    parquet_files = [
        file for file in records_df.inputFiles() if file.endswith(".parquet")
    ]
    return (
        records_df.sparkSession.read.parquet(*parquet_files).collect()
        if parquet_files
        else []
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_single_line_records_are_read_in_jvm_without_materialization_or_shuffle(
    read, like_a_cluster, line_end
):
    records_df = read(line_end.join(["a,b,c", *PLAIN_RECORDS]))
    assert not re.search(
        "Window|Sort|Arrow|hashpartitioning", get_final_plan(records_df)
    )
    assert collect_materialized_rows(records_df) == []
    assert len(rows(records_df.selectExpr("spark_partition_id()").distinct())) > 10


def test_only_splits_with_blank_lines_or_quoted_newlines_are_materialized(read):
    records_df = read(
        "\n".join(
            [
                "a,b,c",
                *PLAIN_RECORDS[:50],
                "",
                *PLAIN_RECORDS[50:200],
                '1,"x\ny",2',
                *PLAIN_RECORDS,
            ]
        )
    )
    assert not re.search("Window|Sort|hashpartitioning", get_final_plan(records_df))
    assert len({row.split for row in collect_materialized_rows(records_df)}) == 2


def test_only_records_spanning_splits_are_reassembled(read):
    multiline_text = "A line, without quotes\n\n" * 80
    records_df = read(
        "\n".join(
            ["a,b,c", *PLAIN_RECORDS[:40], f'1,"{multiline_text}",2', *PLAIN_RECORDS]
        )
    )
    fragments = [
        row.text for row in collect_materialized_rows(records_df) if row.is_fragment
    ]
    assert len(fragments) >= 3 and sum(map(len, fragments)) == len(
        f'1,"{multiline_text}",2'
    )


@pytest.mark.parametrize("ends", [["\n", "\r\n", "\r"], ["\r"] * 5 + ["\n", "\r\n"]])
def test_random_quoting_matches_python_csv_reader(read, configure, ends):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(len(ends))
    tokens = [
        "a",
        "é ",
        ",",
        ',"',
        '"',
        '""',
        "\n\n\n\n" if len(ends) == 3 else "\r\r\r\r",
        *ends,
    ]
    random_texts = (
        "".join(rng.choices(tokens, k=size)) for size in (1_500, 30, 0, 60, 900)
    )
    read(
        "",
        *(f'h{ends[0]}{text}x"x' for text in random_texts),
        "h\n" + "\n" * 2_000,
        "h\nlast",
    )


def test_reads_compressed_part_in_subdirectory_with_long_header(spark, tmp_path):
    column_names = [f"column {n}" for n in range(5_000)]
    part_path = tmp_path / "day=1" / "wide part.csv.gz"
    part_path.parent.mkdir()
    part_path.write_bytes(
        gzip.compress(f'{",".join(column_names)}\n"1\n",2\n'.encode())
    )
    export = open_export(spark, str(tmp_path))
    assert export.header == column_names
    assert rows(read_records(spark, export)) == [(["1\n", "2"], 1)]


def test_raises_when_split_boundaries_change_between_passes(read, configure):
    records_df = read("\n".join(["a,b,c", *PLAIN_RECORDS[:80]]))
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    with pytest.raises(PySparkException, match="changed while it was read"):
        rows(records_df, "cells")
