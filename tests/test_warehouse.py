"""Tests that warehouse updates are atomic across tables and only modify those tables' files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.operators.merge import upsert
from starmart.session import run_concurrently
from starmart.storage.layout import Layout
from starmart.storage.scratch import (
    materialize,
    release,
    new_scratch_path,
    temporary_copies,
)
from starmart.tables import Table
from tests.support import column, create_table_df, rows

PRICES = Table("prices", "id bigint, price int", ("id",))
STOCK = Table("stock", "id bigint, units int", ("id",))
PRICES_LAYOUT = Layout("id", width=10, count=8)


def upsert_prices(transaction, changes):
    batch = create_table_df(transaction.spark, PRICES, changes)
    affected_partitions = PRICES_LAYOUT.touched_by(batch)
    merged = upsert(transaction.read(PRICES, affected_partitions), batch, PRICES.key)
    return transaction.replace_partitions(PRICES, affected_partitions, merged)


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_data_is_deleted_on_release_or_context_exit(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    retained_df = materialize(spark.range(3))
    released_df = materialize(spark.range(3))
    release(released_df)
    with temporary_copies():
        [temp_df] = run_concurrently(spark, [lambda: materialize(retained_df)])
    assert [exists_on_disk(df) for df in (retained_df, released_df, temp_df)] == [
        True,
        False,
        False,
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
