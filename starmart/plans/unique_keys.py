"""Unique key constraints, which a database would enforce on every write but Parquet does not.

A duplicate id would fan out fact rows in every join, so key uniqueness is recorded in the metadata
of each table version. Writers that preserve uniqueness carry that metadata forward, any other write
drops it, and only tables without it are scanned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from starmart.operators.constraints import DuplicateKeyError, count_duplicate_values
from starmart.storage.warehouse import Snapshot, Transaction, Warehouse
from starmart.tables import DIM_CHANNEL, Table

Key = tuple[Table, str]


def require_unique_keys(
    target: Warehouse | Transaction,
    tables: Sequence[Table],
    allow_repeated_channels: bool = False,
) -> None:
    """Raise `DuplicateKeyError` if any table has duplicate keys; otherwise mark the keys as unique.

    For a warehouse the result is committed immediately, so it persists even if the job aborts.
    """
    keys = unique_keys(tables)
    if allow_repeated_channels and DIM_CHANNEL in tables:
        keys.remove((DIM_CHANNEL, "nombre"))
    if isinstance(target, Transaction):
        _verify_unique_keys(target, keys)
    elif _get_unverified_keys(target.snapshot(), keys):
        with target.transaction() as transaction:
            _verify_unique_keys(transaction, keys)


@contextmanager
def keeping_keys_unique(
    transaction: Transaction, table: Table, allow_repeated_channels: bool = False
) -> Iterator[None]:
    """Require unique keys before a write, then mark them unique. The write must add no duplicates."""
    require_unique_keys(transaction, [table], allow_repeated_channels)
    verified_columns = [
        column
        for _, column in unique_keys([table])
        if transaction.is_unique(table, column)
    ]
    yield
    transaction.certify_unique(table, verified_columns)


def unique_keys(tables: Sequence[Table]) -> list[Key]:
    return [
        (table, column) for table in tables for column in (*table.key, *table.unique)
    ]


def key_faults(star: Snapshot, keys: Sequence[Key]) -> dict[str, tuple[int, int]]:
    """Map each `key_name` with duplicates to its counts of duplicated values and affected rows."""
    key_dfs = {
        key_name((table, name)): star.read(table).select(name) for table, name in keys
    }
    return {
        row.subject: (row.n_faults, row.n_rows)
        for row in count_duplicate_values(key_dfs).collect()
    }


def key_name(key: Key) -> str:
    table, column = key
    return f"{table.name}.{column}"


def _get_unverified_keys(star: Snapshot, keys: Sequence[Key]) -> list[Key]:
    return [key for key in keys if not star.is_unique(*key)]


def _verify_unique_keys(transaction: Transaction, keys: Sequence[Key]) -> None:
    unverified_keys = _get_unverified_keys(transaction, keys)
    if unverified_keys and (violations := key_faults(transaction, unverified_keys)):
        raise DuplicateKeyError(
            f"Values are repeated in {', '.join(sorted(violations))}"
        )
    for table, column in unverified_keys:
        transaction.certify_unique(table, [column])
