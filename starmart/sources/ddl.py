"""DDL generation for SQL database tables."""

from __future__ import annotations

from collections.abc import Mapping

from starmart.sources.base import EXTERNAL_NAMES
from starmart.tables import Table


def external_name(column: str) -> str:
    return EXTERNAL_NAMES.get(column, column)


def build_table_ddl(table: Table, sql_types: Mapping[str, str]) -> str:
    """Build the DDL that follows CREATE TABLE: table name, column definitions and constraints."""
    not_null_columns = (*table.key, *table.required)
    definitions = [
        f"{external_name(column)} {sql_types[column]}{' NOT NULL' * (column in not_null_columns)}"
        for column in table.columns
    ]
    definitions.append(f"PRIMARY KEY ({', '.join(map(external_name, table.key))})")
    definitions += [f"UNIQUE ({external_name(column)})" for column in table.unique]
    definitions += [
        f"FOREIGN KEY ({external_name(column)}) REFERENCES {parent_table} (id)"
        for column, parent_table in table.references.items()
    ]
    return f"{table.name} ({', '.join(definitions)})"
