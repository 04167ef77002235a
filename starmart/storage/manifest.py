"""The JSON manifest that lists the Parquet paths of every table in a warehouse snapshot."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from starmart.storage.buckets import BucketSpec
from starmart.storage.layout import Layout, Partitions
from starmart.tables import Table


@dataclass(frozen=True)
class TableEntry:
    """A table's entry in a manifest.

    `parts` maps each Parquet path to its partition number under `layout`, or to None if it may
    contain rows from any partition. `n_rows` and `highest_id` are None when unknown without a table
    scan. `unique` lists the columns known to have no duplicates across exactly these parts.
    `buckets` is the optional bucketing spec of a single-part table.
    """

    table: Table
    parts: Mapping[str, int | None] = field(default_factory=dict)
    layout: Layout | None = None
    n_rows: int | None = 0
    highest_id: int | None = None
    unique: tuple[str, ...] = ()
    buckets: BucketSpec | None = None

    def paths(self, partitions: Partitions | None = None) -> list[str]:
        """Return the table's paths, pruned to those that may contain `partitions` if given."""
        if partitions is None or partitions.layout != self.layout:
            return list(self.parts)
        return [
            path
            for path, n in self.parts.items()
            if n is None or n in partitions.numbers
        ]

    def plus(self, other: TableEntry) -> TableEntry:
        """Return an entry with the parts of `other` appended.

        If `other` changes the layout, the partition numbers of existing parts are reset to None.
        """
        if not self.parts:
            return other
        if not other.parts:
            return self
        layout = other.layout or self.layout
        existing_parts = (
            self.parts if layout == self.layout else dict.fromkeys(self.parts)
        )
        row_counts = (self.n_rows, other.n_rows)
        max_ids = (self.highest_id, other.highest_id)
        return TableEntry(
            max(self.table, other.table, key=lambda table: len(table.columns)),
            {**existing_parts, **other.parts},
            layout,
            None if None in row_counts else sum(row_counts),
            None if None in max_ids else max(max_ids),
        )


@dataclass
class Manifest:
    """Metadata for one warehouse version: its tables and each stream's last committed batch id.

    `bases` maps each derived table to the source table parts it was built from.
    """

    version: int = 0
    tables: dict[str, TableEntry] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    bases: dict[str, dict[str, tuple[str, ...]]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        content = json.loads(text, object_hook=_lists_to_tuples)
        for name, entry in content["tables"].items():
            table = entry.pop("table")
            entry["layout"] = entry["layout"] and Layout(**entry["layout"])
            entry["buckets"] = entry.get("buckets") and BucketSpec(**entry["buckets"])
            content["tables"][name] = TableEntry(
                Table(name, table["ddl"], table["key"]), **entry
            )
        return cls(**content)


def _lists_to_tuples(members: dict) -> dict:
    return {name: tuple(v) if isinstance(v, list) else v for name, v in members.items()}
