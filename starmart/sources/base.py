"""The common record schema and the base class for implementing a source.

A source returns *records*: an entity's fields under their staging column names, followed by

- `arrival`, any orderable value; deduplication keeps the record with the highest value per key,
- `reason`, the rejection reason, or null if the record is valid,
- `record`, the raw content of an invalid record, for the quarantine.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import create_empty_df
from starmart.tables import (
    STAGED_CUSTOMERS,
    STAGED_LINES,
    STAGED_ORDERS,
    STAGED_PRODUCTS,
    Table,
)

ARRIVAL_COLUMN = "arrival"

# Maps internal column names to the names used in the shop's CSV headers and database.
EXTERNAL_NAMES = {
    "product_id": "ProductID",
    "product_name": "ProductName",
    "category": "Category",
    "price": "Price",
    "stock": "Stock",
    "customer_id": "CustomerID",
    "first_name": "FirstName",
    "last_name": "LastName",
    "email": "Email",
    "phone": "Phone",
    "city": "City",
    "country": "Country",
    "order_id": "OrderID",
    "order_date": "OrderDate",
    "status": "Status",
    "quantity": "Quantity",
    "total_price": "TotalPrice",
}

# SQL defaults for optional fields missing from a source. Unlisted fields default to null.
_FIELD_DEFAULTS = {"estado": "''"}


class MissingFieldError(ValueError):
    """Raised when a source is missing a field that the entity requires."""


@dataclass(frozen=True)
class Entity:
    """A record type. Sources must provide `mandatory` fields; `filled` fields are non-nullable."""

    name: str
    staging: Table
    mandatory: tuple[str, ...]
    filled: tuple[str, ...]

    @property
    def key(self) -> tuple[str, ...]:
        return self.staging.key

    @property
    def fields(self) -> dict[str, str]:
        """Mapping of field name to data type."""
        return {
            name: dtype
            for name, dtype in self.staging.types.items()
            if name != "fuente"
        }


PRODUCTS = Entity(
    "productos", STAGED_PRODUCTS, mandatory=("id", "nombre"), filled=("id",)
)
CUSTOMERS = Entity(
    "clientes", STAGED_CUSTOMERS, mandatory=("id", "nombre_completo"), filled=("id",)
)
ORDERS = Entity(
    "pedidos",
    STAGED_ORDERS,
    mandatory=("id_pedido", "id_cliente", "fecha"),
    filled=("id_pedido", "id_cliente"),
)
LINES = Entity(
    "detalles",
    STAGED_LINES,
    mandatory=("id_pedido", "id_producto", "cantidad", "monto_total"),
    filled=("id_pedido", "id_producto", "cantidad", "monto_total"),
)
ENTITIES = (PRODUCTS, CUSTOMERS, ORDERS, LINES)


class Source(ABC):
    """Base class for the source systems that a load reads from.

    Attributes:
        tag: Identifies the source's rows in staging.
        rereadable: Whether its DataFrames are cheap and safe to recompute. If not, the load
            materializes them first.
        tolerates_bad_records: Whether a strict load drops only the invalid records instead of
            rejecting the entire source.
    """

    tag: str
    rereadable = False
    tolerates_bad_records = False

    @abstractmethod
    def read(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        """Return the entity's records (see `to_entity_records`), or None if it is not provided."""

    def require_columns(self, spark: SparkSession) -> None:
        """Raise `MissingFieldError` if `read` would skip an entity because of missing columns."""

    def records(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the record schema for a missing entity."""
        records = self.read(spark, entity)
        if records is not None:
            return records
        fields_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in entity.fields.items()
        )
        return create_empty_df(
            spark,
            f"{fields_ddl}, {ARRIVAL_COLUMN} bigint, reason string, record string",
        )

    def bundle(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the records of all four entities, keyed by entity name."""
        return {entity.name: self.records(spark, entity) for entity in ENTITIES}


@dataclass
class DataFrameSource(Source):
    """A custom source backed by DataFrames keyed by entity name (see `to_entity_records`)."""

    tag: str
    frames: Mapping[str, DataFrame]

    def __post_init__(self) -> None:
        unknown = set(self.frames) - {entity.name for entity in ENTITIES}
        if unknown:
            raise ValueError(f"Unknown entities: {', '.join(sorted(unknown))}")

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        return (
            to_entity_records(entity, self.frames[entity.name])
            if entity.name in self.frames
            else None
        )


def to_entity_records(entity: Entity, df: DataFrame) -> DataFrame:
    """Conform a DataFrame with staging column names to the entity's record schema.

    Missing optional fields get their default and extra columns are ignored. A value that cannot
    be cast to its field's type makes the record invalid. If there is no `arrival` column, a hash
    of the field values is used instead, so that deduplication is deterministic.
    """
    input_types = dict(df.dtypes)
    missing = [name for name in entity.mandatory if name not in input_types]
    if missing:
        raise MissingFieldError(f"{entity.name} lacks {', '.join(missing)}")
    cast_exprs = {
        name: f"try_cast({name if name in input_types else _FIELD_DEFAULTS.get(name, 'NULL')} AS {dtype})"
        for name, dtype in entity.fields.items()
    }
    error_conditions = {
        name: f"{name} IS NOT NULL AND {cast_exprs[name]} IS NULL"
        for name, dtype in entity.fields.items()
        if input_types.get(name, dtype) != dtype
    }
    error_conditions.update(
        {name: f"{cast_exprs[name]} IS NULL" for name in entity.filled}
    )
    input_columns = ", ".join(name for name in entity.fields if name in input_types)
    return df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        (
            ARRIVAL_COLUMN
            if ARRIVAL_COLUMN in input_types
            else f"xxhash64({input_columns}) AS {ARRIVAL_COLUMN}"
        ),
        *_rejection_columns(error_conditions, to_json_sql(f"struct({input_columns})")),
    )


def parse_records(
    df: DataFrame,
    fields: Mapping[str, Column],
    required: Sequence[str],
    arrival: str,
    record: str,
) -> DataFrame:
    """Parse `fields` from raw rows, marking a record invalid if a `required` field is null.

    `arrival` and `record` are SQL expressions over the struct `raw`, which holds the input row.
    """
    # Wrap in a generator so downstream filters reuse the parsed values instead of parsing again.
    parsed_fields = F.inline(F.array(F.struct(*fields.values()))).alias(*fields)
    return df.select(F.expr("struct(*) AS raw"), parsed_fields).selectExpr(
        *fields,
        f"{arrival} AS {ARRIVAL_COLUMN}",
        *_rejection_columns({name: f"{name} IS NULL" for name in required}, record),
    )


def to_json_sql(struct_expr: str) -> str:
    """Build SQL that serializes a struct to JSON, including null fields."""
    return f"to_json({struct_expr}, map('ignoreNullFields', 'false'))"


def _rejection_columns(error_conditions: Mapping[str, str], record: str) -> list[str]:
    is_invalid = " OR ".join(
        f"({condition})" for condition in error_conditions.values()
    )
    reasons = ", ".join(
        f"if({condition}, '{name}: unreadable', NULL)"
        for name, condition in error_conditions.items()
    )
    return [
        f"if({is_invalid}, concat_ws('; ', {reasons}), NULL) AS reason",
        f"if({is_invalid}, {record}, NULL) AS record",
    ]
