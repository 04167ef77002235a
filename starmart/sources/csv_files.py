"""Source for the shop's four CSV exports, read directly or from raw cells landed as Parquet."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import parse_integer, parse_money
from starmart.functions.text import full_name
from starmart.session import run_concurrently
from starmart.sources.base import (
    CUSTOMERS,
    ENTITIES,
    EXTERNAL_NAMES,
    LINES,
    ORDERS,
    PRODUCTS,
    Entity,
    MissingFieldError,
    Source,
    to_json_sql,
    parse_records,
)
from starmart.sources.csv_records import CsvExport, open_export, read_records
from starmart.tables import (
    RAW_CSV_CUSTOMERS,
    RAW_CSV_LINES,
    RAW_CSV_ORDERS,
    RAW_CSV_PRODUCTS,
)

log = logging.getLogger(__name__)

RAW_CSV_TABLES = {
    PRODUCTS: RAW_CSV_PRODUCTS,
    CUSTOMERS: RAW_CSV_CUSTOMERS,
    ORDERS: RAW_CSV_ORDERS,
    LINES: RAW_CSV_LINES,
}

# Default export file name for each entity.
FILE_NAMES = {
    "productos": "products.csv",
    "clientes": "customers.csv",
    "pedidos": "orders.csv",
    "detalles": "order_details.csv",
}


@dataclass
class CsvSource(Source):
    """A directory of UTF-8 CSV exports with header rows.

    Columns are matched by exact header name, in any order. If a file or an expected column is
    missing, the source does not provide that entity.

    Attributes:
        folder: Directory containing the exports.
        files: File name overrides, keyed by entity name. A name may also refer to a directory of
            part files with identical headers; the parts are ordered by file name.
        position_header: Name of the sequence number column, if the exports have one. Otherwise
            records are numbered in file order.
    """

    folder: str
    files: Mapping[str, str] = field(default_factory=dict)
    position_header: str | None = None
    tag: str = "csv"

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        cells = self.cells(spark, entity)
        return None if cells is None else parse_cells(entity, cells)

    def require_columns(self, spark: SparkSession) -> None:
        checks = [partial(self.lacking_columns, spark, entity) for entity in ENTITIES]
        for entity, missing in zip(ENTITIES, run_concurrently(spark, checks)):
            if missing:
                raise MissingFieldError(
                    f"{self._path(entity)} lacks {', '.join(missing)}"
                )

    def lacking_columns(self, spark: SparkSession, entity: Entity) -> list[str] | None:
        """Return the columns missing from the header, or None if the export does not exist."""
        export = self._open(spark, entity)
        return export and self._lacking(entity, export)

    def cells(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        """Read an export's cells as string columns, with each record's position in `line_no`."""
        export = self._open(spark, entity)
        if export is None or self._lacking(entity, export):
            return None
        records = read_records(spark, export, numbered=not self.position_header)
        header_index = {header: index for index, header in enumerate(export.header)}
        column_exprs = [
            f"get(cells, {header_index[h]}) AS {name}"
            for name, h in self._titles(entity).items()
        ]
        if self.position_header:
            return records.selectExpr(*column_exprs).withColumn(
                "line_no", parse_integer("line_no")
            )
        return records.selectExpr("record_no AS line_no", *column_exprs)

    def _path(self, entity: Entity) -> str:
        return f"{self.folder}/{self.files.get(entity.name, FILE_NAMES[entity.name])}"

    def _open(self, spark: SparkSession, entity: Entity) -> CsvExport | None:
        export = open_export(spark, self._path(entity))
        if export is None:
            log.warning("%s is missing", self._path(entity))
        return export

    def _lacking(self, entity: Entity, export: CsvExport) -> list[str]:
        missing = [
            header
            for header in self._titles(entity).values()
            if header not in export.header
        ]
        if missing:
            log.warning("%s has no column %s", export.path, ", ".join(missing))
        return missing

    def _titles(self, entity: Entity) -> dict[str, str]:
        headers = {
            name: EXTERNAL_NAMES[name] for name in RAW_CSV_TABLES[entity].columns[1:]
        }
        return (
            headers | {"line_no": self.position_header}
            if self.position_header
            else headers
        )


def parse_cells(entity: Entity, cells: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of raw cells into records.

    Null strings become ''. A missing or unparseable number makes the record invalid.
    """
    input_types = dict(cells.dtypes)

    def to_integer(column: str) -> Column:
        return (
            parse_integer(column) if input_types[column] == "string" else F.expr(column)
        )

    def null_to_empty(column: str) -> Column:
        return F.expr(f"coalesce({column}, '')")

    if entity is PRODUCTS:
        fields = {
            "id": to_integer("product_id"),
            "nombre": null_to_empty("product_name"),
            "categoria": null_to_empty("category"),
            "precio": parse_money("price"),
            "stock": to_integer("stock"),
        }
    elif entity is CUSTOMERS:
        fields = {
            "id": to_integer("customer_id"),
            "nombre_completo": full_name("first_name", "last_name"),
            "email": null_to_empty("email"),
            "telefono": null_to_empty("phone"),
            "ciudad": null_to_empty("city"),
            "pais": null_to_empty("country"),
        }
    elif entity is ORDERS:
        fields = {
            "id_pedido": to_integer("order_id"),
            "id_cliente": to_integer("customer_id"),
            "fecha": null_to_empty("order_date"),
            "estado": null_to_empty("status"),
        }
    else:
        fields = {
            "id_pedido": to_integer("order_id"),
            "id_producto": to_integer("product_id"),
            "cantidad": to_integer("quantity"),
            "monto_total": parse_money("total_price"),
        }
    numeric_fields = [
        name for name, dtype in entity.fields.items() if dtype != "string"
    ]
    return parse_records(
        cells, fields, numeric_fields, "raw.line_no", to_json_sql("raw")
    )
