"""Post-load previews and summaries, formatted as one row of display text per cell."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.labels import format_cell
from starmart.operators.merge import union_all
from starmart.operators.ordering import top_k
from starmart.plans.dimensions import read_calendar
from starmart.reports.opinions import flat_opinions, sentiment_summary
from starmart.reports.sales import flat_sales, top_products
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Snapshot, Transaction, Warehouse
from starmart.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    OPINION_FACT,
    SALES_FACT,
    STAGED_PRODUCTS,
    Table,
)

log = logging.getLogger(__name__)

Report = Callable[[Snapshot], DataFrame]


def preview(table: Table, n_rows: int, columns: str) -> Report:
    """Build a report of a table's first `n_rows` rows by id. `columns` is space-separated."""
    return lambda star: top_k(
        star.read(table).selectExpr(*columns.split()), ["id"], n_rows
    )


def build_joined_preview(
    denormalize: Callable[..., DataFrame], n_rows: int, *tables: Table
) -> Report:
    """Build a report of the first `n_rows` rows by id of a fact table joined to its dimensions.

    Nearly all fact rows match their dimensions, so `denormalize` runs on the lowest ids first.
    The full fact table is joined only if that returns too few rows.
    """

    def build_report(star: Snapshot) -> DataFrame:
        fact, *dimensions = map(star.read, tables)
        calendar = read_calendar(star)
        candidates_df = fact.orderBy("id").limit(100 * n_rows)
        joined_df = materialize(
            denormalize(candidates_df, *dimensions, days=calendar), "preview"
        )
        if joined_df.count() < n_rows:
            joined_df = denormalize(fact, *dimensions, days=calendar)
        return top_k(joined_df, ["id"], n_rows).drop("id")

    return build_report


def _top_products_report(star: Snapshot) -> DataFrame:
    return top_products(star.read(SALES_FACT), star.read(DIM_PRODUCT)).drop(
        "producto_id"
    )


_SALES_COLUMNS = "id id_pedido producto_id cliente_id fecha_id cantidad monto_total"

DIMENSION_REPORTS: Mapping[str, Report] = {
    "staging_productos": preview(
        STAGED_PRODUCTS, 12, "id nombre categoria precio stock fuente"
    ),
    "dim_fecha": preview(
        DIM_DATE, 10, "id fecha anio mes trimestre nombre_mes nombre_dia"
    ),
    "dim_producto": preview(DIM_PRODUCT, 12, "id nombre categoria precio stock"),
    "dim_cliente": preview(DIM_CUSTOMER, 12, "id nombre_completo email ciudad pais"),
    "hechos_ventas": preview(SALES_FACT, 12, _SALES_COLUMNS),
}

FACT_REPORTS: Mapping[str, Report] = {
    "hechos_ventas": preview(SALES_FACT, 14, _SALES_COLUMNS),
    "hechos_ventas_join": build_joined_preview(
        flat_sales, 12, SALES_FACT, DIM_PRODUCT, DIM_CUSTOMER
    ),
    "hechos_opiniones": preview(
        OPINION_FACT,
        14,
        "id producto_id cliente_id fecha_id fuente_id calificacion sentimiento id_externo",
    ),
    "hechos_opiniones_join": build_joined_preview(
        flat_opinions, 12, OPINION_FACT, DIM_PRODUCT, DIM_CHANNEL
    ),
    "dim_fuente": preview(DIM_CHANNEL, 14, "id nombre descripcion"),
    "resumen_sentimientos": lambda star: sentiment_summary(star.read(OPINION_FACT)),
    "resumen_ventas_producto": _top_products_report,
}


def publish_reports(
    warehouse: Warehouse, group: str, reports: Mapping[str, Report]
) -> DataFrame:
    """Write each report to the table `report_<group>_<name>` and return the union of their cells.

    If a report fails, the error is logged and its table is left empty; the others still run.
    """
    snapshot = warehouse.snapshot()
    ddl = "reporte string, posicion int, columna string, texto string"
    tables = {name: Table(f"report_{group}_{name}", ddl) for name in reports}

    def write_report(transaction: Transaction, name: str) -> None:
        try:
            transaction.replace(
                tables[name], to_display_cells(name, reports[name](snapshot))
            )
        except Exception:
            log.exception("Report %s failed", name)
            transaction.truncate(tables[name])

    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            [partial(write_report, transaction, name) for name in reports],
        )
    return union_all(map(warehouse.snapshot().read, tables.values()))


def to_display_cells(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report into one row of display text per cell. Requires a `posicion` column."""
    display_columns = [column for column in report.columns if column != "posicion"]
    stack_args = ", ".join(f"'{column}', {column}" for column in display_columns)
    return report.withColumns(
        {column: format_cell(column) for column in display_columns}
    ).selectExpr(
        f"'{name}' AS reporte",
        "posicion",
        f"stack({len(display_columns)}, {stack_args}) AS (columna, texto)",
    )
