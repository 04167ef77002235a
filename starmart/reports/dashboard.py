"""Sales dashboard data: four KPI cards and four chart series in one long-format table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import money_label, whole_label
from starmart.operators.joins import look_up
from starmart.operators.merge import union_all
from starmart.reports import sales as reports
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize, temporary_copies
from starmart.storage.warehouse import Snapshot, Warehouse
from starmart.tables import DIM_CUSTOMER, DIM_PRODUCT, SALES_FACT, Table

DASHBOARD = Table(
    "dashboard",
    "panel string, posicion int, etiqueta string, valor double, texto string",
    ("panel", "posicion"),
)

_GRAINS = ("producto_id", "cliente_id", "fecha_id", "order_block")


@temporary_copies()
def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Build the dashboard from a single snapshot, write it and return the stored table."""
    panels = dashboard(warehouse.snapshot())
    with warehouse.transaction() as transaction:
        transaction.replace(DASHBOARD, panels)
    return warehouse.read(DASHBOARD)


def dashboard(snapshot: Snapshot) -> DataFrame:
    """Return one row per card or bar, with its panel, position, label, value and display text."""
    totals = _totals(snapshot.read(SALES_FACT))

    def get_totals_by(key: str) -> DataFrame:
        return totals.filter(f"grain = {_GRAINS.index(key)}").withColumnRenamed(
            "key", key
        )

    lookup_args = snapshot.read(DIM_PRODUCT), "nombre", "categoria"
    product_totals = look_up(get_totals_by("producto_id"), "producto_id", *lookup_args)
    countries = reports.rank_countries(
        get_totals_by("cliente_id"), snapshot.read(DIM_CUSTOMER)
    )
    daily_totals = get_totals_by("fecha_id").selectExpr(
        "fecha_id", "units AS cantidad", "revenue AS monto_total"
    )
    kpis = totals.selectExpr(
        "coalesce(sum(bit_count(orders)), 0) AS total_pedidos",
        "sum(units) FILTER (WHERE grain = 0) AS total_cantidad",
        "sum(revenue) AS total_monto",
    )

    def build_category_panel() -> DataFrame:
        return _build_panel_series(
            "categoria", reports.category_revenue(product_totals), "categoria", "total"
        )

    def build_other_panels() -> DataFrame:
        panels = [
            _build_kpi_cards(reports.with_kpi_ratios(kpis)),
            _build_panel_series(
                "mes", reports.monthly_units(daily_totals), "etiqueta", "cant"
            ),
            _build_panel_series("pais", countries, "pais", "cant"),
            _build_panel_series(
                "producto", reports.top_product_names(product_totals), "nombre", "cant"
            ),
        ]
        return materialize(union_all(panels), "panels")

    return union_all(
        run_concurrently(snapshot.spark, [build_other_panels, build_category_panel])
    )


def _totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by `key` at each of the `_GRAINS` in one scan and materialize the result.

    Each grain has only the measures its panels need. `orders` is a bitmap in which bit n
    represents order id 64 * key + n.
    """
    stack_expr = """stack(4, 0, producto_id, cantidad, monto_total, NULL,
                         1, cliente_id, cantidad, NULL, NULL,
                         2, bigint(fecha_id), cantidad, NULL, NULL,
                         3, id_pedido >> 6, NULL, NULL, shiftleft(1L, int(id_pedido & 63)))"""
    agg_exprs = (
        "sum(units) AS units",
        "sum(revenue) AS revenue",
        "bit_or(orders) AS orders",
    )
    stacked_df = sales.selectExpr(
        f"{stack_expr} AS (grain, key, units, revenue, orders)"
    )
    return materialize(
        stacked_df.groupBy("grain", "key").agg(*map(F.expr, agg_exprs)), "totals"
    )


def _build_kpi_cards(kpis: DataFrame) -> DataFrame:
    cards = {
        "pedidos": ("total_pedidos", whole_label("total_pedidos")),
        "cantidad": ("total_cantidad", whole_label("total_cantidad")),
        "millones": ("monto_millones", money_label("monto_millones", unit="M")),
        "ticket": ("ticket_promedio", money_label("ticket_promedio")),
    }
    stack_args = ", ".join(
        f"{position}, '{name}', double({value_column}), {name}"
        for position, (name, (value_column, _)) in enumerate(cards.items(), start=1)
    )
    return kpis.withColumns(
        {name: text for name, (_, text) in cards.items()}
    ).selectExpr(
        "'kpi' AS panel",
        f"stack({len(cards)}, {stack_args}) AS (posicion, etiqueta, valor, texto)",
    )


def _build_panel_series(
    panel: str, ranked_df: DataFrame, label_column: str, value_column: str
) -> DataFrame:
    return ranked_df.withColumn("texto", whole_label(value_column)).selectExpr(
        f"'{panel}' AS panel",
        "posicion",
        f"{label_column} AS etiqueta",
        f"double({value_column}) valor",
        "texto",
    )
