"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starmart.analytics import queries, sketches
from starmart.reports.sql import DATED_SALES
from starmart.tables import DIM_CUSTOMER, SALES_FACT
from tests.support import run_duckdb_query, create_table_df, rows

EXACT_BUYERS = f"""
SELECT pais, span, count(*), count(DISTINCT id_pedido), count(DISTINCT cliente_id)
FROM (SELECT *, unnest([periodo, anio::VARCHAR, 'all']) AS span FROM ({DATED_SALES}))
JOIN dim_cliente c ON c.id = cliente_id GROUP BY ALL
"""

SORTED_TICKETS = """
SELECT pais, list(ticket ORDER BY ticket)
FROM (SELECT pais, id_pedido, sum(monto_total)::DOUBLE AS ticket
      FROM hechos_ventas JOIN dim_cliente c ON c.id = cliente_id GROUP BY ALL) GROUP BY pais
"""


@pytest.fixture(params=["larger_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_are_within_five_percent(spark, shop):
    exact = {row[:2]: row[2:] for row in run_duckdb_query(EXACT_BUYERS, shop)[1]}
    estimated = {
        row[:2]: row[2:] for row in rows(queries.approx_distinct_buyers(spark, shop))
    }
    assert estimated.keys() == exact.keys()
    for group_key, (n_lines, *distinct_counts) in estimated.items():
        assert n_lines == exact[group_key][0]
        assert distinct_counts == pytest.approx(exact[group_key][1:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_order_totals_within_rank_tolerance(spark, shop):
    order_totals = dict(run_duckdb_query(SORTED_TICKETS, shop)[1])
    estimated = rows(queries.approx_ticket_quantiles(spark, shop))
    assert {row[0]: row[1] for row in estimated} == {
        k: len(v) for k, v in order_totals.items()
    }
    for country, n_orders, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(order_totals[country], value) + 1
            max_rank = bisect_right(order_totals[country], value)
            tolerance = 0.005 * n_orders + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_orders
                <= max_rank + tolerance
            )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    # Per 1,000 lines, product -1 appears 300 times, product -2 five times and product -3 three times.
    sales_df = spark.range(400_000, numPartitions=5).selectExpr(
        """CASE WHEN id % 1000 < 300 THEN -1 WHEN id % 1000 < 305 THEN -2
                WHEN id % 1000 < 308 THEN -3 ELSE id END AS producto_id"""
    )
    best_sellers = rows(sketches.estimate_best_sellers(sales_df))
    assert [(product, total) for product, _, total in best_sellers] == [
        (-2, 400_000),
        (-1, 400_000),
    ]
    assert [n_lines for _, n_lines, _ in best_sellers] == pytest.approx(
        [2_000, 120_000], abs=400
    )


def test_empty_fact_table_has_no_best_sellers(spark):
    assert (
        rows(sketches.estimate_best_sellers(create_table_df(spark, SALES_FACT, [])))
        == []
    )
