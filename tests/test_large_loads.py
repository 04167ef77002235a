"""Test the code paths used by large loads: bucketing, orphan keys and ID ranges."""

import re
from dataclasses import replace

import pytest

from starmart.operators import joins
from starmart.operators.constraints import foreign_key, narrowed, not_null, validate
from starmart.operators.ordering import KeyRanges
from starmart.plans.etl import run_etl
from starmart.session import create_small_df
from starmart.sources.base import DataFrameSource
from starmart.tables import SALES_FACT
from tests.support import LENIENT, column, get_final_plan, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SMALL_TASK_OPTIONS = replace(LENIENT, rows_per_task=100)


def shop(spark, order_id_expr="id % 500"):
    """Build a source with 3,000 order lines; customer 9 and product IDs >= 2,900 are orphan keys."""
    entity_dfs = {
        "productos": spark.range(2_900).selectExpr("id", "'Mesa' AS nombre"),
        "clientes": spark.range(9).selectExpr("id", "'Ana' AS nombre_completo"),
        "pedidos": spark.range(480).selectExpr(
            "id AS id_pedido", "id % 10 AS id_cliente", "'2024-01-05' AS fecha"
        ),
        "detalles": spark.range(3_000).selectExpr(
            f"{order_id_expr} AS id_pedido",
            "id AS id_producto",
            "1 cantidad",
            "1 monto_total",
        ),
    }
    return DataFrameSource("db", entity_dfs)


def test_key_ranges_split_skewed_key_and_number_rows_by_any_orderable_type(spark):
    keys = [
        (None if n == 1 else 5 if n % 2 else n * 10**15, f"'é\\{n}")
        for n in range(-400, 400)
    ]
    df = create_small_df(spark, keys, "a bigint, b string").selectExpr(
        "a", "struct(b) AS b"
    )
    ranges = KeyRanges.cut(df, ["a", "b"], rows_per_task=10)
    range_sizes = dict(
        df.selectExpr(f"{ranges.sql} AS number").groupBy("number").count().collect()
    )
    assert len(range_sizes) == 4 and max(range_sizes.values()) < 300
    expected = [
        (row_number, *key) for row_number, key in enumerate(rows(df, "a", "b.b"), 11)
    ]
    assert (
        rows(ranges.number(df.repartition(3), range_sizes, "id", 10), "id", "a", "b.b")
        == expected
    )


@pytest.mark.parametrize(
    "listed, broadcast, joined",
    [(100, 100, []), (3, 100, ["BroadcastHashJoin"]), (3, 3, ["SortMergeJoin"])],
)
def test_orphan_key_validation_is_consistent_across_join_strategies(
    spark, monkeypatch, listed, broadcast, joined
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast)
    product_ids = [None, -(2**63), 2**63 - 1, *range(30), *range(30)]
    lines_df = create_small_df(
        spark, list(enumerate(product_ids)), "n int, product bigint"
    )
    rules = [not_null("product"), foreign_key("product", spark.range(20))]
    validated_df = validate(lines_df, [narrowed(rule, lines_df) for rule in rules])
    assert rows(validated_df) == rows(validate(lines_df, rules))
    assert re.findall(r"\w+Join", get_final_plan(validated_df)) == joined
