"""Test analytics on a small synthetic dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from starmart.analytics import baskets, customers, products
from starmart.quality import audits
from starmart.reports import rollups
from starmart.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    SALES_FACT,
    STAGED_LINES,
    STAGED_ORDERS,
)
from tests.support import create_table_df, rows

# Order ID, product ID, customer ID, date key, quantity, amount.
LINES = [
    (1, 1, 1, 20231230, 2, 20),
    (1, 2, 1, 20231230, 1, 5),
    (2, 1, 2, 20240105, 1, 8),
    (2, 2, 2, 20240105, 2, 12),
    (2, 3, 2, 20240105, 1, 30),
    (3, 1, 1, 20240210, 3, 30),
    (3, 2, 1, 20240210, 1, 5),
    (3, 3, 1, 20240210, 1, 40),
    (4, 1, 3, 20240401, 5, 50),
]


@pytest.fixture
def sales(spark):
    fact_rows = [
        (line_id, *line[:5], Decimal(line[5])) for line_id, line in enumerate(LINES)
    ]
    return create_table_df(spark, SALES_FACT, fact_rows)


@pytest.fixture
def catalogue(spark):
    product_rows = [
        (1, "Mesa", "Hogar", 10, 18),
        (2, "Vaso", "Hogar", 5, -4),
        (3, "Red", "hogar ", 35, None),
        (4, "Vela", None, 1, 7),
    ]
    return create_table_df(
        spark,
        DIM_PRODUCT,
        [(*row[:3], Decimal(row[3]), row[4]) for row in product_rows],
    )


def test_calendar_rollup(sales):
    rollup_df = (
        rollups.calendar_rollup(sales).filter("mes IS NULL").drop("mes", "fecha_id")
    )
    assert rows(rollup_df) == [
        ("quarter", 2023, 4, 2, 1, 1, 3, 25),
        ("quarter", 2024, 1, 6, 2, 2, 9, 125),
        ("quarter", 2024, 2, 1, 1, 1, 5, 50),
        ("total", None, None, 9, 4, 3, 17, 200),
        ("year", 2023, None, 2, 1, 1, 3, 25),
        ("year", 2024, None, 7, 3, 3, 14, 175),
    ]


def test_geography_rollup(spark, sales):
    locations = [(1, "Alba", "Norte"), (2, "Ría", "Norte"), (3, "Alba", None)]
    customers_df = create_table_df(
        spark,
        DIM_CUSTOMER,
        [(key, None, None, None, *location) for key, *location in locations],
    )
    assert rows(rollups.geography_rollup(sales, customers_df)) == [
        ("city", None, "Alba", 1, 1, 5, 50, 1.0),
        ("city", "Norte", "Alba", 1, 2, 8, 100, 2 / 3),
        ("city", "Norte", "Ría", 1, 1, 4, 50, 1 / 3),
        ("country", None, None, 1, 1, 5, 50, 0.25),
        ("country", "Norte", None, 2, 3, 12, 150, 0.75),
        ("total", None, None, 3, 4, 17, 200, None),
    ]


def test_rfm_scores(sales):
    assert rows(
        customers.compute_rfm_scores(customers.build_purchase_profiles(sales))
    ) == [
        (1, 51, 2, 100, 2, 4, 4),
        (2, 87, 1, 50, 1, 1, 1),
        (3, 0, 1, 50, 4, 1, 1),
    ]


def test_cohort_retention(sales):
    assert rows(customers.compute_cohort_retention(sales)) == [
        ("2023-12", 0, 1, 1, 1.0, 25),
        ("2023-12", 2, 1, 1, 1.0, 75),
        ("2024-01", 0, 1, 1, 1.0, 50),
        ("2024-04", 0, 1, 1, 1.0, 50),
    ]
    single_cohort_df = sales.replace(20240105, 20231201, "fecha_id").filter(
        "cliente_id < 3"
    )
    assert rows(customers.compute_cohort_retention(single_cohort_df)) == [
        ("2023-12", 0, 2, 2, 1.0, 75),
        ("2023-12", 2, 1, 2, 0.5, 75),
    ]


def test_stock_cover(catalogue, sales):
    assert rows(products.days_of_cover(catalogue, sales)) == [
        (1, 18, 9, date(2024, 4, 1), 180.0),
        (2, -4, 3, date(2024, 2, 10), 0.0),
        (3, None, 2, date(2024, 2, 10), None),
        (4, 7, 0, None, None),
    ]


def test_frequent_itemsets(sales):
    assert rows(baskets.find_frequent_itemsets(sales, min_orders=2)) == [
        ("1,2", 2, 3, 0.75),
        ("1,2,3", 3, 2, 0.5),
        ("1,3", 2, 2, 0.5),
        ("2,3", 2, 2, 0.5),
    ]
    assert rows(baskets.find_frequent_itemsets(sales, 1, Fraction(3, 5))) == [
        ("1,2", 2, 3, 0.75)
    ]


def test_amounts_against_list_prices(sales, catalogue):
    assert rows(audits.compare_amounts_to_list_price(sales, catalogue)) == [
        (1, 4, 1, 0, 108, 110, -2),
        (2, 3, 0, 1, 22, 20, 2),
        (3, 2, 1, 1, 70, 70, 0),
    ]


def test_spelling_variants(catalogue):
    assert rows(audits.find_spelling_variants(catalogue, "categoria")) == [
        ("categoria", "hogar ", "Hogar", 1)
    ]


def test_reconciliation_and_unmatched_order_audits(spark, sales):
    staged_rows = [(2, 1, 1, 8), (2, 2, 2, 13), (2, 4, 1, 1), (9, 1, 3, 6)]
    lines_df = create_table_df(
        spark, STAGED_LINES, [(*line[:3], Decimal(line[3])) for line in staged_rows]
    )
    assert rows(audits.reconcile(sales, lines_df)) == [
        (2, 2, "different", 2, 2, 12, 13),
        (2, 3, "missing_in_source", 1, None, 30, None),
        (2, 4, "missing_in_fact", None, 1, None, 1),
    ]
    assert rows(
        audits.find_unmatched_orders(
            create_table_df(spark, STAGED_ORDERS, [(2,), (5,)]), lines_df
        )
    ) == [
        (5, "order_without_lines", 0, 0, 0),
        (9, "lines_without_order", 1, 3, 6),
    ]
