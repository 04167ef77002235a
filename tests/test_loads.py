"""Test load guarantees: source precedence, abort conditions and data preserved after a failure."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from math import sqrt

import pytest

from starmart.functions.dates import Years
from starmart.plans import queries
from starmart.plans.dimensions import fill_calendar, seed_channels
from starmart.plans.etl import RunFailed, reload_facts, run_etl
from starmart.plans.opinion_sample import SAMPLE_COMMENTS
from starmart.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    OPINION_FEED,
    SALES_FACT,
)
from tests.support import column, source

TEN = Decimal(10)
OLD_TIMESTAMP = datetime(2020, 1, 1)
OLD_SALE = (50, 9, 2, 1, 20200101, 1, TEN, OLD_TIMESTAMP)


def shop(spark, tag="csv", **overrides):
    """Build a source with one product, one customer and a cancelled order with two lines for that product."""
    default_entities = {
        "productos": [(1, "Mesa", "Hogar", TEN, 3)],
        "clientes": [(1, "Ana Sol", None, None, None, None)],
        "pedidos": [(10, 1, "2024-01-05", "Cancelled")],
        "detalles": [(10, 1, 2, TEN), (10, 1, 5, TEN)],
    }
    entities = {
        name: records
        for name, records in (default_entities | overrides).items()
        if records is not None
    }
    return source(spark, tag, **entities)


def test_sampled_opinions_are_valid_uniform_and_deterministic(
    spark, configure, sample_shop
):
    sample_pdf = (
        queries.opinion_fact_sample(spark, sample_shop).toPandas().sort_values("id")
    )
    product_ids, customer_ids = (
        column(spark.read.parquet(f"{sample_shop}/{table.name}.parquet"), "id")
        for table in (DIM_PRODUCT, DIM_CUSTOMER)
    )

    def is_within_five_sigma(count, probability):
        return abs(count - 800 * probability) <= 5 * sqrt(
            800 * probability * (1 - probability)
        )

    assert list(sample_pdf.id_externo) == [f"EXT-{n:05d}" for n in range(1, 801)]
    assert sample_pdf.producto_id.isin(product_ids).all()
    assert sample_pdf.cliente_id.dropna().isin(customer_ids).all()
    years = sample_pdf.fecha_id // 10000
    for values, n_choices in [
        (sample_pdf.calificacion, 5),
        (years, 5),
        (sample_pdf.fuente_id, 7),
    ]:
        counts = values.value_counts()
        assert len(counts) == n_choices and all(
            is_within_five_sigma(n, 1 / n_choices) for n in counts
        )
    assert is_within_five_sigma(sample_pdf.cliente_id.isna().sum(), 0.05)
    assert is_within_five_sigma(
        sample_pdf.producto_id.isin(product_ids[: len(product_ids) // 2]).sum(), 0.5
    )
    assert all(
        row.comentario in SAMPLE_COMMENTS[row.sentimiento]
        for row in sample_pdf.itertuples()
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rerun_pdf = (
        queries.opinion_fact_sample(spark, sample_shop).toPandas().sort_values("id")
    )
    assert rerun_pdf.reset_index(drop=True).equals(sample_pdf.reset_index(drop=True))
