"""Test that models beat their baselines on held-out data and handle edge cases correctly.

The review comments used in these tests are synthetic.
"""

import random
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from starmart.analytics.sql import BUYING_PROFILES
from starmart.models import queries, sentiment, tastes
from starmart.models.topics import extract_complaint_themes
from starmart.session import create_small_df
from starmart.storage.folder import read_table
from starmart.tables import DIM_PRODUCT, OPINION_FEED, SALES_FACT
from tests.support import (
    assert_matches_sql,
    column,
    run_duckdb_query,
    create_table_df,
    rows,
)

CUT_OFF = datetime(2026, 1, 1)


def make_feed(spark, *opinions):
    """Build a feed from (product, rating, comment, year received) tuples, duplicating the first row."""
    feed_rows = [
        (
            opinion_no,
            None,
            product,
            None,
            None,
            1,
            rating,
            comment,
            datetime(year, 1, 1),
        )
        for opinion_no, (product, rating, comment, year) in enumerate(opinions)
    ]
    return create_table_df(spark, OPINION_FEED, feed_rows + feed_rows[:1])


def test_sentiment_classifier_beats_majority_class_baseline_on_test_set(
    spark, larger_shop
):
    predictions_pdf = queries.comment_sentiment_classifier(
        spark, larger_shop
    ).toPandas()
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf.subset == name] for name in ("train", "test")
    )
    baseline_accuracy = (test_pdf.sentimiento == train_pdf.sentimiento.mode()[0]).mean()
    assert predictions_pdf.opinion_no.is_unique and len(test_pdf) >= 100
    assert (
        test_pdf.sentimiento == test_pdf.predicted
    ).mean() >= baseline_accuracy + 0.15


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, larger_shop
):
    segments_df = queries.customer_segments(spark, larger_shop)
    assert_matches_sql(segments_df.drop("segment"), BUYING_PROFILES, larger_shop)
    segments_pdf = segments_df.toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "n_orders", "revenue"]].clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments_pdf.segment.to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (features**2).sum()
    )


def purchases_by_period(data_dir):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    sql = (
        "SELECT cliente_id, producto_id, fecha_id FROM hechos_ventas WHERE cantidad > 0"
    )
    for customer, product, date_key in run_duckdb_query(sql, data_dir)[1]:
        (train_purchases if date_key < 20260101 else test_purchases)[customer].add(
            product
        )
    return train_purchases, test_purchases


def most_popular_new_products(purchases_by_customer):
    buyer_counts = Counter(
        product for purchased in purchases_by_customer.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    return {
        customer: [p for p in ranking if p not in purchased][:10]
        for customer, purchased in purchases_by_customer.items()
    }


def collect_validated_suggestions(recommendations_df, purchases_by_customer):
    """Return each customer's recommended products in rank order.

    Assert that every list is complete, contains only distinct products the customer has not
    purchased, and has finite scores in descending order.
    """
    recommendations = defaultdict(list)
    for customer, *entry in rows(
        recommendations_df, "cliente_id", "posicion", "producto_id", "score"
    ):
        recommendations[customer].append(entry)
    for customer, popular in most_popular_new_products(purchases_by_customer).items():
        entries = recommendations[customer]
        assert [rank for rank, _, _ in entries] == list(range(1, len(popular) + 1))
        assert len(
            {product for _, product, _ in entries} - purchases_by_customer[customer]
        ) == len(popular)
        scores = [score for _, _, score in entries]
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {
        customer: [product for _, product, _ in entries]
        for customer, entries in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, larger_shop):
    train_purchases, test_purchases = purchases_by_period(larger_shop)

    def count_hits(recommendations):
        return sum(
            not test_purchases[customer].isdisjoint(products)
            for customer, products in recommendations.items()
        )

    recommended = collect_validated_suggestions(
        queries.product_recommendations(spark, larger_shop), train_purchases
    )
    assert recommended.keys() == train_purchases.keys()
    assert count_hits(recommended) > count_hits(
        most_popular_new_products(train_purchases)
    )


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each of the session's shuffle files on disk."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = (
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).rglob("*.data")
    )
    sizes = {}
    for file in files:
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def test_preference_clusters_are_independent_of_partitioning(spark, monkeypatch):
    rng = random.Random(0)
    lines = [(rng.randrange(60), rng.randrange(40)) for _ in range(400)]
    lines += [(None, 1), (None, 99), (1, None), (2, None), (99, None)]
    purchases_df = create_small_df(
        spark, lines, "cliente_id bigint, producto_id bigint"
    )
    assignments, product_shares = map(
        rows, tastes.fit_preference_clusters(purchases_df, 3, 3)
    )
    assert [customer for customer, _ in assignments] == list(range(60))
    assert [product for product, _ in product_shares] == [None, *range(40)]

    for name, size in {
        "BLOCK_BYTES": 500,
        "SHELF_PURCHASES": 50,
        "PARCEL_CUSTOMERS": 2,
    }.items():
        monkeypatch.setattr(tastes, name, size)
    rerun_assignments, rerun_product_shares = map(
        rows, tastes.fit_preference_clusters(purchases_df, 3, 3)
    )
    assert rerun_assignments == assignments
    assert rerun_product_shares == [
        (product, pytest.approx(shares)) for product, shares in product_shares
    ]


def test_forecast_beats_prior_year_monthly_average(spark, larger_shop):
    sql = """SELECT categoria, sum(cantidad) / 12 FROM hechos_ventas
             JOIN dim_producto p ON p.id = producto_id
             WHERE fecha_id // 10000 = 2025 GROUP BY ALL"""
    baseline = dict(run_duckdb_query(sql, larger_shop)[1])
    forecast = rows(queries.category_demand_forecast(spark, larger_shop))
    assert sum(abs(predicted - actual) for _, _, actual, predicted in forecast) < sum(
        abs(baseline.get(category, 0) - actual) for category, _, actual, _ in forecast
    )


def test_complaints_are_grouped_by_subject_and_fault_per_category(spark):
    feed_df = make_feed(
        spark,
        *[(1, 1, "El montaje no va.", 2025)] * 2,
        *[(2, 2, "EL REPARTO NO VA", 2025)] * 2,
        *[(1, 1, "Llegó roto.", 2025)] * 2,
        (1, 1, "El color es bonito! Y llegó roto. Llegó roto.", 2025),
        *[(1, 5, "El montaje va bien. El reparto va bien. El color es bonito", 2025)]
        * 5,
    )
    products_df = create_table_df(
        spark, DIM_PRODUCT, [(1, "Vaso", "Cocina"), (2, "Mesa", None)]
    )
    assert rows(extract_complaint_themes(feed_df, products_df)) == [
        ("fault", "llego roto", "", "Llegó roto", "Cocina", 3, 0.6),
        ("fault", "no va", "montaje, reparto", "El montaje no va", None, 2, 1.0),
        ("fault", "no va", "montaje, reparto", "El montaje no va", "Cocina", 2, 0.4),
        ("subject", "montaje", "no va", "El montaje no va", "Cocina", 2, 0.4),
        ("subject", "reparto", "no va", "EL REPARTO NO VA", None, 2, 1.0),
    ]
    assert extract_complaint_themes(
        feed_df.where("calificacion = 5"), products_df
    ).isEmpty()


def test_finds_rare_theme_among_thousands_of_more_frequent_themes(spark):
    common_opinions = [(1, 1, f"fallo{n}", 2025) for n in range(2_100)] * 4
    rare_opinion = 1, 1, "La verdad, la tapa chirría", 2025
    feed_df = make_feed(
        spark, *common_opinions, *[rare_opinion] * 3, (1, 5, "La verdad, la tapa", 2025)
    )
    themes_df = extract_complaint_themes(
        feed_df, create_table_df(spark, DIM_PRODUCT, [(1, "Vaso")])
    )
    assert rows(themes_df.where("n_comments = 3"), "kind", "theme") == [
        ("fault", "la tapa chirria"),
        ("subject", "tapa"),
    ]
