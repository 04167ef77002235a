"""Opinion reports covering sentiment, channels and related sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_YEARS, Years, date_from_key, period_label
from starmart.functions.numbers import rounded_ratio
from starmart.functions.text import SENTIMENTS, sentiment
from starmart.operators.joins import as_of_join, look_up
from starmart.operators.ordering import top_k
from starmart.reports.sales import (
    filter_calendar_days,
    aggregate_sales_by,
    join_calendar,
)


def sentiment_summary(opinions: DataFrame) -> DataFrame:
    """Return the count, mean rating and percentage of valid opinions per sentiment.

    Unrated opinions are grouped under a null sentiment.
    """
    sentiment_totals = opinions.groupBy("sentimiento").agg(
        F.expr("count(*) AS total_opiniones"),
        F.expr("count(calificacion) AS n_rated"),
        F.expr("sum(calificacion) AS points"),
    )
    ranked_df = top_k(
        sentiment_totals,
        [F.desc("total_opiniones"), "sentimiento"],
        len(SENTIMENTS) + 1,
    )
    summary = ranked_df.selectExpr(
        "collect_list(struct(*)) AS rows", "sum(total_opiniones) AS n_all"
    )
    return summary.selectExpr("inline(sort_array(rows))", "n_all").select(
        "posicion",
        "sentimiento",
        "total_opiniones",
        rounded_ratio("points", "n_rated", 2).alias("calif_promedio"),
        rounded_ratio("100 * total_opiniones", "n_all", 1).alias("porcentaje"),
    )


def flat_opinions(
    opinions: DataFrame,
    products: DataFrame,
    channels: DataFrame,
    identifier: str = "id",
    days: DataFrame | Years = CALENDAR_YEARS,
) -> DataFrame:
    """Denormalize valid opinions with their product name, date and channel name.

    Customers are not joined, so anonymous opinions are retained.
    """
    joined_df = look_up(
        join_calendar(opinions, days), "fuente_id", channels, "nombre AS fuente"
    )
    return look_up(joined_df, "producto_id", products, "nombre AS producto").selectExpr(
        identifier,
        "producto",
        "fecha",
        "fuente",
        "calificacion",
        "sentimiento",
        "comentario",
    )


def deduplicate_feed(feed: DataFrame, *columns: str) -> DataFrame:
    """Select `opinion_no` and `columns`, dropping redelivered duplicates but keeping edits."""
    return feed.selectExpr("opinion_no", *columns).distinct()


def filter_rated_opinions(feed: DataFrame) -> DataFrame:
    return feed.filter("calificacion BETWEEN 1 AND 5")


def monthly_channel_summary(
    feed: DataFrame, channels: DataFrame, years: Years = CALENDAR_YEARS
) -> DataFrame:
    """Summarize the sentiment, rating and anonymity of rated opinions per channel and month."""
    opinions = deduplicate_feed(
        filter_calendar_days(filter_rated_opinions(feed), years),
        "fuente_id",
        "month",
        "calificacion",
        "cliente_id IS NULL AS is_anonymous",
    ).withColumn("sentimiento", sentiment("calificacion"))
    monthly_stats = opinions.groupBy("fuente_id", "month").agg(
        *(F.expr(f"count_if(sentimiento = '{name}') AS {name}") for name in SENTIMENTS),
        F.expr("count_if(is_anonymous) AS n_anonymous"),
        F.expr("avg(calificacion) AS mean_rating"),
        F.expr("count(*) AS n_opinions"),
    )
    return (
        look_up(monthly_stats, "fuente_id", channels, "nombre AS fuente")
        .withColumn("periodo", period_label("month"))
        .selectExpr(
            "fuente",
            "periodo",
            *SENTIMENTS,
            "n_anonymous",
            "mean_rating",
            "(positivo - negativo) / n_opinions AS net_sentiment",
        )
    )


def sales_and_ratings(
    products: DataFrame, sales: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return sales and rating metrics for every product, aggregating each fact before joining."""
    ratings = (
        deduplicate_feed(filter_rated_opinions(feed), "producto_id", "calificacion")
        .groupBy("producto_id")
        .agg(
            F.expr("count(*) AS n_opinions"),
            F.expr("avg(calificacion) AS mean_rating"),
            F.expr("count_if(calificacion < 3) / count(*) AS negative_share"),
        )
    )
    additive_measures = ("n_lines", "units", "revenue", "n_opinions")
    return (
        products.selectExpr("id AS producto_id", "nombre")
        .join(aggregate_sales_by(sales, "producto_id"), "producto_id", "left")
        .join(ratings, "producto_id", "left")
        .selectExpr(
            "producto_id",
            "nombre",
            *(f"coalesce({name}, 0) AS {name}" for name in additive_measures),
            "mean_rating",
            "negative_share",
        )
    )


def verified_purchases(
    feed: DataFrame, sales: DataFrame, years: Years = CALENDAR_YEARS
) -> DataFrame:
    """Match each opinion to its author's latest purchase of the product as of that day, if any."""
    join_keys = ["cliente_id", "producto_id"]
    day = date_from_key("fecha_id", years).alias("day")
    opinions = feed.select("opinion_no", *join_keys, day).distinct()
    purchases = sales.filter("cantidad > 0").select(*join_keys, day, "id", "id_pedido")
    return as_of_join(opinions, purchases, join_keys, "day", tie_break="id").selectExpr(
        "opinion_no",
        "event IS NOT NULL AS verified",
        "event.id AS sale_id",
        "event.id_pedido AS id_pedido",
        "datediff(day, event.day) AS days_after",
    )
