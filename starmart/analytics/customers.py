"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_YEARS, Years, date_from_key, period_label
from starmart.operators.components import connected_components, link_by_shared_value
from starmart.operators.joins import splittable_join
from starmart.operators.ordering import running_sum
from starmart.reports.sales import filter_calendar_days, aggregate_sales_by
from starmart.storage.scratch import materialize

# The expression ranked for each score, signed so that higher is better.
_RFM_SCORE_INPUTS = {
    "r_score": "-recency_days",
    "f_score": "n_orders",
    "m_score": "revenue",
}
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_purchase_profiles(
    sales: DataFrame, years: Years = CALENDAR_YEARS
) -> DataFrame:
    """Return each buyer's order count, revenue and recency in days as of the latest overall sale."""
    buyers = materialize(
        filter_calendar_days(sales, years)
        .groupBy("cliente_id")
        .agg(
            F.expr("max(fecha_id) AS last_key"),
            F.expr("count(DISTINCT id_pedido) AS n_orders"),
            F.expr("sum(monto_total) AS revenue"),
        )
        .withColumn("last_day", date_from_key("last_key", years)),
        "buyers",
    )
    recency = F.datediff(buyers.agg(F.max("last_day")).scalar(), "last_day")
    return buyers.select(
        "cliente_id", recency.alias("recency_days"), "n_orders", "revenue"
    )


def compute_rfm_scores(profiles: DataFrame, n_bins: int = 5) -> DataFrame:
    """Score recency, frequency and revenue by the exact share of buyers ranked strictly lower.

    A distributed running count finds the few thresholds at which a score increases. Each value is
    then compared with those thresholds, so ties always get the same score.
    """
    measures = ", ".join(
        f"'{name}', ({expr})::decimal(28,4)" for name, expr in _RFM_SCORE_INPUTS.items()
    )
    value_counts = (
        profiles.selectExpr(
            f"stack({len(_RFM_SCORE_INPUTS)}, {measures}) AS (score, value)"
        )
        .groupBy("score", "value")
        .agg(F.expr("count(*) AS n_equal"))
    )
    # Each measure counts every buyer once, so modulo `n_buyers` resets the running count per measure.
    thresholds = (
        running_sum(value_counts, ["score", "value"], "n_equal")
        .selectExpr(
            "score",
            "value",
            f"total div {len(_RFM_SCORE_INPUTS)} AS n_buyers",
            "(bigint(running) - n_equal) % n_buyers AS n_worse",
            f"{n_bins} * n_worse div n_buyers AS own_steps",
            f"{n_bins} * (n_worse + n_equal) div n_buyers - own_steps AS gain",
        )
        .filter("gain > 0")
        .collect()
    )

    def build_score_expr(name: str) -> str:
        increments = [
            f"if({_RFM_SCORE_INPUTS[name]} > {t.value}, {t.gain}, 0)"
            for t in thresholds
            if t.score == name
        ]
        return f"{' + '.join(['1', *increments])} AS {name}"

    return profiles.selectExpr("*", *map(build_score_expr, _RFM_SCORE_INPUTS))


def compute_cohort_retention(
    sales: DataFrame, years: Years = CALENDAR_YEARS
) -> DataFrame:
    """Compute monthly retention for each cohort, defined by the month of first purchase.

    In both windows, a partition has at most one row per calendar month.
    """
    activity = (
        aggregate_sales_by(filter_calendar_days(sales, years), "cliente_id", "month")
        .selectExpr("*", "min(month) OVER (PARTITION BY cliente_id) AS first_month")
        .groupBy("first_month", "month")
        .agg(F.expr("count(*) AS n_active"), F.expr("sum(revenue) AS revenue"))
        .selectExpr("*", "max(n_active) OVER (PARTITION BY first_month) AS cohort_size")
    )
    return activity.withColumn("cohort", period_label("first_month")).selectExpr(
        "cohort",
        "month - first_month AS months_later",
        "n_active",
        "cohort_size",
        "n_active / cohort_size AS retention",
        "revenue",
    )


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster accounts that share an email or phone number, directly or transitively.

    Emails are matched after trimming and ASCII lowercasing, and phone numbers on their digits only.
    """
    email = f"translate(trim(email), '{_ASCII_UPPER}', '{_ASCII_UPPER.lower()}')"
    phone = "regexp_replace(telefono, '[^0-9]+', '')"
    contacts = customers.selectExpr(
        "id AS node",
        f"explode(array(if(contains(email, '@'), {email}, NULL), {phone})) AS value",
    ).filter("value != ''")
    components = connected_components(link_by_shared_value(contacts))
    sizes = (
        components.groupBy("component")
        .agg(F.expr("count(*) + 1"))
        .toDF("cluster_id", "size")
    )
    clustered = (
        customers.select("id")
        .join(components.toDF("id", "component"), "id", "left")
        .selectExpr("id", "coalesce(component, id) AS cluster_id")
    )
    return splittable_join(clustered, sizes, ["cluster_id"], "left").selectExpr(
        "id", "cluster_id", "coalesce(size, 1) AS cluster_size"
    )
