"""Model evaluation metrics on held-out data, recorded per run."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from starmart.functions.dates import utc_literal, utc_now
from starmart.session import create_small_df
from starmart.storage.warehouse import Warehouse
from starmart.tables import Table

log = logging.getLogger(__name__)

_METRIC_SCHEMA = "model string, metric string, value double"
MODEL_METRICS = Table("model_metrics", f"run_at timestamp_ntz, {_METRIC_SCHEMA}")


def report_metrics(
    warehouse: Warehouse, model: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics and append them to `MODEL_METRICS`."""
    log.info("Model %s: %s", model, dict(metrics))
    df = create_small_df(
        warehouse.spark, [(model, *item) for item in metrics.items()], _METRIC_SCHEMA
    )
    with warehouse.transaction() as transaction:
        transaction.append(
            MODEL_METRICS, df.withColumn("run_at", utc_literal(utc_now()))
        )
