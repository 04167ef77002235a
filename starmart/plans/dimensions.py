"""Load the four dimension tables. Loads never delete rows or introduce duplicate keys.

Every writer raises `DuplicateKeyError` if its dimension has duplicate keys, regardless of the input.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import (
    CALENDAR_YEARS,
    Years,
    day_name,
    date_key_from_date,
    month_name,
    utc_literal,
)
from starmart.operators.constraints import (
    DuplicateKeyError,
    filter_valid,
    not_null,
    validate,
)
from starmart.operators.merge import anti_join, upsert
from starmart.plans.options import LoadOptions
from starmart.plans.quarantine import commit_to_quarantine, verdicts
from starmart.plans.unique_keys import keeping_keys_unique, require_unique_keys
from starmart.session import run_concurrently, create_small_df
from starmart.storage.layout import ID_LAYOUT, Layout, Partitions
from starmart.storage.warehouse import Snapshot, Transaction
from starmart.tables import DIM_CHANNEL, DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, Table

# The standard opinion channels, in id assignment order.
STANDARD_CHANNELS = {
    "Encuesta Web": "Cuestionario que se ofrece al terminar un pedido",
    "Tienda Online": "Valoraciones escritas en la ficha de cada producto",
    "Redes Sociales": "Publicaciones que nombran a la tienda o a sus productos",
    "App Móvil": "Puntuaciones dadas desde el teléfono",
}


def upsert_products(
    transaction: Transaction, products: DataFrame, options: LoadOptions
) -> int:
    """Upsert products by id. Quarantine those with a null name and return their count."""
    require_unique_keys(transaction, [DIM_PRODUCT])
    validated = validate(products, [not_null("nombre")])
    rejected = verdicts(validated, DIM_PRODUCT.name)
    n_rejected, _ = run_concurrently(
        transaction.spark,
        [
            lambda: commit_to_quarantine(
                transaction.warehouse, rejected, "load", options.run_at
            ),
            lambda: _upsert(
                transaction, DIM_PRODUCT, filter_valid(validated), options.run_at
            ),
        ],
    )
    return n_rejected


def upsert_customers(
    transaction: Transaction, customers: DataFrame, options: LoadOptions
) -> None:
    """Upsert customers by id."""
    _upsert(transaction, DIM_CUSTOMER, customers, options.run_at)


def with_audit_times(df: DataFrame, run_at: datetime) -> DataFrame:
    """Set both audit timestamps to `run_at`, since every written row is treated as new."""
    timestamp = utc_literal(run_at)
    return df.withColumns({"creado_en": timestamp, "actualizado_en": timestamp})


def build_calendar(spark: SparkSession, years: Years = CALENDAR_YEARS) -> DataFrame:
    """Build one row per day in `years`. ISO weeks are paired with the calendar year, not ISO year."""
    days = spark.range(years.n_days, numPartitions=1)
    return days.selectExpr(
        f"date_add(DATE '{years.first_day}', int(id)) AS fecha"
    ).select(
        date_key_from_date("fecha").alias("id"),
        "fecha",
        F.expr("year(fecha) AS anio"),
        F.expr("month(fecha) AS mes"),
        F.expr("quarter(fecha) AS trimestre"),
        F.expr("weekofyear(fecha) AS semana"),
        F.expr("weekday(fecha) + 1 AS dia_semana"),
        month_name("fecha").alias("nombre_mes"),
        day_name("fecha").alias("nombre_dia"),
    )


def read_calendar(snapshot: Snapshot) -> DataFrame:
    """Read the date dimension, or build it for the default years if it has not been loaded yet."""
    return (
        snapshot.read(DIM_DATE)
        if snapshot.paths(DIM_DATE)
        else build_calendar(snapshot.spark)
    )


def find_missing_days(snapshot: Snapshot, years: Years) -> DataFrame:
    """Return the days in `years` whose id and date are both missing from the date dimension."""
    existing = snapshot.read(DIM_DATE)
    missing_dates = anti_join(
        build_calendar(snapshot.spark, years), existing, ["fecha"]
    )
    return anti_join(missing_dates, existing, ["id"])


def fill_calendar(transaction: Transaction, years: Years = CALENDAR_YEARS) -> int:
    """Append the missing calendar days and return their count. Existing rows are unchanged."""
    with keeping_keys_unique(transaction, DIM_DATE):
        return transaction.append(
            DIM_DATE, find_missing_days(transaction, years), exclusive=True
        )


def seed_channels(
    transaction: Transaction, run_at: datetime, allow_repeated_channels: bool = False
) -> list[str]:
    """Insert any missing standard channels, matched by exact name, and return their names."""
    is_standard = F.col("nombre").isin(*STANDARD_CHANNELS)
    max_id, existing_names = (
        transaction.read(DIM_CHANNEL)
        .agg(
            F.expr("coalesce(max(id), 0)"),
            F.collect_set(F.when(is_standard, F.col("nombre"))),
        )
        .first()
    )
    missing = [name for name in STANDARD_CHANNELS if name not in existing_names]
    numbered = enumerate(missing, start=max_id + 1)
    rows = [
        (channel_id, name, STANDARD_CHANNELS[name]) for channel_id, name in numbered
    ]
    new_channels = create_small_df(
        transaction.spark, rows, "id bigint, nombre string, descripcion string"
    )
    with keeping_keys_unique(transaction, DIM_CHANNEL, allow_repeated_channels):
        if missing:
            transaction.append(
                DIM_CHANNEL, with_audit_times(new_channels, run_at), exclusive=True
            )
    return missing


def _upsert(
    transaction: Transaction, table: Table, batch: DataFrame, run_at: datetime
) -> None:
    """Upsert by id, rewriting only affected partitions and keeping any layout set by a stream."""
    stored_table = transaction.as_stored(table)
    layout = transaction.layout(table)

    def write(partitions: Partitions) -> None:
        merged = upsert(
            transaction.read(stored_table, partitions),
            with_audit_times(batch, run_at),
            ["id"],
        )
        transaction.replace_partitions(stored_table, partitions, merged)

    with keeping_keys_unique(transaction, table):
        if layout:
            write(_validate_and_get_partitions(table, batch, layout))
        else:
            # An unpartitioned table is rewritten in full, so the write can run alongside the check.
            check = partial(_validate_and_get_partitions, table, batch, ID_LAYOUT)
            run_concurrently(
                transaction.spark,
                [check, partial(write, Partitions(ID_LAYOUT, frozenset()))],
            )


def _validate_and_get_partitions(
    table: Table, batch: DataFrame, layout: Layout
) -> Partitions:
    """Return the partitions a batch affects. Raises `DuplicateKeyError` if it has duplicate ids."""
    id_counts = batch.groupBy("id").agg(
        F.expr("count(*) AS n"), F.expr(f"min({layout.sql}) AS part")
    )
    max_count_by_partition = dict(id_counts.groupBy("part").max("n").collect())
    if any(n > 1 for n in max_count_by_partition.values()):
        raise DuplicateKeyError(f"The rows to write repeat values of {table.name}.id")
    return Partitions(layout, frozenset(max_count_by_partition))
