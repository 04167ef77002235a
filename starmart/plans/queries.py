"""Queries that run the load jobs against a data directory.

Each query takes a session and the directory, runs its job in a sandbox warehouse seeded with the
directory's tables, and returns the job's output. Invalid rows are quarantined unless noted.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import Years, date_key_from_text, utc_literal
from starmart.operators.merge import anti_join, union_all
from starmart.plans import dimensions, etl
from starmart.plans.export import export_orders, export_star
from starmart.plans.opinion_fact import append_opinions, cluster_opinions
from starmart.plans.opinion_sample import OpinionSample, append_sample
from starmart.plans.options import LoadOptions
from starmart.plans.refresh_preview import preview_refresh
from starmart.plans.replay import replay_quarantine
from starmart.plans.sales_fact import cluster_sales, merge_orders
from starmart.plans.staging import read_staged, stage_sources
from starmart.plans.star import load_staged, load_star
from starmart.plans.summary import SALES_SUMMARY, refresh_summary, star_change
from starmart.reports.lookup import find_opinions, find_sales
from starmart.reports.sales import join_sales_dimensions
from starmart.session import create_small_df
from starmart.sources.base import CUSTOMERS, LINES, ORDERS, PRODUCTS, Entity
from starmart.sources.landed import (
    LandedCsvSource,
    LandedDatabaseSource,
    read_landed_orders_and_lines,
    get_landed_sources,
)
from starmart.sources.parquet_database import ParquetDatabase
from starmart.storage.folder import folder_snapshot, read_table, create_sandbox
from starmart.storage.scratch import new_scratch_path
from starmart.tables import (
    DB_LINES,
    DB_ORDERS,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    EXTRACTION_AUDIT,
    FACTS,
    OPINION_FACT,
    OPINION_FEED,
    QUARANTINE,
    SALES_FACT,
)

# A fixed run time keeps sandbox runs deterministic. Input data may have duplicate channel names.
TRIAL_OPTIONS = LoadOptions(
    strict=False, run_at=datetime(2027, 1, 1), allow_repeated_channels=True
)

# Opinions received before this cutoff are the backlog; the rest are the current batch.
BACKLOG_END = datetime(2026, 1, 1)

_EXISTING_STAR_TABLES = (DIM_PRODUCT, DIM_CUSTOMER, SALES_FACT)
_OPINION_DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_CHANNEL)


def etl_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL on all three sources and return the sales fact table."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES)
    etl.run_etl(warehouse, get_landed_sources(data_dir), TRIAL_OPTIONS)
    return warehouse.read(SALES_FACT).drop("creado_en")


def etl_strict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL in strict mode and report on each source, the load, and each table."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES)
    try:
        report = etl.run_etl(
            warehouse, get_landed_sources(data_dir), replace(TRIAL_OPTIONS, strict=True)
        )
    except etl.RunFailed as exc:
        report = exc.report
    return report.to_frame(spark)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows quarantined by the main ETL, grouped by step, entity and reason."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES)
    etl.run_etl(warehouse, get_landed_sources(data_dir), TRIAL_OPTIONS)
    by_reason = warehouse.read(QUARANTINE).groupBy("step", "entity", "reason")
    return by_reason.agg(F.expr("count(*) AS n_rows"))


def load_star_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the database's orders and return the sales fact table loaded from staging."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES)
    stage_sources(warehouse, [LandedDatabaseSource(data_dir)], TRIAL_OPTIONS)
    with warehouse.transaction() as transaction:
        load_staged(transaction, TRIAL_OPTIONS)
    return warehouse.read(SALES_FACT).drop("creado_en")


def reload_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both fact tables and return deleted and stored row counts and id range per table."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES, DIM_CHANNEL)
    deleted_counts = etl.reload_facts(
        warehouse, get_landed_sources(data_dir), TRIAL_OPTIONS
    ).removed
    snapshot = warehouse.snapshot()
    return union_all(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS tabla",
            f"{deleted_counts.get(table.name, 0)}L AS filas_eliminadas",
            "count(*) AS n_rows",
            "min(id) AS min_id",
            "max(id) AS max_id",
        )
        for table in (*FACTS, DIM_CHANNEL)
    )


def clear_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate only the fact tables and return deleted and remaining row counts per table."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES, DIM_CHANNEL)
    with warehouse.transaction() as transaction:
        deleted_counts = etl.clear_facts(transaction)
    remaining_counts = warehouse.snapshot().row_counts(*FACTS, *_OPINION_DIMENSIONS)
    rows = [
        (name, deleted_counts.get(name, 0), n_rows)
        for name, n_rows in remaining_counts.items()
    ]
    return create_small_df(
        spark, rows, "tabla string, filas_eliminadas bigint, n_rows bigint"
    )


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one run's extracted, rejected and staged record counts per source and entity."""
    warehouse = create_sandbox(spark, data_dir)
    stage_sources(warehouse, get_landed_sources(data_dir), TRIAL_OPTIONS)
    return warehouse.read(EXTRACTION_AUDIT).drop("run_at", "problem")


def dim_date_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the date dimension and return it with the number of sales lines per day."""
    warehouse = create_sandbox(spark, data_dir)
    with warehouse.transaction() as transaction:
        dimensions.fill_calendar(transaction, TRIAL_OPTIONS.years)
    sales = read_table(spark, data_dir, SALES_FACT)
    daily_counts = sales.groupBy("fecha_id").count().toDF("id", "n_lines")
    return (
        warehouse.read(DIM_DATE).join(daily_counts, "id", "left").fillna({"n_lines": 0})
    )


def dim_channel_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed missing standard opinion channels and return all channels, flagging new ones `added`."""
    warehouse = create_sandbox(spark, data_dir, DIM_CHANNEL)
    with warehouse.transaction() as transaction:
        added_names = dimensions.seed_channels(
            transaction, TRIAL_OPTIONS.run_at, TRIAL_OPTIONS.allow_repeated_channels
        )
    is_added = F.col("nombre").isin(added_names).alias("added")
    return warehouse.read(DIM_CHANNEL).select("id", "nombre", is_added)


def opinion_fact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opinion fact table populated with the default sample drawn from the dimensions."""
    warehouse = create_sandbox(spark, data_dir, *_OPINION_DIMENSIONS)
    with warehouse.transaction() as transaction:
        append_sample(transaction, OpinionSample(), TRIAL_OPTIONS)
    return warehouse.read(OPINION_FACT).drop("creado_en")


def sales_fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the database's orders and return the sales fact table, flagging new rows `merged`."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES)
    previous_max_id = merge_orders(
        warehouse, *read_landed_orders_and_lines(spark, data_dir), TRIAL_OPTIONS
    )
    sales = warehouse.read(SALES_FACT)
    return sales.selectExpr("* EXCEPT (creado_en)", f"id > {previous_max_id} AS merged")


def sales_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up merged sales by date range and by the keys of the twelve largest sales."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES)
    cluster_sales(warehouse)
    merge_orders(
        warehouse, *read_landed_orders_and_lines(spark, data_dir), TRIAL_OPTIONS
    )
    snapshot = warehouse.snapshot()
    top_sales = snapshot.read(SALES_FACT).orderBy(F.desc("monto_total"), "id").take(12)
    product_ids = [sale.producto_id for sale in top_sales]
    lookups = {
        "dias": find_sales(snapshot, days=(20260615, 20260715)),
        "productos": find_sales(snapshot, products=product_ids),
        "clientes": find_sales(
            snapshot, customers=[sale.cliente_id for sale in top_sales]
        ),
        "pedidos": find_sales(snapshot, orders=[sale.id_pedido for sale in top_sales]),
        "productos_2025": find_sales(
            snapshot, days=(20250101, 20251231), products=product_ids
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS lookup", "id", *SALES_FACT.required)
        for name, df in lookups.items()
    )


def opinion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up opinions by date range, rating and the keys of the last twelve negative opinions."""
    warehouse = create_sandbox(spark, data_dir, *_OPINION_DIMENSIONS)
    backlog, current_batch = _split_opinion_feed(spark, data_dir)
    append_opinions(warehouse, backlog, TRIAL_OPTIONS)
    cluster_opinions(warehouse)
    append_opinions(warehouse, current_batch, TRIAL_OPTIONS)
    snapshot = warehouse.snapshot()
    negative = ["negativo"]
    complaints = (
        find_opinions(snapshot, sentiments=negative).orderBy(F.desc("id")).take(12)
    )
    customer_ids = [
        opinion.cliente_id for opinion in complaints if opinion.cliente_id is not None
    ]
    channel_ids = [opinion.fuente_id for opinion in complaints[:1]]
    lookups = {
        "dias": find_opinions(snapshot, days=(20251215, 20260115)),
        "productos": find_opinions(
            snapshot, products=[opinion.producto_id for opinion in complaints]
        ),
        "clientes": find_opinions(snapshot, customers=customer_ids),
        "quejas_del_canal": find_opinions(
            snapshot, channels=channel_ids, sentiments=negative
        ),
        "extremos_2025": find_opinions(
            snapshot, days=(20250101, 20251231), ratings=[1, 5]
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS lookup", "* EXCEPT (creado_en)")
        for name, df in lookups.items()
    )


def sales_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales summary initially, after a dimension update, and after each of two batches."""
    warehouse = create_sandbox(spark, data_dir, *_EXISTING_STAR_TABLES)
    summaries = {"start": refresh_summary(warehouse)}
    late_dimensions = [PRODUCTS, CUSTOMERS]
    stage_sources(
        warehouse, get_landed_sources(data_dir), TRIAL_OPTIONS, late_dimensions
    )
    with star_change(warehouse) as transaction:
        load_star(
            transaction,
            {entity: read_staged(transaction, entity) for entity in late_dimensions},
            TRIAL_OPTIONS,
        )
    summaries["dimensions"] = warehouse.read(SALES_SUMMARY)
    source_dfs = read_landed_orders_and_lines(spark, data_dir)
    december_orders = source_dfs[0].filter(
        date_key_from_text("fecha").between(20261201, 20261231)
    )
    batches = {
        "backlog": [anti_join(df, december_orders, ["id_pedido"]) for df in source_dfs],
        "recent": [
            december_orders,
            source_dfs[1].join(december_orders, "id_pedido", "left_semi"),
        ],
    }
    for batch_name, (orders, lines) in batches.items():
        merge_orders(warehouse, orders, lines, TRIAL_OPTIONS)
        summaries[batch_name] = warehouse.read(SALES_SUMMARY)
    return union_all(
        df.selectExpr(f"'{step}' AS moment", "*") for step, df in summaries.items()
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database's sales, flagging lines `released` after dimension and calendar updates."""
    warehouse = create_sandbox(spark, data_dir, DIM_PRODUCT, DIM_CUSTOMER)
    stage_sources(warehouse, [LandedDatabaseSource(data_dir)], TRIAL_OPTIONS)
    with warehouse.transaction() as transaction:
        load_staged(transaction, TRIAL_OPTIONS)
        last_loaded_id = transaction.highest_id(SALES_FACT)
    late_dimensions = [PRODUCTS, CUSTOMERS]
    stage_sources(
        warehouse, get_landed_sources(data_dir), TRIAL_OPTIONS, late_dimensions
    )
    with warehouse.transaction() as transaction:
        load_star(
            transaction,
            {entity: read_staged(transaction, entity) for entity in late_dimensions},
            TRIAL_OPTIONS,
        )
    replay_quarantine(warehouse, replace(TRIAL_OPTIONS, years=Years(2019, 2030)))
    tables = map(
        warehouse.snapshot().read, (SALES_FACT, DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE)
    )
    return join_sales_dimensions(*tables).selectExpr(
        "id",
        *SALES_FACT.required,
        "producto",
        "cliente",
        "fecha",
        f"id > {last_loaded_id} AS released",
    )


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue before and after a full refresh, with a breakdown of the change."""
    snapshot = folder_snapshot(spark, data_dir, *_EXISTING_STAR_TABLES)
    return preview_refresh(snapshot, get_landed_sources(data_dir), TRIAL_OPTIONS)


def relational_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV orders and lines into the order database and return its rows."""
    database = ParquetDatabase(
        create_sandbox(spark, data_dir, DB_ORDERS, DB_LINES).location
    )
    export_orders(spark, LandedCsvSource(data_dir), database)
    combined_df = union_all(
        database.read(spark, table).selectExpr(f"'{table.name}' AS tabla", "*")
        for table in (DB_ORDERS, DB_LINES)
    )
    columns = (
        "tabla order_id product_id customer_id order_date status quantity total_price"
    )
    return combined_df.selectExpr(*columns.split())


def _split_opinion_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed = read_table(spark, data_dir, OPINION_FEED)
    is_backlog = F.col("recibido_en") < utc_literal(BACKLOG_END)
    return feed.filter(is_backlog), feed.filter(~is_backlog)
