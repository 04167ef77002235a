"""Data quality checks and audits. Each query takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.constraints import filter_valid, find_violations
from starmart.operators.merge import get_latest_per_key, priority_union, union_all
from starmart.plans.opinion_fact import opinion_rules
from starmart.quality import audits, checks
from starmart.sources.base import (
    ARRIVAL_COLUMN,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    Entity,
    Source,
)
from starmart.sources.database import DATABASE_TABLES, to_database_columns
from starmart.sources.landed import (
    LandedCsvSource,
    read_landed_orders_and_lines,
    get_landed_sources,
)
from starmart.storage.folder import folder_snapshot, read_table, read_tables
from starmart.tables import (
    RAW_CSV_CUSTOMERS,
    DB_LINES,
    DB_ORDERS,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    RAW_CSV_LINES,
    OPINION_FEED,
    RAW_CSV_ORDERS,
    RAW_CSV_PRODUCTS,
    SALES_FACT,
)

_MANDATORY_COLUMNS = {
    RAW_CSV_PRODUCTS: ["product_id", "product_name"],
    RAW_CSV_CUSTOMERS: ["customer_id"],
    RAW_CSV_ORDERS: ["order_id", "customer_id", "order_date"],
    RAW_CSV_LINES: ["order_id", "product_id", "quantity", "total_price"],
    OPINION_FEED: ["producto_id", "fecha_id", "fuente_id"],
}
_EXPORT_KEYS = {
    RAW_CSV_PRODUCTS: ["product_id"],
    RAW_CSV_CUSTOMERS: ["customer_id"],
    RAW_CSV_ORDERS: ["order_id"],
    RAW_CSV_LINES: ["order_id", "product_id"],
}
_FOREIGN_KEYS = [
    (DB_LINES, "order_id", DB_ORDERS),
    (DB_LINES, "product_id", DIM_PRODUCT),
    (DB_ORDERS, "customer_id", DIM_CUSTOMER),
    (SALES_FACT, "producto_id", DIM_PRODUCT),
    (SALES_FACT, "cliente_id", DIM_CUSTOMER),
    (OPINION_FEED, "producto_id", DIM_PRODUCT),
    (OPINION_FEED, "cliente_id", DIM_CUSTOMER),
    (OPINION_FEED, "fuente_id", DIM_CHANNEL),
]


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each required source column."""
    return union_all(
        checks.count_missing_values(
            table.name, read_table(spark, data_dir, table), columns
        )
        for table, columns in _MANDATORY_COLUMNS.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the CSV exports and count the distinct row versions of each."""
    return union_all(
        checks.find_duplicate_keys(table.name, read_table(spark, data_dir, table), key)
        for table, key in _EXPORT_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in the database, the opinion feed and the sales fact table."""
    tables = {
        table for source, _, target in _FOREIGN_KEYS for table in (source, target)
    }
    dfs = {table: read_table(spark, data_dir, table) for table in tables}
    orphan_keys = [
        checks.find_orphan_keys(
            table.name, dfs[table], column, dfs[target].select(*target.key)
        )
        for table, column, target in _FOREIGN_KEYS
    ]
    orphan_dates = [
        checks.find_orphan_date_keys(t.name, dfs[t], "fecha_id")
        for t in (SALES_FACT, OPINION_FEED)
    ]
    return union_all(orphan_keys + orphan_dates)


def check_opinion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every opinion fact constraint that each incoming opinion violates."""
    rules = opinion_rules(
        folder_snapshot(spark, data_dir, DIM_PRODUCT, DIM_CUSTOMER, DIM_CHANNEL)
    )
    return find_violations(
        read_table(spark, data_dir, OPINION_FEED), rules, "opinion_no"
    ).distinct()


def date_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV and database order date strings, flagging those that would fail a load."""
    order_dfs = read_tables(spark, data_dir, RAW_CSV_ORDERS, DB_ORDERS)
    return checks.validate_date_strings(
        union_all(df.selectExpr("order_date AS fecha") for df in order_dfs)
    )


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CSV values that the database overrides in staging."""
    conflicts = []
    for entity in (LINES, ORDERS):
        records = _read_valid_records(spark, LandedCsvSource(data_dir), entity)
        csv_df = to_database_columns(
            entity, get_latest_per_key(records, entity.key, [ARRIVAL_COLUMN])
        )
        table = DATABASE_TABLES[entity]
        diff_df = audits.find_overwritten_values(
            csv_df, read_table(spark, data_dir, table), table.key
        )
        renamed_df = diff_df.toDF(*entity.key, "columna", "csv_value", "db_value")
        conflicts.append(renamed_df.selectExpr(f"'{entity.name}' AS entidad", "*"))
    return union_all(conflicts)


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product and customer values that the next load will overwrite (SCD Type 1)."""
    batches = {
        DIM_PRODUCT: _preview_staged_records(spark, data_dir, PRODUCTS).filter(
            "nombre IS NOT NULL"
        ),
        DIM_CUSTOMER: _preview_staged_records(spark, data_dir, CUSTOMERS),
    }
    changes = []
    for table, batch in batches.items():
        diff_df = audits.find_overwritten_values(
            read_table(spark, data_dir, table), batch, table.key
        )
        changes.append(diff_df.selectExpr(f"'{table.name}' AS tabla", "*"))
    return union_all(changes)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of categories, countries and cities, which split report groups."""
    products, customers = read_tables(spark, data_dir, DIM_PRODUCT, DIM_CUSTOMER)
    dfs_by_column = {"categoria": products, "pais": customers, "ciudad": customers}
    return union_all(
        audits.find_spelling_variants(df, column)
        for column, df in dfs_by_column.items()
    )


def unmatched_orders_and_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines without an order and orders without lines, both of which a load silently drops."""
    sources = get_landed_sources(data_dir)
    orders = union_all(
        _read_valid_records(spark, source, ORDERS).select("id_pedido")
        for source in sources
    )
    return audits.find_unmatched_orders(
        orders, _preview_staged_records(spark, data_dir, LINES)
    )


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show, per product, how duplicate CSV lines make the direct and staged loads differ."""
    return audits.summarize_duplicate_lines(
        _read_valid_records(spark, LandedCsvSource(data_dir), LINES)
    )


def amount_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's loaded amounts with list price times quantity."""
    return audits.compare_amounts_to_list_price(
        *read_tables(spark, data_dir, SALES_FACT, DIM_PRODUCT)
    )


def fact_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded sales that no longer match the source database."""
    _, lines = read_landed_orders_and_lines(spark, data_dir)
    return audits.reconcile(read_table(spark, data_dir, SALES_FACT), lines)


def _read_valid_records(
    spark: SparkSession, source: Source, entity: Entity
) -> DataFrame:
    return filter_valid(source.records(spark, entity)).drop("record")


def _preview_staged_records(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Return the rows that would be staged, without writing them."""
    source_dfs = [
        _read_valid_records(spark, source, entity)
        for source in get_landed_sources(data_dir)
    ]
    return priority_union(source_dfs, entity.key, ARRIVAL_COLUMN)
