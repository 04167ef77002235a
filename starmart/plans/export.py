"""Export a source's orders or the full star schema to a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import (
    Rule,
    filter_valid,
    foreign_key,
    not_null,
    validate,
)
from starmart.operators.joins import splittable_join
from starmart.operators.merge import get_latest_per_key, union_all
from starmart.plans.options import LoadOptions
from starmart.plans.quarantine import (
    EXPORT_REJECT_PARTITIONS,
    build_quarantine_entries,
    renew,
    verdicts,
)
from starmart.plans.unique_keys import require_unique_keys
from starmart.sources.base import ARRIVAL_COLUMN, Source
from starmart.sources.database import DATABASE_TABLES, Database, to_database_columns
from starmart.storage.warehouse import Warehouse
from starmart.tables import DIM_CHANNEL, DIMENSIONS, FACTS, QUARANTINE, Table

# Control totals aggregate the values of measure columns and the lengths of text columns.
_MEASURES = ("precio", "monto_total", "calificacion")
_TEXT_COLUMNS = ("nombre", "nombre_completo", "nombre_mes", "comentario")


def export_orders(spark: SparkSession, source: Source, target: Database) -> None:
    """Upsert the latest valid record for each key into the target.

    The export is idempotent. Dates and foreign keys are not validated.
    """
    batches = {}
    for entity, table in DATABASE_TABLES.items():
        latest_df = get_latest_per_key(
            filter_valid(source.records(spark, entity)), entity.key, [ARRIVAL_COLUMN]
        )
        batches[table] = to_database_columns(entity, latest_df)
    target.upsert(batches)


def export_star(warehouse: Warehouse, target: Database) -> DataFrame:
    """Replace all six tables in the target together and return their control totals.

    A duplicate id or date fails the export. A row is excluded and quarantined if it is missing a
    required value, references a row that is not exported, or duplicates the name of a channel with
    a lower id. The totals are computed by reading the tables back from the target.
    """
    options = LoadOptions()
    tables = (*DIMENSIONS, *FACTS)
    require_unique_keys(warehouse, tables, allow_repeated_channels=True)
    export_dfs, validation_results = {}, []
    with warehouse.transaction() as transaction:
        for table in tables:
            validated_df = _validate_export_rows(
                table, transaction.read(table), export_dfs
            )
            export_dfs[table.name] = filter_valid(validated_df)
            validation_results.append(verdicts(validated_df, table.name))
        renew(
            transaction,
            EXPORT_REJECT_PARTITIONS,
            build_quarantine_entries(
                union_all(validation_results), "export", options.run_at
            ),
        )
        rejected_df = transaction.read(QUARANTINE, EXPORT_REJECT_PARTITIONS).filter(
            "step = 'export'"
        )
        n_rejected = dict(rejected_df.groupBy("entity").count().collect())
        target.replace({table: export_dfs[table.name] for table in tables})
    return union_all(
        _compute_control_totals(
            table, target.read(warehouse.spark, table), n_rejected.get(table.name, 0)
        )
        for table in tables
    )


def _validate_export_rows(
    table: Table, df: DataFrame, export_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    rules = [not_null(column) for column in (*table.key, *table.required)]
    rules += [
        foreign_key(column, export_dfs[name])
        for column, name in table.references.items()
    ]
    if table == DIM_CHANNEL:
        min_ids_df = (
            df.dropna(subset="nombre")
            .groupBy("nombre")
            .agg(F.min("id").alias("first_id"))
        )
        df = splittable_join(df, min_ids_df, ["nombre"], "left")
        rules.append(Rule("nombre", "unique", "id > first_id"))
    return validate(df, rules).select(*table.columns, "reason")


def _compute_control_totals(table: Table, df: DataFrame, n_rejected: int) -> DataFrame:
    measure_expr = next(
        (column for column in _MEASURES if column in table.columns), "int(NULL)"
    )
    text_expr = next(
        (column for column in _TEXT_COLUMNS if column in table.columns), "string(NULL)"
    )
    return df.selectExpr(
        f"'{table.name}' AS tabla",
        "count(*) AS n_rows",
        f"{n_rejected}L AS n_rejected",
        "bigint(max(id)) AS max_id",
        f"min({measure_expr})::decimal(18,4) AS lowest",
        f"max({measure_expr})::decimal(18,4) AS highest",
        f"sum({measure_expr})::decimal(38,4) AS total",
        f"sum(length({text_expr})) AS n_chars",
    )
