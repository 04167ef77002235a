"""Pre-load checks for required columns in source files and unique keys in the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starmart.plans.unique_keys import key_faults, key_name, unique_keys
from starmart.session import run_concurrently, create_small_df
from starmart.sources.base import ENTITIES, Entity
from starmart.sources.csv_files import CsvSource
from starmart.storage.warehouse import Warehouse
from starmart.tables import DIMENSIONS, SALES_FACT


def run_preflight_checks(warehouse: Warehouse, csv_source: CsvSource) -> DataFrame:
    """Return one row per file and per unique key with its check `outcome`; nothing is written.

    A failing file is 'absent', or 'refused' with its number of missing columns. A failing key is
    'refused' with the number of duplicated values and the number of rows that contain them.
    """
    snapshot = warehouse.snapshot()
    keys = unique_keys([*DIMENSIONS, SALES_FACT])

    def check_file(entity: Entity) -> tuple:
        missing_columns = csv_source.lacking_columns(snapshot.spark, entity)
        outcome = (
            "absent"
            if missing_columns is None
            else "refused" if missing_columns else "passed"
        )
        return entity.name, outcome, len(missing_columns or ()), None

    checks = [partial(check_file, entity) for entity in ENTITIES]
    *results, key_violations = run_concurrently(
        snapshot.spark, [*checks, partial(key_faults, snapshot, keys)]
    )
    for subject in map(key_name, keys):
        outcome = "refused" if subject in key_violations else "passed"
        results.append((subject, outcome, *key_violations.get(subject, (0, 0))))
    ddl = "subject string, outcome string, n_faults bigint, n_rows bigint"
    return create_small_df(snapshot.spark, results, ddl)
