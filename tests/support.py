"""Test helpers for building small DataFrames and comparing results against DuckDB."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb

from starmart.plans.options import LoadOptions
from starmart.session import create_small_df
from starmart.sources.base import ENTITIES, DataFrameSource

RUN_AT = datetime(2027, 1, 1)
STRICT = LoadOptions(strict=True, run_at=RUN_AT)
LENIENT = LoadOptions(strict=False, run_at=RUN_AT)


def create_table_df(spark, table, data):
    """Create a DataFrame with the table's schema, padding missing trailing columns with nulls."""
    n_columns = len(table.columns)
    return create_small_df(
        spark, [(*row, *[None] * (n_columns - len(row))) for row in data], table.ddl
    )


def source(spark, tag, **entities):
    """Build a DataFrameSource whose `arrival` column follows the input row order."""
    entity_dfs = {}
    for entity in ENTITIES:
        if entity.name in entities:
            ddl = ", ".join(f"{name} {dtype}" for name, dtype in entity.fields.items())
            indexed_rows = [
                (*row, index) for index, row in enumerate(entities[entity.name])
            ]
            entity_dfs[entity.name] = create_small_df(
                spark, indexed_rows, f"{ddl}, arrival bigint"
            )
    return DataFrameSource(tag, entity_dfs)


def rows(result, *columns):
    """Collect a DataFrame, or the given column expressions, as sorted tuples with nulls first."""
    selected_df = result.selectExpr(*columns) if columns else result
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def column(result, name):
    return [value for (value,) in rows(result, name)]


def run_duckdb_query(sql, data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def assert_matches_sql(result, sql, data_dir):
    """Assert columns and rows match DuckDB's, ignoring row order, with a tolerance for doubles."""
    columns, expected = run_duckdb_query(sql, data_dir)
    assert result.columns == columns
    sort_indices = [
        index for index, (_, dtype) in enumerate(result.dtypes) if dtype != "double"
    ]

    def sort_rows(records):
        return sorted(
            map(tuple, records),
            key=lambda row: _nulls_first_key(row[n] for n in sort_indices),
        )

    actual = sort_rows(result.collect())
    assert len(actual) == len(expected), data_dir
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{data_dir}: {actual_row} differs from {expected_row}"


def get_final_plan(result):
    """Run the query and return the final physical plan after adaptive query execution."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def sum_stage_metric(spark, action, metric):
    """Run an action and sum a stage metric, such as 'inputRecords', across the jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        getattr(store.lastStageAttempt(stage_id), metric)() for stage_id in stage_ids
    )


@contextmanager
def no_spark_jobs(spark):
    """Fail if the block starts any Spark job."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert not sc.statusTracker().getJobIdsForGroup(job_group_id)


def _nulls_first_key(row):
    return [(value is not None, 0 if value is None else value) for value in row]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
