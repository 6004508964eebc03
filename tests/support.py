"""Helpers to build test inputs and collect results as Python values with naive UTC timestamps."""

import re
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIDNIGHT = datetime(2025, 6, 5)
MINUTE = timedelta(minutes=1)


def at(minutes=0, seconds=0):
    """Return a timestamp relative to MIDNIGHT, so small offsets can cross a date boundary."""
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_stream_input(source_dir, schema, rows):
    """Atomically write one Parquet file to a streaming source directory."""
    source_dir = Path(source_dir)
    source_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(schema, rows), source_dir / f".{filename}")
    (source_dir / f".{filename}").rename(source_dir / filename)


def to_arrow_table(result):
    """Convert a Spark or DuckDB result to an Arrow table."""
    table = (
        result.toArrow() if hasattr(result, "sparkSession") else result.to_arrow_table()
    )
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_records(result):
    return to_arrow_table(result).to_pylist()


def sort_nulls_first(rows):
    """Sort tuples lexicographically, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(result, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_nulls_first(
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    )


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_nested(field.type) and not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-10, 1e-11, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each stage completed in the block."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    stages = []
    yield stages
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    # In a long-running session, skipped stages are quickly evicted from the status store.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    attempts = map(context.statusStore().lastStageAttempt, retained_stage_ids)
    stages += [stage for stage in attempts if stage.status().name() == "COMPLETE"]
