"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from jamcast.llm.kernels.text import SLICE_BYTES, iter_slices
from jamcast.session import write_scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a string or array column in slices of about ``slice_size``."""

    def apply(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(chunk) for chunk in iter_slices(batch, slice_size)]
        )
        pa.default_memory_pool().release_unused()
        return result

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its output.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and let Spark clean up its upstream shuffle files.

    The result survives executor loss, and a long job retains shuffle files for only one step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_scratch(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def fit_on_sample[Model](
    df: DataFrame,
    column: str,
    max_rows: int,
    max_bytes: int,
    fit: Callable[[pa.Table], Model],
) -> Model:
    """Fit a model on a deterministic sample: up to ``max_rows`` distinct rows with the lowest hashes.

    Rows that would push the total size of ``column`` over ``max_bytes`` are skipped, not truncated.
    ``fit`` receives the sample in hash order and runs in a task, so only the model is collected.
    """
    hashed_df = df.withColumn("draw", xxhash64(*df.columns))
    sizes_df = hashed_df.select(
        "draw", coalesce(octet_length(column), lit(0))
    ).distinct()
    sampled_hashes = []
    for row_hash, size in sizes_df.orderBy("draw").limit(max_rows).collect():
        if size <= max_bytes:
            sampled_hashes.append(row_hash)
            max_bytes -= size
    if not sampled_hashes:
        return fit(to_arrow_schema(df.schema).empty_table())
    sample_keys_df = df.sparkSession.createDataFrame(pa.table({"draw": sampled_hashes}))
    sample_df = hashed_df.join(broadcast(sample_keys_df), "draw").distinct()
    return build_in_task(
        sample_df, lambda table: fit(table.sort_by("draw").drop_columns("draw"))
    )


def build_in_task[Model](df: DataFrame, build: Callable[[pa.Table], Model]) -> Model:
    """Build a small model in a single task. ``df`` must be non-empty and fit in executor memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"model": [cloudpickle.dumps(build(pa.Table.from_batches(batches)))]}
        )

    [(pickled_model,)] = df.repartition(1).mapInArrow(run, "model binary").collect()
    return cloudpickle.loads(pickled_model)
