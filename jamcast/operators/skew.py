"""Joins and window operations that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lag,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from jamcast.functions.clock import utc_day
from jamcast.session import estimate_task_count

ROWS_PER_SHARD = 256
MAX_SHARDS = 4096
MAX_HOT_KEYS = 1000


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count before a compute-heavy step.

    Otherwise Spark would coalesce partitions by byte size and leave too little parallelism.
    """
    return df.repartition(estimate_task_count(df), *keys)


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent values of ``key`` and their salt bucket counts, ``n_shards``.

    The result is capped at ``MAX_HOT_KEYS`` rows, so it is safe to broadcast. A key excluded by
    the cap accounts for less than 0.1% of the rows and is joined without salting.
    """
    n_shards = least(ceil(col("count") / ROWS_PER_SHARD), lit(MAX_SHARDS))
    return (
        df.groupBy(key)
        .count()
        .filter(col("count") > ROWS_PER_SHARD)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, n_shards.cast("int").alias("n_shards"))
    )


def add_salt(df: DataFrame, hot: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Add the salt column ``shard`` to the skewed side of a join.

    ``hot`` is the output of ``find_hot_keys``. The salt is a hash of ``salt_cols``, so it is
    deterministic across task retries. Null keys never match, but are salted too.
    """
    key, row_hash = hot.columns[0], F.hash(*salt_cols)
    shard = when(col(key).isNull(), row_hash).otherwise(pmod(row_hash, _n_shards()))
    return (
        df.join(broadcast(hot), key, "left").withColumn("shard", shard).drop("n_shards")
    )


def replicate_for_salt(df: DataFrame, hot: DataFrame) -> DataFrame:
    """Add ``shard`` to the other side of a salted join, replicating hot-key rows to every shard."""
    shard = explode(sequence(lit(0), _n_shards() - 1))
    with_shard_counts = df.join(broadcast(hot), hot.columns[0], "left")
    return with_shard_counts.withColumn("shard", shard).drop("n_shards")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per ``key``, salting the hot keys.

    Unless ``hot`` is provided, ``df`` is evaluated twice and should be cheap to compute.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    # Force a sort-merge join: Spark estimates an explode's size from its input and might otherwise
    # broadcast an arbitrarily large result.
    replicated = replicate_for_salt(lookup, hot).hint("merge")
    return (
        add_salt(df, hot, salt_cols).join(replicated, [key, "shard"], how).drop("shard")
    )


def join_requests_to_forecasts(
    requests: DataFrame, forecasts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join requests to one forecast per target and minute, salting frequently requested keys."""
    join_key = struct("target_id", "anchor_ts")
    forecasts = forecasts.withColumn("question", join_key).drop(
        "target_id", "anchor_ts"
    )
    keyed = requests.withColumn("question", join_key)
    return salted_join(keyed, forecasts, "question", requests.columns, how).drop(
        "question"
    )


def fan_out_join(
    skewed: DataFrame,
    other: DataFrame,
    hot: DataFrame,
    salt_cols: Sequence[str],
    spread_all: bool = False,
) -> DataFrame:
    """Inner join on the key column of ``hot``, where each ``other`` row can have a high fan-out.

    Replicated hot-key rows are repartitioned first. Salting alone is not enough: if Spark were to
    broadcast ``skewed``, the single task that read those rows would produce all their matches.

    Separating the hot-key rows evaluates ``other`` twice. With ``spread_all``, all its rows are
    repartitioned instead, which is cheaper when ``other`` is a small aggregate of a large input.
    """
    key = hot.columns[0]
    if spread_all:
        salted = repartition_by_keys(replicate_for_salt(other, hot), key, "shard")
    else:
        non_hot = other.join(broadcast(hot), key, "left_anti").withColumn(
            "shard", lit(0)
        )
        replicated = replicate_for_salt(
            other.join(broadcast(hot), key, "left_semi"), hot
        )
        salted = non_hot.unionByName(repartition_by_keys(replicated, key, "shard"))
    return add_salt(skewed, hot, salt_cols).join(salted, [key, "shard"]).drop("shard")


def with_previous_value(
    df: DataFrame, key: str, time: str, value: Column | str
) -> DataFrame:
    """Add ``previous``, the ``value`` of the key's preceding row, regardless of the time gap.

    ``value`` must be non-null. Rows are sorted per day and only one row per key and day is carried
    forward, so no task has to sort a key's entire history.
    """
    df = df.withColumn("calendar_day", utc_day(time))
    cross_day_window = Window.partitionBy(key).orderBy("calendar_day")
    intraday_window = Window.partitionBy(key, "calendar_day").orderBy(time)
    prior_day_values = (
        df.groupBy(key, "calendar_day")
        .agg(max_by(value, time).alias("closing"))
        .select(
            key, "calendar_day", lag("closing").over(cross_day_window).alias("carried")
        )
    )
    return (
        df.join(prior_day_values, [key, "calendar_day"])
        .withColumn("previous", coalesce(lag(value).over(intraday_window), "carried"))
        .drop("calendar_day", "carried")
    )


def _n_shards() -> Column:
    return coalesce("n_shards", lit(1))
