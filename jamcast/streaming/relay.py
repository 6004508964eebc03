"""Forward a stream of readings to the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from jamcast.operators.messages import encode_messages, is_valid_reading
from jamcast.sources.topic import Topic, publish_stream
from jamcast.streaming.runner import BATCH_INTERVAL, start_writer


def start_relay(
    readings: DataFrame,
    topic: Topic,
    checkpoint: str,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Publish readings as they arrive. Each progress report counts the invalid ones dropped."""
    observed = readings.observe(
        "relay", count_if(~is_valid_reading()).alias("n_left_out")
    )
    return start_writer(
        publish_stream(encode_messages(observed), topic), checkpoint, interval
    )
