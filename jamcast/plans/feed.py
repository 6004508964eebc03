"""Queries on the raw input: the message topic and uploaded sensor logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.jobs import transfer
from jamcast.operators import feed, messages
from jamcast.plans.shared_sql import MESSAGES, READINGS
from jamcast.schemas import INPUT_TABLES
from jamcast.sources.reports import write_report
from jamcast.sources.store import Store
from jamcast.sources.tables import read_table, read_tables
from jamcast.sources.topic import Topic


def extract_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed reading."""
    return messages.extract_readings(read_table(spark, data_dir, "topic_messages"))


EXTRACT_READINGS_SQL = f"""
WITH {MESSAGES}
SELECT message_id, monitor_id, speed, sent_at AS ts FROM valid
"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with a rejection reason so faulty producers can be fixed."""
    store = Store.scratch(spark)
    validated = messages.validate_messages(
        read_table(spark, data_dir, "topic_messages")
    )
    store.quarantine.replace(messages.filter_invalid_messages(validated))
    return store.quarantine.read().select("message_id", "payload", "reason")


QUARANTINE_MESSAGES_SQL = f"""
WITH {MESSAGES}
SELECT message_id, payload, reason FROM checked WHERE reason IS NOT NULL
"""


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish uploaded readings as wire-format messages to a directory the ingest job can read."""
    store = Store.scratch(spark)
    topic = Topic(f"{store.path}/topic")
    counts = transfer.publish_readings(
        read_table(spark, data_dir, "vehicle_readings"), topic
    )
    report = spark.sql(
        "SELECT :n_published AS n_published, :n_left_out", counts._asdict()
    )
    write_report(report, store.reports, "published")
    published = spark.read.schema(INPUT_TABLES["topic_messages"]).parquet(
        topic.location
    )
    return published.select("payload", "sent_at")


PUBLISH_READINGS_SQL = f"""
WITH {READINGS}
SELECT json_object(
           'monitorId', repeat('0', 4 - length(monitor_id)) || monitor_id,
           'speed', printf('%03d', speed)
       )::VARCHAR AS payload,
       ts AS sent_at
FROM readings
"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which payload fields occur and when, to detect schema drift."""
    return feed.profile_payload_fields(read_table(spark, data_dir, "topic_messages"))


MESSAGE_FIELD_CENSUS_SQL = f"""
WITH {MESSAGES}
SELECT fields.key AS field_name, count(*) AS n_messages,
       count(*) FILTER (fields.type = 'NULL') AS n_null,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM (SELECT * FROM checked WHERE json_type(doc) = 'OBJECT') objects, json_each(objects.doc) fields
GROUP BY ALL
"""


def feed_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, redeliveries, invalid payloads and delay per arrival minute."""
    return feed.feed_health(read_table(spark, data_dir, "topic_messages"))


FEED_HEALTH_BY_MINUTE_SQL = f"""
WITH {MESSAGES}
SELECT date_trunc('minute', received_at) AS minute_ts, count(*) AS n_messages,
       count(*) - count(DISTINCT message_id) AS n_redelivered, count(reason) AS n_invalid,
       count(*) FILTER (received_at > sent_at + INTERVAL 60 SECOND) AS n_late,
       max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM checked GROUP BY ALL
"""


def arrival_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor minutes whose totals differ between event time and arrival time."""
    return feed.compare_event_and_arrival_totals(
        read_table(spark, data_dir, "topic_messages")
    )


ARRIVAL_TIME_SHIFT_SQL = f"""
WITH {MESSAGES},
sent AS (
    SELECT monitor_id, date_trunc('minute', sent_at) AS bucket_ts, sum(speed) AS s, count(*) AS n
    FROM valid GROUP BY ALL
),
received AS (
    SELECT monitor_id, date_trunc('minute', received_at) AS bucket_ts,
           sum(speed) AS s, count(*) AS n
    FROM valid GROUP BY ALL
)
SELECT monitor_id, bucket_ts,
       coalesce(sent.s, 0)::BIGINT AS sent_sum, coalesce(sent.n, 0) AS sent_count,
       coalesce(received.s, 0)::BIGINT AS received_sum, coalesce(received.n, 0) AS received_count
FROM sent FULL JOIN received USING (monitor_id, bucket_ts)
WHERE sent_sum <> received_sum OR sent_count <> received_count
"""


def sensor_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit uploads against the registry for silent sensors, unknown IDs and invalid readings."""
    return feed.audit_sensor_feed(
        *read_tables(spark, data_dir, "vehicle_readings", "monitors")
    )


SENSOR_FEED_AUDIT_SQL = f"""
WITH {READINGS},
sensors AS (SELECT monitor_id FROM monitors UNION SELECT monitor_id FROM vehicle_readings),
sent AS (SELECT monitor_id, count(*) AS n FROM vehicle_readings GROUP BY ALL),
usable AS (SELECT monitor_id, count(*) AS n, max(ts) AS last_ts FROM readings GROUP BY ALL)
SELECT monitor_id, coalesce(sent.n, 0) AS n_readings, coalesce(usable.n, 0) AS n_usable, last_ts,
       CASE WHEN monitor_id NOT IN (SELECT monitor_id FROM monitors) THEN 'unknown'
            WHEN usable.n IS NULL THEN 'silent' ELSE 'active' END AS status
FROM sensors LEFT JOIN sent USING (monitor_id) LEFT JOIN usable USING (monitor_id)
WHERE monitor_id IS NOT NULL
"""


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per sensor and hour to calibrate thresholds."""
    return feed.speed_percentiles(read_table(spark, data_dir, "vehicle_readings"))


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay percentiles per ten-minute window to tune allowed lateness."""
    return feed.delay_percentiles(read_table(spark, data_dir, "topic_messages"))


def active_sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active sensors per minute, hour and day to detect widespread outages."""
    return feed.active_sensor_counts(read_table(spark, data_dir, "vehicle_readings"))
