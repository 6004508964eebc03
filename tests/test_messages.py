"""Tests for parsing, encoding and transport of wire messages."""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from jamcast import schemas
from jamcast.functions.payload import parse_message
from jamcast.jobs.transfer import publish_readings
from jamcast.operators import feed
from jamcast.operators.messages import (
    validate_messages,
    encode_messages,
    extract_readings,
)
from jamcast.sources.topic import (
    Topic,
    from_kafka_records,
    read_messages,
    to_kafka_records,
)
from jamcast.streaming.totals import start_deduplicated_ingest
from tests.support import at, frame, collect_records, collect_sorted_rows

# Synthetic test payloads, many of them intentionally malformed.
PAYLOADS = {
    '{"monitorId":"0015","speed":"035"}': ("0015", 35),
    '{"monitorId":"","speed":"000"}': ("", 0),
    ' {\n"speed" : 35, "x":{"speed":1}, "monitorId":106}\t': ("106", 35),
    '{"monitor\\u0049d":"\\u0030 \\"é\\"","speed":"+7"}': ('0 "é"', 7),
    '{"monitorId":"true","speed":"0000000000002147483647"}': ("true", 2147483647),
    '{"monitorId":"a","speed":"x","speed":"-0","monitorId":"b"}': ("b", 0),
    '{"monitorId":"a","speed":1,"done":7,"log":"' + '\\"x' * 20_000 + '"}': ("a", 1),
    '{"monitorId" : -0 ,"speed":-0}': ("-0", 0),
    '{"speed":5,"monit\\u006Fr\\u0049d":-0}': ("-0", 5),
    None: "not_json_object",
    "": "not_json_object",
    "null": "not_json_object",
    '[{"monitorId":"a","speed":"1"}]': "not_json_object",
    '{"monitorId":"a","speed":"1"': "not_json_object",
    '{"monitorId":"a","speed":"1"} x': "not_json_object",
    '{"monitorId":"a","speed":"1"},{"done":true}]': "not_json_object",
    '{"monitorId":"a","speed":"1"}]': "not_json_object",
    '{"monitorId":"a","speed":"1",}': "not_json_object",
    "{'monitorId':'a','speed':'1'}": "not_json_object",
    '{"monitorId":"a","speed":035}': "not_json_object",
    '{"monitorId":"a","speed":NaN}': "not_json_object",
    '{"monitorId":"a\tb","speed":"1"}': "not_json_object",
    "{}": "bad_monitor_id",
    '{"monitorid":"a","speed":"1"}': "bad_monitor_id",
    '{"monitorId":true,"speed":"1"}': "bad_monitor_id",
    '{"monitorId":1.0,"speed":"1"}': "bad_monitor_id",
    '{"monitorId":["a"],"speed":"1"}': "bad_monitor_id",
    '{"monitorId":"a"}': "missing_speed",
    '{"monitorId":"a","speed":"1","speed":null}': "missing_speed",
    '{"monitorId":"a","speed":"35.5"}': "bad_speed",
    '{"monitorId":"a","speed":1e1}': "bad_speed",
    '{"monitorId":"a","speed":" 35"}': "bad_speed",
    '{"monitorId":"a","speed":"35\\n"}': "bad_speed",
    '{"monitorId":"a","speed":"０３５"}': "bad_speed",
    '{"monitorId":"a","speed":"2147483648"}': "bad_speed",
    '{"monitorId":"a","speed":-2147483649}': "bad_speed",
    '{"monitorId":"a","speed":"-15"}': "negative_speed",
}


class IntegerLiteral(str):
    """A JSON integer literal preserved as a string."""


def parse_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload, parse_int=IntegerLiteral, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def expected_outcome(payload):
    fields = parse_json_object(payload)
    if fields is None:
        return "not_json_object"
    sensor = fields.get("monitorId")
    speed = fields.get("speed")
    if not isinstance(sensor, str):
        return "bad_monitor_id"
    if speed is None:
        return "missing_speed"
    is_integer = isinstance(speed, str) and re.fullmatch(r"[+-]?[0-9]+", speed)
    if not is_integer or not -(2**31) <= int(speed) < 2**31:
        return "bad_speed"
    return "negative_speed" if int(speed) < 0 else (sensor, int(speed))


def make_messages_df(spark, payloads):
    rows = [(index, payload, at(0), at(2)) for index, payload in enumerate(payloads)]
    return frame(spark, schemas.MESSAGES, rows).repartition(4)


def collect_parse_outcomes(spark, payloads):
    validated_df = validate_messages(make_messages_df(spark, payloads))
    rows = collect_sorted_rows(
        validated_df, "message_id", "reason", "monitor_id", "speed"
    )
    return [reason or (sensor, speed) for _, reason, sensor, speed in rows]


def generate_mutated_payloads(count):
    """Generate synthetic payloads by randomly deleting, replacing or inserting a few characters."""
    rng = random.Random(5)
    seed_payloads = [payload for payload in PAYLOADS if payload and len(payload) < 100]
    tokens = [
        *'{}[]",:\\ \n\f-+.e19s',
        "",
        "",
        "null",
        '"speed":',
        ',"monitorId":7',
        ',"k":[{}]',
    ]
    payloads = []
    for _ in range(count):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos] + rng.choice(tokens) + payload[pos + rng.randint(0, 1) :]
            )
        payloads.append(payload)
    return payloads


def test_payloads_yield_expected_reading_or_rejection_reason(spark):
    assert dict(zip(PAYLOADS, collect_parse_outcomes(spark, PAYLOADS))) == PAYLOADS


def test_mutated_payload_outcomes_match_stdlib_parser(spark):
    payloads = generate_mutated_payloads(20_000)
    expected = [expected_outcome(payload) for payload in payloads]
    outcome_counts = Counter(
        outcome if isinstance(outcome, str) else "valid" for outcome in expected
    )
    assert len(outcome_counts) == 6 and min(outcome_counts.values()) > 10
    cases = zip(payloads, collect_parse_outcomes(spark, payloads), expected)
    assert [case for case in cases if case[1] != case[2]] == []


def test_parse_message_extracts_top_level_fields(spark):
    payloads = [*PAYLOADS, *generate_mutated_payloads(3000)]
    parsed_df = make_messages_df(spark, payloads).withColumn(
        "fields", parse_message(col("payload"))
    )
    for row in collect_records(parsed_df):
        expected = parse_json_object(row["payload"])
        if expected is None:
            assert row["fields"] is None
            continue
        assert sorted(name for name, _ in row["fields"]) == sorted(expected)
        for name, value in row["fields"]:
            if expected[name] is None or type(expected[name]) is str:
                assert value == expected[name]


def test_field_profile_counts_only_last_occurrence_of_duplicate_key(spark):
    payloads = [
        '{"a":null,"a":1}',
        '{"a":1,"A":2,"a":null}',
        '{"b":{"a":1}}',
        '[{"a":1}]',
    ]
    profile_df = feed.profile_payload_fields(make_messages_df(spark, payloads))
    assert collect_sorted_rows(profile_df, "field_name", "n_messages", "n_null") == [
        ("A", 1, 0),
        ("a", 2, 1),
        ("b", 1, 0),
    ]


def test_strict_mode_fails_on_invalid_message_despite_column_pruning(spark):
    valid_payload = '{"monitorId":"0001","speed":"010"}'
    assert (
        extract_readings(
            make_messages_df(spark, [valid_payload, valid_payload]), on_error="fail"
        ).count()
        == 2
    )
    with pytest.raises(PySparkException, match="Invalid message 1: not_json_object"):
        extract_readings(
            make_messages_df(spark, [valid_payload, None]), on_error="fail"
        ).count()


def test_readings_use_configured_time_source(spark):
    messages_df = make_messages_df(spark, ['{"monitorId":"0001","speed":"010"}'])
    assert collect_sorted_rows(extract_readings(messages_df), "ts") == [(at(0),)]
    assert collect_sorted_rows(
        extract_readings(messages_df, time_source="received_at"), "ts"
    ) == [(at(2),)]
    assert collect_sorted_rows(
        extract_readings(messages_df, time_source="clock"), "ts"
    )[0][0] > at(2)


def test_encoding_pads_without_truncation_and_round_trips(spark):
    readings = [
        ("15", 35, at()),
        ("123456", 1023, at()),
        ('a"\\ ', 0, at()),
        ("1", -1, at()),
    ]
    messages_df = encode_messages(frame(spark, schemas.READINGS, readings))
    assert collect_sorted_rows(messages_df, "payload")[0] == (
        '{"monitorId":"0015","speed":"035"}',
    )
    parsed_df = extract_readings(messages_df.withColumn("message_id", lit(0)))
    assert collect_sorted_rows(parsed_df, "monitor_id", "speed") == [
        ("0015", 35),
        ("123456", 1023),
        ('a"\\ ', 0),
    ]


def test_identical_published_readings_are_ingested_as_distinct_messages(
    spark, store, tmp_path
):
    readings = [
        ("7", 30, at()),
        ("7", 30, at()),
        (None, 1, at()),
        ("7", None, at()),
        ("7", 1, None),
    ]
    topic = Topic(f"{tmp_path}/topic")
    for _ in range(2):
        assert publish_readings(frame(spark, schemas.READINGS, readings), topic) == (
            2,
            3,
        )
    start_deduplicated_ingest(
        read_messages(spark, topic), store, interval=None
    ).awaitTermination()
    assert collect_sorted_rows(store.series.read().drop("day")) == [
        ("0007", at(), 120, 4)
    ]


def test_kafka_round_trip_preserves_payload_and_sent_at(spark):
    sent_df = frame(spark, "payload string, sent_at timestamp", [("é", at(0, 0.25))])
    delivered_df = to_kafka_records(sent_df).withColumns(
        {
            "value": col("value").cast("binary"),
            "partition": lit(2),
            "offset": lit(5).cast("bigint"),
            "timestamp": lit("2025-06-05 00:01:00Z").cast("timestamp"),
            "timestampType": lit(1),
        }
    )
    assert collect_sorted_rows(from_kafka_records(delivered_df)) == [
        (2**49 + 5, "é", at(0, 0.25), at(1))
    ]
    assert collect_sorted_rows(
        from_kafka_records(delivered_df.drop("headers")), "sent_at"
    ) == [(at(1),)]


def test_producer_timestamp_is_not_used_as_arrival_time(spark):
    record_df = spark.sql(
        "SELECT 0 AS partition, 0L AS offset, binary('') AS value, 0 AS timestampType, "
        "TIMESTAMP '2999-01-01 00:00:00Z' AS timestamp"
    )
    checks_df = from_kafka_records(record_df).selectExpr(
        "sent_at > now()", "received_at = now()"
    )
    assert collect_sorted_rows(checks_df) == [(True, True)]
