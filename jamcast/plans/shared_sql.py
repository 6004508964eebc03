"""Shared common table expressions (CTEs) for the DuckDB reference queries.

Each is a straightforward, minute-by-minute implementation that shares no logic with the Spark
plans. Timestamps are converted to naive UTC on read, so DuckDB's session time zone has no effect.
"""

READINGS = """
readings AS (
    SELECT monitor_id, speed, make_timestamp(epoch_us(ts)) AS ts
    FROM vehicle_readings
    WHERE monitor_id IS NOT NULL AND ts IS NOT NULL AND speed >= 0
)"""

MESSAGES = """
documents_sent AS (
    SELECT message_id, payload,
           make_timestamp(epoch_us(sent_at)) AS sent_at,
           make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM topic_messages
),
checked AS (
    SELECT *, doc ->> 'monitorId' AS monitor_id,
           CASE WHEN regexp_full_match(doc ->> 'speed', '[+-]?[0-9]+')
                THEN TRY_CAST(doc ->> 'speed' AS INTEGER) END AS speed,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
                WHEN coalesce(json_type(doc, '$.monitorId'), 'NULL')
                     NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'bad_monitor_id'
                WHEN (doc ->> 'speed') IS NULL THEN 'missing_speed'
                WHEN speed IS NULL THEN 'bad_speed'
                WHEN speed < 0 THEN 'negative_speed' END AS reason
    FROM documents_sent
),
valid AS (
    SELECT message_id, monitor_id, speed, sent_at, received_at FROM checked WHERE reason IS NULL
)"""

_OBSERVED = """
observed AS (
    SELECT *, (speed_sum::FLOAT / car_count::FLOAT)::DOUBLE AS avg_speed,
           least(floor(avg_speed / 10), 10)::INTEGER AS level
    FROM series
    WHERE car_count > 0 AND speed_sum >= 0
)"""

SERIES = f"""
series AS (
    SELECT monitor_id, make_timestamp(epoch_us(bucket_ts)) AS bucket_ts, speed_sum, car_count
    FROM minute_series
), {_OBSERVED}"""

LIVE_SERIES = f"""{MESSAGES},
series AS (
    SELECT monitor_id, date_trunc('minute', sent_at) AS bucket_ts,
           sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
    FROM valid GROUP BY ALL
), {_OBSERVED}"""

LATEST_MINUTE = "(SELECT max(bucket_ts) FROM series)"

LISTS = """
lists AS (
    SELECT * FROM monitor_relations
    WHERE len(list_filter(neighbor_ids, lambda entry: entry = target_id)) = 1
),
chosen AS (SELECT * FROM lists WHERE target_id IN (SELECT target_id FROM training_targets))"""

MODELS = """
models AS (
    SELECT * REPLACE (make_timestamp(epoch_us(trained_at)) AS trained_at),
           target_id || '_' || strftime(make_timestamp(epoch_us(trained_at)), '%Y%m%d%H%M%S')
               AS version
    FROM trained_models
),
accepted AS (SELECT * FROM models WHERE accuracy > 0 AND NOT isnan(accuracy)),
in_force AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY trained_at DESC) = 1
)"""

IS_TRAIN = (
    "('0x' || md5('11|' || target_id || '|' || epoch(anchor_ts)::BIGINT)[:8])::BIGINT"
    " < 0.6 * 4294967296"
)

DUMPED_SERIES = """
dumped AS (
    SELECT * FROM (
        SELECT hash_key[10:] AS monitor_id,
               try_strptime(hash_key[:8] || hash_field, '%Y%m%d%H%M') AS bucket_ts,
               TRY_CAST(split_part(hash_value, '_', 1) AS BIGINT) AS speed_sum,
               TRY_CAST(split_part(hash_value, '_', 2) AS BIGINT) AS car_count
        FROM series_dump
        WHERE regexp_full_match(hash_key, '(?s)[0-9]{8}_.+')
          AND regexp_full_match(hash_field, '([01][0-9]|2[0-3])[0-5][0-9]')
          AND regexp_full_match(hash_value, '-?[0-9]{1,18}_[0-9]{1,18}')
    )
    WHERE bucket_ts IS NOT NULL AND car_count > 0
)"""


def parse_minute_sql(time_col: str) -> str:
    """Build an expression that parses a timestamp string to the minute, or null if invalid."""
    pattern = "[0-9]{4}(-[0-9][0-9]?){2} [0-9][0-9]?(:[0-9][0-9]?){2}"
    return f"""CASE WHEN regexp_full_match({time_col}, '{pattern}')
        THEN date_trunc('minute', try_strptime({time_col}, '%Y-%m-%d %H:%M:%S')) END"""


REQUESTS = f"""
requests AS (
    SELECT request_id, target_id, {parse_minute_sql("request_time")} AS anchor_ts
    FROM forecast_requests
)"""

DUMPED_FORECASTS = f"""
stored AS (
    SELECT target_id, anchor_ts, min(level) AS level, count(*) AS n_entries,
           count(DISTINCT level) > 1 AS has_conflict
    FROM (
        SELECT hash_field AS target_id, {parse_minute_sql("hash_key")} AS anchor_ts,
               levels.range::INTEGER AS level
        FROM forecast_dump JOIN range(11) levels ON hash_value = levels.range || '.0'
    )
    WHERE anchor_ts IS NOT NULL GROUP BY target_id, anchor_ts
)"""


def neighbor_entries_sql(table_name: str) -> str:
    """Build a subquery that explodes ``neighbor_ids`` into one row per entry, with its position."""
    return f"""(
        SELECT *, generate_subscripts(neighbor_ids, 1)::INTEGER - 1 AS pos,
               unnest(neighbor_ids) AS neighbor_id
        FROM {table_name}
    )"""


def windows(table_name: str, time_col: str) -> str:
    """Build the ``windows`` and ``snapshots`` CTEs.

    Windows last 20 seconds and slide every 10. A snapshot is a sensor's last window in a minute.
    """
    return f"""
windows AS (
    SELECT monitor_id, window_start, window_start + INTERVAL 20 SECOND AS window_end,
           sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
    FROM (
        SELECT *, time_bucket(INTERVAL 10 SECOND, {time_col}) - to_seconds(unnest([0, 10]))
                   AS window_start
        FROM {table_name}
    )
    GROUP BY ALL
),
snapshots AS (
    SELECT monitor_id, date_trunc('minute', window_end) AS bucket_ts, window_end,
           speed_sum, car_count
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY monitor_id, bucket_ts ORDER BY window_end DESC) = 1
)"""


def vectors(cases_sql: str) -> str:
    """Build the ``vectors`` CTE, adding lag features for each row's neighbors and anchor time."""
    return f"""
cases AS MATERIALIZED (SELECT row_number() OVER () AS case_id, * FROM ({cases_sql})),
slots AS (
    SELECT case_id, pos, neighbor_id, anchor_ts - to_minutes(unnest([3, 2, 1])) AS minute_ts
    FROM {neighbor_entries_sql("cases")}
),
vectors AS (
    SELECT * FROM cases JOIN (
        SELECT case_id, list(coalesce(avg_speed, 60) ORDER BY minute_ts, pos) AS features,
               count(avg_speed)::INTEGER AS n_observed
        FROM slots LEFT JOIN observed ON monitor_id = neighbor_id AND bucket_ts = minute_ts
        GROUP BY case_id
    ) USING (case_id)
)"""


def predictions_sql(cases_sql: str) -> str:
    """Build the ``predictions`` CTE, adding the ``level`` predicted by each row's model version."""
    cases_with_neighbors_sql = f"""SELECT named.*, neighbor_ids
        FROM ({cases_sql}) named JOIN models USING (target_id, trained_at)"""
    return f"""{vectors(cases_with_neighbors_sql)},
predictions AS (
    SELECT *, list_position(margins, list_max(margins)) - 1 AS level
    FROM (
        SELECT vectors.*,
               list_transform(weights, lambda w: list_dot_product(w, features)) AS margins
        FROM vectors JOIN models USING (target_id, trained_at)
    )
)"""


OBSERVED_CASES = """
    SELECT target_id, trained_at, bucket_ts AS anchor_ts, level AS label
    FROM in_force JOIN observed ON monitor_id = target_id"""

REQUESTED_CASES = """
    SELECT target_id, trained_at, anchor_ts, count(*) AS n_requests
    FROM requests JOIN in_force USING (target_id)
    WHERE anchor_ts IS NOT NULL GROUP BY ALL"""

PACKED_COLUMNS = """
    strftime(bucket_ts, '%Y%m%d') || '_' || monitor_id AS hash_key,
    strftime(bucket_ts, '%H%M') AS hash_field,
    speed_sum || '_' || car_count AS hash_value"""
