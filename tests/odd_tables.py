"""Synthetic input tables for a short road with congestion waves, including edge-case rows."""

import math
import random
from datetime import timedelta

from tests.brute_force import constant_weights
from tests.support import at

ROAD_SENSOR_IDS = ["0001", "0002", "0003", "0004", "0005", "0006"]


def build_input_tables():
    """Return the rows of each input table, keyed by table name."""
    rng = random.Random(11)
    return {
        "minute_series": _generate_series(rng),
        "vehicle_readings": _generate_readings(rng),
        "topic_messages": _generate_messages(rng),
        "monitors": [
            (sensor, 1, "highway" if sensor == "0002" else "urban")
            for sensor in ROAD_SENSOR_IDS
        ]
        + [
            ("stuck", None, None),
            ("rare", 2, "highway"),
            ("gone", 2, None),
            ("silent", 2, None),
        ],
        "monitor_relations": [
            ("0001", ["0001", "0002"]),
            ("0002", [None, "0001", "0002", "0003", "0003"]),
            ("0003", ROAD_SENSOR_IDS[:5]),
            ("0004", [*ROAD_SENSOR_IDS[1:5], "unknown"]),
            ("0005", ["0005", "0004", "0005"]),
            ("0006", None),
            *((sensor, [sensor]) for sensor in ("stuck", "rare", "gone", "silent")),
        ],
        "training_targets": [
            (s,)
            for s in (*ROAD_SENSOR_IDS, "0003", "stuck", "rare", "gone", "silent", "3")
        ],
        "trained_models": [
            (target, at(minute), accuracy, [target], constant_weights(level, 3))
            for target, minute, accuracy, level in [
                ("0001", -300, 0.9, 5),
                ("0002", -300, 0.9, 5),
                ("0002", -200, 0.7, 10),
                ("0003", -200, math.nan, 5),
                ("0004", -200, None, 5),
                ("stuck", -200, 0.2, 8),
            ]
        ],
    }


def _generate_series(rng):
    rows = []
    for position, sensor in enumerate(ROAD_SENSOR_IDS):
        for minute in range(-330, 21):
            speed = 45 + 25 * math.sin((minute - position) / 9) + rng.gauss(0, 7)
            car_count = rng.choice([0, 1, 2, 3, 3, 5, 8])
            speed_sum = -1 if minute % 97 == 0 else int(speed * car_count)
            if rng.random() < 0.9:
                rows.append((sensor, at(minute), speed_sum, car_count))
    rows += [("stuck", at(minute), 160, 2) for minute in range(-200, 21)]
    rows += [
        ("gone", at(minute), rng.randint(10, 90), 1) for minute in range(-300, -200)
    ]
    return [
        *rows,
        ("gone", at(-200), 1023, 1),
        ("rare", at(-100), 50, 1),
        ("rare", at(20), 5, 1),
    ]


def _generate_readings(rng):
    rows = [
        (
            rng.choice([*ROAD_SENSOR_IDS, "0001 ", "1"]),
            rng.randint(-9, 120),
            at(rng.uniform(-70, 70)),
        )
        for _ in range(3000)
    ]
    edge_cases = [
        (None, 5, at()),
        ("0001", None, at()),
        ("0001", 5, None),
        ("", 1023, at(-10_000_000)),
    ]
    return rows + rows[:200] + edge_cases


def _generate_messages(rng):
    rows = []
    for message_id in range(3000):
        payload = f'{{"monitorId":"{rng.choice(ROAD_SENSOR_IDS)}","speed":"{rng.randint(-2, 90):03}"}}'
        received_at = at(rng.uniform(-15, 15))
        delay = timedelta(seconds=rng.expovariate(0.02) - 5)
        rows.append(
            (
                message_id,
                rng.choice([payload] * 9 + [None, "{"]),
                received_at - delay,
                received_at,
            )
        )
    return rows + rows[:200]
