"""Column expressions for average speed, speed level and congestion status."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

# Speed levels are 10 km/h buckets numbered 0 to 10. Levels 4 and above count as clear.
LEVEL_WIDTH = 10
MAX_LEVEL = 10
N_LEVELS = MAX_LEVEL + 1
CLEAR_LEVEL = 4

# Speeds in km/h imputed for minutes with no vehicles, since an empty road implies free flow.
FREE_FLOW_SPEED = 60.0
ROAD_CLASS_FILLS = MappingProxyType({"highway": 120.0})


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _to_float32(value: Column | str) -> Column:
    # Division widens to double; without the 1F, Spark would optimize away the cast as lossless.
    return _to_column(value).cast("float") * expr("1F")


def average_speed(
    speed_sum: Column | str = "speed_sum", car_count: Column | str = "car_count"
) -> Column:
    """Compute the mean speed per vehicle at the float32 precision used for training."""
    return (
        try_divide(_to_float32(speed_sum), _to_float32(car_count))
        .cast("float")
        .cast("double")
    )


def impute_speed(
    avg_speed: Column | str, fill_value: Column | float = FREE_FLOW_SPEED
) -> Column:
    """Replace null speeds with ``fill_value``, which defaults to the free-flow speed."""
    return coalesce(
        _to_column(avg_speed).cast("double"), lit(fill_value).cast("double")
    )


def free_flow_speed(
    road_class: Column | str,
    speed_by_class: Mapping[str, float] = ROAD_CLASS_FILLS,
    default: float = FREE_FLOW_SPEED,
) -> Column:
    """Look up the free-flow speed for a road class, falling back to ``default``."""
    if min([default, *speed_by_class.values()]) < 0:
        raise ValueError("A free-flow speed cannot be negative.")
    cases = [
        when(_to_column(road_class) == name, float(speed))
        for name, speed in speed_by_class.items()
    ]
    return coalesce(*cases, lit(float(default)))


def speed_level(
    avg_speed: Column | str = "avg_speed",
    width: int = LEVEL_WIDTH,
    max_level: int = MAX_LEVEL,
) -> Column:
    """Bucket speeds into levels of ``width`` km/h, capped at ``max_level``. Nulls are preserved."""
    bucket = _to_column(avg_speed) / width
    return when(bucket >= max_level, max_level).otherwise(bucket.cast("int"))


def level_midpoint_speed(level: Column | str) -> Column:
    """Return the midpoint speed of a level's bucket."""
    return (_to_column(level) + 0.5) * LEVEL_WIDTH


def is_clear(level: Column | str = "level", threshold: int = CLEAR_LEVEL) -> Column:
    """Return whether the level meets the threshold for clear traffic."""
    return _to_column(level) >= threshold


def congestion_status(
    level: Column | str = "level", threshold: int = CLEAR_LEVEL
) -> Column:
    """Classify a level as ``clear`` or ``congested``, or ``no_model`` if it is null."""
    clear = is_clear(level, threshold)
    return when(clear, "clear").when(~clear, "congested").otherwise("no_model")
