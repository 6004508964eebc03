"""Vectorized prediction for every requested minute in a batch of panels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jamcast.kernels.arrays import BatchFunction, flatten_to_numpy, to_speed_matrix

# Keep batches small enough for their margins to fit in the CPU cache.
PANELS_PER_BATCH = 512


def make_panel_scorer(
    keys: Sequence[str], lookback: int, block_minutes: int
) -> BatchFunction:
    """Build a batch function that scores panels and emits one row per requested minute.

    Each panel must include its model's ``weights``, ``lags`` and ``fills``.
    """

    def score_same_shape(
        panels: pa.RecordBatch, n_sensors: int, lags: int
    ) -> pa.RecordBatch:
        length = lookback + block_minutes
        grid = to_speed_matrix(panels["panel"].flatten(), length).reshape(
            len(panels), n_sensors, length
        )
        n_levels = len(panels["weights"][0])
        weights = flatten_to_numpy(panels["weights"]).reshape(
            len(panels), n_levels, lags * n_sensors
        )
        minute_mask = (
            flatten_to_numpy(panels["mask"])[:, None] >> np.arange(block_minutes)
        ) & 1
        row, offset = np.nonzero(minute_mask)
        fill_values = flatten_to_numpy(panels["fills"]).reshape(len(panels), n_sensors)

        # Sum one feature at a time to match Spark SQL bit for bit, so ties resolve identically.
        margins = np.zeros((len(row), n_levels))
        n_observed = np.zeros(len(row), np.int32)
        for feature, feature_weights in enumerate(weights.transpose(2, 0, 1).copy()):
            step, sensor_index = divmod(feature, n_sensors)
            speed = grid[row, sensor_index, offset + lookback - lags + step]
            is_observed = ~np.isnan(speed)
            speed = np.where(is_observed, speed, fill_values[row, sensor_index])
            margins += feature_weights.take(row, axis=0) * speed[:, None]
            n_observed += is_observed

        target_speed = to_speed_matrix(panels["own"], length)[row, offset + lookback]
        return pa.record_batch(
            {name: panels[name].take(row) for name in (*keys, "block")}
            | {
                "offset": offset.astype(np.int32),
                "level": margins.argmax(axis=1).astype(np.int32),
                "n_observed": n_observed,
                "avg_speed": pa.array(target_speed, mask=np.isnan(target_speed)),
            }
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = flatten_to_numpy(pc.list_value_length(batch["panel"]))
            shapes = np.column_stack([sizes, flatten_to_numpy(batch["lags"])])
            for n_sensors, lags in np.unique(shapes, axis=0).tolist():
                if lags > lookback:
                    raise ValueError(
                        f"A model needs {lags} minutes of history, not {lookback}."
                    )
                indices = np.flatnonzero((shapes == (n_sensors, lags)).all(axis=1))
                for chunk in np.split(
                    indices, range(PANELS_PER_BATCH, len(indices), PANELS_PER_BATCH)
                ):
                    yield score_same_shape(batch.take(chunk), n_sensors, lags)

    return score_batches
