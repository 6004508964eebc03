"""Correlations between two tiles of sensors, by matrix products in place of joined pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from jamcast.kernels.arrays import (
    BatchFunction,
    TableFunction,
    flatten_to_numpy,
    build_keyed_table,
    iter_rows,
)

RANKING_DECIMALS = 6

# A spread this far below the sum of squares has lost digits, and is worked out again pair by pair.
_PRECISION_LOSS_THRESHOLD = 1e-4


def make_moment_aggregator(keys: Sequence[str]) -> TableFunction:
    """A group function for the six ``sums`` behind each target's correlation with each candidate.

    They are the number of pairs, both means, both sums of squared deviations, and the sum of their
    products. A constant side has a spread of exactly zero.

    A block of speeds starts one minute early, so dropping its last value gives the lagged series.
    """

    def sum_moments(blocks: pa.Table) -> pa.Table:
        speeds = flatten_to_numpy(blocks["speeds"]).reshape(len(blocks), -1)
        times, column = np.unique(
            flatten_to_numpy(blocks["block"]), return_inverse=True
        )
        slot = flatten_to_numpy(blocks["slot"])
        tile = flatten_to_numpy(blocks["tile"])

        def side(name: str, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            size = blocks[f"n_{name}s"][0].as_py()
            chosen = tile == blocks[f"{name}_tile"][0].as_py()
            grid = np.full((size, len(times), values.shape[1]), np.nan)
            grid[slot[chosen], column[chosen]] = values[chosen]
            grid = grid.reshape(size, -1)
            return np.nan_to_num(grid), 1.0 - np.isnan(grid)

        y, has_y = side("target", speeds[:, 1:])
        x, has_x = side("candidate", speeds[:, :-1])
        factors = [
            (has_y, has_x),
            (has_y, x),
            (y, has_x),
            (has_y, x * x),
            (y * y, has_x),
            (y, x),
        ]
        n, sum_x, sum_y, xx, yy, xy = (left @ right.T for left, right in factors)
        mean_x = sum_x / np.maximum(n, 1)
        mean_y = sum_y / np.maximum(n, 1)
        spreads = xx - sum_x * mean_x, yy - sum_y * mean_y, xy - sum_x * mean_y
        sums = np.array([n, mean_x, mean_y, *spreads])
        imprecise = (spreads[0] < _PRECISION_LOSS_THRESHOLD * xx) | (
            spreads[1] < _PRECISION_LOSS_THRESHOLD * yy
        )
        for target in np.flatnonzero(imprecise.any(axis=1)):
            chosen = imprecise[target]
            both = has_x[chosen] * has_y[target]
            sums[1:, target, chosen] = _centred_moments(
                x[chosen], y[target] * both, both
            )
        return build_keyed_table(blocks, keys, sums=[sums.ravel()])

    return sum_moments


def make_top_k_selector(keys: Sequence[str], top: int, min_pairs: int) -> BatchFunction:
    """A group function that keeps each target's ``top`` candidates of one tile, ties by slot."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for source in iter_rows(batches):
            week = flatten_to_numpy(source["sums"]).reshape(6, -1)
            total = week if total is None else _merge_moments(total, week)
        tiles = source.select(keys).to_pylist()[0]
        n, _, _, xx, yy, xy = total.reshape(
            6, tiles["n_targets"], tiles["n_candidates"]
        )
        usable = (xx > 0) & (yy > 0) & (n >= min_pairs)
        if tiles["target_tile"] == tiles["candidate_tile"]:
            np.fill_diagonal(usable, False)
        correlation = xy / np.sqrt(np.where(usable, xx * yy, 1.0))
        strength = np.where(usable, correlation.round(RANKING_DECIMALS), -np.inf)

        leaders = np.argsort(-strength, axis=1, kind="stable")[:, :top]
        target, place = np.nonzero(np.take_along_axis(usable, leaders, axis=1))
        pair = (target, leaders[target, place])
        yield from build_keyed_table(
            source,
            keys,
            np.zeros(len(target)),
            target_slot=pair[0].astype(np.int32),
            candidate_slot=pair[1].astype(np.int32),
            n_pairs=n[pair].astype(np.int64),
            correlation=correlation[pair].clip(-1.0, 1.0),
            strength=strength[pair],
        ).to_batches()

    return pick


def _centred_moments(
    x: np.ndarray, y: np.ndarray, both: np.ndarray
) -> list[np.ndarray]:
    """Means and spreads of each row where ``both`` is set, measured from its own first pair."""
    n = both.sum(axis=1)
    first = both.argmax(axis=1, keepdims=True)
    origins = [np.take_along_axis(side, first, axis=1) for side in (x, y)]
    dx, dy = ((side - origin) * both for side, origin in zip((x, y), origins))
    means = [
        origin[:, 0] + side.sum(axis=1) / n for side, origin in zip((dx, dy), origins)
    ]
    pairs = (dx, dx), (dy, dy), (dx, dy)
    return means + [
        (a * b).sum(axis=1) - a.sum(axis=1) * b.sum(axis=1) / n for a, b in pairs
    ]


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The sums of two periods together (Chan, Golub and LeVeque, 1979)."""
    n = first[0] + second[0]
    share, (dx, dy) = second[0] / np.maximum(n, 1), second[1:3] - first[1:3]
    spreads = (
        first[3:]
        + second[3:]
        + first[0] * share * np.array([dx * dx, dy * dy, dx * dy])
    )
    return np.array([n, first[1] + share * dx, first[2] + share * dy, *spreads])
