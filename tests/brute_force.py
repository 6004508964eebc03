"""Brute-force reference implementations for tests to compare against."""

import random
from collections import defaultdict

import numpy as np

from tests.support import MINUTE, at


def mean_speed(speed_sum, car_count):
    return float(np.float32(speed_sum) / np.float32(car_count))


def level_of(speed):
    return min(int(speed // 10), 10)


def observed_mean_speeds(series):
    """Return the mean speed for each observed (sensor, minute) in the series tuples."""
    return {
        (sensor, minute): mean_speed(total, count)
        for sensor, minute, total, count in series
        if count > 0 and total >= 0
    }


def features(speeds, sensors, anchor, lags=3, fill_value=60.0):
    minutes = [anchor - lag * MINUTE for lag in range(lags, 0, -1)]
    return [
        speeds.get((sensor, minute), fill_value)
        for minute in minutes
        for sensor in sensors
    ]


def predict_level(weights, vector):
    margins = [sum(w * x for w, x in zip(row, vector, strict=True)) for row in weights]
    return margins.index(max(margins))


def components(nodes, edges):
    """Return the connected components of an undirected graph."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    unvisited, result = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        unvisited -= component
        result.append(component)
    return result


def shortest_distances(edges, sources):
    """Return (hops, nearest source) for each node with a directed path to a source."""
    distances = {source: (0, source) for source in sources}
    while True:
        candidates = sorted(
            (distances[b][0] + 1, distances[b][1], a)
            for a, b in edges
            if b in distances
        )
        previous_size = len(distances)
        for hops, nearest, node in candidates:
            distances.setdefault(node, (hops, nearest))
        if len(distances) == previous_size:
            return distances


def log_loss(weights, x, labels):
    """Return the total log loss of a softmax model, using the natural logarithm."""
    margins = np.asarray(x) @ np.asarray(weights).T
    return float(
        (np.logaddexp.reduce(margins, axis=1) - margins[range(len(x)), labels]).sum()
    )


def min_log_loss(x, labels, iterations=600):
    """Return the minimum total log loss found by BFGS, independently of the library's solver."""
    basis, singular_values, _ = np.linalg.svd(np.asarray(x), full_matrices=False)
    x = basis[:, singular_values > 1e-9 * singular_values[0]]
    classes, labels = np.unique(labels, return_inverse=True)
    one_hot = np.eye(len(classes))[labels]

    def loss_and_gradient(weights):
        margins = x @ weights.reshape(len(classes), -1).T
        log_probs = margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)
        return (
            -(log_probs * one_hot).sum(),
            ((np.exp(log_probs) - one_hot).T @ x).ravel(),
        )

    weights = np.zeros(len(classes) * x.shape[1])
    inv_hessian = np.eye(len(weights)) * 100
    loss, gradient = loss_and_gradient(weights)
    for _ in range(iterations):
        step = -inv_hessian @ gradient
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step + 1e-12:
            step /= 2
        grad_diff = trial[1] - gradient
        weights, (loss, gradient) = weights + step, trial
        if (curvature := step @ grad_diff) < 1e-9:
            break
        scaled_diff = inv_hessian @ grad_diff
        inv_hessian += (
            np.outer(step, step) * (curvature + grad_diff @ scaled_diff) / curvature**2
        )
        inv_hessian -= (
            np.outer(scaled_diff, step) + np.outer(step, scaled_diff)
        ) / curvature
    return loss


def random_series(sensors, minutes, density=0.6, seed=1):
    """Generate sparse series tuples, a few of them unobserved (no vehicles or a negative sum)."""
    rng = random.Random(seed)
    return [
        (
            sensor,
            at(minute),
            rng.randint(-10, 330),
            rng.choice([0, 2, 3, 3, 3, 3, 4, 4, 7]),
        )
        for sensor in sensors
        for minute in minutes
        if rng.random() < density
    ]


def random_weights(n_features, seed=1):
    """Generate weights in multiples of 1/8, so margins are exact and ties are reproducible."""
    rng = random.Random(seed)
    return [[rng.randint(-8, 8) / 8 for _ in range(n_features)] for _ in range(11)]


def constant_weights(level, n_features):
    """Return weights that predict ``level`` for any positive speeds."""
    return [[float(row == level)] * n_features for row in range(11)]
