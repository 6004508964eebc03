"""Queries for the model registry and model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import evaluation, models
from jamcast.plans.inputs import read_series_and_models
from jamcast.plans.shared_sql import MODELS, OBSERVED_CASES, SERIES, predictions_sql
from jamcast.session import materialize
from jamcast.sources.reports import write_metrics
from jamcast.sources.store import Store
from jamcast.sources.tables import read_table, read_tables

_UNSEEN = f"{SERIES}, {MODELS}, {predictions_sql(OBSERVED_CASES + ' WHERE bucket_ts > trained_at')}"


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish models that pass the accuracy threshold.

    Return every trained model with its state: current, replaced or rejected.
    """
    trained_models = read_table(spark, data_dir, "trained_models")
    registry = Store.scratch(spark).registry
    registry.publish(trained_models)
    return registry.states(trained_models)


PUBLISH_MODELS_SQL = f"""
WITH {MODELS}
SELECT target_id, trained_at, models.version,
       CASE WHEN in_force.version IS NOT NULL THEN 'current'
            WHEN accepted.version IS NOT NULL THEN 'replaced' ELSE 'rejected' END AS state,
       accepted.neighbor_ids, accepted.weights
FROM models
LEFT JOIN accepted USING (target_id, trained_at) LEFT JOIN in_force USING (target_id, trained_at)
"""


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target's active model with its most accurate one and flag regressions."""
    return models.compare_current_and_best(
        read_table(spark, data_dir, "trained_models")
    )


CURRENT_MODELS_SQL = f"""
WITH {MODELS},
best AS (
    SELECT *, count(*) OVER (PARTITION BY target_id) AS n_accepted FROM accepted
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY accuracy DESC, trained_at DESC) = 1
)
SELECT target_id, n_accepted, in_force.version, in_force.accuracy, best.version AS best_version,
       best.accuracy AS best_accuracy, in_force.accuracy < best.accuracy AS is_regressed
FROM in_force JOIN best USING (target_id)
"""


def accuracy_gate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target and request coverage at increasing accuracy thresholds."""
    return models.sweep_accuracy_thresholds(
        *read_tables(spark, data_dir, "trained_models", "forecast_requests")
    )


ACCURACY_GATE_SWEEP_SQL = f"""
WITH {MODELS},
gates AS (SELECT range::INTEGER AS gate_percent FROM range(0, 100, 10)),
served AS (
    SELECT gate_percent, target_id, count(*) AS n, arg_max(accuracy, trained_at) AS accuracy
    FROM gates JOIN accepted ON accuracy > gate_percent / 100 GROUP BY ALL
),
asked AS (SELECT target_id, count(*) AS n FROM forecast_requests GROUP BY ALL)
SELECT gate_percent, coalesce(sum(served.n), 0)::BIGINT AS n_models, count(served.n) AS n_targets,
       avg(accuracy) AS mean_accuracy, coalesce(sum(asked.n), 0)::BIGINT AS n_requests
FROM gates LEFT JOIN served USING (gate_percent) LEFT JOIN asked USING (target_id)
GROUP BY ALL
"""


def model_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requested sensors with no usable model, or one trained on a stale neighbor list."""
    table_names = (
        "forecast_requests",
        "trained_models",
        "monitor_relations",
        "training_targets",
    )
    return models.audit_model_coverage(*read_tables(spark, data_dir, *table_names))


MODEL_COVERAGE_AUDIT_SQL = f"""
WITH {MODELS}
SELECT target_id, count(*) AS n_requests,
       target_id IN (SELECT target_id FROM training_targets) AS is_training_target,
       any_value(
           CASE WHEN target_id NOT IN (SELECT target_id FROM models) THEN 'never_trained'
                WHEN version IS NULL THEN 'all_rejected'
                WHEN today.neighbor_ids IS NULL THEN 'no_list'
                WHEN today.neighbor_ids IS DISTINCT FROM in_force.neighbor_ids THEN 'list_changed'
                ELSE 'ok' END
       ) AS status
FROM forecast_requests
LEFT JOIN in_force USING (target_id) LEFT JOIN monitor_relations today USING (target_id)
WHERE target_id IS NOT NULL GROUP BY target_id
"""


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual levels for every observed minute of each sensor with a model."""
    return evaluation.score_history(*read_series_and_models(spark, data_dir))


SCORE_HISTORY_SQL = f"""
WITH {SERIES}, {MODELS}, {predictions_sql(OBSERVED_CASES)}
SELECT target_id, anchor_ts, level, label FROM predictions
"""


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active model's accuracy since training and write a text report."""
    metrics = materialize(
        evaluation.model_accuracy(*read_series_and_models(spark, data_dir))
    )
    write_metrics(metrics, Store.scratch(spark).reports)
    return metrics


MODEL_ACCURACY_SQL = f"""
WITH {_UNSEEN}
SELECT target_id, count(label) AS n_test, count(*) FILTER (level = label) AS n_correct,
       n_correct / nullif(n_test, 0) AS accuracy
FROM in_force LEFT JOIN predictions USING (target_id) GROUP BY target_id
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide confusion matrix of the active models on unseen data."""
    return evaluation.confusion_matrix(
        evaluation.score_unseen(*read_series_and_models(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""
WITH {_UNSEEN}
SELECT label, level, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label
FROM predictions GROUP BY label, level
"""


def accuracy_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per target and hour, using the model that was active at each minute."""
    tables = read_tables(spark, data_dir, "minute_series", "trained_models")
    return evaluation.accuracy_drift(*tables)


_REPLAYED_CASES = """
    SELECT target_id, trained_at, bucket_ts AS anchor_ts, level AS label
    FROM observed ASOF JOIN accepted ON monitor_id = target_id AND bucket_ts > trained_at"""

ACCURACY_DRIFT_BY_HOUR_SQL = f"""
WITH {SERIES}, {MODELS}, {predictions_sql(_REPLAYED_CASES)}
SELECT target_id, date_trunc('hour', anchor_ts) AS hour_ts, count(*) AS n_scored,
       count(*) FILTER (level = label) AS n_correct, count(DISTINCT trained_at) AS n_models,
       n_correct / n_scored AS accuracy
FROM predictions GROUP BY target_id, hour_ts
"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target's model versions on a common holdout set, for rollback or promotion."""
    tables = read_tables(spark, data_dir, "minute_series", "trained_models")
    return evaluation.compare_versions(*tables)


_COMMON_CASES = """
    SELECT target_id, trained_at, bucket_ts AS anchor_ts, level AS label
    FROM (SELECT *, max(trained_at) OVER (PARTITION BY target_id) AS newest FROM models)
    JOIN observed ON monitor_id = target_id AND bucket_ts > newest"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH {SERIES}, {MODELS}, {predictions_sql(_COMMON_CASES)}
SELECT target_id, trained_at, count(label) AS n_test, count(*) FILTER (level = label) AS n_correct,
       row_number() OVER (
           PARTITION BY target_id ORDER BY n_correct DESC, trained_at DESC
       )::INTEGER AS place
FROM models LEFT JOIN predictions USING (target_id, trained_at) GROUP BY target_id, trained_at
"""
