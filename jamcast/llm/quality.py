"""Quality filtering with weak supervision.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation
(EM) estimates each rule's accuracy on good and bad documents from agreement between rules, without
labels (Dawid and Skene, 1979). Documents are scored by their posterior probability of being good,
so a single unreliable rule cannot reject a document.

Spark aggregates the documents into counts per vote pattern. There are at most 3 ** n_rules
patterns, and their counts are sufficient statistics for EM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from jamcast.llm.frames import apply_in_slices, with_struct_fields
from jamcast.llm.kernels.measures import METRIC_NAMES, measure

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_RULES = 12

# Label model priors, and their strength as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_STRENGTH = 20
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on the quality metrics. The rule abstains if both are false or null."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


QUALITY_RULES = (
    QualityRule("length", "n_words >= 50", "n_words < 20"),
    QualityRule(
        "word_length",
        "word_chars between 3.5 * n_words and 8 * n_words",
        "word_chars not between 3 * n_words and 12 * n_words",
    ),
    QualityRule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "punctuation",
        "n_punctuation < 0.07 * word_chars",
        "n_punctuation > 0.11 * word_chars",
    ),
    QualityRule(
        "digits", "n_digits < 0.05 * word_chars", "n_digits > 0.25 * word_chars"
    ),
    QualityRule(
        "capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations < 0.03 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    QualityRule(
        "plain_words", "n_plain_words > 0.85 * n_words", "n_plain_words < 0.7 * n_words"
    ),
    QualityRule(
        "sentences",
        "n_sentence_ends between 0.02 * n_words and 0.25 * n_words",
        "n_words >= 50 and n_sentence_ends not between 0.005 * n_words and 0.5 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    QualityRule(
        "echoed_words", "n_echo_words < 0.05 * n_words", "n_echo_words > 0.2 * n_words"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents, and each rule's accuracy on good and bad documents."""

    rules: tuple[QualityRule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and the log-likelihood ratios of good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its quality metrics."""
        prior, good_weights, bad_weights = self.evidence()
        log_odds = lit(prior)
        for rule, good, bad in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            log_odds += lit([bad, 0.0, good])[rule.vote() + 1]
        return 1 / (1 + exp(-log_odds))


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols``
    counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, ``n_repeat_words`` counts words in 5-grams that occur more than once, and
    ``n_echo_words`` counts words equal to the previous word.

    All metrics are 0 for null or empty text. Existing columns with the same names are replaced.
    """
    fields = ", ".join(f"{name} long" for name in METRIC_NAMES)
    return with_struct_fields(docs, apply_in_slices(measure, "text", fields))


def fit_label_model(
    metrics: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows. Empty input returns the priors."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Use between 1 and {MAX_RULES} rules.")
    pattern = sum((rule.vote() + 1) * 3**index for index, rule in enumerate(rules))
    counts = (
        metrics.groupBy(pattern.alias("pattern")).count().toArrow().sort_by("pattern")
    )
    votes = counts["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(rules)) % 3 - 1
    return estimate_accuracies(tuple(rules), votes, counts["count"].to_numpy())


def estimate_accuracies(
    rules: tuple[QualityRule, ...], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on the vote patterns and their counts until convergence."""
    good_votes = (votes > 0).astype(float)
    bad_votes = (votes < 0).astype(float)
    has_vote = good_votes + bad_votes

    def smooth_rate(count: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
        return (count + _PRIOR_STRENGTH * prior) / (total + _PRIOR_STRENGTH)

    n_good = n_bad = np.zeros(len(counts))
    while True:
        model = LabelModel(
            rules,
            float(
                smooth_rate(n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE)
            ),
            smooth_rate(
                n_good @ good_votes, n_good @ has_vote, _PRIOR_ACCURACY_ON_GOOD
            ),
            smooth_rate(n_bad @ bad_votes, n_bad @ has_vote, _PRIOR_ACCURACY_ON_BAD),
        )
        prior, good_weights, bad_weights = model.evidence()
        expected_good = counts / (
            1 + np.exp(-prior - good_votes @ good_weights - bad_votes @ bad_weights)
        )
        delta = (
            np.abs(expected_good - n_good).sum()
            + np.abs(counts - expected_good - n_bad).sum()
        )
        if delta <= _CONVERGENCE_TOLERANCE * counts.sum():
            return model
        n_good = expected_good
        n_bad = counts - expected_good


def score_quality(
    metrics: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add or replace ``quality``, ``failed_rules``, ``base_failed`` and ``kept`` in ``metrics``.

    ``quality`` is the posterior, and ``failed_rules`` lists the rules that voted bad. A document
    is kept if it scores at least ``min_quality`` and passes the base filter. Regardless of votes,
    that filter rejects documents with fewer than ten words (including null text) or with over 20%
    of their words in repeated 5-grams. Rows are scored independently, so duplicates get the same
    result.
    """
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    failed_rules = array(*(when(rule.vote() < 0, rule.name) for rule in model.rules))
    scored = metrics.withColumns(
        {
            "quality": model.probability(),
            "failed_rules": array_compact(failed_rules),
            "base_failed": base_failed,
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )
