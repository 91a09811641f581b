"""Train a linear classifier with positive-unlabelled (PU) learning.

Unlabelled text is a mixture whose positive fraction is the class prior. The negative risk can
therefore be estimated without negative examples, as the risk on the mixture minus the risk on its
positives. Kiryo et al. (2017) keep this estimate non-negative, as a negative value is overfitting.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of training documents in each of the positive and unlabelled samples.
SAMPLE_ROWS = 20_000

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class IncidenceMatrix:
    """Sparse count matrix in coordinate (COO) format, with left and right vector multiplication."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer `vector @ matrix` to `__rmatmul__`.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows], self.shape[1])


Features = np.ndarray | IncidenceMatrix


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier parameters and the class prior used to fit them."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(
        self, features: Features, offsets: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return a score in [0, 1] for each row, where higher means more likely positive."""
        return _sigmoid(features @ self.weights + self.bias + offsets)


def draw_training_sample(
    docs: DataFrame, positives: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each sampled `text` with a hash `key` and its `positive` and `unlabelled` counts.

    Each sample has at most `sample_rows` rows. `positives` lists the known positive `doc_id`s.
    Unlabelled texts are sampled from all documents, including known positives, so that they are
    representative of the corpus. Sampling is based on id hashes and is deterministic.
    """
    ids = docs.select("doc_id")

    def sample_ids(candidates: DataFrame, is_positive: bool) -> DataFrame:
        sample_hash = F.xxhash64("doc_id", F.lit(is_positive))
        # Downsample first, since a limit collects `sample_rows` from every partition into one task.
        downsampled = candidates.where(
            F.pmod(sample_hash, F.lit(candidates.count() + 1)) < 2 * sample_rows
        ).distinct()
        return (
            downsampled.orderBy(sample_hash)
            .limit(sample_rows)
            .withColumn("positive", F.lit(is_positive))
        )

    positive_ids = ids.join(positives.select("doc_id"), "doc_id", "left_semi")
    sampled_ids = F.broadcast(
        sample_ids(positive_ids, True).union(sample_ids(ids.dropna(), False))
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(sampled_ids, "doc_id")
        .groupBy("doc_id", "positive")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(
            F.count_if("positive").alias("positive"),
            F.expr("count_if(NOT positive) AS unlabelled"),
        )
        .withColumn("key", F.xxhash64("text"))
    )


def fit(
    features: Features,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    weight_decay: float,
    expected_weights: np.ndarray | float = 0.0,
    offsets: np.ndarray | float = 0.0,
) -> LinearModel:
    """Fit a linear model by minimising the non-negative PU risk under the sigmoid loss.

    `positive` and `unlabelled` count each row's occurrences in the two samples. Whenever the
    estimated negative risk is below zero, the step performs gradient ascent on it instead. An L2
    penalty of strength `weight_decay` shrinks the weights towards `expected_weights`. `offsets` are
    fixed terms added to each row's log odds, and must also be passed when scoring. With no
    positives, or a prior of 0, every score is 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the class prior must be from 0 to 1")
    if prior == 0 or not positive.any():
        return LinearModel(np.zeros(features.shape[1]), -math.inf, 0.0)
    pos_weights = prior * positive / positive.sum()
    neg_weights = unlabelled / max(unlabelled.sum(), 1) - pos_weights

    parameters, first_moment, second_moment = np.zeros((3, features.shape[1] + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        scores = _sigmoid(features @ parameters[1:] + parameters[0] + offsets)
        loss_weights = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        logit_grads = loss_weights * scores * (1 - scores)
        gradient = np.append(
            logit_grads.sum(),
            logit_grads @ features + weight_decay * (parameters[1:] - expected_weights),
        )
        # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return LinearModel(parameters[1:], parameters[0], prior)


def estimate_prior(
    features: Features,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    weight_decay: float,
) -> float:
    """Estimate the positive fraction of unlabelled rows by best-bin estimation (Garg et al., 2021).

    Nearly all rows above a high score threshold are positive. The prior is therefore the fraction
    of unlabelled rows above the threshold divided by the fraction of positives above it. Here,
    `positive` and `unlabelled` are boolean masks. Rows are scored out of fold, using two folds.
    """
    if not (positive.any() and unlabelled.any()):
        return 0.0
    scores = np.zeros(len(positive))
    is_even = np.arange(len(positive)) % 2 == 0
    for holdout in (is_even, ~is_even):
        model = fit(
            features, positive & ~holdout, unlabelled & ~holdout, 0.5, weight_decay
        )
        scores[holdout] = model.scores(features)[holdout]
    positive_scores = np.sort(scores[positive])
    unlabelled_scores = np.sort(scores[unlabelled])
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(sample, positive_scores) / len(sample)
        for sample in (positive_scores, unlabelled_scores)
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * len(sample)))
        for sample in (positive_scores, unlabelled_scores)
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return min(1.0, float(unlabelled_tail[best_bin] / positive_tail[best_bin]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
