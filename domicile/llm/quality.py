"""A weakly supervised quality classifier that requires no labelled documents.

Heuristic labellers vote on every document. Expectation-maximisation (Dawid and Skene, 1979)
estimates each labeller's accuracy from their agreement, which converts a document's votes into a
probability of being good. These soft labels train a logistic regression on hashed features, which
can also score documents on which the labellers abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, lit, pmod, xxhash64

from domicile.llm.arrays import lists, offsets_to_row_indices, concat_ranges
from domicile.llm.frames import text_or_empty, with_arrow_columns
from domicile.llm.text_signals import FEATURE_BITS, GOOD, JUNK, LABELLERS, TextSignals

# Prior on labeller accuracy, as pseudo-counts: 1.8 correct votes out of 2 for each class.
PRIOR_VOTES, PRIOR_ACCURACY = 2.0, 0.9
EM_TOLERANCE, EM_STEPS = 1e-9, 500

TRAINING_STEPS = 1500
BATCH_ROWS = 32
LEARNING_RATE = 2.0


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labeller's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to the distinct rows of `votes`, weighted by their corpus `counts`."""
        p_good = 0.25 ** (votes == JUNK).sum(axis=1)
        for _ in range(EM_STEPS):
            good_accuracy = np.maximum(
                _labeller_accuracy(votes, GOOD, counts * p_good), 0.5
            )
            # Clamp so that a vote may be uninformative but never favours the opposite class.
            junk_accuracy = np.maximum(
                _labeller_accuracy(votes, JUNK, counts * (1 - p_good)),
                1 - good_accuracy,
            )
            model = cls(
                (counts @ p_good + 2) / (counts.sum() + 3), good_accuracy, junk_accuracy
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < EM_TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of `votes`."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        log_likelihood_ratio = (votes == GOOD) @ good_weights - (
            votes == JUNK
        ) @ junk_weights
        return _sigmoid(_logit(self.good_share) + log_likelihood_ratio)


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size logistic regression, with the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add `quality_score` (0 to 1) and `accepted` (true if the score is at least `min_score`).

        Null texts and texts without words score 0. Identical texts get the same score.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def score_batch(texts: pa.Array) -> tuple:
            signals = TextSignals(texts)
            offsets, indices, values = signals.features()
            sums = np.bincount(
                offsets_to_row_indices(offsets),
                weights.value[indices] * values,
                len(texts),
            )
            return (np.where(signals.counts > 0, _sigmoid(bias + sums), 0.0),)

        scored = with_arrow_columns(
            docs, score_batch, "quality_score double", text_or_empty()
        )
        return scored.withColumn("accepted", col("quality_score") >= min_score)


def fit_quality_model(
    docs: DataFrame, training_rows: int = 10_000, training_words: int = 4_000_000
) -> QualityModel:
    """Fit the label model on the votes for all documents, then train the scorer on a sample.

    Spark counts the distinct vote patterns, of which there are at most `3 ** len(LABELLERS)`.
    Sampling is based on a hash of the text. The sample contains at most `training_rows` distinct
    texts that received a vote, and is capped at roughly `training_words` words. If no text
    received a vote (e.g. the table is empty), the scorer accepts every text that contains words.
    """
    texts = docs.select(text_or_empty().alias("text"))
    doc_votes = with_arrow_columns(
        texts, _compute_votes, "votes array<byte>, words long", col("text")
    )
    patterns = doc_votes.groupBy("votes").agg(count("*"), F.sum("words")).collect()
    patterns.sort()
    votes = np.array([row[0] for row in patterns], np.int8).reshape(-1, len(LABELLERS))
    doc_counts, word_counts = (
        np.array([row[1:] for row in patterns], np.int64).reshape(-1, 2).T
    )
    label_model = LabelModel.fit(votes, doc_counts)

    fraction = min(
        training_rows / max(doc_counts.sum(), 1),
        training_words / max(word_counts.sum(), 1),
    )
    sample_key = pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53)
    sampled_texts = (
        texts.filter(sample_key < float(fraction))
        .distinct()
        .withColumn("draw", sample_key)
    )
    schema = "votes array<byte>, indexes array<int>, shares array<float>"
    examples = with_arrow_columns(
        sampled_texts, _build_training_examples, schema, col("text")
    ).drop("text")
    with_votes = examples.filter(exists("votes", lambda vote: vote != 0))
    sample = with_votes.orderBy("draw").limit(training_rows).toArrow()
    return QualityModel(label_model, *_train_scorer(sample, label_model))


def _compute_votes(texts: pa.Array) -> tuple:
    signals = TextSignals(texts)
    return signals.votes().tolist(), signals.counts


def _build_training_examples(texts: pa.Array) -> tuple:
    signals = TextSignals(texts)
    offsets, indices, values = signals.features()
    return (
        signals.votes().tolist(),
        lists(offsets, indices),
        lists(offsets, np.float32(values)),
    )


def _train_scorer(
    sample: pa.Table, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by mini-batch SGD on the cross-entropy loss with soft labels."""
    weights = np.zeros(1 << FEATURE_BITS)
    bias = _logit(label_model.good_share)
    if not len(sample):
        return weights, bias
    votes, indices, values = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("votes", "indexes", "shares")
    )
    sizes = pc.list_value_length(sample["indexes"]).to_numpy()
    starts = np.cumsum(sizes) - sizes
    targets = label_model.posterior(votes.reshape(len(sample), -1))
    rng = np.random.default_rng(0)
    for step_size in np.linspace(LEARNING_RATE, 0, TRAINING_STEPS) / BATCH_ROWS:
        rows = rng.integers(len(sample), size=BATCH_ROWS)
        entries = concat_ranges(starts[rows], sizes[rows])
        entry_rows = np.repeat(range(BATCH_ROWS), sizes[rows])
        batch_indices = indices[entries]
        batch_values = values[entries]
        errors = targets[rows] - _sigmoid(
            bias + np.bincount(entry_rows, weights[batch_indices] * batch_values)
        )
        np.add.at(weights, batch_indices, step_size * errors[entry_rows] * batch_values)
        bias += step_size * errors.sum()
    return weights, bias


def _labeller_accuracy(
    votes: np.ndarray, true_label: int, doc_counts: np.ndarray
) -> np.ndarray:
    """Return each labeller's smoothed accuracy on class `true_label`, weighted by `doc_counts`."""
    correct = doc_counts @ (votes == true_label) + PRIOR_VOTES * PRIOR_ACCURACY
    return correct / (doc_counts @ (votes != 0) + PRIOR_VOTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
