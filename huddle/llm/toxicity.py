"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013).
During training, features are scaled by their log-count ratios, as in Wang and Manning, "Baselines and bigrams" (ACL
2012). Combined with stem features, this makes a few hundred labels enough for a useful model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.arrays import GOLDEN_GAMMA, owners, rebatch_by_size
from huddle.llm.tables import num_partitions_for, stored, select_texts
from huddle.llm.words import hash_normalized_words_and_stems
from huddle.runtime import broadcast_keys

# Feature families as (word offsets within the n-gram, value scale). Longer n-grams are down-weighted so that they
# overcome the L1 penalty only with repeated evidence.
NGRAM_FAMILIES = (((0,), 1.0), ((0, 1), 0.25), ((0, 1, 2), 0.125), ((0, 2), 0.25))
# Word prefixes of these byte lengths are added to the unigram family, so that inflected forms share features.
STEM_BYTES = (4, 6)
FAMILY_BITS = 21
N_FEATURES = len(NGRAM_FAMILIES) << FAMILY_BITS
INTERCEPT_INDEX = N_FEATURES

_SATURATION = 0.01
_INTERCEPT_VALUE = 0.05
_PRIOR_EXAMPLES = 4
_HALF_SHRINKAGE_CHI_SQUARE = 9
_BATCH_BYTES = 1 << 19
_SHARD_BYTES = 16 << 20

Example = tuple[np.ndarray, np.ndarray, int]
"""A training example: (feature indices, feature values, label)."""


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 40.0
    beta: float = 0.3
    l1: float = 0.1
    l2: float = 1e-4
    epochs: int = 5

    def learn(
        self, examples: list[Example], n_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train for ``epochs`` passes and return the indices and values of the nonzero weights."""
        z, sq_grad_sums = np.zeros((n_features, 2), np.float32).T
        for _ in range(self.epochs):
            for features, values, label in examples:
                features = features.astype(np.intp)
                values = values.astype(np.float32)
                z_i = z[features]
                sq_grad_sum = sq_grad_sums[features]
                grad_norm = np.sqrt(sq_grad_sum)
                weights = self._weights(z_i, grad_norm)
                gradient = (_sigmoid(weights @ values) - label) * values
                sq_grad_sums[features] = sq_grad_sum = sq_grad_sum + gradient * gradient
                z[features] = (
                    z_i
                    + gradient
                    - (np.sqrt(sq_grad_sum) - grad_norm) / self.alpha * weights
                )
        active = np.flatnonzero((z > self.l1) | (z < -self.l1))
        return active, self._weights(z[active], np.sqrt(sq_grad_sums[active])).astype(
            np.float64
        )

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Apply the proximal step. A weight is exactly 0 while its FTRL accumulator satisfies ``abs(z) <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model with at most ``N_FEATURES`` nonzero weights, sorted by feature index."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_per_label`` documents per label are sampled by id hash, which also balances a large, imbalanced
    dataset. The sample is split into shards of bounded size, a model is trained on each, and the weights are averaged.
    The result does not depend on partitioning. Null labels are ignored, conflicting labels resolve to toxic, and
    duplicate ids are resolved by keeping the lexicographically greatest text. With no examples, every score is 0.5.
    """
    sample = broadcast_keys(_sample_labels(labels, max_per_label), 2 * max_per_label)
    sampled_docs = (
        select_texts(docs)
        .join(sample, "doc_id")
        .groupBy(*sample.columns)
        .agg(F.max("text").alias("text"))
    )
    examples = stored(sampled_docs, "toxicity-examples")
    n_shards = num_partitions_for(
        examples.agg(F.sum(F.octet_length("text"))).first()[0], _SHARD_BYTES
    )
    shard_weights = (
        examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, ftrl), "feature long, weight double"
        )
    )
    mean_weights = (
        shard_weights.groupBy("feature")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    features = mean_weights["feature"].to_numpy()
    weights = mean_weights["weight"].to_numpy()
    text_mask = features != INTERCEPT_INDEX
    return ToxicityModel(
        features[text_mask],
        weights[text_mask],
        float(weights[~text_mask].sum()) * _INTERCEPT_VALUE,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability that the text is toxic) for every row, without a shuffle.

    Null or empty texts are scored by the intercept alone. Duplicate rows and null ids are passed through.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    intercept = model.intercept

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_features, weights = model_broadcast.value
        feature_mask = np.zeros(N_FEATURES, bool)
        feature_mask[model_features] = True
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            rows, features, values = hashed_features(batch["text"], feature_mask)
            margins = np.bincount(
                rows,
                weights[np.searchsorted(model_features, features)] * values,
                len(batch),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(margins + intercept)}
            )

    return select_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize texts as a sorted COO matrix (rows, features, values). ``feature_mask`` selects the features to keep.

    Each value is the family's scale times the square root of the n-gram's relative frequency, which is capped at 1%.
    As a result, repeating a text does not change its score, and no common word dominates.
    """
    words, stems = hash_normalized_words_and_stems(texts, STEM_BYTES)
    by_family = [
        *enumerate(words.grams(*offsets) for offsets, _ in NGRAM_FAMILIES),
        *((0, stem) for stem in stems),
    ]
    index_arrays = []
    for family, ngrams in by_family:
        features = (ngrams.values * GOLDEN_GAMMA >> 64 - FAMILY_BITS).view(np.int64) + (
            family << FAMILY_BITS
        )
        flat_indices = owners(ngrams.offsets) * N_FEATURES + features
        index_arrays.append(
            flat_indices
            if feature_mask is None
            else flat_indices[feature_mask[features]]
        )
    unique_indices, counts = np.unique(np.concatenate(index_arrays), return_counts=True)
    rows, features = np.divmod(unique_indices, N_FEATURES)
    scales = np.array([scale for _, scale in NGRAM_FAMILIES])[features >> FAMILY_BITS]
    return (
        rows,
        features,
        scales * np.sqrt(np.minimum(counts / words.lengths[rows], _SATURATION)),
    )


def _sample_labels(labels: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to ``max_per_label`` documents per label, adding a ``draw`` hash that sets the training order.

    Sampling uses a second hash, so both labels are spread evenly across that order.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    deduplicated = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    clean, toxic = (
        deduplicated.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("draw"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    return clean.union(toxic)


def _fit_shard(shard: pa.Table, ftrl: FtrlConfig) -> pa.Table:
    """Train on one shard. Feature scales are folded into the returned weights, so scoring does not need them."""
    examples = _build_examples(shard)
    features, scales = _log_count_ratios(examples)
    feature_to_index = np.full(N_FEATURES + 1, -1, np.int32)
    feature_to_index[features] = np.arange(len(features))
    for i, (example_features, values, label) in enumerate(examples):
        indices = feature_to_index[example_features]
        mask = indices >= 0
        examples[i] = (
            indices[mask],
            (values[mask] * scales[indices[mask]]).astype(np.float16),
            label,
        )
    active, weights = ftrl.learn(examples, len(features))
    return pa.table({"feature": features[active], "weight": weights * scales[active]})


def _log_count_ratios(examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected features and their absolute log-count ratios, with the intercept last.

    Odds are smoothed towards the overall odds across features, and ratios with a low chi-square statistic are shrunk
    towards 0. Features that occur in only one example are dropped, since they could only memorize that example.
    """
    doc_freqs = np.zeros((2, N_FEATURES + 1), np.min_scalar_type(len(examples)))
    for features, _, label in examples:
        doc_freqs[label, features] += 1
    selected = np.flatnonzero((doc_freqs[0] + doc_freqs[1])[:INTERCEPT_INDEX] > 1)
    counts = doc_freqs[:, selected]
    totals = doc_freqs.sum(axis=1, keepdims=True) + 1
    priors = totals / totals.sum()
    log_clean, log_toxic = np.log(counts / priors + _PRIOR_EXAMPLES)
    expected = priors * counts.sum(axis=0)
    chi_square = ((counts - expected) ** 2 / expected).sum(axis=0)
    shrinkage_factor = chi_square / (chi_square + _HALF_SHRINKAGE_CHI_SQUARE)
    return np.append(selected, INTERCEPT_INDEX), np.append(
        shrinkage_factor * np.abs(log_toxic - log_clean), 1.0
    )


def _build_examples(shard: pa.Table) -> list[Example]:
    examples = []
    for batch in rebatch_by_size(shard.sort_by("draw").to_batches(), _BATCH_BYTES):
        rows, features, values = hashed_features(batch["text"])
        row_ends = np.searchsorted(rows, np.arange(len(batch)), side="right")
        features = np.insert(features, row_ends, INTERCEPT_INDEX).astype(np.int32)
        values = np.insert(values, row_ends, _INTERCEPT_VALUE).astype(np.float16)
        split_indices = row_ends[:-1] + np.arange(1, len(batch))
        examples += zip(
            np.split(features, split_indices),
            np.split(values, split_indices),
            batch["toxic"].to_pylist(),
        )
    return examples


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
