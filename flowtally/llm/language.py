"""Language identification by sparse logistic regression on TF-IDF character n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty sets
most of them to exactly zero. Shards of the sample train in parallel, and their states are averaged
after every epoch. Probabilities are then calibrated by temperature scaling on held-out texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from flowtally.llm import arrays
from flowtally.llm.expressions import deterministic_uniform
from flowtally.llm.tables import collect_bounded, job_steps, share

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_FIRST_COMBINING_MARK = 0x300
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.05, 20, 61)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``, and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ):
        """Update the state, a pair of feature-by-language matrices, in place with one example."""
        z, grad_sq_sum = state[:, features]
        weights = self.weights(z, grad_sq_sum)
        error = np.exp(_log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, new_grad_sq_sum


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed character n-grams.

    ``idf`` and ``feature_of`` (-1 if the bucket has no feature) are indexed by n-gram bucket, and
    ``weights`` by feature.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    feature_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' sparse TF-IDF vectors as row indices, feature indices and values.

        Out-of-vocabulary n-grams count towards the L2 norm, so a text in an unknown language scores
        low for every language.
        """
        rows, buckets, counts = _count_ngrams(texts)
        values = (1 + np.log(counts)) * self.idf[buckets]
        values /= np.sqrt(np.bincount(rows, values**2, len(texts)))[rows]
        features = self.feature_of[buckets]
        in_vocab = features >= 0
        return rows[in_vocab], features[in_vocab], values[in_vocab]

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        rows, features, values = self.vectors(texts)
        sums = [
            np.bincount(rows, values * coefs[features], len(texts))
            for coefs in self.weights.T
        ]
        return np.stack(sums, axis=1)


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 2000,
    max_features: int = 50_000,
    epochs: int = 3,
    shards: int = 8,
    optimizer: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Fit a model on rows with non-null ``text`` and ``lang``; other rows and columns are ignored.

    Document frequencies are counted over all those rows. The weights and the temperature are fitted
    on about ``texts_per_language`` distinct texts per language, sampled by hash, so the result is
    independent of row order and partitioning. The model has at most ``max_features`` times
    ``MAX_LANGUAGES`` weights. If there are no labelled rows, the model has no languages.
    """
    valid_df = (
        labelled.select("text", "lang").dropna().select(arrays.sanitize_text(), "lang")
    )
    lang_counts = collect_bounded(
        valid_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    doc_freqs = _document_frequencies(valid_df)
    top_buckets = np.argsort(-doc_freqs, kind="stable")[
        : min(max_features, (doc_freqs > 0).sum())
    ]
    bucket_to_feature = np.full(_NUM_BUCKETS, -1, np.int32)
    bucket_to_feature[top_buckets] = np.arange(len(top_buckets))
    model = LanguageModel(
        languages=tuple(language for language, _ in lang_counts),
        idf=(np.log((1 + sum(n for _, n in lang_counts)) / (1 + doc_freqs)) + 1).astype(
            np.float32
        ),
        feature_of=bucket_to_feature,
        weights=np.zeros((len(top_buckets), len(lang_counts)), np.float32),
    )
    if not model.weights.size:
        return model

    with job_steps(labelled.sparkSession, "language-sample") as checkpoint:
        sample_rates = [texts_per_language / count for _, count in lang_counts]
        examples = checkpoint(
            _build_training_examples(valid_df, model.languages, sample_rates)
        )
        state = np.zeros((2, *model.weights.shape), np.float32)
        for epoch in range(epochs):
            state = _train_epoch(
                examples.filter("not calibrates"),
                model,
                optimizer,
                state,
                shards,
                epoch,
            )
        model = replace(model, weights=optimizer.weights(*state))
        return replace(
            model, temperature=_fit_temperature(examples.filter("calibrates"), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties are broken by language name. All rows are preserved, including duplicates,
    and existing columns with these two names are overwritten. Requires no shuffle.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict(texts: list[str]) -> pa.Array:
        model = broadcast_model.value
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.languages:
            probs = np.exp(_log_softmax(model.logits(texts) / model.temperature))
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in texts], bool
            )
            labels[has_letters] = np.array(model.languages, object)[
                probs[has_letters].argmax(axis=1)
            ]
            scores[has_letters] = probs[has_letters].max(axis=1)
        fields = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["language", "chance"])

    predict_udf = arrays.make_text_udf(predict, "language string, chance double")
    return docs.withColumn(
        "lang_pred", predict_udf(arrays.sanitize_text())
    ).withColumns(
        {"lang_pred": col("lang_pred")["language"], "score": col("lang_pred")["chance"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score exceeds ``min_score``, with their columns unchanged."""
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") > min_score).select("row.*")


def _count_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and count of each hashed n-gram. Digits and punctuation act as spaces."""
    code_points, offsets = arrays.to_code_points(texts)
    is_word_char = arrays.char_mask(np.char.isalpha, code_points) | (
        code_points >= _FIRST_COMBINING_MARK
    )
    code_points = code_points * is_word_char
    key_type = np.uint32 if len(texts) << _BUCKET_BITS < 1 << 32 else np.uint64
    row_keys = np.repeat(
        np.arange(len(texts), dtype=key_type) << _BUCKET_BITS, np.diff(offsets)
    )
    # N-grams never contain two consecutive spaces, so they cannot cross text boundaries.
    is_valid_pair = is_word_char[1:] | is_word_char[:-1]
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    is_valid = np.ones(len(code_points), bool)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] * np.uint32(0x01000193) + code_points[shift:]
        ) * np.uint32(0x9E3779B1)
        ngram_keys = row_keys[shift:] | hashes >> (32 - _BUCKET_BITS)
        keys.append(ngram_keys[is_valid if shift else is_word_char])
        is_valid = is_valid[:-1] & is_valid_pair[shift:]
    keys = np.sort(np.concatenate(keys))
    starts = arrays.find_run_starts(keys)
    unique_keys = keys[starts].astype(np.int64)
    return (
        unique_keys >> _BUCKET_BITS,
        unique_keys & (_NUM_BUCKETS - 1),
        np.diff(starts, append=len(keys)),
    )


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_BUCKETS)
        for batch in arrays.split_batches(batches, "text"):
            np.add.at(totals, _count_ngrams(batch["text"].to_pylist())[1], 1.0)
        yield from _to_sparse_table(totals).to_batches()

    return _sum_to_dense(
        docs.select("text").mapInArrow(count_partition, _SPARSE_SCHEMA), (_NUM_BUCKETS,)
    )


def _build_training_examples(
    docs: DataFrame, languages: Sequence[str], rates: Sequence[float]
) -> DataFrame:
    """Return each sampled text plus a short substring of it.

    Calibration needs misclassified examples, and those mostly come from short texts.
    """
    label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    sampled_df = docs.filter(
        deterministic_uniform("text", 1) < lit(list(rates))[label]
    ).distinct()
    length = (4 + 60 * deterministic_uniform("text", 2)).cast("int")
    start = (
        deterministic_uniform("text", 3) * greatest(F.length("text") - length, lit(0))
    ).cast("int")
    return sampled_df.select(
        label.alias("label"),
        (deterministic_uniform("text", 4) < _CALIBRATION_FRACTION).alias("calibrates"),
        explode(F.array("text", substring("text", start + 1, length))).alias("text"),
    )


def _train_epoch(
    examples: DataFrame,
    model: LanguageModel,
    optimizer: FtrlConfig,
    state: np.ndarray,
    num_shards: int,
    epoch: int,
) -> np.ndarray:
    broadcast_state = share(examples.sparkSession, (model, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        model, initial_state = broadcast_state.value
        state = initial_state.copy()
        for batch in arrays.split_batches(shard.sort_by("turn").to_batches(), "text"):
            rows, features, values = model.vectors(batch["text"].to_pylist())
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            for label, (start, end) in zip(
                batch["label"].to_pylist(), pairwise(offsets)
            ):
                optimizer.learn(state, features[start:end], values[start:end], label)
        return _to_sparse_table(state - initial_state)

    shuffled_df = examples.withColumn("turn", xxhash64("text", "label", lit(epoch)))
    deltas = shuffled_df.groupBy(pmod("turn", lit(num_shards))).applyInArrow(
        train_shard, _SPARSE_SCHEMA
    )
    averaged_state = state + _sum_to_dense(deltas, state.shape) / num_shards
    broadcast_state.destroy()
    return averaged_state.astype(state.dtype)


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss. Platt's smoothed targets keep it above zero."""
    num_examples = examples.count()
    if not num_examples:
        return 1.0
    broadcast_model = share(examples.sparkSession, model)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            logits = broadcast_model.value.logits(batch["text"].to_pylist())
            targets = np.ones(logits.shape)
            targets[np.arange(len(logits)), batch["label"].to_numpy()] += num_examples
            losses = [
                -(targets * _log_softmax(logits / t)).sum() for t in _TEMPERATURES
            ]
            yield from _to_sparse_table(np.array(losses)).to_batches()

    best_idx = _sum_to_dense(
        examples.mapInArrow(compute_losses, _SPARSE_SCHEMA), _TEMPERATURES.shape
    ).argmin()
    broadcast_model.destroy()
    return float(_TEMPERATURES[best_idx])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


_SPARSE_SCHEMA = "cell bigint, value double"


def _to_sparse_table(array: np.ndarray) -> pa.Table:
    """Convert an array's non-zero entries to (flat index, value) rows that Spark can aggregate."""
    indices = np.flatnonzero(array)
    return pa.table(
        {"cell": indices, "value": array.ravel()[indices].astype(np.float64)}
    )


def _sum_to_dense(sparse_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    sums = sparse_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    array = np.zeros(shape)
    array.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return array
