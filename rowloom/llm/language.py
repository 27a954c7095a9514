"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character n-grams. Training texts are clustered
per language so that different scripts, registers and lengths get their own centroids. Each centroid
has a distance threshold derived from its training texts, and a text beyond the threshold of its
nearest centroid is rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.llm.columns import with_fields
from rowloom.operators.joins import select_join_keys
from rowloom.session import get_broadcast_budget
from rowloom.similarity.matrices import to_list_array, to_matrix
from rowloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_ORDER = 4

_MULTIPLIER = np.uint32(0x9E3779B1)
_UNSEEN = np.iinfo(np.uint32).max
_PIECE_CHARS = 1 << 20
_MAX_CLUSTERING_STEPS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a language identification model.

    Training uses at most ``max_texts_per_language`` distinct, untruncated texts per language,
    sampled by hash. A centroid's minimum accepted cosine similarity is ``tolerance`` times the
    ``outlier_percent`` percentile of its own training texts' similarities.
    """

    max_texts_per_language: int = 1000
    centroids_per_language: int = 4
    feature_bits: int = 15
    outlier_percent: float = 2.0
    tolerance: float = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``centroids`` has one column per entry of ``languages`` and ``max_distances``."""

    languages: list[str]
    centroids: np.ndarray
    max_distances: np.ndarray
    idf: np.ndarray


class NgramCounter:
    """Counts hashed character n-grams after lowercasing and collapsing non-letters to one space."""

    def __init__(self, n_features: int):
        self._n_features = n_features
        self._shift = np.uint32(33 - n_features.bit_length())
        self._folded = np.full(0x110000, _UNSEEN, np.uint32)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero feature indices and their sublinear term frequencies, 1 + log(count)."""
        letters = self._letters(text)
        counts = sum(
            self._count(letters[start : start + _PIECE_CHARS + MAX_ORDER - 1])
            for start in range(0, len(letters), _PIECE_CHARS)
        )
        features = np.flatnonzero(counts > 0)
        return features, 1 + np.log(counts[features], dtype=np.float32)

    def _letters(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        normalised = self._folded.take(code_points)
        if normalised.max() == _UNSEEN:
            for char in map(chr, np.unique(code_points[normalised == _UNSEEN])):
                in_word = unicodedata.category(char)[0] in "LM"
                self._folded[ord(char)] = ord(char.lower()[0] if in_word else " ")
            normalised = self._folded.take(code_points)
        in_word = normalised != ord(" ")
        return normalised[np.concatenate(([True], in_word[1:] | in_word[:-1]))]

    def _count(self, chunk: np.ndarray) -> np.ndarray:
        ngrams = [chunk * _MULTIPLIER]
        for order in range(1, MAX_ORDER):
            ngrams.append((ngrams[-1][:-1] ^ chunk[order:]) * _MULTIPLIER)
        hashes = np.concatenate(
            [order_hashes[:_PIECE_CHARS] for order_hashes in ngrams]
        )
        return np.bincount(hashes >> self._shift, minlength=self._n_features)


def fit_language_model(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter; duplicate texts count once.

    Each language is clustered in a single task, with its input size bounded by ``config``. Raises
    ``ValueError`` before fitting if the model would exceed the broadcast budget.
    """
    spark = labelled.sparkSession
    n_features = 1 << config.feature_bits
    texts = labelled.select(
        F.col(label_col).cast("string").alias("lang"),
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("draw"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    with scratch_scope(spark):
        # Sample the minimum hash per language and bucket, so no language can overload a task.
        bucket = F.pmod("draw", F.lit(config.max_texts_per_language)).alias("slot")
        sample_keys = materialize(
            texts.groupBy("lang", bucket).agg(F.min("draw").alias("draw")), "chosen"
        )
        n_centroids = (
            sample_keys.select("lang").distinct().count()
            * config.centroids_per_language
        )
        if not n_centroids:
            return LanguageModel(
                [], np.zeros((n_features, 0)), np.zeros(0), np.ones(n_features)
            )
        if 4 * n_centroids * n_features > get_broadcast_budget(spark):
            raise ValueError(
                f"{n_centroids} centroids need fewer feature_bits or a larger budget"
            )
        sample = texts.join(
            select_join_keys(sample_keys, ["lang", "draw"]),
            ["lang", "draw"],
            "left_semi",
        )
        vectors = materialize(_term_frequencies(sample, n_features), "ngrams")
        idf = _inverse_document_frequencies(vectors, n_features)
        clusters = vectors.groupBy("lang").applyInArrow(
            lambda rows: _cluster_language(rows, idf, config),
            "lang string, centroid array<float>, max_distance double",
        )
        table = clusters.toArrow().sort_by("lang")
    centroids = to_matrix(table["centroid"].combine_chunks(), np.float32).T.copy()
    return LanguageModel(
        table["lang"].to_pylist(), centroids, table["max_distance"].to_numpy(), idf
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``nearest_lang``, ``score`` (cosine similarity), ``rejected`` and ``lang_pred``.

    ``lang_pred`` is the nearest language, or ``und`` if the text exceeds the distance threshold.
    A text that is null or has no letters is rejected with score 0 and ``und`` in both language
    columns, as is every text if the model is empty. Texts are never truncated. Ties go to the
    language that sorts first. Rows are scored independently without a shuffle, so duplicate rows get
    the same result. Other columns pass through unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = "nearest_lang string, score double, rejected boolean, lang_pred string"

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        counter = NgramCounter(len(local_model.idf))
        for texts in batches:
            yield pa.array(
                [_predict(text.as_py(), local_model, counter) for text in texts]
            )

    return with_fields(docs, F.arrow_udf(predict, schema)(text_col))


def _predict(text: str | None, model: LanguageModel, counter: NgramCounter) -> dict:
    language = UNDETERMINED
    score = 0.0
    rejected = True
    if model.languages and text and any(map(str.isalpha, text)):
        features, frequencies = counter(text)
        weights = frequencies * model.idf.take(features)
        cosines = (
            weights
            @ model.centroids.take(features, axis=0)
            / np.sqrt(weights @ weights)
        )
        nearest = cosines.argmax()
        language = model.languages[nearest]
        score = min(float(cosines[nearest]), 1.0)
        rejected = bool(1 - score > model.max_distances[nearest])
    prediction = UNDETERMINED if rejected else language
    return {
        "nearest_lang": language,
        "score": score,
        "rejected": rejected,
        "lang_pred": prediction,
    }


def _term_frequencies(sample: DataFrame, n_features: int) -> DataFrame:
    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter(n_features)
        for batch in batches:
            features, frequencies = zip(
                *(counter(text.as_py()) for text in batch["text"])
            )
            yield (
                batch.select(["lang", "draw"])
                .append_column(
                    "features", pa.array(features).cast(pa.list_(pa.int32()))
                )
                .append_column("frequencies", pa.array(frequencies))
            )

    schema = "lang string, draw bigint, features array<int>, frequencies array<float>"
    return (
        sample.select("lang", "draw", "text")
        .distinct()
        .mapInArrow(count_ngrams, schema)
    )


def _inverse_document_frequencies(vectors: DataFrame, n_features: int) -> np.ndarray:
    feature_counts = (
        vectors.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    features, counts = (
        column.to_numpy() for column in feature_counts.toArrow().columns
    )
    doc_frequencies = np.bincount(features, counts, n_features)
    return (1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )


class _UnitVectors:
    """L2-normalised TF-IDF vectors for one language, stored as sparse rows."""

    def __init__(self, rows: pa.Table, idf: np.ndarray):
        features = rows["features"].combine_chunks()
        self._n_features = len(idf)
        self._lengths = features.value_lengths().to_numpy()
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._features = features.flatten().to_numpy()
        weights = (
            rows["frequencies"].combine_chunks().flatten().to_numpy()
            * idf[self._features]
        )
        norms = np.sqrt(np.add.reduceat(weights * weights, self._starts))
        self._weights = weights / np.repeat(norms, self._lengths)

    def cosines(self, centroid: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self._weights * centroid.take(self._features), self._starts
        )

    def centroid(self, row_mask: np.ndarray) -> np.ndarray:
        entry_mask = np.repeat(row_mask, self._lengths)
        total = np.bincount(
            self._features[entry_mask], self._weights[entry_mask], self._n_features
        )
        return (total / np.linalg.norm(total)).astype(np.float32)


def _cluster_language(
    rows: pa.Table, idf: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Run spherical k-means, initialised from quantiles of similarity to the overall centroid."""
    vectors = _UnitVectors(rows.sort_by("draw"), idf)
    similarities = vectors.cosines(vectors.centroid(np.ones(len(rows), bool)))
    ranks = similarities.argsort(kind="stable").argsort()
    labels = ranks * config.centroids_per_language // len(rows)
    for _ in range(_MAX_CLUSTERING_STEPS):
        centroids = np.stack(
            [vectors.centroid(labels == label) for label in np.unique(labels)]
        )
        cosines = np.stack([vectors.cosines(centroid) for centroid in centroids])
        previous_labels, labels = labels, cosines.argmax(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    used_labels = np.unique(labels)
    cosine_cutoffs = [
        np.percentile(cosines[label, labels == label], config.outlier_percent)
        for label in used_labels
    ]
    return pa.table(
        {
            "lang": pa.repeat(rows["lang"][0], len(used_labels)),
            "centroid": to_list_array(centroids[used_labels]),
            "max_distance": 1 - config.tolerance * np.array(cosine_cutoffs, np.float64),
        }
    )
