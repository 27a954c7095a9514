"""Exemplar SVMs (Malisiewicz et al., 2011): one model per query, with the corpus as negatives.

Each model minimizes

    strength * |weights|^2 + hinge(query margin)^2 + weighted mean of hinge(-record margin)^2

so both classes have equal weight. MLlib would need a hundred passes for every query. Here all
queries share each pass of Newton's method (Keerthi and DeCoste, 2005), and a warm start fitted on
a sample means only a few full corpus passes are needed. A final pass over all records validates
that each model separates its query from the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions.arrays import total
from rowloom.operators.pinned import MaterializedTable
from rowloom.operators.sampling import sample_by_key
from rowloom.similarity.blocks import Batches, add_up, block_join, sum_arrays
from rowloom.similarity.exact import exact_search, get_column_type
from rowloom.similarity.leaves import FINE_DECIMALS
from rowloom.similarity.matrices import (
    row_slices,
    squared_lengths,
    to_list_array,
    to_matrix,
    vector_bytes,
)
from rowloom.similarity.scoring import Ranking
from rowloom.sources.quarantine import quarantine_rows
from rowloom.sources.scratch import materialize
from rowloom.sources.tables import empty_frame, repartition_small_input

_MAX_SAMPLE_STEPS = 50
_FIT_SCHEMA = (
    "query array<double>, strength double, model array<double>, trial array<double>, "
    "loss double, done boolean"
)
_AUDIT_SCHEMA = (
    "n_records long, n_negative long, n_behind long, gap double, extent double"
)
_MODEL_SCHEMA = (
    "weights array<double>, bias double, converged boolean, query array<double>, "
    "offset array<double>"
)


@dataclass(frozen=True)
class SvmTrainingConfig:
    """Training hyperparameters and model acceptance thresholds."""

    # Maximum size of the hash-based sample used to tune regularization and warm-start each model.
    start_rows: int = 2048
    # Regularization strengths, tried in order until the sample's positive rate meets the target.
    strengths: tuple[float, ...] = (5e-2, 5e-3, 5e-4, 5e-5, 5e-6, 5e-7)
    target_positive_share: float = 0.1
    # Records with a norm above this multiple of the median are downweighted (and the rest
    # upweighted to compensate), since their squared loss would otherwise dominate the model.
    full_weight_length: float = 4.0
    tolerance: float = 1e-4
    max_passes: int = 30
    min_negative_share: float = 0.8


class _FitState(NamedTuple):
    """Training state for one query. Vectors end in a 1, so a model holds both weights and bias.

    ``model`` is the best model so far, ``loss`` is its loss, and ``trial`` is the next to evaluate.
    """

    query: np.ndarray
    strength: float
    model: np.ndarray
    trial: np.ndarray
    loss: float = math.inf
    done: bool = False

    def advance(self, mean_gram: np.ndarray, tolerance: float) -> _FitState:
        """Take a Newton step from the trial model, or backtrack halfway if the loss increased."""
        if self.done:
            return self
        query = np.asarray(self.query)
        trial = np.asarray(self.trial)
        penalty = np.diag(np.append(np.full(len(query) - 1, self.strength), 0.0))
        hessian = penalty + np.outer(query, query) + mean_gram
        linear_term = query - mean_gram[-1]
        loss = trial @ hessian @ trial - 2 * trial @ linear_term + 1 + mean_gram[-1, -1]
        if loss > self.loss:
            return self._replace(trial=(trial + self.model) / 2)
        step = np.linalg.solve(hessian, linear_term) - trial
        converged = bool(step @ hessian @ step <= tolerance * loss)
        return self._replace(model=trial, trial=trial + step, loss=loss, done=converged)


def _append_bias_column(vectors: pa.Array) -> np.ndarray:
    return np.column_stack([to_matrix(vectors), np.ones(len(vectors))])


def _clip_norms(records: np.ndarray, max_norm: float) -> np.ndarray:
    """Clip row norms to ``max_norm``. Each trailing 1 becomes the square root of the row weight."""
    return (
        records / np.maximum(1.0, np.sqrt(squared_lengths(records)) / max_norm)[:, None]
    )


def _compute_gram_matrix(records: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the weighted margin violators, which suffices for a Newton step."""
    support_vectors = records[records @ model > -records[:, -1]]
    return support_vectors.T @ support_vectors


def _fits_to_batch(query_ids: pa.Array, fits: Iterable[_FitState]) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_pylist([fit._asdict() for fit in fits])
    return batch.add_column(0, "query_id", query_ids)


def _init_fit(
    query: np.ndarray, sample: np.ndarray, config: SvmTrainingConfig
) -> _FitState:
    """Select the regularization strength and fit an initial model on the sample."""
    model = np.zeros(len(query))
    candidates = []
    total_weight = sample[:, -1] @ sample[:, -1]
    for strength in config.strengths:
        fit = _FitState(query, strength, model, trial=model)
        for _ in range(_MAX_SAMPLE_STEPS):
            fit = fit.advance(
                _compute_gram_matrix(sample, fit.trial) / total_weight, config.tolerance
            )
            if fit.done:
                break
        model = fit.model
        positive_share = np.mean(sample @ model >= 0).round(2)
        candidates.append(
            (positive_share, _FitState(query, strength, model, trial=model))
        )
        if positive_share <= config.target_positive_share:
            break
    return min(candidates, key=lambda candidate: candidate[0])[1]


class _Trainer:
    """Fits models against one corpus: a warm start on a fixed-size sample, then full passes."""

    def __init__(
        self,
        corpus: DataFrame,
        n_records: int,
        median_sq_norm: float,
        config: SvmTrainingConfig,
    ):
        sampled = sample_by_key(
            corpus, "id", 2 * config.start_rows / n_records, seed="svm"
        )
        rows = sampled.orderBy(F.xxhash64("id")).limit(config.start_rows).toArrow()
        self._sample = _append_bias_column(rows["vector"].combine_chunks())
        self._max_length = max_norm = config.full_weight_length * math.sqrt(
            1 + median_sq_norm
        )
        self._corpus = repartition_small_input(corpus)
        self._training = config

        def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = _append_bias_column(batch["vector"])
                records[:, -1] = _clip_norms(records, max_norm)[:, -1] ** 2
                yield pa.record_batch(
                    {
                        "all": [0],
                        "sums": to_list_array(records.sum(axis=0, keepdims=True)),
                    }
                )

        partial_sums = self._corpus.mapInArrow(
            lambda batches: add_up(compute_partial_sums(batches)),
            "all long, sums array<double>",
        )
        *vector_sum, self._total_weight = sum_arrays(partial_sums).first().sums
        self.mean = np.array(vector_sum) / n_records

    def start(self, queries: MaterializedTable) -> DataFrame:
        """Initialize each query's ``_FitState`` on the sample, which is copied to every task."""
        sample = _clip_norms(self._sample, self._max_length)
        config = self._training

        def init_fits(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fits = (
                    _init_fit(query, sample, config)
                    for query in _append_bias_column(batch["vector"])
                )
                yield _fits_to_batch(batch["query_id"], fits)

        return queries.frame.mapInArrow(
            init_fits, f"{_query_id_ddl(queries)}, {_FIT_SCHEMA}"
        )

    def improve(self, fits: MaterializedTable) -> DataFrame:
        """Evaluate all trial models in one corpus scan and advance each ``_FitState``."""
        total_weight = self._total_weight
        tolerance = self._training.tolerance

        def advance_fits(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                current = [
                    _FitState(**row)
                    for row in batch.select(_FitState._fields).to_pylist()
                ]
                n_params = len(current[0].query)
                grams = (
                    to_matrix(batch["gram"]).reshape(-1, n_params, n_params)
                    / total_weight
                )
                updated = (
                    fit.advance(gram, tolerance) for fit, gram in zip(current, grams)
                )
                yield _fits_to_batch(batch["query_id"], updated)

        return fits.join_side.join(self._grams(fits), "query_id").mapInArrow(
            advance_fits, fits.schema
        )

    def _grams(self, fits: MaterializedTable) -> DataFrame:
        max_norm = self._max_length

        def compute_grams(
            block: pa.RecordBatch, states: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            records = _clip_norms(_append_bias_column(block["vector"]), max_norm)
            trials = to_matrix(states["trial"])
            for chunk in row_slices(len(trials), records.shape[1] ** 2):
                grams = to_list_array(
                    np.array(
                        [
                            _compute_gram_matrix(records, trial).ravel()
                            for trial in trials[chunk]
                        ]
                    )
                )
                yield pa.record_batch(
                    [states["query_id"][chunk], grams], ["query_id", "gram"]
                )

        schema = f"{_query_id_ddl(fits)}, gram array<double>"
        return sum_arrays(
            block_join(self._corpus, fits, compute_grams, schema, combine=add_up)
        )


def _query_id_ddl(table: MaterializedTable) -> str:
    return f"query_id {get_column_type(table.schema, 'query_id')}"


def train_exemplar_svms(
    corpus: DataFrame,
    queries: MaterializedTable,
    width: int,
    config: SvmTrainingConfig = SvmTrainingConfig(),
) -> DataFrame:
    """Train one SVM per query and return its ``weights``, ``bias`` and ``converged`` flag.

    Rows also hold the ``query`` and its ``offset`` from the corpus mean. An empty corpus yields
    no rows.
    """
    sq_norm = total(F.transform("vector", lambda x: x.cast("double") * x))
    n_records, median_sq_norm = corpus.agg(
        F.count("*"), F.percentile_approx(sq_norm, 0.5)
    ).first()
    if not n_records:
        return empty_frame(queries.spark, f"{_query_id_ddl(queries)}, {_MODEL_SCHEMA}")

    def materialize_fits(frame: DataFrame) -> MaterializedTable:
        # The row size includes the Gram matrix that a task accumulates for each model.
        return MaterializedTable(
            frame, vector_bytes((width + 4) * (width + 1)), max_rows=queries.n_rows
        )

    trainer = _Trainer(corpus, n_records, median_sq_norm, config)
    fits = materialize_fits(trainer.start(queries))
    for _ in range(config.max_passes):
        fits = materialize_fits(trainer.improve(fits))
        if fits.frame.filter(~F.col("done")).isEmpty():
            break
    query = F.slice("query", 1, width)
    return fits.frame.select(
        "query_id",
        F.slice("model", 1, width).alias("weights"),
        F.col("model")[width].alias("bias"),
        F.col("done").alias("converged"),
        query.alias("query"),
        F.zip_with(query, F.lit(trainer.mean.tolist()), lambda a, b: a - b).alias(
            "offset"
        ),
    )


def _audit_models(
    block: pa.RecordBatch, models: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Compute each model's separation statistics for a block of records.

    Counts negative predictions and summarizes the projections of ``record - query`` onto the offset.
    """
    records, rows = to_matrix(block["vector"]), []
    for model in models.to_pylist():
        projections = (records - model["query"]) @ model["offset"]
        stats = {
            "n_records": len(records),
            "n_negative": np.count_nonzero(
                records @ model["weights"] + model["bias"] < 0
            ),
            "n_behind": np.count_nonzero(projections < 0),
            "gap": -projections.max(where=projections < 0, initial=-np.inf),
            "extent": np.abs(projections).max(),
        }
        rows.append(stats)
    yield pa.RecordBatch.from_pylist(rows).add_column(0, "query_id", models["query_id"])


def ensure_separation(
    corpus: DataFrame, models: MaterializedTable, min_negative_share: float
) -> DataFrame:
    """Return ``(query_id, weights, bias, negative_share)``, with a fallback for failing models.

    A model must have converged, give its query a positive margin above the corpus mean margin, and
    classify enough records as negative. The fallback is the standard hinge-loss SVM, regularized so
    strongly that every example lies inside the margin. Its weights point from the corpus mean to
    the query, and any bias that keeps the examples inside the margin is optimal, so the decision
    threshold is set just below the query. A query that neither model separates is still returned,
    and is also written to quarantine.
    """

    def dot(a: str, b: str) -> Column:
        return total(F.zip_with(a, b, lambda x, y: x * y))

    block_stats = block_join(
        corpus, models, _audit_models, f"{_query_id_ddl(models)}, {_AUDIT_SCHEMA}"
    )
    stats = block_stats.groupBy("query_id").agg(
        (F.sum("n_negative") / F.sum("n_records")).alias("fitted"),
        (F.sum("n_behind") / F.sum("n_records")).alias("plain"),
        F.min("gap").alias("gap"),
        F.max("extent").alias("extent"),
    )
    ranks_query_high = (dot("weights", "query") + F.col("bias") > 0) & (
        dot("weights", "offset") > 0
    )
    prefer_fallback = (F.col("fitted") < min_negative_share) & (
        F.col("plain") >= min_negative_share
    )
    use_fitted = (F.col("converged") & ranks_query_high & ~prefer_fallback) | (
        F.col("plain") == 0
    )
    scale = 2 * F.col("extent")
    fallback_weights = F.transform("offset", lambda component: component / scale)
    fallback_bias = (F.col("gap") / 2 - dot("offset", "query")) / scale
    selected_models = models.join_side.join(stats, "query_id").select(
        "query_id",
        F.when(use_fitted, F.col("weights"))
        .otherwise(fallback_weights)
        .alias("weights"),
        F.when(use_fitted, F.col("bias")).otherwise(fallback_bias).alias("bias"),
        F.when(use_fitted, F.col("fitted"))
        .otherwise(F.col("plain"))
        .alias("negative_share"),
    )
    materialized = materialize(selected_models, "svms")
    quarantine_rows(
        materialized.filter(F.col("negative_share") < min_negative_share),
        "inseparable-queries",
    )
    return materialized


def svm_search(
    corpus: DataFrame,
    queries: MaterializedTable,
    k: int,
    width: int,
    config: SvmTrainingConfig = SvmTrainingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` by margin as ``(query_id, rank, id, margin, weights, bias)``."""
    fitted = train_exemplar_svms(corpus, queries, width, config)
    candidates = MaterializedTable(
        fitted, 3 * vector_bytes(width), max_rows=queries.n_rows
    )
    trained = ensure_separation(corpus, candidates, config.min_negative_share)
    trained = trained.withColumnRenamed("weights", "vector")
    models = MaterializedTable(trained, vector_bytes(width), max_rows=queries.n_rows)
    hits = exact_search(corpus, models, Ranking(k, decimals=FINE_DECIMALS))
    margin = (F.col("score") + F.col("bias")).alias("margin")
    return hits.join(models.join_side, "query_id").select(
        "query_id", "rank", "id", margin, F.col("vector").alias("weights"), "bias"
    )
