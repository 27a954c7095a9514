"""Embed a text column with a pluggable model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowloom.inference.models import HASHING_MODEL, Embed, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.inference.requests import FixedRequests, Service, call_service
from rowloom.sources.quarantine import quarantine_rows
from rowloom.sources.scratch import materialize
from rowloom.sources.tables import literal_table

log = logging.getLogger(__name__)

# A common per-request limit for hosted embedding models.
TEXTS_PER_REQUEST = 5

_PROBE_TEXT = "a"
_NUMPY_TYPES = {"float": np.float32, "double": np.float64}


class WrongWidth(ValueError):
    """Raised when a vector does not match the model's declared dimension."""


def _validate_vector(
    values: Sequence[float] | None, model: EmbeddingModel
) -> np.ndarray | None:
    if values is None:
        return None
    vector = np.asarray(values, dtype=_NUMPY_TYPES[model.precision])
    if not vector.size or vector.shape != (model.width or vector.size,):
        raise WrongWidth(
            f"got the shape {vector.shape} from a model of width {model.width}"
        )
    if not np.isfinite(vector).all():
        raise ValueError("got a vector with a component that is not finite")
    return vector


def _connect_checked(model: EmbeddingModel) -> Embed:
    embed = model.connect()
    return lambda texts: [_validate_vector(values, model) for values in embed(texts)]


def _vectors_to_arrow(vectors: list[np.ndarray | None], dtype: type) -> pa.Array:
    is_null = [vector is None for vector in vectors]
    offsets = np.cumsum(
        [0, *(0 if vector is None else len(vector) for vector in vectors)]
    )
    values = np.concatenate(
        [np.empty(0, dtype), *(v for v in vectors if v is not None)]
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=pa.array(is_null)
    )


def embed_texts(
    df: DataFrame,
    text: str = "text",
    *,
    model: EmbeddingModel = HASHING_MODEL,
    requests: int | FixedRequests = TEXTS_PER_REQUEST,
    quota: Quota | None = None,
) -> DataFrame:
    """Add ``vector`` and ``status`` to every row, along with the ``call_service`` columns.

    The status is 'failed' for all rows of a failed request, 'empty' for other texts without a
    vector, and otherwise 'ok'. Null texts are sent only when using ``FixedRequests``.
    """
    service = Service(
        connect=partial(_connect_checked, model),
        result_name="vector",
        result_type=DataType.fromDDL(f"array<{model.precision}>"),
        to_arrow=partial(_vectors_to_arrow, dtype=_NUMPY_TYPES[model.precision]),
    )
    status = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(F.col("vector").isNull(), "empty")
        .otherwise("ok")
    )
    return call_service(df, F.col(text), service, requests, quota).withColumn(
        "status", status
    )


def successful(embedded: DataFrame) -> DataFrame:
    """Filter ``embed_texts`` output to rows with a non-null vector."""
    return embedded.filter(F.col("vector").isNotNull())


def materialize_embeddings(embedded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``keys``, ``vector`` and ``error`` from ``embed_texts`` to avoid repeat calls.

    Raises ``WrongWidth`` if all returned vectors differ from the declared dimension.
    """
    materialized = materialize(embedded.select(*keys, "vector", "error"), "embedded")
    mismatch = (
        materialized.filter(F.col("error").startswith(WrongWidth.__name__))
        .select("error")
        .first()
    )
    if mismatch and successful(materialized).isEmpty():
        raise WrongWidth(mismatch.error)
    return materialized


def materialize_successful(
    embedded: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Return the materialized ``keys`` and ``vector`` of successful rows; quarantine failures."""
    materialized = materialize_embeddings(embedded, keys)
    quarantine_rows(materialized.filter("error IS NOT NULL").drop("vector"), label)
    return successful(materialized).drop("error")


def resolve_model_dimension(
    spark: SparkSession, model: EmbeddingModel, quota: Quota | None = None
) -> EmbeddingModel:
    """Return the model with ``width`` inferred by a probe request. A declared width must match."""
    probe_df = literal_table(spark, {"text": [_PROBE_TEXT]})
    (response,) = embed_texts(
        probe_df, model=replace(model, width=None), quota=quota
    ).collect()
    if response.vector is None and model.width is None:
        raise RuntimeError(
            f"The model gave no vector to take its width from: {response.error}"
        )
    width = model.width if response.vector is None else len(response.vector)
    if model.width not in (None, width):
        raise WrongWidth(
            f"got a vector of width {width} from a model of width {model.width}"
        )
    log.info("The model's vectors have width %d", width)
    return replace(model, width=width)
