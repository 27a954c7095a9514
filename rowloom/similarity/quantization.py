"""Product quantization (Jégou et al., 2011): encode each subvector (slice) as one byte."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.operators.sampling import sample_by_key
from rowloom.session import limit_batch_bytes, get_parallelism
from rowloom.similarity.blocks import Batches, add_up, sum_arrays
from rowloom.similarity.clustering import fit_local_kmeans
from rowloom.similarity.exact import get_column_type
from rowloom.similarity.matrices import nearest_rows, to_list_array, to_matrix
from rowloom.sources.tables import repartition_small_input

CODEBOOK_SIZE = 256
_INIT_SAMPLE_ROWS = 24 * CODEBOOK_SIZE

_SCHEMA = "slice_no int, code int, entry array<float>"


@dataclass(frozen=True)
class Codebooks:
    """One matrix of up to 256 centroids per subvector, at most the size of 256 vectors in total."""

    books: tuple[np.ndarray, ...]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the code of each subvector's nearest centroid, using the dtype of ``vectors``."""
        subvectors = np.hsplit(vectors, len(self.books))
        codebooks = (codebook.astype(vectors.dtype) for codebook in self.books)
        return np.column_stack(list(map(nearest_rows, subvectors, codebooks))).astype(
            np.uint8
        )

    def decode(self, codes: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Reconstruct approximate vectors by concatenating the centroid for each code."""
        vectors = np.empty(
            (len(codes), sum(codebook.shape[1] for codebook in self.books)), dtype
        )
        for subvectors, codebook, slice_codes in zip(
            np.hsplit(vectors, len(self.books)), self.books, codes.T
        ):
            subvectors[:] = codebook[slice_codes]
        return vectors


def codebooks_to_frame(spark: SparkSession, codebooks: Codebooks) -> DataFrame:
    """Serialize codebooks to a DataFrame of ``(slice_no, code, entry)`` rows."""
    tables = [
        _codebook_to_table(slice_no, codebook)
        for slice_no, codebook in enumerate(codebooks.books)
    ]
    return spark.createDataFrame(
        pa.concat_tables(tables) if tables else [], _SCHEMA
    ).coalesce(1)


def codebooks_from_frame(entries: DataFrame) -> Codebooks:
    """Collect codebooks from ``codebooks_to_frame`` rows, whose count is independent of data size."""
    rows = entries.toArrow().sort_by([("slice_no", "ascending"), ("code", "ascending")])
    if not len(rows):
        return Codebooks(())
    starts = np.flatnonzero(rows["code"].to_numpy() == 0)
    return Codebooks(
        tuple(np.split(to_matrix(rows["entry"].combine_chunks()), starts[1:]))
    )


def _codebook_to_table(slice_no: int, codebook: np.ndarray) -> pa.Table:
    codes = np.arange(len(codebook), dtype=np.int32)
    entries = to_list_array(codebook.astype(np.float32))
    return pa.table(
        {"slice_no": np.full_like(codes, slice_no), "code": codes, "entry": entries}
    )


def train_codebooks(
    points: DataFrame, n_points: int, width: int, slice_width: int, passes: int = 1
) -> Codebooks:
    """Fit codebooks on a sample, then run ``passes`` Lloyd iterations on all ``(id, vector)`` rows."""
    if width % slice_width:
        raise ValueError(
            f"Slices of {slice_width} components do not divide a width of {width}"
        )
    limit_batch_bytes(points.sparkSession)
    codebooks = _init_codebooks(points, n_points, width, slice_width)
    for _ in range(passes if n_points else 0):
        codebooks = _refine_codebooks(repartition_small_input(points), codebooks)
    return codebooks


def _refine_codebooks(points: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Update each centroid to the mean of its subvectors. Each task emits one row per codebook."""

    def compute_batch_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], np.float32)
            codes = codebooks.encode(vectors)
            slices = zip(codes.T, np.hsplit(vectors, len(codebooks.books)))
            sums = [
                [
                    np.bincount(slice_codes, weights, CODEBOOK_SIZE)
                    for weights in (None, *subvectors.T)
                ]
                for slice_codes, subvectors in slices
            ]
            flat_sums = to_list_array(np.array(sums, np.float64).reshape(len(sums), -1))
            yield pa.record_batch({"slice_no": np.arange(len(sums)), "sums": flat_sums})

    schema = "slice_no bigint, sums array<double>"
    partial_sums = points.select("vector").mapInArrow(
        lambda batches: add_up(compute_batch_sums(batches)), schema
    )
    summed = sum_arrays(partial_sums).toArrow().sort_by("slice_no")
    totals = to_matrix(summed["sums"].combine_chunks())

    def update_centroids(codebook: np.ndarray, slice_totals: np.ndarray) -> np.ndarray:
        counts, sums = np.hsplit(
            slice_totals.reshape(-1, CODEBOOK_SIZE).T[: len(codebook)], [1]
        )
        means = np.where(counts > 0, sums / counts.clip(1), codebook)
        # Centroids are stored as float32, so round now to get the same codes after reloading.
        return means.astype(np.float32).astype(np.float64)

    return Codebooks(tuple(map(update_centroids, codebooks.books, totals)))


def _init_codebooks(
    points: DataFrame, n_points: int, width: int, slice_width: int
) -> Codebooks:
    """Fit initial codebooks on a sample, with one band of consecutive slices per task."""
    slices_per_band = math.ceil(
        width / slice_width / get_parallelism(points.sparkSession)
    )
    band_width = slices_per_band * slice_width
    band_starts = range(0, width, band_width)

    def fit_band(batches: Batches) -> Iterator[pa.RecordBatch]:
        if not (band_batches := list(batches)):
            return
        band = pa.concat_batches(band_batches)
        components = to_matrix(band["components"])
        slices = np.hsplit(components, components.shape[1] // slice_width)
        for slice_no, subvectors in enumerate(
            slices, band["band"][0].as_py() * slices_per_band
        ):
            distinct, weights = np.unique(subvectors, axis=0, return_counts=True)
            codebook = fit_local_kmeans(distinct, weights, CODEBOOK_SIZE, steps=6)
            yield from _codebook_to_table(slice_no, codebook).to_batches()

    sample = sample_by_key(
        points, "id", _INIT_SAMPLE_ROWS / max(n_points, 1), seed="codebooks"
    )
    bands = F.array(
        *[F.slice("vector", start + 1, band_width) for start in band_starts]
    )
    banded = sample.select(F.posexplode(bands).alias("band", "components"))
    entries = banded.repartitionById(len(band_starts), "band").mapInArrow(
        fit_band, _SCHEMA
    )
    return codebooks_from_frame(entries)


def pack_codes(codes: np.ndarray) -> pa.Array:
    """Pack each row of codes into one binary value."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(codes))]
    return pa.Array.from_buffers(pa.binary(codes.shape[1]), len(codes), buffers).cast(
        pa.binary()
    )


def unpack_codes(packed: pa.Array) -> np.ndarray:
    """Unpack the output of ``pack_codes`` into a matrix of codes."""
    code_bytes = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(code_bytes, np.uint8).reshape(len(packed), -1)


def quantize(points: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode and reconstruct each vector, returning ``(id, codes, decoded, squared_error)``."""

    def quantize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            codes = codebooks.encode(vectors)
            decoded = codebooks.decode(codes)
            columns = {
                "id": batch["id"],
                "codes": to_list_array(codes.astype(np.int32)),
                "decoded": to_list_array(decoded.astype(np.float32)),
                "squared_error": np.square(vectors - decoded).sum(axis=1),
            }
            yield pa.record_batch(columns)

    schema = (
        f"id {get_column_type(points.schema, 'id')}, "
        "codes array<int>, decoded array<float>, squared_error double"
    )
    return points.select("id", "vector").mapInArrow(quantize_batches, schema)
