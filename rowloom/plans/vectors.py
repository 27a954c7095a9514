"""Vector validation, ingestion, export and table maintenance."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rowloom.functions.numeric import population_std
from rowloom.functions.times import quarter_start, time_literal
from rowloom.functions.vectors import has_invalid_components, is_valid_vector, is_zero
from rowloom.inference.embedding import embed_texts, successful
from rowloom.inference.models import EmbeddingModel, hashing_model
from rowloom.inference.pacing import Quota
from rowloom.operators.documents import PASSAGES_PER_REQUEST
from rowloom.operators.merging import MergeRule
from rowloom.plans.inputs import (
    PASSAGE_VECTOR_DIM,
    build_passage_corpus,
    load_question_vector_lines,
)
from rowloom.sources.lines import OK, is_ok, store_with_quarantine
from rowloom.sources.quarantine import quarantine_rows
from rowloom.sources.scratch import materialize, scratch_path, scratch_scope
from rowloom.sources.tables import load_table, repartition_small_input
from rowloom.sources.vector_lines import (
    OUT_OF_RANGE,
    read_vector_folder,
    drop_superseded_lines,
    write_vector_folder,
)
from rowloom.sources.vector_store import VectorStore, VectorTable

log = logging.getLogger(__name__)

# Records written before this time are the initial load of a table or index; the rest are its delta.
CUTOVER = "2024-07-01"
# Ordering columns for deduplication: the record with the highest values is the latest for its id.
RECENCY_COLUMNS = ("written_at", "record_id")
_PASSAGE_MERGE_RULE = MergeRule(["id"], RECENCY_COLUMNS, {"first_written_at": "min"})
# Stub for a replacement model that does not declare its embedding dimension.
SUCCESSOR_MODEL = replace(hashing_model(384), width=None)


def mark_superseded(lines: DataFrame) -> DataFrame:
    """Mark all but the latest valid line for each id as 'superseded'.

    Any finite component is valid here; the float32 range is only enforced on load.
    """
    line_key = ["file_name", "line_no"]
    lines = lines.replace(OUT_OF_RANGE, OK, "status")
    statuses = materialize(
        lines.select(*line_key, "status", "id", "width"), "line-statuses"
    )
    latest = (
        statuses.filter(is_ok())
        .groupBy("id")
        .agg(F.max(F.struct(*line_key)).alias("last"))
    )
    # Join on file name and line number rather than id to avoid skew from heavily duplicated ids.
    flagged = statuses.join(
        latest.select("last.*", F.lit(True).alias("wins")), line_key, "left"
    )
    status = F.when(is_ok() & F.isnull("wins"), "superseded").otherwise(F.col("status"))
    return flagged.withColumn("status", status).drop("wins")


def load_vectors(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store the latest vector per id, quarantine invalid lines, and return both DataFrames."""
    columns = ["id", "embedding", "file_name"]
    return store_with_quarantine(drop_superseded_lines(lines), output_dir, columns)


def export_vectors(
    records: DataFrame, id_column: str, width: int | None, output_dir: str
) -> int:
    """Export finite vectors (of dimension ``width``, if given) and return the skipped row count."""
    vector = F.col("vector")
    is_valid = (
        vector.isNotNull() & ~has_invalid_components(vector)
        if width is None
        else is_valid_vector(vector, width)
    )
    flagged = records.select(id_column, "vector", is_valid.alias("usable"))
    skipped = Observation()
    observed = flagged.observe(skipped, F.count_if(~F.col("usable")).alias("n"))
    write_vector_folder(observed.filter("usable"), output_dir, id_column)
    log.info(
        "Exported vectors to %s, leaving out %d unusable records",
        output_dir,
        skipped.get["n"],
    )
    return skipped.get["n"]


def append_by_quarter(
    passages: DataFrame, store: VectorStore, name: str, width: int
) -> DataFrame:
    """Append quarterly batches to a new table and return per-batch counts and running totals."""
    quarter = quarter_start(F.col("written_at")).alias("quarter_start")
    columns = ["id", "text", "vector", quarter]
    table = store.create(name, passages.select(*columns).limit(0), width)
    for (start_date,) in sorted(passages.select(quarter).distinct().collect()):
        # A range filter on the raw column is pushed down, skipping other quarters' row groups.
        start_ts = time_literal(start_date.isoformat())
        end_ts = start_ts + F.make_ym_interval(months=F.lit(3))
        batch = passages.filter(
            (F.col("written_at") >= start_ts) & (F.col("written_at") < end_ts)
        )
        table.append(batch.select(*columns))
    return _summarize_quarterly_growth(table)


def _summarize_quarterly_growth(table: VectorTable) -> DataFrame:
    records = table.read()
    new_ids = records.groupBy("id").agg(F.min("quarter_start").alias("quarter_start"))
    events = (
        records.select("quarter_start", F.lit("appended").alias("event"))
        .union(table.rejected().select("quarter_start", F.lit("rejected")))
        .union(new_ids.select("quarter_start", F.lit("new_id")))
    )
    event_types = ("appended", "rejected", "new_id")
    counts = [F.count_if(F.col("event") == event).alias(event) for event in event_types]
    # An unpartitioned window is safe here: there is only one row per quarter.
    cumulative_window = Window.orderBy("quarter_start")
    return (
        events.groupBy("quarter_start")
        .agg(*counts)
        .select(
            "quarter_start",
            (F.col("appended") + F.col("rejected")).alias("n_offered"),
            F.col("rejected").alias("n_rejected"),
            F.col("appended").alias("n_appended"),
            F.sum("appended").over(cumulative_window).alias("n_table_rows"),
            F.sum("new_id").over(cumulative_window).alias("n_table_ids"),
        )
    )


def _to_versioned_records(passages: DataFrame) -> DataFrame:
    first_written_at = F.col("written_at").alias("first_written_at")
    return passages.select(
        "id", "record_id", "text", "vector", "written_at", first_written_at
    )


def upsert_passages(
    passages: DataFrame, store: VectorStore, name: str, width: int
) -> VectorTable:
    """Upsert passages, keeping the latest vector per id and creating the table if needed."""
    table = store.open_or_begin(name, width)
    table.merge(_to_versioned_records(passages), _PASSAGE_MERGE_RULE)
    return table


def switch_model(
    store: VectorStore, name: str, model: EmbeddingModel, quota: Quota | None = None
) -> VectorTable:
    """Re-embed a table's texts with a new model and overwrite the table.

    The table's ``width`` is set to the dimension of the model's first vector, and the old value is
    saved as ``previous_width``. No records are dropped: those with a failed request or a dimension
    mismatch get a null vector and are also quarantined with their error. Readers see the old
    version until the new one is complete.
    """
    old_table = store.open(name)
    texts = old_table.read().drop("vector")
    dim = F.array_size("vector")
    with scratch_scope(store.spark):
        options = {
            "model": replace(model, width=None),
            "requests": PASSAGES_PER_REQUEST,
        }
        embedded = materialize(
            embed_texts(repartition_small_input(texts), quota=quota, **options)
        )
        new_dim = successful(embedded).agg(F.min_by(dim, "started_us")).first()[0]
        log.info(
            "Switching %r from width %s to width %s", name, old_table.width, new_dim
        )
        error = F.coalesce("error", F.when(dim != F.lit(new_dim), "wrong_width"))
        failed = embedded.select(*texts.columns, error.alias("error")).dropna(
            subset="error"
        )
        quarantine_rows(failed, "failed-records")
        vector = F.when(error.isNull(), F.col("vector")).alias("vector")
        records = embedded.select(*texts.columns, vector)
        old_table.table.overwrite(
            records, width=new_dim, previous_width=old_table.width
        )
    return store.open(name)


def count_vectors_by_dimension(vectors: DataFrame) -> DataFrame:
    """Count total, invalid and zero vectors per table and dimension in ``(table_name, vector)``.

    ``is_main`` flags each table's most frequent positive dimension; ties go to the smaller one.
    """
    vector, dim = F.col("vector"), F.col("width")
    counts = vectors.groupBy("table_name", F.array_size(vector).alias("width")).agg(
        F.count("*").alias("n_vectors"),
        F.count_if(has_invalid_components(vector)).alias("n_damaged"),
        F.count_if(is_zero(vector)).alias("n_zero"),
    )
    sort_key = F.when(dim > 0, F.struct("n_vectors", -dim))
    # Window partitions stay small: there is only one row per dimension.
    modal_dim = F.max_by(dim, sort_key).over(Window.partitionBy("table_name"))
    return counts.withColumn("is_main", F.coalesce(dim == modal_dim, F.lit(False)))


def compute_component_stats(corpus: DataFrame) -> DataFrame:
    """Compute each component's mean and population stddev, shuffling one row for each per task."""
    components = corpus.select(F.posexplode("vector").alias("component", "value"))
    return components.groupBy("component").agg(
        F.count("*").alias("n_vectors"),
        F.avg("value").alias("mean"),
        population_std(F.col("value")).alias("std"),
    )


def vector_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input vector line, reporting the reason if it cannot be indexed."""
    return mark_superseded(load_question_vector_lines(spark, data_dir))


def vector_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input vector lines into a typed table, deduplicated by id."""
    vectors, _ = load_vectors(
        load_question_vector_lines(spark, data_dir), scratch_path(spark, "vectors")
    )
    return vectors


def vector_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export passage vectors as JSONL and read them back losslessly."""
    output_dir = scratch_path(spark, "passage-vectors")
    passages = load_table(spark, data_dir, "passages", spread=True)
    export_vectors(passages, "record_id", PASSAGE_VECTOR_DIM, output_dir)
    return read_vector_folder(spark, output_dir)


def vector_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the passages to an empty vector table, one calendar quarter at a time."""
    store = VectorStore(spark, scratch_path(spark, "vector-store"))
    passages = load_table(spark, data_dir, "passages")
    return append_by_quarter(passages, store, "passages", PASSAGE_VECTOR_DIM)


def vector_table_upsert(
    spark: SparkSession, data_dir: str, cutover: str = CUTOVER
) -> DataFrame:
    """Load passages written before ``cutover``, upsert the rest, and report each id's outcome."""
    passages = load_table(spark, data_dir, "passages")
    cutover_ts = time_literal(cutover)
    store = VectorStore(spark, scratch_path(spark, "vector-store"))
    is_initial = F.col("written_at") < cutover_ts
    for batch in (passages.filter(is_initial), passages.filter(~is_initial)):
        upsert_passages(batch, store, "passages", PASSAGE_VECTOR_DIM)
    outcome = F.when(is_initial, "kept").when(
        F.col("first_written_at") < cutover_ts, "updated"
    )
    merged = store.open("passages").read()
    return merged.withColumn("outcome", outcome.otherwise("inserted")).drop(
        "first_written_at"
    )


def vector_table_model_switch(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = SUCCESSOR_MODEL
) -> DataFrame:
    """Store the passages as a vector table, migrate it to a new model, and read it back."""
    store_path = scratch_path(spark, "vector-store")
    records = load_table(spark, data_dir, "passages").select(
        "record_id", "id", "text", "vector"
    )
    VectorStore(spark, store_path).create("passages", records, PASSAGE_VECTOR_DIM)
    migrated = switch_model(VectorStore(spark, store_path), "passages", model)
    dims = {
        "old_width": migrated.table.properties["previous_width"],
        "new_width": migrated.width,
    }
    return migrated.read().withColumns(
        {name: F.lit(dim).cast("int") for name, dim in dims.items()}
    )


def vector_width_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid and zero vectors by dimension for each vector table."""
    passages, embeddings = (
        load_table(spark, data_dir, table)
        .select(F.lit(table), column)
        .toDF("table_name", "vector")
        for table, column in (("passages", "vector"), ("embeddings", "embedding"))
    )
    return count_vectors_by_dimension(passages.union(embeddings))


def vector_component_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each component's mean and population stddev over all valid passage vectors."""
    return compute_component_stats(
        build_passage_corpus(load_table(spark, data_dir, "passages"))
    )
