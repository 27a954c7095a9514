"""Building, validating, updating and searching approximate nearest neighbor (ANN) indexes."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.times import time_literal
from rowloom.functions.vectors import is_valid_vector
from rowloom.inference.models import HASHING_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.operators.joins import join_dimension
from rowloom.operators.ordering import latest_per_key
from rowloom.operators.pinned import MaterializedTable
from rowloom.plans.inputs import (
    PASSAGE_VECTOR_DIM,
    QUESTION_VECTOR_DIM,
    restore_record_id,
    build_passage_corpus,
    load_passage_queries,
    load_question_vector_lines,
)
from rowloom.plans.questions import embed_questions, filter_positive_score, question_url
from rowloom.plans.search_texts import embed_searches
from rowloom.plans.vectors import CUTOVER, RECENCY_COLUMNS
from rowloom.session import run_concurrently
from rowloom.similarity.exact import exact_search, fetch_payload
from rowloom.similarity.index import (
    LEAF_SIZE,
    IndexStore,
    SearchSettings,
    VectorIndex,
    train_centers,
    train_layout,
)
from rowloom.similarity.matrices import vector_bytes
from rowloom.similarity.quantization import (
    codebooks_to_frame,
    quantize,
    train_codebooks,
)
from rowloom.similarity.scoring import Ranking
from rowloom.sources.scratch import materialize, scratch_path
from rowloom.sources.tables import load_table, replace_parquet, repartition_small_input
from rowloom.sources.vector_lines import (
    get_latest_vectors,
    read_latest_vectors,
    read_vector_folder,
    write_vector_folder,
)

log = logging.getLogger(__name__)


def _build_index(
    store: IndexStore, name: str, records: DataFrame, width: int
) -> VectorIndex:
    return store.build(name, records, train_layout(records, width))


def _check_count(index: VectorIndex, expected: int) -> None:
    level = logging.INFO if index.count == expected else logging.WARNING
    log.log(
        level,
        "Index %r holds %d of %d expected vectors",
        index.name,
        index.count,
        expected,
    )


def _materialize_line_records(validated_lines: DataFrame) -> DataFrame:
    """Materialize the latest vectors, since a build reads them repeatedly and parsing is costly."""
    latest = get_latest_vectors(validated_lines).select(
        "id", F.col("embedding").alias("vector")
    )
    return materialize(latest, "line-vectors")


def index_vector_folder(
    spark: SparkSession,
    input_dir: str,
    store: IndexStore,
    name: str,
    quarantine_path: str,
    *,
    width: int = QUESTION_VECTOR_DIM,
    leaf_size: int = LEAF_SIZE,
    settings: SearchSettings = SearchSettings(),
) -> VectorIndex:
    """Index the latest vector per id from a JSON Lines directory and quarantine invalid lines."""
    latest, invalid = read_latest_vectors(spark, input_dir, width)
    records = latest.withColumnRenamed("embedding", "vector")
    layout, _ = run_concurrently(
        spark,
        lambda: train_layout(records, width, leaf_size=leaf_size),
        lambda: replace_parquet(invalid, quarantine_path),
    )
    index = store.build(name, records, layout, settings)
    _check_count(index, layout.n_learned)
    return index


def search_vector_folder(
    input_dir: str,
    queries: MaterializedTable,
    store: IndexStore,
    name: str,
    output_path: str,
    *,
    width: int = QUESTION_VECTOR_DIM,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Search a directory of question vectors using a temporary index and return hits with URLs.

    Results are written to ``hits`` and invalid lines to ``quarantine``, both under ``output_path``.
    """
    quarantine_path = f"{output_path}/quarantine"
    index = index_vector_folder(
        queries.spark,
        input_dir,
        store,
        name,
        quarantine_path,
        width=width,
        settings=settings,
    )
    hits = replace_parquet(
        index.search(queries).select("*", question_url()), f"{output_path}/hits"
    )
    store.drop(name)
    return hits


def export_and_search_questions(
    questions: DataFrame,
    searches: DataFrame,
    export_dir: str,
    store: IndexStore,
    name: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
) -> DataFrame:
    """Export question embeddings, index the export, and return search hits with URLs."""
    queries = embed_searches(searches, model, quota)
    write_vector_folder(embed_questions(questions, model, quota), export_dir, "id")
    exported = read_vector_folder(questions.sparkSession, export_dir)
    vectors = exported.select(
        F.col("id").cast("bigint"), F.col("embedding").alias("vector")
    )
    records = materialize(vectors, "exported")
    index = _build_index(store, name, records, model.width)
    _check_count(index, index.layout.n_learned)
    return index.search(queries).select("*", question_url())


def write_leaf_centroids(
    corpus: DataFrame, width: int, path: str, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Write converged centroids as ``(leaf_id, centroid, n_vectors, squared_error)`` rows."""
    centroids = train_centers(
        corpus, corpus.count(), width, leaf_size, settle=True
    ).frame
    return replace_parquet(
        centroids.withColumnsRenamed({"id": "leaf_id", "vector": "centroid"}), path
    )


def read_leaf_centroids(
    spark: SparkSession, path: str, width: int
) -> MaterializedTable:
    """Read centroids in the format ``train_layout`` expects, so a build can skip clustering."""
    centroids = spark.read.parquet(path).withColumnsRenamed(
        {"leaf_id": "id", "centroid": "vector"}
    )
    return MaterializedTable(centroids, vector_bytes(width))


def write_quantized_vectors(
    corpus: DataFrame, width: int, output_dir: str, subvector_width: int = 4
) -> DataFrame:
    """Write the vector ``codes`` and ``codebooks`` under ``output_dir`` and return the codes."""
    spark = corpus.sparkSession
    codebooks = train_codebooks(corpus, corpus.count(), width, subvector_width)
    codes, _ = run_concurrently(
        spark,
        lambda: replace_parquet(
            quantize(repartition_small_input(corpus), codebooks), f"{output_dir}/codes"
        ),
        lambda: replace_parquet(
            codebooks_to_frame(spark, codebooks), f"{output_dir}/codebooks"
        ),
    )
    return codes


def reconcile_counts(store: IndexStore, expected: Mapping[str, int]) -> DataFrame:
    """Compare expected and actual vector counts for each named index, with a 'total' row."""
    count_dfs = [
        store.open(name)
        .read()
        .agg(F.lit(name), F.lit(count).cast("bigint"), F.count("*"))
        for name, count in expected.items()
    ]
    per_index = reduce(DataFrame.union, count_dfs).toDF(
        "index_name", "expected", "actual"
    )
    sums = [F.sum(name).alias(name) for name in ("expected", "actual")]
    with_total = (
        per_index.rollup("index_name").agg(*sums).fillna({"index_name": "total"})
    )
    return with_total.withColumn("shortfall", F.col("expected") - F.col("actual"))


def measure_recall(
    index: VectorIndex,
    queries: MaterializedTable,
    trials: Sequence[SearchSettings],
    k: int = 10,
) -> DataFrame:
    """Compute recall@k and the number of vectors scanned for each query and trial.

    A hit counts toward recall if it scores at least the exact k-th best score. Search widening is
    disabled even for queries with too few hits, so both metrics reflect each trial's
    ``probe_percent``.
    """
    exact_hits = exact_search(index.read(), queries, Ranking(k))
    cutoffs = materialize(
        exact_hits.groupBy("query_id").agg(F.min("score").alias("exact_cutoff"))
    )

    def union_trials(dfs: Sequence[DataFrame]) -> DataFrame:
        probe_percents = (F.lit(settings.probe_percent) for settings in trials)
        labeled_dfs = (
            df.withColumn("probe_percent", p) for df, p in zip(dfs, probe_percents)
        )
        return reduce(DataFrame.unionByName, labeled_dfs)

    join_keys = ["query_id", "probe_percent"]
    search_fns = [
        partial(index.search, queries, replace(trial, widen=False)) for trial in trials
    ]
    hits = union_trials(run_concurrently(queries.spark, *search_fns)).filter(
        F.col("rank") < k
    )
    recall = F.count_if(F.col("score") >= F.col("exact_cutoff")) / max(
        1, min(k, index.count)
    )
    results = union_trials([cutoffs] * len(trials)).join(hits, join_keys, "left")
    results = results.groupBy(*join_keys, "exact_cutoff").agg(recall.alias("recall"))
    probes = union_trials(
        [index.probes(queries, settings.probe_percent) for settings in trials]
    )
    probed_leaves = probes.select(*join_keys, F.explode("leaves").alias("leaf_id"))
    scanned = probed_leaves.join(index.leaf_sizes(), "leaf_id", "left").groupBy(
        *join_keys
    )
    return results.join(
        scanned.agg(F.coalesce(F.sum("leaf_size"), F.lit(0)).alias("n_scanned")),
        join_keys,
    )


def _create_scratch_store(spark: SparkSession) -> IndexStore:
    return IndexStore(spark, scratch_path(spark, "indexes"))


def _load_passage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    passages = load_table(spark, data_dir, "passages")
    return passages.select(F.col("record_id").alias("id"), "vector")


def _build_passage_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    records = _load_passage_records(spark, data_dir)
    return _build_index(
        _create_scratch_store(spark), "passages", records, PASSAGE_VECTOR_DIM
    )


def ann_leaf_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the passage leaf centroids to convergence and persist them for later builds."""
    corpus = build_passage_corpus(load_table(spark, data_dir, "passages"))
    return write_leaf_centroids(
        corpus, PASSAGE_VECTOR_DIM, scratch_path(spark, "leaf-centers")
    )


def ann_vector_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each passage vector to 16 codes and report its quantization error."""
    corpus = build_passage_corpus(load_table(spark, data_dir, "passages"))
    return restore_record_id(
        write_quantized_vectors(
            corpus, PASSAGE_VECTOR_DIM, scratch_path(spark, "quantized")
        )
    )


def ann_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a passage index with converged centroids and return each record's leaf assignment."""
    records = _load_passage_records(spark, data_dir)
    layout = train_layout(records, PASSAGE_VECTOR_DIM, settle=True)
    index = _create_scratch_store(spark).build("passages", records, layout)
    assignments = restore_record_id(index.read()).select(
        "record_id", "leaf_id", "distance"
    )
    with_leaf_size = join_dimension(assignments, index.leaf_sizes(), "leaf_id")
    return with_leaf_size.select("record_id", "leaf_id", "leaf_size", "distance")


def ann_search(
    spark: SparkSession, data_dir: str, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Index the passages and return each query's hits with the passage text."""
    index = _build_passage_index(spark, data_dir)
    queries = load_passage_queries(spark, data_dir)
    hits = restore_record_id(index.search(queries, settings))
    texts = load_table(spark, data_dir, "passages").select("record_id", "text")
    return fetch_payload(
        hits, texts, "record_id", max_hits=queries.n_rows * settings.n_neighbors
    )


def ann_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall and scan cost at several probe percentages, for tuning search settings."""
    index = _build_passage_index(spark, data_dir)
    trials = [SearchSettings(probe_percent=percent) for percent in (5, 20, 80)]
    trials.append(SearchSettings(probe_percent=100, shortlist=None))
    return measure_recall(index, load_passage_queries(spark, data_dir), trials)


def ann_index_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two indexes, drop one, then reopen the other from storage by name and search it."""
    root = scratch_path(spark, "indexes")
    records = _load_passage_records(spark, data_dir)
    store = IndexStore(spark, root)
    layout = train_layout(records, PASSAGE_VECTOR_DIM)
    build_fns = [
        partial(store.build, name, records, layout) for name in ("live", "trial")
    ]
    run_concurrently(spark, *build_fns)
    store.drop("trial")

    reopened = IndexStore(spark, root)
    exhaustive = SearchSettings(probe_percent=100, shortlist=None)
    hits = reopened.open("live").search(
        load_passage_queries(spark, data_dir), exhaustive
    )
    return restore_record_id(hits).withColumn("index_names", F.lit(reopened.names()))


def ann_index_update(
    spark: SparkSession, data_dir: str, cutover: str = CUTOVER
) -> DataFrame:
    """Index a snapshot of the passages before ``cutover``, upsert later writes, then search."""
    passages = load_table(spark, data_dir, "passages")
    records = passages.filter(
        is_valid_vector(F.col("vector"), PASSAGE_VECTOR_DIM)
    ).select(
        F.col("record_id").alias("id"),
        "vector",
        F.col("id").alias("passage"),
        *RECENCY_COLUMNS,
    )
    before_cutover = F.col("written_at") < time_literal(cutover)
    snapshot = materialize(
        latest_per_key(records.filter(before_cutover), ["passage"], RECENCY_COLUMNS)
    )
    # If the initial snapshot is empty, train the layout on the rows that will be upserted.
    layout = train_layout(
        records if snapshot.isEmpty() else snapshot, PASSAGE_VECTOR_DIM
    )
    index = _create_scratch_store(spark).build("passages", snapshot, layout)
    index.upsert(records.filter(~before_cutover), "passage", RECENCY_COLUMNS)

    queries = load_passage_queries(spark, data_dir)
    settings = SearchSettings()
    hits = restore_record_id(index.search(queries, settings))
    passage_ids = index.read().select("record_id", F.col("passage").alias("id"))
    results = fetch_payload(
        hits, passage_ids, "record_id", max_hits=queries.n_rows * settings.n_neighbors
    )
    return results.select("query_id", "rank", "record_id", "id", "score")


def index_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the question and passage indexes and reconcile their counts with the source tables."""
    store = _create_scratch_store(spark)
    validated_lines = load_question_vector_lines(spark, data_dir)
    passages = _load_passage_records(spark, data_dir)
    n_questions, n_passages, *_ = run_concurrently(
        spark,
        filter_positive_score(load_table(spark, data_dir, "questions"))
        .select("id")
        .distinct()
        .count,
        passages.count,
        lambda: _build_index(
            store,
            "questions",
            _materialize_line_records(validated_lines),
            QUESTION_VECTOR_DIM,
        ),
        lambda: _build_index(store, "passages", passages, PASSAGE_VECTOR_DIM),
    )
    return reconcile_counts(store, {"questions": n_questions, "passages": n_passages})


def question_export_index_search(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = HASHING_MODEL
) -> DataFrame:
    """Run question search end to end: embed, export, index, and return hits with URLs."""
    return export_and_search_questions(
        load_table(spark, data_dir, "questions"),
        load_table(spark, data_dir, "search_queries"),
        scratch_path(spark, "question-vectors"),
        _create_scratch_store(spark),
        "questions",
        model=model,
    )
