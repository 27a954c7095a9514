"""Queries that run each corpus operator, with production settings, on a table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.llm.bpe import encode_texts
from rowloom.llm.columns import null_to_empty
from rowloom.llm.jaccard import find_components
from rowloom.llm.language import fit_language_model, identify_languages
from rowloom.llm.line_dedup import drop_common_lines
from rowloom.llm.mixing import MixPlan, Mixer
from rowloom.llm.quality import LINE_RULES, clean_documents
from rowloom.llm.segment_search import search_top_k
from rowloom.llm.sharding import assign_shards
from rowloom.llm.site_templates import extract_main_text
from rowloom.llm.warc import read_warc, write_warc
from rowloom.operators.ordering import with_ordinal
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import load_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MAX_REPEATS = 2
N_FOLDS, HELD_OUT_FOLD = 4, 2
TOKENIZER_FILE = "word_bpe_49k.json"
QUANTIZATION_STEPS = 64
QUERY_EVERY = 20
N_NEIGHBORS = 20
N_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8


def _sha256(col_name: str) -> Column:
    return F.sha2(F.col(col_name).cast("binary"), 256)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(load_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(_sha256("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def plan_training_mix(mixer: Mixer) -> MixPlan:
    """Plan the mix, assigning ``SOURCE_WEIGHTS`` round-robin by source name (nulls last)."""
    sources_df = with_ordinal(mixer.sources, [F.asc_nulls_last("source")])
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("ordinal") % len(SOURCE_WEIGHTS)]
    budget = MIX_BUDGET_SHARE * mixer.total_size
    return mixer.plan(sources_df.withColumn("weight", weight), [budget], MAX_REPEATS)[0]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    mixer = Mixer(load_table(spark, data_dir, "documents", spread=True))
    copies_df = plan_training_mix(mixer).count_copies(mixer.sizes)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines and return each document's line counts and a digest of its remaining text."""
    deduped_df = drop_common_lines(
        load_table(spark, data_dir, "documents", spread=True)
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out fold."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    docs = load_table(spark, data_dir, "documents", spread=True)
    docs = docs.withColumn("held_out", fold.eqNullSafe(HELD_OUT_FOLD))
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    lang_pred = F.col("nearest_lang").alias("lang_pred")
    return predictions_df.select("doc_id", "held_out", lang_pred, "score", "rejected")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template."""
    pages = extract_main_text(load_table(spark, data_dir, "pages", spread=True))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and failed line counts per rule."""
    quality_df = clean_documents(load_table(spark, data_dir, "documents", spread=True))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failure_cols = (f"n_{rule}_lines" for rule in LINE_RULES)
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", *failure_cols
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's packed ``token_ids``, with digests of the ids and the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_texts(docs, path, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    docs = load_table(spark, data_dir, "documents", spread=True)
    return tokenize_documents(docs).drop("token_ids")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    return find_components(load_table(spark, data_dir, "documents", spread=True))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k neighbors of every twentieth vector by integer-quantized inner product."""

    def quantize(component: Column) -> Column:
        scaled = QUANTIZATION_STEPS * component.cast("double")
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = load_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantize))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search_top_k(queries, vectors, N_NEIGHBORS, exclude_self=True)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and stratifying by source."""
    content = null_to_empty("text").cast("binary")
    metadata_df = load_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(metadata_df, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
