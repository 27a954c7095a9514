"""Build a tokenized training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes ``(spark, docs, sf_dir)`` and is materialized as Parquet before the next one runs,
so losing an executor only recomputes part of one stage. All stages except the last preserve the
input columns and keep ``n_chars`` up to date.

The first stage drops null, empty and very short texts; long texts are not truncated. The third
stage deduplicates rows. The fourth intentionally upsamples some documents, keeping their original
ids, and the last tokenizes every input row. Null ids, languages and sources are passed through,
and empty input produces empty output. See each operator for its tie-breaking rules.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.llm.columns import unpack_row, pack_row
from rowloom.llm.jaccard import drop_near_duplicates
from rowloom.llm.line_dedup import drop_common_lines
from rowloom.llm.mixing import Mixer
from rowloom.llm.quality import clean_documents
from rowloom.llm.queries import plan_training_mix, tokenize_documents
from rowloom.session import get_session
from rowloom.sources.scratch import materialize_steps
from rowloom.sources.tables import load_table, repartition_small_input


def _select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing other columns in a struct to avoid name clashes."""
    packed_row = pack_row().withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", packed_row.alias("row"))


def _replace_text(texts: DataFrame, text: Column) -> DataFrame:
    return unpack_row(texts, text=text, n_chars=F.length(text).cast("bigint"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return _replace_text(
        clean_documents(_select_texts(docs)).filter("kept"), F.col("clean_text")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in only one document."""
    return _replace_text(drop_common_lines(_select_texts(docs)), F.col("text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of words."""
    return plan_training_mix(Mixer(docs)).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and add a digest of the decoded text for round-trip validation."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized tokens."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        run_stage = partial(stage, spark, repartition_small_input(docs), sf_dir)
        docs = materialize_steps(spark, run_stage, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
