"""Resumable export of question embeddings, most viewed first, to one JSON Lines file per chunk."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.numeric import floor_div
from rowloom.inference.embedding import (
    TEXTS_PER_REQUEST,
    embed_texts,
    materialize_embeddings,
    successful,
)
from rowloom.inference.models import HASHING_MODEL, LIMITED_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.inference.requests import FixedRequests
from rowloom.operators.batching import select_chunks
from rowloom.operators.ordering import Numbering, sort_with_positions
from rowloom.plans.questions import (
    CHUNK_SIZE,
    deduplicate_questions,
    popularity_order,
    question_text,
)
from rowloom.session import run_concurrently, get_shuffle_partitions
from rowloom.sources.files import SharedPath
from rowloom.sources.scratch import scratch_path, scratch_scope
from rowloom.sources.tables import empty_frame, load_table, replace_parquet
from rowloom.sources.vector_lines import (
    RECORD_SCHEMA,
    read_vector_folder,
    record_columns,
    write_vector_folder,
)
from rowloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Checkpoint interval when there is no quota. Bounds the work lost if a run is interrupted.
_CHUNKS_PER_TASK = 64
_FAILURE_SCHEMA = "ordinal bigint, id bigint, text string, error string"


@dataclass(frozen=True)
class ExportProgress:
    """Progress of an export. ``n_failed`` counts questions omitted due to failed requests."""

    folder: str
    width: int
    n_chunks: int
    n_finished: int
    n_failed: int


@dataclass(frozen=True)
class QuestionExport:
    """A resumable export of question embeddings to ``folder``.

    The first run snapshots the question order in ``_progress``, so later changes to the source
    cannot move rows between chunks. Each run resumes from the first unfinished chunk and overwrites
    any partial output from an interrupted run. To start a new export, use a new folder.
    """

    spark: SparkSession
    folder: str
    model: EmbeddingModel = HASHING_MODEL
    chunk_size: int = CHUNK_SIZE
    request_size: int = TEXTS_PER_REQUEST
    quota: Quota | None = None
    max_rows: int | None = None

    def prepare(self, questions: DataFrame) -> int:
        """Snapshot the question order if no snapshot exists, and return the number of chunks."""
        return math.ceil(self._n_rows(self._plan(questions)) / self.chunk_size)

    def run(
        self, questions: DataFrame, max_chunks: int | None = None
    ) -> ExportProgress:
        """Export all remaining chunks, or at most ``max_chunks`` to stay within a daily budget."""
        plan = self._plan(questions)
        state = self._progress.properties
        n_rows = self._n_rows(plan)
        n_chunks = math.ceil(n_rows / self.chunk_size)
        previous_runs = state["finished_after_run"]
        n_failed = state["n_failed"]
        n_finished = max(previous_runs, default=0)
        end_chunk = (
            n_chunks if max_chunks is None else min(n_chunks, n_finished + max_chunks)
        )
        while True:
            runs = [*previous_runs, n_finished]
            self._progress.set_properties(finished_after_run=runs, n_failed=n_failed)
            if n_finished == end_chunk:
                break
            start = n_finished
            n_finished = min(end_chunk, n_finished + self._chunks_per_commit())
            end_row = min(n_rows, n_finished * self.chunk_size)
            chunks = select_chunks(
                plan, self.chunk_size, start_chunk=start, max_rows=end_row
            )
            n_failed += self._write(chunks, range(start, n_finished))
        progress = ExportProgress(
            self.folder, self.model.width, n_chunks, n_finished, n_failed
        )
        log.log(logging.WARNING if n_failed else logging.INFO, "%s", progress)
        return progress

    def failures(self) -> DataFrame:
        """Return ``(ordinal, id, text, error)`` for failed questions not yet backfilled."""
        state = self._progress.properties
        if not state["n_failed"]:
            return empty_frame(self.spark, _FAILURE_SCHEMA)
        folder = self._failure_folder(state["n_backfills"])
        return self.spark.read.schema(_FAILURE_SCHEMA).parquet(
            folder, recursiveFileLookup=True
        )

    def backfill(self) -> int:
        """Retry a finished export's ``failures``, one per request, and return how many still fail.

        Recovered records are written under ``backfill``. Existing chunk files are not modified.
        """
        state = self._progress.properties
        n_finished = max(state["finished_after_run"], default=0)
        if n_finished * self.chunk_size < self._n_rows(
            Numbering(self._progress.read())
        ):
            raise ValueError(
                f"The export in {self.folder} is not finished; run it again first"
            )
        if not state["n_failed"]:
            return 0
        attempt = state["n_backfills"] + 1
        with scratch_scope(self.spark):
            embedded = self._embed(self.failures().drop("error"), requests=1)
            write_vector_folder(
                successful(embedded), f"{self.folder}/backfill/{attempt}", "id"
            )
            n_failed = _write_failures(embedded, self._failure_folder(attempt))
        self._progress.set_properties(n_backfills=attempt, n_failed=n_failed)
        level = logging.WARNING if n_failed else logging.INFO
        log.log(level, "%d questions failed again", n_failed)
        return n_failed

    def lines(self) -> DataFrame:
        """Read the chunk files as ``(chunk_id, line_no, id, embedding)`` rows.

        Each file holds at most one chunk, so it is safe to read whole.
        """
        files = self.spark.read.text(
            self.folder, wholetext=True, recursiveFileLookup=True
        )
        chunk_id = F.regexp_extract(
            "_metadata.file_path", r"chunk_id=([0-9]+)/[^/]*\z", 1
        )
        return (
            files.filter(chunk_id != "")
            .select(chunk_id.cast("bigint").alias("chunk_id"), "value")
            .select(
                "chunk_id", F.posexplode(F.split("value", "\n")).alias("place", "line")
            )
            .filter(F.col("line") != "")
            .withColumn("record", F.from_json("line", RECORD_SCHEMA))
            .select(
                "chunk_id",
                (F.col("place") + 1).alias("line_no"),
                "record.id",
                F.col("record.embedding").cast("array<float>").alias("embedding"),
            )
        )

    def chunk_report(self) -> DataFrame:
        """Return each planned chunk's output statistics and the run that finished it, if any."""
        plan = Numbering(self._progress.read())
        planned = select_chunks(plan, self.chunk_size, max_rows=self.max_rows)
        written = self.lines().select(
            "chunk_id", F.col("id").cast("bigint").alias("line_id")
        )
        combined = planned.select("chunk_id", "ordinal").unionByName(
            written, allowMissingColumns=True
        )
        runs = enumerate(self._progress.properties["finished_after_run"], 1)
        run_cases = [
            F.when(F.col("chunk_id") < n_finished, run) for run, n_finished in runs
        ]
        return combined.groupBy("chunk_id").agg(
            F.coalesce(*run_cases, F.lit(None).cast("int")).alias("finished_in_run"),
            F.count("ordinal").alias("n_questions"),
            F.count("line_id").alias("n_lines"),
            F.min("line_id").alias("min_id"),
            F.max("line_id").alias("max_id"),
        )

    @cached_property
    def _progress(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/_progress")

    def _plan(self, questions: DataFrame) -> Numbering:
        settings = {
            "chunk_size": self.chunk_size,
            "max_rows": self.max_rows,
            "width": self.model.width,
        }
        if not self._progress.exists():
            columns = ["id", question_text()]
            ordered = sort_with_positions(
                deduplicate_questions(questions), popularity_order(), columns
            )
            initial_state = {"finished_after_run": [], "n_failed": 0, "n_backfills": 0}
            self._progress.overwrite(ordered, settings=settings, **initial_state)
        elif (original := self._progress.properties["settings"]) != settings:
            raise ValueError(
                f"The export in {self.folder} began with {original}, not {settings}"
            )
        return Numbering(self._progress.read())

    def _n_rows(self, plan: Numbering) -> int:
        return plan.n_rows if self.max_rows is None else min(plan.n_rows, self.max_rows)

    def _n_tasks(self) -> int:
        return (
            self.quota.n_tasks(self.spark)
            if self.quota
            else get_shuffle_partitions(self.spark)
        )

    def _chunks_per_commit(self) -> int:
        if self.quota is None:
            return self._n_tasks() * _CHUNKS_PER_TASK
        n_rows = self.quota.requests_per_wave * self.request_size
        return self._n_tasks() * math.ceil(n_rows / self.chunk_size / self._n_tasks())

    def _failure_folder(self, attempt: int) -> str:
        return f"{self.folder}/_progress/failures/{attempt}"

    def _embed(self, texts: DataFrame, requests: int | FixedRequests) -> DataFrame:
        """Embed the texts and materialize the results, retaining ``text`` only for failed rows."""
        embedded = embed_texts(
            texts, model=self.model, requests=requests, quota=self.quota
        )
        output_columns = {
            "id": F.col("id").cast("bigint"),
            "text": F.when(F.isnotnull("error"), F.col("text")),
        }
        return materialize_embeddings(
            embedded.withColumns(output_columns), ["ordinal", "id", "text"]
        )

    def _by_chunk(self, df: DataFrame, chunk_ids: range) -> DataFrame:
        """Assign chunks to partitions round-robin, since hashing a few chunk ids causes skew."""
        n_tasks = min(len(chunk_ids), self._n_tasks())
        chunked = df.withColumn(
            "chunk_id", floor_div(F.col("ordinal"), self.chunk_size)
        )
        return chunked.repartitionById(
            n_tasks, (F.col("chunk_id") % n_tasks).cast("int")
        )

    def _write(self, chunks: DataFrame, chunk_ids: range) -> int:
        """Embed some chunks and replace their files. Returns the number of failed questions."""
        offset = F.col("ordinal") % self.chunk_size
        request_id = F.col("chunk_id") * self.chunk_size + floor_div(
            offset, self.request_size
        )
        texts = chunks.filter(F.col("text").isNotNull()).withColumn(
            "request", request_id
        )
        batching = FixedRequests("request", order="ordinal", arranged=True)
        with scratch_scope(self.spark):
            embedded = self._embed(self._by_chunk(texts, chunk_ids), batching)
            n_failed, _ = run_concurrently(
                self.spark,
                lambda: _write_failures(
                    embedded, f"{self._failure_folder(0)}/{chunk_ids.start}"
                ),
                lambda: self._replace_files(successful(embedded), chunk_ids),
            )
        return n_failed

    def _replace_files(self, vectors: DataFrame, chunk_ids: range) -> None:
        """Write one file per chunk, even if empty, overwriting output from an interrupted run."""
        partitioned = self._by_chunk(vectors, chunk_ids)
        ordered = partitioned.sortWithinPartitions("chunk_id", "ordinal")
        writer = ordered.select("chunk_id", *record_columns("id")).write.partitionBy(
            "chunk_id"
        )
        writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        writer.mode("overwrite").json(self.folder)
        chunk_id_col = floor_div(F.col("ordinal"), self.chunk_size)
        (written_chunk_ids,) = vectors.agg(F.collect_set(chunk_id_col)).first()
        for chunk_id in set(chunk_ids).difference(written_chunk_ids):
            write_vector_folder(
                vectors.limit(0), f"{self.folder}/chunk_id={chunk_id}", "id"
            )


def _write_failures(embedded: DataFrame, folder: str) -> int:
    """Write the failed rows, overwriting any from an interrupted run, and return their count."""
    failed = embedded.filter("error IS NOT NULL").drop("vector")
    n_failed = failed.count()
    if n_failed or SharedPath(embedded.sparkSession, folder).exists():
        replace_parquet(failed, folder)
    return n_failed


def question_embed_export(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = HASHING_MODEL
) -> DataFrame:
    """Export embeddings for all positively scored questions and return the written records."""
    export = QuestionExport(spark, scratch_path(spark, "question-vectors"), model)
    export.run(load_table(spark, data_dir, "questions"))
    return export.lines()


def question_export_backfill(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = LIMITED_MODEL
) -> DataFrame:
    """Export with a model that rejects some requests, backfill failures and return all records."""
    export = QuestionExport(spark, scratch_path(spark, "question-vectors"), model)
    export.run(load_table(spark, data_dir, "questions"))
    export.backfill()
    return read_vector_folder(spark, export.folder)
