"""Commands for batch model inference and web page downloads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rowloom.cli.options import Arguments, Commands, add_rate_option
from rowloom.inference.embedding import TEXTS_PER_REQUEST
from rowloom.inference.models import ECHO_MODEL, HASHING_MODEL
from rowloom.plans.chat import run_chat_batch
from rowloom.plans.documents import embed_documents
from rowloom.plans.pages import run_page_download
from rowloom.plans.question_export import QuestionExport
from rowloom.plans.questions import CHUNK_SIZE
from rowloom.sources.web import make_network_transport


def embed(spark: SparkSession, args: Arguments) -> None:
    """Add an embedding to every row of a table with a text column."""
    embed_documents(
        spark.read.parquet(args.texts),
        args.output,
        model=args.model,
        request_size=args.request_size,
        quota=args.quota,
    )


def export_questions(spark: SparkSession, args: Arguments) -> None:
    """Start or resume an export of question embeddings to a JSON Lines folder."""
    export = QuestionExport(
        spark,
        args.folder,
        model=args.model,
        chunk_size=args.chunk_size,
        request_size=args.request_size,
        quota=args.quota,
        max_rows=args.max_rows,
    )
    progress = export.run(spark.read.parquet(args.questions), args.max_chunks)
    if args.backfill and progress.n_failed and progress.n_finished == progress.n_chunks:
        export.backfill()


def chat(spark: SparkSession, args: Arguments) -> None:
    """Send (call_id, engine, messages) rows to a chat model and store the responses."""
    run_chat_batch(
        spark.read.parquet(args.calls), args.output, model=args.model, quota=args.quota
    )


def download_pages(spark: SparkSession, args: Arguments) -> None:
    """Download the pages listed in a table's url column."""
    run_page_download(
        spark.read.parquet(args.urls),
        args.output,
        make_network_transport(quota=args.quota),
    )


def register(commands: Commands) -> None:
    add_option = commands.add(
        embed, "texts", "output", model=HASHING_MODEL
    ).add_argument
    add_option(
        "--request-size", type=int, default=TEXTS_PER_REQUEST, help="texts per request"
    )

    add_option = commands.add(
        export_questions, "questions", "folder", model=HASHING_MODEL
    ).add_argument
    add_option("--chunk-size", type=int, default=CHUNK_SIZE, help="questions per file")
    add_option(
        "--request-size", type=int, default=TEXTS_PER_REQUEST, help="texts per request"
    )
    add_option("--max-rows", type=int, help="export only this many of the most viewed")
    add_option("--max-chunks", type=int, help="stop this run after this many chunks")
    add_option(
        "--backfill",
        action="store_true",
        help="at the end, retry failed questions one by one",
    )

    commands.add(chat, "calls", "output", model=ECHO_MODEL)
    add_rate_option(commands.add(download_pages, "urls", "output"))
