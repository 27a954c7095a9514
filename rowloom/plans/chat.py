"""Batch chat completion and reports on chat call logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.inference.chat import (
    assemble_conversations,
    complete_chats,
    parse_responses,
    with_replies,
)
from rowloom.inference.models import ECHO_MODEL, ChatModel
from rowloom.inference.pacing import Quota
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import load_table, replace_parquet


def run_chat_batch(
    calls: DataFrame,
    output_path: str,
    *,
    model: ChatModel = ECHO_MODEL,
    quota: Quota | None = None,
) -> DataFrame:
    """Send deduplicated calls, persist each response or error, and parse the persisted replies."""
    unique_calls = calls.select("call_id", "engine", "messages").dropDuplicates(
        ["call_id"]
    )
    completions = complete_chats(unique_calls, model=model, quota=quota)
    return with_replies(replace_parquet(completions, output_path))


def extract_logged_replies(calls: DataFrame) -> DataFrame:
    """Return each logged call's first reply or failure reason, with duplicates removed."""
    responses = parse_responses(calls.select("call_id", "response"))
    reply = F.when(F.col("status") == "ok", F.col("reply")).alias("reply")
    return responses.select(
        "call_id", "status", reply, "finish_reason", "error_code"
    ).distinct()


def aggregate_daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls, replies and reported tokens by engine and day, without shuffling text."""
    token_cols = ["prompt_tokens", "completion_tokens"]
    call_metrics = parse_responses(calls).select(
        "call_id",
        "engine",
        F.col("sent_at").cast("date").alias("sent_on"),
        F.col("reply").isNotNull().alias("replied"),
        *token_cols,
    )
    return (
        call_metrics.distinct()
        .groupBy("engine", "sent_on")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if("replied").alias("n_replies"),
            *[F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in token_cols],
        )
    )


def chat_batch_complete(
    spark: SparkSession, data_dir: str, model: ChatModel = ECHO_MODEL
) -> DataFrame:
    """Replay each logged call against a chat model and return its first reply."""
    calls = load_table(spark, data_dir, "chat_calls")
    replies = run_chat_batch(calls, scratch_path(spark, "chat-responses"), model=model)
    return replies.select("call_id", "engine", "status", "reply")


def chat_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each conversation into the message list for a chat request."""
    conversations = assemble_conversations(load_table(spark, data_dir, "conversations"))
    return conversations.select(
        "*",
        F.array_size("messages").alias("n_messages"),
        (F.element_at("messages", -1).role == "user").alias("awaits_reply"),
    )


def chat_reply_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first reply or failure reason from each logged call."""
    return extract_logged_replies(
        load_table(spark, data_dir, "chat_calls", spread=True)
    )


def chat_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged chat usage by engine and day."""
    return aggregate_daily_usage(load_table(spark, data_dir, "chat_calls", spread=True))
