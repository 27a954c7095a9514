"""Build message lists, send them to a chat model and parse its responses."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowloom.functions.json_values import integer_at, parse_object, string_at, type_at
from rowloom.functions.reuse import evaluate_once
from rowloom.inference.models import ECHO_MODEL, ChatModel
from rowloom.inference.pacing import Quota
from rowloom.inference.requests import Service, call_service

# The roles that chat models accept, and the default prompt when there is no system message.
ROLES = ("system", "user", "assistant")
SYSTEM_PROMPT = "You are a helpful assistant."

_FIRST_REPLY_PATH = "$.choices[0].message.content"


def message(role: str, content: Column) -> Column:
    """Build a ``(role, content)`` struct for a message list."""
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def is_valid_conversation(messages: Column) -> Column:
    """Check that ``messages`` is non-empty, with known roles and non-null content. Never null."""
    all_valid = F.forall(
        messages, lambda msg: msg.role.isin(*ROLES) & msg.content.isNotNull()
    )
    return F.coalesce((F.array_size(messages) > 0) & all_valid, F.lit(False))


def assemble_conversations(
    turns: DataFrame, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into ordered ``messages`` per conversation.

    Incomplete turns and unknown roles are dropped. Turns are deduplicated before the shuffle, so a
    group is never larger than the request built from it.
    """
    valid_turns = turns.dropna(subset=["turn", "text"]).filter(
        F.col("role").isin(*ROLES)
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    history = F.transform(
        "turns", lambda turn: F.struct(turn.role, turn.text.alias("content"))
    )
    with_prompt = F.array_prepend(history, message("system", F.lit(system_prompt)))
    messages = F.when(F.array_contains("turns.role", "system"), history).otherwise(
        with_prompt
    )
    conversations = valid_turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    return conversations.select("conv_id", messages.alias("messages"))


def _connect(model: ChatModel) -> Callable[[list[dict]], list[str]]:
    chat = model.connect()

    def complete(calls: list[dict]) -> list[str]:
        responses = [chat(call["engine"], call["messages"]) for call in calls]
        return [
            resp if isinstance(resp, str) else json.dumps(resp) for resp in responses
        ]

    return complete


def complete_chats(
    calls: DataFrame, *, model: ChatModel = ECHO_MODEL, quota: Quota | None = None
) -> DataFrame:
    """Send each row's ``engine`` and ``messages`` to the model, skipping invalid conversations.

    Replaces ``messages`` with a ``sent`` flag and the full ``response`` or the ``error``.
    """
    service = Service(
        partial(_connect, model),
        "response",
        StringType(),
        partial(pa.array, type=pa.string()),
    )
    validated = calls.withColumn("sent", is_valid_conversation(F.col("messages")))
    payload = F.when(F.col("sent"), F.struct("engine", "messages"))
    completed = call_service(validated, payload, service, requests=1, quota=quota)
    return completed.drop("messages", "request_id", "started_us")


def with_replies(completed: DataFrame) -> DataFrame:
    """Add ``reply`` and ``status`` (invalid, failed or ok) to persisted ``complete_chats`` rows."""
    parsed = completed.withColumn(
        "_json", evaluate_once(parse_object(F.col("response")))
    )
    replies = parsed.withColumn(
        "reply", string_at(F.col("_json"), _FIRST_REPLY_PATH)
    ).drop("_json")
    status = F.when(~F.col("sent"), "invalid").when(F.col("reply").isNull(), "failed")
    return replies.withColumn("status", status.otherwise("ok"))


def parse_responses(calls: DataFrame) -> DataFrame:
    """Replace logged ``response`` text with its first reply, its token counts and a ``status``.

    The status is 'no_response', 'bad_json', 'error', 'no_content' or 'ok', whichever applies first.
    """
    parsed = F.col("_json")
    fields = {
        "reply": string_at(parsed, _FIRST_REPLY_PATH),
        "finish_reason": string_at(parsed, "$.choices[0].finish_reason"),
        "error_code": string_at(parsed, "$.error.code"),
        "prompt_tokens": integer_at(parsed, "$.usage.prompt_tokens"),
        "completion_tokens": integer_at(parsed, "$.usage.completion_tokens"),
    }
    status = (
        F.when(F.col("response").isNull(), "no_response")
        .when(parsed.isNull(), "bad_json")
        .when(type_at(parsed, "$.error") != "VOID", "error")
        .when(F.col("reply").isNull(), "no_content")
        .otherwise("ok")
    )
    return (
        calls.withColumn("_json", evaluate_once(parse_object(F.col("response"))))
        .withColumns(fields)
        .withColumn("status", status)
        .drop("_json", "response")
    )
