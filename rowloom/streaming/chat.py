"""Run chat completions on a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowloom.inference.chat import complete_chats
from rowloom.inference.models import ECHO_MODEL, ChatModel
from rowloom.inference.pacing import Quota
from rowloom.operators.joins import filter_new_records
from rowloom.sources.scratch import materialize
from rowloom.sources.versioned import VersionedTable
from rowloom.streaming.runner import BatchMarker, start_idempotent_updates

CALLS_SCHEMA = (
    "call_id bigint, sent_at timestamp_ntz, engine string, "
    "messages array<struct<role: string, content: string>>"
)


def start_chat_completion(
    calls: DataFrame,
    table: VersionedTable,
    *,
    model: ChatModel = ECHO_MODEL,
    quota: Quota | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each call's response or error to ``table``, skipping call IDs it already contains.

    Use ``with_replies(table.read())`` to extract the replies.
    """

    def complete_batch(batch_df: DataFrame, batch_marker: BatchMarker) -> None:
        new_calls = batch_df.dropDuplicates(["call_id"])
        if table.exists():
            new_calls = filter_new_records(
                materialize(new_calls, "batch"), table.read(), "call_id"
            )
        table.append(
            complete_chats(new_calls, model=model, quota=quota), **batch_marker
        )

    return start_idempotent_updates(calls, table, complete_batch, every)
