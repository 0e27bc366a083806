"""Chat formatting: replay a chat event log into final messages and render them with a loss mask.

The log has the columns conv_id, turn, seq, event, role and text. Within a turn, events are applied in `seq` order:

    message      starts a new message with a role and initial text
    delta        appends a streamed fragment to the current message
    edit         replaces the message text
    regenerate   replaces the message text; subsequent deltas build the new response
    delete       removes the message, unless a later edit or regenerate event restores it

Uses only built-in functions and a single shuffle. Each conversation is rendered in parts of `turns_per_part` turn
numbers that concatenate to the full text. This distributes very long conversations across tasks and bounds row size.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobweave.functions.common import fill_null

# A turn is rendered as <turn>role<text>text</turn> followed by a newline.
OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>"
TURNS_PER_PART = 256

_OVERWRITE_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one `message` event per row."""
    return turns_df.selectExpr(
        "conv_id", "turn", "bigint(NULL) AS seq", "'message' AS event", "role", "text"
    )


def format_chats(
    events_df: DataFrame,
    target_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render chat events as one row (conv_id, part, text, loss_spans) per conversation part.

    `loss_spans` holds the code point ranges (start, exclusive end) of the `target_role` messages in `text`.

    Null texts and roles are treated as empty, null turns sort last, and rows with a null conv_id form one
    conversation. Ties on turn and seq are broken by role and text. Duplicate events are treated as redeliveries and
    deduplicated, unless seq is null. Unknown event types and extra columns are ignored. Empty input returns no rows.
    """
    messages_df = _resolve_final_messages(events_df, turns_per_part)
    header = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY))
    turns_df = messages_df.select(
        *_PART_KEY,
        "message",
        "role",
        header.alias("head"),
        escape(F.col("text")).alias("body"),
    )
    rendered = F.concat("head", "body", F.lit(CLOSE + "\n"))
    preceding_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("message")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = fill_null(F.sum(F.length(rendered)).over(preceding_window), 0) + F.length(
        "head"
    )
    span = F.when(
        F.col("role") == target_role,
        F.struct("start", F.expr("start + length(body) AS end")),
    )
    return (
        turns_df.withColumn("start", start)
        .groupBy(*_PART_KEY)
        .agg(
            concat_ordered(rendered, "message").alias("text"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    """Escape text by doubling backslashes and inserting a backslash into each control token, leaving none intact."""
    control_pattern = "|".join(
        f"{token[0]}(?={re.escape(token[1:])})" for token in (OPEN, BODY, CLOSE)
    )
    return F.regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column) -> Column:
    """Parse rendered text back into an array of (role, text) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, BODY, 1)
        body = F.substring_index(turn, BODY, -1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){OPEN}(.*?){CLOSE}")), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract the text covered by `loss_spans`, unescaped and concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape(text.substr(span.start + 1, span.end - span.start)),
    )
    return F.array_join(span_texts, "")


def concat_ordered(text: Column | str, order_col: str) -> Column:
    """Build an aggregate expression that concatenates a group's texts in ascending order of `order_col`."""
    return F.array_join(
        F.sort_array(
            F.collect_list(F.struct(order_col, F.concat(text).alias("text")))
        ).text,
        "",
    )


def _resolve_final_messages(events_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Replay the log and return the final state (conv_id, part, message, role, text) of each non-deleted message."""
    log_df = events_df.filter(
        F.col("event").isin("delta", *_OVERWRITE_EVENT_TYPES)
    ).select(
        "conv_id",
        F.expr(f"coalesce(turn, {2**63 - 1}) div {turns_per_part}").alias("part"),
        "turn",
        "seq",
        "event",
        fill_null("role", "").alias("role"),
        fill_null("text", "").alias("text"),
    )
    replay_window = Window.partitionBy(*_PART_KEY).orderBy(
        F.asc_nulls_last("turn"), "seq", "role", "text", "event"
    )
    running_window = replay_window.rowsBetween(Window.unboundedPreceding, 0)
    dedup_key = F.struct("turn", "seq", "event", "role", "text")
    is_redelivered = F.col("seq").isNotNull() & dedup_key.eqNullSafe(
        F.lag(dedup_key).over(replay_window)
    )
    deduplicated_df = log_df.withColumn("again", is_redelivered).filter("NOT again")
    # The first event of a turn always starts a message, even if the `message` event is missing from the log.
    starts_message = (F.col("event") == "message") | ~F.struct("turn").eqNullSafe(
        F.lag(F.struct("turn")).over(replay_window)
    )
    numbered_df = deduplicated_df.withColumns(
        {
            "step": F.row_number().over(replay_window),
            "message": F.count_if(starts_message).over(running_window),
        }
    )
    message_window = Window.partitionBy(*_PART_KEY, "message")
    effective_events_df = numbered_df.withColumns(
        {
            "restart": fill_null(
                F.max(
                    F.when(F.col("event").isin(*_OVERWRITE_EVENT_TYPES), F.col("step"))
                ).over(message_window),
                0,
            ),
            "role": F.min_by("role", "step").over(message_window),
        }
    ).filter("step >= restart")
    messages_df = effective_events_df.groupBy(*_PART_KEY, "message", "role").agg(
        concat_ordered("text", "step").alias("text"),
        F.bool_or(F.col("event") == "delete").alias("is_deleted"),
    )
    return messages_df.filter("NOT is_deleted").drop("is_deleted")
