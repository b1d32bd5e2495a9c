"""Rebuilds conversations from an event log, and renders them for training with a loss mask.

Each event has a message key (`conv_id`, `turn`, `message_id`) plus `seq`, `kind`, `role` and
`text`. Events are applied in `seq` order, according to their kind:

    message      starts the message with its role and any initial text
    delta        appends streamed text
    edit         replaces the text
    regenerate   clears the text, so that a new response can be streamed
    delete       removes the message until a later message, edit or regenerate event restores it

A rendered turn is `<|im_start|>role\\ntext<|im_end|>\\n`. The log is partitioned by conversation
and by segment of `SEGMENT_TURNS` turn numbers to avoid skew from very long conversations.
Replay and rendering share that single shuffle and use only built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    isnotnull,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tillhouse.llm.corpus import null_to_empty
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SEGMENT_TURNS = 256

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_SEGMENT_KEY = ("conv_id", "segment")
_MESSAGE_KEY = (*_SEGMENT_KEY, "turn", "message_id")


def escape(text: Column) -> Column:
    """Escape special tokens by inserting a backslash into every `<|`. Other text is unchanged.

    Sequences that are already escaped get one more backslash, which makes this reversible.
    """
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (`conv_id`, `turn`, `role`, `text`) to a `message` event."""
    return turns.select(
        "conv_id",
        "turn",
        monotonically_increasing_id().alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay the event log to get the final state of each message.

    Returns `conv_id`, `segment`, `turn`, `message_id`, `seq`, `role` and `text`.

    Events are deduplicated and ordered by `seq` (nulls first), with ties broken by `EVENT_KINDS`
    order and then by text. Unknown and null kinds are ignored, and null text is treated as empty.
    Each message takes its first non-null role, or an empty string. Null ids and turns are valid
    grouping keys.
    """
    kind = col("kind")
    precedence = array_position(lit(list(EVENT_KINDS)), kind)
    valid_events = (
        events.filter(kind.isin(*EVENT_KINDS))
        .select(
            "conv_id",
            floor(col("turn") / SEGMENT_TURNS).alias("segment"),
            *("turn", "message_id", "seq", "kind", "role"),
            null_to_empty(when(kind != "regenerate", col("text"))).alias("text"),
        )
        .repartition(*_SEGMENT_KEY)
        .withColumn("step", struct("seq", precedence, "text", kind))
    )
    step, restart = col("step"), col("restart")
    last_restart = F.max(when(kind != "delta", step)).over(
        Window.partitionBy(*_MESSAGE_KEY)
    )
    # Skip superseded drafts so that they never accumulate in the collected set.
    active_steps = collect_set(when(restart.isNull() | (step >= restart), step))
    non_null_role = when(isnotnull("role"), struct("seq", "role"))
    return (
        valid_events.withColumn("restart", last_restart)
        .filter(~restart["kind"].eqNullSafe("delete"))
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.min("seq").alias("seq"),
            null_to_empty(F.min(non_null_role)["role"]).alias("role"),
            array_join(sort_array(active_steps)["text"], "").alias("text"),
        )
    )


def render(
    messages: DataFrame, *, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render replayed messages as `conv_id`, `segment`, `n_turns`, `text` and `loss_spans`.

    Concatenating `text` in segment order (nulls last) gives the full conversation. Each loss span
    covers the escaped text of one turn whose role is in `loss_roles`, as a zero-based, half-open
    range of code points. Messages are ordered by turn (nulls last), then by their first `seq`,
    role and text; duplicates are kept. Roles are URL-encoded so that they cannot contain special
    tokens or line breaks.
    """
    formatted = messages.withColumns(
        {
            "header": concat(lit(TURN_START), url_encode("role"), lit("\n")),
            "body": escape(col("text")),
        }
    )
    window = Window.partitionBy(*_SEGMENT_KEY).orderBy(
        asc_nulls_last("turn"), "seq", "role", "text"
    )
    length = F.length("header") + F.length("body") + len(TURN_END)
    end_offset = F.sum(length).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = struct((col("end") - F.length("body")).alias("start"), "end")
    rendered_turn = struct("end", concat("header", "body", lit(TURN_END)).alias("text"))
    return (
        formatted.withColumn("end", end_offset - len(TURN_END))
        .groupBy(*_SEGMENT_KEY)
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(rendered_turn))["text"], "").alias(
                "text"
            ),
            sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of turns, each with its `role` and unescaped `text`."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        body = substr(left(turn, F.length(turn) - len(TURN_END)), F.length(header) + 2)
        return struct(url_decode(header).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_START)), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans."""

    def extract_span(span: Column) -> Column:
        start = span.start.cast("int")
        end = span.end.cast("int")
        return unescape(text.substr(start + 1, end - start))

    return array_join(transform(loss_spans, extract_span), "")


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Compute counts and checksums for each rendered conversation, to audit it against its source.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline.
    `loss_sha256` hashes the text in the loss spans. Single-segment conversations are hashed
    before the shuffle. Partial SHA-256 hashes cannot be combined, so this is the only step that
    must collect each multi-segment conversation into one row.
    """
    text = col("text")
    newline = lit("\n")
    is_single_segment = isnull("is_split")
    plain_turns = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    extra_segments = rendered.filter(~col("segment").eqNullSafe(0))
    split_ids = materialize(
        extra_segments.select("conv_id", lit(True).alias("is_split")).distinct()
    )

    def hash_segments(column: str) -> Column:
        part = (
            when(is_single_segment, sha2(column, 256))
            .otherwise(col(column))
            .alias("part")
        )
        parts = sort_array(collect_list(struct(isnull("segment"), "segment", part)))
        concatenated = array_join(parts["part"], "")
        return when(is_single_segment, concatenated).otherwise(sha2(concatenated, 256))

    return (
        join_lookup(rendered, split_ids, ["conv_id"], "left")
        .withColumn("turns", parse_turns(text))
        .withColumn("plain", array_join(plain_turns, ""))
        .withColumn("loss", extract_loss_text(text, col("loss_spans")))
        .groupBy("conv_id", "is_split")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            hash_segments("plain").alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            hash_segments("loss").alias("loss_sha256"),
            F.sum(F.length(text)).alias("formatted_chars"),
        )
        .drop("is_split")
    )
