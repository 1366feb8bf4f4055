"""Reconstruct conversations from event logs and render them as training text with a loss mask.

An event log has the columns ``conv_id``, ``seq`` (the order within a conversation), ``turn`` (the
message the event applies to), ``kind``, ``role`` and ``text``. The event kinds are:

``message``
    Sets the turn's text, overwriting any existing content.
``delta``
    Appends streamed text.
``edit``, ``regenerate``
    Replace the text. Existing later turns are dropped because they responded to the old text.
``delete``
    Removes the turn.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    decode,
    encode,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from curbline.llm.corpus import null_to_empty
from curbline.sources.scratch import broadcast_if_small

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Size of the range of a conversation's turn numbers assigned to the same task.
_TURNS_PER_CHUNK = 256

# UTF-32 byte order mark (BOM). The decoder strips the leading one.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Each row becomes a separate message, numbered from 0. Rows with the same turn number are
    ordered by role and text, and null turn numbers sort last. Conversations already numbered this
    way are not shuffled; the rest are shuffled in chunks of turns.
    """
    turn = col("turn").cast("long")
    row_count = count("*")
    keyed = turns.select(
        struct("conv_id").alias("owner"), turn.alias("turn"), "role", "text"
    )
    is_gapless = (
        (count_distinct(turn) == row_count)
        & (F.min(turn) == 0)
        & (F.max(turn) == row_count - 1)
    )
    numbering = keyed.groupBy("owner").agg(is_gapless.alias("gapless"))
    misnumbered_ids = broadcast_if_small(
        numbering.filter("NOT gapless").select("owner")
    )

    misnumbered = keyed.join(misnumbered_ids, "owner", "left_semi").select(
        "owner.conv_id", "turn", "role", "text"
    )
    misnumbered = misnumbered.withColumn(
        "stretch", _chunk_key(coalesce(turn, lit(2**63 - 1)))
    )
    chunk_window = Window.partitionBy("stretch").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    seq = coalesce("earlier", lit(0)) + row_number().over(chunk_window) - 1
    renumbered = misnumbered.join(
        _aggregate_preceding_chunks(misnumbered, F.sum, lit(1)), "stretch", "left"
    )
    sequential = keyed.join(misnumbered_ids, "owner", "left_anti")
    numbered = sequential.select(
        "owner.conv_id", turn.alias("seq"), "role", "text"
    ).unionByName(renumbered.select("conv_id", seq.alias("seq"), "role", "text"))
    return numbered.withColumns({"turn": col("seq"), "kind": lit(MESSAGE)})


def _chunk_key(turn: Column) -> Column:
    """Build a join key from the conversation id and turn range. The struct makes it null-safe."""
    return struct("conv_id", floor(turn / _TURNS_PER_CHUNK).alias("number"))


def _aggregate_preceding_chunks(
    df: DataFrame, agg_func: Callable[[Column], Column], value: Column
) -> DataFrame:
    """For each chunk, aggregate ``value`` over the preceding chunks of the same conversation.

    Returns the chunk key (``stretch``) and the aggregate (``earlier``), omitting null aggregates.
    """
    preceding_window = (
        Window.partitionBy("stretch.conv_id")
        .orderBy("stretch.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_chunk = df.groupBy("stretch").agg(agg_func(value).alias("own"))
    cumulative = per_chunk.select(
        "stretch", agg_func(col("own")).over(preceding_window).alias("earlier")
    )
    return cumulative.filter("earlier IS NOT NULL")


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay an event log into final messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    Conversations are partitioned into chunks of turns. A chunk only needs the latest revision
    ``seq`` of the preceding chunks, which is computed without the texts.

    Events may arrive out of order and are deduplicated. Ties on ``seq`` sort deltas last, then by
    text. A null ``seq`` sorts first, a null ``kind`` defaults to a message, and unknown kinds are
    ignored. Null texts and roles are treated as empty, and null ids as ordinary keys. Texts are
    never truncated, extra columns are ignored, and empty input produces empty output.
    """
    kind = coalesce("kind", lit(MESSAGE))
    event = struct(
        coalesce(col("seq").cast("long"), lit(-(2**63))).alias("seq"),
        (kind == DELTA).alias("appends"),
        null_to_empty("text").alias("text"),
        kind.alias("kind"),
        "role",
    )
    valid_events = events.filter(
        kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(_chunk_key(col("turn")).alias("stretch"), "turn", event.alias("event"))
    revision_seq = when(col("event.kind").isin(EDIT, REGENERATE), col("event.seq"))
    turn_logs = (
        valid_events.repartition("stretch")
        .groupBy("stretch", "turn")
        .agg(sort_array(collect_set("event")).alias("log"))
    )

    last_non_delta_idx = array_max(
        transform("log", lambda e, i: when(e.appends, 0).otherwise(i))
    )
    revisions = F.filter("log", lambda e: e.kind.isin(EDIT, REGENERATE))
    roles = array_compact(col("log.role"))
    latest_versions = turn_logs.select(
        "stretch",
        "turn",
        null_to_empty(try_element_at(roles, lit(-1))).alias("role"),
        F.slice("log", last_non_delta_idx + 1, size("log")).alias("current"),
        array_max(revisions["seq"]).alias("revised_at"),
    )

    base_event = col("current")[0]
    preceding_window = (
        Window.partitionBy("stretch")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_revision = greatest(F.max("revised_at").over(preceding_window), "earlier")
    is_superseded = coalesce(last_revision > col("opened_at"), lit(False))
    return (
        latest_versions.select(
            "stretch",
            "turn",
            "role",
            array_join("current.text", "").alias("text"),
            "revised_at",
            base_event["seq"].alias("opened_at"),
            (base_event["kind"] == DELETE).alias("deleted"),
        )
        .join(
            _aggregate_preceding_chunks(valid_events, F.max, revision_seq),
            "stretch",
            "left",
        )
        .withColumn("superseded", is_superseded)
        .filter("NOT deleted AND NOT superseded")
        .select("stretch.conv_id", "turn", "role", "text")
    )


def escape(text: Column) -> Column:
    """Escape control tokens by inserting an extra backslash between ``<`` and ``|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def render_conversations(
    messages: DataFrame, loss_role: str = "assistant", turns_per_row: int | None = None
) -> DataFrame:
    """Render each conversation as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Texts are
    escaped and roles URL-encoded, so neither can inject a turn. Loss spans (zero-based ``start``
    and ``length``, in code points) cover only the texts of ``loss_role`` messages.

    By default each conversation is one row and must fit in a single task. For very long
    conversations, ``turns_per_row`` splits them by turn number into parts rendered in parallel.
    Null roles and texts are treated as empty, extra columns are ignored, and empty input produces
    empty output.
    """
    part = floor(col("turn") / turns_per_row) if turns_per_row else lit(0).cast("long")
    segments = messages.select(
        "conv_id",
        part.alias("part"),
        "turn",
        concat(lit(TURN_START), url_encode(null_to_empty("role")), lit("\n")).alias(
            "head"
        ),
        escape(null_to_empty("text")).alias("body"),
        col("role").eqNullSafe(loss_role).alias("learned"),
    )
    suffix = f"{TURN_END}\n"
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "head", "body")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body_end = F.sum(length("head") + length("body") + len(suffix)).over(
        cumulative_window
    ) - len(suffix)
    turn = struct(
        (col("end") - length("body")).alias("start"),
        length("body").cast("long").alias("length"),
        "learned",
        concat("head", "body", lit(suffix)).alias("written"),
    )
    return (
        segments.withColumn("end", body_end)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            array_join("turns.written", "").alias("formatted"),
            transform(
                F.filter("turns", lambda t: t.learned),
                lambda t: t.dropFields("learned", "written"),
            ).alias("loss_spans"),
        )
    )


def format_chats(events: DataFrame, turns_per_row: int | None = None) -> DataFrame:
    """Reconstruct messages from an event log and render them as conversations."""
    return render_conversations(
        reconstruct_messages(events), turns_per_row=turns_per_row
    )


def parse(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        header = substring_index(raw_turn, "\n", 1)
        body = substr(raw_turn, length(header) + 2)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(role.alias("role"), unescape(body).alias("text"))

    raw_turns = split(formatted, rf"\Q{TURN_END}\E\n")
    return transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn)


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate all text covered by the loss mask.

    With UTF-8, locating each span would require a scan from the start of the conversation.
    Instead, the text is encoded once as fixed-width UTF-32 and spans are sliced by byte offset.
    """

    def extract_spans(encoded: Column) -> Column:
        def decode_span(span: Column) -> Column:
            span_bytes = substring(encoded, 4 * span.start + 1, 4 * span["length"])
            return unescape(decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32"))

        return array_join(transform(loss_spans, decode_span), "")

    return transform(array(encode(formatted, "UTF-32")), extract_spans)[0]


def summarize_rendered(rendered: DataFrame) -> DataFrame:
    """Compute counts and digests of conversations using only the rendered text and loss mask.

    Each input row, including duplicates, is read in full and produces one output row. A null text
    produces nulls. Extra columns are ignored, and empty input produces empty output.
    """
    parsed = rendered.select(
        "conv_id",
        parse(col("formatted")).alias("turns"),
        extract_masked_text(col("formatted"), col("loss_spans")).alias("learned"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
