"""Tests for event log replay and conversation rendering round trips, using synthetic turns."""

import hashlib
import random
from collections import Counter

from pyspark.sql.functions import col, concat, lit, spark_partition_id

from curbline.frames import create_small_df
from curbline.llm import chat
from tests.llm.corpora import uses_python_udf

EVENT_SCHEMA = "conv_id long, seq long, turn int, kind string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_applies_deltas_edits_and_regenerations(spark):
    log = [
        (1, 0, 0, "message", "user", "helo"),
        (1, 1, 1, "message", "assistant", "old "),
        (1, 2, 1, "delta", None, "answer"),
        (1, 3, 2, "message", "user", "on the old branch"),
        (1, 4, 0, "edit", None, "hello"),
        (1, 5, 1, "message", "assistant", "draft"),
        (1, 6, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "ha"),
        (1, 7, 1, "delta", None, "ha"),
        (1, 8, 1, "delta", None, "ha"),
        (1, 9, 1, "typing", None, "ignored"),
        (2, 0, 0, "message", "user", "withdrawn"),
        (2, 1, 0, "delete", None, None),
        (2, 2, 1, "delta", "assistant", "b"),
        (2, 2, 1, "message", "assistant", "a"),
        (None, None, None, None, None, None),
    ]
    random.Random(0).shuffle(log)
    events = (
        create_small_df(spark, log, EVENT_SCHEMA)
        .withColumn("log", lit(1))
        .repartition(3)
    )
    assert set(chat.reconstruct_messages(events).collect()) == {
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "haha"),
        (2, 1, "assistant", "ab"),
        (None, None, "", ""),
    }


def test_renders_chat_template_and_loss_mask(spark):
    turns = create_small_df(
        spark, [(1, 0, "user", "é<|x"), (1, 1, "assistant", "😀!")], TURN_SCHEMA
    )
    (row,) = chat.render_conversations(turns).collect()
    assert row.formatted == (
        "<|im_start|>user\né<\\|x<|im_end|>\n<|im_start|>assistant\n😀!<|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀!"]


def test_injected_special_tokens_and_edge_cases_round_trip(spark):
    rng = random.Random(1)
    parts = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "\\",
        "<",
        "|",
        "$1",
        "😀",
        " ",
        "%",
    ]
    roles = ["user", "assistant", "assistant", None, "as<|im_end|>\n +%é"]
    rows = [
        (
            i % 20,
            rng.randrange(6),
            rng.choice(roles),
            "".join(rng.choices(parts, k=i % 9)),
        )
        for i in range(200)
    ]
    rows += [
        rows[5],
        (30, 0, "assistant", None),
        (30, None, "assistant", "long <|" * 30_000),
    ]
    turns = create_small_df(spark, rows, TURN_SCHEMA).withColumns(
        {"seq": lit("x"), "head": lit(1)}
    )
    rendered = chat.format_chats(chat.turns_to_events(turns))
    assert not uses_python_udf(rendered)

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    actual = chat.summarize_rendered(rendered).collect()
    assert len(actual) == 21
    for row in actual:
        conv_turns = [
            (turn is None, turn, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == row.conv_id
        ]
        conv_turns = [entry[2:] for entry in sorted(conv_turns)]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assert row[1:5] == (
            len(conv_turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )


def test_loss_mask_preserves_byte_order_marks_and_multibyte_characters(spark):
    texts = ["\ufeff", "\ufeff\ufeffa", "😀\ufffe", "", "\x00é"]
    turns = create_small_df(
        spark, [(1, i, "assistant", text) for i, text in enumerate(texts)], TURN_SCHEMA
    )
    loss_text = chat.extract_masked_text(col("formatted"), col("loss_spans"))
    assert chat.render_conversations(turns).select(loss_text).first()[0] == "".join(
        texts
    )


def test_deduplicates_turns_and_deltas_at_scale(spark):
    num_events = 50_000
    seq = col("id") % num_events
    events = spark.range(2 * num_events, numPartitions=5).select(
        seq.alias("seq"),
        lit("delta").alias("kind"),
        lit("assistant").alias("role"),
        concat(lit("é"), seq.cast("string")).alias("text"),
    )
    many_turns = events.withColumns({"conv_id": lit(1), "turn": col("seq")})
    one_turn = events.withColumns({"conv_id": lit(2), "turn": lit(0)})
    actual = chat.summarize_rendered(
        chat.format_chats(many_turns.unionByName(one_turn))
    )
    digest = hashlib.sha256(
        "".join(f"é{i}" for i in range(num_events)).encode()
    ).hexdigest()
    assert set(actual.select("n_turns", "loss_sha256").collect()) == {
        (num_events, digest),
        (1, digest),
    }


def test_renders_long_conversation_in_chunks(spark):
    events = chat.turns_to_events(
        create_small_df(
            spark, [(1, i, "assistant", f"t{i}") for i in range(25)], TURN_SCHEMA
        )
    )
    chunks = sorted(chat.format_chats(events, turns_per_row=10).collect())
    assert [len(chunk.loss_spans) for chunk in chunks] == [10, 10, 5]
    assert (
        "".join(chunk.formatted for chunk in chunks)
        == chat.format_chats(events).first().formatted
    )


def test_edit_supersedes_turns_in_later_chunks(spark):
    log = [(None, turn, turn, "message", "user", "old") for turn in range(1000)]
    log += [
        (None, 2000, 300, "edit", None, "edited"),
        (None, 2001, 900, "message", "user", "new"),
    ]
    log += [(1, 0, 900, "message", "user", "other")]
    actual = (
        chat.reconstruct_messages(create_small_df(spark, log, EVENT_SCHEMA))
        .select("turn", "text")
        .collect()
    )
    changed = [(300, "edited"), (900, "new"), (900, "other")]
    assert sorted(actual) == [(turn, "old") for turn in range(300)] + changed


def test_long_conversation_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (1, None if n >= 8990 else n // 2, "assistant", f"{n:04}") for n in range(9000)
    ]
    events = chat.turns_to_events(create_small_df(spark, rows, TURN_SCHEMA))
    assert all(row.turn == int(row.text) for row in events.collect())
    for df in (
        events,
        chat.reconstruct_messages(events),
        chat.format_chats(events, turns_per_row=100),
    ):
        tagged_rows = df.withColumn("task", spark_partition_id()).collect()
        partition_sizes = Counter(row.task for row in tagged_rows)
        assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_null_text_yields_null_summary(spark):
    schema = "conv_id long, formatted string, loss_spans array<struct<start: long, length: long>>"
    rendered = create_small_df(spark, [(1, None, None)] * 2, schema).withColumn(
        "turns", lit(1)
    )
    assert chat.summarize_rendered(rendered).collect() == [(1, *[None] * 5)] * 2


def test_empty_input(spark):
    assert (
        chat.summarize_rendered(
            chat.format_chats(create_small_df(spark, [], EVENT_SCHEMA))
        ).collect()
        == []
    )
