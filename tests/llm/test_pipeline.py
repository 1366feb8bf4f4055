"""Test pipeline stages on a synthetic corpus with junk, duplicates and repeated passages."""

from collections import Counter, defaultdict
from threading import Event, Thread

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from curbline.frames import create_small_df
from curbline.llm import corpus
from curbline.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER
from curbline.llm.word_tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_COLUMN_NAMES = (
    "meta.url",
    "back`tick",
    "row",
    "id",
    "count",
    "score",
    "kept_text",
    "ids",
)
CLEAN, JUNK = range(100), range(100, 130)
COPY = 200
NEAR_COPY = 201
QUOTING = 202
EXCERPT = 203


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(i, generate_text(i, 150)) for i in CLEAN]
    rows += [(i, generate_text(i, 80).upper().replace(" ", "!! ")) for i in JUNK]
    rows += [
        (COPY, generate_text(1, 150).replace(" ", "  ")),
        (NEAR_COPY, apply_random_edits(generate_text(2, 150), 0, 1)),
        (QUOTING, f"{generate_text(500, 100)} {generate_text(3, 60)}"),
        (EXCERPT, generate_text(4, 60)),
        *make_edge_case_rows(1000),
    ]
    docs = make_documents_df(
        spark, rows, "row", "score", "kept", "kept_text", "component_id"
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    label_rows = [(i, int(i in CLEAN)) for i in range(0, 130)]
    create_small_df(spark, label_rows, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.dtypes
    expected_ids = set(range(1000)) & {row.doc_id for row in docs.collect()}
    dropped_by_stage = [set(JUNK), {1}, {NEAR_COPY}, {EXCERPT}]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs, expected_ids = (
            spark.read.parquet(str(tmp_path / name)),
            expected_ids - dropped_ids,
        )
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert (docs.dtypes, set(range(1000)) & rows_by_id.keys()) == (
            schema,
            expected_ids,
        )

    assert all(rows_by_id[i].text == generate_text(i, 150) for i in CLEAN if i != 1)
    assert rows_by_id[QUOTING].text == generate_text(500, 100) + " "
    assert rows_by_id[QUOTING].n_chars == len(rows_by_id[QUOTING].text)
    chunks = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert sorted(row.doc_id for row in chunks.filter("start = 0").collect()) == sorted(
        rows_by_id
    )
    assert docs.count() == len(rows_by_id)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return edge-case rows with a dedup tie, and a DataFrame with edge-case column names."""
    rows = [*make_edge_case_rows(1000), (2000, "tie break"), (2001, "ti ebreak")]
    docs = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(EDGE_CASE_COLUMN_NAMES, lit("as it was"))
    )
    return rows, docs


def collect_stage_texts(stage, spark, docs, data_dir):
    result = stage(spark, docs, data_dir)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and {row[2:] for row in rows} == {
        docs.first()[2:]
    }
    return Counter((row.doc_id, row.text or "") for row in rows)


def test_quality_stage_filters_edge_case_rows_by_text(spark, odd_docs, tmp_path):
    rows, docs = odd_docs
    negatives = [(i, f"BUY NOW!! {i}!! " * 30) for i in range(3000, 3030)]
    positives = [
        (4000 + 100 * n + i, text) for n in range(8) for i, (_, text) in enumerate(rows)
    ]
    label_rows = [(doc_id, int(doc_id >= 4000)) for doc_id, _ in negatives + positives]
    labels = create_small_df(spark, label_rows, "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = docs.union(
        make_documents_df(spark, negatives + positives).select(
            "*", *map(lit, docs.first()[2:])
        )
    )
    actual = collect_stage_texts(
        corpus_pipeline.drop_low_quality, spark, docs, str(tmp_path)
    )
    assert actual == Counter((doc_id, text or "") for doc_id, text in rows + positives)


@pytest.mark.parametrize(
    ("stage", "lost", "shortened"),
    [
        (corpus_pipeline.drop_exact_copies, {1000, 1001, 2001}, {}),
        (corpus_pipeline.drop_near_copies, {1004}, {}),
        (corpus_pipeline.cut_repeated_passages, set(), {1007: "x"}),
    ],
    ids=["exact", "near", "passages"],
)
def test_dedup_stages_handle_edge_case_rows(spark, odd_docs, stage, lost, shortened):
    rows, docs = odd_docs
    expected = {
        doc_id: text
        for doc_id, text in deduplicate_by_id(rows).items()
        if doc_id not in lost
    } | shortened
    assert collect_stage_texts(stage, spark, docs, "") == Counter(expected.items())


def test_packing_stage_handles_edge_case_rows(spark, odd_docs):
    rows, docs = odd_docs
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    actual = defaultdict(list)
    for chunk in (
        corpus_pipeline.pack_sequences(spark, docs, "").orderBy("start").collect()
    ):
        actual[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert actual == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for doc_id, text in deduplicate_by_id(rows).items()
    }


def test_shuffle_cleanup_conf_is_restored_after_last_thread_exits(spark):
    second_entered = Event()
    first_exited = Event()
    conf_key = corpus._SHUFFLE_CLEANUP_CONF
    original_value = spark.conf.get(conf_key)

    def run_second_thread():
        with corpus._shuffle_cleanup_enabled(spark):
            second_entered.set()
            first_exited.wait(60)

    thread = Thread(target=run_second_thread)
    with corpus._shuffle_cleanup_enabled(spark):
        thread.start()
        second_entered.wait(60)
    assert spark.conf.get(conf_key) == "true"
    first_exited.set()
    thread.join()
    assert spark.conf.get(conf_key) == original_value == "false"


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
