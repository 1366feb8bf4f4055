"""Test the quality classifier against a reference solver and check its held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from curbline.frames import create_small_df
from curbline.llm import quality, queries
from curbline.llm.corpus import read_table
from curbline.llm.quality import score_quality, train_quality_model
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id):
    """Generate document text, corrupting every fourth document in one of three ways."""
    words = generate_text(doc_id, 20 + doc_id % 50).split()
    if doc_id % 4:
        return " ".join(words)
    corrupted_variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        words[:1] * 40,
    )
    return " ".join(corrupted_variants[doc_id % 3])


def test_scores_unseen_texts_and_edge_case_rows(spark):
    rows = [
        (doc_id, make_document_text(doc_id)) for doc_id in range(400)
    ] + make_edge_case_rows(1000)
    docs = make_documents_df(spark, rows, "score", "predicted", "label", "lot", "id")
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    label_rows += [
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (1000, 0),
        (1008, 1),
        (5000, 1),
    ]
    model = train_quality_model(
        docs,
        create_small_df(spark, label_rows, LABEL_SCHEMA),
        max_rows=250,
        max_features=20_000,
    )
    scored = score_quality(docs, model).collect()

    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    rows_by_id = {row.doc_id: row for row in scored}
    assert (
        sum(
            rows_by_id[doc_id].predicted == (doc_id % 4 > 0)
            for doc_id in range(300, 400)
        )
        >= 98
    )
    assert rows_by_id[1000].score == rows_by_id[1001].score


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, caplog, marks, score):
    docs = make_documents_df(spark, [(1, "a b"), (2, None), (3, "C!!")])
    model = train_quality_model(docs, create_small_df(spark, marks, LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 3
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []
    assert "all texts score alike" in caplog.text


def test_unmatched_labels_do_not_count_toward_max_rows(spark):
    docs = make_documents_df(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(200)]
    )
    label_col = (col("id") % 4 > 0).cast("int")
    labels = spark.range(500_000).select(
        col("id").alias("doc_id"), label_col.alias("quality")
    )
    scored = score_quality(
        docs, train_quality_model(docs, labels, max_rows=150)
    ).collect()
    assert sum(row.predicted == (row.doc_id % 4 > 0) for row in scored) >= 196


def test_svm_fit_matches_reference_log_count_ratios_and_dual_solution():
    rng = np.random.default_rng(0)
    labels = np.arange(60) % 3 > 0
    features = rng.random((60, 12)) < np.where(
        labels[:, None], np.linspace(0.2, 0.8, 12), 0.5
    )
    ratios, weights, bias = quality._fit_svm(
        list(map(np.flatnonzero, features)), labels, 1.0, epochs=1500
    )

    probs = [
        (counts + 1) / (counts + 1).sum()
        for counts in (features[labels].sum(0), features[~labels].sum(0))
    ]
    scaled = features * np.log(probs[0] / probs[1])
    design_matrix = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(60)]
    )
    signed = design_matrix * np.where(labels, 1, -1)[:, None]
    duals = np.zeros(60)
    gram_matrix = signed @ signed.T
    step = 1 / np.linalg.norm(gram_matrix, 2)
    for _ in range(100_000):
        duals = np.clip(duals + step * (1 - gram_matrix @ duals), 0, 1)
    np.testing.assert_allclose(ratios[:12], np.log(probs[0] / probs[1]), atol=1e-6)
    np.testing.assert_allclose([*weights[:12], bias], duals @ signed, atol=1e-3)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    docs = make_documents_df(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(200)]
    )
    held_out = {
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    results = []
    for name, flipped in (("true", set()), ("flipped", held_out)):
        label_rows = [
            (doc_id, int((doc_id % 4 > 0) != (doc_id in flipped)))
            for doc_id in range(200)
        ]
        create_small_df(spark, label_rows, LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        results.append(
            sorted(queries.quality_scores(spark, f"{tmp_path}/{name}").collect())
        )
    assert results[0] == results[1]
    assert {row.doc_id for row in results[0] if row.held_out} == held_out


def test_trains_with_single_negative_example(spark):
    docs = make_documents_df(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(3)]
    )
    model = train_quality_model(
        docs, create_small_df(spark, [(0, 0), (1, 1)], LABEL_SCHEMA)
    )
    assert all(0 <= row.score <= 1 for row in score_quality(docs, model).collect())


def test_held_out_accuracy_on_sample(spark, sample):
    scored = queries.quality_scores(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    assert scored.filter("held_out").agg(accuracy).first()[0] >= 0.95
