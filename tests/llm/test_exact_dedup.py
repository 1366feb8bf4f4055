"""Tests for exact deduplication against a pure-Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from curbline.llm import queries, queries_sql
from curbline.llm.exact_dedup import Bucket, find_exact_duplicates, grow_directory
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    make_documents_df,
    is_native,
    make_edge_case_rows,
    generate_text,
)


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest


@pytest.mark.parametrize(
    "hasher", [xxhash64, lambda text: length(text) % 2], ids=["spread", "colliding"]
)
def test_groups_match_brute_force(spark, hasher):
    rows = [(i, generate_text(i % 70, 8)) for i in range(100)]
    rows += [(i, "hot" + " " * (i % 3) + "text") for i in range(100, 200)]
    rows += [
        (200, "a\u00a0b"),
        (201, "a b"),
        (202, "ab\x0b"),
        (203, "é b"),
        *make_edge_case_rows(300),
    ]
    docs = make_documents_df(
        spark, rows, "key", "body", "bucket", "page", "kept", "chars"
    )
    actual = find_exact_duplicates(docs, hasher=hasher)
    assert Counter(map(tuple, actual.collect())) == Counter(expected_groups(rows))


def test_uses_no_python_udfs(spark):
    docs = make_documents_df(spark, make_edge_case_rows(0))
    assert is_native(lambda: find_exact_duplicates(docs))
    docs_with_udf = docs.mapInArrow(lambda batches: batches, docs.schema)
    assert not is_native(lambda: find_exact_duplicates(docs_with_udf))


def test_hot_key_is_spread_across_overflow_pages(spark, tmp_path):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i}") for i in range(1500)]
    find_exact_duplicates(
        make_documents_df(spark, rows), index_path=str(tmp_path / "index")
    )
    page_sizes = (
        spark.read.parquet(str(tmp_path / "index/pages"))
        .groupBy("bucket", "page")
        .count()
    )
    assert page_sizes.agg(F.max("count")).first()[0] < 250


def test_splits_only_buckets_over_capacity():
    directory = grow_directory([5, 5, 1, 1, 1, 1, 1, 1], capacity=5)
    assert directory == [
        Bucket(0, 3),
        Bucket(1, 3),
        *[Bucket(1, 2)] * 2,
        *[Bucket(1, 1)] * 4,
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries_sql.EXACT_COPIES)
    assert_same_rows(queries.exact_copies(spark, sample), expected)
