"""Test histogram-sort sharding: balance, contiguous slots and independence from partitioning."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from curbline.llm import queries
from curbline.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    spark_xxhash64,
)


def check_contiguous_shards(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_skewed_text_is_split_across_shards(spark, tmp_path):
    rows = [
        (i, generate_text(0, 15) if i % 3 == 0 else generate_text(i, 5 + i % 20))
        for i in range(6000)
    ]
    docs = make_documents_df(spark, rows)
    sharded = assign_shards(docs, 8, tolerance=0.005)
    actual = sharded.collect()
    sizes = check_contiguous_shards(actual)
    assert sorted(sizes) == list(range(8))
    assert all(abs(size / (sizes.total() / 8) - 1) <= 0.01 for size in sizes.values())

    write_shards(
        assign_shards(docs.repartition(7), 8, tolerance=0.005), str(tmp_path / "shards")
    )
    stored = spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    assert sorted(stored.collect()) == sorted(actual)


def test_zero_tolerance_matches_global_sort(spark):
    def sort_key(row):
        text_hash = spark_xxhash64(row[1].encode())
        id_hash = spark_xxhash64(row[0].to_bytes(8, "little"))
        return text_hash % 2**64 >> 32, id_hash % 2**64 >> 44

    rows = sorted(
        ((i, generate_text(i % 400, 1 + i % 400 % 30)) for i in range(600)),
        key=sort_key,
    )
    offsets = [0, *accumulate(len(text.encode()) + 1 for _, text in rows)]
    boundaries = [
        min(range(601), key=lambda i: abs(offsets[i] - n * offsets[-1] / 5))
        for n in range(6)
    ]
    expected = [
        (doc_id, shard, slot)
        for shard, (start, stop) in enumerate(pairwise(boundaries))
        for slot, (doc_id, _) in enumerate(rows[start:stop])
    ]
    actual = assign_shards(make_documents_df(spark, rows), 5, tolerance=0).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(actual.collect()) == sorted(expected)


def test_assigns_all_edge_case_rows_to_shards(spark):
    rows = make_edge_case_rows(0)
    actual = assign_shards(
        make_documents_df(spark, rows, "key", "cell", "shard", "size"), 8
    ).collect()
    check_contiguous_shards(actual)
    assert Counter(
        (row.doc_id, row.text, row.size, row.key) for row in actual
    ) == Counter(
        (doc_id, text, len((text or "").encode()) + 1, None) for doc_id, text in rows
    )
    assert {row.shard for row in actual} <= set(range(8))


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []


def test_sample_shards_are_balanced_within_one_document(spark, sample):
    actual = queries.byte_balanced_shards(spark, sample).collect()
    sizes = check_contiguous_shards(actual)
    max_doc_size = max(row.size for row in actual)
    assert all(
        abs(sizes[shard] - sizes.total() / 8) <= max_doc_size for shard in range(8)
    )
    docs = spark.read.parquet(f"{sample}/documents.parquet").collect()
    assert sorted((*row[:4], row.grown_shard) for row in actual) == sorted(
        (
            doc.doc_id,
            len(doc.text.encode()) + 1,
            zlib.crc32(doc.text.encode()),
            "bytes",
            None,
        )
        for doc in docs
    )
