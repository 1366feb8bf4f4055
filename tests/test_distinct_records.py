"""Tests that deduplication runs a full-row comparison only on candidate duplicates."""

from curbline.streaming.distinct import _find_candidate_fingerprints


def test_unique_fingerprint_is_not_a_duplicate_candidate(spark):
    rows = [(1, 7), (2, 7), (2, 8), (3, 7), (4, None)]
    incoming_df = spark.createDataFrame(rows, "fingerprint long, delivery int")
    stored_df = spark.createDataFrame([(3,), (5,), (6,), (6,)], "fingerprint long")
    assert sorted(
        row.fingerprint
        for row in _find_candidate_fingerprints(incoming_df, stored_df).collect()
    ) == [2, 3, 4]
