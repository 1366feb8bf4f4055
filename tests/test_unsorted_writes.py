"""Tests that partitioned writes use concurrent file writers to avoid a sort in any session."""

import pytest
from pyspark.errors import AnalysisException

from curbline.session import unsorted_writes
from curbline.sources.tables import overwrite_partitions, write_partitioned
from curbline.streaming.landing import land_arrivals
from tests.writes import (
    MAX_FILE_WRITERS_KEY,
    spy_on_partitioned_writes,
    spy_on_running_streams,
)


def make_interleaved_months_df(spark, num_months):
    return spark.range(0, 400, 1, 1).selectExpr(
        "id",
        f"int(2000 + id % {num_months} div 12) AS year",
        f"int(1 + id % {num_months} % 12) AS month",
    )


def test_unsorted_writes_removes_sort_from_physical_plan(spark, setting):
    setting(MAX_FILE_WRITERS_KEY, "0")
    spark.sql(
        "CREATE TABLE by_month (id long, month long) USING parquet PARTITIONED BY (month)"
    )
    explain_sql = "EXPLAIN INSERT INTO by_month SELECT id, id % 12 FROM range(100)"
    assert "Sort [" in spark.sql(explain_sql).first().plan
    with unsorted_writes(spark):
        plan = spark.sql(explain_sql).first().plan
    assert "WriteFiles" in plan and "Sort [" not in plan


@pytest.mark.parametrize("months", [3, 40])
def test_overwrite_uses_concurrent_writers_and_preserves_rows(
    spark, tmp_path, monkeypatch, setting, months
):
    writer_limits = spy_on_partitioned_writes(monkeypatch, setting)
    df = make_interleaved_months_df(spark, months)
    overwrite_partitions(df, str(tmp_path))
    assert writer_limits == [16] and spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == df.collect()


def test_session_writer_limit_is_preserved(spark, tmp_path, setting):
    setting(MAX_FILE_WRITERS_KEY, "3")
    with unsorted_writes(spark):
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"
    setting(MAX_FILE_WRITERS_KEY, "0")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_partitioned(make_interleaved_months_df(spark, 3), str(tmp_path))
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_landing_stream_uses_concurrent_writers_while_running(
    spark, tmp_path, monkeypatch, setting
):
    setting(MAX_FILE_WRITERS_KEY, "0")
    writer_limits = spy_on_running_streams(spark, monkeypatch)
    inbox_dir = tmp_path / "inbox"
    lake_dir = tmp_path / "lake"
    make_interleaved_months_df(spark, 3).toDF(
        "id", "file_year", "file_month"
    ).write.parquet(str(inbox_dir))
    land_arrivals(spark, {"yellow": str(inbox_dir)}, str(lake_dir))
    assert set(writer_limits) == {16} and spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert spark.read.parquet(f"{lake_dir}/dataset/yellow").count() == 400
