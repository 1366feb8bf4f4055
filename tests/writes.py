"""Test spies for checking whether Spark must sort rows before a partitioned write."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def spy_on_partitioned_writes(monkeypatch, set_conf):
    """Reset the concurrent file writer limit to Spark's default and record it on each partitioned write."""
    set_conf(MAX_FILE_WRITERS_KEY, "0")
    writer_limits = []

    def patch_writer(writer_cls, *method_names):
        original_partition_by = writer_cls.partitionBy

        def partition_by_spy(writer, *partition_cols):
            writer.is_partitioned = True
            return original_partition_by(writer, *partition_cols)

        def make_write_spy(write_method):
            def write_spy(writer, *args, **kwargs):
                if getattr(writer, "is_partitioned", False):
                    writer_limits.append(
                        int(writer._spark.conf.get(MAX_FILE_WRITERS_KEY))
                    )
                return write_method(writer, *args, **kwargs)

            return write_spy

        monkeypatch.setattr(writer_cls, "partitionBy", partition_by_spy)
        for name in method_names:
            monkeypatch.setattr(
                writer_cls, name, make_write_spy(getattr(writer_cls, name))
            )

    patch_writer(DataFrameWriter, "save", "parquet", "text")
    patch_writer(DataStreamWriter, "start")
    return writer_limits


def spy_on_running_streams(spark, monkeypatch):
    """Record the concurrent file writer limit on each `awaitTermination` call."""
    writer_limits = []
    original_await_termination = StreamingQuery.awaitTermination

    def await_termination_spy(query, *timeout):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        return original_await_termination(query, *timeout)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_termination_spy)
    return writer_limits
