"""Predefined reports over an :mod:`archive <curbline.sources.archive>`.

Each report is a function that takes a SparkSession and the archive directory and returns a
DataFrame. Reports that need stored tables or models build them in a new directory under
``spark.checkpoint.dir``, so they can dry-run a job on real deliveries without modifying a
production table.

Each ``NAME_sql`` module provides independent DuckDB SQL reference queries for the Spark code in
module ``NAME``. The tests compare their results.
"""

from datetime import date

# Default as-of date for the reports.
RUN_DATE = date(2022, 5, 1)
