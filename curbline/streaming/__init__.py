"""Streaming jobs that keep tables up to date as files arrive.

An inbox is a landing directory into which Parquet files are moved. The files contain a feed's
columns plus ``file_year`` and ``file_month``. Each job stores its checkpoint and state under
``state_root`` and resumes from there after a restart, without losing or double-counting rows.
"""
