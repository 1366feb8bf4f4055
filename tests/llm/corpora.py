"""Synthetic data and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import eq
from unittest.mock import patch

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.classic import dataframe as classic

from curbline.frames import create_small_df

SYLLABLES = ("ka", "lo", "mi", "ré", "tu", "ßa", "on", "est", "qui", "Na")

_PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


def generate_text(seed: int, words: int) -> str:
    """Generate text from random synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 3, 4))))
        for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and long texts, a duplicate row and id, and a null id."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "中文 😀",
        generate_text(900, 30_000),
        "x" * 20_000,
    ]
    duplicate_row_id = first_id + len(texts)
    shared_id = first_id + len(texts) + 1
    return [
        *enumerate(texts, first_id),
        *[(duplicate_row_id, generate_text(901, 40))] * 2,
        (shared_id, "a " + generate_text(902, 40)),
        (shared_id, "b " + generate_text(903, 40)),
        (None, generate_text(904, 40)),
    ]


def deduplicate_by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Keep the maximum text (in byte order) per non-null id, as operators that need a key do."""
    keyed_rows = [(key, text or "") for key, text in rows if key is not None]
    return dict(sorted(keyed_rows, key=lambda row: (row[0], row[1].encode())))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *conflicting_columns: str
) -> DataFrame:
    """Build a multi-partition documents DataFrame, adding null columns to test name collisions."""
    docs = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns(
        {name: lit(None).cast("string") for name in conflicting_columns}
    )


def split_words(text: str) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(_PYTHON_OPERATOR_PATTERN.search(get_executed_plan(df)))


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the plans of checkpoints and writes, which downstream plans do not include."""
    plans = []
    checkpoint = classic.DataFrame.checkpoint
    write = classic.DataFrame.write.fget

    def record_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    patches = {
        "checkpoint": record_plan(checkpoint),
        "write": property(record_plan(write)),
    }
    with patch.multiple(classic.DataFrame, **patches):
        yield plans


def is_native(build_df: Callable[[], DataFrame]) -> bool:
    """Return True if no step of an operator, even a materialized one, runs Python on executors."""
    with recorded_plans() as plans:
        plans.append(get_executed_plan(build_df()))
    return not any(map(_PYTHON_OPERATOR_PATTERN.search, plans))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the jobs that ``action`` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


def spark_xxhash64(data: bytes) -> int:
    """Return the same hash as Spark's ``xxhash64`` for ``data``."""
    return int.from_bytes(xxhash.xxh64_digest(data, seed=42), signed=True)


def find_runs_brute_force(
    words: Sequence, min_periods: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    """Return each repeated run's start, length and period by comparing all words at all lags."""
    run_periods = {}
    for lag in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, group in groupby(map(eq, words, words[lag:])):
            size = len(list(group))
            if is_match and size + lag >= max(min_length, min_periods * lag):
                run_periods.setdefault((start, size + lag), lag)
            start += size
    return sorted(
        ((*run, lag) for run, lag in run_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def without_repeats(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i for start, size, lag in runs for i in range(start + lag, start + size)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
