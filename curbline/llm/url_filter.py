"""Classify URLs with allow/block rules, falling back to models trained on the rule-labeled URLs.

One character-level model is trained on allowed URLs and another on blocked URLs. Both are
variable-order Markov models with Witten-Bell smoothing: a context is used only if it is frequent
enough, and the more distinct continuations it has, the more it backs off to the next shorter one.
A URL's score is the per-character log-likelihood ratio of the two models. Held-out labeled URLs
are used to calibrate the scores into probabilities.

Only DataFrame functions are used. The counts cover every distinct address and stay distributed.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    left,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
)

from curbline.llm.corpus import (
    null_to_empty,
    get_shuffle_partitions,
    unique_column_name,
    checkpoint_and_cleanup,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Neither sentinel can occur in a host or path.
_START, _END = "?", "#"
_UNIFORM_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
# Broadcast the top N n-grams, so no remaining n-gram can exceed 1/N of all occurrences.
_MAX_BROADCAST_NGRAMS = 10_000
# Keeps the calibration finite when a few held-out scores happen to be equal.
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_rules(
    pages: DataFrame, rules: Iterable[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none matches).

    The longest rule takes precedence; ties prefer the longer host, then a block rule.
    A URL that is null or has no ``://`` has an empty host and path.
    """
    url = null_to_empty(url_col)
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    dotted_host = concat(lit("."), "host")
    conditions = [
        dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path)
        for rule in sorted_rules
    ]

    def select_first_match(values: list[str]) -> Column:
        cases = (
            when(condition, value)
            for condition, value in zip(conditions, values, strict=True)
        )
        return coalesce(*cases, lit(None).cast("string"))

    return parsed_df.withColumns(
        {
            "rule": select_first_match([rule.name for rule in sorted_rules]),
            "verdict": select_first_match([rule.verdict for rule in sorted_rules]),
        }
    )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    url_col: str = "url",
    order: int = 4,
    min_context_count: int = 3,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the models' ``block_probability``.

    URLs that match no rule are blocked if that probability exceeds ``block_threshold``. Contexts
    have up to ``order`` characters and must occur at least ``min_context_count`` times.

    All input rows are returned. Duplicate addresses count once in training and share a verdict.
    Null or malformed URLs are treated as an empty address, and long URLs are not truncated. If
    either class has no training examples, the probability is null and unmatched URLs are allowed.
    Existing columns with the output names are replaced, and empty input produces empty output.
    """
    address_col = unique_column_name(pages, "address")
    labeled_df = apply_rules(pages, rules, url_col).drop("block_probability")
    labeled_df = labeled_df.withColumn(address_col, concat("host", "path"))
    is_held_out = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0
    addresses = checkpoint_and_cleanup(
        labeled_df.select(col(address_col).alias("address"), "verdict")
        .distinct()
        .repartition(get_shuffle_partitions(pages), "address")
        .withColumns({"held_out": is_held_out, "number": monotonically_increasing_id()})
    )

    ngrams = addresses.withColumn("gram", explode(_char_ngrams(col("address"), order)))
    log_ratios = checkpoint_and_cleanup(
        _compute_log_ratios(ngrams, order, min_context_count)
    )
    scores = checkpoint_and_cleanup(
        addresses.join(
            _compute_mean_log_ratios(ngrams.select("number", "gram"), log_ratios),
            "number",
        )
    )
    probabilities = scores.select(
        col("address").alias(address_col),
        _calibrate_scores(scores).alias("block_probability"),
    )
    predicted_verdict = when(
        col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        labeled_df.join(probabilities, address_col, "left")
        .withColumn("verdict", coalesce("verdict", predicted_verdict))
        .drop(address_col)
    )


def _char_ngrams(address: Column, order: int) -> Column:
    """Return the n-grams of ``order + 1`` characters, padded with start and end sentinels."""
    padded = concat(lit(_START * order), address, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _compute_mean_log_ratios(ngrams: DataFrame, log_ratios: DataFrame) -> DataFrame:
    """Compute the ``score`` of each address ``number`` as the mean log ratio of its n-grams.

    The most frequent n-grams use a broadcast join. Only the rest are shuffled: each row holds an
    id and a few characters regardless of address length, and no key is frequent enough to cause skew.
    """
    top_ngrams = log_ratios.orderBy(desc("occurrences"), "gram").limit(
        _MAX_BROADCAST_NGRAMS
    )
    broadcast_ratios = broadcast(
        checkpoint_and_cleanup(top_ngrams.select("gram", "log_ratio"))
    )
    rare_ngrams = ngrams.join(broadcast_ratios, "gram", "left_anti").join(
        log_ratios.hint("merge"), "gram"
    )
    scored_ngrams = ngrams.join(broadcast_ratios, "gram").unionByName(
        rare_ngrams.drop("occurrences")
    )
    return scored_ngrams.groupBy("number").agg(avg("log_ratio").alias("score"))


def _compute_log_ratios(
    ngrams: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character."""
    labels = (ALLOW, BLOCK)
    is_training = ~col("held_out")
    ngram_counts = checkpoint_and_cleanup(
        ngrams.groupBy("gram").agg(
            count("*").alias("occurrences"),
            *(
                count_if(is_training & (col("verdict") == label)).alias(label)
                for label in labels
            ),
        )
    )
    suffixes = array(*(right("gram", lit(length + 1)) for length in range(order + 1)))
    ngram_suffixes = ngram_counts.select(
        "*", posexplode(suffixes).alias("level", "ending")
    )
    suffix_counts = (
        ngram_suffixes.groupBy("level", "ending")
        .agg(*(F.sum(label).alias(label) for label in labels))
        .withColumn("context", left("ending", "level"))
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in labels),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in labels),
    )

    def compute_smoothing_terms(label: str) -> Column:
        """Return the Witten-Bell terms, where ``P = own + deferred * P(lower order)``."""
        total = col(f"{label}_total")
        num_distinct = col(f"{label}_kinds")
        is_frequent = total >= max(1, min_context_count)
        discounted_prob = when(
            is_frequent, col(label) / (total + num_distinct)
        ).otherwise(0.0)
        backoff_weight = when(
            is_frequent, num_distinct / (total + num_distinct)
        ).otherwise(1.0)
        return struct(
            discounted_prob.alias("own"), backoff_weight.alias("deferred")
        ).alias(label)

    smoothing_terms = suffix_counts.join(context_counts, "context").select(
        "ending", *map(compute_smoothing_terms, labels)
    )
    backoff_chains = (
        ngram_suffixes.select("gram", "occurrences", "level", "ending")
        .join(checkpoint_and_cleanup(smoothing_terms), "ending")
        .groupBy("gram", "occurrences")
        .agg(sort_array(collect_list(struct("level", *labels))).alias("ladder"))
    )

    def compute_probability(label: str) -> Column:
        return aggregate(
            "ladder",
            lit(_UNIFORM_PROBABILITY),
            lambda acc, terms: terms[label]["own"] + terms[label]["deferred"] * acc,
        )

    log_ratio = log(compute_probability(BLOCK) / compute_probability(ALLOW)).alias(
        "log_ratio"
    )
    return backoff_chains.select("gram", "occurrences", log_ratio)


def _calibrate_scores(scores: DataFrame) -> Column:
    """Convert scores to block probabilities using one Gaussian per class with pooled variance.

    The Gaussians are fitted to held-out scores, falling back to training scores if either class
    has no held-out examples.
    """
    stats_df = (
        scores.filter(col("verdict").isNotNull())
        .groupBy("held_out", "verdict")
        .agg(
            count("*").alias("n"),
            avg("score").alias("mean"),
            var_pop("score").alias("var"),
        )
    )
    stats = {(row.held_out, row.verdict): row for row in stats_df.collect()}
    if (False, ALLOW) not in stats or (False, BLOCK) not in stats:
        return lit(None).cast("double")
    use_held_out = (True, ALLOW) in stats and (True, BLOCK) in stats
    allowed = stats[use_held_out, ALLOW]
    blocked = stats[use_held_out, BLOCK]
    pooled_variance = (allowed.n * allowed.var + blocked.n * blocked.var) / (
        allowed.n + blocked.n
    )
    slope = max(0.0, blocked.mean - allowed.mean) / max(pooled_variance, _MIN_VARIANCE)
    midpoint = (allowed.mean + blocked.mean) / 2
    log_odds = slope * (col("score") - midpoint) + math.log(blocked.n / allowed.n)
    return 1 / (1 + exp(-log_odds))
