"""Tests for URL rules, and for the character n-gram models against a reference. URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from curbline.frames import create_small_df
from curbline.llm.queries import URL_RULES, url_verdicts
from curbline.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, classify_urls
from tests.llm.corpora import (
    is_native,
    uses_python_udf,
    measure_shuffle_bytes,
    spark_xxhash64,
)

PAGE_SCHEMA = "page_id long, url string"


def compute_reference_block_probabilities(verdicts):
    """Return each URL's block probability from two calibrated order-4 Witten-Bell models."""
    held_out = {url for url in verdicts if spark_xxhash64(url.encode()) % 5 == 0}
    ngram_counts = defaultdict(Counter)

    def iter_ngrams(url):
        padded = f"????{url}#"
        for i in range(4, len(padded)):
            yield [padded[i - length : i] for length in range(5)], padded[i]

    def log_prob(verdict, contexts, character):
        prob = 1 / 256
        for counts in (ngram_counts.get((verdict, context)) for context in contexts):
            if counts and (total := counts.total()) >= 3:
                prob = (counts[character] + len(counts) * prob) / (total + len(counts))
        return math.log(prob)

    for url in verdicts.keys() - held_out:
        for contexts, character in iter_ngrams(url) if verdicts[url] else ():
            for context in contexts:
                ngram_counts[verdicts[url], context][character] += 1
    scores = {
        url: fmean(
            log_prob(BLOCK, *ngram) - log_prob(ALLOW, *ngram)
            for ngram in iter_ngrams(url)
        )
        for url in verdicts
    }
    allowed, blocked = (
        [scores[url] for url in held_out if verdicts[url] == v] for v in (ALLOW, BLOCK)
    )
    allow_mean = fmean(allowed)
    block_mean = fmean(blocked)
    variance = fmean(
        [(s - allow_mean) ** 2 for s in allowed]
        + [(s - block_mean) ** 2 for s in blocked]
    )
    prior_odds = len(allowed) / len(blocked)
    return {
        url: 1
        / (
            1
            + prior_odds
            * math.exp(
                (allow_mean - block_mean)
                / variance
                * (score - (allow_mean + block_mean) / 2)
            )
        )
        for url, score in scores.items()
    }


def generate_random_urls(count, length, seed=0):
    """Generate URLs that share few n-grams; a third each are allowed, blocked and unmatched."""
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789-"
    prefixes = ["a.com/fr/", "b.com/de/", "c.net/"]
    suffixes = ("".join(rng.choices(alphabet, k=length)) for _ in range(count))
    return [f"http://{prefixes[i % 3]}{suffix}" for i, suffix in enumerate(suffixes)]


def assert_matches_reference_models(rows):
    expected = compute_reference_block_probabilities(
        {r.host + r.path: r.rule and r.verdict for r in rows}
    )
    assert {r.host + r.path: r.block_probability for r in rows} == pytest.approx(
        expected, abs=1e-9
    )
    assert all(
        r.rule or (r.verdict == BLOCK) == (r.block_probability > 0.5) for r in rows
    )


def test_query_matches_reference_models_without_python_udfs(spark, sample):
    rows = url_verdicts(spark, sample).collect()
    urls = dict(
        spark.read.parquet(f"{sample}/pages.parquet").select("page_id", "url").collect()
    )
    assert {row.page_id: row.path for row in rows} == {
        page_id: re.search("://[^/?#]*([^?#]*)", url)[1]
        for page_id, url in urls.items()
    }
    assert_matches_reference_models(rows)
    assert is_native(lambda: url_verdicts(spark, sample))


def test_high_ngram_cardinality_and_long_url_match_reference_models(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    urls = [*generate_random_urls(1500, 40), generate_random_urls(3, 60_000, seed=1)[2]]
    assert len({url[i : i + 5] for url in urls for i in range(len(url))}) > 100_000
    pages = create_small_df(spark, enumerate(urls), PAGE_SCHEMA)
    assert_matches_reference_models(classify_urls(pages, URL_RULES).collect())


def test_long_urls_shuffle_no_more_bytes_per_character_than_short_urls(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_shuffle_bytes(count, length):
        pages = create_small_df(
            spark, enumerate(generate_random_urls(count, length)), PAGE_SCHEMA
        )
        return measure_shuffle_bytes(
            spark, lambda: classify_urls(pages, URL_RULES).collect()
        )

    assert 0 < get_shuffle_bytes(60, 2000) <= get_shuffle_bytes(3000, 40)


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [Rule(BLOCK, "b", "/xy"), Rule(ALLOW, "a.b", "/"), Rule(ALLOW, "b", "/xy")]
    pages = create_small_df(
        spark, enumerate(["http://a.b/xy", "http://c.b/xy"]), PAGE_SCHEMA
    )
    for ordered_rules in (rules, rules[::-1]):
        actual = sorted(
            apply_rules(pages, ordered_rules)
            .select("page_id", "rule", "verdict")
            .collect()
        )
        assert actual == [(0, "a.b/", ALLOW), (1, "b/xy", BLOCK)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://com/de/\nnext": ("com", "/de/\nnext", "com/de/", BLOCK),
        "http://example.org?to=/es/": ("example.org", "", None, None),
        "http://É.org:80/": ("É.org:80", "/", None, None),
        "a?b://c.com/fr/://d": ("c.com", "/fr/://d", "com/fr/", ALLOW),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = apply_rules(
        create_small_df(spark, enumerate(cases), PAGE_SCHEMA), URL_RULES
    ).collect()
    assert {row.url: row[2:] for row in rows} == cases


def test_unmatched_urls_are_classified_like_similar_labeled_urls(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["science", "history", "library"],
        BLOCK: ["xxcasino", "win-jackpot", "pillz4u"],
    }

    def make_url(verdict, domain):
        name, *path_segments = rng.choices(topics[verdict], k=3)
        return f"https://{name}.{domain}/{'/'.join(path_segments)}/{rng.randrange(999)}"

    unmatched = {make_url(verdict, "test"): verdict for verdict in (ALLOW, BLOCK) * 50}
    urls = [make_url(ALLOW, "good") for _ in range(150)] + [
        make_url(BLOCK, "bad") for _ in range(100)
    ]
    urls += [
        *unmatched,
        make_url(BLOCK, "good"),
        None,
        "",
        "http://a/" + "😀x" * 30_000,
        urls[0],
    ]
    pages = create_small_df(spark, [*enumerate(urls), (None, None)], PAGE_SCHEMA)
    pages = pages.withColumns(
        dict.fromkeys(["address", "verdict", "host", "score"], lit(1))
    )
    classified_df = classify_urls(
        pages, [Rule(ALLOW, "good", "/"), Rule(BLOCK, "bad", "/")]
    )
    rows = classified_df.collect()

    assert not uses_python_udf(classified_df)
    assert len(rows) == len(urls) + 1
    assert all(0 <= row.block_probability <= 1 and row.address == 1 for row in rows)
    assert {row.verdict for row in rows if row.rule == "good/"} == {ALLOW}
    assert sum(row.verdict == unmatched.get(row.url) for row in rows) >= 0.98 * len(
        unmatched
    )


def test_unmatched_urls_are_allowed_without_examples_of_both_classes(spark):
    pages = create_small_df(
        spark, [(1, "http://a.com/de/"), (2, "http://a.net/de/")], PAGE_SCHEMA
    )
    result = classify_urls(pages, URL_RULES).select(
        "page_id", "verdict", "block_probability"
    )
    assert sorted(result.collect()) == [(1, BLOCK, None), (2, ALLOW, None)]
    assert classify_urls(create_small_df(spark, [], PAGE_SCHEMA), []).collect() == []
