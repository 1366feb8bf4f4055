"""Test the license scan against brute-force search and edit distance on synthetic texts."""

import random
import re
from unittest.mock import patch

import pytest

from curbline.llm import license_scan
from curbline.llm.license_scan import scan_licenses
from curbline.llm.license_templates import NOTICES, TEMPLATES, Template
from curbline.llm.queries import license_mentions
from curbline.llm.queries_sql import LICENSE_FAMILY_MENTIONS
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    is_native,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_exact_matches(text, templates):
    words = split_words(text)
    return sorted(
        (start, start + len(template_words), template_idx)
        for template_idx, template_words in enumerate(
            split_words(template.text) for template in templates
        )
        for start in range(len(words))
        if words[start : start + len(template_words)] == template_words
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev[j] + (source_word != target_word), prev[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def min_substring_edit_distance(words, template_words):
    """Return the minimum edit distance from ``template_words`` to any span of ``words``."""
    row = [0] * (len(words) + 1)
    for i, template_word in enumerate(template_words, 1):
        prev, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev[j] + (word != template_word), prev[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def edit_interior_words(words, num_edits, rng):
    """Randomly substitute, insert or delete words, leaving the first and last three intact."""
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(3, len(words) - 3)
        words[i : i + 1] = rng.choice([[], ["xyzzy"], ["xyzzy", words[i]]])
    return words


def scan(spark, texts, *args, **kwargs):
    result = scan_licenses(make_documents_df(spark, enumerate(texts)), *args, **kwargs)
    return sorted(result.collect())


@pytest.mark.parametrize("k", [1, 3, 5])
def test_finds_exact_matches_at_any_position(spark, k):
    rng = random.Random(k)
    templates = [
        Template(text, text) for text in ("c", "a b", "a a a", "a b a b a c b", "B, c!")
    ]
    texts = [
        " ".join(rng.choices("aAbc", k=size)) for size in (1, 2, 3, 255, 256, 257, 3000)
    ]
    for row, text in zip(scan(spark, texts, templates, k), texts, strict=True):
        assert [match[:3] for match in row.matches] == find_exact_matches(
            text, templates
        )
        assert row.n_words == len(split_words(text))


def test_fuzzy_matches_report_span_and_edit_distance(spark):
    rng, texts, expected = random.Random(1), [], []
    for i, notice in enumerate(NOTICES * 12):
        notice_words = split_words(notice.text)
        edited = edit_interior_words(
            notice_words, rng.randint(0, len(notice_words) // 8), rng
        )
        prefix_len = rng.randrange(200, 300)
        texts.append(
            f"{generate_text(i, prefix_len)}\n{' '.join(edited).title()}. {generate_text(i, 20)}"
        )
        edits = edit_distance(edited, notice_words)
        match_key = (prefix_len, prefix_len + len(edited), i % len(NOTICES))
        expected.append(
            [(*match_key, notice.label, edits, 1 - edits / len(notice_words))]
        )
    assert [
        list(map(tuple, row.matches)) for row in scan(spark, texts, NOTICES)
    ] == expected


def test_boundary_edits_cost_no_more_than_interior_edits(spark):
    rng, cases = random.Random(2), []
    for notice_words in (split_words(notice.text) for notice in NOTICES):
        for i, word in enumerate(notice_words):
            for edit in ([], ["xyzzy"], ["xyzzy", word], ["xyzzy", "plugh"]):
                prefix = ["lo"] * rng.choice([0, 1, 254, 256])
                suffix = ["mi"] * (i % 2)
                cases.append(
                    (
                        notice_words,
                        prefix
                        + notice_words[:i]
                        + edit
                        + notice_words[i + 1 :]
                        + suffix,
                    )
                )
    rows = scan(spark, [" ".join(words) for _, words in cases], NOTICES)
    for row, (notice_words, words) in zip(rows, cases, strict=True):
        assert [match.edits for match in row.matches] == [
            min_substring_edit_distance(words[-70:], notice_words)
        ]
        start, stop, _, _, edits, _ = row.matches[0]
        assert 0 <= start < stop <= len(words)
        assert edit_distance(words[start:stop], notice_words) == edits


def test_span_excludes_adjacent_fragments_of_same_notice(spark):
    notice_words = split_words(NOTICES[0].text)
    (row,) = scan(
        spark, [" ".join(notice_words[:7] + notice_words + notice_words[-6:])], NOTICES
    )
    assert [(m.start, m.stop, m.edits) for m in row.matches] == [
        (7, 7 + len(notice_words), 0)
    ]


def test_finds_match_with_worst_case_ngram_votes(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(
            "x" if i % 4 == 3 and i < 4 * edits else word
            for i, word in enumerate(words)
        )
        for edits in (6, 7)
    ]
    rows = scan(spark, texts, [Template("made-up", " ".join(words), 0.2)])
    assert [[match.edits for match in row.matches] for row in rows] == [[6], []]


def test_verification_rejects_partial_and_reordered_notices(spark):
    words = split_words(NOTICES[0].text)
    swapped = [
        w for i in range(0, 48, 8) for w in words[i + 4 : i + 8] + words[i : i + 4]
    ]
    texts = [
        " ".join(words[:25]),
        " ".join(swapped),
        generate_text(1, 500),
        " ".join(words * 2),
    ]
    rows = scan(spark, texts, NOTICES)
    assert [(row.labels, row.score) for row in rows] == [([], 0.0)] * 3 + [
        (["mit"], 1.0)
    ]
    assert [match.start for match in rows[-1].matches] == [0, len(words)]


def test_hash_collisions_do_not_produce_false_matches(spark):
    def colliding_hash(words, start, width):
        return license_scan.F.lit(width).cast("long")

    with patch.object(license_scan, "_gram_hash", colliding_hash):
        (row,) = scan(spark, ["no such mit license here"], TEMPLATES[:3])
    assert [match[:4] for match in row.matches] == [(2, 4, 0, "mit")]


def test_case_folding_and_delimiters_are_ascii_only(spark):
    texts = [
        "MIT_LICENSE",
        "mit license",
        "MİT license",
        "émit license",
        "submit licenses",
    ]
    assert [row.labels for row in scan(spark, texts)] == [["mit"], [], [], [], []]


def test_shuffle_join_fallback_matches_broadcast_join(spark, setting):
    texts = [
        f"{generate_text(i, 300)} {template.text}"
        for i, template in enumerate(TEMPLATES)
    ]
    broadcast_rows = scan(spark, texts)
    assert all(
        t.label in row.labels for t, row in zip(TEMPLATES, broadcast_rows, strict=True)
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with patch.object(license_scan, "_MAX_BROADCAST_WORDS", 10):
        result = scan_licenses(make_documents_df(spark, enumerate(texts)))
    assert (
        "Broadcast" not in get_executed_plan(result)
        and sorted(result.collect()) == broadcast_rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_rows(10),
        (1, "Apache License " * 20_000),
        (2, "GNU General Public"),
    ]
    docs = make_documents_df(
        spark, rows, "words", "gram", "template", "matches", "score", "a.b"
    )
    actual = {row.doc_id: row for row in scan_licenses(docs).collect()}
    assert actual.keys() == deduplicate_by_id(rows).keys()
    for doc_id, text in deduplicate_by_id(rows).items():
        assert actual[doc_id].n_words == len(split_words(text))
        assert [match[:3] for match in actual[doc_id].matches] == find_exact_matches(
            text, TEMPLATES
        )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "templates", [[], [Template("x", "...")], [Template("x", "a b", 0.5)]]
)
def test_rejects_empty_or_overly_permissive_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        scan(spark, ["a"], templates)


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample):
    result = license_mentions(spark, sample)
    assert_same_rows(
        result.drop("labels", "score"), run_sql(sample, LICENSE_FAMILY_MENTIONS)
    )
    rows = result.collect()
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in rows
    )
    assert all((row.score > 0) == (row.labels != "") and row.score <= 1 for row in rows)
    assert any(row.n_base for row in rows) and any(
        "cc-by-nc" in row.labels for row in rows
    )
    assert is_native(lambda: license_mentions(spark, sample))
