"""Detect license names and notices in texts, including reworded ones, using diagonal voting.

Each word k-gram of a text is hashed and joined to an index of template k-grams. A match votes for
a diagonal: its position in the text minus its position in the template. A verbatim copy puts all
its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
Votes are therefore counted per diagonal, and each local peak is merged with its neighbours. Spans
with enough votes to be a copy are verified by word-level edit distance to the template, with their
boundaries adjusted to minimize that distance.

Only DataFrame functions are used. Texts are read once and never shuffled: each vote includes a few
context words, from which verification reconstructs the span.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    rpad,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from curbline.llm.corpus import deduplicate_by_id, null_to_empty
from curbline.llm.license_templates import TEMPLATES, Template

# After ASCII lowercasing, a word is a run of digits, letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split texts into blocks of this many words so that exploded rows do not each hold the full text.
_BLOCK_SIZE = 256
# Number of context words stored with a vote on each side of its k-gram.
_CONTEXT_WORDS = 8
# Broadcast the templates if they total at most this many words (a few megabytes).
_MAX_BROADCAST_WORDS = 50_000

# Spark's edit distance compares characters, so each template word is encoded as one of these.
# The first character represents all out-of-vocabulary words.
_ENCODING_ALPHABET = "".join(map(chr, range(0x100, 0x800)))


def tokenize_words(text: Column) -> Column:
    """Split a text into words, lowercasing ASCII letters only."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and the best ``score`` per document.

    Each match has the zero-based ``start`` and ``stop`` word offsets of its span, the ``template``
    index and ``label``, the edit distance in ``edits``, and a ``similarity`` of one minus the edits
    per template word. Matches are in text order and may overlap. A template with fewer than ``k``
    words is a single n-gram. A reworded copy is detected if it retains one k-gram, but words more
    than eight positions from every matching k-gram count as edits. Ties between neighbouring
    diagonals go to the first, and ties between spans go to the one closest to the voted span.

    Null texts are treated as empty, with no matches and a score of 0. Long texts are not truncated.
    Rows with a null id are dropped, and duplicate ids keep the maximum text. Other columns are
    ignored regardless of their names, and empty input produces empty output.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), null_to_empty(text_col).alias("text")
    )
    # Left-pad with empty strings so that every vote has the same amount of leading context.
    padded = concat(array_repeat(lit(""), _CONTEXT_WORDS), tokenize_words(col("text")))
    words = deduplicate_by_id(texts, "doc_id", "text").select(
        "doc_id", padded.alias("words")
    )
    templates_df, lengths = _build_template_table(docs.sparkSession, templates)
    index = _build_ngram_index(templates_df, k)
    if sum(lengths) <= _MAX_BROADCAST_WORDS:
        templates_df = broadcast(templates_df)
        index = broadcast(index)

    ngrams = _extract_ngrams(
        words, sorted({min(k, length) for length in lengths}), k + 2 * _CONTEXT_WORDS
    )
    # Keep position 0 even when it has no match, so that every document appears in the output.
    votes = ngrams.join(index, "gram", "left").filter(
        "template IS NOT NULL OR position = 0"
    )
    context = when(col("template").isNotNull(), col("carried"))
    # All later steps group within a document, so this is the only shuffle of the votes.
    votes_by_doc = votes.withColumn("carried", context).repartition("doc_id")
    spans = _merge_diagonals(votes_by_doc).join(templates_df, "template", "left")
    matches = col("matches")
    return (
        _verify_spans(_encode_spans(spans, k))
        .groupBy("doc_id", "n_words")
        .agg(sort_array(collect_set("match")).alias("matches"))
        .withColumns(
            {
                "labels": sort_array(array_distinct(matches["label"])),
                "score": coalesce(array_max(matches["similarity"]), lit(0.0)),
            }
        )
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, list[int]]:
    """Return a (``template``, ``label``, ``wording``, ``most_edits``) table and the word counts."""
    if not templates or not all(
        0 <= template.tolerance < 0.5 for template in templates
    ):
        raise ValueError(
            "there must be templates, each with a tolerance from 0 to below a half"
        )
    entries = [
        struct(lit(label), lit(text), lit(float(tolerance)))
        for label, text, tolerance in templates
    ]
    exploded = spark.range(1, numPartitions=1).select(posexplode(array(*entries)))
    flattened = exploded.select("pos", "col.*").toDF(
        "template", "label", "text", "tolerance"
    )
    words = tokenize_words(col("text"))
    max_edits = floor(col("tolerance") * F.size(words)).cast("int")
    templates_df = flattened.select(
        "template", "label", words.alias("wording"), max_edits.alias("most_edits")
    )
    lengths = [length for (length,) in templates_df.select(F.size("wording")).collect()]
    if not all(0 < length < len(_ENCODING_ALPHABET) for length in lengths):
        raise ValueError(
            f"a template must have from 1 to {len(_ENCODING_ALPHABET) - 1} words"
        )
    return templates_df, lengths


def _gram_hash(words_col: str, start: Column, width: int) -> Column:
    """Hash ``width`` consecutive words, using each word's hash as the seed for the next."""
    return xxhash64(
        lit(width), *(get(words_col, start + offset) for offset in range(width))
    )


def _build_ngram_index(templates_df: DataFrame, k: int) -> DataFrame:
    """Index each template ``gram`` with its position (``place``) and edit limit (``slack``)."""
    width = least(F.size("wording"), lit(k))
    position = col("place")
    positions = templates_df.withColumn(
        "place", explode(sequence(lit(0), F.size("wording") - width))
    )
    hashes = array(*(_gram_hash("wording", position, n) for n in range(1, k + 1)))
    ngram = element_at(hashes, width).alias("gram")
    return positions.select(
        ngram, "template", "place", col("most_edits").alias("slack")
    )


def _extract_ngrams(
    words: DataFrame, widths: Sequence[int], context_size: int
) -> DataFrame:
    """Emit a ``gram`` of each width at each ``position``, with its context words in ``carried``."""
    n_words = F.size("words") - _CONTEXT_WORDS
    block_start = col("number") * _BLOCK_SIZE
    offset = col("at")
    starts = sequence(lit(1), greatest(n_words, lit(1)), lit(_BLOCK_SIZE))
    overlapping = transform(
        starts, lambda start: F.slice("words", start, _BLOCK_SIZE + context_size)
    )
    blocks = words.select(
        "doc_id",
        n_words.alias("n_words"),
        posexplode(overlapping).alias("number", "block"),
    )
    last_offset = least(greatest("n_words", lit(1)) - block_start, lit(_BLOCK_SIZE)) - 1
    hashes = (_gram_hash("block", offset + _CONTEXT_WORDS, width) for width in widths)
    return blocks.withColumn("at", explode(sequence(lit(0), last_offset))).select(
        "doc_id",
        "n_words",
        (block_start + offset).alias("position"),
        F.slice("block", offset + 1, context_size).alias("carried"),
        explode(array(*hashes)).alias("gram"),
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge the ``votes`` of each peak diagonal with those of its neighbours, in text order.

    Neighbours lie within the template's slack, the furthest that the allowed edits can shift a
    copy. Merging is not transitive, so the template length bounds the size of every list.
    """
    keys = ["doc_id", "n_words", "template", "slack"]
    diagonal = col("diagonal")
    diagonals = votes.groupBy(
        *keys, (col("position") - col("place")).alias("diagonal")
    ).agg(
        count("*").alias("strength"),
        collect_list(struct("position", "carried")).alias("votes"),
    )
    # Divide by slightly more than the slack so that neighbours are at most 1 apart.
    window = (
        Window.partitionBy(*keys)
        .orderBy(diagonal / (col("slack") + 0.5))
        .rangeBetween(-1, 1)
    )
    rank = struct("strength", (-diagonal).alias("earliness"))
    merged = diagonals.select(
        *keys,
        (rank == F.max(rank).over(window)).alias("is_peak"),
        collect_list("votes").over(window).alias("votes"),
    )
    sorted_votes = sort_array(flatten("votes")).alias("votes")
    return merged.filter("is_peak").select(
        "doc_id", "n_words", "template", sorted_votes
    )


def _encode_spans(spans: DataFrame, k: int) -> DataFrame:
    """Encode the template as ``pattern`` and the text around the votes as ``passage``.

    Both use one character per word, and the passage starts at word offset ``origin``. Both are
    null for spans with too few votes. This filter loses no matches, because an edit affects at
    most ``k`` of a template's n-grams.
    """
    length = F.size("wording")
    positions = col("votes.position")
    width = least(length, lit(k))
    has_enough_votes = F.size("votes") >= length - width + 1 - k * col("most_edits")

    def encode_words(words: Column) -> Column:
        def encode_word(word: Column) -> Column:
            return substr(
                lit(_ENCODING_ALPHABET), array_position("wording", word) + 1, lit(1)
            )

        return array_join(transform(words, encode_word), "")

    def encode_segment(vote: Column, next_position: Column) -> Column:
        gap = next_position - vote["position"]
        return rpad(
            encode_words(F.slice(vote["carried"], 1, gap)),
            gap,
            lit(_ENCODING_ALPHABET[0]),
        )

    end_position = array_max(positions) + width + 2 * _CONTEXT_WORDS
    next_positions = array_append(
        F.slice(positions, 2, F.size(positions)), end_position
    )
    passage = array_join(zip_with("votes", next_positions, encode_segment), "")
    return spans.withColumns(
        {
            "origin": array_min(positions) - _CONTEXT_WORDS,
            "passage": when(has_enough_votes, passage),
            "pattern": when(has_enough_votes, encode_words(col("wording"))),
        }
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Add a ``match`` column, null where a span's edit distance exceeds its template's limit.

    An edit near a copy's boundary removes votes there, while template words just outside it add
    spurious ones. To correct for this, search for the best ``head`` and then the best ``tail`` to
    trim from the passage.
    """
    size = F.length("passage")
    max_edits = col("most_edits")
    default_trim = lit(_CONTEXT_WORDS)
    head = col("head")
    tail = col("tail")
    initial_distance = col("as_voted")

    def edit_distance(head_trim: Column, tail_trim: Column) -> Column:
        return levenshtein(
            substr("passage", head_trim + 1, size - head_trim - tail_trim), "pattern"
        )

    def find_best_trim(cost: Callable[[Column], Column]) -> Column:
        def sort_key(trim: Column) -> Column:
            return struct(cost(trim), F.abs(trim - default_trim), trim.alias("cut"))

        candidates = transform(sequence(lit(0), default_trim + max_edits), sort_key)
        needs_search = (initial_distance > 0) & (max_edits > 0)
        return when(needs_search, array_min(candidates)["cut"]).otherwise(default_trim)

    scored = (
        spans.withColumn("as_voted", edit_distance(default_trim, default_trim))
        .withColumn(
            "head", find_best_trim(lambda trim: edit_distance(trim, default_trim))
        )
        .withColumn("tail", find_best_trim(lambda trim: edit_distance(head, trim)))
        .withColumn("edits", edit_distance(head, tail))
    )
    start = col("origin") + head
    stop = col("origin") + size - tail
    similarity = (1 - col("edits") / F.size("wording")).alias("similarity")
    bounds = (start.alias("start"), stop.alias("stop"))
    match = struct(*bounds, "template", "label", "edits", similarity)
    return scored.withColumn("match", when(col("edits") <= max_edits, match))
