"""Queries that run each corpus operator with production settings on a full table in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    crc32,
    expr,
    floor,
    format_string,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from curbline.llm.corpus import null_to_empty, read_table, checkpoint_and_cleanup
from curbline.llm.embedding_dedup import find_near_duplicate_vectors
from curbline.llm.exact_dedup import find_exact_duplicates
from curbline.llm.jaccard_join import cluster_near_duplicates
from curbline.llm.license_scan import scan_licenses
from curbline.llm.license_templates import FAMILY_NAMES, TEMPLATES
from curbline.llm.packing import tokenize_and_chunk, pack
from curbline.llm.periodic_runs import collapse_runs
from curbline.llm.quality import (
    QualityModel,
    is_held_out,
    score_quality,
    train_quality_model,
)
from curbline.llm.segmentation import encode_n_best
from curbline.llm.sharding import assign_shards
from curbline.llm.suffix_dedup import remove_duplicate_spans
from curbline.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from curbline.llm.whitening import exact_deviation, fit_whitening, whiten
from curbline.llm.word_tokens import resolve_tokenizer_path

SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"
SEGMENTATIONS = 3
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
COMPONENTS = 16
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster (3-word shingles, Jaccard similarity >= 0.9)."""
    return cluster_near_duplicates(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the labels of held-out documents."""
    return train_quality_model(docs, labels.filter(~is_held_out(col("doc_id"))))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it was held out of training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics from removing previously seen 100-byte substrings."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), length=100
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    n_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster within its label (cosine >= 0.98)."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), 0.98, group_col="label"
    )


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size."""
    checksum = crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", checksum)
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def piece_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's three best SentencePiece encodings, each with a round-trip check."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_n_best(docs, resolve_tokenizer_path(PIECE_MODEL), SEGMENTATIONS)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return each chunk's position."""
    docs = read_table(spark, sf_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    packed = pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by ``URL_RULES``, falling back to the models."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels and where it mentions the three main license families."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"), TEMPLATES)
    family_ids = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_ids)
    )
    return scanned.withColumn("named", family_matches).select(
        "doc_id",
        col("n_words").cast("long"),
        size("named").cast("long").alias("n_base"),
        array_min("named.start").cast("long").alias("first_word"),
        array_max("named.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("named.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _quantize(entry: Column) -> Column:
    """Quantize a vector entry to an integer grid index; null if a double cannot hold it exactly."""
    scaled = GRID_STEPS * entry.cast("double")
    return when(F.abs(scaled) < 2.0**52, floor(scaled) + GRID_ORIGIN)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's 16 whitened components, after rounding it down to a grid.

    Grid points are deduplicated before fitting so that duplicate vectors don't bias the components.
    """
    point = transform("embedding", _quantize).alias("point")
    points = read_table(spark, sf_dir, "embeddings").select("vec_id", point)
    distinct_points = checkpoint_and_cleanup(points.select("point").distinct())
    model = fit_whitening(distinct_points, COMPONENTS, "point")
    deviation = exact_deviation(distinct_points, model, "point")
    whitened = whiten(points, model, "point").withColumn("deviation", deviation)
    explained = lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained, "pos").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and hashes of its runs and collapsed text."""
    lengths = col("runs.length")
    longest_run = get(
        "runs", (array_position(lengths, array_max(lengths)) - 1).cast("int")
    )
    serialized_runs = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    collapsed = collapse_runs(docs.select("doc_id", "text"), min_periods=4, min_words=6)
    return collapsed.withColumn("longest", longest_run).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
