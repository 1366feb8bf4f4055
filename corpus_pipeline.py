"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents``
schema. Every result is written to Parquet and read back, which truncates the lineage at a durable
table that survives executor loss.

All stages handle edge cases the same way: null text is treated as empty, long text is never
truncated, extra columns pass through regardless of name, and empty input gives empty output. From
the second stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by
``doc_id``, keeping the maximum text. Ties between documents, such as duplicates of equal length,
are broken by the smallest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from curbline.frames import quoted
from curbline.llm.corpus import deduplicate_by_id, read_table, unique_column_name
from curbline.llm.exact_dedup import find_exact_duplicates
from curbline.llm.jaccard_join import cluster_near_duplicates
from curbline.llm.packing import tokenize_and_chunk, pack
from curbline.llm.quality import score_quality
from curbline.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    WORD_TOKENIZER,
    quality_model,
)
from curbline.llm.suffix_dedup import remove_duplicate_spans
from curbline.llm.word_tokens import resolve_tokenizer_path
from curbline.sources.scratch import make_scratch_path


def _pack_original_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """Select the ID and text, plus the original row in a struct that operators won't overwrite."""
    row_col = unique_column_name(docs, "row")
    return docs.select("doc_id", "text", struct("*").alias(row_col)), row_col


def _filter_kept_docs(docs: DataFrame, retained_df: DataFrame) -> DataFrame:
    filtered_df = docs.join(retained_df.select("doc_id"), "doc_id", "left_semi")
    return filtered_df.select(*map(quoted, docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    packed_df, row_col = _pack_original_rows(docs)
    return (
        score_quality(packed_df, model).filter("predicted = 1").select(f"{row_col}.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the longest."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return _filter_kept_docs(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard 0.8)."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    clusters_df = cluster_near_duplicates(docs, width=5, threshold=0.8)
    return _filter_kept_docs(docs, clusters_df.filter("doc_id = component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 100-byte spans, and drop documents left empty as a result."""
    packed_df, row_col = _pack_original_rows(docs)
    deduped_df = remove_duplicate_spans(packed_df, length=100)
    updated_row = col(row_col).withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    is_modified = size("removed_spans") > 0
    output_row = when(is_modified, updated_row).otherwise(col(row_col))
    filtered_df = deduped_df.filter(~is_modified | (col("kept_text") != ""))
    return filtered_df.select(output_row.alias(row_col)).select(f"{row_col}.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, assigned sequence and offset."""
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pack(chunks_df, SEQUENCE_LENGTH)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each to shared scratch storage."""
    scratch_path = make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_path}/{name}")
    return docs
