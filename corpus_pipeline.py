"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus
tables. Each stage's output is materialized to Parquet and read by the next, so losing an executor
recomputes at most part of one stage. All stages except the last preserve the document columns.

No stage truncates long texts, and empty input produces empty output. Extra columns may have any
name: the last stage ignores them, and the others pass them through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import CLEAN, Corpus
from shelfwatch.llm.decontamination import drop_contaminated
from shelfwatch.llm.frames import unique_column_name
from shelfwatch.llm.line_templates import drop_recurring_lines
from shelfwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_fragments,
    drop_by_keys,
)
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.quality_classifier import fit_grade_model, filter_by_grade
from shelfwatch.sources.storage import materialize_to_parquet


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk and toxic documents using a model trained on the corpus's rated documents.

    Null and empty texts get the lowest grade in the ratings, and duplicate rows are kept or dropped
    together. If there are no rated documents, all rows are kept.
    """
    corpus = Corpus(spark, sf_dir)
    return filter_by_grade(
        docs, fit_grade_model(corpus.documents, corpus.ratings), min_grade=CLEAN
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines by template across documents and update `n_chars`.

    Lines whose template occurs in two or more texts are kept only in the first. Documents left
    blank by this are dropped. Already blank or null documents are kept, as are duplicate rows.
    """
    dropped_lines_col = unique_column_name(docs, "dropped_lines")
    cleaned = drop_recurring_lines(docs, min_documents=2, report_as=dropped_lines_col)
    is_unchanged = F.size(dropped_lines_col) == 0
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(
        dropped_lines_col
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by 5-word shingle similarity of 80% or more.

    Both the current texts and the originals in `sf_dir` are compared, because a near-duplicate
    whose shared lines were removed would otherwise survive as a fragment. Null ids sort last,
    duplicate rows are kept once, and null or blank texts never match other documents.
    """
    duplicate_fragments = find_duplicate_fragments(
        docs, Corpus(spark, sf_dir).documents
    )
    return drop_by_keys(drop_near_duplicates(docs), duplicate_fragments)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences: one row per piece, with its token ids and their CRC.

    A null or empty text is encoded as just the end-of-document token.
    """
    pieces = pack_documents(docs, Corpus(spark, sf_dir).word_vocabulary)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the full-length documents in `sf_dir`. An empty corpus yields no rows."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
