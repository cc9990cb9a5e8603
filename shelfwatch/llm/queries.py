"""Queries that apply each corpus operator to a full table. Each takes `(spark, folder)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.bpe import decode_documents, encode_documents
from shelfwatch.llm.collocations import mine_collocations
from shelfwatch.llm.corpus import CLEAN, Corpus
from shelfwatch.llm.decontamination import find_benchmark_passages
from shelfwatch.llm.fill_in_middle import apply_fim, invert_fim
from shelfwatch.llm.html_text import extract_main_text
from shelfwatch.llm.language_id import identify_languages, fit_language_profiles
from shelfwatch.llm.line_templates import drop_recurring_lines
from shelfwatch.llm.minhash import SimilarityConfig
from shelfwatch.llm.near_duplicates import cluster_near_duplicates
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.quality_classifier import fit_grade_model, grade_documents
from shelfwatch.llm.quality_rules import evaluate_documents
from shelfwatch.llm.sharding import assign_shards
from shelfwatch.llm.token_files import read_token_files, write_token_files
from shelfwatch.sources.storage import create_temp_folder


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's metrics and check them against its language and source thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_documents(Corpus(spark, folder).documents)
    reasons = F.array_join("failed_signals", ",").alias("failed_signals")
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", reasons)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by at least 85% similarity of their 5-word shingles."""
    return cluster_near_duplicates(
        Corpus(spark, folder).documents, SimilarityConfig(threshold=0.85)
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose template appears in an earlier document, and report those templates."""
    return drop_recurring_lines(Corpus(spark, folder).documents).select(
        "doc_id",
        "text",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.array_join("dropped_lines.template", "\n").alias("templates"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    corpus = Corpus(spark, folder)
    return find_benchmark_passages(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(Corpus(spark, folder).pages)
    length = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", length)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment with a token id checksum."""
    corpus = Corpus(spark, folder)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(corpus.documents, corpus.word_vocabulary).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    corpus = Corpus(spark, folder)
    output = output or create_temp_folder(spark, "tokens")
    write_token_files(corpus.documents, output, corpus.byte_vocabulary)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", checksum
    )


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 16 shuffled shards whose row counts differ by at most one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = Corpus(spark, folder).documents.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_stats, shards=16).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict expected grades (0 toxic, 1 junk, 2 clean) and mark likely clean documents `kept`."""
    corpus = Corpus(spark, folder)
    model = fit_grade_model(corpus.documents, corpus.ratings)
    graded = grade_documents(corpus.documents, model, min_grade=CLEAN)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles trained with 20% of documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = Corpus(spark, folder).documents.withColumn("held_out", held_out)
    profiles = fit_language_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Move a span of lines to each document's end and return digests to verify the round trip."""
    return apply_fim(Corpus(spark, folder).documents).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(invert_fim(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    corpus = Corpus(spark, folder)
    bpe_model = corpus.byte_pair_code
    return decode_documents(
        encode_documents(corpus.documents, bpe_model), bpe_model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations for each language."""
    return mine_collocations(Corpus(spark, folder).documents).withColumnsRenamed(
        {"occurrences": "a", "first_part": "l", "last_part": "r", "words": "n"}
    )
