"""Task retry tests for operators that materialize intermediates: each corpus read fails once."""

import pytest
from pyspark import TaskContext

from shelfwatch.llm.corpus import Corpus
from shelfwatch.llm.line_templates import drop_recurring_lines
from shelfwatch.llm.near_duplicates import cluster_near_duplicates
from shelfwatch.llm.packing import PackingConfig, pack_documents
from shelfwatch.llm.phrase_counts import CountingConfig, count_phrases
from shelfwatch.llm.sharding import FeistelPermutation, assign_shards
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.documents import make_corpus, generate_text

BODIES = [generate_text(doc_id % 20) for doc_id in range(60)]
FOOTER = "All rights reserved"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("recovery") / "documents.parquet")
    make_corpus(spark, (f"{body}\n{FOOTER}" for body in BODIES)).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def failing_docs(spark, docs):
    """Wrap `docs` so that each task's first attempt emits half a batch and then fails."""
    retries = spark.sparkContext.accumulator(0)

    def fail_once(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(len(batch) // 2)
                raise ConnectionError("made-up loss of an executor")
            retries.add(1)
            yield batch

    yield docs.mapInArrow(fail_once, docs.schema)
    assert retries.value > 0


def test_near_duplicate_clusters_are_unchanged_after_retry(failing_docs):
    clusters = cluster_near_duplicates(failing_docs).select(
        "doc_id", "component_id", "kept"
    )
    assert_rows(clusters, [(doc_id, doc_id % 20, doc_id < 20) for doc_id in range(60)])


def test_line_dedup_is_unchanged_after_retry(failing_docs):
    cleaned = drop_recurring_lines(failing_docs, keep_first=False)
    assert_rows(cleaned.select("doc_id", "text"), enumerate(BODIES))


def test_packed_sequences_are_unchanged_after_retry(
    spark, docs, failing_docs, tokenizers
):
    vocabulary = Corpus(spark, "", str(tokenizers)).word_vocabulary
    config = PackingConfig(capacity=256, open_windows=2)
    expected = collect_sorted_rows(pack_documents(docs, vocabulary, config))
    assert_rows(pack_documents(failing_docs, vocabulary, config), expected)


def test_shard_assignments_match_permutation_after_retry(failing_docs):
    positions = FeistelPermutation(60).positions(range(60)).tolist()
    expected = [
        (doc_id, position % 7, position // 7)
        for doc_id, position in enumerate(positions)
    ]
    assert_rows(
        assign_shards(failing_docs, 7).select("doc_id", "shard", "slot"), expected
    )


def test_phrases_are_not_double_counted_after_retry(docs, failing_docs):
    spill_config = CountingConfig(trie_phrases=100)
    assert_rows(
        count_phrases(failing_docs, 3, spill_config),
        collect_sorted_rows(count_phrases(docs, 3)),
    )
