"""Tests for the corpus pipeline, using a synthetic corpus with a targeted case for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwatch.sources.storage import materialize_to_parquet
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.documents import (
    COLLIDING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    generate_text,
)

FOOTER = generate_text(1, 8)
ARTICLE = [generate_text(seed, 40) for seed in range(400, 412)]
PLANTED_DOCUMENTS = {
    300: generate_text(300).replace(" ", "$$$ "),
    301: f"{generate_text(301)} rotten",
    **{doc_id: f"{generate_text(doc_id)}\n{FOOTER}" for doc_id in (302, 303)},
    304: FOOTER,
    305: generate_text(305, 200),
    306: f"{generate_text(305, 200)} ka",
    307: f"{generate_text(307)} {generate_text(2, 12)}",
    308: "\n".join(ARTICLE),
    309: "\n".join(
        f"{line} ka" if i % 4 == 1 else line for i, line in enumerate(ARTICLE)
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    transforms = [
        lambda text: text,
        lambda text: text.replace(" ", "$$$ "),
        "rotten {}".format,
    ]
    texts = {
        doc_id: transforms[doc_id % 3](generate_text(doc_id))
        for doc_id in range(100, 280)
    } | PLANTED_DOCUMENTS
    tables = {
        "documents": make_df(
            spark, DOCUMENT_SCHEMA, [*texts.items(), *EDGE_CASE_ROWS]
        ).withColumns(
            {"n_chars": F.length("text").cast("long")}
            | {name: F.lit(name) for name in COLLIDING_COLUMNS}
        ),
        "labels": make_df(
            spark,
            "doc_id long, quality int, toxic int",
            [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in range(100, 280)]
            + [(4, 1, None)],
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, generate_text(2, 30))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder), name)
        removed_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        non_training_rows = collect_sorted_rows(
            removed_df.filter("doc_id NOT BETWEEN 100 AND 279")
        )
        removed_by_stage[name] = [doc_id for (doc_id,) in non_training_rows]
        assert docs_df.dtypes == expected_dtypes
    assert removed_by_stage == {
        "quality_classifier": [1, 2, 3, 300, 301],
        "line_dedup": [304],
        "near_dedup": [306, 309, 4, 5],
        "decontamination": [307],
    }
    assert_columns_preserved(docs_df)
    footer_docs_df = docs_df.filter("doc_id IN (302, 303)").select(
        "doc_id", "text", "n_chars"
    )
    assert collect_sorted_rows(footer_docs_df) == [
        (302, PLANTED_DOCUMENTS[302], len(PLANTED_DOCUMENTS[302])),
        (303, generate_text(303), len(generate_text(303))),
    ]
    first_segments_df = corpus_pipeline.packing(spark, docs_df, folder).filter(
        "start = 0"
    )
    assert collect_sorted_rows(
        first_segments_df.select("doc_id")
    ) == collect_sorted_rows(docs_df.select("doc_id"))


def test_passage_shared_by_two_distinct_documents_is_kept_once(spark):
    passage = generate_text(0, 80)
    texts = [
        f"{generate_text(1, 200)}\n{passage}",
        f"{passage}\n{generate_text(2, 200)}",
    ]
    cleaned_df = corpus_pipeline.line_dedup(spark, make_corpus(spark, texts), "")
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (0, texts[0]),
        (1, generate_text(2, 200)),
    ]


def test_near_duplicate_fragments_are_not_packed(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder).filter("doc_id >= 300 AND start = 0")
    assert_rows(packed_df.select("doc_id"), zip([302, 303, 305, 308]))


def test_text_counts_as_fragment_only_of_its_source_document(spark, folder):
    rows = [
        (306, PLANTED_DOCUMENTS[306]),
        (308, PLANTED_DOCUMENTS[308]),
        (309, generate_text(309)),
    ]
    deduplicated_df = corpus_pipeline.near_dedup(
        spark, make_df(spark, DOCUMENT_SCHEMA, rows), folder
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), rows)


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "decontamination"])
def test_downstream_stage_handles_unfiltered_edge_case_rows(
    spark, folder, odd_docs, name
):
    duplicate_indices = (4, 5, 7) if name == "near_dedup" else ()
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, folder)
    expected = [
        row[:2] for i, row in enumerate(EDGE_CASE_ROWS) if i not in duplicate_indices
    ]
    assert_rows(result_df.select("doc_id", "text"), expected)
    assert_columns_preserved(result_df)


def test_packing_handles_unfiltered_edge_case_rows(spark, folder, odd_docs):
    first_segments_df = corpus_pipeline.packing(spark, odd_docs, folder).filter(
        "start = 0"
    )
    expected = [(row[0], not (row[1] or "").strip()) for row in EDGE_CASE_ROWS]
    assert_rows(first_segments_df.selectExpr("doc_id", "doc_tokens = 1"), expected)


def test_empty_input_produces_empty_output(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
