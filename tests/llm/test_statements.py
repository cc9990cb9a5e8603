"""Tests that corpus queries match their reference SQL and that operators avoid risky APIs."""

import re
from pathlib import Path

import duckdb
import pytest

import shelfwatch.llm
from shelfwatch.expected import load_expected_sql
from shelfwatch.llm import queries
from tests.compare import assert_rows, collect_sorted_rows

QUERIES_WITH_SQL = {
    "text_measures": queries.quality_rules,
    "near_duplicates": queries.near_duplicates,
    "decontamination": queries.decontamination,
    "fill_in_middle": queries.fill_in_middle,
    "phrase_collocations": queries.phrase_collocations,
}


@pytest.mark.parametrize("statement", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_sample_folder, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{odd_sample_folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(load_expected_sql(statement)).to_arrow_table()
    result = (
        QUERIES_WITH_SQL[statement](spark, odd_sample_folder)
        .select(*expected.column_names)
        .toArrow()
    )
    assert result.schema.types == expected.schema.types
    assert_rows(result, collect_sorted_rows(expected))


def test_operators_avoid_cross_joins_rdds_and_node_local_storage():
    forbidden_apis = re.compile(
        r"crossJoin|localCheckpoint|\.rdd|\.cache\(|\.persist\(|tempfile"
    )
    source_files = Path(shelfwatch.llm.__file__).parent.glob("*.py")
    assert [
        path.name
        for path in source_files
        if forbidden_apis.search(path.read_text(encoding="utf-8"))
    ] == []
