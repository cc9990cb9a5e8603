"""Tests for the physical plan properties needed to scale on a large cluster."""

import re
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import shelfwatch
from shelfwatch.expected import load_expected_sql
from shelfwatch.functions.days import utc_day
from shelfwatch.operators.batches import latest_snapshot
from shelfwatch.operators.skew import lookup_join, skew_join
from shelfwatch.plans.price_check import flows, job
from shelfwatch.queries import QUERIES
from shelfwatch.reports.catalog_match import approx_catalog_matches
from shelfwatch.sources.responses import DETAIL, SEARCH
from shelfwatch.sources.schemas import DAILY_HISTORY
from shelfwatch.sources.sinks import replace_days
from shelfwatch.sources.tables import Inputs
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows


@pytest.fixture
def explained(capsys, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_price_analytics_avoid_forced_broadcasts_and_python_on_executors():
    forbidden_pattern = re.compile(
        r"broadcast\(|crossJoin|localCheckpoint|udf|InPandas|\.rdd|collect\(\)|toPandas"
    )
    package_dir = Path(shelfwatch.__file__).parent
    source_files = (
        path for path in package_dir.rglob("*.py") if path.parent != package_dir / "llm"
    )
    assert [
        path.name
        for path in source_files
        if forbidden_pattern.search(path.read_text(encoding="utf-8"))
    ] == []


def test_daily_candidates_use_predicate_pushdown_and_column_pruning(
    spark, sample_folder, explained
):
    plan = explained(
        flows.build_candidates(Inputs(spark, sample_folder), date(2024, 1, 12))
    )
    for pushed_filter in (
        "GreaterThanOrEqual(scraped_at",
        "In(shop.city",
        "EqualTo(date_key",
        "EqualTo(month_year",
    ):
        assert pushed_filter in plan
    assert "shop:struct<city:string>" in plan
    assert "original_price" not in plan
    assert "NestedLoop" not in plan


def test_latest_snapshot_reads_one_partition(spark, odd_folder, outputs, explained):
    outputs.append("listings", Inputs(spark, odd_folder).history)
    plan = explained(latest_snapshot(outputs.read("listings", DAILY_HISTORY)))
    assert re.search(r"PartitionFilters: \[[^]]*scrape_date#\d+ = 2024-01-12", plan)


def test_date_partitioned_inputs_use_partition_pruning(
    spark, odd_folder, outputs, explained
):
    unpartitioned = Inputs(spark, odd_folder)
    partitioned = Inputs(spark, outputs.folder)
    replace_days(unpartitioned.history, partitioned.path("listing_history"))
    details_df = unpartitioned.landed(DETAIL).withColumn("run_date", utc_day("run_at"))
    replace_days(details_df, partitioned.path(DETAIL.table), "run_date")

    def read_latest_day(inputs):
        return latest_snapshot(inputs.history), inputs.landed(DETAIL, date(2024, 1, 12))

    for pruned_df, filtered_df in zip(
        read_latest_day(partitioned), read_latest_day(unpartitioned)
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*_date#\d+ = 2024-01-12", explained(pruned_df)
        )
        assert_rows(pruned_df, collect_sorted_rows(filtered_df))


def test_score_filter_does_not_recompute_score(spark, sample_folder, explained):
    assert (
        explained(QUERIES["shortlist"](spark, sample_folder)).count(
            "regexp_extract_all"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["search_with_fallback", "detail_offers", "shop_listing_prices"]
)
def test_large_table_response_bodies_are_decoded_once_without_sort_or_shuffle(
    spark, odd_folder, explained, monkeypatch, name
):
    expected = collect_sorted_rows(QUERIES[name](spark, odd_folder))
    monkeypatch.setattr("shelfwatch.sources.storage.SMALL_TABLE_BYTES", 0)
    result = QUERIES[name](spark, odd_folder)
    plan = explained(result)
    assert_rows(result, expected)
    assert (
        plan.count("regexp_replace(body")
        == len(re.findall("FileScan.*body", plan))
        == 1
    )
    assert not re.search(r"\bExchange|Sort", plan)


@pytest.mark.parametrize("name", ["category_assortment_load", "shop_price_book_load"])
def test_loads_match_reference_sql_with_large_table_plan(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr("shelfwatch.sources.storage.SMALL_TABLE_BYTES", 0)
    assert_matches_sql(
        QUERIES[name](spark, odd_folder).toArrow(), load_expected_sql(name), odd_folder
    )


def test_large_catalog_table_is_deduplicated_by_key_without_sort_or_shuffle(
    spark, odd_folder, named_outputs, explained, monkeypatch
):
    file_inputs = Inputs(spark, odd_folder)
    catalog_inputs = Inputs(spark, named_outputs.folder)
    file_inputs.register(SEARCH.table, catalog_inputs.folder.name(SEARCH.table))
    expected = collect_sorted_rows(file_inputs.responses(SEARCH))
    monkeypatch.setattr("shelfwatch.sources.storage.SMALL_TABLE_BYTES", 0)
    responses = catalog_inputs.responses(SEARCH)
    assert not re.search(r"\bExchange|Sort", explained(responses))
    assert_rows(responses, expected)


def test_only_requested_bodies_are_parsed(spark, sample_folder, explained):
    requests = spark.range(3).selectExpr("string(id) AS url")
    plan = explained(Inputs(spark, sample_folder).parsed(DETAIL, requests=requests))
    assert plan.rindex("from_json") < plan.index("LeftSemi")


def test_latest_day_is_found_without_reading_other_partitions(
    spark, odd_folder, outputs
):
    unpartitioned = Inputs(spark, odd_folder)
    partitioned = Inputs(spark, outputs.folder)
    unpartitioned.history.write.partitionBy("scrape_date").parquet(
        partitioned.path("listing_history")
    )
    for file in Path(outputs.folder).glob("*/scrape_date=*/*.parquet"):
        if str(unpartitioned.latest_day()) not in file.parent.name:
            file.write_text("made unreadable for the test")
    assert partitioned.history_days() == unpartitioned.history_days()
    snapshot_query = QUERIES["latest_snapshot"]
    assert_rows(
        snapshot_query(spark, outputs.folder),
        collect_sorted_rows(snapshot_query(spark, odd_folder)),
    )


def test_rejects_are_read_from_staged_responses_without_payload_column(
    spark, odd_folder, outputs, explained, monkeypatch
):
    plans = []
    monkeypatch.setattr("shelfwatch.sources.storage.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(outputs, "reject", lambda _, df: plans.append(explained(df)))
    job.append_listings(Inputs(spark, odd_folder).responses(SEARCH), outputs)
    assert "FileScan parquet" in plans[0] and "payload" not in plans[0]


def test_top_n_limit_is_applied_before_shuffle(spark, odd_folder, explained):
    plan = explained(QUERIES["cheapest_matched_listings"](spark, odd_folder))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_never_broadcasts_left_side(spark, explained, how):
    left_df = spark.range(-2, 3).selectExpr("nullif(id, -2) AS key")
    lookup_df = spark.range(1000).selectExpr(
        "id div 2 AS key", "nullif(id, 0) AS value"
    )
    joined_df = lookup_join(left_df, lookup_df, ["key"], how)
    assert_rows(joined_df, collect_sorted_rows(left_df.join(lookup_df, "key", how)))
    assert "BuildLeft" in explained(
        left_df.join(lookup_df, "key", how).filter("value > 0")
    )
    assert "BuildLeft" not in explained(joined_df.filter("value > 0"))


def test_catalog_matching_does_not_broadcast_tables(spark, set_conf):
    set_conf({"spark.sql.maxBroadcastTableSize": "1b"})
    names = [
        "minyak goreng kelapa klasik " + "".join(brand)
        for brand in permutations("bdfh")
    ]
    catalog = make_df(spark, "product_id long, product_name string", enumerate(names))
    unknown_title = "minyak goreng kelapa klasik xyz"
    matches = approx_catalog_matches(
        make_df(spark, "name string", zip([*names, unknown_title])), catalog
    )
    expected = [
        (unknown_title, 0),
        *((name, product_id) for product_id, name in enumerate(names)),
    ]
    assert_rows(matches.select("title", "product_id"), expected)


def test_skewed_join_partition_is_split_between_two_aggregations(
    spark, set_conf, explained
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "hash(id) AS value"
    )
    min_by_key = skewed_df.groupBy("key").agg(F.min("value").alias("lowest"))

    def uses_skew_join(joined_df) -> bool:
        totals = joined_df.groupBy("key").agg(
            F.sum(F.col("value").cast("long") - F.col("lowest"))
        )
        totals.collect()
        return "skew=true" in explained(totals)

    assert uses_skew_join(skew_join(skewed_df, min_by_key, ["key"]))
    assert uses_skew_join(lookup_join(skewed_df, min_by_key, ["key"]))
    assert not uses_skew_join(skewed_df.join(min_by_key, "key"))
