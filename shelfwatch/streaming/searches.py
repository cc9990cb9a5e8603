"""Streaming jobs that ingest search listings and join them to subsequent detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwatch.functions.days import utc_day
from shelfwatch.functions.numbers import number
from shelfwatch.operators.batches import union_batches, with_computed
from shelfwatch.operators.offers import offer_array
from shelfwatch.operators.skew import skew_join
from shelfwatch.plans.price_check import flows, job
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources import responses
from shelfwatch.sources.outputs import Outputs
from shelfwatch.streaming import feeds

_SEARCH_KEY_SCHEMA = {
    "run_at": "timestamp",
    "product_id": "bigint",
    "keyword": "string",
}
_OBSERVATIONS_SCHEMA = {
    "scraped_at": "timestamp",
    "product_id": "bigint",
    "url": "string",
}
_DETAIL_SUMMARIES_SCHEMA = {
    "url": "string",
    "detail_at": "timestamp",
    "offers": "bigint",
    "lowest_price": "bigint",
    "well_stocked": "bigint",
}
OBSERVATION_DETAILS_SCHEMA = _OBSERVATIONS_SCHEMA | _DETAIL_SUMMARIES_SCHEMA


def ingest_searches(landed: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Append each response's listings to `listings` exactly once, even if it is late or duplicated.

    Processed response keys are stored in `seen_searches`, partitioned by day. Responses seen in an
    earlier micro-batch are filtered out before parsing.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table = feeds.BatchTable(
            outputs, "seen_searches", _SEARCH_KEY_SCHEMA, batch_id
        )
        keys, days = feeds.with_days(
            batch_df.select(*_SEARCH_KEY_SCHEMA, "scrape_date")
        )
        new_responses = batch_df.join(
            seen_table.append_new(keys, _SEARCH_KEY_SCHEMA, days),
            list(_SEARCH_KEY_SCHEMA),
            "semi",
        )
        parsed = responses.deduplicate_responses(
            responses.parse_responses(new_responses, responses.SEARCH)
        )
        batch_outputs = Outputs(
            outputs.spark, outputs.folder, feeds.load_id(batch_id), load_days=()
        )
        job.append_listings(parsed, batch_outputs)

    dated_responses = landed.withColumn("scrape_date", utc_day("run_at"))
    return feeds.batchwise(dated_responses, outputs, "listings", write_batch)


def _extract_observations(landed: DataFrame) -> DataFrame:
    parsed = responses.parse_responses(landed, responses.search_format(["url"]))
    return (
        flows.build_search_listings(parsed)
        .select(*_OBSERVATIONS_SCHEMA, "scrape_date")
        .dropna()
    )


def _summarize_detail_pages(landed: DataFrame, rules: Rules) -> DataFrame:
    pages = responses.filter_valid_responses(
        responses.parse_responses(landed, responses.DETAIL)
    )
    well_stocked_offers = F.filter(
        "offer_list", lambda offer: number(offer["stock"]) > rules.ample_stock
    )
    return with_computed(pages, offer_list=offer_array()).select(
        "url",
        F.col("run_at").alias("detail_at"),
        F.array_size("offer_list").cast("long").alias("offers"),
        F.array_min("offer_list.price").alias("lowest_price"),
        F.array_size(well_stocked_offers).cast("long").alias("well_stocked"),
        utc_day("run_at").alias("scrape_date"),
    )


def _join_subsequent_details(
    observations: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Join each observation to the detail summaries from the following 24 hours.

    The join key includes the date to avoid matching a row against its URL's entire history.
    """
    day = F.col("scrape_date")
    keyed_observations = observations.withColumn(
        "detail_date", F.explode(F.array(day, day + 1))
    )
    keyed_summaries = summaries.withColumnRenamed("scrape_date", "detail_date")
    delay_micros = F.unix_micros("detail_at") - F.unix_micros("scraped_at")
    return (
        skew_join(keyed_observations, keyed_summaries, ["url", "detail_date"])
        .filter((delay_micros >= 0) & (delay_micros < 24 * 3600 * 10**6))
        .select(*OBSERVATION_DETAILS_SCHEMA, "scrape_date")
    )


def join_details(
    searches: DataFrame,
    details: DataFrame,
    outputs: Outputs,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Join observations to detail responses from the next 24 hours and append to `sighting_details`.

    Either side may arrive first. Both are reduced to a few columns and stored in daily partitions.
    New rows are joined only to the other side's partitions for the same or an adjacent day.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        df, days = feeds.with_days(batch_df)
        observations_table = feeds.BatchTable(
            outputs, "sightings", _OBSERVATIONS_SCHEMA, batch_id
        )
        summaries_table = feeds.BatchTable(
            outputs, "detail_summaries", _DETAIL_SUMMARIES_SCHEMA, batch_id
        )
        is_detail = F.isnotnull("detail_at")
        new_observations = observations_table.append_new(
            df.filter(~is_detail), _OBSERVATIONS_SCHEMA, days
        )
        new_summaries = summaries_table.append_new(
            df.filter(is_detail), ["url", "detail_at"], days
        )
        all_summaries = new_summaries.unionByName(
            summaries_table.earlier(feeds.around(days, 0, 1))
        )
        joined = union_batches(
            _join_subsequent_details(new_observations, all_summaries),
            _join_subsequent_details(
                observations_table.earlier(feeds.around(days, 1, 0)), new_summaries
            ),
        )
        feeds.BatchTable(
            outputs, "sighting_details", OBSERVATION_DETAILS_SCHEMA, batch_id
        ).append(joined)

    combined_stream = union_batches(
        _extract_observations(searches), _summarize_detail_pages(details, rules)
    )
    return feeds.batchwise(combined_stream, outputs, "sighting_details", write_batch)
