"""Release a showcase to the price book as soon as all its pages have landed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwatch.functions.days import utc_day
from shelfwatch.operators.shops import (
    PAGINATION_KEYS,
    check_pagination,
    split_by_pagination_status,
    is_last_page,
)
from shelfwatch.operators.skew import skew_join
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import (
    SHOP_PAGE,
    parse_responses,
    filter_valid_responses,
)
from shelfwatch.streaming import feeds

_CHAIN_KEY_SCHEMA = {
    "run_at": "timestamp",
    "shop_id": "string",
    "showcase_id": "string",
}

COMPLETED_CHAINS_SCHEMA = {
    **_CHAIN_KEY_SCHEMA,
    "last_page": "int",
    "listings": "bigint",
    "distinct_listings": "bigint",
}

_RECEIVED_PAGES_SCHEMA = {
    **_CHAIN_KEY_SCHEMA,
    "page": "int",
    "is_last": "boolean",
    "listing_ids": "array<string>",
}


def _find_complete_chains(pages: DataFrame) -> DataFrame:
    """Return pagination chains with no missing pages, counting listings up to the last page.

    Expects deduplicated rows matching `_RECEIVED_PAGES_SCHEMA`.
    """
    page_summaries = pages.withColumn("listings", F.array_size("listing_ids")).drop(
        "listing_ids"
    )
    complete_chains = split_by_pagination_status(check_pagination(page_summaries)).good
    return (
        skew_join(pages, complete_chains, PAGINATION_KEYS)
        .filter(F.col("page") <= F.col("last_page"))
        .select("*", F.posexplode_outer("listing_ids").alias("place", "listing_id"))
        .groupBy(*PAGINATION_KEYS, "last_page", "scrape_date")
        .agg(
            F.count("place").alias("listings"),
            F.count_distinct("listing_id").alias("distinct_listings"),
        )
    )


def release_chains(landed: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Append each pagination chain to `released_chains` in the micro-batch that completes it.

    Pages are buffered in the `arrived_pages` table rather than in a state store, where one task
    would hold all listings of a chain. A micro-batch reads only the partitions for its own dates.
    """
    pages = filter_valid_responses(
        parse_responses(landed.filter(F.col("page") >= 1), SHOP_PAGE)
    ).select(
        *PAGINATION_KEYS,
        "page",
        is_last_page().alias("is_last"),
        F.col("payload.data.product_id").alias("listing_ids"),
        utc_day("run_at").alias("scrape_date"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_pages, days = feeds.with_days(batch_df)
        pages_table = feeds.BatchTable(
            outputs, "arrived_pages", _RECEIVED_PAGES_SCHEMA, batch_id
        )
        released_table = feeds.BatchTable(
            outputs, "released_chains", COMPLETED_CHAINS_SCHEMA, batch_id
        )
        pending_keys = (
            new_pages.select(*PAGINATION_KEYS)
            .distinct()
            .join(released_table.earlier(days), list(PAGINATION_KEYS), "anti")
        )
        pending_pages = skew_join(
            new_pages.unionByName(pages_table.earlier(days)),
            pending_keys,
            PAGINATION_KEYS,
            "semi",
        )
        released_table.append(_find_complete_chains(pending_pages.distinct()))
        pages_table.append(new_pages)

    return feeds.batchwise(pages, outputs, "released_chains", write_batch)
