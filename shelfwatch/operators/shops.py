"""Operators for showcases (a shop's product collections), their pagination and listing prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.labels import sold_count
from shelfwatch.functions.numbers import number, strip_currency
from shelfwatch.operators.batches import Split, enforce_schema
from shelfwatch.operators.skew import lookup_join, skew_join
from shelfwatch.rules import DEFAULT_RULES
from shelfwatch.sources.responses import filter_valid_responses
from shelfwatch.sources.schemas import PRICE_BOOK
from shelfwatch.sources.storage import checkpoint

# The marketplace's type code for shop-defined showcases, and its ID for "all products".
_CUSTOM_SHOWCASE_TYPE = 1
_DEFAULT_SHOWCASE = "etalase"

PAGINATION_KEYS = ("run_at", "shop_id", "showcase_id")


def decode_showcases(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per showcase.

    A valid response with no showcases yields one row with null showcase fields, which
    distinguishes a shop without showcases from a shop that did not respond.
    """
    showcase = F.inline_outer("payload.result").alias("showcase_id", "title", "type")
    return filter_valid_responses(responses).select("run_at", "shop_id", showcase)


def select_showcases(showcases: DataFrame) -> DataFrame:
    """Return the distinct custom showcases per shop and run, or the default if there are none."""
    shop_run_keys = ["run_at", "shop_id"]
    is_custom = F.col("type").eqNullSafe(_CUSTOM_SHOWCASE_TYPE)
    candidates = checkpoint(
        showcases.select(
            *shop_run_keys,
            F.when(is_custom, F.col("showcase_id"))
            .otherwise(_DEFAULT_SHOWCASE)
            .alias("showcase_id"),
            F.when(is_custom, F.col("title")).alias("title"),
            (~is_custom).alias("is_fallback"),
        ).distinct()
    )
    custom = candidates.filter(~F.col("is_fallback"))
    shops_with_custom = custom.select(*shop_run_keys).distinct()
    return custom.unionByName(
        candidates.filter("is_fallback").join(shops_with_custom, shop_run_keys, "anti")
    )


def is_last_page() -> Column:
    """Check whether a parsed shop page has an empty next link. A null link does not count."""
    return F.col("payload.links.next").eqNullSafe("")


def _is_page_in_range() -> Column:
    """Check that `page` is in 1..`last_page` + 1, to include the collector's one extra page."""
    return F.col("page").between(1, F.col("last_page").cast("long") + 1)


def extract_page_metadata(responses: DataFrame) -> DataFrame:
    """Return deduplicated pagination metadata for each page, without the listing payload.

    `page` is null if the response is invalid or its page number is below 1.
    """
    is_valid_page = F.col("reason").isNull() & (F.col("page") >= 1)
    return responses.select(
        *PAGINATION_KEYS,
        F.when(is_valid_page, F.col("page")).alias("page"),
        is_last_page().alias("is_last"),
        F.coalesce(F.array_size("payload.data"), F.lit(0)).alias("listings"),
    ).distinct()


def _with_last_page(df: DataFrame, page_metadata: DataFrame) -> DataFrame:
    last_pages = (
        page_metadata.filter("is_last")
        .groupBy(*PAGINATION_KEYS)
        .agg(F.min("page").alias("last_page"))
    )
    return skew_join(df, last_pages, PAGINATION_KEYS, "left")


def get_next_pages(showcases: DataFrame, page_metadata: DataFrame) -> DataFrame:
    """Return the pages to request next to complete pagination for the given showcases.

    A missing page is requested if it is page 1 or follows a fetched page, and is not past the last.
    """
    pages = checkpoint(page_metadata.dropna(subset="page"))
    showcase_keys = showcases.select(*PAGINATION_KEYS).dropna().distinct()
    next_pages = skew_join(pages, showcase_keys, PAGINATION_KEYS, "semi").select(
        *PAGINATION_KEYS, F.try_add("page", F.lit(1))
    )
    missing_pages = (
        showcase_keys.withColumn("page", F.lit(1))
        .union(next_pages)
        .join(pages, [*PAGINATION_KEYS, "page"], "anti")
    )
    is_needed = F.col("page") <= F.coalesce("last_page", "page")
    return _with_last_page(missing_pages, pages).filter(is_needed).drop("last_page")


def check_pagination(page_metadata: DataFrame) -> DataFrame:
    """Aggregate `extract_page_metadata` output into a `status` and counts per showcase and run.

    The status is `complete` if every page up to the first one marked as last is present. Otherwise
    it is `gap` or `no_last_page`, and no pages or listings are kept for the price book. Uses two
    aggregations instead of a window so that no task has to hold all pages of a showcase.
    """
    pages = checkpoint(page_metadata)
    page = F.col("page")
    last_page = F.col("last_page")
    page_counts = (
        _with_last_page(pages, pages)
        .groupBy(*PAGINATION_KEYS, "last_page")
        .agg(
            F.count("page").alias("pages_present"),
            F.count_if(page <= last_page).alias("pages_to_last"),
            F.count_if(_is_page_in_range()).alias("pages_kept"),
            F.sum(F.when(_is_page_in_range(), F.col("listings"))).alias(
                "listings_kept"
            ),
        )
    )
    is_complete = F.col("pages_to_last") == last_page
    status = (
        F.when(is_complete, "complete")
        .when(last_page.isNull(), "no_last_page")
        .otherwise("gap")
    )
    return page_counts.select(
        *PAGINATION_KEYS,
        status.alias("status"),
        "pages_present",
        "last_page",
        F.when(is_complete, F.col("pages_kept")).otherwise(0).alias("pages_kept"),
        F.when(is_complete, F.col("listings_kept")).otherwise(0).alias("listings_kept"),
    )


def split_by_pagination_status(pagination: DataFrame) -> Split:
    """Split `check_pagination` output into complete showcases (with `last_page`) and rejects."""
    is_complete = F.col("status") == "complete"
    return Split(
        good=pagination.filter(is_complete).select(*PAGINATION_KEYS, "last_page"),
        rejects=pagination.filter(~is_complete).withColumnRenamed("status", "reason"),
    )


def assemble_pages(
    responses: DataFrame, complete_showcases: DataFrame | None = None
) -> DataFrame:
    """Return pages 1 through `last_page` + 1 of each showcase whose pagination is complete.

    If given, `complete_showcases` (a subset of the good rows from `split_by_pagination_status`)
    restricts the result to those showcases and adds its columns to their pages.
    """
    if complete_showcases is None:
        responses = checkpoint(responses)
        complete_showcases = split_by_pagination_status(
            check_pagination(extract_page_metadata(responses))
        ).good
    return (
        lookup_join(responses, complete_showcases, PAGINATION_KEYS)
        .filter(_is_page_in_range())
        .drop("last_page")
    )


def decode_shop_pages(responses: DataFrame) -> DataFrame:
    """Explode shop pages into one row per listing, with its 1-based `position` on the page."""
    listings = filter_valid_responses(responses).select(
        "*", F.posexplode("payload.data").alias("index", "listing")
    )
    numbered = listings.select("*", (F.col("index") + 1).alias("position"), "listing.*")
    return numbered.drop("payload", "index", "listing")


def label_shop_listings(
    listings: DataFrame, showcases: DataFrame, shops: DataFrame
) -> DataFrame:
    """Filter listings to the selected showcases of tracked shops and add `category` and `source`.

    Also accepts showcase-level or page-level rows, of which there are far fewer.
    """
    tracked_showcases = skew_join(showcases, shops, ["shop_id"])
    labels = tracked_showcases.select(
        *PAGINATION_KEYS, F.col("title").alias("category"), "source"
    )
    return lookup_join(listings, labels, PAGINATION_KEYS)


def flatten_shop_listings(listings: DataFrame) -> DataFrame:
    """Flatten the nested price, campaign and stats fields into text columns with internal names."""
    field_paths = {
        "sale_price_text": "price.text_idr",
        "normal_price_text": "campaign.original_price_fmt",
        "discount_text": "campaign.discounted_percentage",
        "start_date": "campaign.start_date",
        "end_date": "campaign.end_date",
        "labels": "label_groups.title",
        "reviewCount": "stats.reviewCount",
        "rating": "stats.rating",
    }
    column_renames = {
        "product_id": "competitor_id",
        "name": "product",
        "product_url": "url",
    }
    flattened = listings.withColumns(
        {name: F.col(path) for name, path in field_paths.items()}
    )
    return flattened.drop(
        "price", "campaign", "label_groups", "stats"
    ).withColumnsRenamed(column_renames)


def fill_price_defaults(listings: DataFrame) -> DataFrame:
    """Default `normal_price` to the sale price and `discount` to 0 when there is no campaign.

    Values that are present but cannot be parsed stay null.
    """
    has_normal_price = F.trim(strip_currency("normal_price_text")) != ""
    normal_price = F.when(has_normal_price, F.col("normal_price")).otherwise(
        F.col("sale_price")
    )
    discount = F.when(F.col("discount_text") != "", number("discount_text")).otherwise(
        0
    )
    return listings.withColumns({"normal_price": normal_price, "discount": discount})


def add_sold_count(listings: DataFrame) -> DataFrame:
    """Add `sold`, parsed from the labels, or null if no label contains a plain count."""
    return listings.withColumn("sold", sold_count("labels"))


def add_promo_period(listings: DataFrame) -> DataFrame:
    """Add `promo`: the campaign start and end dates joined by ` _ `, each blank if null."""
    dates = (F.coalesce(name, F.lit("")) for name in ("start_date", "end_date"))
    return listings.withColumn("promo", F.concat_ws(" _ ", *dates))


def select_price_book_columns(
    listings: DataFrame,
    channel: str = DEFAULT_RULES.channel,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select `shop_id`, the price book columns and any `extra_columns`.

    Columns specific to other channels stay null.
    """
    enriched = listings.withColumns(
        {
            "competitor_skuid": F.col("competitor_id"),
            "web": F.lit(channel),
            "date": F.col("run_at"),
        }
    )
    extra_schema = dict(listings.select(*extra_columns).dtypes)
    return enforce_schema(enriched, {"shop_id": "string", **PRICE_BOOK, **extra_schema})
