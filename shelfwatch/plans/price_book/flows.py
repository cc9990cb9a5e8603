"""Transformations for the price book job, composed from operators. Writes no tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import batches, pricing, shops
from shelfwatch.operators.batches import Split
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.storage import checkpoint

# A listing is loaded into the price book only if all of these columns parse as numbers.
_REQUIRED_NUMERIC_COLUMNS = ("sale_price", "normal_price", "discount")


def get_selected_showcases(responses: DataFrame) -> DataFrame:
    """Return the showcases to paginate, given parsed showcase responses."""
    return shops.select_showcases(shops.decode_showcases(responses))


def extract_listing_prices(pages: DataFrame) -> DataFrame:
    """Extract listings from parsed shop pages, with prices, discount, promotion and sold count."""
    listings = shops.flatten_shop_listings(shops.decode_shop_pages(pages))
    priced = pricing.parse_prices(
        listings, {"sale_price": "sale_price_text", "normal_price": "normal_price_text"}
    )
    return shops.add_promo_period(
        shops.add_sold_count(shops.fill_price_defaults(priced))
    )


def tracked_prices(
    pages: DataFrame, showcases: DataFrame, tracked_shops: DataFrame
) -> Split:
    """Return labelled listing prices for tracked shops, rejecting incompletely paginated showcases.

    `pages` is read twice and may contain duplicates. Showcases are validated and labelled first,
    so the listings themselves pass through a single join.
    """
    pagination = checkpoint(shops.check_pagination(shops.extract_page_metadata(pages)))
    complete, incomplete = shops.split_by_pagination_status(pagination)
    tracked_showcases = shops.label_shop_listings(
        complete, get_selected_showcases(showcases), tracked_shops
    )
    return Split(
        extract_listing_prices(shops.assemble_pages(pages, tracked_showcases)),
        incomplete,
    )


def validate_prices(prices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate `tracked_prices` output and return deduplicated price book rows with `shop_id`.

    Invalid rows carry a `reject` struct with all their input columns and the rejection reason.
    Use `split_valid_prices` to separate them.
    """
    reasons = (
        F.when(F.isnull(name), f"unreadable_{name}")
        for name in _REQUIRED_NUMERIC_COLUMNS
    )
    validated = prices.withColumn("reason", F.coalesce(*reasons))
    validated = validated.withColumn(
        "reject", F.when(F.isnotnull("reason"), F.struct(*validated.columns))
    )
    return batches.dedupe_batch(
        shops.select_price_book_columns(validated, rules.channel, ["reject"])
    )


def split_valid_prices(validated: DataFrame) -> Split:
    """Split `validate_prices` output into valid rows and rejects."""
    is_rejected = F.isnotnull("reject")
    rejects = validated.filter(is_rejected).select("reject.*")
    return Split(validated.filter(~is_rejected).drop("reject"), rejects)


def price_book(prices: DataFrame, rules: Rules = DEFAULT_RULES) -> Split:
    """Split `tracked_prices` output into distinct price book rows (with `shop_id`) and rejects."""
    return split_valid_prices(validate_prices(prices, rules))


def get_expected_shop_runs(
    showcase_responses: DataFrame, tracked_shops: DataFrame
) -> DataFrame:
    """Return one row per tracked shop and run, with the shop's `stage` name for the run log.

    All tracked shops share one timestamp per run, so a load has only a few to collect.
    """
    runs = showcase_responses.agg(F.collect_set("run_at")).scalar()
    return tracked_shops.withColumn("runs", runs).select(
        F.explode("runs").alias("run_at"), "shop_id", F.col("source").alias("stage")
    )


def build_shop_outcome_events(
    expected: DataFrame, responses: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build the final log event for each expected shop run, with its row count or error reason."""
    join_keys = ["run_at", "shop_id"]
    statuses = responses.select(
        *join_keys, F.coalesce("reason", F.lit("usable")).alias("answer")
    )
    joined = expected.join(statuses, join_keys, "left").join(
        prices.groupBy(*join_keys).count(), join_keys, "left"
    )
    is_finished = F.col("answer") == "usable"
    row_count = F.when(is_finished, F.coalesce("count", F.lit(0)))
    error_detail = F.concat(
        F.lit("showcase response: "), F.coalesce("answer", F.lit("missing"))
    )
    return joined.select(
        *join_keys,
        "stage",
        F.when(is_finished, "finish").otherwise("error").alias("status"),
        row_count.alias("row_count"),
        F.coalesce(row_count.cast("string"), error_detail).alias("detail"),
    )
