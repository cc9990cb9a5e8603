"""Pipeline steps from showcases and shop pages to price book rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import shops
from shelfwatch.plans.price_book import flows
from shelfwatch.sources.responses import SHOP_PAGE, SHOWCASES, filter_valid_responses
from shelfwatch.sources.tables import Inputs

_LISTING_POSITION_KEY = (*shops.PAGINATION_KEYS, "page", "position")
_PRICE_TEXT_COLUMNS = ("sale_price_text", "normal_price_text", "discount_text")


def _read_shop_pages(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).responses(SHOP_PAGE)


def _read_flattened_listings(spark: SparkSession, folder: str) -> DataFrame:
    return shops.flatten_shop_listings(
        shops.decode_shop_pages(_read_shop_pages(spark, folder))
    )


def decode_showcases(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the showcases from each shop response, or one placeholder row if it has none."""
    return shops.decode_showcases(Inputs(spark, folder).responses(SHOWCASES))


def select_showcases(spark: SparkSession, folder: str) -> DataFrame:
    """Select the showcases to paginate, including those of untracked shops."""
    return shops.select_showcases(decode_showcases(spark, folder))


def assemble_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages retained from complete pagination sequences."""
    pages_df = shops.assemble_pages(_read_shop_pages(spark, folder))
    return filter_valid_responses(pages_df).select(*shops.PAGINATION_KEYS, "page")


def decode_shop_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract listings from all shop pages, including pages that `assemble_pages` drops."""
    listings_df = shops.decode_shop_pages(_read_shop_pages(spark, folder))
    return listings_df.select(
        *_LISTING_POSITION_KEY, "product_id", "name", "product_url"
    )


def label_shop_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings from tracked shops' selected showcases, with showcase title and shop name."""
    listings_df = decode_shop_pages(spark, folder)
    showcases_df = select_showcases(spark, folder)
    return shops.label_shop_listings(
        listings_df, showcases_df, Inputs(spark, folder).shops
    )


def flatten_shop_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each shop listing's price and campaign fields into string columns."""
    return _read_flattened_listings(spark, folder).select(
        *_LISTING_POSITION_KEY,
        "competitor_id",
        "product",
        "url",
        *_PRICE_TEXT_COLUMNS,
        "start_date",
        "end_date"
    )


def fill_price_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop listing's normal price and discount alongside their raw strings."""
    prices_df = flows.extract_listing_prices(_read_shop_pages(spark, folder))
    return prices_df.select(
        *_LISTING_POSITION_KEY, *_PRICE_TEXT_COLUMNS, "normal_price", "discount"
    )


def add_sold_count(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the sold count from each shop listing's labels."""
    return shops.add_sold_count(_read_flattened_listings(spark, folder)).select(
        *_LISTING_POSITION_KEY, "sold"
    )


def add_promo_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the promotion period of each shop listing."""
    return shops.add_promo_period(_read_flattened_listings(spark, folder)).select(
        *_LISTING_POSITION_KEY, "promo"
    )


def price_book_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracked shops' listings in the price book schema, before validation and merging."""
    prices_df = flows.extract_listing_prices(_read_shop_pages(spark, folder))
    showcases_df = select_showcases(spark, folder)
    labelled_df = shops.label_shop_listings(
        prices_df, showcases_df, Inputs(spark, folder).shops
    )
    return shops.select_price_book_columns(labelled_df)
