"""Extract offers, with price and stock, from the detail pages of shortlisted listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import number
from shelfwatch.operators.batches import Split, split_rejects, add_run_timestamp
from shelfwatch.operators.skew import skew_join
from shelfwatch.rules import DEFAULT_RULES
from shelfwatch.sources.responses import filter_valid_responses

# Names of the two detail page components that contain offers.
_VARIANT_COMPONENT = "new_variant_options"
_BASE_COMPONENT = "product_content"


def validate_detail_urls(shortlist: DataFrame) -> Split:
    """Reject candidates whose URL does not end in `<shop>/<product>?<parameters>`."""
    url = F.col("url")
    return split_rejects(
        shortlist,
        {
            "missing_url": url.isNull(),
            "url_without_shop": ~url.contains("/"),
            "url_without_parameters": ~F.substring_index(url, "/", -1).contains("?"),
        },
    )


def build_detail_requests(shortlist: DataFrame) -> Split:
    """Build one detail request per distinct URL, with the number of candidates that share it."""
    accepted, rejects = validate_detail_urls(shortlist)
    last_segment = F.substring_index("url", "/", -1)
    requests = (
        accepted.groupBy("url")
        .count()
        .select(
            "url",
            F.split_part("url", F.lit("/"), F.lit(-2)).alias("shop_domain"),
            F.split_part(last_segment, F.lit("?"), F.lit(1)).alias("product_key"),
            F.split_part(last_segment, F.lit("?"), F.lit(2)).alias("ext_param"),
            F.col("count").alias("candidates"),
        )
    )
    return Split(requests, rejects)


def _offer_struct(kind: str, name: Column, price: Column, stock: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("offer_kind"),
        name.alias("name"),
        number(price).alias("price"),
        stock.alias("stock"),
        price.alias("price_text"),
    )


def _extract_component_entries(components: Column, name: str) -> Column:
    matching_components = F.filter(
        components, lambda component: component["name"] == name
    )
    return F.flatten(F.array_compact(matching_components["data"]))


def _variant_offer_array(components: Column) -> Column:
    variant_groups = _extract_component_entries(components, _VARIANT_COMPONENT)[
        "children"
    ]
    variants = F.flatten(
        F.filter(variant_groups, lambda group: F.array_size(group) > 1)
    )
    return F.transform(
        variants,
        lambda variant: _offer_struct(
            "variant",
            variant["productName"],
            variant["price"],
            variant["stock"]["stock"],
        ),
    )


def _base_offer_array(components: Column) -> Column:
    return F.transform(
        _extract_component_entries(components, _BASE_COMPONENT),
        lambda entry: _offer_struct(
            "base", entry["name"], entry["price"]["value"], entry["stock"]["value"]
        ),
    )


def offer_array() -> Column:
    """Return a parsed detail response's variant offers, falling back to its base product."""
    components = F.col("payload.components")
    return F.coalesce(
        F.nullif(_variant_offer_array(components), F.array()),
        _base_offer_array(components),
        F.array(),
    )


def decode_product_details(responses: DataFrame) -> DataFrame:
    """Explode each detail page into one row per `component`."""
    component = F.explode("payload.components").alias("component")
    return filter_valid_responses(responses).select("run_at", "url", component)


def extract_variant_offers(components: DataFrame) -> DataFrame:
    """Return one offer per variant for products with multiple variants."""
    return components.select(
        "run_at", "url", F.inline(_variant_offer_array(F.array("component")))
    )


def extract_base_offers(components: DataFrame) -> DataFrame:
    """Return one offer per product from the page's main product component."""
    return components.select(
        "run_at", "url", F.inline(_base_offer_array(F.array("component")))
    )


def extract_offers_with_fallback(responses: DataFrame) -> DataFrame:
    """Explode each response's `offer_array` into one row per offer, with a 1-based `position`."""
    indexed_offer = F.posexplode(offer_array()).alias("index", "offer")
    offers = filter_valid_responses(responses).select("run_at", "url", indexed_offer)
    return offers.select(
        "run_at", "url", (F.col("index") + 1).alias("position"), "offer.*"
    )


def join_offers(shortlist: DataFrame, offers: DataFrame) -> DataFrame:
    """Enrich each offer with the product, city, tag and cost of every distinct matching candidate.

    An offer matches candidates with the same URL that were scraped on the date of its run.
    """
    candidate_cols = ("url", "scrape_date", "product_id", "city", "pareto_tag", "cogs")
    candidates = shortlist.select(*candidate_cols).distinct()
    return skew_join(candidates, add_run_timestamp(offers), ["url", "scrape_date"])


def filter_in_stock(
    offers: DataFrame, threshold: int = DEFAULT_RULES.ample_stock
) -> DataFrame:
    """Keep offers with more than `threshold` units; non-numeric stock counts as out of stock."""
    return offers.filter(number("stock") > threshold)
