"""Flatten parsed search responses into listing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.sources.responses import (
    SEARCH_FIELDS,
    SUGGESTED_FIELDS,
    filter_valid_responses,
)

# The two values of `search_type`; the second is followed by the marketplace's suggested keyword.
SEARCH_TYPE_FOUND = "found"
SEARCH_TYPE_SUGGESTED_PREFIX = "not found using new keyword: "

_REQUEST_KEYS = ("run_at", "product_id", "keyword")


def _result_list_struct(search_type: Column, results: Column) -> Column:
    return F.struct(search_type.alias("search_type"), results.alias("results"))


def _direct_result_lists() -> Column:
    return F.array(
        _result_list_struct(F.lit(SEARCH_TYPE_FOUND), F.col("payload.products"))
    )


def _suggested_result_lists(fields: Sequence[str]) -> Column:
    """Build a result list per suggestion; `fields` not in `SUGGESTED_FIELDS` are null."""

    def align_schema(result: Column) -> Column:
        null_string = F.lit(None).cast("string")
        values = (
            result[name] if name in SUGGESTED_FIELDS else null_string for name in fields
        )
        return F.struct(*(value.alias(name) for value, name in zip(values, fields)))

    def build_result_list(suggestion: Column) -> Column:
        search_type = F.concat_ws(
            "", F.lit(SEARCH_TYPE_SUGGESTED_PREFIX), suggestion["keyword"]
        )
        return _result_list_struct(
            search_type, F.transform(suggestion["product"], align_schema)
        )

    return F.transform("payload.related.otherRelated", build_result_list)


def _get_parsed_fields(responses: DataFrame) -> list[str]:
    payload_schema: StructType = responses.schema["payload"].dataType
    return payload_schema["products"].dataType.elementType.names


def _explode_results(responses: DataFrame, result_lists: Column) -> DataFrame:
    exploded = filter_valid_responses(responses).select(
        *_REQUEST_KEYS, F.inline(result_lists)
    )
    return exploded.select(*_REQUEST_KEYS, "search_type", F.inline("results"))


def has_direct_results() -> Column:
    """Return whether a parsed search response has results for the original keyword."""
    return F.array_size("payload.products") > 0


def has_suggested_results() -> Column:
    """Return whether a parsed search response has results for a marketplace-suggested keyword."""
    suggestions_col = "payload.related.otherRelated"
    return F.exists(
        suggestions_col, lambda suggestion: F.array_size(suggestion["product"]) > 0
    )


def decode_search_results(responses: DataFrame) -> DataFrame:
    """Return one row per direct result, keeping the marketplace's field names."""
    return _explode_results(responses, _direct_result_lists())


def decode_related_results(responses: DataFrame) -> DataFrame:
    """Return one row per suggested result, keeping the marketplace's field names."""
    fields = [
        name for name in _get_parsed_fields(responses) if name in SUGGESTED_FIELDS
    ]
    return _explode_results(responses, _suggested_result_lists(fields))


def conform_listings(results: DataFrame) -> DataFrame:
    """Conform direct and suggested results to the listing history schema.

    Missing fields are filled with nulls. For suggested results, only the shop's city and badges
    are kept.
    """
    missing_fields = [
        name for name in SEARCH_FIELDS if name not in results.columns and name != "shop"
    ]
    columns = dict.fromkeys(missing_fields, F.lit(None).cast("string"))
    if "shop" in results.columns:
        shop = F.col("shop")
        direct_shop = F.when(F.col("search_type") == SEARCH_TYPE_FOUND, shop)
        shop_summary = F.struct(
            direct_shop["name"].alias("name"),
            shop["city"].alias("city"),
            shop["isOfficial"].alias("is_official"),
        )
        columns |= {
            "shop_id": direct_shop["shopId"],
            "shop_url": direct_shop["url"],
            "shop_has_power_badge": shop["isPowerBadge"],
            "shop": F.when(shop.isNotNull(), shop_summary),
        }
    return results.withColumns(columns).withColumnsRenamed(SEARCH_FIELDS)


def search_with_fallback(responses: DataFrame) -> DataFrame:
    """Return each response's direct results or, if it has none, its suggested ones; never both.

    The fallback is evaluated per row, so it needs neither a second scan nor a shuffle.
    """
    suggested = _suggested_result_lists(_get_parsed_fields(responses))
    result_lists = F.when(has_direct_results(), _direct_result_lists()).otherwise(
        suggested
    )
    return conform_listings(_explode_results(responses, result_lists))
