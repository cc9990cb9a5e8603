"""Schemas, parsing and validation for the marketplace's seven JSON response types."""

import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from shelfwatch.operators.batches import with_computed
from shelfwatch.sources.schemas import CATEGORY_LISTINGS, INPUT_TABLES


@dataclass(frozen=True)
class ResponseFormat:
    """The landing table, payload path and payload schema of a response type.

    Scalars are declared as strings because the marketplace sends both quoted and unquoted numbers.
    """

    table: str
    root: str
    payload: str

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a request within a run."""
        return [
            name for name in INPUT_TABLES[self.table] if name not in ("run_at", "body")
        ]

    def shallow(self) -> "ResponseFormat":
        """Return this format with a minimal payload schema, for validation only."""
        return ResponseFormat(self.table, self.root, "struct<__typename: string>")


# Maps search result fields to output column names.
SEARCH_FIELDS = {
    "id": "listing_id",
    "name": "listing_name",
    "ads": "ads",
    "badges": "badges",
    "category": "category",
    "categoryBreadcrumb": "category_breadcrumb",
    "categoryId": "category_id",
    "categoryName": "category_name",
    "countReview": "count_review",
    "customVideoURL": "custom_video_url",
    "discountPercentage": "discount_percentage",
    "gaKey": "ga_key",
    "imageUrl": "image_url",
    "labelGroups": "label_groups",
    "originalPrice": "original_price",
    "price": "price",
    "priceRange": "price_range",
    "rating": "rating",
    "ratingAverage": "rating_average",
    "shop": "shop",
    "url": "url",
    "wishlist": "wishlist",
    "sourceEngine": "source_engine",
    "__typename": "type_name",
}

# The subset of search fields read from suggested results.
SUGGESTED_FIELDS = (
    "id",
    "name",
    "badges",
    "countReview",
    "labelGroups",
    "price",
    "ratingAverage",
    "shop",
    "url",
    "__typename",
)

# Maps category page listing fields to output column names.
CATEGORY_FIELDS = {
    "id": "listing_id",
    "url": "url",
    "imageUrl": "image_url",
    "imageUrlLarge": "image_url_large",
    "catId": "listed_category_id",
    "gaKey": "ga_key",
    "countReview": "count_review",
    "discountPercentage": "discount_percentage",
    "preorder": "preorder",
    "name": "name",
    "price": "price",
    "priceInt": "price_int",
    "original_price": "original_price",
    "rating": "rating",
    "wishlist": "wishlist",
    "labels": "labels",
    "badges": "badges",
    "shop": "shop",
    "labelGroups": "label_groups",
    "__typename": "type_name",
}

_SEARCH_SHOP_SCHEMA = """struct<shopId: string, name: string, url: string, city: string,
    isOfficial: boolean, isPowerBadge: boolean>"""


def _build_listings_schema(fields: Iterable[str], shop_schema: str) -> str:
    field_ddls = (
        f"{name}: {shop_schema if name == 'shop' else 'string'}" for name in fields
    )
    return f"array<struct<{', '.join(field_ddls)}>>"


def _get_source_fields(
    columns: Collection[str], field_mapping: Mapping[str, str]
) -> list[str]:
    return [
        field
        for field, column in field_mapping.items()
        if column in columns or field == "id"
    ]


def search_format(columns: Collection[str]) -> ResponseFormat:
    """Build a search format pruned to the listing ID and `columns`, for faster parsing."""
    direct_fields = _get_source_fields(columns, SEARCH_FIELDS)
    suggested_fields = [field for field in direct_fields if field in SUGGESTED_FIELDS]
    return ResponseFormat(
        "search_responses",
        "data.ace_search_product_v4.data",
        f"""struct<products: {_build_listings_schema(direct_fields, _SEARCH_SHOP_SCHEMA)},
            related: struct<otherRelated: array<struct<keyword: string,
                product: {_build_listings_schema(suggested_fields, _SEARCH_SHOP_SCHEMA)}>>>>""",
    )


def category_page_format(columns: Collection[str]) -> ResponseFormat:
    """Build a category page format pruned to the listing ID and `columns`, for faster parsing."""
    listings_schema = _build_listings_schema(
        _get_source_fields(columns, CATEGORY_FIELDS), CATEGORY_LISTINGS["shop"]
    )
    payload_schema = f"struct<data: {listings_schema}>"
    return ResponseFormat("category_responses", "data.CategoryProducts", payload_schema)


SEARCH = search_format(SEARCH_FIELDS.values())

DETAIL = ResponseFormat(
    "detail_responses",
    "data.pdpGetLayout",
    """struct<components: array<struct<name: string, data: array<struct<
        name: string, price: struct<value: string>, stock: struct<value: string>,
        children: array<struct<
            productName: string, price: string, stock: struct<stock: string>>>>>>>>""",
)

TREE = ResponseFormat(
    "tree_responses",
    "data.CategoryAllList",
    """struct<categories: array<struct<identifier: string,
        child: array<struct<name: string,
            child: array<struct<id: string, name: string, url: string>>>>>>>""",
)

FACETS = ResponseFormat(
    "facet_responses",
    "data.dynamicAttribute.data",
    """struct<filter: array<struct<title: string,
        options: array<struct<name: string, value: string>>>>>""",
)

CATEGORY_PAGE = category_page_format(CATEGORY_FIELDS.values())

SHOWCASES = ResponseFormat(
    "showcase_responses",
    "data.shopShowcasesByShopID",
    "struct<result: array<struct<id: string, title: string, type: int>>>",
)

SHOP_PAGE = ResponseFormat(
    "shop_page_responses",
    "data.GetShopProduct",
    """struct<links: struct<next: string>, data: array<struct<
        name: string, product_url: string, product_id: string, price: struct<text_idr: string>,
        campaign: struct<discounted_percentage: string, original_price_fmt: string,
            start_date: string, end_date: string>,
        label_groups: array<struct<title: string>>,
        stats: struct<reviewCount: string, rating: string>>>>""",
)

FORMATS = (SEARCH, DETAIL, TREE, FACETS, CATEGORY_PAGE, SHOWCASES, SHOP_PAGE)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Matches an unquoted field value that is -0 or has a fraction or exponent. A match must start at
# the closing quote of a field name, so digits inside string values never match.
_UNQUOTED_DECIMAL_PATTERN = r'"(?<=\w")\s*+:\s*+(?=-0|-?\d++[.eE])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_NEGATIVE_ZERO_PATTERN = r"-0(?<=[:\s]-0)"
# Matches unquoted decimal ratings, except the standard form (e.g. 4.5), which Spark preserves.
_NONSTANDARD_RATING_PATTERN = r'"rating\w*+"\s*+:\s*+(?!\d\.\d[^\deE])-?\d++[.eE]'

# The envelope's end sentinel has a random name so that no response body can collide with it.
_END_SENTINEL = f"closed_{uuid.uuid4().hex}"


def _parse_with_envelope(body: Column, body_schema: str) -> Column:
    """Parse a body inside an envelope whose end sentinel detects text after the JSON value."""
    envelope = F.concat(
        F.lit('{"values":['), body, F.lit(f'],"{_END_SENTINEL}":true}}')
    )
    schema = f"values array<{body_schema}>, {_END_SENTINEL} boolean, damage string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _may_contain_decimal(path: str, data_type: DataType) -> str:
    """Build a SQL predicate for any string under `path` that starts like a number and has a dot.

    Ratings are skipped because they are routinely decimals; `_NONSTANDARD_RATING_PATTERN` checks
    their format instead.
    """
    if isinstance(data_type, ArrayType):
        return f"exists({path}, item -> {_may_contain_decimal('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = (field for field in data_type if not field.name.startswith("rating"))
        return " OR ".join(
            _may_contain_decimal(f"{path}.{f.name}", f.dataType) for f in fields
        )
    if isinstance(data_type, StringType):
        return f"({path} < ':' AND contains({path}, '.'))"
    return "false"


def _is_single_json_object(enclosed: Column) -> Column:
    is_fully_parsed = enclosed[_END_SENTINEL].isNotNull() & enclosed["damage"].isNull()
    values = enclosed["values"]
    return is_fully_parsed & F.get(values, 0).isNotNull() & (F.array_size(values) == 1)


def _get_reject_reason(body: Column, enclosed: Column, payload: Column) -> Column:
    """Return the reject reason, or null if valid. Only bodies that fail to parse are rechecked."""
    is_well_formed = F.exists(
        F.array(_parse_with_envelope(body, "struct<errors: string>")),
        _is_single_json_object,
    )
    errors = F.from_json(body, "errors array<string>")["errors"]
    return (
        F.when(_is_single_json_object(enclosed) & payload.isNotNull(), None)
        .when(body.isNull() | body.rlike(r"^[ \t\r\n]*\z"), "empty")
        .when(~is_well_formed, "malformed")
        .when(payload.isNotNull(), None)
        .when(F.array_size(errors) > 0, "service_error")
        .otherwise("no_data")
    )


def parse_responses(
    responses_df: DataFrame, response_format: ResponseFormat
) -> DataFrame:
    """Parse and validate the raw response bodies in a batch or streaming DataFrame.

    A body is valid if it is a single well-formed JSON object with an object at the format's root.
    Valid rows get a `payload`; invalid rows keep their `body` and get a reject `reason`.
    """
    body_schema = response_format.payload
    for name in reversed(response_format.root.split(".")):
        body_schema = f"struct<{name}: {body_schema}>"
    body, root = F.col("body"), response_format.root
    parsed = with_computed(
        responses_df, enclosed=_parse_with_envelope(body, body_schema)
    )
    payload_sql = f"get(enclosed.values, 0).{root}"
    # Spark reformats an unquoted 12500000.0 as "1.25E7". Reparse the few bodies that may be
    # affected with those numbers quoted, to preserve their original text.
    reparsed = _parse_with_envelope(
        F.regexp_replace(body, _UNQUOTED_DECIMAL_PATTERN, '":"$1"'), body_schema
    )
    reparsed_payload = reduce(getitem, root.split("."), F.get(reparsed["values"], 0))
    needs_reparse = F.expr(
        _may_contain_decimal(payload_sql, StructType.fromDDL(response_format.payload))
    )
    needs_reparse |= body.contains("-0") & body.rlike(_NEGATIVE_ZERO_PATTERN)
    if "rating" in response_format.payload:
        needs_reparse |= body.rlike(_NONSTANDARD_RATING_PATTERN)
    validated_df = with_computed(
        parsed,
        reason=_get_reject_reason(body, F.col("enclosed"), F.expr(payload_sql)),
        payload=F.when(needs_reparse, reparsed_payload).otherwise(F.expr(payload_sql)),
    )
    is_valid = F.col("reason").isNull()
    return validated_df.select(
        "run_at",
        *(response_format.keys or [F.sha2(body, 256).alias("body_digest")]),
        F.when(is_valid, F.col("payload")).alias("payload"),
        "reason",
        F.when(~is_valid, body).alias("body"),
    )


def deduplicate_responses(parsed: DataFrame) -> DataFrame:
    """Deduplicate responses that landed more than once. Only parsed fields are shuffled."""
    return parsed.dropDuplicates(parsed.drop("payload", "reason", "body").columns)


def filter_valid_responses(parsed: DataFrame) -> DataFrame:
    """Return the request columns and `payload` of valid responses."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "body", "body_digest")


def unusable(parsed: DataFrame) -> DataFrame:
    """Return the request columns, `reason` and `body` of invalid responses that need a retry."""
    return parsed.filter(F.col("reason").isNotNull()).drop("payload", "body_digest")
