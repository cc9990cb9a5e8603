"""Input and output table schemas, declared as mappings of column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _build_response_schema(**request_keys: str) -> Schema:
    return {"run_at": "timestamp", **request_keys, "body": "string"}


MONEY = "decimal(18,2)"

INPUT_TABLES: dict[str, Schema] = {
    "own_products": {
        "product_id": "bigint",
        "product_name": "string",
        "brand_name": "string",
        "source_status": "string",
        "l1_category_name": "string",
    },
    "product_priorities": {
        "product_id": "bigint",
        "month_year": "date",
        "pareto_tag": "string",
    },
    "product_costs": {"product_id": "bigint", "date_key": "date", "cogs": MONEY},
    "tracked_shops": {"shop_id": "string", "source": "string"},
    "listing_history": {
        "listing_id": "string",
        "product_id": "bigint",
        "keyword": "string",
        "search_type": "string",
        "scraped_at": "timestamp",
        "listing_name": "string",
        "price": "string",
        "original_price": "string",
        "count_review": "string",
        "rating_average": "string",
        "category_name": "string",
        "url": "string",
        "shop_id": "string",
        "shop": "struct<name: string, city: string, is_official: boolean>",
        "same_product": "boolean",
    },
    "search_responses": _build_response_schema(product_id="bigint", keyword="string"),
    "detail_responses": _build_response_schema(url="string"),
    "tree_responses": _build_response_schema(),
    "facet_responses": _build_response_schema(category_id="string"),
    "category_responses": _build_response_schema(
        category_id="string", brand_value="string"
    ),
    "showcase_responses": _build_response_schema(shop_id="string"),
    "shop_page_responses": _build_response_schema(
        shop_id="string", showcase_id="string", page="int"
    ),
}

DAILY_HISTORY = {**INPUT_TABLES["listing_history"], "scrape_date": "date"}

# The history schema extended with all search result fields. Added columns are null in older rows.
SEARCH_LISTINGS = {
    **INPUT_TABLES["listing_history"],
    "shop_url": "string",
    "shop_has_power_badge": "boolean",
    "ads": "string",
    "badges": "string",
    "category": "string",
    "category_breadcrumb": "string",
    "category_id": "string",
    "custom_video_url": "string",
    "discount_percentage": "string",
    "ga_key": "string",
    "image_url": "string",
    "label_groups": "string",
    "price_range": "string",
    "rating": "string",
    "wishlist": "string",
    "source_engine": "string",
    "type_name": "string",
    "scrape_date": "date",
}

CANDIDATES = {
    "product_id": "bigint",
    "comp_name": "string",
    "keyword": "string",
    "similarity": "int",
    "comp_price": "bigint",
    "cogs": MONEY,
    "url": "string",
    "city": "string",
    "brand_name": "string",
    "pack_count": "bigint",
    "size_match": "string",
    "perc_cheaper": "double",
    "pareto_tag": "string",
    "scrape_date": "date",
}

SEARCH_REQUESTS = {"product_id": "bigint", "keyword": "string"}

DETAIL_REQUESTS = {
    "url": "string",
    "shop_domain": "string",
    "product_key": "string",
    "ext_param": "string",
    "candidates": "bigint",
}

STOCK_OFFERS = {
    "name": "string",
    "price": "bigint",
    "stock": "string",
    "product_id": "bigint",
    "city": "string",
    "pareto_tag": "string",
    "cogs": MONEY,
    "url": "string",
    "scraped_at": "timestamp",
}

DAILY_STOCK_OFFERS = {**STOCK_OFFERS, "scrape_date": "date"}

PRICE_REPORT = {
    **STOCK_OFFERS,
    "product_name": "string",
    "perc_cheaper": "double",
    "similarity": "int",
}

CATEGORY_LISTINGS = {
    "scraped_at": "timestamp",
    "category_id": "string",
    "main_category": "string",
    "sub_category": "string",
    "child_category": "string",
    "brand": "string",
    "listing_id": "string",
    "name": "string",
    "url": "string",
    "price": "string",
    "price_int": "bigint",
    "count_review": "bigint",
    "discount_percentage": "bigint",
    "shop_id": "string",
    "shop_location": "string",
    "shop": """struct<id: string, url: string, name: string, goldmerchant: boolean,
        official: boolean, reputation: string, clover: string, location: string>""",
    "image_url": "string",
    "image_url_large": "string",
    "listed_category_id": "string",
    "ga_key": "string",
    "preorder": "string",
    "original_price": "string",
    "rating": "string",
    "wishlist": "string",
    "labels": "string",
    "badges": "string",
    "label_groups": "string",
    "type_name": "string",
    "scrape_date": "date",
}

# Shared with other channels' price books, hence the mixed naming styles and unpopulated columns.
PRICE_BOOK = {
    "competitor_id": "string",
    "competitor_skuid": "string",
    "product": "string",
    "category": "string",
    "unit": "string",
    "normal_price": "bigint",
    "sale_price": "bigint",
    "unitPrice": "string",
    "promo": "string",
    "discount": "bigint",
    "quantity": "string",
    "samedayQuantity": "string",
    "sold": "bigint",
    "stockType": "string",
    "out_of_stock": "string",
    "web": "string",
    "source": "string",
    "reviewCount": "bigint",
    "rating": "double",
    "date": "timestamp",
    "own_product_id": "bigint",
    "url": "string",
}

REJECTS = {
    "reason": "string",
    "record": "string",
    "stage": "string",
    "load_id": "string",
}

RUN_LOG = {
    "run_id": "string",
    "attempt": "string",
    "stage": "string",
    "status": "string",
    "row_count": "bigint",
    "detail": "string",
    "run_at": "timestamp",
    "shop_id": "string",
    "logged_at": "timestamp",
    "log_date": "date",
}
