"""Test cases for marketplace assortment and tracked shops' promotions and sales."""

from shelfwatch.sources.responses import CATEGORY_PAGE, FACETS, TREE
from tests.builders import at, body, page_body, shop_item
from tests.examples import Example, day


def _tree_response(day_num: int, **branches: list[tuple]) -> tuple:
    """Build a category tree response row. Each branch is a list of (id, name) leaves."""
    children = [
        {
            "name": name,
            "child": [
                {"id": leaf_id, "name": leaf_name} for leaf_id, leaf_name in leaves
            ],
        }
        for name, leaves in branches.items()
    ]
    return at(day_num), body(
        TREE, {"categories": [{"identifier": "dapur", "child": children}]}
    )


def _category_page_body(*listings: tuple) -> str:
    """Build a category page body from (listing_id, price, review_count, shop_id) tuples."""
    data = [
        {
            "id": listing_id,
            "priceInt": price,
            "countReview": review_count,
            "shop": {"id": shop_id},
        }
        | {"discountPercentage": 0}
        for listing_id, price, review_count, shop_id in listings
    ]
    return body(CATEGORY_PAGE, {"data": data})


def _facet_body(*brands: str | None) -> str:
    options = [{"name": name, "value": str(value)} for value, name in enumerate(brands)]
    return body(FACETS, {"filter": [{"title": "Merek", "options": options}]})


_ASSORTMENT_TABLES = {
    "tree_responses": [
        _tree_response(day_num, Masak=[(1, "Wajan"), (2, None)]) for day_num in (1, 8)
    ],
    "facet_responses": [
        (at(1), "1", _facet_body("Lama")),
        (at(8), "1", _facet_body("Kilau", "KILAU", "Baja", "Sari", None)),
        (at(8), "2", _facet_body("Kilau", "Rusak", "Hilang")),
    ],
    "category_responses": [
        (at(1), "1", "0", _category_page_body(("z", 7, 0, None))),
        *[
            (
                at(8),
                "1",
                "0",
                _category_page_body(
                    ("a", 100, 1, "s"), ("b", 300, 2, "s"), (None, 1, 99, "n")
                ),
            )
        ]
        * 2,
        (at(8), "1", "1", _category_page_body(("a", 200, 2, "s"))),
        (at(8), "1", "2", _category_page_body(("b", 300, 4, "s"))),
        (at(8), "1", "3", _category_page_body(("c", 500, 2, "t"))),
        (at(8), "1", "4", _category_page_body(("d", 900, 50, None))),
        (
            at(8),
            "2",
            "0",
            _category_page_body(("a", 50, 0, "u"), ("e", 10, "1rb+", "v")),
        ),
        (at(8), "2", "1", "{}"),
    ],
}

assortment_rollup = Example(
    _ASSORTMENT_TABLES,
    [
        (at(1), 0, None, None, None, 1, 1, 0, 7, 7.0),
        (at(1), 1, "dapur", None, None, 1, 1, 0, 7, 7.0),
        (at(1), 2, "dapur", "Masak", None, 1, 1, 0, 7, 7.0),
        (at(1), 3, "dapur", "Masak", "Wajan", 1, 1, 0, 7, 7.0),
        (at(8), 0, None, None, None, 4, 3, 3, 50, 400.0),
        (at(8), 1, "dapur", None, None, 4, 3, 3, 50, 400.0),
        (at(8), 2, "dapur", "Masak", None, 4, 3, 3, 50, 400.0),
        (at(8), 3, "dapur", "Masak", "Wajan", 4, 3, 2, 100, 400.0),
        (at(8), 3, "dapur", "Masak", None, 1, 1, 1, 50, 50.0),
    ],
)

brand_shares = Example(
    _ASSORTMENT_TABLES,
    [
        (at(1), "1", "lama", 1, 0, None, None, 1),
        (at(8), "1", "kilau", 2, 4, 0.4, 0.36, 1),
        (at(8), "1", "baja", 1, 4, 0.4, 0.36, 1),
        (at(8), "1", "sari", 1, 2, 0.2, 0.36, 3),
        (at(8), "2", "kilau", 1, 0, None, None, 1),
    ],
)

brand_gaps = Example(
    _ASSORTMENT_TABLES
    | {"own_products": [(1, "A", " SARI ", "SOURCE"), (2, "B", "baja", None)]},
    [("kilau", 2, 2, 2, 4, 50, False), ("baja", 1, 1, 1, 4, 300, True)],
)

category_page_retries = Example(
    _ASSORTMENT_TABLES,
    [(at(8), "2", "1", "no_data"), (at(8), "2", "2", "missing")],
    ("run_at", "category_id", "brand_value", "reason"),
)


def _priced_page_body(*listings: tuple) -> str:
    return _category_page_body(
        *((listing_id, price, 0, None) for listing_id, price in listings)
    )


assortment_changes = Example(
    {
        "category_responses": [
            (
                at(1),
                "c",
                "b",
                _priced_page_body(("same", 5), ("up", 5), ("gone", 5), ("worded", 5)),
            ),
            (at(8), "c", "b", ""),
            *[
                (
                    at(15),
                    "c",
                    "b",
                    _priced_page_body(
                        ("same", "5"), ("same", 9), ("up", 6), ("worded", "ask")
                    ),
                )
            ]
            * 2,
            (at(1), "c", "other", _priced_page_body()),
            (at(8), "c", "other", _priced_page_body(("new", None), (None, 1))),
        ]
    },
    [
        ("c", "b", at(15), "up", at(1), "repriced", 5, 6),
        ("c", "b", at(15), "gone", at(1), "removed", 5, None),
        ("c", "other", at(8), "new", at(1), "added", None, None),
    ],
)

category_tree_changes = Example(
    {
        "tree_responses": [
            _tree_response(
                1, A=[(1, None), (2, "Gone"), (3, "Panci"), (4, "Wajan"), (None, "x")]
            ),
            _tree_response(
                8, A=[(1, None), (3, "Pot"), (4, "wajan"), (4, "zebra")], B=[(3, None)]
            ),
            _tree_response(8, A=[(5, "New"), (1, None)]),
        ]
    },
    [
        (at(8), "2", "removed", "Gone", None),
        (at(8), "3", "moved", "Panci", "Pot"),
        (at(8), "4", "renamed", "Wajan", "wajan"),
        (at(8), "5", "added", None, "New"),
    ],
)


def _shop_page_response(
    day_num: int, *items: dict, hour: int = 1, shop: str = "s"
) -> tuple:
    return at(day_num, hour), shop, "shelf", 1, page_body(*items)


def _promo_item(
    listing_id: str | None, start_date: str | None, end_date: str | None
) -> dict:
    return shop_item(
        listing_id, campaign={"start_date": start_date, "end_date": end_date}
    )


promo_calendar = Example(
    {
        "shop_page_responses": [
            _shop_page_response(
                6,
                _promo_item("a", "2023-12-30 00:00:00", "2024-01-02 00:00:00"),
                _promo_item("a", "2024-01-02", "2024-01-02"),
                _promo_item("endless", "2024-01-30", ""),
                _promo_item("distant", "2024-01-31", "9999-12-31"),
                _promo_item("backwards", "2024-01-05", "2024-01-04"),
                _promo_item("impossible", "2024-01-05", "2024-02-30"),
                _promo_item("no start", None, "2024-01-09"),
                _promo_item(None, "2024-01-05", None),
            )
        ]
        * 2
    },
    [
        ("s", day(1), 1, 0, 0),
        ("s", day(2), 1, 1, 1),
        ("s", day(30), 1, 1, 0),
        ("s", day(31), 2, 1, 0),
    ],
)


def _discounted_item(
    listing_id: str | None, original_price: int, sale_price: int
) -> dict:
    return shop_item(
        listing_id,
        f"Rp{sale_price}",
        campaign={"original_price_fmt": f"Rp{original_price}"},
    )


inflated_discounts = Example(
    {
        "shop_page_responses": [
            _shop_page_response(
                6,
                *map(shop_item, ("fair", "inflated", None)),
                _discounted_item("ongoing", 1000, 900),
            ),
            _shop_page_response(
                12,
                _discounted_item("fair", 1050, 840),
                _discounted_item("inflated", 1051, 1040),
                _discounted_item("inflated", 1045, 1040),
                _discounted_item("inflated", 9000, 1041),
                *(
                    _discounted_item(listing_id, 1000, 800)
                    for listing_id in ("ongoing", "new", None)
                ),
            ),
        ]
    },
    [
        ("s", "fair", at(12), 1000, 1050, 840, 0.2, 0.16, False),
        ("s", "inflated", at(12), 1000, 1051, 1040, 11 / 1051, -0.04, True),
    ],
)


def _item_with_sold_labels(
    listing_id: str | None, *titles: str, discount: int = 0
) -> dict:
    labels = [{"title": title} for title in titles]
    return shop_item(
        listing_id, label_groups=labels, campaign={"discounted_percentage": discount}
    )


shop_sales_velocity = Example(
    {
        "shop_page_responses": [
            _shop_page_response(
                6,
                *(
                    _item_with_sold_labels(listing_id, "Terjual 100+")
                    for listing_id in ("a", "b", "c", "d", None)
                ),
            ),
            _shop_page_response(6, _item_with_sold_labels("d", "900 terjual"), hour=20),
            _shop_page_response(
                9,
                _item_with_sold_labels(
                    "a", "Cashback 5%", "2,5rb terjual", "9rb terjual"
                ),
                _item_with_sold_labels("b", "2500 terjual"),
                _item_with_sold_labels("b", "7 terjual"),
                _item_with_sold_labels("c", "40,9 terjual"),
                _item_with_sold_labels("d", "terjual"),
                _item_with_sold_labels(None, "900 terjual"),
            ),
        ]
    },
    [
        ("s", "a", 100, 2500, 3, 800.0, 1),
        ("s", "b", 100, 2500, 3, 800.0, 1),
        ("s", "c", 100, 40, 3, 0.0, 3),
    ],
)

promo_sales_lift = Example(
    {
        "shop_page_responses": [
            _shop_page_response(
                1,
                _item_with_sold_labels("a", "10 terjual", discount=5),
                _item_with_sold_labels("never", "1 terjual"),
            ),
            _shop_page_response(
                3,
                _item_with_sold_labels("a", "14 terjual"),
                _item_with_sold_labels("never", "99 terjual"),
            ),
            _shop_page_response(6, _item_with_sold_labels("a", "44 terjual")),
            _shop_page_response(
                6, _item_with_sold_labels("a", "20 terjual", discount=1), hour=9
            ),
            _shop_page_response(
                1, _item_with_sold_labels("b", "9 terjual"), shop="falling"
            ),
            _shop_page_response(
                2, _item_with_sold_labels("b", "5 terjual"), shop="falling"
            ),
            _shop_page_response(
                4, _item_with_sold_labels("b", "8 terjual", discount=10), shop="falling"
            ),
        ]
    },
    [("s", 1, 10.0, 2.0, 5.0), ("falling", 1, 1.5, 0.0, None)],
)
