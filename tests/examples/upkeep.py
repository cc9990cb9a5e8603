"""Test cases for audits and tables derived from listing history. Invalid responses are synthetic."""

from shelfwatch.sources.responses import CATEGORY_PAGE
from tests.builders import at, body, page_body, search_body, shop_item
from tests.examples import Example, cost, day, history_row

response_quarantine = Example(
    {
        "search_responses": [(at(1), 7, "teh", None)] * 2
        + [(at(1), 8, "teh", search_body([]))],
        "detail_responses": [(at(1), "u", " \n")],
        "tree_responses": [(at(1), "<é>"), (at(1), "<é>"), (at(1), "[]")],
        "facet_responses": [(at(1), "c", '{"errors":[1]}')],
        "category_responses": [(at(1), "c", "b", '{"errors":[]}')],
        "showcase_responses": [(at(1), "s", '{"data":{')],
        "shop_page_responses": [(at(1), "s", "etalase", 2, '{"data":null}')],
    },
    [
        ("search_responses", at(1), "7|teh", "empty", 0, 2),
        ("detail_responses", at(1), "u", "empty", 2, 1),
        ("tree_responses", at(1), "", "malformed", 4, 2),
        ("tree_responses", at(1), "", "malformed", 2, 1),
        ("facet_responses", at(1), "c", "service_error", 14, 1),
        ("category_responses", at(1), "c|b", "no_data", 13, 1),
        ("showcase_responses", at(1), "s", "malformed", 9, 1),
        ("shop_page_responses", at(1), "s|etalase|2", "no_data", 13, 1),
    ],
)

reference_data_audit = Example(
    {
        "own_products": [
            *[(1, None, None, "SOURCE", "Teh")] * 2,
            (2, "Kopi", None, "SOURCE", "Kopi"),
            (2, "kopi", None, "SOURCE", "Kopi"),
        ],
        "product_priorities": [
            (1, day(1), "A"),
            (1, day(1), None),
            *[(9, day(2), "A")] * 3,
        ],
        "product_costs": [
            cost("0.01"),
            cost(0),
            cost(-1, on=14),
            cost(None, product_id=9),
        ],
    },
    [
        ("own_products", 4, 1, 1, 0, 2),
        ("product_priorities", 5, 2, 1, 3, 4),
        ("product_costs", 4, 0, 1, 1, 3),
    ],
)

response_field_drift = Example(
    {
        "search_responses": [
            *[(at(13), 1, "a", search_body([{"id": 1}, {"id": 1}, {"id": "null"}, {}]))]
            * 2,
            (
                at(14),
                1,
                "a",
                search_body([{"id": None, "ID": True}, {"id": 1.5, "ID": [1]}]),
            ),
            (at(14), 2, "b", search_body([], ("c", [{"suggested": 1}]))),
        ]
    },
    [
        (day(13), "id", 4, 3, 0, 1, 2, day(13)),
        (day(14), "id", 2, 2, 1, 0, 1, day(13)),
        (day(14), "ID", 2, 2, 0, 0, 0, day(14)),
    ],
)

listing_price_periods = Example(
    {
        "listing_history": [
            *[history_row("a", 100, on=1)] * 2,
            history_row("a", 900, on=1, product_id=2),
            history_row("b", 5, on=2),
            history_row("a", 100, on=3),
            history_row("a", "nan", on=4),
            history_row("a", "Rp0", on=5),
            history_row("a", 100, on=5, hour=9),
            history_row(None),
        ]
    },
    [
        ("a", at(1), at(5), 100, None, 2),
        ("a", at(5), at(5, 9), 0, 100, 1),
        ("a", at(5, 9), None, 100, 0, 1),
        ("b", at(2), None, 5, None, 1),
    ],
)

_SHOP_PAGE_BODY = page_body(shop_item("1"), shop_item("3", ""))
_CATEGORY_LISTINGS = [
    {"id": listing_id, "name": "Listed", "price": "Rp7"} for listing_id in (1, 2)
]
listing_master_merge = Example(
    {
        "shop_page_responses": [(at(15), "s", "x", 9, _SHOP_PAGE_BODY)],
        "category_responses": [
            (at(15), "c", "b", body(CATEGORY_PAGE, {"data": _CATEGORY_LISTINGS}))
        ],
        "listing_history": [
            history_row("1", 1),
            history_row("1", 1, on=2),
            history_row("2", 9, hour=2, name="Later"),
            *(
                history_row("3", price, name=name)
                for price, name in [(0, None), (0, "B"), (1, "A")]
            ),
            history_row(None),
        ],
    },
    [
        ("1", "shop", "Teh", 1000, at(2), at(15), 3),
        ("2", "search", "Later", 9, at(15), at(15, 2), 2),
        ("3", "search", "B", 0, at(15), at(15), 1),
    ],
)
