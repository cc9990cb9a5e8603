"""Test cases for search worklist and search result queries."""

from tests.builders import at, detail_body, search_body
from tests.examples import (
    Example,
    cost,
    day,
    multipack_title,
    title_with_similarity,
    history_row,
)

_CATALOG = [
    *[(1, " Minyak  1.5 L ", None, "SOURCE", "Dapur")] * 2,
    (2, "É!", None, "SOURCE", "tiket"),
    (3, "Teh", None, "SOURCE", "Minuman"),
    (4, "The LATEST tea", None, "SOURCE", "Minuman"),
    (5, "Teh Nuvako", None, "SOURCE", "Minuman"),
    (6, "1nterstellar", None, "SOURCE", "Minuman"),
    (7, "Teh", None, "source", "Minuman"),
    (8, "Teh", None, None, "Minuman"),
    (9, None, None, "SOURCE", "Minuman"),
    (10, "Teh", None, "SOURCE", None),
    (11, "Teh", None, "SOURCE", "Tiket"),
    (12, "Teh", None, "SOURCE", "[OFF} Kesehatan"),
]

eligible_products = Example({"own_products": _CATALOG}, _CATALOG[:4])

search_worklist = Example(
    {
        "own_products": _CATALOG,
        "product_priorities": [
            *((product_id, day(1), None) for product_id in (1, 1, 2, *range(4, 14))),
            (3, day(2), "A"),
            (3, day(-30), "A"),
        ],
    },
    [(1, "minyak  15 l"), (1, "minyak  15 l"), (2, "")],
)

match_funnel = Example(
    {
        "product_costs": [cost("2400.50"), cost(2000), cost(None, product_id=2)],
        "listing_history": [
            history_row("1", "nan", city=None),
            history_row("1", "nan", product_id=2),
            history_row("1", product_id=2),
            history_row("1", 2401, name=None),
            history_row("1", name=title_with_similarity(30)),
            history_row("1", name="Lezato Goreng 90g"),
            history_row("1", name="Mirasa Goreng isi 0"),
            history_row("1", name=multipack_title(0)),
            *[history_row("1", 1, name=title_with_similarity(31))] * 2,
            history_row("1", on=14),
        ],
    },
    [
        *(
            (day(15), outcome, 1, 0.1)
            for outcome in "outside_area bad_price no_cost not_cheaper".split()
            + "dissimilar other_brand other_size bad_pack".split()
        ),
        (day(15), "candidate", 2, 0.2),
        (day(14), "no_cost", 1, 1.0),
    ],
)

match_threshold_quality = Example(
    {
        "listing_history": [
            *(history_row("1", same_product=label) for label in (True, True, None)),
            *(
                history_row("2", name="Mirasa Goreng 90g", same_product=label)
                for label in (True, False)
            ),
            history_row("3", name=title_with_similarity(30), same_product=True),
            history_row("4", name=title_with_similarity(52)),
            history_row("5", name=None, same_product=True),
        ]
    },
    [
        *((threshold, False, 2, 1, 0, 2 / 3, 1.0) for threshold in (0, 10, 20)),
        *((threshold, True, 2, 0, 0, 1.0, 1.0) for threshold in (0, 10, 20)),
        *((threshold, False, 1, 1, 1, 0.5, 0.5) for threshold in range(30, 100, 10)),
        *((threshold, True, 1, 0, 1, 1.0, 0.5) for threshold in range(30, 100, 10)),
    ],
)

frequent_title_words = Example(
    {
        "listing_history": [
            *[history_row("1", name="Mirasa PROMO promo 85g")] * 992,
            *[history_row("2", name="Goreng2Baru")] * 5,
            *[history_row("3", name="asli")] * 3,
            history_row("4", name=None),
        ]
    },
    [("promo", 992, 1000), ("baru", 5, 1000)],
)

search_coverage = Example(
    {
        "own_products": [
            (product_id, "Teh", None, "SOURCE", "Minuman")
            for product_id in (1, *range(6))
        ],
        "product_priorities": [(product_id, day(1), "A") for product_id in range(1, 6)],
        "search_responses": [
            *[(at(15), 1, "teh", search_body([{"id": 1}]))] * 2,
            (at(15, 9), 1, "teh", ""),
            (at(15), 2, "teh", search_body([], ("a", None), ("b", [{"id": 1}]))),
            (at(15), 3, "teh", search_body(None, ("a", []))),
            (at(15), 4, "teh", None),
            (at(14), 5, "teh", search_body([{"id": 1}])),
            (at(15), 5, "Teh", "{"),
        ],
    },
    [
        (1, "teh", True, 2, "found", False),
        (2, "teh", True, 1, "suggested", False),
        (3, "teh", True, 1, "empty", False),
        (4, "teh", True, 1, "unusable", True),
        (5, "teh", True, 0, "missing", True),
        (5, "Teh", False, 1, "unusable", False),
    ],
)


def _suggested_row(listing_id: str | None, suggestion: str, **overrides) -> dict:
    return history_row(
        listing_id,
        search_type=f"not found using new keyword: {suggestion}",
        **overrides,
    )


fallback_keywords = Example(
    {
        "listing_history": [
            history_row("1", on=13),
            *(_suggested_row(listing_id, "mie") for listing_id in "1122"),
            *(_suggested_row(listing_id, "Mie", on=14) for listing_id in "34"),
            _suggested_row(None, "", product_id=2),
            history_row("1", product_id=3),
        ]
    },
    [
        (1, "mirasa goreng 85g", 3, 2, 2, "Mie", 2),
        (2, "mirasa goreng 85g", 1, 1, 1, "", 0),
    ],
)


def _search_results_body(price: str, *urls: str | None) -> str:
    return search_body([{"url": url, "price": price} for url in urls])


search_detail_price_check = Example(
    {
        "search_responses": [
            (
                at(15),
                1,
                "a",
                _search_results_body(
                    "Rp1.000", "same", "bait", "sold out", "other run", None
                ),
            ),
            (at(15), 2, "b", _search_results_body("Rp5.000", "bait")),
            (at(15), 3, "c", _search_results_body("nan", "unpriced")),
        ],
        "detail_responses": [
            *[(at(15), "same", detail_body(("A", 1000, " 1 ")))] * 2,
            (
                at(15),
                "bait",
                detail_body(("A", 1, 9), ("B", 1000, 0), *[("C", 1001, 5)] * 2),
            ),
            (
                at(15),
                "sold out",
                detail_body(("A", 1, 9), ("B", 900, "habis"), ("C", None, 5)),
            ),
            (at(15, 9), "other run", detail_body(("A", 1000, 1))),
            (at(15), "unpriced", detail_body(("A", 1000, 1))),
        ],
    },
    [
        (at(15), "same", 1000, 1, 1000, "confirmed"),
        (at(15), "bait", 1000, 3, 1001, "dearer"),
        (at(15), "sold out", 1000, 2, None, "unavailable"),
    ],
)

stock_movements = Example(
    {
        "detail_responses": [
            (
                at(1),
                "u",
                detail_body(("Base", 1, 9), ("A", 1, 10), ("A", 1, 4), ("a", 1, 7)),
            ),
            *(
                (at(day_num), "u", detail_body(("A", None, stock)))
                for day_num, stock in {2: 0, 3: 0, 4: "100+", 9: 25, 10: 20}.items()
            ),
            *(
                (at(day_num), "v", detail_body((None, 1, day_num)))
                for day_num in (1, 2)
            ),
            *((at(day_num), "w", detail_body(("A", 1, 3))) for day_num in (1, 2, 2)),
        ]
    },
    [("u", "A", 5, 15, 25, 1, 20), ("w", "A", 2, 0, 0, 0, 3)],
)
