"""Test cases for market price, undercut and price trend queries."""

from decimal import Decimal

from tests.examples import (
    Example,
    cost,
    day,
    multipack_title,
    title_with_similarity,
    history_row,
)

matched_daily_prices = Example(
    {
        "own_products": [
            (2, "Mie", brand, "SOURCE", "Makanan") for brand in ("Mirasa", "Goreng")
        ],
        "listing_history": [
            history_row("latest", 2000, on=14),
            history_row("latest", 2400),
            *[history_row("latest", "Rp2.600", hour=9)] * 2,
            history_row("latest", 100, hour=20, name="Sabun 85g"),
            history_row("tied", 3100, name=multipack_title(10)),
            history_row("tied", 3000),
            history_row("tied", 3000, name=multipack_title(5), shop_id=None),
            history_row("tied", 3000, name=multipack_title(5), shop_id="s9", city=None),
            history_row(
                "tied", 3000, name=multipack_title(5), shop_id="s9", city="Medan"
            ),
            history_row("similar", name=title_with_similarity(31)),
            history_row("dissimilar", name=title_with_similarity(30)),
            history_row("free", "Rp0"),
            history_row(None),
            history_row("other size", name="Mirasa Goreng 86g"),
            history_row("empty pack", name=multipack_title(0)),
            history_row("other brand", name="Lezato Goreng 85g"),
            history_row("second brand", name="Lezato Goreng 85g", product_id=2),
            history_row("both brands", product_id=2),
        ],
    },
    [
        (day(14), 1, "latest", "s1", "Depok", 2000, 1, 2000.0),
        (day(15), 1, "latest", "s1", "Depok", 2600, 1, 2600.0),
        (day(15), 1, "tied", "s9", "Medan", 3000, 5, 600.0),
        (day(15), 1, "similar", "s1", "Depok", 2400, 1, 2400.0),
        (day(15), 2, "second brand", "s1", "Depok", 2400, 1, 2400.0),
        (day(15), 2, "both brands", "s1", "Depok", 2400, 1, 2400.0),
    ],
)

cheapest_matched_listings = Example(
    {
        "listing_history": [
            history_row("2", 1000, shop_id="a"),
            history_row("10", 1000, shop_id="a"),
            history_row("0", 5000, shop_id="b", name=multipack_title(5)),
            history_row("3", 2000, shop_id="c"),
            history_row("4", 2500, shop_id="fourth"),
            history_row("5", 1, shop_id=None),
            history_row("6", 1, shop_id="yesterday", on=14),
        ]
    },
    [
        (1, 1, "b", "0", 1000.0, 4, 1.0),
        (1, 2, "a", "10", 1000.0, 4, 1.0),
        (1, 3, "c", "3", 2000.0, 4, 2.0),
    ],
)

product_price_position = Example(
    {
        "product_costs": [*map(cost, (3000, 3000, 4000, 0, -1)), cost(None, on=14)],
        "listing_history": [
            history_row("1", 1000),
            history_row("2", 2000),
            history_row("at cost", 6000, name=multipack_title(2)),
            history_row("4", 5000),
            history_row("1", on=14),
        ],
    },
    [
        (1, day(15), 4, 1000.0, 1750.0, 2500.0, 3500.0, Decimal("3000.00"), 1.2, 2),
        (1, day(14), 1, 2400.0, 2400.0, 2400.0, 2400.0, None, None, None),
    ],
)

multipack_bargains = Example(
    {
        "product_costs": [cost(1000), cost(1200), cost(0)],
        "listing_history": [
            *(
                history_row(str(price), price, name=multipack_title(5))
                for price in (999, 1000, 4999, 5000)
            ),
            history_row("far", 2000, name=multipack_title(5), city="Surabaya"),
            history_row("nowhere", 2000, name=multipack_title(5), city=None),
            history_row("no cost", 2000, name=multipack_title(5), on=14),
            history_row("single", 1000),
        ],
    },
    [
        (day(15), 1, "1000", 1000, 5, Decimal("1000.00"), 0.8),
        (day(15), 1, "4999", 4999, 5, Decimal("1000.00"), 0.0002),
    ],
)

undercutting_shops = Example(
    {
        "product_costs": [cost(2000), cost(9000), cost(2000, product_id=2)],
        "listing_history": [
            history_row("1", 1000, shop_id="a"),
            history_row("2", 2000, shop_id="a"),
            history_row("3", 3000, shop_id="a", product_id=2, name=multipack_title(2)),
            history_row("4", 4000, shop_id="a", product_id=2),
            history_row("5", 1999, shop_id="b"),
            history_row("6", 500, shop_id="c", product_id=2),
            history_row("7", 2000, shop_id="d"),
            history_row("8", 1, shop_id=None),
            history_row("9", 1, shop_id="no cost", on=14),
        ],
    },
    [
        ("a", 4, 2, 2, 0.5, 0.875, 1),
        ("b", 1, 1, 1, 1.0, 0.9995, 2),
        ("c", 1, 1, 1, 1.0, 0.25, 2),
        ("d", 1, 1, 0, 0.0, 1.0, 4),
    ],
)

unit_price_comparison = Example(
    {
        "own_products": [
            (1, "Mirasa Goreng 0,5 kg"),
            (1, "Mirasa Goreng 85g"),
            (1, None),
            (2, "Tisu 50 lembar"),
        ],
        "product_costs": [cost(10_000), cost(0)],
        "listing_history": [
            *[history_row("kilo", 30_000, name="Mirasa Goreng 1 kg")] * 2,
            history_row("pack", 5000, name="Mirasa Goreng 250 gram isi 2"),
            history_row("liquid", name="Mirasa Goreng 1 l"),
            history_row("similar", 1700, name=title_with_similarity(52)),
            history_row("dissimilar", name=title_with_similarity(49)),
            history_row("weightless", name="Mirasa Goreng 0 g"),
            history_row(
                "sheets",
                4000,
                name="Tisu 200 lembar",
                keyword="tisu 50 lembar",
                product_id=2,
            ),
            history_row("yesterday", on=14),
            history_row(None),
        ],
    },
    [
        ("kilo", "g", 1000.0, 3000.0, 2000.0),
        ("pack", "g", 500.0, 1000.0, 2000.0),
        ("similar", "g", 85.0, 2000.0, 2000.0),
        ("sheets", "sheet", 200.0, 2000.0, None),
    ],
    ("listing_id", "base_unit", "quantity", "price_per_100", "cost_per_100"),
)

last_known_costs = Example(
    {
        "product_costs": [
            cost("2400.40", 2),
            cost(3000, 2),
            cost(0, 10),
            cost(None, 11),
            cost(2400),
            cost(1, 16),
        ],
        "listing_history": [
            history_row("1", on=1),
            *[history_row("1", on=12)] * 2,
            history_row("dearer", 2401, on=12),
            history_row("free", 0, on=12),
            history_row(None, 1, on=12),
            history_row("at cost"),
        ],
    },
    [
        (1, day(1), None, None, None, 0),
        (1, day(12), day(2), Decimal("2400.40"), 10, 1),
        (1, day(15), day(15), Decimal("2400.00"), 0, 0),
    ],
)

candidates_backfill = Example(
    {
        "product_costs": [cost(4800, on=0), cost(3000), cost(3000)],
        "product_priorities": [
            (1, day(-30), "B"),
            (1, day(-30), "C"),
            (1, day(2), "mid-month"),
        ],
        "listing_history": [
            history_row("1", on=0, url="december"),
            history_row("1", on=14, url="no cost"),
            *[history_row("1", url="twice")] * 2,
            history_row(None, url=None, name=title_with_similarity(31)),
            history_row("1", url="dissimilar", name=title_with_similarity(30)),
            history_row("1", 3000, url="at cost"),
            history_row("1", 2999, url="pack", name=multipack_title(2)),
            history_row("1", url="empty pack", name=multipack_title(0)),
        ],
    },
    [
        (day(0), "december", 99, 1, 0.5, "B"),
        (day(0), "december", 99, 1, 0.5, "C"),
        *[(day(15), "twice", 99, 1, 0.2, None)] * 2,
        (day(15), None, 31, 1, 0.2, None),
        (day(15), "pack", 76, 2, 3001 / 6000, None),
    ],
    ("scrape_date", "url", "similarity", "pack_count", "perc_cheaper", "pareto_tag"),
)

candidate_changes = Example(
    {
        "product_costs": [cost(3000, day_num) for day_num in (10, 12, 15)],
        "listing_history": [
            history_row("1", on=10, url="long gone"),
            *(
                history_row("1", 2000, on=12, url=url)
                for url in ("same", "down", "up", "gone")
            ),
            history_row("1", 2000, url="same"),
            history_row("1", 2500, url="same"),
            history_row("1", 1999, url="down"),
            history_row("1", 2001, url="up"),
            history_row("1", 3000, url="gone"),
            history_row("1", url="Same"),
            history_row("1", url=None),
        ],
    },
    [
        (1, "down", "cheaper", 2000, 1999),
        (1, "up", "dearer", 2000, 2001),
        (1, "gone", "gone", 2000, None),
        (1, "Same", "new", None, 2400),
    ],
)

undercut_streaks = Example(
    {
        "product_costs": [
            cost(3000, day_num, product_id)
            for day_num in range(1, 8)
            for product_id in (1, 2)
        ],
        "listing_history": [
            history_row("1", on=1, url="a"),
            history_row("1", 1500, on=3, url="b"),
            history_row("1", on=3, url=None),
            history_row("exactly a tenth", 2700, on=4, product_id=2),
            history_row("1", on=5),
            history_row("1", 1, on=6, name=title_with_similarity(49)),
            history_row("1", 2699, on=7, name=title_with_similarity(52)),
        ],
    },
    [
        (1, day(1), day(3), 2, 0.5, 2, False),
        (1, day(5), day(5), 1, 0.2, 1, False),
        (1, day(7), day(7), 1, 301 / 3000, 1, True),
    ],
)

_SUNDAY = (1, 1, 1, 0.2, 0.2)
_MONDAY = (1, 1, 0, 0.5, 0.5)
_BOTH = (2, 2, 1, 0.35, 0.5)
undercut_cube = Example(
    {
        "product_costs": [cost(3000, on=14), cost(3000, product_id=2)],
        "product_priorities": [(2, day(1), "A")],
        "listing_history": [
            *[history_row("1", on=14)] * 2,
            history_row("2", 1500, product_id=2, url=None),
        ],
    },
    [
        (0, day(8), None, "Depok", *_SUNDAY),
        (0, day(15), "A", "Depok", *_MONDAY),
        (1, day(8), None, None, *_SUNDAY),
        (1, day(15), "A", None, *_MONDAY),
        (2, day(8), None, "Depok", *_SUNDAY),
        (2, day(15), None, "Depok", *_MONDAY),
        (3, day(8), None, None, *_SUNDAY),
        (3, day(15), None, None, *_MONDAY),
        (4, None, None, "Depok", *_SUNDAY),
        (4, None, "A", "Depok", *_MONDAY),
        (5, None, None, None, *_SUNDAY),
        (5, None, "A", None, *_MONDAY),
        (6, None, None, "Depok", *_BOTH),
        (7, None, None, None, *_BOTH),
    ],
)

sudden_price_drops = Example(
    {
        "listing_history": [
            *(
                history_row(listing_id, 1000, day_num)
                for listing_id in ("drop", "at limit")
                for day_num in (8, 9, 14)
            ),
            history_row("drop", 5000, on=9, product_id=2),
            history_row("drop", 0, on=10),
            history_row("drop", 849),
            history_row("at limit", 850),
            *(history_row("eight days ago", 1000, day_num) for day_num in (7, 9, 14)),
            history_row("eight days ago", 1),
        ]
    },
    [("drop", day(15), 849, 3, 1000.0, 1000)],
)

category_price_index = Example(
    {
        "listing_history": [
            *(
                history_row(listing_id, price, day_num, category_name="Mie")
                for day_num, prices in {
                    1: [("a", 100), ("a", 150), ("b", 100), ("c", 0)],
                    3: [("a", 200), ("b", 800), ("c", 5)],
                    4: [("d", 7)],
                    9: [("d", 14), ("a", 1), (None, 1)],
                }.items()
                for listing_id, price in prices
            ),
            history_row("a", 9, on=2, category_name="mie"),
            history_row("a", 9, on=2),
        ]
    },
    [
        ("Mie", day(1), 0, 1.0, 100.0),
        ("Mie", day(3), 2, 4.0, 400.0),
        ("Mie", day(4), 0, 1.0, 400.0),
        ("Mie", day(9), 1, 2.0, 800.0),
        ("mie", day(2), 0, 1.0, 100.0),
    ],
)

price_outliers = Example(
    {
        "listing_history": [
            history_row(str(index), price, product_id=product_id)
            for product_id, prices in {
                1: (0, 50, 90, 100, 100, 100, 110, 110, 151, "nan"),
                2: (5, 5, 5, 900),
                3: (10, 11, 12, 100),
            }.items()
            for index, price in enumerate(prices)
        ]
        + [history_row("0", 0), history_row(None, 9999)]
    },
    [
        (1, "0", day(15), 0, 100.0, 10.0, "low"),
        (1, "8", day(15), 151, 100.0, 10.0, "high"),
        (3, "3", day(15), 100, 11.5, 1.0, "high"),
    ],
)

listing_churn = Example(
    {
        "listing_history": [
            history_row(listing_id, "nan", day_num)
            for day_num, listing_ids in {1: "abb", 3: "bc", 4: [None], 6: "ac"}.items()
            for listing_id in listing_ids
        ]
    },
    [(day(1), 2, 2, 0, 0), (day(3), 2, 1, 0, 1), (day(6), 2, 0, 1, 1)],
)
