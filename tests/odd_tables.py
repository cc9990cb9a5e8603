"""Generate a small random marketplace dataset dominated by edge cases.

The data is synthetic and full of key collisions, ties, nulls, duplicates, malformed response bodies
and hard-to-parse text. Only the invariants of the real tables hold: key columns are non-null, and
each request has one response per run, however many times it is ingested.
"""

import random
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

from shelfwatch.sources import responses
from shelfwatch.sources.responses import ResponseFormat
from tests.builders import at, body, write_tables

_NAMES = (
    "Mirasa Mie Goreng 85g",
    "Mirasa Mie Goreng Pedas 85 gr",
    "Dr.Kito Minyak Telon 60 ml",
    "My Bayi Tisu Basah 50 Lembar",
    " Sarié  Beras Wangi 5 KG",
    "Kelapo Minyak Goreng 1.5 L",
    "Segari Bayam Hijau 250 g",
    "Latest Teh Celup 25 g",
    "Ab",
)
_KEYWORDS = (
    "mirasa mie goreng 85g",
    "mirasa mie goreng pedas 85 gr",
    "drkito minyak telon 60 ml",
    "my bayi tisu basah 50 lembar",
    "sari  beras wangi 5 kg",
    "kelapo minyak goreng 15 l",
    "segari bayam hijau 250 g",
    "latest teh celup 25 g",
    "ab",
)
_PREFIXES = ("", "", "", "PROMO ", "🔥 ", "Alfamart Indomaret ", '"', "# ", "é")
_SUFFIXES = (
    *[""] * 6,
    *(
        f" isi {pack}"
        for pack in ("2", "3x85g", "12pcs", "2bks/4pc", "0", "9" * 16, "2+1")
    ),
    *(
        " (isi 6)",
        " ISI\t4",
        " isi 5",
        " murah,\r\nbaru ",
        " 0,5 kg",
        "é",
        "\\",
        " enak" * 300,
    ),
)
_BRANDS = (
    None,
    "",
    "Mirasa",
    "MIRASA",
    " mirasa",
    "Dr.Kito",
    "goreng",
    "Kelapo",
    "Lain+",
)
_PRICES = (
    *[
        "Rp2.400",
        "Rp2.700",
        "Rp1.500",
        "Rp2.999",
        "Rp3.000",
        "Rp5.400",
        " Rp 900 ",
        "2400",
    ]
    * 3,
    *(
        None,
        "",
        "nan",
        "Rp0",
        "Rp1 - Rp2",
        "240.0",
        "9" * 15,
        "9" * 16,
        "R.p5",
        "5\n",
        "-5",
        "٥",
    ),
)
_COSTS = (
    *["3000"] * 6,
    "2999.50",
    "2999.40",
    "1000",
    "0",
    "-5",
    "0.50",
    "9" * 16,
    None,
)
_NUMBERS = (
    *[0, 1, 5, 5, 51, 80, 965, 2400, "2400", " 60 "] * 2,
    None,
    "",
    "habis",
    7.5,
    -1,
    "50",
)
_CITIES = ("Depok", "Depok", "Bogor", "Kab. Bekasi", "", None, "depok", "Surabaya")
_URLS = (
    *(f"https://example.com/toko/barang-{number}?src=s" for number in range(6)),
    *("a/?", "a/b?c?d", "a/b?r=c/d", "a/b", "b?c", None),
)
_LISTING_IDS = (*map(str, range(3, 17)), "", None)
_SHOP_IDS = ("s1", "s1", "s2", "s3", "s4", "S5", "", "ß", None)
_LABELS = (
    *["4 terjual", "40 terjual", "100+ terjual", "250 terjual"] * 3,
    *(
        "2,5rb terjual",
        "1rb+ terjual",
        "Terjual 8",
        "terjual",
        "1,2345RB TERJUAL",
        "Hemat 5%",
        None,
    ),
    *("9" * 16 + " terjual", "3,9 terjual"),
)
_DATES = (
    *(f"2024-01-{day:02} 00:00:00" for day in (1, 5, 5, 9, 31)),
    *(
        "2023-12-30",
        "2024-02-02",
        "9999-12-31 23:59:59",
        "2024-02-30",
        "2024-1-5",
        "",
        None,
    ),
)
# Deliberately invalid response bodies.
_MALFORMED_BODIES = (
    *(
        None,
        "",
        " \n",
        "<html>busy</html>",
        '{"data":{"x":[1,',
        "[]",
        "null",
        "{} {}",
        '{"data":{}}',
    ),
    *(
        '{"errors":[{"message":"busy"}],"data":null}',
        '{"errors":[],"data":null}',
        '{"data":7}',
    ),
)

_HISTORY_RUNS = (
    *(at(day) for day in (-2, 0, 1, 2, 3, 7, 8, 12)),
    at(2, 23.9999),
    at(12, 0),
)
_SEARCH_RUNS = (at(14), at(15), at(15, 18.5000001))
_SHOP_RUNS = (at(6), at(6, 23.5), at(9, 0), at(12), at(15))
_TREE_RUNS = (at(1), at(8), at(15), at(15, 9))


class _MarketplaceGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def some(self, factory: Callable[[], object], max_items: int) -> list | None:
        if self.random() < 0.12 or max_items == 0:
            return self.pick(None, [])
        return [factory() for _ in range(self.randint(1, max_items))]

    def record(self, **fields) -> dict:
        """Build a JSON object, randomly nulling or omitting fields."""
        draws = {name: self.random() for name in fields}
        return {
            name: value if draws[name] > 0.04 else None
            for name, value in fields.items()
            if draws[name] > 0.02
        }

    def with_repeats(self, rows: Iterable) -> list:
        duplicated = [row for row in rows for _ in range(self.pick(1, 1, 1, 1, 2, 3))]
        return self.sample(duplicated, len(duplicated))

    def landed(
        self,
        response_format: ResponseFormat,
        requests: Iterable[tuple],
        make_payload: Callable,
    ) -> list:
        def make_response(request: tuple) -> str | None:
            if self.random() < 0.1:
                return self.choice(_MALFORMED_BODIES)
            json_options = {
                "indent": self.pick(None, 1),
                "ensure_ascii": self.pick(True, False),
            }
            return body(response_format, make_payload(*request[1:]), **json_options)

        return self.with_repeats(
            (*key, make_response(key)) for key in requests if self.random() < 0.92
        )

    def title(self, product_id: int | None = None) -> str | None:
        if self.random() < 0.04:
            return self.pick(None, None, "", "\\N")
        use_product_name = product_id is not None and self.random() < 0.85
        name = (
            _NAMES[product_id % len(_NAMES)]
            if use_product_name
            else self.choice(_NAMES)
        )
        return (
            self.choice(_PREFIXES)
            + self.pick(name, name.upper())
            + self.choice(_SUFFIXES)
        )

    def catalog_row(self, product_id: int) -> tuple:
        name = self.pick(
            *[_NAMES[product_id % len(_NAMES)]] * 8, self.choice(_NAMES), None
        )
        status = self.pick(*["SOURCE"] * 8, "source", None)
        category = self.pick(*["Sembako"] * 8, "[OFF} Kesehatan", None)
        return product_id, name, self.choice(_BRANDS), status, category

    def sighting(self, run: datetime, product_id: int) -> tuple:
        suggestion = "not found using new keyword: " + self.pick("", "mie", "Mie")
        shop = self.record(
            name='Toko, "A"', city=self.choice(_CITIES), is_official=True
        )
        return (
            self.choice(_LISTING_IDS),
            product_id,
            self.pick(
                *[_KEYWORDS[product_id % len(_KEYWORDS)]] * 12, "Mirasa Mie 85G", ""
            ),
            self.pick(*["found"] * 5, suggestion),
            run,
            self.title(product_id),
            self.choice(_PRICES),
            self.choice(_PRICES),
            self.pick("3", "", None),
            self.pick("4.5", "nan", None),
            self.pick("Mie", "Mie", "mie", "Minyak", "", None),
            self.choice(_URLS),
            self.choice(_SHOP_IDS),
            self.pick(*[shop] * 18, {}, None),
            self.pick(None, None, True, True, False),
        )

    def search_payload(self, product_id: int, _keyword: str) -> dict:
        def make_result() -> dict:
            return self.record(
                id=self.pick(7, 8, "8", "x"),
                name=self.title(product_id),
                price=self.pick(
                    self.choice(_PRICES), self.choice(_PRICES), 1500, 12500000.0
                ),
                originalPrice=self.choice(_PRICES),
                countReview=self.choice(_NUMBERS),
                categoryName="Mie",
                url=self.choice(_URLS),
                shop=self.record(
                    shopId=self.pick(5, "s1"), name="Toko", city=self.choice(_CITIES)
                ),
                **{
                    self.pick("extra", "Extra", "a.b"): self.pick(
                        [1], {"a": 1}, True, 1e-9, "null"
                    )
                },
            )

        def make_related_group() -> dict:
            return self.record(
                keyword=self.pick("mie", ""), product=self.some(make_result, 3)
            )

        products = self.some(make_result, self.pick(0, 30, 30))
        return self.record(
            products=products,
            related=self.record(otherRelated=self.some(make_related_group, 3)),
        )

    def detail_payload(self, _url: str) -> dict:
        def make_offer() -> tuple:
            name = self.pick(_NAMES[0], _NAMES[1], _NAMES[1], "Sambal", None)
            return name, self.choice(_NUMBERS), self.choice(_NUMBERS)

        def make_variant() -> dict:
            name, price, stock = make_offer()
            return self.record(
                productName=name, price=price, stock=self.record(stock=stock)
            )

        def make_entry() -> dict:
            name, price, stock = make_offer()
            variants = self.some(make_variant, 3)
            return self.record(
                name=name,
                price={"value": price},
                stock={"value": stock},
                children=variants,
            )

        def make_component() -> dict:
            name = self.pick(
                *["product_content", "new_variant_options"] * 2, "product_media"
            )
            if name == "product_media":
                return {
                    "name": name,
                    "data": self.pick([{"price": 5, "stock": [1]}], ["a", {}], [[]]),
                }
            return self.record(name=name, data=self.some(make_entry, 2))

        return self.record(components=self.some(make_component, 6))

    def tree_payload(self) -> dict:
        def make_leaf_category() -> dict:
            url = self.pick(
                "https://example.com/p/a/b", "x.com/p/y.com/p/z/", "a/b", ""
            )
            leaf_id = self.pick(1, "1", 2, 3, 4, self.randint(5, 30))
            return self.record(id=leaf_id, name=self.pick("Mie", "Mie", "mie"), url=url)

        def make_subcategory() -> dict:
            return self.record(
                name=self.pick("Kering", "Kering", "Basah"),
                child=self.some(make_leaf_category, 4),
            )

        def make_main_category() -> dict:
            return self.record(
                identifier=self.pick("dapur", "dapur", "bayi"),
                child=self.some(make_subcategory, 3),
            )

        return self.record(categories=self.some(make_main_category, 3))

    def facet_payload(self, _category_id: str) -> dict:
        def make_option() -> dict:
            nested = [{"name": "Nested", "value": "1"}]
            name = self.choice((*_BRANDS, "Asing", " ASING", "Baru"))
            return self.record(name=name, value=self.pick(1, "2", "3"), child=nested)

        def make_facet() -> dict:
            return self.record(
                title=self.pick(*["Merek"] * 4, "merek"),
                options=self.some(make_option, 4),
            )

        return self.record(filter=self.some(make_facet, 3))

    def category_payload(self, *_keys: str) -> dict:
        def make_listing() -> dict:
            return self.record(
                id=self.choice(_LISTING_IDS),
                name=self.title(),
                url=self.choice(_URLS),
                price=self.choice(_PRICES),
                priceInt=self.choice(_NUMBERS),
                countReview=self.choice(_NUMBERS),
                discountPercentage=self.pick(0, "5"),
                shop=self.record(
                    id=self.choice(_SHOP_IDS), location=self.choice(_CITIES)
                ),
            )

        return self.record(data=self.some(make_listing, 12))

    def showcase_payload(self, _shop_id: str) -> dict:
        def make_showcase() -> dict:
            return self.record(
                id=self.pick(1, "2"),
                title=self.pick("Mie", "Teh"),
                type=self.pick(1, 1, 2),
            )

        return self.record(result=self.some(make_showcase, 4))

    def page_payload(self, *_keys: object) -> dict:
        def make_item() -> dict:
            campaign = self.record(
                discounted_percentage=self.pick("0", "0", 0, "15", 15, 20, "", "15%"),
                original_price_fmt=self.pick(
                    "", "Rp ", "Rp3.150", self.choice(_PRICES)
                ),
                start_date=self.choice(_DATES),
                end_date=self.choice(_DATES),
            )
            return self.record(
                name=self.title(),
                product_url=self.choice(_URLS),
                product_id=self.pick(3, "3", "4", "5", "20"),
                price=self.record(text_idr=self.choice(_PRICES)),
                campaign=campaign,
                label_groups=self.some(
                    lambda: self.record(title=self.choice(_LABELS)), 3
                ),
                stats=self.record(
                    reviewCount=self.choice(_NUMBERS), rating=self.pick(4.5, "5", "NaN")
                ),
            )

        items = self.some(make_item, 5)
        links = self.record(next=self.pick("", "/more"))
        return self.record(links=links, data=items and self.with_repeats(items))


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _MarketplaceGenerator(seed)
    product_ids = range(12)
    shop_ids = ("s1", "s2", "s3", "s4")
    months = (date(2023, 12, 1), date(2024, 1, 1), date(2024, 1, 1), date(2024, 1, 15))
    cost_dates = [run.date() for run in (*_HISTORY_RUNS, *_SEARCH_RUNS)]
    search_requests = [
        (run, p, _KEYWORDS[p % len(_KEYWORDS)])
        for run in _SEARCH_RUNS
        for p in product_ids
    ]
    detail_requests = product((*_HISTORY_RUNS[-4:], *_SEARCH_RUNS), filter(None, _URLS))
    page_requests = product(_SHOP_RUNS, shop_ids, ("1", "2", "etalase"), range(5))
    return write_tables(
        output_dir,
        own_products=generator.with_repeats(
            generator.catalog_row(p) for p in (*product_ids[:-1], 0, 1, 3)
        ),
        product_priorities=generator.with_repeats(
            (*key, generator.pick("A", "B", None))
            for key in product(product_ids, months)
            if generator.random() < 0.6
        ),
        product_costs=generator.with_repeats(
            (*key, (cost := generator.choice(_COSTS)) and Decimal(cost))
            for key in product(product_ids, cost_dates)
            if generator.random() < 0.85
        ),
        tracked_shops=[
            ("s1", "Toko A"),
            ("s2", "Toko A"),
            ("s3", "Toko/B"),
            ("s9", "Toko C"),
        ],
        listing_history=generator.with_repeats(
            generator.sighting(run, p)
            for run, p, _ in product(_HISTORY_RUNS, product_ids, range(8))
        ),
        search_responses=generator.landed(
            responses.SEARCH, search_requests, generator.search_payload
        ),
        detail_responses=generator.landed(
            responses.DETAIL, detail_requests, generator.detail_payload
        ),
        tree_responses=generator.landed(
            responses.TREE, product(_TREE_RUNS * 5), generator.tree_payload
        ),
        facet_responses=generator.landed(
            responses.FACETS, product(_TREE_RUNS, "1234"), generator.facet_payload
        ),
        category_responses=generator.landed(
            responses.CATEGORY_PAGE,
            product(_TREE_RUNS, "1234", "123"),
            generator.category_payload,
        ),
        showcase_responses=generator.landed(
            responses.SHOWCASES,
            product(_SHOP_RUNS, shop_ids),
            generator.showcase_payload,
        ),
        shop_page_responses=generator.landed(
            responses.SHOP_PAGE, page_requests, generator.page_payload
        ),
    )
