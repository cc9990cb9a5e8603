"""Tests for validating and parsing response bodies. The malformed bodies are synthetic."""

from pyspark.sql import functions as F

from shelfwatch.functions.numbers import real_number
from shelfwatch.operators import offers, search
from shelfwatch.sources import responses
from shelfwatch.sources.tables import Inputs
from tests.builders import at, body, detail_body, search_body, showcase_body
from tests.compare import assert_rows

GOOD = showcase_body(("1", "Mie", 1))
EXPECTED_REASONS = {
    GOOD: None,
    f"\n {GOOD}\t": None,
    body(responses.SHOWCASES, {}): None,
    body(responses.SHOWCASES, {"result": [{"type": "own"}]}): None,
    GOOD[:-1] + ',"errors":[{"message":"slow"}]}': None,
    None: "empty",
    "": "empty",
    " \t\r\n": "empty",
    "\xa0": "malformed",
    "<html></html>": "malformed",
    "null": "malformed",
    '"text"': "malformed",
    f"[{GOOD}]": "malformed",
    GOOD[:-1]: "malformed",
    GOOD + "}": "malformed",
    GOOD + "]}": "malformed",
    GOOD + '],"closed":true} junk': "malformed",
    GOOD + " ok": "malformed",
    GOOD + GOOD: "malformed",
    f"{GOOD},{GOOD}": "malformed",
    GOOD.replace('"', "'"): "malformed",
    GOOD[:-1] + ',"load":NaN}': "malformed",
    GOOD[:-1] + ',"load":01.5}': "malformed",
    GOOD[:-1] + ',"load":1.}': "malformed",
    GOOD[:-1] + ',"note":"a\nb"}': "malformed",
    GOOD[:-1] + ",}": "malformed",
    '{"errors":[{"message":"busy"}],"data":null}': "service_error",
    '{"errors":[],"data":null}': "no_data",
    '{"errors":"[1]"}': "no_data",
    "{}": "no_data",
    body(responses.SHOWCASES, None): "no_data",
    body(responses.SHOWCASES, []): "no_data",
    body(responses.SHOWCASES, [{}]): "no_data",
    body(responses.SHOWCASES, ""): "no_data",
}


def test_assigns_expected_reject_reason_to_each_body(spark, tables):
    bodies = list(EXPECTED_REASONS)
    inputs = Inputs(
        spark,
        tables(showcase_responses=[(at(1), str(n), b) for n, b in enumerate(bodies)]),
    )
    for response_format in (responses.SHOWCASES, responses.SHOWCASES.shallow()):
        rows = inputs.parsed(response_format).collect()
        assert {
            bodies[int(row.shop_id)]: row.reason for row in rows
        } == EXPECTED_REASONS
        assert all(row.body == bodies[int(row.shop_id)] for row in rows if row.reason)


def test_body_truncated_at_any_offset_is_malformed(spark, tables):
    truncated = [(at(1), str(length), GOOD[:length]) for length in range(1, len(GOOD))]
    parsed = Inputs(spark, tables(showcase_responses=truncated)).parsed(
        responses.SHOWCASES
    )
    assert_rows(parsed.groupBy("reason").count(), [("malformed", len(truncated))])


def test_unquoted_numbers_are_preserved_verbatim(spark, tables):
    literals = [
        "12500",
        "12500.0",
        "9999999999.0",
        "1.50",
        "1e3",
        "-0.00010",
        "-0",
        "1" * 25,
    ]
    name = 'looks like JSON: "price":1.50'
    template = search_body([{"name": name, "price": "PRICE"}])
    raw_rows = [
        (at(1), 1, text, template.replace('"PRICE"', text)) for text in literals
    ]
    parsed = Inputs(spark, tables(search_responses=raw_rows)).parsed(responses.SEARCH)
    listings = search.search_with_fallback(parsed).select(
        "keyword", "price", "listing_name"
    )
    assert_rows(listings, [(text, text, name) for text in literals])


def test_ratings_and_whitespace_padded_numbers_are_preserved_verbatim(spark, tables):
    literals = [("7", "4.50"), ("7", "4e000"), ("7", "4.5"), ("12500000.0", "4")]
    template = search_body([{"price": "PRICE", "ratingAverage": "RATING"}])
    template = template.replace('"price":', f'"price"{" " * 40}:')
    raw_rows = [
        (
            at(1),
            1,
            rating,
            template.replace('"PRICE"', price).replace('"RATING"', rating),
        )
        for price, rating in literals
    ]
    parsed = Inputs(spark, tables(search_responses=raw_rows)).parsed(responses.SEARCH)
    listings = search.search_with_fallback(parsed)
    assert_rows(listings.select("price", "rating_average"), literals)
    assert_rows(
        listings.select(real_number("rating_average")), zip([4.5, 4.0, 4.5, 4.0])
    )
    assert spark.range(1).select(real_number(F.lit("1e999"))).first()[0] is None


def test_falls_back_to_suggestions_only_without_direct_results(spark, tables):
    direct, other = (
        {"id": i, "originalPrice": "Rp9", "shop": {"shopId": 5}} for i in (1, 2)
    )
    both = (at(1), 1, "both", search_body([direct, direct], ("mie", [other])))
    suggested = search_body(
        None, ("a", None), ("b", []), ("mie", [other]), (None, [other])
    )
    raw_rows = [
        both,
        both,
        (at(1), 2, "suggested", suggested),
        (at(1), 3, "none", search_body([])),
    ]
    parsed = Inputs(spark, tables(search_responses=raw_rows)).responses(
        responses.SEARCH
    )
    assert_rows(
        search.search_with_fallback(parsed).select(
            "search_type", "listing_id", "original_price", "shop_id"
        ),
        [
            ("found", "1", "Rp9", "5"),
            ("found", "1", "Rp9", "5"),
            ("not found using new keyword: mie", "2", None, None),
            ("not found using new keyword: ", "2", None, None),
        ],
    )


def test_single_variant_falls_back_to_base_product(spark, tables):
    base = ("Mie", 10, "9")
    hot = ("Pedas", "11", 5)
    mild = ("Biasa", "tanya", None)
    pages = {"two": (hot, mild), "one": (hot,), "none": ()}
    raw_rows = [
        (at(1), url, detail_body(base, *variants)) for url, variants in pages.items()
    ]
    parsed = Inputs(spark, tables(detail_responses=raw_rows)).responses(
        responses.DETAIL
    )
    assert_rows(
        offers.extract_offers_with_fallback(parsed).drop("run_at", "price_text"),
        [
            ("two", 1, "variant", "Pedas", 11, "5"),
            ("two", 2, "variant", "Biasa", None, None),
            ("one", 1, "base", "Mie", 10, "9"),
            ("none", 1, "base", "Mie", 10, "9"),
        ],
    )
