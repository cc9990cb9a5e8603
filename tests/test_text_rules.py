"""Boundary tests for the rules that parse prices, sizes, labels, URLs and names."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch import DEFAULT_RULES
from shelfwatch.functions import days, labels, names, numbers, sizes
from shelfwatch.operators import categories, matching, offers, pricing
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows

PARSING_CASES = {
    "amount": (
        numbers.amount,
        {
            "Rp12.500": 12500,
            "Rp1.250.000": 1250000,
            "Rp 9.900 ": 9900,
            "12500.0": 125000,
            "Rp0": 0,
        }
        | {"9" * 15: 10**15 - 1}
        | dict.fromkeys(
            [None, "", "nan", "Rp1 - Rp2", "9" * 16, "-5", "5\n", "R.p5", "٥", "1 2"]
        ),
    ),
    "real_number": (
        numbers.real_number,
        {"4.9": 4.9, " 5 ": 5.0, "1e1": 10.0}
        | dict.fromkeys(["NaN", "Infinity", "4d", "4,9", ""]),
    ),
    "keyword": (
        names.search_keyword,
        {
            "Minyak 1.5 L": "minyak 15 l",
            " Sarié  & Co\t": "sari   co",
            "+": "",
            None: None,
        },
    ),
    "size": (
        sizes.size,
        {
            "susu 200ML": "200",
            "minyak 1.5 l": "1.5",
            "minyak 1,5 liter": "1,5",
            "é5gé": "5",
        }
        | {"beras 5 kg bonus 500 g": "5", "tisu 250 lembar": "250"}
        | dict.fromkeys(
            ["susu 12x200ml", "telur 10 butir", "5  kg", "5\xa0kg", "5 gula", None]
        ),
    ),
    "measure": (
        lambda name: F.concat_ws(" ", *sizes.parse_size(name)),
        {
            "1,5 Kg": "g 1500.0",
            "250mg": "g 0.25",
            "2 l": "ml 2000.0",
            "5 lembar": "sheet 5.0",
            "x": "",
        },
    ),
    "pack_count": (
        lambda title: sizes.pack_count(sizes.extract_pack_token(title)),
        {
            "ISI 12": 12,
            "isi 10 pcs": 10,
            "isi 6x200ml": 6,
            "isi 24pcs": 24,
            "isi 500 gram": 500,
        }
        | {"isi 0": 0, "isi " + "9" * 16: None, "isi 3x-4": 3}
        | dict.fromkeys(
            ["isi 10bks", "isi 10sachet", "isi 2bks/10pc", "isi 500ml", "isi 2+1"], 1
        )
        | dict.fromkeys(["(isi 12)", "isi: 12", "isi12", "berisi 12", "teh", None], 1),
    ),
    "sold_count": (
        lambda text: labels.sold_count(F.split(text, ";")),
        {
            "40 terjual": 40,
            "Hemat 5%;100+ terjual;7 terjual": 100,
            "1rb+ terjual;3 terjual": 3,
        }
        | dict.fromkeys(
            ["1rb+ terjual", "Terjual 100+", "5 Terjual", "5; terjual", None]
        ),
    ),
    "sold_estimate": (
        lambda text: labels.sold_estimate(
            labels.extract_sold_label(F.split(text, ";"))
        ),
        {"2,5rb terjual": 2500, "Hemat 5%;Terjual 100+": 100, "1,0019RB terjual": 1001}
        | {"3,9 terjual": 3, "0,5rb terjual": 500, "0 terjual": 0}
        | dict.fromkeys(
            ["terjual;5 terjual", "9" * 13 + "rb terjual", "Hemat 5%", None]
        ),
    ),
    "leading_date": (
        days.leading_date,
        {"2024-02-29 10:00:00": date(2024, 2, 29), "9999-12-31": date.max}
        | dict.fromkeys(
            ["2023-02-29", "2024-1-5", " 2024-01-05", "0000-01-01", "", None]
        ),
    ),
}


@pytest.mark.parametrize("rule", PARSING_CASES)
def test_parser_returns_expected_values(spark, rule):
    parse, expected = PARSING_CASES[rule]
    texts_df = make_df(spark, "text string", zip(expected))
    assert dict(texts_df.select("text", parse("text")).collect()) == expected


def scores(spark, pairs, rules=DEFAULT_RULES):
    pairs_df = make_df(spark, "keyword string, listing_name string", pairs)
    return matching.score_name_pairs(pairs_df, rules=rules)


def test_similarity_examples(spark):
    expected = [
        ("Mirasa Goreng 85g", "mirasa goreng 85 gr", 99),
        ("abcd", "abce", 49),
        ("aaaaa", "aaa", 66),
        ("ab", "ab", 0),
        ("", "bayam", 0),
        ("PROMO Bayam Murah", "Nuvako Goods Daun Bayam", 99),
        ("Segari Bayam", "Bayam", 59),
        ("segari sayurbox", "sayurbox", 0),
        ("gula 500 gram", "gula 500 g", 33),
        ("", None, None),
        (None, "bayam", None),
    ]
    assert_rows(scores(spark, [row[:2] for row in expected]), expected)


WORDS = st.sampled_from(
    [*DEFAULT_RULES.stop_words, *DEFAULT_RULES.retailers, "SEGARI", "se", " "]
)
NAMES = st.lists(WORDS | st.text("abAB 1.\téK🔥", max_size=8), max_size=8).map(" ".join)


@settings(max_examples=12, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(NAMES, NAMES), min_size=25, max_size=40))
def test_trigram_similarity_is_symmetric_and_matches_brute_force(spark, pairs):
    expected = [(a, b, brute_force.similarity(b, a)) for a, b in pairs]
    assert_rows(scores(spark, pairs), expected)
    assert all(0 <= score <= 99 for _, _, score in expected)


def test_similarity_does_not_truncate_long_titles(spark):
    title = "promo " * 20_000 + "bayam hijau"
    assert scores(spark, [("bayam hijau", title)]).first().similarity == 99


def test_similarity_supports_empty_word_lists(spark):
    rules = replace(DEFAULT_RULES, stop_words=(), retailers=())
    assert scores(spark, [("promo", "promo")], rules).first().similarity == 99


def test_brand_falls_back_to_first_or_second_word(spark):
    expected = [
        ("mirasa goreng", "MIRASA", "mirasa", "catalog"),
        ("mirasa goreng", "", "", "catalog"),
        ("drxkito telon", "Dr.Kito", "drxkito", "first_word"),
        ("my baby oil", None, "baby", "second_word"),
        ("my  oil", None, "", "second_word"),
        ("ab", None, None, "second_word"),
    ]
    brands_df = make_df(
        spark, "keyword string, given string", [row[:2] for row in expected]
    )
    assert_rows(
        matching.resolve_brand(brands_df.withColumn("brand_name", F.col("given"))),
        expected,
    )


def test_report_gap_rounds_to_two_decimals_before_filtering(spark):
    prices_df = make_df(spark, "price long", zip([965, 966, 715, 1000, 5000, None]))
    filtered_df = pricing.report_gap(
        prices_df.withColumn("cogs", F.lit(Decimal("1000.00")))
    )
    assert_rows(filtered_df.drop("cogs"), [(965, 0.04), (715, 0.29)], tolerance=0)


def test_shortlist_excludes_savings_of_exactly_ten_percent(spark):
    at_threshold_df = spark.range(1, 5000).selectExpr(
        "CAST(id * 0.37 AS decimal(18,2)) AS cogs",
        "id * 333 AS comp_price",
        "1000 AS pack_count",
        "99 AS similarity",
    )
    assert pricing.shortlist_candidates(
        pricing.add_unit_savings(at_threshold_df)
    ).isEmpty()


def test_thresholds_are_exclusive(spark):
    df = make_df(
        spark,
        "similarity int, stock string",
        [(30, "50"), (31, "habis"), (50, "51.0"), (51, " 51")],
    )
    df = df.withColumn("perc_cheaper", F.lit(0.2))
    assert_rows(
        matching.filter_similar_pairs(df).select("similarity"), zip([31, 50, 51])
    )
    assert_rows(pricing.shortlist_candidates(df).select("similarity"), zip([51]))
    assert_rows(offers.filter_in_stock(df).select("stock"), zip([" 51"]))


def test_builds_detail_requests_from_urls(spark):
    urls = ["https://example.com/toko/mie-85g?src=s"] * 2 + [
        "/?",
        "a/b?c?d",
        "a/b?r=c/d",
        "b?c",
        None,
    ]
    requests_df, rejects_df = offers.build_detail_requests(
        make_df(spark, "url string", zip(urls))
    )
    assert_rows(
        requests_df.drop("url"),
        [("toko", "mie-85g", "src=s", 2), ("", "", "", 1), ("a", "b", "c", 1)],
    )
    assert dict(rejects_df.collect()) == {
        "a/b?r=c/d": "url_without_parameters",
        "b?c": "url_without_shop",
        None: "missing_url",
    }


def test_category_slug(spark):
    expected = {
        "https://example.com/p/dapur/wajan": "dapur_wajan",
        "a.com/p/b.com/p/c": "c",
        "a/b": "a_b",
    }
    assert (
        dict(
            categories.add_category_slug(
                make_df(spark, "url string", zip(expected))
            ).collect()
        )
        == expected
    )
