"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.html_text import STOP_WORDS, extract_main_text, extract_page_text
from tests.compare import assert_rows
from tests.llm.documents import EDGE_CASE_ROWS, assert_columns_preserved

MEDIUM_TEXT = (
    "The price of rice in the city was lower than it has been at any time in the year."
)
GOOD = " ".join([MEDIUM_TEXT] * 3)
KEYWORD_TEXT = "rice noodles flour sugar coffee butter cheese biscuits detergent shampoo toothpaste"
LINKS_HTML = '<a href="/">Home</a> <a href="/shop">Shop</a>'


def page(*blocks: str) -> str:
    return "".join(
        block if block.startswith("<h") else f"<div>{block}</div>" for block in blocks
    )


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        ([LINKS_HTML, GOOD, KEYWORD_TEXT], [GOOD]),
        ([GOOD, "Short.", "Shorter.", GOOD], [GOOD, "Short.", "Shorter.", GOOD]),
        ([LINKS_HTML, "Short.", KEYWORD_TEXT, GOOD], [GOOD]),
        ([LINKS_HTML, "Short.", GOOD, "Short."], [GOOD]),
        ([LINKS_HTML, MEDIUM_TEXT, "Short.", GOOD], [MEDIUM_TEXT, "Short.", GOOD]),
        ([GOOD, LINKS_HTML, MEDIUM_TEXT, LINKS_HTML], [GOOD]),
        (
            [LINKS_HTML, "<h2>Rice</h2>", GOOD, "<h2>More</h2>", LINKS_HTML],
            ["Rice", GOOD],
        ),
        ([LINKS_HTML, MEDIUM_TEXT, LINKS_HTML], [MEDIUM_TEXT]),
        ([f'{MEDIUM_TEXT} <a href="/">{GOOD}</a>'], []),
    ],
)
def test_classifies_blocks_by_content_then_by_neighbours(blocks, kept):
    assert extract_page_text(page(*blocks)) == "\n\n".join(kept)


def test_removes_boilerplate_even_when_it_resembles_prose():
    html = f"""<html><head><title>{GOOD}</title><script>var end = "</p>";</script></head>
        <body class="sidebar"><div id="cookie-notice">{GOOD}</div><nav><ul><li>{GOOD}</nav>
        <div class="has-comments"><article><header><h1>Rice</h1><p>By a writer</header>
        <p>{GOOD}<p class="ad">{GOOD}<p>Short. <span class="share">Share</span><aside>{GOOD}</aside>
        <p hidden>{GOOD}<p>{KEYWORD_TEXT}<!-- <p>{GOOD} --><form><p>{GOOD}</form><p>{LINKS_HTML}
        <section id="comments"><article><p>{GOOD}</article></section></article></div>
        <p>{GOOD}</p><footer>{GOOD}"""
    assert extract_page_text(html) == "\n\n".join(
        ["Rice", GOOD, "Short.", KEYWORD_TEXT]
    )


@pytest.mark.parametrize(
    "wrapper", ["<form>", '<form><div class="layout-sidebar-left">']
)
def test_extracts_article_inside_page_level_wrapper(wrapper):
    menu = f"<nav>{LINKS_HTML}</nav>"
    comments = f'<section id="comments"><article><p>{GOOD}</article></section>'
    article = f'<article><h1>Rice</h1><p>{GOOD}<p class="ad">{GOOD}</article>'
    assert extract_page_text(wrapper + menu + article + comments) == f"Rice\n\n{GOOD}"
    assert extract_page_text(wrapper + menu + comments) == ""
    assert extract_page_text(f"{wrapper}{menu}<p>{GOOD}{comments}") == GOOD


INLINE_MARKUP_HTML = 'The <a id="social-link" href>minister</a> said that <span class="notice">prices fell</span>'
RUSSIAN_TEXT = " ".join(
    ["Цена на рис в городе была ниже, чем когда-либо в этом году."] * 4
)
FINNISH_TEXT = " ".join(
    ["Riisin hinta oli kaupungissa alhaisempi kuin koskaan tänä vuonna."] * 4
)


@pytest.mark.parametrize(
    ("html", "kept"),
    [
        (
            f'<header>Daily</header><div class="content-sidebar-wrap"><p>{GOOD}</div>',
            [GOOD],
        ),
        (
            f'<header>Daily</header><div class="sidebar"><h2>Rice</h2>{GOOD}</div>',
            ["Rice", GOOD],
        ),
        (
            f'<nav>{LINKS_HTML}</nav><article class="post comments-open"><p>{GOOD}</article>',
            [GOOD],
        ),
        (
            f'<article class="sponsored"><h1>Rice</h1><p>{GOOD}</article>',
            ["Rice", GOOD],
        ),
        (f"<main><h1>Rice</h1><form><p>{GOOD}</form></main>", ["Rice", GOOD]),
        (
            f'<article><p>{GOOD}<section id="related-work"><h2 id="social-security">Aid</h2>'
            f"<p>{MEDIUM_TEXT}</section></article>",
            [GOOD, "Aid", MEDIUM_TEXT],
        ),
        (
            f'<h1>Ships</h1><p>{GOOD}<section id="navigation"><h2>Navigation</h2>{GOOD}</section>',
            ["Ships", GOOD, "Navigation", GOOD],
        ),
        (
            f"<article><p>{INLINE_MARKUP_HTML} today.</article>",
            ["The minister said that prices fell today."],
        ),
        (
            page(LINKS_HTML, "<h1>Рис</h1>", RUSSIAN_TEXT, LINKS_HTML),
            ["Рис", RUSSIAN_TEXT],
        ),
        (
            page(LINKS_HTML, FINNISH_TEXT, "Lyhyt.", FINNISH_TEXT),
            [FINNISH_TEXT, "Lyhyt.", FINNISH_TEXT],
        ),
        (
            f"<article><p>{LINKS_HTML}<p>{MEDIUM_TEXT}<p>So it is.<p>{LINKS_HTML}</article>",
            [MEDIUM_TEXT, "So it is."],
        ),
        (
            f"<article><p><a href>Source</a><p>{MEDIUM_TEXT}<p><a href>Table <b>2</b></a></article>",
            ["Source", MEDIUM_TEXT, "Table 2"],
        ),
    ],
)
def test_keeps_prose_despite_misleading_markup_and_drops_ads_and_comments(html, kept):
    longest = max(kept, key=len)
    boilerplate = f'<div class="adSlot-2">{longest}</div><ol class="comment-list"><li>{longest * 9}</ol>'
    assert (
        extract_page_text(html)
        == extract_page_text(html + boilerplate)
        == "\n\n".join(kept)
    )


def reference_two_pass_classify(blocks: list[str]) -> list[str]:
    """Return the blocks kept by two-pass classification, assuming English without markup."""

    def classify_block(block: str) -> str:
        words = block.lower().split()
        stop_word_ratio = sum(word in STOP_WORDS for word in words) / len(words)
        if block == LINKS_HTML or len(block) >= 70 and stop_word_ratio < 0.15:
            return "b"
        return (
            "s"
            if len(block) < 70
            else "g" if len(block) >= 200 and stop_word_ratio >= 0.22 else "n"
        )

    def should_keep(label: str, before: str, after: str) -> bool:
        nearest_good_or_bad = before.rstrip("sn")[-1] + after.lstrip("sn")[0]
        nearest_non_short = before.rstrip("s")[-1] + after.lstrip("s")[0]
        if label in "gb":
            return label == "g"
        return "g" in nearest_good_or_bad and (
            label == "n" or "b" not in nearest_non_short
        )

    labels = "b" + "".join(map(classify_block, blocks)) + "b"
    labels = labels if "g" in labels else labels.replace("n", "g")
    indexed_blocks = enumerate(blocks, 1)
    return [
        block
        for i, block in indexed_blocks
        if should_keep(labels[i], labels[:i], labels[i + 1 :])
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([GOOD, MEDIUM_TEXT, KEYWORD_TEXT, LINKS_HTML, "Short."]))
)
def test_two_pass_classification_matches_reference(blocks):
    assert extract_page_text(page(*blocks)) == "\n\n".join(
        reference_two_pass_classify(blocks)
    )


def test_decodes_character_references_and_collapses_whitespace():
    html = "<main><p><b>Te</b>h\n &amp;&nbsp;k&#243;pi &lt;b&gt;<br>one<br> <br>two<li>a<li>b"
    assert extract_page_text(html) == "Teh & kópi <b> one\n\ntwo\n\na\n\nb"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <!-- --> & &# &#x ; = ' \" / [ ] p a li br script 9999999".split()
            + [
                " ",
                "\0",
                "<main>",
                "<p>",
                "</p>",
                "<a href>",
                "<svg/>",
                "&#xD800;",
                MEDIUM_TEXT,
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text.encode().decode() == text.strip()


def test_handles_oversized_character_references_and_deep_nesting():
    assert extract_page_text(f"<main>a &#{'9' * 5000}; b") == "a � b"
    assert (
        extract_page_text("<main>" + "<div><b>" * 50_000 + "deep" + "</i>" * 50_000)
        == "deep"
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    pages_df = odd_docs.selectExpr("*", "concat('<article><p>', text) AS html")
    extracted_df = extract_main_text(pages_df)
    expected = [(row[0], (row[1] or "").strip()) for row in EDGE_CASE_ROWS]
    assert_rows(extracted_df.select("doc_id", "text"), expected)
    assert_columns_preserved(extracted_df)
    assert extract_main_text(no_docs.withColumnRenamed("text", "html")).isEmpty()
