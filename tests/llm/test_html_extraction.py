import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm.html_extraction import (
    TokenWeights,
    find_best_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from panelcast.llm.inputs import read_table
from panelcast.runtime import create_small_dataframe
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

A, B, C = (generate_text(40, seed) for seed in range(3))
MENU = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8))

LAYOUTS = {
    "marked article": (
        f"""<!DOCTYPE html><title>T</title><style>p{{}}</style><script>x = "</p><p>{C}"</script>
        <header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><div class="cookie-notice">{C}</div>
        <article><h1>Fish &amp; chips</h1><p>{A}<br>next<!-- {C} --><p>un<b>bro</b>ken\n &#233;&lt;p&gt;</p>
        <div class="ad"><p>{C}</p></div><p>{B}</p><p>End.</p></article>
        <section id="comments"><article><p>{C} {C} {C}</p></article></section><footer>{C}</footer>""",
        f"Fish & chips {A} next unbroken é<p> {B} End.",
    ),
    "one word among long furniture": (
        f"<div class=ad>{C}</div><article><p>Hi</article><footer>{C}",
        "Hi",
    ),
    "lists, tables and links": (
        f"<main><h2>Top</h2><p>{A} <a href=x>see</a></p><table><tr><td>1<td>2</table><ul><li>one<li>two</ul></main>",
        f"Top {A} see 1 2 one two",
    ),
    "nested containers": (
        f"<article><header><h1>Title</h1></header><div><div><p>{A}</p></div></div><div>Last</div></article><p>{C}",
        f"Title {A} Last",
    ),
    "no hints at all": (
        f"<div><ul>{MENU}</ul></div><div><h1>A title</h1><p>{A}</p><p>{B}</p></div><div><div>All rights</div></div>",
        f"A title {A} {B}",
    ),
    "labelled containers": (
        f"<div id=header>{C}</div><div class='post has-comments'><p>{A}<form><p>{C}</form><p>{B}</div>"
        f"<div class=sidebar><p>{C}</div>",
        f"{A} {B}",
    ),
    "a form around the whole page": (
        f"<form><nav>{MENU}</nav><div><h1>Title</h1><p>{A}</p></div><div class=ad><p>{C}</div></form>",
        f"Title {A}",
    ),
    "wrappers named after what else they hold": (
        f"<div class=content-sidebar-wrap><article class='post comments-open'><header><h1>Title</h1></header>"
        f"<p>{A}</article><div class=sidebar><p>{C} {C}</div></div>",
        f"Title {A}",
    ),
    "only furniture around an empty article": (
        f"<div id=header><h1>Site</h1><p>{C}</div><article></article><div id=comments><p>{C}</div>",
        "",
    ),
    "unlabelled prose beside the story": (
        f"<div><h1>Site</h1></div><div><div><h1>Title</h1><p>{A}<p>{B}</div>"
        f"<div><div><p>{C} {C} {C}</div><div><p>{C}</div></div></div><div><p>{C}</div>",
        f"Title {A} {B}",
    ),
    "a summary apart from the body": (
        f"<div><p>{C}</div><div><div><h1>Title</h1><p>{B}</div><div><p>{A}<p>{A}</div></div><div><p>{C}</div>",
        f"Title {B} {A} {A}",
    ),
    "a table as layout": (
        f"<table><tr><td><p>{C}</p></td><td><h1>Title</h1><p>{A}</p><p>{B}</p></td><td><p>{C}</p></td></tr></table>",
        f"Title {A} {B}",
    ),
    "teasers marked as articles": (
        f"<main><article><div><h1>Title</h1><p>{A}<p>{A}</div><div><p>{B}</div></article><article><p>{C}</article>",
        f"Title {A} {A} {B}",
    ),
    "a headline for each section": (
        f"<section><h1>One</h1><p>{A}<p>{A}</section><section><h1>Two</h1><p>{B}</section>",
        f"One {A} {A} Two {B}",
    ),
    "furniture that only its heading names": (
        f"<article><p>{A}<h2 id=comments>Comments</h2><p>{B}<div> <h3>12 Comments</h3><div><p>{C}</div></div>",
        f"{A} Comments {B}",
    ),
    "labels in camel case": (
        f"<article><p>{A}<div class=inlineAdSlot><p>{C}</div><p>{B}</article>",
        f"{A} {B}",
    ),
    "a body without paragraph tags": (
        f"<div><h1>Title</h1><p>{A}</div><div>{B} {B} {B}</div>",
        f"Title {A} {B} {B} {B}",
    ),
    "the site's name as the only headline": (
        f"<div id=header><h1>Site</h1><p>{C}</div><div>{A}</div>",
        A,
    ),
    "a story in sections": (
        f"<main><section><h1>Title</h1><p>{A}<p>{A}</section><section><h2>More</h2><p>{B}</section></main>",
        f"Title {A} {A} More {B}",
    ),
    "a story split around an advert": (
        f"<div><div class=part><h1>Title</h1><p>{A}<p>{A}</div><div class=ad>{C}</div><div class=part><p>{B}</div>"
        f"</div><div><p>{C}</div>",
        f"Title {A} {A} {B}",
    ),
    "no markup": ("1 < 2 and\tso on", "1 < 2 and so on"),
}


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return fit_weights(read_table(spark, small_dir, "pages"))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_is_maximum_sum_subarray(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_best_region(scores)]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_fitted_and_prior_weights(weights, layout):
    page, expected = LAYOUTS[layout]
    assert extract_page_text(page, weights) == expected
    assert extract_page_text(page, TokenWeights()) == expected


def test_words_score_positive_and_tags_negative(weights):
    assert weights.counts and all(
        (weights.of(kind) < 0) == bool(kind[2]) for kind in weights.counts
    )


def test_weights_fitted_on_labelled_pages_generalize_to_unlabelled_pages(spark):
    labelled = f"<article><ul><li>{A}</ul></article><div><p>{C}</p></div>"
    unlabelled = f"<div><ul><li>{B}</ul></div><div><p>{C}</p></div>"
    assert C in extract_page_text(unlabelled, TokenWeights())
    assert (
        extract_page_text(
            unlabelled,
            fit_weights(
                create_small_dataframe(spark, [(labelled,)] * 30, "html string")
            ),
        )
        == B
    )


def test_handles_edge_case_pages(spark, weights):
    long_text = generate_text(200_000, 5)
    pages = [
        None,
        "",
        "<nav>x",
        "<div>" * 50_000 + "deep",
        '<a b="' * 50_000,
        "<!--" * 50_000,
        f"<p>{long_text}",
        "x",
        "x",
    ]
    pages_df = create_small_dataframe(
        spark, enumerate([*pages, "&#" + "9" * 9_000]), "page_id long, html string"
    )
    actual = collect_sorted_rows(
        extract_main_text(pages_df.withColumn("text", F.lit(0)), weights),
        "page_id",
        "text",
    )
    assert [text for _, text in actual] == [
        "",
        "",
        "",
        "deep",
        "",
        "",
        long_text,
        "x",
        "x",
        "�",
    ]
