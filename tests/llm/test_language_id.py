import random
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table
from panelcast.llm.language_id import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from panelcast.runtime import create_small_dataframe
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

ROWS_SCHEMA = "id string, text string, declared string, host string"
COLUMNS = {"key": "id", "text": "text", "declared": "declared", "host": "host"}


@pytest.fixture(scope="module")
def identify(spark):
    examples = [
        (generate_text(300, n, code) + " taxi" * 5, code)
        for code in ("de", "en", "fr")
        for n in range(10)
    ]
    model = fit_text_model(
        create_small_dataframe(spark, examples, "text string, lang string"),
        F.col("text"),
        F.col("lang"),
    )

    def predict(rows):
        df = create_small_dataframe(spark, rows, ROWS_SCHEMA).withColumns(
            {"own": F.lit(0), "language": F.lit(0)}
        )
        return identify_languages(
            df, model, **{param: F.col(name) for param, name in COLUMNS.items()}
        )

    return predict


def test_identifies_held_out_documents_from_text_alone(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    model = fit_text_model(
        docs_df.filter("doc_id % 2 = 0"), F.col("text"), F.col("lang")
    )
    null_col = F.lit(None).cast("string")
    held_out_df = docs_df.filter("doc_id % 2 = 1")
    result_df = identify_languages(
        held_out_df,
        model,
        key=F.col("lang"),
        text=F.col("text"),
        declared=null_col,
        host=null_col,
    )
    assert (
        result_df.filter("accepted AND language = key").count()
        > 0.99 * held_out_df.count()
    )


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(identify):
    hosts = {"de": "www.eins.org", "en": "www.two.org", "fr": "www.trois.org"}
    context_rows = [
        ("", generate_text(30, n, code), code, host)
        for code, host in hosts.items()
        for n in range(20)
    ]
    query_rows = [
        ("by declaration", "taxi", "FR-ca", None),
        ("by host", "taxi", None, "WWW.eins.org:80"),
        ("by domain", "taxi", None, "new.trois.org"),
        ("by suffix", "taxi", None, "unseen.at"),
        ("by text", generate_text(30, 99, "en"), "de", "www.eins.org"),
    ]
    assert dict(
        collect_sorted_rows(
            identify(context_rows + query_rows).filter("key != '' AND accepted"),
            "key",
            "language",
        )
    ) == {
        "by declaration": "fr",
        "by host": "de",
        "by domain": "fr",
        "by suffix": "de",
        "by text": "en",
    }


def test_language_declared_by_every_page_is_uninformative(identify):
    context_rows = [
        ("", generate_text(30, n, code), "en", None)
        for n, code in enumerate(["de"] * 80 + ["en"] * 5)
    ]
    assert collect_sorted_rows(
        identify([*context_rows, ("asked", "taxi", "en", None)]).filter(
            "key = 'asked'"
        ),
        "language",
    ) == [("de",)]


def test_handles_edge_case_rows(identify):
    long_text = generate_text(20, 0, "de") + " " + generate_text(100_000, 0, "fr")
    rows = [
        ("a", None, "en", "x.de"),
        ("b", "", "?", ""),
        ("c", "12 + 3", None, "."),
        ("d", "совсем другой", "", None),
    ]
    actual = collect_sorted_rows(
        identify(rows + [(None, long_text, None, None)] * 2),
        "key",
        "language",
        "accepted",
    )
    assert actual == [(None, "fr", True)] * 2 + [(key, "und", False) for key in "abcd"]


def test_model_covers_every_language_in_large_label_set(spark):
    # Synthetic languages, each with a single unique word.
    codes = list(map("".join, product(ascii_lowercase, repeat=2)))[:205]
    texts = [
        ("".join(random.Random(code).choices(ascii_lowercase, k=30)) + " ") * 5
        for code in codes
    ]
    docs_df = create_small_dataframe(
        spark, zip(texts, codes), "text string, lang string"
    ).coalesce(1)
    text, label = F.col("text"), F.col("lang")
    model = fit_text_model(docs_df, text, label)
    assert model.languages == ("und", *codes)
    result_df = identify_languages(
        docs_df,
        model,
        key=label,
        text=text,
        declared=label,
        host=F.lit(None).cast("string"),
    )
    assert collect_sorted_rows(result_df, "key", "language", "accepted") == [
        (code, code, True) for code in codes
    ]


def test_exceeding_max_languages_raises_descriptive_error(spark):
    docs_df = create_small_dataframe(
        spark,
        [("taxi", code) for code in ("de", "en", "fr")],
        "text string, lang string",
    )
    with pytest.raises(ValueError, match="3 language labels, but max_languages is 2"):
        fit_text_model(docs_df, F.col("text"), F.col("lang"), max_languages=2)


def test_extracts_declared_language_from_html(spark):
    pages = [
        "<HTML dir=ltr lang='de-AT'>",
        '<meta content="fr" http-equiv="Content-Language">',
        "<p lang=es>",
        None,
    ]
    pages_df = create_small_dataframe(spark, enumerate(pages), "id int, html string")
    assert collect_sorted_rows(
        pages_df.select("id", extract_declared_language(F.col("html")))
    ) == list(enumerate(["de-AT", "fr", None, None]))
