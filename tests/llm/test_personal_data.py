"""Tests for PII sanitization. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from panelcast.llm import personal_data
from panelcast.llm.personal_data import DisclosureSettings, sanitize
from panelcast.runtime import create_small_dataframe
from tests.llm.support import TEXT_SCHEMA, generate_text, has_python_udf
from tests.support import get_physical_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(match)))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def pattern_spans(text):
    candidates = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, is_valid, match in candidates
        if is_valid(match[0])
    ]


def test_entity_spans_match_reference_regexes(spark):
    fragments = [*"@@.. -+_(7😀é\n", "a", "b.c", "x@y.z", "1.2.3.4", "0255.", "256"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 0199"]
    rng = random.Random(0)
    docs = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(1_500)]
    sanitized_df = sanitize(create_small_dataframe(spark, docs, TEXT_SCHEMA))
    assert not has_python_udf(get_physical_plan(sanitized_df))
    for row in sanitized_df.collect():
        assert [
            span[:3] for span in row.pii_spans if span.kind != "term"
        ] == pattern_spans(row.text)
        fragments, position = [], 0
        for span in sorted(
            row.pii_spans, key=lambda span: (span.start, -span.end, span.kind)
        ):
            if span.end > position:
                fragments += [row.text[position : span.start], span.replacement]
                position = span.end
        assert row.sanitized_text == "".join(fragments) + row.text[position:]


def test_generalizes_or_redacts_identifying_terms_and_preserves_other_text(spark):
    texts = [
        "Write to Thaddeus at Qzx, t@example.org, about the plan",
        "the desk of THADDEUS (Qzx) reads T@example.org",
        *["Solitary wrote once from s@example.org"] * 3,
        "Ada Quill grows Zinnias",
        "zinnias won ada quill a prize",
        *(
            f"the desk reads about the plan of {generate_text(9, n)}, to write at"
            for n in range(60)
        ),
    ]
    sanitized_df = sanitize(
        create_small_dataframe(spark, enumerate(texts), TEXT_SCHEMA),
        DisclosureSettings(protected=["Ada Quill"]),
    )
    assert [row.sanitized_text for row in sanitized_df.orderBy("doc_id").collect()] == [
        "Write to th* at [REMOVED], [EMAIL], about the plan",
        "the desk of th* ([REMOVED]) reads [EMAIL]",
        *["Solitary wrote once from [EMAIL]"] * 3,
        "[LISTED] grows [REMOVED]",
        "[REMOVED] won [LISTED] a prize",
        *texts[7:],
    ]


def test_masks_terms_regardless_of_distance_from_entity(spark):
    filler = "the plan of the desk " * 40
    masked_texts = [
        f"By th* {filler} t@example.org",
        f"By th* again {filler} t@example.org",
        "[REMOVED] z@example.org",
        "[REMOVED] again z@example.org",
        f"[REMOVED] {filler} z@example.org",
    ]
    texts = [
        text.replace("th*", "Thaddeus").replace("[REMOVED]", "Zinnia")
        for text in masked_texts
    ]
    clean_texts = [f"By {generate_text(3, n)} again {filler}" for n in range(300)]
    rows = (
        sanitize(
            create_small_dataframe(spark, enumerate(texts + clean_texts), TEXT_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitized_text for row in rows] == [
        re.sub(r"\S+@\S+", "[EMAIL]", text) for text in masked_texts
    ] + clean_texts


def test_masked_terms_match_brute_force_with_duplicate_and_chunked_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(personal_data, "PAIRS_PER_PIECE", 20)
    rng, texts = random.Random(0), []
    for _ in range(150):
        authors = rng.sample(range(30), rng.choice([0, 0, 1, 3]))
        words = [f"w{rng.randrange(1_500)}" for _ in range(70)] + [
            f"a{n}@example.org" for n in authors
        ]
        words += [f"{rng.choice('ab')}{n}" for n in authors]
        texts += [" ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 3])

    words = {text: set(re.findall(r"\w+", text)) for text in texts}
    entities = {text: re.findall(r"\S+@\S+", text) for text in texts}
    pairs = {text: list(product(entities[text], words[text])) for text in texts}
    doc_freq = Counter(
        item for text in texts for item in (*words[text], *entities[text], *pairs[text])
    )
    distinct_text_counts = Counter(
        pair for text_pairs in pairs.values() for pair in text_pairs
    )

    def is_identifying(entity, term):
        pmi = math.log(
            len(texts) * doc_freq[entity, term] / (doc_freq[entity] * doc_freq[term])
        )
        return distinct_text_counts[entity, term] >= 2 and pmi >= 0.9 * math.log(
            len(texts) / doc_freq[entity]
        )

    expected = {
        text: {term for entity, term in pairs[text] if is_identifying(entity, term)}
        for text in texts
    }
    for row in sanitize(
        create_small_dataframe(spark, enumerate(texts), TEXT_SCHEMA)
    ).collect():
        actual = {
            row.text[span.start : span.end]
            for span in row.pii_spans
            if span.kind == "term"
        }
        assert actual == expected[row.text] & set(row.text.split())


def test_handles_edge_case_rows_and_long_character_runs(spark):
    long_runs = "a" * 200_000 + " " + "1 " * 100_000 + "x" + "7" * 200_000
    expected = {
        None: None,
        "": "",
        "10.0.0.1": "[IP]",
        long_runs + " b@c.d": long_runs + " [EMAIL]",
        "a@" + "b." * 50_000 + "c": "[EMAIL]",
        "é 10.0.0.2, " * 10_000: "é [IP], " * 10_000,
        "é": "é",
    }
    docs_df = create_small_dataframe(
        spark, [(None, text) for text in expected] * 2, TEXT_SCHEMA
    )
    conflicting_cols_df = docs_df.withColumns(
        {name: F.lit(0) for name in ("document", "whole_text", "pii_spans", "row")}
    )
    rows = sanitize(conflicting_cols_df).collect()
    assert len(rows) == 2 * len(expected) and {row.document for row in rows} == {0}
    assert [row.sanitized_text == expected[row.text] for row in rows] == [True] * len(
        rows
    )
