"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability p that each token kind is in the content region. A word
scores -log(1 - p), which is positive, and a tag scores log(p), which is negative. A linear scan finds the
contiguous region with the highest sum. Boilerplate within that region, such as ads, is removed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.joins import named
from panelcast.llm.markup import (
    BOILERPLATE,
    PARAGRAPH_WORDS,
    Token,
    iter_ancestors,
    to_plain_text,
    tokenize,
)
from panelcast.llm.texts import sliced_udf, whole_text

# (zone, role, element name if the token is a tag). The zone is "outside" for tokens outside the element that
# contains the page's story. Within that element, it is "inside" or "outside" an article on pages with article
# markup, and "unmarked" on pages without it.
TokenKind = tuple[str, str, str]

# Prior probability of being content for each role, as (word, tag).
_PRIOR_PROBABILITIES = {
    "prose": (0.7, 0.9),
    "inline": (0.7, 0.95),
    "list": (0.5, 0.8),
    "link": (0.1, 0.5),
    "container": (0.3, 0.02),
    "article": (0.3, 0.001),
    BOILERPLATE: (0.001, 0.01),
}
_PRIOR_TOKENS = 20
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model, backed by a (content count, total count) pair for each token kind."""

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)

    def of(self, kind: TokenKind) -> float:
        zone, role, tag = kind
        prior = _PRIOR_PROBABILITIES[role][bool(tag)]
        if zone == "outside":
            prior /= 20
        elif zone == "inside" and role != "article" and (tag or role != BOILERPLATE):
            prior = 1 - (1 - prior) / 5
        n_content, n_total = self.counts.get(kind, (0, 0))
        probability = (n_content + _PRIOR_TOKENS * prior) / (n_total + _PRIOR_TOKENS)
        probability = min(max(probability, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
        return math.log(probability) if tag else -math.log1p(-probability)


def fit_weights(
    pages: DataFrame, html_column: str = "html", sample_pages: int = 5_000
) -> TokenWeights:
    """Fit token weights on about ``sample_pages`` pages whose markup labels their content.

    The label is the page's ``<article>`` or ``<main>`` element with the most words; to label a page manually,
    wrap its content in one. Each page is also counted with these elements masked, which trains the weights
    for pages that have none. Falls back to the built-in priors if there are no labelled pages.
    """

    def kernel(batch: pa.Array) -> pa.Array:
        counts = [
            Counter(_labelled_tokens(tokenize(page))).items()
            for page in batch.to_pylist()
        ]
        string_fields = dict.fromkeys(("zone", "role", "tag"), pa.string())
        entry_type = pa.struct(string_fields | {"content": pa.bool_(), "n": pa.int64()})
        return pa.array(
            [[(*kind, label, n) for (kind, label), n in page] for page in counts],
            pa.list_(entry_type),
        )

    labelled = pages.select(whole_text(named(html_column)).alias("html")).filter(
        "html RLIKE '(?i)<(article|main)'"
    )
    sample = labelled.filter(
        F.pmod(F.xxhash64("html"), max(labelled.count(), 1)) < sample_pages
    )
    count_udf = sliced_udf(
        kernel,
        "array<struct<zone: string, role: string, tag: string, content: boolean, n: long>>",
    )
    tokens = sample.select(count_udf("html").alias("counts")).select(F.inline("counts"))
    totals = tokens.groupBy("zone", "role", "tag").agg(
        F.sum(F.col("content").cast("long") * F.col("n")), F.sum("n")
    )
    return TokenWeights(
        {
            (zone, role, tag): (n_content, n_total)
            for zone, role, tag, n_content, n_total in totals.collect()
        }
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each full page. Requires no shuffle.

    Character references are decoded, and blocks and words are joined by single spaces. A page that is null,
    empty or all boilerplate yields an empty string. Ties between regions go to the first. Rows are processed
    independently, so duplicate rows and nulls in other columns pass through.
    """

    def kernel(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, weights) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", sliced_udf(kernel, "string")(whole_text(named(html_column)))
    )


def extract_page_text(page: str, weights: TokenWeights) -> str:
    """Return the text of a page's highest-scoring region."""
    tokens = tokenize(page)
    kinds = _classify_tokens(tokens, marked=bool(_words_per_article(tokens)))
    weight_by_kind = {kind: weights.of(kind) for kind in set(kinds)}
    scores = (
        weight_by_kind[kind] * (1 if token.tag else token.n_words)
        for token, kind in zip(tokens, kinds)
    )
    return to_plain_text(tokens[find_best_region(scores)])


def find_best_region(scores: Iterable[float]) -> slice:
    """Find the first contiguous slice with the maximum positive sum, using Kadane's algorithm."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    total = 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best_sum:
            best, best_sum = slice(start, end), total
    return best


def _find_story_range(tokens: list[Token]) -> range:
    """Return the token range of the smallest element that has the headline and a body and is not a story fragment.

    A body is the container with the most words, or at least two paragraphs totalling half as many. Fragments are
    sections, elements nested in an article, and elements whose attributes repeat. Falls back to the whole page
    unless exactly one headline is followed by a paragraph.
    """
    full_range = range(len(tokens))
    word_counts = [token.body_words for token in tokens]
    cum_words = [0, *accumulate(word_counts)]
    cum_paragraphs = [0, *accumulate(n >= PARAGRAPH_WORDS for n in word_counts)]
    h1_positions = [
        i
        for i, token in enumerate(tokens)
        if token.tag == "h1" and token.role == "prose"
    ]
    spans_after_h1 = list(pairwise([*h1_positions, len(tokens)]))[1::2]
    headlines = [
        start
        for start, end in spans_after_h1
        if cum_paragraphs[end] > cum_paragraphs[start]
    ]
    if len(headlines) != 1:
        return full_range

    words_per_container = Counter()
    for token, n_words in zip(tokens, word_counts):
        words_per_container[token.box] += n_words
    [(largest_container, max_words)] = words_per_container.most_common(1)
    attribute_counts = Counter(
        (token.depth, token.attributes) for token in tokens if token.attributes
    )
    ancestors = list(iter_ancestors(tokens, headlines[0]))
    nearest_article = next(
        (
            level
            for level, (start_tag, _) in enumerate(ancestors)
            if start_tag.tag == "article"
        ),
        0,
    )
    for start_tag, span in ancestors[nearest_article:]:
        n_paragraphs, n_words = (
            totals[span.stop] - totals[headlines[0]]
            for totals in (cum_paragraphs, cum_words)
        )
        has_body = (
            n_paragraphs
            and largest_container in span
            or n_paragraphs >= 2
            and 2 * n_words >= max_words
        )
        if (
            has_body
            and start_tag.tag != "section"
            and attribute_counts[start_tag.depth, start_tag.attributes] < 2
        ):
            return span
    return full_range


def _classify_tokens(tokens: list[Token], marked: bool) -> list[TokenKind]:
    story_range = _find_story_range(tokens)
    return [
        _classify_token(token, marked, i in story_range)
        for i, token in enumerate(tokens)
    ]


def _classify_token(token: Token, marked: bool, in_story: bool) -> TokenKind:
    zone = (
        "outside"
        if not in_story or marked and not token.article
        else "inside" if marked else "unmarked"
    )
    # Container and boilerplate tags can have any name, so map them to "*" to bound the number of token kinds.
    return (
        zone,
        token.role,
        "*" if token.tag and token.role in ("container", BOILERPLATE) else token.tag,
    )


def _words_per_article(tokens: list[Token]) -> Counter:
    word_counts = Counter()
    for token in tokens:
        if token.article and token.n_words and token.role != BOILERPLATE:
            word_counts[token.article] += token.n_words
    return word_counts


def _labelled_tokens(tokens: list[Token]) -> Iterator[tuple[TokenKind, bool]]:
    """Yield ``(kind, is_content)`` for every word and tag, once with article markup and once with it masked."""
    for article, _ in _words_per_article(tokens).most_common(1):
        positions = [i for i, token in enumerate(tokens) if token.article == article]
        for marked in (True, False):
            for pos, (token, kind) in enumerate(
                zip(tokens, _classify_tokens(tokens, marked))
            ):
                is_content = positions[0] <= pos <= positions[-1] and (
                    bool(token.tag) or token.role != BOILERPLATE
                )
                yield from [(kind, is_content)] * (1 if token.tag else token.n_words)
