"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016), in built-in functions.

Patterns find the protected entities. Masking them is not enough, as a rare word in the same text can give the
entity away. The corpus tells how much: with N documents, entity e carries log(N / n(e)) of information, and
term t discloses the pointwise mutual information log(N n(e, t) / (n(e) n(t))) of it. Each n counts whole documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.joins import lookup_join, named, row_key, unique_column_name
from panelcast.llm.spans import find_all, sort_spans, let, replace_spans
from panelcast.llm.texts import whole_text
from panelcast.runtime import materialize, parallelism

LISTED, TERM = "listed", "term"
REMOVED = "[REMOVED]"

# A document with more pairs of an entity and a term is dealt into several pieces, so that no task gets them all.
PAIRS_PER_PIECE = 100_000

_WORD_CHAR = r"[\p{L}\p{M}\p{N}]"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string, value: string>>"


@dataclass(frozen=True)
class DisclosureSettings:
    """When a term counts as giving an entity away.

    It must disclose at least ``max_disclosure`` of the entity's information. A term co-occurs with an entity
    anywhere in a document, and must do so in ``min_contexts`` differently worded documents, so that one document
    and its word-for-word copies prove nothing. ``protected`` lists further entities, such as names.
    """

    max_disclosure: float = 0.9
    min_contexts: int = 2
    protected: Sequence[str] = ()


class _Detector(NamedTuple):
    kind: str
    pattern: str
    worth_a_look: Callable[[Column], Column] = lambda text: F.lit(True)
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    canonical: Callable[[Column], Column] = F.lower


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return let(
            digit.cast("int") * (place % 2 + 1),
            lambda term: F.when(term > 9, term - 9).otherwise(term),
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda subtotal, term: subtotal + term)
    return F.length(_extract_digits(match)).between(13, 19) & (total % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# The look-behinds and possessive repeats change no match. They keep long runs from taking quadratic time or
# overflowing the stack.
_DETECTORS = (
    _Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
    ),
    _Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_digit,
        _is_ip_address,
    ),
    _Detector(
        "card", r"[0-9](?:[ -]?[0-9])++", _has_digit, _is_card_number, _extract_digits
    ),
    _Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        _is_phone,
        _extract_digits,
    ),
)
PATTERN_KINDS = tuple(detector.kind for detector in _DETECTORS)


def sanitize(
    docs: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    spans_column: str = "pii_spans",
    output_column: str = "sanitized_text",
) -> DataFrame:
    """Add each row's spans ``(kind, start, end, replacement)`` and its text with the replacements made.

    Entities become their kind, such as ``[EMAIL]``. A term that gives one of them away is replaced throughout
    every document that holds that entity: by its first letters and ``*`` if that wider term discloses little
    enough, else by ``[REMOVED]``. Texts without an entity stay as they are.

    Spans are ordered by kind (``PATTERN_KINDS``, listed, term), then start; kinds may overlap. Whole texts are
    searched. A null text has no spans and stays null. Ids may be null or repeated, and every row counts as a
    document. Columns that have the outputs' names are replaced. An empty table gives an empty result.
    """
    key, terms, text = (
        unique_column_name(wish, docs)
        for wish in ("document", "revealing_terms", "whole_text")
    )
    rows = docs.withColumns(
        {key: row_key(id_column, text_column), text: whole_text(named(text_column))}
    )
    replacements = _build_term_replacements(
        rows.select(key, text).toDF("document", "text"), settings
    )
    rows = lookup_join(rows, materialize(replacements.toDF(key, terms)), key, "left")

    entities = _find_entity_spans(F.col(text), settings.protected)
    spans = let(
        entities,
        lambda found: F.concat(
            found, _find_term_spans(F.col(text), F.col(terms), found)
        ),
    )
    rows = rows.withColumn(
        spans_column, F.transform(spans, lambda span: span.dropFields("value"))
    )
    sanitized = F.when(
        named(text_column).isNotNull(), replace_spans(F.col(text), named(spans_column))
    )
    return rows.withColumn(output_column, sanitized).drop(key, terms, text)


def _span(kind: str, match: Column, replacement: Column, value: Column) -> Column:
    place = match["start"].alias("start"), match["end"].alias("end")
    return F.struct(
        F.lit(kind).alias("kind"),
        *place,
        replacement.alias("replacement"),
        value.alias("value"),
    )


def _find_entity_spans(text: Column, protected: Sequence[str]) -> Column:
    def detect(detector: _Detector) -> Column:
        mask = F.lit(f"[{detector.kind.upper()}]")
        valid = F.filter(
            find_all(text, detector.pattern),
            lambda match: detector.valid(match["value"]),
        )
        spans = F.transform(
            valid,
            lambda match: _span(
                detector.kind, match, mask, detector.canonical(match["value"])
            ),
        )
        return F.when(detector.worth_a_look(text), spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    detectors = list(_DETECTORS)
    if names := "|".join(
        map(re.escape, sorted(filter(None, protected), key=len, reverse=True))
    ):
        detectors.append(
            _Detector(LISTED, f"(?iu)(?<!{_WORD_CHAR})(?:{names})(?!{_WORD_CHAR})")
        )
    return F.concat(*map(detect, detectors))


def _find_term_spans(text: Column, replacements: Column, entities: Column) -> Column:
    """Locate the words that have a replacement, unless they are part of an entity."""

    def as_span(word: Column) -> Column:
        return _span(
            TERM,
            word,
            F.try_element_at(replacements, F.lower(word["value"])),
            word["value"],
        )

    words = F.transform(find_all(text, _WORD_CHAR + "+"), as_span)
    ordered = sort_spans(
        F.concat(
            entities, F.filter(words, lambda span: span["replacement"].isNotNull())
        )
    )
    visible = F.filter(
        ordered, lambda span: (span["kind"] == TERM) & (span["end"] > span["covered"])
    )
    spans = F.transform(visible, lambda span: span.dropFields("covered"))
    return F.when(replacements.isNotNull(), spans).otherwise(
        F.array().cast(_SPANS_TYPE)
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_CHAR + "+"), 0)


def _generalize(word: Column) -> Column:
    return F.concat(F.left(word, F.least(F.length(word) - 1, F.lit(2))), F.lit("*"))


def _expand_terms(words: Column) -> Column:
    """List the distinct words and their generalisations, which are judged like any other term."""
    return let(
        F.array_distinct(words),
        lambda seen: F.concat(seen, F.array_distinct(F.transform(seen, _generalize))),
    )


def _extract_entities_and_words(text: Column, protected: Sequence[str]) -> Column:
    """Describe a text that has entities: their hashes, its distinct words, and a ``wording`` that its copies share."""

    def describe(entities: Column, words: Column) -> Column:
        wording = F.xxhash64(entities, words).alias("wording")
        return F.array(
            F.struct(
                wording,
                entities.alias("entities"),
                F.array_distinct(words).alias("words"),
            )
        )

    def if_any(entities: Column) -> Column:
        return F.when(
            F.size(entities) > 0,
            let(_extract_words(text), lambda words: describe(entities, words)),
        )

    hashes = F.transform(
        _find_entity_spans(text, protected),
        lambda span: F.xxhash64(span["kind"], span["value"]),
    )
    return let(F.array_distinct(hashes), if_any)


def _build_term_replacements(
    texts: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Return, for each document that has revealing words, a map from each to what replaces it."""
    holders = materialize(
        texts.select(
            "document",
            F.inline(_extract_entities_and_words(F.col("text"), settings.protected)),
        )
    )
    shared = (F.first(name).alias(name) for name in ("entities", "words"))
    wordings = materialize(
        holders.groupBy("wording").agg(F.count("*").alias("n_copies"), *shared)
    )
    n_documents = texts.count()

    def reveals(n_both: Column) -> Column:
        information = F.log(float(n_documents) / F.col("n_entity"))
        disclosed = information + F.log(n_both / F.col("n_term"))
        return F.try_divide(disclosed, information) >= settings.max_disclosure

    # A pair occurs no more often than the rarer of the two, so those left out could not reach the threshold.
    pairs = _build_entity_term_pairs(texts, wordings, settings).filter(
        reveals(F.least("n_entity", "n_term"))
    )
    counted = _count_with_min_support(
        pairs, ["entity", "term", "n_entity", "n_term"], "n_both", settings
    )
    revealing = materialize(
        counted.filter(reveals(F.col("n_both"))).select("entity", "term")
    )

    words = pairs.filter(~F.col("term").endswith("*")).select(
        "wording", "entity", "term"
    )
    words = lookup_join(
        words, revealing, ["entity", "term"], "semi", spread_by="wording"
    )
    words = words.withColumn("wider", _generalize(F.col("term")))
    too_narrow = revealing.select(
        "entity", F.col("term").alias("wider"), F.lit(True).alias("too_narrow")
    )
    judged = lookup_join(
        words, too_narrow, ["entity", "wider"], "left", spread_by="wording"
    )
    replacement = F.when(F.bool_or("too_narrow"), F.lit(REMOVED)).otherwise(
        F.col("wider")
    )
    chosen = judged.groupBy("wording", "term", "wider").agg(
        replacement.alias("replacement")
    )
    by_word = F.map_from_entries(F.collect_list(F.struct("term", "replacement"))).alias(
        "replacements"
    )
    replacements = materialize(chosen.groupBy("wording").agg(by_word))
    documents = holders.select("document", "wording").distinct()
    return lookup_join(documents, replacements, "wording", spread_by="document").select(
        "document", "replacements"
    )


def _count_with_min_support(
    rows: DataFrame, keys: list[str], count_name: str, settings: DisclosureSettings
) -> DataFrame:
    """Count the documents of the keys that occur in enough wordings, from one row per key and wording."""
    counts = rows.groupBy(keys).agg(
        F.sum("n_copies").alias(count_name), F.count("*").alias("n_wordings")
    )
    return counts.filter(F.col("n_wordings") >= settings.min_contexts).drop(
        "n_wordings"
    )


def _build_entity_term_pairs(
    texts: DataFrame, wordings: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Pair each wording's entities with its terms, and say how many documents of the corpus hold either.

    Entities and terms that are too rare to co-occur ``min_contexts`` times are left out.
    """
    n_pairs = F.size("entities").cast("long") * F.size("words")
    wordings = wordings.withColumn("n_pieces", F.floor(n_pairs / PAIRS_PER_PIECE) + 1)
    held = wordings.select(
        "wording", "n_copies", "n_pieces", F.explode("entities").alias("entity")
    )
    entities = materialize(
        _count_with_min_support(held, ["entity"], "n_entity", settings)
    )
    held = lookup_join(held, entities, "entity", spread_by="wording")

    wanted = lookup_join(
        wordings, materialize(held.select("wording").distinct()), "wording", "semi"
    )
    terms = wanted.select(
        "wording", "n_pieces", F.explode(_expand_terms(F.col("words"))).alias("term")
    )
    vocabulary = texts.select(
        F.explode(_expand_terms(_extract_words(F.col("text")))).alias("term")
    )
    frequencies = vocabulary.groupBy("term").agg(F.count("*").alias("n_term"))
    frequencies = frequencies.filter(F.col("n_term") >= settings.min_contexts)
    frequencies = materialize(frequencies.join(terms.select("term").distinct(), "term"))
    terms = lookup_join(terms, frequencies, "term", spread_by="wording")

    by_piece = ["wording", "piece"]
    terms = terms.withColumn(
        "piece", F.pmod(F.xxhash64("term"), F.col("n_pieces"))
    ).drop("n_pieces")
    held = held.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
    ).drop("n_pieces")
    return terms.repartition(parallelism(texts.sparkSession), *by_piece).join(
        held.hint("merge"), by_piece
    )
