"""Language identification by Bayesian fusion of a page's text and origin metadata.

    P(language | page)  ~  P(text | language) P(declared | language) P(language | suffix, domain, host)

The text model is naive Bayes over byte trigrams. The other two factors are estimated from the corpus itself, by
summing the text-only posteriors per declared language and per host. Distributions are smoothed hierarchically:
host towards domain, domain towards suffix (TLD), and suffix towards the corpus. The sums are leave-one-out, so a
row's own text is not double-counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import matrix_to_lists
from panelcast.llm.joins import lookup_join
from panelcast.llm.spans import let
from panelcast.llm.texts import (
    fold_case,
    is_letter,
    limit_batch_bytes,
    segment_sums,
    slice_bounds,
    sliced_udf,
    to_padded_bytes,
    whole_text,
)
from panelcast.runtime import materialize

UNDETERMINED = "und"

# Country-code TLDs with a single dominant language.
_TLDS_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_BUCKET_BITS = 16
_TRIGRAM_SMOOTHING = 0.05  # minimum fraction of a language's trigram mass spread uniformly over all buckets
_UNIFORM_SMOOTHING = 0.02  # assumed fraction of pages with a misleading origin or declaration, so text can override both
_PRIOR_ROWS = 5.0  # pseudo-count of the parent level's prior, in rows
_DECLARED_LANGUAGE_ACCURACY = 0.9  # prior estimate, updated from the corpus
_TLD_ACCURACY = 0.7  # prior estimate, updated from the corpus


@dataclass(frozen=True)
class TextModel:
    """Per-language log probability ratios of each trigram bucket, relative to a uniform distribution.

    The first language is ``UNDETERMINED``, the uniform distribution itself. It covers texts in unknown languages.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def parse_language_code(tag: Column) -> Column:
    """Extract the language code from a tag such as ``en-GB``, or null if it specifies no language."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def extract_declared_language(html: Column) -> Column:
    """Return the language tag of a page's ``html`` element, falling back to its content-language meta tag."""
    lang_regex = r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z-]+)"""
    meta_regex = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*+=\s*+["']?([a-z-]+)"""
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in (lang_regex, meta_regex)
        )
    )


def fit_text_model(
    examples: DataFrame,
    text: Column,
    label: Column,
    rows_per_language: int = 10_000,
    max_languages: int | None = None,
) -> TextModel:
    """Fit a trigram model for each language label on a sample of about ``rows_per_language`` full texts.

    Rows without a valid label are ignored. If none remain, the model contains only ``UNDETERMINED``. The model uses
    256 KB per language. Set ``max_languages`` to limit memory use; exceeding it raises a ``ValueError``.
    """
    labelled = examples.select(
        whole_text(text).alias("text"), parse_language_code(label).alias("language")
    ).dropna()
    row_counts = dict(sorted(labelled.groupBy("language").count().collect()))
    if max_languages is not None and len(row_counts) > max_languages:
        raise ValueError(
            f"The examples have {len(row_counts)} language labels, but max_languages is {max_languages}."
        )
    language_index = (
        F.array_position(F.lit([UNDETERMINED, *row_counts]), F.col("language")) - 1
    )
    is_sampled = (
        F.pmod(
            F.xxhash64("text"), F.get(F.lit([1, *row_counts.values()]), F.col("number"))
        )
        < rows_per_language
    )
    sample = labelled.select("text", language_index.cast("int").alias("number")).filter(
        is_sampled
    )
    limit_batch_bytes(examples.sparkSession)
    cells = (
        sample.mapInArrow(_count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    counts = np.zeros((len(row_counts) + 1, 1 << _BUCKET_BITS), np.float32)
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    # Good-Turing smoothing: estimate the unseen probability mass from the number of buckets seen only once.
    totals = counts.sum(axis=1, keepdims=True)
    unseen_mass = np.maximum(
        (np.sum(counts == 1, axis=1, keepdims=True) / 2 + 1) / (totals + 1),
        _TRIGRAM_SMOOTHING,
    )
    ratios = (1 - unseen_mass) * counts * counts.shape[1] / np.maximum(
        totals, 1
    ) + unseen_mass
    return TextModel((UNDETERMINED, *row_counts), np.log(ratios).astype(np.float32))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    *,
    key: Column,
    text: Column,
    declared: Column,
    host: Column,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each row's ``key``, most probable ``language``, its ``confidence``, and whether it is ``accepted``.

    A row is rejected if its language is ``UNDETERMINED`` or its confidence is below ``min_confidence``. A text that
    is null or has no letters is undetermined, with confidence 1. A null or unknown declaration or host contributes
    no evidence. Texts are not truncated, and ties are broken by the model's language order. Keys may be null or
    duplicated, other columns are ignored, and empty input returns an empty result.
    """
    hostname = F.nullif(
        F.regexp_replace(F.lower(host), r"^.*@|:[0-9]*$", ""), F.lit("")
    )
    code = parse_language_code(declared)
    origin = F.struct(
        F.when(code.isin(*model.languages), code).alias("declared"),
        hostname.alias("host"),
    )
    text_posterior = _text_posterior(model, whole_text(text))
    evidence = materialize(
        df.select(key.alias("key"), origin.alias("origin"), text_posterior.alias("own"))
    )
    origin_sums, corpus_sums = _sum_posteriors_by_origin(evidence, len(model.languages))
    evidence = lookup_join(evidence, origin_sums, "origin", spread_by="key")

    factors = F.zip_with(
        _origin_prior(model, corpus_sums),
        _declaration_likelihood(model, corpus_sums),
        lambda a, b: a * b,
    )
    posteriors = evidence.select(
        "key",
        _normalize(F.zip_with("own", factors, lambda a, b: a * b)).alias("posterior"),
    )
    confidence = F.coalesce(F.array_max("posterior"), F.lit(1.0))
    best_position = F.coalesce(
        F.array_position("posterior", F.array_max("posterior")), F.lit(1)
    ).cast("int")
    return posteriors.select(
        "key",
        F.element_at(F.lit(list(model.languages)), best_position).alias("language"),
        confidence.alias("confidence"),
        ((best_position > 1) & (confidence >= min_confidence)).alias("accepted"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into that array."""
    data, offsets = to_padded_bytes(fold_case(texts))
    letter_mask = is_letter(data)
    codes = (data * letter_mask).astype(np.uint32)
    centres = np.flatnonzero(letter_mask[1:-1])
    packed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[centres]
    return (packed * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(
        np.int64
    ), np.searchsorted(centres, offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language_indices = batch["number"].to_numpy()
        counts = np.zeros(
            int(language_indices.max(initial=0)) + 1 << _BUCKET_BITS, np.int64
        )
        for chunk in slice_bounds(batch["text"]):
            buckets, offsets = _hash_trigrams(batch["text"][chunk])
            np.add.at(
                counts,
                np.repeat(language_indices[chunk] << _BUCKET_BITS, np.diff(offsets))
                + buckets,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _text_posterior(model: TextModel, text: Column) -> Column:
    """Return the text's per-language likelihoods normalized to sum to 1, or all zeros if it has no letters."""

    def kernel(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        # Each byte appears in three overlapping trigrams, so divide the log-likelihoods by three.
        scores = (
            np.column_stack(
                [segment_sums(row[buckets], offsets) for row in model.log_ratios]
            ).astype(np.float64)
            / 3
        )
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        return matrix_to_lists(
            likelihoods * ((np.diff(offsets) > 0) / likelihoods.sum(axis=1))[:, None]
        )

    return sliced_udf(kernel, "array<double>")(text)


def _sum_posteriors_by_origin(
    evidence: DataFrame, n_languages: int
) -> tuple[DataFrame, Column]:
    """Sum the text posteriors by declared language, suffix, domain and host.

    Return a materialized table of these four sums for each origin, and the corpus-wide sums.
    """
    total = F.array(
        *(F.coalesce(F.sum(F.col("own")[i]), F.lit(0.0)) for i in range(n_languages))
    )
    origins = materialize(evidence.groupBy("origin").agg(total.alias("own"))).select(
        "*", "origin.*"
    )
    for level, n_labels in (("suffix", 1), ("domain", 2)):
        host_suffix = F.substring_index("host", ".", -n_labels)
        origins = origins.withColumn(
            level, F.when(F.col("host").contains("."), host_suffix)
        )

    joined = origins.drop("own")
    for level in ("declared", "suffix", "domain", "host"):
        sums = (
            origins.filter(F.col(level).isNotNull())
            .groupBy(level)
            .agg(total.alias(f"{level}_sums"))
        )
        joined = lookup_join(
            joined, materialize(sums), level, "left", spread_by="origin"
        )
    return materialize(joined.drop("domain", "host")), F.lit(
        origins.agg(total).first()[0]
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda divisor: F.transform(
                values, lambda value: F.try_divide(value, divisor)
            ),
        )

    return let(weights, divide_by_sum)


def _leave_one_out(sums: Column) -> Column:
    """Subtract the row's own posterior from its group's sums. Return zeros if the row has no group."""
    return F.zip_with(
        F.coalesce(sums, "own"),
        "own",
        lambda total, posterior: F.greatest(total - posterior, F.lit(0.0)),
    )


def _smooth_with_prior(sums: Column, parent_prior: Column) -> Column:
    return _normalize(
        F.zip_with(
            _leave_one_out(sums),
            parent_prior,
            lambda count, prior: count + _PRIOR_ROWS * prior,
        )
    )


def _mix_with_uniform(probs: Column, n_languages: int) -> Column:
    return F.transform(
        probs,
        lambda prob: (1 - _UNIFORM_SMOOTHING) * prob + _UNIFORM_SMOOTHING / n_languages,
    )


def _origin_prior(model: TextModel, corpus_sums: Column) -> Column:
    n_languages = len(model.languages)
    prior = _smooth_with_prior(corpus_sums, F.lit([1 / n_languages] * n_languages))
    tld_mask = F.array(
        *(
            F.col("suffix").isin(_TLDS_BY_LANGUAGE.get(language, "").split())
            for language in model.languages
        )
    )
    tld_odds = _TLD_ACCURACY / (1 - _TLD_ACCURACY)
    prior = _normalize(
        F.zip_with(
            prior,
            tld_mask,
            lambda prob, matches: prob + F.when(matches, tld_odds).otherwise(0.0),
        )
    )
    for level in ("suffix", "domain", "host"):
        prior = _smooth_with_prior(F.col(f"{level}_sums"), prior)
    return _mix_with_uniform(prior, n_languages)


def _declaration_likelihood(model: TextModel, corpus_sums: Column) -> Column:
    """Estimate P(declared | language): the fraction of each language's rows with this row's declared language."""
    n_languages = len(model.languages)
    match = _PRIOR_ROWS * _DECLARED_LANGUAGE_ACCURACY
    mismatch = _PRIOR_ROWS * (1 - _DECLARED_LANGUAGE_ACCURACY) / n_languages
    priors = F.array(
        *(
            F.when(F.col("declared") == language, match).otherwise(mismatch)
            for language in model.languages
        )
    )
    counts = F.zip_with(
        _leave_one_out(F.col("declared_sums")),
        priors,
        lambda count, prior: count + prior,
    )
    probs = F.zip_with(
        counts,
        _leave_one_out(corpus_sums),
        lambda count, total: count / (total + _PRIOR_ROWS),
    )
    return F.when(
        F.col("declared").isNotNull(), _mix_with_uniform(probs, n_languages)
    ).otherwise(F.lit([1.0] * n_languages))
