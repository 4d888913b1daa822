import hashlib
import html
import os
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from panelcast.llm import joins, queries, queries_sql
from panelcast.llm.inputs import COLUMNS
from tests.llm.test_personal_data import PII_PATTERNS, pattern_spans
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

SQL_BY_QUERY = {
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.text_duplicates: queries_sql.TEXT_DUPLICATES,
}
JOIN_QUERIES = [
    *SQL_BY_QUERY,
    queries.personal_data_spans,
    queries.quality_sample,
    queries.url_verdicts,
    queries.page_languages,
]
QUERIES = [
    *JOIN_QUERIES,
    queries.page_texts,
    queries.token_digests,
    queries.benchmark_leaks,
    queries.shard_layout,
]


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_column_by_id(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(query(spark, medium_dir), run_sql(SQL_BY_QUERY[query], medium_dir))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, small_dir, tmp_path, query):
    for name in COLUMNS:
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", JOIN_QUERIES, ids=lambda query: query.__name__)
def test_salted_shuffle_joins_match_broadcast_joins(
    spark, medium_dir, monkeypatch, query
):
    expected = query(spark, medium_dir).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    assert_same_rows(query(spark, medium_dir), expected)


def test_page_texts_match_article_elements(spark, medium_dir):
    pages = read_column_by_id(medium_dir, "pages", "html")
    articles = {
        page_id: re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page_id, page in pages.items()
    }
    texts = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for page_id, article in articles.items()
    }
    actual = collect_sorted_rows(
        queries.page_texts(spark, medium_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in texts.items()
    )


def test_detected_language_matches_url_language_code(spark, medium_dir):
    urls = read_column_by_id(medium_dir, "pages", "url")
    actual = dict(
        collect_sorted_rows(
            queries.page_languages(spark, medium_dir), "page_id", "language"
        )
    )
    assert actual == {page_id: url.split("/")[3] for page_id, url in urls.items()}


def test_personal_data_digests(spark, medium_dir):
    expected = []
    for doc_id, text in read_column_by_id(medium_dir, "documents", "text").items():
        spans = pattern_spans(text)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert collect_sorted_rows(
        queries.personal_data_spans(spark, medium_dir).drop("spans")
    ) == sorted(expected)


def test_token_digests(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = []
    for doc_id, text in read_column_by_id(small_dir, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, small_dir)) == sorted(
        expected
    )


def test_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        item.casefold()
        for item in read_column_by_id(medium_dir, "benchmark", "text").values()
    ]
    texts = read_column_by_id(medium_dir, "documents", "text")
    actual = dict(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated"
        )
    )
    assert actual == {
        doc_id: any(item in text.casefold() for item in items)
        for doc_id, text in texts.items()
    }


def test_sharding_preserves_all_texts(spark, medium_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id(medium_dir, "documents", "text").items()
    }
    rows = collect_sorted_rows(
        queries.shard_layout(spark, medium_dir), "doc_id", "size", "text_crc32", "shard"
    )
    assert [row[:3] for row in rows] == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {row[3] for row in rows} == set(range(queries.N_SHARDS))
