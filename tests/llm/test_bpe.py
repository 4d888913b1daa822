import json
import os
from array import array
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.errors import InputError
from panelcast.llm import bpe
from panelcast.runtime import create_small_dataframe
from tests.llm.support import TEXT_SCHEMA, generate_text
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"aeinst AÉΣİßẞ中😀ｱ٣½1.'\t\n\x00\x1c\x85\xa0́ ​",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.BpeTokenizer(path), Tokenizer.from_file(path)


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    merges = bpe.Merges([(2, 3, 10), (1, 2, 11), (1, 10, 12), (4, 4, 13)], n_ids=14)
    assert merges.apply([1, 2, 3, 1, 2, 4, 4, 4]) == [12, 11, 13, 4]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_token_ids_match_tokenizers_library(tokenizers, text):
    tokenizer, reference = tokenizers
    token_ids = array(
        "i", tokenizer.encode_text(text, bpe.WordCache(tokenizer))
    ).tolist()
    assert token_ids == reference.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_match_tokenizers_library_on_edge_cases(spark, tokenizers):
    tokenizer, reference = tokenizers
    texts = [
        None,
        "",
        " ",
        "It's <|endoftext|>É😀",
        "It's <|endoftext|>É😀",
        "ab" * 50_000,
        generate_text(80_000, 0),
    ]
    docs_df = create_small_dataframe(
        spark, [(None, text) for text in texts], TEXT_SCHEMA
    ).withColumn("token_ids", F.lit("old"))
    rows = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded_text == reference.decode(
            row.token_ids, skip_special_tokens=False
        )
        assert reference.decoder is None or row.decoded_text == (row.text or "")


def test_decode_skips_invalid_token_ids(spark, tokenizers):
    tokenizer, reference = tokenizers
    df = create_small_dataframe(
        spark, [([300, None, -1, 10**6, 400],), (None,)], "token_ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(df, tokenizer), "decoded_text") == [
        ("",),
        (reference.decode([300, 400]),),
    ]


def test_unsupported_option_raises_error_with_option_name(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(InputError, match="dropout"):
        bpe.BpeTokenizer(tmp_path / "tokenizer.json")
