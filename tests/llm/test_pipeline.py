import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import stages
from panelcast.runtime import create_small_dataframe
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import collect_sorted_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(25, 500)
    texts = {n: generate_text(80, n) for n in range(20)}
    texts |= {
        20: None,
        21: "",
        22: "совсем другой язык и другое письмо",
        23: texts[3] + " again",
        24: texts[4],
        25: f"{generate_text(40, 25)} {benchmark_text}",
        26: f"{generate_text(40, 26)} someone@example.org",  # Synthetic email address
        27: generate_text(100_000, 27),
    }
    rows = [
        (n, text, None if n in (5, 22) else "en", None if n == 6 else "src", None)
        for n, text in texts.items()
    ]
    docs = create_small_dataframe(
        spark,
        [*rows, rows[7], (None, generate_text(50, 99), "en", "src", 0)],
        DOCUMENTS_SCHEMA,
    )
    docs = docs.withColumns(
        {
            name: F.lit("own")
            for name in ("key", "id", "document", "pii_spans", "token_ids", "a.b")
        }
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_small_dataframe(
        spark, [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    expected_ids = [doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")]
    dropped_ids_by_stage = {
        "language_id": [20, 21, 22],
        "near_dedup": [7, 23, 24],
        "decontamination": [25],
        "pii": [],
    }
    for stage_name, dropped_ids in dropped_ids_by_stage.items():
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert stage_df.dtypes == docs.dtypes and collect_sorted_rows(
            stage_df, "doc_id", "pii_spans"
        ) == [(n, "own") for n in expected_ids]
    masked_text = f"{generate_text(40, 26)} [EMAIL]"
    assert all(
        text == texts[n]
        for n, text in collect_sorted_rows(
            stage_df.filter("doc_id != 26"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(stage_df.filter("doc_id = 26"), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]
    assert collect_sorted_rows(result.filter("n_tokens > 0"), "doc_id") == [
        (n,) for n in expected_ids
    ]
    assert (
        result.filter("doc_id = 26")
        .first()
        .decoded_text.endswith("[</w> email</w> ]</w>")
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, small_dir, stage):
    assert (
        stage(
            spark, create_small_dataframe(spark, [], DOCUMENTS_SCHEMA), small_dir
        ).collect()
        == []
    )


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark, small_dir):
    docs = create_small_dataframe(
        spark, [(1, "some text", None, None, None)], DOCUMENTS_SCHEMA
    )
    assert collect_sorted_rows(
        stages.keep_identified_languages(spark, docs, small_dir)
    ) == collect_sorted_rows(docs)
