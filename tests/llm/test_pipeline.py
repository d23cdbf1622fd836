"""Tests that each pipeline stage drops only its target documents and preserves all columns."""

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.support import collect_tuples
from wearwatch.sources.scratch import staged

EXTRA_FIELDS = "lang string, source string"
BENCHMARK_QUESTION = generate_text(1_000, 40)

# The low-quality text and the leaked benchmark question are synthetic test data.
CLEAN_DOCS = {i: generate_text(i, 300) for i in range(40)} | {
    40: f"{generate_text(40, 3_000)} {BENCHMARK_QUESTION}"
}
LOW_QUALITY_DOCS = {
    i: generate_text(i, 300).replace(" ", " | ") for i in range(100, 120)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[2].replace("\n", " "),
    202: CLEAN_DOCS[40] + " more",
}
CONTAMINATED_DOCS = {
    300: f"{generate_text(300, 200)} {BENCHMARK_QUESTION} {generate_text(301, 50)}"
}


def write_synthetic_corpus(data_dir) -> str:
    return write_corpus(
        data_dir,
        documents=[
            (i, text, "en", "src0")
            for i, text in (
                CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
            ).items()
        ],
        labels=[
            (i, int(i in CLEAN_DOCS)) for i in [*CLEAN_DOCS, *LOW_QUALITY_DOCS] if i % 5
        ],
        benchmark=[(0, BENCHMARK_QUESTION)],
    )


def test_each_filter_removes_only_its_target_documents(spark, tmp_path):
    data_dir = write_synthetic_corpus(tmp_path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs = staged(stage(spark, docs, data_dir))
        assert dict(collect_tuples(docs, "doc_id", "text")) == expected


def test_end_to_end_run_writes_clean_documents(spark, tmp_path):
    output_rows = collect_tuples(
        corpus_pipeline.run(spark, write_synthetic_corpus(tmp_path))
    )
    assert [doc_id for doc_id, *_ in output_rows] == list(CLEAN_DOCS)
    assert [start + n for _, start, n, _ in output_rows[:-1]] == [
        start for _, start, *_ in output_rows[1:]
    ]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd rows", "no rows"])
def test_stages_preserve_schema(spark, tmp_path, texts):
    data_dir = write_corpus(tmp_path, benchmark=[(0, "ha ha"), (1, "without an id")])
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    rows += [rows[3], (None, "without an id", None, None)] if rows else []
    docs = input_docs = documents(spark, rows, EXTRA_FIELDS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
    output_df = corpus_pipeline.write_tokens(spark, docs, data_dir)
    expected = [0, 3, 3, 4, 5, 6, 7, 8, 9, 11] if texts else []
    assert [doc_id for (doc_id,) in collect_tuples(output_df, "doc_id")] == expected
