"""Tests that Python workers receive size-limited Arrow batches and release freed memory."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_text, write_corpus
from tests.support import collect_tuples
from wearwatch import session
from wearwatch.llm import phrase_index, quality, simhash, tasks, token_files

BATCH_BYTES = 4_000
ROWS = [(i, generate_text(i, 100)) for i in range(120)]


@pytest.fixture
def large_batches_fail(monkeypatch):
    def check_batch_size(batch):
        if batch[:-1].nbytes > 2 * BATCH_BYTES:
            raise ValueError(f"a worker was handed {batch.nbytes} bytes at once")
        return batch

    def with_size_check(task):
        return lambda *args: task(*args[:-1], map(check_batch_size, args[-1]))

    def map_checked_texts(text_col, model, return_type):
        return tasks.map_texts(
            text_col, lambda texts: model(check_batch_size(texts)), return_type
        )

    monkeypatch.setattr(session, "ARROW_BATCH_BYTES", BATCH_BYTES)
    monkeypatch.setattr(quality, "map_texts", map_checked_texts)
    monkeypatch.setattr(simhash, "map_texts", map_checked_texts)
    monkeypatch.setattr(
        phrase_index, "_segments", with_size_check(phrase_index._segments)
    )
    monkeypatch.setattr(
        token_files, "_write_shard", with_size_check(token_files._write_shard)
    )


@pytest.mark.usefixtures("large_batches_fail")
@pytest.mark.parametrize(
    "name", ["quality", "near_dedup", "decontamination", "token_files"]
)
def test_stages_limit_batch_size_and_preserve_session_config(spark, tmp_path, name):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, documents(spark, ROWS), write_corpus(tmp_path))
    assert collect_tuples(result, "doc_id") == [(doc_id,) for doc_id, _ in ROWS]
    assert spark.conf.get(config_key) == original_value


def test_batches_are_coalesced_in_order_without_splitting():
    texts = [["ab", None], ["cde"], ["f"], ["longer than the limit"], [""], ["g"]]
    batches = [pa.record_batch({"text": batch_texts}) for batch_texts in texts]
    assert [
        batch["text"].to_pylist() for batch in tasks.coalesce_batches(batches, 6)
    ] == [
        ["ab", None, "cde"],
        ["f"],
        ["longer than the limit"],
        ["", "g"],
    ]
    assert not list(tasks.coalesce_batches([], 6))


def test_workers_use_system_allocator_to_release_freed_memory(spark):
    def get_allocator_names(texts):
        return pa.array(
            [pa.default_memory_pool().backend_name] * len(texts), pa.string()
        )

    allocators_df = documents(spark, ROWS).select(
        tasks.map_texts("text", get_allocator_names, "string").alias("name")
    )
    assert set(collect_tuples(allocators_df)) == {("system",)}
