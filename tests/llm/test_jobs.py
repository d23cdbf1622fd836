"""Test that jobs handle empty input tables and run from the command line."""

import re

import pytest

from tests.llm.corpora import write_corpus
from tests.support import collect_tuples
from wearwatch.llm import jobs
from wearwatch.llm.__main__ import JOBS, main

JVM_ONLY_JOBS = (jobs.url_verdicts, jobs.source_mixture, jobs.exact_copies)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, capsys, job):
    result = job(spark, write_corpus(tmp_path))
    result.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"EvalPython|InArrow|InPandas", plan)) <= (
        job not in JVM_ONLY_JOBS
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert result.collect() == []


def test_cli_writes_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path / "data", documents=[(5, "two words")])
    main(
        [
            "token_files",
            data_dir,
            f"{tmp_path}/result",
            "--out-dir",
            f"{tmp_path}/tokens",
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id", "n_tokens"
    ) == [(5, 3)]
    assert (tmp_path / "tokens" / "manifest.json").exists()
