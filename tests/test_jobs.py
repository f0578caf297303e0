"""Batch jobs write their tables and quarantines, and never replace earlier output."""

from __future__ import annotations

import os

import pytest

from tidemark.plans.jobs import JOBS, run_job


def test_word_count_job_writes_table_and_rejects(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "run")
    written = run_job(spark, "word_count", source, out)
    assert set(written) == {"word_count", "rejects"}
    table = spark.read.parquet(written["word_count"])
    assert table.columns == ["word", "count"] and table.count() > 0
    rejects = spark.read.parquet(written["rejects"])
    assert set(r.reason for r in rejects.collect()) <= {"null_value"}
    with pytest.raises(Exception):
        run_job(spark, "word_count", source, out)  # an existing output is never replaced


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_job_runs(spark, data_dir, tmp_path, name):
    source = os.path.join(data_dir, "sf0.001")
    written = run_job(spark, name, source, str(tmp_path / name))
    for path in written.values():
        assert os.path.isdir(path)


def test_cli_runs_a_stream_job(data_dir, tmp_path, spark):
    from tidemark import cli

    out = str(tmp_path / "stream")
    cli.main(["transaction_ingest_stream", "--source", os.path.join(data_dir, "sf0.001"), "--output", out])
    landed = spark.read.parquet(os.path.join(out, "transactions"))
    again_out = cli.main(["transaction_ingest_stream", "--source", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert again_out is None
    assert spark.read.parquet(os.path.join(out, "transactions")).count() == landed.count()
