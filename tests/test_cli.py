"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

from compare import normalize_rows

from habitat import __main__ as cli
from habitat import jobs


def test_cli_writes_the_job_result(spark, small_folder, scratch):
    assert "department_overview" in cli.job_names()
    cli.main(["avg_price_by_postal", small_folder, f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    expected = jobs.avg_price_by_postal(spark, small_folder)
    assert normalize_rows(written.collect()) == normalize_rows(expected.collect())
