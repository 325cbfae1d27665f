"""The command line lists reports and writes one as Parquet."""

from __future__ import annotations

import tempfile

from estate_analytics.__main__ import _reports, main


def test_list_names_every_read_only_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_completed_kpis" in listed and listed == sorted(_reports())


def test_report_writes_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="estate-test-cli-") + "/kpis"
    assert main(["report", "drop_off_rate", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["start_month", "num_transactions", "num_abandoned", "drop_off_pct"]
