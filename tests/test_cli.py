"""The command-line runner lists every job and runs one end to end."""

from __future__ import annotations

import uuid

from hazardlake import cli


def test_runs_a_job_and_writes_it(spark, sf001, scratch, capsys):
    out = str(scratch / f"cli-{uuid.uuid4().hex}")
    assert cli.main(["run", "kpi_cards", sf001, "--out", out, "--show", "1"]) == 0
    assert spark.read.parquet(out).count() == 1
    assert "events" in capsys.readouterr().out
