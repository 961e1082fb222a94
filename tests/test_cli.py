"""The command line lists the jobs and runs one into a new Parquet folder."""

from __future__ import annotations

import os

from helixframe.__main__ import jobs, main


def test_lists_every_plan_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    names = {line.split(":")[0] for line in out.splitlines()}
    assert {"dictionary_sort", "spliced_alignment", "coverage_vs_fpkm"} <= names
    assert "kept_reads" not in names
    assert len(jobs()) >= 70


def test_runs_a_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "manifest")
    assert main(["run", "bin_manifest", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
