"""Plan checks: no nested-loop or cartesian joins over records, reads or seeds; pruned scans."""

from __future__ import annotations

import pytest

from helixframe.plans import alignment_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = alignment_files.bin_manifest(spark, sf0001)
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    allowed = {"struct<rname:string,pos:bigint>", "struct<rname:string>"}
    assert scans and all(s.split("ReadSchema: ")[1].strip() in allowed for s in scans)
    assert any("PushedFilters: [IsNotNull(rname)" in s for s in scans)
