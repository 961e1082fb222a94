"""Jobs compared with their reference SQL on the sample tables and the odd-rows tables."""

from __future__ import annotations

import pytest

from helixframe.operators import annotation, genome, reads, records
from helixframe.plans import alignment_analysis
from tests.oracle import assert_same_rows


def test_exon_inclusion_matches_reference_sql(spark):
    import os

    import duckdb

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    tables = duckdb.connect()
    tables.register("exons", alignment_analysis.read_gtf_exons(spark, data).toPandas())
    tables.register("junctions", alignment_analysis.report_junctions(spark, data).toPandas())
    tables.execute(f"CREATE VIEW alignments AS SELECT * FROM read_parquet('{data}/alignments.parquet')")
    want = tables.execute(annotation.EXON_INCLUSION_SQL).fetchdf()
    assert len(want) and want["psi"].notna().any()
    cols = ["sample_id", "contig", "strand", "skip_start", "exon_start", "exon_end", "skip_end", "inclusion", "skipping", "psi"]
    assert_same_rows(alignment_analysis.exon_inclusion(spark, data), want, cols)
