"""End-to-end writing jobs: outputs exist, are ordered, and never overwrite."""

from __future__ import annotations

import glob
import os

import pytest

from helixframe.plans import exports


def test_export_sorted_sam_writes_shards_header_and_one_file(spark, sf0001, scratch):
    out = os.path.join(scratch, "sorted")
    exports.export_sorted_sam(spark, sf0001, out)
    assert os.path.isfile(os.path.join(out, "header.sam"))
    assert glob.glob(os.path.join(out, "shards", "shard=*"))
    with open(os.path.join(out, "export.sam")) as f:
        lines = f.read().splitlines()
    n = spark.read.parquet(f"{sf0001}/alignments.parquet").count()
    assert sum(1 for x in lines if not x.startswith("@")) == n
    with pytest.raises(Exception):
        exports.export_sorted_sam(spark, sf0001, out)


def test_store_reads_refuses_existing_target(spark, sf0001, scratch):
    out = os.path.join(scratch, "reads_table")
    rejected = exports.store_single_end_reads(spark, sf0001, out, compression="zstd")
    assert spark.read.parquet(out).count() + rejected.count() == spark.read.parquet(f"{sf0001}/reads.parquet").count()
    with pytest.raises(Exception):
        exports.store_single_end_reads(spark, sf0001, out)


def test_other_writers(spark, sf0001, scratch):
    exports.write_merged_sam_per_sample(spark, sf0001, os.path.join(scratch, "merged"))
    exports.write_unmapped_pairs(spark, sf0001, os.path.join(scratch, "pairs"))
    exports.write_variant_tracks(spark, sf0001, os.path.join(scratch, "tracks"))
    exports.write_gene_count_matrix(spark, sf0001, os.path.join(scratch, "matrix"))
    exports.write_genome_header(spark, sf0001, os.path.join(scratch, "header.sam"), os.path.join(scratch, "hparts"))
    with open(os.path.join(scratch, "header.sam")) as f:
        header = f.read().splitlines()
    assert header[0].startswith("@HD") and header[-1].startswith("@PG")
    merged = glob.glob(os.path.join(scratch, "merged", "sample_id=*", "part-*"))
    with open(sorted(merged)[0]) as f:
        assert f.readline().startswith("@")
    assert glob.glob(os.path.join(scratch, "pairs", "sample_id=*", "mate=*"))
    assert glob.glob(os.path.join(scratch, "tracks", "sample_id=*", "kind=*"))


def test_stored_outputs_of_searches_and_expression(spark, sf0001, scratch):
    exports.store_expression_points(spark, sf0001, os.path.join(scratch, "points"))
    exports.store_junction_library(spark, sf0001, os.path.join(scratch, "library"))
    exports.write_unmapped_reads(spark, sf0001, os.path.join(scratch, "unmapped"))
    assert len(glob.glob(os.path.join(scratch, "points", "sample_id=*"))) == 6
    assert spark.read.parquet(os.path.join(scratch, "library")).count() > 0
    assert glob.glob(os.path.join(scratch, "unmapped", "sample_id=*", "*.gz"))
