"""Hooks that run a user's program over distributed data.

* :func:`pipe_partitions` streams each partition's reads as FASTQ through an
  aligner command and parses the SAM lines it prints into alignment rows.
* :func:`run_per_sample` hands each experiment's position-sorted alignments
  (as SAM text) to a quantification command inside a fresh working folder and
  collects the files it writes as rows.

The programs themselves must exist on every executor (ship them with
``SparkContext.addArchive`` or install them on the images).
"""

from __future__ import annotations

import os
import subprocess
import tempfile
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import groupby, islice
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame

from helixframe.sources.sam import SAM_FIELDS, SAM_INT_FIELDS

SAM_ROW_SCHEMA = (
    "qname string, flag int, rname string, pos bigint, mapq int, cigar string, rnext string, pnext bigint, "
    "tlen bigint, seq string, qual string, tags array<string>"
)


def _parse_sam_lines(lines: list[str]) -> pd.DataFrame:
    rows = []
    for line in lines:
        if not line or line.startswith("@"):
            continue
        f = line.split("\t")
        f += [""] * (11 - len(f))
        rec = {}
        for i, name in enumerate(SAM_FIELDS):
            v = f[i]
            if name in SAM_INT_FIELDS:
                try:
                    v = int(v)
                except ValueError:
                    v = None
            rec[name] = v
        rec["tags"] = f[11:]
        rows.append(rec)
    return pd.DataFrame(rows, columns=[*SAM_FIELDS, "tags"])


def _fail(argv: Sequence[str], status: int, errors: IO[bytes]) -> None:
    """Raise if the program failed, with the end of what it printed as errors."""
    if status:
        errors.seek(max(0, errors.seek(0, os.SEEK_END) - 2000))
        raise RuntimeError(f"{argv[0]} exited with {status}: {errors.read().decode(errors='replace')}")


def pipe_partitions(reads: DataFrame, argv: Sequence[str], lines_at_once: int = 10_000) -> DataFrame:
    """Pipe each partition's reads (``name, seq, qual``) as FASTQ through ``argv``; parse its SAM output.

    Reads go in while records come out, so memory stays the same however large a partition is.
    A non-zero exit status fails the task (and so, after retries, the job).
    """
    argv = list(argv)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with tempfile.TemporaryFile() as errors, subprocess.Popen(
            argv, stdin=subprocess.PIPE, stdout=subprocess.PIPE, stderr=errors, text=True
        ) as program, ThreadPoolExecutor(1) as pool:

            def feed() -> None:
                listening = True
                for b in batches:
                    try:
                        if listening:
                            program.stdin.writelines(f"@{name}\n{seq}\n+\n{qual}\n" for name, seq, qual in zip(b["name"], b["seq"], b["qual"]))
                    except BrokenPipeError:
                        listening = False
                with suppress(BrokenPipeError):
                    program.stdin.close()

            fed = pool.submit(feed)
            while lines := list(islice(program.stdout, lines_at_once)):
                yield _parse_sam_lines([line.rstrip("\n") for line in lines])
            fed.result()
            _fail(argv, program.wait(), errors)

    return reads.select("name", "seq", "qual").mapInPandas(run, SAM_ROW_SCHEMA)


def run_per_sample(sorted_lines: DataFrame, argv: Sequence[str], lines_at_once: int = 10_000) -> DataFrame:
    """Run ``argv`` once on each experiment's position-sorted SAM lines; collect what it writes.

    ``sorted_lines`` has ``sample_id, rank, line`` (header lines first, then
    records in position order). The program runs in an empty folder with the
    SAM text on standard input; every file it leaves there becomes rows
    ``sample_id, file_name, line_no, line``. The text is streamed and never held or
    stored whole, but one task feeds each program, as it needs all of its experiment.
    """
    argv = list(argv)
    ordered = sorted_lines.repartition("sample_id").sortWithinPartitions("sample_id", "rank")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["sample_id"], b["line"]))
        # The executor's designated local folders; removed when the task ends.
        local = (os.environ.get("SPARK_LOCAL_DIRS") or "").split(",")[0] or None
        for sample, group in groupby(rows, key=lambda row: row[0]):
            with tempfile.TemporaryDirectory(prefix="quant-", dir=local) as work, tempfile.TemporaryFile() as errors:
                program = subprocess.Popen(argv, cwd=work, stdin=subprocess.PIPE, stdout=subprocess.DEVNULL, stderr=errors, text=True)
                with suppress(BrokenPipeError), program.stdin:
                    program.stdin.writelines(f"{line}\n" for _, line in group)
                _fail(argv, program.wait(), errors)
                for name in sorted(os.listdir(work)):
                    with open(os.path.join(work, name)) as file:
                        numbered = ((int(sample), name, i, line.rstrip("\n")) for i, line in enumerate(file))
                        while part := list(islice(numbered, lines_at_once)):
                            yield pd.DataFrame(part, columns=["sample_id", "file_name", "line_no", "line"])

    return ordered.select("sample_id", "line").mapInPandas(run, "sample_id int, file_name string, line_no long, line string")
