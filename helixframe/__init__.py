"""helixframe: distributed DNA/RNA sequencing analytics on Apache Spark.

The package turns the classic RNA-seq batch jobs -- loading reads, aligning
them, finding splice junctions, sorting and exporting alignments, and
quantifying gene expression across many experiments -- into composable
DataFrame functions that Catalyst plans and Spark distributes.

Layout:

* ``sources``   -- readers for the raw tables and text formats (FASTQ, FASTA,
  SAM, GTF, gene tables, expression tables, coverage matrices).
* ``functions`` -- column expressions (CIGAR walks, reverse complement,
  colour space, quality scales) that stay inside the JVM.
* ``operators`` -- DataFrame -> DataFrame jobs (sorting, intervals,
  alignment, junctions, quantification, summaries, sketches).
* ``sinks``     -- writers for SAM, FASTQ, FASTA, BED-like tracks.
* ``streaming`` -- Structured Streaming versions of ingestion and summaries.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.3.0"
