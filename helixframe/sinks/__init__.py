"""Writers for text formats (SAM, FASTQ, FASTA, tracks)."""
