"""Genotype files in VCF: one line for each variant, one column for each sample.

The ``#CHROM`` line of a file names its samples, and every other line is read by
that header. A line is as wide as there are samples, so lines are split in the
scan, next to their file's header, and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.genotypes import gt_dosage

# Columns before the first sample: CHROM, POS, ID, REF, ALT, QUAL, FILTER, INFO, FORMAT.
FIXED_COLUMNS = 9
ID_COLUMN = 2


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Variant lines of all VCF files under ``path``.

    Columns: ``file, variant_id, cells`` and ``names``, the samples in the file's
    header (null without a header).
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.rtrim(F.col("value"), F.lit("\r")).alias("line"))
    fields = F.split("line", "\t", -1)
    cells = F.slice(fields, FIXED_COLUMNS + 1, F.greatest(F.size(fields) - FIXED_COLUMNS, F.lit(0)))
    headers = text.where(F.col("line").startswith("#CHROM")).select("file", cells.alias("names"))
    lines = text.where((F.col("line") != "") & ~F.col("line").startswith("#")).select(
        "file", F.get(fields, F.lit(ID_COLUMN)).alias("variant_id"), cells.alias("cells"))
    return lines.join(F.broadcast(headers), "file", "left")


def import_dosages(spark: SparkSession, path: str, destination: str) -> DataFrame:
    """Write the allele counts of all VCF files as a table, and read it back.

    Returns ``variant_id, sample_id, dosage``, one row for each variant line and
    sample; the dosage is null where the call is missing. Lines whose number of
    cells differs from their header's go to ``<destination>/set_aside`` with both
    numbers; the table is in ``<destination>/dosages``. Both are replaced.
    """
    lines = read_lines(spark, path)
    whole = F.coalesce(F.size("cells") == F.size("names"), F.lit(False))
    lines.where(~whole).select(
        "file", "variant_id", F.size("cells").alias("cells"), F.size("names").alias("expected")).write.mode(
        "overwrite").parquet(destination + "/set_aside")
    calls = lines.where(whole).select(
        "variant_id", F.inline(F.arrays_zip(F.col("names").alias("sample_id"), F.col("cells").alias("cell"))))
    calls.toDF("variant_id", "sample_id", "cell").select(
        "variant_id", "sample_id", gt_dosage(F.substring_index("cell", ":", 1)).alias("dosage")).write.mode(
        "overwrite").parquet(destination + "/dosages")
    return spark.read.parquet(destination + "/dosages")
