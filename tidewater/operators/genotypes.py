"""Operators on genotype calls, variants and pedigrees.

Genotype calls arrive one row per sample and variant (``gt`` like ``0|1``
or ``1/1``). Everything downstream works on dosages, the number of
alternate alleles (0, 1 or 2) per sample and variant, keyed by
``(sample_id, variant_id)`` so shuffles spread over both keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One allele of a genotype: a decimal integer; a genotype: two alleles
# separated by '|' (phased) or '/' (unphased).
GENOTYPE_PATTERN = r"^([0-9]+)[|/]([0-9]+)\z"
ZERO_ALLELE = r"^0+$"


def strip(col: str | Column) -> Column:
    """Remove white space at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def gt_dosage(gt: Column) -> Column:
    """Alternate alleles in a genotype string, null when the call is missing."""
    g = strip(gt)
    ok = g.rlike(GENOTYPE_PATTERN)
    a = F.regexp_extract(g, GENOTYPE_PATTERN, 1)
    b = F.regexp_extract(g, GENOTYPE_PATTERN, 2)
    alt = (F.when(a.rlike(ZERO_ALLELE), 0).otherwise(1)
           + F.when(b.rlike(ZERO_ALLELE), 0).otherwise(1))
    return F.when(ok, alt).cast("int")


def dosages(calls: DataFrame) -> DataFrame:
    """One dosage per (sample_id, variant_id); conflicting repeats give null.

    Repeated calls agree when all are the same dosage (or all missing); any
    disagreement, including a missing call next to a present one, makes the
    dosage unknown.
    """
    d = calls.select(strip("sample_id").alias("sample_id"),
                     strip("variant_id").alias("variant_id"),
                     gt_dosage(F.col("gt")).alias("dosage"))
    agg = d.groupBy("sample_id", "variant_id").agg(
        F.min("dosage").alias("lo"), F.max("dosage").alias("hi"),
        F.count_if(F.col("dosage").isNull()).alias("missing"))
    return agg.select("sample_id", "variant_id",
                      F.when((F.col("missing") == 0) & (F.col("lo") == F.col("hi")),
                             F.col("lo")).cast("int").alias("dosage"))


def samples(calls: DataFrame) -> DataFrame:
    """Distinct trimmed sample ids that have calls."""
    return calls.select(strip("sample_id").alias("sample_id")).distinct()


def biallelic(variants: DataFrame) -> DataFrame:
    """Variants with a single alternate allele."""
    return variants.where(~F.col("alt").contains(","))


def clean_pedigree(pedigree: DataFrame) -> DataFrame:
    """Ids trimmed, null parents as '0', repeated rows counted once."""
    cols = []
    for f in pedigree.schema.fields:
        if f.name in ("family_id", "individual_id"):
            cols.append(strip(f.name).alias(f.name))
        elif f.name in ("paternal_id", "maternal_id"):
            cols.append(F.coalesce(strip(f.name), F.lit("0")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return pedigree.select(*cols).distinct()


def affection(pedigree: DataFrame) -> DataFrame:
    """Cases (label 1: every row affected) and controls (label 0: every row unaffected)."""
    p = clean_pedigree(pedigree)
    agg = p.groupBy("individual_id").agg(
        F.count_if(F.col("phenotype") == 2).alias("aff"),
        F.count_if(F.col("phenotype") == 1).alias("unaff"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select(
        F.col("individual_id").alias("sample_id"),
        F.when(F.col("aff") == F.col("rows"), F.lit(1))
        .when(F.col("unaff") == F.col("rows"), F.lit(0)).alias("label")
    ).where(F.col("label").isNotNull())


def chi2_hwe(n0: Column, n1: Column, n2: Column) -> Column:
    """Hardy-Weinberg chi-square from genotype class counts; null at p = 0 or 1."""
    n = (n0 + n1 + n2).cast("double")
    p = (n1 + 2 * n2) / (2 * n)
    q = F.lit(1.0) - p
    e0, e1, e2 = n * q * q, 2 * n * p * q, n * p * p
    chi = (F.pow(n0 - e0, 2) / e0 + F.pow(n1 - e1, 2) / e1 + F.pow(n2 - e2, 2) / e2)
    return F.when((p > 0) & (p < 1), chi)


def constant_vector(values: list[float]) -> Column:
    """An array of doubles as one constant in the plan, however long it is."""
    text = F.lit(",".join(repr(float(v)) for v in values))
    return F.split(text, ",").cast("array<double>") if values else F.array().cast("array<double>")


def dosage_vectors(d: DataFrame, index: DataFrame, width: int,
                   fill: list[float] | None = None) -> DataFrame:
    """One row per sample with ``vec``: dosages at their 0-based variant index.

    ``index`` maps variant_id to idx. Variants without a call get ``fill``
    (per-variant values) or null.
    """
    j = d.join(index, "variant_id").where(F.col("dosage").isNotNull())
    per = j.groupBy("sample_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", F.col("dosage").cast("double").alias("dosage")))).alias("cells"))
    if width <= 0:
        return per.select("sample_id", F.array().cast("array<double>").alias("vec"))
    defaults = constant_vector(fill) if fill is not None else F.array_repeat(F.lit(None).cast("double"), width)

    def with_gap(cell: Column, at: Column) -> Column:
        """A dosage and the defaults up to the next one."""
        following = F.coalesce(F.get("cells", at + 1)["idx"], F.lit(width))
        return F.concat(F.array(cell["dosage"]), F.slice(defaults, cell["idx"] + 2, following - cell["idx"] - 1))

    return per.select("sample_id", F.concat(
        F.slice(defaults, F.lit(1), F.get("cells", F.lit(0))["idx"]),
        F.flatten(F.transform("cells", with_gap))).alias("vec"))


IBS_SCHEMA = T.StructType([
    T.StructField("sample_a", T.StringType()), T.StructField("sample_b", T.StringType()),
    T.StructField("shared", T.LongType()), T.StructField("ibs0", T.LongType()),
    T.StructField("ibs1", T.LongType()), T.StructField("ibs2", T.LongType()),
    T.StructField("ibs_score", T.DoubleType())])


def _ibs_block(pdf: pd.DataFrame) -> pd.DataFrame:
    empty = pd.DataFrame({
        "sample_a": pd.Series([], dtype=object), "sample_b": pd.Series([], dtype=object),
        **{c: pd.Series([], dtype="int64") for c in ("shared", "ibs0", "ibs1", "ibs2")},
        "ibs_score": pd.Series([], dtype="float64")})
    a = pdf[pdf["side"] == 0]
    b = pdf[pdf["side"] == 1]
    if a.empty or b.empty:
        return empty
    xa = np.stack(a["vec"].to_numpy()).astype("float64")
    xb = np.stack(b["vec"].to_numpy()).astype("float64")
    ka = [(xa == k).astype("float64") for k in (0, 1, 2)]
    kb = [(xb == k).astype("float64") for k in (0, 1, 2)]
    ma, mb = (~np.isnan(xa)).astype("float64"), (~np.isnan(xb)).astype("float64")
    shared = ma @ mb.T
    ibs2 = sum(ka[k] @ kb[k].T for k in range(3))
    ibs0 = ka[0] @ kb[2].T + ka[2] @ kb[0].T
    ibs1 = shared - ibs2 - ibs0
    ida = a["sample_id"].to_numpy(dtype=object)
    idb = b["sample_id"].to_numpy(dtype=object)
    same_block = int(pdf["bi"].iloc[0]) == int(pdf["bj"].iloc[0])
    keep = shared > 0
    if same_block:
        keep &= ida[:, None] < idb[None, :]
    ii, jj = np.nonzero(keep)
    if ii.size == 0:
        return empty
    first, second = ida[ii], idb[jj]
    swap = second < first
    sh = shared[ii, jj]
    return pd.DataFrame({
        "sample_a": np.where(swap, second, first), "sample_b": np.where(swap, first, second),
        "shared": sh.astype("int64"), "ibs0": ibs0[ii, jj].astype("int64"),
        "ibs1": ibs1[ii, jj].astype("int64"), "ibs2": ibs2[ii, jj].astype("int64"),
        "ibs_score": (ibs1[ii, jj] + 2 * ibs2[ii, jj]) / (2 * sh)})


def pairwise_ibs(vectors: DataFrame, num_samples: int, block_size: int = 512) -> DataFrame:
    """Identity-by-state counts for every pair of samples, by blocks.

    Samples are hashed into ``ceil(num_samples / block_size)`` blocks. Each
    pair of blocks (I <= J) is one group whose task computes the counts as
    matrix products of one-hot dosage indicators, so no per-variant pair
    rows are ever formed and no task holds more than two blocks. Each
    sample's vector is sent to the block pairs it belongs to; the output
    itself holds every pair, as required. Pairs are oriented so that
    ``sample_a < sample_b``.
    """
    nb = max(1, -(-num_samples // block_size))
    blocked = vectors.withColumn("block", F.pmod(F.xxhash64("sample_id"), F.lit(nb)).cast("int"))
    left = blocked.select(F.col("block").alias("bi"),
                          F.explode(F.sequence(F.col("block"), F.lit(nb - 1))).alias("bj"),
                          F.lit(0).alias("side"), "sample_id", "vec")
    right = blocked.select(F.explode(F.sequence(F.lit(0), F.col("block"))).alias("bi"),
                           F.col("block").alias("bj"),
                           F.lit(1).alias("side"), "sample_id", "vec")
    return left.unionByName(right).groupBy("bi", "bj").applyInPandas(_ibs_block, IBS_SCHEMA)
