"""Structure of a population: principal components and relatedness of samples.

All functions take known dosages, one row ``sample_id, variant_id, dosage`` for
each sample and variant with a certain call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.decomposition import MAX_COLUMNS, triangle_of
from tidewater.operators.genotypes import clean_pedigree
from tidewater.session import run_folder

# Singular values below this share of the largest are zero.
NEGLIGIBLE = 1e-9
# Kinship from which on two samples count as first-degree relatives.
CLOSE_KINSHIP = 0.177
# Dosages of one block of samples, in bytes, and variants compared at once.
BLOCK_BYTES = 16_000_000
_VARIANTS_AT_ONCE = 8192
_MISSING = 3


def principal_components(dosages: DataFrame, components: int = 10) -> DataFrame:
    """Scores of the samples: ``sample_id, component, score, explained``.

    Each variant is centred and scaled by its allele frequency; missing dosages
    count as the mean. Variants that do not vary are left out. ``explained`` is
    the component's share of the total variance. In every component the score
    with the largest absolute value is positive. There are fewer components if
    the data has fewer dimensions. At most ``MAX_COLUMNS`` variants can be used:
    thin out a larger set first, as neighbours carry the same information.
    """
    spark = dosages.sparkSession
    mean = F.avg("dosage")
    panel = dosages.groupBy("variant_id").agg(mean.alias("mean")).where("mean > 0 AND mean < 2").orderBy(
        "variant_id").limit(MAX_COLUMNS + 1).collect()
    width = len(panel)
    if width > MAX_COLUMNS:
        raise ValueError(f"more than {MAX_COLUMNS} variants; choose fewer first")
    sites = spark.createDataFrame([(k, r.variant_id, r["mean"]) for k, r in enumerate(panel)],
                                  "at int, variant_id string, mean double")
    scaled = (F.col("dosage") - F.col("mean")) / F.sqrt(F.col("mean") * (1 - F.col("mean") / 2))
    # The panel's size was checked above.
    samples = dosages.join(F.broadcast(sites), "variant_id", "left").groupBy("sample_id").agg(
        F.collect_list("at").alias("at"), F.collect_list(scaled).alias("values"))

    def dense(batch: pd.DataFrame) -> np.ndarray:
        rows = np.zeros((len(batch), width))
        for row, at, values in zip(rows, batch["at"], batch["values"], strict=True):
            row[np.asarray(at, int)] = values
        return rows

    def matrix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"sample_id": batch.sample_id, "row": list(dense(batch))})

    schema = "sample_id string, component int, score double, explained double"
    if not width:
        return spark.createDataFrame([], schema)
    rows = samples.mapInPandas(matrix, "sample_id string, row array<double>")
    _, sizes, axes = np.linalg.svd(triangle_of(rows, width), full_matrices=False)
    count = int(min(components, (sizes > NEGLIGIBLE * sizes.max(initial=0)).sum()))
    if not count:
        return spark.createDataFrame([], schema)
    axes, explained = axes[:count].T, (sizes ** 2 / (sizes ** 2).sum())[:count]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.stack(batch.row.to_numpy()) @ axes
            yield pd.DataFrame({
                "sample_id": np.repeat(batch.sample_id.to_numpy(), count),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch)), "score": scores.ravel(),
                "explained": np.tile(explained, len(batch))})

    scores = rows.mapInPandas(project, schema)
    # One row for each component.
    signs = scores.groupBy("component").agg(
        F.min(F.struct(-F.abs("score"), "sample_id", F.signum("score").alias("sign"))).alias("first"))
    return scores.join(signs, "component").select(
        "sample_id", "component", (F.col("score") * F.col("first.sign")).alias("score"), "explained")


def _packed(dosages: DataFrame) -> tuple[DataFrame, int]:
    """One byte for each variant and sample: ``sample_id, calls``; and the number of variants."""
    spark = dosages.sparkSession
    names = dosages.select("variant_id").distinct()
    # Only the order of the variants must be the same in all samples.
    numbered = names.orderBy("variant_id").rdd.map(lambda r: r[0]).zipWithIndex().toDF("variant_id string, at long")
    width = names.count()
    rows = dosages.join(numbered, "variant_id").groupBy("sample_id").agg(
        F.collect_list("at").alias("at"), F.collect_list("dosage").alias("dosages"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for at, values in zip(batch["at"], batch.dosages, strict=True):
                calls = np.full(width, _MISSING, np.uint8)
                calls[np.asarray(at, int)] = values
                out.append(calls.tobytes())
            yield pd.DataFrame({"sample_id": batch.sample_id, "calls": out})

    return rows.mapInPandas(pack, "sample_id string, calls binary"), width


def _kinship(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kinship of every row of ``a`` with every row of ``b``; NaN without heterozygous calls."""
    shared, hets = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)))
    for start in range(0, a.shape[1], _VARIANTS_AT_ONCE):
        x, y = (m[:, start:start + _VARIANTS_AT_ONCE] for m in (a, b))
        x0, x1, x2, x_known = ((x == k).astype(np.float32) for k in (0, 1, 2, _MISSING))
        y0, y1, y2, y_known = ((y == k).astype(np.float32) for k in (0, 1, 2, _MISSING))
        x_known, y_known = 1 - x_known, 1 - y_known
        shared += x1 @ y1.T - 2 * (x0 @ y2.T + x2 @ y0.T)
        hets += x1 @ y_known.T + x_known @ y1.T
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(hets > 0, shared / hets, np.nan)


def _calls(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(c, np.uint8) for c in column])


def _close_pairs(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Close pairs between two blocks of samples, or within one."""
    columns = ["sample_a", "sample_b", "kinship"]
    if a.empty or b.empty:
        return pd.DataFrame([], columns=columns)
    kinship = _kinship(_calls(a.calls), _calls(b.other_calls))
    if key[0] == key[1]:
        kinship[a.sample_id.to_numpy()[:, None] >= b.other.to_numpy()[None, :]] = np.nan
    i, j = np.nonzero(kinship >= CLOSE_KINSHIP)
    return pd.DataFrame({"sample_a": a.sample_id.to_numpy()[i], "sample_b": b.other.to_numpy()[j],
                         "kinship": kinship[i, j]})[columns]


def _ordered(pairs: DataFrame) -> DataFrame:
    a, b = pairs.columns[:2]
    return pairs.select(F.least(a, b).alias("sample_a"), F.greatest(a, b).alias("sample_b"), *pairs.columns[2:])


def stated_pairs(pedigree: DataFrame) -> DataFrame:
    """Parents with their children, and full siblings: ``sample_a < sample_b``.

    A pair of parents has few children, so siblings are few, too.
    """
    people = clean_pedigree(pedigree).select("individual_id", "paternal_id", "maternal_id").distinct()
    parents = people.select("individual_id", F.explode(F.array("paternal_id", "maternal_id")).alias("parent"))
    known = (F.col("paternal_id") != "0") & (F.col("maternal_id") != "0") & (
        F.col("paternal_id") != "") & (F.col("maternal_id") != "")
    child = people.where(known)
    siblings = child.join(child.withColumnRenamed("individual_id", "sibling"), ["paternal_id", "maternal_id"]).select(
        "individual_id", "sibling")
    return _ordered(parents.union(siblings)).where("sample_a != sample_b").distinct()


def compare_relationships(dosages: DataFrame, samples: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Stated and close pairs: ``sample_a, sample_b, kinship, status``.

    ``status`` is ``confirmed`` for pairs that are both, ``unsupported`` for
    stated pairs whose genotypes disagree and ``undeclared`` for close pairs that
    the pedigree does not state. Both samples must be genotyped (in ``samples``).
    All samples are compared, block by block, but only these pairs leave a task.
    """
    packed, width = _packed(dosages)
    folder = run_folder(dosages.sparkSession, "packed-calls")
    packed.write.parquet(folder)
    packed = dosages.sparkSession.read.parquet(folder)
    blocks = max(1, -(-packed.count() * width // BLOCK_BYTES))
    dealt = packed.withColumn("block", F.pmod(F.xxhash64("sample_id"), F.lit(blocks)).cast("int"))
    left = dealt.select(F.col("block").alias("i"), F.explode(F.sequence("block", F.lit(blocks - 1))).alias("j"),
                        "sample_id", "calls")
    right = dealt.select(F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"),
                         F.col("sample_id").alias("other"), F.col("calls").alias("other_calls"))
    pair = "sample_a string, sample_b string, kinship double"
    close = _ordered(left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(_close_pairs, pair))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinship = [None if a is None or b is None else float(_kinship(_calls([a]), _calls([b]))[0, 0])
                       for a, b in zip(batch.a, batch.b, strict=True)]
            yield pd.DataFrame({"sample_a": batch.sample_a, "sample_b": batch.sample_b, "kinship": kinship})

    stated = stated_pairs(pedigree)
    for name, calls in (("sample_a", "a"), ("sample_b", "b")):
        known = samples.join(packed, "sample_id", "left").select(
            F.col("sample_id").alias(name), F.col("calls").alias(calls))
        stated = stated.join(known, name)
    stated = stated.select("sample_a", "sample_b", "a", "b").mapInPandas(measure, pair)
    both = stated.select("*", F.lit(True).alias("stated")).union(close.select("*", F.lit(False)))
    # A pair that is stated and close comes from both sides, with the same kinship.
    kinship = F.nanvl(F.max("kinship"), F.lit(None).cast("double"))
    near = F.coalesce(kinship >= CLOSE_KINSHIP, F.lit(False))
    return both.groupBy("sample_a", "sample_b").agg(
        kinship.alias("kinship"),
        F.when(F.max("stated") & near, "confirmed").when(F.max("stated"), "unsupported").otherwise(
            "undeclared").alias("status"))
