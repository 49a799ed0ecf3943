"""Genotype queries over ``genotype_calls``, ``variants`` and ``pedigree``.

Calls and dosages grow with the samples and are shuffled on (sample, variant)
keys. Adaptive execution broadcasts the list of variant sites where its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.stats import chi2_2x2, chi2_upper_tail_1df
from tidewater.operators import genotypes as gx
from tidewater.operators import populations as pop
from tidewater.operators import regression as reg
from tidewater.session import read_table, run_folder


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "genotype_calls")


def variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "variants")


def pedigree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pedigree")


def alt_allele_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternate-allele count (0, 1, 2 or null) per sample and variant."""
    return gx.dosages(calls(spark, tables_dir))


def allele_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per variant: called samples, alternate alleles, frequency and call rate."""
    c = calls(spark, tables_dir)
    d = gx.dosages(c)
    n_samples = gx.samples(c).count()
    per = d.groupBy("variant_id").agg(
        F.count("dosage").alias("called"), F.sum("dosage").alias("alt_alleles"))
    v = variants(spark, tables_dir).select("variant_id")
    out = v.join(per, "variant_id", "left").select(
        "variant_id",
        F.coalesce(F.col("called"), F.lit(0)).cast("bigint").alias("called"),
        F.coalesce(F.col("alt_alleles"), F.lit(0)).cast("bigint").alias("alt_alleles"))
    return out.select(
        "variant_id", "called", "alt_alleles",
        F.when(F.col("called") > 0, F.col("alt_alleles") / (2.0 * F.col("called")))
        .alias("alt_freq"),
        F.try_divide(F.col("called").cast("double"), F.lit(float(n_samples))).alias("call_rate"))


def sample_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: call rate and heterozygosity over the variants of the call set."""
    c = calls(spark, tables_dir)
    v = variants(spark, tables_dir).select("variant_id")
    n_variants = v.count()
    d = gx.dosages(c).join(v, "variant_id", "left_semi")
    per = d.groupBy("sample_id").agg(F.count("dosage").alias("called"),
                                     F.count_if(F.col("dosage") == 1).alias("het"))
    out = gx.samples(c).join(per, "sample_id", "left")
    called = F.coalesce(F.col("called"), F.lit(0)).cast("bigint")
    het = F.coalesce(F.col("het"), F.lit(0)).cast("bigint")
    return out.select(
        "sample_id", called.alias("called"),
        F.try_divide(called.cast("double"), F.lit(float(n_variants))).alias("call_rate"),
        het.alias("het"),
        F.when(called > 0, het / called).alias("het_rate"))


def hardy_weinberg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hardy-Weinberg chi-square test per bi-allelic variant."""
    d = gx.dosages(calls(spark, tables_dir))
    v = gx.biallelic(variants(spark, tables_dir)).select("variant_id")
    counts = d.join(v, "variant_id").groupBy("variant_id").agg(
        F.count_if(F.col("dosage") == 0).alias("n0"),
        F.count_if(F.col("dosage") == 1).alias("n1"),
        F.count_if(F.col("dosage") == 2).alias("n2"))
    counts = counts.where(F.col("n0") + F.col("n1") + F.col("n2") > 0)
    chi = gx.chi2_hwe(F.col("n0"), F.col("n1"), F.col("n2"))
    return (counts.withColumn("chi2", chi)
            .withColumn("p_value", chi2_upper_tail_1df(F.col("chi2"))))


def pairwise_ibs(spark: SparkSession, tables_dir: str, block_size: int = 512) -> DataFrame:
    """Identity-by-state counts for every pair of samples sharing a called variant."""
    d = gx.dosages(calls(spark, tables_dir))
    index = d.select("variant_id").distinct()
    index = index.withColumn("idx", F.row_number().over(Window.orderBy("variant_id")) - 1)
    width = index.count()
    vectors = gx.dosage_vectors(d, index, int(width))
    n = vectors.count()
    return gx.pairwise_ibs(vectors, int(n), block_size)


def _biallelic_dosages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known dosages at variants with one alternate allele."""
    sites = gx.biallelic(variants(spark, tables_dir)).select(gx.strip("variant_id").alias("variant_id")).distinct()
    return gx.dosages(calls(spark, tables_dir)).where("dosage IS NOT NULL").join(sites, "variant_id", "left_semi")


def genotype_pca(spark: SparkSession, tables_dir: str, components: int = 10) -> DataFrame:
    """Scores of every sample on the main axes of genetic variation."""
    known = run_folder(spark, "known-dosages")
    _biallelic_dosages(spark, tables_dir).write.parquet(known)
    return pop.principal_components(spark.read.parquet(known), components)


def relatedness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of samples that are related by the pedigree, by their genotypes, or both."""
    known = run_folder(spark, "known-dosages")
    _biallelic_dosages(spark, tables_dir).write.parquet(known)
    return pop.compare_relationships(
        spark.read.parquet(known), gx.samples(calls(spark, tables_dir)), pedigree(spark, tables_dir))


def mendelian_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trio: variants checked and those the child cannot have inherited."""
    p = gx.clean_pedigree(pedigree(spark, tables_dir))
    unknown = ["0", ""]
    trios = (p.where(~F.col("paternal_id").isin(unknown) & ~F.col("maternal_id").isin(unknown))
             .select(F.col("individual_id").alias("child_id"),
                     F.col("paternal_id").alias("father_id"),
                     F.col("maternal_id").alias("mother_id")).distinct())
    d = gx.dosages(calls(spark, tables_dir)).where(F.col("dosage").isNotNull())
    child = trios.join(d.withColumnRenamed("sample_id", "child_id")
                       .withColumnRenamed("dosage", "c"), "child_id")
    both = (child.join(d.withColumnRenamed("sample_id", "father_id")
                       .withColumnRenamed("dosage", "f"), ["father_id", "variant_id"])
            .join(d.withColumnRenamed("sample_id", "mother_id")
                  .withColumnRenamed("dosage", "m"), ["mother_id", "variant_id"]))

    def low(x):
        return F.when(F.col(x) == 2, 1).otherwise(0)

    def high(x):
        return F.when(F.col(x) == 0, 0).otherwise(1)

    lo = low("f") + low("m")
    hi = high("f") + high("m")
    bad = (F.col("c") < lo) | (F.col("c") > hi)
    return both.groupBy("child_id", "father_id", "mother_id").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(bad).alias("errors"))


def pedigree_validation(spark: SparkSession, tables_dir: str,
                        quarantine: str | None = None) -> DataFrame:
    """Structural problems of the pedigree, one row per row and reason."""
    p = gx.clean_pedigree(pedigree(spark, tables_dir))
    people = p.groupBy("individual_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("gender") == 2).alias("has_female"),
        F.max(F.col("gender") == 1).alias("has_male"))
    fathers = people.select(F.col("individual_id").alias("paternal_id"),
                            F.lit(True).alias("father_known"),
                            F.col("has_female").alias("father_female"))
    mothers = people.select(F.col("individual_id").alias("maternal_id"),
                            F.lit(True).alias("mother_known"),
                            F.col("has_male").alias("mother_male"))
    rows = (p.join(people.select("individual_id", "rows"), "individual_id")
            .join(fathers, "paternal_id", "left").join(mothers, "maternal_id", "left"))
    reasons = F.array(
        F.when(F.col("rows") > 1, F.lit("duplicate_id")),
        F.when((F.col("paternal_id") == F.col("individual_id"))
               | (F.col("maternal_id") == F.col("individual_id")), F.lit("self_parent")),
        F.when((F.col("paternal_id") != "0") & F.col("father_known").isNull(),
               F.lit("missing_father")),
        F.when((F.col("maternal_id") != "0") & F.col("mother_known").isNull(),
               F.lit("missing_mother")),
        F.when(F.coalesce(F.col("father_female"), F.lit(False)), F.lit("father_sex")),
        F.when(F.coalesce(F.col("mother_male"), F.lit(False)), F.lit("mother_sex")))
    bad = (rows.select("family_id", "individual_id", F.explode(F.array_compact(reasons))
                       .alias("reason")).distinct())
    dest = quarantine or run_folder(spark, "pedigree-quarantine")
    bad.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def family_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family: members, founders, genotyped and affected members."""
    p = gx.clean_pedigree(pedigree(spark, tables_dir))
    sampled = gx.samples(calls(spark, tables_dir)).select(
        F.col("sample_id").alias("individual_id"), F.lit(True).alias("genotyped"))
    per = p.groupBy("family_id", "individual_id").agg(
        F.max((F.col("paternal_id") == "0") & (F.col("maternal_id") == "0")).alias("founder"),
        F.max(F.col("phenotype") == 2).alias("affected"))
    per = per.join(sampled, "individual_id", "left")
    return per.groupBy("family_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("founder")).alias("founders"),
        F.count_if(F.coalesce(F.col("genotyped"), F.lit(False))).alias("genotyped"),
        F.count_if(F.coalesce(F.col("affected"), F.lit(False))).alias("affected"))


def allelic_association_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case/control allele-count chi-square test per bi-allelic variant."""
    status = gx.affection(pedigree(spark, tables_dir))
    d = gx.dosages(calls(spark, tables_dir)).where(F.col("dosage").isNotNull())
    j = d.join(status, "sample_id")
    per = j.groupBy("variant_id").agg(
        F.sum(F.when(F.col("label") == 1, F.col("dosage"))).alias("case_alt"),
        F.sum(F.when(F.col("label") == 1, 2 - F.col("dosage"))).alias("case_ref"),
        F.sum(F.when(F.col("label") == 0, F.col("dosage"))).alias("control_alt"),
        F.sum(F.when(F.col("label") == 0, 2 - F.col("dosage"))).alias("control_ref"))
    v = gx.biallelic(variants(spark, tables_dir)).select("variant_id")
    out = v.join(per, "variant_id", "left").select(
        "variant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("case_alt", "case_ref", "control_alt", "control_ref")])
    chi = chi2_2x2(F.col("case_alt"), F.col("case_ref"), F.col("control_alt"), F.col("control_ref"))
    return (out.withColumn("chi2", chi)
            .withColumn("p_value", chi2_upper_tail_1df(F.col("chi2"))))


def labeled_design(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Cases and controls with calls, as (sample_id, label, vec) over bi-allelic variants.

    Missing dosages are replaced by the variant's mean dosage over these
    samples (0 when none has a call). Returns the rows and the variant id of
    each feature position.
    """
    status = gx.affection(pedigree(spark, tables_dir))
    c = calls(spark, tables_dir)
    labeled = status.join(gx.samples(c), "sample_id", "left_semi")
    sites = gx.biallelic(variants(spark, tables_dir)).select("variant_id").orderBy("variant_id")
    ids = [r[0] for r in sites.collect()]
    index = spark.createDataFrame(list(enumerate(ids)), "idx int, variant_id string")
    d = gx.dosages(c).join(labeled.select("sample_id"), "sample_id", "left_semi")
    means = {r["variant_id"]: r["m"] for r in d.groupBy("variant_id")
             .agg(F.avg("dosage").alias("m")).collect()}
    fill = [float(means.get(v) or 0.0) for v in ids]
    vec = gx.dosage_vectors(d, F.broadcast(index), len(ids), fill)
    rows = labeled.join(vec, "sample_id", "left").select(
        "sample_id", F.col("label").cast("double").alias("label"),
        F.coalesce(F.col("vec"), gx.constant_vector(fill)).alias("vec"))
    # Fits pass over the rows many times.
    design = run_folder(spark, "genotype-design")
    rows.write.parquet(design)
    return spark.read.parquet(design), ids


def dosage_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net regression of affected status on all bi-allelic dosages."""
    rows, ids = labeled_design(spark, tables_dir)
    if rows.count() < 2:
        raise ValueError("the dosage regression needs at least 2 labeled samples")
    model = reg.fit_screened(rows, len(ids), "vec", "label")
    terms = [("intercept", float(model.intercept))]
    terms += [(v, float(w)) for v, w in zip(ids, model.coefficients)]
    return spark.createDataFrame(terms, reg.TERMS_SCHEMA)


def genotype_random_forest(spark: SparkSession, tables_dir: str, num_trees: int = 50,
                           seed: int = 5043) -> DataFrame:
    """Random forest classifier of affected status; reports each variant's importance.

    Trees are grown by Spark ML over the dosage vectors; the output lists
    every bi-allelic variant with its feature importance and rank.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    rows, ids = labeled_design(spark, tables_dir)
    data = rows.select(F.col("label"), array_to_vector("vec").alias("features"))
    forest = RandomForestClassifier(numTrees=num_trees, seed=seed, labelCol="label",
                                    featuresCol="features").fit(data)
    importances = forest.featureImportances.toArray()
    out = spark.createDataFrame([(v, float(x)) for v, x in zip(ids, importances)],
                                "variant_id string, importance double")
    # One row per variant: ranking this fixed-size list in one window is cheap.
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.col("importance").desc())))


def genotype_to_libsvm(spark: SparkSession, tables_dir: str,
                       destination: str | None = None) -> DataFrame:
    """One LIBSVM line per labeled sample, written as a text dataset.

    Feature indices are the variants' one-based ranks by position, then id;
    only nonzero dosages are written.
    """
    status = gx.affection(pedigree(spark, tables_dir))
    c = calls(spark, tables_dir)
    labeled = status.join(gx.samples(c), "sample_id", "left_semi")
    v = variants(spark, tables_dir)
    index = v.select("variant_id", F.row_number().over(Window.orderBy("pos", "variant_id"))
                     .alias("idx"))
    d = (gx.dosages(c).where(F.col("dosage") > 0)
         .join(index, "variant_id")
         .groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct("idx", "dosage")))
                                   .alias("f")))
    tokens = F.transform(F.col("f"), lambda t: F.concat(t["idx"].cast("string"), F.lit(":"),
                                                        t["dosage"].cast("string")))
    out = labeled.join(d, "sample_id", "left").select(
        "sample_id",
        F.concat_ws(" ", F.col("label").cast("string"),
                    F.coalesce(tokens, F.array().cast("array<string>"))).alias("line"))
    dest = destination or run_folder(spark, "genotype-libsvm")
    out.select("line").write.mode("overwrite").text(dest)
    return out


def dosage_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample and one column per variant, in variant order by position."""
    v = variants(spark, tables_dir).select("variant_id", "pos").orderBy("pos", "variant_id")
    ids = [r[0] for r in v.collect()]
    d = gx.dosages(calls(spark, tables_dir))
    return d.groupBy("sample_id").pivot("variant_id", ids).agg(F.first("dosage"))


# SQL stating the dosage of each sample and variant, and queries built on it.
DOSAGES_SQL = """
WITH calls AS (
  SELECT regexp_replace(sample_id, '^\\s+|\\s+$', '', 'g') AS sample_id,
         regexp_replace(variant_id, '^\\s+|\\s+$', '', 'g') AS variant_id,
         regexp_replace(gt, '^\\s+|\\s+$', '', 'g') AS g
  FROM genotype_calls),
scored AS (
  SELECT sample_id, variant_id,
         CASE WHEN regexp_full_match(g, '[0-9]+[|/][0-9]+') THEN
           (CASE WHEN regexp_full_match(regexp_extract(g, '^([0-9]+)', 1), '0+') THEN 0 ELSE 1 END)
         + (CASE WHEN regexp_full_match(regexp_extract(g, '([0-9]+)$', 1), '0+') THEN 0 ELSE 1 END)
         END AS dosage
  FROM calls),
dosages AS (
  SELECT sample_id, variant_id,
         CAST(CASE WHEN COUNT(*) FILTER (WHERE dosage IS NULL) = 0 AND MIN(dosage) = MAX(dosage)
                   THEN MIN(dosage) END AS INTEGER) AS dosage
  FROM scored GROUP BY sample_id, variant_id),
people AS (
  SELECT DISTINCT regexp_replace(family_id, '^\\s+|\\s+$', '', 'g') AS family_id,
         regexp_replace(individual_id, '^\\s+|\\s+$', '', 'g') AS individual_id,
         coalesce(regexp_replace(paternal_id, '^\\s+|\\s+$', '', 'g'), '0') AS paternal_id,
         coalesce(regexp_replace(maternal_id, '^\\s+|\\s+$', '', 'g'), '0') AS maternal_id,
         gender, phenotype, population, relationship, comments
  FROM pedigree)
"""

ALT_ALLELE_COUNTS_SQL = DOSAGES_SQL + "SELECT sample_id, variant_id, dosage FROM dosages"

ALLELE_FREQUENCY_SQL = DOSAGES_SQL + """
SELECT v.variant_id, COUNT(d.dosage) AS called, coalesce(SUM(d.dosage), 0) AS alt_alleles,
       CASE WHEN COUNT(d.dosage) > 0 THEN SUM(d.dosage) / (2.0 * COUNT(d.dosage)) END AS alt_freq,
       COUNT(d.dosage) / (SELECT COUNT(DISTINCT sample_id) FROM dosages) AS call_rate
FROM variants v LEFT JOIN dosages d ON v.variant_id = d.variant_id
GROUP BY v.variant_id
"""

SAMPLE_QC_SQL = DOSAGES_SQL + """
SELECT s.sample_id, COUNT(d.dosage) AS called,
       COUNT(d.dosage) / (SELECT COUNT(*) FROM variants) AS call_rate,
       COUNT(*) FILTER (WHERE d.dosage = 1) AS het,
       CASE WHEN COUNT(d.dosage) > 0
            THEN COUNT(*) FILTER (WHERE d.dosage = 1) / COUNT(d.dosage) END AS het_rate
FROM (SELECT DISTINCT sample_id FROM dosages) s
LEFT JOIN (SELECT * FROM dosages WHERE variant_id IN (SELECT variant_id FROM variants)) d
  ON s.sample_id = d.sample_id
GROUP BY s.sample_id
"""

FAMILY_SUMMARY_SQL = DOSAGES_SQL + """
SELECT family_id, COUNT(*) AS members, COUNT(*) FILTER (WHERE founder) AS founders,
       COUNT(*) FILTER (WHERE genotyped) AS genotyped, COUNT(*) FILTER (WHERE affected) AS affected
FROM (
  SELECT family_id, individual_id,
         bool_or(paternal_id = '0' AND maternal_id = '0') AS founder,
         coalesce(bool_or(phenotype = 2), false) AS affected,
         individual_id IN (SELECT sample_id FROM dosages) AS genotyped
  FROM people GROUP BY family_id, individual_id)
GROUP BY family_id
"""

MENDELIAN_ERRORS_SQL = DOSAGES_SQL + """
SELECT t.child_id, t.father_id, t.mother_id, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE c.dosage < (CASE WHEN f.dosage = 2 THEN 1 ELSE 0 END)
                                        + (CASE WHEN m.dosage = 2 THEN 1 ELSE 0 END)
                           OR c.dosage > (CASE WHEN f.dosage = 0 THEN 0 ELSE 1 END)
                                        + (CASE WHEN m.dosage = 0 THEN 0 ELSE 1 END)) AS errors
FROM (SELECT DISTINCT individual_id AS child_id, paternal_id AS father_id,
                      maternal_id AS mother_id
      FROM people WHERE paternal_id NOT IN ('0', '') AND maternal_id NOT IN ('0', '')) t
JOIN dosages c ON c.sample_id = t.child_id
JOIN dosages f ON f.sample_id = t.father_id AND f.variant_id = c.variant_id
JOIN dosages m ON m.sample_id = t.mother_id AND m.variant_id = c.variant_id
WHERE c.dosage IS NOT NULL AND f.dosage IS NOT NULL AND m.dosage IS NOT NULL
GROUP BY ALL
"""

PAIRWISE_IBS_SQL = DOSAGES_SQL + """
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, COUNT(*) AS shared,
       COUNT(*) FILTER (WHERE abs(a.dosage - b.dosage) = 2) AS ibs0,
       COUNT(*) FILTER (WHERE abs(a.dosage - b.dosage) = 1) AS ibs1,
       COUNT(*) FILTER (WHERE a.dosage = b.dosage) AS ibs2,
       (COUNT(*) FILTER (WHERE abs(a.dosage - b.dosage) = 1)
        + 2 * COUNT(*) FILTER (WHERE a.dosage = b.dosage)) / (2.0 * COUNT(*)) AS ibs_score
FROM dosages a JOIN dosages b
  ON a.variant_id = b.variant_id AND a.sample_id < b.sample_id
WHERE a.dosage IS NOT NULL AND b.dosage IS NOT NULL
GROUP BY ALL
"""

PEDIGREE_VALIDATION_SQL = DOSAGES_SQL + """,
ids AS (
  SELECT individual_id, COUNT(*) AS rows, bool_or(gender = 2) AS female, bool_or(gender = 1) AS male
  FROM people GROUP BY individual_id),
reasons AS (
  SELECT p.family_id, p.individual_id, UNNEST([
      CASE WHEN i.rows > 1 THEN 'duplicate_id' END,
      CASE WHEN p.paternal_id = p.individual_id OR p.maternal_id = p.individual_id
           THEN 'self_parent' END,
      CASE WHEN p.paternal_id <> '0' AND f.individual_id IS NULL THEN 'missing_father' END,
      CASE WHEN p.maternal_id <> '0' AND m.individual_id IS NULL THEN 'missing_mother' END,
      CASE WHEN coalesce(f.female, false) THEN 'father_sex' END,
      CASE WHEN coalesce(m.male, false) THEN 'mother_sex' END]) AS reason
  FROM people p JOIN ids i ON p.individual_id = i.individual_id
  LEFT JOIN ids f ON p.paternal_id = f.individual_id
  LEFT JOIN ids m ON p.maternal_id = m.individual_id)
SELECT DISTINCT family_id, individual_id, reason FROM reasons WHERE reason IS NOT NULL
"""

GENOTYPE_TO_LIBSVM_SQL = DOSAGES_SQL + """,
status AS (
  SELECT individual_id AS sample_id,
         CASE WHEN COUNT(*) FILTER (WHERE phenotype = 2) = COUNT(*) THEN 1
              WHEN COUNT(*) FILTER (WHERE phenotype = 1) = COUNT(*) THEN 0 END AS label
  FROM people GROUP BY individual_id),
labeled AS (
  SELECT * FROM status
  WHERE label IS NOT NULL AND sample_id IN (SELECT sample_id FROM dosages)),
idx AS (SELECT variant_id, ROW_NUMBER() OVER (ORDER BY pos, variant_id) AS i FROM variants),
tokens AS (
  SELECT d.sample_id, string_agg(CAST(idx.i AS VARCHAR) || ':' || CAST(d.dosage AS VARCHAR), ' '
                                 ORDER BY idx.i) AS feats
  FROM dosages d JOIN idx ON d.variant_id = idx.variant_id
  WHERE d.dosage > 0 GROUP BY d.sample_id)
SELECT l.sample_id, CAST(l.label AS VARCHAR) || coalesce(' ' || t.feats, '') AS line
FROM labeled l LEFT JOIN tokens t ON l.sample_id = t.sample_id
"""
