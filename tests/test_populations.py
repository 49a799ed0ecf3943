"""Components, relatedness and t tests against direct NumPy versions. All data here is made up for the tests."""

import itertools
import math
import random

import numpy as np
import pytest

from tidewater.operators import decomposition, populations, significance
from tidewater.plans import genotypes

DOSAGES = "sample_id string, variant_id string, dosage int"


def _population(seed, samples, variants, missing=0.1):
    """Dosages by sample and variant; None where a call is missing. Variant 0 does not vary."""
    rng = np.random.default_rng(seed)
    group = rng.integers(0, 2, samples)
    p = rng.uniform(0.1, 0.9, (2, variants))
    x = rng.binomial(2, p[group]).astype(float)
    x[:, 0] = 0
    x[rng.random(x.shape) < missing] = np.nan
    return x


def _frame(spark, x):
    return spark.createDataFrame([(f"s{i:03}", f"v{j:03}", int(x[i, j])) for i, j in np.argwhere(~np.isnan(x))], DOSAGES)


@pytest.mark.parametrize("samples,variants", [(60, 25), (7, 40)])
def test_components_equal_a_direct_decomposition(spark, samples, variants):
    x = _population(samples, samples, variants)
    found = populations.principal_components(_frame(spark, x).repartition(11)).collect()
    mean = np.nanmean(x, axis=0)
    live = (mean > 0) & (mean < 2)
    z = np.nan_to_num((x - mean)[:, live] / np.sqrt(mean * (1 - mean / 2))[live])
    u, s, _ = np.linalg.svd(z, full_matrices=False)
    count = min(10, int((s > 1e-9 * s[0]).sum()))
    assert len(found) == samples * count and {r.component for r in found} == set(range(1, count + 1))
    for r in found:
        score = u[:, r.component - 1] * s[r.component - 1]
        score *= np.sign(score[np.abs(score).argmax()])
        assert r.score == pytest.approx(score[int(r.sample_id[1:])], abs=1e-8)
        assert r.explained == pytest.approx(s[r.component - 1] ** 2 / (s ** 2).sum(), abs=1e-12)


def test_components_of_nothing(spark):
    assert populations.principal_components(spark.createDataFrame([], DOSAGES)).collect() == []
    same = spark.createDataFrame([("a", "v", 1), ("b", "v", 1), ("a", "w", 2), ("b", "w", 2)], DOSAGES)
    assert populations.principal_components(same).collect() == []


def test_triangle_keeps_inner_products(spark):
    x = np.random.default_rng(1).normal(size=(500, 6)) * 10.0 ** np.arange(6)
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "row array<double>").repartition(20)
    t = decomposition.triangle_of(rows, 6)
    assert t.shape == (6, 6) and np.allclose(t.T @ t, x.T @ x, rtol=1e-10)
    assert decomposition.triangle_of(rows.limit(0), 6).shape == (0, 6)
    with pytest.raises(ValueError, match="too many"):
        decomposition.triangle_of(rows, decomposition.MAX_COLUMNS + 1)


def _kinship(a, b):
    both = ~np.isnan(a) & ~np.isnan(b)
    a, b = a[both], b[both]
    hets = (a == 1).sum() + (b == 1).sum()
    return None if not hets else float((((a == 1) & (b == 1)).sum() - 2 * (np.abs(a - b) == 2).sum()) / hets)


@pytest.mark.parametrize("block", [populations.BLOCK_BYTES, 400])
def test_relationships_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(populations, "BLOCK_BYTES", block)
    x = _population(3, 24, 50)
    rng = np.random.default_rng(4)
    x[5] = x[4]  # an undeclared twin
    for child in (10, 11, 12):  # siblings share more alleles than strangers
        x[child] = np.where(rng.random(50) < 0.9, x[9], x[child])
    x[20, 1:] = np.where(np.isnan(x[20, 1:]), np.nan, 0)
    x[21, 1:] = np.where(np.isnan(x[21, 1:]), np.nan, 2)
    ids = [f"s{i:03}" for i in range(24)]
    people = [("f", " s010", "s009", "s001"), ("f", "s011", "s009", "s001"), ("f", "s011", "s009", "s001"),
              ("f", "s012", "s009", None), ("g", "s020", "s021", "0"), ("g", "s003", "absent", ""),
              ("g", "s002", "absent", ""), ("h", "s007", "s007", "0"), ("h", "ghost", "s001", "s002")]
    pedigree = spark.createDataFrame(people, "family_id string, individual_id string, paternal_id string, "
                                             "maternal_id string")
    stated = {("s009", "s010"), ("s001", "s010"), ("s009", "s011"), ("s001", "s011"), ("s010", "s011"),
              ("s009", "s012"), ("s020", "s021")}
    expected = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(ids), 2):
        k = _kinship(x[i], x[j])
        close = k is not None and k >= 0.177
        if close or tuple(sorted((a, b))) in stated:
            expected[a, b] = (k, ("confirmed" if close else "unsupported") if (a, b) in stated else "undeclared")
    samples = spark.createDataFrame([(i,) for i in ids], "sample_id string")
    found = populations.compare_relationships(_frame(spark, x), samples, pedigree).collect()
    assert len(found) == len(expected)
    for r in found:
        kinship, status = expected[r.sample_a, r.sample_b]
        assert r.status == status
        assert r.kinship == (kinship if kinship is None else pytest.approx(kinship, abs=1e-12))
    assert {r.status for r in found} == {"confirmed", "unsupported", "undeclared"}
    assert expected["s020", "s021"][0] is None


def test_genotype_tables(spark, tables):
    found = genotypes.relatedness_check(spark, tables("0.001")).collect()
    assert found and all(r.sample_a < r.sample_b for r in found)
    assert genotypes.genotype_pca(spark, tables("0.001")).count() > 0


def _examples(spark, x, y):
    return spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, label double")


def test_t_tests_equal_a_direct_fit(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(80, 6)) + [0, 1e6, 0, 0, 3, 0]
    x[:, 2] = 7.5                               # constant
    x[:, 3] = 2 * x[:, 0] - x[:, 1] + 1         # depends on earlier features
    y = 3 + 2 * x[:, 0] + 0.1 * x[:, 4] + rng.normal(size=80)
    found = {r.term: r for r in significance.term_tests(_examples(spark, x, y), 6).collect()}
    assert list(found) == ["intercept", "1", "2", "3", "4", "5", "6"]
    assert found["3"][1:] == found["4"][1:] == (None,) * 4
    a = np.column_stack([np.ones(80), x[:, [0, 1, 4, 5]] - [0, 1e6, 0, 0]])
    w, *_ = np.linalg.lstsq(a, y, rcond=None)
    spare = 80 - 5
    error = np.sqrt(((y - a @ w) ** 2).sum() / spare * np.diag(np.linalg.inv(a.T @ a)))
    for term, k in (("1", 1), ("2", 2), ("5", 3), ("6", 4)):
        r = found[term]
        assert (r.weight, r.std_error) == pytest.approx((w[k], error[k]), rel=1e-7)
        assert r.t_value == pytest.approx(w[k] / error[k], rel=1e-7)
        assert r.p_value == pytest.approx(_two_sided_tail(w[k] / error[k], spare), abs=1e-9)
    assert found["1"].p_value == 0 and found["6"].p_value > 0.001
    assert found["intercept"].weight == pytest.approx(w[0] - 1e6 * w[2], rel=1e-6)


def _two_sided_tail(t, spare, steps=200_000):
    """Student's t by the trapezoid rule over the angle atan(x / sqrt(spare))."""
    angle = np.linspace(math.atan(abs(t) / math.sqrt(spare)), math.pi / 2, steps)
    density = np.cos(angle) ** (spare - 1)
    whole = math.sqrt(math.pi) * math.exp(math.lgamma(spare / 2) - math.lgamma((spare + 1) / 2))
    return 2 * float(((density[1:] + density[:-1]) / 2 * np.diff(angle)).sum()) / whole


def test_exact_fits_and_few_rows_have_no_tests(spark):
    random.seed(0)
    x = np.array([[k, k * k % 7] for k in range(12)], float)
    exact = significance.term_tests(_examples(spark, x, 1 + x @ [2, 3]), 2).collect()
    assert [r.weight for r in exact] == pytest.approx([1, 2, 3]) and all(r.p_value is None for r in exact)
    few = significance.term_tests(_examples(spark, x[:2], [1.0, 5.0]), 2).collect()
    assert [r.std_error for r in few] == [None] * 3 and few[2].weight is None
    with pytest.raises(ValueError, match="no rows"):
        significance.term_tests(_examples(spark, x[:0], []), 2)
