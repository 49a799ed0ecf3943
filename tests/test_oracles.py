"""Queries compared with SQL that states their result, run by DuckDB."""

import math
import os

import duckdb
import pytest

from tidewater.plans import examples, genotypes, locations, models

CASES = [
    (locations.count_rows, locations.COUNT_ROWS_SQL),
    (locations.scaled_proportion, locations.SCALED_PROPORTION_SQL),
    (locations.filter_rows, locations.FILTER_ROWS_SQL),
    (locations.uniform_draw_per_fix, locations.UNIFORM_DRAW_SQL),
    (locations.keyed_sample, locations.KEYED_SAMPLE_SQL),
    (models.invalid_saved_models, models.INVALID_SAVED_MODELS_SQL),
    (genotypes.alt_allele_counts, genotypes.ALT_ALLELE_COUNTS_SQL),
    (genotypes.allele_frequency, genotypes.ALLELE_FREQUENCY_SQL),
    (genotypes.sample_qc, genotypes.SAMPLE_QC_SQL),
    (genotypes.family_summary, genotypes.FAMILY_SUMMARY_SQL),
    (genotypes.mendelian_errors, genotypes.MENDELIAN_ERRORS_SQL),
    (locations.location_dedup, locations.LOCATION_DEDUP_SQL),
    (locations.invalid_fix_quarantine, locations.INVALID_FIX_QUARANTINE_SQL),
    (locations.fixes_per_device_day, locations.FIXES_PER_DEVICE_DAY_SQL),
    (locations.device_latest_fix, locations.DEVICE_LATEST_FIX_SQL),
    (locations.late_fix_report, locations.LATE_FIX_REPORT_SQL),
    (locations.location_grid_density, locations.LOCATION_GRID_DENSITY_SQL),
    (locations.provider_mix, locations.PROVIDER_MIX_SQL),
    (locations.snapshot_summary, locations.SNAPSHOT_SUMMARY_SQL),
    (models.latest_model_versions, models.LATEST_MODEL_VERSIONS_SQL),
    (models.model_coefficients, models.MODEL_COEFFICIENTS_SQL),
    (models.model_version_diff, models.MODEL_VERSION_DIFF_SQL),
    (examples.libsvm_scan, examples.LIBSVM_SCAN_SQL),
    (examples.libsvm_quarantine, examples.LIBSVM_QUARANTINE_SQL),
    (examples.libsvm_file_profile, examples.LIBSVM_FILE_PROFILE_SQL),
    (examples.keyed_split, examples.KEYED_SPLIT_SQL),
    (examples.split_sizes_per_file, examples.SPLIT_SIZES_PER_FILE_SQL),
    (examples.label_summary, examples.LABEL_SUMMARY_SQL),
    (examples.preview_rows, examples.PREVIEW_ROWS_SQL),
    (examples.feature_moments, examples.FEATURE_MOMENTS_SQL),
    (examples.duplicate_examples, examples.DUPLICATE_EXAMPLES_SQL),
    (examples.feature_label_correlation, examples.FEATURE_LABEL_CORRELATION_SQL),
    (models.model_reload_score, models.MODEL_RELOAD_SCORE_SQL),
    (genotypes.pairwise_ibs, genotypes.PAIRWISE_IBS_SQL),
    (genotypes.pedigree_validation, genotypes.PEDIGREE_VALIDATION_SQL),
    (genotypes.genotype_to_libsvm, genotypes.GENOTYPE_TO_LIBSVM_SQL),
]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, tables, sf, query, sql):
    d = tables(sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("location_fixes", "saved_models", "genotype_calls", "variants", "pedigree",
                 "svm_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(d, name)}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(tuple(r) for r in query(spark, d).collect())
    assert len(got) == len(expected)
    assert got == expected
