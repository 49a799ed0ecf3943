"""Reading VCF text. All genotypes here are made up for the tests."""

from tidewater.sources import vcf

HEAD = "##fileformat=VCFv4.2\n##note\twith tab\n"
FIXED = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"


def _line(variant, *cells):
    return "\t".join(["1", "5", variant, "A", "C", ".", "PASS", ".", "GT:DP", *cells]) + "\n"


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.vcf").write_text(
        HEAD + FIXED + "\tx\ty z\n" + _line("v1", "0|1:7", "1/1") + _line("v2", "./.", "0|0:3:./.") + "\n"
        + _line("short", "0|1") + _line("long", "0|1", "0|1", "0|1") + _line("v2", ".", "0|2"))
    (tmp_path / "in/b.vcf").write_bytes((FIXED + "\ty z\r\n" + _line("v1", "1|0\r")).encode())
    (tmp_path / "in/c.vcf").write_text(_line("headless", "0|1"))
    (tmp_path / "in/d.vcf").write_text(HEAD + FIXED + "\n" + _line("no samples"))
    found = vcf.import_dosages(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert found.columns == ["variant_id", "sample_id", "dosage"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("v1", "x", 1), ("v1", "y z", 2), ("v2", "x", None), ("v2", "y z", 0), ("v2", "x", None), ("v2", "y z", 1),
        ("v1", "y z", 1)], key=repr)
    aside = spark.read.parquet(str(tmp_path / "out/set_aside")).select("variant_id", "cells", "expected").collect()
    assert sorted(map(tuple, aside), key=repr) == [("headless", 1, None), ("long", 3, 2), ("short", 1, 2)]
