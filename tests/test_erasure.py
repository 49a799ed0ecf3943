"""Erasing devices from backups. All records here are made up for the tests."""

import os

import pytest

from tidewater.plans import erasure
from tidewater.sources import avro

SCHEMA = "fix_id long, device_id string, snapshot string, note string"
ROWS = [(1, "a", "100", None), (1, "a", "100", None), (2, "b", "100", "x"), (3, "A", "100", "é"), (4, None, "100", "n"),
        (1, "a", "200", None), (5, " a", "200", None), (6, "a", "300", None), (7, "b", "400 x", None)]


@pytest.fixture()
def backups(spark, tmp_path):
    root = str(tmp_path / "backups")
    for name in {r[2] for r in ROWS}:
        avro.write(spark.createDataFrame([r for r in ROWS if r[2] == name], SCHEMA), f"{root}/{name}")
    return root


def _rows(spark, root):
    return sorted((tuple(r) for r in erasure.read_backups(spark, root).select("fix_id", "device_id", "snapshot", "note")
                   .collect()), key=repr)


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(root) for f in names if erasure.WORK_FOLDER not in d}


def _without(*ids):
    return sorted((r for r in ROWS if r[1] not in ids), key=repr)


def test_erases_only_the_listed_devices(spark, backups):
    before = _files(backups)
    assert erasure.erase_devices(spark, backups, ["a"], report=lambda m: None) == {"100": 2, "200": 1, "300": 1}
    assert _rows(spark, backups) == _without("a")
    after = _files(backups)
    assert {f for f in before if "400 x" in f} == {f for f in after if "400 x" in f and before.get(f) == after[f]}
    # The snapshot that lost all its records is still there, and readable.
    assert avro.read(spark, backups + "/300").count() == 0
    # Nothing is left in the working folder, and erasing again changes no file.
    assert avro.read(spark, f"{backups}/{erasure.WORK_FOLDER}/rows").count() == 0
    assert erasure.erase_devices(spark, backups, ["a", "nobody"], report=lambda m: None) == {}
    assert _files(backups) == after


@pytest.mark.parametrize("stop_at", range(1, 8))
def test_a_stop_at_any_write_loses_nothing(spark, backups, monkeypatch, stop_at):
    """The run stops just after a folder was emptied for its n-th write."""
    write, writes = avro.write, []

    def stopping(df, path):
        writes.append(path)
        if len(writes) == stop_at:
            write(df.limit(0), path)
            raise KeyboardInterrupt
        write(df, path)

    with monkeypatch.context() as patch:
        patch.setattr(avro, "write", stopping)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_devices(spark, backups, ["a"], report=lambda m: None)
    # The next run, for someone else, completes the replacement first.
    erasure.erase_devices(spark, backups, ["b"], report=lambda m: None)
    left = _rows(spark, backups)
    assert set(_without("a", "b")) <= set(left) <= set(_without("b"))
    erasure.erase_devices(spark, backups, ["a"], report=lambda m: None)
    assert _rows(spark, backups) == _without("a", "b")
