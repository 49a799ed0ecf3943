"""Training from LIBSVM text files. All lines here are made up for the tests."""

import os

import pytest

from tidewater.plans import jobs
from tidewater.sources import libsvm, model_store

FILES = {
    "plain.txt": b"1.5 1:2 3:1\n\n# note\n2 2:1\n",
    "no end.txt": b"1 1:1\r\n \t\r\nbad 1:1\n3 2:1 1:1\n4 1:7",
    "carriage.txt": b"1 1:1\r2 1:2\n5 1:1\x0b\n",
    "empty.txt": b"",
    "blank.txt": b"\n\n\n",
}


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    return str(folder)


@pytest.fixture()
def small_splits(spark):
    """Read files in many splits, so that lines straddle their borders."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.set("spark.sql.files.openCostInBytes", cost)


def _numbered(files):
    out = []
    for name, data in files.items():
        lines = data.decode().split("\n")
        out += [(name, k + 1, line) for k, line in enumerate(lines if lines[-1] else lines[:-1])]
    return sorted(out)


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, small_splits):
    folder = _write(tmp_path / "in", FILES)
    lines = libsvm.classified_text_files(spark, folder)
    assert sorted((r.file_path, r.line_no, r.line) for r in lines.collect()) == _numbered(FILES)
    status = {(r.file_path, r.line_no): (r.status, r.reason) for r in lines.collect()}
    assert status["no end.txt", 3] == ("invalid", "label")
    assert status["no end.txt", 4] == ("invalid", "order")
    assert status["no end.txt", 2] == status["plain.txt", 3] == ("skipped", None)
    assert status["carriage.txt", 1] == ("invalid", "token")


def _example_lines(n):
    return "".join(f"{3 * (k % 7) + 0.01 * (k % 3)} 1:{k % 7} 2:{k % 5}\n" for k in range(n)).encode()


def test_job_saves_model_predictions_and_quarantine(spark, tmp_path):
    folder = _write(tmp_path / "in", {"a.txt": _example_lines(200), "b.txt": b"oops\n" + _example_lines(50)})
    root, said = str(tmp_path / "bucket"), []
    scored = jobs.train_from_files(spark, folder, root, report=said.append)
    rows = scored.collect()
    assert scored.columns == ["file", "line_no", "label", "prediction"]
    assert 40 < len(rows) < 110 and {r.file for r in rows} == {"a.txt", "b.txt"}
    saved = model_store.load(spark, root + "/output/model")
    for r in rows[:20]:
        k = r.line_no - (2 if r.file == "b.txt" else 1)
        expected = saved.intercept + saved.coefficients[0] * (k % 7) + saved.coefficients[1] * (k % 5)
        assert r.prediction == pytest.approx(expected, abs=1e-12)
    exported = jobs.read_predictions(spark, root + "/output/predictions")
    assert sorted(map(tuple, exported.collect())) == sorted((r.label, r.prediction) for r in rows)
    bad = spark.read.parquet(root + "/output/quarantine").collect()
    assert [(r.file_path, r.line_no, r.reason) for r in bad] == [("b.txt", 1, "label")]
    assert any(m.startswith("numIterations") for m in said) and any(m.startswith("RMSE") for m in said)


def test_moving_the_folder_changes_nothing(spark, tmp_path):
    files = {"a.txt": _example_lines(120), "b.txt": _example_lines(30)}
    out = [sorted(map(tuple, jobs.train_from_files(
        spark, _write(tmp_path / name, files), str(tmp_path / f"out-{name}"), report=lambda m: None).collect()))
        for name in ("here", "there")]
    assert [r[:3] for r in out[0]] == [r[:3] for r in out[1]]
    assert [r[3] for r in out[0]] == pytest.approx([r[3] for r in out[1]], abs=1e-12)


@pytest.mark.parametrize("files", [{"a.txt": b""}, {"a.txt": b"x\n# y\n"}], ids=["empty", "invalid"])
def test_no_training_examples_leaves_earlier_outputs(spark, tmp_path, files):
    root = str(tmp_path / "bucket")
    jobs.train_from_files(spark, _write(tmp_path / "good", {"a.txt": _example_lines(60)}), root, report=lambda m: None)
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}
    with pytest.raises(ValueError, match="no rows"):
        jobs.train_from_files(spark, _write(tmp_path / "bad", files), root, report=lambda m: None)
    assert before == {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}
