"""Large CSV files are cut into records by many tasks, as one task would."""

import csv
import random

import pytest

from fleetlens.sources.tables import read_csv


@pytest.fixture
def small_ranges(spark):
    """Byte ranges of 200 bytes, so that small files are read by many tasks."""
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "200", "spark.sql.files.minPartitionNum": "1000"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_across_ranges(spark, small_ranges, tmp_path, end):
    rng = random.Random(1)
    # Fields made up for the test: quotes, commas and line breaks, some longer than a range.
    text = lambda: "".join(rng.choice(['"', ",", "\n", "a", "b", "é", "\n\n", "word "]) for _ in range(rng.choice([1, 4, 9, 150])))
    rows = [(str(i), text(), "x" + text()) for i in range(100)]
    with open(tmp_path / "cars.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([("n", "one", "two"), *rows])
    found = read_csv(spark, str(tmp_path / "cars.csv"), null_tokens=[], position="position")
    assert found.rdd.getNumPartitions() > 20
    assert sorted(tuple(r) for r in found.collect()) == [(i, int(n), a, b) for i, (n, a, b) in enumerate(rows, 1)]


def test_files_of_a_folder_are_numbered_on(spark, small_ranges, tmp_path):
    (tmp_path / "part-0.csv").write_text("prediction\nfuel\n\nbrakes\n")
    (tmp_path / "part-1.csv").write_text("prediction\n")
    (tmp_path / "part-2.csv").write_text('prediction\n"steering"')
    found = read_csv(spark, str(tmp_path), position="position")
    assert sorted(tuple(r) for r in found.collect()) == [(1, "fuel"), (2, None), (3, "brakes"), (4, "steering")]
