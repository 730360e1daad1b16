"""Large CSV files read by many tasks. All values are made up, with quotes and line ends in odd places."""

from __future__ import annotations

import csv
import os
import random

import pytest

from galeforce.sources import csv as source
from galeforce.sources import split_csv

NAMES = ["Name", "note", "SIZE"]


def write(folder: str, name: str, seed: int, rows: int, end: str = "\n") -> list[tuple]:
    rng = random.Random(seed)
    parts = ["a", '"', ",", "\n", "é", " ", "long text", '""', "\n\n", "x" * 50]
    found = [tuple("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in NAMES) for _ in range(rows)]
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=end)
        writer.writerows([NAMES, *found])
    return found


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("block", [40, 700, 10_000])
def test_records_across_blocks(spark, scratch, block, end):
    rows = write(scratch, "one.csv", 1, 30 if block == 40 else 400, end) + write(scratch, "two.csv", 2, 30, end)
    records = split_csv.read_records(spark, [f"{scratch}/one.csv", f"{scratch}/two.csv"], block)
    found = [tuple(next(csv.reader([record.record + "\n"]))) if "\n" not in record.record else tuple(next(csv.reader(record.record.splitlines(keepends=True)))) for record in records.collect()]
    assert sorted(found) == sorted(rows)


def test_large_files_read_like_small_ones(spark, scratch, monkeypatch):
    rows = write(scratch, "one.csv", 3, 300) + write(scratch, "two.csv", 4, 5)
    whole = source.read_text_folder(spark, scratch)
    monkeypatch.setattr(source, "LARGE_FILE", 1000)
    split = source.read_text_folder(spark, scratch)
    assert split.columns == whole.columns == ["NAME", "NOTE", "SIZE"]
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect())) == sorted(rows)
    assert split.count() == whole.count() == len(rows)
    assert sorted(r.SIZE for r in whole.select("SIZE").collect()) == sorted(r[2] for r in rows)


@pytest.mark.parametrize("large", [10, 10_000_000])
def test_a_broken_row_fails_naming_its_file(spark, scratch, monkeypatch, large):
    monkeypatch.setattr(source, "LARGE_FILE", large)
    with open(f"{scratch}/broken.csv", "w") as file:
        file.write("a,b\n1,2\n3\n")
    for read in (lambda df: df.count(), lambda df: df.select("B").collect()):
        with pytest.raises(Exception, match="broken.csv"):
            read(source.read_text_folder(spark, scratch))


def test_each_record_is_parsed_once_whatever_the_number_of_columns(spark, scratch, monkeypatch):
    write(scratch, "one.csv", 5, 20)
    monkeypatch.setattr(source, "LARGE_FILE", 100)
    plan = source.read_text_folder(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1
