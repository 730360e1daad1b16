"""Streaming and incremental jobs reach the batch results, also across restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from galeforce import tables
from galeforce.operators import cleaning, grids
from galeforce.plans import extracts, rail
from galeforce.streaming import jobs
from tests.helpers import rows_of


def _waves(spark, data_dir, n):
    records = tables.delay_records(spark, data_dir)
    stamps = sorted(r[0] for r in records.select("loaded_at").distinct().collect())
    size = -(-len(stamps) // n)
    return [records.where(F.col("loaded_at").isin(stamps[i * size : (i + 1) * size])) for i in range(n)]


def test_clean_stream_survives_a_restart(spark, tables_root, scratch):
    data_dir = f"{tables_root}/sf0.001"
    stations, reasons = tables.station_codes(spark, data_dir), tables.incident_reasons(spark, data_dir)
    schema = tables.delay_records(spark, data_dir).schema
    landing, out, quarantine, cp = (os.path.join(scratch, p) for p in ("landing", "out", "q", "cp"))
    waves = _waves(spark, data_dir, 2)
    for wave in waves:
        wave.write.mode("append").parquet(landing)
        jobs.clean_delays_stream(spark, landing, schema, stations, reasons, out, quarantine, cp).awaitTermination()
    # Running again with nothing new changes nothing.
    jobs.clean_delays_stream(spark, landing, schema, stations, reasons, out, quarantine, cp).awaitTermination()
    got = jobs.read_appended(spark, out, cleaning.CLEAN_COLUMNS).collect()
    assert rows_of(got) == rows_of(rail.clean_rail_delays(spark, data_dir).collect())
    quarantined = jobs.read_appended(spark, quarantine, cleaning.RAW_COLUMNS + ["problem"]).collect()
    assert rows_of(quarantined) == rows_of(rail.quarantined_delay_rows(spark, data_dir).collect())


def test_daily_totals_stream_counts_late_rows(spark, tables_root, scratch):
    data_dir = f"{tables_root}/sf0.001"
    stations, reasons = tables.station_codes(spark, data_dir), tables.incident_reasons(spark, data_dir)
    schema = tables.delay_records(spark, data_dir).schema
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "cp"))
    for wave in _waves(spark, data_dir, 3):
        wave.write.mode("append").parquet(landing)
        jobs.daily_totals_stream(spark, landing, schema, stations, reasons, out, cp).awaitTermination()
    got = jobs.read_latest_totals(spark, out).collect()
    assert rows_of(got) == rows_of(grids.daily_totals(rail.clean_rail_delays(spark, data_dir)).collect())


def test_upsert_replaces_periods_and_ignores_old_issues(spark, tables_root, scratch):
    data_dir = f"{tables_root}/sf0.01"
    stations, reasons = tables.station_codes(spark, data_dir), tables.incident_reasons(spark, data_dir)
    waves = _waves(spark, data_dir, 3)
    table = os.path.join(scratch, "table")
    for i in (0, 1, 1, 0, 2):
        extracts.apply_extracts(spark, table, waves[i], stations, reasons)
    assert extracts.apply_extracts(spark, table, waves[0], stations, reasons) == 0
    expected = cleaning.clean_delays(rail.latest_extract_issue(spark, data_dir), stations, reasons, keep_extract=True)
    assert rows_of(extracts.read_table(spark, table).collect()) == rows_of(expected.collect())


def test_clean_stream_replaces_output_left_by_a_crashed_batch(spark, tables_root, scratch):
    data_dir = f"{tables_root}/sf0.001"
    stations, reasons = tables.station_codes(spark, data_dir), tables.incident_reasons(spark, data_dir)
    schema = tables.delay_records(spark, data_dir).schema
    landing, out, quarantine, cp = (os.path.join(scratch, p) for p in ("landing", "out", "q", "cp"))
    first, second = _waves(spark, data_dir, 2)
    first.write.mode("append").parquet(landing)
    jobs.clean_delays_stream(spark, landing, schema, stations, reasons, out, quarantine, cp).awaitTermination()
    # A run killed while writing the next micro-batch leaves part of its output behind, uncommitted.
    partial = rail.clean_rail_delays(spark, data_dir).limit(3)
    partial.write.mode("overwrite").parquet(os.path.join(out, "batch=1"))
    second.write.mode("append").parquet(landing)
    jobs.clean_delays_stream(spark, landing, schema, stations, reasons, out, quarantine, cp).awaitTermination()
    got = jobs.read_appended(spark, out, cleaning.CLEAN_COLUMNS).collect()
    assert rows_of(got) == rows_of(rail.clean_rail_delays(spark, data_dir).collect())


def test_a_stopped_upsert_leaves_the_old_issue_whole(spark, tables_root, scratch, monkeypatch):
    data_dir = f"{tables_root}/sf0.001"
    stations, reasons = tables.station_codes(spark, data_dir), tables.incident_reasons(spark, data_dir)
    old = tables.delay_records(spark, data_dir)
    last = old.agg(F.max("loaded_at")).first()[0]
    new = old.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 9999 days"))
    table = os.path.join(scratch, "table")
    extracts.apply_extracts(spark, table, old, stations, reasons)
    before = rows_of(extracts.read_table(spark, table).collect())
    write = extracts._write_issues
    for survives in (0, 1, 2):
        calls_left = [survives]

        def stop(rows, path):
            if not calls_left[0]:
                raise InterruptedError
            calls_left[0] -= 1
            write(rows, path)
            if survives and not calls_left[0]:
                raise InterruptedError

        monkeypatch.setattr(extracts, "_write_issues", stop)
        with pytest.raises(InterruptedError):
            extracts.apply_extracts(spark, table, new, stations, reasons)
        assert rows_of(extracts.read_table(spark, table).collect()) == before
    monkeypatch.setattr(extracts, "_write_issues", write)
    clean = new.where("pfpi_minutes = '5'")
    extracts.apply_extracts(spark, table, clean, stations, reasons)
    replaced = {r[0] for r in clean.select("financial_year_period").distinct().collect()}
    kept = [r for r in extracts.read_quarantine(spark, table).collect() if r.financial_year_period in replaced]
    assert all(r.loaded_at > last for r in kept)


def test_uncommitted_totals_are_not_read(spark, scratch):
    totals = spark.createDataFrame([(1,)], "total int")
    totals.write.parquet(f"{scratch}/batch=9")
    totals.withColumn("total", F.lit(2)).write.parquet(f"{scratch}/batch=10")
    os.remove(f"{scratch}/batch=10/_SUCCESS")
    assert [r.total for r in jobs.read_latest_totals(spark, scratch).collect()] == [1]


def test_quarantine_reads_as_empty_when_no_row_was_malformed(spark, tables_root, scratch):
    data_dir = f"{tables_root}/sf0.001"
    stations, reasons = tables.station_codes(spark, data_dir), tables.incident_reasons(spark, data_dir)
    sound = tables.delay_records(spark, data_dir).where("pfpi_minutes = '4' and origin_departure_date rlike '^0[1-9]-JAN-2[0-6]$'")
    assert extracts.apply_extracts(spark, f"{scratch}/table", sound, stations, reasons) > 0
    found = extracts.read_quarantine(spark, f"{scratch}/table")
    assert found.count() == 0
    assert set(found.columns) == {*cleaning.RAW_COLUMNS, "problem"}


def test_call_files_with_new_layouts_are_taken_in_while_streaming(spark, scratch):
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "cp"))
    os.makedirs(landing)

    def land(name: str, text: str) -> None:
        with open(f"{landing}/{name}", "w") as file:
            file.write(text)

    def run() -> list[tuple]:
        jobs.call_files_stream(spark, landing, ["DATE", "VALUE"], out, cp).awaitTermination()
        return sorted(map(tuple, jobs.read_appended(spark, out, ["DATE", "VALUE"]).collect()))

    land("a.csv", 'date,value\n1,"x\ny"\n1,"x\ny"\n')
    land("notes.txt", "no data")
    assert run() == [("1", "x\ny")] * 2
    land("b [1].csv", "Value,more,Date\n5,z,2\n")
    assert run() == [("1", "x\ny")] * 2 + [("2", "5")]
    # A file without one of the columns stops the stream until it is mended.
    land("c.csv", "date,other\n3,6\n")
    with pytest.raises(Exception, match="c.csv"):
        run()
    land("c.csv", "date,value\n3,6\n")
    assert run() == [("1", "x\ny")] * 2 + [("2", "5"), ("3", "6")] == run()


def test_clean_stream_keeps_only_the_records_it_writes(spark, scratch, monkeypatch):
    # Made-up records: train, date, start code, end code, minutes.
    rows = [
        ("kept", "08-JAN-26", "84208", "1", "4"), ("kept", "08-JAN-26", "84208", "1", "4"), ("kept, nulls", "08-JAN-26", None, "85739", None),
        ("bad date", None, "84208", "1", "4"), ("bad minutes", "08-JAN-26", "84208", "1", "x"), ("bad code", "08-JAN-26", "x1", None, "4"),
        ("outside", "08-JAN-26", "1", "2", "4"), ("outside, nulls", None, None, None, None), ("outside, blank", "08-JAN-26", " ", "", "x"),
    ]
    named = spark.createDataFrame(rows, "TRAIN_SERVICE_CODE string, origin_departure_date string, start_stanox string, end_stanox string, pfpi_minutes string")
    others = [c for c in cleaning.RAW_COLUMNS if c not in {n.lower() for n in named.columns}]
    landed = named.withColumns({c: F.lit(None).cast("timestamp" if c == "loaded_at" else "string") for c in others})
    landing, out, quarantine, cp = (os.path.join(scratch, p) for p in ("landing", "out", "q", "cp"))
    landed.write.parquet(landing)
    stations = spark.createDataFrame([], "stanox_no string, full_name string")
    reasons = spark.createDataFrame([], "incident_reason string, incident_reason_description string, is_weather_related boolean")
    taken = []
    for name in ("clean_delays", "quarantine"):
        job = getattr(cleaning, name)
        monkeypatch.setattr(cleaning, name, lambda raw, *rest, job=job: taken.append((raw.count(), raw.is_cached)) or job(raw, *rest))
    jobs.clean_delays_stream(spark, landing, landed.schema, stations, reasons, out, quarantine, cp).awaitTermination()
    assert taken == [(6, True)] * 2
    assert sorted(r.TRAIN_SERVICE_CODE for r in jobs.read_appended(spark, out, cleaning.CLEAN_COLUMNS).collect()) == ["kept", "kept", "kept, nulls"]
    found = jobs.read_appended(spark, quarantine, [*cleaning.RAW_COLUMNS, "problem"]).collect()
    assert sorted((r.train_service_code, r.problem) for r in found) == [("bad code", "code"), ("bad date", "date"), ("bad minutes", "minutes")]
