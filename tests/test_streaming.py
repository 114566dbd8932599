"""Streaming and incremental jobs: restarts neither lose nor recount rows,
and the final tables equal the batch jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from defectscope import schemas
from defectscope.plans import portfolio as P
from defectscope.sources.tables import read_star
from defectscope.streaming import defects as defect_stream
from defectscope.streaming import feed as feed_stream
from defectscope.streaming import incremental
from defectscope.streaming import status as status_stream
from defectscope.operators.feed import EVENT_COLUMNS
from defectscope.sinks.tables import read_current
from tests.conftest import HAND_DAYS, HAND_PROJECTS, _defect, write_star

LOAD_1 = dt.datetime(2023, 1, 10)
LOAD_2 = dt.datetime(2023, 4, 10)

# Made-up defect rows: a first wave, then a second with a back-dated defect that moves Beta's start.
WAVE_1 = [
    _defect(1, 1, 20221130, LOAD_1),
    _defect(2, 1, 20221201, LOAD_1),
    _defect(2, 1, 20221201, LOAD_1),
    _defect(5, 2, 20230131, LOAD_1),
    _defect(6, 2, 20230201, LOAD_1),
    _defect(99, 3, 20230115, LOAD_1),
]
WAVE_2 = [
    _defect(3, 1, 20230115, LOAD_2),
    _defect(4, 4, 20230310, LOAD_2),
    _defect(7, 2, 20230228, LOAD_2),
    _defect(8, 2, 20230310, LOAD_2),
    _defect(9, 2, 20221201, LOAD_2),
]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_incremental_resumes_and_matches_batch(spark, scratch):
    tables = write_star(spark, f"{scratch}/tables", WAVE_1 + WAVE_2, HAND_PROJECTS, HAND_DAYS)
    defects, projects, calendar = read_star(spark, tables)
    out = f"{scratch}/incremental"
    assert incremental.run_incremental(spark, defects, projects, calendar, out, batch_months=1, max_batches=1) == 1
    first = _rows(read_current(spark, out, "series"), ["rel_month", "observed"])
    assert first == [(1, 2), (2, 3)]
    assert incremental.run_incremental(spark, defects, projects, calendar, out, batch_months=1) == 1
    assert incremental.run_incremental(spark, defects, projects, calendar, out, batch_months=1) == 0
    cols = ["rel_month", "observed", "predicted", "sigma", "k"]
    assert _rows(read_current(spark, out, "series"), cols) == _rows(P.defect_forecast(spark, tables), cols)


def test_incremental_reads_open_period_again_and_refreshes(spark, scratch):
    cols = ["rel_month", "observed"]
    out = f"{scratch}/incremental"

    def run(rows, tables):
        tables = write_star(spark, f"{scratch}/{tables}", rows, HAND_PROJECTS, HAND_DAYS)
        incremental.run_incremental(spark, *read_star(spark, tables), out, batch_months=12)
        return _rows(read_current(spark, out, "series"), cols)

    assert run([], "none") == []
    assert run(WAVE_1, "first") == [(1, 2), (2, 3)]
    # The second wave is loaded later in the same year.
    assert run(WAVE_1 + WAVE_2, "both") == _rows(P.defect_forecast(spark, f"{scratch}/both"), cols)


def test_incremental_stopped_before_refresh(spark, scratch, monkeypatch):
    tables = write_star(spark, f"{scratch}/tables", WAVE_1, HAND_PROJECTS, HAND_DAYS)
    star, out = read_star(spark, tables), f"{scratch}/incremental"

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "refresh_tables", stop)
        with pytest.raises(RuntimeError):
            incremental.run_incremental(spark, *star, out)
    assert incremental.run_incremental(spark, *star, out) == 0
    assert _rows(read_current(spark, out, "series"), ["rel_month", "observed"]) == [(1, 2), (2, 3)]


def test_defect_stream_survives_restart(spark, scratch):
    tables = write_star(spark, f"{scratch}/tables", WAVE_1 + WAVE_2, HAND_PROJECTS, HAND_DAYS)
    _, projects, calendar = read_star(spark, tables)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(WAVE_1, schemas.DEFECTS).coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(schemas.DEFECTS).option("maxFilesPerTrigger", 1).parquet(landing)
        defect_stream.run_forecast_stream(stream, projects, calendar, out, ckpt)

    run()
    starts = {r.project_name: r.start_date for r in read_current(spark, out, "starts").collect()}
    assert starts["Beta"] == dt.date(2023, 1, 31)
    run()  # nothing new: a rerun must not count the first wave twice
    assert sum(r.observed for r in read_current(spark, out, "series").collect()) == 5
    spark.createDataFrame(WAVE_2, schemas.DEFECTS).coalesce(1).write.mode("append").parquet(landing)
    run()
    cols = ["rel_month", "observed", "predicted", "sigma", "k"]
    assert _rows(read_current(spark, out, "series"), cols) == _rows(P.defect_forecast(spark, tables), cols)
    starts = {r.project_name: (r.start_date, r.n_events) for r in read_current(spark, out, "starts").collect()}
    assert starts == {"Alfa": (dt.date(2022, 11, 30), 5), "Beta": (dt.date(2022, 12, 1), 5)}


def test_tables_are_refreshed_with_the_callers_adaptive_execution(spark, scratch, monkeypatch):
    tables = write_star(spark, f"{scratch}/tables", WAVE_1, HAND_PROJECTS, HAND_DAYS)
    _, projects, calendar = read_star(spark, tables)
    seen, refresh = [], defect_stream.refresh_tables

    def watched(counts, *args, **options):
        seen.append(counts.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        refresh(counts, *args, **options)

    monkeypatch.setattr(defect_stream, "refresh_tables", watched)
    stream = spark.readStream.schema(schemas.DEFECTS).parquet(f"{tables}/defects.parquet")
    defect_stream.run_forecast_stream(stream, projects, calendar, f"{scratch}/out", f"{scratch}/ckpt", tables=("series",))
    assert len(seen) >= 2 and set(seen) == {spark.conf.get("spark.sql.adaptive.enabled")} == {"true"}


def _feed_row(i, name, reported, received):
    return (i, "export_1.csv", i, name, reported, "Alta", "titulo", received)


def test_feed_stream_lands_each_line_once(spark, scratch):
    # Made-up export lines, including junk dates and a missing name.
    first = [
        _feed_row(1, "Alfa", "2023-01-05", dt.datetime(2023, 1, 6)),
        _feed_row(2, "Alfa", "05/01/2023", dt.datetime(2023, 1, 6)),
        _feed_row(3, None, "2023-01-07", dt.datetime(2023, 1, 8)),
    ]
    second = [
        _feed_row(4, "Beta", "2023-02-30", dt.datetime(2023, 3, 1)),
        _feed_row(5, "Beta", "2023-03-01T10:11:12", dt.datetime(2023, 3, 2)),
        _feed_row(6, "Beta", " 2023-03-01", dt.datetime(2023, 3, 2)),
        _feed_row(7, "Beta", None, dt.datetime(2023, 3, 2)),
    ]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        stream = spark.readStream.schema(schemas.DEFECT_FEED).option("maxFilesPerTrigger", 1).parquet(landing)
        feed_stream.run_feed_stream(stream, out, ckpt)

    spark.createDataFrame(first, schemas.DEFECT_FEED).coalesce(1).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(second, schemas.DEFECT_FEED).coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    events = feed_stream.read_ingested(spark, out, "events", EVENT_COLUMNS)
    rejected = feed_stream.read_ingested(spark, out, "quarantine", ["feed_row", "reason"])
    assert sorted(r.feed_row for r in events.collect()) == [1, 5]
    assert sorted((r.feed_row, r.reason) for r in rejected.collect()) == [
        (2, "bad_date"), (3, "missing_name"), (4, "bad_date"), (6, "bad_date"), (7, "bad_date")
    ]
    assert {r.feed_row: r.defect_date for r in events.collect()}[5] == dt.date(2023, 3, 1)


def test_status_stream_takes_latest_change_whatever_the_order(spark, scratch):
    projects = spark.createDataFrame(HAND_PROJECTS, schemas.PROJECTS)

    def change(cid, key, to, at):
        return (cid, key, None, to, at, "usr", None)

    late_first = [change(2, 3, "Completado", dt.datetime(2023, 5, 1)), change(9, None, "Completado", dt.datetime(2023, 1, 1))]
    older = [change(1, 3, "Abierto", dt.datetime(2023, 4, 1)), change(2, 3, "Completado", dt.datetime(2023, 5, 1)),
             change(3, 1, "Abierto", dt.datetime(2023, 6, 1)), change(4, 1, "Cancelado", dt.datetime(2023, 6, 1))]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        stream = spark.readStream.schema(schemas.PROJECT_STATUS_LOG).option("maxFilesPerTrigger", 1).parquet(landing)
        status_stream.run_status_stream(stream, projects, out, ckpt)

    spark.createDataFrame(late_first, schemas.PROJECT_STATUS_LOG).coalesce(1).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(older, schemas.PROJECT_STATUS_LOG).coalesce(1).write.mode("append").parquet(landing)
    run()
    dim = {r.project_key: (r.status, r.status_changed_at) for r in read_current(spark, out, "project_dimension").collect()}
    assert dim[3] == ("Completado", dt.datetime(2023, 5, 1))
    assert dim[1] == ("Cancelado", dt.datetime(2023, 6, 1))
    assert dim[2] == ("Terminado", None)
    assert read_current(spark, out, "project_dimension").count() == len(HAND_PROJECTS)
    assert read_current(spark, out, "project_dimension").where(F.col("project_key") == 99).count() == 0


def test_segment_stream_equals_batch(spark, scratch):
    tables = write_star(spark, f"{scratch}/tables", WAVE_1 + WAVE_2, HAND_PROJECTS, HAND_DAYS)
    _, projects, calendar = read_star(spark, tables)
    projects = projects.withColumn(
        "business_unit", F.when(F.col("project_key") == 2, F.lit(None)).otherwise(F.col("business_unit"))
    )
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    by = ("business_unit",)
    for wave in (WAVE_1, WAVE_2):
        spark.createDataFrame(wave, schemas.DEFECTS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schemas.DEFECTS).parquet(landing)
        defect_stream.run_forecast_stream(stream, projects, calendar, out, ckpt, by, tables=("series", "fit"))
    from defectscope.plans.portfolio import forecast_table
    from defectscope.plans.star import Star

    batch = forecast_table(Star(spark.read.parquet(f"{tables}/defects.parquet"), projects, calendar), by)
    cols = ["business_unit", "rel_month", "observed", "predicted", "sigma", "k"]
    def key(r):
        return tuple("" if v is None else v for v in r)

    got = sorted((tuple(r[c] for c in cols) for r in read_current(spark, out, "series").collect()), key=key)
    assert got == sorted((tuple(r[c] for c in cols) for r in batch.collect()), key=key)
    assert {r[0] for r in got} == {"Unidad A", None}


def test_streams_without_rows_leave_empty_tables(spark, scratch):
    tables = write_star(spark, f"{scratch}/tables", [], HAND_PROJECTS, HAND_DAYS)
    _, projects, calendar = read_star(spark, tables)

    def stream(schema, name):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}")
        return spark.readStream.schema(schema).parquet(f"{scratch}/{name}")

    for by in ((), ("business_unit",)):
        out = f"{scratch}/forecast{len(by)}"
        defect_stream.run_forecast_stream(stream(schemas.DEFECTS, f"defects{len(by)}"), projects, calendar, out, f"{out}-checkpoint", by)
        assert read_current(spark, out, "starts").collect() == read_current(spark, out, "series").collect() == []
        assert [r.fit_status for r in read_current(spark, out, "fit").collect()] == ([] if by else ["no_data"])
    feed_stream.run_feed_stream(stream(schemas.DEFECT_FEED, "feed"), f"{scratch}/lines", f"{scratch}/lines-checkpoint")
    assert feed_stream.read_ingested(spark, f"{scratch}/lines", "events", EVENT_COLUMNS).collect() == []
    status_stream.run_status_stream(stream(schemas.PROJECT_STATUS_LOG, "log"), projects, f"{scratch}/status", f"{scratch}/status-checkpoint")
    assert read_current(spark, f"{scratch}/status", "project_dimension").count() == len(HAND_PROJECTS)


def test_feed_stream_with_only_rejected_lines(spark, scratch):
    lines = [_feed_row(1, "Alfa", "pendiente", dt.datetime(2023, 1, 6)), _feed_row(2, None, "2023-01-07", dt.datetime(2023, 1, 8))]
    spark.createDataFrame(lines, schemas.DEFECT_FEED).write.parquet(f"{scratch}/landing")
    feed_stream.run_feed_stream(spark.readStream.schema(schemas.DEFECT_FEED).parquet(f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint")
    assert feed_stream.read_ingested(spark, f"{scratch}/out", "events", EVENT_COLUMNS).collect() == []
    assert feed_stream.read_ingested(spark, f"{scratch}/out", "quarantine", ["feed_row"]).count() == 2
