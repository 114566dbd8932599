"""Physical plans: filters and column pruning reach the scans, no Python
runs per row, and the hot project cannot skew the defect-level work."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from defectscope.operators.fit import fit_packed
from defectscope.plans import portfolio as P
from defectscope.plans.star import Star, events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_pushed_to_the_projects_scan(spark, hand_star):
    plan = _plan(P.closed_project_filter(spark, hand_star))
    assert "PushedFilters: [In(status, [Completado,Terminado])]" in plan


def test_defect_scan_reads_only_the_keys(spark, hand_star):
    plan = _plan(events(Star.load(spark, hand_star)))
    defect_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "defects.parquet" in line]
    assert defect_scan and all("ReadSchema: struct<project_key:bigint,date_key:bigint>" in line for line in defect_scan)


def test_small_dimensions_are_broadcast(spark, hand_star):
    plan = _plan(events(Star.load(spark, hand_star)))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_large_projects_side_is_pre_aggregated_before_a_shuffle_join(spark, hand_star):
    from defectscope.operators.star import closed_events

    s = Star.load(spark, hand_star)
    plan = _plan(closed_events(s.defects, s.projects, s.calendar, broadcast_rows=0))
    agg_before_join = plan.index("HashAggregate") > plan.index("Join")
    assert "HashAggregate(keys=[project_key" in plan and agg_before_join


def test_candidates_of_the_fit_are_never_shuffled(spark, hand_star):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = _plan(P.rayleigh_fit_by_project(spark, hand_star))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    keys = {re.sub(r"#\d+L?", "", k) for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)}
    # Months are dealt out by series, and the shared table by candidate; sums of series and candidate stay where they are.
    assert keys == {"_sid", "_i"}


def test_tasks_of_the_fit_get_a_bounded_number_of_series(spark):
    wanted = spark.sparkContext.defaultParallelism + 3
    two_months = F.array(F.lit(1), F.lit(2)).cast("array<long>")
    packed = spark.range(500 * wanted).select("id", F.lit(2).alias("max_month"), F.lit(3).alias("observed_total"), two_months.alias("ys"))
    dealt = re.findall(r"Exchange hashpartitioning\(_sid#\d+L?, (\d+)\), REPARTITION_BY_NUM", _plan(fit_packed(packed, ["id"])))
    assert dealt and set(map(int, dealt)) == {wanted}


def test_relative_months_need_one_scan_and_no_scan_to_build(spark, hand_star):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building")
    try:
        result = P.defect_relative_month(spark, hand_star)
        built = len(tracker.getJobIdsForGroup("building"))
        events(Star.load(spark, hand_star))
        assert len(tracker.getJobIdsForGroup("building")) == 2 * built  # only the dimensions' sizes and the footers
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    scans = [line for line in _plan(result).splitlines() if "FileScan parquet" in line and "defects.parquet" in line]
    assert len(scans) == 1


def test_no_python_in_the_forecast(spark, hand_star):
    plan = _plan(P.defect_forecast(spark, hand_star))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
