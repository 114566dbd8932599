"""Lifetime totals from early months: held-out accuracy, and what predictions may depend on."""

from __future__ import annotations

import hashlib
import math
import statistics

from pyspark.sql import functions as F

from defectscope.plans import early
from defectscope.plans.star import Star
from tests.conftest import HAND_DAYS, write_star


def test_better_than_one_factor_for_all(spark, data_dir):
    star = Star.load(spark, f"{data_dir}/sf0.1")
    closed = [r for r in early.early_counts(star).collect() if r["is_closed"]]
    held = {r["project_name"] for r in closed if hashlib.md5(r["project_name"].encode()).hexdigest() < "4"}
    factor = statistics.median(r["total"] / r["first_six"] for r in closed if r["project_name"] not in held)
    judged = early.early_totals(star).where("is_closed").collect()
    assert {r["project_name"] for r in judged} == held and len(judged) == len(held)
    error = lambda predicted: statistics.mean(abs(math.log(predicted(r) / r["total"])) for r in judged)
    assert error(lambda r: r["predicted"]) <= 0.97 * error(lambda r: r["first_six"] * factor)
    assert all(r["predicted"] >= r["first_six"] for r in judged)


def test_nothing_to_learn_from(spark, hand_star, scratch):
    star = Star.load(spark, hand_star)
    only_open = star.with_projects(star.projects.where(F.col("status") == "Abierto"))
    assert [tuple(r) for r in early.early_totals(only_open).collect()] == [("Gamma", False, 1, 1, None)]
    assert early.early_total_forecast(spark, write_star(spark, scratch, [], [], HAND_DAYS)).collect() == []
