"""Drift against a plain NumPy comparison of each feature's values."""

import numpy as np
import pytest

from ridelake.plans.drift import LABELS, NUMBERS, drift_from_baseline, trip_feature_drift
from tests.conftest import duck_run
from tests.test_models import SILVER


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_comparison(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    trips = duck_run("SELECT * REPLACE (ptype AS payment_type), (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 6e7 AS "
                     "minutes, pickup_ts::DATE AS day, date_trunc('week', pickup_ts)::DATE AS week "
                     f"FROM ({SILVER.format(d=base)})", base)
    start = trips[(trips.day >= "2026-01-01") & (trips.day < "2026-02-01")]
    want = {}
    for week, rows in trips[trips.week >= "2026-02-01"].groupby("week"):
        for c in NUMBERS + LABELS:
            a, b = rows[c].dropna(), start[c].dropna()
            drift = None
            if len(a) and len(b) and c in LABELS:
                drift = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2
            elif len(a) and len(b):
                a, b = np.sort(a.astype(float)), np.sort(b.astype(float))
                x = np.concatenate([a, b])
                drift = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
            want[c, week.date()] = (len(rows), rows[c].isna().mean(), drift)
    got = {(r.feature, r.week_start): tuple(r)[2:] for r in trip_feature_drift(spark, base).collect()}
    assert got.keys() == want.keys() and got
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures, abs=1e-9), key


def _most_rows(node):
    """The most rows that any step of an executed plan put out."""
    kind = node.getClass().getSimpleName()
    inner = ([node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else
             [node.plan()] if kind.endswith("QueryStageExec") else
             [node.children().apply(i) for i in range(node.children().size())])
    rows = node.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, inner)])


def test_weeks_do_not_repeat_the_baseline(spark):
    weeks, values = 30, 1000
    counts = spark.createDataFrame(
        [("fare_amount", None, float(x), None, 1) for x in range(values)]
        + [("fare_amount", f"week {w}", float(w), None, 1) for w in range(weeks)],
        "feature string, week_start string, x double, label string, n long")
    drift = drift_from_baseline(counts)
    got = {r.week_start: r.drift for r in drift.collect()}
    assert got == {f"week {w}": pytest.approx(1 - (w + 1) / values) for w in range(weeks)}
    assert _most_rows(drift._jdf.queryExecution().executedPlan()) <= values + weeks
