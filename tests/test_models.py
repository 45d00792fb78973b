"""Model criteria on held-out data, computed independently of the models."""

import duckdb
import numpy as np

from ridelake.plans import models as md

SILVER = """
WITH cur AS (SELECT * FROM '{d}/trips.parquet'
             QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1)
SELECT *, CASE WHEN lower(trim(payment_type)) IN ('card', 'cash', 'wallet')
               THEN lower(trim(payment_type)) ELSE 'unknown' END AS ptype
FROM cur
WHERE pickup_ts IS NOT NULL
  AND NOT (trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts))
  AND distance_km >= 0 AND distance_km <= 500 AND fare_amount >= 0
  AND pickup_zone IN (SELECT zone_id FROM '{d}/zones.parquet')
  AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM '{d}/zones.parquet'))
  AND trip_status = 'completed'
"""


def _auc(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = scores[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_trip_duration_beats_mean(spark, sf01):
    rows = duckdb.sql(f"""
        SELECT trip_id, pickup_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00',
               (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 6e7
        FROM ({SILVER.format(d=sf01)}) WHERE dropoff_ts > pickup_ts AND distance_km > 0
    """).fetchall()
    train = [m for _, tr, m in rows if tr]
    test = {t: m for t, tr, m in rows if not tr}
    pred = {r.trip_id: r.predicted_minutes for r in md.trip_duration_model(spark, sf01).collect()}
    assert set(pred) == set(test)
    y = np.array([test[t] for t in test])
    p = np.array([pred[t] for t in test])
    rmse = np.sqrt(((y - p) ** 2).mean())
    base = np.sqrt(((y - np.mean(train)) ** 2).mean())
    assert rmse <= 0.7 * base, (rmse, base)


def test_tip_propensity_auc(spark, sf01):
    rows = duckdb.sql(f"""
        SELECT trip_id, tip_amount > 0 FROM ({SILVER.format(d=sf01)})
        WHERE ptype IN ('card', 'wallet') AND tip_amount IS NOT NULL
          AND pickup_ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00'""").fetchall()
    label = dict(rows)
    got = {r.trip_id: r.p_tip for r in md.tip_propensity_model(spark, sf01).collect()}
    assert set(got) == set(label) and all(0 <= v <= 1 for v in got.values())
    auc = _auc([int(label[t]) for t in label], [got[t] for t in label])
    assert auc >= 0.60, auc


def test_chargeback_auc(spark, sf01):
    rows = duckdb.sql(f"""
        SELECT payment_id, chargeback FROM '{sf01}/payments.parquet'
        WHERE pay_status = 'captured' AND chargeback IS NOT NULL
          AND paid_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'""").fetchall()
    label = dict(rows)
    got = {r.payment_id: r.risk for r in md.chargeback_risk_model(spark, sf01).collect()}
    assert set(got) == set(label)
    auc = _auc([label[t] for t in label], [got[t] for t in label])
    assert auc >= 0.62, auc


def test_feedback_stars_beats_median(spark, data_root):
    # The smallest scales hold only a few hundred rated comments; the
    # criterion is checked where the held-out set is large enough.
    sf01 = f"{data_root}/sf0.1"
    rows = duckdb.sql(f"""
        SELECT feedback_id, submitted_at < TIMESTAMPTZ '2026-03-15 00:00:00+00', stars
        FROM '{sf01}/feedback.parquet' WHERE stars IS NOT NULL AND comment IS NOT NULL
    """).fetchall()
    med = float(np.median([s for _, tr, s in rows if tr]))
    test = {f: s for f, tr, s in rows if not tr}
    got = {r.feedback_id: r.predicted_stars for r in md.feedback_stars_model(spark, sf01).collect()}
    assert set(got) == set(test) and all(1 <= v <= 5 for v in got.values())
    mae = np.mean([abs(got[f] - s) for f, s in test.items()])
    base = np.mean([abs(med - s) for s in test.values()])
    assert mae <= 0.9 * base, (mae, base)


def test_forecast_beats_seasonal_naive(spark, sf01):
    from pyspark.sql import functions as F
    from ridelake.plans import trip_reports
    series = {(r.zone_id, r.hour_start): r.n_trips
              for r in trip_reports.zone_hourly_series(spark, sf01).collect()}
    got = md.hourly_demand_forecast(spark, sf01).collect()
    assert len(got) == 260 * 168
    import datetime as dt
    err = naive = 0.0
    for r in got:
        y = series[(r.zone_id, r.hour_start)]
        err += abs(r.predicted_trips - y)
        naive += abs(series[(r.zone_id, r.hour_start - dt.timedelta(hours=168))] - y)
        assert r.predicted_trips >= 0
    assert err <= naive, (err, naive)


def test_rider_churn_auc(spark, data_root):
    base = f"{data_root}/sf0.1"
    churned = dict(duckdb.sql(f"""
        SELECT rider_id, count(*) FILTER (pickup_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
                                          AND pickup_ts < TIMESTAMPTZ '2026-04-01 00:00:00+00') = 0
        FROM ({SILVER.format(d=base)}) WHERE rider_id IS NOT NULL GROUP BY rider_id
        HAVING min(pickup_ts) < TIMESTAMPTZ '2026-03-01 00:00:00+00'""").fetchall())
    scores = {r.rider_id: r.p_churn for r in md.rider_churn_model(spark, base).collect()}
    assert set(scores) == set(churned)
    assert all(0 <= p <= 1 for p in scores.values())
    auc = _auc([churned[r] for r in scores], list(scores.values()))
    assert auc >= 0.65, auc


def test_churn_features_ignore_later_trips(spark, sf001):
    trips = md.completed(md.silver_trips(md.Tables(spark, sf001).trips, md.Tables(spark, sf001).zones))
    riders = md.Tables(spark, sf001).riders
    seen = lambda rows: {tuple(r) for r in md.rider_month(rows, riders, "2026-03-01").drop("label").collect()}
    assert seen(trips) == seen(trips.filter("pickup_ts < '2026-03-01'"))
