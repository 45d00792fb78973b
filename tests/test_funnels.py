"""The conversion funnel against SQL over all pairs of a user's events."""

import pytest

from ridelake.operators import joins
from ridelake.plans.funnels import USER_CONVERSION_FUNNEL_SQL, user_conversion_funnel
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, data_root, folder):
    assert_matches_sql(user_conversion_funnel(spark, f"{data_root}/{folder}"), USER_CONVERSION_FUNNEL_SQL,
                       f"{data_root}/{folder}")


@pytest.mark.parametrize("frequent", [2, 10_000])
def test_ties_order_and_week_bound(spark, tmp_path, monkeypatch, frequent):
    """Made-up users: ties don't advance, the week ends exactly 168 hours after the first signup."""
    monkeypatch.setattr(joins, "FREQUENT", frequent)
    day = "2024-03-0{} {}".format
    users = {
        1: [("signup", day(1, "10:00:00")), ("view", day(1, "10:00:00")), ("click", day(2, "10:00:00"))],
        2: [("signup", day(1, "10:00:00")), ("view", day(2, "00:00:00")), ("click", day(2, "00:00:00")),
            ("purchase", day(3, "00:00:00"))],
        3: [("purchase", day(8, "10:00:00")), ("click", day(2, "10:00:00")), ("view", day(1, "11:00:00")),
            ("signup", day(1, "10:00:00")), ("signup", day(4, "10:00:00"))] * 20,
        4: [("signup", day(1, "10:00:00")), ("view", day(2, "00:00:00")), ("click", day(3, "00:00:00")),
            ("purchase", day(8, "10:00:01"))],
        5: [("view", day(1, "10:00:00"))], 6: [("Signup", day(1, "10:00:00"))], 7: [("signup", None)]}
    rows = [(i, user, kind, ts) for user, events in users.items() for i, (kind, ts) in enumerate(events)]
    (spark.createDataFrame(rows, "event_id long, user_id long, event_type string, ts string")
     .selectExpr("event_id", "CAST(ts AS timestamp_ntz) AS ts", "user_id", "event_type")
     .write.parquet(f"{tmp_path}/events.parquet"))
    row, = user_conversion_funnel(spark, str(tmp_path)).collect()
    assert tuple(row)[1:] == (4, 3, 2, 1, 0.25)
