import pytest
from ridelake.plans.dispatch import DISPATCH_NEAREST_DRIVER_SQL, dispatch_nearest_driver
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = assert_matches_sql(dispatch_nearest_driver(spark, base), DISPATCH_NEAREST_DRIVER_SQL, base)
    assert any(r[2] is not None for r in got)
