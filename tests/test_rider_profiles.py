import pytest

from ridelake.plans.rider_profiles import RIDER_360_SQL, rider_360
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    assert_matches_sql(rider_360(spark, f"{data_root}/{folder}"), RIDER_360_SQL, f"{data_root}/{folder}")
