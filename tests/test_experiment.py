"""The coupon experiment against SQL, and its test against the formula."""

import datetime as dt
import math

import pytest

from compare import assert_same, data_dir, duck
from retail_insight.operators import campaign
from retail_insight.plans import campaigns


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_same_as_sql(spark, tmp_path, tables):
    got = campaigns.retention_experiment(spark, data_dir(tables), warehouse=str(tmp_path))
    assert_same(got.drop("p"), duck(data_dir(tables)), campaign.RETENTION_EXPERIMENT_SQL, key=["ym"])


def test_significance_and_missing_groups(spark):
    # made-up persons: (group, month, came back, bought again for), count
    kinds = [(("treated", 3, 1, 5), 30), (("treated", 3, 0, 0), 70), (("control", 3, 1, 5), 10), (("control", 3, 0, 0), 90),
             (("treated", 4, 1, 5), 2), (("control", 5, 0, 0), 2)]
    rows = [(g, dt.datetime(2018, m, 1), True, back, value) for (g, m, back, value), n in kinds for _ in range(n)]
    persons = spark.createDataFrame(rows, "group string, first_ts timestamp_ntz, window_ok boolean, label_window int, later_value int")
    got = {r["ym"]: r for r in campaign.retention_experiment(persons, cost=0.5).collect()}
    chi2 = sum((10 - 0.5) ** 2 / e for e in (20, 80, 20, 80))
    assert tuple(got["2018-03"])[1:] == pytest.approx((100, 100, 0.3, 0.1, math.erfc(math.sqrt(chi2 / 2)), 100, 2, True))
    assert tuple(got["2018-04"])[1:] == (2, 0, 1.0, None, None, None, None, None)
    assert tuple(got["2018-05"])[1:] == (0, 2, None, 0.0, None, 0.0, None, None)
    assert campaign.retention_experiment(persons.limit(0)).count() == 0
