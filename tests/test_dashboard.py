"""The sections of the dashboard document against the reference SQL of the reports they show."""

import pytest

from compare import  data_dir
from retail_insight.operators import eda
from retail_insight.plans import jobs


@pytest.mark.parametrize("section", ["kpi", "monthly", "states", "scores"])
def test_a_shop_without_orders(spark, section):
    empty = jobs.Inputs(spark, data_dir("sf0.001")).master_plan.limit(0)
    facts, persons = eda.order_facts(empty), eda.person_facts(empty)
    rows = {"kpi": lambda: eda.dashboard_kpis(facts, persons), "monthly": lambda: eda.monthly_trend(facts, persons),
            "states": lambda: eda.state_order_counts(facts), "scores": lambda: eda.review_score_distribution(facts)}[section]().collect()
    assert [tuple(r)[:3] for r in rows] == ([(None, 0, 0)] if section == "kpi" else [])
