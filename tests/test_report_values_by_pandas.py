"""Tests of the experience chain, lateness, features and profiles, worked out again with pandas from the order master."""

import math

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from retail_insight import validate
from retail_insight.operators import eda, hypotheses, profile
from retail_insight.plans import jobs

BASE = "sf0.01"


@pytest.fixture(scope="module")
def shop(spark):
    """The shared inputs, and the same as pandas tables: master, persons' first orders, item lines with categories."""
    i = jobs.Inputs(spark, data_dir(BASE))
    read = lambda name: pd.read_parquet(f"{data_dir(BASE)}/{name}.parquet")
    master = i.master.toPandas()
    master["total_value"] = master["total_value"].astype(float)
    known = master[master["customer_unique_id"].notna()].sort_values(["order_purchase_timestamp", "order_id"])
    first = known.groupby("customer_unique_id", as_index=False).nth(0).set_index("customer_unique_id")
    first["repeat"] = known.groupby("customer_unique_id").size() > 1
    lines = (read("order_items").merge(read("products")[["product_id", "product_category_name"]], how="left")
             .merge(read("category_names"), how="left").rename(columns={"product_category_name_english": "category"}))
    lines["category"] = lines["category"].fillna("unknown")
    return i, master, first, lines, read


def rank_test(a, b):
    """U of a over b, and p by the normal approximation with corrections for ties and continuity."""
    u = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2
    n, ties = len(a) + len(b), np.unique(np.concatenate([a, b]), return_counts=True)[1].astype(float)
    sigma = math.sqrt(len(a) * len(b) / 12 * (n + 1 - (ties ** 3 - ties).sum() / n / (n - 1)))
    return u, math.erfc(max(0, abs(u - len(a) * len(b) / 2) - 0.5) / sigma / math.sqrt(2))


def independence(table, yates=0.0):
    """Chi-square and Cramer's V of a table of counts."""
    o = np.asarray(table, float)
    e = o.sum(1, keepdims=True) * o.sum(0) / o.sum()
    chi2 = (np.maximum(abs(o - e) - yates, 0) ** 2 / e).sum()
    return chi2, math.sqrt(chi2 / o.sum() / (min(o.shape) - 1))


def test_late_orders_and_scores(shop):
    i, master, *_ = shop
    scored = master[master["review_score"] > 0]
    a, b = (scored[scored["is_late"] == late]["review_score"].to_numpy(float) for late in (False, True))
    u, p = rank_test(a, b)
    got = hypotheses.late_score_test(i.master).first()
    assert tuple(got)[:-1] == pytest.approx((len(a), len(b), a.mean(), b.mean(), u, 1 - 2 * u / len(a) / len(b), p))
    assert got["effect"] == next(label for most, label in ((0.1, "none"), (0.3, "small"), (0.5, "medium"), (1, "large")) if abs(got["r"]) <= most)
    assert hypotheses.lateness_score_link(i.master).first()["verdict"] == "late_lowers_score"


def test_order_values_in_the_promotion_month(shop):
    i, master, *_ = shop
    promo = master["order_purchase_timestamp"].dt.strftime("%Y-%m") == "2017-11"
    a, b = (master[side]["total_value"].to_numpy() for side in (promo, ~promo))
    u, p = rank_test(a, b)
    want = (len(a), len(b), a.mean(), b.mean(), np.median(a), np.median(b), u, 1 - 2 * u / len(a) / len(b), p)
    assert tuple(hypotheses.promo_aov_test(i.master).first()) == pytest.approx(want)


def test_chain_from_first_order_to_repeat(shop):
    i, _, first, *_ = shop
    scored = first[first["review_score"] > 0]
    band = scored["review_score"].map(lambda s: "low" if s <= 2 else "mid" if s == 3 else "high")
    table = pd.crosstab(band, scored["repeat"])
    chi2, v = independence(table)
    bands = {r["band"]: r for r in hypotheses.first_score_band_repeat(i.master, i.segments).collect()}
    assert list(bands) == ["low", "mid", "high"]
    for name, r in bands.items():
        n, again = table.loc[name].sum(), table.loc[name][True]
        assert tuple(r)[1:] == pytest.approx((n, again, again / n, chi2, 2, math.exp(-chi2 / 2), v))

    chi2, v = independence(pd.crosstab(first["is_late"], first["repeat"]), yates=0.5)
    rates = first.groupby("is_late")["repeat"].mean()
    late = hypotheses.first_late_repeat(i.master, i.segments).first()
    want = ((~first["is_late"]).sum(), first["is_late"].sum(), rates[False], rates[True], chi2, math.erfc(math.sqrt(chi2 / 2)), v)
    assert tuple(late)[:-1] == pytest.approx(want)

    chain = hypotheses.experience_chain(i.master, i.segments).orderBy("link_no").collect()
    assert [r["test"] for r in chain] == ["mann_whitney", "chi_square", "chi_square"]
    assert (chain[1]["metric_a"], chain[1]["metric_b"]) == (bands["low"]["repeat_rate"], bands["high"]["repeat_rate"])
    assert (chain[2]["metric_a"], chain[2]["metric_b"], chain[2]["verdict"]) == (rates[False], rates[True], late["verdict"])


def test_lateness_across_states(shop):
    i, master, _, lines, read = shop
    line = lines.sort_values(["order_item_id", "seller_id"]).drop_duplicates("order_id")[["order_id", "seller_id"]]
    orders = master.merge(line, on="order_id").merge(read("sellers")[["seller_id", "seller_state"]], on="seller_id")
    cross = orders["customer_state"] != orders["seller_state"]
    chi2, v = independence(pd.crosstab(cross, orders["is_late"]), yates=0.5)
    late = 100 * orders.groupby(cross)["is_late"].mean()
    want = ((~cross).sum(), cross.sum(), late[False], late[True], 100 * cross.mean(), chi2, math.erfc(math.sqrt(chi2 / 2)), v)
    got = hypotheses.cross_state_late(i.master, i.raw.order_items, i.raw.sellers).first()
    assert tuple(got)[:-1] == pytest.approx(want)
    assert got["verdict"] == ("cross_raises_late" if v > 0.1 and late[True] > late[False] else "weak")


def test_causes_of_late_sellers(spark):
    # per seller: late percent, promised days, actual days; the two latest have a tight promise and slow delivery
    rows = [(f"s{k}", 10.0 + k, 20.0 + k, 10.0 + k) for k in range(18)] + [("tight", 80.0, 5.0, 9.0), ("slow", 90.0, 40.0, 60.0)]
    stats = spark.createDataFrame(rows, "seller_id string, late_pct double, mean_estimated_days double, mean_delivery_days double")
    got = hypotheses.late_cause(stats).first()
    late, promised, actual = (np.array([r[k] for r in rows]) for k in (1, 2, 3))
    assert tuple(got) == pytest.approx((20, 2, np.median(promised), np.median(actual), np.quantile(late, 0.9), 0.5, 0.5))


def test_classes_of_single_and_repeat_buyers(shop):
    i, *_ = shop
    shares = hypotheses.h1_category_state_share(i.h1_counts).toPandas()
    tests = {r["variable"]: r for r in hypotheses.h1_categorical_tests(hypotheses.h1_category_state_share(i.h1_counts)).collect()}
    assert set(tests) == {"top_category", "state"}
    for variable, r in tests.items():
        cells = shares[shares["variable"] == variable][["single_n", "repeat_n"]].to_numpy()
        chi2, v = independence(cells[cells.sum(1) > 0])
        assert (r["n"], r["df"], r["chi2"]) == pytest.approx((cells.sum(), len(cells) - 1, chi2))
        assert r["v"] == pytest.approx(v) and r["effect"] == ("small" if v <= 0.1 else "medium" if v <= 0.3 else "large")
    both = shares[shares["single_share"] > 0]
    assert both["lift"].to_numpy(float) == pytest.approx((both["repeat_share"] / both["single_share"]).to_numpy(float))


def test_profiles_of_segments_and_stages(shop):
    i, *_ = shop
    t = i.raw
    persons = (profile.customer_profile(i.master).toPandas().merge(i.segments.toPandas(), on="customer_unique_id")
               .merge(i.h1_metrics.toPandas()[["customer_unique_id", "state", "top_category", "n_categories", "total", "score", "late_rate"]],
                      on="customer_unique_id"))
    most = lambda values: min(values.mode(), default=None)
    rows = profile.segment_profile(i.master, i.segments, t.order_items, t.products, t.category_names).collect()
    assert len(rows) == len(persons[["stage", "segment"]].drop_duplicates())
    for r in rows:
        held = persons[(persons["stage"] == r["stage"]) & (persons["segment"] == r["segment"])]
        assert (r["persons"], r["states"], r["modal_category"], r["modal_state"]) == (
            len(held), held["state"].nunique(), most(held["top_category"]), most(held["state"]))
        for name in (*profile.PROFILE, "n_categories"):
            assert r[name] == pytest.approx(held[name].astype(float).mean()), name
    for r in profile.stage_contrast(i.master, i.segments, t.order_items, t.products, t.category_names).collect():
        held = persons[persons["stage"] == r["stage"]]
        want = (len(held), held["n_categories"].fillna(1).mean(), held["total"].astype(float).mean(), held["score"].mean(), 100 * held["late_rate"].mean())
        assert tuple(r)[1:6] == pytest.approx(want)


def test_monthly_persons_from_a_sketch(shop):
    i, master, *_ = shop
    months = master.groupby(master["order_purchase_timestamp"].dt.strftime("%Y-%m"))["customer_unique_id"].agg(["size", "nunique"])
    got = {r["ym"]: (r["orders"], r["persons_approx"]) for r in eda.approx_monthly_persons(i.master).collect()}
    assert got == {ym: tuple(r) for ym, r in months.iterrows()}  # months this small are exact


def test_validation_status(spark, tmp_path):
    assert validate.main(data_dir(BASE)) == 0
    assert validate.main(str(tmp_path)) == 1
