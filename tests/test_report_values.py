"""Report values that have no reference SQL, against pandas over the same tables."""

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from retail_insight.operators.quality import PRIMARY_KEYS
from retail_insight.plans import jobs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_key_duplicates(spark, tables):
    base = data_dir(tables)
    got = {r["table_name"]: r for r in jobs.primary_key_duplicates(spark, base).collect()}
    assert set(got) == set(PRIMARY_KEYS)
    for name, keys in PRIMARY_KEYS.items():
        rows = pd.read_parquet(f"{base}/{name}.parquet")
        per_key = rows.groupby(list(keys), dropna=False).size()
        r = got[name]
        assert (r["rows"], r["distinct_keys"], r["duplicates"]) == (len(rows), len(per_key), len(rows) - len(per_key))
        assert (r["keys_repeated"], r["max_rows_per_key"]) == ((per_key > 1).sum(), per_key.max())
        assert r["exact_repeats"] == rows.duplicated().sum()


def test_single_and_repeat_buyers(spark):
    """Medians, means, U and class shares follow from one table of counts; here they come from the persons themselves."""
    base = data_dir("sf0.01")
    persons = jobs.h1_customer_metrics(spark, base).toPandas()
    single, repeat = (persons[persons["stage"] == s] for s in ("single", "repeat"))
    tests = {r["metric"]: r for r in jobs.h1_continuous_tests(spark, base).collect()}
    assert set(tests) == {"aov", "first_value", "score", "late_rate", "n_categories"}
    for metric, r in tests.items():
        a, b = (s[metric].dropna().astype(float).to_numpy() for s in (single, repeat))
        assert (r["n_single"], r["n_repeat"]) == (len(a), len(b))
        assert (r["median_single"], r["median_repeat"]) == pytest.approx((np.median(a), np.median(b)))
        assert (r["mean_single"], r["mean_repeat"]) == pytest.approx((a.mean(), b.mean()))
        u = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2
        assert r["u"] == pytest.approx(u) and r["r"] == pytest.approx(1 - 2 * u / len(a) / len(b))
        assert r["direction"] == ("repeat_higher" if r["r"] > 0 else "repeat_lower") and 0 <= r["p"] <= 1

    shares = jobs.h1_category_state_share(spark, base).toPandas().set_index(["variable", "class"])
    for variable, most in (("top_category", 12), ("state", 8)):
        held = persons[persons[variable].notna() & persons["stage"].notna()]
        counts = held[variable].value_counts()
        top = sorted(counts.index, key=lambda c: (-counts[c], c))[:most]
        classes = held[variable].where(held[variable].isin(top), "other")
        cells = pd.crosstab(classes, held["stage"])
        assert set(shares.loc[variable].index) == set(top) | {"other"}
        for name, cell in cells.iterrows():
            row = shares.loc[(variable, name)]
            assert (row["single_n"], row["repeat_n"]) == (cell["single"], cell["repeat"])
            assert row["repeat_share"] == pytest.approx(cell["repeat"] / cells["repeat"].sum())
