"""The monthly campaign: exact counts against SQL, what was known on a day, and models that are fitted once."""

import datetime as dt
import os

import duckdb

from compare import data_dir
from retail_insight.operators import campaign
from retail_insight.plans import campaigns


def test_rounds_match_sql_and_use_stored_models(spark, tmp_path, monkeypatch):
    base, root = data_dir("sf0.01"), str(tmp_path)
    rows = campaigns.rolling_repeat_scoring(spark, base, warehouse=root).orderBy("round_start").collect()
    con = duckdb.connect()
    for name in ("customers", "shop_orders", "order_items", "order_payments", "order_reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    exact = ("round_start", "train_rows", "train_positives", "scored", "audience", "returned")
    assert [tuple(r[c] for c in exact) for r in rows] == con.sql(campaign.CAMPAIGN_ROUNDS_SQL).fetchall()
    assert all(0 <= r["audience_returned"] <= min(r["audience"], r["returned"]) for r in rows)

    monkeypatch.setattr(campaigns, "fit_round", lambda lessons: 1 / 0)  # a second run must find every model
    again = campaigns.rolling_repeat_scoring(spark, base, warehouse=root).orderBy("round_start").collect()
    assert again == rows
    assert len(os.listdir(f"{root}/models/campaign")) == sum(r["audience"] > 0 for r in rows)


def test_nothing_later_than_the_day_is_known(spark):
    """Made-up persons: one waits for delivery, one is reviewed late, one bought again, one has a closed window."""
    t = lambda text: dt.datetime.fromisoformat(text)
    rows = [("waiting", "2018-03-20", "2018-04-02", None, []), ("late review", "2018-03-20", "2018-03-25", None, [("2018-03-26", 5, 1), ("2018-04-01", 1, 1)]),
            ("again", "2018-03-20", "2018-03-25", "2018-03-30", []), ("later again", "2018-03-20", "2018-03-25", "2018-04-01", []),
            ("closed", "2018-03-01", "2018-03-05", "2018-03-09", [("2018-03-06", 4, 1), ("2018-03-07", 5, 1)]),
            ("open by an hour", "2018-03-01 01:00:00", "2018-03-05", None, [("2018-03-06", None, 0)])]
    made = [(who, t(first), t(got), t(second) if second else None, [(t(c), s, n) for c, s, n in reviews], *[1] * 8) for who, first, got, second, reviews in rows]
    purchases = spark.createDataFrame(made, """customer_unique_id string, first_ts timestamp_ntz, delivered_ts timestamp_ntz, second_ts timestamp_ntz,
        reviews array<struct<created: timestamp_ntz, total: long, n: long>>, first_value int, first_late int, first_delivery_days int, first_month int,
        state int, first_category int, promise_gap int, label_window int""")
    known = {r["customer_unique_id"]: (r["closed"], r["first_score"]) for r in campaign.known_on(purchases, dt.date(2018, 4, 1)).collect()}
    assert known == {"late review": (False, 5), "later again": (False, 0), "closed": (True, 4), "open by an hour": (False, 0)}


def test_campaign_days():
    day = dt.date
    assert campaign.campaign_days(day(2017, 11, 1), dt.datetime(2018, 2, 1)) == [day(2017, 11, 1), day(2017, 12, 1), day(2018, 1, 1)]
    assert campaign.campaign_days(day(2017, 11, 1), None) == []
