"""Stored outputs (replace, gate, restart) and the two streams against their batch results."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from retail_insight.operators.master import build_orders_master
from retail_insight.plans import jobs, pipeline
from retail_insight.plans.upsert import apply_batches, merge_batch, month_paths, read_master
from retail_insight.sources.schemas import RAW_SCHEMAS
from retail_insight.sources.tables import read_raw
from retail_insight.sources.warehouse import commit_log, read_current, write_version
from retail_insight.streaming import monthly_gmv, repeat_window


def test_rerun_replaces_not_appends(spark, tmp_path, data_root):
    base = data_dir("sf0.001")
    first = {r["table_name"]: r for r in pipeline.load_raw_tables(spark, base, str(tmp_path)).collect()}
    again = {r["table_name"]: r for r in pipeline.load_raw_tables(spark, base, str(tmp_path)).collect()}
    assert [first[n]["load_order"] for n in ("category_names", "customers", "order_reviews")] == [1, 2, 9]
    for name, r in again.items():
        assert r["rows_read"] == r["rows_written"] == first[name]["rows_written"]
        assert read_current(spark, str(tmp_path / "raw" / name)).count() == r["rows_read"]
        assert commit_log(spark, str(tmp_path / "raw" / name)).count() == 2


def test_validation_gate_stops_refresh(spark, tmp_path, data_root):
    base = data_dir("sf0.001")
    broken = tmp_path / "raw"
    for name in ("customers", "shop_orders", "order_items", "order_payments", "order_reviews", "products",
                 "sellers", "geolocation", "category_names"):
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "sellers":
            df = df.drop("seller_state")  # a missing column makes validation fail
        df.write.parquet(str(broken / f"{name}.parquet"))
    report = {r["table_name"]: r for r in pipeline.validate(spark, str(broken)).collect()}
    assert report["sellers"]["missing_columns"] == ["seller_state"] and not report["sellers"]["ok"]
    out = tmp_path / "out"
    with pytest.raises(pipeline.ValidationFailed):
        pipeline.analytics_refresh(spark, str(broken), str(out))
    assert not out.exists()


def test_refresh_outputs_match_reports(spark, tmp_path, data_root):
    base = data_dir("sf0.001")
    steps = pipeline.analytics_refresh(spark, base, str(tmp_path)).collect()
    assert [s["output"] for s in steps] == ["clean_products", "geolocation_in_box", "build_orders_master",
                                           "rfm_segments", "segment_summary", "growth_decomposition",
                                           "cohort_retention"]
    rows = {s["output"]: s["rows_written"] for s in steps}
    assert rows["build_orders_master"] == jobs.orders_master(spark, base).count()
    assert rows["cohort_retention"] == jobs.cohort_retention(spark, base).count()


def test_write_version_is_readable_and_counted(spark, tmp_path):
    df = spark.range(10)
    info = write_version(df, str(tmp_path / "t"))
    assert info["rows"] == 10 and read_current(spark, str(tmp_path / "t")).count() == 10


def _split_files(spark, src, folder, parts):
    """Copy a table into ``parts`` single parquet files ``folder/part<k>.parquet`` (arrival pieces)."""
    os.makedirs(folder, exist_ok=True)
    df = spark.read.parquet(src).withColumn("_k", F.abs(F.xxhash64("order_id")) % parts)
    for k in range(parts):
        tmp = os.path.join(folder, f"_tmp{k}")
        df.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(os.path.join(tmp, name), os.path.join(folder, f"part{k}.parquet"))


def test_monthly_gmv_stream_restart_matches_batch(spark, tmp_path, data_root):
    base = data_dir("sf0.01")
    orders_dir, items_dir = str(tmp_path / "orders"), str(tmp_path / "items")
    os.makedirs(orders_dir), os.makedirs(items_dir)
    _split_files(spark, f"{base}/shop_orders.parquet", str(tmp_path / "o_src"), 3)
    _split_files(spark, f"{base}/order_items.parquet", str(tmp_path / "i_src"), 3)
    out = str(tmp_path / "out")
    # lines of part 2 arrive first, their orders later; the run stops and restarts in between
    os.rename(str(tmp_path / "i_src" / "part2.parquet"), os.path.join(items_dir, "p2.parquet"))
    os.rename(str(tmp_path / "o_src" / "part0.parquet"), os.path.join(orders_dir, "p0.parquet"))
    monthly_gmv.run(spark, orders_dir, items_dir, out, max_files_per_trigger=1)
    for k in (1, 2):
        os.rename(str(tmp_path / "o_src" / f"part{k}.parquet"), os.path.join(orders_dir, f"p{k}.parquet"))
    for k in (0, 1):
        os.rename(str(tmp_path / "i_src" / f"part{k}.parquet"), os.path.join(items_dir, f"p{k}.parquet"))
    monthly_gmv.run(spark, orders_dir, items_dir, out, max_files_per_trigger=1)
    monthly_gmv.run(spark, orders_dir, items_dir, out)
    got = {r["ym"]: (r["orders"], r["gmv"]) for r in monthly_gmv.result(spark, out).collect()}
    want = {r["ym"]: (r["orders"], r["gmv"]) for r in jobs.monthly_trend(spark, base).collect()}
    assert got == want


def test_upsert_batches_equal_rebuild(spark, tmp_path, data_root):
    base = data_dir("sf0.001")
    t = {n: read_raw(spark, base, n) for n in ("shop_orders", "customers", "order_items", "order_payments",
                                                "order_reviews")}
    older = dict(t)
    older["shop_orders"] = t["shop_orders"].withColumn("order_status", F.lit("shipped")).withColumn(
        "order_delivered_customer_date", F.lit(None).cast("timestamp_ntz"))
    older["order_reviews"] = t["order_reviews"].limit(0)
    loc = str(tmp_path / "m")
    apply_batches(spark, loc, [(1, older)])
    assert read_master(spark, loc).count() == 0
    final = apply_batches(spark, loc, [(1, older), (2, t), (2, t)])
    want = jobs.orders_master(spark, base).select(*final.columns)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0


def test_batch_rewrites_only_the_months_it_touches(spark, tmp_path, data_root):
    """One order is corrected into another month, one is cancelled; all other months keep their files."""
    base, loc = data_dir("sf0.001"), str(tmp_path / "m")
    t = {n: read_raw(spark, base, n) for n in ("shop_orders", "customers", "order_items", "order_payments", "order_reviews")}
    merge_batch(spark, loc, t, 1)
    before, rows = month_paths(spark, loc), read_master(spark, loc)
    picked = {r["ym"]: r["order_id"] for r in rows.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("ym")).agg(
        F.min("order_id").alias("order_id")).collect()}
    moved, gone = picked["2018-03"], picked["2018-05"]
    orders = t["shop_orders"].withColumn("order_purchase_timestamp", F.when(
        F.col("order_id") == moved, F.lit("2018-04-02 10:00:00").cast("timestamp_ntz")).otherwise(F.col("order_purchase_timestamp"))).withColumn(
        "order_status", F.when(F.col("order_id") == gone, "canceled").otherwise(F.col("order_status")))
    changed = merge_batch(spark, loc, t | {"shop_orders": orders.where(F.col("order_id").isin(moved, gone))}, 2)
    after = month_paths(spark, loc)
    assert changed == ["2018-03", "2018-04", "2018-05"] == sorted(m for m in before.keys() | after.keys() if before.get(m) != after.get(m))
    want = build_orders_master(orders, *(t[n] for n in ("customers", "order_items", "order_payments", "order_reviews")))
    got = read_master(spark, loc)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_half_written_merge_is_not_read(spark, tmp_path, data_root):
    base = data_dir("sf0.001")
    orders_dir, out = str(tmp_path / "orders"), str(tmp_path / "out")
    _split_files(spark, f"{base}/shop_orders.parquet", orders_dir, 3)
    repeat_window.run(spark, orders_dir, read_raw(spark, base, "customers"), out, max_files_per_trigger=1)
    want = repeat_window.result(spark, out).collect()
    log = f"{out}/merged/_commits"
    os.rename(log, f"{out}/not_committed")  # as if the merge had stopped before its commit
    repeat_window.merged(spark, out).limit(1).drop("batch").write.parquet(f"{out}/merged/data-half")
    assert sorted(repeat_window.result(spark, out).collect()) == sorted(want)


def test_unreadable_deltas_are_no_empty_result(spark, tmp_path):
    (tmp_path / "deltas").mkdir()
    (tmp_path / "deltas" / "part.parquet").write_bytes(b"made up for the test: no parquet file")
    with pytest.raises(Exception):
        monthly_gmv.result(spark, str(tmp_path)).collect()


def test_lines_count_only_within_the_lateness_of_a_feed(spark, tmp_path):
    """Orders on day 0; their lines after one hour and after nine days, when only a feed without a bound still waits."""
    bought = dt.datetime(2018, 3, 1)
    blank = lambda name, **given: spark.createDataFrame([tuple(given.get(f.name) for f in RAW_SCHEMAS[name])], RAW_SCHEMAS[name])
    line = lambda order, item: blank("order_items", order_id=order, order_item_id=item, price=Decimal("1.00"), freight_value=Decimal("0.50"))
    order = lambda key: blank("shop_orders", order_id=key, order_status="delivered", order_purchase_timestamp=bought)
    files = [("orders", order("a"), 0), ("items", line("a", 1), 1), ("orders", order("b"), 5 * 24), ("items", line("b", 1), 5 * 24),
             ("orders", order("c"), 9 * 24), ("items", line("a", 2), 9 * 24)]
    for n, (side, rows, hours) in enumerate(files):
        rows.coalesce(1).write.parquet(str(tmp_path / f"{side}-{n}"))
        (part,) = (tmp_path / f"{side}-{n}").glob("*.parquet")
        (tmp_path / side).mkdir(exist_ok=True)
        part.rename(tmp_path / side / f"{n}.parquet")
        os.utime(tmp_path / side / f"{n}.parquet", (1.6e9 + 3600 * hours,) * 2)
    for lateness, gmv in ((None, "4.50"), ("2 days", "3.00")):
        out = str(tmp_path / f"out-{lateness}")
        monthly_gmv.run(spark, str(tmp_path / "orders"), str(tmp_path / "items"), out, max_files_per_trigger=1, lateness=lateness)
        assert [tuple(r) for r in monthly_gmv.result(spark, out).collect()] == [("2018-03", 3, Decimal(gmv))]
        state = [f for f in (tmp_path / f"out-{lateness}" / "checkpoint" / "state").rglob("*") if f.suffix in (".zip", ".changelog")]
        assert state, "state is kept in RocksDB"
