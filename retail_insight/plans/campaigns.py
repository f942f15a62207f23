"""Run the monthly retention campaign over the stored history, and review its coupon experiment."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ANALYSIS_START
from ..operators import campaign, propensity
from ..sources.models import fingerprint, fitted_once
from ..sources.warehouse import read_current, table_location, warehouse_location, write_version
from .jobs import Inputs
from .reuse import materialize

ROUNDS_AT_ONCE = 4  # rounds are fitted side by side, as each one alone is a chain of short jobs
REGULARISATION, MAX_ITER = 0.01, 50


def fit_round(lessons: DataFrame) -> PipelineModel:
    """Logistic regression on the windows that have closed; states and categories not seen so far get a slot of their own."""
    names = list(propensity.CATEGORICAL)
    numbers = [c for c in propensity.WINDOW_FEATURES if c not in names]
    return Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=[f"{c}_code" for c in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_code" for c in names], outputCols=[f"{c}_slots" for c in names], handleInvalid="keep"),
        VectorAssembler(inputCols=numbers + [f"{c}_slots" for c in names], outputCol="features"),
        LogisticRegression(labelCol="label_window", regParam=REGULARISATION, maxIter=MAX_ITER)]).fit(lessons)


def rolling_repeat_scoring(spark: SparkSession, base: str, days: int = 30, warehouse: str | None = None) -> DataFrame:
    """One row per monthly round: lessons, candidates, audience, and how many of them bought again in time.

    Each round's model is fitted on what was known on its day, stored, and loaded for scoring; running the job again
    finds the stored models.  Audiences are stored with their scores as table ``campaign_audiences``.  A round whose
    lessons lack returning or non-returning persons has no model and no audience.
    """
    i, root = Inputs(spark, base), warehouse or warehouse_location(spark)
    t = i.raw
    purchases = materialize(campaign.first_purchases(i.master, i.segments, t.order_items, t.products, t.category_names, t.order_reviews, days))
    first = (dt.date.fromisoformat(ANALYSIS_START[:10]) + dt.timedelta(days=32)).replace(day=1)
    rounds = campaign.campaign_days(first, i.master.agg(F.max("order_purchase_timestamp")).first()[0], days)

    def run(day: dt.date) -> tuple[tuple, DataFrame | None]:
        known = campaign.known_on(purchases, day, days)
        lesson, returned = F.col("closed"), F.col("label_window") == 1
        counts = known.agg(*[F.count_if(c) for c in (lesson, lesson & returned, ~lesson, ~lesson & returned)]).first()
        if not 0 < counts[1] < counts[0]:
            return (day, *counts), None
        lessons = known.where(lesson).drop("closed")
        model = fitted_once(spark, table_location(root, f"models/campaign/{day}"), fingerprint(lessons, REGULARISATION, MAX_ITER),
                            lambda: fit_round(lessons))
        return (day, *counts), model.transform(known.where(~lesson)).select(
            F.lit(day).alias("round_start"), campaign.ID, vector_to_array("probability")[1].alias("score"))

    with ThreadPool(ROUNDS_AT_ONCE) as pool:
        done = pool.map(run, rounds, chunksize=1)
    none = spark.createDataFrame([], f"round_start date, {campaign.ID} string, score double")
    scores = materialize(reduce(DataFrame.unionByName, [s for _, s in done if s is not None], none))
    location = table_location(root, "campaign_audiences")
    write_version(campaign.audiences(scores), location, note="campaign")

    came_back = purchases.select(campaign.ID, F.col("label_window").alias("_back"))
    reached = read_current(spark, location).join(came_back, campaign.ID).groupBy("round_start").agg(
        F.count(F.lit(1)).alias("audience"), F.sum("_back").cast("bigint").alias("audience_returned"))
    counted = spark.createDataFrame([c for c, _ in done], "round_start date, train_rows bigint, train_positives bigint, scored bigint, returned bigint")
    return counted.join(reached, "round_start", "left").select(
        "round_start", "train_rows", "train_positives", "scored", F.coalesce("audience", F.lit(0)).alias("audience"), "returned",
        F.coalesce("audience_returned", F.lit(0)).alias("audience_returned"))


def retention_experiment(spark: SparkSession, base: str, experiment: str = "coupon_30", cost: float = 1.0, warehouse: str | None = None) -> DataFrame:
    """Review the 30-day coupon experiment; every person's group and result are stored as table ``experiments/<name>``."""
    i, root = Inputs(spark, base), warehouse or warehouse_location(spark)
    t = i.raw
    windows = materialize(propensity.purchase_windows(i.master, i.segments, t.order_items, t.products, t.category_names))
    location = table_location(root, f"experiments/{experiment}")
    write_version(campaign.experiment_persons(i.master, windows, experiment), location, note="experiment")
    return campaign.retention_experiment(read_current(spark, location), cost)
