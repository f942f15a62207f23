"""One function per report, each taking ``(spark, base)``.

``base`` is the folder holding the raw tables as ``<name>.parquet``.  The
functions declare plans; nothing is collected, so the caller decides whether
to show, write or count the result.  Intermediates that one report reads from
several branches (order master, segments, per-person metrics) are built once
per call and cut from their lineage with ``materialize``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import delivery as delivery_ops
from ..operators import eda as eda_ops
from ..operators import fulfilment as fulfilment_ops
from ..operators import growth as growth_ops
from ..operators import hypotheses as hyp_ops
from ..operators import master as master_ops
from ..operators import profile as profile_ops
from ..operators import quality as quality_ops
from ..operators import propensity as propensity_ops
from ..operators import rfm as rfm_ops
from ..operators import sellers as seller_ops
from ..operators import text as text_ops
from ..sources.tables import RawTables
from .reuse import materialize


class Inputs:
    """Raw tables under one folder plus the derived tables reports share."""

    def __init__(self, spark: SparkSession, base: str):
        self.raw = RawTables(spark, base)

    @property
    def master_plan(self) -> DataFrame:
        """The order master as a plan, for reports that read it once."""
        t = self.raw
        return master_ops.build_orders_master(
            t.shop_orders, t.customers, t.order_items, t.order_payments, t.order_reviews)

    @cached_property
    def master(self) -> DataFrame:
        """The order master, materialised for reports that read it from several branches."""
        return materialize(self.master_plan)

    @cached_property
    def rfm_base(self) -> DataFrame:
        return materialize(rfm_ops.rfm_base(self.master))

    @cached_property
    def segments(self) -> DataFrame:
        return materialize(rfm_ops.rfm_segments(self.rfm_base))

    @cached_property
    def ranked(self) -> DataFrame:
        return growth_ops.order_rank(self.master_plan)

    @cached_property
    def top_category(self) -> DataFrame:
        t = self.raw
        return profile_ops.customer_top_category(self.master, t.order_items, t.products, t.category_names)

    @cached_property
    def h1_metrics(self) -> DataFrame:
        t = self.raw
        return materialize(hyp_ops.h1_customer_metrics(
            self.master, self.segments, t.order_items, t.products, t.category_names))

    @property
    def h1_counts(self) -> DataFrame:
        """How many single and repeat buyers have each value of each person metric; the H1 tests read nothing else."""
        t = self.raw
        return materialize(hyp_ops.stage_value_counts(hyp_ops.h1_customer_metrics(
            self.master, self.segments, t.order_items, t.products, t.category_names)))


# --- order master -----------------------------------------------------------

def order_item_totals(spark: SparkSession, base: str) -> DataFrame:
    return master_ops.order_item_totals(RawTables(spark, base).order_items)


def order_payment_rollup(spark: SparkSession, base: str) -> DataFrame:
    return master_ops.order_payment_rollup(RawTables(spark, base).order_payments)


def order_review_rollup(spark: SparkSession, base: str) -> DataFrame:
    return master_ops.order_review_rollup(RawTables(spark, base).order_reviews)


def orders_master(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).master_plan


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    return master_ops.clean_products(t.products, t.category_names)


def geolocation_in_box(spark: SparkSession, base: str) -> DataFrame:
    return master_ops.geolocation_in_box(RawTables(spark, base).geolocation)


# --- growth and cohorts -----------------------------------------------------

def order_rank(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).ranked.drop("total_value")


def growth_decomposition(spark: SparkSession, base: str) -> DataFrame:
    return growth_ops.growth_decomposition(Inputs(spark, base).ranked)


def growth_totals(spark: SparkSession, base: str) -> DataFrame:
    return growth_ops.growth_totals(growth_ops.growth_decomposition(Inputs(spark, base).ranked))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return growth_ops.cohort_retention(Inputs(spark, base).master_plan)


def retention_at_offset(spark: SparkSession, base: str, offset: int = 3, n: int = 6) -> DataFrame:
    return growth_ops.retention_at_offset(growth_ops.cohort_retention(Inputs(spark, base).master_plan), offset, n)


def cohort_matrix_12(spark: SparkSession, base: str) -> DataFrame:
    return growth_ops.cohort_matrix(growth_ops.cohort_retention(Inputs(spark, base).master_plan), 12, 12)


# --- descriptive reports ----------------------------------------------------

def business_overview(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.business_overview(Inputs(spark, base).master)


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return eda_ops.dashboard_kpis(eda_ops.order_facts(i.master), eda_ops.person_facts(i.master))


def raw_kpis(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    return eda_ops.raw_kpis(t.shop_orders, t.customers, t.order_items, t.order_reviews)


def order_status_distribution(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.order_status_distribution(RawTables(spark, base).shop_orders)


def monthly_orders_calendar(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.monthly_orders_calendar(Inputs(spark, base).master_plan)


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return eda_ops.monthly_trend(eda_ops.order_facts(i.master), eda_ops.person_facts(i.master))


def top_months(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return eda_ops.top_months(Inputs(spark, base).master_plan, n)


def category_line_counts(spark: SparkSession, base: str, n: int = 15) -> DataFrame:
    t = RawTables(spark, base)
    return eda_ops.category_line_counts(t.order_items, t.products, t.category_names, n)


def category_gmv(spark: SparkSession, base: str, mode: str = "line", n: int = 10) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return eda_ops.category_gmv(i.master_plan, t.order_items, t.products, t.category_names, mode, n)


def category_price_volume(spark: SparkSession, base: str, min_lines: int = 200, n: int = 15) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return eda_ops.category_price_volume(i.master_plan, t.order_items, t.products, t.category_names, min_lines, n)


def state_order_counts(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.state_order_counts(eda_ops.order_facts(Inputs(spark, base).master_plan))


def payment_type_totals(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.payment_type_totals(RawTables(spark, base).order_payments)


def delivery_stats(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.delivery_stats(Inputs(spark, base).master)


def delivery_days_histogram(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.delivery_days_histogram(Inputs(spark, base).master_plan)


def review_score_distribution(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.review_score_distribution(eda_ops.order_facts(Inputs(spark, base).master_plan))


def score_by_lateness(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.score_by_lateness(eda_ops.order_facts(Inputs(spark, base).master_plan))


def promo_month_comparison(spark: SparkSession, base: str, promo_ym: str = eda_ops.PROMO_MONTH) -> DataFrame:
    return eda_ops.promo_month_comparison(Inputs(spark, base).master, promo_ym)


def approx_delivery_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.approx_delivery_quantiles(Inputs(spark, base).master_plan)


def approx_monthly_persons(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.approx_monthly_persons(Inputs(spark, base).master)


# --- RFM segmentation -------------------------------------------------------

def rfm_base(spark: SparkSession, base: str) -> DataFrame:
    return rfm_ops.rfm_base(Inputs(spark, base).master)


def rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    return rfm_ops.rfm_segments(Inputs(spark, base).rfm_base)


def rfm_cut_points(spark: SparkSession, base: str) -> DataFrame:
    return rfm_ops.rfm_cut_points(Inputs(spark, base).rfm_base)


def rfm_classic(spark: SparkSession, base: str) -> DataFrame:
    return rfm_ops.rfm_classic(Inputs(spark, base).rfm_base)


def segment_summary(spark: SparkSession, base: str) -> DataFrame:
    return rfm_ops.segment_summary(Inputs(spark, base).segments)


def segment_actions(spark: SparkSession, base: str) -> DataFrame:
    return rfm_ops.segment_actions(rfm_ops.segment_summary(Inputs(spark, base).segments))


# --- customer profiles ------------------------------------------------------

def customer_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile_ops.customer_profile(Inputs(spark, base).master)


def customer_top_category(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return profile_ops.customer_top_category(i.master_plan, t.order_items, t.products, t.category_names)


def segment_profile(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return profile_ops.segment_profile(i.master, i.segments, t.order_items, t.products, t.category_names)


def stage_contrast(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return profile_ops.stage_contrast(i.master, i.segments, t.order_items, t.products, t.category_names)


# --- hypothesis tests -------------------------------------------------------

def ontime_vs_late_score_test(spark: SparkSession, base: str) -> DataFrame:
    return hyp_ops.late_score_test(Inputs(spark, base).master)


def h6_lateness_score_test(spark: SparkSession, base: str) -> DataFrame:
    return hyp_ops.lateness_score_link(Inputs(spark, base).master)


def h2_promo_aov_test(spark: SparkSession, base: str, promo_ym: str = eda_ops.PROMO_MONTH) -> DataFrame:
    return hyp_ops.promo_aov_test(Inputs(spark, base).master, promo_ym)


def h1_customer_metrics(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).h1_metrics


def h1_continuous_tests(spark: SparkSession, base: str) -> DataFrame:
    return hyp_ops.h1_continuous_tests(Inputs(spark, base).h1_counts)


def h1_category_state_share(spark: SparkSession, base: str) -> DataFrame:
    return hyp_ops.h1_category_state_share(Inputs(spark, base).h1_counts)


def h1_categorical_tests(spark: SparkSession, base: str) -> DataFrame:
    shares = materialize(hyp_ops.h1_category_state_share(Inputs(spark, base).h1_counts))
    return hyp_ops.h1_categorical_tests(shares)


def h6_first_score_band_repeat(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return hyp_ops.first_score_band_repeat(i.master, i.segments)


def h6_first_score_alt_bands(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return hyp_ops.first_score_alt_bands(i.master, i.segments)


def h6_first_late_repeat(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return hyp_ops.first_late_repeat(i.master, i.segments)


def h6_chain_report(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return hyp_ops.experience_chain(i.master, i.segments)


def h4_cross_state_late(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return hyp_ops.cross_state_late(i.master_plan, i.raw.order_items, i.raw.sellers)


def h5_late_by_state(spark: SparkSession, base: str, min_n: int = 200, n: int = 5) -> DataFrame:
    return hyp_ops.late_by_state(Inputs(spark, base).master_plan, min_n, n)


def h5_late_by_category(spark: SparkSession, base: str, min_n: int = 300, n: int = 5) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return hyp_ops.late_by_category(i.master_plan, t.order_items, t.products, t.category_names, min_n, n)


def h5_seller_late_stats(spark: SparkSession, base: str, min_n: int = 30) -> DataFrame:
    i = Inputs(spark, base)
    return hyp_ops.seller_late_stats(i.master_plan, i.raw.order_items, min_n)


def h5_late_cause(spark: SparkSession, base: str, min_n: int = 30) -> DataFrame:
    i = Inputs(spark, base)
    return hyp_ops.late_cause(materialize(hyp_ops.seller_late_stats(i.master_plan, i.raw.order_items, min_n)))


# --- text -------------------------------------------------------------------

def low_score_top_words(spark: SparkSession, base: str, k: int = 15, min_len: int = 4) -> DataFrame:
    return text_ops.low_score_top_words(RawTables(spark, base).order_reviews, k, min_len)


# --- data quality -----------------------------------------------------------

def primary_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    return quality_ops.primary_key_duplicates({n: t.get(n) for n in quality_ops.PRIMARY_KEYS})


def foreign_key_orphans(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    names = {c for c, _, p, _ in quality_ops.FOREIGN_KEYS} | {p for _, _, p, _ in quality_ops.FOREIGN_KEYS}
    return quality_ops.foreign_key_orphans({n: t.get(n) for n in names})


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    return quality_ops.column_profile({n: t.get(n) for n in quality_ops.RAW_SCHEMAS})


def key_multiplicity(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    parts = [quality_ops.key_multiplicity(t.order_reviews, "order_reviews", "review_id"),
             quality_ops.key_multiplicity(t.order_reviews, "order_reviews", "order_id"),
             quality_ops.key_multiplicity(t.customers, "customers", "customer_unique_id"),
             quality_ops.key_multiplicity(t.shop_orders, "shop_orders", "customer_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def identity_report(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    return quality_ops.identity_report(t.shop_orders, t.customers)


def cleaning_rule_impact(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    return quality_ops.cleaning_rule_impact(t.shop_orders, t.order_items, t.order_reviews, t.geolocation)


def seller_scorecard(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return seller_ops.seller_scorecard(i.master, i.raw.order_items, i.raw.sellers)


def repeat_gap_distribution(spark: SparkSession, base: str) -> DataFrame:
    return growth_ops.repeat_gap_distribution(materialize(Inputs(spark, base).ranked))


def category_repeat_rate(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return propensity_ops.category_repeat_rate(propensity_ops.first_order_features(
        i.master, i.segments, t.order_items, t.products, t.category_names))


def state_delivery_quantiles_exact(spark: SparkSession, base: str) -> DataFrame:
    return eda_ops.state_delivery_quantiles_exact(Inputs(spark, base).master)


def late_cause_by_lane(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return delivery_ops.late_cause_by_lane(i.master_plan, i.raw.shop_orders, i.raw.order_items, i.raw.sellers)


def distance_late_rate(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return delivery_ops.distance_late_rate(i.master, t.shop_orders, t.customers, t.order_items, t.sellers, t.geolocation)


def complaint_themes(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return text_ops.complaint_themes(i.raw.order_reviews, i.master_plan)


def next_category_recommendation(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    t = i.raw
    return profile_ops.next_category_recommendation(materialize(profile_ops.held_categories(
        profile_ops.person_categories(i.master, t.order_items, t.products, t.category_names))))


def delivery_map(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return delivery_ops.delivery_map(i.master_plan, i.raw.shop_orders, i.raw.customers, i.raw.geolocation)


def fulfilment_backlog(spark: SparkSession, base: str) -> DataFrame:
    return fulfilment_ops.fulfilment_backlog(RawTables(spark, base).shop_orders)


def cancellation_sources(spark: SparkSession, base: str) -> DataFrame:
    t = RawTables(spark, base)
    counts = materialize(fulfilment_ops.cancellation_counts(t.shop_orders, t.order_items, t.products, t.category_names))
    return fulfilment_ops.cancellation_sources(counts, t.shop_orders, t.order_items)
