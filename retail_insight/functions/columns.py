"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Analysis window and validity rule of the order master.
VALID_STATUS = "delivered"
ANALYSIS_START = "2017-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_days(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (-0.5 day gives -1); null if either is null.

    Works on wall-clock (zone-less) timestamps, so the session time zone and
    daylight-saving shifts cannot change the answer.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_text(ts: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def is_valid_order(status: str | Column = "order_status",
                   purchase_ts: str | Column = "order_purchase_timestamp") -> Column:
    """Delivered (exact, case-sensitive) and purchased on or after the analysis start."""
    return (col(status) == F.lit(VALID_STATUS)) & (
        col(purchase_ts) >= F.lit(ANALYSIS_START).cast("timestamp_ntz"))


def display_label(name: str | Column) -> Column:
    """A stored name as people read it: every '_' becomes a blank."""
    return F.translate(col(name), "_", " ")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def mean_of_flag(flag: str | Column) -> Column:
    """Share of true values of a boolean (nulls skipped)."""
    return F.avg(col(flag).cast("double"))


def effect_label_r(r: str | Column) -> Column:
    """Rank-biserial effect size label: none <= .1 < small <= .3 < medium <= .5 < large."""
    a = F.abs(col(r))
    return (F.when(a.isNull(), F.lit(None))
            .when(a <= 0.1, "none").when(a <= 0.3, "small").when(a <= 0.5, "medium")
            .otherwise("large"))


def effect_label_v(v: str | Column) -> Column:
    """Cramer's V effect size label: small <= .1 < medium <= .3 < large."""
    a = col(v)
    return (F.when(a.isNull(), F.lit(None))
            .when(a <= 0.1, "small").when(a <= 0.3, "medium").otherwise("large"))


def score_band(score: str | Column) -> Column:
    """Review score band: low (<= 2), mid (3), high (>= 4)."""
    s = col(score)
    return F.when(s <= 2, "low").when(s == 3, "mid").when(s >= 4, "high")


def right_closed_band(score: str | Column) -> Column:
    """Right-closed score bands (0,2], (2,4], (4,5.1]; 0 and below get no band."""
    s = col(score)
    return (F.when((s > 0) & (s <= 2), "(0,2]")
            .when((s > 2) & (s <= 4), "(2,4]")
            .when((s > 4) & (s <= 5.1), "(4,5]"))
