"""Two-sample rank test and contingency-table test as Spark aggregates.

Both tests reduce the data to counts first: the rank test to one row per
distinct value with the count of each sample, the chi-square test to one row
per cell.  Only those counts are ordered or joined, and the p-value is
computed on the final one-row-per-test result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.pvalues import chi2_p, normal_two_sided_p
from .ordered import DEFAULT_BUCKETS, running_totals


def mann_whitney(df: DataFrame, value_col: str, sample: Column, group_cols: Sequence[str] = (),
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Mann-Whitney U of sample a against sample b, per group.

    ``sample`` evaluates to 'a', 'b' or null (row ignored).  Returns
    ``n_a, n_b, u, r, z, p`` where u counts pairs with a > b as 1 and ties as
    0.5, r = 1 - 2u/(n_a n_b) is the rank-biserial correlation (r > 0 means b
    ranks higher), and p is the two-sided normal approximation with tie
    correction and continuity correction 0.5.
    """
    x = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v"), sample.alias("_s"))
         .where(F.col("_v").isNotNull() & F.col("_s").isin("a", "b")))
    counted = x.groupBy(*group_cols, "_v").agg(
        F.count(F.when(F.col("_s") == "a", 1)).alias("_na"),
        F.count(F.when(F.col("_s") == "b", 1)).alias("_nb"))
    ranked = running_totals(counted, "_v", ["_nb"], group_cols, buckets=buckets)
    below_b = F.col("cum__nb") - F.col("_nb")
    t = F.col("_na") + F.col("_nb")
    agg = ranked.groupBy(*group_cols).agg(
        F.sum("_na").alias("n_a"), F.sum("_nb").alias("n_b"),
        F.sum(F.col("_na") * (below_b + F.col("_nb") / 2.0)).alias("u"),
        F.sum(t.cast("double") * t * t - t).alias("_ties"))
    return finish_mann_whitney(agg)


def finish_mann_whitney(agg: DataFrame) -> DataFrame:
    n1, n2 = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = n1 + n2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * ((n + 1) - F.try_divide(F.col("_ties"), n * (n - 1))))
    u_max = F.greatest(F.col("u"), n1 * n2 - F.col("u"))
    # the continuity correction never carries the statistic past its mean
    z = F.try_divide(F.greatest(u_max - mu - 0.5, F.lit(0.0)), F.when(sigma > 0, sigma))
    return (agg.withColumn("r", 1 - F.try_divide(2 * F.col("u"), n1 * n2))
            .withColumn("z", z)
            .withColumn("p", normal_two_sided_p(F.col("z")))
            .drop("_ties"))


def chi_square(cells: DataFrame, row_col: str, col_col: str, count_col: str = "n",
               group_cols: Sequence[str] = (), yates: bool | None = None) -> DataFrame:
    """Chi-square test of independence on a long contingency table, per group.

    ``cells`` holds one row per (row, column) cell including zero cells.
    Expected counts e = row total x column total / n; the statistic sums
    (|o - e| - c)^2 / e with c = 0.5 when the table has one degree of freedom
    (Yates), never below zero; cells with e = 0 add nothing.  Returns
    ``n, df, chi2, p, v`` with v = Cramer's V = sqrt(chi2 / (n min(R-1, C-1))).
    """
    g = list(group_cols)
    # contingency tables are small (classes x groups), so totals are windows
    # over the cells rather than joins of the cells with aggregates of themselves
    whole, by_row, by_col = Window.partitionBy(*g), Window.partitionBy(*g, row_col), Window.partitionBy(*g, col_col)
    j = cells.select(
        *g, row_col, col_col, count_col,
        F.sum(count_col).over(whole).alias("_n"), F.sum(count_col).over(by_row).alias("_rt"),
        F.sum(count_col).over(by_col).alias("_ct"),
        F.size(F.collect_set(row_col).over(whole)).alias("_R"),
        F.size(F.collect_set(col_col).over(whole)).alias("_C"))
    dof = (F.col("_R") - 1) * (F.col("_C") - 1)
    e = F.try_divide(F.col("_rt").cast("double") * F.col("_ct"), F.col("_n").cast("double"))
    if yates is None:
        c = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    else:
        c = F.lit(0.5 if yates else 0.0)
    dev = F.greatest(F.abs(F.col(count_col) - e) - c, F.lit(0.0))
    term = F.coalesce(F.try_divide(dev * dev, F.when(e > 0, e)), F.lit(0.0))
    out = j.groupBy(*g, "_n", "_R", "_C").agg(F.sum(term).alias("chi2"))
    k = F.least(F.col("_R"), F.col("_C")) - 1
    return out.select(
        *g, F.col("_n").alias("n"), dof.cast("int").alias("df"), "chi2",
        chi2_p(F.col("chi2"), dof.cast("int")).alias("p"),
        F.sqrt(F.try_divide(F.col("chi2"), F.col("_n") * F.when(k > 0, k))).alias("v"))


def dense_cells(df: DataFrame, row_col: str, col_col: str, row_values: DataFrame | None = None,
                col_values: Sequence | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows per (row, column) cell and add zero cells for missing combinations.

    The cell grid is the product of the classes per group, which callers keep
    small (a handful of classes by two or three groups).
    """
    g = list(group_cols)
    counts = df.groupBy(*g, row_col, col_col).agg(F.count(F.lit(1)).alias("n"))
    rows = row_values if row_values is not None else df.select(*g, row_col).distinct()
    if col_values is not None:
        cols = df.sparkSession.createDataFrame([(v,) for v in col_values], [col_col]) \
            .select(F.col(col_col).cast(df.schema[col_col].dataType).alias(col_col))
    else:
        cols = df.select(*g, col_col).distinct()
    common = [c for c in g if c in cols.columns]
    grid = rows.join(cols, common) if common else rows.crossJoin(cols)
    return (grid.join(counts, g + [row_col, col_col], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))
