"""Split a table into the rows that keep its key and references, and the rows that break them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MISSING_PARENT, REPEATED_KEY = "missing_parent", "repeated_key"


def check_rows(rows: DataFrame, keys: Sequence[str], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct rows with ``_accepted`` and ``_rejected`` (how many copies of each) and the ``_reason``.

    ``parents`` maps a referencing column to the parent's accepted keys, a table of one column.  A null reference
    refers to nothing and is no fault.  Of rows with equal key one is accepted, the smallest in column order.  Equal
    rows are folded to one with a count first, so that a row repeated very often does not fill one task.
    """
    out = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    orphan = F.lit(False)
    for column, known in parents.items():
        found = f"_parent_{column}"
        out = out.join(known.toDF(found), F.col(column) == F.col(found), "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(found).isNull())
    out = out.select(*rows.columns, "_n", orphan.alias("_orphan"))
    first = F.row_number().over(Window.partitionBy(*keys, "_orphan").orderBy(*rows.columns)) == 1
    out = out.withColumn("_accepted", (first & ~F.col("_orphan")).cast("int"))
    return out.select(*rows.columns, "_accepted", (F.col("_n") - F.col("_accepted")).cast("int").alias("_rejected"),
                      F.when(F.col("_orphan"), MISSING_PARENT).otherwise(REPEATED_KEY).alias("_reason"))


def accepted_rows(checked: DataFrame) -> DataFrame:
    return checked.where("_accepted = 1").drop("_accepted", "_rejected", "_reason")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Every rejected row with all its columns and the ``reason``, repeats included."""
    return (checked.where("_rejected > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rejected"))))
            .withColumnRenamed("_reason", "reason").drop("_accepted", "_rejected", "_copy"))
