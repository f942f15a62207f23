"""Word counts over review comments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio
from .master import ORDERS_MASTER_SQL


def portuguese_stop_words() -> list[str]:
    """Spark's own list of Portuguese function words; needs a running session."""
    return StopWordsRemover.loadDefaultStopWords("portuguese")


# Maximal runs of non-white-space characters (Unicode white space plus the
# ASCII separator controls).
TOKEN_SPLIT = r"(?U)[\s\x1c-\x1f]+"
LETTERS_ONLY = r"^\p{L}+$"


def tokens(df: DataFrame, text_col: str) -> DataFrame:
    """One row per white-space separated token of ``text_col``."""
    return df.select(F.explode(F.split(F.col(text_col), TOKEN_SPLIT)).alias("token"))


def top_words(df: DataFrame, text_col: str, k: int = 15, min_len: int = 4,
              stop: Iterable[str] | None = None) -> DataFrame:
    """The ``k`` most frequent letter-only words of at least ``min_len`` characters, stop words removed.

    A token counts only if every character is a letter (so 'ruim.' is dropped,
    not stripped); it is lower-cased after the test.  The stop list is a fixed
    parameter (Portuguese function words by default) and is broadcast for the anti-join.
    """
    stop = portuguese_stop_words() if stop is None else stop
    t = tokens(df, text_col).where(F.col("token").rlike(LETTERS_ONLY) & (F.length("token") >= min_len))
    words = t.select(F.lower("token").alias("word"))
    stop_df = df.sparkSession.createDataFrame([(w.lower(),) for w in set(stop)], "word string")
    counts = (words.join(F.broadcast(stop_df), "word", "left_anti")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "n")


def low_score_top_words(reviews: DataFrame, k: int = 15, min_len: int = 4,
                        stop: Iterable[str] | None = None, max_score: int = 2) -> DataFrame:
    """Top words in comments of reviews scored ``max_score`` or lower (repeated rows count)."""
    low = reviews.where((F.col("review_score") <= max_score) & F.col("review_comment_message").isNotNull())
    return top_words(low, "review_comment_message", k, min_len, stop)


#: Words that tell what a complaint is about.
COMPLAINT_THEMES = {
    "product": ("produto", "compra", "pedido"),
    "delivery": ("recebi", "chegou", "entregue", "entrega", "prazo"),
    "service": ("contato", "site"),
}


def complaint_themes(reviews: DataFrame, master: DataFrame, themes: Mapping[str, Iterable[str]] = COMPLAINT_THEMES,
                     max_score: int = 2) -> DataFrame:
    """Per theme: low-score comments with one of its words, their share, and the late rate of their orders.

    A comment counts for each of its themes, or for 'other' if it has none.  All themes come from one aggregate.
    """
    low = (reviews.where((F.col("review_score") <= max_score) & F.col("review_comment_message").isNotNull())
           .groupBy("review_id", "order_id").agg(F.min("review_comment_message").alias("text")))
    late = master.groupBy("order_id").agg(F.max("is_late").alias("is_late"))
    words = F.transform(F.split("text", r"[^\p{L}]+"), F.lower)
    has = low.join(late, "order_id", "left").select("is_late", words.alias("words")).select(
        "is_late", *[F.arrays_overlap("words", F.array(*[F.lit(w) for w in about])).alias(name) for name, about in themes.items()])
    flags = {name: F.col(name) for name in themes}
    flags["other"] = ~F.greatest(*flags.values()) if len(flags) > 1 else ~next(iter(flags.values()))
    parts = [F.struct(F.count_if(flag).alias("reviews"), F.avg(F.when(flag, F.col("is_late").cast("int"))).alias("late")).alias(f"_{k}")
             for k, flag in enumerate(flags.values())]
    return has.agg(F.count(F.lit(1)).alias("n"), *parts).select("n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("theme"), F.col(f"_{k}.reviews").alias("reviews"), F.col(f"_{k}.late").alias("late"))
        for k, name in enumerate(flags)]))).select("theme", "reviews", ratio("reviews", "n").alias("share"), (100 * F.col("late")).alias("late_pct"))


COMPLAINT_THEMES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id, order_id) order_id, list_transform(regexp_extract_all(review_comment_message, '\\p{{L}}+'), lambda x: lower(x)) AS w
           FROM order_reviews WHERE review_score <= 2 AND review_comment_message IS NOT NULL),
f AS (SELECT order_id, list_has_any(w, ['produto', 'compra', 'pedido']) AS product,
             list_has_any(w, ['recebi', 'chegou', 'entregue', 'entrega', 'prazo']) AS delivery, list_has_any(w, ['contato', 'site']) AS service FROM r),
t AS (SELECT 'product' AS theme, order_id FROM f WHERE product UNION ALL SELECT 'delivery', order_id FROM f WHERE delivery
      UNION ALL SELECT 'service', order_id FROM f WHERE service UNION ALL SELECT 'other', order_id FROM f WHERE NOT (product OR delivery OR service))
SELECT n.theme, count(t.theme) AS reviews, count(t.theme) / nullif((SELECT count(*) FROM r), 0) AS share, 100.0 * avg(m.is_late::INT) AS late_pct
FROM (VALUES ('product'), ('delivery'), ('service'), ('other')) n(theme) LEFT JOIN t USING (theme)
LEFT JOIN (SELECT DISTINCT order_id, is_late FROM ({ORDERS_MASTER_SQL}) x) m USING (order_id) GROUP BY 1
"""


_LOW_SCORE_TOP_WORDS_TEMPLATE = """
WITH t AS (
  SELECT unnest(regexp_split_to_array(review_comment_message, '[\\s\\x1c-\\x1f]+')) AS token
  FROM order_reviews WHERE review_score <= 2 AND review_comment_message IS NOT NULL),
w AS (SELECT lower(token) AS word FROM t WHERE regexp_full_match(token, '\\p{L}+') AND length(token) >= 4)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS n
FROM w WHERE word NOT IN ({stop}) GROUP BY word
QUALIFY rank <= 15
"""


def low_score_top_words_sql(stop: Iterable[str]) -> str:
    """Reference SQL (DuckDB dialect) for a given stop list."""
    return _LOW_SCORE_TOP_WORDS_TEMPLATE.replace("{stop}", ", ".join("'" + w.lower() + "'" for w in sorted(set(stop))))
