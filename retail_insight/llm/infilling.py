"""Rearrange texts for fill-in-the-middle training: the model sees what comes before and after, then the middle.

A text is a run of units (lines, by default).  ``regexp_count`` counts them, a hash of the document's id picks two
cuts between them, and one pattern made for the row, ``(unit{a})(unit{b-a})(rest)``, captures the three parts in a
single match.  The counted groups are possessive, so a match never goes back and needs no stack however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import quoted

#: One line with its line break, or the last line without one; it never matches the empty text.
LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """The ``number``-th whole number below 2**32 (from 0) drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def infill(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", unit: str = LINE, seed: int = 7,
           percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``row`` (the given columns) and ``found``: ``text`` (null as empty), ``n`` units, ``form``, ``prefix``, ``middle``, ``suffix``, ``output``.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of these with the suffix in front:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    * ``plain``: the text as it is, with null parts; also if it is empty or already holds a marker

    The parts join up to the text again, see ``restored``.  A text is cut at the same places in every run, because the
    draws depend on ``seed`` and the id alone; rows that repeat an id and a text get the same answer, and a null id counts
    as an empty one.  ``unit`` must cover every text from end to end without empty matches.  Both results are structs, so no
    column name can clash; an empty table gives an empty one.
    """
    given = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"),
                        F.coalesce(F.col(quoted(doc_id)).cast("string"), F.lit("")).alias("id"),
                        F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    draw = [_draw(F.col("id"), seed, k) for k in range(4)]
    plain = (F.col("text") == "") | F.col("text").rlike(MARKERS) | (draw[2] % 100 >= percent)
    counted = given.select("row", "id", "text", F.regexp_count("text", F.lit(unit)).cast("long").alias("n"),
                           F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))

    cuts = [draw[k] % (F.col("n") + 1) for k in range(2)]
    first, second = F.least(*cuts), F.greatest(*cuts)
    group = lambda count: F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), group(first), group(second - first), F.lit(r"(.*+)\z"))
    # a text that is rearranged holds no marker, so a marker is a safe border between the captured groups
    parts = F.split(F.regexp_replace("text", pattern, F.lit(f"$1{MIDDLE}$2{MIDDLE}$3")), MIDDLE)
    cut = counted.select("row", "text", "n", "form", F.when(F.col("form") != "plain", parts).alias("parts"))

    prefix, middle, suffix = (F.get("parts", F.lit(k)) for k in range(3))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    return cut.select("row", F.struct("text", "n", "form", prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"),
                                      output.alias("output")).alias("found"))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``infill`` made an output."""
    part = lambda k: F.get(F.split(output, MARKERS), F.lit(k))  # part 0 is the empty text before the first marker
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged by lines: its form, the sizes of its parts, and digests of the output and of the text rebuilt from it."""
    made = infill(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return made.select("row.doc_id", "found.n", "found.form", F.length("found.prefix").cast("long").alias("prefix_chars"),
                       F.length("found.middle").cast("long").alias("middle_chars"), digest(F.col("found.output")).alias("output_sha256"),
                       digest(restored(F.col("found.output"), F.col("found.form"))).alias("restored_sha256"))
