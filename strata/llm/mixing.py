"""Mixing sources to target weights, by systematic sampling of whole documents.

Laid end to end, the documents of a source each cover as much of a line as
copies of them are expected. The line starts at one random offset per source,
and a document is taken once for every whole number that its stretch crosses.
Documents lie there by size, so the words taken differ from the target by about
one document at most. Very long ones would make that much: a whole number of
copies is expected of them, and equally many of all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import stored

# Documents of one source and size are numbered in so many shares, so that none meets in one task.
_SHARES = 1000
# A document is long if it has more than so many times the words of its source's average one.
_LONG = 3


def number_of_words(text: Column) -> Column:
    """Words between ASCII white space; null counts as empty."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to ``sizes``, which has one row (source, source_size and others) per source.

    Sources take their ``weights`` in order of name, over and over, and divide
    ``share`` times all words by weight. None gets more than ``most`` times its
    own size; what is above goes to the others by weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights)
    weighed = sizes.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"),
                           (most * F.col("source_size")).alias("limit"))
    # Sources reach their limits in the order of limit / weight.
    level = F.col("limit") / F.col("weight")
    reached = Window.orderBy(level, "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = share * F.sum("source_size").over(everything)
    others = F.sum("weight").over(everything) - F.sum("weight").over(reached)
    full = weighed.withColumn("total", total).withColumn(
        "full", F.sum("limit").over(reached) + level * others <= F.col("total"))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.select(*sizes.columns, F.when(F.col("full"), F.col("limit"))
                       .otherwise(left * F.col("weight") / open_weight).cast("double").alias("target"))


def copies_to_take(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target (words that the mix
    should take from the document's source) and copies, from 0 to ``most``
    rounded up. The same documents and ``seed`` give the same result. A null
    source is a source of its own, the last one. Null and empty texts have size
    0. Rows that repeat a doc_id count and are sampled each.
    """
    # One text for each source, null included, in the order of the names.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(">"))
    sized = stored(documents.select(F.col("doc_id").cast("long"), source.alias("source"),
                                    number_of_words(F.col("text")).alias("size")), "sizes")
    dealt = sized.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)))
    shares = dealt.groupBy("source", "size", "share").agg(F.count("*").alias("n"))
    sizes = shares.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                          F.sum("n").alias("documents"))

    # Long documents are taken a whole number of times; the others make up for what that adds or leaves.
    is_long = F.col("size") * F.col("documents") > _LONG * F.col("source_size")
    long_words = F.sum(F.when(is_long, F.col("size") * F.col("n")).otherwise(0)).over(Window.partitionBy("source"))
    average = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rest = (F.col("target") - F.round(average) * long_words) / F.nullif(F.col("source_size") - long_words, F.lit(0))
    rate = F.when(is_long, F.round(average)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(float(most)), rest)))

    def number_before(*group: str, order: str) -> Column:
        window = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    # A document's place: after smaller ones, then after earlier shares of its size, then within its share.
    plan = (sizes.join(source_targets(sources, weights, share, most), "source")
            .select("source", "size", "source_size", "target", F.coalesce(rate, F.lit(0.0)).alias("rate"),
                    number_before("source", order="size").alias("smaller")))
    firsts = (shares.withColumn("earlier", number_before("source", "size", order="share")).join(plan, ["source", "size"])
              .select("source", "size", "share", "source_size", "target", "rate",
                      (F.col("smaller") + F.col("earlier")).alias("first")))
    within = Window.partitionBy("source", "size", "share").orderBy("doc_id")
    place = F.col("first") + F.col("number")
    # Few binary digits keep the sums exact.
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) + 0.5) / 1024
    crossed = F.floor(F.col("rate") * place + offset) - F.floor(F.col("rate") * (place - 1) + offset)
    return (dealt.withColumn("number", F.row_number().over(within)).join(firsts, ["source", "size", "share"])
            .select("doc_id", "size", "source_size", "target", crossed.alias("copies")))


def mixed_documents(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``copies`` (doc_id, copies) says. doc_id must be unique."""
    taken = copies.where("copies > 0").select("doc_id", F.col("copies").cast("int").alias("_times"))
    return (documents.join(taken, "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*documents.columns))
