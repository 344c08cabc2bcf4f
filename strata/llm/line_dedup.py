"""Near-duplicate lines, removed by an exact set-similarity join in DataFrame operations.

Lines are sets of words. The words of each set are ordered from rare to
frequent; two sets as similar as asked then share a word among the first few of
each (prefix filter). Of the lines that meet by such a word, those go on that are
of fitting length (length filter), whose remaining words could suffice
(positional filter), and whose parity bits differ in few enough places: each
word in only one of two sets flips one bit. Only the lines that are left are
read again and compared in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import BROADCAST_ROWS, small_side, stored, temporary_tables

# Word counts are kept in a table of this size; words that share a field share a count.
# With fewer fields, words of a few lines look as frequent as those of thousands.
_FIELDS = 1 << 18
_SPACES = "[ \\t\\r\\x0b\\x0c]+"
# Two similar sets of n words or more share one of the first n - ceil(4n/5) + 1.
_PREFIX = "cast(n - ceil(4 * n / 5D) + 1 as int)"
# Sets meet in the size band of the smaller one, so each also lies in the band of the smallest set similar to it.
_OWN, _LOWER = [f"cast(floor(ln({size}) / ln(1.6D)) as int)" for size in ("n", "ceil(4 * n / 5D)")]
# Of the smaller set, the first n - ceil(8n/9) + 1 will do; places ("at") count from 0.
_EARLY = f"band = {_OWN} and 9 * at <= n"
_PLACE = ["doc_id", "line_no"]
_OTHER = {"doc_id": "doc_2", "line_no": "line_2", "n": "n_2", "even": "even_2", "odd": "odd_2"}
# Sets of n and n_2 words that are similar differ in at most a ninth of n + n_2 words.
_CLOSE = """5 * n_2 >= 4 * n and 5 * n >= 4 * n_2
            and 9 * (bit_count(even ^ even_2) + bit_count(odd ^ odd_2)) <= n + n_2"""


def _lines(documents: DataFrame) -> DataFrame:
    """All columns but text, and line_no (from 0) and line."""
    others = [c for c in documents.columns if c != "text"]
    return documents.where("text is not null").select(*others, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _with_words(lines: DataFrame, min_words: int) -> DataFrame:
    """Place and hashed distinct words of every line of enough different words."""
    words = F.array_remove(F.split(F.lower("line"), _SPACES), "")
    return (lines.select(*_PLACE, F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))).alias("words"))
            .where(F.size("words") >= min_words))


def word_counts(documents: DataFrame) -> np.ndarray:
    """How often the words of each field occur in all texts."""
    words = documents.select(F.explode(F.split(F.lower("text"), "[ \\t\\r\\n\\x0b\\x0c]+")).alias("word")).where("word <> ''")
    found = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(_FIELDS)).cast("int").alias("field")).count().toArrow()
    counts = np.zeros(_FIELDS, np.int64)
    counts[found["field"].to_numpy()] = found["count"].to_numpy()
    return counts


def _rare_first(counts: np.ndarray) -> Column:
    """The words of a line as numbers that run from rare to frequent, by the counts of their fields."""
    # One byte for each field: the number of binary digits of its count.
    levels = F.lit(bytearray(np.frexp(counts)[1].astype(np.uint8)))

    def level(word: Column) -> Column:
        return F.ascii(F.substring(levels, (F.pmod(word, F.lit(_FIELDS)) + 1).cast("int"), F.lit(1)).cast("string"))

    # Rarity in the high bits, the word's hash below.
    return F.sort_array(F.transform("words", lambda w: F.shiftleft(level(w).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(w, 7))))


def _parity(words: str) -> list[Column]:
    """128 bits of a set in two numbers; each word flips one of them."""
    def bits(name: str, chosen: str) -> Column:
        return F.expr(f"aggregate({words}, 0L, (a, w) -> a ^ shiftleft({chosen}, cast(shiftright(w, 1) & 63 as int)))").alias(name)
    return [bits("even", "1L - (w & 1L)"), bits("odd", "w & 1L")]


def _least_common(x: str, y: str) -> Column:
    """Words that sets of x and y words share at a Jaccard similarity of 4/5 or more."""
    return F.ceil(4 * (F.col(x) + F.col(y)) / 9)


def repeated_lines(documents: DataFrame, min_words: int = 3) -> DataFrame:
    """doc_id and line_no of every line that is similar to an earlier one.

    Lines are similar if the Jaccard similarity of their sets of words, in any
    letter case, is at least 0.8. Earlier means a smaller doc_id, or the same
    document further up. Lines of fewer than ``min_words`` distinct words are
    never reported.
    """
    place = F.struct(*_PLACE)
    same = ["same", "least"]
    documents = documents.select("doc_id", "text")
    rare_first = _rare_first(word_counts(documents))
    known = stored(
        _with_words(_lines(documents), min_words).select(*_PLACE, rare_first.alias("s"), F.size("words").alias("n"))
        .select(*_PLACE, "n", F.xxhash64("s").alias("same"), F.col("s")[0].alias("least"), *_parity("s"),
                F.transform(F.slice("s", F.lit(1), F.expr(_PREFIX)), lambda w: F.hash(w)).alias("prefix")), "lines")
    # Equal sets: only the first line of each can stay.
    first = stored(known.groupBy(*same).agg(F.min(F.struct(*_PLACE, "n", "even", "odd", "prefix")).alias("f"))
                   .select("f.*"), "first-lines")
    by_word = (first.select(*_PLACE, "n", "even", "odd", F.explode(F.expr(f"array_distinct(array({_OWN}, {_LOWER}))")).alias("band"), "prefix")
               .select("*", F.posexplode("prefix").alias("at", "w"))
               .select(*_PLACE, "n", "even", "odd", "at", F.expr(_EARLY).alias("early"), F.xxhash64("w", "band").alias("word")))
    shared = stored(by_word.groupBy("word").agg(F.count("*").alias("lines"), F.bool_or("early").alias("early"))
                    .where("lines > 1 and early").select("word"), "shared")
    met = stored(by_word.join(small_side(shared), "word", "left_semi"), "met")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        """The later lines of those pairs that are similar."""
        pairs = stored(pairs.select(*_PLACE, "doc_2", "line_2").distinct(), name)
        wanted = stored(pairs.select(*_PLACE).union(pairs.select("doc_2", "line_2"))
                        .groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted")), name + "-lines")
        full = stored(_with_words(_lines(documents.join(small_side(wanted, BROADCAST_ROWS // 5), "doc_id"))
                                  .where(F.array_contains("wanted", F.col("line_no"))), min_words), name + "-words")
        other = full.select(F.col("doc_id").alias("doc_2"), F.col("line_no").alias("line_2"), F.col("words").alias("words_2"))
        common = F.size(F.array_intersect("words", "words_2"))
        return (pairs.join(full, _PLACE).join(other, ["doc_2", "line_2"])
                .where(5 * common >= 4 * (F.size("words") + F.size("words_2") - common)).select(*_PLACE).distinct())

    # Most members of a group of copies are settled by its first line alone.
    band = F.floor(F.log("n") / 0.2)
    leader = met.groupBy("word", band.alias("band")).agg(F.min(F.struct(*_PLACE, "n", "even", "odd")).alias("l"))
    near = (met.withColumn("band", band)
            .join(leader.select("word", "band", *[F.col("l")[a].alias(b) for a, b in _OTHER.items()]), ["word", "band"])
            .where(F.struct("doc_2", "line_2") < place).where(_CLOSE))
    settled = stored(similar(near, "near"), "settled")

    # The others are compared with all earlier lines that pass the filters.
    earlier = met.select("word", F.col("at").alias("at_2"), F.col("early").alias("early_2"), *[F.col(a).alias(b) for a, b in _OTHER.items()])
    rest = (met.join(small_side(settled), _PLACE, "left_anti").join(earlier, "word")
            .where(F.struct("doc_2", "line_2") < place).where(_CLOSE)
            .where("(n <= n_2 and early) or (n_2 <= n and early_2)")
            .where(1 + F.least(F.expr("n - at - 1"), F.expr("n_2 - at_2 - 1")) >= _least_common("n", "n_2")))
    kept = first.select(*_PLACE).join(settled.union(similar(rest, "rest")), _PLACE, "left_anti")
    return known.select(*_PLACE).join(kept, _PLACE, "left_anti")


def remove_repeated_lines(documents: DataFrame, min_words: int = 3) -> DataFrame:
    """Documents without the lines that are similar to earlier ones.

    Returns all columns of ``documents`` with the shortened ``text``, and
    n_lines_removed, which replaces a column of that name. Blank lines, very short lines and null texts stay as they
    are. doc_id must be unique; rows that repeat one lose the same lines.
    """
    with temporary_tables(documents.sparkSession) as keep:
        removed = keep(repeated_lines(documents.select("doc_id", "text"), min_words)
                       .groupBy("doc_id").agg(F.collect_set("line_no").alias("lines")), "removed")
    others = [c for c in documents.columns if c not in ("text", "n_lines_removed")]
    packed = documents.select("doc_id", "text", F.struct(*others).alias("others"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("lines", i)), "\n")
    return (packed.join(small_side(removed, 100_000), "doc_id", "left")
            .select("others", F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines_removed"))
            .select("others.*", "text", "n_lines_removed"))
