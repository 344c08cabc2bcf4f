"""Near-duplicate documents: an exact Jaccard join on word shingles with PartEnum signatures.

Two sets as similar as asked differ in at most k elements. So if the domain of
shingles is cut into parts, all but k parts hold the same elements in both
sets. Each part's content is hashed into a signature, and any k + 1 signatures
of a set, taken in one fixed order, include one that the other set has too.
The order puts rare content first, so that passages shared by many different
documents hardly ever bring two of them together. Sizes are dealt into bands,
because k and the number of parts follow the size.

Groups of copies are never expanded into all their pairs: members are compared
with one member of each group first, and later only across what is still apart.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import in_slices, mix, small_side, stored, temporary_tables, word_hashes
from strata.llm.components import connected_components

WORDS = 5
# Jaccard similarity of at least 4/5, kept in whole numbers.
# Parts of single shingles up to this size, since few parts could all be hit.
_SINGLE = 32
_BOUNDS = [1]
while _BOUNDS[-1] < 1 << 40:
    _BOUNDS.append(3 * _BOUNDS[-1])
_SKETCH_BITS = 18
# Words of 64 bits that tell for groups of shingles whether a set holds an odd number of them.
_PARITY_WORDS = 8
_PLACE = [np.uint64(c) for c in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                                 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; a shorter text is one shingle."""
    words = word_hashes(text)
    n = len(words)
    if n == 0:
        return words
    size = min(n, WORDS)
    total = np.zeros(n - size + 1, np.uint64)
    for j in range(size):
        total += words[j:n - size + 1 + j] * _PLACE[j]
    return np.unique(mix(total + np.uint64(size)))


def most_differences(size: int) -> int:
    """Elements by which a set of ``size`` can differ from a similar set of any size."""
    return (size + 5 * size // 4) // 9


def bands(size: int) -> list[int]:
    """The size bands in which a set meets all sets similar to it."""
    band = bisect_right(_BOUNDS, size) - 1
    return [band, band - 1] if band and 5 * (_BOUNDS[band] - 1) >= 4 * size else [band]


def signatures(elements: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Hashes of the parts by which similar sets find each other.

    ``rarity`` holds a small number for each value of an element's low bits,
    the higher the more documents share such elements.
    """
    if not len(elements):
        return elements
    found, keep = [], most_differences(len(elements)) + 1
    rare = rarity[elements & np.uint64(len(rarity) - 1)]
    for band in bands(len(elements)):
        if _BOUNDS[band] <= _SINGLE:
            tokens, level = elements, rare
        else:
            parts = most_differences(5 * _BOUNDS[band + 1] // 4) + 13
            part = (mix(elements) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            order = np.argsort(part)
            starts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(1 << 63)))
            tokens = np.add.reduceat(mix(elements[order] + np.uint64(1)), starts)
            level = np.minimum.reduceat(rare[order], starts)
        key = mix(tokens + np.uint64(band + 1)) >> np.uint64(6) | level << np.uint64(58)
        found.append(np.sort(key)[:keep])
    return np.concatenate(found)


def parities(elements: np.ndarray) -> np.ndarray:
    """One bit per group of elements: whether the set holds an odd number of them.

    The bits in which two sets differ are never more than the elements by which they differ.
    """
    bits = 64 * _PARITY_WORDS
    counts = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _whole_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def shingle_rarity(documents: DataFrame) -> np.ndarray:
    """How widely shingles are shared, by their low bits, over all documents.

    Counts fall into 2**18 fields whatever the size of the corpus, so the
    result is a table of fixed size; it holds whole powers of two.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(1 << _SKETCH_BITS, np.int64), [], 0
        for batch in batches:
            for text in batch.column("text"):
                waiting.append(shingles(text.as_py()) & np.uint64((1 << _SKETCH_BITS) - 1))
                held += len(waiting[-1])
                if held > 1 << 21:
                    total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(total))
                    waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["field", "n"])

    counts = (_whole_texts(documents).mapInArrow(count, "field int, n long")
              .groupBy("field").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(1 << _SKETCH_BITS, np.uint64)
    table[counts["field"]] = np.log2(counts["n"].astype(float) + 1).astype(np.uint64)
    return table


def _documents_with_signatures(documents: DataFrame, rarity: np.ndarray) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, low, high, keys, odd = [], [], [], [], []
            for text in batch.column("text"):
                elements = shingles(text.as_py())
                sizes.append(len(elements))
                low.append(elements.sum(dtype=np.uint64))
                high.append(mix(elements + np.uint64(7)).sum(dtype=np.uint64))
                keys.append(signatures(elements, rarity))
                odd.append(parities(elements))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64))),
                 pa.array(odd, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "low", "high", "keys", "odd"])

    return _whole_texts(documents).mapInArrow(
        sign, "doc_id long, n_shingles long, low long, high long, keys array<long>, odd array<long>")


def _sets(documents: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(t.as_py()).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "elements"])
    return _whole_texts(documents).mapInArrow(cut, "doc_id long, elements array<long>")


def _close(x: str, y: str) -> str:
    """Whether sizes and parities, in columns with these endings, allow two sets to be similar."""
    differing = " + ".join(f"bit_count(odd{x}[{i}] ^ odd{y}[{i}])" for i in range(_PARITY_WORDS))
    # Similar sets of n and m elements differ in at most (n + m) / 9.
    return f"5 * n{x} >= 4 * n{y} and 5 * n{y} >= 4 * n{x} and 9 * ({differing}) <= n{x} + n{y}"


def _links(pairs: DataFrame, texts: DataFrame, known: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose Jaccard similarity is at least 4/5.

    Sizes and parities in ``known`` rule most of the others out, so that only few texts are cut into shingles again.
    """
    small = small_side(known)
    for name in ("a", "b"):
        pairs = pairs.join(small.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("odd").alias(f"odd_{name}")), name)
    pairs = stored(pairs.where(_close("_a", "_b")).select("a", "b"), "close")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    sets = stored(_sets(texts.join(small_side(wanted), "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where((5 * F.size("x") >= 4 * F.size("y")) & (5 * F.size("y") >= 4 * F.size("x")))
            .where(100 * common >= 80 * (F.size("x") + F.size("y") - common)).select("a", "b"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Groups of documents linked by similar sets of five-word shingles.

    Two documents are linked if their sets' Jaccard similarity is at least
    0.8. Returns for each row doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id reachable over links. Null texts and
    texts without words have an empty set and stay alone, as does a lone
    document; a text of one to four words is a single shingle. Rows that
    repeat a doc_id come back as often, with one component_id.
    """
    with temporary_tables(documents.sparkSession) as keep:
        return keep(_groups(documents.select("doc_id", "text")), "groups")


def _groups(texts: DataFrame) -> DataFrame:
    signed = stored(_documents_with_signatures(texts, shingle_rarity(texts)), "signatures")

    # Equal sets: one document stands for all of them from here on.
    same = ["n_shingles", "low", "high"]
    first = (signed.where("n_shingles > 0").groupBy(*same)
             .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    copies = stored(signed.select("doc_id", *same).join(first, same).where("doc_id <> first")
                    .select("doc_id", "first"), "copies")

    by_key = Window.partitionBy("key").orderBy("doc_id")
    shared = (signed.select("doc_id", "keys").join(small_side(copies), "doc_id", "left_anti")
              .select("doc_id", F.explode("keys").alias("key"))
              .withColumns({"before": F.lag("doc_id").over(by_key), "after": F.lead("doc_id").over(by_key)})
              .where("before is not null or after is not null").select("key", "doc_id"))
    members = stored(shared, "members")
    known = stored(signed.select("doc_id", F.col("n_shingles").alias("n"), "odd").dropDuplicates(["doc_id"]), "parities")

    # First compare with one member of each group, twice with another choice of it.
    links = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    labelled = members.withColumn("label", F.col("doc_id"))
    for turn in range(2):
        choice = F.struct(F.xxhash64("label", F.lit(turn)), "label", "doc_id")
        centre = labelled.groupBy("key").agg(F.min(choice).alias("c"), F.min("label").alias("least"),
                                             F.max("label").alias("most")).where("least <> most")
        pairs = (labelled.join(centre, "key").where("label <> c.label")
                 .select(F.least("doc_id", "c.doc_id").alias("a"), F.greatest("doc_id", "c.doc_id").alias("b")).distinct())
        links = stored(links.union(_links(pairs, texts, known)), "links")
        labels = stored(connected_components(links), "labels")
        labelled = _labelled(members, labels)

    # Then compare across whatever is still apart within a group.
    apart = (labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"))
             .where("least <> most").select("key"))
    rest = stored(labelled.join(apart, "key").join(known, "doc_id"), "apart")
    other = rest.select("key", *[F.col(c).alias(f"{c}_2") for c in ("doc_id", "label", "n", "odd")])
    pairs = (rest.join(other, "key").where("doc_id < doc_id_2 and label <> label_2").where(_close("", "_2"))
             .select(F.col("doc_id").alias("a"), F.col("doc_id_2").alias("b")).distinct())
    found = stored(_links(pairs, texts, known), "links")
    if not found.isEmpty():
        labels = stored(connected_components(links.union(found)), "labels")
    return (signed.select("doc_id", "n_shingles")
            .join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    return (members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("key", "doc_id", F.coalesce("component", "doc_id").alias("label")))
