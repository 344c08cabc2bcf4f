"""Ranked search for words: the best documents for each item, by masks of the item's terms.

Documents that hold the same terms of an item form a group, named by a mask
with one bit per term. Groups come from bitmaps of the documents that hold each
term. No document scores more than its group's terms can give at most, so groups
are scored from the highest such maximum down, until none that is left can
reach the k best documents found. Masks are built term by term, and only as far
as they may still matter.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import stored

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
_SLICE = 1 << 22
# A group of so few documents is scored at once, though its mask may still be open.
_SMALL_GROUP = 256


def count_terms(text: bytes, vocabulary: dict[bytes, int] | None = None) -> tuple[int, Counter]:
    """The number of terms in a UTF-8 text, and how often it holds each term (of the vocabulary, if given)."""
    folded, at, total, counts = text.translate(_FOLD), 0, 0, Counter()
    while at < len(folded):
        end = folded.find(b" ", at + _SLICE)
        end = len(folded) if end < 0 else end
        terms = folded[at:end].split()
        total += len(terms)
        counts.update(terms if vocabulary is None else filter(vocabulary.__contains__, terms))
        at = end
    return total, counts


def _index(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with terms: their number, and those of the vocabulary with their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                total, counts = count_terms(text.as_py(), vocabulary)
                if total:
                    rows.append((doc, total, [vocabulary[t] for t in counts], list(counts.values())))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())))],
                    ["doc_id", "n", "terms", "tf"])

    return (documents.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<long>"))


class DocumentBlock:
    """Some documents with what each of their terms adds to a score, and a bitmap of documents per term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_terms: int):
        self.ids, self.terms, self.gains = ids, terms, gains
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, gains)
        self.holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(terms, kind="stable")]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])
        self.bitmaps: dict[int, int] = {}

    def having(self, term: int) -> int:
        """The documents that hold a term, as the bits of one number."""
        if term not in self.bitmaps:
            held = np.zeros(len(self.ids), bool)
            held[self.holders[self.first[term]:self.first[term + 1]]] = True
            self.bitmaps[term] = int.from_bytes(np.packbits(held, bitorder="little").tobytes(), "little")
        return self.bitmaps[term]

    def scores(self, group: int, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents in ``group`` for an item that repeats each term so often."""
        bits = np.frombuffer(group.to_bytes(len(self.ids) // 8 + 1, "little"), np.uint8)
        rows = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        sizes = self.starts[rows + 1] - self.starts[rows]
        own = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - own, sizes)
        return self.ids[rows], np.add.reduceat(self.gains[at] * repeats[self.terms[at]], own)

    def search(self, item: dict[int, int], k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these documents and of those already found; equal scores go to the smaller id."""
        repeats = np.zeros(len(self.most), np.int64)
        repeats[[*item]] = [*item.values()]
        terms = sorted((t for t in item if self.most[t]), key=lambda t: -self.most[t] * repeats[t])
        gain = [int(self.most[t] * repeats[t]) for t in terms]
        groups = [(-sum(gain), 0, (1 << len(self.ids)) - 1)]  # most it can score (negative), terms decided, documents
        while groups:
            most, decided, group = heapq.heappop(groups)
            if -most < (scores[-1] if len(scores) == k else 1):
                break
            if decided == len(terms) or group.bit_count() <= _SMALL_GROUP:
                new_ids, new_scores = self.scores(group, repeats)
                ids, scores = np.append(ids, new_ids[new_scores > 0]), np.append(scores, new_scores[new_scores > 0])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                continue
            having = self.having(terms[decided])
            for part, bound in ((group & having, most), (group & ~having, most + gain[decided])):
                if part:
                    heapq.heappush(groups, (bound, decided + 1, part))
        return ids, scores


def _search(index: DataFrame, items: Sequence[dict[int, int]], n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each item."""
    documents, words = index.agg(F.count("*"), F.sum("n")).first()
    having = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * having.get(t, 0) + 1)))
                        for t in range(n_terms)], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        found = [none] * len(items)
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column("terms").value_lengths().to_numpy()
            terms, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "tf"))
            length = 25 + 75 * batch.column("n").to_numpy() * documents // words
            gains = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, sizes)))
            block = DocumentBlock(batch.column("doc_id").to_numpy(), sizes, terms, gains, n_terms)
            found = [block.search(item, k, *best) for item, best in zip(items, found)]
        number = np.repeat(np.arange(len(items) + 1), [len(ids) for ids, _ in [*found, none]])
        ids, scores = (np.concatenate(column) for column in zip(*found, none))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return index.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 5_000_000) -> DataFrame:
    """The ``k`` documents that answer each item's text best, by a BM25 score in whole numbers.

    ``documents`` has doc_id and text, ``items`` has item_id and text. Returns
    item_id, rank (from 1), doc_id and score; equal scores go to the smaller
    doc_id, and an item for which fewer documents score above 0 has fewer rows.
    Null and empty texts hold no terms: such documents are not counted, and
    such items get no rows. A term that an item repeats counts as often.
    Documents that repeat a doc_id are ranked each; items that repeat an item_id
    with the same text are one, with another text each has its own ranking.
    The items are sent to the tasks in blocks of about ``block_chars``
    characters, each of which reads the documents once.
    """
    asked = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    result = None
    for b in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        texts = [count_terms(r.text.encode())[1] for r in rows]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
        index = stored(_index(documents, vocabulary), "terms")
        found = _search(index, [{vocabulary[t]: n for t, n in text.items()} for text in texts], len(vocabulary), k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        names = documents.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                                       f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        result = part if result is None else result.union(part)
    return result
