"""Benchmark decontamination: finds benchmark items in documents, up to a few edits.

By the q-gram lemma, a stretch of text within e edits of an item of m
characters shares at least m - q + 1 - q * e of its q-grams, all on diagonals
(text position minus item position) at most e apart. Shared q-grams are counted
in overlapping bands of diagonals, and only bands that reach that number are
aligned.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import mix

Q = 10
EDIT_SHARE = 0.06
_FILTER_BITS = 20
_START = 1 << 24
_SLICE = 1 << 22
# A-Z become a-z, and every white space character a space.
_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, _FOLD[np.minimum(codes, 127)], codes)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position on."""
    base = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        one = codes.astype(np.uint64) + np.uint64(1)
        two = one[:-1] + one[1:] * base
        four = two[:-2] + two[2:] * base ** np.uint64(2)
        eight = four[:-4] + four[4:] * base ** np.uint64(4)
        return mix(eight[:-2] + two[8:] * base ** np.uint64(8))


class ItemIndex:
    """Positions of all q-grams of a block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int, str]]):
        items = [(i, codes) for i, text in items if len(codes := _codes(text)) >= Q]
        self.ids = [i for i, _ in items]
        self.codes = [codes for _, codes in items]
        lengths = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.minimum((lengths * EDIT_SHARE).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - Q * self.edits
        grams = np.concatenate([_grams(c) for c in self.codes] or [np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.item = np.repeat(np.arange(len(items)), lengths - Q + 1)[order]
        self.at = np.concatenate([np.arange(n) for n in lengths - Q + 1] or [np.zeros(0, np.int64)])[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[grams & np.uint64(len(self.maybe) - 1)] = True

    def bands(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (item, first diagonal) of bands that share enough q-grams with the item."""
        grams = _grams(codes)
        places = np.flatnonzero(self.maybe[grams & np.uint64(len(self.maybe) - 1)])
        first = np.searchsorted(self.grams, grams[places])
        number = np.searchsorted(self.grams, grams[places], "right") - first
        if not number.any():
            return
        hit = np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())
        item, width = self.item[hit], self.edits[self.item[hit]] + 1
        band = (np.repeat(places, number) - self.at[hit]) // width
        # Band b covers 2 * width diagonals from b * width on, so each diagonal lies in two.
        both = np.concatenate([item << 40 | band + _START, item << 40 | band - 1 + _START])
        key, shared = np.unique(both, return_counts=True)
        enough = shared >= self.least[key >> 40]
        for k in key[enough]:
            i = int(k >> 40)
            yield i, int((k & (1 << 40) - 1) - _START) * int(self.edits[i] + 1)


def banded_alignment(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """(edits, start, end) of the best place for the whole ``item`` on diagonals first .. first + width - 1."""
    lanes = np.arange(width)
    # Each cell holds edits * _START + the lane where its path began.
    best = lanes.copy()
    around = np.full(len(item) + width, np.uint32(0xFFFFFFFF))
    low, high = max(first, 0), min(first + len(around), len(text))
    around[low - first:high - first] = text[low:high]
    for i, letter in enumerate(item):
        step = best + _START * (around[i:i + width] != letter)
        step[:-1] = np.minimum(step[:-1], best[1:] + _START)
        best = np.minimum.accumulate(step - lanes * _START) + lanes * _START
    lane = int(best.argmin())
    start, end = first + int(best[lane]) % _START, first + lane + len(item)
    return int(best[lane]) // _START, max(start, 0), min(end, len(text))


def _matches(index: ItemIndex, text: str) -> list[tuple[int, int, int, int]]:
    """(item id, start, end, edits) of each item found; texts are taken in overlapping slices."""
    overlap = 2 * max((len(c) for c in index.codes), default=0) + Q
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for base in range(0, max(len(text), 1), _SLICE):
        codes = _codes(text[base:base + _SLICE + overlap])
        if len(codes) < Q:
            continue
        for item, first in index.bands(codes):
            most = int(index.edits[item])
            edits, start, end = banded_alignment(index.codes[item], codes, first, 2 * most + 2)
            if edits <= most:
                place = (item, base + end)
                found[place] = min(found.get(place, (edits, base + start)), (edits, base + start))
    places = sorted((i, edits, start, end) for (i, end), (edits, start) in found.items())
    return [(index.ids[i], start, end, edits) for i, group in groupby(places, key=itemgetter(0))
            for edits, start, end in _apart([p[1:] for p in group])]


def _apart(places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those (edits, start, end) that overlap no better one; the best come first."""
    kept: list[tuple[int, int, int]] = []
    for edits, start, end in places:
        at = bisect(kept, start, key=itemgetter(1))
        if (at == 0 or kept[at - 1][2] <= start) and (at == len(kept) or end <= kept[at][1]):
            kept.insert(at, (edits, start, end))
    return kept


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, block_chars: int = 20_000_000) -> DataFrame:
    """Every place where a document holds a benchmark item, give or take 6 % edits.

    Upper and lower case of A-Z and kinds of white space count as equal. Returns
    doc_id, item_id, start and end (code points, end exclusive) and edits. Of
    places of one item that overlap, that with the fewest edits counts. Repeated rows
    of ``documents`` are searched each for itself. Null texts hold nothing, and items of fewer than ten characters are not looked
    for. The items are sent to the tasks in blocks of about ``block_chars``
    characters, each of which reads the documents once.
    """
    items = benchmark.where(F.length("text") >= Q).select(F.col("item_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    texts = documents.where("text is not null").select(F.col("doc_id").cast("long"), "text")

    def finder(block: list[tuple[int, str]]):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block)
            for batch in batches:
                rows = [(doc, *match) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                        for match in _matches(index, text.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["doc_id", "item_id", "start", "end", "edits"])
        return find

    result = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        part = texts.mapInArrow(finder([tuple(r) for r in rows]),
                                "doc_id long, item_id long, start long, end long, edits long")
        result = part if result is None else result.union(part)
    return result
