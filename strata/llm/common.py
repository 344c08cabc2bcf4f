"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.warehouse import _hadoop_path
from strata.session import checkpoint_root, session_setting

# Rows of a few numbers each that may be sent whole to every executor.
BROADCAST_ROWS = 500_000
# Tables stored inside the current block of temporary_tables().
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, which cuts its lineage.

    Nothing reads the shuffle files of the write again, so Spark removes them at its end.
    """
    path = new_folder(df.sparkSession, name)
    if _MADE.get() is not None:
        _MADE.get().append(path)
    with session_setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that :func:`stored` writes inside the block when the block ends.

    Gives a function like :func:`stored` for the tables that outlive the block.
    """
    outer, made = _MADE.get(), []

    def keep(df: DataFrame, name: str) -> DataFrame:
        _MADE.set(outer)
        try:
            return stored(df, name)
        finally:
            _MADE.set(made)

    _MADE.set(made)
    try:
        yield keep
    finally:
        _MADE.set(outer)
        for path in made:
            fs, folder = _hadoop_path(spark, path)
            fs.delete(folder, True)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a stored table of narrow rows, if its row count allows one.

    Above ``max_rows`` the table is returned as it is and joins shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the results of only a few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


_STEP = 1 << 17
_TABLES: list[np.ndarray] = []  # made where needed, not sent with each task
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    factors = np.full(_STEP + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _tables() -> list[np.ndarray]:
    if not _TABLES:
        _TABLES.extend([_powers(_BASE), _powers(_INVERSE)])
    return _TABLES


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order.

    Words are cut at ASCII white space, and A-Z count as a-z. The polynomial
    hashes of all words come from one running sum over the bytes. Long texts
    are taken in pieces, so that memory stays within a few times their size.
    """
    data = text.encode().lower()
    if len(data) > _STEP:
        return _long_text_hashes(data)
    return _hashes_of(data)


def _hashes_of(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~_SPACE[codes]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _tables()
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _long_text_hashes(data: bytes) -> np.ndarray:
    """Pieces end at white space; a word longer than a piece is hashed on its own."""
    found, at = [], 0
    while at < len(data):
        end = min(at + _STEP, len(data))
        if end < len(data):
            cut = max(data.rfind(c, at, end) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
            if cut < 0:  # one word fills the piece
                stop = next((i for i in range(end, len(data)) if _SPACE[data[i]]), len(data))
                if stop - at > _STEP:
                    word = int.from_bytes(hashlib.blake2b(data[at:stop], digest_size=8).digest(), "little")
                    found.append(np.array([word], np.uint64))
                else:
                    found.append(_hashes_of(data[at:stop]))
                at = stop
                continue
            end = cut + 1
        found.append(_hashes_of(data[at:end]))
        at = end
    return np.concatenate(found)
