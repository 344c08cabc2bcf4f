"""Best-fit packing of tokenized documents into sequences of a fixed length.

Best-fit decreasing looks only at lengths, and there are no more different
lengths than tokens in a sequence. So the packing is planned from the number of
pieces of each length, for whole runs of equal sequences at once; a segment
tree over the remaining capacities finds the tightest open sequence. The plan
is the one that placing piece by piece would give, and it stays small however
many documents there are. Spark ranks the pieces of each length and looks their
places up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import AddedToken, Tokenizer

from strata.llm.common import in_slices, stored

# How a byte-level vocabulary of this kind cuts a text before it merges bytes.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_KNOWN_WORDS = 100_000
_SLICE = 1 << 20


def byte_pair_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer; tiktoken gives the same ids, several times faster."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if letters.keys() >= {*token}}
    return tiktoken.Encoding("file", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})


def added_tokens(tokenizer: Tokenizer) -> tuple[re.Pattern, list[int]]:
    """A pattern of the tokens that a tokenizer adds to its vocabulary, and the id for each group."""
    added = sorted(tokenizer.get_added_tokens_decoder().items(), key=lambda t: -len(t[1].content))

    def pattern(token: AddedToken) -> str:
        word = rf"(?<!\w)({re.escape(token.content)})(?!\w)" if token.single_word else f"({re.escape(token.content)})"
        return r"\s*" * token.lstrip + word + r"\s*" * token.rstrip

    return re.compile("|".join(pattern(t) for _, t in added) or r"(?!)"), [i for i, _ in added]


class WordCache:
    """Encodes texts word by word and remembers the ids of each word.

    A space before a letter or sign always begins a new word for the
    tokenizer, so the words of such a text can be encoded apart. Added tokens
    such as an end-of-text mark part a text and have one id each.
    """

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.encoder, self.known = byte_pair_encoder(tokenizer), {}
        self.added, self.added_ids = added_tokens(tokenizer)

    def _plain(self, text: str) -> bytes:
        return np.array(self.encoder.encode_ordinary(text), "<u4").tobytes()

    def _slice(self, text: str) -> bytes:
        if re.search(r" \s", text):
            return self._plain(text)
        first, *words = text.split(" ")
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        for word in {*words}:
            if word not in self.known:
                self.known[word] = self._plain(" " + word)
        return self._plain(first) + b"".join([self.known[w] for w in words])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        found, at = [], 0
        for token in self.added.finditer(text):
            found += [self._between(text[at:token.start()]), np.array([self.added_ids[token.lastindex - 1]], "<u4").tobytes()]
            at = token.end()
        return b"".join([*found, self._between(text[at:])])

    def _between(self, text: str) -> bytes:
        found, at = [], 0
        while len(text) - at > _SLICE and (cut := re.compile(r" (?=\S)").search(text, at + _SLICE)):
            found.append(self._slice(text[at:cut.start()]))
            at = cut.start()
        return b"".join([*found, self._slice(text[at:])])


def tokenize_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of whole documents, cut into pieces of at most ``capacity``.

    ``tokenizer_file`` is a byte-level BPE tokenizer that every executor can
    open. ``end_id`` closes each document. Only longer documents are cut, with
    the short piece first. Returns doc_id, piece (from 0), start (ids before
    it), length and ``ids``, little-endian unsigned 32-bit numbers. A null or
    empty text is the closing id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCache(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_slices(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py()) + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc, piece, a, b - a, ids[4 * a:4 * b]))
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)

    return (documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


_NAMES = ["doc_id", "piece", "start", "length", "ids"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


class _Capacities:
    """Segment tree that finds the least remaining capacity in use from a given one up."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.width)

    def set(self, room: int, used: bool) -> None:
        node = room + self.width
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self.width
        while not self.used[node]:
            while node & 1:  # a right child: go on above
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last one of its row
                return None
        while node < self.width:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.width


def best_fit_plan(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places of ``counts[length]`` pieces of each length by best-fit decreasing.

    Each row (length, rank, sequence, offset, each) holds for the pieces of
    that length from ``rank`` on, up to the next row: ``each`` of them follow
    one another in a sequence from ``offset``, then the next sequence begins.
    """
    plan, sequences = [], 0
    rooms: dict[int, list[tuple[int, int]]] = {}  # remaining capacity: runs of (first sequence, number)
    tree = _Capacities(capacity)

    def leave(room: int, first: int, number: int) -> None:
        if number and room:
            rooms.setdefault(room, []).append((first, number))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            else:
                first, number = rooms[room].pop()
                tree.set(room, bool(rooms[room]))
            each = room // length
            full, some = min(number, left // each), 0
            if full < number:
                some = min(left - full * each, each)
            plan.append((length, rank, first, capacity - room, each))
            leave(room - each * length, first, full)
            if some:
                leave(room - some * length, first + full, 1)
            leave(room, first + full + bool(some), number - full - bool(some))
            rank += full * each + some
            left -= full * each + some
    return plan


def pack(pieces: DataFrame, capacity: int, rows_per_task: int = 1_000_000) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any others).

    Sequences hold at most ``capacity`` tokens without gaps. Pieces with equal
    doc_id and piece are placed each. An empty table gives an empty result.
    ``pieces`` is read more than once, so pass a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(best_fit_plan(counts, capacity), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shares = 1 + sum(counts.values()) // rows_per_task

    # Ranks within a length, counted in shares so that no length meets in one task.
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "share").count()
              .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "share"])
              .withColumn("rank", F.col("rank") + F.col("first")).select(*pieces.columns, "rank"))

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = np.int64(1) << 48
        keys = plan[:, 0] * step + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length * step + rank, "right") - 1]
            at = rank - row[:, 1]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 2] + at // row[:, 4]), pa.array(row[:, 3] + at % row[:, 4] * length)],
                [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents and pack them; the ids come as their CRC-32 (``ids_crc32``)."""
    pieces = (tokenize_pieces(documents, tokenizer_file, end_id, capacity)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(stored(pieces, "pieces"), capacity)
