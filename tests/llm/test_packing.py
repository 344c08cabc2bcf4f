import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.packing import best_fit_plan, pack, tokenize_pieces

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = [None, "", "a", "a  b \n c", " lead and trail ", "it's we'll \u00a0x\u2003y <|endoftext|> é🙂", "tab\t\tx\r\n\r\n y",
         "<|endoftext|>", "a <|endoftext|><|endoftext|>  b\n<|endoftext|> ", "word " * 3000, "x" * 5000, "one two, three. " * 90_000]


def _places(lengths, capacity):
    """Free room of each sequence after plain best-fit decreasing."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting)[1]] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


@pytest.mark.parametrize("capacity, longest, number", [(20, 20, 500), (1024, 1024, 2000), (7, 3, 100), (9, 9, 1), (5, 5, 0)])
def test_plan_equals_placing_one_by_one(capacity, longest, number):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, longest) for _ in range(number)]
    counts = Counter(lengths)
    plan, filled = best_fit_plan(counts, capacity), {}
    for i, (length, rank, first, offset, each) in enumerate(plan):
        end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
        for at in range(end - rank):
            filled.setdefault(first + at // each, []).append((offset + at % each * length, length))
    for pieces in filled.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == list(ends[:-1]) and ends[-1] <= capacity
    assert sorted(capacity - sum(n for _, n in p) for p in filled.values()) == _places(lengths, capacity)


def test_ids_equal_the_tokenizer_and_pieces_fill_sequences(documents):
    tokenizer = Tokenizer.from_file(FILE)
    pieces = tokenize_pieces(documents(TEXTS), FILE, 2, 1024).cache()
    rows = sorted(pieces.collect())
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert list(ids) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 1024 for r in own[1:])
    sequences = {}
    for r in pack(pieces.drop("ids"), 1024, rows_per_task=50).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == len(rows)
    for held in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == list(ends[:-1]) and ends[-1] <= 1024
    assert pack(pieces.drop("ids").limit(0), 1024).count() == 0
