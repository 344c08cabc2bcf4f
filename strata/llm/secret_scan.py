"""Secret scan: a trigram index picks the documents each pattern must be tried on.

From each pattern a Boolean query over trigrams is derived that every matching
text satisfies. The documents of an Arrow batch are indexed for just the
trigrams that some query asks for; intersecting and uniting the posting lists
gives the candidates, and only those are searched with the pattern itself. A
pattern without mandatory trigrams is tried on every document. No rows are
shuffled, and a lost task repeats only its own batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Queries: True (any text), a lower-case trigram, or ("and" | "or", parts).
def _join(kind: str, parts: list) -> object:
    if kind == "or" and (True in parts or not parts):
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _of_strings(strings: set[str]) -> object:
    """The query for texts that hold one of ``strings``."""
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _exact(item: tuple) -> set[str] | None:
    """All strings an element can match, if those are few and known."""
    code, value = item
    if code is op.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if code is op.AT:
        return {""}
    if code is op.SUBPATTERN:
        sets = [_exact(x) for x in value[3]]
        return None if None in sets else _product(sets)
    if code is op.BRANCH:
        sets = [_product(s) if None not in (s := [_exact(x) for x in branch]) else None for branch in value[1]]
        return None if None in sets else set().union(*sets)
    if code is op.IN and all(x[0] is op.LITERAL for x in value) and len(value) <= 8:
        return {chr(x[1]).lower() for x in value}
    if code is op.MAX_REPEAT and value[1] <= 1:
        inner = _exact(value[2][0]) if len(value[2]) == 1 else None
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _product(sets: list[set[str]]) -> set[str] | None:
    found = {""}
    for s in sets:
        found = {a + b for a in found for b in s}
        if len(found) > 64:
            return None
    return found


def trigram_query(pattern: str) -> object:
    """A condition on lower-case trigrams that every text matching ``pattern`` meets."""
    def of(items) -> object:
        parts, run = [], {""}
        for item in items:
            strings = _exact(item)
            longer = _product([run, strings]) if strings is not None else None
            if longer is not None:
                run = longer
                continue
            parts.append(_of_strings(run))
            run = strings if strings is not None else {""}
            code, value = item
            if code is op.SUBPATTERN and strings is None:
                parts.append(of(value[3]))
            elif code is op.BRANCH and strings is None:
                parts.append(_join("or", [of(branch) for branch in value[1]]))
            elif code is op.MAX_REPEAT and value[0] > 0 and strings is None:
                parts.append(of(value[2]))
        return _join("and", [*parts, _of_strings(run)])
    return of(parser.parse(pattern))


def _trigrams(query: object) -> set[str]:
    if query is True:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def _candidates(query: object, postings: dict[str, np.ndarray], everyone: np.ndarray) -> np.ndarray:
    if query is True:
        return everyone
    if isinstance(query, str):
        return postings[query]
    merge = np.intersect1d if query[0] == "and" else np.union1d
    return reduce(merge, (_candidates(q, postings, everyone) for q in query[1]))


def scan_secrets(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every secret in every whole text: one row per document.

    Returns doc_id and ``secrets``, an array of (kind, start, end) with code
    point offsets (end exclusive), ordered by start and then by the order of
    ``rules``. Matches of a rule are leftmost and don't overlap; one whose
    ``group`` is shorter than ``least`` is dropped. Null and empty texts have
    an empty array; repeated rows are scanned each.
    """
    rules = list(rules)
    queries = [trigram_query(r.pattern) for r in rules]
    grams = sorted(set().union(*map(_trigrams, queries)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern) for r in rules]
        for batch in batches:
            texts = batch.column("text")
            lower = pc.ascii_lower(texts)
            postings = {g: np.flatnonzero(pc.match_substring(lower, g).to_numpy(zero_copy_only=False))
                        for g in grams}
            everyone = np.arange(len(texts))
            strings = texts.to_pylist()
            found: list[list] = [[] for _ in strings]
            for k, (rule, query, regex) in enumerate(zip(rules, queries, compiled)):
                for i in _candidates(query, postings, everyone):
                    found[i] += [(m.start(), k, m.end()) for m in regex.finditer(strings[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "doc_id": batch.column("doc_id").to_pandas(),
                "secrets": [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(f)] for f in found],
            }), schema=_SCHEMA, preserve_index=False)

    return (documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(scan, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>"))


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("secrets", pa.list_(pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])
