"""Periodic runs of words, found once per rule of a grammar that compresses the text.

Re-Pair replaces pairs of neighbouring symbols that occur at least twice by new
symbols until none does.  A run lies across the boundary between the two parts
of the smallest symbol that holds all of it, or across a boundary between the
symbols left at the end.  So only boundaries are searched, each rule's once, and
what is found there is copied to all places where the rule's symbol stands.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type


class Boundaries(NamedTuple):
    """Where two symbols meet: first word of the left one, of the right one, and the word after both."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def compress(words: np.ndarray) -> tuple[Boundaries, list[np.ndarray]]:
    """Boundaries of every rule's first occurrence and of the remaining symbols, with the shifts to all occurrences.

    Many pairs are replaced in one step: each wins over less frequent pairs that
    overlap it.  A pair that occurs once can't occur again, so only pairs with a
    new symbol and those seen twice are counted anew.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    size = int(symbols.max()) + 1
    live = np.arange(len(words) - 1)
    found, shifts = [], []
    while len(live):
        pairs = symbols[live] * size + symbols[live + 1]
        distinct, number = np.unique(pairs, return_inverse=True)
        # In a stretch of one symbol every other pair is free.
        opens = np.append(True, (pairs[1:] != pairs[:-1]) | (np.diff(live) > 1))
        at = np.arange(len(live))
        free = (at - np.maximum.accumulate(np.where(opens, at, 0))) % 2 == 0
        counts = np.bincount(number[free], minlength=len(distinct))
        again = counts[number] > 1
        weight = np.zeros(len(symbols) + 1, np.int64)
        weight[live] = np.where(free & again, counts[number] * len(distinct) + number, 0)
        wins = (weight[live] > weight[live - 1]) & (weight[live] > weight[live + 1])
        wins &= np.bincount(number[wins], minlength=len(distinct))[number] > 1
        if not wins.any():
            break
        places, number = live[wins], number[wins]
        order = np.argsort(number, kind="stable")
        opens = np.append(True, np.diff(number[order]) > 0)
        shifts += np.split(starts[places][order], np.flatnonzero(opens)[1:])
        first = places[order[opens]]
        found.append((starts[first], starts[first + 1], starts[first + 2]))

        changed = np.zeros(len(symbols) + 1, bool)
        changed[live[again]] = changed[places] = changed[places - 1] = changed[places + 1] = True
        rule = np.empty(len(places), np.int64)
        rule[order] = np.cumsum(opens) - 1
        symbols[places] = size + rule
        size += int(opens.sum())
        kept = np.ones(len(starts), bool)
        kept[places + 1] = False
        symbols, starts, changed = symbols[kept[:-1]], starts[kept], changed[kept]
        live = np.flatnonzero(changed[: max(len(symbols) - 1, 0)])
    inner = starts[1:-1]
    found.append((np.zeros_like(inner), inner, np.full_like(inner, len(words))))
    return Boundaries(*map(np.concatenate, zip(*found))), [places - places[0] for places in shifts]


def equal_length(words: np.ndarray, at: int, period: int, stop: int, step: int) -> int:
    """How many words from ``at`` on, before ``stop``, equal those one period back (step 1) or ahead (step -1)."""
    total, chunk, limit = 0, 16, (stop - at) * step
    while total < limit:
        chunk = min(2 * chunk, limit - total)
        low = at + total if step > 0 else at - total - chunk + 1
        differs = words[low : low + chunk] != words[low - step * period : low - step * period + chunk]
        if differs.any():
            return total + int((differs if step > 0 else differs[::-1]).argmax())
        total += chunk
    return total


def crossing_runs(words: np.ndarray, at: Boundaries, exponent: int) -> dict[int, set[tuple[int, int, int]]]:
    """Runs (start, end, period) across each boundary, within its two symbols.

    At least half of a run of four periods or more lies on one side of the
    boundary, so a stretch of words stands there twice in a row.  Stretches of
    ``size`` to 2 * size - 1 words are compared by the numbers of the two runs of
    ``size`` words that cover them; these numbers are refined as size doubles.
    """
    runs: dict[int, set[tuple[int, int, int]]] = defaultdict(set)
    grams, size, width = words.astype(np.int64), 1, len(words) + 1
    # Periods up to these are multiples of one already found there.
    known = {1: np.zeros(len(at.middle), np.int64), -1: np.zeros(len(at.middle), np.int64)}
    repeated = np.arange(len(words))
    while len(repeated):
        keys = grams[repeated] * width + repeated
        keys.sort()
        for side in (1, -1):
            room = (at.end - at.middle if side > 0 else at.middle - at.start) // 2
            least, most = np.maximum(size, known[side] + 1), np.minimum(2 * size - 1, room)
            asked = np.flatnonzero(least <= most)
            near = at.middle[asked] if side > 0 else at.middle[asked] - size
            asked, near = asked[grams[near] >= 0], near[grams[near] >= 0]
            low, high = (near + least[asked], near + most[asked]) if side > 0 else (near - most[asked], near - least[asked])
            from_, to = np.searchsorted(keys, grams[near] * width + low), np.searchsorted(keys, grams[near] * width + high, "right")
            count = to - from_
            which = np.repeat(np.arange(len(asked)), count)
            other = keys[np.repeat(from_ - np.cumsum(count) + count, count) + np.arange(len(which))] % width
            near = near[which]
            period = np.abs(other - near)
            # The rest of the stretch and its repetition.
            rest = near + side * (period - size)
            twice = (grams[rest] == grams[rest + side * period]) & (grams[rest] >= 0)
            for boundary, q in sorted(zip(asked[which[twice]].tolist(), period[twice].tolist())):
                if q <= known[side][boundary]:
                    continue
                start, middle, end = (int(x[boundary]) for x in at)
                after = middle + q if side > 0 else middle
                right = after + equal_length(words, after, q, end, 1)
                left = right - q if side > 0 else middle - q
                left = left - equal_length(words, left - 1, q, start - 1, -1)
                known[1][boundary] = max(known[1][boundary], right - middle - q)
                known[-1][boundary] = max(known[-1][boundary], middle - left - q)
                if right - left >= exponent * q:
                    runs[boundary].add((left, right, q))
        # Stretches of twice the size, as far as they occur twice.
        repeated = repeated[repeated < len(words) - size]
        repeated = repeated[grams[repeated + size] >= 0]
        _, number, counts = np.unique(grams[repeated] * width + grams[repeated + size], return_inverse=True, return_counts=True)
        again = counts[number] > 1
        repeated, size = repeated[again], 2 * size
        grams = np.full(len(words), -1)
        grams[repeated] = number[again]
    return runs


def find_runs(words: np.ndarray, exponent: int = 4, least_words: int = 6) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, period) of at least ``exponent`` periods, by start and period.

    ``words`` are whole numbers; ``exponent`` is 4 at least.
    """
    if len(words) < least_words:
        return []
    boundaries, shifts = compress(words)
    copies: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for boundary, runs in crossing_runs(words, boundaries, exponent).items():
        for start, end, period in runs:
            for shift in shifts[boundary].tolist() if boundary < len(shifts) else [0]:
                copies[period].add((start + shift, end + shift))
    whole: dict[tuple[int, int], int] = {}
    for period in sorted(copies):
        merged: list[list[int]] = []
        for start, end in sorted(copies[period]):
            if merged and start + period <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        for start, end in merged:
            # A multiple of the smallest period gives the same stretch.
            whole.setdefault((start, end), period)
    return sorted((start, end - start, period) for (start, end), period in whole.items() if end - start >= least_words)


def runs_of_texts(texts: list[list[bytes]], exponent: int, least_words: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each list of words, found in one go: texts share no word number, so no run joins two."""
    fresh, numbers = count(), []
    for words in texts:
        own: defaultdict[bytes, int] = defaultdict(fresh.__next__)
        numbers.append(map(own.__getitem__, words))
    total = sum(map(len, texts))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    ends = np.cumsum([len(words) for words in texts])
    for start, length, period in find_runs(np.fromiter(chain.from_iterable(numbers), np.int64, total), exponent, least_words):
        text = int(np.searchsorted(ends, start, "right"))
        runs[text].append((start - int(ends[text]) + len(texts[text]), length, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that any run repeats, joined by one space."""
    if runs:
        gone = bytearray(len(words))
        for start, length, period in runs:
            gone[start + period : start + length] = b"\1" * (length - period)
        words = [word for word, drop in zip(words, gone) if not drop]
    return b" ".join(words)


def collapse_repetitions(docs: DataFrame, exponent: int = 4, least_words: int = 6, block_words: int = 30_000) -> DataFrame:
    """Find where texts repeat themselves word by word, and collapse each repetition to its first period.

    Returns one row per document row: doc_id, n_words, runs (start, length,
    period; numbered in words from 0) and text, its kept words joined by one
    space.  A run is a longest stretch in which words one period apart are
    equal, with at least ``exponent`` periods (4 or more) and ``least_words`` words.

    Words are runs of characters other than ASCII white space and are compared
    as they are.  Null and empty texts have no words and become empty texts.
    Repeated rows and ids keep a row each; other columns are ignored.
    ``block_words`` words are searched together, which changes no result.
    """

    def rows(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = runs_of_texts(texts, exponent, least_words)
        found = pa.array([[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs], schema.field("runs").type)
        kept = pa.array(map(collapse, texts, runs), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(ids, schema.types[0]), pa.array(map(len, texts), pa.int64()), found, kept], schema=schema)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                ids.append(doc_id)
                texts.append((text or b"").split())
                held += len(texts[-1])
                if held >= block_words:
                    yield rows(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield rows(ids, texts)

    id_type = docs.schema["doc_id"].dataType
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("text", pa.string())])
    return docs.select("doc_id", "text").mapInArrow(
        collapsed, f"doc_id {id_type.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    )
