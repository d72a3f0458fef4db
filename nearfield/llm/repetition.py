"""Stretches of words that repeat with a period, as machine-made text has them.

A *run* is a longest stretch in which words ``period`` apart are equal.  Every run holds
its period as a Lyndon word (a word smaller than each of its own ends), and these are the longest
Lyndon words at their places in one of two opposite orders of the vocabulary:

1. :func:`lyndon_lengths` finds the longest Lyndon word at each place by grouping
   suffixes, the first phase of a linear-time suffix sort.  No suffix array is built.
2. :func:`find_runs` takes three such words of one length in a row and compares words
   to both sides to see how far their period goes.

Only places whose words all return soon enough can lie in a run.  The others are left
out first, so ordinary prose costs one sort of its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.storage import small_batches
from nearfield.llm.words import hash_words, mix, slices

#: Fewest words of a run, and fewest times that it holds its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
_RUNS = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
_FAR = np.int64(1) << 60


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes with the same first symbol are a group.  From the highest group down, each
    suffix is added to the nearest one on its left that is in a lower group: its Lyndon
    word goes on to that one's.  Suffixes that took up equally many rise together to a group of their own.
    Symbol 0 separates sequences: no word goes past it, and its own lengths mean nothing.
    """
    n = len(ranks)
    length = [1] * n
    left = list(range(n))  # a place not yet done, or a way to the nearest one on the left
    group = list(ranks)
    members: dict[int, list[int]] = defaultdict(list)
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    names = sorted(members)
    below = dict(zip(names[1:], names))
    above = dict(zip(names, names[1:]))
    new, now = names[-1] + 1 if names else 0, names[-1] if names else 0
    while now > 0:
        some = [i for i in members.pop(now) if group[i] == now]
        if some:
            size = length[some[0]]
            for i in some:
                left[i] = i - 1
            taken: dict[int, int] = {}
            for i in some:
                at = i - 1
                while at >= 0 and left[at] != at:
                    at = left[at]
                while i > at and left[i] != at:  # shorten the way for later
                    left[i], i = at, left[i]
                if at >= 0 and group[at] > 0:
                    taken[at] = taken.get(at, 0) + 1
            risen: dict[tuple[int, int], list[int]] = {}
            for at, times in taken.items():
                length[at] += times * size
                risen.setdefault((group[at], times), []).append(at)
            # Those that took up more stand higher, all of them just above the group they leave.
            for old, times in sorted(risen, key=lambda x: -x[1]):
                next_up = above[old]
                below[next_up], above[old], below[new], above[new] = new, new, old, next_up
                members[new] = risen[old, times]
                for at in members[new]:
                    group[at] = new
                new += 1
        now = below.get(now, 0)
    return length


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many first members of both are equal."""
    done, step, most = 0, 32, min(len(a), len(b))
    while done < most:
        differ = a[done:min(done + step, most)] != b[done:min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return most


def suspects(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold every run whole.  ``text`` is the number of each word's text.

    All words of a run but those of its last period return within a period.  So a run lies in
    a stretch of words that return within a third of its length, and one period more.
    """
    n = len(words)
    keys = mix(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    back = np.full(n, _FAR)
    same = keys[order[1:]] == keys[order[:-1]]
    back[order[:-1][same]] = (order[1:] - order[:-1])[same]
    held = np.flatnonzero(back < _FAR)
    while len(held):
        first = np.flatnonzero(np.concatenate([[True], np.diff(held) > 1]))
        size = np.diff(np.append(first, len(held)))
        most = np.where(size >= LEAST_WORDS - 1, size // (LEAST_TIMES - 1), 0)
        keep = back[held] <= np.repeat(most, size)
        if keep.all():
            starts = held[first]
            return list(zip(starts.tolist(), np.minimum(starts + size + most, n).tolist()))
        held = held[keep]
    return []


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """``start``, ``length`` and ``period`` of the runs of each text, in order.

    ``words`` holds the words of all texts as numbers; text ``i`` owns ``words[bounds[i]:bounds[i + 1]]``.
    """
    found: list[set[tuple[int, int, int]]] = [set() for _ in bounds[1:]]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    parts = suspects(words, text)
    if not parts:
        return [[] for _ in found]
    # All stretches behind one another, with a separator after each.  One that reaches into
    # the next text is cut at its end.
    parts = [(a, min(b, int(bounds[text[a] + 1]))) for a, b in parts]
    place = np.concatenate([np.append(np.arange(a, b), -1) for a, b in parts])
    rank = np.zeros(len(place), dtype=np.int64)
    rank[place >= 0] = np.unique(words[place[place >= 0]], return_inverse=True)[1] + 1
    for order in (rank, np.where(rank > 0, rank.max() + 1 - rank, 0)):
        length = np.array(lyndon_lengths(order.tolist()))
        at = np.flatnonzero(rank > 0)
        for _ in range(2):  # the same length one and two periods on
            at = at[at + 2 * length[at] < len(length)]
            at = at[(length[at + length[at]] == length[at]) & (length[at + 2 * length[at]] == length[at])]
        ends: dict[int, int] = {}
        for i, period in zip(place[at].tolist(), length[at].tolist()):
            if i + period < ends.get(period, 0):
                continue  # inside the run just found
            start, stop = int(bounds[text[i]]), int(bounds[text[i] + 1])
            ahead = _equal_ahead(words[i:stop], words[i + period:stop])
            if ahead < period:
                continue
            behind = _equal_ahead(words[start:i][::-1], words[start:i + period][::-1])
            size = behind + ahead + period
            ends[period] = i + period + ahead
            if size >= max(LEAST_WORDS, LEAST_TIMES * period):
                found[text[i]].add((i - behind - start, size, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def mark_runs(docs: DataFrame, text: str = "text", to: str = "repetition") -> DataFrame:
    """Add column ``to`` with a text's ``runs`` and its words without their repetitions.

    A run is a stretch of six words or more, and of four periods or more, in which words
    ``period`` apart are equal; no shorter period fits, and no neighbouring word continues it.  Words are divided by
    white space, numbered from 0 and compared exactly.  ``runs`` are in order of their ``start``, then ``period``.
    ``collapsed`` has the words that are left, joined by single spaces, when each run keeps its first period only.

    A null text, or one without words, has no runs and an empty ``collapsed``.  A column
    already named ``to`` is replaced.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf(_RUNS)
    def mark(texts: pa.Array) -> pa.Array:
        out = []
        for first, stop in slices(texts):
            words = hash_words(texts.slice(first, stop - first))
            raw = words.data.tobytes()
            for i, runs in enumerate(find_runs(words.hashes, words.bounds)):
                own = slice(words.bounds[i], words.bounds[i + 1])
                starts, ends = words.starts[own], words.ends[own]
                if runs:
                    keep = np.ones(len(starts), dtype=bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    starts, ends = starts[keep], ends[keep]
                out.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                            "collapsed": b" ".join(map(raw.__getitem__, map(slice, starts.tolist(), ends.tolist())))})
        return pa.array(out, pa.struct([
            ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
            ("collapsed", pa.string())]))

    return docs.withColumn(to, mark(F.col(text)))
