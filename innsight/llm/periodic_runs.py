"""Stretches of a text that repeat themselves: runs of words with a period.

A run is a stretch of words in which words one period apart are the same, at
least twice as long as its period and not extendable. Every run starts a Lyndon
word as long as its period somewhere, under the order of words or its reverse.
These words follow from the order of the text's suffixes and are extended to both
sides by common extensions: a suffix tree of the text answers how far two places
agree to the right, one of the reversed text how far they agree to the left.

The trees are built by Ukkonen's algorithm and only for stretches that can hold a
run: each word of a run lies in a phrase of half the shortest run's length that
stands again within half the stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.words import covered, phrase_hashes, small_batches, texts, word_hashes

SHORTEST = 12
ADDED = ["n_words", "runs"]
RUNS = "array<struct<start:long,length:long,period:long>>"


def _suffix_tree(text: list[int], size: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Edges (by node * size + first symbol), and where each node's edge begins and ends.

    ``text`` holds numbers below ``size`` and ends with one that is in no other place.
    """
    whole = len(text)
    edges: dict[int, int] = {}
    begin, end, link = [0], [0], [0]
    node = length = waiting = edge = 0
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * size + text[edge]
            below = edges.get(key)
            if below is None:
                edges[key] = len(begin)
                begin.append(i)
                end.append(whole)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                unlinked = node
            else:
                start = begin[below]
                span = (i + 1 if end[below] == whole else end[below]) - start
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if text[start + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(begin)
                begin += (start, i)
                end += (start + length, whole)
                link += (0, 0)
                edges[key] = split
                edges[split * size + symbol] = split + 1
                begin[below] = start + length
                edges[split * size + text[start + length]] = below
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return edges, begin, end


class Extensions:
    """How far a text agrees with itself from any two places on.

    The suffix tree is walked once, children in order. Of this Euler tour the
    leaves are kept, and for each two neighbours the depth at which the tour turns
    between them. The least such depth between two leaves is that of their lowest
    common ancestor; a table of minima over powers of two gives it at once.
    """

    def __init__(self, text: list[int]):
        """``text`` holds positive numbers."""
        text = [*text, 0]
        size = max(text) + 1
        edges, begin, end = _suffix_tree(text, size)
        keys = np.fromiter(edges, np.int64, len(edges))
        order = np.argsort(-keys)  # by node, last child first
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        del edges
        owners = keys[order] // size
        first = np.searchsorted(-owners, -np.arange(len(begin))).tolist()
        last = np.searchsorted(-owners, -np.arange(len(begin)), "right").tolist()
        whole, turn = len(text), 0
        leaves, turns, tour = [], [], [(0, 0, True)]
        while tour:
            node, depth, leftmost = tour.pop()
            if not leftmost:
                turn = depth
            low, high = first[node], last[node]
            if low == high:
                leaves.append(begin[node] - depth)
                turns.append(turn)
            else:
                depth += end[node] - begin[node]
                for child in children[low:high - 1]:
                    tour.append((child, depth, False))
                tour.append((children[high - 1], depth, True))
        self.rank = np.empty(whole, np.int64)
        self.rank[leaves] = np.arange(whole)
        self.minima = [np.array(turns, np.int32)]
        while 2 << len(self.minima) - 1 <= whole:
            row, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(row[:-half], row[half:]))

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the longest common stretch from two different places each."""
        ranks = np.sort([self.rank[one], self.rank[other]], axis=0)
        low, high = ranks[0] + 1, ranks[1] + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            row = self.minima[k]
            found[at] = np.minimum(row[low[at]], row[high[at] - (1 << k)])
        return found


def _lyndon_roots(rank: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest Lyndon word from each place, in both orders.

    It ends before the next smaller suffix, or the next greater one when the order
    is reversed.
    """
    n = len(rank) - 1  # the suffix behind the last word is the smallest
    smaller, greater = [n + 1] * (n + 1), [n + 1] * (n + 1)
    rank = [*rank, n + 1]
    for i in range(n - 1, -1, -1):
        own = rank[i]
        j = i + 1
        while rank[j] > own:
            j = smaller[j]
        smaller[i] = j
        j = i + 1
        while rank[j] < own:
            j = greater[j]
        greater[i] = j
    places = np.arange(n)
    starts, ends = np.tile(places, 2), np.concatenate([smaller[:n], greater[:n]]).astype(np.int64)
    inside = ends <= n
    return starts[inside], (ends - starts)[inside]


def runs(text: list[int], shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and period of every run of at least ``shortest`` items, by start
    and period. ``text`` holds positive numbers."""
    if len(text) < max(shortest, 2):
        return np.empty((0, 3), np.int64)
    forward = Extensions(text)
    starts, periods = _lyndon_roots(forward.rank.tolist())
    right = forward.common(starts, starts + periods)
    del forward
    # The place before word i is where word i - 1 starts in the reversed text.
    left = Extensions(text[::-1]).common(len(text) - starts, len(text) - starts - periods)
    length = left + periods + right
    found = np.stack([starts - left, length, periods], axis=1)
    found = np.unique(found[length >= np.maximum(shortest, 2 * periods)], axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _stretches(words: list[bytes], shortest: int) -> list[tuple[int, int]]:
    """First and last-plus-one word of the stretches that can hold runs."""
    size = (shortest + 1) // 2
    if len(words) < max(shortest, 2):
        return []
    phrases = phrase_hashes(word_hashes(words), size)
    order = np.argsort(phrases, kind="stable")
    same = phrases[order[1:]] == phrases[order[:-1]]
    if not same.any():
        return []
    gap = np.where(same, np.diff(order), len(words))
    nearest = np.empty(len(phrases), np.int64)  # distance to the nearest equal phrase
    nearest[order] = np.minimum(np.append(gap, len(words)), np.insert(gap, 0, len(words)))
    places = np.flatnonzero(nearest < len(words))
    while True:
        inside = covered(places, size, len(words)).view(np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]])))
        begins, ends = edges[::2], edges[1::2]
        lengths = (ends - begins)[np.searchsorted(begins, places, "right") - 1]
        near = (2 * nearest[places] <= lengths) & (lengths >= shortest)
        if near.all():
            return list(zip(begins.tolist(), ends.tolist()))
        places = places[near]


def word_runs(words: list[bytes], shortest: int = SHORTEST) -> np.ndarray:
    """``runs`` of a list of words."""
    found = [np.empty((0, 3), np.int64)]
    for begin, end in _stretches(words, shortest):
        numbers: dict[bytes, int] = {}
        inside = runs([numbers.setdefault(w, len(numbers) + 1) for w in words[begin:end]], shortest)
        found.append(inside + [begin, 0, 0])
    return np.concatenate(found)


def without_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every row of ``docs`` with each run of words cut down to its first period.

    Words are separated by white space and compared as written. ``text`` becomes
    the kept words joined by one space; a word goes if any run holds it behind its
    first period. Adds ``n_words`` and ``runs`` (start, length and period of each run
    of at least ``shortest`` words, by start and period) in place of columns of those
    names. NULL texts have no words.
    """
    docs = docs.drop(*ADDED)
    own = docs.columns
    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast(RUNS).alias("runs")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        for batch in small_batches(batches):
            n, found, kept = [], [], []
            for text in texts(batch.column("text")):
                words = text.split()
                own_runs = word_runs(words, shortest).tolist()
                n.append(len(words))
                found.append([{"start": s, "length": m, "period": p} for s, m, p in own_runs])
                if own_runs:
                    stays = np.ones(len(words), bool)
                    for start, length, period in own_runs:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                kept.append(b" ".join(words))
            columns = {c: batch.column(c) for c in own}
            columns |= {"text": pa.array(kept, pa.binary()).cast(pa.string()),
                        "n_words": pa.array(n, pa.int64()), "runs": pa.array(found, kind)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return docs.mapInArrow(cut, schema)


def run_digests(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs
    and of the text without them."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("rank"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (without_runs(docs.select("doc_id", "text"), shortest)
            .withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
                    "longest.length", "longest.period",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
