"""Remove passages that stand more than once in a corpus, from suffix trees.

A word is removed when it lies in a window of ``window`` words that also starts
somewhere else, in the same or another document. Such windows are suffixes of the
texts below a common node of their suffix tree that is at least that deep.

The tree is too large for one machine, so suffixes are split into groups by a
phrase of their prefix: the one with the smallest hash among all phrases of
``phrase`` words in the window. Equal windows choose the same phrase, and
neighbouring windows mostly do too, so that they travel as one stretch of text.
Phrases that occur once hold no repeat and get no tree. The others are packed into
bundles of bounded memory, each with a suffix tree of its own. The deepest node above
a leaf gives the longest repeat from that place on; a repeat that spans several
stretches comes in overlapping parts. A phrase with too many occurrences for one
task is lengthened to the whole window, where counting is enough.

Words are separated by white space and compared as written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.storage import stored
from innsight.llm.words import covered, phrase_hashes, signed, sliding_min, texts, word_hashes

WINDOW = 35
PHRASE = 10
# Occurrences of a phrase that one task gathers; beyond it windows are counted. Each
# brings at most 60 words here, and a tree takes about 100 bytes for each word.
GROUP_LIMIT = 50_000
# Words of a suffix tree, beyond which no further phrase joins it.
BUNDLE = 500_000
# Two hashes of a text: together they tell any texts apart.
KEYS = ["text_key", "text_check"]


def _keys() -> list[Column]:
    return [F.xxhash64("text").alias("text_key"), F.xxhash64(F.lit(1), "text").alias("text_check")]


def _windows(words: list[bytes], window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose the same phrase: its hash, first window, end."""
    phrases = phrase_hashes(word_hashes(words), phrase)
    chosen = sliding_min(phrases, window - phrase + 1)
    starts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]])[:len(chosen)])
    return chosen[starts].view(np.int64), starts, np.append(starts[1:], len(chosen))


def _chosen_phrases(words: list[bytes], window: int, phrase: int) -> np.ndarray:
    """Hash of each place in a text whose phrase some window chooses."""
    phrases, span = phrase_hashes(word_hashes(words), phrase), window - phrase + 1
    chosen = sliding_min(phrases, span)
    largest = ~sliding_min(~np.pad(chosen, span - 1), span)  # over the windows around a place
    return phrases[phrases == largest].view(np.int64)


def _phrases(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """The phrases that the windows of each text choose, once for each place."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch.column("text_key").to_pylist(), texts(batch.column("text"))):
                words = text.split()
                if len(words) >= window:
                    found.append(_chosen_phrases(words, window, phrase))
                    keys.append(np.full(len(found[-1]), key, np.int64))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)),
                                                  pa.array(np.concatenate(found))],
                                                 names=["text_key", "phrase"])
    return docs.select("text_key", "text").mapInArrow(find, "text_key long, phrase long")


def _stretches(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """The stretches of text under each repeated phrase of ``phrases``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, check, text, phrases in zip(*[batch.column(k).to_pylist() for k in KEYS],
                                                 texts(batch.column("text")),
                                                 batch.column("phrases").to_pylist()):
                words, phrases = text.split(), set(phrases)
                for p, start, end in zip(*[a.tolist() for a in _windows(words, window, phrase)]):
                    if p in phrases:
                        rows.append((p, key, check, start, b" ".join(words[start:end + window - 1])))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 names=["phrase", *KEYS, "start", "words"])
    return docs.mapInArrow(cut, "phrase long, text_key long, text_check long, start int, words binary")


def _orders(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank of the 1, 2, 4, 8 .. symbols from each place on, until all ranks differ.

    The last symbol must stand nowhere else.
    """
    orders = [symbols.astype(np.int32)]
    while orders[-1].max() < len(symbols) - 1:
        width = 1 << len(orders) - 1
        pairs = orders[-1] * np.int64(len(symbols))
        pairs[:-width] += orders[-1][width:]
        orders.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    return orders


def longest_repeats(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many words from each place on stand elsewhere too, for all words of all
    stretches; and where each stretch begins among them. One place, with no repeat,
    follows each stretch.

    The suffix tree is held as its leaves in order and the depth of the node at which
    each two neighbours part. The deeper of a leaf's two is the deepest node above it.
    """
    words = pc.split_pattern(pa.array(stretches, pa.binary()), pattern=" ")
    ends = words.offsets.to_numpy()[1:]
    codes = words.flatten().dictionary_encode()
    # Each stretch ends with a symbol of its own, so that no repeat goes beyond it.
    symbols = np.insert(codes.indices.to_numpy().astype(np.int64), ends,
                        len(codes.dictionary) + np.arange(len(ends)))
    orders = _orders(symbols)
    leaves = np.empty(len(symbols), np.int64)
    leaves[orders[-1]] = np.arange(len(symbols))
    one, other = leaves[:-1].copy(), leaves[1:].copy()
    for level in reversed(range(len(orders) - 1)):
        step = (orders[level][one] == orders[level][other]).astype(np.int64) << level
        one += step
        other += step
    depth = one - leaves[:-1]
    longest = np.zeros(len(symbols), np.int64)
    longest[leaves[1:]] = depth
    longest[leaves[:-1]] = np.maximum(longest[leaves[:-1]], depth)
    return longest, np.concatenate([[0], ends[:-1] + np.arange(1, len(ends))])


def _tree_repeats(stretches: DataFrame, window: int, bundle: int) -> DataFrame:
    """Repeats of at least ``window`` words, from one suffix tree after another."""
    def repeated(held: list[tuple]) -> pa.RecordBatch:
        _, *keys, starts, found = zip(*held)
        longest, begins = longest_repeats(found)
        before = np.concatenate([[0], longest[:-1]])
        # The rest of a repeat that starts a word earlier says nothing new.
        places = np.flatnonzero((longest >= window) & (before != longest + 1))
        owners = np.searchsorted(begins, places, "right") - 1
        columns = [np.array(k, np.int64)[owners] for k in keys]
        columns += [np.array(starts)[owners] + places - begins[owners], longest[places]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 2)],
            names=[*KEYS, "start", "length"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        held, size = [], 0
        for _, group in groupby(rows, key=itemgetter(0)):
            if size > bundle:
                yield repeated(held)
                held, size = [], 0
            for row in group:
                held.append(row)
                size += row[-1].count(b" ") + 1
        if held:
            yield repeated(held)
    return (stretches.repartition("phrase").sortWithinPartitions("phrase")
            .mapInArrow(build, "text_key long, text_check long, start int, length int"))


def _counted_repeats(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """Starts of repeated windows under frequent phrases, by counting whole windows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, check, text, phrases in zip(*[batch.column(k).to_pylist() for k in KEYS],
                                                 texts(batch.column("text")),
                                                 batch.column("phrases").to_pylist()):
                words = text.split()
                chosen, starts, ends = _windows(words, window, phrase)
                hot = np.isin(chosen, np.array(phrases, np.int64))
                inside = np.repeat(hot, ends - starts)
                hashes = word_hashes(words)
                one, other = (phrase_hashes(h, window)[inside] for h in (hashes, ~hashes))
                n = int(inside.sum())
                yield pa.RecordBatch.from_arrays(
                    [signed(one), signed(other), *[pa.array(np.full(n, k, np.int64)) for k in (key, check)],
                     pa.array(np.flatnonzero(inside).astype(np.int32))],
                    names=["one", "other", *KEYS, "start"])
    windows = docs.mapInArrow(find, "one long, other long, text_key long, text_check long, start int")
    repeated = windows.groupBy("one", "other").count().where("count > 1").drop("count")
    return windows.join(repeated, ["one", "other"]).select(*KEYS, "start", F.lit(window).alias("length"))


def repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE,
            group_limit: int = GROUP_LIMIT, bundle: int = BUNDLE) -> DataFrame:
    """For each different text with repeats of ``window`` words or more: its two hashes,
    ``spans`` (start and length of repeats that cover all others) and ``copied`` (the
    whole text occurs again)."""
    docs = docs.select("doc_id", "text", *_keys())
    copies = (docs.groupBy(*KEYS).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
              .where("n > 1").select(*KEYS, "first", F.lit(True).alias("copied")))
    chosen = _phrases(docs, window, phrase)
    repeated = stored(chosen.groupBy("phrase").count().where("count > 1"), "phrases")

    # Of equal texts, one stands for all.
    stand = (copies.groupBy("text_key")
             .agg(F.collect_list(F.struct("text_check", "first")).alias("stand")))
    other = F.exists("stand", lambda s: (s["text_check"] == F.col("text_check"))
                     & ~s["first"].eqNullSafe(F.col("doc_id")))

    def with_phrases(kept: str) -> DataFrame:
        by_text = (chosen.join(repeated.where(kept).select("phrase"), "phrase")
                   .groupBy("text_key").agg(F.collect_set("phrase").alias("phrases"))
                   .join(stand, "text_key", "left"))
        return (docs.join(by_text, "text_key").where(~F.coalesce(other, F.lit(False)))
                .select(*KEYS, "text", "phrases"))

    found = _tree_repeats(_stretches(with_phrases(f"count <= {group_limit}"), window, phrase),
                          window, bundle)
    if not repeated.where(f"count > {group_limit}").isEmpty():
        found = found.union(_counted_repeats(with_phrases(f"count > {group_limit}"), window, phrase))
    spans = found.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return spans.join(copies.drop("first"), KEYS, "full")


def without_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE,
                    keep_text: bool = True, group_limit: int = GROUP_LIMIT,
                    bundle: int = BUNDLE) -> DataFrame:
    """Every row of ``docs`` without the words of repeated windows.

    ``text`` becomes the kept words joined by one space (left out unless
    ``keep_text``); ``n_words``, ``n_removed`` and ``kept_sha256`` are added, in
    place of columns of those names. NULL texts have no words. Rows with equal
    texts are copies of each other, whatever their ids, and lose every word if
    they are as long as a window.
    """
    added = ["n_words", "n_removed", "kept_sha256"]
    docs = docs.drop(*added)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = stored(repeats(docs, window, phrase, group_limit, bundle), "repeats")
    joined = docs.select(others, "text", *_keys()).join(found, KEYS, "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, kept = [], [], []
            spans = batch.column("spans")
            for i, (text, copied) in enumerate(zip(texts(batch.column("text")),
                                                   batch.column("copied").to_pylist())):
                words = text.split()
                n.append(len(words))
                if copied and len(words) >= window:
                    words = []
                elif spans[i].is_valid:
                    start, length = (a.to_numpy() for a in spans[i].values.flatten())
                    gone = covered(start, length, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(n[-1] - len(words))
                kept.append(b" ".join(words))
            columns = {"row": batch.column("row")}
            if keep_text:
                columns["text"] = pa.array(kept, pa.binary()).cast(pa.string())
            columns |= {"n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                        "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept],
                                                pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = docs.select(others, *["text"] * keep_text).schema
    for name, kind in zip(added, ["long", "long", "string"]):
        schema = schema.add(name, kind)
    out = joined.mapInArrow(remove, schema)
    order = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns
             if c != "text" or keep_text]
    return out.select(*order, *added)
