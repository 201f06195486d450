"""Find and remove benchmark passages in documents.

The windows of all benchmark items form a hash set that every task gets. A
task scans the word windows of its documents against the set and compares each
hit word by word. A benchmark too large for one set is scanned in blocks.

Words are runs of ASCII letters (in lower case), digits and all characters
beyond ASCII. An item shorter than a window is one window of its own length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.llm.storage import keeping_own, stored
from innsight.llm.words import covered, phrase_hashes, prepared, sliding_min, texts

WINDOW = 10
# Words of benchmark text in one broadcast set; more are scanned in further passes.
BLOCK_WORDS = 2_000_000

# Lower-cases A-Z and turns every byte that belongs to no word into a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                else 32 for b in range(256))

FOUND = ["n_words", "n_hit", "n_items", "item_ids", "hit_spans", "contaminated"]


class WindowSet:
    """The windows of some benchmark items, by the ids of their words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.words: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for name, words in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in words]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                self.windows[size][tuple(ids[i:i + size])].add(name)
        self.hashes = {size: np.unique([phrase_hashes(np.array(w, np.uint64), size)[0]
                                        for w in found]) for size, found in self.windows.items()}

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Mask of the words inside a benchmark window, and the items it comes from."""
        known, items = self.words.get, set()
        ids = np.fromiter([known(w, 0) for w in words], np.uint64, len(words))
        mask = np.zeros(len(ids), bool)
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(sliding_min(ids, size))
            if not len(starts):
                continue
            starts = starts[np.isin(phrase_hashes(ids, size)[starts], hashes)]
            found = [(i, self.windows[size].get(tuple(ids[i:i + size].tolist()))) for i in starts]
            starts = np.array([i for i, names in found if names], np.int64)
            items.update(*[names for _, names in found if names])
            if len(starts):
                mask |= covered(starts, size, len(ids))
        return mask, items


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in lists of a bounded number of words; one empty list if there are none."""
    block, size, any_yet = [], 0, False
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = (row["text"] or "").encode().translate(_NORMAL).split()
        if block and size + len(words) > block_words:
            yield block
            block, size, any_yet = [], 0, True
        block.append((row["item_id"] or "", words))
        size += len(words)
    if block or not any_yet:
        yield block


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every row of ``docs`` with what it shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside a benchmark window), ``n_items``
    and ``item_ids`` (items with such windows, sorted as strings; a NULL id
    counts as empty), ``hit_spans`` (word positions from and to, merged) and
    ``contaminated``. Columns of those names are replaced, others pass through.
    NULL texts have no words. Repeated rows each get their own result.
    """
    spark = docs.sparkSession
    docs = docs.drop(*FOUND)
    own = docs.columns
    span = "array<struct<start:int,end:int>>"
    docs = (docs.withColumn("n_words", F.lit(0).cast("long"))
            .withColumn("item_ids", F.array().cast("array<string>"))
            .withColumn("hit_spans", F.array().cast(span)))
    for k, block in enumerate(_blocks(items, block_words)):
        if k:
            docs = stored(docs, "benchmark")
        shared = spark.sparkContext.broadcast([block])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows = prepared(shared, lambda items: WindowSet(items, window))
            for batch in batches:
                n, names, spans = [], [], []
                earlier = zip(batch.column("item_ids").to_pylist(),
                              batch.column("hit_spans").to_pylist())
                for text, (old_names, old_spans) in zip(texts(batch.column("text")), earlier):
                    words = text.translate(_NORMAL).split()
                    mask, found = windows.hits(words)
                    for s in old_spans:
                        mask[s["start"]:s["end"]] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
                    n.append(len(words))
                    names.append(sorted(found.union(old_names)))
                    spans.append([{"start": int(a), "end": int(b)}
                                  for a, b in zip(edges[::2], edges[1::2])])
                new = [pa.array(n, pa.int64()), pa.array(names, pa.list_(pa.string())),
                       pa.array(spans, batch.schema.field("hit_spans").type)]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in own], *new],
                                                 names=[*own, "n_words", "item_ids", "hit_spans"])
        docs = docs.mapInArrow(scan, docs.schema)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return (docs.withColumn("n_hit", n_hit)
            .withColumn("n_items", F.size("item_ids").cast("long"))
            .withColumn("contaminated", F.col("n_hit") > 0)
            .select(*own, *FOUND))


@F.udf(T.StringType())
def _cut(text: str | None, spans: list) -> str | None:
    if not spans:
        return text
    data = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_NORMAL))]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def without_benchmark(docs: DataFrame, items: DataFrame, remove: str = "documents",
                      window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages, with the columns of ``docs``.

    ``remove`` is "documents", which leaves out every document with a hit, or
    "spans", which cuts the passages out of the text and keeps the rest.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")

    def clean(docs: DataFrame) -> DataFrame:
        found = benchmark_hits(docs, items, window)
        if remove == "documents":
            return found.where(~F.col("contaminated"))
        return found.withColumn("text", _cut("text", "hit_spans"))
    return keeping_own(docs, FOUND, clean)
