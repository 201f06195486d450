"""Rearranged texts that teach a model to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves
to the end, behind markers. Cuts are drawn in code points or in bytes, while
texts are held as UTF-8. Between the two a sparse index converts: it records only
the characters of more than one byte and how many bytes they add, so that plain
ASCII stretches need nothing but a sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.words import small_batches, texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = ["n", "form", "prefix_chars", "middle_chars", "output"]


class PlaceIndex:
    """Code-point and byte places of one UTF-8 text, from its multibyte characters."""

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, np.uint8)
        self.byte_places = np.flatnonzero(codes >= 0xC0)
        leads = codes[self.byte_places]
        excess = 1 + (leads >= 0xE0).astype(np.int64) + (leads >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])  # of the first k such characters
        self.char_places = self.byte_places - self.excess[:-1]
        self.length = len(text) - int(self.excess[-1])

    def to_bytes(self, chars):
        """Byte places of cuts before the given code points."""
        return chars + self.excess[np.searchsorted(self.char_places, chars)]

    def to_chars(self, places):
        """Code points before byte places; a place inside a character counts as its start."""
        before = np.searchsorted(self.byte_places, places)
        starts = np.concatenate([[0], self.char_places])[before]
        return np.maximum(places - self.excess[before], starts)


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1,
                   unit: str = "characters") -> DataFrame:
    """Every row of ``docs`` with its text rearranged, in place of ``text``.

    ``percent`` hundredths of the texts are cut, ``suffix_first`` hundredths of
    those put the suffix first ("spm", the rest is "psm"); all others, empty and
    NULL texts and those that hold a marker stay as they are ("plain"). The draws
    depend on ``seed`` and ``doc_id`` alone, so that a rerun gives the same cuts
    and rows with one id share them; a NULL id draws like an empty one. With
    ``unit`` "bytes", cuts are drawn over bytes and moved back to the start of the
    character they fall in.

    Adds ``n`` (code points), ``form``, ``prefix_chars`` and ``middle_chars`` (NULL
    if plain) and ``output``; columns of those names are replaced.
    """
    if unit not in ("characters", "bytes"):
        raise ValueError(f"unit is 'characters' or 'bytes', not {unit!r}")
    docs = docs.drop(*ADDED)
    own = [c for c in docs.columns if c != "text"]
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def rearranged(name: str, text: bytes) -> tuple:
        index = PlaceIndex(text)
        draw = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
        first, second, cut, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
        if (not text or cut % 100 >= percent
                or any(m in text for m in (prefix_mark, suffix_mark, middle_mark))):
            return index.length, "plain", None, None, text
        size = index.length if unit == "characters" else len(text)
        cuts = np.sort([first % (size + 1), second % (size + 1)])
        chars = cuts if unit == "characters" else index.to_chars(cuts)
        a, b = index.to_bytes(chars).tolist()
        prefix, middle, suffix = prefix_mark + text[:a], middle_mark + text[a:b], suffix_mark + text[b:]
        spm = order % 100 < suffix_first
        return (index.length, "spm" if spm else "psm", int(chars[0]), int(chars[1] - chars[0]),
                (suffix + prefix if spm else prefix + suffix) + middle)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names = batch.column("_name").to_pylist()
            rows = [rearranged(name or "", text) for name, text in zip(names, texts(batch.column("text")))]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in own], pa.array(n, pa.int64()), pa.array(form),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())], names=[*own, *ADDED])
    schema = docs.select(*own).schema
    for name, kind in zip(ADDED, ["long", "string", "long", "long", "string"]):
        schema = schema.add(name, kind)
    return docs.withColumn("_name", F.col("doc_id").cast("string")).mapInArrow(build, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    prefix = F.when(form == "spm", between(PREFIX, MIDDLE)).otherwise(between(PREFIX, SUFFIX))
    suffix = F.when(form == "spm", between(SUFFIX, PREFIX)).otherwise(between(SUFFIX, MIDDLE))
    whole = F.concat(prefix, F.substring_index(output, MIDDLE, -1), suffix)
    return F.when(form == "plain", output).otherwise(whole)
