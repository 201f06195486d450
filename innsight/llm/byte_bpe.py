"""Byte-level BPE by dynamic programming over prefixes.

A sequence of tokens is what the merge rules produce exactly when each pair of
neighbours is: no merge would have joined bytes across their border. So every
prefix of a piece has one valid last token, and ``PrefixTokens`` stores it for
each prefix. Appending bytes extends the table, cutting bytes off shortens it,
and neither touches what stands before, which makes edits local.

Texts are first split by a pattern, and each match is encoded by itself.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from innsight.llm.words import prepared, small_batches

# How texts are cut into pieces for the 50k vocabularies of this kind.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_NEVER = 1 << 62
START = -1  # in place of a token's id: nothing stands before

# Words share their beginnings; tables of so many first bytes, and of twice as
# many, are kept and extended.
SHARED_PREFIX = 5

# Text that neither starts nor ends in white space. Between two such texts a
# single space always starts a new piece of the pattern above.
_PLAIN = regex.compile(r"[!-~\xC0-\u167F](?:.*[!-~\xC0-\u167F])?", regex.DOTALL).fullmatch


class _NotPlain(Exception):
    """The text has to be split as a whole."""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line.

    The file lies where the calling program runs; tasks get its contents.
    """
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Vocabulary:
    """Ranks, and for each token how the merges build it up."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        # Longest token that ends in these two bytes; no longer one need be tried.
        self.longest: dict[bytes, int] = {}
        for token in ranks:
            self.longest[token[-2:]] = max(len(token), self.longest.get(token[-2:], 1))
        self.borders: dict[tuple[int, int], bool] = {}
        self.edges: dict[bytes, tuple[list, list]] = {}

    def edge_parts(self, token: bytes) -> tuple[list, list] | None:
        """The parts that hold the last byte, and those that hold the first.

        Each comes with the rank of the merge that ends it; the token itself is
        never ended. None if merging the token's bytes gives something else.
        """
        if token not in self.edges:
            parts = [token[i:i + 1] for i in range(len(token))]
            last, first = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i)
                               for i in range(len(parts) - 1))
                if rank == _NEVER:
                    break
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole = len(parts) == 1
            self.edges[token] = ([*last, (token, _NEVER)], [*first, (token, _NEVER)]) if whole else None
        return self.edges[token]

    def border_holds(self, left: int, right: int) -> bool:
        """Whether the merges leave the tokens with these ids apart when they meet.

        ``START`` on the left stands for the start of the string; then it only
        matters that the merges make the right token at all.
        """
        if len(self.borders) > 500_000:
            self.borders.clear()
        token = self.tokens[right]
        known = self.borders[left, right] = self.edge_parts(token) is not None and (
            left == START or self._border_holds(self.tokens[left], token))
        return known

    def _border_holds(self, left: bytes, right: bytes) -> bool:
        ends, starts = self.edge_parts(left)[0], self.edge_parts(right)[1]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            # Equal ranks merge from the left: the left token's own merge comes
            # before one across the border, the right token's own after it.
            across = self.ranks.get(a + b, _NEVER)
            if across < a_until and across <= b_until and across != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1


class PrefixTokens:
    """The id of the last token of every prefix of a growing byte string."""

    __slots__ = ("vocabulary", "piece", "last")

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [START]
        if piece:
            self.append(piece)

    def copy(self) -> PrefixTokens:
        """A table of its own with the same prefixes."""
        other = PrefixTokens(self.vocabulary)
        other.piece, other.last = self.piece, self.last.copy()
        return other

    def append(self, more: bytes) -> None:
        """Extend the string; the tokens of its earlier prefixes stay."""
        v, last, start = self.vocabulary, self.last, len(self.piece)
        self.piece = piece = self.piece + more
        ranks, borders, longest = v.ranks, v.borders, v.longest
        for end in range(start + 1, len(piece) + 1):
            begin = end - longest.get(piece[end - 2:end] if end > 1 else b"", 1)
            for begin in range(begin if begin > 0 else 0, end):
                rank = ranks.get(piece[begin:end])
                if rank is not None:
                    holds = borders.get((last[begin], rank))
                    if holds or holds is None and v.border_holds(last[begin], rank):
                        last.append(rank)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Change bytes ``start`` to ``end``; prefixes before ``start`` are kept."""
        rest = new + self.piece[end:]
        self.piece, self.last = self.piece[:start], self.last[:start + 1]
        self.append(rest)

    def ids(self) -> list[int]:
        """Token ids of the whole string, read back from its end."""
        found, at = [], len(self.piece)
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.tokens[self.last[at]])
        return found[::-1]


class Encoder:
    """Encodes and decodes texts; pieces already seen are looked up."""

    def __init__(self, ranks: dict[bytes, int], cached_pieces: int = 250_000):
        self.vocabulary = Vocabulary(ranks)
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.cached_pieces = cached_pieces
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        # When one of these is full it becomes the earlier one, from which what
        # is used again moves on; frequent words are so never encoded anew.
        self.earlier_pieces: dict[str, bytes] = {}
        self.earlier_words: dict[str, bytes] = {}
        self.beginnings: dict[bytes, PrefixTokens] = {}

    def _piece(self, piece: str) -> bytes:
        if piece in self.earlier_pieces:
            self.pieces[piece] = packed = self.earlier_pieces[piece]
            return packed
        data = piece.encode()
        rank = self.vocabulary.ranks.get(data)
        ids = [rank] if rank is not None else self._prefixes(data).ids()
        packed = np.array(ids, "<u4").tobytes()
        if len(data) <= 64:
            self.pieces[piece] = packed
        return packed

    def _prefixes(self, data: bytes) -> PrefixTokens:
        """The table of a piece, grown from that of its beginning if known."""
        table = PrefixTokens(self.vocabulary)
        for end in (SHARED_PREFIX, 2 * SHARED_PREFIX):
            if len(data) < end:
                break
            known = self.beginnings.get(data[:end])
            if known is None:
                table = table.copy()
                table.append(data[end - SHARED_PREFIX:end])
                self.beginnings[data[:end]] = table
            else:
                table = known
        table = table.copy()
        table.append(data[len(table.piece):])
        return table

    def _text(self, text: str) -> bytes:
        known, encode = self.pieces.get, self._piece
        return b"".join([known(p) or encode(p) for p in self.find(text)])

    def _word(self, word: str) -> bytes:
        """Tokens of a word after a space; a border stands before such a space."""
        if word in self.earlier_words:
            self.words[word] = packed = self.earlier_words[word]
            return packed
        letters = word.rstrip(".,")
        if letters.isascii() and letters.isalpha():  # the usual case needs no pattern
            pieces = [" " + letters, word[len(letters):]]
            packed = b"".join([self.pieces.get(p) or self._piece(p) for p in pieces if p])
        elif _PLAIN(word):
            packed = self._text(" " + word)
        else:
            raise _NotPlain
        if len(word) <= 64:
            self.words[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, without special tokens."""
        if len(self.words) > self.cached_pieces:
            self.earlier_words, self.words = self.words, {}
        if len(self.pieces) > self.cached_pieces:
            self.earlier_pieces, self.pieces = self.pieces, {}
        if len(self.beginnings) > self.cached_pieces // 2:
            self.beginnings.clear()
        first, *words = text.split(" ")
        known, encode = self.words.get, self._word
        try:
            if words and not _PLAIN(first):
                raise _NotPlain
            packed = self._text(first) + b"".join([known(w) or encode(w) for w in words])
        except _NotPlain:
            packed = self._text(text)
        return np.frombuffer(packed, "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


def encoded(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = True) -> DataFrame:
    """Every row of ``docs`` with its text's tokens in place of the text.

    Adds ``n_tokens``, ``token_ids`` (unless ``keep_ids`` is false),
    ``ids_sha256`` over the ids as little-endian unsigned 32-bit integers, and
    ``decoded_sha256`` over the bytes that the ids decode to. Columns of those
    names are replaced, all others pass through. NULL texts count as empty and
    have no tokens.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast([ranks])
    added = ["n_tokens long", *["token_ids array<int>"] * keep_ids, "ids_sha256 string",
             "decoded_sha256 string"]
    docs = docs.drop(*[a.split()[0] for a in added], "token_ids")
    others = [c for c in docs.columns if c != "text"]
    kept = docs.select(*others).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prepared(shared, Encoder)
        for batch in small_batches(batches):
            n, ids, digests, decoded = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = encoder.encode(text or "")
                n.append(len(found))
                if keep_ids:
                    ids.append(found.astype(np.int32))
                digests.append(hashlib.sha256(found.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(found)).hexdigest())
            new = {"n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(digests, pa.string()),
                   "decoded_sha256": pa.array(decoded, pa.string())}
            if keep_ids:
                new["token_ids"] = pa.array(ids, pa.list_(pa.int32()))
            names = [a.split()[0] for a in added]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], *[new[a] for a in names]],
                names=[*others, *names])

    schema = T.StructType([*kept, *T.StructType.fromDDL(", ".join(added))])
    return docs.mapInArrow(encode, schema)
