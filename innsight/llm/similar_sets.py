"""Documents linked by the Jaccard similarity of their word n-grams.

Two sets can only reach the threshold if they differ in few members. Small sets
enumerate their subsets with that few members left out and meet on a common
one. For large sets that would be too many subsets, so they are found through
inverted lists instead. The size that parts the two is the one with the lowest
estimated cost for the sizes at hand; sets just above it take part in both.

Lists are kept short by posting a set's rarest members first: a set has to post
one member more than it may miss, and members found in no other set use up
those places without any list. How often a member occurs is counted exactly on
a fixed share of all possible members. That share is well above the places to fill,
so that a text of its own needs no list at all and meets no other one by chance.

Sets that meet anywhere form a family. Families are compared exactly inside
tasks, by scanning the inverted lists of their members; a family too large for
one task is dealt out in pairs of blocks. Equal sets are one class throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import components
from innsight.llm.storage import split_by_marks, stored
from innsight.llm.words import mixed, phrase_hashes, small_batches, texts, word_hashes

# Sets up to this size are stored whole and may enumerate subsets.
LARGEST_LIGHT = 32
# Members that are compared in one task at once, in one block of a family.
BLOCK_MEMBERS = 4_000_000

_MEMBERS = 1 << 63  # members are hashes below this


def members(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct ``size``-word shingles, A-Z as a-z.

    A text with fewer words has its whole sequence as the only one.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = word_hashes(words)
    if len(words) < size:
        short = phrase_hashes(hashes, len(words))
        hashes = mixed(short, np.full(1, len(words), np.uint64))
    else:
        hashes = phrase_hashes(hashes, size)
    return np.unique(hashes >> np.uint64(1)).view(np.int64)


def _missing(n, percent: int):
    """Members that a set of ``n`` may lack in another one it links with."""
    return n * (100 - percent) // 100


def _counted_share(percent: int) -> float:
    """The share of all possible members whose occurrences are counted: 15 hundredths
    of all more than a set has to post."""
    return min(1.0, 0.15 + (100 - percent) / 100)


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row for each document: size and key of its set, the members that count
    for the inverted lists, and all members of a small set."""
    share = _counted_share(percent)
    counted = int(share * _MEMBERS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys, listed, small = [], [], [], []
            for text in texts(batch.column("text")):
                found = members(text, size)
                n.append(len(found))
                keys.append(xxhash.xxh64_intdigest(found.tobytes()) >> 1)
                places = max(int(np.searchsorted(found, counted)), _missing(len(found), percent) + 1)
                listed.append(found[:places])
                small.append(found if len(found) <= LARGEST_LIGHT else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(n, pa.int64()),
                 pa.array(keys, pa.int64()), pa.array([len(m) for m in listed], pa.int64()),
                 pa.array(listed, pa.list_(pa.int64())), pa.array(small, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_key", "n_listed", "listed", "small"])
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return docs.mapInArrow(build, "doc_id long, text_key long, n_shingles long, set_key long, "
                                  "n_listed long, listed array<long>, small array<long>")


def _light_limit(sets: DataFrame, percent: int, list_length: float) -> int:
    """The largest size that enumerates subsets, by least cost.

    A set costs its number of subsets, or its postings times the usual length of
    a list. Sets up to ``limit * 100 / percent`` enumerate too, to meet the rest.
    """
    sizes = dict(sets.where(F.col("n_shingles").between(1, LARGEST_LIGHT))
                 .groupBy("n_shingles").count().collect())
    subsets = lambda n: sum(comb(n, k) for k in range(_missing(n, percent) + 1))

    def cost(limit: int) -> float:
        return sum(count * ((subsets(n) if n * percent <= limit * 100 else 0)
                            + (list_length * (_missing(n, percent) + 1) if n > limit else 0))
                   for n, count in sizes.items())
    # Sets that may miss nothing only link with equal ones and need no lists.
    least = 100 // (100 - percent)
    return min(range(least, LARGEST_LIGHT * percent // 100 + 1), key=cost, default=least)


def _subset_edges(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """Small sets that have a subset of sufficient size in common."""
    def enumerate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, subsets = [], []
            for key, small in zip(*[c.to_pylist() for c in batch.columns]):
                whole = sum(small)
                for k in range(_missing(len(small), percent) + 1):
                    for left_out in combinations(small, k):
                        keys.append(key)
                        subsets.append(xxhash.xxh64_intdigest(str(whole - sum(left_out))) >> 1)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(subsets, pa.int64())],
                                             names=["set_key", "meeting"])
    small = (sets.where((F.col("n_shingles") > 0) & (F.col("n_shingles") * percent <= limit * 100))
             .select("set_key", "small").dropDuplicates(["set_key"]))
    return small.mapInArrow(enumerate_subsets, "set_key long, meeting long")


def _postings(sets: DataFrame, sizes: DataFrame, limit: int, percent: int) -> DataFrame:
    """The rarest shared members of each larger set, as far as it has to post.

    ``sets`` comes straight from the texts: the members that it lists are read twice,
    and making them again takes less than keeping them.
    """
    large = sets.where(F.col("n_shingles") > limit)
    rows = large.select("set_key", F.explode("listed").alias("meeting"))
    owner = F.shiftright("set_key", 23)  # 40 bits tell two owners apart and travel lighter
    shared = (rows.groupBy("meeting").agg(F.count("*").alias("n"), F.min(owner).alias("low"),
                                          F.max(owner).alias("high"))
              .where("low != high").select("meeting", "n"))
    counted = int(_counted_share(percent) * _MEMBERS)
    by_set = (rows.join(shared, "meeting").groupBy("set_key")
              .agg(F.sort_array(F.collect_set(F.struct(
                  (F.col("meeting") >= counted).alias("late"), "n", "meeting"))).alias("found")))
    places = (F.expr(f"n_shingles * {100 - percent} div 100") + 1
              - (F.col("n_listed") - F.size("found"))).cast("int")
    return (by_set.join(sizes, "set_key").where(places > 0)
            .select("set_key", F.explode(F.slice("found", 1, F.greatest(places, F.lit(1)))).alias("f"))
            .select("set_key", "f.meeting"))


class _Lists:
    """Inverted lists over some sets, for counting how much they share with one."""

    def __init__(self, sets: list[np.ndarray], rows: np.ndarray):
        joined = np.concatenate([sets[i] for i in rows])
        owners = np.repeat(np.arange(len(rows)), [len(sets[i]) for i in rows])
        order = np.argsort(joined, kind="stable")
        self.rows, self.members, self.owners = rows, joined[order], owners[order]

    def shared(self, one: np.ndarray) -> np.ndarray:
        """Members that ``one`` shares with each of the sets."""
        start = np.searchsorted(self.members, one)
        length = np.searchsorted(self.members, one, "right") - start
        offsets = np.repeat(start - np.cumsum(length) + length, length)
        return np.bincount(self.owners[offsets + np.arange(len(offsets))], minlength=len(self.rows))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of its group; links connect a group, exactly.

    Groups grow from one set at a time. Lists hold only sets without a group
    yet and are rebuilt when half of those are gone.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.full(len(sets), -1)
    lists = _Lists(sets, np.arange(len(sets)))
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], waiting = first, [first]
        while waiting:
            one = waiting.pop()
            free = group[lists.rows] < 0
            if not free.any():
                break
            if free.sum() * 2 < len(free):
                lists = _Lists(sets, lists.rows[free])
                free = np.ones(len(lists.rows), bool)
            both = lists.shared(sets[one])
            either = sizes[one] + sizes[lists.rows] - both
            new = lists.rows[free & (100 * both >= percent * either)]
            group[new] = first
            waiting.extend(new.tolist())
    return group


def _family_links(docs: DataFrame, families: DataFrame, size: int, percent: int,
                  block_members: int) -> DataFrame:
    """Edges that connect the linked sets of each family."""
    blocks = (families.groupBy("family").agg(F.sum("n_shingles").alias("total"))
              .select("family", F.ceil(F.col("total") / block_members).cast("int").alias("n_blocks")))
    block = F.expr("cast(pmod(set_key, n_blocks) as int)")
    # With several blocks, a set goes to each pair of blocks that has its own.
    others = F.when(F.col("n_blocks") > 1, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        F.array(F.lit(0)))
    placed = (families.join(blocks, "family").withColumn("other", F.explode(others))
              .where((block != F.col("other")) | (F.col("n_blocks") <= 2))
              .select("text_key", "doc_id", "set_key",
                      F.xxhash64("family", F.when(F.col("n_blocks") > 2, F.struct(
                          F.least(block, "other"), F.greatest(block, "other")))).alias("cell"))
              .distinct().groupBy("text_key", "doc_id", "set_key")
              .agg(F.collect_list("cell").alias("cells")))
    placed = stored(placed, "placed")
    texts_of = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    candidates, _ = split_by_marks(texts_of, placed, "text_key", "doc_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [members(t, size).tobytes() for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"),
                                              pa.array(found, pa.binary())],
                                             names=["doc_id", "text_key", "members"])
    found = candidates.mapInArrow(build, "doc_id long, text_key long, members binary")
    rows = (found.alias("d").join(placed.alias("p"), (F.col("d.text_key") == F.col("p.text_key"))
                                  & F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")))
            .select("set_key", "cells", "members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for _, own in groupby(stream, key=lambda r: r[0]):
            sets = {key: np.frombuffer(found, np.int64) for _, key, found in own}
            keys = np.array(list(sets), np.int64)
            root = keys[linked_groups(list(sets.values()), percent)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(root)], names=["a", "b"])
    return (rows.select(F.explode("cells").alias("cell"), "set_key", "members")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, "a long, b long"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80,
                      block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id``, ``text_key`` (a hash of its text) and ``group_key`` (one for
    each component, also where ids are NULL or stand on different texts).

    Documents link when their shingle sets have at least ``percent`` hundredths
    of their union in common; ``component_id`` is the smallest ``doc_id`` that
    links lead to, the document's own included. Texts without words, NULL texts
    among them, link with nothing. Equal texts link whatever their ids; a
    component without any id has none.
    """
    built = _sets(docs, size, percent)
    sets = stored(built.drop("listed"), "sets")
    limit = _light_limit(sets, percent, list_length=4.0)
    sizes = sets.select("set_key", "n_shingles", "n_listed").distinct()
    meetings = stored(_subset_edges(sets, limit, percent).union(
        _postings(built, sizes, limit, percent)), "meetings")
    hubs = (meetings.groupBy("meeting").agg(F.min("set_key").alias("b"), F.max("set_key").alias("high"))
            .where("b != high").select("meeting", "b"))
    families = components(meetings.join(hubs, "meeting").select(F.col("set_key").alias("a"), "b"))
    families = families.union(families.select("root", "root").distinct()).toDF("set_key", "family")
    one_each = sets.groupBy("set_key", "n_shingles").agg(
        F.min(F.struct("text_key", "doc_id")).alias("one"))
    families = stored(one_each.join(families, "set_key")
                      .select("set_key", "n_shingles", "family", "one.*"), "families")
    links = components(_family_links(docs, families, size, percent, block_members))
    rows = (sets.drop("n_listed", "small").join(links.withColumnRenamed("node", "set_key"), "set_key", "left")
            .withColumn("root", F.coalesce("root", "set_key")))
    least = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"), "text_key", F.col("root").alias("group_key"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group that ``similar_documents`` links.

    The row with the smallest ``doc_id`` stays, of several such the one whose
    text has the smallest hash; of rows equal in both, any one. Documents
    without words are groups of their own.
    """
    rows = stored(similar_documents(docs, size, percent), "similar")
    first = rows.where("n_shingles > 0").groupBy("group_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"))
    empty = rows.where("n_shingles = 0").select(F.struct("doc_id", "text_key").alias("first"))
    chosen = stored(first.select("first").union(empty.distinct()).select("first.*"), "chosen")
    # Only rows that may have to go are joined with the chosen ones.
    key = [rows["text_key"] == chosen["text_key"], rows["doc_id"].eqNullSafe(chosen["doc_id"])]
    gone = rows.join(chosen, key, "left_anti")
    keyed = docs.withColumn("_text_key", F.xxhash64("text")).withColumn("_doc_id", F.col("doc_id").cast("long"))
    doubtful, kept = split_by_marks(keyed, gone.select(F.col("text_key").alias("_text_key"),
                                                       F.col("doc_id").alias("_doc_id")),
                                    "_text_key", "_doc_id")
    stays = (doubtful["_text_key"] == chosen["text_key"]) & doubtful["_doc_id"].eqNullSafe(chosen["doc_id"])
    kept = kept.union(doubtful.join(chosen, stays, "left_semi")).select(*docs.columns)
    again = (rows.join(chosen, (rows["text_key"] == chosen["text_key"])
                       & rows["doc_id"].eqNullSafe(chosen["doc_id"]), "left_semi")
             .where("n_shingles > 0").groupBy("doc_id", "text_key").count().where("count > 1"))
    return kept if again.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
