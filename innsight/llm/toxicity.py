"""Toxicity scores from weak supervision.

Many simple voters look at a text: stems of a lexicon, each once as "stands here"
and once as "stands here again", and patterns. Single votes are unreliable and
partly say the same. A generative model of the votes estimates how often each
voter fires on toxic and on other texts and how voters go together, which gives
every training text a probable label. A linear classifier learns those labels from
the counts of all stems and patterns, and scores texts of any length.

Stems are starts of words. Besides those given, they are found in labelled texts,
as starts that stand almost only in toxic ones; so words keep being recognised with
other endings. Only letters and punctuation of a text count, not its language,
source or id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.words import small_batches

# Starts of common insults in English, German, French and Spanish.
STEMS = ("asshole", "bastard", "bitch", "cretin", "dumbass", "idiot", "imbecil", "jackass", "loser",
         "moron", "scum", "stupid", "arschloch", "dummkopf", "mistkerl", "trottel", "connard", "crétin",
         "salaud", "cabrón", "estúpid", "gilipollas")
# Ways of writing that often go with insults.
PATTERNS = {
    "shouting": r"(?:\b[A-Z]{4,}\b\W+){2,}",
    "exclaiming": r"[!?]{3,}",
    "telling off": r"(?i)\b(?:shut up|get lost|go away|hate you|halt die klappe|ta gueule|cállate)\b",
    "addressing": r"(?i)\b(?:you are|you're|du bist|tu es|eres) (?:an? |so |ein |une? )?\w+[!]",
}
LENGTHS = range(3, 9)  # letters of a stem
# Labelled rows that the classifier is fitted on at most, chosen by a hash of their id.
MOST_LABELLED = 20_000
# A found stem stands in so many places of toxic texts at least, and this many times as
# often as in other texts.
LEAST_PLACES, LEAST_ODDS = 5, 10.0
ADDED = ["score", "predicted"]

_WORD = re.compile(r"[^\W\d_]+")


def _starts(word: str) -> list[str]:
    return [word[:n] for n in LENGTHS if n <= len(word)]


def _best_stems(found: dict[str, tuple[int, int]], cost: float, price: int) -> list[str]:
    """Of word starts that continue each other, those that tell toxic texts best.

    ``found`` gives how often each start stands in toxic and in other texts. A stem
    is worth its places in toxic texts, less ``cost`` for each place in others and
    ``price`` for being one more; a start gives way to its continuations when these
    are worth as much together.
    """
    worth: dict[str, float] = {}
    chosen: dict[str, list[str]] = {}
    for start in sorted(found, key=lambda s: (-len(s), s)):
        toxic, other = found[start]
        own = toxic - cost * other - price
        if own > max(worth.get(start, 0), 0):
            worth[start], chosen[start] = own, [start]
        if start in worth and len(start) > LENGTHS[0]:
            shorter = start[:-1]
            worth[shorter] = worth.get(shorter, 0) + worth[start]
            chosen.setdefault(shorter, []).extend(chosen[start])
    return sorted(s for start, stems in chosen.items() if len(start) == LENGTHS[0] for s in stems)


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on other texts, and how much of its
    vote is its own."""

    share: float
    toxic: np.ndarray
    other: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance that a text is toxic; a voter that doesn't fire abstains."""
        odds = votes @ (self.weight * np.log(self.toxic / self.other))
        return 1 / (1 + np.exp(-np.clip(odds + np.log(self.share / (1 - self.share)), -30, 30)))


def _correlation(votes: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Correlation of the voters over texts that count by ``chance``."""
    total = chance.sum() + 1e-9
    mean = chance @ votes / total
    spread = (votes * chance[:, None]).T @ votes / total - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-6))
    found = spread / np.outer(scale, scale)
    # In few texts, voters seem to go together by chance.
    return np.where(found > max(0.1, 3 / np.sqrt(total)), np.minimum(found, 1), 0)


def fit_label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> LabelModel:
    """Expectation maximisation over votes (texts by voters, 0 or 1).

    ``start`` holds first guesses of the labels; their share of toxic texts stays. What correlated voters say
    together counts once: a voter's weight falls with the correlation that is left
    within toxic and within other texts.
    """
    chance = start.astype(float)
    share = float(np.clip(chance.mean(), 0.001, 0.999))
    for _ in range(rounds):
        rates = [(c @ votes + 0.05) / (c.sum() + 1) for c in (chance, 1 - chance)]
        together = (_correlation(votes, chance) + _correlation(votes, 1 - chance)) / 2
        np.fill_diagonal(together, 1)
        model = LabelModel(share, *[np.clip(r, 1e-5, 1 - 1e-5) for r in rates], 1 / together.sum(axis=1))
        chance = model.posterior(votes)
    return model


def fit_linear(counts: np.ndarray, target: np.ndarray, penalty: float = 1.0,
               rounds: int = 25) -> np.ndarray:
    """Logistic regression on probable labels by Newton's method; the last weight is the bias."""
    x = np.hstack([counts, np.ones((len(counts), 1))])
    ridge = np.diag([*[penalty] * counts.shape[1], 1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


class Counts:
    """Counts how often the stems and patterns stand in a text."""

    def __init__(self, stems):
        stems = {s.lower()[:LENGTHS[-1]] for s in stems}
        # A stem that continues another one adds nothing.
        self.stems = sorted(s for s in stems if not stems.intersection(_starts(s)[:-1]))
        self.places = {s: i for i, s in enumerate(self.stems)}
        self.patterns = [re.compile(p) for p in PATTERNS.values()]
        self.known: dict[str, int] = {}  # words seen before, with the place of their stem

    def stem(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = next((self.places[s] for s in _starts(word) if s in self.places), -1)
            self.known[word] = found
        return found

    def of(self, text: str) -> np.ndarray:
        found = np.zeros(len(self.places) + len(self.patterns))
        for word in _WORD.findall(text.lower()):
            place = self.stem(word)
            if place >= 0:
                found[place] += 1
        found[len(self.places):] = [sum(1 for _ in p.finditer(text)) for p in self.patterns]
        return found


def _fitted(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of the classifier for texts with these counts.

    The given labels are two more voters, one for each label, whose errors the
    model estimates too. Without texts of both labels, any two different stems make
    a text toxic.
    """
    if len(np.unique(labels)) < 2:
        return np.array([2.5] * counts.shape[1] + [-3.0])
    votes = np.column_stack([counts > 0, counts > 1, labels, 1 - labels]).astype(float)
    return fit_linear(np.log1p(counts), fit_label_model(votes, labels).posterior(votes))


def _found_stems(learned: DataFrame, n_toxic: int, n_other: int) -> list[str]:
    """Starts of words that tell the toxic texts among ``learned``.

    A word counts once for each different word before it, so that copies of one text
    don't make its words telling.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = set()
            for toxic, text in zip(*[c.to_pylist() for c in batch.columns]):
                words = _WORD.findall((text or "").lower())
                rows.update(zip(words, ["", *words], [toxic] * len(words)))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32()))],
                names=["word", "before", "toxic"])
    found = learned.mapInArrow(pairs, "word string, before string, toxic int").distinct()
    words = found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    starts = F.transform(F.sequence(F.lit(LENGTHS[0]), F.least(F.length("word"), F.lit(LENGTHS[-1]))),
                         lambda n: F.col("word").substr(F.lit(1), n))
    cost = LEAST_ODDS * n_toxic / n_other
    telling = (words.where(F.length("word") >= LENGTHS[0])
               .select(F.explode(starts).alias("start"), "toxic", "other")
               .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where((F.col("toxic") >= LEAST_PLACES) & (F.col("toxic") >= cost * (F.col("other") + 0.5))))
    return _best_stems({r["start"]: (r["toxic"], r["other"]) for r in telling.collect()}, cost, LEAST_PLACES)


def learn(docs: DataFrame, labels: DataFrame, stems=STEMS,
          most_labelled: int = MOST_LABELLED) -> tuple[list[str], np.ndarray]:
    """Stems and weights of a classifier for the column ``toxic`` (0 or 1) of ``labels``.

    It is fitted on the texts of at most ``most_labelled`` rows of ``labels``; only
    counts of words and stems reach the driver. An id that is labelled twice counts as
    toxic if any label says so; NULL ids and labels are left out.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    learned = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sizes = dict(learned.groupBy("toxic").count().collect())
    if sizes.get(0) and sizes.get(1):
        stems = [*stems, *_found_stems(learned, sizes[1], sizes[0])]
    stems = Counts(stems).stems

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(stems)
        for batch in small_batches(batches):
            found = [counts.of(t or "").astype(int) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))],
                                             names=["toxic", "counts"])
    rows = learned.mapInArrow(count, "toxic int, counts array<int>").collect()
    counts = np.array([r["counts"] for r in rows], float).reshape(len(rows), len(stems) + len(PATTERNS))
    return stems, _fitted(counts, np.array([r["toxic"] for r in rows], float))


def with_scores(docs: DataFrame, stems: list[str], weights: np.ndarray) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1, higher: rather toxic) and
    ``predicted`` (1 from 0.5 on), in place of columns of those names.

    A NULL text scores like an empty one.
    """
    docs = docs.drop(*ADDED)
    own = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counts(stems)
        for batch in small_batches(batches):
            counts = [counter.of(t or "") for t in batch.column("text").to_pylist()]
            odds = np.log1p(np.array(counts).reshape(-1, len(weights) - 1)) @ weights[:-1] + weights[-1]
            found = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in own], pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                names=[*own, *ADDED])
    schema = docs.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return docs.mapInArrow(score, schema)
