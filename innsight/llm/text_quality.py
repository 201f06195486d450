"""Quality rules for documents, in native column expressions only.

Two kinds of rule decide whether a document stays. The base rules count words
and repetition. The divergence rule compares two histograms of the document,
its character classes and its common words, with those of each reference
language by Jensen-Shannon distance; a document far from every language in
either of them is rejected. Short documents give noisy histograms, so the
divergence rule only speaks from a minimum length on. Common words say nothing
about a document in a language without a reference.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.storage import stored

# White space that separates words: space, tab, line feed, vertical tab, form
# feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# Character classes of the first histogram; what they leave is "other".
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "digit": r"\p{Nd}+",
    "space": SPACES, "mark": r"[.,;:!?'\"()\-]+", "symbol": SYMBOLS,
}

# Frequent function words of each language, the bins of the second histogram.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se"],
}
_BINS = sorted({w for words in COMMON_WORDS.values() for w in words})


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the rules; the defaults are the production values.

    ``max_character_distance`` and ``max_word_distance`` bound the distance to
    the nearest reference language (0 is equal, 1 is disjoint).
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    window: int = 8
    min_characters: int = 300
    max_character_distance: float = 0.27
    min_compared_words: int = 100
    max_word_distance: float = 0.24


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once.

    A column that a lambda refers to may be inlined there by the optimizer and
    computed again for each element; a lambda's own variable never is.
    """
    return F.transform(F.array(value), use)[0]


def _length(text: Column) -> Column:
    return F.length(text).cast("double")


def _character_counts(text: Column) -> Column:
    """Characters of each class, then all others; each class is cut out before the next."""
    def count(rest: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(_length(rest))
        return _with(F.struct(rest.alias("a"), F.regexp_replace(rest, patterns[0], "").alias("b")),
                     lambda r: F.concat(F.array(_length(r["a"]) - _length(r["b"])),
                                        count(r["b"], patterns[1:])))
    return count(text, list(CHARACTER_CLASSES.values()))


def _word_counts(words: Column) -> Column:
    """Occurrences of each common word, as written or with a capital, then of all others."""
    either = [*_BINS, *(w.capitalize() for w in _BINS)]
    common = F.filter(words, lambda w: w.isin(either))
    spaced = F.lower(F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")))

    def count(text: Column) -> Column:
        return F.array(*[(_length(text) - _length(F.replace(text, F.lit(f" {w} "), F.lit(""))))
                         / (len(w) + 2) for w in _BINS])
    return _with(spaced, lambda t: _with(count(t), lambda c: F.concat(
        c, F.array(F.size(words).cast("double") - _total(c)))))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def _shares(counts: Column) -> Column:
    pair = F.struct(counts.alias("counts"), F.greatest(_total(counts), F.lit(1.0)).alias("total"))
    return _with(pair, lambda p: F.transform(p["counts"], lambda x: x / p["total"]))


def distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (root of the divergence in bits) to fixed shares."""
    def part(p: Column, q: Column) -> Column:
        half = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / half)).otherwise(0.0)
                + F.when(q > 0, q * F.log2(q / half)).otherwise(0.0)) / 2
    fixed = F.array(*[F.lit(float(x)) for x in reference])
    return F.sqrt(F.greatest(_total(F.zip_with(shares, fixed, part)), F.lit(0.0)))


def _nearest(shares: Column, references: list[list[float]]) -> Column:
    """Distance to the nearest reference; NULL, which no rule rejects, without any."""
    found = [distance(shares, r) for r in references]
    if not found:
        return F.lit(None).cast("double")
    return F.least(*found) if len(found) > 1 else found[0]


def _repeated_words(docs: DataFrame, window: int) -> DataFrame:
    """Add ``n_repeat_words``: words inside any window that occurs twice or more.

    Windows are compared by a 64-bit hash within their document. Only documents
    with an equal pair sort their windows.
    """
    def windows(hashes: Column) -> Column:
        def wider(h: Column, width: int) -> Column:
            step = min(width, window - width)
            if not step:
                return h
            return _with(F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))),
                         lambda longer: wider(longer, width + step))
        last, hashes = F.size(hashes) - (window - 1), wider(hashes, 1)
        return F.when(last > 0, F.slice(hashes, 1, F.greatest(last, F.lit(0))))

    def repeated_starts(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def pick(rows: Column) -> Column:
            same = lambda x, k: F.get(rows, k)["h"].eqNullSafe(x["h"])
            return F.filter(F.transform(rows, lambda x, k: F.when(
                same(x, k - 1) | same(x, k + 1), x["i"])), lambda i: i.isNotNull())
        return F.when(F.size(F.array_distinct(found)) < F.size(found),
                      F.sort_array(_with(ordered, pick)))

    def words_inside(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.least(
            F.lit(window), F.coalesce(F.get(starts, k + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    total = _with(_with(_with(hashes, windows), repeated_starts), words_inside)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["character_shares", "word_shares"]
VERDICT = ["base_failed", "kept", "character_distance", "word_distance"]


def measured(docs: DataFrame, window: int = QualityRules.window) -> DataFrame:
    """Every row of ``docs`` with its counts and the shares of both histograms.

    Columns of ``docs`` pass through, except those named like a column this
    module adds. A NULL text counts as empty.
    """
    docs = docs.drop(*COUNTS, *SHARES, *VERDICT)
    lines = F.filter(F.split("_text", "\n"),
                     lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    docs = (docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("_text"))
            .withColumn("_words", F.filter(F.split("_text", SPACES), lambda w: w != ""))
            .withColumn("_lines", lines)
            .withColumn("_characters", _character_counts(F.col("_text"))))
    symbol = list(CHARACTER_CLASSES).index("symbol")
    return (_repeated_words(docs, window)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.col("_characters")[symbol].cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines")))
                        .cast("long"))
            .withColumn("character_shares", _shares(F.col("_characters")))
            .withColumn("word_shares", _shares(_word_counts(F.col("_words"))))
            .select("row.*", *COUNTS, *SHARES))


def language_references(rows: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Mean histogram shares of each reference language over all its documents.

    ``rows`` come from ``measured``. One row for each language of
    ``COMMON_WORDS`` reaches the caller, whatever the size of the corpus.
    Languages without documents are absent.
    """
    sizes = [len(CHARACTER_CLASSES) + 1, len(_BINS) + 1]
    means = [F.array(*[F.avg(F.col(name)[i]) for i in range(n)]) for name, n in zip(SHARES, sizes)]
    found = (rows.where(F.col("lang").isin(*COMMON_WORDS) & (F.col("n_words") > 0))
             .groupBy("lang").agg(*[m.alias(name) for m, name in zip(means, SHARES)]))
    return {r["lang"]: (r[SHARES[0]], r[SHARES[1]]) for r in found.collect()}


def judged(rows: DataFrame, references: dict, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``measured`` with distances and verdict in place of the shares.

    Texts without words fail the base rules. Without any reference language
    the divergence rule rejects nothing. A document whose ``lang`` has no reference is
    not judged by its common words; one without ``lang`` is.
    """
    failed = ((F.col("n_words") < rules.min_words)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeated_percent))
    far = (((F.col("word_chars") >= rules.min_characters)
            & (F.col("character_distance") > rules.max_character_distance))
           | ((F.col("lang").isNull() | F.col("lang").isin(*references))
              & (F.col("n_words") >= rules.min_compared_words)
              & (F.col("word_distance") > rules.max_word_distance)))
    nearest = {f"{name.split('_')[0]}_distance": _nearest(F.col(name), [r[k] for r in
                                                                        references.values()])
               for k, name in enumerate(SHARES)}
    return (rows.withColumns(nearest).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~F.coalesce(far, F.lit(False)))
            .select(*[c for c in rows.columns if c not in SHARES], *VERDICT))


def quality(docs: DataFrame, rules: QualityRules = QualityRules(),
            keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with counts, distances and the verdict ``kept``.

    ``docs`` needs ``text`` and ``lang``. The texts are read once: their
    measures are stored, and references and verdicts come from the stored rows.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    rows = measured(docs, rules.window)
    rows = stored(rows if keep_text else rows.drop("text"), "quality")
    return judged(rows, language_references(rows), rules)
