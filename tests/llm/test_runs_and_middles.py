"""Periodic runs and fill-in-the-middle examples against plain versions of both."""

import hashlib
import random

import numpy as np
import pytest

from innsight.llm import fill_in_middle, periodic_runs


def plain_runs(words, shortest):
    found, covered = set(), set()
    for period in range(1, len(words) // 2 + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        start = 0
        while start < len(words):
            stop = start
            while same[stop]:
                stop += 1
            length = stop + period - start
            # The run of a shorter period is also found with its multiples.
            if stop > start and length >= 2 * period and (start, length) not in covered:
                covered.add((start, length))
                if length >= shortest:
                    found.add((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_all_pairs_of_places():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 36))]
        if len(words) > 4 and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 2)
            for i in range(start, len(words)):
                words[i] = words[start + (i - start) % period]
        for shortest in (2, 5, 12):
            want = plain_runs(words, shortest)
            assert [tuple(r) for r in periodic_runs.runs(words, shortest).tolist()] == want
            texts = [b"w%d" % w for w in words]
            assert [tuple(r) for r in periodic_runs.word_runs(texts, shortest).tolist()] == want


def test_texts_lose_repeats_of_a_period(spark, docs):
    rows = {r.doc_id: r for r in periodic_runs.without_runs(docs).where("doc_id > 2").collect()}
    assert rows[10].text == "x" and rows[10].n_words == 200 and "site" in rows[10]
    assert [tuple(r) for r in rows[10].runs] == [(0, 200, 1)]
    assert rows[4].text == "" and rows[4].n_words == 0 and rows[4].runs == []
    assert len(rows[9].text.split()) == 30_000  # very long, without a run
    loop = " ".join(["lead", *["a b c d e f g"] * 3, "a", "tail"])  # invented
    got = periodic_runs.run_digests(spark.createDataFrame(
        [(1, loop), (2, loop + " " + "z " * 30), (3, None)], "doc_id long, text string")).collect()
    first, second, empty = sorted(got, key=lambda r: r.doc_id)
    assert first[1:6] == (1, 1, 22, 7, 3142)
    assert first.runs_sha256 == hashlib.sha256(b"1,22,7\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"lead a b c d e f g tail").hexdigest()
    assert second[1:6] == (2, 24, 30, 1, 30_000)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(empty) == (3, 0, None, None, None, None, nothing, nothing)


def test_runs_of_no_rows(no_docs):
    assert periodic_runs.run_digests(no_docs).count() == 0
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0


def test_places_convert_both_ways():
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choices("aé日🙂 b", k=rng.randint(0, 30)))
        data, index = text.encode(), fill_in_middle.PlaceIndex(text.encode())
        assert index.length == len(text)
        assert index.to_bytes(np.arange(len(text) + 1)).tolist() == [
            len(text[:i].encode()) for i in range(len(text) + 1)]
        assert index.to_chars(np.arange(len(data) + 1)).tolist() == [
            len(data[:i].decode(errors="ignore")) for i in range(len(data) + 1)]


@pytest.mark.parametrize("unit", ["characters", "bytes"])
def test_middles_move_to_the_end_and_back(spark, docs, unit):
    rows = [(i, "héllo wörld 日本 🙂 " * (i % 5)) for i in range(300)] + [(300, "a <S> marker")]
    rows += [(r.doc_id, r.text) for r in docs.collect()]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "text as original", "'x' as form")
    made = fill_in_middle.fill_in_middle(table, unit=unit)
    back = fill_in_middle.restored(made["output"], made["form"])
    forms = set()
    for r in made.withColumn("back", back).collect():
        text = r.original or ""
        forms.add(r.form)
        assert r.back == text and r.n == len(text)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        prefix, middle = text[:r.prefix_chars], text[r.prefix_chars:][:r.middle_chars]
        suffix = text[len(prefix) + len(middle):]
        assert r.output == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
                            "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[r.form]
        if unit == "characters":
            draw = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
            cuts = sorted(int(draw[i:i + 8], 16) % (len(text) + 1) for i in (0, 8))
            assert cuts == [len(prefix), len(prefix) + len(middle)]
            assert r.form == ("spm" if int(draw[24:32], 16) % 100 < 20 else "psm")
    assert forms == {"plain", "psm", "spm"}
