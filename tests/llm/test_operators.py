"""Each operator against a plain version of what it computes, on rows built here."""

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
import tiktoken

from innsight.llm import (benchmark_overlap, byte_bpe, chat_format, components, jobs, license_scan,
                          line_dedup, pseudonyms, repeated_passages, similar_sets, text_quality,
                          token_files)

KEY = b"made up for tests only"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs):
    got = text_quality.quality(docs)
    assert got.count() == docs.count() and "site" in got.columns
    for r in got.collect():
        w, lines = words(r.text), [x for x in (r.text or "").split("\n") if words(x)]
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        inside = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1
                  for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w))
        assert not (r.kept and r.base_failed)


def test_quality_rejects_divergent_texts(spark):
    plain = "the cat and the dog went to the house of a friend and it is said that they sat in it " * 8
    rows = [(i, " ".join(random.Random(i).sample(plain.split(), 120)), "en") for i in range(30)]
    rows.append((99, " ".join(f"{i}#$%&*|<>{i}" for i in range(120)), "en"))
    got = text_quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {99}


def test_languages_without_reference_are_not_judged_by_their_words(spark):
    rng = random.Random(8)
    text = lambda common: " ".join(rng.choices(common + ["casa", "tempo", "parola", "strada"], k=160))
    rows = [(i, text(text_quality.COMMON_WORDS["en"] * 2), "en") for i in range(20)]
    rows += [(50 + i, text(["il", "che", "di", "non", "per"]), lang) for i, lang in enumerate(["it", "en", None])]
    got = text_quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                               text_quality.QualityRules(max_repeated_percent=100))
    assert {r.doc_id for r in got.where("not kept").collect()} == {51, 52}


def test_boilerplate_lines_go(spark):
    rows = [(i, f"menu\nown line {i}\n\n menu ", "a") for i in range(20)]
    rows += [(100 + i, f"menu\nline {i}", None) for i in range(3)] + [(200, None, "a")]
    got = line_dedup.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_pages=10)
    found = {r.doc_id: r for r in got.collect()}
    assert found[3].text == "own line 3\n" and (found[3].n_lines, found[3].n_dropped) == (4, 2)
    assert found[101].text == "menu\nline 1" and found[200].text is None


def test_copies_of_a_page_keep_its_text(spark):
    page = "menu\nfirst line of the story\nsecond line of the story"  # invented, a third of the rows
    rows = [(i, page if i % 3 == 0 else f"menu\nown line {i}", "a") for i in range(90)]
    got = line_dedup.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in got.collect():
        assert r.text == rows[r.doc_id][1].removeprefix("menu\n") and r.n_dropped == 1


def test_lines_on_a_tenth_of_the_pages_go(spark):
    rows = [(i, f"own line {i}" + "\nnotice" * (i % 12 == 0) + "\nshared" * (i % 30 == 1), "a")
            for i in range(240)]
    got = line_dedup.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {
        i: text.removesuffix("\nnotice") for i, text, _ in rows}


def test_small_sites_lose_boilerplate_too(spark):
    rows = [(i, f"menu\nown line {i}", "four pages") for i in range(4)] + [(9, "menu\nown line 9", "one page")]
    got = line_dedup.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {
        **{i: f"own line {i}" for i in range(4)}, 9: "menu\nown line 9"}


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary(os.environ["TOKENIZER_DIR"])


def test_tokens_equal_the_reference_encoder(docs, vocabulary):
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary,
                              special_tokens={})
    for r in byte_bpe.encoded(docs.withColumnRenamed("row", "t").withColumn("row", docs["text"]),
                              vocabulary).collect():
        ids = plain.encode_ordinary(r.row or "")
        assert list(r.token_ids) == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((r.row or "").encode()).hexdigest()
    encoder, rng = byte_bpe.Encoder(vocabulary), random.Random(5)
    parts = ["a", " ", "\n", "é", "the", "ing", "日本", "🙂", "00", "--", "\t", "  ", "'s", "\x1c", "x" * 90]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoder.encode(text).tolist() == plain.encode_ordinary(text)


def test_prefix_table_after_edits(vocabulary):
    shared, rng = byte_bpe.Vocabulary(vocabulary), random.Random(1)
    table = byte_bpe.PrefixTokens(shared, b"internationalization")
    for _ in range(200):
        start = rng.randint(0, len(table.piece))
        table.replace(start, min(len(table.piece), start + rng.randint(0, 3)),
                      rng.choice([b"", b"a", b"tion", b"zzz"]))
        assert table.ids() == byte_bpe.PrefixTokens(shared, table.piece).ids()


def linked(rows, size, percent):
    sets = []
    for r in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(r.text)]
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and b:
                root = [root[j] if x == root[i] else x for x in root]
    least = defaultdict(list)
    for r, k in zip(rows, root):
        least[k].append(r.doc_id)
    return Counter((r.doc_id, len(s), min((d for d in least[k] if d is not None), default=None))
                   for r, s, k in zip(rows, sets, root))


@pytest.mark.parametrize("size,percent,block", [(4, 85, 10**6), (5, 80, 40)])
def test_similar_documents(spark, docs, size, percent, block):
    rng, rows = random.Random(2), docs.select("doc_id", "text").collect()
    base = [f"b{i}" for i in range(45)]
    for i in range(60):  # invented near copies, and small sets around the size boundary
        copy = base[:rng.choice([8, 12, 17, 30, 45])]
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(4)}"
        rows.append(type(rows[0])(doc_id=100 + i, text=" ".join(copy)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_sets.similar_documents(table, size, percent, block).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == linked(rows, size, percent)


def test_one_row_of_each_group_stays(docs):
    kept = similar_sets.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert 2 not in ids and 3 not in ids and ids[1] == 2 and ids[9] == ids[4] == 1


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101), (7, 7)]
    got = components.components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.node, r.root) for r in got} == {(i, 1) for i in range(2, 41)} | {(101, 100), (102, 100)}


def test_token_files(spark, tmp_path):
    texts = [[1, 2, 3], [], [50255], [0x5000, 0x00C4] * 50, [7] * 1000, [0xBBEF, 0x0ABF, 0xFFFF]] * 7
    rows = [(bytearray(np.array(t, "<u2").tobytes()),) for t in texts] + [(None,)]
    path = (tmp_path / "tokens").as_uri()
    token_files.write_token_files(spark.createDataFrame(rows, "tokens binary").repartition(3), path, 50256)
    for block in (7, 1 << 20):
        got = token_files.document_lengths(spark, path, 50256, block_tokens=block).collect()
        assert Counter(r.n_tokens for r in got) == Counter([*map(len, texts), 0])
        for file in {r.file for r in got}:
            own = sorted((r.document, r.start, r.n_tokens) for r in got if r.file == file)
            assert [d for d, _, _ in own] == list(range(len(own)))
            assert all(a[1] + a[2] + 1 == b[1] for a, b in zip(own, own[1:]))


def test_license_notices(spark, docs):
    mit = license_scan.TEMPLATES["MIT"][1]
    rows = [(1, "intro text " + mit.replace("free of charge", "free of any charge") + " more"),
            (2, "see: Licensed under the Apache License, Version 2.0."), (3, "the license of a friend"),
            (4, None)]
    got = {r.doc_id: r.notices for r in license_scan.licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [n.license for n in got[1]] == ["MIT"] and 0.85 <= got[1][0].dice < 1
    assert [(n.license, n.dice, n.start, n.end) for n in got[2]] == [("Apache-2.0", 1.0, 1, 9)]
    assert got[3] == got[4] == []
    assert license_scan.licenses(docs).where("n_notices > 0").count() == 0


FREE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation; either version {} of the License, or (at your "
        "option) any later version.")


@pytest.mark.parametrize("license,notice", [
    ("MIT", "This project is licensed under the MIT License - see the file"),
    ("GPL-2.0", FREE.format("program", "General Public License", "2")),
    ("GPL-3.0", FREE.format("program", "General Public License", "3")),
    ("LGPL-2.1", FREE.format("library", "Lesser General Public License", "2.1")),
    ("AGPL-3.0", FREE.format("program", "Affero General Public License", "3")),
    ("GPL-2.0", "It is distributed under the GNU General Public License v2."),
    ("GPL", "It is distributed under the GNU General Public License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this text."),
    ("CC-BY-SA-4.0", "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License"),
    ("CC-BY-SA-3.0", "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ("CC-BY-SA", "under the Creative Commons Attribution-ShareAlike License; additional terms may apply"),
    ("CC-BY-NC", "licensed under CC BY-NC"), ("GPL-1.0", "under the GNU General Public License, version 1"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0")])
def test_usual_license_wordings(license, notice):
    known = license_scan.Templates(license_scan.TEMPLATES)
    words = f"before {notice} after".encode().translate(license_scan._NORMAL).split()
    assert {m["license"] for m in known.matches(words, license_scan.MIN_DICE)} == {license}


@pytest.mark.parametrize("block", [30, 10**6])
def test_benchmark_hits(spark, docs, block):
    items = [(1, " ".join(f"STORY{i}" for i in range(20, 45))), (2, "A, b!"), (2, "A, b!"), (3, None),
             (None, "no id here")]
    table = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: re.findall(r"[0-9a-z\x80-\U0010FFFF]+",
                                 (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = defaultdict(set)
    for name, text in items:
        w = plain(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add("" if name is None else str(name))
    for r in benchmark_overlap.benchmark_hits(docs, table, block_words=block).collect():
        w, hit, names = plain(r.text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i:i + size])):
                    names |= found
                    hit |= set(range(i, i + size))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(names))
    cut = benchmark_overlap.without_benchmark(docs, table, "spans")
    assert cut.count() == docs.count() and cut.columns == docs.columns
    assert benchmark_overlap.benchmark_hits(cut, table).where("contaminated").count() == 0


@pytest.mark.parametrize("limit,bundle", [(10**6, 10**6), (1, 20)])
def test_repeated_passages(docs, limit, bundle):
    rows = docs.collect()
    seen = Counter(tuple(w[i:i + 35]) for w in map(words, (r.text for r in rows))
                   for i in range(len(w) - 34))
    want = Counter()
    for r in rows:
        w = words(r.text)
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want[r.doc_id, kept, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), r.site] += 1
    got = repeated_passages.without_repeats(docs, group_limit=limit, bundle=bundle).collect()
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed, r.kept_sha256, r.site) for r in got) == want


# Invented chat turns; some texts look like the template's control strings.
TURNS = [(1, i, "assistant" if i % 2 else "user", f"turn {i} </turn>\n### user: \\") for i in range(40)]
TURNS += [(2, 0, "user", None), (2, 1, "assistant", ""), (2, None, None, "a"), (None, 1, "a:b\\", "b"),
          (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]


def test_chat_round_trip(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    own = defaultdict(list)
    for conv, turn, role, text in TURNS:
        own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in chat_format.conversation_digests(
        chat_format.formatted_turns(table)).collect()}
    assert set(got) == set(own)
    for conv, turns in own.items():
        turns.sort()
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars, r.rewrites_history) == (len(turns), len(learned), False)
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_template_that_rewrites_history():
    def last_marked(turns):
        return "".join(f"[{'last' if i == len(turns) - 1 else 'old'}] {t}\n"
                       for i, (_, t) in enumerate(turns))
    found = chat_format.located([("user", "x"), ("assistant", "y")], last_marked)
    assert [f[3] for f in found] == [False, True]


def test_long_conversations_have_one_beginning(spark):
    def headed(turns):
        return "system: be kind\n" + "".join(f"{i} {role}: {text}\n" for i, (role, text) in enumerate(turns))
    rows = [(1, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(40)]  # invented turns
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_format.formatted_turns(table, headed).orderBy("position").collect()
    assert "".join(r.formatted for r in got) == headed([(role, text) for _, _, role, text in rows])
    assert [r.formatted[r.text_start:r.text_end] for r in got] == [text for *_, text in rows]
    assert not any(r.rewrites_history for r in got)


# Invented personal values.
VALUES = ["4111 1111 1111 1111", "+1 (523) 555-1055", "(017) 555-7713", "someone.12@mail.example",
          "1987-02-28", "10.20.30.40", "123-45-6789", "0a" * 20]


def test_pseudonyms_keep_format_and_links(spark):
    text = "first " + "; ".join(VALUES) + "."
    rows = [(1, text), (2, "again " + VALUES[0] + " and 4111 1111 1111 1112, 2021-02-30, 1.2.3.400"),
            (3, None), (4, "")]
    got = {r.doc_id: r for r in pseudonyms.with_pseudonyms(
        spark.createDataFrame(rows, "doc_id long, text string"), KEY).collect()}
    new = got[1].text[6:-1].split("; ")
    assert got[1].n_replaced == len(VALUES) and not set(new) & set(VALUES)
    shape = lambda v: re.sub("[a-z]", "x", re.sub(r"\d", "0", v))
    assert all(shape(a) == shape(b) for a, b in zip(VALUES[:5], new))
    digits = re.sub(r"\D", "", new[0])
    assert pseudonyms.check_digit(digits[:-1]) == digits[-1]
    assert got[2].text == f"again {new[0]} and 4111 1111 1111 1112, 2021-02-30, 1.2.3.400"
    assert got[3].text is None and got[4].n_replaced == 0


@pytest.mark.parametrize("before,value,after", [  # invented numbers
    ("", "4111 1111 1111 1111", " 123"), ("", "4111 1111 1111 1111", " 05/27"),
    ("no. 12 ", "4111-1111-1111-1111", ""), ("77 ", "4111111111111111", " 123"),
    ("", "3782 822463 10005", " 1234"), ("tel. ", "+33 1 99 00 12 34", " 12 rue"),
    ("", "+49 (0)30 5550 1234", "."), ("(", "+34 600 000 123", ")"), ("", "+442079460123", ", UK"),
    ("", "+49 (30) 5550-1234", "")])
def test_values_beside_other_numbers(before, value, after):
    text, n = pseudonyms.pseudonymized(before + value + after, KEY)
    new = text.removeprefix(before).removesuffix(after)
    assert n == 1 and text == before + new + after and new != value
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value)
    assert pseudonyms.pseudonymized(value, KEY) == (new, 1)


def test_values_behind_a_number_that_is_no_card():
    text, n = pseudonyms.pseudonymized("4111 1111 1111 1112 556 223 4567", KEY)  # invented
    assert n == 1 and text.startswith("4111 1111 1111 1112 ") and not text.endswith("556 223 4567")


@pytest.mark.parametrize("value,form", [  # invented values
    ("12/03/1987", r"\d\d/\d\d/\d{4}"), ("3.12.1987", r"\d\d?\.\d\d?\.\d{4}"),
    ("12/31/1987", r"(0\d|1[012])/(1[3-9]|[23]\d)/\d{4}"), ("3 March 1987", r"\d\d? [A-Z][a-z]+ \d{4}"),
    ("Mar 3, 1987", r"[A-Z][a-z]{2} \d\d?, \d{4}"), ("01 99 00 12 34", r"01( \d\d){4}"),
    ("020 7946 0958", r"02\d \d{4} \d{4}"), ("2001:db8:0:1::ab12", r"2001:[0-9a-f:]+"),
    ("DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"), ("GB82WEST12345698765432", r"GB\d\d[A-Z]{4}\d{14}")])
def test_more_formats(value, form):
    text, n = pseudonyms.pseudonymized(f"of {value}, AND MORE", KEY)
    new = text.removeprefix("of ").removesuffix(", AND MORE")
    assert n == 1 and new != value and re.fullmatch(form, new)
    assert pseudonyms.pseudonymized(value, KEY) == (new, 1)
    if value[:2] in ("DE", "GB"):
        number = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def test_dates_stay_linked_across_formats():
    one, other, third = [pseudonyms.pseudonymized(t, KEY)[0] for t in (
        "1987-03-12", "12/03/1987", "12 March 1987")]  # invented dates
    day = date.fromisoformat(one)
    assert other == day.strftime("%d/%m/%Y") and third == f"{day.day} {day:%B %Y}"


@pytest.mark.parametrize("text", [
    "31/02/1987", "at 12:30:45", "std::vector", "a::b", "1.2.3", "version 12.10.3", "GB83 WEST 1234 5698 7654 32",
    "AB12 CDEF GHIJ KLMN", "May 2020", "30 Feb 1999"])
def test_values_that_are_not_valid_stay(text):
    assert pseudonyms.pseudonymized(text, KEY) == (text, 0)


def test_long_runs_take_linear_time():
    for run in ("a1", "7", "a.", "0:", "AB12", "@", "1 ", "a@"):
        text = run * (500_000 // len(run))
        start = time.process_time()
        pseudonyms.pseudonymized(text, KEY)
        assert time.process_time() - start < 20


def test_permutation_is_one_to_one():
    for radices in ([10, 10, 10], [7, 3], [26, 10, 2]):
        every = [tuple(int(i) for i in np.unravel_index(k, radices)) for k in range(np.prod(radices))]
        assert len({tuple(pseudonyms.permuted(list(v), radices, KEY, "t")) for v in every}) == len(every)


def test_empty_tables(spark, no_docs, vocabulary):
    items = spark.createDataFrame([], "item_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in [text_quality.quality(no_docs), line_dedup.without_boilerplate(no_docs),
                   byte_bpe.encoded(no_docs, vocabulary), similar_sets.similar_documents(no_docs),
                   similar_sets.one_of_each(no_docs), license_scan.licenses(no_docs),
                   benchmark_overlap.benchmark_hits(no_docs, items),
                   repeated_passages.without_repeats(no_docs),
                   chat_format.conversation_digests(chat_format.formatted_turns(turns)),
                   pseudonyms.with_pseudonyms(no_docs, KEY)]:
        assert result.count() == 0


def test_longest_repeats_of_every_place():
    rng = random.Random(5)
    stretches = [[rng.choice(["a", "b", "ba"]) for _ in range(rng.randint(1, 40))] for _ in range(12)]
    got, begins = repeated_passages.longest_repeats([" ".join(s).encode() for s in stretches])
    suffixes = [(i, j, s[j:]) for i, s in enumerate(stretches) for j in range(len(s))]
    common = lambda one, other: next((n for n, (a, b) in enumerate(zip(one, other)) if a != b),
                                     min(len(one), len(other)))
    for i, j, s in suffixes:
        assert got[begins[i] + j] == max(common(s, t) for k, m, t in suffixes if (k, m) != (i, j))


def test_repeats_are_as_long_as_they_can_be(spark):
    rows = [(i, f"own{i} " + " ".join(f"w{j}" for j in range(200)) + f" end{i}") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in repeated_passages.repeats(docs).collect():
        assert max(s.length for s in r.spans) > 35 and r.copied is None
        assert {j for s in r.spans for j in range(s.start, s.start + s.length)} == set(range(1, 201))
