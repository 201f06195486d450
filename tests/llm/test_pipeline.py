"""The whole corpus pipeline on invented rows: copies, NULLs, a leaked passage, clashing columns."""

import os
import random

import corpus_pipeline
from innsight.llm import jobs

COMMON = "the of and to in is that it a was for on are as with they at be this have from".split()


def _text(seed, n=150):
    """Invented prose: common words and words of its own."""
    rng = random.Random(seed)
    return " ".join(rng.choice(COMMON) if rng.random() < 0.5 else f"word{rng.randrange(10**6)}".translate(
        {48 + i: 97 + i for i in range(10)}) for _ in range(n))


def test_stages_keep_each_clean_text_once(spark, tmp_path):
    leak = " ".join(_text(1, 14).split())
    rows = [(i, "Subscribe to our letter\n" + _text(100 + i), "en", "site a") for i in range(30)]
    near = _text(50).split()
    rows += [(40, " ".join(near), "en", "b"), (41, " ".join([*near, "end"]), "en", "c"),
             (42, " ".join(near), "en", None), (42, " ".join(near), "en", None)]
    rows += [(50, _text(51) + " " + leak + " " + _text(52), "en", "b"), (60, None, "en", "b"), (61, "", None, None),
             (62, "too short", "en", "b"), (None, _text(53), "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "length(text) as n_chars", "doc_id as kept", "'mine' as n_items", "2 as n_lines", "3 as text_key")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", leak), ("q2", None)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(30), 40, None}
    vocabulary = jobs.vocabulary(os.environ["TOKENIZER_DIR"])
    pieces = {i: piece for piece, i in vocabulary.items()}
    for i, row in got.items():
        assert (row.kept, row.n_items, row.n_lines, row.text_key) == (i, "mine", 2, 3)
        text = b"".join(pieces[t] for t in row.token_ids).decode()
        want = next(r[1] for r in rows if r[0] == i).removeprefix("Subscribe to our letter\n")
        assert text == want and row.n_chars == len(want) and row.n_tokens == len(row.token_ids)


def test_an_empty_corpus_gives_no_tokens(spark, tmp_path):
    for name, ddl in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                      ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], ddl).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
