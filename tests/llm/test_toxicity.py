"""Toxicity scores on invented texts: made-up insults, held-out accuracy, odd rows."""

import random

import numpy as np
import pytest

from innsight.llm import jobs, toxicity


@pytest.fixture(scope="module")
def made_up(spark):
    """Texts of made-up words; toxic ones hold some with the made-up stems "zorg" and "blarf"."""
    rng, rows = random.Random(6), []
    parts = ["ka", "lo", "mi", "ren", "tu", "sal", "vo", "ne"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    for i in range(1200):
        toxic = int(i % 8 == 0)
        text = [word() for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(2, 5) * toxic):
            text[rng.randrange(len(text))] = rng.choice(["zorg", "blarf"]) + word()
        rows.append((i, " ".join(text), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_stems_are_found_and_held_out_texts_told_apart(made_up):
    stems, weights = toxicity.learn(made_up, made_up.where("doc_id % 3 != 0"))
    assert {"zorg", "blarf"} <= set(stems)
    got = toxicity.with_scores(made_up.where("doc_id % 3 = 0"), stems, weights).collect()
    toxic, other = ([r.score for r in got if r.toxic == k] for k in (1, 0))
    assert np.mean([s >= 0.5 for s in toxic]) > 0.95 and max(other) < 0.5
    assert all(r.predicted == (r.score >= 0.5) for r in got)


def test_words_of_copies_are_not_telling(spark, made_up):
    copy = "one single odd sentence with unusual words that was copied many times"  # invented
    copies = spark.createDataFrame([(10_000 + i, copy, 1) for i in range(60)], made_up.schema)
    both = made_up.union(copies)
    stems, _ = toxicity.learn(both, both)
    assert not {s for s in stems if copy.find(s) >= 0} and "zorg" in stems


def test_label_model_tells_good_voters_from_noise():
    rng = np.random.default_rng(7)
    truth = rng.random(4000) < 0.2
    fires = lambda toxic, other: rng.random(4000) < np.where(truth, toxic, other)
    votes = [fires(0.5, 0.01) for _ in range(4)] + [fires(0.2, 0.2)]
    votes += [votes[0]] * 2  # two copies of one voter
    model = toxicity.fit_label_model(np.column_stack(votes).astype(float), np.any(votes[:4], axis=0))
    ratio = model.toxic / model.other
    assert ratio[:4].min() > 5 > 2 > ratio[4] and model.weight[0] < 0.8 * model.weight[1]
    found = model.posterior(np.column_stack(votes).astype(float)) >= 0.5
    assert np.mean(found == truth) > 0.93


def test_odd_rows_have_scores(spark, docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    few = spark.createDataFrame([(1, 1), (2, None), (None, 1), (7, 0), (7, 1)], "doc_id long, toxic int")
    for labels in (none, few):
        stems, weights = toxicity.learn(docs, labels)
        got = toxicity.with_scores(docs.selectExpr("*", "'x' as score"), stems, weights)
        assert got.count() == docs.count() and "n_words" in got.columns
        assert all(0 <= r.score <= 1 for r in got.collect())
    assert toxicity.with_scores(no_docs, *toxicity.learn(no_docs, few)).count() == 0


def test_labels_of_held_out_rows_change_nothing(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{base}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"
    changed = spark.read.parquet(f"{base}/labels.parquet").selectExpr(
        "doc_id", f"if({held_out}, 1 - toxic, toxic) as toxic")
    changed.write.parquet(f"{tmp_path}/labels.parquet")
    one, other = ({r.doc_id: r for r in jobs.toxicity_scores(spark, d).collect()}
                  for d in (base, str(tmp_path)))
    assert all(abs(one[k].score - other[k].score) < 1e-6 for k in one)
    assert {r.held_out for r in one.values()} == {True, False}
