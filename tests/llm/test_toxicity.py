"""Toxicity scores on held-out texts. All texts and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from tessera.llm import toxicity


def _texts(n, seed):
    """Texts of invented words; every fourth has insults, whose stem is ``zork``, in a few places."""
    rng = random.Random(seed)
    parts = ["an", "be", "ti", "ro", "mel", "sou", "ka", "lin"]
    rows = []
    for k in range(n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 200))]
        if k % 4 == 0:
            for _ in range(len(words) // 20):
                words[rng.randrange(len(words))] = "Zork" + rng.choice(parts)
        rows.append((seed * 10**6 + k, " ".join(words), int(k % 4 == 0), "x"))
    return rows


def test_subwords_are_the_parts_of_words(monkeypatch):
    text = "Ab, cde\n\nfghij"
    monkeypatch.setattr("tessera.llm.bytewords.PIECE", 3)
    parts = np.concatenate([*toxicity.subwords(text)])
    padded = [f" {w} " for w in ("ab", "cde", "fghij")]
    assert len(parts) == sum(max(0, len(w) - n + 1) for w in padded for n in toxicity.WIDTHS)
    assert set(np.concatenate([*toxicity.subwords("CDE")])) <= set(parts)
    assert sum(map(len, toxicity.subwords(None))) == sum(map(len, toxicity.subwords("... "))) == 0


def test_held_out_texts_and_unseen_forms(spark):
    schema = "doc_id long, text string, toxic int, score string"
    docs = spark.createDataFrame(_texts(1200, 1), schema)
    model = toxicity.trained(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    fresh = _texts(400, 2) + [(1, "bero zorkxyz anti kalin mel", 1, "x"), (2, None, 0, "x"), (3, "", 0, "x"), (None, "an be ti", 0, "x")]
    fresh.append(fresh[0])
    got = toxicity.scored(spark.createDataFrame(fresh, schema), model).collect()
    want = {row[0]: row[2] for row in fresh}
    assert len(got) == len(fresh) and all(0 <= r["score"] <= 1 for r in got)
    assert sum((r["score"] >= 0.5) == want[r["doc_id"]] for r in got) >= 0.97 * len(got)
    assert {r["doc_id"]: r["score"] >= 0.5 for r in got if (r["doc_id"] or 0) < 9} == {1: True, 2: False, 3: False, None: False}


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(k, "some words here") for k in range(5)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, None), (None, 1), (9, 0)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        assert {r["score"] < 0.5 for r in toxicity.scored(docs, toxicity.trained(docs, known)).collect()} == {True}
    assert toxicity.scored(docs.where("false"), toxicity.trained(docs.where("false"), labels)).count() == 0
