"""Draws that resemble a target, against plain Python. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np

from tessera.llm import importance


def _buckets(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)]


def test_sums_of_bits_equal_plain_sums():
    rng = np.random.default_rng(1)
    for high in (1, 2, 900, 40_000):
        gains = rng.integers(-high, high + 1, importance.BUCKETS)
        counts = rng.integers(0, high, importance.BUCKETS)
        assert importance.weigher(gains)(counts) == int(gains @ counts)
    assert importance.weigher(gains)(counts * 0) == 0
    assert importance.weigher(gains * 0)(counts) == 0


def test_draw_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.bytewords.PIECE", 50)
    rng = random.Random(3)
    words = [f"Wörd{k}" for k in range(300)] + ["x", "42", "naïve"]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 19, 20, 60]))) for _ in range(300)] + [None, "", "...", texts_end := "É-Z_a`b{c"]
    target = [" ".join(rng.choices(words[:40], k=50)), None]
    docs = spark.createDataFrame([(i * 3, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, weight int, rank string")
    got = {r["doc_id"]: r for r in importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    s, t = (Counter(b for x in part for b in _buckets(x)) for part in (texts, target))
    total = [sum(c.values()) + 10_000 for c in (s, t)]
    want = []
    for i, text in enumerate(texts):
        found = _buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1]))) for b in found)
        h = int(sha256(f"2024:{i * 3}".encode()).hexdigest()[:8], 16)
        want.append((i * 3, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    assert len(_buckets(texts_end)) == 5
    able = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[3], w[0]))
    ranks = {w[0]: k + 1 for k, w in enumerate(able[:len(able) // 10])}
    assert ranks and {tuple(r) for r in got.values()} == {(*w, ranks.get(w[0])) for w in want}


def test_repeated_rows_and_no_rows(spark):
    text = "one two three four five six seven eight nine ten " * 2
    docs = spark.createDataFrame([(1, text)] * 30 + [(None, text), (None, None)], "doc_id long, text string")
    got = importance.resampled(docs, docs.where("false"))
    assert got.count() == 32 and sorted(r["rank"] for r in got.where("rank is not null").collect()) == [1, 2, 3]
    assert importance.resampled(docs.where("false"), docs).count() == 0
