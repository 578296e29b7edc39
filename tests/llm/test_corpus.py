"""Operators that compare documents, against plain Python. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tessera.llm import contamination, lines, mixing, near, repeats, shingles

LONG = "this line is long enough to be counted among shared ones"


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, first)], "doc_id long, text string, label string")


def test_shared_lines(spark):
    texts = [f"{LONG}\nown {i}" for i in range(4)] + [f"  {LONG.upper()}\t\nlast\n{LONG}", None, "", "short\nshort"]
    docs = _docs(spark, texts).unionByName(_docs(spark, texts[:1]))
    got = {r["doc"]["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in lines.without_shared_lines(docs).collect()}
    assert got[0] == ("own 0", 2, 1) and got[4] == (texts[4], 3, 0)
    assert got[5] == got[6] == ("", 1, 0) and got[7] == ("short\nshort", 2, 0)
    fewer = lines.without_shared_lines(docs.where("doc_id > 0"))
    assert sum(r["n_dropped"] for r in fewer.collect()) == 0
    assert lines.without_shared_lines(docs.where("false")).count() == 0


def _words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_near_duplicates(spark):
    base = _words(200, 1)
    edited = base.copy()
    edited[50] = edited[120] = "changed"
    twice = edited.copy()
    twice[10] = twice[80] = twice[160] = twice[190] = "again"
    texts = [" ".join(_words(200, 2)), " ".join(base), " ".join(base).upper(), " ".join(edited), " ".join(twice),
             None, "", " ", "two words", "Two\nwords", "two other"]
    got = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}


def test_pipeline_tells_rows_apart_without_ids(spark, tmp_path):
    def prose(seed):
        return " ".join(f"the {w} of" for w in _words(60, seed))

    # Ids are missing or repeated: two copies without an id, two rows with one id, and leaked benchmark text.
    rows = [(None, prose(1)), (None, prose(1)), (None, prose(2)), (5, prose(3)), (5, prose(3)), (5, prose(4)),
            (None, prose(5)), (7, prose(6)), (6, prose(6)), (None, prose(6))]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(5))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "rate", "copies"]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=key) == sorted(
        [(None, prose(1)), (None, prose(2)), (5, prose(3)), (5, prose(4)), (6, prose(6))], key=key)


def test_pipeline_keeps_columns_apart(spark, tmp_path):
    rows = [(k, " ".join(["the and of"] + _words(80, k) + ["to in is"]), 1.5, k, "mine", None) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate double, row long, copies string, corpus_row int")
    for name, df in (("some", docs), ("none", docs.where("false"))):
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    out = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert out.columns == [*docs.columns, "rate_", "copies_"]
    kept = {r["doc_id"]: (r["rate"], r["row"], r["copies"]) for r in out.collect()}
    assert kept == {k: (1.5, k, "mine") for k in range(3)}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r["id"]: r["label"] for r in near.components(links, near._Store(spark)).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_contained_items(spark):
    item = _words(40, 3)
    most = [*item[:36], "other", "end", "of", "it"]
    texts = [" ".join([*_words(5000, 4), *item, *_words(3000, 5)]), " ".join(most), " ".join(item[:20]), None, "", "tiny item"]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "tiny item"), (9, "another text")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): round(r["containment"], 3) for r in contamination.contained_items(_docs(spark, texts), items).collect()}
    assert got == {(0, 7): 1.0, (1, 7): round(32 / 36, 3), (5, 9): 1.0}


def test_shingles_are_distinct_and_sorted():
    rng = random.Random(12)
    blanks = [" ", "\n", "\t \x0b", "\r\f"]
    texts = ["".join(w + rng.choice(blanks) for w in rng.choices(["a", "B", "é\xa0x", "it's", "\x00"], k=n)) for n in (1, 4, 5, 6, 300, 3000)]
    for text in [None, "", " \n ", "a " * 50, " lead", *texts]:
        words = [w for w in "".join(" " if c in " \t\n\x0b\f\r" else c.lower() for c in text or "").split(" ") if w]
        width = min(5, len(words))
        distinct = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()
        found = shingles.shingle_hashes(text)
        assert found.dtype == np.uint64 and len(found) == len(distinct)
        assert (found[1:] > found[:-1]).all()


def test_matches_come_in_few_tables(monkeypatch):
    texts = [" ".join(_words(20, k)) for k in range(50)] + [None, "", "word"]
    batch = pd.DataFrame({"doc_id": range(7, 7 + len(texts)), "text": texts})
    expected = [(doc, h) for doc, text in zip(batch["doc_id"], texts, strict=True) for h in shingles.shingle_hashes(text).view(np.int64)]
    everything = np.full(contamination.FILTER_BITS // 8, 255, np.uint8)
    search = contamination._shingles_in(everything)
    for limit, tables in ((1 << 16, 2), (400, 4)):
        monkeypatch.setattr(contamination, "MATCHES", limit, raising=False)
        found = list(search(iter([batch, batch[:0], batch[50:52], batch[:1]])))
        assert len(found) == tables
        rows = [tuple(r) for table in found for r in table.itertuples(index=False)]
        assert rows == expected + expected[:16]
    assert list(contamination._shingles_in(everything * 0)(iter([batch]))) == []


def test_repeated_strings(spark):
    shared = " ".join(_words(60, 6))
    texts = [f"a {shared} b", f"c{shared[7:]}é", "ab" * 300, None, "", shared[:99], "x" * 99]
    # Long texts are read in pieces; the second repeats the first across the end of a piece.
    long = " ".join(_words(75_000, 9))
    texts += [long, long[repeats.PIECE - 300:repeats.PIECE + 300]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(_docs(spark, texts)).collect()}
    assert got == expected


def test_mixture_meets_targets(spark):
    texts = [f"good plain words {i}" for i in range(60)] + [f"junk $$$ noise {i}" for i in range(40)] + [None]
    docs = _docs(spark, texts)
    domains = spark.createDataFrame([(i, "clean" if i < 60 else "junk") for i in range(100)], "doc_id long, domain string")
    rows = mixing.mixed(docs, domains, {"clean": 0.9, "junk": 0.1, "toxic": 0.0}).collect()
    assert len(rows) == len(texts) and all(r["rate"] >= 0 for r in rows)
    tokens = [sum(r["rate"] * r["n_tokens"] * r["degrees"][k] for r in rows) for k in range(2)]
    assert tokens[0] / sum(tokens) == pytest.approx(0.9, abs=0.01)
    alone = mixing.mixed(docs, domains.where("false")).collect()
    assert {r["rate"] for r in alone} == {1.0}
