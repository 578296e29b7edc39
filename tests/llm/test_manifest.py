"""The manifest and its proofs, against a plain tree in Python. All texts are made up for the test."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from tessera.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, left string, tree int"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _hash(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _tree(leaves):
    """The root and, for each leaf, its neighbours (left, right) up to the root."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
        for path, k in zip(paths, at, strict=True):
            run = runs[k // 8]
            path.append(("".join(run[:k % 8]), "".join(run[k % 8 + 1:])))
        at, nodes = [k // 8 for k in at], [_hash(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("block", [8, 64, 4096])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    langs = [None, "", "de", "en", "fr", "é", "z", "aa", "ab", "one"]
    rows = [(k * 7 % 1009, f"Text {k}\n" if k % 5 else None, langs[k % 9 if k % 3 else 3], None if k % 4 else "s", k, "x", 1) for k in range(900)]
    rows += [(5000, "Ünï", "one", "s", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in manifest.document_proofs(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    order = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in order]
    trees = [_tree([_leaf(r) for r in group]) for group in groups]
    root, tops = _tree([top for top, _ in trees])
    for group, (top, paths), upper in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            mine = got[row[0]]
            assert (mine["leaf"], mine["subroot"], mine["root"]) == (_leaf(row), top, root)
            assert mine["proof_sha256"] == _hash(*(a + b for a, b in path + upper))
            altered = row
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1]:
                altered = (row[0], row[1].replace("T", "t"), *row[2:])
            node = _leaf(altered)
            for left, right in path + upper:
                node = _hash(left, node, right)
            assert mine["folded_root"] == node and mine["verified"] == (altered == row)


def test_single_and_missing_rows(spark, tmp_path):
    one = spark.createDataFrame([(3, "some text", None, None, None, None, None)], SCHEMA)
    one.write.parquet(f"{tmp_path}/one/documents.parquet")
    row = manifest.document_proofs(spark, f"{tmp_path}/one").first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof_sha256"] == _hash("")
    one.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.document_proofs(spark, f"{tmp_path}/none").count() == 0


def test_missing_nodes_are_the_fewest():
    assert list(manifest.missing_nodes(0, 64, 64)) == []
    assert list(manifest.missing_nodes(8, 16, 17)) == [(1, 0), (1, 2)]
    assert list(manifest.missing_nodes(1, 2, 3)) == [(0, 0), (0, 2)]
