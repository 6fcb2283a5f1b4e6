"""The hash tree against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridledger.llm import merkle

FIELDS = ["doc_id", "text", "lang"]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


def _tree(leaves):
    """The root, and each leaf's siblings from below."""
    level, places, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for path, at in zip(paths, places):
            path += level[at ^ 1:(at ^ 1) + 1]
        level, places = [_hash(*level[i:i + 2]) for i in range(0, len(level), 2)], [at // 2 for at in places]
    return level[0], paths


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_match_a_plain_tree(spark, odd_rows, monkeypatch, levels):
    monkeypatch.setattr(merkle, "PACK_LEVELS", levels)
    monkeypatch.setattr(merkle, "_PACK", 1 << levels)
    rows = [(i, t, [None, "é", "a", "b"][n % 7 % 4], "x") for n, (i, t) in enumerate([*odd_rows, *[(k, f"t{k}") for k in range(100, 160)]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, root string")
    found = merkle.manifest(docs, FIELDS, "lang", "doc_id").withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()

    groups = {}
    for row in map(dict, (zip(docs.columns, r) for r in rows)):
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, _leaf(row)))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in names}
    root, further = _tree([trees[lang][0] for lang in names])
    want = sorted((leaf, trees[lang][0], root, "".join(path + further[n])) for n, lang in enumerate(names)
                  for (*_, leaf), path in zip(sorted(groups[lang]), trees[lang][1]))
    assert sorted((r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.proof)) for r in found) == want
    assert all(r.folded == r.root for r in found)


def test_sizes_from_none_to_a_few(spark):
    for count in range(4):
        docs = spark.range(count).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("a").alias("lang"))
        found = merkle.manifest(docs, FIELDS, "lang", "doc_id").collect()
        leaves = [_leaf({"doc_id": n, "text": "t", "lang": "a"}) for n in range(count)]
        assert sorted(r.leaf for r in found) == sorted(leaves)
        assert {r.root for r in found} == ({_tree(leaves)[0]} if leaves else set())
