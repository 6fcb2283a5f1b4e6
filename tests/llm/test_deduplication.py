"""Near duplicates, repeated passages and benchmark leaks against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash

from gridledger.llm import decontaminate, simhash, substrings
from gridledger.llm.rolling import RollingHash


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_near_duplicates_match_brute_force(make_docs, odd_rows):
    got = Counter(map(tuple, simhash.near_duplicates(make_docs(odd_rows)).collect()))
    prints = [_fingerprint(t) for _, t in odd_rows]
    group = _components(prints, 3)
    least = {g: min((i for (i, _), h in zip(odd_rows, group) if h == g and i is not None), default=None) for g in group}
    assert got == Counter((i, int(np.uint64(p).view(np.int64)), least[g]) for (i, _), p, g in zip(odd_rows, prints, group))


def test_one_row_of_each_group_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(_components([_fingerprint(t) for _, t in odd_rows], 3)))


def test_links_connect_what_is_near_also_in_split_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 5)
    draw = random.Random(1)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(25)})
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    group = list(range(len(prints)))
    for a, b in found:
        i, j = signed.index(a), signed.index(b)
        group = [group[j] if g == group[i] else g for g in group]
    want = _components(prints, 3)
    assert len(set(zip(group, want))) == len(set(group)) == len(set(want))


def test_repeated_passages_match_brute_force(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = substrings.remove_repeats(docs, size=35)
    assert set(found.columns) == {*docs.columns, "removed"}
    windows = Counter(tuple(w[i:i + 35]) for w in (_words(t) for _, t in odd_rows) for i in range(len(w) - 34))
    want = Counter()
    for i, text in odd_rows:
        words = _words(text)
        gone = {k for s in range(len(words) - 34) if windows[tuple(words[s:s + 35])] > 1 for k in range(s, s + 35)}
        want[(i, text is None, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))] += 1
    assert Counter((r.doc_id, r.text is None, r.n_words, sum(x["end"] - x["first"] for x in r.removed), " ".join(_words(r.text)))
                   for r in found.collect()) == want


def test_tiling_finds_reordered_passages(make_docs, spark):
    # made-up items and texts
    first, second = (" ".join(f"{c}{n}" for n in range(12)) for c in "ab")
    items = spark.createDataFrame([(1, f"{first} {second}"), (2, "too short"), (3, None), (4, " ".join(f"z{n}" for n in range(20)))], "item_id long, text string")
    texts = [(10, f"x {second.upper()} y {first} z"), (11, f"x {first[:20]}"), (12, None), (13, ""), (14, f"{first} {second}"), (14, f"{first} {second}")]
    docs = make_docs(texts)
    got = sorted(map(tuple, decontaminate.benchmark_leaks(docs, items).collect()))
    assert got == [(10, 1, 1.0, 2, 12), (14, 1, 1.0, 1, 24), (14, 1, 1.0, 1, 24)]
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()) == [11, 12, 13]
    assert decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_tiles_do_not_overlap():
    item, text = (np.array(list(map(ord, t)), np.uint64) for t in ("abcdefgh", "defgh-abcde"))
    assert decontaminate.tile(item, text, 3, RollingHash()) == decontaminate.Tiles(8, 2, 5)


def test_empty_tables(make_docs):
    docs = make_docs([(1, "a")]).limit(0)
    assert simhash.near_duplicates(docs).count() == simhash.drop_near_duplicates(docs).count() == substrings.remove_repeats(docs).count() == 0
