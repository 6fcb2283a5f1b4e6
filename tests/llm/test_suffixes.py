"""Removal of earlier byte strings against a brute-force version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from gridledger.llm import suffixes


def _kept(rows, size):
    """(doc_id, kept bytes, removed intervals) with every string looked up among those before it."""
    met, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - size + 1):
            if data[at:at + size] in met:
                gone[at:at + size] = True
            met.add(data[at:at + size])
        edges = np.flatnonzero(np.diff(np.append(False, gone)))
        found[doc_id] = bytes(b for b, g in zip(data, gone) if not g), tuple(map(tuple, edges.reshape(-1, 2).tolist()))
    return found


def _result(frame):
    return {r.doc_id: (bytes(r.kept), tuple((x["first"], x["end"]) for x in r.removed)) for r in frame.collect()}


@pytest.mark.parametrize("crowd", [1 << 13, 3, 1])
def test_removal_matches_brute_force(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    draw = random.Random(crowd)
    text = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    # made-up texts: shared passages in many surroundings, near copies, copies, one letter over and over
    shared = [text(n) for n in (45, 80, 200)]
    rows = [text(draw.randint(0, 90)) + draw.choice(shared) + text(draw.randint(0, 90)) + draw.choice(shared)[:50] for _ in range(50)]
    rows += [r[:60] + "#" + r[60:] for r in rows[:12]] + rows[3:8] + ["a" * 300, "ab" * 90 + "a" * 50, None, "", "short", text(3000), shared[2] * 3]
    draw.shuffle(rows)
    rows = [*enumerate(rows), (None, shared[1] + "!")]
    assert _result(suffixes.remove_earlier_copies(make_docs(rows), 40)) == _kept(rows, 40)


@pytest.mark.parametrize("crowd", [1 << 13])
def test_long_texts_in_several_pieces(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    draw = random.Random(2)
    text = "".join(draw.choices("abcdefgh ", k=1_060_000))
    near = "".join(text[n:n + 90] + "#" * (n % 4 == 0) for n in range(0, 450_000, 90))  # made-up edits
    rows = [(1, text), (2, "x" + near), (3, text[900_000:] + near[:5000])]
    assert _result(suffixes.remove_earlier_copies(make_docs(rows), 40)) == _kept(rows, 40)


def test_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = suffixes.remove_earlier_copies(docs)
    assert found.columns == [*docs.columns, "n_bytes", "removed", "kept"]
    rows = found.collect()
    assert Counter((r.doc_id, r.text, r.n_bytes) for r in rows) == Counter((i, t, len((t or "").encode())) for i, t in odd_rows)
    # rows that share a doc_id have no order of their own
    unique = [(i, t) for i, t in odd_rows if i is not None and sum(i == k for k, _ in odd_rows) == 1]
    assert _result(suffixes.remove_earlier_copies(make_docs(unique))) == _kept(unique, 100)
    assert suffixes.remove_earlier_copies(docs.limit(0)).count() == 0
