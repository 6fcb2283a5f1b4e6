"""Small documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, key long, row string, score double, n_words string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table from (doc_id, text) pairs, with further columns named like ones that the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, 7, "r", 0.5, "w") for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, very short, very long, repeated, of one word, with marks and control strings."""
    draw = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    shared = " ".join(draw.choice(words) for _ in range(60))
    prose = [" ".join(draw.choice(words) for _ in range(draw.randint(20, 120))) for _ in range(12)]
    rows = [(n, t) for n, t in enumerate(prose)]
    rows += [(20, f"{prose[0]}\n{shared} end"), (21, f"start {shared}\t{prose[1]}"), (22, shared), (23, prose[2]), (23, prose[2]), (23, prose[3])]
    rows += [(30, None), (31, ""), (32, " \t\n"), (33, "one"), (33, "one"), (None, prose[4]), (None, None), (34, "spam " * 300)]
    rows += [(35, " ".join(draw.choice(words) for _ in range(30_000))), (36, "Straße ΣΑΣ <|endoftext|>don't 12\x1f é́ <|end|>\\|")]
    return rows
