"""The whole corpus pipeline over small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def _folder(spark, path, rows, items):
    kinds = "doc_id long, text string, lang string, source string, n_chars int, row string"
    spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), "r") for i, t in rows], kinds).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(4)
    prose = lambda n: " ".join(f"w{draw.randrange(900)}" for _ in range(n))
    # made-up documents: copies, a shared passage, a benchmark item, nulls and a doc_id that is used twice
    first, shared, item = prose(80), prose(60), prose(40)
    rows = [(1, first), (2, first), (2, first), (3, f"{prose(90)} {shared}"), (4, f"{shared} {prose(90)}"), (5, f"{prose(20)} {item} {prose(20)}"),
            (6, None), (7, ""), (None, prose(70)), (8, prose(30))]
    found = corpus_pipeline.run(spark, _folder(spark, tmp_path, rows, [(1, item), (2, None)]))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "token_ids", "decoded"]
    kept = {r.doc_id: r for r in found.collect()}
    assert set(kept) == {1, 3, 4, 6, None, 8}
    assert kept[1].text == first and shared not in kept[3].text + kept[4].text
    assert kept[3].n_chars == len(kept[3].text) and kept[6].text is None and kept[6].token_ids == []


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], [])).count() == 0
