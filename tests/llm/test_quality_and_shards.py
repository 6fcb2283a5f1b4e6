"""Rules and shards against plain Python, classifiers by held-out accuracy, chats by an exact round trip."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from gridledger.llm import chat, quality_model, quality_rules, queries, sharding, toxicity


def _statistics(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_rules(make_docs, odd_rows):
    rows = [*odd_rows, (40, "SHOUTED WORDS IN A TEXT OF MORE THAN TEN WORDS ARE NOT WANTED"), (41, "a# b* c$ d% e& f| g< h> i# j* k$ l%")]
    found = quality_rules.apply_rules(make_docs(rows)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((i, *_statistics(t)) for i, t in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    assert {r.doc_id: r.failed_rule for r in found if r.doc_id in (40, 41)} == {40: "shouting", 41: "symbols"}
    assert all(r.kept == (not r.base_failed and r.failed_rule is None) for r in found)


def test_statistics_keep_every_other_column(spark):
    docs = spark.createDataFrame([(1, "a b", "f", "w", 9)], "doc_id long, text string, found string, words string, n_words int")
    assert quality_rules.text_statistics(docs).select("found", "words", "n_words").first() == ("f", "w", 2)


def test_shards_are_even_and_gapless(make_docs, odd_rows):
    rows = [(n, f"text {n % 50} " * (n % 7)) for n in range(600)] + [(n, "a copy of one text") for n in range(600, 900)] + odd_rows
    found = sharding.assign_shards(make_docs(rows), 6).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    longest, sizes = max(r["size"] for r in found), Counter()
    for r in found:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * longest
    for shard in range(6):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert sharding.assign_shards(make_docs(rows).limit(0), 6).count() == 0


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    for query, label in ((queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")):
        held = [r for r in query(spark, folder).collect() if r.held_out and r.doc_id in labels]
        assert np.mean([r.predicted == labels[r.doc_id][label] for r in held]) > 0.93


def test_classifiers_without_labels(make_docs, odd_rows, spark):
    docs, labels = make_docs(odd_rows), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for model in (quality_model, toxicity):
        scores = [r.score for r in model.score(docs, model.fit(docs, labels)).collect()]
        assert scores == [0.5] * len(odd_rows)


def test_a_score_depends_on_its_text_alone(odd_rows):
    texts = [(t or "").encode() for _, t in odd_rows]
    network = quality_model.ConvolutionalNetwork()
    network.fit(texts, np.arange(len(texts)) % 2, epochs=1)
    assert np.allclose(network.score(texts), [network.score([t])[0] for t in texts], atol=1e-6)


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(3)
    weights = {f"w{n}".encode(): float(w) for n, w in enumerate(draw.exponential(2, 300))}
    counts = [{w: int(c) for w, c in zip(weights, draw.poisson(np.linspace(0.01, 0.12, 300))) if c} | {b"unknown": 5} for _ in range(700)]
    index = toxicity.ExampleIndex(weights, [(n, c, n % 2) for n, c in enumerate(counts)])
    assert sorted(index.ids) == list(range(700))

    def cosine(a, b):
        a, b = ({w: (1 + np.log(c)) * weights[w] for w, c in x.items() if w in weights} for x in (a, b))
        lengths = np.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
        return sum(v * b.get(w, 0) for w, v in a.items()) / lengths if lengths else 0.0

    texts = [*counts[:40], {b"unknown": 1}, {}]
    for query, (at, found) in zip(texts, index.nearest([index.vector(c) for c in texts]), strict=True):
        cosines = {n: cosine(query, c) for n, c in enumerate(counts)}
        last = sorted(cosines.values())[-toxicity.NEIGHBOURS]
        assert np.allclose(found, [cosines[index.ids[n]] for n in at])
        assert {index.ids[n] for n in at} == {n for n, c in cosines.items() if c >= last - 1e-9}


def test_telling_words_weigh_most():
    # of 100 examples 10 are toxic; words that stand in toxic ones only, in a tenth of all, and in none of the toxic
    found = toxicity.relevance(np.array([10.0, 10.0, 90.0]), np.array([10.0, 1.0, 0.0]), 100, 10)
    assert found[0] == found[2] > 8 and abs(found[1]) < 1e-6


def test_layouts_become_the_same_turns(spark):
    # made-up records
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}],"id":3}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"prompt":"q","completion":"a"}', '{"prompt":"q","response":"a"}', '{"instruction":"q","input":"","output":"a"}',
               '{"prompt":"x","prompt_id":"1","messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"instruction":"q","input":null,"output":"a","prompt":"x"}', '{"messages":null,"prompt":"q","completion":"a"}',
               '{"prompt":[{"role":"user","content":"q"}],"completion":[{"role":"assistant","content":"a"}]}',
               '{"messages":[{"role":"user","content":[{"type":"text","text":"q"}]},{"role":"assistant","content":[{"type":"text","text":"a"}]}]}']
    rows = spark.createDataFrame([(r,) for r in [*records, '{"other":1}', None]], "json string").select(F.parse_json("json").alias("record"))
    found = chat.format_chats(rows).select("layout", "formatted", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [[tuple(t) for t in r.turns] for r in found[:10]] == [[("user", "q"), ("assistant", "a")]] * 10
    assert len({r.formatted for r in found[:10]}) == 1 and [tuple(r) for r in found[10:]] == [(None, None, None)] * 2


def test_chat_digests(spark):
    # made-up turns
    turns = [(1, 0, "user", "<|end|> q"), (1, 1, "assistant", "a\\b é"), (1, 2, "user", None), (1, 3, "assistant", "c")]
    rows = spark.createDataFrame([turns[k] for k in (2, 0, 3, 1)], "conv_id long, turn int, role string, text string")
    found = queries.chat_digests(rows).first()
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert (found.conv_id, found.n_turns, found.loss_chars) == (1, 4, 6)
    assert found.turns_sha256 == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns)) and found.loss_sha256 == digest("a\\b éc")


def test_control_strings_survive(spark):
    # made-up turns
    texts = ["<|end|>", "\\", "<\\|turn|>", "a<", "<|text|>\\|", "", None, "</s>[INST] ok [/INST]", "\\\\<|"]
    rows = [(1, n, "assistant" if n % 2 else "<|turn|>", t) for n, t in enumerate(texts)] + [(None, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_chats(chat.gather_turns(turns)).select(
        "conv_id", "segments", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r, t or "") for _, _, r, t in rows[:-1]]
    assert sum(s.loss for s in found[1].segments) == 4
    assert [tuple(t) for t in found[None].turns] == [("", "")]
