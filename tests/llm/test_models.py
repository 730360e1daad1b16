"""Language, toxicity, licence and vector search operators on small made-up tables."""

from __future__ import annotations

import random

import numpy as np

from galeforce.llm import langid, licenses, topk, toxicity


def test_language_gradients_match_differences():
    network = langid.Network(["a", "b"], seed=3)
    for name in ("table", "recurrent"):
        for side in (network.ahead, network.back):
            setattr(side, name, getattr(side, name).astype(np.float64))
    windows, real = langid.padded([b"some text", b"other words here"])
    labels = np.array([0, 1])

    def loss() -> float:
        chances = network.positions(windows)[1][:, np.arange(2), labels]
        return float(-(np.log(chances) * real).sum() / real.sum())

    slopes = network.gradients(windows, real, labels)
    for weight, slope in zip(network.weights(), slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, step = weight[at], 1e-2
        weight[at] = old + step
        more = loss()
        weight[at] = old - step
        less = loss()
        weight[at] = old
        assert abs((more - less) / (2 * step) - slope[at]) < 0.02 * abs(slope[at]) + 1e-4


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "ö"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang, 0)
        for i in range(200)
        for lang in [rng.choice(["xx", "yy"])]
    ]
    schema = "doc_id long, text string, lang string, score int"
    network = langid.fit(spark.createDataFrame([*rows[:150], (900, "12", "zz", 0), (901, "text", None, 0)], schema))
    assert network.languages == ["xx", "yy"]
    odd = [(1000, None, "xx", 0), (1001, "", "xx", 0), (1002, "12 !", None, 0), (1003, "ka" * 100_000, None, 0)]
    found = {r.doc_id: r for r in langid.identify(spark.createDataFrame([*rows[150:], *odd], schema), network).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows[150:]]) > 0.95
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xx"]
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = spark.createDataFrame([], schema)
    assert langid.fit(empty) is None
    assert langid.identify(empty, None).collect() == []


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    pool = [f"w{c}{d}" for c in "abcdefgh" for d in "abcdefgh"]
    texts, labels = [], []
    for i in range(600):
        rude = i % 5 == 0
        texts.append((i, " ".join(rng.choices(pool, k=30) + ["nastyword", "nastiest"] * rude), "x"))
        labels.append((i, i % 2, int(rude)))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic string")
    marks = spark.createDataFrame([*labels[:400], (1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    names = ["quality", "toxic"]
    chain = toxicity.fit(docs, marks, names)
    found = {r.doc_id: r.p_toxic for r in toxicity.score(docs, chain, names).collect()}
    assert all((found[i] > 0.5) == bool(toxic) for i, _, toxic in labels[400:])
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert all(r.p_toxic < 0.5 for r in toxicity.score(odd, chain, names).collect())
    assert toxicity.fit(docs.limit(0), marks, names) is None
    assert [r.p_toxic for r in toxicity.score(odd, None, names).collect()] == [0.0, 0.0]


def test_licence_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    filler = [f"word{i}" for i in range(500)]
    texts: list[tuple] = [(900, None, "x"), (901, "", "x"), (902, "Licensed under the", "x")]
    wanted = set()
    for i, (name, notice) in enumerate(list(licenses.NOTICES.items()) * 8):
        words = notice.split()
        if len(words) > 20:  # one changed word breaks five shingles
            words[0] = "changed"
        before = rng.randint(0, 300)
        texts.append((i, " ".join([*rng.choices(filler, k=before), *words, *rng.choices(filler, k=50)]), "x"))
        wanted.add((i, name))
    rows = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string, license string")).collect()
    found = {(r.doc_id, r.license) for r in rows}
    assert wanted <= found
    assert all(r.contained >= 0.8 for r in rows)
    brief = {"Apache-2.0 header": "Apache-2.0"}  # the header begins with the short notice
    assert {(i, n) for i, n in found - wanted} <= {(i, brief.get(n)) for i, n in wanted}
    assert not any(r.doc_id >= 900 for r in rows)


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 9)
    monkeypatch.setattr(topk, "LEAF_ROWS", 8)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-4, 5, (500, 6)).astype(float)
    vectors[100:300] = vectors[0]  # many ties
    rows = [(int(i), v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1020, [float("nan")] * 6, 1), (None, [9.0] * 6, 1), (1030, [1.0], 1)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<double>, score int")
    found = [tuple(r) for r in topk.top_products(frame, "vec_id % 10 = 0", 5).collect()]
    wanted = []
    for q in range(0, 500, 10):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(500) if i != q), key=lambda i: (-scores[i], i))[:5]
        wanted += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert sorted(found) == sorted(wanted)
    assert topk.top_products(frame.limit(0), "vec_id % 10 = 0", 5).collect() == []
