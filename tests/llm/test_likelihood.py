"""Likelihood scores against plain counting, and the attention model against its numeric slope; all texts are made up."""

import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tapledger.llm import attention, likelihood


def test_slopes_equal_differences():
    rng = np.random.default_rng(1)
    _, weights = attention.initial(rng.integers(0, 3, (attention.IDS, attention.IDS)).astype(float))
    weights = {name: w + 0.2 * rng.normal(size=w.shape) for name, w in weights.items()}
    at, fresh = attention.blocks(np.array([0, 40, 45]))
    first, last = rng.integers(0, attention.IDS, (2, len(fresh), attention.BLOCK))
    given = first, last, fresh, at, rng.integers(0, attention.IDS, 45)
    slopes = attention.gradient(weights, *given)
    for name in attention.SHAPES:
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        found = []
        for step in (1e-5, -1e-5):
            moved = {**weights, name: weights[name].copy()}
            moved[name][place] += step
            found.append(np.log(attention.shares(moved, *given)).mean())
        assert math.isclose(slopes[name][place], (found[0] - found[1]) / 2e-5, rel_tol=1e-3), name


def test_steps_follow_running_means():
    rng = np.random.default_rng(3)
    _, weights = attention.initial(np.ones((attention.IDS, attention.IDS)))
    learner, want, mean, square = attention.Adam(weights, 0.01), attention.Adam(weights, 0.01).flat.astype(float), 0, 0
    for n in range(1, 6):
        slope = rng.normal(size=len(want)) * 10.0 ** rng.integers(-6, 2, len(want))
        learner.step(attention.unpacked(slope.astype(np.float32)))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        want += 0.01 * np.sqrt(1 - 0.99 ** n) / (1 - 0.9 ** n) * mean / (np.sqrt(square) + 1e-7)
    assert np.allclose(learner.flat, want, atol=1e-5) and all(np.shares_memory(w, learner.flat) for w in learner.weights.values())


def test_shares_add_up_and_see_no_later_word():
    rng = np.random.default_rng(2)
    _, weights = attention.initial(np.ones((attention.IDS, attention.IDS)))
    weights = {name: w + 0.3 * rng.normal(size=w.shape).astype(np.float32) for name, w in weights.items()}
    first = rng.integers(0, attention.IDS, (2, attention.BLOCK))
    fresh, at = np.array([True, False]), np.arange(2 * attention.BLOCK)

    def share(word, seen=first):
        return attention.shares(weights, seen, seen, fresh, at, np.full(len(at), word))
    assert np.allclose(sum(share(word) for word in range(attention.IDS)), 1, atol=1e-3)
    changed = first.copy()
    changed[1, 3] += 1 if changed[1, 3] == 0 else -1
    same = np.isclose(share(5), share(5, changed), rtol=1e-6)
    assert same[:attention.BLOCK + 3].all() and not same[attention.BLOCK + 3:].all()


def test_scores_count_every_word(spark, monkeypatch):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
    rng = random.Random(6)
    order = {"river": "moss", "stone": "lamp", "cloud": "gate", "tree": "horn", "fish": "pear"}  # each of these is always followed by the same word
    texts = [" ".join(f"{a} {order[a]}" for a in rng.choices(list(order), k=60)) for _ in range(300)]
    texts += [None, "", " \n", "River\tMOSS  Ünseen", "w" * 5000, " ".join(reversed(texts[0].split())), texts[0]]
    rows = [(n if n % 7 else None, text, n < 290, "extra") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, text string, learn boolean, key string")
    words = [(text or "").lower().split() + [""] for text in texts]
    counts = Counter(w for n, found in enumerate(words) if n < 290 for w in found)
    total, kinds = sum(counts.values()), len(counts)

    def base(found):
        return sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in found)
    scores = []
    for common in (10, 1_000_000):  # most words joined, and all sent
        monkeypatch.setattr(likelihood, "COMMON", common)
        model, learned = likelihood.learn(docs, F.col("learn"), ranks)
        got = likelihood.score(docs, model, learned, "id").collect()
        found = sorted((r.id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got)
        want = sorted((row[0] or 0, len(w), sum(counts[x] > 0 for x in w), total, round(base(w), 6)) for row, w in zip(rows, words))
        assert found == want
        scores.append({r.id: r.score for r in got if r.id})
    assert all(math.isclose(scores[0][n], scores[1][n], rel_tol=1e-3) for n in scores[0])
    assert scores[0][306] > scores[0][305] + 20 and scores[0][306] > base(words[306])  # the order of words matters
    model, learned = likelihood.learn(docs.limit(0), F.col("learn"), ranks)
    assert likelihood.score(docs.limit(0), model, learned, "id").count() == 0
    assert all(math.isfinite(r.score) for r in likelihood.score(docs, model, learned, "id").collect())


def test_every_part_of_a_text_is_trained_on(spark):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
    around = "river moss stone lamp " * 100
    texts = [(around + f"{a} {b} " * 20 + around, True) for a in ("fish", "pear", "gate") for b in ("horn", "tree", "cloud")]
    docs = spark.createDataFrame(texts, "text string, learn boolean")
    model, _ = likelihood.learn(docs, F.col("learn"), ranks)
    first_pass = docs.where(F.pmod(F.xxhash64("text"), F.lit(len(likelihood.RATES))) == 0).collect()
    assert 1 < len(first_pass) < len(texts)
    one, other = (likelihood._train(spark.createDataFrame([row]), model, 0) for row in first_pass[:2])
    assert not np.array_equal(one["first"], other["first"])  # the texts differ in their middle only
