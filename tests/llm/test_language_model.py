"""The three-word model against a plain Kneser-Ney version, on texts made up for the test."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from recordprep.llm import word_pairs
from recordprep.llm.language_model import score, train


def discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    if min(n) == 0:
        return [0, 0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3))]


def plain_model(texts):
    """log10 probability of a text, by dictionaries of all runs."""
    tokens = lambda text: ["<>", "<>", *(text or "").split(), "<>"]
    runs = Counter(tuple(t[i:i + 3]) for t in map(tokens, texts) for i in range(len(t) - 2))
    before = defaultdict(set)
    seen = Counter()
    for (u, v, w), n in runs.items():
        before[v, w].add(u)
        seen[v, w] += n
    pairs = {(v, w): seen[v, w] if v == "<>" else len(us) for (v, w), us in before.items()}
    words = Counter(w for _, w in pairs)

    def smoothed(counts, lower):
        less = discounts(counts.values())
        after, freed = Counter(), Counter()
        for k, n in counts.items():
            after[k[:-1]] += n
            freed[k[:-1]] += less[min(n, 3)]

        def chance(run):
            if not after[run[:-1]]:
                return lower(run[1:])
            n = counts.get(run, 0)
            return (max(n - less[min(n, 3)], 0) + freed[run[:-1]] * lower(run[1:])) / after[run[:-1]]
        return chance

    least = discounts(words.values())
    freed = sum(least[min(n, 3)] for n in words.values())
    one = lambda run: (max(words[run[0]] - least[min(words[run[0]], 3)], 0) + freed / (len(words) + 1)) / sum(words.values())
    three = smoothed(runs, smoothed(pairs, one))
    return lambda text: sum(math.log10(three(tuple(t[i:i + 3]))) for t in [tokens(text)] for i in range(len(t) - 2))


@pytest.mark.parametrize("shard_bytes", [16 << 20, 2000])
def test_scores_are_those_of_a_plain_model(spark, tmp_dir, monkeypatch, shard_bytes):
    monkeypatch.setattr(word_pairs, "SHARD_BYTES", shard_bytes)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randrange(40))) for _ in range(150)] + [None, "", "w0 w0 w1 " * 300]
    model = train(spark.createDataFrame([(t,) for t in texts], "text string"), os.path.join(tmp_dir, "lm"))
    assert (len(model.shards.frequent) > 0) == (shard_bytes < 10_000)
    asked = [*texts[:40], None, "", "new words w0 w1", "w0 new w1 w0 w1 w2"]
    found = score(spark.createDataFrame(list(enumerate(asked)), "i int, text string"), model).collect()
    plain = plain_model(texts)
    for r in found:
        assert r.score == pytest.approx(plain(r.text), rel=1e-5), r.text


def test_counts_take_few_bytes_for_each_run(spark, tmp_dir):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(400)) for _ in range(200)]
    runs = {tuple(t[i:i + 3]) for t in map(str.split, texts) for i in range(len(t) - 2)}
    train(spark.createDataFrame([(t,) for t in texts], "text string"), os.path.join(tmp_dir, "lm"))
    size = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(tmp_dir) for f in files)
    assert size < 20 * len(runs)
