"""Spelling variants against all pairs, on words made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from recordprep.llm.spelling import near_words, spelling_variants
from recordprep.llm.two_way_index import TwoWayIndex


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:]


def some_words(seed, letters, n, sizes):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(*sizes))) for _ in range(n)})


@pytest.mark.parametrize("seed,letters", [(1, "ab"), (2, "abé"), (3, "abcdeÿ")])
def test_index_finds_each_word_once(seed, letters):
    words = some_words(seed, letters, 200, (2, 7))
    asked = words[::2] + ["zzzz"]
    index = TwoWayIndex(words, asked)
    size = np.array([len(w) for w in asked])
    for exact, from_end in ((size // 2, False), (size - size // 2, True)):
        which, found = index.near(asked, exact, from_end)
        part = lambda w, n: w[::-1][:n] if from_end else w[:n]
        want = [(a, b) for a, n in zip(asked, exact) for b in words if one_apart(a, b) and part(a, n) == part(b, n)]
        assert sorted((asked[i], b) for i, b in zip(which, found)) == sorted(want)


@pytest.mark.parametrize("shard_words", [50_000, 20])
def test_near_words_match_all_pairs(spark, shard_words):
    words = some_words(4, "ab", 150, (7, 9)) + some_words(5, "abcdé", 100, (7, 8)) + ["sameends" + w for w in some_words(6, "xyz", 80, (3, 4))]
    words = sorted(set(words))
    found = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint"), shard_words).collect()
    want = [(a, b, i) for a in words for i, b in enumerate(words) if one_apart(a, b)]
    assert sorted((r.word, r.near, r.near_n) for r in found) == sorted(want)


def test_variants(spark):
    chain = ["mountain"] * 300 + ["mountan"] * 30 + ["montan" + "z"] * 2 + ["mountanz"] * 3
    ties = ["lanterns"] * 40 + ["lanternt"] * 40 + ["lantern"] * 4
    texts = [" ".join(chain), "-".join(ties), None, "", "été" * 3 + "É", "ÉCOLIÈRE écolière ECOLIèRE" * 2, "x" * 100_000 + " " + "x" * 100_000,
             "abcdefg", "abcdefg", "Abcdefg1abcdefgh", "straße日本straßen", "sonnenuhr", "sonnenuhr", "only once-", "short short"]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    lower = str.maketrans({c: c.lower() for c in map(chr, range(65, 91))})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert {w: r.n for w, r in found.items()} == counts
    near = {w: sorted((v for v in counts if one_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in near.items() if v and counts[v[0]] >= 10 * counts[w]}
    for w, r in found.items():
        root = w
        while root in form:
            root = form[root]
        assert (r.form, r.form_n, r.root, r.n_near) == (form.get(w), counts.get(form.get(w)), root, len(near[w]))
    assert found["mountanz"].root == "mountain" and found["lantern"].form == "lanterns"


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
