"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter

import pytest

from cashcast.llm import spelling
from cashcast.llm.spelling import Acceptor, one_edit_pairs


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def test_composed_acceptors_accept_the_words_one_edit_apart():
    draw = random.Random(1)
    for trial in range(60):
        left, right = (sorted({"".join(draw.choices("abcd"[: 2 + trial % 3], k=draw.randint(0, 6))) for _ in range(40)}) for _ in range(2))
        for fixed in (0, 1, 2):
            found = sorted(zip(*(x.tolist() for x in one_edit_pairs(Acceptor(left), Acceptor(right), fixed))))
            wanted = [(i, j) for i, a in enumerate(left) for j, b in enumerate(right) if one_edit(a, b) and a[:fixed] == b[:fixed] and min(len(a), len(b)) >= fixed]
            assert found == wanted


def test_acceptor_is_minimal():
    assert len(Acceptor(sorted(a + b + "ing" for a in "xyz" for b in "pq")).final) == 6


@pytest.fixture(scope="module")
def texts():
    """Made-up words, many of them one letter apart, some at both ends alike, one of them very long."""
    draw = random.Random(2)
    bases = ["".join(draw.choices("abé", k=draw.randint(5, 8))) for _ in range(60)] + ["prefix" + "".join(draw.choices("abc", k=3)) for _ in range(40)]
    words = [w for w in bases for _ in range(draw.choice([1, 5, 6, 30, 200]))]
    words += ["x" * 20000] * 5 + ["x" * 20001] * 25 + ["x" * 20002] * 125 + ["Straße"] * 5 + ["Strasse"] * 30 + ["ÉTUDES"] * 5
    draw.shuffle(words)
    return [" ".join(words[i::50]) + "-12'" for i in range(50)] + [None, "", "5 5 5", "привет привет"]


@pytest.mark.parametrize("block", [20, spelling.WORDS_PER_ACCEPTOR])
def test_spelling_variants(spark, texts, block):
    docs = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, word int, n string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, words_per_acceptor=block).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(root(w) != v for w, v in form.items())


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([("lonely " * 9,)], "text string")).first().n_near == 0
