"""Spelling variants against a comparison of all words, on made-up texts."""

import re
import zlib
from collections import Counter

import numpy as np

from dealscope.llm import spelling_variants

RANDOM = np.random.default_rng(5)


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(words):
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_all_pairs(spark, monkeypatch):
    # Few letters make many neighbours, repeated letters among them; counts double along chains.
    words = {"".join(RANDOM.choice(list("abé\U0001F600"), RANDOM.integers(5, 9))): int(2 ** RANDOM.integers(0, 8)) for _ in range(700)}
    words |= {"q" * 3000: 9, "q" * 2999: 3}
    rows = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    for at_once in (1 << 16, 50):
        monkeypatch.setattr(spelling_variants, "WORDS_AT_ONCE", at_once)
        found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.group_variants(rows).collect()}
        assert found == _expected(words)
    assert spelling_variants.group_variants(rows.limit(0)).count() == 0


def test_words_are_counted_and_spoilt(spark):
    texts = {i: " ".join(RANDOM.choice(["Élan-vital", "naïve×x", "Hundreds,of", "tiny", "WORDS9words"], 30)) for i in range(40)} | {40: None, 41: ""}
    counts = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate({c: c + 32 for c in range(65, 91)})
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word[:h % len(word)] + word[h % len(word) + 1:] if h % 97 == 0 else word] += 1
    found = spelling_variants.count_words(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
