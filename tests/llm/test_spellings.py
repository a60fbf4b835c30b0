"""Spelling variants against comparing every two words."""

import random
from collections import Counter

import pytest

from barsmith.llm import spellings


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_comparing_all(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    found = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return found


def variants(spark, occurrences):
    words = spark.createDataFrame([(w, "other") for w in occurrences], "word string, n string")
    return {r.word: tuple(r)[1:] for r in spellings.spelling_variants(words).collect()}


@pytest.mark.parametrize("step, cells", [(spellings.STEP, spellings.CELLS), (7, 300)])
def test_random_words(spark, monkeypatch, step, cells):
    monkeypatch.setattr(spellings, "STEP", step)
    monkeypatch.setattr(spellings, "CELLS", cells)
    rng = random.Random(11)
    words = ["".join(rng.choice("abcß") for _ in range(rng.randrange(4, 9))) for _ in range(250)]
    occurrences = [w for w in words for _ in range(rng.choice([1, 3, 4, 7, 20]))]
    assert variants(spark, occurrences) == by_comparing_all(occurrences)


def test_chain_of_forms_leads_to_its_last(spark):
    # Each word is twice as frequent as the one before and one letter away from it.
    chain = ["".join("b" if i < k else "a" for i in range(12)) for k in range(9)]
    occurrences = [w for k, w in enumerate(chain) for _ in range(3 * 2**k)]
    found = variants(spark, occurrences)
    assert {found[w][1] for w in chain} == {chain[-1]}
    assert found == by_comparing_all(occurrences)


def test_odd_words(spark):
    long = "x" * 20_000
    occurrences = [None, "", "abcd", "abcd", "abcd", *["straße"] * 3, *["strase"] * 6, *[long] * 3, *[long + "y"] * 9]
    assert variants(spark, occurrences) == by_comparing_all(occurrences)
    assert variants(spark, []) == {}
