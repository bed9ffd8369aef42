"""The set-similarity join against a comparison of all pairs, on texts made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from roundlens.llm import ngram_join
from roundlens.llm.ngram_join import demands, shingle_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingle_set(text):
    words = WORD.findall((text or "").translate(A_TO_Z))
    return frozenset([tuple(words)] if 0 < len(words) < 4 else zip(*(words[i:] for i in range(4)), strict=False))


def expected(rows):
    """Components by comparing all pairs of rows; a row is a node of its own, whatever its id."""
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    ids = {g: [rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None] for g in set(group)}
    return sorted(((i, len(s), min(ids[g], default=None)) for (i, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def found(frame):
    return sorted((tuple(row) for row in shingle_components(frame).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    """Prose, copies of copies, texts that share a long passage, and odd texts."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abdeghiklmnorstué", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    texts = [prose(rng.randint(5, 200)) for _ in range(40)]
    copy = prose(150)
    for _ in range(60):
        copy = list(copy)
        for _ in range(rng.randint(1, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(copy)
    passage = prose(80)
    texts += [prose(n) + passage + prose(5) for n in (0, 3, 6, 9, 12, 3, 6)]
    texts = [" ".join(t) for t in texts]
    texts += [texts[3], texts[3].upper(), texts[3] + "\n\t", None, None, "", "  ", "one", "One", "one two three", "no " * 500, " ".join(prose(20_000))]
    made = list(enumerate(texts))
    return [*made, (None, texts[4]), (7, texts[4]), (7, "another text of this id"), (None, "a text without an id")]


def test_components_equal_those_of_all_pairs(spark, rows):
    frame = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], "doc_id long, text string, size long, node string, class_id long")
    assert found(frame.repartition(5)) == expected(rows)


def test_an_empty_table_has_no_components(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_frequent_prefixes_demand_more_common_shingles():
    sizes, first = np.array([100, 100]), np.array([0, 100])
    partners = np.concatenate([np.zeros(100), np.full(100, 64.0)])
    rare, frequent = demands(sizes, np.array([85, 85]), first, partners)
    assert rare == 1 and frequent > 1


def test_copies_with_too_many_edits_are_not_held_against_each_other(spark, monkeypatch):
    """Sixty made-up copies, most of them a little too different from each other: their sketches tell them apart."""
    rng = random.Random(5)
    text = [f"w{i}" for i in range(150)]
    copies = []
    for n in range(60):
        copy = list(text)
        for place in rng.sample(range(4, 146), 2):
            copy[place] = f"edit{n}"
        copies.append((n, " ".join(copy)))
    compared, linked = [], ngram_join.linked
    monkeypatch.setattr(ngram_join, "linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    assert found(spark.createDataFrame(copies, "doc_id long, text string")) == expected(copies)
    # of 1,770 pairs
    assert compared[-1] < 600
