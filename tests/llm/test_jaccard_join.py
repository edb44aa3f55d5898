"""Shingle sets and their join against plain Python sets and all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.conftest import sample
from tickstream.llm import jaccard_join, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components(docs):
    """``(id, set size, smallest linked id)`` by counting common shingles of all pairs that have any."""
    sets = [(i, shingles(text)) for i, text in docs]
    holders = defaultdict(list)
    for n, (_, members) in enumerate(sets):
        for shingle in members:
            holders[shingle].append(n)
    common = defaultdict(int)
    for group in holders.values():
        for pair in combinations(group, 2):
            common[pair] += 1
    root = list(range(len(sets)))

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for (a, b), both in common.items():
        if 100 * both >= 80 * (len(sets[a][1]) + len(sets[b][1]) - both):
            root[find(a)] = find(b)
    smallest = defaultdict(lambda: float("inf"))
    for n, (i, _) in enumerate(sets):
        smallest[find(n)] = min(smallest[find(n)], i)
    return sorted((i, len(members), smallest[find(n)]) for n, (i, members) in enumerate(sets))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    docs = [(r.doc_id, r.text) for r in queries.documents(spark, sample(folder)).collect()]
    got = queries.near_copies(spark, sample(folder)).collect()
    assert sorted(map(tuple, got)) == components(docs)


def test_edited_copies_of_any_length(spark):
    # Made-up texts: copies with edits around the threshold, a passage that half of all quote, and short texts.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(40)]
    docs = [None, "", " \n", "one", "One", "one two", "a b c d e", "a b c d e f"]
    for length in [5, 6, 8, 10, 13, 17, 22, 30, 45, 70, 110, 180, 300, 700]:
        for _ in range(6):
            text = [word() for _ in range(length)]
            if rng.random() < 0.5:
                text[length // 2 : length // 2] = passage
            for _ in range(8):
                copy = list(text)
                for _ in range(rng.randint(0, 1 + length // 40)):
                    copy[rng.randrange(len(copy))] = word()
                if rng.random() < 0.3:
                    copy = copy[: -rng.randint(1, 1 + len(copy) // 8)] or copy
                docs.append(" ".join(copy).upper() if rng.random() < 0.1 else " ".join(copy))
    rng.shuffle(docs)
    rows = list(enumerate(docs))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = jaccard_join.near_copy_components(df).collect()
    want = components(rows)
    assert sorted(map(tuple, got)) == want
    left = jaccard_join.drop_near_copies(df)
    assert sorted(r.doc_id for r in left.collect()) == sorted({c for _, _, c in want})
    assert jaccard_join.near_copy_components(df.limit(0)).count() == 0


def test_near_copies_with_missing_and_repeated_ids(spark):
    # Made-up texts: two groups of near copies, and a text alone.
    text = lambda letter: " ".join(f"{letter}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("a") + " x"), (None, text("b")), (7, text("b") + " x"), (7, text("c")), (3, text("b") + " y"), (None, None)]
    left = jaccard_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "-")[0] for r in left) == ["-", "a", "b", "c"]
    assert {r.doc_id for r in left if r.text and r.text[0] in "bc"} == {3, 7}


def test_each_text_of_a_repeated_id_has_its_own_component(spark):
    # Made-up texts: every id has two, and each of them a near copy under another id.
    text = lambda i: " ".join(f"{i}w{n}" for n in range(60))
    rows = [(i % 20, text(i)) for i in range(40)] + [(100 + i, text(i) + " x") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.near_copy_components(df).collect())) == components(rows)
    assert sorted(r.text for r in jaccard_join.drop_near_copies(df).collect()) == sorted(t for i, t in rows if i < 100)
