"""The size-aware join against comparing all pairs of sets, over small invented texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quadro.llm import jaccard_join
from quadro.llm.jaccard_join import few_flipped, heavy_from, least_apart, similar_documents, whole_sets

SCHEMA = "doc_id long, text string, component string, size string"


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1))))


def all_pairs(rows) -> list[tuple]:
    """doc_id, set size and component of each row, by comparing every pair."""
    sets = [shingles(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, *_) in zip(group, rows, strict=True):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(((r[0], len(s), least.get(g) if s else r[0]) for g, s, r in zip(group, sets, rows, strict=True)), key=str)


@pytest.fixture(scope="module")
def rows():
    """Texts of all lengths with chains of small changes, and odd ones."""
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioustrnlÉé", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [None, "", " \t\n", "a", "A", "a b", "a  B", "b a", "a b c", "a b c a b c", "É é x", "é é x", "a b", "x" * 9000]
    for length in [*range(4, 45)] * 2 + [120, 300, 900, 4000] * 4:
        text = rng.choices(words, k=length)
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 4)):
            text = text[:]
            for _ in range(max(1, length // 60)):
                change = rng.choice(["swap", "append", "cut"])
                if change == "swap":
                    text[rng.randrange(len(text))] = rng.choice(words)
                elif change == "append":
                    text.append(rng.choice(words))
                elif len(text) > 1:
                    text.pop(rng.choice([0, -1]))
            texts.append(" ".join(text))
    ids = [k if k % 29 else None for k in range(len(texts))]
    ids[70] = ids[71] = 69
    return [(i, t, "clash", "clash") for i, t in zip(ids, texts, strict=True)]


@pytest.mark.parametrize("heavy", [None, 1, 25])
def test_components_equal_all_pairs(spark, rows, heavy, monkeypatch):
    if heavy:  # wherever sets become heavy, the links are the same
        monkeypatch.setattr(jaccard_join, "heavy_from", lambda sizes: heavy)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, found), key=str) == all_pairs(rows)


def test_heavy_sets_begin_where_subsets_cost_more():
    assert heavy_from({}) == 1
    assert heavy_from({12: (100, 10)}) == 1
    assert heavy_from({12: (100, 10**9), 35: (100, 10**3)}) in range(13, 36)


def test_sizes_of_parts_tell_long_sets_apart(spark):
    rng = random.Random(4)
    words = [rng.choices(range(10**6), k=9000) for _ in range(2)]
    texts = [" ".join(map(str, w)) for w in (*words, words[0][:8700], words[0][:5000] + words[1][:4000])]
    sets = whole_sets(spark.createDataFrame([(t,) for t in texts], "text string")).withColumn("n", F.size("shingles"))
    a, b = (sets.select(*(F.col(c).alias(f"{x}_{c}") for c in ("n", "shingles", "parts"))) for x in "ab")
    apart = least_apart(F.col("a_parts"), F.col("b_parts"))
    only = F.size(F.array_except("a_shingles", "b_shingles")) + F.size(F.array_except("b_shingles", "a_shingles"))
    pairs = a.join(b, F.col("a_n") >= F.col("b_n")).select(apart, only, few_flipped(apart, F.col("a_n") + F.col("b_n"))).collect()
    assert all(least <= true for least, true, _ in pairs)
    # of the different texts only the shortened one can be near
    assert {true for _, true, near in pairs if near} == {0, 300}


def test_tables_without_words(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    assert sorted(similar_documents(spark.createDataFrame([(2, None, "", ""), (1, "", "", "")], SCHEMA)).collect()) == [(1, 0, 1), (2, 0, 2)]
