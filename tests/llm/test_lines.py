"""Line deduplication against comparing all lines, over small invented lines."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quadro.llm.line_dedup import may_be_near, repeated_lines, sketch, without_repeated_lines


def words_of(line: str) -> list[str]:
    """Words without marks and digits; the invented lines have ASCII ones only."""
    return re.sub(r"[!-@\[-`{-~]", "", line.lower()).split()


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]


def groups(lines: list[str]) -> list[int]:
    """The first line of each line's group, by comparing every pair."""
    words, group = [words_of(x) for x in lines], list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            most = max(len(words[a]), len(words[b]))
            if group[a] != group[b] and (words[a] == words[b] or edits(words[a], words[b]) <= most // 5):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(250)]
    lines = []
    for _ in range(60):
        line = rng.choices(words, k=rng.randint(3, 25))
        lines.append(" ".join(line))
        for _ in range(rng.randint(0, 4)):
            copy = line[:]
            copy[rng.randrange(len(copy))] = rng.choice(words)
            lines.append(" ".join(copy) + rng.choice(["", ".", " 12!"]))
    rows = [(k, line) for k, line in enumerate(lines)]
    found = {r.doc_id: r.first_doc_id for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert [found[k] for k in range(len(lines))] == groups(lines)


def test_lines_from_one_template_all_stay(spark):
    # made-up lines that differ in two of five words, of which one may be edited
    name = lambda k: "".join(chr(97 + k // 26**d % 26) for d in range(3))
    rows = [(k, f"written by user {name(k)} {name(7 * k + 5)}") for k in range(3000)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept AND group_lines = 1").count() == 3000


def test_rows_that_repeat_an_id_keep_their_own_lines(spark):
    columns = "doc_id long, text string, _left string, dropped string, row string, line_no string"
    clash = ("a", "b", "c", "d")
    rows = [(1, "the same few words\nand more", *clash), (1, "the same few words\nand more", *clash), (2, "one thing here", *clash), (2, "quite another there", *clash)]
    found = without_repeated_lines(spark.createDataFrame(rows, columns))
    assert found.columns == [c.split()[0] for c in columns.split(", ")]
    assert sorted(map(tuple, found.collect())) == sorted(rows[1:])


def test_very_long_single_lines(spark):
    rng = random.Random(6)
    line = ["".join(rng.choices("aeioustrnl", k=5)) for _ in range(20_000)]
    near, far = line[:], line[:]
    near[100:200] = ["other"] * 100
    far[::4] = ["other"] * 5000
    rows = [(k, " ".join(x)) for k, x in enumerate((line, near, far))] + [(3, "x" * 300_000)]
    found = {r.doc_id: r.first_doc_id for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3}


def test_sketches_tell_long_lines_apart(spark):
    rows = [([f"a{k}" for k in range(90)], [f"b{k}" for k in range(90)]), ([f"a{k}" for k in range(90)], [f"a{k}" for k in range(18, 90)])]
    hashes = (F.transform(c, lambda w: F.xxhash64(w)) for c in "ab")
    marks = spark.createDataFrame(rows, "a array<string>, b array<string>").select(*(sketch(h).alias(c) for h, c in zip(hashes, "ab", strict=True)))
    assert [r[0] for r in marks.select(may_be_near(F.col("a"), F.col("b"))).collect()] == [False, True]
