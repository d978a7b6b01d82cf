"""Operators on documents against brute-force versions, over small invented rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quadro.llm.exact_dedup import Group, exact_duplicates, grace_groups
from quadro.llm.kd_sharding import shard_documents
from quadro.llm.license_scan import scan_licences
from quadro.llm.line_dedup import repeated_lines, without_repeated_lines
from quadro.llm.minhash_dedup import near_duplicates, without_near_duplicates
from quadro.llm.packing import SumOfSquares, pack_documents, tokens_of
from quadro.llm.sentencepiece_codec import decode_texts, encode_texts

SCHEMA = "doc_id long, text string, shard string, _weight string"
# invented words and odd texts: none, empty, blank, other scripts, one long word
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("aeioustrnlé", k=RANDOM.randint(2, 9))) for _ in range(400)]
ODD = [None, "", "   ", "\n\n", "a", "!!! ...", "日本語 テキスト", "x" * 3000, "it's 42,000.5 <s> ▁", "É́clair\t😀"]


def sentence(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = sentence(6000)
    copies = [sentence(60)] * 7
    return [*ODD, *ODD, long, long + " end", *copies, *(sentence(RANDOM.randint(1, 900)) for _ in range(60))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_sentencepiece_ids_equal_the_library_and_decode_back(documents, texts, empty):
    path = vocabulary("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = decode_texts(encode_texts(documents, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == model.encode(text)
        assert row.text == text.replace("▁", " ")
    assert encode_texts(empty, path).count() == 0


def test_packing_places_every_token_once_without_padding(documents, texts, empty):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for row in pack_documents(documents, path).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in sorted(pieces[k], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0
    assert pack_documents(empty, path).count() == 0


def test_sum_of_squares_takes_the_best_level():
    packer, rng = SumOfSquares(32), random.Random(1)
    for k in range(500):
        size, levels = rng.randint(1, 31), packer.levels.copy()

        def after(level: int) -> int:
            changed = levels.copy()
            changed[level] -= level > 0
            changed[level + size] += level + size < 32
            return int((changed**2).sum())

        best = min(after(h) for h in range(33 - size) if h == 0 or levels[h])
        packer.place((k, 0, b"\0" * 4 * size, size))
        assert int((packer.levels**2).sum()) == best
    assert all(tokens_of(w) in (32, 16, 8, 4, 2, 1) for w in packer.rest())


def test_exact_duplicates_match_brute_force(documents, texts, empty):
    groups: dict[str, list[int]] = {}
    for k, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(k)
    expected = {}
    for members in groups.values():
        keep = min(members, key=lambda k: (-len(texts[k] or ""), k))
        expected |= {k: (keep, len(members), k == keep) for k in members}
    for limit in (64_000_000, 5_000):  # the second makes tables overflow into spill files
        found = exact_duplicates(documents, limit).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert exact_duplicates(empty).count() == 0


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "other"), (None, "other")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_duplicates(rows).collect()) == [False, False, True, True]
    words = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in without_near_duplicates(words).collect()) == ["1", "None"]


def test_grace_groups_are_complete_when_tables_are_tiny():
    # a digest equal for all makes every probe collide
    records = [Group(b"\0" * 32, f"{k % 40}".encode(), (0, False, k, k), 1, [k]) for k in range(400)]
    found = {g.content: g.size for g in grace_groups(iter(records), limit=900)}
    assert found == {f"{k}".encode(): 10 for k in range(40)}


def test_shards_are_even_and_numbered(documents, texts, empty):
    rows = shard_documents(documents, shards=4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        assert (r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, zlib.crc32((texts[r.doc_id] or "").encode()))
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    largest = max(r.size for r in rows)
    assert len(rows) == len(texts) and len(sizes) == 4
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(empty, shards=4).count() == 0


def shingles(text: str) -> Counter:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_match_brute_force(spark, empty):
    base = [sentence(80).split() for _ in range(12)]
    texts: list[str | None] = [None, "", "...", "..."]
    for words in base:
        for changes in (0, 0, 1, 2, 6, 14):
            copy = list(words)
            for at in RANDOM.sample(range(80), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    cells, root = [shingles(t or "") for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = sum((cells[a] & cells[b]).values())
            if common and common >= 0.8 * (sum(cells[a].values()) + sum(cells[b].values()) - common):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = [new if r == old else r for r in root]
    frame = spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(texts)], SCHEMA)
    found = near_duplicates(frame).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)
    assert near_duplicates(empty).count() == 0


def test_lines_keep_one_of_equal_and_near_ones(spark, empty):
    common, long = "please read the terms before using this page", sentence(120)
    near = long.replace(long.split()[60], "typo", 1)
    rows = [(0, f"{common}\n\nfirst own line"), (1, f"{common.upper()}!\n{long}"), (2, f"{near}\nsecond thing"), (3, common), (4, None), (5, "\n"), (None, common)]
    frame = spark.createDataFrame([(k, t, "clash", "clash") for k, t in rows], SCHEMA)
    found = {(r.doc_id, r.line_no): (r.kept, r.group_lines) for r in repeated_lines(frame).collect()}
    assert found[None, 0] == (True, 4) and found[0, 0] == found[1, 0] == found[3, 0] == (False, 4)
    assert found[0, 2] == found[2, 1] == (True, 1)
    cleaned = {r.doc_id: r.text for r in without_repeated_lines(frame).collect()}
    assert cleaned[0] == "\nfirst own line" and 3 not in cleaned and cleaned[5] == "\n" and cleaned[4] is None
    assert repeated_lines(empty).count() == 0 and without_repeated_lines(empty).count() == 0


def test_lines_with_a_fifth_of_their_words_changed_are_near(spark):
    rows = []
    for k in range(300):
        # made-up lines; every word of five may be another in the copy
        words = sentence(5 + k % 60).split()
        copy = list(words)
        for at in RANDOM.sample(range(len(words)), len(words) // 5):
            copy[at] = f"{copy[at]}changed"
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(copy))]
    found = {r.doc_id: r.first_doc_id for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[2 * k + 1] == 2 * k for k in range(300)) >= 295
    assert all(found[2 * k] == 2 * k for k in range(300))


def test_lines_of_rows_without_an_id_are_compared(spark):
    # made-up lines; the copy with a changed word is elsewhere
    line = "one two three four five six seven eight nine ten"
    rows = [(None, line), (1, line), (2, line.replace("five", "changed"))]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.group_lines for r in found] == [3, 3, 3]


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.py", "no notice"),
        (3, "a/b/y.py", "code\n# Licensed under the Apache License, Version 2.0 (the license)\nmore"),
        (4, "a/b/c/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/b/c/d/e/z.py", None),
        (6, "other/w.py", "a driving license is needed"),
        (7, None, "text"),
    ]
    found = {r.file_id: (r.licence, r.inherited_from) for r in scan_licences(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    assert found == {
        1: ("MIT", None), 2: ("MIT", "a"), 3: ("Apache-2.0", None), 4: ("GPL-3.0", None),
        5: ("GPL-3.0", "a/b/c/d"), 6: (None, None), 7: (None, None),
    }
    none = spark.createDataFrame([], "file_id long, path string, text string")
    assert scan_licences(none).count() == 0
