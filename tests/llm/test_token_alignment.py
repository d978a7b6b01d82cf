"""Token alignment against the libraries' tokens of whole texts, over small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quadro.llm.token_alignment import align_tokens, links, score_links, shared_cuts

SCHEMA = "doc_id long, text string, pairs string, n_best string"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_cuts_and_links_equal_all_comparisons():
    rng = random.Random(2)
    for _ in range(300):
        end = rng.randint(1, 40)
        a, b = (sorted({*rng.sample(range(1, end + 1), rng.randint(0, end)), end}) for _ in "ab")
        assert np.array(a)[shared_cuts(np.array(a), np.array(b))].tolist() == sorted({*a} & {*b})
        over = [(i, k) for i in range(len(a)) for k in range(len(b)) if max([0, *a][i], [0, *b][k]) < min(a[i], b[k])]
        assert list(zip(*links(np.array(a), np.array(b)), strict=True)) == over
    none, one = np.zeros(0, int), np.array([1])
    assert (shared_cuts(none, one).tolist(), shared_cuts(one, none).tolist()) == ([], [False])


@pytest.fixture(scope="module")
def texts():
    """Invented words with marks, spaces of all kinds and characters of several scripts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioustrnlé", k=rng.randint(1, 9))) for _ in range(60)]
    odd = ["  ", " ", "\n", "\n ", " \n", "\t", " ", "　 ", "  ", "…", "”", "it's", "42,000.5", "日本語", "😀", "<s>", "<|endoftext|>", "\x00", "\x1c", "é", "'", "don't", "—"]
    mixed = ["".join(rng.choice(words) + " " if rng.random() < 0.6 else rng.choice(odd) for _ in range(rng.randint(1, 40))) for _ in range(250)]
    return [None, "", " ", "   ", "a", "a ", "a  ", " a", "▁", "a▁ b", "x" * 5000, *mixed, *mixed[:20]]


def a_bytes(token: str) -> bytes:
    """The byte-level vocabulary's letters are those of the bytes' own tokens."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return bytes(ord(c) if ord(c) < 256 else rest[ord(c) - 256] for c in token)


def whole_text_alignment(text, a_model, b_model):
    """Ids of both for each group, and all linked pairs, by walking over single bytes."""
    if not text:
        return [], []
    encoded = a_model.encode(" " + text, add_special_tokens=False)
    b = b_model.encode(text)
    a_parts = [a_bytes(t) for t in encoded.tokens]
    b_parts = [bytes([int(p[3:5], 16)]) if b_model.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, map(b_model.id_to_piece, b), strict=True)]
    if not b"".join(a_parts) == (" " + text).encode() == b"".join(b_parts):
        return [], []
    a_of = [k for k, part in enumerate(a_parts) for _ in part]
    b_of = [k for k, part in enumerate(b_parts) for _ in part]
    pairs = sorted(set(zip(a_of, b_of, strict=True)))
    groups, start = [], (0, 0)
    for at in range(1, len(a_of) + 1):
        if at == len(a_of) or (a_of[at] != a_of[at - 1] and b_of[at] != b_of[at - 1]):
            stop = (a_of[at - 1] + 1, b_of[at - 1] + 1)
            groups.append((encoded.ids[start[0] : stop[0]], b[start[1] : stop[1]]))
            start = stop
    return groups, [(encoded.ids[i], b[k]) for i, k in pairs]


@pytest.mark.parametrize("slice_pairs", [2_000_000, 150])
def test_alignment_equals_whole_texts(spark, texts, slice_pairs):
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    found = [whole_text_alignment(t, a_model, b_model) for t in texts]
    documents = Counter(p for _, pairs in found for p in set(pairs))
    most: dict = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    table = spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = {r["doc_id"]: r for r in score_links(align_tokens(table, *FILES), slice_pairs).collect()}
    assert len(rows) == len(texts)
    for k, (groups, pairs) in enumerate(found):
        said = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want = {
            "doc_id": k, "n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups), "n_groups": len(groups),
            "n_links": len(pairs), "groups_sha256": hashlib.sha256(said.encode()).hexdigest() if said else "",
            "n_best": sum(documents[p] == most[p[0]] for p in pairs), "count_sum": sum(documents[p] for p in pairs),
        }
        assert rows[k].asDict() == want, repr(texts[k])


def test_tables_without_tokens(spark):
    for rows in ([], [(None, None, "", ""), (1, "", "", "")]):
        found = score_links(align_tokens(spark.createDataFrame(rows, SCHEMA), *FILES)).collect()
        assert [r["count_sum"] for r in found] == [0] * len(rows)
