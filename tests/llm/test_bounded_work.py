"""Very many equal rows, long white space and repeated rows in the corpus operators."""

from __future__ import annotations

import os
import time

from sentencepiece import SentencePieceProcessor

from quadro.llm.exact_dedup import exact_duplicates
from quadro.llm.license_scan import scan_licences
from quadro.llm.sentencepiece_codec import encode_texts


def test_equal_rows_beyond_what_a_task_holds(spark):
    rows = spark.range(250_000).selectExpr("id AS doc_id", "CASE WHEN id % 5 = 0 THEN NULL WHEN id % 5 = 1 THEN ' ' ELSE 'x y' END AS text").coalesce(1)
    found = exact_duplicates(rows).groupBy("keep_id", "group_size", "kept").count().collect()
    # of the empty texts the one with a character stays
    assert sorted(map(tuple, found)) == [(1, 100_000, False, 99_999), (1, 100_000, True, 1), (2, 150_000, False, 149_999), (2, 150_000, True, 1)]


def test_licences_of_repeated_rows_and_texts_with_long_white_space(spark):
    # made-up files; the header's comment is longer than any real one
    long = "x = 1" + " " * 1_000_000 + "y"
    header = "".join(f"# line {k}\n" for k in range(5000)) + "# SPDX-License-Identifier: MIT\ncode()\n"
    rows = [(1, "a/x.py", long, "c"), (2, "b/y.py", header, "c"), (2, "b/y.py", header, "c"), (3, None, None, None), (None, "c/LICENSE", "MIT License", "c")]
    started = time.perf_counter()
    found = scan_licences(spark.createDataFrame(rows, "file_id long, path string, text string, notice string")).collect()
    assert time.perf_counter() - started < 90
    assert sorted(((r.file_id, r.licence) for r in found), key=str) == [(1, None), (2, "MIT"), (2, "MIT"), (3, None), (None, "MIT")]


def test_a_literal_sign_for_a_space_is_read_as_one(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["a▁ b", "▁ x", "▁▁ ▁y z▁", "word ▁", "▁"]
    found = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    model = SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.ids for r in found} == {k: model.encode(t) for k, t in enumerate(texts)}
