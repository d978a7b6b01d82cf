"""Texts whose parts are told apart only by unusual characters keep them."""

from __future__ import annotations

import os

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quadro.llm.sentencepiece_codec import Pieces


def test_nul_characters_survive_the_round_trip():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # made-up texts that differ in NUL characters only
    texts = ["a word here", "a word\0 here", "a word\0\0 here\0", "\0", "a word here"]
    pieces = Pieces(path)
    ids, bounds = pieces.encode(pa.array(texts))
    assert pieces.decode(ids, bounds) == texts
    assert ids[: bounds[1]].tolist() == SentencePieceProcessor(model_file=path).encode(texts[0])
