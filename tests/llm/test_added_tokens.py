"""Special tokens within texts get the ids that the tokenizer gives them."""

from __future__ import annotations

import os

import pyarrow as pa
from tokenizers import Tokenizer

from quadro.llm.packing import WordTokens


def test_added_tokens_in_texts_stay_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, tokens = Tokenizer.from_file(path), WordTokens(path)
    # made-up texts about language models
    texts = ["plain words", "it ends with <|endoftext|> here", None, "x<|startoftext|>y<|endoftext|>", "<|ENDOFTEXT|> Loud", "", "more words"]
    for batch in (texts, texts[1:2]):
        ids, bounds = tokens.encode(pa.array(batch, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]
        assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in batch]
