"""Texts that hold the tokenizer's own tokens as plain text."""

import os

import pyarrow as pa
from tokenizers import Tokenizer

from wardline.llm.packing import VOCABULARY, tokenizer


def test_added_tokens_get_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = ["plain words", "one<|endoftext|>Two <|startoftext|>", "", "<|ENDOFTEXT|> x", "<|endoftext|>", "last, one"]
    with open(path, encoding="utf-8") as file:
        ids, bounds = tokenizer(file.read()).ids(pa.array(texts))
    encoder = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encoder.encode(t, add_special_tokens=False).ids for t in texts]
