"""Token counts against the libraries' encoding of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from payframe.llm import token_counts
from payframe.llm.token_counts import count_tokens, cut_text

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Odd texts, all made up: blank, repeated, special strings, combining marks, very long ones.
TEXTS = [
    None, "", " ", "  a\n\nb ", "one two", "one two", "x<|endoftext|>y <|endoftext|> z", "a ́b ▁ c d é",
    "word " * 60_000, "nospaces" * 9_000, " leading" * 700, "it's 1234 ok?! " * 900,
]


def _whole_text_counts(name: str, texts: list[str]) -> list[int]:
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return list(map(len, SentencePieceProcessor(model_file=f"{TOKENIZERS}/{name}").encode(texts)))
    from tokenizers import Tokenizer

    return list(map(len, Tokenizer.from_file(f"{TOKENIZERS}/{name}").encode_batch(texts, add_special_tokens=False)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_whole_texts(spark, monkeypatch, name):
    letters = random.Random(6)
    texts = TEXTS + ["".join(letters.choices("  \n\ta,.'s1é!▁　́<|>", k=400)) for _ in range(300)]
    # The second column's name clashes with a result's.
    rows = [(i or None, text, True) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, over_limit boolean")
    with open(f"{TOKENIZERS}/{name}", "rb") as file:
        content = file.read()
    counter = token_counts.sentencepiece_counter if name.endswith(".model") else token_counts.tokenizers_counter
    want = _whole_text_counts(name, [text or "" for text in texts])
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 50)
    assert counter(content)([text or "" for text in texts]).tolist() == want
    found = count_tokens(docs, f"{TOKENIZERS}/{name}", limit=1000).collect()
    assert Counter(map(tuple, found)) == Counter(
        (i or None, len((text or "").encode()), n, n > 1000) for i, (text, n) in enumerate(zip(texts, want))
    )
    assert count_tokens(docs.limit(0), f"{TOKENIZERS}/{name}", limit=1000).count() == 0


def test_texts_are_cut_at_starts_of_words_only():
    assert cut_text("aa  bb cc dd", 3, True) == ["aa  bb", " cc", " dd"]
    assert cut_text("aa bb cc", 3, False) == ["aa bb", "cc"]
    assert cut_text("aa  bb", 1, True) == ["aa  bb"]
