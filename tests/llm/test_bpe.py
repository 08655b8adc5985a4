"""Token ids and decoded texts against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cumulus.llm import bpe

WORDS, BYTES = (os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k"))


def odd_texts():
    draw = random.Random(1)
    parts = ["the", "ing", "photo", "graph", "oooo", "er", "ha", "a"]
    texts = [None, "", " \n", "Hello  World don't é 12 <|ENDOFTEXT|>x<|endoftext|>y", "é ́x", "ΑΣ ß İ", "\xa0x　y\x85"]
    texts += ["z" * 30000, "中文字" * 9000, "1" * 70000, "!'s" * 30000, "".join(draw.choice(parts) for _ in range(9000)), "ab cd " * 200000]
    return texts + ["".join(draw.choice("ab'<>|12 é中s\ń .") for _ in range(draw.randrange(60))) for _ in range(500)]


def test_ids_and_texts_equal_the_library(spark):
    library, texts = Tokenizer.from_file(WORDS), odd_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*texts, texts[3]])], "ids_of long, text string, start string")
    rows = bpe.decode(bpe.encode(docs, WORDS), WORDS).collect()
    assert len(rows) == len(texts) + 1 and {r["start"] for r in rows} == {"kept"}
    for r in rows:
        expected = library.encode((texts + [texts[3]])[r["ids_of"]] or "", add_special_tokens=False).ids
        assert r["ids"] == expected and r["text"] == library.decode(expected, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(docs.limit(0), WORDS), WORDS).count() == 0


def test_tokens_are_settled_within_the_lookahead():
    codec, draw = bpe.Codec(WORDS, window=1), random.Random(2)
    for letters in ("aehrtino", "oh", "sw"):
        word = "".join(draw.choice(letters) for _ in range(5000))
        assert [*codec.tokens(word)] == codec.merged([*word[:-1], word[-1] + codec.end])
    # `ab` is prevented by `bc`, which is prevented by `cd`: three characters decide.
    assert bpe.lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    with pytest.raises(ValueError):
        bpe.lookahead([("ab", "c"), ("a", "b")])


def test_characters_wait_for_their_last_byte():
    library = Tokenizer.from_file(BYTES)
    ids = library.encode("é中😀 héllo <|endoftext|> x", add_special_tokens=False).ids
    decoder = bpe.Decoder(bpe.codec(BYTES))
    assert "".join(decoder.feed([i]) for i in [*ids, 999999]) + decoder.feed([], last=True) == library.decode(ids, skip_special_tokens=False)
