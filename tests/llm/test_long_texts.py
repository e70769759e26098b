"""Very long runs without a break take time in proportion to their length, and give the same results as short ones."""

import os
import random
import re
import time

import pytest

from creditmart.llm import bpe, pii


def test_a_million_digits_are_searched_at_once():
    began = time.time()
    assert pii.protected("7" * 1_000_000 + " 10.0.0.1") == [("ip", 1_000_001, 1_000_009, "10.0.0.1")]
    assert time.time() - began < 20


def test_addresses_match_the_plain_pattern():
    pick, plain = random.Random(1), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(pick.choices("123. ", weights=(3, 2, 2, 5, 1), k=pick.randrange(30)))
        assert [m.span() for m in pii.IP.finditer(text)] == [m.span() for m in plain.finditer(text)]


def test_long_words_join_as_short_ones_do(monkeypatch):
    pick = random.Random(2)
    ranks = {bytes([b]): b for b in range(256)}
    for _ in range(300):  # made-up pieces, each of two that exist
        ranks.setdefault(pick.choice([p for p in ranks if p.isalpha() or len(p) > 1]) + pick.choice(b"abc").to_bytes(), len(ranks))
    for _ in range(500):
        word = bytes(pick.choices(b"abc", k=pick.randrange(2, 60)))
        if word not in ranks:
            assert bpe.merge_long(word, ranks) == bpe.merge(word, ranks)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_a_word_of_a_million_letters():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    word = bytes(random.Random(4).choices(b"etaoinshr", k=1_000_000))
    pieces = {rank: piece for piece, rank in ranks.items()}
    began = time.time()
    assert b"".join(pieces[i] for i in bpe.merge(word, ranks)) == word
    assert time.time() - began < 60
