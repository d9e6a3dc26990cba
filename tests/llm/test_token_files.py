"""Token ids of texts that are encoded word by word."""

import json
import random

import pytest

from eventflow.llm import token_files

# white space of all kinds, control characters that are none, and what a tokenizer joins or splits
PIECES = [*" \t\n\r\x0b\x0c\x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000", "  ", "\x1c", "\x1f", "\u180e", "\u200b", "\ufeff", "\0",
          "a", "word", "'s", "'", "7", "\xe9", "e\u0301", "\u6f22\u5b57", "\U0001f642", "!?", "<|endoftext|>", "<|endof"]


@pytest.fixture(scope="module")
def definition():
    return token_files.read_tokenizer()


def test_ids_equal_those_of_whole_texts(definition):
    rng = random.Random(5)
    texts = ["", *PIECES, *("".join(rng.choices(PIECES, k=rng.randrange(1, 12))) for _ in range(20_000))]
    encoder = token_files.TextEncoder(definition)
    assert encoder.by_word
    ids, bounds = encoder.encode(texts)
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for text, expected, a, b in zip(texts, whole, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == expected.ids, repr(text)


def test_words_cut_at_punctuation_keep_their_ids(definition):
    rng = random.Random(6)
    marks = [p for p in PIECES if "<" not in p] + ["'ll", "...", "_", "-", "(x)", "\xb2", "\xdf", "Z9"]
    texts = ["", *marks, *("".join(rng.choices(marks, k=rng.randrange(1, 12))) for _ in range(20_000))]
    encoder = token_files.TextEncoder(definition)
    ids, bounds = encoder.encode(texts)
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for text, expected, a, b in zip(texts, whole, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == expected.ids, repr(text)
    assert encoder.encode(["", ""])[1].tolist() == encoder.encode([None, None])[1].tolist() == [0, 0, 0]


def test_a_word_before_different_marks_is_encoded_once(definition):
    encoder = token_files.TextEncoder(definition)
    encoder.encode(["one two, two. two; two!"])
    assert sorted(encoder.known) == [b" two", b"!", b",", b".", b";", b"one"]


def test_repeated_words_are_encoded_once(definition):
    encoder, asked = token_files.TextEncoder(definition), []

    class Counting:
        def encode_batch_fast(self, texts, inner=encoder.tokenizer, **how):
            asked.extend(texts)
            return inner.encode_batch_fast(texts, **how)

    encoder.tokenizer = Counting()
    for _ in range(2):
        encoder.encode(["one two two", "one two"] * 50)
    assert sorted(asked) == [" two", "one"]


def test_tokens_across_spaces_keep_texts_whole(definition):
    parts = json.loads(definition)
    parts["pre_tokenizer"]["use_regex"] = False
    encoder = token_files.TextEncoder(json.dumps(parts))
    texts = ["", "one two  three\n", "one two"]
    ids, bounds = encoder.encode(texts)
    assert not encoder.by_word
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [e.ids for e in encoder.tokenizer.encode_batch_fast(texts)]
