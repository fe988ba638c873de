"""Token operators against the tokenizers library."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kegline.llm import bpe_lexicon, packing
from kegline.llm.queries import tokenizer

PARTS = [" ", "  ", "\n", "\t", "a", "The", " the", "'s", "'LL", "é", "É", " ", "\x85", "123", "!!", "😀", "<|endoftext|>",
         "\r\n", "中文", "́", "Σ", "ΑΣ", "\0", "."]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=14).map("".join)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_document_ids_equal_the_library(text):
    encoder = packing.encoder(tokenizer("byte_bpe_50k.json"))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder():
    rules = bpe_lexicon.merges(tokenizer("word_bpe_49k.json"))
    words = [b"the", b"there", b"then", b"a", b"123", b"!!"]
    return bpe_lexicon.Encoder(rules, bpe_lexicon.Lexicon(bpe_lexicon.compile_lexicon(dict(zip(words, rules.merge(words), strict=True)))))


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_word_ids_and_decoding_equal_the_library(word_encoder, values):
    library = word_encoder.rules.whole
    for text, (ids, plain) in zip(values, word_encoder.encode(values), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert [int(n) for n in ids.split()] == expected
        assert plain[:-1].decode() == library.decode(expected, skip_special_tokens=False)


def test_lexicon_shares_endings_and_finds_only_its_words():
    entries = {w.encode(): [k, k + 1] for k, w in enumerate(["walking", "talking", "walk", "talk", "é"])}
    lexicon = bpe_lexicon.Lexicon(bpe_lexicon.compile_lexicon(entries))
    assert lexicon.find(list(entries)) == list(entries.values())
    assert lexicon.find([b"", b"wal", b"walkin", b"walkings", b"x"]) == [None] * 5
    assert len(lexicon.keys) == 10  # w and t lead to one shared path; é has two bytes
    assert bpe_lexicon.Lexicon(bpe_lexicon.compile_lexicon({})).find([b"a"]) == [None]


def test_encoded_column(spark):
    definition = tokenizer("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "The Cat's tail"), (2, None), (2, "")], "id int, text string")
    ids = Tokenizer.from_str(definition).encode("The Cat's tail", add_special_tokens=False).ids
    rows = bpe_lexicon.encode_texts(docs, definition).collect()
    first = next(r for r in rows if r.id == 1)
    assert first.ids == ids and first.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert {r.n_tokens for r in rows if r.id == 2} == {0}


def test_frequent_words_are_taken_by_whole_steps(spark):
    texts = ["the cat " * 9, "the dog", None, "a b c d e f"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    definition = tokenizer("word_bpe_49k.json")
    assert sorted(bpe_lexicon.frequent_words(docs, definition, limit=8)) == [b"cat", b"the"]  # seven words occur once
    assert len(bpe_lexicon.frequent_words(docs, definition, limit=9)) == 9
    assert bpe_lexicon.frequent_words(docs, definition, limit=1) == [b"the"]
    assert bpe_lexicon.frequent_words(docs.limit(0), definition) == []


def test_packing_is_complete_and_tight(spark):
    texts = [None, "", "word " * 3000, *(f"some words {k} " * (k % 40) for k in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 2).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 1024
    assert (rows[rows.piece > 0].sequence_id < 0).all() and (rows[rows.piece == 0].sequence_id >= 0).all()
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 1024) + 2
    library = Tokenizer.from_str(tokenizer("byte_bpe_50k.json"))
    for key, own in rows.sort_values("piece").groupby("doc_id"):
        ids = [n for part in own.ids for n in part]
        assert ids == [*library.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert (own.length[1:] == 1024).all() if len(own) > 1 else True
    assert packing.pack_documents(docs.limit(0), tokenizer("byte_bpe_50k.json"), 2).count() == 0


def test_rare_words_are_tokenized_once():
    class Counted:
        calls = 0

        def encode_ordinary(self, text):
            self.calls += 1
            return [len(text)]

    encoding = Counted()
    ids = packing.WordIds(encoding, " ")
    for _ in range(2):
        before = encoding.calls
        assert all(ids[f"w{n}"] == (len(f" w{n}")).to_bytes(4, "little") for n in range(300_000))
    assert encoding.calls == before
