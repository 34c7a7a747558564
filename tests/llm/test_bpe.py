"""Word-level BPE against the tokenizers library, and through Spark."""

import os
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talentscope.llm import bpe
from talentscope.llm.queries import document_tokens, word_vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_vocabulary())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(word_vocabulary())


def same(library, vocabulary, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert list(vocabulary.encode(text)) == ids
    assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)


PIECES = st.sampled_from(["a", "b", "th", "ing", "'", "'s", "'re", "1", "!", "-", " ", "\n", "\x1c", " ", "é", "é",
                          "İ", "Σ", "漢字", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "😀"])


@settings(max_examples=300, deadline=None)
@given(pieces=st.lists(PIECES, max_size=60), leaf=st.sampled_from([1, 2, 7, 1 << 14]), run=st.sampled_from([1, 3, 32]))
def test_any_cuts_give_the_librarys_tokens(library, vocabulary, pieces, leaf, run):
    vocabulary.clear()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "LEAF", leaf)
        patch.setattr(bpe, "RUN", run)
        same(library, vocabulary, "".join(pieces))


def test_a_long_word_whose_halves_disagree_to_the_end(library, vocabulary):
    same(library, vocabulary, "a" * 20_001 + "b" * 333)


def test_join_grows_its_window_only_as_far_as_needed(vocabulary):
    left, right = (vocabulary.encode(text) for text in ("one two thr", "ee four"))
    # As separate texts the halves end words that a common text would not end.
    assert vocabulary.decode(vocabulary.join(left, right)) == "one</w> two</w> thr</w> ee</w> four</w>"
    left = vocabulary.encode_part("one two thr", ends=False)
    assert vocabulary.join(left, right) == vocabulary.encode("one two three four")


def test_spark_encodes_short_and_long_texts(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "LEAF", 50)
    texts = [None, "", " \n", "One short text.", "thereandin" * 300, "some words, again " * 200, "One short text."]
    docs = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "id int, text string, ids string, row int")
    found = bpe.decode_texts(bpe.encode_texts(docs.repartition(3), word_vocabulary(), output="tokens"), word_vocabulary(), "tokens")
    assert found.columns == ["id", "ids", "row", "tokens", "decoded"]
    rows = {r.id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(array("I", bytes(rows[k].tokens))) == ids
        assert rows[k].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0), word_vocabulary()).count() == 0


def test_every_document_has_its_digests(spark, data_root, library):
    import hashlib

    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    wanted = []
    for key, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        wanted.append((key, len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(),
                       hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, document_tokens(spark, folder).collect()), key=str) == sorted(wanted, key=str)
