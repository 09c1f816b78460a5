"""Piece encoding against the library."""

import hashlib
import os
import random

import pytest
import sentencepiece

from souk.llm import pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def test_any_text_is_encoded_as_the_library_does(library):
    rng = random.Random(1)
    parts = ["a", "b", "th", "the", "ing", " ", "  ", "\n", "é", "日", "🙂", "▁", "▁▁", "\t", "\0", "1", "12", "-", "=", "_", "²", ".", "İ", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(20_000)]
    texts += ["", " " * 5000, "x" * 5000, "-" * 3333, " " * 100 + "a", "th" * 3000, "日本" * 2000, "=-" * 2000]
    model = pieces.pieces(pieces.default_model())
    assert [memoryview(model.encode(t)).cast("i").tolist() for t in texts] == library.encode(texts, num_threads=1)


def test_places_that_lead_nowhere_are_taken_back():
    """Without the store of words, a word whose longest pieces don't fit still comes out as when merged."""
    model = pieces.pieces(pieces.default_model())
    rng = random.Random(2)
    for _ in range(3000):
        word = "".join(rng.choices("etaoinshr", k=rng.randrange(1, 14)))
        assert [model.text[i] for i in memoryview(model.encode_word(word)).cast("i")] == model.merge(word)


def test_tables_keep_their_rows_and_columns(spark, library):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, "two words\n  ends ", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    got = pieces.decode_pieces(pieces.encode_pieces(df, pieces.default_model()), pieces.default_model())
    assert got.columns == ["doc_id", "text", "piece_ids", "decoded"]
    want = sorted((str(i), t or "", library.encode(t or "")) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.decoded, list(r.piece_ids)) for r in got.collect()) == want
    assert pieces.encode_pieces(df.limit(0), pieces.default_model()).count() == 0


def test_digests_of_documents(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    for r in pieces.piece_digests(spark, small_dir).collect():
        ids = library.encode(texts[r.doc_id])
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]
