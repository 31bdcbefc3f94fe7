"""SentencePiece ids against the library on whole texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import piece_tokens
from tests.llm.rows import documents


def test_random_texts_equal_the_library():
    encoder, rng = piece_tokens.PieceEncoder(piece_tokens.model_file()), random.Random(3)
    assert encoder.separable
    parts = [" ", " ", "  ", "\n", "\r\n", "\t", "▁", "a", "the", "é", "é", "İ", "日本", "🎉", "<s>", "<0x0A>", "\x00", "　", ".", "Ab", "7"]
    texts = ["", " ", "\n", " \n", "\n ", "▁", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000))]
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = encoder.library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
        assert encoder.decode(ids) == encoder.library.decode(expected)


def test_rows(spark):
    model, docs = piece_tokens.model_file(), documents(spark)
    library = piece_tokens.PieceEncoder(model).library
    coded = piece_tokens.decode_ids(piece_tokens.encode_texts(docs, model), model).collect()
    assert len(coded) == docs.count()
    for r in coded:
        assert r.ids == library.encode(r.text or "", add_bos=True, add_eos=True) and r.decoded == (r.text or "")
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_tokens.round_trip(docs, model).collect()}
    assert digests == {(r.doc_id, len(r.ids), hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest(),
                        hashlib.sha256(r.decoded.encode()).hexdigest()) for r in coded}
    assert piece_tokens.encode_texts(docs.limit(0), model).count() == piece_tokens.round_trip(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        piece_tokens.encode_texts(docs.withColumn("ids", F.lit(1)), model)
