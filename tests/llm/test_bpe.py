"""Encoding and decoding against the public tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from switchyard.llm.bpe import Codec, encode_decode

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def source():
    with open(FILE, encoding="utf-8") as file:
        return file.read()


def texts():
    """Invented texts, among them every kind of character and spelled-out special tokens."""
    rnd = random.Random(6)
    out = ["", " ", "Hello wörld's END", "we'll they've 's ''s 'sa 're'd'", "aaaa aaaaaaa !!!!! ------", "x<|endoftext|>Y <|startoftext|><|endoftext|>", "ΑΣ İx ǅ é é ẞ", "12345 ⅷ ²"]
    blocks = [(32, 127), (160, 592), (880, 1424), (1536, 1792), (2304, 2432), (8192, 8304), (12288, 12544), (19968, 20100), (44032, 44200), (127744, 128512)]
    for _ in range(400):
        low, high = rnd.choice(blocks)
        letters = [chr(rnd.randrange(low, high)) for _ in range(rnd.randrange(1, 40))]
        out.append("".join(rnd.choice([c, c + " ", c + "\t", c + "'s", c.upper()]) for c in letters))
    return out


def test_tokens_and_texts_equal_the_library(library, source):
    codec, given = Codec(source), texts()
    ids = codec.encode(pa.array(given))
    want = [x.ids for x in library.encode_batch(given, add_special_tokens=False)]
    wrong = [(t, a, b) for t, a, b in zip(given, ids.to_pylist(), want, strict=True) if a != b]
    assert not wrong
    assert codec.decode(ids).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in want]


def test_whole_documents_in_spark(spark, sf001, library, source):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    )
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encode_decode(docs, source).collect():
        want = library.encode(given[r.doc_id], add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)


def test_an_empty_table(spark, source):
    assert encode_decode(spark.createDataFrame([], "doc_id long, text string"), source).count() == 0
