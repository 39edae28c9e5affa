"""Token ids and decoded text against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from msgledger.llm.bpe import encode_decode

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder with vocabulary files")


def test_ids_and_text_equal_the_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Odd texts: none, white space only, mixed scripts, a long word, an emoji of several parts, repeated rows.
    texts = [None, "", " \n\t ", "Grüße, Welt!  Été 123", "a" * 5000, "👩‍👩‍👧 日本語 नमस्ते", "same", "same", "don't stop\r\n\r\nnow " * 200]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    got = {r.doc_id: r for r in encode_decode(docs, path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_decode(empty, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").count() == 0
