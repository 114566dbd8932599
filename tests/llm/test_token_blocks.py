"""Token blocks: packing, and texts against the tokenizer itself."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from defectscope.llm import token_blocks

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=200))
def test_any_block_round_trips(ids):
    packed = b"xx" + token_blocks.pack(np.array(ids, np.uint32)) + b"yy"
    assert token_blocks.unpack(packed, 2).tolist() == ids


def test_corpus_round_trips_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_blocks, "ROW_IDS", 100)
    rows = [(i * 7 % 50, f"Word{i} don't  STOP\nÉté é {i} <|endoftext|>!! " * (i % 9), "x") for i in range(50)]
    rows += [(60, None, "x"), (61, "", "x"), (62, " \t", "x"), (63, "long text " * 60000, "x"), (64, "twice", "x"), (64, "twice", "x"), (None, "last", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(4)
    token_blocks.token_blocks(docs, TOKENIZER, 2).write.parquet(scratch + "/t")
    found = sorted(token_blocks.read_token_ids(spark, scratch + "/t").collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for r, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is None, r[0])), strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.doc_id, r.start) == (doc_id, start)
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start += len(ids)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_blocks.token_blocks(docs, TOKENIZER, 2).write.parquet(scratch + "/t")
    assert token_blocks.read_token_ids(spark, scratch + "/t").collect() == []
