"""Token counts against the tokenizer library itself."""

import os

import pytest
from tokenizers import Tokenizer

from claimsight.llm import jobs, tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "  two  spaces \n\n\t tabs ", "it's we'll I'VE don't ''s", "naïve café — “quotes” …", "x" * 5000, "12345 ½ ² ٣",
       "a<|endoftext|>b <|endoftext|>", "\U0001F600 family \U0001F468‍\U0001F469", "日本語テキスト 한국어", "\u0000\x1c\x85  ", "ᏣᎳᎩ Ɪ ꟸ", "� bad"]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(FILE)
    return lambda text: len(found.encode(text or "", add_special_tokens=False).ids)


def test_odd_texts(spark, library):
    docs = spark.createDataFrame([(t, 5) for t in ODD], "text string, n_tokens int")
    for r in tokens.count(docs, open(FILE).read()).collect():
        assert r.n_tokens == library(r.text), repr(r.text)
    assert tokens.count(docs.limit(0), open(FILE).read()).count() == 0


def test_tables(spark, small_dir, library):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.token_counts(spark, small_dir).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        d: (len((t or "").encode()), library(t), library(t) > 512) for d, t in texts.items()}
