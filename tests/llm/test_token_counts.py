"""Token counts of the compiled transducer against the tokenizer library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from pawprint.llm import token_counts as tc
from pawprint.tables import read_table


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_random_texts_count_as_in_the_library(model, monkeypatch):
    # Short runs and a small memory make texts span runs and let the transducer start afresh.
    monkeypatch.setattr(tc, "RUN_CHARACTERS", 500)
    monkeypatch.setattr(tc, "REMEMBERED_TRANSITIONS", 3000)
    pick = random.Random(5)
    alphabets = ["the and ing tion er  ", " aaab", "  \n\tx▁é", "日本語のéüñ ab", "\0a b<s></s>", "0123456789.,-"]
    texts = ["".join(pick.choice(letters) for _ in range(pick.randrange(80))) for letters in alphabets for _ in range(200)]
    texts += ["", " ", "a" * 3000, " " * 3000, "<s>", "🙂🙂 x"]
    pick.shuffle(texts)
    library = SentencePieceProcessor(model_file=model)
    transducer = tc.CountingTransducer(model)
    for start in range(0, len(texts), 100):
        some = texts[start:start + 100]
        assert transducer.count(some).tolist() == [len(x) for x in library.encode(some)]


def test_documents_count_as_in_the_library(spark, data_root, model):
    docs = read_table(spark, data_root + "/sf0.01", "documents")
    found = {r.doc_id: r for r in tc.document_token_counts(spark, data_root + "/sf0.01").collect()}
    rows = docs.select("doc_id", "text").collect()
    expected = SentencePieceProcessor(model_file=model).encode([r.text or "" for r in rows])
    assert len(found) == len(rows)
    for row, tokens in zip(rows, expected):
        counted = found[row.doc_id]
        assert (counted.n_tokens, counted.n_bytes) == (len(tokens), len((row.text or "").encode()))
        assert counted.over_limit == (len(tokens) > 4096)


def test_nulls_repeats_and_clashing_columns(spark, model):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, "two words", 7), (None, "two words", 7)],
                                 "doc_id long, text string, n_tokens int")
    rows = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in tc.token_counts(docs, model, 1).collect())
    assert rows == [(0, 9, 2, True), (0, 9, 2, True), (1, 0, 0, False), (1, 0, 0, False)]
    assert tc.token_counts(docs.limit(0), model).count() == 0
