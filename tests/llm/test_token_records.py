import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pawprint.llm import token_records
from pawprint.llm.token_records import encode, read_records, token_digests, write_records

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", "  \n", "Don't STOP!!\tnow\x0b12345", "été ́x", "a b c\x1cd \x1c", "ΟΔΟΣ ΣΑΣ Σ",
       "<|endoftext|>x<|startoftext|>", "日本語 text 😀👍🏽", "İstanbul ß", "word " * 30000, "x" * 3000]


def _docs():
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("ab é's \n,.9", k=80)) for _ in range(40)]
    rows = [(k * 7, t) for k, t in enumerate(texts)] + [(None, "no id"), (14, "  \n"), (14, "again")]
    rng.shuffle(rows)
    return rows


def test_files_hold_whole_text_encodings_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_records, "REMEMBERED_BYTES", 60)
    rows = _docs()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, record int").repartition(4)
    tokenizer, start, expected = Tokenizer.from_file(VOCABULARY), 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_digests(docs, f"{scratch}/a", VOCABULARY, 2).collect()), key=lambda r: r[1]) == expected


def test_words_encode_as_in_whole_texts():
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    alphabet = ["a", "S", "t", "re", "LL", "É", "ß", "ÿ", "Ñ", "İ", "Σ", "×", "\u0301", "'", "\u2019", ".", ",", "(", ")", "<|", "|>",
                "endoftext", "!", "-", "$", "%", "7", "_", "@", "\x85", "\xa0", " ", "\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(5000)]
    found = list(encode([t.encode() for t in texts], VOCABULARY, 2))
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_of_few_texts_are_held_at_once(monkeypatch):
    monkeypatch.setattr(token_records, "SPLIT_BYTES", 100)
    texts, held = [b"some words " * k for k in (3, 0, 5, 20, 1, 8, 9)] + [None], []
    expected = list(encode(texts, VOCABULARY, 2))
    whole = token_records.WordEncoder(VOCABULARY, 2)

    def noted(words):
        held.append([len(w) for w in words])
        return whole(words)

    monkeypatch.setattr(token_records, "_encoder", lambda *_: noted)
    assert list(encode(texts, VOCABULARY, 2)) == expected == list(whole([(x or b"").split() for x in texts]))
    assert held == [[6, 0, 10], [40], [2, 16], [18, 0]]


def test_shuffled_reads_and_broken_records(spark, scratch):
    docs = spark.createDataFrame([(k, f"some text {k}") for k in range(50)], "doc_id long, text string")
    index = write_records(docs, f"{scratch}/a", VOCABULARY, 2)
    some = index.where("record % 3 = 0").orderBy(F.rand(1))
    assert read_records(some, f"{scratch}/a").count() == some.count()
    name = index.first()["file"]
    with open(f"{scratch}/a/{name}", "r+b") as file:
        file.seek(30)
        file.write(b"\xff")
    with pytest.raises(Exception, match="broken record"):
        read_records(index, f"{scratch}/a").collect()


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_digests(docs, f"{scratch}/a", VOCABULARY, 2).collect() == []
