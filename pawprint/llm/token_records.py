"""Token ids of a corpus as framed binary records with an offset index.

A record file is a sequence of frames:

    length of the data  8 bytes, unsigned
    its checksum        4 bytes
    data                1 byte: 1 if the text has an id; 1 byte: bytes per token (2 or 4);
                        8 bytes: the id, signed; then the token ids, unsigned
    its checksum        4 bytes

All numbers are little-endian. A checksum is the CRC-32 of the bytes, rotated right by 15 bits
plus 0xA282EAD8, so that a checksum stored among the data does not weaken the outer one. The
index is a separate Parquet table with the file and offset of every record: readers can take
records in any order, and files that a lost task left behind are not listed in it.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pawprint.llm.storage import text_batches
from pawprint.session import file_system, work_dir
from pawprint.tables import read_table

#: Bytes of words, and of the runs of letters in them, whose token ids a worker remembers before it starts afresh.
REMEMBERED_BYTES = 3 << 20
#: Bytes of texts whose words are held at once, each as an object of its own.
SPLIT_BYTES = 1 << 20
#: Words that go to the tokenizer in one call.
WORDS_AT_ONCE = 10_000
#: Bytes of tokens in one batch of records that a reader returns.
READ_BYTES = 8 << 20
_HEAD, _ABOUT = "<QI", "<BBq"
#: Split pattern of tokenizers that encode letters apart from the punctuation around them.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A word of Latin letters, with signs before and after it that join neither them nor a special token.
_PLAIN = re.compile(r"([!-&(-/:;=?@\[-`{}~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:;=?@\[-`{}~]*)")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


class WordEncoder:
    """Token ids of words, packed in ``width`` bytes each, by a tokenizers JSON file.

    Where the tokenizer lower-cases text and encodes letters apart from punctuation, words that
    differ in case or outer punctuation alone share the encoding of their letters, which skips
    the tokenizer's normalisation: it changes nothing in lower-case Latin letters.
    """

    def __init__(self, path: str, width: int) -> None:
        self.kind, self.width = f"<u{width}", width
        self.whole = _tokenizer(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        steps = [(rules.get(key) or {}).get(name, []) for key, name in
                 (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.letters = None
        if [x["type"] for x in steps[0]] == ["NFC", "Replace", "Lowercase"] and len(steps[1]) == 2 and (
                steps[1][0].get("pattern") == {"Regex": LETTERS_APART} and steps[1][1]["type"] == "ByteLevel"):
            self.letters = Tokenizer(self.whole.model)
            self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.held = [0, 0]

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
        for first in range(0, len(texts), WORDS_AT_ONCE):
            some = texts[first:first + WORDS_AT_ONCE]
            found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, self.kind).tobytes()
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some)), "right") * self.width
            start = 0
            for end in ends.tolist():
                yield ids[start:end]
                start = end

    def _learn(self, new: list[bytes]) -> None:
        parts, plain, other = self.parts, [], []
        for word in new:
            match = self.letters and _PLAIN.fullmatch(word.decode())
            if match:
                plain.append(word)
                plain += match.groups()
            else:
                other.append(word)
        letters = [x.lower() for x in plain[2::4]]
        for tokenizer, texts in ((self.letters, letters), (self.whole, plain[1::4] + plain[3::4])):
            unknown = list(set(texts).difference(parts))
            parts.update(zip(unknown, self._ids(tokenizer, unknown), strict=True))
            self.held[1] += sum(map(len, unknown))
        self.words.update(zip(plain[::4], [parts[a] + parts[b] + parts[c] for a, b, c in zip(
            plain[1::4], letters, plain[3::4], strict=True)], strict=True))
        self.words.update(zip(other, self._ids(self.whole, [x.decode() for x in other]), strict=True))
        self.held[0] += sum(map(len, new))

    def __call__(self, words: list[list[bytes]]) -> Iterator[bytes]:
        """The token ids of each list of words in a row."""
        if self.held[0] > REMEMBERED_BYTES:
            self.words, self.held[0] = {}, 0
        if self.held[1] > REMEMBERED_BYTES:
            self.parts, self.held[1] = {"": b""}, 0
        self._learn(list(set().union(*words).difference(self.words)))
        known = self.words
        for some in words:
            yield b"".join([known[w] for w in some])


@lru_cache(maxsize=4)
def _encoder(path: str, width: int) -> WordEncoder:
    return WordEncoder(path, width)


def encode(texts: list[bytes | None], tokenizer: str, width: int) -> Iterator[bytes]:
    """Token ids of each text, packed in ``width`` bytes each.

    For tokenizers that drop white space and never join characters across it: their ids of a
    text are those of its words in a row, and frequent words are looked up instead of encoded.
    """
    encoder, words, held = _encoder(tokenizer, width), [], 0
    for text in texts:
        size = len(text or b"")
        if words and held + size > SPLIT_BYTES:
            yield from encoder(words)
            words, held = [], 0
        words.append((text or b"").split())
        held += size
    yield from encoder(words)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Write the token ids of all texts, with ``end_id`` after each, in ascending order of id.

    ``folder`` is new and on a file system that all executors share; ``tokenizer`` is a
    tokenizers JSON file that every worker can read. A null text has no tokens but the end.
    Null ids come first; rows that repeat an id are ordered by text. Returns the stored index:
    (part, record, file, offset, n_tokens), where parts and records number the files and their
    records in order.
    """
    spark = docs.sparkSession
    size = max(_tokenizer(tokenizer).get_vocab_size(with_added_tokens=True), end_id + 1)
    width = 2 if size <= 1 << 16 else 4
    end = end_id.to_bytes(width, "little")
    schema = pa.schema([("part", pa.int32()), ("record", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                        ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, path = file_system(folder)
        files.create_dir(path)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.records"
        record = offset = 0
        out = None
        for batch in batches:
            rows = []
            out = out or files.open_output_stream(f"{path}/{name}")
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for key, tokens in zip(batch.column("id").to_pylist(), encode(texts, tokenizer, width), strict=True):
                data = struct.pack(_ABOUT, key is not None, width, key or 0) + tokens + end
                length = len(data).to_bytes(8, "little")
                out.write(b"".join((struct.pack(_HEAD, len(data), masked_checksum(length)), data,
                                    masked_checksum(data).to_bytes(4, "little"))))
                rows.append((record, offset, len(tokens) // width + 1))
                record, offset = record + 1, offset + struct.calcsize(_HEAD) + len(data) + 4
            records, offsets, counts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                pa.array([task.partitionId()] * len(rows), pa.int32()), pa.array(records, pa.int64()),
                pa.array([name] * len(rows), pa.string()), pa.array(offsets, pa.int64()), pa.array(counts, pa.int64())],
                schema=schema)
        if out:
            out.close()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        write, "part int, record long, file string, offset long, n_tokens long")
    with text_batches(spark):
        index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, in any order, and check their frames.

    Adds doc_id and ``tokens``, the ids as unsigned 32-bit little-endian integers.
    """
    names = ["part", "record", "n_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        name = source = None
        about = struct.calcsize(_ABOUT)
        for batch in batches:
            rows, ids, tokens, held = [], [], [], 0
            for k, (file, offset) in enumerate(zip(batch.column("file").to_pylist(), batch.column("offset").to_pylist(),
                                                   strict=True)):
                if file != name:
                    name, source = file, files.open_input_file(f"{path}/{file}")
                if source.tell() != offset:
                    source.seek(offset)
                length, check = struct.unpack(_HEAD, source.read(struct.calcsize(_HEAD)))
                if check != masked_checksum(length.to_bytes(8, "little")):
                    raise ValueError(f"broken frame in {file} at {offset}")
                data = source.read(length + 4)
                if masked_checksum(data[:-4]) != int.from_bytes(data[-4:], "little"):
                    raise ValueError(f"broken record in {file} at {offset}")
                known, width, key = struct.unpack_from(_ABOUT, data)
                rows.append(k)
                ids.append(key if known else None)
                tokens.append(np.frombuffer(data, f"<u{width}", (length - about) // width, about)
                              .astype("<u4").tobytes())
                held += len(tokens[-1])
                if held > READ_BYTES or k == len(batch) - 1:
                    some = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*(some.column(c) for c in names), pa.array(ids, pa.int64()),
                                                      pa.array(tokens, pa.binary())], [*names, "doc_id", "tokens"])
                    rows, ids, tokens, held = [], [], [], 0

    return index.mapInArrow(read, "part int, record long, n_tokens long, doc_id long, tokens binary")


def token_digests(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write all texts as records and describe each from the files: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all records before; ``ids_crc32`` is the CRC-32 of the record's
    ids as unsigned 32-bit little-endian integers.
    """
    found = read_records(write_records(docs, folder, tokenizer, end_id), folder).select(
        "part", "record", "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
    path = f"{folder}/digests"
    found.write.parquet(path)
    found = docs.sparkSession.read.schema(found.schema).parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (found.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before.orderBy("part")), F.lit(0)).alias("base")))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("record")), F.lit(0))
    return (found.withColumn("inside", inside).join(parts, "part")
            .select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token records of all documents."""
    return write_documents(spark, read_table(spark, folder, "documents"))


def write_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token records of ``docs`` under a fresh work folder, by the vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(docs, work_dir(spark, "token-records"), vocabulary, end_id=2)
