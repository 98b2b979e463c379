"""Count the tokens of texts with a transducer compiled from a tokenizer's vocabulary.

Byte-pair tokenizers merge neighbouring pieces, best score first, until no two neighbours form
a piece. Read from left to right, the last token of every prefix is settled by the few tokens
before it: it is the only piece at the prefix's end that would stay apart from the last token of
the rest. A deterministic machine can therefore read a text character by character. A state
holds the last characters that may still become part of a longer piece and, for each place among
them, the last token there; a transition carries by how many tokens the count changes (it may
fall, when a character joins pieces). Transitions are worked out when a worker first takes them.

White space only ever begins a piece. So a text is cut before each stretch of white space: from
there on every state leads to the same one, the state map of such a chunk is constant, and maps
compose by adding their counts. All chunks of a batch advance together, one character a step, and
a running sum over the chunks gives the counts of the texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pawprint.llm.storage import stored
from pawprint.tables import read_table

SPACE = "▁"
#: Transitions that a worker remembers before it starts afresh.
REMEMBERED_TRANSITIONS = 1 << 21
#: Characters that are read together, up to the next chunk; this bounds the working arrays.
RUN_CHARACTERS = 1 << 20
_CHUNK_BEGIN = re.compile(f"(?<!{SPACE}){SPACE}")
_CODE_BITS = 21


class CountingTransducer:
    """Token counts of texts under a SentencePiece BPE model with byte fallback.

    The model must leave texts as they are, apart from a space put before them, and hold white
    space only at the beginning of pieces.
    """

    def __init__(self, model: str):
        source = SentencePieceProcessor(model_file=model)
        pieces = [i for i in range(source.vocab_size())
                  if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        self.scores = {source.id_to_piece(i): source.get_score(i) for i in pieces}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("a piece holds white space after other characters")
        self.openings = {piece[:k] for piece in self.scores for k in range(1, len(piece) + 1)}
        self.restart()

    def restart(self) -> None:
        """Forget all states and transitions but the first state."""
        first = ("", (None,), (0,))
        self.states, self.numbers = [first], {first: 0}
        self._apart: dict[tuple[str, str], bool] = {}
        self.size = 0
        self.keys = np.full(1 << 16, -1, np.int64)
        self.targets = np.zeros((1 << 16, 2), np.int32)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging pairs of neighbours, best score first."""
        parts, score = list(text), self.scores.get
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                found = score(parts[k] + parts[k + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, k
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def apart(self, left: str | None, right: str) -> bool:
        """Whether two tokens that meet in a text stay as they are; without a left one, whether the right does."""
        known = self._apart.get((left, right))
        if known is None:
            known = self._apart[left, right] = self.merged((left or "") + right) == ([left, right] if left else [right])
        return known

    def step(self, state: int, char: str) -> tuple[int, int]:
        """The next state, and the change of the number of tokens."""
        recent, last, counts = self.states[state]
        if char not in self.scores:
            return 0, len(char.encode())
        recent += char
        for size in range(min(len(recent), len(last)), 0, -1):
            token = recent[-size:]
            if token in self.scores and self.apart(last[-size], token):
                break
        change = counts[-size] + 1
        while recent not in self.openings:
            recent = recent[1:]
        keep = len(recent)
        new = (recent, (*last, token)[-keep - 1:], tuple(c - change for c in (*counts, change)[-keep - 1:]))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        return self.numbers[new], change

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in the table, or the free slot where it belongs."""
        mask = len(self.keys) - 1
        slots = (keys * 0x9E3779B97F4A7C1 >> 20) & mask
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & mask
            found = self.keys[slots[open_]]
            open_ = open_[(found != keys[open_]) & (found != -1)]
        return slots

    def _learn(self, keys: np.ndarray) -> None:
        """Add transitions that the table lacks."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            old, values = self.keys, self.targets
            room = 1 << int(4 * (self.size + len(keys))).bit_length()
            self.keys, self.targets = np.full(room, -1, np.int64), np.zeros((room, 2), np.int32)
            full = np.flatnonzero(old != -1)
            self._put(old[full], values[full])
        found = [self.step(key >> _CODE_BITS, chr(key & ((1 << _CODE_BITS) - 1))) for key in keys.tolist()]
        self._put(keys, np.array(found, np.int32))
        self.size += len(keys)

    def _put(self, keys: np.ndarray, values: np.ndarray) -> None:
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            won = self.keys[slots] == keys
            self.targets[slots[won]] = values[won]
            keys, values = keys[~won], values[~won]

    def _chunks(self, codes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the chunks of a stretch of characters begin, and their numbers of tokens.

        ``texts`` are the places where texts begin.
        """
        space = codes == ord(SPACE)
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[texts] = True
        begins = np.flatnonzero(cut)
        lengths = np.diff(begins, append=len(codes))
        order = np.argsort(-lengths, kind="stable")
        at, lengths = begins[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
        state, total = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for k, n in enumerate(running.tolist()):
            keys = state[:n] << _CODE_BITS | codes[at[:n] + k]
            slots = self._slots(keys)
            missing = self.keys[slots] == -1
            if missing.any():
                self._learn(np.unique(keys[missing]))
                slots = self._slots(keys)
            state[:n] = self.targets[slots, 0]
            total[:n] += self.targets[slots, 1]
        by_place = np.empty_like(total)
        by_place[order] = total
        return begins, by_place

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if self.size > REMEMBERED_TRANSITIONS:
            self.restart()
        joined = "".join([SPACE + t if t else "" for t in texts]).replace(" ", SPACE)
        ends = np.cumsum([len(t) + 1 if t else 0 for t in texts], dtype=np.int64)
        begins = np.concatenate([[0], ends[:-1]])
        chunks, totals = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        first = 0
        while first < len(joined):
            cut = _CHUNK_BEGIN.search(joined, first + RUN_CHARACTERS)
            last = cut.start() if cut else len(joined)
            codes = np.frombuffer(joined[first:last].encode("utf-32-le"), np.uint32).astype(np.int64)
            inside = begins[(begins >= first) & (begins < last)] - first
            at, found = self._chunks(codes, inside)
            chunks.append(at + first)
            totals.append(found)
            first = last
        places, sums = np.concatenate(chunks), np.cumsum(np.concatenate(totals))
        return sums[np.searchsorted(places, ends)] - sums[np.searchsorted(places, begins)]


@lru_cache(maxsize=2)
def _transducer(model: str) -> CountingTransducer:
    return CountingTransducer(model)


def token_counts(docs: DataFrame, model: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The size of every text: (doc_id, n_bytes, n_tokens, over_limit), one row per row of ``docs``.

    ``model`` is a SentencePiece BPE file that every worker can read; no beginning or end tokens
    are counted. ``over_limit`` tells whether a text has more than ``limit`` tokens. A null or
    empty text has none. Repeated and null ids keep their rows; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)
        for batch in batches:
            tokens = transducer.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        text.alias("text"))
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return stored(counted.withColumn("over_limit", F.col("n_tokens") > limit), "token-counts")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents by the vocabulary ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, folder, "documents"), model)
