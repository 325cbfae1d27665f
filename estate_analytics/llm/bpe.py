"""BPE encoding that reuses the encodings of text chunks met before.

Copies, quotations and boilerplate repeat long stretches of text. Texts are cut where
a rolling hash of the last few characters hits a pattern, so a repeated stretch is cut
at the same places in every document, and each worker encodes an equal chunk once
while it stays in its bounded memory. A cut may fall inside a word. Such joins are
repaired by encoding again the text around the cut, widened over as many chunks as it
takes until both ends lie at a space; from there on the chunks' own encodings agree
with the encoding of the whole text. The result equals encoding each text whole.

The work is a map over the documents without a shuffle, so it grows with the text
alone, and no source or group of copies can become a hot spot.
"""

from __future__ import annotations

import functools
import itertools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estate_analytics.llm.shared import map_batches

MEAN_CHUNK_BITS = 10
ROLLING_WIDTH = 12
ROLLING_FACTOR = np.uint32(2654435769)
WORD_CHARS_KEPT = 2_000_000
CHUNK_CHARS_KEPT = 8_000_000


def cut(text: str) -> list[str]:
    """``text`` in chunks of about a thousand characters, cut by content."""
    if len(text) < 2 * ROLLING_WIDTH:
        return [text]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    size = len(codes) - ROLLING_WIDTH + 1
    rolling = np.zeros(size, dtype=np.uint32)
    for k in range(ROLLING_WIDTH):
        rolling *= ROLLING_FACTOR
        rolling += codes[k : k + size]
    rolling ^= rolling >> np.uint32(15)
    rolling *= ROLLING_FACTOR
    ends = np.flatnonzero(rolling >> np.uint32(32 - MEAN_CHUNK_BITS) == 0) + ROLLING_WIDTH
    bounds = [0, *ends.tolist(), len(text)]
    return [text[a:b] for a, b in itertools.pairwise(bounds) if b > a]


class _Chunk:
    """A chunk's first and last word (which may be cut) and the words between."""

    __slots__ = ("head", "ids", "inner", "tail")

    def __init__(self, text: str):
        words = text.replace("\n", " ").split(" ")
        self.head = words[0]
        self.tail = words[-1] if len(words) > 1 else None
        self.inner = words[1:-1]
        self.ids: bytes | None = None


class ChunkedEncoder:
    """Token ids of texts for a tokenizer that drops white space.

    ``definition`` is the JSON text of a ``tokenizers`` file. White space always ends
    a word for such a tokenizer; one that keeps spaces in its tokens is refused.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        apart = [i for w in ("to", "be", "5") for i in self._encode([w])[0]]
        if self._encode(["to be\n5"])[0] != apart:
            raise ValueError("the tokenizer keeps white space in its tokens")
        self.plain_decoder = json.loads(definition).get("decoder") is None
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = np.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], dtype=object)
        self.words: dict[str, bytes] = {}
        self.word_chars = 0
        self.chunks: dict[str, _Chunk] = {}
        self.chunk_chars = 0

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        missing = [w for w in words if w not in self.words]
        for word, ids in zip(missing, self._encode(missing), strict=True):
            self.words[word] = np.array(ids, dtype="<i4").tobytes()
            self.word_chars += len(word)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; none for null."""
        if self.word_chars > WORD_CHARS_KEPT:
            self.words.clear()
            self.word_chars = 0
        if self.chunk_chars > CHUNK_CHARS_KEPT:
            self.chunks.clear()
            self.chunk_chars = 0
        plans: list[list[str | _Chunk]] = []
        needed: set[str] = set()
        fresh: list[_Chunk] = []
        for text in texts:
            plan: list[str | _Chunk] = []
            joined = ""
            for piece in cut(text or ""):
                chunk = self.chunks.get(piece)
                if chunk is None:
                    chunk = self.chunks[piece] = _Chunk(piece)
                    self.chunk_chars += len(piece)
                    fresh.append(chunk)
                    needed.update(chunk.inner)
                joined += chunk.head
                if chunk.tail is not None:  # a space: the repaired stretch ends here
                    plan += (joined, chunk)
                    needed.add(joined)
                    joined = chunk.tail
            plan.append(joined)
            needed.add(joined)
            plans.append(plan)
        self._learn(needed)
        word = self.words.__getitem__
        for chunk in fresh:
            chunk.ids = b"".join(map(word, chunk.inner))
            chunk.inner = []
        return [
            np.frombuffer(b"".join(word(p) if isinstance(p, str) else p.ids for p in plan), dtype="<i4")
            for plan in plans
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        if self.plain_decoder:
            return " ".join(self.tokens[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkedEncoder:
    return ChunkedEncoder(definition)


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``documents``.

    ``token_ids`` are those of the tokenizer for the whole text, ``decoded`` is the text
    they stand for. A null or empty text has no ids and decodes to the empty text.
    Repeated rows stay repeated; other columns are ignored. The tokenizer's file is
    read here and travels with the tasks, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def apply(rows: dict) -> dict:
        encoder = _encoder(definition.value)
        ids = encoder.encode(rows["text"])
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return {
            "doc_id": rows["doc_id"],
            "token_ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())),
            "decoded": [encoder.decode(x) for x in ids],
        }

    return map_batches(
        documents.select("doc_id", "text"), apply, "doc_id bigint, token_ids array<int>, decoded string", rows=500
    )
