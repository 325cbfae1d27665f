"""SentencePiece BPE encoding by backtracking over longest matches.

Merging characters pair by pair costs a pass over the text for every merge. Here an
Aho-Corasick automaton gives the longest token that starts at each position, and tokens
are laid from left to right. A token may follow another only if merging the text of
the two again gives those two. Where none fits, the last token is taken back and
replaced by its next shorter prefix, and a bitfield keeps the positions that failed, so
none is tried twice. Each prefix of a text has one valid encoding, so tokens that fit
pairwise are the tokens that merging finds.

Tokens never reach from a word into the next space, so texts are encoded word by word,
and each worker keeps the words it met in bounded memory. The work is a map over the
documents without a shuffle.
"""

from __future__ import annotations

import functools
import re
from array import array

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from estate_analytics.llm.shared import map_batches

SPACE = "▁"
WORD_CHARS_KEPT = 16_000_000
LONGEST_WORD_KEPT = 64
PAIRS_KEPT = 2_000_000
NONE = -1


class PieceEncoder:
    """Token ids of texts for the BPE model in ``model``, the bytes of a SentencePiece file.

    The model must leave texts as they are but for spaces, have a token for every byte
    and no token that reaches from a word into a space; another one is refused.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        names = [processor.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        self.bytes = [i for i in ids if processor.is_byte(i)]
        if (
            len(self.bytes) != 256
            or processor.normalize(" a  ﬁ\n") != f"{SPACE * 2}a{SPACE * 2}ﬁ\n"
            or any(SPACE in names[i].lstrip(SPACE) for i in plain)
        ):
            raise ValueError("the model changes texts, lacks bytes or has tokens with a space inside")
        self.scores = {names[i]: processor.get_score(i) for i in plain}
        self.names = names
        self.sizes = [len(n) for n in names]
        whole = {names[i]: i for i in plain if self.merged(names[i]) == [names[i]]}
        self.shorter = [NONE] * len(names)
        self.matches = ahocorasick.Automaton()
        for name, i in whole.items():
            self.matches.add_word(name, i)
            self.shorter[i] = next((whole[name[:k]] for k in range(len(name) - 1, 0, -1) if name[:k] in whole), NONE)
        self.matches.make_automaton()
        self.texts = [b""] * len(names)
        for i in plain:
            self.texts[i] = names[i].replace(SPACE, " ").encode()
        for value, i in enumerate(self.bytes):
            self.texts[i] = bytes([value])
        self.unknown = re.compile(f"([^{re.escape(''.join(n for n in whole if len(n) == 1))}])")
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.word_chars = 0

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: always the best-scored pair is merged, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, first: int, second: int) -> bool:
        """Whether merging the text of both tokens gives these two again."""
        fits = self.pairs.get((first, second))
        if fits is None:
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            a, b = self.names[first], self.names[second]
            fits = self.pairs[first, second] = self.merged(a + b) == [a, b]
        return fits

    def laid(self, text: str) -> list[int]:
        """The tokens of a text whose characters are all in the vocabulary."""
        longest = array("i", [NONE]) * len(text)
        for end, token in self.matches.iter(text):  # of equal starts the longest comes last
            longest[end + 1 - self.sizes[token]] = token
        failed = bytearray(len(text) + 1)
        tokens: list[int] = []
        at, token = 0, longest[0]
        while True:
            last = tokens[-1] if tokens else NONE
            while token != NONE:
                end = at + self.sizes[token]
                if not failed[end] and (last == NONE or self.follows(last, token)):
                    break
                token = self.shorter[token]
            if token != NONE:
                tokens.append(token)
                if end == len(text):
                    return tokens
                at, token = end, longest[end]
            else:
                failed[at] = 1
                at -= self.sizes[tokens.pop()]
                token = self.shorter[last]

    def word(self, word: str) -> bytes:
        """The packed ids of one word with the spaces before it."""
        ids: list[int] = []
        for k, run in enumerate(self.unknown.split(word)):
            if k % 2:
                ids += [self.bytes[b] for b in run.encode()]
            elif run:
                ids += self.laid(run)
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` with begin and end ids, as little-endian 32-bit integers."""
        if self.word_chars > WORD_CHARS_KEPT:
            self.words.clear()
            self.word_chars = 0
        found = []
        for word in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) if text else ():
            ids = self.words.get(word)
            if ids is None:
                ids = self.word(word)
                if len(word) <= LONGEST_WORD_KEPT:
                    self.words[word] = ids
                    self.word_chars += len(word)
            found.append(ids)
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.begin, self.end))
        return b"".join((begin, *found, end))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; the space that encoding puts before a text goes."""
        text = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``documents``.

    ``token_ids`` are the ids of the whole text with begin and end ids, packed as
    little-endian unsigned 32-bit integers, the form that training data is stored in;
    ``decoded`` is the text they stand for. A null or empty text has the begin and end ids
    only and decodes to the empty text. Texts of any length are encoded whole. Repeated
    rows stay repeated; other columns are ignored. The model's file is read here and
    travels with the tasks, so executors need no copy of it.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def apply(rows: dict) -> dict:
        encoder = _encoder(model.value)
        ids = [encoder.encode(text) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "token_ids": ids, "decoded": [encoder.decode(i) for i in ids]}

    return map_batches(documents.select("doc_id", "text"), apply, "doc_id bigint, token_ids binary, decoded string", rows=200)
