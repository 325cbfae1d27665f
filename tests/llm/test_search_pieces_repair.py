"""Lexical search, SentencePiece encoding and conversation repair against plain versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from estate_analytics.llm import conversation_repair, lexical_search, piece_bpe, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SYLLABLES = ["ta", "Ko", "ri", "é", "7", "un", "s"]


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(["", "", ".", "-x"]) for _ in range(words))


def _ranked(docs, items, k):
    """Every document scored for every item, as the formula states it."""
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    words = [(d, Counter(TERM.findall((t or "").translate(lower)))) for d, t in docs]
    n_docs = sum(bool(w) for _, w in words)
    n_terms = sum(sum(w.values()) for _, w in words)
    held = Counter(term for _, w in words for term in w)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, w in words:
            m = 25 + 75 * sum(w.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * w[t] // (1000 * w[t] + 8 * m))
                for t in TERM.findall((text or "").translate(lower))
                if t in w
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture
def corpus():
    rng = random.Random(5)
    docs = [(k, _text(rng, rng.randint(1, 60))) for k in range(400)]
    docs += [(1000 + k, docs[3][1]) for k in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, " .-\n"), (2003, _text(rng, 30_000)), (None, docs[5][1]), (7, docs[7][1])]
    items = [(k, _text(rng, rng.randint(1, 20))) for k in range(30)] + [(50, None), (51, ""), (52, "unseen words"), (53, docs[3][1])]
    return docs, items


@pytest.mark.parametrize("passes", [1, 3])
def test_search_equals_scoring_all_pairs(spark, corpus, monkeypatch, passes):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "DOCS_PER_TREE", 150)
    monkeypatch.setattr(lexical_search, "DOCS_PER_LEAF", 4)
    if passes > 1:
        monkeypatch.setattr(lexical_search, "ITEM_CHARS_PER_PASS", sum(len(t or "") for _, t in items) // 2)
    documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    benchmark = spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], "item_id bigint, text string, rank int")
    found = lexical_search.search(documents, benchmark, k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _ranked(docs, items, 10)


def test_search_in_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a word"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id bigint, text string")
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0
    assert lexical_search.search(documents.where("doc_id = 2"), items).count() == 0


def _model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


def test_pieces_equal_those_of_the_library(spark):
    rng = random.Random(8)
    alphabets = ["ab", "aaab ", "etaoinshr", "the inand ", " \n\t▁x", "é日本語中國 ab", "\U0001f600́\x00a<s>0x41>"]
    texts = ["".join(rng.choices(a, k=rng.randint(1, 80))) for a in alphabets for _ in range(200)]
    texts += [None, "", " ", "  ", "▁", "<s></s><unk><0x41>", "a" * 5000, "".join(rng.choices("etaoinshr", k=40_000)), "x y" * 30_000]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(None, "no id", "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    library = SentencePieceProcessor(model_file=_model())
    for row in piece_bpe.encode_documents(docs, _model()).collect():
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]]
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert bytes(row["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row["decoded"] == library.decode(ids)
    assert piece_bpe.encode_documents(docs, _model()).count() == len(rows)
    assert piece_bpe.encode_documents(docs.limit(0), _model()).count() == 0


def _cheapest(turns: str) -> tuple[int, str]:
    """Cost and letters of the best of all edit sequences with at most one pair of insertions at a place."""
    best = {(0, ""): (0, "")}  # by turns dealt with and roles so far: only the last role matters
    sound = {"": "su", "s": "u", "u": "a", "a": "u"}
    for k in range(len(turns) + 1):
        for _ in range(3):
            for (at, last), (cost, edits) in list(best.items()):
                if at == k:
                    new = "a" if last == "u" else "u"
                    best[k, new] = min(best.get((k, new), (99999, "")), (cost + 3, edits + "I"))
        if k == len(turns):
            return min(best[k, last] for last in ("", "a") if (k, last) in best)
        for (at, last), (cost, edits) in list(best.items()):
            if at == k:
                steps = [(last, 4, "D")]
                if turns[k] != "x":
                    extra = 3 if turns[k] in "SUA+" else 0
                    role = turns[k].lower()
                    steps += [(role, extra, "K")] * (role in sound[last])
                    steps += [("a" if last == "u" else "u", 3 + extra, "R")]
                for new, more, letter in steps:
                    best[k + 1, new] = min(best.get((k + 1, new), (99999, "")), (cost + more, edits + letter))
    raise AssertionError


def test_repairs_are_the_cheapest_and_alphabetically_least():
    for size in range(5):
        for turns in itertools.product("suaSUA-+x", repeat=size):
            assert conversation_repair.cheapest_edits("".join(turns)) == _cheapest("".join(turns)), turns
    rng = random.Random(1)
    for size in (20, 300):
        turns = "".join(rng.choices("suaSUA-+x", k=size))
        assert conversation_repair.cheapest_edits(turns) == _cheapest(turns)


def test_conversations_are_repaired(spark):
    long = [(9, k, ("user", "assistant")[k % 2], f"Number {k}.") for k in range(4000)]
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 2, "user", "Why?"), (2, 2, "user", "Why?"), (2, 5, "user", "So."),
        (3, None, None, None), (3, 1, "user", "cut of"),
        (None, 0, "user", "No id."),
        *long,
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id bigint")
    got = {r[0]: tuple(r)[1:8] + ([tuple(t) for t in r["repaired"]],) for r in conversation_repair.repair_conversations(turns, ids).collect()}
    assert got.pop(9) == (0, 0, 0, 0, 0, 0, "K" * 4000, [r[2:] for r in long])
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Hello!")]),
        2: (3, 0, 1, 0, 2, 7, "KKDR", [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]),
        3: (0, 1, 0, 1, 1, 8, "DD", []),
        4: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 0, 3, "KI", [("user", "No id."), ("assistant", "")]),
    }
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0
