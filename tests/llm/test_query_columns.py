"""Every column of the text queries against plain Python over whole tables.

The odd texts, chat turns and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from estate_analytics.llm import queries
from estate_analytics.llm.shared import read

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
ODD = [
    None,
    "",
    " \t\n ",
    "\u00bd \u00b2 123",
    "PassWord = 'hunter22' token:abc api_key=\"" + "k" * 300 + '"',
    "\U0001f511 AKIA" + "Q7" * 10 + " " + "0f" * 12 + " secret=" + "ab" * 14,
    "a b c a b c a b c\n\n a b c\na b c\na b c\u00a0d",
    "long " * 60_000,
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """The delivered documents and labels, and odd texts under ids of their own."""
    root = str(tmp_path_factory.mktemp("texts"))
    documents = read(spark, sf001, "documents").select("doc_id", "text", "lang", "source")
    odd = spark.createDataFrame([(10**9 + k, text, None, None) for k, text in enumerate(ODD)], documents.schema)
    documents.unionByName(odd).write.parquet(f"{root}/documents.parquet")
    read(spark, sf001, "labels").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r["doc_id"]: r for r in read(spark, folder, "documents").collect()}


def by_id(result) -> dict:
    rows = result.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests(spark, folder, documents):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    got = by_id(queries.token_digests(spark, folder))
    assert got.keys() == documents.keys()
    for k, r in got.items():
        ids = tokenizer.encode(documents[k]["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:4] == (len(ids), sha(" ".join(map(str, ids))), sha(decoded)), k


def test_quality_figures(spark, folder, documents):
    got = by_id(queries.document_quality(spark, folder))
    assert got.keys() == documents.keys()
    for k, r in got.items():
        text = documents[k]["text"] or ""
        words = WORD.findall(text)
        places: dict[tuple, list[int]] = {}
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at : at + 3]), []).append(at)
        repeated = {at + i for found in places.values() if len(found) > 1 for at in found for i in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words))), k
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)), k
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated)), k
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)), k
        assert not (r["base_failed"] and r["kept"])


def test_secret_spans(spark, folder, documents):
    got = by_id(queries.document_secrets(spark, folder))
    assert got.keys() == documents.keys()
    for k, r in got.items():
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
            found = [m for m in pattern.finditer(documents[k]["text"] or "") if len(m[group]) >= least]
            assert r[f"n_{kind}"] == len(found), (k, kind)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in found]
        texts = [text for *_, text in sorted(spans)]
        assert r["base_sha256"] == sha(",".join(texts)), k
        assert set(texts) <= set(r["spans"].split(",")), k


def test_languages(spark, folder, documents):
    got = by_id(queries.document_languages(spark, folder))
    assert got.keys() == documents.keys()
    known = {r["lang"] for r in documents.values()} - {None}
    judged = []
    for k, r in got.items():
        text = documents[k]["text"]
        assert r["held_out"] == (crc32(str(k).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")), k
        assert r["lang_pred"] in known | {"und"}
        if r["held_out"] and documents[k]["lang"] and len(WORD.findall(text or "")) >= 5:
            judged.append(r["lang_pred"] == documents[k]["lang"])
    assert sum(judged) >= 0.9 * len(judged) > 0


def test_toxicity(spark, folder, documents):
    got = by_id(queries.document_toxicity(spark, folder))
    assert got.keys() == documents.keys()
    for k, r in got.items():
        assert r["held_out"] == (crc32(str(k).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)


def test_toxic_documents_score_higher_where_labels_were_never_seen(spark, sf01):
    held_out = queries.document_toxicity(spark, sf01).where("held_out")
    labelled = held_out.join(read(spark, sf01, "labels").where("toxic is not null"), "doc_id").collect()
    scores = [[r["score"] for r in labelled if r["toxic"] == label] for label in (0, 1)]
    wins = sum((b > a) + (b == a) / 2 for a in scores[0] for b in scores[1])
    assert wins >= 0.8 * len(scores[0]) * len(scores[1]) > 0


def test_chat_digests(spark, sf001):
    made_up = [(-1, 0, "user", "### User: </turn> \\"), (-1, 1, "assistant", None), (-1, 2, "user", ""), (-1, 3, "assistant", "\\###\n")]
    given = read(spark, sf001, "conversations").select("conv_id", "turn", "role", "text").where("role is not null and turn is not null")
    turns = given.unionByName(spark.createDataFrame(made_up, given.schema))
    chats: dict[int, list] = {}
    for r in sorted(turns.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        chats.setdefault(r["conv_id"], []).append((r["role"], r["text"] or ""))
    got = {r["conv_id"]: r for r in queries.formatted_conversations(turns).collect()}
    assert got.keys() == chats.keys()
    for k, r in got.items():
        learned = "".join(text for role, text in chats[k] if role == "assistant")
        assert r["n_turns"] == len(chats[k])
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in chats[k])), k
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned)), k
        assert r["formatted_chars"] >= sum(len(text) for _, text in chats[k])
