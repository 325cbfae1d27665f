"""The text operators against brute force, round trips and held-out rows.

All texts, chat turns, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estate_analytics.llm import (
    bpe,
    chat,
    contamination,
    credentials,
    host_quality,
    languages,
    near_duplicates,
    repeats,
    shared,
    toxicity,
)

PAGES = "page_id bigint, url string, html string"
DOCS = "doc_id bigint, text string, source string, n_words string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioubcdfg", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base, other = _words(1, 200), _words(2, 90)
    edited = [*base[:60], "changed", *base[61:]]
    texts = [
        None,
        "",
        "one two",
        " ".join(base),
        " ".join(base).upper(),
        " ".join(edited),
        "\n".join([*other[:40], *base[20:50], *other[40:]]),
        " ".join(other),
        " ".join(_words(3, 30_000)),
        "same line\n" * 40,
        " \t\n ",
        "a\u0301 \u00a0 <|endoftext|> It's 42\u20ac",
    ]
    # The extra column n_words clashes with a result column; the last row repeats one.
    return [(k, text, f"s{k % 2}" if k % 3 else None, "x") for k, text in enumerate(texts)] + [(3, texts[3], "s1", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_tokens_equal_those_of_whole_texts(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    got = sorted((r["doc_id"], r["token_ids"], r["decoded"]) for r in bpe.encode_documents(docs, path).collect())
    ids = [(k, whole.encode(text or "", add_special_tokens=False).ids) for k, text, *_ in rows]
    assert got == sorted((k, i, whole.decode(i, skip_special_tokens=False)) for k, i in ids)


def test_figures_and_hosts(docs):
    judged = {r["doc_id"]: r for r in host_quality.judge_documents(docs).collect()}
    assert judged[0]["n_words"] == 0 and not judged[0]["kept"]
    assert judged[3]["kept"] and not judged[9]["kept"]
    assert judged[9]["n_dup_lines"] == 39 and judged[9]["n_repeat_words"] == 80


def test_hosts_decide_on_doubtful_documents(spark):
    plain, doubtful = " ".join(_words(7, 80)), " ".join(_words(8, 80)) + " ###" * 40
    rows = [(1, doubtful, "good"), (2, doubtful, "bad"), (3, doubtful, None), (4, plain, "bad"), (5, "too short", "good")]
    rows += [(100 + k, " ".join(_words(100 + k, 60)), "good") for k in range(60)]
    rows += [(200 + k, doubtful if k % 2 else " ".join(_words(200 + k, 60)), "bad") for k in range(60)]
    judged = {r["doc_id"]: r for r in host_quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert [judged[k]["kept"] for k in range(1, 6)] == [True, False, False, True, False]
    assert judged[1]["host_rate"] < judged[3]["host_rate"] < judged[2]["host_rate"]


def test_chat_text_reads_back(spark):
    turns = [(1, 0, "user", "\\### a </turn>\n\\"), (1, 1, "assistant", None), (2, 0, None, "x"), (2, 1, "a:\n\\b", "####"), (None, 0, "user", "")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    got = {r["conv_id"]: (r["valid_order"], [tuple(t) for t in r["turns"]]) for r in formatted.select("*", chat.read_back(F.col("formatted")).alias("turns")).collect()}
    assert got == {
        1: (True, [("user", "\\### a </turn>\n\\"), ("assistant", "")]),
        2: (False, [("", "x"), ("a:\n\\b", "####")]),
        None: (True, [("user", "")]),
    }


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {k: set(near_duplicates.shingles(text).tolist()) for k, text, *_ in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = sorted(tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect())
    assert got == sorted((k, len(sets[k]), group[k]) for k, *_ in rows)
    assert group[5] == group[4] == 3


def test_repeats_match_brute_force(docs, rows):
    words = {k: (text or "").encode().split() for k, text, *_ in rows}
    first: dict = {}
    for k in sorted(words):
        for at in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][at : at + 13]), k)
    expected = []
    for k, *_ in rows:
        gone = {at + j for at in range(len(words[k]) - 12) if first[tuple(words[k][at : at + 13])] < k for j in range(13)}
        left = [w for at, w in enumerate(words[k]) if at not in gone]
        expected.append((k, len(words[k]), len(gone), b" ".join(left).decode()))
    assert sorted(tuple(r) for r in repeats.remove_repeats(docs).collect()) == sorted(expected)


def test_languages_and_empty_texts(spark):
    rows = [(k, " ".join(_words(k, 40)), "xx") for k in range(6)] + [(k, "zyx wvut zyxw srq " * 9, "yy") for k in range(6, 12)]
    rows += [(20, "zyx srq wvut", None), (21, None, "xx"), (22, "12 !", "yy"), (23, "\u00bd \u00b2 \u2460 \u2167", "yy")]
    found = languages.add_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), F.col("doc_id") < 12)
    got = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert (got[0], got[20], got[21], got[22], got[23]) == ("xx", "yy", "und", "und", "und")


def test_toxic_terms_are_found_when_misspelled(spark):
    rows = [(k, " ".join(_words(k, 30)) + (" you grumblort" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(150)]
    rows += [(500, "plain grumblorrt words", None), (501, None, None), (502, " ".join(_words(900, 30)), None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity.score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.lit(True))
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert got[0] > 0.5 > got[1] and got[500] > got[502] and 0 <= got[501] < 0.5


def test_benchmark_passages_are_found(spark, docs):
    items = spark.createDataFrame([(7, " ".join(_words(1, 200)[70:100])), (8, " ".join(_words(50, 30))), (9, None), (10, "")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"], r["similarity"]) for r in contamination.find_contamination(docs, items).collect()}
    assert got == {(3, 7, 1.0), (4, 7, 1.0), (5, 7, 1.0)}


def test_weak_parts_need_each_other():
    key = "aB3dE5fG7hI9jK1lM3nO5pQ7rS9tU1vW"
    assert credentials.linked_parts(f"x {key} y", []) == []
    assert {s[0] for s in credentials.linked_parts(f"user=bob {key} host=db.example", [])} == {"key", "identifier", "endpoint"}
    assert credentials.redacted("a password = hunter22 b") == "a [secret] b"


def test_long_keys_are_linked():
    # A made-up key of 200 characters.
    key = "aB3dE5fG7hI9jK1lM3nO5pQ7rS9tU1vWxY2zA4bC" * 5
    assert credentials.linked_parts(f"x {key} y", []) == []
    assert ("key", 9, 209) in credentials.linked_parts(f"user=bob {key} y", [])
    assert key not in credentials.redacted(f"user=bob {key} y")


def test_addresses_and_checksums_are_plain_text():
    checksum = "0123456789abcdef0123456789abcdef01234567"
    commit = f"See https://example.org/repo/commit/{checksum} for the fix."
    assert credentials.redacted(commit) == commit
    listed = f"Get https://example.org/file.zip (sum {checksum}), user: bob."
    assert credentials.redacted(listed.replace(", user: bob", "")) == "Get https://example.org/file.zip (sum [secret])."
    guide = "user: bob, see https://example.org/Guide/Chapter2/With/A/Long/Path/Inside"
    assert credentials.redacted(guide) == guide
    # A made-up credential of three parts.
    assert credentials.redacted(f"user=bob {checksum} host=db.example") == "[secret] [secret] [secret]"
    assert credentials.redacted("see https://example.org/?token=abcdef99 now") == "see https://example.org/?[secret] now"


def test_language_samples_reach_all_of_distinct_texts(spark):
    own = [letter * 5 for letter in "abcdefghij"]
    texts = ["copy " * 50] * 300 + ["opening " * 300 + f"{word} " * 4000 for word in own]
    labelled = spark.createDataFrame([(k, text, "en") for k, text in enumerate(texts)], "doc_id bigint, text string, lang string")
    sample = languages.language_samples(labelled, rows=11)["en"].split()
    assert "copy" in sample
    assert sum(word in sample for word in own) >= 8


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for found in (
        bpe.encode_documents(none, path),
        host_quality.judge_documents(none),
        near_duplicates.near_duplicate_groups(none),
        repeats.remove_repeats(none),
        toxicity.score_toxicity(none, labels, F.lit(True)),
        credentials.find_secrets(none),
        contamination.find_contamination(none, items),
    ):
        assert found.count() == 0


@pytest.fixture(scope="module")
def near_copies(spark):
    """A passage that every document has, and groups of texts that differ in a few words."""
    rng, passage, rows = random.Random(5), _words(70, 30), []
    for group in range(12):
        base = _words(300 + group, 90)
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(90)] = f"x{rng.randrange(6)}"
            rows.append((len(rows), " ".join(passage + text)))
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), rows


def test_common_shingles_change_no_group(near_copies, monkeypatch):
    docs, rows = near_copies
    monkeypatch.setattr(near_duplicates, "COUNTED_TOGETHER", 10)
    monkeypatch.setattr(near_duplicates, "COMMON_LEAST", 100)
    assert len(near_duplicates.common_shingles(docs)[0]) == 26
    assert set(near_duplicates.common_shingles(docs)[1].tolist()) == {len(rows)}
    sets = {k: set(near_duplicates.shingles(text).tolist()) for k, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = {k: k for k in sets}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) > 12
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()} == group


def test_counting_shingles_keeps_little_but_their_keys_in_memory():
    # Made-up texts for the test.
    texts = pa.array([" ".join(str((k * i) % 9_973) for i in range(300)) for k in range(1, 1_001)] + ["a b c d e", None])
    keys, seen = near_duplicates.often_in(texts, 1)
    found = Counter(k for text in texts for k in set((near_duplicates.shingles(text.as_py()) & near_duplicates._KEY_BITS).tolist()))
    assert dict(zip(keys.tolist(), seen.tolist(), strict=True)) == found
    tracemalloc.start()
    twice, _ = near_duplicates.often_in(texts, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * 8 * seen.sum()
    assert set(twice.tolist()) == {k for k, n in found.items() if n > 1}


def test_no_range_holds_every_entry_of_a_shared_passage():
    def entries(key: list[int], doc: list[int], at: list[int]) -> dict:
        return {"key": np.array(key, dtype="<u8"), "doc": np.array(doc), "at": np.array(at, dtype="<u4")}

    # Window 5 stands in 1,000 documents, in one of them as an indexed block; window 6 in one.
    found = entries([5] * 1000 + [6], [*range(1000), 3], [1] * 500 + [7] + [1] * 499 + [2])
    sent, known = repeats.settled_hits(found)
    assert sent["key"].tolist() == [5, 5, 6] and len(set(sent["doc"].tolist()[:2])) == 2 and 7 in sent["at"]
    assert sorted([*sent["doc"][:2], *known["doc"]]) == list(range(1000))
    sent, known = repeats.later_windows(found)
    assert sent["doc"].tolist() == [0, 3] and sorted(known["doc"].tolist()) == list(range(1, 1000))


def test_texts_are_turned_into_python_objects_a_block_at_a_time():
    # Made-up texts for the test, in one batch as Spark hands them over.
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2_500)), "text": ["word " * 400] * 2_500})
    blocks = list(shared.in_blocks(iter([batch, batch.slice(0, 0)])))
    assert [b.num_rows for b in blocks] == [1_000, 1_000, 500]
    assert [k for b in blocks for k in b["doc_id"].to_pylist()] == list(range(2_500))
