"""Benchmark passages in documents against a comparison of every window.

All texts are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

from estate_analytics.llm import contamination


def _shingles(words):
    return [tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))] if words else []


def _best(text, item):
    """The greatest weighted similarity of any window as long as the item, in percent of one."""
    words, wanted = _shingles((text or "").lower().split()), _shingles((item or "").lower().split())
    size, best = min(len(words), len(wanted)), 0.0
    for start in range(len(words) - size + 1 if size else 0):
        window = Counter(words[start : start + size])
        common = sum((window & Counter(wanted)).values())
        best = max(best, common / (size + len(wanted) - common))
    return best


def test_every_window_above_the_threshold_is_found(spark):
    rng = random.Random(11)
    plain = [f"w{k}" for k in range(400)]

    def words(n):
        return rng.choices(plain, k=n)

    items = [words(n) for n in (5, 6, 7, 9, 12, 20, 33, 80, 80, 150)] + [["again", "and"] * 12, words(3), []]
    around = lambda passage: [*words(rng.randint(0, 40)), *passage, *words(rng.randint(0, 40))]
    texts = [None, "", "one two"]
    for item in items:
        half = len(item) // 2
        texts.append(" ".join(around(item)))
        texts.append(" ".join(around(item[half:] + item[:half])))
        texts.append(" ".join(around(item[:half] + words(2) + item[half:])))
        texts.append(" ".join(around(item[:half] + words(max(len(item) // 12, 1)) + item[half + 1 :])))
        texts.append(" ".join(around(item * 3)).upper())
        texts.append(" ".join(item[: len(item) * 7 // 8]))
        texts.append(" ".join(item[: len(item) * 2 // 3] + words(3)))
        texts.append(" ".join(around(item[: len(item) // 2])))
    texts.append(" ".join([*words(20_000), *items[7], *words(20_000)]))
    docs = [(k, text, "x") for k, text in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[3], "x")]
    benchmark = [(k, " ".join(item), "x") for k, item in enumerate(items)] + [(0, " ".join(items[0]), "x"), (99, None, "x")]
    found = contamination.find_contamination(
        spark.createDataFrame(docs, "doc_id bigint, text string, size string").repartition(3),
        spark.createDataFrame(benchmark, "item_id bigint, text string, start string"),
    ).collect()
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found}
    best = {(d, i): round(_best(text, " ".join(item)), 9) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert len(found) == len(got)
    assert got == {pair: value for pair, value in best.items() if value >= 0.75}
    assert sum(0.75 <= v < 0.95 for v in best.values()) >= 10
