"""Ranked lexical search by a dual tree over items and documents.

Each item asks for the documents that score best by weighted term frequencies. Most
pairs of an item and a document have no chance, and two hierarchies rule them out in
batches. A node over items holds each term's greatest weight among its items, a node over
documents each term's greatest saturated frequency among its documents. The product
of both is at least the score of any pair below them. If it is under the weakest
score that any of the items still keeps, no pair below can enter a result, so the
whole batch is left out and the results stay exact. Scores are whole numbers, so ties are real.

Documents are read twice, once for term statistics and once for the search; neither
pass shuffles texts. A search task sends on at most ``k`` documents for each item.
Items are searched in groups of bounded size, each by passes of its own, so what
travels with the tasks doesn't grow with the items.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ITEM_CHARS_PER_PASS = 4_000_000
CHARS_PER_TREE = 4_000_000
DOCS_PER_TREE = 1024
DOCS_PER_LEAF = 16
FAN = 8
DOCUMENTS, TERMS = -1, -2  # rows of the statistics beside the terms' own

_IN_TERM = [c >= 0x80 or chr(c).isalnum() for c in range(256)]
_TO_TERMS = bytes(c if _IN_TERM[c] else 0x20 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, ASCII digits and characters beyond ASCII."""
    return text.encode().translate(_TO_TERMS).split() if text else []


class ItemNode:
    """Greatest weight of each term among some items, over the nodes below."""

    __slots__ = ("below", "items", "terms", "weights")

    def __init__(self, items: range, terms: np.ndarray, weights: np.ndarray, below: list[ItemNode]):
        self.items, self.terms, self.weights, self.below = items, terms, weights, below

    @classmethod
    def over(cls, nodes: list[ItemNode]) -> ItemNode:
        found, at = np.unique(np.concatenate([n.terms for n in nodes]), return_inverse=True)
        weights = np.zeros(len(found), dtype=np.int64)
        np.maximum.at(weights, at, np.concatenate([n.weights for n in nodes]))
        return cls(range(nodes[0].items.start, nodes[-1].items.stop), found, weights, nodes)


def item_tree(items: list[dict[int, int]]) -> ItemNode:
    """The hierarchy over items, given as weight by term, in their order."""
    level = [
        ItemNode(range(k, k + 1), np.array(list(i), dtype=np.int64), np.array(list(i.values()), dtype=np.int64), [])
        for k, i in enumerate(items)
    ]
    while len(level) > 1:
        level = [ItemNode.over(level[k : k + FAN]) for k in range(0, len(level), FAN)]
    return level[0]


class Best:
    """The ``k`` best documents of each item so far: greatest score, then least id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, dtype=np.int64)] * items
        self.docs = [np.zeros(0, dtype=np.int64)] * items
        self.weakest = np.ones(items, dtype=np.int64)

    def add(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.weakest[item]
        if not enough.any():
            return
        scores = np.concatenate([self.scores[item], scores[enough]])
        docs = np.concatenate([self.docs[item], docs[enough]])
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores[item], self.docs[item] = scores[order], docs[order]
        if len(order) == self.k:
            self.weakest[item] = self.scores[item][-1]


class DocumentTree:
    """The hierarchy over some documents.

    ``doc`` and ``term`` say which document holds which term, ``value`` is its saturated
    frequency there, ``gain`` that times the term's weight. Documents whose best terms agree lie together.
    """

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, value: np.ndarray, gain: np.ndarray, width: int):
        best = np.full(len(ids), width, dtype=np.int64)
        by_gain = np.argsort(gain, kind="stable")
        best[doc[by_gain]] = term[by_gain]
        order = np.argsort(best, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids, self.width = ids[order], width
        keys = place[doc] * width + term
        by_key = np.argsort(keys)
        self.keys, self.values = keys[by_key], value[by_key]
        level = np.zeros((-(-len(ids) // DOCS_PER_LEAF), width), dtype=np.int64)
        np.maximum.at(level, (place[doc] // DOCS_PER_LEAF, term), value)
        self.levels = [level]
        while len(level) > 1:
            level = np.maximum.reduceat(level, np.arange(0, len(level), FAN), axis=0)
            self.levels.append(level)

    def search(self, root: ItemNode, best: Best) -> None:
        """Adds this tree's documents to the best of all items."""
        self._visit(root, len(self.levels) - 1, np.zeros(1, dtype=np.int64), best)

    def _visit(self, node: ItemNode, height: int, batches: np.ndarray, best: Best) -> None:
        bounds = self.levels[height][np.ix_(batches, node.terms)] @ node.weights
        batches = batches[bounds >= best.weakest[node.items.start : node.items.stop].min()]
        if not len(batches):
            return
        if height:
            below = (batches[:, None] * FAN + np.arange(FAN)).ravel()
            batches = below[below < len(self.levels[height - 1])]
            for child in node.below or [node]:
                self._visit(child, height - 1, batches, best)
        elif node.below:
            for child in node.below:
                self._visit(child, 0, batches, best)
        else:
            docs = (batches[:, None] * DOCS_PER_LEAF + np.arange(DOCS_PER_LEAF)).ravel()
            docs = docs[docs < len(self.ids)]
            keys = docs[:, None] * self.width + node.terms
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            scores = np.where(self.keys[at] == keys, self.values[at], 0) @ node.weights
            best.add(node.items.start, self.ids[docs], scores)


def _statistics(documents: DataFrame, vocabulary: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each term, documents with any term, and terms of all documents."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = sent.value, Counter()
        for batch in batches:
            for text in batch.column("text"):
                words = terms(text.as_py())
                if words:
                    found[DOCUMENTS] += 1
                    found[TERMS] += len(words)
                    found.update(known[w] for w in known.keys() & set(words))
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.int32()), "n": pa.array(list(found.values()), pa.int64())})

    counts = documents.select("text").mapInArrow(run, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return {row["term"]: row["n"] for row in counts.collect()}  # at most one row for each term of the items


def _search_pass(documents: DataFrame, items: list, item_type: str, k: int) -> DataFrame | None:
    """``item, item_id, doc_id, score``: the best documents of each task for the given items."""
    words = [(item["item_id"], Counter(terms(item["text"]))) for item in items]
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*(w for _, w in words))))}
    held = _statistics(documents, vocabulary) if vocabulary else {}
    if not held.get(DOCUMENTS):
        return None
    n_docs, n_terms = held[DOCUMENTS], held[TERMS]
    # Terms that no document holds add nothing to any score.
    weight = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[n] + 1))) for term, n in vocabulary.items() if n in held
    }
    rarest_first = {term: n for n, term in enumerate(sorted(weight, key=lambda t: (-weight[t], t)))}
    asked = [(item_id, {rarest_first[t]: weight[t] * n for t, n in w.items() if t in weight}) for item_id, w in words]
    asked = sorted((a for a in asked if a[1]), key=lambda a: sorted(a[1])[:3])
    if not asked:
        return None
    weights = np.array([weight[t] for t in rarest_first], dtype=np.int64)
    sent = documents.sparkSession.sparkContext.broadcast((rarest_first, weights, [a[1] for a in asked], [a[0] for a in asked]))
    schema = f"item int, item_id {item_type}, doc_id bigint, score bigint"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, items, item_ids = sent.value
        root, best = item_tree(items), Best(len(items), k)
        for ids, texts in _blocks(batches):
            doc, term, tf, length = [], [], [], []
            for at, text in enumerate(texts):
                found = terms(text)
                counts = Counter(map(known.get, found))
                counts.pop(None, None)
                doc += [at] * len(counts)
                term += counts
                tf += counts.values()
                length += [len(found)] * len(counts)
            if doc:
                doc, term, tf, length = (np.array(c, dtype=np.int64) for c in (doc, term, tf, length))
                m = 25 + 75 * length * n_docs // n_terms
                value = 1_000_000_000 * tf // (1000 * tf + 8 * m)
                DocumentTree(np.array(ids, dtype=np.int64), doc, term, value, value * weights[term], len(weights)).search(root, best)
        for item, (docs, scores) in enumerate(zip(best.docs, best.scores, strict=True)):
            columns = ([item] * len(docs), [item_ids[item]] * len(docs), docs, scores)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None]]]:
    """Ids and texts of as many documents as one tree takes."""
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if len(ids) == DOCS_PER_TREE or chars >= CHARS_PER_TREE:
                yield ids, texts
                ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each item, ranked from 1.

    A term counts in proportion to its rarity among ``documents``, and more often in a
    text with falling effect, less so in long texts. Equal scores rank by ``doc_id``. An
    item gets fewer documents if fewer share a term with it, so an item without text gets none.
    Items that repeat in id and text count once. Null and empty texts match nothing;
    documents without an id count in the statistics but can't be returned. Repeated
    documents are ranked each. Other columns are ignored.
    """
    items = items.select("item_id", "text").distinct()
    item_type = items.schema["item_id"].dataType.simpleString()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = chars // ITEM_CHARS_PER_PASS + 1
    found = []
    for n in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        best = _search_pass(documents, group.collect(), item_type, k)
        if best is not None:
            found.append(best.withColumn("group", F.lit(n)))
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("group", "item").orderBy(F.desc("score"), "doc_id")
    ranked = functools.reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
