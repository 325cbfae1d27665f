"""Toxicity scores from a learned lexicon, found even when misspelled.

The lexicon comes from labelled texts: words, and the stems of word families, that are
far commoner in toxic than in other texts. It is held as a trie. Levenshtein automata
walk that trie together with each word of a text, so a term with a letter changed,
added or left out is found without comparing the word with every term. The words
around a hit then tell abuse from quotation, and a logistic model turns the counts
into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.shared import map_batches

EDGES = ".,;:!?\"'()[]{}<>*&#%$|“”„«»‘’-–—…"
OPEN_QUOTES, CLOSE_QUOTES = "\"“„«‘", "\"”“»’"
#: Words to either side of a hit in which quotation marks count.
WINDOW = 8
#: Terms shorter than this must match exactly.
FUZZY_LENGTH = 5
STEM_LENGTHS = (4, 5, 6, 7)
WORDS_KEPT = 400_000


@dataclass(frozen=True)
class Lexicon:
    """Weights of whole terms and of stems, which stand for every word they begin."""

    terms: dict[str, float]
    stems: dict[str, float]


class TermMatcher:
    """Weights of words under a lexicon, by a deterministic automaton built as it is used.

    A state is a set of (trie node, edits so far) pairs: the Levenshtein automaton of
    every term at once, restricted to paths in the trie.
    """

    def __init__(self, lexicon: Lexicon, edits: int = 1):
        self.edits = edits
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[float, bool]] = {}
        self.stem_ends: dict[int, float] = {}
        for term, weight in lexicon.terms.items():
            self.ends[self._node(term)] = (weight, len(term) >= FUZZY_LENGTH)
        for stem, weight in lexicon.stems.items():
            self.stem_ends[self._node(stem)] = weight
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})
        self.known: dict[str, tuple[float, bool]] = {}

    def _node(self, term: str) -> int:
        node = 0
        for ch in term:
            if ch not in self.children[node]:
                self.children[node][ch] = len(self.children)
                self.children.append({})
            node = self.children[node][ch]
        return node

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """With the nodes reached by leaving out letters of a term."""
        todo = list(state)
        while todo:
            node, used = todo.pop()
            if used < self.edits:
                for child in self.children[node].values():
                    if (child, used + 1) not in state:
                        state.add((child, used + 1))
                        todo.append((child, used + 1))
        return frozenset(state)

    def _move(self, state: frozenset, ch: str) -> frozenset:
        onward = set()
        for node, used in state:
            if ch in self.children[node]:
                onward.add((self.children[node][ch], used))
            if used < self.edits:
                onward.add((node, used + 1))
                onward.update((child, used + 1) for child in self.children[node].values())
        return self._closed(onward)

    def weight(self, word: str) -> tuple[float, bool]:
        """The weight of the best matching entry (0: none), and whether it is exact."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
            found = self.known[word] = self._match(word.strip(EDGES).lower())
        return found

    def _match(self, word: str) -> tuple[float, bool]:
        exact = near = 0.0
        state = self.start
        for ch in word:
            key = (state, ch)
            if key not in self.moves:
                if len(self.moves) > WORDS_KEPT:
                    self.moves.clear()
                self.moves[key] = self._move(state, ch)
            state = self.moves[key]
            if not state:
                break
            if self.stem_ends:
                exact = max([exact, *(self.stem_ends[n] for n, used in state if not used and n in self.stem_ends)])
        for node, used in state:
            if node in self.ends:
                weight, fuzzy = self.ends[node]
                if not used:
                    exact = max(exact, weight)
                elif fuzzy:
                    near = max(near, weight)
        return (exact, True) if exact else (near, False)


def _quoted(words: list[str], at: int) -> bool:
    """Whether word ``at`` stands between quotation marks within the window."""
    opened = any(w[0] in OPEN_QUOTES for w in words[max(0, at - WINDOW) : at + 1])
    return opened and any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSE_QUOTES) for w in words[at : at + WINDOW + 1])


def features(text: str | None, matcher: TermMatcher) -> list[float]:
    """Summed weights of exact, misspelled and quoted hits, and exact hits by length."""
    words = (text or "").split()
    exact = near = quoted = 0.0
    weigh = matcher.weight
    hits = [(at, found) for at, found in enumerate(map(weigh, words)) if found[0]]
    for at, (weight, is_exact) in hits:
        if _quoted(words, at):
            quoted += weight
        elif is_exact:
            exact += weight
        else:
            near += weight
    return [math.log1p(exact), math.log1p(near), math.log1p(quoted), 100 * exact / (len(words) + 50)]


def learn_lexicon(texts: list[str], toxic: list[int], least: int = 4, lift: float = 12.0, most: int = 400) -> Lexicon:
    """Entries in at least ``least`` toxic texts, ``lift`` times commoner there; ``most`` of either kind."""
    counts = {0: Counter(), 1: Counter()}
    stems = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        words = {w.strip(EDGES).lower() for w in text.split()}
        counts[label].update(words)
        stems[label].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) > n})
    n_toxic, n_other = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))

    def chosen(seen: dict[int, Counter], least: int) -> dict[str, float]:
        weights = {}
        for entry, n in seen[1].items():
            ratio = (n / n_toxic) / ((seen[0][entry] + 0.5) / n_other)
            if n >= least and ratio >= lift and entry:
                weights[entry] = math.log(ratio)
        return dict(sorted(weights.items(), key=lambda x: (-seen[1][x[0]], x[0]))[:most])

    families = chosen(stems, 2 * least)
    shortest = {s: w for s, w in families.items() if not any(s[:n] in families for n in STEM_LENGTHS if n < len(s))}
    return Lexicon(chosen(counts, least), shortest)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method with a ridge."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ beta)
    return beta


def training_sample(documents: DataFrame, labels: DataFrame, learn_from: Column, rows: int, chars: int) -> list:
    """``text, toxic`` of at most ``rows`` labelled documents, those with the least hash of
    ``doc_id``, and at most ``chars`` characters of each. A document labelled more than once
    is toxic if any label says so."""
    chosen = (
        labels.where(learn_from & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", F.substring("text", 1, chars).alias("text")).where(F.col("text").isNotNull())
    found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    return found.orderBy("doc_id").select("text", "toxic").collect()


def score_toxicity(
    documents: DataFrame, labels: DataFrame, learn_from: Column, training_rows: int = 8_000, training_chars: int = 50_000
) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``; higher means likelier toxic.

    The lexicon and the model are learned from at most ``training_rows`` labelled documents
    for which ``learn_from``, a condition on ``doc_id``, holds, reading up to
    ``training_chars`` characters of each. That sample is all that ever reaches the driver. Scores read the whole text and nothing else. Null and empty texts
    get the score of a text without hits; without labelled rows every score is 0. Repeated
    rows stay repeated; other columns are ignored.
    """
    sample = training_sample(documents, labels, learn_from, training_rows, training_chars)
    toxic = [int(row["toxic"] > 0) for row in sample]
    if sum(toxic):
        # One half names the terms, the other weighs them, so chance terms earn no trust.
        texts = [row["text"] for row in sample]
        trial = TermMatcher(learn_lexicon(texts[::2], toxic[::2]))
        beta = fit_logistic(np.array([features(t, trial) for t in texts[1::2] or texts]), np.array(toxic[1::2] or toxic))
        lexicon = learn_lexicon(texts, toxic)
    else:
        lexicon, beta = Lexicon({}, {}), np.array([0.0] * 4 + [-math.inf])
    sent = documents.sparkSession.sparkContext.broadcast((lexicon, beta))
    matchers: list[TermMatcher] = []

    def apply(rows: dict) -> dict:
        lexicon, beta = sent.value
        if not matchers:
            matchers.append(TermMatcher(lexicon))
        x = np.array([features(text, matchers[0]) for text in rows["text"]])
        return {"doc_id": rows["doc_id"], "score": 1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -700, 700)))}

    return map_batches(documents.select("doc_id", "text"), apply, "doc_id bigint, score double")
