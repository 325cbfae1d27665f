"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a sample of a language;
the language whose sample explains it with the fewest phrases wins. Cross-parsing
estimates the cross-entropy between two texts (Ziv and Merhav, "A measure of relative
entropy between individual sequences", 1993). A suffix automaton of each sample finds
the longest phrases in one walk over the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
WORDS_KEPT = 400_000
TASK_GROUPS = 64


class SuffixAutomaton:
    """The minimal automaton of all substrings of a text."""

    def __init__(self, text: str):
        self.steps: list[dict[str, int]] = [{}]
        length, link, last = [0], [-1], 0
        for ch in text:
            now = len(self.steps)
            self.steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            state = last
            while state >= 0 and ch not in self.steps[state]:
                self.steps[state][ch] = now
                state = link[state]
            if state >= 0:
                onward = self.steps[state][ch]
                if length[onward] == length[state] + 1:
                    link[now] = onward
                else:
                    copy = len(self.steps)
                    self.steps.append(self.steps[onward].copy())
                    length.append(length[state] + 1)
                    link.append(link[onward])
                    link[onward] = link[now] = copy
                    while state >= 0 and self.steps[state].get(ch) == onward:
                        self.steps[state][ch] = copy
                        state = link[state]
            last = now

    def phrases(self, text: str) -> int:
        """How many longest matches it takes to spell ``text``; a character that the
        sample lacks is a phrase by itself."""
        steps, count, state = self.steps, 0, None
        for ch in text:
            onward = None if state is None else steps[state].get(ch)
            if onward is None:
                count += 1
                onward = steps[0].get(ch)
            state = onward
        return count


def words(text: str) -> list[str]:
    found = LETTERS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # Fractions, raised digits and the like pass for letters in the pattern.
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


class PhraseModel:
    """One automaton per language; words are parsed with their ends marked by spaces."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.automata = [SuffixAutomaton(samples[k]) for k in self.languages]
        self.known: dict[str, tuple[int, ...]] = {}

    def classify(self, text: str | None) -> tuple[str, float]:
        """The best language and how many fewer phrases it takes than the next, as a share."""
        found = words(text or "")
        if not found or not self.languages:
            return UNKNOWN, 0.0
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        known, costs = self.known, []
        for word in found:
            cost = known.get(word)
            if cost is None:
                cost = known[word] = tuple(a.phrases(f" {word} ") for a in self.automata)
            costs.append(cost)
        totals = [sum(column) for column in zip(*costs, strict=True)]
        best, *others = sorted(totals)
        return self.languages[totals.index(best)], 1 - best / others[0] if others else 1.0


def language_samples(labelled: DataFrame, rows: int = 200, excerpt: int = 150) -> dict[str, str]:
    """A bounded sample of each language in ``labelled`` (``text, lang``).

    At most ``rows`` distinct texts for each language, those with the least hash, and about
    ``excerpt`` characters from each, so that every one of them counts. If a language has
    fewer texts, each gives more, up to 2,000 characters. An excerpt starts at a place that
    the text's hash chooses, since many texts can begin alike. Each task forwards at most
    ``rows`` hashes for each language to one of :data:`TASK_GROUPS` groups, and each group
    as many to the last step, so a common language gathers nowhere.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known.select("lang", "text", F.xxhash64("text").alias("hash"))
    least = known.select("lang", "hash").distinct().withColumn("group", F.spark_partition_id() % TASK_GROUPS)
    for groups in (["lang", "group"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy("hash"))
        least = least.withColumn("place", place).where(F.col("place") <= rows)
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.length("text") - 1999, F.lit(1))).cast("int")
    chosen = (
        known.join(F.broadcast(least), ["lang", "hash"])
        .withColumn("start", start)
        .select("lang", "place", "start", F.substring("text", F.col("start") + 1, F.lit(2000)).alias("text"))
        .dropDuplicates(["lang", "place"])
    )
    parts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place").collect():
        found = words(row["text"])
        # The first word of an excerpt from within a text may be cut.
        parts.setdefault(row["lang"], []).append(" ".join(row["start"] and found[1:] or found))
    return {
        lang: f" {' '.join(t[: rows * excerpt // len(texts)] for t in texts)} "
        for lang, texts in parts.items()
        if any(texts)
    }


def add_languages(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Every row of ``documents`` with ``lang_pred`` and ``score``.

    Samples come from the rows where ``learn_from`` holds and ``lang`` is not null. The
    prediction reads the whole text and nothing else. ``score`` is 0 for a tie and nears
    1 the more phrases the next language needs. A null text, or one without a letter, is
    ``und`` with score 0, as is everything if no row has a language. Ties go to the first
    language by name. Repeated rows stay repeated; other columns stay as they are, but for
    any named like the new ones, which are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(language_samples(documents.where(learn_from)))

    @F.pandas_udf("lang_pred string, score double")
    def classified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = PhraseModel(sent.value)
        for texts in batches:
            yield pd.DataFrame(map(model.classify, texts), columns=["lang_pred", "score"])

    found = documents.withColumn("_found", classified("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
