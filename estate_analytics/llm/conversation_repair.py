"""Repair of damaged conversations by the auction algorithm for shortest paths.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Its cheapest repair is a shortest path through a lattice: a node is a
number of turns dealt with and the role of the last turn kept, an arc is an edit.

Each node has a price, at first zero. From an origin a path is extended along the arc
whose cost plus the price of its end is least, as long as the node's price equals that.
Where it is lower, the price is raised to it and the path contracts by one arc. A path
that reaches a node with a settled price is shortest, and settles its own nodes. Taking the
origins from the last turns to the first, each path stays short. At the end the prices
are exact distances, so the arcs without slack are those of all cheapest repairs, and the
alphabetically least is read off from the start.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.shared import SPACES, map_batches

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SENTENCE_ENDS = ".!?"
LONGEST_KEPT = 64

START, SYSTEM, USER, ASSISTANT = range(4)
_SOUND_ENDS = (START, ASSISTANT)
#: The turn that may be added or given a new role after each state.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_SOUND_PAIRS = {"su", "ua", "au"}
#: A turn as one character: ``s``, ``u``, ``a`` or ``-`` for another role, upper case
#: (``+``) if truncated; ``x`` if it must go.
_MUST_GO, _OTHER, _OTHER_TRUNCATED = "x-+"

FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")
SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired array<struct<role: string, text: string>>"
)


def _edits(turn: str | None, state: int) -> list[tuple[str, int, int, int]]:
    """The edits possible before ``turn`` (None: after the last one) in alphabetical
    order: letter, turns dealt with, new state, cost."""
    insert = (INSERT, 0, _NEXT[state], INSERT_COST)
    if turn is None:
        return [insert]
    found = [(DELETE, 1, state, DELETE_COST), insert]
    if turn != _MUST_GO:
        extra = TRUNCATED_COST if turn.isupper() or turn == _OTHER_TRUNCATED else 0
        role = _BY_INITIAL.get(turn.lower())
        if role == _NEXT[state] or (role == SYSTEM and state == START):
            found.append((KEEP, 1, role, extra))
        found.append((REROLE, 1, _NEXT[state], REROLE_COST + extra))
    return found


_ARCS = {(turn, state): _edits(turn, state) for turn in [*"suaSUA-+x", None] for state in range(4)}


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of several, the alphabetically least."""
    ends = 4 * len(turns)
    arcs = [
        [(letter, node + 4 * steps + to - node % 4, cost) for letter, steps, to, cost in _ARCS[turn, node % 4]]
        for k, turn in enumerate([*turns, None])
        for node in range(4 * k, 4 * k + 4)
    ]
    prices = [0] * len(arcs)
    settled = bytearray(len(arcs))
    for state in _SOUND_ENDS:
        settled[ends + state] = 1
    for origin in range(len(arcs) - 1, -1, -1):
        path = [origin]
        while not settled[path[-1]]:
            node = path[-1]
            least, onward = min((cost + prices[to], to) for _, to, cost in arcs[node])
            if prices[node] == least:
                path.append(onward)
            else:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
        for node in path:
            settled[node] = 1
    node, letters = START, []
    while node not in (ends + START, ends + ASSISTANT):
        letter, node = next((letter, to) for letter, to, cost in arcs[node] if prices[node] == cost + prices[to])
        letters.append(letter)
    return prices[START], "".join(letters)


_kept_edits = functools.lru_cache(maxsize=100_000)(cheapest_edits)


def repaired(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """``turns`` (role, text) after the edits that ``letters`` name."""
    state, rows, out = START, iter(turns), []
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter != DELETE:
            state = _BY_INITIAL[role[0]] if letter == KEEP else _NEXT[state]
            out.append((role if letter == KEEP else _ROLES[state], text))
    return out


def examined(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Figures, edits and repaired turns of one conversation, given as (turn, role, text) in order."""
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, marks, said = set(), [], []
    for _, role, text in turns:
        said.append((role, text))
        words = text.rstrip(SPACES)
        initial = role[:1] if role[:1] in _BY_INITIAL else _OTHER
        if not words:
            faults["blank"] += 1
            initial = _MUST_GO
        elif (role, text) in seen:
            faults["duplicate"] += 1
            initial = _MUST_GO
        elif words[-1] not in SENTENCE_ENDS:
            faults["truncated"] += 1
            initial = _OTHER_TRUNCATED if initial == _OTHER else initial.upper()
        seen.add((role, text))
        marks.append(initial)
    illegal = sum(a[0][:1] + b[0][:1] not in _SOUND_PAIRS for a, b in zip(said, said[1:]))
    cost, letters = (_kept_edits if len(marks) <= LONGEST_KEPT else cheapest_edits)("".join(marks))
    return gaps, *faults.values(), illegal, cost, letters, repaired(said, letters)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``gaps`` are missing turn numbers. A turn counts as ``blank``, else as a ``duplicate`` of an
    earlier one, else as ``truncated`` if it doesn't end a sentence. ``illegal`` are neighbours
    whose roles can't follow each other. ``audit`` names the edits in order: keep, re-role,
    delete, insert. Blank turns and duplicates must be deleted.

    Turns are taken by number, those without one first, then by role and text. Null roles and texts count
    as empty. Conversations of ``conversations`` (``conv_id``) without any turn get zeros
    and no edits. Rows without a ``conv_id`` are one conversation. Other columns are ignored.
    A conversation is repaired as a whole, so its text has to fit in a task, as in any row that holds it.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def apply(rows: dict) -> dict:
        found = [examined([(t["turn"], t["role"], t["text"]) for t in said]) for said in rows["turns"]]
        columns = dict(zip(FIGURES, zip(*found, strict=True), strict=True))
        columns["repaired"] = [[{"role": r, "text": t} for r, t in turns] for turns in columns["repaired"]]
        return {"conv_id": rows["conv_id"], **columns}

    return map_batches(grouped, apply, SCHEMA, rows=500)
