"""Chat transcripts for training: turn order, text segments and loss flags.

Everything is DataFrame functions; no Python runs on the executors. A conversation
becomes one training text, so its turns meet in one row by definition; nothing else
is ever gathered.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are learned and which may follow which.

    A turn is ``opening``, the role, ``after_role``, the text and ``closing``. The
    marks ``###`` and ``</turn>`` never occur inside a role or text: a backslash is put
    before each backslash, before a ``#`` that follows another and before the slash of
    ``</turn>`` (and before the line feed or colon in a role), which :func:`unescape`
    takes away again. ``order`` maps each state, named after the last role, to the
    roles allowed next.
    """

    opening: str = "### "
    after_role: str = ":\n"
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


DEFAULT_TEMPLATE = ChatTemplate()
_ESCAPED = r"\\|(?<=#)#|(?<=<)/(?=turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"\\$0")


def escape_role(role: Column) -> Column:
    return F.regexp_replace(role, _ESCAPED + r"|[:\n]", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """``conv_id, valid_order, n_invalid, segments, formatted``: a row per conversation.

    ``segments`` is an array of ``text, loss``; ``formatted`` is their texts joined. Each
    turn gives three segments, of which only the middle one, its text, can carry loss.
    A finite-state machine over the roles counts the turns whose role may not follow
    the one before (``n_invalid``); such turns are formatted all the same.

    Turns are ordered by ``turn``, ties by role and text, nulls first; repeated rows are
    repeated turns. A null role or text is written as empty; a null ``conv_id`` is a
    conversation of its own. Other columns are ignored.
    """
    allowed = F.create_map(
        *[F.lit(x) for state, roles in template.order.items() for role in roles for x in (f"{state}\n{role}", True)]
    )
    row = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    roles = F.transform("turns", lambda t: t["role"])
    before = F.concat(F.array(F.lit(START)), roles)
    moves = F.zip_with(roles, F.slice(before, 1, F.size("turns")), lambda now, last: F.concat(last, F.lit("\n"), now))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.opening), escape_role(turn["role"]), F.lit(template.after_role))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
        )

    invalid = F.size(F.filter(moves, lambda m: F.try_element_at(allowed, m).isNull()))
    return gathered.select(
        "conv_id", invalid.alias("n_invalid"), F.flatten(F.transform("turns", segments)).alias("segments")
    ).select(
        "conv_id",
        (F.col("n_invalid") == 0).alias("valid_order"),
        "n_invalid",
        "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
    )


def read_back(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The turns in a formatted text, as an array of ``role, text``."""
    parts = F.split(formatted, template.closing.replace("\n", r"\n"))
    turns = F.slice(parts, 1, F.size(parts) - 1)
    head = rf"(?s)^{template.opening}((?:[^\\:\n]|\\.)*+){template.after_role}"

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, head, 1)
        start = F.char_length(role) + len(template.opening) + len(template.after_role) + 1
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring(part, start, F.char_length(part))).alias("text"),
        )

    return F.transform(turns, turn)
