"""Chat records of any known layout as turns, and turns as training text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records with these field paths become turns.

    ``turns`` gives the turns of one record. With ``by_row`` a record is one turn (role,
    text), and the rows of a conversation are put together in the order of ``turn``.
    """

    paths: tuple[str, ...]
    turns: Callable[[], Column]
    by_row: bool = False
    #: Columns that a record may leave null.
    optional: tuple[str, ...] = ()

    def filled(self) -> Column:
        """Whether a record has what this layout needs."""
        needed = {path.partition("[")[0] for path in self.paths}.difference(self.optional)
        return reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in sorted(needed)))


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.alias("text"))


def _listed(column: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(column, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


def _instruction() -> Column:
    asked = F.when(F.coalesce(F.col("input"), F.lit("")) == "", F.col("instruction")).otherwise(F.concat_ws("\n\n", "instruction", "input"))
    return F.array(_turn("user", asked), _turn("assistant", F.col("output")))


LAYOUTS = (
    Layout(("role", "text", "turn"), lambda: F.array(F.struct("role", "text")), by_row=True),
    Layout(("messages[].content", "messages[].role"), _listed("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), _listed("conversations", "from", "value")),
    Layout(("completion", "prompt"), lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("completion")))),
    Layout(("input", "instruction", "output"), _instruction, optional=("input",)),
)
#: Names that some layouts use for the usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: T.DataType, path: str = "") -> Iterator[str]:
    """The path of every leaf field, ``[]`` after a list."""
    if isinstance(schema, T.StructType):
        for field in schema:
            yield from field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(schema, T.ArrayType):
        yield from field_paths(schema.elementType, f"{path}[]")
    else:
        yield path


def schema_fingerprint(paths: Iterator[str] | tuple[str, ...]) -> str:
    """Hash of the field paths that any layout uses; other fields do not count."""
    known = {p for layout in LAYOUTS for p in layout.paths}
    return hashlib.sha256("\n".join(sorted(known.intersection(paths))).encode()).hexdigest()


def to_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turns) for each record, or each conversation of a layout with a row per turn.

    The fingerprint of the schema selects the layout. A schema that has further fields is
    served by each layout that it holds whole: a record takes the first one whose fields it
    fills, and has no turns if it fills none. A schema without a whole layout is an error
    that names its fields. Null roles and texts become empty. Turns with equal numbers
    stand by role, then text, and repeated rows stay. Rows with a null key are one
    conversation. Other columns play no part unless a layout uses their names. One
    conversation is one row of the result and must fit in one task.
    """
    mappings = {schema_fingerprint(layout.paths): layout for layout in LAYOUTS}
    paths = list(field_paths(records.schema))
    layout = mappings.get(schema_fingerprint(paths))
    if layout is None:
        whole = [other for other in LAYOUTS if set(other.paths) <= set(paths)]
        if not whole:
            raise ValueError(f"no chat layout has the fields {sorted(paths)}")
        records_first = [other for other in whole if not other.by_row]
        layout = Layout((), lambda: F.coalesce(*(F.when(other.filled(), other.turns().cast(TURNS)) for other in records_first))) if records_first else whole[0]
    turns = records.select(F.col(key), layout.turns().cast(TURNS).alias("turns"), *(["turn"] if layout.by_row else []))
    if layout.by_row:
        ordered = F.sort_array(F.collect_list(F.struct("turn", F.get("turns", F.lit(0)).alias("said"))))
        turns = turns.groupBy(key).agg(F.transform(ordered, lambda t: t["said"]).alias("turns"))
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    plain = F.transform(
        F.coalesce("turns", F.array().cast(TURNS)),
        lambda t: F.struct(
            F.coalesce(F.try_element_at(names, F.coalesce(t["role"], F.lit(""))), t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )
    return turns.select(key, plain.alias("turns"))


# A turn is written as <s>role, a line break, its text, </s>. These control strings, and the
# instruction marks that other templates use, must not come from a text.
START, END = "<s>", "</s>"


def escaped(text: Column) -> Column:
    r"""``text`` without control strings: \b stands for a backslash, \l and \k for their first sign."""
    safe = F.replace(text, F.lit("\\"), F.lit("\\b"))
    safe = F.regexp_replace(safe, r"<(?=/?s>)", r"\\l")
    return F.regexp_replace(safe, r"\[(?=/?INST\])", r"\\k")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    for code, sign in (("\\l", "<"), ("\\k", "["), ("\\n", "\n"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def formatted(turns: Column, learned: str = "assistant") -> Column:
    """Training text as segments (text, loss), to be joined without anything between.

    Only the texts of ``learned`` turns are under the loss.
    """

    def segments(turn: Column) -> Column:
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit("\\n"))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == learned).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return F.flatten(F.transform(turns, segments))


def joined(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What stands under the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed(text: Column) -> Column:
    """The turns that a training text was made from."""
    parts = F.filter(F.split(text, END, -1), lambda part: part != "")

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.substr(part, F.lit(len(START) + 1), line - len(START) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(part, line + 1)).alias("text"))

    return F.transform(parts, turn)
