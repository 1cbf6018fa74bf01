"""Conversations of any layout as canonical turns and as training text.

Which fields a record fills says how it is laid out. The names of its filled
fields, nested ones as paths, are hashed to a fingerprint, and the fingerprint
selects a declarative mapping from those fields to turns: message lists, prompt
and response pairs, instruction records and tables with one row per turn.

The template writes a turn as ``### Role: text </turn>`` and a line feed.
Backslashes in roles and texts are doubled and a backslash is put before every
``###`` and ``</turn>``, so the written text reads back to the same turns.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, NAMED, CLOSE = "### ", ": ", " </turn>\n"
TURN = "struct<role:string,text:string>"

#: Layout: (fields that must be filled, fields that may be, [(role, field) or (list, role field, text field)]).
LAYOUTS = {
    "turn rows": (("role",), ("text",), [("role", "text")]),  # one turn, whose role is a field too
    "prompt": (("prompt",), ("response", "system"), [("system", "system"), ("user", "prompt"), ("assistant", "response")]),
    "completion": (("prompt", "completion"), ("system",), [("system", "system"), ("user", "prompt"), ("assistant", "completion")]),
    "instruction": (("instruction",), ("input", "output", "system"),
                    [("system", "system"), ("user", "instruction", "input"), ("assistant", "output")]),
    "messages": (("messages.role", "messages.content"), (), [("messages", "role", "content")]),
    "conversations": (("conversations.from", "conversations.value"), (), [("conversations", "from", "value")]),
}
#: Speaker names of other conventions.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields, through structs and lists of structs."""
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, prefix)
    if isinstance(schema, StructType):
        return [path for f in schema.fields for path in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def _filled(path: str) -> Column:
    """A list of messages fills all fields of its messages, so that one without any text keeps its turns."""
    if "." not in path:
        return F.col(path).isNotNull()
    return F.coalesce(F.exists(F.col(path.split(".")[0]), lambda x: x.isNotNull()), F.lit(False))


def fingerprint(docs: DataFrame) -> Column:
    """Hash of the known field paths that a record fills, in alphabetical order."""
    known = {p for must, may, _ in LAYOUTS.values() for p in (*must, *may)}
    paths = sorted(known & set(field_paths(docs.schema)))
    return F.xxhash64(F.array_join(F.array(*[F.when(_filled(p), F.lit(p)) for p in paths]), ",")) if paths else F.lit(0)


def _turns(docs: DataFrame, name: str) -> Column:
    """The turns of a record in one layout, as far as its fields exist in ``docs``."""
    def text(field: str) -> Column:
        return F.col(field).cast("string") if field in docs.columns else F.lit(None).cast("string")

    if name == "turn rows":
        return F.array(F.struct(text("role").alias("role"), F.coalesce(text("text"), F.lit("")).alias("text")))
    parts = []
    for role, *fields in LAYOUTS[name][2]:
        if role in ("messages", "conversations"):
            return F.transform(F.filter(F.col(role), lambda m: m.isNotNull()), lambda m: F.struct(
                F.coalesce(m[fields[0]], F.lit("")).alias("role"), F.coalesce(m[fields[1]], F.lit("")).alias("text")))
        said = F.concat_ws("\n", *[text(f) for f in fields])
        parts.append(F.when(F.coalesce(*[text(f) for f in fields]).isNotNull(), F.struct(F.lit(role).alias("role"), said.alias("text"))))
    return F.filter(F.array(*parts), lambda turn: turn.isNotNull())


def _every_field(docs: DataFrame, have: set[str]) -> Column:
    """A turn for each known field that a record fills, with the role that the field has in its layout; lists of messages come last."""
    roles = {field: role for _, _, parts in LAYOUTS.values() for role, *fields in parts for field in fields if role == "system"}
    roles |= {field: role for _, _, parts in LAYOUTS.values() for role, *fields in parts for field in fields if role in ("user", "assistant")}
    turns = [F.array(F.struct(F.lit(role).alias("role"), F.col(field).cast("string").alias("text"))) for field, role in roles.items() if field in have]
    filled = [_filled(field) for field in roles if field in have]
    for name in ("turn rows", "messages", "conversations"):
        if set(LAYOUTS[name][0]) <= have:
            turns.append(_turns(docs, name))
            filled.append(F.greatest(*[_filled(p) for p in (*LAYOUTS[name][0], *LAYOUTS[name][1]) if p in have], F.lit(False)))
    none = F.array().cast(f"array<{TURN}>")
    return F.concat(none, *[F.when(f, F.transform(t, lambda x: F.struct(F.coalesce(x["role"], F.lit("")).alias("role"), x["text"].alias("text"))))
                            .otherwise(none) for f, t in zip(filled, turns, strict=True)])


def to_turns(docs: DataFrame) -> Column:
    """array<struct<role, text>> of each record.

    A record without a role in a table of turn rows counts as a turn of an unnamed role.
    One that fills known fields of several layouts gives a turn for each of them, so no text is lost;
    one that fills no known field has no turns.
    """
    have = set(field_paths(docs.schema))
    mark, turns = fingerprint(docs), _every_field(docs, have)
    for name, (must, may, _) in LAYOUTS.items():
        if not set(must) <= have:
            continue
        optional = [p for p in may if p in have]
        prints = [F.xxhash64(F.lit(",".join(sorted((*must, *some))))) for n in range(len(optional) + 1) for some in combinations(optional, n)]
        turns = F.when(mark.isin(*prints), _turns(docs, name)).otherwise(turns)
    if {"role", "text"} <= have:
        unnamed = mark.isin(F.xxhash64(F.lit("text")), F.xxhash64(F.lit("")))
        turns = F.when(unnamed, F.array(F.struct(F.lit("").alias("role"), F.coalesce("text", F.lit("")).alias("text")))).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(turns, lambda t: F.struct(F.coalesce(names[t["role"]], t["role"]).alias("role"), t["text"].alias("text")))


def escape(text: Column) -> Column:
    """``text`` without any control string of the template; ``unescape`` restores it."""
    return F.replace(F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("###"), F.lit("\\h")),
                               F.lit("</turn>"), F.lit("\\t")), F.lit(": "), F.lit("\\c "))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    pieces = F.transform(F.split(text, r"\\\\"), lambda piece: F.replace(F.replace(F.replace(
        piece, F.lit("\\h"), F.lit("###")), F.lit("\\t"), F.lit("</turn>")), F.lit("\\c "), F.lit(": ")))
    return F.array_join(pieces, "\\")


def format_turns(turns: Column) -> Column:
    """Turns as one training text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), escape(t["role"]), F.lit(NAMED), escape(t["text"]), F.lit(CLOSE))), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, with ``loss`` set on those whose text is trained on (the assistant's)."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        role = unescape(F.substring_index(F.substring(piece, len(OPEN) + 1, 1 << 30), NAMED, 1))
        said = F.substring(piece, F.instr(piece, NAMED) + len(NAMED), F.lit(1 << 30))
        return F.struct(role.alias("role"), unescape(said).alias("text"), (role == "assistant").alias("loss"))

    return F.transform(pieces, turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, formatted) from a table with the columns conv_id and turn and one or more turns per row.

    Rows are put in order of ``turn``, null first; equal turn numbers follow
    role and text. Null texts and roles count as empty; repeated rows are
    repeated turns; rows without a conv_id form one conversation.
    """
    said = rows.select("conv_id", "turn", to_turns(rows).alias("turns"))
    gathered = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(1 << 62))).alias("turn"), F.coalesce("turns", F.array().cast(f"array<{TURN}>")).alias("turns")))).alias("rows"))
    return gathered.select("conv_id", format_turns(F.flatten(F.col("rows.turns"))).alias("formatted"))


def format_report(rows: DataFrame) -> DataFrame:
    """Sizes and digests of each formatted conversation, read back from the formatted text.

    n_turns; turns_sha256 of role, line feed, text, line feed per turn;
    loss_chars and loss_sha256 of the text under the loss mask; formatted_chars.
    """
    read = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
