"""Format conversations of different layouts for training, with a loss mask.

A row's fingerprint is a hash of the nested paths of the fields that it fills.
It selects a declarative mapping, a list of roles and the fields with their
texts, which turns the row into canonical turns. The turns are written with a
template that marks each turn; control strings inside a text are escaped, so
the turns can be read back exactly. The loss mask covers assistants' texts.

Everything is a built-in function. A conversation is one training example and
so one row; grouping turns into conversations is the only shuffle.

Null texts count as empty and null roles as the empty role. A row whose
fingerprint no mapping knows keeps a null conversation, for the caller to report.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
# "<|" inside a text gets a backslash in between; one more if it has some.
CONTROL, ESCAPED = r"<(\\*)\|", r"<(\\*)\\\|"
TRAINED_ROLE = "assistant"


class Layout(NamedTuple):
    """Fields that a record fills, and the turns that they make.

    ``turns`` pairs a role with a text field; or, for a list of messages, the
    names of its role and text fields stand in ``messages`` after the list's.
    """

    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    aliases: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            name, role, text = self.messages
            return sorted([f"{name}[].{role}", f"{name}[].{text}"])
        return sorted(field for _, field in self.turns)


LAYOUTS = (
    Layout((("user", "prompt"), ("assistant", "completion"))),
    Layout((("user", "prompt"), ("assistant", "response"))),
    Layout((("user", "instruction"), ("assistant", "output"))),
    Layout((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value"), aliases=(("human", "user"), ("gpt", "assistant"))),
)


def leaf_paths(field: T.StructField, prefix: str = "") -> list[str]:
    """Paths of a column's nested fields; ``[]`` stands for a list's elements."""
    kind, name = field.dataType, prefix + field.name
    if isinstance(kind, T.ArrayType):
        kind, name = kind.elementType, name + "[]"
    if isinstance(kind, T.StructType):
        return [path for inner in kind.fields for path in leaf_paths(inner, name + ".")]
    return [name]


def fingerprint(records: DataFrame, ignore: tuple[str, ...] = ()) -> Column:
    """Hash of the sorted paths under the columns that a row fills."""
    filled = [F.when(F.col(f.name).isNotNull(), F.array(*map(F.lit, leaf_paths(f))))
              for f in records.schema.fields if f.name not in ignore]
    return F.xxhash64(F.array_join(F.array_sort(F.flatten(F.array_compact(F.array(*filled)))), "\n"))


def turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(records: DataFrame, key: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turn records of any known layout into (key, turns)."""
    names, turns = set(records.columns), F.lit(None)
    for layout in layouts:
        needed = {layout.messages[0]} if layout.messages else {field for _, field in layout.turns}
        if not needed <= names:
            continue
        if layout.messages:
            made = messages_turns(layout)
        else:
            made = F.array(*[turn(F.lit(role), F.col(field)) for role, field in layout.turns])
        known = F.xxhash64(F.lit("\n".join(layout.paths())))
        turns = F.when(F.col("_fingerprint") == known, made).otherwise(turns)
    return records.withColumn("_fingerprint", fingerprint(records, (key,))).select(key, turns.alias("turns"))


def messages_turns(layout: Layout) -> Column:
    name, role_field, text_field = layout.messages
    aliases = F.create_map(*[F.lit(x) for pair in layout.aliases for x in pair]) if layout.aliases else None

    def convert(message: Column) -> Column:
        role = message[role_field]
        return turn(role if aliases is None else F.coalesce(F.try_element_at(aliases, role), role),
                    message[text_field])
    return F.transform(name, convert)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"<$1|")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``formatted`` and its run-length ``loss_mask`` to (..., turns).

    The mask lists consecutive stretches of the formatted text, each with its
    length in code points and whether the loss counts there.
    """
    def stretches(t: Column) -> Column:
        head = F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("trained")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")),
                       F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("trained")))
    parts = conversations.withColumn("_parts", F.flatten(F.transform("turns", stretches)))
    return parts.withColumns({
        "formatted": F.array_join(F.transform("_parts", lambda p: p["text"]), ""),
        "loss_mask": F.transform("_parts", lambda p: F.struct(
            F.char_length(p["text"]).alias("length"), p["trained"].alias("trained"))),
    }).drop("_parts", "turns")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before."""
    def read(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        begin = F.char_length(role) + 2
        text = F.substr(part, begin, F.char_length(part) - begin - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))
    marks = F.split(formatted, START.replace("|", r"\|"), -1)
    return F.transform(F.slice(marks, 2, F.greatest(F.size(marks) - 1, F.lit(0))), read)


def read_trained(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    first = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def add(state: Column, stretch: Column) -> Column:
        text = unescape(F.substr(formatted, state["at"], stretch["length"]))
        return F.struct((state["at"] + stretch["length"]).alias("at"),
                        F.when(stretch["trained"], F.array_append(state["texts"], text))
                        .otherwise(state["texts"]).alias("texts"))
    return F.aggregate(loss_mask, first, add, lambda s: s["texts"])


def gather_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Group rows (key, turn, role, text) into records with ``messages``.

    Turns come in the order of ``turn``; equal ones by role, then text.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy(key).agg(F.transform(ordered, lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("content"))).alias("messages"))


def format_records(records: DataFrame, key: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format records of mixed layouts: (key, formatted, loss_mask)."""
    return format_turns(canonical_turns(records, key, layouts))


def summarize_formatted(formatted: DataFrame, key: str) -> DataFrame:
    """Digest what can be read back from formatted conversations, one row each."""
    read = formatted.select(key, "formatted", read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(read_trained(F.col("formatted"), F.col("loss_mask")), "").alias("trained"))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(key, F.size("turns").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
