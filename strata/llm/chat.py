"""Chat records of any known layout as canonical turns, and as training text.

A record's layout is recognised by a fingerprint: a hash of the nested paths of the
fields that it holds.  It selects a declarative mapping, the expression that gives
the turns with their roles and texts.  So one table may mix layouts.  New layouts
need one more entry in ``LAYOUTS``.

The training text marks each turn.  Control strings inside texts are escaped
reversibly, so that no text can end its turn or start another one.  Everything
runs as Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Every nested field path, sorted; ``[]`` marks the elements of an array."""
    if isinstance(kind, StructType):
        return sorted(p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """Identifies a layout by its field paths, in whatever order they come."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _said(*turns: tuple[str, str]) -> str:
    """SQL for an array of turns, each given by its role and its text's expression."""
    return f"array({', '.join(f"struct('{role}' AS role, {text} AS text)" for role, text in turns)})"


_ASKED = "concat_ws('\\n', instruction, nullif(input, ''))"
#: (field paths, SQL for the turns of a record).  A layout with one row per turn has ``role`` and ``text``.
LAYOUTS = (
    (["conv_id", "turn", "role", "text"], None),
    (["conv_id", "messages[].role", "messages[].content"], "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    (
        ["conv_id", "conversations[].from", "conversations[].value"],
        "transform(conversations, m -> struct(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END AS role, m.value AS text))",
    ),
    (["conv_id", "prompt", "response"], _said(("user", "prompt"), ("assistant", "response"))),
    (["conv_id", "prompt", "completion"], _said(("user", "prompt"), ("assistant", "completion"))),
    (["conv_id", "instruction", "output"], _said(("user", "instruction"), ("assistant", "output"))),
    (["conv_id", "instruction", "input", "output"], _said(("user", _ASKED), ("assistant", "output"))),
)


def _top(path: str) -> str:
    """The top-level field of a path."""
    return path.split(".")[0].removesuffix("[]")


def _best_layout(held: Sequence[str], usable: list[int]) -> int:
    """The layout with the most of the fields that a record holds, then the fewest others, then the first."""
    fields = {i: {_top(p) for p in LAYOUTS[i][0]} for i in usable}
    return max(usable, key=lambda i: (len(fields[i] & set(held)), -len(fields[i] - set(held)), -i))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every turn, from records of any known layouts.

    Fields are matched by their paths; those that no layout needs are ignored, and
    a table without all fields of any layout raises ValueError.  In a table that
    has the fields of several, each record is read by the layout whose fields it
    holds.  A null list of messages gives no turns; other null texts give turns
    with a null text.  Repeated records give their turns again.
    """
    paths = set(field_paths(records.schema))
    usable = [i for i, (needed, _) in enumerate(LAYOUTS) if paths >= set(needed)]
    if not usable:
        raise ValueError(f"no mapping for records with the fields {', '.join(sorted(paths))}")
    tops = sorted({_top(p) for i in usable for p in LAYOUTS[i][0]})
    records = records.select(*(F.col(f"`{c}`") for c in tops))
    widest = _best_layout(tops, usable)
    if {_top(p) for p in LAYOUTS[widest][0]} == set(tops):  # the others are parts of it
        return _turns(records, widest)

    # Every set of fields that a record may hold has a fingerprint, and that a layout: a few rows.
    optional = [c for c in tops if c != "conv_id"]
    own_paths = {c: [p for p in field_paths(records.schema) if _top(p) == c] for c in tops}
    sets = [held for n in range(len(optional) + 1) for held in combinations(optional, n)]
    known = [(fingerprint([p for c in held for p in own_paths[c]]), _best_layout(held, usable)) for held in sets]
    table = records.sparkSession.createDataFrame(known, "fingerprint string, layout int")
    held_paths = F.concat_ws("\n", *(F.when(F.col(f"`{c}`").isNotNull(), "\n".join(own_paths[c])) for c in optional))
    matched = records.withColumn("fingerprint", F.sha2(held_paths, 256)).join(F.broadcast(table), "fingerprint")
    return reduce(DataFrame.union, (_turns(matched.where(F.col("layout") == i), i) for i in usable))


def _turns(records: DataFrame, layout: int) -> DataFrame:
    turns = LAYOUTS[layout][1]
    if turns is None:
        return records.select("conv_id", "turn", "role", "text")
    return records.select("conv_id", F.posexplode(F.expr(turns)).alias("turn", "said")).select(
        "conv_id", "turn", "said.role", "said.text"
    )


def escaped(text: Column) -> Column:
    """The text with a backslash more in whatever looks like a control string's start."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_escaped(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_unescaped(role: Column) -> Column:
    return unescaped(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per conversation, with the spans that a model learns from.

    ``turns`` is what ``canonical_turns`` returns.  Returned are ``conv_id``,
    ``formatted`` and ``loss_spans`` array<struct<start, length>>, which cover
    the assistant's texts and nothing else, in characters.  Turns are in order of
    ``turn`` (null first), ties by role and text; repeated turns are kept.  A null
    role or text is empty.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"), "role", "text")))
    parts = F.transform(
        "said",
        lambda t: F.struct(
            F.concat(F.lit(START), _role_escaped(t["role"]), F.lit("\n")).alias("head"),
            escaped(t["text"]).alias("body"),
            (t["role"] == TRAINED_ROLE).alias("trained"),
        ),
    )

    def place(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["head"])
        length = F.length(part["body"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(part["trained"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    return (
        said.groupBy("conv_id").agg(ordered.alias("said")).select("conv_id", parts.alias("parts"))
        .select(
            "conv_id",
            F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
            F.aggregate("parts", nothing, place, lambda x: x["spans"]).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as array<struct<role, text>> with nothing escaped."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.transform(
        blocks,
        lambda b: F.struct(
            _role_unescaped(F.substring_index(F.substr(b, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescaped(F.substr(b, F.instr(b, "\n") + 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, with nothing escaped."""
    return F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"].cast("int") + 1, s["length"].cast("int"))))


def chat_report(records: DataFrame) -> DataFrame:
    """Per conversation: its turns and trained text as read back from the training text.

    The digests show that formatting lost nothing and that the mask covers
    exactly what the assistant said.
    """
    read = format_chats(canonical_turns(records)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
