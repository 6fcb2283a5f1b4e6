"""Chat records of different layouts brought into canonical turns and formatted for training.

A record is a VARIANT.  The known field paths under which it holds a value are hashed
into a fingerprint, which selects a declarative mapping to turns of (role, text): the
first layout that finds all its paths.  Any other fields make no difference.  The
template marks turns with control strings and escapes those inside roles and
texts, so the turns can be read back from the formatted text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


@dataclass(frozen=True)
class Layout:
    """Field paths that a layout needs, and SQL that makes turns of ``record``."""
    name: str
    paths: tuple[str, ...]
    turns: str


def _text(value: str, path: str = "$") -> str:
    """A text, or the texts of a list of parts together."""
    parts = f"try_variant_get({value}, '{path}', 'array<struct<text: string>>')"
    return f"coalesce(array_join({parts}.text, ''), try_variant_get({value}, '{path}', 'string'))"


def _listed(items: str, role: str, text: str, roles: str = "t.{role}") -> str:
    kind = f"array<struct<`{role}`: string, `{text}`: variant>>"
    return (f"transform(try_variant_get(record, '$.{items}', '{kind}'), "
            f"t -> struct({roles.format(role=f'`{role}`')} as role, {_text(f't.`{text}`')} as text))")


def _answered(question: str, answer: str) -> str:
    return f"array(struct('user' as role, {question} as text), struct('assistant' as role, {_text('record', f'$.{answer}')} as text))"


LAYOUTS = [
    Layout("turns", ("$.turns",), _listed("turns", "role", "text")),
    Layout("messages", ("$.messages",), _listed("messages", "role", "content")),
    Layout("conversations", ("$.conversations",), _listed(
        "conversations", "from", "value", "case t.{role} when 'human' then 'user' when 'gpt' then 'assistant' else t.{role} end")),
    Layout("prompt messages", ("$.prompt[0].role", "$.completion[0].role"),
           f"concat({_listed('prompt', 'role', 'content')}, {_listed('completion', 'role', 'content')})"),
    Layout("prompt", ("$.prompt", "$.completion"), _answered(_text("record", "$.prompt"), "completion")),
    Layout("question", ("$.prompt", "$.response"), _answered(_text("record", "$.prompt"), "response")),
    Layout("instruction", ("$.instruction", "$.output"), _answered(
        f"concat_ws('\\n', {_text('record', '$.instruction')}, nullif({_text('record', '$.input')}, ''))", "output")),
]
PATHS = sorted({p for layout in LAYOUTS for p in layout.paths})


def _hash(paths) -> int:
    value = xxh64_intdigest("\n".join(paths), 42)
    return value - (1 << 64) if value >> 63 else value


def _prints() -> dict[str, list[int]]:
    """For each layout, the fingerprints that select it."""
    found: dict[str, list[int]] = {layout.name: [] for layout in LAYOUTS}
    for paths in chain.from_iterable(combinations(PATHS, n) for n in range(len(PATHS) + 1)):
        fitting = next((layout.name for layout in LAYOUTS if set(layout.paths) <= set(paths)), None)
        if fitting:
            found[fitting].append(_hash(paths))
    return found


def fingerprint(record: Column) -> Column:
    """Hash of the known field paths under which a record holds a value; a JSON null is none."""
    values = [F.try_variant_get(record, p, "variant") for p in PATHS]
    there = [F.when(v.isNotNull() & ~F.is_variant_null(v), F.lit(p)) for p, v in zip(PATHS, values)]
    return F.xxhash64(F.concat_ws("\n", *there))


def escape(text: Column) -> Column:
    """The text without control strings, reversibly; a null counts as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_chats(records: DataFrame) -> DataFrame:
    """records (with a VARIANT column ``record``) with layout, segments and formatted; columns of these names are replaced.

    segments is an array of (text, loss); joined they are the formatted text, and
    loss marks what a model is trained to write: the assistant's texts.  A record
    of no known layout gets nulls, one without turns an empty text.
    """
    rows = records.withColumn("layout", fingerprint(F.col("record")))
    turns, name, prints = F.lit(None), F.lit(None), _prints()
    for layout in LAYOUTS:
        chosen = F.col("layout").isin(prints[layout.name])
        turns, name = F.when(chosen, F.expr(layout.turns)).otherwise(turns), F.when(chosen, layout.name).otherwise(name)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), F.coalesce(loss, F.lit(False)).alias("loss"))

    segments = F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)))))
    return rows.withColumns({"segments": segments, "layout": name}).withColumn(
        "formatted", F.array_join(F.col("segments")["text"], ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>|<\|end\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"), unescape(F.substring_index(part, TEXT, -1)).alias("text")))


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, record) from one row for each turn (conv_id, turn, role, text), in the order of turn, role and text."""
    turns = F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.to_variant_object(F.struct("turns")).alias("record"))
