"""Broken conversations repaired by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  Each turn becomes one symbol, its role's initial and its
fault, and a conversation one string of symbols.  Its equal consecutive symbols
are collapsed into runs; going backwards, the least remaining cost passes a run of
any length through cached binary powers of the symbol's min-plus transition.  Then
the choices are unrolled from the front.

Turns are placed by range partitions and only their symbols are gathered, so a
conversation takes one character a turn in a task, like the audit it gets.
"""

from __future__ import annotations

from functools import cache
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.texts import map_slices
from gridledger.operators.keys import ids_for_large
from gridledger.session import materialize

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3  # costs; keeping a turn is free
ROLES = "sua"  # initials of system, user and assistant; any other role is "-"
FAULTS = ["", "blank", "duplicate", "truncated"]
_BLOCK_BITS = 12
_UNROLLED = 4096  # turns of a run whose costs are held at a time
_NEVER = 1 << 40

# What the turns so far end with: nothing, a system, a user or an assistant turn.  After each, the role to come and what it leads to.
_NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
_NAMES = {2: "user", 3: "assistant"}
_END = (0, 2 * INSERT, INSERT, 0)


def _symbol(role: str, fault: int) -> str:
    return chr(ord("A") + 4 * (ROLES + "-").index(role) + fault)


def _parts(symbol: str) -> tuple[str, int]:
    role, fault = divmod(ord(symbol) - ord("A"), 4)
    return (ROLES + "-")[role], fault


@cache
def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, its cost, state after it) for a turn, in the order of their initials."""
    role, fault = _parts(symbol)
    found = [("D", DELETE, state)]
    if fault in (0, 3):
        extra = TRUNCATED if fault else 0
        wanted, after = _NEXT[state]
        if role == wanted or (role, state) == ("s", 0):
            found.append(("K", extra, 1 if role == "s" else after))
        found.append(("R", REROLE + extra, after))
    return found


def _product(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(x + row[j] for x, row in zip(line, b)) for j in range(4)) for line in a)


@cache
def transition(symbol: str, power: int) -> tuple:
    """Least cost from each state to each by 2 ** power turns of one symbol, with insertions before them."""
    if power:
        return _product(transition(symbol, power - 1), transition(symbol, power - 1))
    inserted = [[0 if i == j else _NEVER for j in range(4)] for i in range(4)]
    turn = [[_NEVER] * 4 for _ in range(4)]
    for state in range(4):
        first = _NEXT[state][1]
        second = _NEXT[first][1]
        inserted[state][first] = min(inserted[state][first], INSERT)
        inserted[state][second] = min(inserted[state][second], 2 * INSERT)
        for _, cost, after in choices(symbol, state):
            turn[state][after] = min(turn[state][after], cost)
    return _product(inserted, turn)


def _before(symbol: str, count: int, costs: tuple) -> tuple:
    """The least remaining costs by state before ``count`` turns, from those after them."""
    for power in range(count.bit_length()):
        if count >> power & 1:
            costs = tuple(min(a + b for a, b in zip(line, costs)) for line in transition(symbol, power))
    return costs


def repair(symbols: str) -> tuple[int, str, list[dict]]:
    """Cost, audit and resulting turns: place of the turn (null: inserted) and new role (null: as it was).

    The audit holds the initials of Keep, Rerole, Delete and Insert in order; of
    the cheapest ones it is the first by ASCII.
    """
    runs = []
    for symbol, run in groupby(symbols):
        count = len(list(run))
        runs += [(symbol, _UNROLLED)] * (count // _UNROLLED) + [(symbol, count % _UNROLLED)]
    after = [_END]
    for symbol, count in reversed(runs):
        after.append(_before(symbol, count, after[-1]))
    total, state, place, audit, turns = after.pop()[0], 0, 0, [], []

    def insert() -> int:
        role = _NEXT[state][1]
        audit.append("I")
        turns.append({"place": None, "role": _NAMES[role]})
        return role

    for symbol, count in runs:
        costs = [after.pop()]
        for _ in range(count):
            costs.append(_before(symbol, 1, costs[-1]))
        while len(costs) > 1:
            left, then = costs[-1], costs[-2]
            possible = [(edit, to) for edit, cost, to in choices(symbol, state) if cost + then[to] == left[state]]
            if (not possible or possible[0][0] > "I") and INSERT + left[_NEXT[state][1]] == left[state]:
                state = insert()
                continue
            edit, state = possible[0]
            audit.append(edit)
            if edit != "D":
                turns.append({"place": place, "role": _NAMES[state] if edit == "R" else None})
            place += 1
            costs.pop()
    while _END[state]:
        state = insert()
    return total, "".join(audit), turns


def _symbols(placed: DataFrame) -> DataFrame:
    """(conv_id, start, symbols): each conversation's turns as a string, and the place of the first."""
    # a turn is named by its place, so one that a third of all turns repeat is never joined on its text
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial = F.left("role", F.lit(1))
    turns = placed.select(
        "conv_id", "place", F.when(initial.isin(*ROLES), initial).otherwise("-").alias("role"),
        F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("filled"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"))
    fault = F.when(~F.col("filled"), 1).when(F.col("new").isNull(), 2).when(~F.col("ended"), 3).otherwise(0)
    symbol = F.char(4 * F.instr(F.lit(ROLES + "-"), F.col("role")) - 4 + fault + ord("A")).alias("symbol")

    def joined(rows: DataFrame, keys: list, order: str, text: str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct(order, text)))
        return rows.groupBy(*keys).agg(F.min(order).alias("start"), F.array_join(parts[text], "").alias("symbols"))

    marked = turns.join(first, "place", "left").select("conv_id", "place", symbol)
    blocks = joined(marked, ["conv_id", F.shiftright("place", _BLOCK_BITS).alias("block")], "place", "symbol")
    return joined(blocks.drop("block"), ["conv_id"], "start", "symbols")


def _adjacent(symbols: str) -> int:
    """How many neighbours have roles that may not follow each other."""
    roles = "".join(_parts(s)[0] for s in symbols)
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair a table of turns (conv_id, turn, role, text); other columns are ignored.

    Turns are taken by turn, then role and text, nulls first; a null role or text
    counts as empty, and rows without a conv_id are one conversation.  A turn's
    first fault counts: blank; duplicate of an earlier one in role and text;
    truncated, if it does not end in ``.``, ``!`` or ``?``.

    Returns the reports (conv_id, gaps, blank, duplicate, truncated, illegal,
    cost, audit), where gaps counts missing turn numbers and illegal neighbours
    whose roles may not follow each other, and the repaired turns (conv_id, step,
    edit, role, text).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = ids_for_large(rows, [F.col(c) for c in rows.columns], "place")

    def prepare():
        def work(batch):
            found = [repair(s) for s in batch.column("symbols").to_pylist()]
            symbols = batch.column("symbols").to_pylist()
            faults = {name: [sum(s.count(_symbol(r, n)) for r in ROLES + "-") for s in symbols] for n, name in enumerate(FAULTS) if n}
            return dict(zip(batch.schema.names, batch.columns)) | faults | {
                "illegal": list(map(_adjacent, symbols)), "cost": [f[0] for f in found], "audit": [f[1] for f in found], "turns": [f[2] for f in found]}
        return work

    kind = rows.schema["conv_id"].dataType.simpleString()
    repaired = materialize(map_slices(_symbols(placed), prepare, (
        f"conv_id {kind}, start long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "turns array<struct<place: long, role: string>>")), "repairs")

    spans = rows.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    reports = repaired.join(spans, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    steps = repaired.select("conv_id", "start", F.posexplode("turns").alias("step", "now"))
    steps = steps.select("conv_id", "step", F.col("now.role").alias("new_role"), (F.col("start") + F.col("now.place")).alias("place"))
    kept = placed.select(F.col("place").alias("old_place"), F.col("role").alias("old_role"), "text")
    added = steps.where("place is null").select("conv_id", "step", F.lit("Insert").alias("edit"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    return reports, steps.join(kept, F.col("place") == F.col("old_place")).select(
        "conv_id", "step", F.when(F.col("new_role").isNull(), "Keep").otherwise("Rerole").alias("edit"),
        F.coalesce("new_role", "old_role").alias("role"), "text").union(added)
