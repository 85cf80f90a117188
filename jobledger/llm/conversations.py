"""Repairing the structure of chat conversations with the fewest and cheapest edits.

A sound conversation has an optional system turn, then user and assistant
turns in pairs, or nothing at all. Turns can be kept, deleted, given another
role, or inserted; each has a cost (see :data:`COSTS`).

What the rest of a conversation costs depends only on which role may come next.
These cost vectors are computed from the end, but kept only at checkpoints,
about as many turns apart as there are checkpoints. Walking forward, each
stretch between two checkpoints computes its own vectors again and takes, among
the cheapest edits, the first in ASCII order. The stretches of a long
conversation are handled by different tasks: for each state in which a stretch
may begin, its task tells the edits and the state in which it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.ordering import number_in_order
from jobledger.session import stored

COSTS = {"keep": 0, "rerole": 3, "delete": 4, "insert": 3, "truncated": 3}
#: Checkpoints are at least so many turns apart.
SPACING = 1024
#: What was last said: nothing, system, user, assistant. A conversation may end after nothing or an assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEVER = 1 << 60
#: Role initials and faults as numbers: a turn's code is 3 * role + fault.
ROLES, SOUND, TRUNCATED, REMOVED = "sua?", 0, 1, 2
LAST = 3 * len(ROLES)


def _next(state: int) -> tuple[str, int]:
    """The role that follows a state, and the state after it."""
    return ("a", ASSISTANT) if state == USER else ("u", USER)


@lru_cache(None)
def _choices(code: int, state: int) -> tuple[tuple[str, int, int], ...]:
    """What can be done with a turn: the edit with the resulting role, its cost and the next state, in ASCII order."""
    if code == LAST:
        return (("", 0, state),) if state in (START, ASSISTANT) else ()
    initial, fault = ROLES[code // 3], code % 3
    found = [("D-", COSTS["delete"], state)]
    if fault != REMOVED:
        extra = COSTS["truncated"] if fault == TRUNCATED else 0
        role, after = _next(state)
        if initial == "s" and state == START:
            found.append(("Ks", COSTS["keep"] + extra, SYSTEM))
        elif initial == role:
            found.append(("K" + role, COSTS["keep"] + extra, after))
        found.append(("R" + role, COSTS["rerole"] + extra, after))
    return tuple(found)


def _before(code: int, after: list[int]) -> list[int]:
    """Costs from each state before a turn, given those after it."""
    best = [min((cost + after[s] for _, cost, s in _choices(code, state)), default=NEVER) for state in STATES]
    insert = COSTS["insert"]
    best[USER], best[ASSISTANT] = min(best[USER], insert + best[ASSISTANT]), min(best[ASSISTANT], insert + best[USER])
    return [min(best[state], insert + best[USER]) for state in (START, SYSTEM)] + best[USER:]


def _walk(codes: list[int], after: list[int], state: int) -> tuple[list[str], int]:
    """The cheapest edits of a stretch, one text per turn with the turns inserted before it, and the last state."""
    vectors = [after]
    for code in reversed(codes):
        vectors.append(_before(code, vectors[-1]))
    edits = []
    for code in codes:
        here, after, done, turn_done = vectors.pop(), vectors[-1], "", False
        while not turn_done:
            role, inserted = _next(state)
            cheapest = [(edit, s, True) for edit, cost, s in _choices(code, state) if cost + after[s] == here[state]]
            if COSTS["insert"] + here[inserted] == here[state]:
                cheapest.append(("I" + role, inserted, False))
            edit, state, turn_done = min(cheapest)
            done += edit
        edits.append(done)
    return edits, state


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a stretch costs from each state to each state."""
    for batch in batches:
        costs = []
        for codes in batch["codes"]:
            ends = [[0 if s == end else NEVER for s in STATES] for end in STATES]
            for code in reversed(codes.tolist()):
                ends = [_before(code, after) for after in ends]
            costs.append([min(cost, NEVER) for before in ends for cost in before])
        yield batch[["conv", "stretch"]].assign(costs=costs)


def _checkpoints(stretches: pd.DataFrame) -> pd.DataFrame:
    """The costs after each stretch of one conversation."""
    rows, after = [], [0] * len(STATES)
    for row in stretches.sort_values("stretch", ascending=False).itertuples():
        rows.append((row.conv, row.stretch, after))
        after = [min(int(row.costs[len(STATES) * end + state]) + after[end] for end in STATES) for state in STATES]
    return pd.DataFrame(rows, columns=["conv", "stretch", "after"])


def _walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each stretch for every state in which it may begin."""
    for batch in batches:
        rows = []
        for conv, stretch, codes, after in batch[["conv", "stretch", "codes", "after"]].itertuples(index=False):
            after = [0] * len(STATES) if after is None else after.tolist()
            rows += [(conv, stretch, state, *_walk(codes.tolist(), after, state)) for state in (STATES if stretch else [START])]
        yield pd.DataFrame(rows, columns=["conv", "stretch", "state", "edits", "last"])


def _path(walks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each stretch of one conversation begins."""
    last = {(row.stretch, row.state): row.last for row in walks.itertuples()}
    rows, state = [], START
    for stretch in sorted(set(walks["stretch"])):
        rows.append((walks["conv"].iloc[0], stretch, state))
        state = last[stretch, state]
    return pd.DataFrame(rows, columns=["conv", "stretch", "state"])


def examined_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with its place in the conversation and its first fault: blank, duplicate or truncated.

    Turns are in the order of ``turn_col``, nulls first, equal ones by role and
    text. A duplicate has the role and text of an earlier turn; a truncated one
    doesn't end in a full stop, exclamation or question mark. Null roles and
    texts are empty, and rows without an id form one conversation, named by
    the empty ``conv``. The rows are written once.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    conv = F.coalesce(F.concat(F.lit("id "), F.col(id_col).cast("string")), F.lit(""))
    rows = turns.select(conv.alias("conv"), F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    placed = number_in_order(rows, order, [("_part", F.floor(F.col("turn") / SPACING), F.col("_part").asc_nulls_first())], partition_by=["conv"])
    placed = stored(placed.withColumn("_same", F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)), "conversation-turns")
    first = placed.groupBy("conv", "_same").agg(F.min("position").alias("_first"))
    end = F.regexp_extract("text", "([^ \\t-\\r])[ \\t-\\r]*\\z", 1)
    fault = F.when(end == "", "blank").when(F.col("position") > F.col("_first"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return stored(placed.join(first, ["conv", "_same"]).withColumn("fault", fault).drop("_same", "_first"), "conversation-turns")


def cheapest_edits(examined: DataFrame, spacing: int = SPACING) -> DataFrame:
    """(conv, position, edits) for the turns of :func:`examined_turns`, and one position more per conversation.

    ``edits`` has two letters per edit: K, R, D or I for keep, rerole, delete
    and insert, and the initial of the resulting role. Insertions come before
    the turn's own edit, those at the end with the last position.
    """
    role = F.instr(F.lit(ROLES[:-1]), F.substring("role", 1, 1)) - 1
    role = F.when((role < 0) | (F.col("role") == ""), len(ROLES) - 1).otherwise(role)
    fault = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(REMOVED)
    codes = examined.select("conv", "position", (3 * role + fault).cast("int").alias("code"))
    sizes = codes.groupBy("conv").agg(F.max("position").alias("size"))
    ends = sizes.select("conv", (F.col("size") + 1).alias("position"), F.lit(LAST).alias("code"))
    length = F.greatest(F.lit(spacing), F.ceil(F.sqrt("size")))
    cut = codes.unionByName(ends).join(sizes, "conv").withColumns({"length": length, "stretch": F.floor((F.col("position") - 1) / length)})
    stretches = cut.groupBy("conv", "stretch", "length", (F.col("size") >= F.col("length")).alias("several")).agg(
        F.array_sort(F.collect_list(F.struct("position", "code"))).alias("codes")
    )
    stretches = stored(stretches.withColumn("codes", F.col("codes.code")), "conversation-stretches")
    costs = stretches.where("several").select("conv", "stretch", "codes").mapInPandas(_measured, "conv string, stretch long, costs array<long>")
    after = costs.groupBy("conv").applyInPandas(_checkpoints, "conv string, stretch long, after array<long>")
    walks = stretches.join(after, ["conv", "stretch"], "left").select("conv", "stretch", "codes", "after")
    walks = stored(walks.mapInPandas(_walked, "conv string, stretch long, state int, edits array<string>, last int"), "conversation-edits")
    several = stretches.where("several").select("conv", "stretch")
    path = walks.drop("edits").join(several, ["conv", "stretch"], "left_semi").groupBy("conv").applyInPandas(_path, "conv string, stretch long, state int")
    alone = stretches.where("not several").select("conv", "stretch", F.lit(START).alias("state"))
    taken = walks.join(path.unionByName(alone), ["conv", "stretch", "state"]).join(stretches.select("conv", "stretch", "length"), ["conv", "stretch"])
    taken = taken.select("conv", "stretch", "length", F.posexplode("edits").alias("place", "edits"))
    return taken.select("conv", (F.col("stretch") * F.col("length") + F.col("place") + 1).alias("position"), "edits")


def repaired_turns(examined: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv, position, step, edit, role, text) for every edit in order; deleted turns have no role and text."""
    steps = edits.where("edits <> ''").withColumn("step", F.explode(F.sequence(F.lit(1), (F.length("edits") / 2).cast("int"))))
    edit = lambda k: F.substring(F.col("edits"), 2 * F.col("step") - k, F.lit(1))
    steps = steps.select("conv", "position", "step", edit(1).alias("edit"), edit(0).alias("_role"))
    new = F.when(F.col("_role") == "u", "user").when(F.col("_role") == "a", "assistant")
    own = steps.where("edit <> 'I'").join(examined.select("conv", "position", "role", "text"), ["conv", "position"])
    own = own.withColumns({"role": F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") == "R", new), "text": F.when(F.col("edit") != "D", F.col("text"))})
    return own.drop("_role").unionByName(steps.where("edit = 'I'").withColumns({"role": new, "text": F.lit("")}).drop("_role"))


def conversation_repairs(examined: DataFrame, spacing: int = SPACING) -> DataFrame:
    """One row per conversation: its faults, what the cheapest repair costs, its edits and the repaired text.

    ``gaps`` are turn numbers missing between the first and the last,
    ``illegal`` neighbouring turns whose roles can't follow each other, and
    ``repaired`` has a line ``role:text`` per turn.
    """
    follows = examined.select("conv", (F.col("position") + 1).alias("position"), F.substring("role", 1, 1).alias("_before"))
    rows = examined.join(follows, ["conv", "position"], "left")
    pair = F.concat("_before", F.substring("role", 1, 1))
    faults = rows.groupBy("conv").agg(
        F.first("id").alias("id"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    steps = repaired_turns(examined, cheapest_edits(examined, spacing)).join(examined.select("conv", "position", "fault"), ["conv", "position"], "left")
    cost = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
    price = F.element_at(F.create_map(*[F.lit(x) for e, c in cost.items() for x in (e, COSTS[c])]), F.col("edit"))
    left = F.col("edit").isin("K", "R") & (F.col("fault") == "truncated")
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    found = steps.groupBy("conv").agg(
        F.sum(price + F.when(left, COSTS["truncated"]).otherwise(0)).cast("long").alias("cost"),
        F.array_sort(F.collect_list(F.struct("position", "step", "edit", line.alias("line")))).alias("steps"),
    )
    repaired = found.select("conv", "cost", F.array_join("steps.edit", "").alias("audit"), F.array_join("steps.line", "\n").alias("repaired"))
    return faults.join(repaired, "conv").drop("conv")
