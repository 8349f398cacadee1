"""Repair the structure of conversations with the cheapest edits.

A sound conversation is a system turn at most, then user and assistant in turn,
ending with an answer.  Every turn is kept, given another role or deleted, and
empty turns may be inserted.  The edits of a conversation are weighed by one
integer: its high digits hold their cost, its low digits the letters of the
edits (Delete, Insert, Keep, Rerole) from the left, padded with zeros at the
end.  The smallest integer over all paths through (turn, role before it)
therefore has the least cost and, among those, the first letters in ASCII order.

Turns are sorted across all tasks and coded as one character each.  The search
runs over blocks of turns, so that its integers stay short in conversations of
any length; between blocks the letters so far are replaced by their rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.operators.skew import hot_keys, salted_join

#: Turns of a block: a power of two.
BLOCK_BITS = 8
WHITE_SPACE = " \t\n\x0b\x0c\r"

LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: The last role so far: none, system, user or assistant, and for each the role to follow and where that leads.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
#: The empty turns that end a conversation from there.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: A turn's code is the place of its role's initial times four, plus the place of its first fault.
ROLES = "sua-"
FAULTS = ["none", "blank", "duplicate", "truncated"]


def _steps(code: int, state: int) -> list[tuple[int, int, int, int]]:
    """(cost, letters as digits, number of letters, state after) of every way to treat a turn after ``state``."""
    role, fault = ROLES[code // 4], FAULTS[code % 4]
    found, inserted = [], ""
    for _ in range(3):
        due, after = FOLLOWS[state]
        ways = [(DELETE, "D", state)]
        if fault in ("none", "truncated"):
            extra = TRUNCATED if fault == "truncated" else 0
            ways.append((REROLE + extra, "R", after))
            if role == due:
                ways.append((extra, "K", after))
            elif role == "s" and state == START:
                ways.append((extra, "K", SYSTEM))
        for cost, letter, then in ways:
            letters = inserted + letter
            found.append((cost + INSERT * len(inserted), _digits(letters), len(letters), then))
        inserted, state = inserted + "I", after
    return found


def _digits(letters: str) -> int:
    return int("0" + "".join(str(LETTERS[x]) for x in letters), 16)


STEPS = {f"{code:x}": [_steps(code, state) for state in range(4)] for code in range(16)}
TO_LETTERS = str.maketrans({str(n): x for x, n in LETTERS.items()})


def cheapest_edits(blocks: list[str]) -> tuple[int, list[str]]:
    """Cost and letters, block by block, of the cheapest edits of a conversation, given as codes of its turns."""
    costs, tails = [INSERT * len(ENDING[q]) for q in range(4)], [ENDING[q] for q in range(4)]
    tails = ["".join(str(LETTERS[x]) for x in t) for t in tails]
    chosen = []
    for block in reversed(blocks):
        # at most three letters a turn, and two after the last one or the rank of what follows the block
        width = 4 * (3 * len(block) + 2)
        low = (1 << width) - 1
        values = [(c << width) + (int("0" + t, 16) << (width - 4 * len(t))) for c, t in zip(costs, tails)]
        for code in reversed(block):
            values = [
                min(
                    (((values[then] >> width) + cost) << width) + (letters << (width - 4 * n)) + ((values[then] & low) >> (4 * n))
                    for cost, letters, n, then in steps
                )
                for steps in STEPS[code]
            ]
        costs = [v >> width for v in values]
        texts = [f"{v & low:0{width // 4}x}".rstrip("0") for v in values]
        # all but the last block end with a rank instead of letters
        chosen.append([(t if not chosen else t[:-1]).translate(TO_LETTERS) for t in texts])
        ranks = {t: str(i + 1) for i, t in enumerate(sorted(set(texts)))}
        tails = [ranks[t] for t in texts]
    state, letters = START, []
    for block, of_state in zip(blocks, reversed(chosen)):
        letters.append(of_state[state])
        state = repaired_lines(block, of_state[state], state)[1]
    return costs[START], letters


def repaired_lines(block: str, letters: str, state: int) -> tuple[list[str], int]:
    """What each turn of a block becomes, and the last role after it.

    A turn becomes a string with one character per resulting turn: ``K`` is the
    turn itself, ``U`` and ``A`` the turn as user or assistant, ``u`` and ``a``
    an inserted one.  It is empty for a deleted turn.
    """
    lines, at, made = [], 0, ""
    for x in letters:
        due, after = FOLLOWS[state]
        if x == "I":
            made, state = made + due, after
            continue
        if x == "K":
            made, state = made + "K", SYSTEM if ROLES[int(block[at], 16) // 4] == "s" else after
        elif x == "R":
            made, state = made + due.upper(), after
        lines.append(made)
        at, made = at + 1, ""
    if made:
        lines[-1] += made
    return lines, state


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their place in the order of all conversations, written once.

    A conversation's turns follow by turn, null first, then by role and text.
    Its places are consecutive within each ``block``.  A null role or text
    counts as empty.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    # copies of one row may be many: their number in the input lets them spread over several ranges
    order = ["conv_id", "turn", "role", "text", "copy"]
    spread = known.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order)
    placed = spread.sortWithinPartitions(*order).drop("copy").withColumn("place", F.monotonically_increasing_id())
    return materialize(placed, "ordered-turns").withColumn("block", F.shiftright("place", BLOCK_BITS))


def _coded(ordered: DataFrame) -> DataFrame:
    """(conv_id, turn, place, block, code) for every turn."""
    trimmed, initial = F.rtrim("text", F.lit(WHITE_SPACE)), F.substring("role", 1, 1)
    lines = ordered.select(
        "conv_id", "turn", "place", "block",
        F.xxhash64(F.lit(1), "conv_id", "role", "text").alias("line"),
        F.xxhash64(F.lit(2), "conv_id", "role", "text").alias("check"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
        (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    seen = lines.groupBy("line", "check").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    seen = materialize(seen, "repeated-turns")
    known = salted_join(lines, seen.drop("n"), ["line", "check"], hot_keys(seen, ["line", "check"], "n"), "left", ["place"])
    fault = F.when(F.col("blank"), 1).when(F.col("place") > F.col("first"), 2).when(F.col("truncated"), 3).otherwise(0)
    return known.select("conv_id", "turn", "place", "block", F.lower(F.hex(F.col("initial") * 4 + fault)).alias("code"))


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """One row per conversation of ``ordered_turns``, with its faults and its cheapest edits.

    * ``gaps``: missing numbers between its first and last turn, null turns aside;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: without a visible character, equal in role
      and text to an earlier one, not ending in ``.``, ``!`` or ``?``;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost``, ``audit``: cost and letters of the edits;
    * ``edits``: for each block of its turns, the first place and what each turn becomes (see ``repaired_lines``).

    Turns with a null conv_id count as one conversation.  One task holds one
    character per turn of a conversation, never its texts.
    """
    at = F.struct("place", "code", "turn")
    in_block = F.array_sort(F.collect_list(at))
    blocks = _coded(ordered).groupBy("conv_id", "block").agg(in_block.alias("turns")).select(
        "conv_id",
        F.struct(
            F.col("turns")[0]["place"].alias("first"),
            F.array_join("turns.code", "").alias("codes"),
            F.size(F.array_compact(F.array_distinct("turns.turn"))).alias("numbers"),
            F.array_min("turns.turn").alias("least"),
            F.array_max("turns.turn").alias("most"),
        ).alias("part"),
    )
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    edits = pa.list_(pa.struct([("first", pa.int64()), ("lines", pa.list_(pa.string()))]))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_judged(parts) for parts in batch.column(1).to_pylist()]
            columns = list(zip(*made)) if made else [[]] * 8
            kinds = [*[pa.int64()] * len(numbers), pa.string(), edits]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["conv_id", *numbers, "audit", "edits"])

    id_type = ordered.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{n} bigint" for n in numbers)
    schema = f"conv_id {id_type}, {counts}, audit string, edits array<struct<first: bigint, lines: array<string>>>"
    return whole.mapInArrow(run, schema)


def _judged(parts: list[dict]) -> tuple:
    blocks = [p["codes"] for p in parts]
    codes = "".join(blocks)
    known = [p for p in parts if p["least"] is not None]
    gaps = 0
    if known:
        shared = sum(a["most"] == b["least"] for a, b in zip(known, known[1:]))
        gaps = known[-1]["most"] - known[0]["least"] + 1 - sum(p["numbers"] for p in known) + shared
    faults = [int(c, 16) % 4 for c in codes]
    roles = [ROLES[int(c, 16) // 4] for c in codes]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, letters = cheapest_edits(blocks)
    state, edits = START, []
    for part, edited in zip(parts, letters):
        lines, state = repaired_lines(part["codes"], edited, state)
        edits.append({"first": part["first"], "lines": lines})
    return gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, "".join(letters), edits


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, step, role, text): the repaired conversations, in the order of place and step."""
    edits = plans.select(F.explode("edits").alias("e")).select("e.first", F.posexplode("e.lines").alias("i", "line"))
    lines = edits.where("line != ''").select((F.col("first") + F.col("i")).alias("place"), "line")
    made = ordered.join(lines, "place").select(
        "conv_id", "place", "role", "text", F.posexplode(F.split("line", "")).alias("step", "edit")
    )
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    own = F.col("edit").isin("K", "U", "A")
    return made.where("edit != ''").select("conv_id", "place", "step", role.alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))
