"""Repair of the order of turns in conversations, at the least cost.

A repaired conversation may begin with a system turn and then alternates between user and
assistant, ending with an assistant. Each turn is kept, given another role or deleted, and empty
turns may be inserted. What matters of a turn is one letter for its role and faults, so a
conversation is a short string, and many conversations have the same one.

These strings are compressed by a grammar (Re-Pair): the most frequent pairs of letters become
letters of their own, again and again. Each letter has a transfer matrix, from the state before its
turns to the state after them, that holds the least cost and the edits that lead there. The matrix
of a pair is the product of its parts' matrices, with addition of costs for multiplication and the
minimum for addition. So what conversations have in common is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import saved

RULES = 256
RULES_A_PASS = 32
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
#: States: nothing yet, after the system turn, after a user's and after an assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
STATES = range(4)
NAMES = {"u": "user", "a": "assistant"}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Rope:
    """A string of edits made of two shorter ones, which others may share."""

    __slots__ = ("size", "code", "parts")

    def __init__(self, letter: str = "", parts: tuple[Rope, Rope] | None = None):
        self.parts = parts or letter
        self.size = sum(x.size for x in parts) if parts else len(letter)
        self.code = sum(map(ord, letter))
        if parts:
            self.code = (parts[0].code * pow(_BASE, parts[1].size, _PRIME) + parts[1].code) % _PRIME

    def __add__(self, other: Rope) -> Rope:
        return Rope(parts=(self, other)) if self.size and other.size else self if self.size else other

    def __str__(self) -> str:
        out, left = [], [self]
        while left:
            parts = left.pop().parts
            left.extend(reversed(parts)) if isinstance(parts, tuple) else out.append(parts)
        return "".join(out)

    def __lt__(self, other: Rope) -> bool:
        """Order by the first letter that differs; equal parts are passed over as a whole."""
        left, right = [self], [other]
        while left and right:
            a, b = left.pop(), right.pop()
            if (a.size, a.code) == (b.size, b.code):
                continue
            if a.size == b.size == 1:
                return a.parts < b.parts
            side, longer, shorter = (left, a, (right, b)) if a.size >= b.size else (right, b, (left, a))
            side.extend(reversed(longer.parts))
            shorter[0].append(shorter[1])
        return len(left) < len(right)


#: Least cost and edits from each state to each other one that can be reached.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _least(ways: Iterator[tuple[tuple[int, int], tuple[int, Rope]]]) -> Matrix:
    """The cheapest way between each two states; of equals the one whose edits come first."""
    best: Matrix = {}
    for states, way in ways:
        if states not in best or way < best[states]:
            best[states] = way
    return best


def product(a: Matrix, b: Matrix) -> Matrix:
    return _least(((i, k), (x + y, p + q)) for (i, j), (x, p) in a.items() for (j2, k), (y, q) in b.items() if j == j2)


@cache
def inserts() -> Matrix:
    """Inserted turns alone; more than two in a row never pay."""
    none = {(i, i): (0, Rope()) for i in STATES}
    one = none | {(i, j): (INSERT, Rope("I")) for (i, role), j in NEXT.items() if role in NAMES}
    return product(one, one)


@cache
def turn(letter: str) -> Matrix:
    """Inserts followed by one turn: s, u, a or o for its role, upper case if truncated, x if it must go."""
    ways = [((i, i), (DELETE, Rope("D"))) for i in STATES]
    if letter != "x":
        extra = TRUNCATED if letter.isupper() else 0
        for (i, role), j in NEXT.items():
            if role == letter.lower():
                ways.append(((i, j), (extra, Rope("K"))))
            if role in NAMES:
                ways.append(((i, j), (extra + REROLE, Rope("R"))))
    return product(inserts(), _least(iter(ways)))


def cheapest(packed: str, rules: dict[str, str], known: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a compressed string of turns.

    known: matrices of rules so far, which this adds to.
    """

    def matrix(letter: str) -> Matrix:
        if letter not in known:
            known[letter] = product(*map(matrix, rules[letter])) if letter in rules else turn(letter)
        return known[letter]

    level = [*map(matrix, packed), inserts()]
    while len(level) > 1:
        level = [product(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    cost, edits = min(level[0][0, end] for end in ENDS if (0, end) in level[0])
    return cost, str(edits)


def steps(moves: str, edits: str) -> list[dict]:
    """The repaired turns: the place of the turn that each one comes from (null: inserted) and its new role."""
    out, place, state = [], 0, 0
    for edit in edits:
        if edit != "D":
            role = moves[place].lower() if edit == "K" else next(role for (i, role) in NEXT if i == state and role in NAMES)
            out.append({"place": None if edit == "I" else place, "new_role": None if edit == "K" else NAMES[role]})
            state = NEXT[state, role]
        place += edit != "I"
    return out


def learn_rules(sequences: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Compress the column packed: replace frequent pairs of letters by new letters.

    Each pass counts the pairs of all rows and replaces the most frequent ones, the first first,
    until no pair occurs twice or there are RULES rules. Returns the rows and the pair of each letter.
    """
    rules: dict[str, str] = {}
    while len(rules) < RULES:
        pairs = sequences.select(F.explode(F.regexp_extract_all("packed", F.lit("(?=(..))"), 1)).alias("pair"))
        often = pairs.groupBy("pair").count().where("count > 1").orderBy(F.desc("count"), "pair").limit(RULES_A_PASS).collect()
        if not often:
            break
        new = {chr(0x100 + len(rules) + i): row["pair"] for i, row in enumerate(often)}
        packed = reduce(lambda text, rule: F.replace(text, F.lit(rule[1]), F.lit(rule[0])), new.items(), F.col("packed"))
        sequences, rules = saved(sequences.withColumn("packed", packed), "sequences"), rules | new
    return sequences, rules


def solve(sequences: DataFrame) -> DataFrame:
    """The cheapest repair of each string of turns: moves, cost, audit and steps. sequences: moves, without repeats."""
    packed, rules = learn_rules(saved(sequences.select("moves", F.col("moves").alias("packed")), "sequences"))
    step = pa.list_(pa.struct([("place", pa.int32()), ("new_role", pa.string())]))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Matrix] = {}
        for batch in batches:
            moves = batch.column("moves").to_pylist()
            found = [cheapest(text, rules, known) for text in batch.column("packed").to_pylist()]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.string()))]
            made = pa.array([steps(text, edits) for text, (_, edits) in zip(moves, found)], step)
            yield pa.RecordBatch.from_arrays([batch.column("moves"), *columns, made], ["moves", "cost", "audit", "steps"])

    return packed.mapInArrow(compute, "moves string, cost long, audit string, steps array<struct<place:int,new_role:string>>")


def in_order(turns: DataFrame) -> DataFrame:
    """Save the turns with their place in the conversation.

    turns: conv_id, turn, role, text; nulls in role and text count as empty. Turns are ordered by
    turn (nulls first), then role and text. A long conversation is spread over several tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in order[2:]))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    rows = saved(rows.withColumn("part", F.shiftright("at", 33)), "turns")
    parts = rows.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part")
    starts = parts.select("conv_id", "part", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"))
    starts = starts.toDF("_conv", "_part", "shift")
    numbered = rows.join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
    return saved(numbered.select(*order, (F.col("at") + F.col("shift")).cast("int").alias("place")), "turns")


def _joined(texts: Column) -> Column:
    """Strings of (place, string) pairs, in order of place."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(texts)), lambda x: x["text"]), "")


def judged(turns: DataFrame, block: int = 1024) -> DataFrame:
    """Faults and cheapest repair of each conversation; turns are those of ``in_order``.

    A turn is blank, a duplicate (role and text seen earlier) or truncated (no sentence end), the
    first that fits. Returns conv_id, gaps (missing numbers between the least and the greatest turn),
    blank, duplicate, truncated, illegal (neighbours whose roles may not follow each other), cost,
    audit (K keep, R new role, D delete, I insert; of equally cheap ones the first in order) and steps.
    """
    text = F.rtrim("text", F.lit(BLANKS))
    mark = F.md5(F.concat(F.char_length("role"), F.lit(" "), "role", "text"))
    role = F.when(F.rlike("role", F.lit("^[sua]")), F.left("role", F.lit(1))).otherwise("o")
    facts = turns.select("conv_id", "turn", "place", role.alias("role"), (text == "").alias("blank"), mark.alias("mark"), F.right(text, F.lit(1)).isin(*".!?").alias("ended"))
    first = facts.groupBy("conv_id", "mark").agg(F.min("place").alias("_place")).select(F.col("conv_id").alias("_conv"), "_place")
    facts = facts.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("_place").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    facts = facts.withColumn("fault", F.coalesce(fault, F.lit("")))
    must_go = F.col("fault").isin("blank", "duplicate")
    facts = facts.withColumn("move", F.when(must_go, "x").when(F.col("fault") == "truncated", F.upper("role")).otherwise(F.col("role")))
    counts = [F.sum((F.col("fault") == x).cast("long")).alias(x) for x in ("blank", "duplicate", "truncated")]
    strings = [_joined(F.struct("place", F.col(x).alias("text"))).alias(y) for x, y in (("role", "roles"), ("move", "moves"))]
    blocks = facts.groupBy("conv_id", F.floor(F.col("place") / block).alias("place")).agg(*counts, *strings)
    strings = [_joined(F.struct("place", F.col(x).alias("text"))).alias(x) for x in ("roles", "moves")]
    whole = blocks.groupBy("conv_id").agg(*(F.sum(x).alias(x) for x in ("blank", "duplicate", "truncated")), *strings)
    legal = F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    whole = whole.withColumn("illegal", (F.length("roles") - 1 - legal).cast("long")).drop("roles")
    numbers = facts.select(F.col("conv_id").alias("_conv"), F.col("turn").cast("long").alias("turn")).distinct().groupBy("_conv")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    whole = saved(whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv"), "conversations")
    solved = saved(solve(whole.select("moves").distinct()), "repairs")
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "steps"]
    return whole.join(solved, "moves").select(*columns)


def repaired(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, turn (from 0), role and text.

    turns: those of ``in_order``; conversations: those of ``judged``. Inserted turns have an empty text.
    """
    made = conversations.select("conv_id", F.posexplode("steps").alias("turn", "step")).select("conv_id", "turn", "step.*")
    own = turns.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "role", "text")
    both = made.join(own, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    return both.select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
