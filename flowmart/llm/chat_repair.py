"""Repair of the turn structure of logged conversations, at the least cost.

A well-formed conversation is an optional system turn followed by pairs of a user and an
assistant turn. Faults of a turn and the initial of its role form one symbol, so that each
conversation has a short signature, and equal signatures are repaired once. Signatures
are read from their ends into an automaton in which equal endings share their nodes. The
cheapest edits from a node on depend on the node and on what the grammar expects only, so
they are worked out once for each such pair, however many conversations pass through it.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.llm.common import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: What the grammar has just read: nothing, the system turn, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each of them, apart from a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Symbols of turns that must go and of turns with another role; truncated ones are upper case.
UNUSABLE, OTHER = "x", "o"
#: An automaton with more nodes is started anew, which costs time but changes no result.
MAX_NODES = 1_000_000

BLANK = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"


class Endings:
    """Endings of signatures, each kept once. Node 0 is the empty ending; for each node and
    grammar state, ``best`` holds the cost of the cheapest edits, the first of them, and the
    node and state after it. Of equally cheap edits the alphabetically first is taken; as no
    two edits begin with the same letter, this gives the first of all cheapest audits."""

    def __init__(self):
        self.nodes: dict[tuple[str, int], int] = {}
        self.best = [self.cheapest({START: (0, "", 0, START), ASSISTANT: (0, "", 0, ASSISTANT)}, 0)]

    @staticmethod
    def cheapest(best: dict[int, tuple], node: int) -> dict[int, tuple]:
        """``best`` with inserted turns where they are as cheap."""
        for _ in NEXT:
            for state, after in NEXT.items():
                if after in best:
                    inserted = (best[after][0] + INSERT_COST, INSERT, node, after)
                    best[state] = min(best.get(state, inserted), inserted)
        return best

    def node(self, symbol: str, ending: int) -> int:
        """The node of ``symbol`` followed by the ending of another node."""
        found = self.nodes.get((symbol, ending))
        if found is None:
            found = self.nodes[symbol, ending] = len(self.best)
            after, best = self.best[ending], {}
            role, extra = INITIALS.get(symbol.lower()), TRUNCATED_COST if symbol.isupper() else 0
            for state, expected in NEXT.items():
                edits = [(after[state][0] + DELETE_COST, DELETE, ending, state)]
                if symbol != UNUSABLE:
                    edits.append((after[expected][0] + REROLE_COST + extra, REROLE, ending, expected))
                    if role == expected or (role, state) == (SYSTEM, START):
                        edits.append((after[role][0] + extra, KEEP, ending, role))
                best[state] = min(edits)
            self.best.append(self.cheapest(best, found))
        return found

    def repair(self, signature: str) -> tuple[int, str, list[dict]]:
        """Cost, audit, and the turns of the repaired conversation: each with the place of its
        original (null if inserted) and its new role (null if unchanged)."""
        node = 0
        for symbol in reversed(signature):
            node = self.node(symbol, node)
        cost, letters, turns, place, state = self.best[node][START][0], [], [], 0, START
        while (step := self.best[node][state])[1]:
            _, letter, node, state = step
            letters.append(letter)
            place += letter != INSERT
            if letter != DELETE:
                turns.append({"place": place if letter != INSERT else None, "role": None if letter == KEEP else NAMES[state]})
        return cost, "".join(letters), turns


def repaired_signatures(signatures: DataFrame) -> DataFrame:
    """``signature``, ``cost``, ``audit`` and repaired ``plan`` of each distinct signature.
    Signatures with equal endings go to the same task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            found = []
            for signature in batch["signature"].to_pylist():
                if len(endings.best) > MAX_NODES:
                    endings = Endings()
                cost, audit, plan = endings.repair(signature)
                found.append({"signature": signature, "cost": cost, "audit": audit, "plan": plan})
            yield pa.RecordBatch.from_pylist(found, schema)

    plan = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
    schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("plan", plan)])
    distinct = signatures.select("signature").distinct()
    return (distinct.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
            .mapInArrow(run, "signature string, cost long, audit string, plan array<struct<place int, role string>>"))


def symbol(turn: Column) -> Column:
    known = F.when(turn["initial"].isin(*INITIALS), turn["initial"]).otherwise(F.lit(OTHER))
    return (F.when(turn["fault"].isin("blank", "duplicate"), F.lit(UNUSABLE))
            .when(turn["fault"] == "truncated", F.upper(known)).otherwise(known))


def checked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their first ``fault``: blank, duplicate, truncated or none."""
    text, role = (F.coalesce(F.col(c), F.lit(" ")) for c in ("text", "role"))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .repartition("conv_id").withColumn("copy", F.row_number().over(alike))
            .withColumn("fault", F.when(~F.col("text").rlike(BLANK), "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.col("text").rlike(ENDED), "truncated").otherwise("none")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``gaps``, the faults ``blank``, ``duplicate``,
    ``truncated`` and ``illegal``, the ``cost`` and ``audit`` of its repair, and the
    ``repaired`` conversation as lines of role and text.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Null roles and texts count as a space, so such texts are blank. Turns follow ``turn``,
    nulls first, and of equal ones role and text; a repeated row is a duplicate. Rows without
    ``conv_id`` form one conversation. ``gaps`` are missing turn numbers. A repaired
    conversation may be empty. A conversation is repaired as a whole, so it must fit into a
    task's memory. An empty table gives an empty result."""
    row = F.struct("turn", "role", "text", "copy", "fault", F.left("role", F.lit(1)).alias("initial"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    grouped = checked_turns(turns).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(row)).alias("turns"), count("blank"), count("duplicate"), count("truncated"))
    initials, pairs = F.transform("turns", lambda t: t["initial"]), F.size("turns") - 1
    adjacent = F.zip_with(F.slice(initials, F.lit(1), pairs), F.slice(initials, F.lit(2), pairs), lambda a, b: F.concat(a, b))
    numbers = F.array_distinct(F.array_compact(F.transform("turns", lambda t: t["turn"])))
    signed = saved(grouped.withColumns({
        "gaps": F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long"),
        "illegal": F.size(F.filter(adjacent, lambda p: ~p.isin("su", "ua", "au"))).cast("long"),
        "signature": F.array_join(F.transform("turns", symbol), "")}))
    original = lambda p: F.get("turns", p["place"] - 1)
    line = lambda p: F.concat(F.coalesce(p["role"], original(p)["role"]), F.lit(":"), F.coalesce(original(p)["text"], F.lit("")))
    return signed.join(repaired_signatures(signed), "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.array_join(F.transform("plan", line), "\n").alias("repaired"))
