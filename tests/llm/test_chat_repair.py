"""Conversation repair against a shortest-path search, on made-up turns."""

import heapq
import random

from flowmart.llm import chat_repair
from flowmart.llm.chat_repair import ASSISTANT, INITIALS, NAMES, NEXT, START, SYSTEM

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACE = " \t\n\x0b\x0c\r"


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, audit and result of the first of all cheapest repairs of (role, text, fault) rows."""
    heap, done = [(0, "", 0, START, ())], set()
    while True:
        cost, audit, place, state, out = heapq.heappop(heap)
        if place == len(rows) and state in (START, ASSISTANT):
            return cost, audit, "\n".join(out)
        if (place, state) in done:
            continue
        done.add((place, state))
        after = NEXT[state]
        heapq.heappush(heap, (cost + 3, audit + "I", place, after, (*out, f"{NAMES[after]}:")))
        if place < len(rows):
            role, text, fault = rows[place]
            heapq.heappush(heap, (cost + 4, audit + "D", place + 1, state, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", place + 1, after, (*out, f"{NAMES[after]}:{text}")))
                own = INITIALS.get(role[:1])
                if own == after or (own, state) == (SYSTEM, START):
                    heapq.heappush(heap, (cost + more, audit + "K", place + 1, own, (*out, f"{role}:{text}")))


def expected(turns: list[tuple]) -> tuple:
    rows, seen, faults = [], set(), []
    for _, _, role, text in sorted((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text)
                                   for turn, role, text in turns):
        fault = ("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else "none")
        seen.add((role, text))
        faults.append(fault)
        rows.append((role, text, fault))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *cheapest(rows)


def test_repairs_equal_a_search(spark):
    rng, conversations = random.Random(8), {}
    for key in range(250):
        conversations[key] = [(rng.choice([*range(12), None]), rng.choice(["user", "assistant", "system", "tool", "", None, "user", "assistant"]),
                               rng.choice(["Yes.", "No?", "cut off", " ", "", None, "Fine! \n", f"t{rng.random()}."]))
                              for _ in range(rng.choice([1, 2, 4, 9]))]
    conversations[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    conversations[999] = [(turn, "user", f"{turn}." + "x" * 50_000 * (turn == 5)) for turn in range(400)]
    rows = [(key, *turn, "unused") for key, turns in conversations.items() for turn in turns]
    found = {r.conv_id: r for r in chat_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == conversations.keys()
    for key, turns in conversations.items():
        assert tuple(found[key])[1:] == expected(turns), (key, turns)


def test_equal_endings_share_nodes():
    endings = chat_repair.Endings()
    endings.repair("suauaua")
    nodes = len(endings.best)
    endings.repair("uuauaua")
    assert len(endings.best) == nodes + 1


def test_empty_table(spark):
    assert chat_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
