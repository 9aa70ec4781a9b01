"""Repair of chat conversations whose turns are missing, repeated, cut off or mislabelled.

A repaired conversation is an optional system turn and then user and assistant turns in
alternation. A turn can be kept, given another role or deleted, and an empty turn can be
inserted; each edit has a cost, and the cheapest edits win. They are recorded as an audit,
one letter each. Among equally cheap repairs the one with the least audit wins, so the
result never depends on the order of the search.

The search is a shortest path over (turns read, role last written). A path's weight is one
large integer: its high digits are the cost, and below them each audit letter has a digit of
its own, the first letter the highest, with zeros after the last. So the least integer is
the cheapest repair with the least audit, and integer addition and comparison are all that
the search needs.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.texts import add_columns

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
LETTERS = " DIKR"
DIGIT_BITS = 3
# The role last written, as its initial, and what may follow it.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def faults(turns: list[dict]) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated or none."""
    seen, found = set(), []
    for turn in turns:
        said = turn["text"].rstrip(BLANKS)
        whole = (turn["role"], turn["text"])
        found.append("blank" if not said else "duplicate" if whole in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add(whole)
    return found


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and audit of the best repair of turns with these role initials and faults."""
    size = len(initials)
    # Deleting everything is always possible, which bounds the inserted turns of any path worth keeping.
    width = size + DELETE * size // INSERT + 3
    cost_at = DIGIT_BITS * width

    def step(path: tuple[int, int], cost: int, letter: str) -> tuple[int, int]:
        weight, length = path
        return weight + (cost << cost_at) + (LETTERS.index(letter) << DIGIT_BITS * (width - 1 - length)), length + 1

    def reach(paths: dict, role: str, path: tuple[int, int]) -> None:
        if role not in paths or path < paths[role]:
            paths[role] = path

    def insert(paths: dict) -> dict:
        for role in ("", "s", "a", "u", "a"):
            if role in paths and paths[role][1] < width:
                after = FOLLOWS[role][-1]
                reach(paths, after, step(paths[role], INSERT, "I"))
        return paths

    paths = insert({"": (0, 0)})
    for initial, fault in zip(initials, found, strict=True):
        after = {}
        for role, path in paths.items():
            reach(after, role, step(path, DELETE, "D"))
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED if fault else 0
            if initial and initial in FOLLOWS[role]:
                reach(after, initial, step(path, extra, "K"))
            other = FOLLOWS[role][-1]
            reach(after, other, step(path, REROLE + extra, "R"))
        paths = insert(after)
    best, length = min(paths[role] for role in ("", "a") if role in paths)
    digits = (best >> DIGIT_BITS * (width - 1 - i) & 7 for i in range(length))
    return best >> cost_at, "".join(LETTERS[d] for d in digits)


def edited(turns: list[dict], audit: str) -> list[dict]:
    """The turns after the edits of an audit; the order of roles gives each new role."""
    result, last, rest = [], "", iter(turns)
    for letter in audit:
        turn = {"text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        last = turn["role"][:1] if letter == "K" else FOLLOWS[last][-1]
        result.append({"role": turn["role"] if letter == "K" else ROLES[last], "text": turn["text"]})
    return result


def _repair(turns: list[dict]) -> tuple:
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    found, initials = faults(turns), [t["role"][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
    cost, audit = cheapest_edits(initials, found)
    return gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, edited(turns, audit)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired.

    turns: conv_id, turn, role, text; other columns are ignored. Turns are taken in the order of
    turn, null first, then role and text. gaps is the number of missing turn numbers. blank,
    duplicate and truncated count turns by their first fault: no text, role and text as in an
    earlier turn, no end of sentence at the end. illegal counts neighbours whose roles may not
    follow each other. cost and audit describe the cheapest repair (D deletes a turn, I inserts
    one, K keeps it, R changes its role), and repaired lists its turns as role and text. A null
    role or text counts as empty; a role that starts with none of s, u and a cannot be kept. An
    empty table gives an empty result. A conversation is one row of the result, so a task holds
    it whole.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    added = f"{counts}, audit string, repaired array<struct<role string, text string>>"
    return add_columns(grouped, "turns", added, lambda rows: zip(*map(_repair, rows), strict=True))
