"""Repairs conversations so that, after at most one system turn, user and assistant take turns and the assistant ends.

The repair is the cheapest list of edits, found by iterative-deepening A*: a depth-first search tries the edits in
alphabetical order within a cost bound, which grows until a path is accepted; places that failed are remembered with the
cost they had left. The first accepted path is therefore the cheapest, and the alphabetically least of those.

    Delete   3  required for a blank turn and for a repeated one
    Insert   2  an empty turn of the user or the assistant
    Keep     0
    Rerole   2  give the turn to the user or the assistant

A truncated turn that is not deleted adds 1. Which role an edit leads to follows from the turns before it.

Turns are streamed in order. Long conversations are searched in stretches of ``STRETCH`` turns, once for each pair of a
role before and a role after; the cheapest chain of stretches is the cheapest repair as a whole. A task so holds the
texts of one stretch, whatever the length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = 64
DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACES = " \t\n\v\f\r"

#: What stands before: nothing yet, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_ENDS = (START, ASSISTANT)

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None

    @property
    def kind(self) -> str:
        """All that matters to the search: the role's initial (x: another role), large for a cut turn; a dash for one that must go."""
        if self.fault in (BLANK, DUPLICATE):
            return "-"
        initial = self.role[:1] if self.role[:1] in ("s", "u", "a") else "x"
        return initial.upper() if self.fault == TRUNCATED else initial


def _after(state: int, initial: str) -> int | None:
    """The state after keeping a turn with this initial, or None if it can't stand here."""
    if initial == "s":
        return SYSTEM if state == START else None
    following = _NEXT[state]
    return following if initial == _ROLES[following][0] else None


def _least_costs(kinds: str) -> list[list[int]]:
    """For each place, with nothing yet before it and otherwise: a cost that the turns from there on can't go below.

    Turns that must go cost 3, unknown roles and all but one system turn 2, cut ones 1; of a run of turns with one role,
    every second one takes an edit.
    """
    least, systems, run = [[0, 0]], 0, ""
    paired = 0  # edits counted for the run that begins here
    for kind in reversed(kinds):
        low, cost = kind.lower(), 1 if kind.isupper() else 0
        if low in "ua":
            run = run + low if run[-1:] == low else low
            if len(run) % 2 == 0:
                cost += 2
        else:
            run = ""
            cost += 3 if low == "-" else 2
            systems += low == "s"
        paired += cost
        least.append([paired - 2 * (systems > 0), paired])
    return least[::-1]


def cheapest_edits(kinds: str, before: int = START, after: tuple[int, ...] = _ENDS) -> tuple[int, str]:
    """Cost and edits that lead from state ``before`` over turns of these kinds to one of the states ``after``."""
    least, size = _least_costs(kinds), len(kinds)
    back = after in ((START,), (SYSTEM,))  # then no turn of the user or assistant may stay, and almost all turns go
    if back:
        least = [[3 * (size - i) - 3 * (SYSTEM in after and "s" in kinds[i:].lower()), 3 * (size - i)] for i in range(size + 1)]
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, left: int) -> str | None:
        if back and state > SYSTEM or left < least[at][state != START] or failed.get((at, state), -1) >= left:
            return None
        if at == size and state in after:
            return ""
        kind = kinds[at].lower() if at < size else ""
        cut = at < size and kinds[at].isupper()
        steps = [(DELETE, 3, at + 1, state)] if kind else []
        steps.append((INSERT, 2, at, _NEXT[state]))
        if kind and kind != "-":
            kept = _after(state, kind)
            if kept is not None:
                steps.append((KEEP, cut, at + 1, kept))
            steps.append((REROLE, 2 + cut, at + 1, _NEXT[state]))
        for edit, cost, place, following in steps:
            if cost <= left and (rest := search(place, following, left - cost)) is not None:
                return edit + rest
        failed[at, state] = left
        return None

    bound = least[0][before != START]
    while (found := search(0, before, bound)) is None:
        bound += 1
    return bound, found


class _Path(NamedTuple):
    """The cheapest repair so far that ends in one state."""

    cost: int
    audit: str
    text: object  #: running SHA-256 of the repaired turns


class _Conversation:
    """Takes in a conversation's turns in order and finds its faults and its repair."""

    def __init__(self):
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal, self.initial = 0, None
        self.first = self.last = None
        self.places = 0
        self.seen: set[bytes] = set()
        self.held: list[Turn] = []
        self.paths = {START: _Path(0, "", hashlib.sha256())}

    def add(self, place: int | None, role: str, text: str) -> None:
        if place is not None:
            self.places += place != self.last
            self.first, self.last = place if self.first is None else self.first, place
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        known = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(_SPACES)[-1:]
        fault = BLANK if not end else DUPLICATE if known in self.seen else None if end in ".!?" else TRUNCATED
        self.seen.add(known)
        if fault:
            self.faults[fault] += 1
        if len(self.held) == STRETCH:
            self._advance([(state,) for state in _NEXT])
        self.held.append(Turn(role, text, fault))

    def _advance(self, targets: list[tuple[int, ...]]) -> None:
        """Lead every path over the turns held, to each target on the cheapest way."""
        kinds, ways = "".join(t.kind for t in self.held), {}
        for before, path in self.paths.items():
            for after in targets:
                if after == (START,) and before != START or after == (SYSTEM,) and before not in (START, SYSTEM):
                    continue  # no way leads back
                if after == (SYSTEM,) and before == START and "s" not in kinds.lower():
                    continue
                cost, edits = cheapest_edits(kinds, before, after)
                way = (path.cost + cost, path.audit + edits, before, edits)
                ways[after] = min(ways.get(after, way), way)
        self.paths = dict(self._follow(*way) for way in ways.values())
        self.held = []

    def _follow(self, cost: int, audit: str, state: int, edits: str) -> tuple[int, _Path]:
        text, turns, started = self.paths[state].text.copy(), iter(self.held), state != START
        for edit in edits:
            turn = next(turns) if edit != INSERT else Turn("", "", None)
            if edit == DELETE:
                continue
            state = _after(state, turn.role[:1]) if edit == KEEP else _NEXT[state]
            role = turn.role if edit == KEEP else _ROLES[state]
            text.update(("\n" * started + f"{role}:{turn.text}").encode())
            started = True
        return state, _Path(cost, audit, text)

    def report(self) -> tuple:
        self._advance([_ENDS])
        (path,) = self.paths.values()
        gaps = self.last - self.first + 1 - self.places if self.places else 0
        return gaps, *self.faults.values(), self.illegal, path.cost, path.audit, path.text.hexdigest()


def repair_conversations(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired text's SHA-256.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by ``turn``
    (null first), then role and text. ``every`` may list conversations (``conv_id``) to report even if ``turns`` has
    none of theirs: they have no faults and an empty repair. A null role or text counts as one space, and a null
    conversation id is a conversation of its own.

    ``gaps`` counts turn numbers missing between the least and the greatest; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault; ``illegal`` counts neighbours whose roles can't follow each other; ``cost`` and
    ``audit`` are the edits' cost and initials. Repaired turns are hashed as ``role:text`` lines.
    """
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]]
    rows = turns.select(*columns, F.lit(True).alias("real"))
    if every is not None:
        rows = rows.unionByName(every.select("conv_id").distinct().select("conv_id", F.lit(False).alias("real")), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, name, done = None, None, []
        for batch in batches:
            for conv, place, role, text, real in zip(*[c.to_pylist() for c in batch.columns]):
                if current is None or conv != name:
                    if current is not None:
                        done.append((name, *current.report()))
                    current, name = _Conversation(), conv
                if real:
                    current.add(place, role, text)
            yield _listed(done)
            done = []
        if current is not None:
            yield _listed([(name, *current.report())])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, REPORT)


def _listed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    names = [c.split()[0] for c in REPORT.split(", ")]
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)
