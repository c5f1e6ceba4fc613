"""Repair of chat transcripts: the cheapest edits that give a trainable order of roles.

A repaired conversation may open with a system turn; after that, user and assistant turns
alternate, and an assistant turn is the last.  Turns are kept, given another role or
deleted, and empty turns are inserted.  This is a shortest path through four states, found
by the Viterbi algorithm in one pass over the turns in order.

The best paths to the four states form a tree of back pointers that counts its references.
As soon as all of them share an ancestor, the edits up to it are settled and leave memory.
Between paths of equal cost the edits since their last common ancestor decide, compared
whole.  So memory holds the few open turns only, however long a conversation is.  Turns stay
open to the end only where the end decides on all of them, as in a row of user turns alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
FAULTS = ["blank", "duplicate", "truncated"]

Edit = tuple[str, tuple[str, str] | None]

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# the state that a turn leads to, by state and initial of its role
_NEXT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
# the role that an edit may put after each state
_GIVEN = [("user", _USER), ("user", _USER), ("assistant", _ASSISTANT), ("user", _USER)]
_IN_ORDER = {"su", "ua", "au"}
_OPEN_ROWS = 64


class _Step:
    """One edit, or a run of deletions, in the tree of back pointers."""

    __slots__ = ("parent", "edit", "times", "turn", "depth", "held")

    def __init__(self, parent: _Step | None, edit: str = "", turn: tuple[str, str] | None = None):
        self.parent, self.edit, self.times, self.turn = parent, edit, 1, turn
        self.depth, self.held = parent.depth + 1 if parent else 0, 0
        if parent:
            parent.held += 1


def _comes_first(a: _Step, a_edit: str, b: _Step, b_edit: str) -> bool:
    """Whether the edits up to ``a`` and ``a_edit`` are less than those up to ``b`` and ``b_edit``."""
    left, right = [a_edit], [b_edit]
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.edit * a.times)
            a = a.parent
        else:
            right.append(b.edit * b.times)
            b = b.parent
    return "".join(reversed(left)) < "".join(reversed(right))


class Repair:
    """Finds the edits of one conversation, turn by turn.

    ``add`` and ``finish`` return the edits settled since the last call, as pairs of an edit
    and the resulting ``(role, text)``, which is None for a deleted turn.
    """

    def __init__(self):
        self.root = _Step(None)
        self.best: dict[int, tuple[int, _Step]] = {}
        self.cost = 0
        self.rows = 0
        self._hold(_START, 0, self.root)
        self._insert()

    def _hold(self, state: int, cost: int, step: _Step) -> None:
        step.held += 1
        old = self.best.get(state)
        self.best[state] = cost, step
        if old:
            self._release(old[1])

    def _release(self, step: _Step) -> None:
        step.held -= 1
        while not step.held and step is not self.root:
            step = step.parent
            step.held -= 1

    def _insert(self) -> None:
        """Reach states by inserted turns where that is better, and drop hopeless states."""
        for state in (_START, _SYSTEM, _ASSISTANT, _USER):
            if state not in self.best:
                continue
            (cost, step), (role, new) = self.best[state], _GIVEN[state]
            cost, old = cost + COSTS[INSERT], self.best.get(new)
            if not old or cost < old[0] or cost == old[0] and _comes_first(step, INSERT, old[1], ""):
                self._hold(new, cost, _Step(step, INSERT, (role, "")))
        # after an assistant turn all is open but a system turn, which can be deleted instead
        bound = self.best[_ASSISTANT][0]
        for state, more in ((_START, COSTS[DELETE]), (_SYSTEM, 0)):
            if state in self.best and self.best[state][0] > bound + more:
                self._release(self.best.pop(state)[1])

    def add(self, role: str, text: str, fault: str | None = None) -> list[Edit]:
        """Take the next turn; ``fault`` is one of ``FAULTS``."""
        self.rows += 1
        if fault in ("blank", "duplicate"):
            for state, (cost, step) in list(self.best.items()):
                if step.edit == DELETE and step.held == 1 and step is not self.root:
                    step.times += 1
                    self.best[state] = cost + COSTS[DELETE], step
                else:
                    self._hold(state, cost + COSTS[DELETE], _Step(step, DELETE))
        else:
            extra = TRUNCATED_COST if fault == "truncated" else 0
            ways: dict[int, tuple] = {}
            for state, (cost, step) in self.best.items():
                options = [(cost + COSTS[DELETE], DELETE, None, state),
                           (cost + COSTS[REROLE] + extra, REROLE, (_GIVEN[state][0], text), _GIVEN[state][1])]
                if role[:1] in _NEXT[state]:
                    options.append((cost + COSTS[KEEP] + extra, KEEP, (role, text), _NEXT[state][role[:1]]))
                for total, edit, turn, new in options:
                    old = ways.get(new)
                    if not old or total < old[0] or total == old[0] and _comes_first(step, edit, old[1], old[2]):
                        ways[new] = total, step, edit, turn
            before, self.best = self.best, {}
            for state, (cost, step, edit, turn) in ways.items():
                self._hold(state, cost, _Step(step, edit, turn))
            for _, step in before.values():
                self._release(step)
        self._insert()
        return [] if self.rows % _OPEN_ROWS else self._settle(self.best[_ASSISTANT][1])

    def _settle(self, tip: _Step) -> list[Edit]:
        """Take out the edits that all best paths share."""
        path, settled = [], []
        while tip is not self.root:
            path.append(tip)
            tip = tip.parent
        while path and self.root.held == 1:
            self.root = path.pop()
            self.root.parent = None
            settled += [(self.root.edit, self.root.turn)] * self.root.times
        return settled

    def finish(self) -> list[Edit]:
        """The remaining edits; ``cost`` is then that of all."""
        ends = [self.best[s] for s in (_START, _ASSISTANT) if s in self.best]
        self.cost, tip = ends[0]
        for cost, step in ends[1:]:
            if cost < self.cost or cost == self.cost and _comes_first(step, "", tip, ""):
                self.cost, tip = cost, step
        for _, step in self.best.values():
            if step is not tip:
                self._release(step)
        return self._settle(tip)


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn, if any."""
    said = text.rstrip(BLANKS)
    return ("blank" if not said else "duplicate" if repeated
            else None if said.endswith(SENTENCE_ENDS) else "truncated")


def _arranged(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order within one partition, ``repeated`` where role and
    text occurred before.  Both sorts reuse one shuffle and spill to disk."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                F.col("turn").cast("long").alias("turn"), *said).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (rows.withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


class _Conversation:
    """What is known of one conversation, while its turns pass in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.repair = Repair()
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.initial: str | None = None
        self.faults = dict.fromkeys(FAULTS, 0)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> list[Edit]:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in _IN_ORDER
        self.initial = role[:1]
        fault = fault_of(text, repeated)
        if fault:
            self.faults[fault] += 1
        return self.repair.add(role, text, fault)

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, list[Edit], bool]]:
    """Each conversation with edits as they are settled, and whether they are its last."""
    now = None
    for batch in batches:
        for conv_id, *turn in zip(*[c.to_pylist() for c in batch.columns]):
            if now is None or now.conv_id != conv_id:
                if now:
                    yield now, now.repair.finish(), True
                now = _Conversation(conv_id)
            edits = now.add(*turn)
            if edits:
                yield now, edits, False
    if now:
        yield now, now.repair.finish(), True


def _in_batches(rows: Iterator[tuple], schema: str, size: int = 1024) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in schema.split(", ")]
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every conversation's edits in order, with the turns that they leave.

    Returns ``conv_id, place`` (from 0), ``edit`` (K keep, R other role, D delete, I insert),
    ``role`` and ``text``; both are null for a deleted turn.  ``repair_report`` states the rules.
    """
    schema = "conv_id long, place long, edit string, role string, text string"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for conversation, edits, ended in _settled(batches):
            for edit, turn in edits:
                yield conversation.conv_id, place, edit, *(turn or (None, None))
                place += 1
            place = 0 if ended else place

    return _arranged(conversations).mapInArrow(lambda batches: _in_batches(rows(batches), schema), schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Turns are taken by ``turn``, nulls first, then by role and text.  A turn's first fault
    counts: ``blank``, ``duplicate`` (role and text occurred before) or ``truncated`` (its last
    character ends no sentence).  ``gaps`` are turn numbers missing between the least and the
    greatest, ``illegal`` neighbours whose roles may not follow each other.

    Blank and duplicate turns are deleted.  Any turn may be deleted for 3 or get another role
    for 2; an empty turn may be inserted anywhere for 2, and a truncated turn left in adds 1.
    ``audit`` lists the edits of the repair of least ``cost`` (K, R, D, I); of several, the first
    in ASCII order.  ``repaired_sha256`` hashes its ``role:text`` lines.

    A null role or text counts as one blank.  Turns without a ``conv_id`` form one conversation;
    an empty table gives no rows; other columns are ignored.  The hash runs over a whole
    conversation, so one task reads its turns, as a stream.
    """
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        audit, digest, between = [], hashlib.sha256(), b""
        for conversation, edits, ended in _settled(batches):
            audit.append("".join(edit for edit, _ in edits))
            for _, turn in edits:
                if turn:
                    digest.update(between + ":".join(turn).encode())
                    between = b"\n"
            if ended:
                yield (conversation.conv_id, conversation.gaps(), *conversation.faults.values(),
                       conversation.illegal, conversation.repair.cost, "".join(audit), digest.hexdigest())
                audit, digest, between = [], hashlib.sha256(), b""

    return _arranged(conversations).mapInArrow(lambda batches: _in_batches(rows(batches), schema), schema)
