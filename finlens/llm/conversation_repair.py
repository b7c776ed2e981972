"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns can be kept, given another role,
deleted or inserted. The cheapest costs from every point of a conversation
are found from its end; the edits that attain them form a graph. Of all
cheapest edit lists the one whose letters come first in the alphabet is taken:
its edits are ranked by the next 1, 2, 4, ... letters, each time joining two
ranks along pointers that reach twice as far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.llm.running import running_total
from finlens.llm.scratch import stored

WHITE = " \t\n\x0b\x0c\r"
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)

# What stands last so far: nothing, a system, a user or an assistant turn. A conversation may end after the first and the last.
STATES = 4
IMPOSSIBLE = 1 << 40
# State after keeping a turn of each role, -1 where it may not stand.
KEEP = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
# State after the user or assistant turn that may stand next.
NEXT = np.array([2, 2, 3, 2])
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEPT, RELABEL = range(4)
TURNS_AT_ONCE = 100_000

REPORT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "places array<bigint>, roles array<string>"
)


def content_id(role: Column, text: Column) -> Column:
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def edit_costs(following: np.ndarray, role: np.ndarray, fixed: np.ndarray, truncated: np.ndarray) -> np.ndarray:
    """Costs of deleting, inserting before, keeping and relabelling turns, by letter, turn and state.

    ``following`` has the cheapest costs after each turn, by state. Turns that
    are ``fixed`` must be deleted.
    """
    costs = np.full((4, len(role), STATES), IMPOSSIBLE)
    costs[DELETE] = following + DELETE_COST
    extra = np.where(fixed, IMPOSSIBLE, TRUNCATED_COST * truncated)[:, None]
    to = KEEP[:, role].T
    costs[KEPT] = np.where(to >= 0, np.take_along_axis(following, np.maximum(to, 0), 1), IMPOSSIBLE) + extra
    costs[RELABEL] = following[:, NEXT] + RELABEL_COST + extra
    cheapest = costs.min(axis=0)
    for _ in range(2):  # an inserted user turn can need an assistant turn after it; more inserts never pay
        costs[INSERT] = cheapest[:, NEXT] + INSERT_COST
        cheapest = np.minimum(cheapest, costs[INSERT])
    return costs


def cheapest_costs(role: np.ndarray, fault: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cheapest cost from each place to the end, by state. Every conversation has one place more than turns.

    All conversations advance together from their ends, longest first.
    """
    lengths = np.diff(bounds)
    ends = bounds[1:] + np.arange(len(lengths))
    order = np.argsort(-lengths, kind="stable")
    lengths, ends, last_turn = lengths[order], ends[order], bounds[1:][order] - 1
    cheapest = np.zeros((bounds[-1] + len(lengths), STATES), np.int64)
    cheapest[ends] = [0, 2 * INSERT_COST, INSERT_COST, 0]
    for back in range(lengths[0] if len(lengths) else 0):
        active = np.searchsorted(-lengths, -back, side="left")
        turn, place = last_turn[:active] - back, ends[:active] - back
        faults = fault[turn]
        costs = edit_costs(cheapest[place], role[turn], (faults == BLANK) | (faults == DUPLICATE), faults == TRUNCATED)
        cheapest[place - 1] = costs.min(axis=0)
    return cheapest


def least_edits(role: np.ndarray, fault: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Costs of all conversations, then their edits: letter, turn, state before it, and where each list ends."""
    conversations = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = bounds[:-1] + np.arange(len(bounds) - 1)
    cheapest = cheapest_costs(role, fault, bounds)
    places = np.arange(len(role)) + conversations
    costs = edit_costs(cheapest[places + 1], role, (fault == BLANK) | (fault == DUPLICATE), fault == TRUNCATED)

    # All cheapest edits as (letter, place, state) and the (place, state) they lead to.
    letter, turn, state = np.nonzero((costs == cheapest[places]) & (costs < IMPOSSIBLE))
    place = places[turn]
    kept_to = np.where(letter == KEPT, KEEP[state, role[turn]] if len(turn) else 0, NEXT[state])
    to_state = np.where(letter == DELETE, state, kept_to)
    to_place = place + (letter != INSERT)
    ends = bounds[1:] + np.arange(len(starts))
    for last in (1, 2):  # after the last turn, only inserts can complete a pair
        letter, place, state = np.append(letter, np.full(len(ends), INSERT)), np.append(place, ends), np.append(state, np.full(len(ends), last))
        to_place, to_state = np.append(to_place, ends), np.append(to_state, np.full(len(ends), NEXT[last]))
    turn = np.append(turn, np.full(2 * len(ends), -1))

    # Edits of one node differ in their letter, so each one's best successor is the first by letter.
    order = np.lexsort((letter, place * STATES + state))
    letter, place, state, to_place, to_state, turn = (values[order] for values in (letter, place, state, to_place, to_state, turn))
    nodes, stop = place * STATES + state, len(letter)
    after = np.searchsorted(nodes, to_place * STATES + to_state)
    found = np.append(nodes, -1)[after] == to_place * STATES + to_state
    pointers = [np.append(np.where(found, after, stop), stop)]
    ranks = np.append(letter + 1, 0)
    while (pointers[-1] != stop).any():
        ranks = np.unique(ranks * (stop + 6) + ranks[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])

    # The first edit of each conversation is the one of least rank.
    choices = np.lexsort((ranks[:-1], nodes))
    first = np.searchsorted(nodes[choices], starts * STATES)
    some = np.append(nodes[choices], -1)[first] == starts * STATES
    first = np.where(some, np.append(choices, stop)[first], stop)

    reached, lengths = first.copy(), (first != stop).astype(np.int64)
    for level in range(len(pointers) - 1, -1, -1):
        further = pointers[level][reached]
        lengths += np.where(further != stop, 1 << level, 0)
        reached = np.where(further != stop, further, reached)
    list_ends = np.cumsum(lengths)
    steps = np.arange(lengths.sum()) - np.repeat(list_ends - lengths, lengths)
    edits = np.repeat(first, lengths)
    for level, pointer in enumerate(pointers):
        edits = np.where(steps >> level & 1, pointer[edits], edits)
    return cheapest[starts, 0], letter[edits], turn[edits], state[edits], list_ends


def _list_array(values: pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, before + TURNS_AT_ONCE, side="right")))
            part = batch.slice(first, end - first)
            yield _report_part(part.column(0), part.column(1).flatten(), np.append(before, ends[first:end]) - before)
            first = end


def _report_part(conv_ids: pa.Array, turns: pa.StructArray, bounds: np.ndarray) -> pa.RecordBatch:
    _, numbers, role, fault = turns.flatten()
    role, fault = role.to_numpy(zero_copy_only=False).astype(np.int64), fault.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(conv_ids)), np.diff(bounds))

    def count(marked: np.ndarray) -> np.ndarray:
        return np.bincount(owner[marked], minlength=len(conv_ids))

    numbered = np.asarray(numbers.is_valid())
    number, numbered_owner = numbers.drop_null().to_numpy(zero_copy_only=False), owner[numbered]
    new = np.append(True, (np.diff(number) != 0) | (np.diff(numbered_owner) != 0))[: len(number)]
    gaps = -np.bincount(numbered_owner[new], minlength=len(conv_ids))
    firsts = np.flatnonzero(np.append(True, np.diff(numbered_owner) != 0)[: len(number)])
    lasts = np.append(firsts[1:], len(number))[: len(firsts)] - 1
    gaps[numbered_owner[firsts]] += number[lasts] - number[firsts] + 1

    pairs = role[:-1] * 4 + role[1:]
    legal = np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    illegal = np.append(~legal & (owner[:-1] == owner[1:]), False)[: len(role)]

    cost, letter, turn, state, list_ends = least_edits(role, fault, bounds)
    audit_bounds = np.append(0, list_ends).astype(np.int32)
    audit = pa.StringArray.from_buffers(len(conv_ids), pa.py_buffer(audit_bounds), pa.py_buffer(LETTERS[letter]))
    stays = letter != DELETE
    stay_ends = np.append(0, np.cumsum(stays))[list_ends]
    letter, turn, state = letter[stays], turn[stays], state[stays]
    places = pa.array(turn - bounds[owner[turn]] + 1 if len(owner) else turn, pa.int64(), mask=letter == INSERT)
    roles = pa.array(np.where(NEXT[state] == 2, "user", "assistant"), pa.string(), mask=letter == KEPT)
    counts = [gaps, count(fault == BLANK), count(fault == DUPLICATE), count(fault == TRUNCATED), count(illegal), cost]
    columns = [conv_ids, *(pa.array(values, pa.int64()) for values in counts), audit, _list_array(places, stay_ends), _list_array(roles, stay_ends)]
    return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in REPORT_SCHEMA.split(", ")])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds the faults of conversations and repairs them by the cheapest edits.

    ``turns`` has conv_id, turn (order; null first), role and text. Null role
    or text counts as empty; rows of equal turn are ordered by a hash of their
    content, so repeated rows are neighbours. Other columns are ignored, and
    rows without a conv_id are left out.

    A turn's fault is the first that holds: blank (white space only),
    duplicate (role and text stand earlier in the conversation) or truncated
    (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are
    deleted (cost 4 each); other turns are kept (0), relabelled as user or
    assistant (3) or deleted, truncated ones at 3 more unless deleted; a turn
    without text can be inserted anywhere (3).

    Returns one row per conversation (``gaps`` in its turn numbers, counts of
    ``blank``, ``duplicate``, ``truncated`` turns and ``illegal`` neighbours,
    ``cost`` and ``audit``, the edits' initials) and the repaired turns
    (``conv_id``, ``position``, ``role``, ``text``).

    Turns are numbered over ranges, so long conversations are spread over
    tasks; only codes of about a hundred bytes a turn, not texts, meet per conversation.
    """
    known = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    content = known.withColumn("content", content_id(F.col("role"), F.col("text")))
    written = F.rtrim("text", F.lit(WHITE))
    fault = F.when(written == "", BLANK).when(F.right(written, F.lit(1)).isin(".", "!", "?"), NO_FAULT).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    code = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    slim = content.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "content", code.alias("code"), fault.alias("fault"), F.lit(1).alias("one"))
    placed = running_total(slim, [F.col("turn").asc_nulls_first(), F.col("content")], "one", "place", within="conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("place")) > 1
    placed = stored(placed.withColumn("fault", F.when(earlier & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))))

    codes = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "turn", "code", "fault"))).alias("turns"))
    reports = stored(codes.mapInArrow(_report, REPORT_SCHEMA))

    edits = reports.select("conv_id", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "edit"))
    edits = edits.select("conv_id", "position", F.col("edit.places").alias("place"), F.col("edit.roles").alias("new_role"))
    # A repaired conversation holds each content once, which is enough to find its text again.
    kept = edits.filter("place IS NOT NULL").join(placed.select("conv_id", "place", "role", "content"), ["conv_id", "place"])
    texts = content.select("conv_id", "content", "text").dropDuplicates(["conv_id", "content"])
    kept = kept.join(texts, ["conv_id", "content"]).select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = edits.filter("place IS NULL").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return reports.drop("places", "roles"), kept.unionByName(inserted)
