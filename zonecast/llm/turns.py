"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or may start with a system message and then
alternates between user and assistant, ending with the assistant. The cheapest
edits to get there are found by a Viterbi pass over the messages of each
conversation. The ways that may still win form a tree of back pointers. Once all of
them share their first edits, these are given out and forgotten, so a long
conversation never has to be held. Only short records without texts take part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import run_folder

SPACES = " \t\n\x0b\x0c\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = ("sound", "blank", "duplicate", "truncated")
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
OUT_ROWS = 50_000

# What the repaired conversation ends with so far: nothing, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NONE, ASSISTANT)
# DETOUR[x][y]: what it costs at most to go on from x as one would from y, by
# deleting or inserting up to two messages.
DETOUR = {
    NONE: {SYSTEM: 0, USER: DELETE, ASSISTANT: 0},
    SYSTEM: {NONE: 2 * INSERT, USER: INSERT, ASSISTANT: 2 * INSERT},
    USER: {NONE: INSERT, SYSTEM: DELETE, ASSISTANT: INSERT},
    ASSISTANT: {NONE: DELETE, SYSTEM: 0, USER: DELETE},
}


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """States reached by inserting up to two messages, with cost and edits."""
    cost, edits = 0, ""
    for _ in range(3):
        yield state, cost, edits
        state, cost, edits = (ASSISTANT if state == USER else USER), cost + INSERT, edits + "I"


@lru_cache(maxsize=None)
def _moves(initial: str, fault: int) -> list[tuple[int, list[tuple[int, int, str]]]]:
    """For every state after a message: the states before it, each with the cheapest edits."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in NEXT:
        for state, cost, edits in _inserted(before):
            options = [(state, DELETE, "D")]
            if fault in (SOUND, TRUNCATED):
                extra = CUT_OFF if fault == TRUNCATED else 0
                options.append((ASSISTANT if state == USER else USER, RENAME + extra, "R"))
                if initial in NEXT[state]:
                    options.append((NEXT[state][initial], extra, "K"))
            for after, more, edit in options:
                found = cost + more, edits + edit
                best[after, before] = min(best.get((after, before), found), found)
    return [(after, [(before, *best[after, before]) for before in NEXT if (after, before) in best]) for after in NEXT]


class EditStream:
    """The cheapest edits of one conversation, given out as soon as they are certain.

    Equally cheap edits are told apart by their letters, the least string first.
    The surviving ways have different letters, none the beginning of another, and
    are kept in that order. So ties between whole unresolved strings are settled by
    their places, without reading them again.
    """

    def __init__(self, first_check: int = 64):
        # A node is its parent, how many nodes and ways need it, its edits and its message.
        self.root = [None, 1, "", None]
        self.ways = [(NONE, 0, self.root)]
        self.open, self.check = 0, first_check

    def _release(self, node: list) -> None:
        node[1] -= 1
        while not node[1] and node is not self.root:
            node = node[0]
            node[1] -= 1

    def add(self, initial: str, fault: int, message: object) -> list[tuple[str, object]]:
        """Take the next message; return the (edits, message) pairs that cannot change any more."""
        places = {state: (place, cost, node) for place, (state, cost, node) in enumerate(self.ways)}
        found = []
        for after, options in _moves(initial, fault):
            ways = [(places[b][1] + cost, places[b][0], edits, places[b][2]) for b, cost, edits in options if b in places]
            if ways:
                found.append((after, min(ways, key=lambda way: way[:3])))
        # A way that costs more than a detour from another one cannot win any more.
        costs = {after: way[0] for after, way in found}
        found = [(after, way) for after, way in found if all(costs[x] + DETOUR[x][after] >= way[0] for x in costs if x != after)]
        found.sort(key=lambda item: item[1][1:3])
        old, self.ways = self.ways, []
        for after, (cost, _, edits, parent) in found:
            parent[1] += 1
            self.ways.append((after, cost, [parent, 1, edits, message]))
        for _, _, node in old:
            self._release(node)
        self.open += 1
        return self._certain() if self.open >= self.check else []

    def _path(self, node: list) -> list[list]:
        path = []
        while node is not self.root:
            path.append(node)
            node = node[0]
        return path[::-1]

    def _certain(self) -> list[tuple[str, object]]:
        """Move the root down to where the ways part. The next check comes when as
        much has piled up again as is left now, so checks cost little in all."""
        certain = []
        for node in self._path(self.ways[0][2]):
            if self.root[1] > 1:
                break
            self.root, node[0] = node, None
            certain.append((node[2], node[3]))
        self.open -= len(certain)
        self.check = 2 * self.open + 64
        return certain

    def finish(self) -> list[tuple[str, object]]:
        """The remaining edits; messages inserted at the very end come without a message."""
        ends = [
            (cost + more, place, edits, node)
            for place, (state, cost, node) in enumerate(self.ways) for end, more, edits in _inserted(state) if end in COMPLETE
        ]
        _, _, edits, node = min(ends, key=lambda end: end[:3])
        return [(n[2], n[3]) for n in self._path(node)] + ([(edits, None)] if edits else [])


def _conversation_rows(number: int, pairs: Iterator[tuple[str, object]], state: int) -> tuple[list[tuple], int, int]:
    """Edits as rows (place, edit, new role, message), the next place and the state reached."""
    rows = []
    for edits, message in pairs:
        for edit in edits:
            role = None
            if edit in "IR":
                role = "assistant" if state == USER else "user"
                state = ASSISTANT if state == USER else USER
            elif edit == "K":
                state = NEXT[state][message[1]]
            rows.append((number, edit, role, None if edit == "I" else message))
            number += 1
    return rows, number, state


def conversation_edits(messages: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit in order.

    ``messages`` has conv_id, turn, role, row_id and what :func:`describe_messages`
    adds. Returns conv_id, place, edit (K keep, R change the role, D delete, I insert
    an empty message), role (the new one after R and I), and of the message: row_id,
    fault, turn, whether its turn is new, and whether it may not follow the one before.
    """
    key = messages.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "place", "edit", "role", "row_id", "fault", "turn", "new_turn", "misplaced"]
    schema = f"conv_id {key}, place long, edit string, role string, row_id long, fault int, turn long, new_turn boolean, misplaced boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        stream, conversation, number, state, last = None, None, 0, NONE, (None, None)

        def close() -> None:
            if stream:
                out.extend((conversation, *row) for row in _conversation_rows(number, stream.finish(), state)[0])

        def batch() -> pa.RecordBatch:
            rows = [(c, place, edit, role, *((m[0], *m[2:]) if m else (None,) * 5)) for c, place, edit, role, m in out]
            out.clear()
            columns = list(zip(*rows)) if rows else [()] * len(names)
            kinds = [conversations_type, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        conversations_type = pa.int64()
        for part in batches:
            conversations_type = part.schema.field("conv_id").type
            for conv, turn, initial, fault, row_id in zip(*[part.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault", "row_id")]):
                if stream is None or conv != conversation:
                    close()
                    stream, conversation, number, state, last = EditStream(), conv, 0, NONE, (None, None)
                misplaced = last[1] is not None and last[1] + initial not in ("su", "ua", "au")
                message = (row_id, initial, fault, turn, turn is not None and turn != last[0], misplaced)
                last = turn, initial
                if certain := stream.add(initial, fault, message):
                    rows, number, state = _conversation_rows(number, certain, state)
                    out.extend((conversation, *row) for row in rows)
                if len(out) >= OUT_ROWS:
                    yield batch()
        close()
        if out:
            yield batch()

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "said", "row_id")
    return ordered.select("conv_id", F.col("turn").cast("long").alias("turn"), "initial", "fault", "row_id").mapInArrow(run, schema)


def describe_messages(messages: DataFrame) -> DataFrame:
    """Add what the repair needs to know instead of the text: its digest (said), the
    role's initial and the first fault that applies.

    A blank message has only white space, a duplicate repeats the role and text of an
    earlier message of its conversation, and a truncated one does not end with one of
    ``.!?``. A null text or role is empty.
    """
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), F.lit(1))
    rows = messages.select(
        "row_id", "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.md5(F.coalesce("text", F.lit(""))).alias("said"), end.alias("end")
    ).withColumn("initial", F.substring("role", 1, 1))
    earliest = rows.where("end != ''").groupBy("conv_id", "role", "said").agg(F.min(F.struct("turn", "row_id")).alias("first"))
    firsts = earliest.select(F.col("first.row_id").alias("first_id"))
    fault = F.when(F.col("end") == "", BLANK).when(F.col("first_id").isNull(), DUPLICATE).when(~F.col("end").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    return rows.join(firsts, rows["row_id"] == firsts["first_id"], "left").withColumn("fault", fault).drop("end", "first_id")


def _text_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's messages as ``role:text`` lines, read as a stream."""
    kind = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, conversation = None, None

        def row(conv, found) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv], id_type), pa.array([found.hexdigest()])], ["conv_id", "digest"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            pairs = zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist())
            for conv, lines in groupby(pairs, key=lambda pair: pair[0]):
                joined = "\n".join(line for _, line in lines).encode()
                if digest is None or conv != conversation:
                    if digest:
                        yield row(conversation, digest)
                    digest, conversation = hashlib.sha256(joined), conv
                else:
                    digest.update(b"\n" + joined)
        if digest:
            yield row(conversation, digest)

    lines = messages.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.select("conv_id", "line").mapInArrow(run, f"conv_id {kind}, digest string")


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edits of all conversations, and the messages that remain.

    ``messages`` has conv_id, turn (whole numbers; nulls come first), role and text;
    messages of one turn are ordered by role and text digest. The first table is that
    of :func:`conversation_edits`, the second has conv_id, place, role and text.
    Messages without a conv_id form one conversation. Repeated rows are duplicates.
    """
    spark = messages.sparkSession
    folder = run_folder(spark, "turns")
    messages.select("conv_id", "turn", "role", "text").withColumn("row_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/messages")
    stored = spark.read.parquet(f"{folder}/messages")
    conversation_edits(describe_messages(stored)).write.parquet(f"{folder}/edits")
    edits = spark.read.parquet(f"{folder}/edits")
    said = stored.select("row_id", F.coalesce("role", F.lit("")).alias("old_role"), "text")
    kept = edits.where("edit != 'D'").join(said, "row_id", "left")
    return edits, kept.select("conv_id", "place", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_audit(messages: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and what its repair looks like.

    Returns conv_id, gaps (turn numbers missing between the first and last), the
    numbers of blank, duplicate and truncated messages, illegal (neighbours that may
    not follow each other), cost and audit (the letters of all edits), and
    repaired_sha256, a digest of the repaired ``role:text`` lines.
    """
    edits, repaired = repair_conversations(messages)
    count = lambda condition: F.count(F.when(condition, 1))
    fault = F.col("fault")
    price = F.element_at(F.create_map(*[F.lit(x) for x in ("K", 0, "R", RENAME, "D", DELETE, "I", INSERT)]), F.col("edit"))
    price = price + F.when((fault == TRUNCATED) & (F.col("edit") != "D"), CUT_OFF).otherwise(0)
    letters = F.array_sort(F.collect_list(F.struct("place", "edit")))
    found = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        *[count(fault == i).alias(FAULTS[i]) for i in (BLANK, DUPLICATE, TRUNCATED)],
        count(F.col("misplaced")).alias("illegal"), F.sum(price).cast("long").alias("cost"),
        F.array_join(F.transform(letters, lambda x: x.edit), "").alias("audit"),
    )
    digests = _text_digests(repaired).withColumnRenamed("conv_id", "repaired_id")
    joined = found.join(digests, found["conv_id"].eqNullSafe(digests["repaired_id"]), "left")
    return joined.select(*found.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
