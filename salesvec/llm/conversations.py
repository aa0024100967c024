"""Repair the structure of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  The cheapest edits are a shortest path over a
lattice: how many turns are done, and what may follow.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesvec.llm.staging import staged

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What has been written so far: nothing, a system turn, a user turn, an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {EMPTY: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
# Turns, or parts of a conversation, in one search of the lattice.
LAYERS = 64
# Turns gathered as one part of a conversation: 2 ** PART_BITS at most.
PART_BITS = 10


@lru_cache(maxsize=None)
def turn_edges(code: str) -> tuple:
    """Ways past one turn: ``(state before, state after, cost, edit)``.

    ``code`` is the turn's role, ``s``, ``u``, ``a`` or ``o`` for others, in
    upper case if the text is cut short, or ``x`` for one that must go.
    """
    edges = [(state, state, DELETE, "D") for state in AFTER]
    if code != "x":
        more = TRUNCATED if code.isupper() else 0
        edges += [(state, then, REROLE + more, "R") for state, (_, then) in AFTER.items()]
        edges += [(state, then, more, "K") for state, (role, then) in AFTER.items() if role == code.lower()]
        edges += [(EMPTY, SYSTEM, more, "K")] if code.lower() == "s" else []
    return tuple(edges)


INSERTIONS = tuple((state, then, INSERT, "I") for state, (_, then) in AFTER.items())
END = ((EMPTY, EMPTY, 0, ""), (ASSISTANT, EMPTY, 0, ""))


def cheapest_path(layers: list[tuple], start: int, end: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest way through all layers, the least audit among equals.

    Dijkstra's search runs from both ends.  Nodes are settled by cost, then by
    layers passed, so that edits without cost come in order too.  Once the two
    searches meet, they go on while another path of the same cost could cross.
    """
    n = len(layers)
    sides = []
    for origin, forward in (((0, start), True), ((n, end), False)):
        sides.append((forward, {origin: (0, "")}, [(0, 0, origin)], set()))
    best = None
    while sides[0][2] and sides[1][2] and (best is None or sides[0][2][0][0] + sides[1][2][0][0] <= best):
        forward, labels, heap, settled = min(sides, key=lambda side: side[2][0])
        cost, passed, node = heapq.heappop(heap)
        if node in settled:
            continue
        settled.add(node)
        other = sides[1 if forward else 0][1]
        layer, state = node
        audit = labels[node][1]
        along = layers[layer] if forward and layer < n else layers[layer - 1] if not forward and layer else ()
        for edges, step in ((INSERTIONS, 0), (along, 1)):
            for before, after, more, edit in edges:
                if (before if forward else after) != state:
                    continue
                to = (layer + step, after) if forward else (layer - step, before)
                label = (cost + more, audit + edit if forward else edit + audit)
                if to not in labels or label < labels[to]:
                    labels[to] = label
                    heapq.heappush(heap, (label[0], passed + step, to))
                    if to in other and (best is None or label[0] + other[to][0] < best):
                        best = label[0] + other[to][0]
    ahead, back = sides[0][1], sides[1][1]
    return min(((ahead[v][0] + back[v][0], ahead[v][1] + back[v][1]) for v in ahead.keys() & back.keys()), default=None)


@lru_cache(maxsize=1 << 16)
def cheapest_repair(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given as one code for each turn.

    In long conversations, stretches of turns are first solved for every state
    they may start and end in, and then stand for one layer each.
    """
    layers = [turn_edges(code) for code in codes]
    while len(layers) > LAYERS:
        stretches = [layers[i : i + LAYERS] for i in range(0, len(layers), LAYERS)]
        layers = [
            tuple((a, b, *path) for a in AFTER for b in AFTER if (path := cheapest_path(stretch, a, b))) for stretch in stretches
        ]
    return cheapest_path([*layers, END], EMPTY, EMPTY)


def written_turns(parts: list[str], audit: str) -> list[list[tuple[int | None, str | None]]]:
    """For each part of a conversation the turns to write: ``(turn, role)``.

    ``turn`` counts the part's turns that need not go; it is None for an
    inserted one.  ``role`` is None where the turn keeps its own.  Insertions
    belong to the turn that follows, or to the last part.
    """
    written, state, edits = [], EMPTY, iter(audit)
    for codes in parts:
        written.append([])
        kept = 0
        for code in codes:
            while (edit := next(edits)) == "I":
                role, state = AFTER[state]
                written[-1].append((None, role))
            if edit == "K" and code in "sS":
                state = SYSTEM
                written[-1].append((kept, None))
            elif edit != "D":
                role, state = AFTER[state]
                written[-1].append((kept, None if edit == "K" else role))
            kept += code != "x"
    for _ in edits:
        role, state = AFTER[state]
        written[-1].append((None, role))
    return written


REPAIR = "cost long, audit string, written array<array<struct<turn:int,role:string>>>"


def _repair(parts: pd.Series) -> pd.DataFrame:
    """The repair of each conversation, given as the codes of its parts in order."""
    repairs = [(codes, *cheapest_repair("".join(codes))) for codes in parts]
    written = [
        [[{"turn": turn, "role": role} for turn, role in part] for part in written_turns(list(codes), audit)]
        for codes, _, audit in repairs
    ]
    return pd.DataFrame({"cost": [r[1] for r in repairs], "audit": [r[2] for r in repairs], "written": written})


def _turn_parts(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All different turns without their texts, and the same in parts of up to 1024 in order.

    Equal turns are counted first.  The rest is sorted over all tasks, so a
    conversation of any length spreads over them.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    same = ["conversation", "role", "digest"]
    at = ["timed", "turn"]
    counted = (
        turns.withColumns({"last": last, "initial": initial})
        .groupBy(*same, *at, "initial", (F.col("last") == "").alias("blank"), (~F.col("last").isin(".", "!", "?")).alias("cut"))
        .agg(F.count("*").cast("int").alias("copies"))
    )
    counted = staged(counted, "conversations")
    first = counted.where("not blank").groupBy(*same).agg(F.min(F.struct(*at)).alias("at")).select(*same, "at.*", F.lit(True).alias("first"))
    order = ["conversation", *at, "role", "digest"]
    placed = staged(
        counted.join(first, [*same, *at], "left")
        .withColumn("first", F.col("first").isNotNull())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "conversations",
    )
    turn = F.struct("place", "first", "initial", "cut", "copies", "role", "digest")
    parts = placed.groupBy("conversation", F.shiftright("place", PART_BITS).alias("part")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )

    def code(t: Column) -> Column:
        own = F.when(t["cut"], F.upper(t["initial"])).otherwise(t["initial"])
        return F.when(t["first"], F.concat(own, F.repeat(F.lit("x"), t["copies"] - 1))).otherwise(F.repeat(F.lit("x"), t["copies"]))

    kept = F.transform(F.filter("turns", lambda t: t["first"]), lambda t: F.struct(t["role"].alias("role"), t["digest"].alias("digest")))
    parts = parts.select(
        "conversation",
        "part",
        F.concat_ws("", F.transform("turns", code)).alias("codes"),
        F.concat_ws("", F.transform("turns", lambda t: F.repeat(t["initial"], t["copies"]))).alias("initials"),
        kept.alias("kept"),
    )
    return placed, staged(parts, "conversations")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken by number, those without one first, equal
    numbers by role and then by a digest of the text.  A missing role or text
    counts as one space, and rows without ``conv_id`` as one conversation.

    The first result has a row for each ``conv_id``: ``gaps`` in the numbers;
    turns by their first fault, ``blank``, ``duplicate`` (role and text seen
    before) or ``truncated`` (not ended by ``.``, ``!`` or ``?``); ``illegal``
    neighbours; and the ``cost`` and ``audit`` of the repair.  The audit has a
    letter for each edit: Keep, Delete, Rerole or Insert.  Blank and duplicate
    turns are deleted.  Roles count by their first letter.

    The second has the repaired turns: ``conv_id``, ``part`` and ``number`` (in
    this order), ``role`` and ``text``; the text of inserted turns is empty.

    Texts are only moved to their repaired turn.  One task gathers a few
    letters for each turn of a conversation, as its audit does.
    """
    missing = F.lit(" ")
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNotNull().alias("timed"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", missing).alias("role"),
        F.coalesce("text", missing).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    placed, parts = _turn_parts(turns)
    copies, blank, first = F.col("copies"), F.col("blank"), F.col("first")
    number = F.when(F.col("timed"), F.col("turn"))

    def total(count: Column, name: str) -> Column:
        return F.sum(count).cast("long").alias(name)

    counts = placed.groupBy("conversation").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps"),
        total(F.when(blank, copies).otherwise(0), "blank"),
        total(F.when(blank, 0).otherwise(copies - first.cast("int")), "duplicate"),
        total((first & F.col("cut")).cast("int"), "truncated"),
    )
    in_order = F.array_sort(F.collect_list(F.struct("part", "codes", "initials")))
    whole = parts.groupBy("conversation").agg(in_order.alias("parts"))
    initials = F.concat_ws("", "parts.initials")
    repaired = staged(
        whole.select(
            "conversation",
            "parts.part",
            (F.length(initials) - 1 - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))).cast("long").alias("illegal"),
            F.pandas_udf(_repair, REPAIR)("parts.codes").alias("repair"),
        ),
        "conversations",
    )
    summary = counts.join(repaired, "conversation").select(
        "conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit"
    )
    steps = repaired.select("conversation", F.explode(F.arrays_zip("part", "repair.written")).alias("step"))
    steps = steps.select("conversation", "step.part", "step.written").join(parts.select("conversation", "part", "kept"), ["conversation", "part"])
    steps = steps.select("conversation", "part", "kept", F.posexplode("written").alias("number", "step")).select(
        "conversation", "part", "number", F.col("step.role").alias("new_role"), F.get("kept", F.col("step.turn")).alias("kept")
    )
    texts = turns.groupBy("conversation", "role", "digest").agg(F.any_value("text").alias("text"))
    steps = steps.select("conversation", "part", "number", "new_role", "kept.role", "kept.digest")
    new_role = F.when(F.col("new_role") == "u", "user").when(F.col("new_role") == "a", "assistant")
    written = steps.join(texts, ["conversation", "role", "digest"], "left").select(
        "conversation.conv_id", "part", "number", F.coalesce(new_role, "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return summary, written


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256``: the digest of each conversation's ``role:text`` lines, joined by newlines.

    A digest has to read its text in order, so one task reads a conversation,
    but holds only a batch of it at a time.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _batch(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if digest is not None:
            yield _batch([(current, digest.hexdigest())], kind)

    def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, found = zip(*rows, strict=True) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found, pa.string())], ["conv_id", "sha256"])

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number").select("conv_id", "role", "text")
    return sorted_turns.mapInArrow(digests, StructType([turns.schema["conv_id"], StructField("sha256", StringType())]))
