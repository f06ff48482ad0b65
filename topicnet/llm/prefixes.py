"""Conversations as one tree of the turns they begin with.

Conversations that begin with the same turns can share what a model computes for
those turns. The tree has a node for each different beginning; the root is the
empty one. Texts are read once and become digests, and each turn gets a digest of everything up to it.

Most conversations soon go their own way. A count-min sketch never estimates a
digest below its true count, so an estimate of one proves that no other
conversation begins like this, nor with any longer beginning. What follows such a
turn is a chain of nodes of one conversation each, written where it is read. Only
the turns before it are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import stored
from topicnet.llm.shingles import mixed

# A beginning's two digests are sums of its turns' hashes times powers of these odd numbers.
BASES = {"first": np.uint64(0x9E3779B97F4A7C15), "second": np.uint64(0xC2B2AE3D27D4EB4F)}
NODE = list(BASES)
SKETCH_ROWS, CELLS_A_TURN, MOST_CELLS = 3, 4, 1 << 23
BLOCK = 1 << 20  # cells of the sketch summed together
COLUMNS = "conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256".split(", ")

Rows = dict[str, np.ndarray]


def _rows(batch: pa.RecordBatch) -> Rows:
    rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
    return rows | {name: rows[name].view(np.uint64) for name in NODE}


def _batch(rows: Rows, names: list[str]) -> pa.RecordBatch:
    rows = rows | {name: rows[name].view(np.int64) for name in NODE}
    return pa.RecordBatch.from_arrays([pa.array(rows[name]) for name in names], names)


def _continue(rows: Rows, which: np.ndarray | slice, before: dict) -> None:
    """Turns counted from the start of a conversation's piece, counted from the end of its earlier turns ``before``."""
    for name, base in BASES.items():
        rows[name][which] = rows[name][which] * base ** np.uint64(before["depth"]) + before[name]
    for name in ("depth", "so_far"):
        rows[name][which] += before[name]


def _end(rows: Rows) -> dict:
    return {name: rows[name][-1] for name in ("conv_id", "depth", "so_far", *NODE)}


def _group_starts(rows: Rows) -> np.ndarray:
    """For each row, the first row of its conversation in this batch."""
    conv = rows["conv_id"]
    new = np.append(True, conv[1:] != conv[:-1])
    return np.maximum.accumulate(np.where(new, np.arange(len(conv)), 0))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns with their depth, digests and bytes so far, counted from the start of the task."""
    names = ["piece", "conv_id", "depth", *NODE, "size", "so_far", "last"]
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows, piece = _rows(batch), np.full(len(batch), TaskContext.get().partitionId())
        start = _group_starts(rows)
        depth = np.arange(len(batch)) - start + 1
        rows |= {"piece": piece, "depth": depth, "so_far": rows["size"]}
        for name in ("so_far", *NODE):
            terms = rows[name] * BASES[name] ** depth.astype(np.uint64) if name in BASES else rows[name]
            sums = np.cumsum(terms, dtype=terms.dtype)
            rows[name] = sums - (sums - terms)[start]
        rows["last"] = np.append(start[1:] != start[:-1], True)
        if held and held["conv_id"][-1] == rows["conv_id"][0]:
            held["last"][-1] = False
            _continue(rows, start == 0, _end(held))
        if held:
            yield _batch(held, names)
        held = rows
    if held:
        yield _batch(held, names)


def _borders(turns: DataFrame) -> tuple[dict[int, dict], dict[int, int], int]:
    """What pieces continue: by piece, the end of its first conversation's earlier turns; the last conversation, if it goes on; all turns.

    Gathers one row for each task of the step before.
    """
    end = F.max(F.struct("conv_id", "depth", "so_far", *NODE)).alias("end")
    pieces = turns.groupBy("piece").agg(F.min("conv_id").alias("start"), end, F.count(F.lit(1)).alias("n")).orderBy("piece").collect()
    earlier, goes_on, before = {}, {}, None
    for piece in pieces:
        rows = {name: np.array([value]) for name, value in piece["end"].asDict().items()}
        rows |= {name: rows[name].view(np.uint64) for name in NODE}
        if before and before[1]["conv_id"] == piece["start"]:
            goes_on[before[0]], earlier[piece["piece"]] = piece["start"], before[1]
            if piece["end"]["conv_id"] == piece["start"]:
                _continue(rows, slice(None), before[1])
        before = piece["piece"], _end(rows)
    return earlier, goes_on, sum(piece["n"] for piece in pieces)


def _cells(rows: Rows, width: int) -> np.ndarray:
    """The digest's cell in each row of the sketch."""
    row = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    return (mixed(rows["first"] + row * mixed(rows["second"])) % np.uint64(width) + row * np.uint64(width)).astype(np.int64)


def _sketch(turns: DataFrame, joined, width: int) -> np.ndarray:
    """How many beginnings fall into each cell; two stands for more. Its size doesn't depend on the input beyond ``MOST_CELLS``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> pa.RecordBatch:
            cells = np.sort(np.concatenate(found))
            parts = np.split(cells % BLOCK, np.searchsorted(cells, np.arange(BLOCK, SKETCH_ROWS * width, BLOCK)))
            kept = [(i, part.astype(np.uint32).tobytes()) for i, part in enumerate(parts) if len(part)]
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in kept], pa.int64()), pa.array([c for _, c in kept], pa.binary())], ["block", "cells"])

        found = []
        for batch in batches:
            found.append(_cells(joined(batch), width).ravel())
            if len(found) == 100:
                yield blocks()
                found = []
        if found:
            yield blocks()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, cells in zip(*(column.to_pylist() for column in batch.columns)):
                more = np.bincount(np.frombuffer(cells, np.uint32), minlength=BLOCK)
                sums[block] = np.minimum(sums.get(block, 0) + more, 2).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "cells"])

    counts = np.zeros(-(-SKETCH_ROWS * width // BLOCK) * BLOCK, np.uint8)
    schema = "block long, cells binary"
    for block, cells in turns.mapInArrow(place, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        counts[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(cells, np.uint8)
    return counts


def _screened(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, first, second, so_far, size, last, alone): ``alone`` follows a turn that proves its conversation unique."""
    earlier, goes_on, n = _borders(turns)

    def joined(batch: pa.RecordBatch) -> Rows:
        rows = {name: column.copy() for name, column in _rows(batch).items()}
        for piece in np.unique(rows["piece"]):
            here = rows["piece"] == piece
            if piece in goes_on:
                # The piece's last turn is not its conversation's last.
                rows["last"] &= ~(here & (rows["conv_id"] == goes_on[piece]))
            if piece in earlier:
                _continue(rows, here & (rows["conv_id"] == earlier[piece]["conv_id"]), earlier[piece])
        return rows

    width = min(1 << max(CELLS_A_TURN * n, 1024).bit_length(), MOST_CELLS)
    sketch = turns.sparkSession.sparkContext.broadcast(_sketch(turns, joined, width))
    names = ["conv_id", "depth", *NODE, "size", "so_far", "last", "alone"]

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = joined(batch)
                proven = sketch.value[_cells(rows, width)].min(0) == 1
                # Files may meet in a batch, so a turn counts as following only the turn just before it.
                follows = np.append(False, (np.diff(rows["conv_id"]) == 0) & (np.diff(rows["depth"]) == 1))
                start = np.maximum.accumulate(np.where(follows, 0, np.arange(len(batch))))
                sums = np.cumsum(proven)
                rows["alone"] = (sums - proven) - (sums - proven)[start] > 0
                yield _batch(rows, names)

    return stored(turns.mapInArrow(screen, "conv_id long, depth long, first long, second long, size long, so_far long, last boolean, alone boolean"))


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """(first, second, ends_sha256) from (first, second, conv_id): the hash of each node's ids, ascending and comma-joined.

    Ids are joined piece by piece over the cluster; a node's pieces then run through one hash, a batch at a time.
    """
    names = [*NODE, "conv_id", "ids"]

    def groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        first, second = (batch.column(name).to_numpy() for name in NODE)
        new = np.flatnonzero(np.append(True, (np.diff(first) != 0) | (np.diff(second) != 0)))
        return zip(new.tolist(), [*new[1:].tolist(), len(first)])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = list(groups(batch))
                ids = batch.column("conv_id").to_pylist()
                heads = batch.take(pa.array([a for a, _ in found]))
                yield pa.RecordBatch.from_arrays([*heads.columns, pa.array([",".join(map(str, ids[a:b])) for a, b in found])], names)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for first, second, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids"))):
                if (first, second) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (first, second), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield table(done)
            done = []
        yield table([(*node, state.hexdigest())] if node else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], [*NODE, "ends_sha256"])

    pieces = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = pieces.mapInArrow(join, "first long, second long, conv_id long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(digest, "first long, second long, ends_sha256 string")


def _hash(conv_id: Column) -> Column:
    return F.sha2(F.coalesce(conv_id.cast("string"), F.lit("")), 256)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: the different beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) names conversations that may have no turns. Columns:
    ``conv_id``, the smallest id that begins so, and ``depth``, the number of turns, name a node; ``parent_conv_id`` and
    ``depth`` - 1 its parent. ``n_convs`` counts conversations; ``n_children`` and ``n_leaves`` what follows. ``saved_tokens`` are
    the UTF-8 bytes of text that need not be computed again at or below the node; ``ends_sha256`` hashes the ids
    that end there.

    Turns go by ``turn``, null first, and equal ones by a hash. A null role or text is an empty one. Turns without
    a ``conv_id`` belong to no conversation. Without any conversation the result is empty. The sketch has ``MOST_CELLS``
    cells a row at most: with many more turns than that it proves less, and more turns are grouped exactly.
    """
    said = [F.coalesce(turns[name], F.lit("")) for name in ("role", "text")]
    slim = stored(
        turns.where("conv_id is not null").select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            F.xxhash64(*said).alias("first"),
            F.xxhash64(*said, F.lit(1)).alias("second"),
            F.octet_length(said[1]).cast("long").alias("size"),
        )
    )
    order = ["conv_id", "turn", *NODE]
    ordered = slim.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn")
    schema = "piece long, conv_id long, depth long, first long, second long, size long, so_far long, last boolean"
    seen = _screened(stored(ordered.mapInArrow(_follow, schema)))

    alone, last, own = F.col("alone"), F.col("last"), F.col("conv_id")
    chains = seen.where(alone).select(
        own, "depth", own.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), (~last).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), _hash(F.when(last, own)).alias("ends_sha256"),
    )

    columns = ["conv_id", "depth", *NODE, (F.col("so_far") - F.col("size")).alias("before"), "so_far", "last"]
    shared = seen.where(~alone).select(*columns)
    begun = shared.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        begun = begun.unionByName(ids.join(begun, "conv_id", "left_anti").withColumn("last", F.lit(True)))
    nothing = [F.lit(0).cast("long").alias(name) for name in ("depth", *NODE, "before", "so_far")]
    shared = shared.unionByName(begun.select("conv_id", *nothing, "last"))

    # The node belongs to its smallest conversation; the others save its bytes.
    ends = F.sum(last.cast("long")).alias("ends")
    owners = stored(shared.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n"), ends))
    owned = stored(shared.join(owners, NODE))
    mine = F.col("owner") == own
    of_others = F.max(F.when(~mine, F.struct("depth", "owner", "so_far"))).alias("theirs")
    has_leaf = F.max(mine & ((F.col("n") == 1) | last & (F.col("ends") == F.col("n")))).alias("leaf")
    split = stored(owned.groupBy("conv_id").agg(of_others, has_leaf))

    # A conversation's own nodes begin below the deepest node of others that it passes.
    their_depth, their_bytes = F.coalesce("theirs.depth", F.lit(-1)), F.coalesce("theirs.so_far", F.lit(0))
    parent = F.when(F.col("depth") == 0, None).when(F.col("depth") == their_depth + 1, F.col("theirs.owner")).otherwise(own)
    nodes = owned.join(split, "conv_id").groupBy(*NODE).agg(
        F.min(F.struct("conv_id", "depth", parent.alias("parent"))).alias("top"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum((~last & (their_depth <= F.col("depth"))).cast("long")).alias("n_children"),
        F.sum(F.col("leaf").cast("long")).alias("n_leaves"),
        F.sum(F.greatest(their_bytes - F.col("before"), F.lit(0))).alias("saved_tokens"),
        F.max(F.when(last, own)).alias("one_end"),
    )
    hashed = _hashed_ends(owned.where(last & (F.col("ends") > 1)))
    nodes = nodes.join(hashed, NODE, "left").select(
        "top.conv_id", "top.depth", F.col("top.parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", _hash(F.col("one_end"))).alias("ends_sha256"),
    )
    return nodes.unionByName(chains).select(*COLUMNS)
