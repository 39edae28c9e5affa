"""The tree of first turns that conversations share, and the text that sharing them saves.

Conversations are sorted by their turns and cut into blocks. Each block becomes a tree in balanced
parentheses, which gives the nodes that lie inside it. Only the block's first and last conversation can
share nodes with other blocks; they go on, with what hangs off them, as the input of the next round,
until one block holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgledger.llm.parentheses import PathTree
from msgledger.llm.storage import write_once

#: Turns from which a block is full, and conversations that it holds at least.
BLOCK_TURNS, BLOCK_PATHS = 1 << 14, 8
#: Conversations that a partition holds on average from the second round on.
PARTITION_PATHS = 4096
_STEP = 16
_NO_ID = np.iinfo(np.int64).max
_TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# One kind of row has a depth (a finished node), one has ids (conversations that end at a shared node),
# and one has a path (a conversation that goes on to the next round).
_FOUND = pa.schema([
    ("block", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("depth", pa.int32()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), *[(name, pa.int64()) for name in _TOTALS],
    ("ends_sha256", pa.string()), ("ids", pa.binary()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64())),
    ("marks", pa.list_(pa.struct([("depth", pa.int32()), ("conv_id", pa.int64()),
                                  *[(name, pa.int64()) for name in _TOTALS]])))])
_FOUND_DDL = (
    "block string, key binary, parent_key binary, depth int, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ids binary, path binary, sizes array<long>, "
    "marks array<struct<depth:int,conv_id:long,n_convs:long,n_children:long,n_leaves:long,saved_tokens:long>>")


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (role, text), from one row per turn.

    Turns are in the order of ``turn``, null first, then of role and text. A null role or text is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as a row of turn digests, marked as ending at its last turn."""
    def digest(turn):
        role = F.coalesce(turn["role"], F.lit(""))
        whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, F.coalesce(turn["text"], F.lit("")))
        return F.substring(F.sha2(whole, 256), 1, 2 * _STEP)

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    zero = F.lit(0).cast("long")
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("sizes"),
        F.array(F.struct(F.size(turns).alias("depth"), F.col("conv_id").cast("long").alias("conv_id"),
                         F.lit(1).cast("long").alias("n_convs"), zero.alias("n_children"), zero.alias("n_leaves"),
                         zero.alias("saved_tokens"))).alias("marks"))


def _rows(size: int, **columns) -> pa.RecordBatch:
    """Output rows with the given columns, null in all others."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _FOUND],
        schema=_FOUND)


def _node_keys(tree: PathTree, paths: list[bytes]) -> list[bytes]:
    """A digest of all turns that lead to each node."""
    keys, before = [], None
    for depth, path in zip(tree.depth.tolist(), tree.path.tolist()):
        if path != before:
            before, digest = path, hashlib.sha256(paths[path][:max(depth - 1, 0) * _STEP])
        digest.update(paths[path][max(depth - 1, 0) * _STEP:depth * _STEP])
        keys.append(digest.digest()[:_STEP])
    return keys


def _encode(block: pa.Table, name: str, is_first: bool, is_last: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a block of sorted paths, and what goes on to the next round."""
    paths = block["path"].to_pylist()
    lengths = np.array([len(p) // _STEP for p in paths])
    tree = PathTree.of(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), lengths)
    size, keys = len(tree.depth), _node_keys(tree, paths)
    sizes = np.append(block["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False), 0)
    bytes_at = np.where(tree.depth > 0, sizes[(np.cumsum(lengths) - lengths)[tree.path] + tree.depth - 1], 0)

    marks = block["marks"].combine_chunks()
    owner = np.repeat(np.arange(len(paths)), marks.value_lengths().to_numpy(zero_copy_only=False))
    marks = {f.name: marks.flatten().field(f.name).to_numpy(zero_copy_only=False) for f in marks.type.value_type}
    marked = tree.above(tree.end[owner], marks["depth"].astype(np.int64))
    own = {total: np.zeros(size, np.int64) for total in _TOTALS}
    for total in _TOTALS:
        np.add.at(own[total], marked, marks[total])
    first_id = np.full(size, _NO_ID)
    np.minimum.at(first_id, marked, marks["conv_id"])

    number = np.arange(size)
    is_open = np.zeros(size, bool) if is_last else (number <= lengths[0]) | (tree.stop == size)
    convs, low = tree.sums(own["n_convs"]), tree.lowest(first_id)
    children = own["n_children"] + np.bincount(tree.parent[1:], minlength=size)
    leaves = tree.sums(own["n_leaves"] + (children == 0))
    saved = tree.sums(own["saved_tokens"] + (convs - 1) * bytes_at)

    ends: list[str | None] = [None] * size
    if is_first:  # each path is one conversation, so equal paths stand together in the order of their ids
        ends = [hashlib.sha256(b"").hexdigest()] * size
        cuts = np.flatnonzero(np.diff(tree.end, prepend=-1, append=size))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            node, ids = int(tree.end[a]), ",".join(map(str, marks["conv_id"][a:b].tolist())).encode()
            if is_open[node]:
                yield _rows(1, key=[keys[node]], conv_id=[int(marks["conv_id"][a])], ids=[ids])
            else:
                ends[node] = hashlib.sha256(ids).hexdigest()

    done = np.flatnonzero(~is_open)
    above = tree.parent[done]
    no_parent = above < 0
    yield _rows(len(done), block=[name] * len(done), key=[keys[i] for i in done.tolist()],
                parent_key=[None if i < 0 else keys[i] for i in above.tolist()], depth=tree.depth[done],
                conv_id=low[done], parent_conv_id=pa.array(low[above], mask=no_parent | is_open[above]),
                n_convs=convs[done], n_children=children[done], n_leaves=leaves[done], saved_tokens=saved[done],
                ends_sha256=[ends[i] for i in done.tolist()])
    if is_last:
        return
    hanging = done[is_open[above]]
    under = tree.parent[hanging]
    for total, values in (("n_convs", convs), ("n_children", np.ones(size, np.int64)), ("n_leaves", leaves),
                          ("saved_tokens", saved)):
        np.add.at(own[total], under, values[hanging])
    np.minimum.at(first_id, under, low[hanging])
    for row, on_path in ((0, is_open & (number <= lengths[0])), (len(paths) - 1, is_open & (number > lengths[0]))):
        if on_path.any():
            told = [{"depth": int(tree.depth[i]), "conv_id": int(first_id[i]), **{t: int(own[t][i]) for t in _TOTALS}}
                    for i in np.flatnonzero(on_path & (own["n_convs"] > 0)).tolist()]
            yield _rows(1, path=[paths[row]], sizes=[block["sizes"][row].as_py()], marks=[told])


def _blocks(batches: Iterable[pa.RecordBatch], block_turns: float) -> Iterator[pa.Table]:
    """Rows of ``batches``, in order, in full blocks."""
    held, turns, paths = [], 0, 0
    for batch in batches:
        start = 0
        for row, size in enumerate(batch["sizes"].value_lengths().to_pylist()):
            turns, paths = turns + size + 1, paths + 1
            if turns >= block_turns and paths >= BLOCK_PATHS:
                yield pa.Table.from_batches([*held, batch.slice(start, row + 1 - start)])
                held, turns, paths, start = [], 0, 0, row + 1
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of all its ids, which come in order and are never held together."""
    def row():
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "found": [digest.hexdigest()]})

    key = None
    for batch in batches:
        for next_key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if next_key == key:
                digest.update(b"," + ids)
                continue
            if key is not None:
                yield row()
            key, digest = next_key, hashlib.sha256(ids)
    if key is not None:
        yield row()


def prefix_nodes(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations`` (``conv_id``, ``turns`` of role and text).

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns, ``parent_conv_id``
    the ``conv_id`` of the sequence without its last turn. ``n_convs`` counts conversations that start so,
    ``n_children`` the different next turns, ``n_leaves`` the longest sequences from here on. ``saved_tokens``
    is the text, in UTF-8 bytes, that is saved if this and every longer sequence is kept once.
    ``ends_sha256`` is the digest of the ids, in order and joined by commas, of conversations without further turns.

    Null turns, roles and texts are empty, and a conversation without turns ends at depth 0. Rows without a
    ``conv_id`` are ignored, other columns too. No conversations give no rows. Ids must be unique. A task holds
    the digests of whole conversations, 24 bytes a turn, but never more than a block of them.
    """
    left, rounds, is_last = write_once(_paths(conversations), "conversation_paths"), [], False
    while not is_last:
        n_paths, n_turns = left.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0))).first()
        is_first, is_last = not rounds, n_turns <= block_turns or n_paths <= 2 * BLOCK_PATHS
        order = ["path", "conv_id"] if is_first else ["path"]
        if is_last:
            dealt = left.coalesce(1)
        elif is_first:
            dealt = left.repartitionByRange(*order)
        else:
            dealt = left.repartitionByRange(n_paths // PARTITION_PATHS + 1, *order)

        def encode(batches: Iterator[pa.RecordBatch], label=len(rounds), first=is_first,
                   last=is_last) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            for i, block in enumerate(_blocks(batches, float("inf") if last else block_turns)):
                yield from _encode(block, f"{label}-{part}-{i}", first, last)

        rounds.append(write_once(dealt.sortWithinPartitions(*order).select("path", "sizes", "marks")
                                 .mapInArrow(encode, _FOUND_DDL), "conversation_nodes"))
        left = rounds[-1].where("path is not null").select("path", "sizes", "marks")

    columns = ["conv_id", "depth", "parent_conv_id", *_TOTALS, "ends_sha256"]
    nodes = rounds[0].where("depth is not null")
    if len(rounds) > 1:
        ended = (rounds[0].where("ids is not null").select("key", "conv_id", "ids").repartition("key")
                 .sortWithinPartitions("key", "conv_id").select("key", "ids").mapInArrow(_hash_ids, "key binary, found string"))
        shared = reduce(DataFrame.unionByName, rounds[1:]).where("depth is not null").join(ended, "key", "left").withColumn(
            "ends_sha256", F.coalesce("found", F.sha2(F.lit(""), 256))).drop("found")
        shared = write_once(shared, "shared_conversation_nodes")
        nodes = nodes.unionByName(shared)
        # Parents that became known in a later round are looked up once per block, so no parent is a hot key.
        waiting = nodes.where("parent_conv_id is null and depth > 0").drop("parent_conv_id")
        parents = waiting.select("block", "parent_key").distinct().join(
            shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
        nodes = nodes.where("parent_conv_id is not null or depth = 0").select(columns).unionByName(
            waiting.join(parents, ["block", "parent_key"]).select(columns))
    return nodes.select(columns)
