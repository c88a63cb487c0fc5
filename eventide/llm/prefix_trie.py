"""A prefix tree of conversations, from bitmaps over the conversations of each shard.

A node is a distinct sequence of first turns. Its members are the conversations that start with
it, so a model that keeps the state of a node need not read those turns again for each member.

Conversations are dealt into shards by ranges of their ids. A shard has a bitmap for each pair of
position and turn, which says the conversations with that turn there. From the root down, a node's
bitmap is cut with those of its members' next turns, which gives its children; the numbers of bits
are the shard's members, and the conversations that end at the node are listed. Nodes of different
shards are the same if their turns have the same chained digest. A shard's part of each figure is a
sum, so busy nodes are added up from one row of each shard and no node's members come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import shuffle_partitions, written

#: Conversations of a shard at most, and turns after which a shard is closed.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 16
#: Bytes of a turn's and a node's digest.
DIGEST = 16

_ROOT = bytes(DIGEST)
_NODES = ("shard long, place int, parent int, size int, node binary, depth int, least long, "
          "members int, extended boolean, words int, ends string")


def turn_lists(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: conv_id, digests of its turns in order, and their words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    listed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.struct("turn", role.alias("role"), F.substring(F.unhex(digest), 1, DIGEST).alias("digest"),
                 F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("one"))
    if conversations is not None:
        listed = listed.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(listed.schema["one"].dataType).alias("one")))
    own = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("own"))
    return own.select("conv_id", F.col("own.digest").alias("digests"), F.col("own.words").alias("words"))


def shard_nodes(ids: list[int], digests: list[list[bytes]], words: list[list[int]]) -> dict[str, list]:
    """The nodes of a shard, each followed by its subtree; ``ids`` are in ascending order."""
    has: dict[tuple[int, bytes], int] = {}
    stops: dict[int, int] = {}
    for bit, own in enumerate(digests):
        for turn in enumerate(own):
            has[turn] = has.get(turn, 0) | 1 << bit
        stops[len(own)] = stops.get(len(own), 0) | 1 << bit
    out = {name: [] for name in ("parent", "node", "depth", "least", "members", "extended", "words", "ends")}
    waiting = [(-1, _ROOT, 0, (1 << len(ids)) - 1, 0)]
    while waiting:
        parent, node, depth, members, n_words = waiting.pop()
        ended = members & stops.get(depth, 0)
        left, place = members ^ ended, len(out["node"])
        listed = []
        while ended:
            bit = (ended & -ended).bit_length() - 1
            listed.append(str(ids[bit]))
            ended &= ended - 1
        for name, value in (("parent", parent), ("node", node), ("depth", depth),
                            ("least", ids[(members & -members).bit_length() - 1]),
                            ("members", members.bit_count()), ("extended", left > 0),
                            ("words", n_words), ("ends", ",".join(listed) if listed else None)):
            out[name].append(value)
        while left:
            bit = (left & -left).bit_length() - 1
            turn = digests[bit][depth]
            child = left & has[depth, turn]
            left ^= child
            waiting.append((place, hashlib.blake2b(node + turn, digest_size=DIGEST).digest(),
                            depth + 1, child, words[bit][depth]))
    size = [1] * len(out["node"])
    for place in range(len(size) - 1, 0, -1):
        size[out["parent"][place]] += size[place]
    return out | {"size": size, "place": list(range(len(size))), "shard": [ids[0]] * len(size)}


def _sharder(most: int):
    """Nodes of shards of up to ``most`` conversations, which come in ascending order."""
    kinds = {"shard": pa.int64(), "place": pa.int32(), "parent": pa.int32(), "size": pa.int32(),
             "node": pa.binary(), "depth": pa.int32(), "least": pa.int64(), "members": pa.int32(),
             "extended": pa.bool_(), "words": pa.int32(), "ends": pa.string()}

    def closed(own: list[tuple]) -> pa.RecordBatch:
        nodes = shard_nodes(*map(list, zip(*own)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[k], v) for k, v in kinds.items()], list(kinds))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, turns = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digests", "words"))):
                own.append(row)
                turns += len(row[1])
                if len(own) == most or turns >= SHARD_TURNS:
                    yield closed(own)
                    own, turns = [], 0
        if own:
            yield closed(own)

    return shards


def _summed(shard: pa.Table) -> pa.Table:
    """A shard's part of the figures of its nodes.

    A node is told of by the shard of its least member alone, so it counts once. All its other
    members would have read its last turn in vain.
    """
    shard = shard.sort_by("place")
    column = lambda name: shard[name].to_numpy()
    parent, end = column("parent"), np.arange(shard.num_rows) + column("size")
    first = column("least") == column("conv_id")
    leaf = first & ~shard["grown"].to_numpy()
    saved = column("words").astype(np.int64) * (column("members") - first)

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over subtrees, which are runs of rows."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[:-1]

    children = np.bincount(parent[first & (parent >= 0)], minlength=len(parent))
    parent_id = pa.array(column("conv_id")[parent], mask=parent < 0)
    return pa.table({"node": shard["node"], "depth": shard["depth"], "conv_id": shard["conv_id"],
                     "parent_conv_id": parent_id, "n_convs": pa.array(column("members"), pa.int64()),
                     "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(below(leaf), pa.int64()),
                     "saved_tokens": pa.array(below(saved), pa.int64())})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists, which come one after another in ascending order."""
    node, state = None, None

    def rows(nodes: list[bytes], hashes: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())],
                                          ["node", "ends_sha256"])

    for batch in batches:
        nodes, hashes = [], []
        for own, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if own == node:
                state.update(b",")
            else:
                if state:
                    nodes.append(node)
                    hashes.append(state.hexdigest())
                node, state = own, hashlib.sha256()
            state.update(ends.encode())
        yield rows(nodes, hashes)
    if state:
        yield rows([node], [state.hexdigest()])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """Every node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, null first, then role, then their digest; null role and text are
    empty. ``conversations`` may name further conv_ids, which then count even without turns; rows
    without a conv_id are left out. Without conversations the result is empty.

    Columns: conv_id, the node's smallest member; depth; parent_conv_id, that of its parent, null
    for the root; n_convs, its members; n_children; n_leaves, the childless nodes of its subtree;
    saved_tokens, the words of repeated turns in its subtree that a kept state saves; ends_sha256,
    the hash of the comma-joined ids of conversations that end here. A conversation's turns are
    held together as 20 bytes each.
    """
    spark = turns.sparkSession
    lists = (turn_lists(turns, conversations).repartitionByRange(shuffle_partitions(spark), "conv_id")
             .sortWithinPartitions("conv_id"))
    nodes = written(lists.mapInArrow(_sharder(shard_conversations), _NODES), "nodes")
    whole = nodes.groupBy("node").agg(F.min("least").alias("conv_id"), F.bool_or("extended").alias("grown"))
    parts = (nodes.drop("extended", "ends").join(whole, "node").groupBy("shard").applyInArrow(
        _summed, "node binary, depth int, conv_id long, parent_conv_id long, n_convs long, "
                 "n_children long, n_leaves long, saved_tokens long"))
    summed = parts.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    ends = (nodes.where("ends is not null").select("node", "shard", "ends")
            .repartition(shuffle_partitions(spark), "node").sortWithinPartitions("node", "shard")
            .select("node", "ends").mapInArrow(_hashed, "node binary, ends_sha256 string"))
    return (summed.join(ends, "node", "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
