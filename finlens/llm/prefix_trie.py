"""Prefix trie of conversations: which openings they share, and how much text that repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm.digests import joined_sha256
from finlens.llm.radix_tree import Node, insert
from finlens.llm.scratch import stored

# Bytes of a turn's id: 4 for the length of its text, 12 of a hash of role and text.
WIDTH = 16
KEYS_PER_PARTITION = 50_000
NODE_SCHEMA = "path binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"


def turn_ids(role: F.Column, text: F.Column) -> F.Column:
    """Big-endian id of a turn's role and text, in hexadecimal; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.lpad(F.hex(F.length(text)), 8, "0"), F.substring(content, 1, 2 * WIDTH - 8))


def conversation_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's turn ids in order, as one binary key. Of its rows, only ids are gathered."""
    ids = turns.select("conv_id", F.struct("turn", turn_ids(F.col("role"), F.col("text")).alias("id")).alias("at"))
    joined = ids.groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("at"))["id"], "")).alias("key"))
    every = conversations.select("conv_id").distinct().join(joined, "conv_id", "left")
    return every.select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"))


def ending_hashes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """For keys of several conversations: the hash of their ids, which travel in blocks of up to 1,000."""
    several = groups.filter("n_convs > 1").select("digest")
    block = F.floor(F.col("conv_id") / 1000).alias("block")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = members.join(several, "digest").groupBy("digest", block).agg(F.array_join(ids, ",").alias("ids"))
    return joined_sha256(blocks, "digest", "block", "ids", ",")


def shared_borders(placed: DataFrame) -> DataFrame:
    """What each sorted partition shares with its neighbours.

    ``before`` is the number of turns that its first key begins with like the
    last key before it (-1 for the first partition), ``continued`` whether the
    next key begins with its last key. One row per partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [edge for batch in batches for edge in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
        if not edges:
            return
        before, continued = [-1], []
        for (_, _, last), (_, first, _) in zip(edges, edges[1:], strict=False):
            same, shorter = 0, min(len(last), len(first))
            while same < shorter and last[same : same + WIDTH] == first[same : same + WIDTH]:
                same += WIDTH
            before.append(same // WIDTH)
            continued.append(same == len(last))
        columns = [pa.array([e[0] for e in edges], pa.int32()), pa.array(before, pa.int64()), pa.array([*continued, False])]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "before", "continued"])

    edges = placed.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    return edges.repartition(1).sortWithinPartitions("part").mapInArrow(run, "part int, before bigint, continued boolean")


def trie_nodes(root: Node, before: int, continued: bool) -> dict[str, list]:
    """The trie nodes of one partition's keys, parents first and in the order of keys.

    The radix tree branches at any byte; a node is made wherever a whole turn
    ends. The first ``before + 1`` nodes also stand in the partition before,
    which counts them; counts of the same node in several partitions add up.
    """
    paths, parents, depths, lengths, convs, owners, ends = [b""], [-1], [0], [0], [0], [None], [None]
    waiting = [(root, b"", 0)]
    while waiting:
        node, begun, current = waiting.pop()
        path = begun + node.shared
        for at in range(0, len(path) - WIDTH + 1, WIDTH):
            turn = path[at : at + WIDTH]
            paths.append(hashlib.blake2b(paths[current] + turn, digest_size=16).digest())
            parents.append(current)
            depths.append(depths[current] + 1)
            lengths.append(int.from_bytes(turn[:4]))
            convs.append(0)
            owners.append(None)
            ends.append(None)
            current = len(paths) - 1
        if node.value is not None:
            convs[current], owners[current], ends[current] = node.value
        begun = path[len(path) - len(path) % WIDTH :]
        waiting.extend((child, begun + bytes([byte]), current) for byte, child in reversed(list(node.items())))

    n = len(paths)
    counted = [i > before for i in range(n)]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    is_leaf = [True] * n
    is_leaf[-1] = not continued
    for i in range(n - 1, -1, -1):
        leaves[i] += is_leaf[i]
        saved[i] += (convs[i] - counted[i]) * lengths[i]
        parent = parents[i]
        if parent >= 0:
            is_leaf[parent] = False
            children[parent] += counted[i]
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
            convs[parent] += convs[i]
            owners[parent] = owners[i] if owners[parent] is None else min(owners[parent], owners[i])
    return {
        "path": paths, "parent": [paths[p] if p >= 0 else None for p in parents], "depth": depths, "conv_id": owners, "n_convs": convs,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": ends}


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trees: dict[int, tuple[Node, int, bool]] = {}
    for batch in batches:
        for part, before, continued, key, *ending in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if part not in trees:
                trees[part] = (Node(), before, continued)
            insert(trees[part][0], key, tuple(ending))
    kinds = [pa.binary()] * 2 + [pa.int64()] * 6 + [pa.string()]
    for tree in trees.values():
        nodes = trie_nodes(*tree)
        columns = [pa.array(values, kind) for values, kind in zip(nodes.values(), kinds, strict=True)]
        yield from pa.table(columns, names=list(nodes)).to_batches(max_chunksize=10_000)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations.

    ``turns`` has conv_id, turn (its order; null first), role and text; null
    role or text counts as empty, and rows of equal turn are ordered by an id
    of their content. ``conversations`` can name further conv_ids, without
    turns. Other columns are ignored; no conversations give no rows.

    Each distinct sequence of first turns is a node, the empty one the root.
    Returns ``conv_id`` (the smallest conversation that begins so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes at or below it), ``saved_tokens``
    (characters that storing each shared turn once saves, at or below it) and
    ``ends_sha256`` (hash of the comma-joined ids of the conversations that
    end here).

    Equal conversations are counted first. The distinct ones are sorted and
    dealt by ranges, so a common opening is spread over many tasks; each task
    grows a radix tree over its range. Memory grows with the turns of the
    longest conversation, at a few dozen bytes each.
    """
    members = stored(conversation_keys(turns, conversations if conversations is not None else turns).withColumn("digest", F.unhex(F.md5("key"))))
    groups = stored(members.groupBy("digest", "key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    keys = groups.join(ending_hashes(members, groups), "digest", "left").withColumn(
        "ends", F.coalesce("sha256", F.sha2(F.col("conv_id").cast("string"), 256)))
    partitions = 1 + groups.count() // KEYS_PER_PARTITION
    placed = stored(keys.repartitionByRange(partitions, "key").withColumn("part", F.spark_partition_id()))
    bordered = placed.join(F.broadcast(shared_borders(placed)), "part")
    partial = bordered.select("part", "before", "continued", "key", "n_convs", "conv_id", "ends").mapInArrow(_grow, NODE_SCHEMA)
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(partial.groupBy("path", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
