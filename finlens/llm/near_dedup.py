"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. In each of several trees, a node splits
its documents by the value of a randomly selected minwise hash, so similar sets
tend to go the same way and unrelated ones part. Nodes that have become small
are compared exhaustively. Each tree finds most pairs; independent trees
together miss next to none. Comparisons in nodes use sketches; links are then
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.llm import text
from finlens.llm.bpe import binary_column
from finlens.llm.components import connected_components
from finlens.llm.scratch import stored

# Minwise hashes of a document. The low four bits of each make up the sketch that nodes compare ...
HASHES = 256
# ... and trees branch on the first ones, kept whole.
BRANCHING = 128
_MASKS, _MULTIPLIERS = np.random.default_rng(97).integers(0, 1 << 32, (2, HASHES), dtype=np.uint32) | np.array([[0], [1]], np.uint32)
_LOWEST_OF_FOUR = np.uint64(0x1111111111111111)
# One tree finds about 7 in 10 pairs of similarity 0.8, and more of closer ones.
TREES = 10
# Nodes of up to this many documents are compared exhaustively.
SMALL_NODE = 100
# Members of a large node of alike documents, about this many, that are compared with all its members.
PIVOTS = 16
# Branches that each other member takes by hashes in which it differs from all of these.
OWN_BRANCHES = 4
# A sketch estimate differs from the similarity by 0.026 as a rule; pairs this far below the threshold are given up.
MARGIN = 0.15
# Of pairs this far above it, a node names only enough to connect its documents.
SURE = 0.1
# Less sure pairs that a node names for each document at first; those left out have their turn if they still matter.
FIRST_PAIRS = 3


# --- sets -------------------------------------------------------------------


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 48-bit hashes, and where each text's end.

    A text of fewer words than a shingle has one shingle, of all its words.
    """
    low = text.ASCII_LOWER[data]
    starts, ends = text.runs(~text.ASCII_SPACE[data], offsets)
    hashes = text.span_hashes(low, starts, ends)
    rows = text.owners(starts, offsets)
    count = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    left = count[rows] - (np.arange(len(rows)) - first[rows])
    rolled = np.zeros(len(rows), np.uint64)
    for step in range(min(words, len(rows))):
        # Words past the end of the text count as nothing.
        term = text.mix(hashes[step:] + np.uint64(step + 1))
        rolled[: len(term)] += np.where(left[: len(term)] > step, term, 0)
    opens = (left >= words) | (np.arange(len(rows)) == first[rows])
    keys = np.sort(rows[opens].astype(np.uint64) << np.uint64(48) | text.mix(rolled[opens]) >> np.uint64(16))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys, np.arange(1, len(offsets), dtype=np.uint64) << np.uint64(48))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), 1 << 15):  # row numbers must fit beside the hashes
            rows = batch.slice(start, 1 << 15)
            for first, end, data, offsets in text.chunks(rows.column(1)):
                yield rows.slice(first, end - first), data, offsets


def describe(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same_a`` and ``same_b`` (equal for equal sets), ``hashes`` (minwise hashes, 32 bits each) and ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in _portions(batches):
            sets, ends = shingle_sets(data, offsets, words)
            counts = np.diff(ends, prepend=0)
            full = np.flatnonzero(counts)
            minwise = np.zeros((len(counts), HASHES), np.uint32)
            sums = np.zeros((2, len(counts)), np.uint64)
            if len(full):
                begins = (ends - counts)[full]
                short = (text.mix(sets) >> np.uint64(32)).astype(np.uint32)
                for i in range(HASHES):
                    permuted = (short ^ _MASKS[i]) * _MULTIPLIERS[i]
                    permuted = (permuted ^ permuted >> np.uint32(16)) * _MULTIPLIERS[i]
                    minwise[full, i] = np.minimum.reduceat(permuted, begins)
                for i in range(2):
                    sums[i, full] = np.add.reduceat(text.mix(sets + np.uint64(i << 50)), begins)
            low = (minwise & np.uint32(15)).astype(np.uint8)
            sketch = low[:, ::2] | low[:, 1::2] << 4
            row_ends = np.arange(1, len(counts) + 1)
            binaries = [binary_column(part.ravel(), row_ends * part.shape[1]) for part in (minwise[:, :BRANCHING], sketch)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(counts), *(pa.array(s.view(np.int64)) for s in sums), *binaries],
                names=["doc_id", "n_shingles", "same_a", "same_b", "hashes", "sketch"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, same_a long, same_b long, hashes binary, sketch binary")


def full_sets(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` (binary: sorted 64-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in _portions(batches):
            sets, ends = shingle_sets(data, offsets, words)
            yield pa.RecordBatch.from_arrays([rows.column(0), binary_column(sets, ends)], names=["doc_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles binary")


# --- trees ------------------------------------------------------------------


def _branches(node: Column) -> Column:
    """The child nodes of a document: one, and a second in every fourth node.

    On average a similar pair then shares one child, whatever the depth.
    """

    def child(number: int) -> Column:
        place = F.pmod(F.xxhash64(node, F.lit(number)), F.lit(BRANCHING)).cast("int")
        return F.xxhash64(node, place, F.substring("hashes", place * 4 + 1, F.lit(4)))

    second = F.when(F.pmod(F.xxhash64(node, F.lit(-1)), F.lit(4)) == 0, child(1))
    return F.explode(F.array_compact(F.array(child(0), second)))


def tree_blocks(described: DataFrame, trees: int) -> Iterator[DataFrame]:
    """Yields, level by level, the blocks to compare: ``doc_id`` and ``block``.

    A node is split on until it is small or keeps over half of the node above:
    then it holds many documents that are alike, which a split by any hash
    hardly parts. Its documents branch on by what is their own, see
    ``own_branches``.
    """
    total = described.count()
    rows = described.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).select("doc_id", F.lit(total).alias("above"), _branches(F.xxhash64("tree")).alias("node"))
    while True:
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        rows = stored(rows.join(sizes, "node"))
        large = F.col("size") > SMALL_NODE
        alike = F.col("size") * 2 > F.col("above")
        yield blocks(rows.filter(~large | alike)).select("doc_id", "block")
        if rows.filter(large).isEmpty():
            return
        hashes = described.select("doc_id", "hashes")
        split = rows.filter(large & ~alike).join(hashes, "doc_id").select("doc_id", F.col("size").alias("above"), _branches(F.col("node")).alias("node"))
        # Stored, as counting nodes and joining the counts would each compare documents with pivots anew.
        rows = split.union(stored(own_branches(blocks(rows.filter(large & alike)).join(hashes, "doc_id"))))


def blocks(nodes: DataFrame) -> DataFrame:
    """Small nodes as they are, large ones dealt at random into blocks that share a few pivots.

    Adds ``pivot`` and ``block`` to the rows of ``nodes``; a pivot has a row for each block of its node.
    """
    parts = F.ceil(F.col("size") / SMALL_NODE).cast("int")
    own = F.pmod(F.xxhash64("node", "doc_id"), parts)
    pivot = (parts > 1) & (F.pmod(F.xxhash64("doc_id", "node"), F.col("size")) < PIVOTS)
    member_of = F.when(pivot, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own.cast("int")))
    return nodes.select("doc_id", "node", "size", pivot.alias("pivot"), F.explode(member_of).alias("part")).withColumn("block", F.xxhash64("node", "part")).drop("part")


def own_branches(members: DataFrame) -> DataFrame:
    """The child nodes of documents in large nodes of alike ones: ``doc_id``, ``above`` and ``node``.

    What most documents of the node share is in its pivots too. A document
    takes its branches by the first hashes, in an order that the node sets, in
    which it differs from every pivot. Two documents that are closer to each
    other than to the rest agree in such hashes and meet again in a small node.
    ``members`` has the columns of ``blocks`` and ``hashes``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, keys in _whole_blocks(batches):
            ids, nodes, sizes = (rows.column(i).to_numpy() for i in (1, 2, 3))
            pivots = rows.column(4).to_numpy(zero_copy_only=False)
            hashes = text.buffers(rows.column(5))[0].view(np.uint32).reshape(len(rows), BRANCHING)
            cuts = np.flatnonzero(np.diff(keys)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                node = nodes[first : first + 1].view(np.uint64)
                places = np.argsort(text.mix(node + np.arange(BRANCHING, dtype=np.uint64)))
                values = hashes[first:end, places]
                own = np.ones(values.shape, bool)
                for pivot in values[pivots[first:end]]:
                    own &= values != pivot
                row, place = np.nonzero(own & (np.cumsum(own, axis=1) <= OWN_BRANCHES))
                children = text.mix(text.mix(node + places[place].astype(np.uint64)) + values[row, place])
                yield pa.RecordBatch.from_arrays([pa.array(ids[first:end][row]), pa.array(sizes[first:end][row]), pa.array(children.view(np.int64))], names=["doc_id", "above", "node"])

    return _by_block(members, "node", "size", "pivot", "hashes").mapInArrow(run, "doc_id long, above long, node long")


def _connecting(pairs: np.ndarray, estimates: np.ndarray, sure: float) -> list[int]:
    """Which pairs to name at first: of sure ones enough to connect what they connect, of others each document's closest."""
    roots: dict[int, int] = {}

    def root(x: int) -> int:
        while roots.setdefault(x, x) != x:
            roots[x] = x = roots[roots[x]]
        return x

    order = np.argsort(-estimates, kind="stable")
    named, count = [], dict.fromkeys(np.unique(pairs).tolist(), 0)
    for i, (a, b), estimate in zip(order.tolist(), pairs[order].tolist(), estimates[order].tolist(), strict=True):
        if estimate < sure and min(count[a], count[b]) >= FIRST_PAIRS:
            continue
        root_a, root_b = root(a), root(b)
        if root_a != root_b:
            named.append(i)
            if estimate >= sure:
                roots[root_b] = root_a
            else:
                count[a] += 1
                count[b] += 1
    return named


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``block``, their first column, in portions that cut no block, and the blocks."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        # The last block may go on in the next batch.
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[0].column(0)[0].as_py() != keys[0]):
            rows = pa.concat_batches([*held, batch.slice(0, last)])
            yield rows, rows.column(0).to_numpy()
            held = []
        elif last:
            yield batch.slice(0, last), keys[:last]
        held.append(batch.slice(last))
    if held:
        rows = pa.concat_batches(held)
        yield rows, rows.column(0).to_numpy()


def _close_pairs(rows: pa.RecordBatch, keys: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs within blocks whose sketches are close, and their estimates."""
    sizes, parts = rows.column(2).to_numpy(), rows.column(3).to_numpy()
    data, _ = text.buffers(rows.column(4))
    sketches = data.reshape(len(rows), HASHES // 2).view(np.uint64)
    pairs, estimates = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
    at = np.arange(len(keys))
    for distance in range(1, len(keys)):
        at = at[: np.searchsorted(at, len(keys) - distance)]
        at = at[keys[at] == keys[at + distance]]
        if not len(at):
            break
        # Sets of too different size cannot be similar.
        left, right = sizes[at], sizes[at + distance]
        fitting = at[(np.minimum(left, right) >= threshold * np.maximum(left, right) - 1e-6) & (parts[at] != parts[at + distance])]
        for some in np.array_split(fitting, len(fitting) // 8192 + 1):
            unlike = sketches[some] ^ sketches[some + distance]
            unlike |= unlike >> np.uint64(2)
            unlike |= unlike >> np.uint64(1)
            alike = 1 - np.bitwise_count(unlike & _LOWEST_OF_FOUR).sum(axis=1) / HASHES
            alike = (alike * 16 - 1) / 15  # unrelated hashes agree in four bits once in 16
            close = alike >= threshold - MARGIN
            pairs.append(np.stack([some[close], some[close] + distance], axis=1))
            estimates.append(alike[close])
    return np.concatenate(pairs), np.concatenate(estimates)


def _by_block(members: DataFrame, *columns: str) -> DataFrame:
    return members.select("block", "doc_id", *columns).repartition("block").sortWithinPartitions("block")


def compare_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """Compares the sketches of all documents of each block; names enough close pairs to find most components.

    ``members`` has ``block``, ``doc_id``, ``n_shingles`` and ``sketch``. Returns ``a`` < ``b`` and ``estimate``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, keys in _whole_blocks(batches):
            pairs, estimates = _close_pairs(rows, keys, threshold)
            named = _connecting(pairs, estimates, threshold + SURE)
            ids = np.sort(rows.column(1).to_numpy()[pairs[named]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.array(estimates[named])], names=["a", "b", "estimate"])

    ordered = _by_block(members.withColumn("own", F.col("doc_id")), "n_shingles", "own", "sketch")
    return ordered.mapInArrow(run, "a long, b long, estimate double")


def open_members(members: DataFrame, threshold: float) -> DataFrame:
    """``block`` and ``doc_id`` of the documents that are close to one of another ``component`` in their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, keys in _whole_blocks(batches):
            yield rows.select(["block", "doc_id"]).take(pa.array(np.unique(_close_pairs(rows, keys, threshold)[0])))

    return _by_block(members, "n_shingles", "component", "sketch").mapInArrow(run, "block long, doc_id long")


# --- confirmation -----------------------------------------------------------


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets have ``percent`` of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(side.as_buffer(), np.int64) for side in (left, right))
                both = np.sort(np.concatenate([left, right]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set").mapInArrow(run, "a long, b long")


def _shared(sets: list[np.ndarray], width: int = 1 << 16) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(distinct), width):
        first, end = np.searchsorted(shingle, [start, start + width])
        has = np.zeros((len(sets), min(width, len(distinct) - start)), np.float32)
        has[owner[first:end], shingle[first:end] - start] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def confirm_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Compares the full sets of all documents of each block; gives one link (``a``, ``b``) for each two components linked.

    ``members`` has ``block``, ``doc_id``, ``component`` and ``shingles``. A task holds the sets of one block at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, keys in _whole_blocks(batches):
            ids, components = rows.column(1).to_numpy(), rows.column(2).to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                sets = [np.frombuffer(s.as_buffer(), np.int64) for s in rows.column(3)[first:end]]
                sizes, parts, shared = np.array([len(s) for s in sets]), components[first:end], _shared(sets)
                linked = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) & (parts[:, None] < parts)
                pairs = np.argwhere(linked)
                if len(pairs):
                    _, one = np.unique(parts[pairs], axis=0, return_index=True)
                    found = ids[first:end][pairs[one]]
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return _by_block(members, "component", "shingles").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, trees: int = TREES) -> DataFrame:
    """Links documents whose shingle sets have ``percent`` of their union in common.

    Words are what stands between ASCII white space, A-Z in lower case; a
    shingle has ``words`` words. Returns one row per row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links,
    itself included) and ``kept`` (``doc_id`` is ``component_id``). Documents
    without words link with nothing. Documents of equal sets are compared as
    one. Other columns are ignored; rows without a ``doc_id`` stay alone.

    The search is randomised: a single link close to the threshold can be
    missed, if nothing else connects its two documents.
    """
    described = stored(describe(documents, words))
    same = ["same_a", "same_b", "n_shingles"]
    groups = described.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    single = stored(groups.join(described.select("doc_id", "hashes", "sketch").dropDuplicates(["doc_id"]), groups["first_id"] == described["doc_id"]).drop("first_id"))

    sketched = single.select("doc_id", "n_shingles", "sketch")
    threshold = percent / 100
    levels = list(tree_blocks(single.select("doc_id", "hashes"), trees))
    members = levels[0]
    for level in levels[1:]:
        members = members.union(level)
    pairs = stored(compare_blocks(members.join(sketched, "doc_id"), threshold).groupBy("a", "b").agg(F.max("estimate").alias("estimate")))

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(full_sets(documents.select("doc_id", "text").join(involved, "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]))
    # The closest pair of each document connects most; then all close documents of a block that are still apart are compared.
    closest = pairs.withColumn("place", F.row_number().over(Window.partitionBy("b").orderBy(F.desc("estimate"), "a"))).filter("place = 1")
    links = stored(confirm(closest, sets, percent))
    components = stored(connected_components(links))
    labelled = sketched.join(involved, "doc_id", "left_semi").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    unsettled = stored(open_members(members.join(labelled, "doc_id"), threshold))
    late = confirm_blocks(unsettled.join(labelled.select("doc_id", "component"), "doc_id").join(sets, "doc_id"), percent)
    # Components stand for the links they came from, which leaves few rounds.
    components = connected_components(stored(components.toDF("a", "b").union(late)))

    component_of = single.join(components, single["doc_id"] == components["node"], "left").select(*same, F.coalesce("component", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.select("doc_id", *same).join(component_of, same, "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
