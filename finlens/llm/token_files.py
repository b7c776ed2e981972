"""Token ids of a corpus in compressed files.

Ids are written with canonical Huffman codes of limited length, made from the
id counts of the whole corpus. A written folder holds two Parquet tables:

``codes``   one row: ``lengths`` (binary, one byte per id: code length, 0 for
            ids that never occur). Codes are canonical: shorter first, then by
            id, so the lengths are the whole code book.
``blocks``  one row per block of whole documents, in ascending document order:
            ``part`` and ``block`` (their order), ``before`` (ids of the part's
            earlier blocks), ``doc_ids`` and ``doc_tokens`` (arrays),
            ``checkpoints`` (array: bit offset of every 256th id of each
            document) and ``bits`` (binary, most significant bit first; each
            document begins at a whole byte).

A block decodes by itself, and all its checkpoints decode side by side.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from finlens.llm import text
from finlens.llm.bpe import binary_column
from finlens.llm.pieces import PieceCache
from finlens.llm.scratch import scratch_folder

MAX_CODE_BITS = 20
CHECKPOINT_EVERY = 256
# Below this, letters are composed already and lower-case one by one.
LATIN_END = "\u0250"
PIECES = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Ids in a block; a longer document has a block of its own. Working arrays take about 100 bytes for each id.
BLOCK_IDS = 1 << 19


# --- encoding texts ---------------------------------------------------------


@functools.cache
def _byte_letters() -> dict[int, str]:
    """The letters byte-level vocabularies write bytes with: printable ones stand for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@functools.cache
def _encoder(tokenizer_file: str) -> PieceCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model, letters = tokenizer.model, _byte_letters()

    def encode(words: list[bytes]) -> list[list[int]]:
        """Latin words without apostrophes are cut here and go straight to the model, several times as fast; others take all steps."""
        found: list[list[int] | None] = []
        rest = []
        for word in words:
            whole = word.decode("utf-8")
            if max(whole) < LATIN_END and whole.isprintable() and "'" not in whole and "<|" not in whole:
                found.append([token.id for piece in PIECES.findall(whole.lower()) for token in model.tokenize(piece.encode().decode("latin-1").translate(letters))])
            else:
                found.append(None)
                rest.append(whole)
        others = iter(tokenizer.encode_batch(rest, add_special_tokens=False))
        return [next(others).ids if ids is None else ids for ids in found]

    return PieceCache(encode)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and starts and ends of words; a full stop or comma after an ASCII letter stands alone."""
    low = text.ASCII_LOWER[data]
    spelled = data if b"<|" in data.tobytes() else low  # special tokens count as such only when spelled exactly
    starts, ends = text.runs(~text.ASCII_SPACE[data], offsets)
    final = low[ends - 1]
    apart = (ends - starts > 1) & ((final == ord(".")) | (final == ord(",")))
    previous = low[np.maximum(ends - 2, 0)]
    apart &= (previous >= ord("a")) & (previous <= ord("z"))
    marks = ends[apart] - 1
    starts = np.concatenate([starts, marks])
    ends = np.concatenate([np.where(apart, ends - 1, ends), marks + 1])
    order = np.argsort(starts, kind="stable")
    return spelled, starts[order], ends[order]


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, the token ids of their texts with ``end_id`` after each, and where each text's ids end."""
    cache = _encoder(tokenizer_file)
    for batch in batches:
        for first, end, data, offsets in text.chunks(batch.column(1)):
            spelled, starts, ends = words(data, offsets)
            ids, counts = cache.lookup(spelled, starts, ends)
            bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets[1:])]
            yield batch.column(0).slice(first, end - first), np.insert(ids, bounds, np.uint32(end_id)), bounds + np.arange(1, end - first + 1)


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, unsigned 32-bit little-endian) of every text with ``end_id`` after it.

    ``tokenizer_file`` is a file of the tokenizers library for a vocabulary
    that lower-cases and drops white space; texts are encoded word by word. A
    null or empty text has ``end_id`` alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, ends in _encoded(batches, tokenizer_file, end_id):
            yield pa.RecordBatch.from_arrays([doc_ids, binary_column(ids, ends)], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


# --- code book --------------------------------------------------------------


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``limit`` bits (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} different ids do not fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    level, single = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        joined = np.concatenate([weights, packages])
        order = np.argsort(joined, kind="stable")
        level = joined[order]
        single.append(order < len(used))
    taken, depth = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for alone in reversed(single):
        own = int(alone[:taken].sum())
        depth[:own] += 1
        taken = 2 * (taken - own)
    lengths[used] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of every id: counted upwards, shorter codes first, then by id."""
    order = np.lexsort([np.arange(len(lengths)), lengths])
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.int64)
    steps = np.int64(1) << (MAX_CODE_BITS - lengths[order].astype(np.int64))
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_CODE_BITS - lengths[order].astype(np.int64))
    return codes


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value of the next ``MAX_CODE_BITS`` bits: the id, and its code length."""
    order = np.lexsort([np.arange(len(lengths)), lengths])
    order = order[lengths[order] > 0]
    ids = np.repeat(order.astype(np.uint32), 1 << (MAX_CODE_BITS - lengths[order].astype(np.int64)))
    ids = np.concatenate([ids, np.zeros((1 << MAX_CODE_BITS) - len(ids), np.uint32)])
    return ids, lengths[ids].astype(np.int64)


def pack(ids: np.ndarray, ends: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents' bits, each from a whole byte on.

    ``ends`` counts ids. Returns the bytes and each id's bit offset.
    """
    sizes = lengths[ids].astype(np.int64)
    bits = np.concatenate([[0], np.cumsum(sizes)])
    counts = np.diff(ends, prepend=0)
    begins = bits[ends - counts]
    byte_ends = np.cumsum((bits[ends] - begins + 7) // 8)
    at = bits[:-1] + np.repeat(8 * np.concatenate([[0], byte_ends[:-1]]) - begins, counts)
    out = np.zeros(int(byte_ends[-1]) // 4 + 2 if len(ends) else 0, np.uint64)
    if len(ids):
        word = at >> 5
        values = codes[ids].astype(np.uint64) << (64 - (at & 31) - sizes).astype(np.uint64)
        # Codes never overlap, so adding their halves up sets each bit once.
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[heads]] += np.add.reduceat(values >> np.uint64(32), heads)
        out[word[heads] + 1] += np.add.reduceat(values & np.uint64(0xFFFFFFFF), heads)
    return out.astype(">u4").view(np.uint8)[: byte_ends[-1] if len(ends) else 0], at


def unpack(bits: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of documents of ``counts`` ids, all stretches between checkpoints side by side."""
    symbols, lengths = table
    padded = np.concatenate([bits, np.zeros(8, np.uint8)]).astype(np.int64)
    window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    stretches = -(-counts // CHECKPOINT_EVERY)
    sizes = np.full(len(checkpoints), CHECKPOINT_EVERY)
    sizes[np.cumsum(stretches)[counts > 0] - 1] = (counts - (stretches - 1) * CHECKPOINT_EVERY)[counts > 0]
    at, last = checkpoints.astype(np.int64), len(window) - 1
    steps = int(sizes.max(initial=0))
    ids = np.empty((len(at), steps), np.uint32)
    for step in range(steps):
        place = np.minimum(at >> 3, last)
        key = (window[place] >> (32 - MAX_CODE_BITS - (at & 7))) & ((1 << MAX_CODE_BITS) - 1)
        ids[:, step] = symbols[key]
        at = at + lengths[key]
    return ids[np.arange(steps) < sizes[:, None]]


# --- files ------------------------------------------------------------------

PLANES = ["low", "middle", "high"]


def tokenize_to_planes(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """As ``tokenize``, with ids (below 2**24) as one column per byte, which storage compresses far better."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, ends in _encoded(batches, tokenizer_file, end_id):
            planes = ids.view(np.uint8).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([doc_ids, *(binary_column(planes[:, i], ends) for i in range(3))], names=["doc_id", *PLANES])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, low binary, middle binary, high binary")


def from_planes(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the ends of documents, counted in ids."""
    planes = [text.buffers(column) for column in columns]
    ids = planes[0][0].astype(np.uint32)
    for shift, (data, _) in zip((8, 16), planes[1:], strict=True):
        ids |= data.astype(np.uint32) << np.uint32(shift)
    return ids, planes[0][1][1:]


def count_ids(planes: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus. One row per different id reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in text.portions(batches, 0):
            found = np.bincount(from_planes(batch.columns)[0], minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    counted = planes.select(*PLANES).mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    return counts


def write(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Writes the token ids of all texts, each with ``end_id`` after it, to a new ``folder`` in ascending ``doc_id`` order."""
    spark = documents.sparkSession
    with scratch_folder(spark, "token-ids") as scratch:
        tokenize_to_planes(documents, tokenizer_file, end_id).write.option("compression", "zstd").parquet(scratch)
        planes = spark.read.parquet(scratch)
        lengths = code_lengths(count_ids(planes))
        spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codes")
        book = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = before = 0
            for batch in text.portions(batches, 2, BLOCK_IDS):
                ids, ends = from_planes(batch.columns[2:])
                bits, offsets = pack(ids, ends, *book.value)
                counts = np.diff(ends, prepend=0)
                marked = (np.arange(len(ids)) - np.repeat(ends - counts, counts)) % CHECKPOINT_EVERY == 0
                row = [batch.column(0)[0].as_py(), block, before, batch.column(1).to_numpy(), counts, offsets[marked], bits.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, BLOCK_COLUMNS.values(), strict=True)], names=list(BLOCK_COLUMNS))
                block += 1
                before += len(ids)

        ordered = planes.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        ordered.select(F.spark_partition_id().alias("part"), "doc_id", *PLANES).mapInArrow(
            encode, "part int, block int, before long, doc_ids array<long>, doc_tokens array<long>, checkpoints array<long>, bits binary"
        ).write.option("compression", "none").parquet(f"{folder}/blocks")


BLOCK_COLUMNS = {
    "part": pa.int32(),
    "block": pa.int32(),
    "before": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "doc_tokens": pa.list_(pa.int64()),
    "checkpoints": pa.list_(pa.int64()),
    "bits": pa.binary(),
}


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a written folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    book = spark.sparkContext.broadcast(np.frombuffer(spark.read.parquet(f"{folder}/codes").first()["lengths"], np.uint8))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per written part, not per block or document, reaches the driver.
    tokens = F.expr("aggregate(doc_tokens, 0L, (total, n) -> total + n)")
    firsts, total = {}, 0
    for part, n in blocks.groupBy("part").agg(F.sum(tokens)).orderBy("part").collect():
        firsts[part] = total
        total += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(book.value)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            for row in range(len(batch)):
                doc_ids, counts, checkpoints = (columns[name][row].values for name in ("doc_ids", "doc_tokens", "checkpoints"))
                counts = counts.to_numpy()
                ends = np.cumsum(counts)
                ids = unpack(np.frombuffer(columns["bits"][row].as_buffer(), np.uint8), checkpoints.to_numpy(), counts, table)
                start = firsts[columns["part"][row].as_py()] + columns["before"][row].as_py() + ends - counts
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start), pa.array(counts), binary_column(ids, ends)], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
