"""Byte-level BPE: texts to token ids and back.

Texts are cut into pieces (a word with the space before it, a number, a run of
signs, white space, an English contraction) without a regular expression. Each
code point has a class; most cuts follow from the classes of neighbours. The
one thing with memory, how many letters a contraction such as ``'re`` still
takes, is a small automaton: each character is a map from state to state, and
maps are composed pairwise over doubling distances until all are constant. The
pieces' ids come from a cache in front of the pair merging.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from finlens.llm import text
from finlens.llm.pieces import PieceCache

SPACE, LETTER, NUMBER, SIGN = range(4)
# Unicode's White_Space property.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States after a character: nothing open, one or two letters of a contraction to come, contraction complete.
OPEN, ONE_LEFT, TWO_LEFT, COMPLETE = range(4)
# Pieces between two retained offsets.
OFFSET_EVERY = 256


def _as_map(*targets: int) -> int:
    """A map of the four states, two bits for each state's target."""
    return sum(target << 2 * state for state, target in enumerate(targets))


LETTER_MAP = _as_map(OPEN, COMPLETE, ONE_LEFT, OPEN)
CONSTANT_MAPS = np.array([_as_map(*[s] * 4) for s in range(4)], np.uint8)


@functools.cache
def code_point_classes() -> np.ndarray:
    classes = np.full(0x110000, SIGN, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            classes[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    classes[WHITE_SPACE] = SPACE
    return classes


@functools.cache
def compositions() -> np.ndarray:
    """``[first, then]`` gives the map that applies ``first`` and ``then``."""
    maps = np.arange(256)
    targets = np.stack([maps >> 2 * s & 3 for s in range(4)])
    return sum((maps[None, :] >> 2 * targets[s][:, None] & 3) << 2 * s for s in range(4)).astype(np.uint8)


def contraction_states(maps: np.ndarray) -> np.ndarray:
    """The state after each character: an inclusive scan under composition.

    Any map that is constant no longer depends on what stands before it, so
    the scan ends as soon as all are.
    """
    compose, constant = compositions(), np.zeros(256, bool)
    constant[CONSTANT_MAPS] = True
    distance = 1
    while distance < len(maps) and not constant[maps].all():
        maps = np.concatenate([maps[:distance], compose[maps[:-distance], maps[distance:]]])
        distance *= 2
    return maps & 3


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Marks the code points that begin a piece. ``text_starts`` marks where texts begin."""
    kinds = code_point_classes()[codes]
    last = np.append(text_starts[1:], True)
    before = np.concatenate([[SPACE], kinds[:-1]]).astype(np.uint8)
    after = np.append(kinds[1:], SPACE)
    changed = text_starts | (kinds != before)
    # The last white space before a word stands alone, or joins the word if it is a plain space.
    leads = (kinds == SPACE) & (after != SPACE) & ~last
    joins = np.concatenate([[False], (leads & (codes == 32))[:-1]])
    starts = (changed | leads) & ~joins

    maps = np.full(len(codes), CONSTANT_MAPS[OPEN], np.uint8)
    maps[kinds == LETTER] = LETTER_MAP
    quotes = np.flatnonzero((codes == ord("'")) & starts & ~last)
    if len(quotes):
        one = np.isin(codes[quotes + 1], [ord(c) for c in "stmd"])
        maps[quotes[one]] = CONSTANT_MAPS[ONE_LEFT]
        two = quotes[~one & (quotes + 2 < len(codes))]
        two = two[~last[two + 1]]
        pairs = codes[two + 1].astype(np.int64) << 32 | codes[two + 2]
        two = two[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
        maps[two] = CONSTANT_MAPS[TWO_LEFT]
        firsts = np.flatnonzero(text_starts & (kinds == LETTER))
        maps[firsts] = CONSTANT_MAPS[OPEN]
        states = contraction_states(maps)
        previous = np.concatenate([[OPEN], states[:-1]])
        letters = kinds == LETTER
        starts &= ~(letters & ((states == COMPLETE) | (states == ONE_LEFT)))
        starts |= letters & (previous == COMPLETE)
    return starts


def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the pieces of a batch of UTF-8 texts begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return places[piece_starts(codes, begins[places])]


@functools.cache
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _encoder(ranks_file: str) -> PieceCache:
    # The pattern takes a whole piece: cutting is done before.
    merger = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=load_ranks(ranks_file), special_tokens={})
    return PieceCache(lambda pieces: [merger.encode_ordinary(piece.decode("utf-8")) for piece in pieces])


@functools.cache
def _token_bytes(ranks_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, with each id's start and length."""
    ranks = load_ranks(ranks_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of consecutive slices of ``values``; ``ends`` counts values."""
    offsets = np.concatenate([[0], ends]) * values.itemsize
    kind, width = (pa.binary(), np.int32) if offsets[-1] < 1 << 31 else (pa.large_binary(), np.int64)
    return pa.Array.from_buffers(kind, len(ends), [None, pa.py_buffer(offsets.astype(width)), pa.py_buffer(np.ascontiguousarray(values))])


def _resolve(ranks_file: str) -> str:
    return SparkFiles.get(ranks_file[len("sparkfile:") :]) if ranks_file.startswith("sparkfile:") else ranks_file


def encode(documents: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text.

    Returns the id column, ``ids`` (binary: unsigned 32-bit little-endian
    integers) and ``offsets`` (binary: pairs of signed 32-bit integers, token
    and byte position of every 256th piece and of the end), from which a
    passage can be decoded alone. One row per row; a null or empty text has no
    ids. Columns of other names are ignored. ``ranks_file`` is a tiktoken rank
    file at a path that executors see, or ``sparkfile:NAME`` for one sent with
    ``SparkContext.addFile``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _encoder(_resolve(ranks_file))
        for batch in batches:
            for first, end, data, offsets in text.chunks(batch.column(1)):
                starts = cut(data, offsets)
                ids, counts = cache.lookup(data, starts, np.append(starts[1:], len(data)))
                tokens = np.concatenate([[0], np.cumsum(counts)])
                pieces = np.searchsorted(starts, offsets)
                bounds = tokens[pieces]
                marks, ends = [], []
                for row in range(end - first):
                    at = np.append(np.arange(pieces[row], pieces[row + 1], OFFSET_EVERY), pieces[row + 1])
                    places = np.append(starts[at[:-1]], offsets[row + 1]) - offsets[row]
                    marks.append(np.stack([tokens[at] - bounds[row], places], axis=1).astype(np.int32).ravel())
                    ends.append(len(marks[-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), binary_column(ids, bounds[1:]), binary_column(np.concatenate(marks), np.cumsum(ends))],
                    names=[id_column, "ids", "offsets"],
                )

    rows = documents.select(id_column, text_column)
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, ids binary, offsets binary")


def decode(encoded: DataFrame, ranks_file: str, id_column: str = "doc_id") -> DataFrame:
    """The texts of ``encode``'s rows: the id column, ``ids`` and ``decoded`` (binary, UTF-8)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _resolve(ranks_file)
        for batch in batches:
            for first, end, data, offsets in text.chunks(batch.column(1).cast(pa.large_binary()), text.CHUNK_BYTES):
                decoded, ends = decode_ids(np.frombuffer(data.tobytes(), np.uint32), offsets[1:] // 4, ranks)
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), binary_column(decoded, ends)], names=[id_column, "ids", "decoded"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(run, f"`{id_column}` {kind}, ids binary, decoded binary")


def decode_ids(ids: np.ndarray, ends: np.ndarray, ranks_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all ids, and where the bytes of the ids before each of ``ends`` end."""
    values, starts, lengths = _token_bytes(ranks_file)
    sizes = lengths[ids]
    places = np.concatenate([[0], np.cumsum(sizes)])
    return text.gather(values, starts[ids], sizes), places[ends]


def decode_passage(ids: bytes, offsets: bytes, ranks_file: str, start: int, end: int) -> bytes:
    """Bytes ``start`` to ``end`` of one encoded text, decoding only from the retained offset before them."""
    marks = np.frombuffer(offsets, np.int32).reshape(-1, 2)
    low = max(0, int(np.searchsorted(marks[:, 1], start, side="right")) - 1)
    high = min(len(marks) - 1, int(np.searchsorted(marks[:, 1], end, side="left")))
    tokens = np.frombuffer(ids, np.uint32)[marks[low, 0] : marks[high, 0]]
    decoded, _ = decode_ids(tokens, np.array([len(tokens)]), ranks_file)
    return decoded.tobytes()[start - marks[low, 1] : end - marks[low, 1]]
