"""SentencePiece BPE: texts to token ids and back, in whole-batch array passes.

A text is cut wherever no token holds the two neighbouring characters side by
side, so the parts (mostly words with the space before them) are merged
independently, and each distinct part once. All parts are merged together: in
every round each part joins its best pair, leftmost first, and the arrays are
compacted, until no pair is left.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm import text
from finlens.llm.pieces import PieceCache

SPACE = "▁"
NO_PAIR = np.iinfo(np.int64).max
# Ids decoded at once; a longer single text is decoded alone.
IDS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A model's tokens as lookup arrays.

    Symbols are the token ids, then characters that occur only inside tokens,
    then all other characters as ``first_unknown`` plus their code.
    """

    symbols: np.ndarray  # of each code point
    numbers: np.ndarray  # of each code point among the characters of tokens, 0 for others
    linked: np.ndarray  # by two such numbers: a token holds the characters side by side
    pairs: np.ndarray  # left symbol << 32 | right symbol, ascending
    merged: np.ndarray  # symbol that each pair becomes
    ranks: np.ndarray  # of each pair; the smallest merges first
    inner: list[str]  # characters that occur only inside tokens
    size: int
    first_unknown: int
    first_byte: int  # token of byte 0
    end: int
    longest_run: int  # spaces after which a run of them can be cut, 0 if it cannot
    token_bytes: np.ndarray
    token_starts: np.ndarray
    token_sizes: np.ndarray


def _written(model: sentencepiece.SentencePieceProcessor, token: int) -> bytes:
    """What a token stands for in a decoded text."""
    if model.is_control(token) or model.is_unknown(token):
        return b""
    piece = model.id_to_piece(token)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(token) else piece.replace(SPACE, " ").encode()


@functools.cache
def load_model(path: str) -> Vocabulary:
    """Reads a BPE model that falls back to bytes, keeps texts as they are and puts a space before them."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    tokens = {model.id_to_piece(i): i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    inner = sorted({c for token in tokens for c in token} - tokens.keys())
    known = tokens | {c: size + i for i, c in enumerate(inner)}
    first_unknown = size + len(inner)

    symbols = np.arange(first_unknown, first_unknown + 0x110000)
    numbers = np.zeros(0x110000, np.int32)
    alphabet = sorted(c for c in known if len(c) == 1)
    for number, character in enumerate(alphabet, 1):
        symbols[ord(character)], numbers[ord(character)] = known[character], number
    symbols[ord(" ")], numbers[ord(" ")] = symbols[ord(SPACE)], numbers[ord(SPACE)]
    linked = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
    for token in tokens:
        row = numbers[[ord(c) for c in token]]
        linked[row[:-1], row[1:]] = True

    joins = {known[t[:i]] << 32 | known[t[i:]]: n for t, n in tokens.items() for i in range(1, len(t)) if t[:i] in known and t[i:] in known}
    pairs = np.array(sorted(joins), np.int64)
    merged = np.array([joins[pair] for pair in pairs.tolist()], np.int64)
    ranks = np.unique([-model.get_score(i) for i in range(size)], return_inverse=True)[1]

    # Whether a long run of spaces fills with the longest such token from the left; the model adds one space.
    longest = max(len(t) for t in tokens if set(t) == {SPACE})
    fills = all(model.encode(" " * (longest + n - 1)) == [tokens[SPACE * longest], *model.encode(" " * (n - 1))] for n in range(2, 2 * longest + 1))

    written = [_written(model, i) for i in range(size)]
    sizes = np.array([len(w) for w in written], np.int64)
    return Vocabulary(
        symbols, numbers, linked, pairs, merged, ranks[merged], inner, size, first_unknown, model.piece_to_id("<0x00>"), model.eos_id(),
        longest if fills else 0, np.frombuffer(b"".join(written), np.uint8), np.cumsum(sizes) - sizes, sizes)


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)


def cut(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Byte positions where the independent parts of a batch of UTF-8 texts begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    numbers = vocabulary.numbers[code_points(data)]
    places = np.flatnonzero((data & 0xC0) != 0x80)
    begins = np.ones(len(numbers), bool)
    begins[1:] = ~vocabulary.linked[numbers[:-1], numbers[1:]]
    begins[np.searchsorted(places, offsets[:-1][offsets[:-1] < len(data)])] = True
    if vocabulary.longest_run:
        spaces = numbers == vocabulary.numbers[ord(SPACE)]
        starts = np.flatnonzero(spaces & (begins | ~np.append(False, spaces[:-1])))
        index = np.arange(len(numbers))
        inside = index - starts[np.searchsorted(starts, index, side="right") - 1] if len(starts) else index
        begins |= spaces & (inside % vocabulary.longest_run == 0)
    return places[begins]


def _find(left: np.ndarray, right: np.ndarray, together: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged symbol of each pair that is ``together`` in one part."""
    keys = left << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    found = together & (vocabulary.pairs[at] == keys)
    return np.where(found, vocabulary.ranks[at], NO_PAIR), vocabulary.merged[at]


def merge_rounds(symbols: np.ndarray, parts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merges the symbols of all parts; ``parts`` numbers them in ascending order.

    One pair after another would merge the best, leftmost one of each part.
    Equal pairs further right merge in the same round, up to the first merge
    that makes a pair as good or better, as that one would come before them.
    """
    finished_symbols, finished_parts = [], []
    ranks, results = np.full(len(symbols), NO_PAIR), np.zeros(len(symbols), np.int64)
    ranks[:-1], results[:-1] = _find(symbols[:-1], symbols[1:], parts[:-1] == parts[1:], vocabulary)
    while len(symbols):
        starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
        sizes = np.diff(np.append(starts, len(parts)))
        best = np.minimum.reduceat(ranks, starts)
        open_ = np.repeat(best < NO_PAIR, sizes)
        if not open_.all():
            finished_symbols.append(symbols[~open_])
            finished_parts.append(parts[~open_])
            best = np.repeat(best, sizes)[open_]
            symbols, parts, ranks, results = symbols[open_], parts[open_], ranks[open_], results[open_]
        else:
            best = np.repeat(best, sizes)
        hits = np.flatnonzero((ranks == best) & (ranks < NO_PAIR))
        if not len(hits):
            break
        # Of overlapping pairs, every second one merges.
        run_starts = np.append(True, np.diff(hits) != 1)
        hits = hits[(hits - hits[run_starts][np.cumsum(run_starts) - 1]) % 2 == 0]
        made, rank, part = results[hits], best[hits], parts[hits]

        before, after = hits - 1, np.minimum(hits + 2, len(symbols) - 1)
        joined = np.append(False, hits[:-1] + 2 == hits[1:])
        before_symbol = np.where(joined, np.roll(made, 1), symbols[before])
        before = np.where(joined, hits - 2, before)
        left_rank, left_result = _find(before_symbol, made, (hits > 0) & (parts[before] == part), vocabulary)
        right_rank, right_result = _find(made, symbols[after], (hits + 2 < len(symbols)) & (parts[after] == part), vocabulary)
        sooner = np.minimum(left_rank, right_rank) <= rank
        earlier = np.cumsum(sooner) - sooner
        firsts = np.append(True, part[1:] != part[:-1])
        kept = earlier == earlier[firsts][np.cumsum(firsts) - 1]

        hits, before = hits[kept], before[kept]
        symbols[hits] = made[kept]
        ranks[hits], results[hits] = right_rank[kept], right_result[kept]
        linked = (hits > 0) & (parts[before] == parts[hits])
        ranks[before[linked]], results[before[linked]] = left_rank[kept][linked], left_result[kept][linked]
        stays = np.ones(len(symbols), bool)
        stays[hits + 1] = False
        symbols, parts, ranks, results = symbols[stays], parts[stays], ranks[stays], results[stays]
    all_parts = np.concatenate([*finished_parts, parts])
    order = np.argsort(all_parts, kind="stable")
    return np.concatenate([*finished_symbols, symbols])[order], all_parts[order]


def encode_parts(parts: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """Token ids of each part."""
    codes = code_points(np.frombuffer(b"".join(parts), np.uint8))
    lengths = np.array([len(part.decode("utf-8")) for part in parts])
    symbols, owners = merge_rounds(vocabulary.symbols[codes], np.repeat(np.arange(len(parts)), lengths), vocabulary)
    ids = np.split(symbols, np.searchsorted(owners, np.arange(1, len(parts))))
    unknown = set(owners[symbols >= vocabulary.size].tolist())
    return [_with_bytes(part.tolist(), vocabulary) if i in unknown else part.tolist() for i, part in enumerate(ids)]


def _with_bytes(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Writes characters without a token of their own as the tokens of their bytes."""
    ids = []
    for symbol in symbols:
        if symbol < vocabulary.size:
            ids.append(symbol)
        else:
            character = chr(symbol - vocabulary.first_unknown) if symbol >= vocabulary.first_unknown else vocabulary.inner[symbol - vocabulary.size]
            ids.extend(vocabulary.first_byte + byte for byte in character.encode())
    return ids


@functools.cache
def _encoder(model_file: str) -> PieceCache:
    vocabulary = load_model(model_file)
    return PieceCache(lambda parts: encode_parts(parts, vocabulary), max_pieces=400_000)


def encode(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text as the sentencepiece library gives them, with an end id.

    Returns the id column and ``ids`` (array of int), one row per row. A null
    or empty text has the end id alone; other columns are ignored.
    ``model_file`` is a path that executors see.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cache = load_model(model_file), _encoder(model_file)
        for batch in batches:
            for first, end, data, offsets in text.chunks(batch.column(1)):
                starts = cut(data, offsets, vocabulary)
                ids, counts = cache.lookup(data, starts, np.append(starts[1:], len(data)))
                ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets[1:])]
                ids = np.insert(ids.astype(np.int32), ends, vocabulary.end)
                bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(bounds, ids)], names=[id_column, "ids"])

    filled = F.coalesce(F.col(text_column), F.lit(""))
    led = F.when(filled != "", F.concat(F.lit(" "), filled)).otherwise("")
    rows = documents.select(id_column, led.alias(text_column))
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, ids array<int>")


def _decode_lists(ids: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """The texts of consecutive id lists, without the space that leads each."""
    sizes = vocabulary.token_sizes[ids]
    data = text.gather(vocabulary.token_bytes, vocabulary.token_starts[ids], sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], ends])]
    led = bounds[:-1][bounds[1:] > bounds[:-1]]
    led = led[data[led] == ord(" ")]
    bounds = (bounds - np.searchsorted(led, bounds)).astype(np.int64)
    decoded = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(np.delete(data, led))])
    return decoded.cast(pa.large_string())


def decode(encoded: DataFrame, model_file: str, id_column: str = "doc_id") -> DataFrame:
    """The texts of ``encode``'s rows: the id column, ``ids`` and ``decoded``. The space put before each text is taken off."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_model(model_file)
        for batch in batches:
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
            first = 0
            while first < len(ends):
                before = ends[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(ends, before + IDS_AT_ONCE, side="right")))
                rows = batch.slice(first, end - first)
                decoded = _decode_lists(rows.column(1).flatten().to_numpy(zero_copy_only=False), ends[first:end] - before, vocabulary)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), decoded], names=[id_column, "ids", "decoded"])
                first = end

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(run, f"`{id_column}` {kind}, ids array<int>, decoded string")
