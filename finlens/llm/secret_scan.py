"""Secrets in texts: fixed patterns, and a small character network for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm import text

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = [name for name, *_ in PATTERNS]
# A text without any of these has no assignment; looking for them is much faster than the pattern.
KEYWORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
# Findings of the network.
LEARNED = "learned"

# Candidates: runs of token characters of this length.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
TOKEN_BYTES = np.zeros(256, bool)
TOKEN_BYTES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")] = True

# Tokens that services issue in a form of their own; they are secrets whatever the network makes of them.
ISSUED = re.compile(r"gh[opsur]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{50}|glpat-[A-Za-z0-9_-]{20}|xox[abprs]-[A-Za-z0-9-]{20}|[rs]k_live_[A-Za-z0-9]{20}|AIza[A-Za-z0-9_-]{35}|npm_[A-Za-z0-9]{36}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", re.ASCII)
# Beginnings of tokens that the network is taught on; random characters follow.
BEGINNINGS = ["", "", "", "ghp_", "glpat-", "xoxb-", "sk_live_", "AIza", "npm_", "eyJ"]
# Taught as harmless: numbers, and words with a short number, however they are joined.
HARMLESS = re.compile(r"[+/_.=-]*+(?>(?:[0-9]+[A-Za-z]{0,2}|[A-Z]?[a-z]*[0-9]{0,4}|[A-Z]+[0-9]{0,4})(?:[+/_.=-]++|$))++", re.ASCII)

# What the network sees: characters before a part of the candidate, the part, and characters after it.
BEFORE, INSIDE, AFTER = 24, 40, 8
WINDOW = BEFORE + INSIDE + AFTER
FILTER_WIDTH = 5
# Documents that labelled findings are taken from, and findings of each kind that it is trained on, at most; a hash of the id chooses.
TRAINING_DOCUMENTS = 20_000
TRAINING_FINDINGS = 2_000
# Made-up harmless strings that it is trained on besides, so that a table of any size has a network.
MADE_UP = 1_000
ONSETS = ["", "", *"bcdfghjklmnpqrstvwxyz", "th", "st", "tr", "ch", "sch", "wh", "pl", "gr"]
CODAS = ["", "", "", *"bcdfghklmnprstuxyz", "nd", "nt", "st", "th", "ch", "ng", "ble", "ght", "ll"]
# Share of held-out secrets that the threshold must let through.
MIN_RECALL = 0.95


def matches(content: str) -> Iterator[tuple[int, int, re.Match[str]]]:
    """Kind, group whose length counts, and match of every pattern."""
    low = content.lower()
    for kind, (name, pattern, group, least) in enumerate(PATTERNS):
        if name != "assign" or any(word in low for word in KEYWORDS):
            yield from ((kind, group, m) for m in pattern.finditer(content) if m.end(group) - m.start(group) >= least)


def pattern_spans(content: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all pattern matches, in order."""
    return sorted((m.start(), kind, m.end()) for kind, _, m in matches(content))


def candidates(content: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of all candidates that no pattern match overlaps. ``spans`` are in order."""
    starts, reach = [start for start, _, _ in spans], list(accumulate((end for *_, end in spans), max))
    found = []
    for m in CANDIDATE.finditer(content):
        before = bisect_left(starts, m.end())
        if not before or reach[before - 1] <= m.start():
            found.append(m.span())
    return found


def windows_of(content: str, places: list[tuple[int, int]]) -> np.ndarray:
    """Character codes around each place, each part padded with 0; all of ASCII's others count as 1."""
    codes = np.frombuffer(content.encode("utf-32-le"), np.uint32)
    codes = np.pad(np.where(codes < 128, codes, 1).astype(np.uint8), (BEFORE, INSIDE + AFTER))
    starts, ends = np.array(places, np.int64).reshape(-1, 2, 1).transpose(1, 0, 2)
    inside = starts + np.arange(INSIDE)
    return np.concatenate([codes[starts + np.arange(BEFORE)], np.where(inside < ends, codes[inside + BEFORE], 0), codes[np.minimum(ends, starts + INSIDE) + BEFORE + np.arange(AFTER)]], axis=1)


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """A candidate in parts that the network can see as a whole; the last one may overlap the one before."""
    return [(max(start, min(at, end - INSIDE)), min(end, at + INSIDE)) for at in range(start, end, INSIDE)]


def labelled(content: str) -> list[tuple[int, np.ndarray, bool]]:
    """Place, window and label of the pattern matches and of the candidates known to be harmless; no others.

    A match is shown without its keyword, which no other secret has.
    """
    found = []
    for _, group, m in matches(content):
        before = content[max(0, m.start() - BEFORE) : m.start()]
        value = content[m.start(group) : m.end(group) + AFTER]
        found.append((m.start(), windows_of(before + value, [(len(before), len(before) + m.end(group) - m.start(group))])[0], True))
    harmless = [span for span in candidates(content, pattern_spans(content)) if HARMLESS.fullmatch(content, *span)]
    return found + [(start, shown, False) for (start, _), shown in zip(harmless, windows_of(content, [parts(*span)[0] for span in harmless]), strict=True)]


def made_up_words(count: int = MADE_UP, seed: int = 3) -> np.ndarray:
    """Windows of harmless strings: invented words, alone or joined with each other and with numbers."""
    random = Random(seed)

    def word() -> str:
        made = "".join(random.choice(ONSETS) + random.choice("aaeeeiioou") + random.choice(CODAS) for _ in range(random.randint(1, 5)))
        return random.choice([made, made, made.capitalize(), made.upper()])

    shown = []
    while len(shown) < count:
        joint = random.choice(["-", "_", "/", ".", "=", ""])
        name = joint.join(str(random.randrange(10 ** random.randint(1, 8))) if joint and random.random() < 0.3 else word() for _ in range(random.randint(1, 6)))
        if len(name) >= 12:
            before = f"{word()} {word()} "
            shown.append(windows_of(f"{before}{name} {word()}", [parts(len(before), len(before) + len(name))[0]]))
    return np.concatenate(shown)


def with_tokens(windows: np.ndarray, seed: int = 7) -> np.ndarray:
    """The windows with random tokens in place of what they show, so that the surroundings tell nothing."""
    random = np.random.default_rng(seed)
    letters = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
    made = windows.copy()
    for row in made:
        length = int(random.integers(20, INSIDE + 1))
        token = np.concatenate([np.frombuffer(BEGINNINGS[random.integers(len(BEGINNINGS))].encode(), np.uint8), random.choice(letters, INSIDE)])[:length]
        row[BEFORE : BEFORE + INSIDE] = np.pad(token, (0, INSIDE - length))
    return made


def suspicious_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of texts that can hold a match or a candidate; all others need no closer look."""
    starts, ends = text.runs(TOKEN_BYTES[data], offsets)
    # Every match has a value of this length too.
    return np.unique(text.owners(starts[ends - starts >= 12], offsets))


class Network(NamedTuple):
    """Character vectors, and one layer of convolution with the maximum over all places.

    ``slope`` and ``offset`` turn its output into calibrated log odds, of which
    secrets have ``threshold`` or more.
    """

    characters: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.0

    def layers(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.characters[windows]
        views = np.lib.stride_tricks.sliding_window_view(vectors, FILTER_WIDTH, axis=1).reshape(len(windows), WINDOW - FILTER_WIDTH + 1, vectors.shape[2] * FILTER_WIDTH)
        signals = views @ self.filters + self.biases
        places = signals.argmax(axis=1)
        peaks = np.maximum(np.take_along_axis(signals, places[:, None], axis=1)[:, 0], 0)
        return views, places, peaks, peaks @ self.output[:-1] + self.output[-1]

    def score(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated log odds that each window shows a secret."""
        return self.slope * np.concatenate([self.layers(part)[3] for part in np.array_split(windows, len(windows) // 2048 + 1)]) + self.offset


def train(windows: np.ndarray, secret: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 5) -> Network:
    """Fits a network on four fifths of the findings and sets its threshold on the rest.

    The held-out fifth also calibrates the output. The threshold is the highest
    that lets through 95% of its secrets.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(windows))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    width, vector, filters = FILTER_WIDTH, 8, 24
    weights = [random.normal(0, 0.3, (128, vector)), random.normal(0, 0.2, (width * vector, filters)), np.zeros(filters), np.append(random.normal(0, 0.2, filters), 0.0)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    balance = np.where(secret, 0.5 / secret.mean(), 0.5 / (~secret).mean())
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(used), len(used) // 64 + 1):
            step += 1
            network = Network(*weights)
            views, places, peaks, odds = network.layers(windows[batch])
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - secret[batch]) * balance[batch] / len(batch)
            back = error[:, None] * network.output[:-1] * (peaks > 0)
            seen = views[np.arange(len(batch))[:, None], places]  # what each filter saw at its best place
            slopes = [np.zeros_like(weights[0]), np.einsum("bf,bfi->if", back, seen), back.sum(axis=0), np.append(peaks.T @ error, error.sum())]
            inputs = (back[:, :, None] * network.filters.T[None]).reshape(len(batch), filters, width, vector)
            np.add.at(slopes[0], windows[batch][np.arange(len(batch))[:, None, None], places[:, :, None] + np.arange(width)], inputs)
            for i, slope in enumerate(slopes):
                first, second = (0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope**2)
                moments[i] = (first, second)
                weights[i] = weights[i] - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    network = Network(*weights)
    odds = network.score(windows[held])
    slope, offset = calibrate(odds, secret[held])
    threshold = np.quantile(slope * odds[secret[held]] + offset, 1 - MIN_RECALL, method="lower")
    return network._replace(slope=slope, offset=offset, threshold=float(threshold))


def calibrate(odds: np.ndarray, secret: np.ndarray, steps: int = 20, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic regression on the network's output."""
    inputs, weights = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs / len(odds) + ridge * np.eye(2)
        weights = weights + np.linalg.solve(curve, inputs.T @ (secret - chance) / len(odds) - ridge * (weights - [1.0, 0.0]))
    return max(float(weights[0]), 1e-3), float(weights[1])


def labelled_findings(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a bounded sample of secrets and of harmless strings, and which are secrets.

    Secrets are the patterns' findings, and made-up tokens in the places of the harmless strings.
    Some harmless strings are made up too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, content in chain.from_iterable(zip(*rows, strict=True) for rows in _suspicious(batches)):
            found = labelled(content)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(found), pa.int64()), pa.array([start for start, _, _ in found]), pa.array([w.tobytes() for _, w, _ in found]), pa.array([secret for _, _, secret in found])],
                    names=["doc_id", "start", "window", "secret"],
                )

    share = min(1.0, TRAINING_DOCUMENTS / max(1, documents.count()))
    sample = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = sample.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, start long, window binary, secret boolean")

    def some(kind: DataFrame) -> np.ndarray:
        rows = kind.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start", "window").limit(TRAINING_FINDINGS).select("window").collect()
        return np.frombuffer(b"".join(bytes(r["window"]) for r in rows), np.uint8).reshape(-1, WINDOW)

    secrets, harmless = some(found.filter("secret")), np.concatenate([some(found.filter("NOT secret")), made_up_words()])
    windows = np.concatenate([secrets, with_tokens(harmless), harmless])
    return windows, np.arange(len(windows)) < len(secrets) + len(harmless)


def _suspicious(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of all rows, in portions; a text is left empty where it can hold no finding."""
    for batch in batches:
        for first, end, data, offsets in text.chunks(batch.column(1)):
            rows = set(suspicious_rows(data, offsets).tolist())
            raw = data.tobytes() if rows else b""
            ids = batch.column(0).slice(first, end - first).to_pylist()
            yield ids, [raw[offsets[row] : offsets[row + 1]].decode("utf-8") if row in rows else "" for row in range(end - first)]


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start and end in code points) of every text, one row per row.

    Fixed patterns find assignments of passwords and tokens, access keys and
    hexadecimal strings. Of the token-like strings that no pattern covers, a
    character network scores each, and those that it takes for secrets or that
    have a form that services issue are added as kind "learned". It is trained
    on a bounded sample of the patterns' findings without their keywords and on
    made-up tokens, against strings known to be harmless. Spans are sorted by
    start, then kind. A null text counts as empty; other columns are ignored.
    """
    network = train(*labelled_findings(documents))

    def learned(texts: list[str], known: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
        rest = [candidates(content, spans) for content, spans in zip(texts, known, strict=True)]
        seen = [[part for span in spans for part in parts(*span)] for spans in rest]
        odds = iter(network.score(np.concatenate([windows_of("", []), *(windows_of(content, some) for content, some in zip(texts, seen, strict=True) if some)])).tolist())
        found = []
        for content, spans in zip(texts, rest, strict=True):
            scores = [max([next(odds) for _ in parts(*span)]) for span in spans]
            found.append([(start, len(KINDS), end) for (start, end), score in zip(spans, scores, strict=True) if score >= network.threshold or ISSUED.search(content, start, end)])
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _suspicious(batches):
            known = [pattern_spans(content) for content in texts]
            found = [
                [{"kind": [*KINDS, LEARNED][kind], "start": start, "end": end} for start, kind, end in sorted(spans + more)]
                for spans, more in zip(known, learned(texts, known), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, SPAN_TYPE)], names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
