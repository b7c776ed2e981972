"""Text quality by hierarchical empirical Bayes: what a document says, and what its site is like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.llm import text
from finlens.llm.scratch import stored

# Labelled documents that the classifier is fitted on at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
# Documents whose chance of being good is lower are rejected.
MIN_QUALITY = 0.5
# A site moves a document's log odds by this much at most: good texts on bad sites stay.
MAX_SITE_EFFECT = 2.0

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": b".,;:?'\"-()", "sign": b"!#$%&*+/<=>@[\\]^_`{|}~", "space": b" \t\n\r", "other": range(128, 256)}


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length, shares of kinds of characters, word length and repetition of each text."""
    rows = len(offsets) - 1
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    kind = np.zeros(256, np.int64)
    for number, members in enumerate(_KINDS.values(), 1):
        kind[list(members)] = number
    width = len(_KINDS) + 1
    shares = np.bincount(owner * width + kind[data], minlength=rows * width).reshape(rows, width) / np.maximum(1, np.diff(offsets))[:, None]

    starts, ends = text.runs(~text.ASCII_SPACE[data], offsets)
    of = text.owners(starts, offsets)
    words = np.bincount(of, minlength=rows)
    length = np.bincount(of, ends - starts, minlength=rows) / np.maximum(1, words)
    hashes = text.span_hashes(data, starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    keys = np.unique((of.astype(np.uint64) << np.uint64(40)) | hashes >> np.uint64(24))
    distinct = np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=rows)
    repeated = np.bincount(of[again], minlength=rows)
    per_word = [repeated / np.maximum(1, words), distinct / np.maximum(1, words) ** 0.8]
    return np.column_stack([np.log1p(words), length, *per_word, np.sqrt(shares)])


def describe(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and ``features`` of every text; null counts as empty."""
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text.chunks(batch.column(len(columns))):
                features = text_features(data, offsets)
                values = pa.ListArray.from_arrays(pa.array(np.arange(end - first + 1) * features.shape[1], pa.int32()), pa.array(features.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns[:-1], values], names=[*columns, "features"])

    return documents.select(*columns, "text").mapInArrow(run, f"{kinds}, features array<double>")


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1e-3) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression on features and their squares, by Newton steps."""
    middle, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    width = features.shape[1]

    def expand(x: np.ndarray) -> np.ndarray:
        scaled = (x - middle) / spread
        return np.column_stack([np.ones(len(x)), scaled, scaled**2])

    inputs, weights = expand(features), np.zeros(2 * width + 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) / len(labels) - ridge * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs / len(labels) + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    # Written out on the features as they are, so that Spark can apply them.
    linear, square = weights[1 : width + 1] / spread, weights[width + 1 :] / spread**2
    intercept = weights[0] - linear @ middle + square @ middle**2
    return float(intercept), np.concatenate([linear - 2 * square * middle, square])


def log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def score_quality(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """How likely each document is good, from its text and its site.

    A classifier of text statistics, fitted on at most 20,000 rows of ``labels``
    (``doc_id``, ``quality`` 0 or 1), gives each document's evidence. All
    documents of a host, and of a path within it, then give the site's share of
    good ones. A host's share is drawn towards that of all documents, a path's
    towards its host's, the more so the fewer documents it has; how strongly
    depends on how much sites differ. The site's share takes the place of the
    overall one in the document's odds.

    Returns one row per row: ``doc_id``, ``evidence`` (log odds from the text),
    ``host_share``, ``path_share``, ``quality`` (0 to 1) and ``kept``. Null hosts and
    paths are sites of their own. Without labels of both kinds everything has
    quality 1 and is kept.
    """
    sites = documents.select("doc_id", "text", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"))
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    described = stored(describe(sites, ["doc_id", "host", "path"]))
    sample = described.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).select("features", "quality").collect()
    good = np.array([row["quality"] for row in sample], np.float64)
    if not 0 < good.sum() < len(good):
        one = F.lit(1.0)
        return described.select("doc_id", F.lit(0.0).alias("evidence"), one.alias("host_share"), one.alias("path_share"), one.alias("quality"), F.lit(True).alias("kept"))
    intercept, weights = fit(np.array([row["features"] for row in sample]), good)

    terms = [F.col("features")[i % (len(weights) // 2)] ** (1 + i // (len(weights) // 2)) * float(w) for i, w in enumerate(weights)]
    evidence = F.lit(intercept)
    for term in terms:
        evidence = evidence + term
    scored = described.select("doc_id", "host", "path", F.least(F.greatest(evidence, F.lit(-20.0)), F.lit(20.0)).alias("evidence"))
    scored = scored.withColumn("chance", 1 / (1 + F.exp(-F.col("evidence"))))

    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chance").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total, share = paths.agg(F.sum("n"), F.sum("good") / F.sum("n")).first()
    share = min(max(share, 1e-4), 1 - 1e-4)

    def strength(groups: DataFrame, n: str, sum_good: str) -> float:
        """Documents that the prior counts for: few if sites differ much."""
        between = groups.agg(F.sum(F.col(n) * (F.col(sum_good) / F.col(n) - share) ** 2) / total).first()[0]
        return min(max(share * (1 - share) / max(between, 1e-9), 5.0), 10_000.0)

    host_prior, path_prior = strength(hosts, "host_n", "host_good"), strength(paths, "n", "good")
    hosts = hosts.select(F.col("host").alias("of_host"), ((F.col("host_good") + share * host_prior) / (F.col("host_n") + host_prior)).alias("host_share"))
    path_share = (F.col("good") + F.col("host_share") * path_prior) / (F.col("n") + path_prior)
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    paths = paths.select("of_host", F.col("path").alias("of_path"), "host_share", path_share.alias("path_share"))
    effect = F.least(F.greatest(log_odds(F.col("path_share")) - float(np.log(share / (1 - share))), F.lit(-MAX_SITE_EFFECT)), F.lit(MAX_SITE_EFFECT))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + effect)))
    placed = scored.join(paths, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    return placed.select("doc_id", "evidence", "host_share", "path_share", quality.alias("quality"), (quality >= MIN_QUALITY).alias("kept"))
