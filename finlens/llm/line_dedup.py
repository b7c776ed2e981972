"""Removing runs of lines that stand earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlens.llm.mixing import count_words
from finlens.llm.scratch import stored

MIN_WORDS = 4


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines of at least ``min_words`` words that repeat earlier ones.

    "Earlier" is by ``doc_id``, then by line. Fingerprints come from winnowing:
    of the lines in each stretch of ``min_words`` words, the one with the
    smallest hash is selected, so every run that two places share holds a line
    selected in both. Only documents with a fingerprint that occurs twice are
    compared further: each line opens a stretch forwards and one backwards, and
    a stretch that is not the first of its content is a repeat. Touching
    repeats make one run, so a match grows both ways as far as it holds, even
    where its parts were first seen in different documents. No pairs of
    documents are formed; a line that a third of all documents have costs one
    row for each.

    Returns ``doc_id``, ``text_key`` (hash of the text), and ``first_line`` and
    ``last_line`` of each run, from 0. Blank lines belong to no run unless it
    goes on after them. Lines are compared without white space at their ends.
    Rows without a ``doc_id`` are left out; repeated rows count as one document.
    """
    one = ["doc_id", "text_key"]
    lines = (
        documents.filter("doc_id IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .withColumn("content", F.regexp_replace("content", r"^[ \t\r]+|[ \t\r]+$", ""))
        .select(*one, "line", F.struct(F.xxhash64("content").alias("a"), F.hash("content").alias("b")).alias("hash"), count_words(F.col("content")).alias("words"))
        .filter("words > 0")
        .repartition(*one)
        .dropDuplicates([*one, "line"])
    )
    through = F.sum("words").over(Window.partitionBy(*one).orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    number = F.row_number().over(Window.partitionBy(*one).orderBy("line"))
    lines = lines.withColumns({"end": through, "number": number}).withColumn("start", F.col("end") - F.col("words"))
    forwards = Window.partitionBy(*one).orderBy("start").rangeBetween(0, min_words - 1)
    backwards = Window.partitionBy(*one).orderBy("end").rangeBetween(1 - min_words, 0)

    def stretch(frame, side):
        content = F.collect_list("hash").over(frame)
        bounds = [F.min("number").over(frame).alias("low"), F.max("number").over(frame).alias("high")]
        return F.when(F.sum("words").over(frame) >= min_words, F.struct(F.xxhash64(content, F.lit(side)).alias("a"), F.hash(content).alias("b"), *bounds))

    fingerprint = F.min(F.struct("hash", "number")).over(forwards).alias("fingerprint")
    # Stored, so that texts are split and hashed once for all steps below.
    lines = stored(lines.select(*one, "line", "number", fingerprint, stretch(forwards, 0).alias("ahead"), stretch(backwards, 1).alias("behind")))
    selected = lines.filter("ahead IS NOT NULL").select(*one, "fingerprint.*").distinct()
    again = selected.groupBy("hash").count().filter("count > 1").select("hash")
    suspects = selected.join(again, "hash", "left_semi").select(*one).distinct()

    stretches = (
        lines.join(suspects, one, "left_semi")
        .select(*one, "line", F.explode(F.array("ahead", "behind")).alias("stretch"))
        .filter("stretch IS NOT NULL")
        .select(*one, "stretch.*", F.struct(*one, "stretch.low").alias("place"))
    )
    firsts = stretches.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeats = stretches.join(firsts, ["a", "b"]).filter("place > first")
    numbers = repeats.select(*one, F.explode(F.sequence("low", "high")).alias("number")).distinct()
    islands = Window.partitionBy(*one).orderBy("number")
    return (
        numbers.join(lines.select(*one, "number", "line"), [*one, "number"])
        .withColumn("island", F.col("number") - F.row_number().over(islands))
        .groupBy(*one, "island")
        .agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"))
        .drop("island")
    )


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, counts: tuple[str, str] = ("lines", "lines_dropped")) -> DataFrame:
    """The documents with their repeated runs of lines taken out of ``text``.

    Adds the number of lines and of those dropped, in columns named by
    ``counts``; columns that had these names go. All rows and other columns
    stay; a document that repeats earlier ones from end to end keeps an empty
    text.
    """
    runs = repeated_runs(documents, min_words).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first_line", "last_line")).alias("_runs"))
    runs = runs.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "_runs")
    joined = documents.join(runs, (documents["doc_id"] == runs["_doc"]) & (F.xxhash64(documents["text"]) == runs["_key"]), "left")
    split = F.split(documents["text"], "\n")
    left = F.filter(split, lambda _, i: ~F.exists("_runs", lambda run: (run["first_line"] <= i) & (i <= run["last_line"])))
    dropped = F.coalesce(F.aggregate("_runs", F.lit(0), lambda total, run: total + run["last_line"] - run["first_line"] + 1), F.lit(0))
    kept = [F.when(F.col("_runs").isNull(), documents["text"]).otherwise(F.array_join(left, "\n")).alias("text") if c == "text" else documents[c] for c in documents.columns if c not in counts]
    return joined.select(*kept, F.coalesce(F.size(split), F.lit(0)).alias(counts[0]), dropped.alias(counts[1]))
