"""License notices in texts, found by voting on diagonals."""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlens.llm.exact_dedup import ascii_lower

GRAM_WORDS = 3
# What stands between words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license by themselves; each place where they stand counts.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Sentences typical of a license, which may be quoted with small changes.
NOTICES = [
    ("agpl", "this program is licensed under the gnu affero general public license"),
    ("agpl", "gnu affero general public license version 3 19 november 2007 copyright c 2007 free software foundation inc"),
    ("all-rights-reserved", "all rights reserved"),
    ("apache-2", "licensed under the apache license version 2.0 you may not use this file except in compliance with the license"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("apache-2", "apache license version 2.0 january 2004 http www.apache.org licenses terms and conditions for use reproduction and distribution"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("cc-by", "this work is licensed under a creative commons attribution 4.0 international license"),
    ("gpl-2", "gnu general public license version 2 june 1991 copyright c 1989 1991 free software foundation inc"),
    ("gpl-3", "gnu general public license version 3 29 june 2007 copyright c 2007 free software foundation inc"),
    ("lgpl", "gnu library general public license version 2 june 1991 copyright c 1991 free software foundation inc"),
    ("lgpl", "gnu lesser general public license version 2.1 february 1999 copyright c 1991 1999 free software foundation inc"),
    ("lgpl", "gnu lesser general public license version 3 29 june 2007 copyright c 2007 free software foundation inc"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2.0"),
    ("mpl-2", "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla.org mpl 2.0"),
]
# The GNU licenses are named in the same few sentences.
GNU_LICENSES = [
    ("agpl", "gnu affero general public license", "3"),
    ("gpl-2", "gnu general public license", "2"),
    ("gpl-3", "gnu general public license", "3"),
    ("lgpl", "gnu library general public license", "2"),
    ("lgpl", "gnu lesser general public license", "2.1"),
    ("lgpl", "gnu lesser general public license", "3"),
]
GNU_SENTENCES = [
    "licensed under the {} version {}",
    "licensed under the {} v{}",
    "under the terms of the {} version {}",
    "under the terms of the {} as published by the free software foundation either version {} of the license",
]
NOTICES += [(label, sentence.format(name, version)) for label, name, version in GNU_LICENSES for sentence in GNU_SENTENCES]
# Share of a notice's word triples that must stand in the text.
MIN_COVERAGE = 0.6
# Words that may be added or left out between two parts of a notice.
MAX_SHIFT = 2
# Notices of GNU licenses that start within so many words of each other are readings of one place.
SAME_PLACE = 4


def words_of(sentence: str) -> list[str]:
    return [word for word in re.split(SEPARATORS, sentence) if word]


def template_grams(spark, phrases, notices) -> DataFrame:
    rows = []
    for number, (label, sentence) in enumerate([*phrases, *notices]):
        words = words_of(sentence)
        for at in range(len(words) - GRAM_WORDS + 1):
            rows.append((number, number < len(phrases), "gnu" in words, label, len(words) - GRAM_WORDS + 1, at, " ".join(words[at : at + GRAM_WORDS])))
    grams = spark.createDataFrame(rows, "template int, exact boolean, gnu boolean, label string, grams int, at int, template_words string")
    return grams.withColumn("gram", F.xxhash64("template_words"))


def license_notices(documents: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Labels texts with the licenses they name or quote.

    The hashes of the word triples of every text are joined to the triples of
    the templates, a list of fixed size; triples with a word that no template
    has are left out before. A hit votes for the diagonal "place in the text
    minus place in the template"; the words themselves must be equal.
    A phrase stands where all its triples vote for one diagonal. A notice
    counts when neighbouring diagonals together hold 60% of its triples. The
    notices of the GNU licenses differ in a word or two, so of those that match
    one place only the closest count; several do where no version is given.

    Returns one row per ``doc_id``: ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of a phrase,
    from 0, else null), ``base_labels`` (of phrases) and ``labels`` (of both),
    distinct, sorted and comma-joined, and ``score``, the largest share of a
    template found. A null text counts as empty; repeated rows count once.
    """
    words = F.array_remove(F.split(ascii_lower(F.col("text")), SEPARATORS), "")
    split = documents.select("doc_id", words.alias("words"))
    places = split.select("doc_id", "words", F.posexplode_outer("words").alias("place", "word"))
    triple = [F.col("word"), *[F.get("words", F.col("place") + step) for step in range(1, GRAM_WORDS)]]
    known = sorted({word for _, sentence in [*phrases, *notices] for word in words_of(sentence)})
    may_match = reduce(and_, [word.isin(known) for word in triple])
    # The first place of every text stays, so that texts without a hit do too.
    places = places.filter(may_match | (F.coalesce("place", F.lit(0)) == 0))
    grams = places.select("doc_id", F.size("words").cast("long").alias("n_words"), "place", F.concat_ws(" ", *triple).alias("content"))
    grams = grams.withColumn("gram", F.xxhash64("content"))
    templates = template_grams(documents.sparkSession, phrases, notices)
    hits = grams.join(F.broadcast(templates), (grams["gram"] == templates["gram"]) & (grams["content"] == templates["template_words"]), "left")
    # One row stays for every text, with or without a hit.
    hits = hits.filter("template IS NOT NULL OR coalesce(place, 0) = 0")

    template = ["doc_id", "n_words", "template", "exact", "gnu", "label", "grams"]
    votes = hits.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("found"))
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > MAX_SHIFT), F.lit(True))
    merged = votes.withColumn("starts", starts.cast("int")).withColumn("group", F.sum("starts").over(near))
    spans = merged.groupBy(*template, "group").agg(F.min("diagonal").alias("start"), (F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.first("grams")).alias("share"))
    place = Window.partitionBy("doc_id").orderBy("start").rangeBetween(-SAME_PLACE, SAME_PLACE)
    spans = spans.withColumn("closest", F.max(F.when(F.col("gnu"), F.col("share"))).over(place))
    phrase = F.col("exact") & (F.col("share") == 1)
    notice = phrase | (~F.col("exact") & (F.col("share") >= MIN_COVERAGE) & (~F.col("gnu") | (F.col("share") == F.col("closest"))))

    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.when(notice, F.col("label"))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
