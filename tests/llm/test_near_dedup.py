"""Near-duplicate search among documents that are mostly the same text."""

from __future__ import annotations

import random

from finlens.llm import near_dedup
from finlens.llm.near_dedup import OWN_BRANCHES, describe, near_duplicates, own_branches, tree_blocks


def test_finds_twins_among_thousands_on_one_template(spark):
    # Made-up texts: 200 shared words and 31 of their own, so two of them are similar by 0.76.
    draw = random.Random(5)
    template = [f"form{i}" for i in range(200)]
    texts = [template + [f"w{draw.randrange(10**9)}" for _ in range(31)] for _ in range(3000)]
    twins = {3000 + i: i * 15 for i in range(200)}
    for original in twins.values():
        texts.append([*texts[original][:-2], "changed", texts[original][-1]])
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    linked = {r.doc_id: r.component_id for r in near_duplicates(documents).filter("NOT kept").collect()}
    assert not set(linked.items()) - set(twins.items())
    assert len(linked) >= 198


def test_branches_inside_a_group_are_made_once(spark, monkeypatch):
    # Made-up texts: 100 shared words, 10 that two texts share and one of their own.
    texts = [" ".join([f"form{i}" for i in range(100)] + [f"w{n // 2}x{i}" for i in range(10)] + [f"own{n}"]) for n in range(300)]
    described = describe(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).select("doc_id", "hashes").localCheckpoint()
    made, groups = spark.sparkContext.accumulator(0), []

    def counted(members):
        def run(batches):
            for batch in batches:
                made.add(len(batch))
                yield batch

        groups.append(own_branches(members))
        return groups[-1].mapInArrow(run, "doc_id long, above long, node long")

    monkeypatch.setattr(near_dedup, "own_branches", counted)
    for _ in tree_blocks(described, 1):
        pass
    branches = sum(group.count() for group in groups)
    assert 0 < made.value == branches <= 2 * OWN_BRANCHES * len(texts)
