"""Near copies, vectors, benchmark leaks, quality, mixing and the pipeline on small rows made up for these tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkveil.llm.components import connected_components
from sparkveil.llm.decontamination import benchmark_matches, without_benchmark
from sparkveil.llm.embedding_join import COMPARED_ROWS, _close_pairs, cells, near_duplicate_vectors
from sparkveil.llm.groups import split_large_groups
from sparkveil.llm.mixing import mix_sources
from sparkveil.llm.quality import NOTHING, View, Weights, _codes, keep_good, lent_evidence, quality_scores
from sparkveil.llm.simhash import close_pairs, gray_rank, keep_one_per_group, simhash_components


def words(rng, count, size=5000):
    return " ".join(f"w{n}" for n in rng.integers(0, size, count))


def test_components_of_chains_stars_and_null_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 201)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_split_group_meets_once(spark):
    rows = spark.range(25).select(F.lit(1).cast("long").alias("node"), "id").union(spark.range(100, 103).select(F.lit(2).cast("long"), "id"))
    met = {}
    groups = {}
    for r in split_large_groups(rows, "node", "id", 8).collect():
        groups.setdefault(r.node, []).append((r.id, r.side))
    for members in groups.values():
        for i, (a, s) in enumerate(members):
            for b, t in members[i + 1 :]:
                if s == 0 or s != t:
                    met[min(a, b), max(a, b)] = met.get((min(a, b), max(a, b)), 0) + 1
    expected = {(a, b) for a in range(25) for b in range(a + 1, 25)} | {(100, 101), (100, 102), (101, 102)}
    assert set(met) == expected and set(met.values()) == {1}


@pytest.mark.parametrize("tops", [[0, 700], [0, 1, 5, 600, 700], [0, 0, 700]])
def test_close_pairs_equal_brute_force(tops):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [base ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)) for _ in range(12)]
    prints = np.unique(np.concatenate([base, *flips]))[:700]
    prints = prints[np.argsort(gray_rank(prints))]
    bounds = np.unique(tops)
    left, right = close_pairs(prints, bounds, 4)
    top = np.searchsorted(bounds, np.arange(len(prints)), side="right")
    near = (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4) & (top[:, None] == top[None, :])
    assert set(zip(left, right)) == set(zip(*np.nonzero(np.triu(near, 1))))


def test_near_copies_form_groups(spark):
    rng = np.random.default_rng(1)
    text = words(rng, 400)
    rows = [(5, text), (3, text + " end"), (9, text), (9, text), (1, words(rng, 400)), (20, None), (21, ""), (22, "two words"), (23, "Two Words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(0))
    found = simhash_components(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == {5: 3, 3: 3, 9: 3, 1: 1, 20: 20, 21: 20, 22: 22, 23: 22}
    kept = keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 20, 22] and kept.columns == docs.columns
    # The hash of a text that is one shingle is its fingerprint.
    one = docs.where("doc_id = 22").select(F.xxhash64("text")).first()[0]
    assert {r.fingerprint for r in found if r.doc_id == 22} == {one}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = np.random.default_rng(8)
    group, other = words(rng, 300), words(rng, 300)
    rows = [(5, group), (5, group), (5, group), (None, group), (None, group), (9, group + " end"), (7, other), (None, words(rng, 200)), (3, None), (4, "")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4
    assert sum((r.text or "").startswith(group) for r in kept) == 1
    assert keep_one_per_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((120, 16))
    near = np.concatenate([base, base[:60] + 0.12 * rng.standard_normal((60, 16)), base[:10], 3 * base[:5]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, []), (905, [1.0, 0.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    unit = near.astype(float) / np.linalg.norm(near.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [r.n_links for r in found] == [*(linked.sum(axis=1) - 1), *[0] * 6]
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    assert [r.component_id for r in found] == [*reach.argmax(axis=1), *range(900, 906)]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_repeated_ids_and_vectors_without_a_direction_keep_their_rows(spark):
    one, other = [1.0, 2.0, 3.0], [3.0, -2.0, 1.0]
    rows = [(1, one), (1, one), (2, [2.0, 4.0, 6.0]), (3, other), (4, None), (4, None), (5, [0.0] * 3), (6, [1.0, None, 3.0]), (7, [1.0, 2.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7)
    ]


@pytest.mark.parametrize("count", [2, COMPARED_ROWS, 3 * COMPARED_ROWS + 1])
@pytest.mark.parametrize("sides", [[0], [1, 2], [1]])
def test_close_vectors_of_a_cell_are_paired_once(count, sides):
    rng = np.random.default_rng(count)
    units = rng.standard_normal((count // 2, 8))[rng.integers(0, count // 2, count)] + 0.1 * rng.standard_normal((count, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    side = np.resize(sides, count)
    meet = np.triu((side[:, None] == 0) | (side[:, None] != side), 1)
    found = [tuple(sorted(pair)) for pair in np.column_stack(_close_pairs(units, side, 0.95)).tolist()]
    assert sorted(found) == [*zip(*(ends.tolist() for ends in np.nonzero(meet & (units @ units.T >= 0.95))))]


@pytest.mark.parametrize("size", [5, 64, 100, 384, 1024])
def test_vectors_right_at_the_threshold_share_a_cell(size):
    rng = np.random.default_rng(size)
    left, other = rng.standard_normal((2, 5000, size))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (other * left).sum(axis=1, keepdims=True) * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    right = 0.95 * left + np.sqrt(1 - 0.95**2) * other
    assert (cells(left, 0.95) == cells(right, 0.95)).any(axis=1).mean() >= 0.998


def test_benchmark_passages_are_found_and_others_left(spark):
    rng = np.random.default_rng(4)
    items = [(i, words(rng, int(rng.integers(16, 50)), 800)) for i in range(20)] + [(90, None), (91, " ")]
    docs, expected = [], set()
    for i in range(200):
        text = words(rng, 300)
        if i < 60:
            item, passage = items[i % 20]
            passage = passage.split()
            if i >= 40:  # a paraphrase: every eighth word differs
                passage[::8] = ["other"] * len(passage[::8])
            at = int(rng.integers(0, 300))
            text = " ".join(text.split()[:at] + passage + text.split()[at:])
            expected.add((i, item))
        docs.append((i, text))
    docs += [(500, None), (501, ""), (502, "one")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(table, benchmark).collect()}
    exact = {(d, i) for d, i in expected if d < 40}
    assert exact <= found <= expected and len(found) >= 0.9 * len(expected)
    assert without_benchmark(table, benchmark).count() == len(docs) - len({d for d, _ in found})
    assert benchmark_matches(table, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("own_answer", [False, True])
def test_paraphrases_with_the_whole_answer_are_found(spark, own_answer):
    rng = np.random.default_rng(8)
    items, docs = [], []
    for i in range(40):
        question, answer = words(rng, 32, 800).split(), words(rng, 8, 800).split()
        # 26 of 40 words stay, among them the answer.
        changed = rng.choice(32, 14, replace=False)
        paraphrase = [f"other{n}" if n in changed else w for n, w in enumerate(question)]
        items.append((i, " ".join(question) + ". " + " ".join(answer) + ".", " ".join(answer) if own_answer else None))
        docs.append((i, f"{words(rng, 100)} {' '.join(paraphrase)}: {' '.join(answer)}! {words(rng, 100)}"))
        docs.append((100 + i, f"{words(rng, 100)} {' '.join(paraphrase)}: {words(rng, 108)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    benchmark = benchmark if own_answer else benchmark.drop("answer")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found <= {(i, i) for i in range(40)} and len(found) >= 36


def test_quality_on_held_out_labels(spark, sf_small):
    data = os.path.dirname(sf_small)
    docs = spark.read.parquet(f"{data}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data}/sf0.1/labels.parquet")
    half = F.pmod(F.hash("doc_id"), F.lit(2))
    scored = quality_scores(docs, labels.where(half == 0)).join(labels.where(half == 1).withColumnRenamed("toxic", "is_toxic").withColumnRenamed("quality", "good"), "doc_id")
    good = (F.col("good") == 1) & (F.col("is_toxic") == 0)
    right = scored.groupBy(good.alias("good")).agg(F.avg(F.col("keep").cast("int"))).collect()
    shares = {r[0]: r[1] for r in right}
    # About 2,000 labels, with few insults in some of the languages.
    assert shares[True] > 0.99 and shares[False] < 0.15


def test_all_unlabelled_documents_lend_evidence(spark):
    # Made-up texts; the page view is sure of two sources and knows nothing of others.
    rows = [(f"w{i} {'zork' if i % 4 == 1 else 'calm'}", ("press", "mill", None)[i % 2 if i < 3000 else 2], "en") for i in range(3100)]
    sources = _codes("source", ["press", "mill"])
    page = View(Weights(np.sort(sources), np.array([-5.0, 5.0])[np.argsort(sources)]), 0.0)
    docs = spark.createDataFrame(rows, "text string, source string, lang string").repartition(5)
    (lent,) = lent_evidence(docs, [{"text": View(NOTHING, 0.0), "page": page}], 0.97)
    odds = dict(zip(lent["text"].codes.tolist(), lent["text"].values.tolist()))
    zork, calm = _codes("word", ["zork", "calm"]).tolist()
    assert odds[zork] == pytest.approx(np.log(750.5 / 1501) - np.log(0.5 / 1501))
    assert odds[calm] == pytest.approx(np.log(750.5 / 1501) - np.log(1500.5 / 1501))
    assert len(lent["page"].codes) == 0


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "s", "en"), (2, "", "s", "en"), (None, "x", "s", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert keep_good(docs, labels).count() == 4
    assert keep_good(docs.limit(0), labels).count() == 0


def test_mix_repeats_small_sources_and_keeps_all(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "big" if i < 3000 else "small" if i < 3500 else None, words(rng, 20)) for i in range(4000)] + [(9000, "empty", None), (9001, "small", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("pass", F.lit(7))
    mixed = mix_sources(docs, max_repeats=3.0).cache()
    assert mixed.select("doc_id").distinct().count() == len(rows)
    counts = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == 3000 and counts["empty"] == 1
    assert counts["small"] == pytest.approx(1500, rel=0.03) and counts[None] == pytest.approx(1500, rel=0.03)
    early = {r[0]: r[1] for r in mixed.where("mix_order < 0.5").groupBy("source").count().collect()}
    assert early["big"] == pytest.approx(1500, rel=0.1) and early["small"] == pytest.approx(750, rel=0.15)
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_reaches_an_entropy_and_a_budget(spark):
    rows = [(i, "a" if i < 900 else "b", "one two three") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    counts = {r[0]: r[1] for r in mix_sources(docs, entropy=0.6, budget=1500.0).groupBy("source").count().collect()}
    share = counts["b"] / sum(counts.values())
    assert -share * np.log(share) - (1 - share) * np.log(1 - share) == pytest.approx(0.6, abs=0.03)
    assert sum(counts.values()) == pytest.approx(500, rel=0.08)


def test_pipeline_keeps_columns_and_cleans(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_tiny)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    assert corpus_pipeline.run(spark, sf_tiny).select("doc_id").distinct().count() > 0
