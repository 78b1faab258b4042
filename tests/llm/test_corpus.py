"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm import decontaminate, jobs, language, lines, mixing, neighbours, quality, sharding, simhash, tokens, toxicity
from weft.llm.blockmax import BlockMaxIndex
from weft.llm.components import connected_components

# An extra column named like ones that the operators add.
DOCUMENTS = "doc_id bigint, text string, source string, size string"


def _words(n, seed):
    random.seed(seed)
    return " ".join(random.choice("abcdefgh") + random.choice("aeiou") + random.choice("klmnprst") for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts."""
    long = _words(30_000, 1)
    texts = [None, "", "  \n\t ", _words(200, 2), _words(200, 2), long, long + " end", "one", "ünïcode — 漢字 😀"]
    rows = [(i, t, [None, "a", "b"][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], DOCUMENTS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_fingerprint_links_match_all_pairs(spark):
    random.seed(3)
    base = [random.getrandbits(64) for _ in range(40)]
    prints = list({b ^ sum(1 << i for i in random.sample(range(64), random.randint(0, 6))) for b in base for _ in range(15)})
    nodes = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)],
                                  "node bigint, fingerprint bigint")
    found = sorted(tuple(sorted(r)) for r in simhash.link_fingerprints(nodes, 4).collect())
    assert found == [(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                     if (prints[i] ^ prints[j]).bit_count() <= 4]


def test_fingerprint_join_is_never_broadcast(spark, tmp_path):
    spark.range(1000).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/nodes")
    links = simhash.link_fingerprints(spark.read.parquet(f"{tmp_path}/nodes"), 4)
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_of_odd_documents(spark, odd_documents):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_documents).collect()}
    assert [found[i].component_id for i in range(7)] == [0, 0, 0, 3, 3, 5, 5]
    assert found[0].fingerprint == 0
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_lines_match_all_pairs(spark, edits):
    random.seed(4)
    texts = list({"".join(random.choice("ab") for _ in range(random.randint(9, 13))) for _ in range(250)})
    found = lines.similar_lines(spark.createDataFrame(list(enumerate(texts)), "node bigint, line string"), edits)
    assert sorted(tuple(r) for r in found.collect()) == [
        (i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if _distance(texts[i], texts[j]) <= edits]


def test_lines_of_one_template_are_not_compared_pair_by_pair(spark, monkeypatch):
    random.seed(6)
    # Made up for the test: one sentence with another name in each line, and near copies of some lines.
    names = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)]
    texts = [f"the parcel for {n} was handed over at the front door on the first day of the week" for n in names]
    texts += [t.replace("front", "frond")[:-1] for t in texts[:20]] + [t.replace("parcel", "parcels") for t in texts[20:40]]
    compared, within = [], lines._within
    monkeypatch.setattr(lines, "_within", lambda pairs, *rest: compared.append(pairs.count()) or within(pairs, *rest))
    found = lines.similar_lines(spark.createDataFrame(list(enumerate(texts)), "node bigint, line string"))
    assert sorted(tuple(r) for r in found.collect()) == [(i, 400 + i) for i in range(40)]
    assert sum(compared) < 10 * len(texts)


def test_repeated_lines(spark, odd_documents):
    a, b = "the first line of some length", "the last line, which is unlike it"
    documents = spark.createDataFrame([(1, f"{a}\nshort\n{b}"), (2, f"short\n{a}!"), (3, None), (4, a)], "doc_id bigint, text string")
    found = sorted(tuple(r) for r in lines.repeated_lines(documents).collect())
    assert found == [(1, 0, 1, 0, 1), (1, 1, 1, 1, 0), (2, 0, 1, 1, 0), (2, 1, 1, 0, 1), (4, 0, 1, 0, 1)]
    assert lines.repeated_lines(odd_documents.limit(0)).count() == 0


def test_short_lines_repeat_too(spark):
    documents = spark.createDataFrame([(1, "Yes.\n\n}\nabc"), (2, "Yes!\n\n}\n)"), (3, "xyz")], "doc_id bigint, text string")
    found = sorted(tuple(r) for r in lines.repeated_lines(documents).collect())
    assert found == [(1, 0, 1, 0, 1), (1, 2, 1, 2, 0), (2, 0, 1, 0, 1), (2, 2, 1, 2, 0)]


def test_block_max_index_is_exact():
    random = np.random.default_rng(5)
    matrix = random.random((300, 40)) * (random.random((300, 40)) < 0.1)
    index = BlockMaxIndex([(np.flatnonzero(r), r[r > 0]) for r in matrix], 40, block=16)
    for _ in range(20):
        terms = np.sort(random.choice(40, 6, replace=False))
        weights = random.random(6)
        scores = matrix[:, terms] @ weights
        rows, found = index.top(terms, weights, 10)
        assert np.allclose(found, np.sort(scores)[::-1][:10]) and np.allclose(scores[rows], found)
        # Terms outside the index count by what they add to every row.
        outside = random.random(300) * (random.random(300) < 0.5)
        rows, found = index.top(terms, weights, 10, outside)
        assert np.allclose(found, np.sort(scores + outside)[::-1][:10]) and np.allclose((scores + outside)[rows], found)
        rows, _ = index.above(terms, weights, np.full(300, 0.5))
        assert rows.tolist() == np.flatnonzero(scores >= 0.5).tolist()


def test_toxicity_learns_marked_words(spark, odd_documents):
    # Made-up insults mark the toxic texts.
    rows = [(i, _words(60, i) + (f" {('vilebad', 'grimfoul')[i % 4 // 2]}{i % 5}" if i % 2 else ""), i % 2) for i in range(160)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = toxicity.score_toxicity(data, data.select("doc_id", "toxic").where("doc_id < 120"))
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 1) for r in found.collect())
    assert toxicity.score_toxicity(odd_documents, data.select("doc_id", "toxic").limit(0)).count() == 10


def test_remembered_words_take_little_memory():
    numbers = toxicity.WordNumbers({"known": 0, "know*": 1})
    tracemalloc.start()
    try:
        for i in range(400_000):
            assert numbers[f"word{i}"] == ()
        assert tracemalloc.get_traced_memory()[1] < 25e6
    finally:
        tracemalloc.stop()
    assert numbers["known"] == (0, 1)


def test_only_words_that_begin_like_a_term_are_remembered():
    vocabulary = toxicity.Vocabulary({"vile*": 0, "été": 1, "plain_1": 2}, 1)
    others = " ".join(f"word{i}" for i in range(1000))
    for text, found in [(f"Vileness,PLAIN_1;vile\x1fplain_1 {others}", {0: 1, 2: 2}), (f"Été vileté {others}", {0: 1, 1: 1}),
                        (others, {}), (None, {})]:
        numbers, counts = vocabulary.count(text)
        assert dict(zip(numbers.tolist(), counts.tolist())) == found
    assert set(vocabulary.begun) == {"vileness", "vile", "vileté"}


def test_toxicity_compares_whole_texts(spark):
    # Made-up texts; the toxic example's words occur in no other text, so none of them tells.
    rows = [(i, _words(60, i), 0) for i in range(40)] + [(100, " ".join(f"zq{i}" for i in range(30)), 1)]
    copies = [(200, rows[-1][1], None), (201, _words(60, 500), None), (202, None, None)]
    data = spark.createDataFrame(rows + copies, "doc_id bigint, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(data, data.select("doc_id", "toxic")).collect()}
    assert found[200].score >= 0.3 > found[201].score and found[200].evidence[0] == 100
    assert found[202].score == pytest.approx((1 + 1 / 41) / 42) and not found[202].evidence

    texts = {i: Counter(t.split()) for i, t, _ in rows + copies if t}
    seen = Counter(w for c in texts.values() for w in c)
    known = {w for i, *_ in rows for w in texts[i]}
    weights = {i: {w: (1 + np.log(n)) * (np.log((1 + 44) / (1 + seen[w])) + 1) for w, n in c.items() if w in known}
               for i, c in texts.items()}
    units = {i: {w: x / np.sqrt(sum(y * y for y in v.values())) for w, x in v.items()} for i, v in weights.items()}
    cosines = sorted((sum(x * units[i].get(w, 0) for w, x in units[201].items()) for i, *_ in rows), reverse=True)
    assert found[201].cosines == pytest.approx([c for c in cosines[:toxicity.NEIGHBOURS] if c > 0])


def test_leaks_are_found_and_clean_texts_are_not(spark, odd_documents):
    items = spark.createDataFrame([(i, _words(40, 900 + i)) for i in range(20)] + [(99, None)], "item_id bigint, text string")
    item = _words(40, 905)
    rows = [(1, f"{_words(500, 1)} {item} {_words(3000, 2)}"), (2, _words(5000, 3)), (3, item.upper()),
            (4, " ".join(item.split()[:12])), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontaminate.find_leaks(documents, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 5), (3, 5)]
    parts = decontaminate.find_leaks(documents, items, min_share=0.05, min_overlap=0, items_per_index=7).collect()
    whole = decontaminate.find_leaks(documents, items, min_share=0.05, min_overlap=0).collect()
    assert len(whole) > 2 and np.allclose(sorted(map(tuple, parts)), sorted(map(tuple, whole)))
    assert decontaminate.find_leaks(odd_documents, items.limit(0)).count() == 0


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert mixing.target_sizes([100, 100, 100]) == [187.5, 75, 37.5]
    targets = mixing.target_sizes([10, 500, 490])
    assert targets[0] == 30 and sum(targets) == pytest.approx(1000) and targets[1] == pytest.approx(2 * targets[2])
    assert mixing.target_sizes([0, 0]) == [0, 0] and mixing.target_sizes([]) == []


def test_permutation_reaches_every_place():
    for size in (1, 2, 5, 64, 1000):
        found = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(found.tolist()) == list(range(size))


def test_mixture_of_odd_documents(spark, odd_documents):
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    rows = mixed.collect()
    assert rows and sorted(map(str, rows)) == sorted(map(str, mixing.mixed_documents(odd_documents).collect()))
    sizes = {r.doc_id: len((r.text or "").split()) for r in odd_documents.collect()}
    assert all(len(r.text.split()) <= sizes[r.doc_id] for r in rows)
    assert mixing.mixed_documents(odd_documents.limit(0)).count() == 0


def test_mixing_and_sharding_keep_further_columns(spark):
    names = ["size", "row", "source_no", "_part", "_value", "_offset", "_best", "own", "key", "best"]
    own = [F.concat(F.lit(f"{n} "), F.col("doc_id")).alias(n) for n in names]
    documents = spark.createDataFrame([(i, _words(150, i), "ab"[i % 2]) for i in range(20)], "doc_id bigint, text string, source string")
    documents = documents.select("*", *own)
    mixed, placed = mixing.mixed_documents(documents).collect(), sharding.place_on_shards(documents, [1.0] * 3).collect()
    assert mixed and len(placed) == 20
    assert all(r[n] == f"{n} {r.doc_id}" for r in [*mixed, *placed] for n in names)


def test_shards_only_give_rows_to_a_new_one(spark):
    keys = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    found = sharding.place_on_shards(keys, [1.0, 1.0, 2.0], next_weight=1.0).toPandas()
    more = sharding.place_on_shards(keys, [1.0, 1.0, 2.0, 1.0]).toPandas().set_index("doc_id").shard
    assert (found.set_index("doc_id").grown_shard == more.loc[found.doc_id].to_numpy()).all()
    assert set(found.grown_shard[found.grown_shard != found.shard]) == {3}
    assert found.shard.value_counts()[2] == pytest.approx(1500, rel=0.1)
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_token_files_round_trip(spark, odd_documents, tmp_path):
    special = [(20, "one <|endoftext|> two<|startoftext|>three <|ENDOFTEXT|>", None, "x"), (21, "<|endoftext|>", None, "x")]
    odd_documents = odd_documents.union(spark.createDataFrame(special, DOCUMENTS))
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    files = tokens.write_tokens(odd_documents, path, 2, str(tmp_path), length=64)
    library = Tokenizer.from_file(path)
    expected, start = [], 0
    for row in sorted(odd_documents.collect(), key=lambda r: r.doc_id):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(tuple(r) for r in tokens.read_documents(files).collect()) == expected
    ids, mask = tokens.SequenceFile(files.first().path).sequence(0)
    assert len(ids) == len(mask) == 64 and mask[0].as_py()


def test_neighbours_reach_the_exact_ones(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(400, 8))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [])]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"),
                                       F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -scores.round(9)))[:10]
        assert np.allclose(group.sort_values("rank").score, np.sort(scores[group.vec_id])[::-1])
        hits += len(set(best) & set(group.vec_id))
    assert found.query_id.nunique() == 20 and hits >= 0.9 * 200


def test_codes_of_short_vectors_keep_their_direction(spark):
    vectors = np.random.default_rng(6).normal(size=(20, 8))
    vectors[0] *= 1000
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node bigint, vector array<double>")
    codes = neighbours.encode_nodes(nodes).toPandas().sort_values("node").code
    decoded = np.stack([neighbours._matrix(codes[codes.index == i])[0][0] for i in codes.index])
    lengths = np.linalg.norm(vectors, axis=1) * np.linalg.norm(decoded, axis=1)
    assert np.all((vectors * decoded).sum(1) >= 0.999 * lengths) and np.all(lengths > 0)


@pytest.mark.parametrize("longer, norm", [(12, 3), (1, 1000)])
def test_neighbours_of_mixed_norms(spark, monkeypatch, longer, norm):
    monkeypatch.setattr(neighbours, "CELL", 16)
    vectors = np.random.default_rng(8).normal(size=(600, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[:longer] *= norm
    found = neighbours.nearest_vectors(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>"),
        (F.col("vec_id") < longer) | (F.col("vec_id") % 20 == 0), k=10).toPandas()
    queries = [i for i in range(600) if i < longer or i % 20 == 0]
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    best = {(q, i) for q, row in zip(queries, scores) for i in np.argsort(-row)[:10]}
    assert set(found.query_id) == set(queries)
    assert len(best & set(zip(found.query_id, found.vec_id))) >= 0.9 * len(best)


def test_quality_and_language_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    scored = [r for r in jobs.quality_scores(spark, tables).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scored]) >= 0.95
    languages = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = jobs.document_languages(spark, tables).collect()
    known = [r for r in found if r.held_out and languages[r.doc_id].lang and languages[r.doc_id].text]
    assert np.mean([r.lang_pred == languages[r.doc_id].lang for r in known]) >= 0.95
    assert all(r.lang_pred == "und" for r in found if languages[r.doc_id].text is None)


def test_nothing_to_learn_from(spark, odd_documents):
    no_labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in quality.score_quality(odd_documents, no_labels).collect()} == {0.5}
    unknown = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    model = language.fit_languages(unknown, unknown)
    assert {r.lang_pred for r in language.predict_languages(unknown, model).collect()} == {"und"}
