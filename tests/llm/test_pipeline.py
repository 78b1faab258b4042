"""The corpus pipeline's stages on a small made-up table."""

import os
import random
import re

import pytest

import corpus_pipeline
from weft.session import shared_dir


def _words(n, seed):
    random.seed(seed)
    return " ".join(random.choice("abcdefgh") + random.choice("aeiou") + random.choice("klmnprst") for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean texts, made-up toxic ones, copies and leaked benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    item = _words(40, 9000)
    texts = {i: _words(120, i) for i in range(60)}
    texts |= {i: f"{_words(100, i)} vilebad{i % 3} grimfoul" for i in range(100, 140)}
    texts |= {200: texts[3], 201: texts[3] + " end", 202: f"{_words(80, 202)} {item} {_words(80, 203)}", 203: None, 204: ""}
    # With one source the mixture takes every word once.
    rows = [(i, t, "en", "a", len(t or ""), f"row {i}") for i, t in texts.items()]
    write = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    write(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, row string", "documents")
    write([(i, 1, int(100 <= i < 140)) for i in texts if i < 200], "doc_id bigint, quality int, toxic int", "labels")
    write([(1, item)], "item_id bigint, text string", "benchmark")
    return folder


def test_each_stage_keeps_what_it_should(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    expected = {r.doc_id for r in documents.collect()}
    docs, removed = documents, [set(range(100, 140)), {200, 201, 204}, {202}, {203}, set()]
    for (name, stage), gone in zip(corpus_pipeline.STAGES, removed):
        docs, expected = stage(spark, docs, tables), expected - gone
        rows = docs.collect()
        assert {r.doc_id for r in rows} == expected, name
        assert all(r.row == f"row {r.doc_id}" for r in rows)
        assert docs.columns[:6] == documents.columns
    assert {r.shard for r in rows} <= set(range(corpus_pipeline.SHARDS))


def test_run_leaves_only_its_result(spark, tables):
    folder = shared_dir(spark)
    tables_in = lambda: {os.path.join(top, d) for top, dirs, _ in os.walk(folder) for d in dirs
                         if re.fullmatch("[0-9a-f]{32}", d)}
    before = tables_in()
    assert corpus_pipeline.run(spark, tables).count() > 0
    new = {os.path.relpath(path, folder).split(os.sep)[0] for path in tables_in() - before}
    assert new == {"corpus-sharding"}
