"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from weft.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def _ranked(documents, items, k):
    """(item, rank, document, score) by the definition of the score."""
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counts:
            factor = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * factor)) for t in set(_terms(text)))
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, shared words, odd characters, and words in another order."""
    random.seed(11)
    words = ["Äpfel", "äpfel", "x_y", "ONE", "one", "l'eau", "漢字", "naïve", *(f"w{i}" for i in range(60))]
    found = [" ".join(random.choices(words, range(len(words), 0, -1), k=random.randint(1, 40))) for _ in range(150)]
    found += [found[3]] * 30 + [" ".join(reversed(found[3].split()))] * 5 + [f"{found[3]} unknown", None, "", " .,;\n", "w1 " * 40_000]
    random.shuffle(found)
    return list(enumerate(found))


@pytest.mark.parametrize("terms_per_pass", [ranking.TERMS_PER_PASS, 20])
def test_rankings_equal_all_scores(spark, texts, terms_per_pass):
    items = [(1, "one w1 w2 w2 ÄPFEL"), (2, None), (3, "nothing here"), (4, texts[0][1] or "w7"), (5, "w3. W4, x y 漢字"), (6, "!")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id bigint, text string, rank string").repartition(5)
    found = ranking.rank_documents(documents, spark.createDataFrame(items, "item_id bigint, text string"), 12, terms_per_pass)
    assert sorted(map(tuple, found.collect())) == _ranked(texts, items, 12)


def test_many_scores_at_a_time_change_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(ranking, "SCORES", 8)
    items = [(1, "w1 w5 w9"), (2, "one")]
    found = ranking.rank_documents(spark.createDataFrame(texts, "doc_id bigint, text string"),
                                   spark.createDataFrame(items, "item_id bigint, text string"), 7)
    assert sorted(map(tuple, found.collect())) == _ranked(texts, items, 7)


def test_nothing_to_rank(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranking.rank_documents(documents.limit(0), items).count() == 0
    assert ranking.rank_documents(documents, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranking.rank_documents(documents, items).collect()] == [(1, 1, 1)]
