"""Aligned tokens against both libraries' whole-text encodings, token by token."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from weft.llm import alignment, jobs
from weft.llm.tokens import byte_characters

TEXTS = ["Hello world, it's  fine.", " lead and trail ", "tabs\tand\n\n  lines \r\n end\n", "漢字 and 😀 naïve ½", "<|endoftext|> </s> <unk> <0x41>",
         "a▁b is not given back", "", None, " ", "   ", "\n", "x" * 3000, "word " * 5000, "Hello world, it's  fine.", "no break   wide \x1c!", "\x00"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, jobs.BYTE_LEVEL_VOCABULARY), os.path.join(folder, jobs.PIECE_VOCABULARY)


def _spans(ids, pieces):
    end, found = 0, []
    for i, piece in zip(ids, pieces):
        found.append((i, end, end + len(piece)))
        end += len(piece)
    return found


def _encoded(text, a, b):
    """Tokens of both sides as (id, first byte, end), from the whole text at once."""
    hidden = byte_characters()
    byte_of = {hidden.get(i, chr(i)): i for i in range(256)}
    encoding = a.encode(f" {text}", add_special_tokens=False)
    a_pieces = [bytes(byte_of[c] for c in t) for t in encoding.tokens]
    b_ids = b.encode(text or "")
    b_pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
    if not text or not b"".join(a_pieces) == b"".join(b_pieces) == f" {text}".encode():
        return [], []
    return _spans(encoding.ids, a_pieces), _spans(b_ids, b_pieces)


def _groups(a, b):
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    sides = [["", *[",".join(str(i) for i, _, e in side if low < e <= high) for low, high in zip([0, *ends], ends)]][1:]
             for side in (a, b)]
    return list(map("|".join, zip(*sides)))


@pytest.mark.parametrize("characters, pairs", [(alignment.BATCH_CHARACTERS, alignment.MAX_BROADCAST_PAIRS), (10, 0)])
def test_alignments_equal_token_by_token(spark, paths, monkeypatch, characters, pairs):
    monkeypatch.setattr(alignment, "BATCH_CHARACTERS", characters)
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", pairs)
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    links, expected, counts = {}, {}, Counter()
    for i, text in enumerate(TEXTS):
        found = _encoded(text, a, b)
        # Tokens in order, so only those near in the sequence can overlap.
        links[i], k = [], 0
        for x, start, end in found[0]:
            while k and found[1][k - 1][2] > start:
                k -= 1
            while k < len(found[1]) and found[1][k][1] < end:
                if found[1][k][2] > start:
                    links[i].append((x, found[1][k][0]))
                k += 1
        counts.update(links[i])
        groups = _groups(*found) if len(found[0]) < 2000 else None
        expected[i] = [len(found[0]), len(found[1]), groups and len(groups), len(links[i])], groups
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)

    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pairs string")
    rows = {r.doc_id: r for r in alignment.alignment_counts(documents, *paths).collect()}
    assert rows.keys() == expected.keys()
    for i, (sizes, groups) in expected.items():
        row = rows[i]
        assert [row.n_a, row.n_b, groups and row.n_groups, row.n_links] == sizes or groups == []
        if groups is not None:
            assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert row.n_best == sum(counts[p] == most[p[1]] for p in links[i])
        assert row.count_sum == sum(counts[p] for p in links[i])
    assert rows[5].n_a == rows[6].n_a == rows[7].n_links == 0 and rows[4].n_a > 0


def test_aligned_tokens_of_one_text(spark, paths):
    documents = spark.createDataFrame([(7, "tokenizers differ")], "doc_id bigint, text string")
    row = alignment.align_tokens(documents, *paths).first()
    a, b = _encoded("tokenizers differ", Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1]))
    assert (row.doc_id, row.a_ids, row.b_ids) == (7, [i for i, *_ in a], [i for i, *_ in b])
    assert list(zip(row.a_links, row.b_links)) == [(i, j) for i, (_, start, end) in enumerate(a)
                                                   for j, (_, first, last) in enumerate(b) if first < end and start < last]
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    assert (row.a_group_ends, row.b_group_ends) == tuple([[e for *_, e in s].index(e) + 1 for e in ends] for s in (a, b))


def test_no_documents_to_align(spark, paths):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.alignment_counts(empty, *paths).count() == 0
