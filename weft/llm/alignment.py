"""Token sequences of two tokenizers over the same text, aligned by bytes.

One tokenizer is a byte-level vocabulary, the other a vocabulary of pieces
with byte fallback.  Both are read as bytes of a space and the text, so a
token is a range of bytes.  In batches of documents, each byte is marked where
a token starts, and counting the marks gives the token that covers a byte; the
tokens of both sides at every mark are all overlaps.  Bytes where tokens of both
sides end cut the sequences into groups.

Defined cases: a null or empty text has no tokens, nor has one that the
pieces do not give back byte by byte; special tokens' strings in a text
are plain text; a very long text is one batch; repeated rows are aligned
each; an empty table gives an empty result.  Further columns are not read.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from weft.llm.storage import settle
from weft.llm.tokens import byte_characters

# Characters of text that are encoded and merged at a time, about.
BATCH_CHARACTERS = 1 << 20
# Words whose tokens a worker remembers; they are forgotten all at once.
REMEMBERED_WORDS = 300_000
# Id pairs, of some 32 bytes each, that are sent to every executor; more of them are joined by a shuffle.
MAX_BROADCAST_PAIRS = 8_000_000
SPACE = "▁"
# How texts are cut before byte-level tokens are merged: contractions, letters, digits, marks, white space.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("doc_id bigint, a_ids array<int>, b_ids array<int>, a_group_ends array<int>, b_group_ends array<int>, "
           "a_links array<int>, b_links array<int>")
SUMMARY = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "pairs array<bigint>, times array<int>")

# Neither tokenizer has a token that goes on from other characters to a space.
_WORD_END = re.compile(r"(?<=\S)(?= )")


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary file; their ids are in order of their merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special, hidden = {t["content"] for t in content["added_tokens"]}, byte_characters()
    byte_of = {hidden.get(b, chr(b)): b for b in range(256)}
    return {bytes(map(byte_of.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}


class TokenPair(dict):
    """Ids of both tokenizers, as bytes, for each word with the spaces before it."""

    def __init__(self, byte_level_path: str, piece_path: str):
        super().__init__()
        tokens, self.b = byte_level_tokens(byte_level_path), SentencePieceProcessor(model_file=piece_path)
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=tokens, special_tokens={})
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.pieces = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                       for i, p in enumerate(names)]
        lengths = np.zeros(max(tokens.values()) + 1, int)
        lengths[list(tokens.values())] = list(map(len, tokens))
        self.lengths = [lengths, np.array(list(map(len, self.pieces)))]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in names):
            raise ValueError("pieces must not go on from other characters to a space")

    def learn(self, words: set[str]) -> None:
        """Encode words that are not remembered yet; None stands for one that the pieces do not give back."""
        if len(self) + len(words) > REMEMBERED_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        # The library puts a space before a text, but makes nothing of an empty one.
        pieces = self.b.encode([w[1:] for w in new], num_threads=1) if new else []
        for word, b in zip(new, pieces):
            b = b or [self.b.piece_to_id(SPACE)]
            # Byte-level tokens always give the text back.
            same = b"".join(map(self.pieces.__getitem__, b)) == word.encode()
            self[word] = (array("i", self.a.encode_ordinary(word)).tobytes(), array("i", b).tobytes()) if same else None

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of both sides for each text; none if the pieces do not give it back."""
        split = [_WORD_END.split(f" {text}") if text else [] for text in texts]
        self.learn(set().union(*split))
        found = []
        for words in split:
            ids = list(map(self.__getitem__, words))
            found.append((b"", b"") if not ids or None in ids else tuple(map(b"".join, zip(*ids))))
        return found


@cache
def token_pair(byte_level_path: str, piece_path: str) -> TokenPair:
    """The two tokenizers; one pair for each worker process."""
    return TokenPair(byte_level_path, piece_path)


def align(ids: list[tuple[bytes, bytes]], lengths: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """The columns of ``ALIGNED`` after ``doc_id`` for the token ids of a batch of documents."""
    sides, starts, covering, bounds = [], [], [], []
    for side in range(2):
        parts = [np.frombuffer(pair[side], np.int32) for pair in ids]
        sizes = lengths[side][np.concatenate(parts)]
        # Bytes count on from document to document, alike on both sides.
        start = np.zeros(sizes.sum(), bool)
        start[np.cumsum(sizes) - sizes] = True
        sides.append(parts)
        starts.append(start)
        covering.append(np.cumsum(start) - 1)
        bounds.append(np.append(0, np.cumsum(list(map(len, parts)))))
    # Two tokens overlap from the byte on where the later one starts.
    either, both = np.flatnonzero(starts[0] | starts[1]), np.flatnonzero(starts[0] & starts[1])
    links_a, links_b = [tokens[either] for tokens in covering]
    # A group ends where the next one starts.
    group_ends = [np.append(tokens[both[1:]], bound[-1])[:len(both)] for tokens, bound in zip(covering, bounds)]

    link_bounds = np.searchsorted(links_a, bounds[0])
    group_bounds = np.searchsorted(group_ends[0], bounds[0], side="right")
    rows = []
    for i, (a, b) in enumerate(zip(*sides)):
        groups, linked = slice(*group_bounds[i:i + 2]), slice(*link_bounds[i:i + 2])
        rows.append((a, b, group_ends[0][groups] - bounds[0][i], group_ends[1][groups] - bounds[1][i],
                     links_a[linked] - bounds[0][i], links_b[linked] - bounds[1][i]))
    return rows


def _map_aligned(documents: DataFrame, paths: tuple[str, str], schema: str, row: Callable[..., tuple]) -> DataFrame:
    """``row(doc_id, *columns of ALIGNED)`` for every document."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = token_pair(*paths)
        for batch in batches:
            # Batches end where the texts so far pass the next multiple of the limit.
            number = batch.text.str.len().fillna(0).cumsum() // BATCH_CHARACTERS
            for _, part in batch.groupby(number):
                aligned = align(pair.encode(part.text.tolist()), pair.lengths)
                yield pd.DataFrame([row(d, *r) for d, r in zip(part.doc_id, aligned)], columns=columns)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(work, schema)


def align_tokens(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Both token sequences of each document (``doc_id``, ``text``) and how they align.

    ``a_ids`` and ``b_ids`` are the token ids; ``a_group_ends`` and
    ``b_group_ends`` count the tokens up to the end of each group;
    ``a_links`` and ``b_links`` are the places of every two tokens that
    overlap.
    """
    return _map_aligned(documents, (byte_level_path, piece_path), ALIGNED, lambda *row: row)


@cache
def _written(size: int) -> np.ndarray:
    """Ids from 0 on as text, before a comma, a bar and a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], object)


def group_text(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``: the ids of both sides, in order."""
    text = _written(1 << int(max(a.max(), b.max())).bit_length())
    a_marks, b_marks = np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)
    a_marks[a_ends - 1], b_marks[b_ends - 1] = 1, 2
    # A token stands behind all tokens of the other side's groups that come before it.
    parts = np.empty(len(a) + len(b), object)
    parts[np.arange(len(a)) + np.repeat(np.append(0, b_ends[:-1]), np.diff(a_ends, prepend=0))] = text[a_marks, a]
    parts[np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))] = text[b_marks, b]
    return "".join(parts.tolist())[:-1]


def summarize(doc_id: int, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
              a_links: np.ndarray, b_links: np.ndarray) -> tuple:
    """Sizes, a digest of the groups, and each distinct pair of linked ids with its number of links."""
    digest = hashlib.sha256(group_text(a, b, a_ends, b_ends).encode()).hexdigest() if len(a) else ""
    pairs = np.sort(b[b_links].astype(np.int64) << 32 | a[a_links])
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return (doc_id, len(a), len(b), len(a_ends), len(a_links), digest, pairs[first], np.diff(first, append=len(pairs)))


def pair_counts(summaries: DataFrame) -> DataFrame:
    """Links of every id pair over all documents, and whether no pair of its second id has more."""
    counts = summaries.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(
        F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links"))
    # A vocabulary bounds the pairs of one id.
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(F.shiftright("pair", 32))))


def alignment_counts(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """The alignments of ``align_tokens`` in figures, weighed by how often its id pairs are linked anywhere.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, the links whose pair is the most frequent one of its second
    id, ``count_sum``, the frequencies of all links' pairs, and
    ``groups_sha256``, a digest of ``group_text``.
    """
    found = settle(_map_aligned(documents, (byte_level_path, piece_path), SUMMARY, summarize).withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = settle(pair_counts(found), "token-pairs")
    listed = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    if counts.count() <= MAX_BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = listed.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    return found.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("bigint").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"), "groups_sha256")
