"""Token ids of documents in Arrow files of equal-length sequences.

Each file holds the tokens of a run of documents as one stream, cut into
sequences of equal length; a mask marks the padding after the last one.  The
sequences are fixed-size lists, so any of them is a view of the mapped file.
A second file lists the documents: id, place of the first token, tokens.

Defined cases: special tokens written out in a text are those tokens, as the
tokenizers library has it; a null text is an empty one, and an empty text is the end
token alone; documents of equal ids follow each other in one file, by text; an
empty table writes no file and gives empty results.  Further columns of the
inputs are not read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm.storage import settle
from weft.session import run_dir

SEQUENCE_LENGTH = 2048
# Sequences in one record batch, the piece of a file that is written at a time.
BATCH_SEQUENCES = 128
# Encoded words that a worker remembers; they are forgotten all at once.
REMEMBERED_WORDS = 500_000

# Latin letters that are one composed character, then ASCII marks: cut into these two parts by the vocabulary's own
# pattern, whatever the letters are.  The apostrophe is missing, as it starts contractions.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def byte_characters() -> dict[int, str]:
    """The character that stands for a byte in a byte-level vocabulary, where it is not the byte's own.

    Printable characters of Latin-1 stand for themselves, the others follow from 256 on.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Token ids of texts, in bytes, remembering those of every word seen.

    Words are split at spaces and line breaks, which no token may cross: the
    vocabulary must drop white space.  If it also lower-cases texts and splits
    letters from marks, plain words skip the library's slower general path.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.characters = byte_characters()
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.plain = all(self._plain(w) == self._general(w) for w in ("Straße,", "été...", "Word!!", "%&", "ÀB")) and not any(
            _PLAIN.fullmatch(t.content) for t in special)

    def _general(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _plain(self, word: str) -> list[int] | None:
        parts = _PLAIN.fullmatch(word)
        if not parts:
            return None
        shown = (p.lower().encode().decode("latin-1").translate(self.characters) for p in parts.groups() if p)
        return [t.id for p in shown for t in self.tokenizer.model.tokenize(p)]

    def __missing__(self, word: str) -> bytes:
        ids = self._plain(word) if self.plain else None
        found = np.array(self._general(word) if ids is None else ids, self.type).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file; one for each worker process."""
    return WordEncoder(path)


def _create(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


class SequenceWriter:
    """Writes a token stream as sequences of ``length`` ids with their masks."""

    def __init__(self, path: str, length: int, kind: np.dtype):
        self.length, self.kind, self.waiting, self.size = length, kind, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = _create(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.length * BATCH_SEQUENCES * self.kind.itemsize:
            self._write(whole=False)

    def _write(self, whole: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.kind)
        batch = self.length * BATCH_SEQUENCES
        for start in range(0, len(ids) if whole else len(ids) - batch + 1, batch):
            part = ids[start:start + batch]
            padding = -len(part) % self.length
            columns = np.pad(part, (0, padding)), np.arange(len(part) + padding) < len(part)
            self.file.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema))
        rest = b"" if whole else ids[len(ids) // batch * batch:].tobytes()
        self.waiting, self.size = [rest], len(rest)

    def close(self) -> None:
        self._write(whole=True)
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to a file of equal-length sequences.

    Local files are mapped into memory and sequences are views of them;
    others are read a record batch at a time.
    """

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))
        self.length = self.file.schema.field("ids").type.list_size
        self._held: tuple[int, pa.RecordBatch] | None = None

    def _batch(self, number: int) -> pa.RecordBatch:
        if self._held is None or self._held[0] != number:
            self._held = number, self.file.get_batch(number)
        return self._held[1]

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence."""
        batch, row = self._batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
        return (batch["ids"][row].values.to_numpy(zero_copy_only=True), batch["mask"][row].values)

    def stream(self, start: int, size: int) -> Iterator[np.ndarray]:
        """``size`` ids of the token stream from ``start``, in one piece for each record batch."""
        per_batch = self.length * BATCH_SEQUENCES
        while size > 0:
            number, offset = divmod(start, per_batch)
            piece = self._batch(number)["ids"].flatten().to_numpy(zero_copy_only=True)[offset:offset + size]
            yield piece
            start, size = start + len(piece), size - len(piece)


def write_tokens(documents: DataFrame, tokenizer_path: str, end_id: int, out_dir: str | None = None,
                 length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``), each ended by ``end_id``, and write them by ascending id.

    Returns the files in order: ``path``, ``documents`` (path of the list of
    documents), ``tokens``, and ``start``, the tokens of all files before.
    Every attempt of a task writes new files and only those of finished
    tasks are listed, so lost executors leave no gap and no doubles.
    """
    target = out_dir or run_dir(documents.sparkSession, "tokens")
    listing = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, name, writer, rows, total = encoder(tokenizer_path), f"{target}/{uuid.uuid4().hex}", None, [], 0
        end = np.array([end_id], codes.type).tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                writer = writer or SequenceWriter(f"{name}.arrow", length, codes.type)
                ids = codes.encode(text) + end
                writer.add(ids)
                rows.append((doc_id, total, len(ids) // codes.type.itemsize))
                total += rows[-1][-1]
        if writer:
            writer.close()
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), listing.types)]
            with _create(f"{name}.documents.arrow") as sink, pa.ipc.new_file(sink, listing) as file:
                file.write_batch(pa.record_batch(columns, schema=listing))
            yield pd.DataFrame([(rows[0][0], f"{name}.arrow", f"{name}.documents.arrow", total)])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = settle(ordered.mapInPandas(write, "first_id bigint, path string, documents string, tokens bigint"),
                   "token-files")
    # One row a file.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` over all files, ``n_tokens``, ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, documents, offset in zip(batch.path, batch.documents, batch.start):
                tokens, (system, name) = SequenceFile(path), fs.FileSystem.from_uri(documents)
                with system.open_input_file(name) as source:
                    found = pa.ipc.open_file(source).read_pandas()
                sums = []
                for start, size in zip(found.start, found.n_tokens):
                    crc = 0
                    for piece in tokens.stream(start, size):
                        crc = zlib.crc32(piece.astype("<u4"), crc)
                    sums.append(crc)
                yield found.assign(start=found.start + offset, ids_crc32=sums)
    return files.repartition(max(1, files.count())).mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
