"""Token ids in Arrow files of equal-length sequences, for training jobs that map them into memory.

A file (Arrow IPC, readable at random) holds record batches with one row per sequence:

* ``ids``: fixed-size list of token ids, 16-bit where the vocabulary allows, else 32-bit;
* ``mask``: fixed-size list of booleans, false for the padding after a file's last token;
* ``ends``: fixed-size list of booleans, true for the last token of a document;
* ``docs``: the ids of the documents that end in the sequence, in order.

All lists but the last have a fixed size, so sequence n of a batch is a slice of the mapped buffers, without a copy.
Documents follow each other without gaps and may span sequences; files follow each other in document order.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.rows import saved
from flightlens.llm.words import runs_of
from flightlens.plans.workspace import job_folder

#: Text pieces whose ids a task remembers; common words are then encoded once.
REMEMBERED = 500_000
#: A space next to other white space on both sides does not begin a token, so such texts are encoded whole.
_UNSURE = re.compile("[\\s᠎] (?:[\\s᠎]|$)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-/:-@\[-`{-~"
#: A word with punctuation after it, perhaps a second one on a new line: a byte-level tokenizer handles each group for itself.
_PLAIN_PIECE = re.compile(rf"( [{_LETTERS}]+)([{_MARKS}]*)(?:(\n)([{_LETTERS}]+)([{_MARKS}]*))?")


@cache
def encoder(path: str, end_id: int) -> tuple[Callable[[list[str]], list[bytes]], np.dtype]:
    """A function from texts to their ids as bytes, with the end id added, and the ids' type.

    A Python worker keeps it, and the pieces it knows, for its next tasks.

    Byte-level tokenizers never join across a space that follows a letter or precedes one, so texts are cut there and
    each distinct piece is encoded once. Texts that hold an added token, or unusual runs of spaces, are encoded whole;
    so are all texts of a tokenizer of another kind.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4")
    added = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
    by_piece = isinstance(tokenizer.pre_tokenizer, ByteLevel) and tokenizer.normalizer is None
    by_piece = by_piece and tokenizer.pre_tokenizer.use_regex and not tokenizer.pre_tokenizer.add_prefix_space
    end = np.array([end_id], kind).tobytes()
    split = tokenizer.model.tokenize
    alphabet = {c: "".join(t for t, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(c))) for c in range(256)}
    written = [i.to_bytes(kind.itemsize, "little") for i in range(tokenizer.get_vocab_size())]

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, kind).tobytes()

    class Pieces(dict):
        """The ids of pieces that follow a space, worked out when first asked for."""

        def __missing__(self, piece: str) -> bytes:
            if len(self) >= REMEMBERED:
                self.clear()
            if plain := _PLAIN_PIECE.fullmatch(f" {piece}"):
                ids = b"".join([written[t.id] for part in plain.groups() if part for t in split(part.translate(alphabet))])
            else:
                ids = whole(f" {piece}")
            self[piece] = ids
            return ids

    ids_of = Pieces().__getitem__

    def encode(texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for text in texts:
            if not by_piece or _UNSURE.search(text) or added.search(text):
                out.append(whole(text) + end)
            else:
                first, *rest = text.split(" ")
                out.append(b"".join([whole(first), *map(ids_of, rest), end]))
        return out

    return encode, kind


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def _schema(kind: np.dtype, length: int) -> pa.Schema:
    ids = pa.uint16() if kind.itemsize == 2 else pa.uint32()
    flags = pa.list_(pa.bool_(), length)
    return pa.schema({"ids": pa.list_(ids, length), "mask": flags, "ends": flags, "docs": pa.list_(pa.int64())})


class _Sequences:
    """Collects documents' ids and writes full record batches of sequences."""

    def __init__(self, writer, schema: pa.Schema, kind: np.dtype, length: int, rows: int):
        self.writer, self.schema, self.kind, self.length, self.most = writer, schema, kind, length, rows * length
        self.parts: list[np.ndarray] = []
        self.held, self.total = 0, 0
        self.docs: list[tuple[int, int | None]] = []  # (position of the last token, document)

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.held, self.total = self.held + len(ids), self.total + len(ids)
        self.docs.append((self.held - 1, doc))
        if self.held >= self.most:
            self.write(self.held // self.length * self.length)

    def write(self, size: int) -> None:
        """Write the first ``size`` ids, padded to whole sequences."""
        ids = np.concatenate(self.parts) if self.parts else np.zeros(0, self.kind)
        rest, ids = ids[size:], ids[:size]
        rows = -(-size // self.length)
        padded = np.zeros(rows * self.length, self.kind)
        padded[:size] = ids
        done = [d for d in self.docs if d[0] < size]
        places = np.array([p for p, _ in done], np.int64)
        ends = np.zeros(len(padded), bool)
        ends[places] = True
        counts = np.bincount(places // self.length, minlength=rows)
        docs = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array([d for _, d in done], pa.int64()))
        fixed = lambda a: pa.FixedSizeListArray.from_arrays(pa.array(a), self.length)
        columns = [fixed(padded), fixed(np.arange(len(padded)) < size), fixed(ends), docs]
        if rows:
            self.writer.write_batch(pa.record_batch(columns, schema=self.schema))
        self.parts, self.held = [rest], len(rest)
        self.docs = [(p - size, d) for p, d in self.docs[len(done) :]]


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0, length: int = 2048, batch_rows: int = 256
) -> DataFrame:
    """Encode every text, in ascending order of ``doc_id`` (null first, then by text), and write the files.

    Returns one row per file, in order: ``part``, ``path`` and ``n_tokens``. Each attempt of a task writes a file of
    its own, and only files of finished tasks are listed, so a repeated task does no harm. A null text counts as
    empty and gives its end id alone; an empty table gives no files. Without ``folder``, they go under the session's
    shared folder.
    """
    folder = folder or job_folder(docs.sparkSession, "tokens", uuid.uuid4().hex)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encode, kind = encoder(tokenizer, end_id)
        schema = _schema(kind, length)
        part = TaskContext.get().partitionId()
        files, root = _filesystem(folder)
        files.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        with files.open_output_stream(f"{root}/{name}") as out, pa.ipc.new_file(out, schema) as writer:
            sequences = _Sequences(writer, schema, kind, length, batch_rows)
            for batch in _chain(first, batches):
                texts, names = batch.column("text").fill_null(""), batch.column("doc_id")
                for i, j in runs_of(texts):
                    for doc, ids in zip(names[i:j].to_pylist(), encode(texts[i:j].to_pylist())):
                        sequences.add(doc, np.frombuffer(ids, kind))
            sequences.write(sequences.held)
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "n_tokens": pa.array([sequences.total], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    return saved(ordered.mapInArrow(write, "part int, path string, n_tokens long"))


def _chain(first, rest):
    yield first
    yield from rest


def documents_in(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a token file with its ids, read batch by batch."""
    files, name = _filesystem(path)
    with files.open_input_file(name) as source:
        reader, held = pa.ipc.open_file(source), []
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            ids = batch.column("ids").flatten().to_numpy()
            ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
            begin = 0
            for doc, end in zip(batch.column("docs").flatten().to_pylist(), ends.tolist()):
                yield doc, np.concatenate([*held, ids[begin:end]]) if held else ids[begin:end]
                held, begin = [], end
            real = int(batch.column("mask").flatten().true_count)
            if begin < real:
                held.append(ids[begin:real])


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows: list[tuple] = []
                for doc, ids in documents_in(path):
                    rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _listed(rows)
                        rows = []
                yield _listed(rows)

    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    count = max(1, files.count())
    return placed.repartition(count, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _listed(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([],) * 4
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])
