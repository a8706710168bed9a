"""SentencePiece token ids that remember where each piece stood in the original text.

A SentencePiece model first rewrites a text by its compiled character map (the longest entry that fits replaces the
characters it covers), marks spaces, and then splits the result into pieces. Here the rewriting keeps, for every byte
it puts out, the byte of the original it came from. The pieces lie side by side in the rewritten text, so their
lengths lead back to the original: piece n covers its bytes from the end of piece n - 1 to its own end. A piece that
is only a part of one rewritten character covers nothing, and the last such part covers the whole character.

The ids equal those of the sentencepiece library. A null text counts as empty, and an empty one has no ids but the
end id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flightlens.llm.words import runs_of

ENCODED = "ids array<int>, ends array<int>"
_SPACE_MARK = np.frombuffer("▁".encode(), np.uint8)


class Rewritten(NamedTuple):
    """A text as the model's pieces see it."""

    data: np.ndarray  #: its UTF-8 bytes
    source: np.ndarray  #: the original byte that each of them came from, and where the text ends


class CharacterMap:
    """Rewrites texts by a model's normalisation rules, and keeps track of the original bytes.

    The compiled map is a double-array trie over UTF-8 bytes, after four bytes with its size; a found entry's value is
    the place of its replacement in the zero-ended texts that follow.
    """

    def __init__(self, rules, kept: list[str] = ()):
        """``rules`` is the model's ``normalizer_spec``; ``kept`` are symbols that no entry may change."""
        self.kept = [np.frombuffer(k.encode(), np.uint8) for k in kept]
        self.trims, self.leads, self.marks = rules.remove_extra_whitespaces, rules.add_dummy_prefix, rules.escape_whitespaces
        compiled = rules.precompiled_charsmap
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], np.uint32).astype(np.int64)
        self.texts = np.frombuffer(compiled[4 + size :], np.uint8)
        self.stops = np.flatnonzero(self.texts == 0)

    def rewrite(self, text: str) -> Rewritten:
        data = np.frombuffer(text.encode(), np.uint8)
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        size = len(data)
        if len(self.units) and size:
            data, source = self._replace(data, begins)
        else:
            source = np.repeat(begins, np.diff(begins, append=size))
        space = data == 32
        if self.trims and len(data):
            kept = ~space | ~np.concatenate(([True], space[:-1]))
            if space[-1]:  # spaces at the end go, and the text ends where they begin
                run = np.flatnonzero(~space)[-1] + 1 if not space.all() else 0
                kept[run:], size = False, source[run]
            data, source, space = data[kept], source[kept], space[kept]
        if self.leads and len(data):
            data, space = np.concatenate(([np.uint8(32)], data)), np.concatenate(([True], space))
            source = np.concatenate((source[:1], source))
        if self.marks:
            widths = np.where(space, len(_SPACE_MARK), 1)
            marked = np.repeat(space, widths)
            data, source = np.repeat(data, widths), np.repeat(source, widths)
            data[marked] = np.tile(_SPACE_MARK, int(space.sum()))
        return Rewritten(data, np.append(source, size))

    def _replace(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the longest fitting entry in place of the characters it covers, from left to right."""
        value, length = self._longest(data, begins)
        widths = np.diff(begins, append=len(data))
        for symbol in self.kept:
            windows = np.lib.stride_tricks.sliding_window_view(data, len(symbol)) if len(data) >= len(symbol) else data[:0, None]
            found = np.searchsorted(begins, np.flatnonzero((windows == symbol).all(1)))
            value[found], length[found] = -1, np.where(value[found] < 0, np.maximum(length[found], len(symbol)), len(symbol))
        taken, until = np.ones(len(begins), bool), 0
        for i in np.flatnonzero(length > widths).tolist():  # entries of several characters hide those inside
            if begins[i] >= until:
                until = begins[i] + length[i]
                taken[i + 1 : np.searchsorted(begins, until)] = False
        begins, value, span = begins[taken], value[taken], np.maximum(length, widths)[taken]
        mapped = value >= 0
        ends = self.stops[np.searchsorted(self.stops, value[mapped])]
        start, size = begins.copy(), span.copy()
        start[mapped], size[mapped] = value[mapped] + len(data), ends - value[mapped]
        places = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
        source = np.repeat(begins, size)
        return np.concatenate((data, self.texts))[places], source

    def _longest(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value and length of the longest entry that starts at each character (-1 and 0: none), all walked together."""
        value, length = np.full(len(begins), -1), np.zeros(len(begins), np.int64)
        alive, node, depth = np.arange(len(begins)), np.full(len(begins), _children(self.units[0])), 0
        while len(alive):
            inside = begins[alive] + depth < len(data)
            alive, node = alive[inside], node[inside]
            byte = data[begins[alive] + depth].astype(np.int64)
            node = node ^ byte
            unit = self.units[node]
            fits = (unit & 0x800000FF) == byte
            alive, unit, node, depth = alive[fits], unit[fits], node[fits] ^ _children(unit[fits]), depth + 1
            ended = (unit >> 8 & 1) == 1
            value[alive[ended]] = self.units[node[ended]] & 0x7FFFFFFF
            length[alive[ended]] = depth
        return value, length


def _children(unit):
    """Distance from a trie node to its children's block."""
    return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceModel:
    """A SentencePiece model file, split into its character map and its pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = model.SentencePiece
        self.characters = CharacterMap(model.normalizer_spec, [p.piece for p in model.pieces if p.type == kinds.USER_DEFINED])
        self.decoder = SentencePieceProcessor(model_proto=model.SerializeToString())
        sizes = {kinds.BYTE: lambda p: 1, kinds.UNKNOWN: lambda p: 0}
        self.sizes = np.array([sizes.get(p.type, lambda p: len(p.piece.encode()))(p) for p in model.pieces])
        # The text comes rewritten already, so this one only splits it.
        rules = model.normalizer_spec
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.splitter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.end_id = self.decoder.eos_id()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's ids, the end id last, and the byte of the text where each piece ends."""
        rewritten = self.characters.rewrite(text)
        normal = rewritten.data.tobytes()
        ids = np.append(self.splitter.encode(normal, return_type="numpy"), np.int32(self.end_id))
        sizes = self.sizes[ids]
        sizes[-1] = 0
        if not sizes[:-1].all():  # unknown characters are as long as they are in this text
            sizes[:-1] = [len(p) for p in self.splitter.encode(normal, return_type=bytes)]
        return ids, rewritten.source[np.cumsum(sizes)].astype(np.int32)


@cache  # a Python worker keeps it for its next tasks
def model_of(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, name: str = "pieces") -> DataFrame:
    """Put the column ``name`` in place of ``text``: ``ids``, with the end id, and ``ends``, the byte of the original
    text where each piece ends. All other columns stay, but one that is called ``name`` already.

    ``model`` is the path of a SentencePiece model file that every executor can read.
    """
    others = docs.drop(name, "text")
    schema = StructType([*others.schema.fields, StructField(name, StructType.fromDDL(ENCODED))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = batch.column(0).cast(pa.string()), batch.select(range(1, batch.num_columns))
            for i, j in runs_of(texts):
                ids, ends = zip(*[model_of(model).encode(t or "") for t in texts[i:j].to_pylist()])
                offsets = pa.array(np.concatenate(([0], np.cumsum([len(n) for n in ids]))), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(n))) for n in (ids, ends)]
                encoded = pa.StructArray.from_arrays(lists, ["ids", "ends"])
                yield pa.record_batch([*kept.slice(i, j - i).columns, encoded], names=[*kept.schema.names, name])

    return docs.select("text", *others.columns).mapInArrow(run, schema)


def decode(ids: str | Column, model: str) -> Column:
    """The text that the ids stand for, as the sentencepiece library gives it; null ids give an empty text."""

    def run(lists: pa.Array) -> pa.Array:
        decoder = model_of(model).decoder
        return pa.array((decoder.decode(i.values.to_numpy()) if i.is_valid else "" for i in lists), pa.string())

    return F.arrow_udf(run, "string")(ids)
