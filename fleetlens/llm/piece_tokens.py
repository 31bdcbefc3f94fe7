"""SentencePiece ids of whole texts, with every distinct marked word segmented once.

A model whose pieces hold white space markers only at their start never joins characters across the start of a
marked word. A text's ids are therefore those of its marked words in a row. Each task keeps a table of the distinct
words met so far, has only new ones segmented, and puts the ids back by position. The line feed is cut off in the
same way if no piece holds one. Models that don't allow this have whole texts segmented instead.

Defined results: a NULL text is an empty one, which has no ids but the begin and end ids. Rows, repeated ones included,
are kept as they are, and so are further columns; a column with the name of an added one is an error. Very long texts
are taken one at a time. An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from fleetlens.llm.frames import with_fields
from fleetlens.llm.tokens import portions, tokenizer_file
from fleetlens.llm.workers import kept

#: Characters of the words that a worker remembers. The memory is emptied when full, so it stays bounded.
REMEMBERED = 8_000_000
MARK = "▁"
#: A marked word with all markers before it, or a line feed and what follows up to the next mark.
CHUNK = re.compile(r" +[^ \n]*|\n[^ \n]*")


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does, begin and end ids included."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.separable = (self.library.normalize(" a  b\n ") == f"{MARK * 2}a{MARK * 2}b\n{MARK}" and MARK in pieces
                          and not any(MARK in p.lstrip(MARK) or "\n" in p for p in pieces))
        self._begin, self._end = (np.uint32(i).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self._alone = {"": np.uint32(self.library.piece_to_id(MARK)).tobytes()}
        self._known = dict(self._alone)
        self._size = 0

    @classmethod
    def of(cls, model: bytes) -> PieceEncoder:
        """The encoder of this worker process; later tasks profit from the words of earlier ones."""
        return kept((cls, model), lambda: cls(model))

    def chunks(self, text: str) -> list[str]:
        """The text's marked words, each without its last marker; one that starts with a line feed has none."""
        if not text or not self.separable:
            return [text] if text else []
        text = " " + text.replace(MARK, " ")
        if "  " in text:
            return [c.removeprefix(" ") for c in CHUNK.findall(text)]
        return text.replace("\n", " \n").split(" ")[1:]

    def _learn(self, chunks: list[str]) -> None:
        self._size += sum(map(len, chunks))
        found = self.library.encode(chunks, num_threads=1)
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = list(accumulate(map(len, found), initial=0))
        # The library puts a marker before each text but the empty one.
        self._known.update((c, data[4 * (a + (self.separable and c[0] == "\n")):4 * b])
                           for c, a, b in zip(chunks, ends, ends[1:]))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        for some in portions(texts):
            if self._size > REMEMBERED:
                self._known = dict(self._alone)
                self._size = 0
            cut = [self.chunks(t or "") for t in some]
            if new := list(set().union(*cut).difference(self._known)):
                self._learn(new)
            known = self._known.__getitem__
            for chunks in cut:
                yield b"".join([self._begin, *map(known, chunks), self._end])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


def model_file(name: str = "piece_bpe_32k.model") -> bytes:
    """A model of the folder that TOKENIZER_DIR names."""
    with open(tokenizer_file(name), "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the ids of ``text`` to every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model)
        for batch in batches:
            found = list(encoder.encode(batch.column(text).to_pylist()))
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, values)],
                                             names=[*batch.schema.names, ids])

    return df.mapInArrow(run, with_fields(df, **{ids: "array<int>"}))


def decode_ids(df: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that ``ids`` stand for to every row (NULL: the empty text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = PieceEncoder.of(model).library
        for batch in batches:
            texts = [library.decode(x or []) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, text])

    return df.mapInArrow(run, with_fields(df, **{text: "string"}))


def round_trip(df: DataFrame, model: bytes) -> DataFrame:
    """For rows with ``doc_id`` and ``text``: the number of ids, and digests of the ids and of the text that decoding
    them gives. The ids themselves never leave the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                    for ids in encoder.encode(batch.column("text").to_pylist())]
            sizes, coded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(coded, pa.string()),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_piece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file())
