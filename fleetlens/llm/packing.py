"""Best-fit packing of documents into fixed-length training sequences, as a tree of partitions.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is cut. Each partition
packs its pieces by best fit, largest first. Nearly full sequences are final. The others become items
themselves: a smaller number of partitions packs them again, until one partition, or as many as their number
needs, has tried them all. Only underfull sequences move between rounds.

Defined results: a NULL or empty text is a document of the end id alone. Repeated rows are packed like any
other. An empty corpus gives no piece.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import staged
from fleetlens.llm.tokens import WordEncoder, tokenizer_file

LENGTH = 4096
#: Items that one task packs in memory, and how many partitions are merged into one for the next round.
ITEMS_PER_TASK, FAN_IN = 100_000, 8


def token_pieces(docs: DataFrame, definition: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """The pieces of all documents (doc_id, text): place in the document, checksum of their ids, unique ``item``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, item = WordEncoder.of(definition), TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder.encode(batch.column("text"), end_id)):
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), item))
                    item += 1
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 4))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "item"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, item long")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item its bin and its place there; largest items first, each into the fullest bin that has room."""
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    rooms: list[int] = []  # distinct amounts of room, ascending
    with_room: dict[int, list[int]] = {}
    opened = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        k = bisect_left(rooms, size)
        if k < len(rooms):
            room = rooms[k]
            bin_ = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[k]
        else:
            room, bin_, opened = capacity, opened, opened + 1
        bins[i], places[i] = bin_, capacity - room
        if left := room - size:
            if left not in with_room:
                with_room[left] = []
                insort(rooms, left)
            with_room[left].append(bin_)
    return bins, places


def _round(rows: DataFrame, capacity: int) -> DataFrame:
    """Packs the items of each partition; ``fill`` is the size of the sequence that a piece is in now."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (parts := [f for f in frames if len(f)]):
            return
        f = pd.concat(parts, ignore_index=True)
        items, member = np.unique(f["sequence_id"].to_numpy(np.int64), return_inverse=True)
        sizes = np.bincount(member, f["length"].to_numpy(np.int64)).astype(np.int64)
        bins, places = best_fit(sizes, capacity)
        name = np.full(bins.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(name, bins, items)  # unique: a sequence is named after one of its items
        f["offset"] += places[member]
        f["fill"] = np.bincount(bins, sizes).astype(np.int64)[bins][member]
        f["sequence_id"] = name[bins][member]
        yield f

    return rows.mapInPandas(pack, rows.schema)


def pack(pieces: DataFrame, capacity: int = LENGTH, nearly_full: float = 0.995) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a unique ``item`` and a ``length`` up to ``capacity``."""
    rows = staged(pieces.withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long"),
                                      "fill": F.col("length")}), "pieces")
    full = F.col("fill") >= nearly_full * capacity
    done, left = [rows.where(full)], rows.where(~full)
    n, parts = left.count(), None
    while n:
        fewer = max(1, -(-n // ITEMS_PER_TASK))
        last = parts is not None and fewer >= parts or parts == 1
        if last:
            done.append(left)
            break
        parts = max(fewer, 32 if parts is None else parts // FAN_IN)
        packed = staged(_round(left.repartition(parts, F.xxhash64("sequence_id")), capacity), "packed")
        done.append(packed.where(full))
        left = packed.where(~full)
        n = left.select("sequence_id").distinct().count()
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.drop("fill", "item")


def pack_documents(docs: DataFrame, end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """Where every piece of the documents (doc_id, text) is in the training sequences."""
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    return pack(token_pieces(docs, definition, end_id, length), length).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
