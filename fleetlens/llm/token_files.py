"""Token files: a corpus as frequency-ranked ids in a compact byte-aligned code, in document order.

An id is replaced by its rank in the whole corpus (0: most frequent) and written with 0, 1, 2 or 4 bytes. The
lengths, two bits each, are kept apart in control bytes, four ids to a byte. A reader looks each control byte
up in a table and so places all data bytes of a document at once.

A token folder holds two tables: ``blocks`` (one row per document, in ascending ``doc_id`` order within and
across shards) and ``ranks`` (the id of every rank). Both are written by Spark, so they can be in any store.

Defined results: a NULL text is an empty document (its end id only). Rows with a NULL ``doc_id`` come first;
rows with equal ids follow each other in the order of their contents. An empty corpus gives empty tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.frames import staged
from fleetlens.llm.tokens import WordEncoder, tokenizer_file
from fleetlens.session import run_dir

_CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
#: For each control byte, which of the 16 bytes of four integers are present.
PRESENT = (np.arange(4) < np.array([0, 1, 2, 4])[_CODES][..., None]).reshape(256, 16)


def pack_integers(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[:len(values)] = values
    codes = ((padded > 0).astype(np.uint8) + (padded > 0xFF) + (padded > 0xFFFF)).reshape(-1, 4)
    control = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[PRESENT[control]].tobytes()


def unpack_integers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The inverse of ``pack_integers`` for ``n`` integers."""
    present = PRESENT[np.frombuffer(control, np.uint8)]
    out = np.zeros(present.shape, np.uint8)
    out[present] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")[:n]


def _encoded(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Per document its ids, compressed; ``at`` numbers the rows."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, squeeze = WordEncoder.of(definition), zstandard.ZstdCompressor(level=1)
        at = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = encoder.encode(batch.column("text"), end_id)
            # Most vocabularies fit 16 bits; their high bytes would be zeros.
            packed = [squeeze.compress((x.astype("<u2") if x.max() < 65_536 else x).tobytes()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(range(at, at + len(ids)), pa.int64()),
                 pa.array([len(x) for x in ids], pa.int64()), pa.array(packed, pa.binary())],
                names=["doc_id", "at", "n_tokens", "ids"])
            at += len(ids)

    return staged(docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, at long, n_tokens long, ids binary"), "token-ids")


def _ids(packed: bytes, n: int) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")


def _ranked(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first. Their number is bounded by the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed, n in zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist()):
                found = np.bincount(_ids(packed, n))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = encoded.select("ids", "n_tokens").mapInArrow(count, "id long, n long")
    rows = counts.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return rows.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Writes the documents (doc_id, text) as a token folder at ``path``, which must not exist."""
    spark, encoded = docs.sparkSession, _encoded(docs, definition, end_id)
    by_rank = _ranked(encoded)
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_pylist()
            coded = [pack_integers(rank[_ids(p, n)]) for p, n in zip(batch.column("ids").to_pylist(), sizes)]
            starts = start + np.cumsum([0, *sizes])
            start = int(starts[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(sizes), pa.int32()), batch.column("doc_id"),
                 pa.array(starts[:-1], pa.int64()), batch.column("n_tokens"),
                 *(pa.array([c[i] for c in coded], pa.binary()) for i in (0, 1))],
                names=["shard", "doc_id", "start_in_shard", "n_tokens", "control", "data"])

    # The row number parts equal ids, so that one much repeated id cannot fill a shard.
    ordered = encoded.repartitionByRange("doc_id", "n_tokens", "at").sortWithinPartitions("doc_id", "n_tokens", "at")
    ordered.mapInArrow(code, "shard int, doc_id long, start_in_shard long, n_tokens long, control binary, "
                             "data binary").write.option("compression", "zstd").parquet(f"{path}/blocks")
    spark.createDataFrame([(int(i), int(t)) for i, t in enumerate(by_rank)], "rank int, id int").coalesce(1).write.parquet(
        f"{path}/ranks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers, for each document of a token folder."""
    by_rank = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"].to_numpy("<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")]
            ids = [by_rank[unpack_integers(*x)].tobytes() for x in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(  # one row for each file
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "control", "data")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents to a new token folder in the shared folder and lists what it holds."""
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    path = f"{run_dir(spark, 'tokens')}/corpus"
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, definition, end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
