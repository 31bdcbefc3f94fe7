"""Removal of long passages that occur more than once, byte by byte over all documents.

Every byte is removed that lies in a string of ``length`` bytes that also starts somewhere else. On request, so is
every byte in a row of ``words`` whole words that also occurs somewhere else, however short the words are.

1. Each window of ``length`` bytes contains an anchor: its piece of ``ANCHOR`` bytes with the smallest hash.
   Equal windows have equal anchors, so anchors deal the windows to tasks: consecutive windows with one anchor
   form a run, and a run whose anchor occurs once has no repeated window.
2. Runs with equal bytes are repeated as a whole. Others that share an anchor differ near their ends: a copied
   passage begins or stops there.
3. Those are settled column by column. The runs of an anchor form a collection of short documents, aligned at the
   anchor. Each round inserts the next symbol of every document and updates the order of all of them (the column
   of the collection's Burrows-Wheeler transform) and the lengths of the common parts of neighbours. A window is
   repeated if a neighbour shares its last ``length`` symbols.
4. Rows of ``words`` words with ``length`` bytes or more are found by that. The few shorter ones are counted by hash.
5. The spans found are removed from each distinct text.

A collection is worked through in memory, since its columns are short. An anchor with more than ``COLLECTION``
different runs is not gathered: its windows are counted one by one with a hash aggregate. Nothing is left out.

Defined results: NULL and empty texts have no bytes. A text that occurs in several rows is removed from all of
them if it has ``length`` bytes or ``words`` words or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import staged
from fleetlens.llm.shingles import _BASE, _power, mixed, text_bytes, word_places

LENGTH, ANCHOR, COLLECTION = 400, 100, 20_000
#: Windows looked at together; their places have to fit into ``_PLACE_BITS``.
PORTION = 4_000_000
_PLACE_BITS = np.uint64(26)
_BYTE = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


class Hashes:
    """Hashes of any pieces of some bytes, in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=self.sums[1:])
        self.back = _power(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(data: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For the texts in ``data``: text number, first window (from the text's start), number of windows, distance
    to the anchor, hash of the anchor, hash of all bytes. A run ends where a portion of a very long text does."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    if len(data) >= PORTION + length:
        parts = []
        for at in range(0, len(data) - length + 1, PORTION):
            part = data[at:at + PORTION + length - 1]
            text, first, *rest = runs(part, np.clip(begins - at, 0, len(part)), length)
            parts.append((text, first + np.maximum(at - begins[text], 0), *rest))
        return tuple(np.concatenate(c) for c in zip(*parts))
    hashes = Hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    pieces = hashes.of(at, at + ANCHOR)
    ranked = (pieces >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)  # the leftmost of equal ones
    anchor = (_lowest(ranked, length - ANCHOR + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(begins, start, "right") - 1
    inside = start + length <= begins[text + 1]
    start, text, anchor = start[inside], text[inside], anchor[inside]
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(new, len(start)))
    first = start[new]
    return (text[new], first - begins[text[new]], count, anchor[new] - first, pieces[anchor[new]].view(np.int64),
            hashes.of(first, first + count - 1 + length).view(np.int64))


def repeated_windows(collection: list[bytes], lead: np.ndarray, group: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string the starts of windows that another string of its group has at the same distance from the
    anchor, which lies ``lead`` bytes after a string's start. ``group`` is ascending."""
    n, shift = len(collection), lead.max() - lead
    sizes = np.array([len(s) for s in collection])
    width = int((shift + sizes).max())
    none = 256
    symbols = np.full((width, n), none, np.int64)
    flat = np.frombuffer(b"".join(collection), np.uint8)
    row = np.repeat(np.arange(n), sizes)
    symbols[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + shift[row], row] = flat
    order, common = np.arange(n), np.zeros(n + 1, np.int64)
    found: list[list[int]] = [[] for _ in collection]
    for column in range(width):
        symbol = symbols[column][order]
        key = group[order] * 257 + symbol
        moved = np.argsort(key, kind="stable")
        # Neighbours in the new order share this symbol and what all between them shared before.
        a, b, sorted_key = moved[:-1], moved[1:], key[moved]
        same = (sorted_key[1:] == sorted_key[:-1]) & (symbol[moved[1:]] != none)
        after = np.zeros(n + 1, np.int64)
        if same.any():
            edges = np.stack([a[same] + 1, b[same] + 1], 1).ravel()
            after[1:n][same] = np.minimum.reduceat(common, edges)[::2] + 1
        order, common = order[moved], after
        if column >= length - 1:
            for i in order[np.maximum(common[:-1], common[1:]) >= length].tolist():
                found[i].append(column - length + 1)
    return [np.array(f, np.int64) - s for f, s in zip(found, shift)]


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each unbroken row of ascending numbers."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), starts[np.append(cut, len(starts) - 1)].tolist())) if len(starts) else []


def _new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task without texts that it has seen."""
    seen: set[bytes] = set()
    for batch in batches:
        new = []
        for i, key in enumerate(batch.column("text_key").to_pylist()):
            if key is not None and key not in seen:
                seen.add(key)
                new.append(i)
        yield batch.take(pa.array(new, pa.int32()))


def _short_rows(docs: DataFrame, length: int, words: int) -> DataFrame:
    """Where texts have a row of ``words`` words in less than ``length`` bytes that also occurs elsewhere."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _new_texts(batches):
            for at, data, begins in text_bytes(batch.column("text")):
                first, last = word_places(data, begins)
                first, last = first[:max(0, len(first) - words + 1)], last[words - 1:]
                text = np.searchsorted(begins, first, "right") - 1
                short = (last <= begins[text + 1]) & (last - first < length)
                if short.any():
                    first, last, text = first[short], last[short], text[short]
                    rows = pa.array(text + at)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                         pa.array((first - begins[text]).astype(np.int32)), pa.array((last - first).astype(np.int32)),
                         pa.array(Hashes(data).of(first, last).view(np.int64))],
                        names=["doc_id", "text_key", "start", "size", "row"])

    rows = staged(docs.select("doc_id", "text", "text_key").mapInArrow(
        read, "doc_id long, text_key binary, start int, size int, row long"), "short-rows")
    return rows.join(staged(rows.groupBy("row").count().where("count > 1").select("row"), "common-rows"), "row")


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all texts; a task passes over texts that it has seen."""
    layout = "doc_id long, text_key binary, start int, n int, lead int, anchor long, whole long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _new_texts(batches):
            for at, data, begins in text_bytes(batch.column("text")):
                text, *rest = runs(data, begins, length)
                rows = pa.array(text + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                     *(pa.array(c.astype(np.int32)) for c in rest[:3]), *map(pa.array, rest[3:])],
                    names=["doc_id", "text_key", "start", "n", "lead", "anchor", "whole"])

    return staged(docs.select("doc_id", "text", "text_key").mapInArrow(read, layout), "runs")


def _settled(collections: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``whole`` and the repeated windows (``low`` to ``high``) of runs that differ from others."""
    sizes = collections.groupBy("anchor").count()
    large = sizes.where(F.col("count") > COLLECTION).select("anchor")

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def answer(some: list[tuple]) -> pa.RecordBatch:
            anchors = np.array([r[0] for r in some])
            group = np.cumsum(np.append(0, anchors[1:] != anchors[:-1]))
            found = repeated_windows([r[3] for r in some], np.array([r[2] for r in some]), group, length)
            rows = [(r[0], r[1], a, b) for r, f in zip(some, found) for a, b in _spans(f)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                names=["anchor", "whole", "low", "high"])

        for batch in batches:
            for r in zip(*(batch.column(c).to_pylist() for c in ("anchor", "whole", "lead", "bytes"))):
                if len(waiting) >= 4000 and waiting[-1][0] != r[0]:  # whole collections only
                    yield answer(waiting)
                    waiting = []
                waiting.append(r)
        if waiting:
            yield answer(waiting)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, whole, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "whole", "bytes"))):
                at = np.arange(len(data) - length + 1)
                found = Hashes(np.frombuffer(data, np.uint8)).of(at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), anchor)), pa.array(np.full(len(at), whole)),
                                                  pa.array(at.astype(np.int32)), pa.array(found)],
                                                 names=["anchor", "whole", "low", "window"])

    layout = "anchor long, whole long, low int, high int"
    small = collections.join(large, "anchor", "left_anti").select("anchor", "whole", "lead", "bytes")
    parts = int(collections.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_column = small.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(columns, layout)
    single = collections.join(large, "anchor", "left_semi").select("anchor", "whole", "bytes").mapInArrow(
        windows, "anchor long, whole long, low int, window long")
    twice = single.groupBy("anchor", "window").count().where("count > 1").drop("count")
    by_count = single.join(twice, ["anchor", "window"]).select("anchor", "whole", "low", F.col("low").alias("high"))
    return by_column.unionByName(by_count)


def _long_enough(length: int, words: int | None) -> Column:
    """Whether a whole text is a passage."""
    enough = F.octet_length("text") >= length
    return enough | (F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= words) if words else enough


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """For every distinct text of ``docs`` (doc_id, text) with repeated passages: ``text_key`` (its MD5),
    ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans``."""
    keyed = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key"))
    # A text found in several rows goes as a whole; it still tells what others repeat.
    copies = keyed.where("text_key is not null").groupBy("text_key").agg(
        F.count("*").alias("n_rows"), F.max(F.octet_length("text")).cast("long").alias("size"),
        F.max(_long_enough(length, words)).alias("long")).where("n_rows > 1 and long")
    every = _runs(keyed, length)
    # ``settle``: one of the runs with the same bytes is compared with the others of its anchor. It is chosen here, so
    # that the join below is the only step by these keys, and the runs of a very common passage can be split there.
    mark = F.xxhash64("text_key", "start")
    kinds = every.groupBy("anchor", "whole").agg(F.count("*").alias("same"), F.min(mark).alias("first"))
    anchors = kinds.groupBy("anchor").agg(F.sum("same").alias("all")).where(F.col("all") > 1)
    state = staged(kinds.join(anchors, "anchor").select(
        "anchor", "whole", "same", F.when(F.col("same") < F.col("all"), F.col("first")).alias("first")), "anchors")
    listed = every.join(state, ["anchor", "whole"]).select(
        "doc_id", "text_key", "start", "n", "lead", "anchor", "whole", "same", mark.eqNullSafe(F.col("first")).alias("settle"))
    if words:  # as runs that are repeated as a whole; ``n`` is such that they end where the words do
        listed = listed.unionByName(_short_rows(keyed, length, words).select(
            "doc_id", "text_key", "start", (F.col("size") + 1 - length).alias("n"), F.lit(0).alias("lead"),
            *[F.lit(0).cast("long").alias(c) for c in ("anchor", "whole")], F.lit(2).cast("long").alias("same"),
            F.lit(False).alias("settle")))
    row = F.struct("start", "n", "lead", "anchor", "whole", "same", "settle")
    by_text = listed.groupBy("text_key").agg(F.min("doc_id").alias("id"), F.collect_set(row).alias("runs"))
    texts = staged(by_text.join(keyed, (by_text["text_key"] == keyed["text_key"]) & by_text["id"].eqNullSafe(keyed["doc_id"]))
                   .select(by_text["text_key"], "runs", F.encode("text", "UTF-8").alias("bytes")), "shared-texts")
    run = texts.select("text_key", "bytes", F.explode("runs").alias("r")).where("r.settle").select(
        "r.anchor", "r.whole", "r.lead",
        F.expr(f"substring(bytes, r.start + 1, r.n - 1 + {length})").alias("bytes")).dropDuplicates(["anchor", "whole"])
    settled = staged(_settled(staged(run, "collections"), length), "settled")
    edges = texts.select("text_key", F.explode("runs").alias("r")).where("r.same = 1").select(
        "text_key", "r.start", "r.anchor", "r.whole").join(settled, ["anchor", "whole"]).groupBy("text_key").agg(
        F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("edges"))
    found = texts.join(copies, "text_key", "left_anti").join(edges, "text_key", "left").select(
        "text_key", "bytes", "edges",
        F.transform(F.filter("runs", lambda r: r["same"] > 1), lambda r: F.struct(
            r["start"].alias("low"), (r["start"] + r["n"] - 1).alias("high"))).alias("wholes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, data, edges, wholes in zip(*(c.to_pylist() for c in batch.columns)):
                change = np.zeros(len(data) + 1, np.int64)
                for s in [*(edges or []), *(wholes or [])]:
                    change[s["low"]] += 1
                    change[s["high"] + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((key, np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.binary(), pa.binary(), pa.int64(), pa.int64()))],
                names=["text_key", "kept", "n_removed", "n_spans"])

    part = found.mapInArrow(cut, "text_key binary, kept binary, n_removed long, n_spans long").where("n_removed > 0")
    return part.unionByName(copies.select("text_key", F.lit(b"").alias("kept"), F.col("size").alias("n_removed"),
                                          F.lit(1).cast("long").alias("n_spans")))


def cut_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` with their columns, repeated passages cut out of ``text``. Characters cut in half go as well;
    ``n_chars``, where there is one, is counted anew for changed texts."""
    cut = without_repeats(docs, length, words).select(F.col("text_key").alias("_key"), F.col("kept").alias("_kept"))
    changed = F.col("_kept").isNotNull()
    # Without its malformed bytes: what a removed neighbour has left of a character.
    text = F.when(changed, F.replace(F.make_valid_utf8(F.col("_kept").cast("string")), F.lit("\ufffd"), F.lit(""))).otherwise(
        F.col("d.text"))
    joined = docs.alias("d").join(cut.alias("c"), F.unhex(F.md5("d.text")) == F.col("c._key"), "left")
    new = {"text": text, "n_chars": F.when(changed, F.length(text)).otherwise(F.col("d.n_chars")).cast(
        dict(docs.dtypes)["n_chars"]) if "n_chars" in docs.columns else None}
    return joined.select(*[new[c].alias(c) if c in new else F.col(f"d.`{c}`") for c in docs.columns])


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes or more."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    cut = without_repeats(docs).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    body = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"),
                       F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("whole_sha256"))
    return rows.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")],
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
