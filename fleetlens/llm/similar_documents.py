"""Groups of near-duplicate documents: all pairs whose word shingles have a Jaccard similarity of 0.8 or more.

A T-occurrence search in four steps:

1. *Which shingles are shared.* Fingerprints of all shingles are counted, dealt by value in packed blocks. A
   document can only have a partner if four fifths of its shingles occur elsewhere; most drop out here.
2. *Who may be linked.* The rest, one for each distinct set, are ordered from rare to common shingles. Linked
   sets must share one of their first ``n - T + 1``. Joining each set with the smallest set that has the same
   such shingle gives candidate groups without listing pairs.
3. *Who is linked.* In each group, inverted lists are searched with DivideSkip: short lists are merged by a heap,
   long ones are only probed for documents that can still reach the overlap T. Pairs already in one component
   are skipped.
4. Components of the links found.

Groups beyond ``SHINGLES_PER_TASK`` are dealt out as pairs of parts. Nothing is capped or sampled.

Defined results: a text without words (or NULL) has no shingles and is alone. Repeated rows and equal texts share
a component. Rows with a NULL ``doc_id`` take part and get the smallest non-NULL id of their component.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.frames import staged
from fleetlens.llm.shingles import shingle_sets

#: Two sets link when LEAST * union <= 100 * intersection.
LEAST = 80
SHINGLES_PER_TASK = 3_000_000


def needed(n: int | np.ndarray) -> int | np.ndarray:
    """The smallest overlap T of a set of ``n`` shingles with any set linked to it."""
    return -(-LEAST * n // 100)


def _shared(docs: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """All rows (doc_id, text_key, row, n_shingles, same: digest of the set), and for those that can have a
    partner how common each of their shingles is (``codes``, in the order of the hashes; 0: unique)."""
    layout = "kind int, bucket int, block long, a binary, b binary, c binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block has the number of its first row: 40 bits count the rows of a partition.
        task = TaskContext.get().partitionId()
        block = task << 40
        for batch in batches:
            keys, ids = batch.column("text_key").to_pylist(), batch.column("doc_id")
            for at, sets in shingle_sets(batch.column("text")):
                sizes = np.array([len(s) for s in sets], "<i8")
                same = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
                header = pa.RecordBatch.from_arrays([ids.slice(at, len(sets)), pa.array(keys[at:at + len(sets)], pa.binary())],
                                                    names=["doc_id", "text_key"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, header.schema) as stream:
                    stream.write_batch(header)
                rows = [(0, task % buckets, block, sink.getvalue().to_pybytes(), sizes.tobytes(), same)]
                every = np.concatenate([np.zeros(0, np.uint64), *sets])
                place = ((every >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                owner = np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(place, kind="stable")
                prints, owner = every[order].astype("<u4"), owner[order]
                cuts = np.searchsorted(place[order], np.arange(buckets + 1))
                for k in range(buckets):
                    a, b = cuts[k], cuts[k + 1]
                    if a < b:
                        rows.append((1, k, block, prints[a:b].tobytes(),
                                     np.bincount(owner[a:b], minlength=len(sets)).astype("<u4").tobytes(), None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 3))],
                    names=["kind", "bucket", "block", "a", "b", "c"])
                block, task = block + len(sets), task + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replaces fingerprints by codes for how many documents have them. A task has whole buckets in a row."""
        waiting: list[tuple] = []

        def answer() -> pa.RecordBatch:
            prints = np.concatenate([np.frombuffer(r[3], "<u4") for r in waiting])
            _, back, n = np.unique(prints, return_inverse=True, return_counts=True)
            codes = np.minimum(255, np.round(14 * np.log2(n))).astype(np.uint8)[back]
            cuts = np.cumsum([len(r[3]) // 4 for r in waiting])[:-1]
            rows = [(1, r[1], r[2], c.tobytes(), r[4], None) for r, c in zip(waiting, np.split(codes, cuts))]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or batch.schema
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            if heads := [r for r in rows if r[0] == 0]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*heads), schema)], schema=schema)
            for r in rows:
                if r[0] == 1:
                    if waiting and waiting[-1][1] != r[1]:
                        yield answer()
                    waiting.append(r)
        if waiting:
            yield answer()

    dealt = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key")).mapInArrow(deal, layout)
    counted = staged(dealt.repartition(buckets, "bucket").sortWithinPartitions("kind", "bucket").mapInArrow(count, layout),
                     "shingle-counts")

    def gather(group: pa.Table) -> pa.Table:
        """The rows of one block of documents."""
        rows = sorted(zip(*(group.column(c).to_pylist() for c in ("kind", "bucket", "block", "a", "b", "c"))),
                      key=lambda r: r[:2])
        _, _, block, header, sizes, same = rows[0]
        found = pa.ipc.open_stream(header).read_all()
        sizes = np.frombuffer(sizes, "<i8")
        codes = np.zeros(int(sizes.sum()), np.uint8)
        filled = np.cumsum(sizes) - sizes
        for r in rows[1:]:
            some = np.frombuffer(r[4], "<u4").astype(np.int64)
            begins = np.cumsum(some) - some
            codes[np.repeat(filled - begins, some) + np.arange(some.sum())] = np.frombuffer(r[3], np.uint8)
            filled += some
        ends = np.cumsum(sizes)
        own = [codes[e - n:e] for e, n in zip(ends.tolist(), sizes.tolist())]
        able = [c.tobytes() if n and np.count_nonzero(c) >= needed(int(n)) else None for c, n in zip(own, sizes)]
        return pa.table({"doc_id": found.column("doc_id"), "text_key": found.column("text_key"),
                         "row": pa.array(block + np.arange(len(sizes))), "n_shingles": pa.array(sizes),
                         "same": pa.array([same[16 * i:16 * i + 16] for i in range(len(sizes))], pa.binary()),
                         "codes": pa.array(able, pa.binary())})

    rows = staged(counted.groupBy("block").applyInArrow(
        gather, "doc_id long, text_key binary, row long, n_shingles long, same binary, codes binary"), "documents")
    return rows.drop("codes"), rows.where("codes is not null")


def search(sets: list[np.ndarray], part: np.ndarray | None = None) -> np.ndarray:
    """For each set the position of a set in its component, found by DivideSkip over inverted lists.

    ``part``: only pairs whose sets are in different parts are asked for (0 and 1).
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    every = np.concatenate([sets[i] for i in order]) if order else np.zeros(0, np.uint64)
    by_hash = np.argsort(every, kind="stable")  # within a list, documents stay in ascending order
    lists, shingle = owner[by_hash], every[by_hash]
    starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])) if len(every) else np.zeros(0, int)
    ends, heads = np.append(starts[1:], len(every)), shingle[starts]
    root = np.arange(len(order))
    part = None if part is None else part[order]

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = int(root[i])
        return i

    for q in range(1, len(order)):
        own, n = sets[order[q]], int(sizes[q])
        at = np.searchsorted(heads, own)
        lengths = ends[at] - starts[at]
        useful = lengths > 1
        least = int(needed(n))
        if useful.sum() < least:
            continue
        by_length = np.argsort(np.where(useful, lengths, np.iinfo(np.int64).max), kind="stable")[:useful.sum()]
        # DivideSkip: set the longest lists aside; a partner has at least T - L of the others.
        aside = min(least - 1, int(least / (0.01 * np.log2(lengths.max() + 1) + 1)))
        short, long = by_length[:len(by_length) - aside], by_length[len(by_length) - aside:]
        probes = own[long]

        def links(c: int, seen: int | None) -> bool:
            """Whether ``c`` reaches the overlap; ``seen``: its count in the short lists."""
            other, m = sets[order[c]], int(sizes[c])
            look = own if seen is None else probes
            place = np.minimum(np.searchsorted(other, look), m - 1)
            both = int((other[place] == look).sum()) + (seen or 0)
            return 100 * both >= LEAST * (n + m - both)

        runs = []
        for k in short.tolist():
            run = lists[starts[at[k]]:ends[at[k]]]
            run = run[(run < q) & (sizes[run] >= least)]
            if part is not None:
                run = run[part[run] != part[q]]
            if len(run):
                runs.append(run)
        if not runs:
            continue
        # One close partner settles its whole component; what remains to merge is then short.
        first = int(runs[-1][-1])
        if links(first, None):
            root[top(first)] = top(q)
            tops = np.array([top(i) for i in range(q + 1)]) if len(runs[-1]) > 64 else None
            same = top(q)
            runs = [r[tops[r] != same] if tops is not None else r for r in runs]
        last, seen = -1, 0
        for c in heapq.merge(*(r.tolist() for r in runs if len(r)), [len(order)]):
            if c == last:
                seen += 1
                continue
            if last >= 0 and seen >= least - aside and top(last) != top(q) and links(last, seen):
                root[top(last)] = top(q)
            last, seen = c, 1
    found = np.empty(len(order), np.int64)
    for i, k in enumerate(order):
        found[k] = order[top(i)]
    return found


def document_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, able = _shared(docs, buckets)
    # One document stands for all with the same set.
    nodes = rows.groupBy("same").agg(F.min("row").alias("node"))
    chosen = able.join(nodes, (able["same"] == nodes["same"]) & (able["row"] == nodes["node"]), "left_semi").select(
        "doc_id", "text_key", F.col("row").alias("node"), "codes")
    texts = docs.select(F.col("doc_id").alias("id"), F.unhex(F.md5("text")).alias("key"), "text")
    found = chosen.join(texts, chosen["doc_id"].eqNullSafe(texts["id"]) & (chosen["text_key"] == texts["key"]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, codes = batch.column("node"), batch.column("codes").to_pylist()
            for at, sets in shingle_sets(batch.column("text")):
                first = []
                for s, code in zip(sets, codes[at:]):
                    common = np.frombuffer(code, np.uint8)
                    order = np.argsort(common, kind="stable")[:len(s) - needed(len(s)) + 1]
                    first.append(s[order[common[order] > 0]].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [nodes.slice(at, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array(first, pa.list_(pa.int64()))], names=["node", "shingles", "first"])

    sets = staged(found.select("node", "codes", "text").mapInArrow(
        read, "node long, shingles binary, first array<long>").dropDuplicates(["node"]), "shingle-sets")
    keys = sets.select("node", F.explode("first").alias("shingle"))
    least = keys.groupBy("shingle").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = components(keys.join(least, "shingle").select(F.col("node").alias("a"), "b"))
    groups = sets.select("node", "shingles").join(near, "node")
    size = F.sum(F.length("shingles") / 8)
    parts = near.join(sets.select("node", "shingles"), "node").groupBy("component").agg(
        F.ceil(size / SHINGLES_PER_TASK).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    dealt = groups.join(parts, "component").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "shingles")

    def link(group: pa.Table) -> pa.Table:
        node, own = group.column("node").to_numpy(), group.column("own").to_numpy()
        some = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        across = group.column("i")[0].as_py() != group.column("j")[0].as_py()
        root = search(some, own if across else None)
        moved = root != np.arange(len(node))
        return pa.table({"a": node[moved], "b": node[root[moved]]})

    links = components(dealt.groupBy("component", "i", "j").applyInArrow(link, "a long, b long"))
    known = nodes.join(links, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    # Most documents are alone; only sets that several rows or other sets share need their smallest id.
    placed = rows.join(known, "same").where("n_shingles > 0")
    names = placed.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    named = placed.select("doc_id", "text_key", "n_shingles", "component").join(names, "component").select(
        "doc_id", "n_shingles", "component_id", "text_key",
        (F.struct(F.col("doc_id").isNull(), "doc_id", "text_key") == F.col("first")).alias("is_first"))
    return named.unionByName(rows.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_key", F.lit(True).alias("is_first")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates: of each group the row with the smallest ``doc_id`` stays."""
    gone = document_groups(docs).where("not is_first").select("doc_id", "text_key").distinct().alias("g")
    key = F.unhex(F.md5("d.text"))
    left = docs.alias("d").join(
        gone, F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (key == F.col("g.text_key")), "left_anti")
    # Rows that repeat both id and text are one document.
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return left.where(has_words).dropDuplicates(["doc_id", "text"]).unionByName(left.where(~has_words))


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return document_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id")
