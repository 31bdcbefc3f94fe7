"""Phrases that occur together more often than their parts suggest, counted exactly over a whole corpus.

Frequent words are ranked by frequency, and neighbouring ranks form a cell of a large square that is split into tiles.
Tiles with many pairs are counted in dense arrays, the others as sorted lists of cells. Frequent pairs are then ranked
themselves and take the words' place, so that neighbouring pairs are phrases of three words, and so on: a phrase cannot
be frequent unless its parts are.

Ranks go to the ``RANKED`` most frequent items of a step, so the table that tasks receive is bounded. Items beyond it keep
a 62-bit hash of their words as their number and are counted as sorted lists; a bitmap of fixed size tells the tasks which
of them may be frequent. Final counts come from Spark's grouping in all cases.

Defined results: a NULL text has no words, and a NULL group is the group ``und``. Repeated rows count each time. Texts of
any length are counted in portions that share no phrase. Further columns are ignored. An empty table gives no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.frames import staged

#: Items with a rank; a tile has SIDE x SIDE cells.
RANKED, SIDE = 1 << 18, 512
#: Bits of the map of frequent items without a rank, and of each of its parts, which Spark's functions fix.
MAP_BITS, PART_BITS = 1 << 26, 1 << 15
#: Ids that a task counts at once, and distinct words that it adds up before it passes them on.
AT_ONCE, WORDS_AT_ONCE = 1_000_000, 400_000
#: A mark that UTF-8 never contains stands for the end of a piece; [.,;:!?\x0A-\x0D] end one.
END = b"\xff"
FOLDED = bytes.maketrans(b".,;:!?\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b"abcdefghijklmnopqrstuvwxyz")
LOW, TOP = np.uint64((1 << 62) - 1), np.uint64(1 << 62)


def _grouped_words(batch: pa.RecordBatch, chars: int = 3_000_000) -> Iterator[tuple[str, list[bytes]]]:
    """The words of the texts of each group, with END between pieces, in portions of about ``chars`` characters."""
    waiting: dict[str, list[str]] = {}
    size = 0

    def flush() -> Iterator[tuple[str, list[bytes]]]:
        for group, texts in waiting.items():
            text = "\n".join(texts).encode().translate(FOLDED)
            yield group, text.replace(b"\n", b" \xff ").split()
        waiting.clear()

    for group, text in zip(batch.column("group").to_pylist(), batch.column("text").to_pylist()):
        waiting.setdefault(group, []).append(text)
        size += len(text)
        if size >= chars:
            yield from flush()
            size = 0
    yield from flush()


def _word_codes(group: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(group.encode())
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], np.uint64) & LOW | TOP


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Codes of phrases from those of their first and last words but one."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(29)) & LOW | TOP


class Ranks:
    """The ranks of one step's frequent items, and the map of those without one."""

    def __init__(self, codes: np.ndarray, others: np.ndarray | None):
        self.codes = codes
        self._order = np.argsort(codes)
        self._sorted = codes[self._order]
        self._others = others

    @classmethod
    def of(cls, items: DataFrame, ranked: int = RANKED) -> Ranks:
        rows = items.select("code", "n").orderBy(F.desc("n"), "code").limit(ranked + 1).toPandas()
        others = None
        if len(rows) > ranked:
            bit = F.col("code") % MAP_BITS + 1  # Spark counts the bits from 1
            parts = items.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
            others = np.zeros((MAP_BITS // PART_BITS, PART_BITS // 8), np.uint8)
            for part, bits in parts:
                others[part - 1] = np.frombuffer(bits, np.uint8)
            others = others.reshape(-1)
        return cls(rows["code"].to_numpy(np.int64)[:ranked].view(np.uint64), others)

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """The rank of each code, or the code itself if it has none but may be frequent, or else -1."""
        found = np.full(len(codes), -1, np.int64)
        if len(self.codes):
            at = np.minimum(np.searchsorted(self._sorted, codes), len(self.codes) - 1)
            found = np.where(self._sorted[at] == codes, self._order[at], -1)
        if self._others is not None:
            bit = (codes % np.uint64(MAP_BITS)).astype(np.int64)
            rest = (found < 0) & (self._others[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0)
            found[rest] = codes[rest].view(np.int64)
        return found

    def codes_of(self, ids: np.ndarray) -> np.ndarray:
        codes = ids.view(np.uint64).copy()
        ranked = ids < len(self.codes)
        codes[ranked] = self.codes[ids[ranked]]
        return codes


def _joined(ids: np.ndarray) -> np.ndarray:
    """The ids without those that have no neighbour; one -1 parts what was apart."""
    valid = np.concatenate([[False], ids >= 0, [False]])
    paired = valid[1:-1] & (valid[:-2] | valid[2:])
    keep = paired.copy()
    keep[1:] |= paired[:-1]  # the place after a stretch
    return np.where(paired, ids, -1)[keep]


def count_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of neighbouring ids and how often each occurs; -1 has no neighbours."""
    both = (ids[:-1] >= 0) & (ids[1:] >= 0)
    left, right = ids[:-1][both], ids[1:][both]
    across = RANKED // SIDE
    ranked = (left < RANKED) & (right < RANKED)
    tile = np.where(ranked, left // SIDE * across + right // SIDE, across * across)
    filled = np.bincount(tile, minlength=across * across + 1)
    dense = np.flatnonzero(filled[:-1] * 4 >= SIDE * SIDE)
    slot = np.full(len(filled), -1)
    slot[dense] = np.arange(len(dense))
    slot = slot[tile]
    inside = slot >= 0
    cells = np.bincount((slot[inside] * SIDE + left[inside] % SIDE) * SIDE + right[inside] % SIDE)
    used = np.flatnonzero(cells)
    corner = dense[used // SIDE ** 2] if len(used) else used
    left, right = left[~inside], right[~inside]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[:len(left)])
    return (np.concatenate([corner // across * SIDE + used // SIDE % SIDE, left[first]]),
            np.concatenate([corner % across * SIDE + used % SIDE, right[first]]),
            np.concatenate([cells[used], np.diff(np.append(first, len(left)))]))


def _count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each group; the row with a NULL word has the number of all its words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for group, words in counts.items():
                words.pop(END, None)
                words[None] = sum(words.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group] * len(words)), pa.array(words.keys(), pa.binary()).cast(pa.string()),
                     pa.array(words.values(), pa.int64())], names=["group", "word", "n"])
            counts.clear()

        for batch in batches:
            for group, words in _grouped_words(batch):
                counts.setdefault(group, Counter()).update(words)
                if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                    yield from flush()
        yield from flush()

    found = docs.mapInArrow(count, "group string, word string, n long")
    return found.groupBy("group", "word").agg(F.sum("n").alias("n"))


def _with_codes(words: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_word_codes(g, [w.encode()])[0] for g, w in zip(*(batch.column(c).to_pylist() for c in ("group", "word")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(codes, np.uint64).view(np.int64))],
                                             names=[*batch.schema.names, "code"])

    return words.mapInArrow(add, "group string, word string, n long, code long")


def _sequences(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """The texts as ids of their frequent words, a portion to a row."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, int]] = {}
        for batch in batches:
            for group, words in _grouped_words(batch, 2_000_000):
                if sum(map(len, known.values())) > WORDS_AT_ONCE:
                    known.clear()
                ids = known.setdefault(group, {END: -1})
                new = list(set(words).difference(ids))
                ids.update(zip(new, sent.value.ids(_word_codes(group, new)).tolist()))
                row = _joined(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes()], pa.binary())], names=["ids"])

    return staged(docs.mapInArrow(number, "ids binary"), "phrase-ids")


def _longer(sequences: DataFrame, ranks: Ranks, longer: Ranks) -> DataFrame:
    """The sequences with each pair of neighbours replaced by the pair's own id."""
    sent = sequences.sparkSession.sparkContext.broadcast((ranks, longer))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, longer = sent.value
        for batch in batches:
            for row in batch.column("ids"):
                ids = np.frombuffer(row.as_buffer(), np.int64)
                both = (ids[:-1] >= 0) & (ids[1:] >= 0)
                pairs = np.full(len(both), -1)
                pairs[both] = longer.ids(_pair_codes(ranks.codes_of(ids[:-1][both]), ranks.codes_of(ids[1:][both])))
                yield pa.RecordBatch.from_arrays([pa.array([_joined(pairs).tobytes()], pa.binary())], names=["ids"])

    return staged(sequences.mapInArrow(join, "ids binary"), "phrase-ids")


def _count(sequences: DataFrame, ranks: Ranks, least: int) -> DataFrame:
    """The pairs of neighbours that occur ``least`` times or more: the codes of both (``a``, ``b``), of the pair, and ``n``."""
    sent = sequences.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            columns = count_pairs(np.concatenate([np.zeros(0, np.int64), *waiting]))
            for at in range(0, len(columns[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 100_000]) for c in columns], names=["a", "b", "n"])
            waiting.clear()

        for batch in batches:
            for row in batch.column("ids"):
                waiting += [np.frombuffer(row.as_py(), np.int64), np.array([-1])]
                if sum(map(len, waiting)) >= AT_ONCE:
                    yield from flush()
        yield from flush()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (sent.value.codes_of(batch.column(c).to_numpy(zero_copy_only=False)) for c in ("a", "b"))
            codes = [x.view(np.int64) for x in (left, right, _pair_codes(left, right))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, codes), batch.column("n")], names=["a", "b", "code", "n"])

    # Ranks are small numbers, which take far less room in a shuffle than codes.
    found = sequences.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= least).mapInArrow(code, "a long, b long, code long, n long")


def frequent_phrases(docs: DataFrame, group: str = "lang", text: str = "text", longest: int = 5, least: int = 100,
                     ranked: int = RANKED) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in their group, and the number of words of
    every group. Besides ``group``, ``phrase``, ``n_words`` and ``n``, a phrase has the counts of its first 1, 2, ... words
    (``firsts``) and of its last ones (``lasts``), and ``within``: the highest count of a phrase with one word more."""
    docs = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"),
                       F.coalesce(text, F.lit("")).alias("text"))
    words = staged(_count_words(docs).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    totals = words.where("word IS NULL").select("group", F.col("n").alias("total"))
    items = staged(_with_codes(words.where("word IS NOT NULL")).select(
        "group", F.col("word").alias("phrase"), "n", "code", F.array("n").alias("firsts"), F.array("n").alias("lasts"),
        F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")), "phrases")
    ranks = Ranks.of(items, ranked)
    sequences = _sequences(docs, ranks)
    found = []
    for size in range(2, longest + 1):
        pairs = _count(sequences, ranks, least)
        left = items.select("group", F.col("code").alias("a"), F.col("phrase").alias("first"), "firsts")
        right = items.select(F.col("code").alias("b"), F.substring_index("phrase", " ", -1).alias("last"), "lasts")
        longer = staged(pairs.join(left, "a").join(right, "b").select(
            "group", F.concat_ws(" ", "first", "last").alias("phrase"), "n", "code",
            F.concat("firsts", F.array("n")).alias("firsts"), F.concat("lasts", F.array("n")).alias("lasts"), "a", "b"),
            "phrases")
        around = longer.select(F.explode(F.array("a", "b")).alias("code"), F.col("n").alias("m")).groupBy("code").agg(
            F.max("m").alias("within"))
        found.append(items.join(around, "code", "left").withColumn("n_words", F.lit(size - 1)))
        if size < longest:
            longer_ranks = Ranks.of(longer, ranked)
            sequences, ranks = _longer(sequences, ranks, longer_ranks), longer_ranks
        items = longer
    found.append(items.withColumn("within", F.lit(None).cast("long")).withColumn("n_words", F.lit(longest)))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases.select("group", "phrase", "n_words", "n", "firsts", "lasts", "within"), totals


def collocations(docs: DataFrame, group: str = "lang", text: str = "text", longest: int = 5, least: int = 100,
                 first: int = 2000, ranked: int = RANKED) -> DataFrame:
    """The ``first`` phrases of each group by how much more often they occur than their parts let expect.

    A phrase cut in two has the score floor(1000 * a * n / (l * r)), from its own count, the group's words and the counts of
    both parts. The cut with the lowest score counts, or the earliest of them. Phrases that never occur without a certain
    neighbour are left to the longer phrase.
    """
    phrases, totals = frequent_phrases(docs, group, text, longest, least, ranked)
    whole = "cast({} as decimal(19, 0))"
    a, n, l, r = (whole.format(x) for x in ("n", "total", "firsts[k - 1]", "lasts[n_words - k - 1]"))
    cuts = F.expr(f"""array_min(transform(sequence(1, n_words - 1), k -> struct(
        cast(1000 as decimal(5, 0)) * {a} * {n} div ({l} * {r}) as score, k, firsts[k - 1] as l, lasts[n_words - k - 1] as r)))""")
    scored = phrases.where("n_words > 1 AND (within IS NULL OR within < n)").join(totals, "group").select(
        "group", "phrase", F.col("n").alias("a"), F.col("total").alias("n"), cuts.alias("cut"))
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first).select(
        F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
