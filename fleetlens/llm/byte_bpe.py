"""Byte-level BPE encoding and decoding with a queue of merge ranks.

All pre-tokens that a batch meets for the first time are laid out in one linked list of bytes. A queue holds a
bucket of list positions for every merge rank. A hierarchy of bitmaps over the ranks finds the lowest filled
bucket with a few find-first-set steps. Its merges are applied together; positions whose pair has changed since
they were queued are stale and skipped. A pre-token of a million characters costs no more per byte than a
short one, because nothing is searched again after a merge.

Encoding is one narrow stage over whole texts. Each worker remembers a bounded number of encoded words.

Defined results: a NULL text is an empty one and has no ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.frames import with_fields

#: How texts are split before merging; nothing merges across these pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two words always starts a pre-token, so texts can be cut there first.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 500_000


class RankQueue:
    """List positions by merge rank, with the lowest rank at hand."""

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or len(self._levels[-1]) > 1:
            ranks = -(-ranks // 64)
            self._levels.append([0] * max(1, ranks))

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, a, b in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            if rank in self._buckets:
                self._buckets[rank].append(positions[a:b])
                continue
            self._buckets[rank] = [positions[a:b]]
            for level in self._levels:
                rank, bit = rank >> 6, rank & 63
                level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with its positions, which leave the queue."""
        if not self._levels[-1][0]:
            return None
        at = 0
        for level in reversed(self._levels):
            word = level[at]
            at = at << 6 | (word & -word).bit_length() - 1
        rank = at
        for level in self._levels:
            at, bit = at >> 6, at & 63
            level[at] &= ~(1 << bit)
            if level[at]:
                break
        found = self._buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.concatenate(found)


class ByteBpe:
    """An encoder and decoder for ranks in which every token can be built by merges of lower rank."""

    _kept: dict[bytes, ByteBpe] = {}

    def __init__(self, rank_file: bytes):
        tokens = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens: list[bytes] = [b""] * (max(tokens.values()) + 1)
        for t, r in tokens.items():
            self.tokens[r] = t
        self._bytes = np.array([tokens[bytes([b])] for b in range(256)], np.int64)
        pairs = {(tokens[t[:i]] << 32 | tokens[t[i:]]): r for t, r in tokens.items()
                 for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)
        self._split = regex.compile(PATTERN).findall
        self._known: dict[str, bytes] = {}

    @classmethod
    def of(cls, rank_file: bytes) -> ByteBpe:
        """The encoder of this worker process."""
        if rank_file not in cls._kept:
            cls._kept = {rank_file: cls(rank_file)}
        return cls._kept[rank_file]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that pairs of ids merge to; -1: they don't."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._merged[at], -1)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each pre-token."""
        ends = np.cumsum([len(p) for p in pieces])
        if not len(ends) or not ends[-1]:
            return [np.zeros(0, np.uint32) for _ in pieces]
        ids = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(ids)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends[ends > 0] - 1] = n  # position n stands for the end of every piece
        before[np.concatenate([[0], ends[ends < n]])] = -1
        ids, before = np.append(ids, 0), np.append(before, -1)
        pair = np.full(n + 1, -1)
        inner = np.flatnonzero(after < n)
        pair[inner] = self._ranks(ids[inner], ids[inner + 1])
        alive = np.ones(n, bool)
        queue = RankQueue(len(self.tokens))
        inner = inner[pair[inner] >= 0]
        queue.push(pair[inner], inner)
        while (lowest := queue.pop()) is not None:
            rank, at = lowest
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                at = np.sort(at)
                at = at[np.diff(at, prepend=-1) > 0]
                joined = after[at[:-1]] == at[1:]
                if joined.any():  # as in "aaaa": every other pair of such a run, from its start
                    place = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(np.append(False, joined), 0, place))
                    at = at[(place - start) % 2 == 0]
            gone = after[at]
            behind = after[gone]
            ids[at], after[at], alive[gone], pair[gone] = rank, behind, False, -1
            before[behind] = at
            left = before[at]
            changed = np.concatenate([at, left[left >= 0]])
            following = after[changed]
            new = np.where(following < n, self._ranks(ids[changed], ids[following]), -1)
            pair[changed] = new
            changed, new = changed[new >= 0], new[new >= 0]
            if len(new):
                queue.push(new, changed)
        kept = np.flatnonzero(alive)
        cuts = np.searchsorted(kept, np.concatenate([[0], ends]))
        found = ids[kept].astype("<u4")
        return [found[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None], chars: int = 4_000_000) -> Iterator[np.ndarray]:
        """The ids of each text, in order; texts are taken in groups of about ``chars`` characters."""
        group: list[str] = []
        size = 0
        for i, t in enumerate(texts):
            group.append(t or "")
            size += len(group[-1])
            if size >= chars or i == len(texts) - 1:
                yield from self._encode(group)
                group, size = [], 0

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        cut = []
        for t in texts:
            first, *rest = WORD_START.split(t)
            cut.append((first, rest))
        # A word's own entry is the word after a space. The start of a text has none before it.
        spaced = set().union(*(rest for _, rest in cut))
        new = [w for w in spaced if w not in self._known]
        firsts = list({first for first, _ in cut})
        pieces = [" " + w for w in new]
        split = [self._split(w) for w in [*pieces, *firsts]]
        distinct = list(dict.fromkeys(p for s in split for p in s))
        ids = {p: x.tobytes() for p, x in zip(
            distinct, self.merge([p.encode("utf-8", "surrogatepass") for p in distinct]))}
        whole = [b"".join(map(ids.__getitem__, s)) for s in split]
        self._known.update(zip(new, whole))
        starts = dict(zip(firsts, whole[len(new):]))
        known = self._known.__getitem__
        for first, rest in cut:
            yield np.frombuffer(b"".join([starts[first], *map(known, rest)]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the ids of ``text`` to every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(ranks)
        for batch in batches:
            found = [pa.array(x) for x in bpe.encode(batch.column(text).to_pylist())]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.concat_arrays(found).cast(pa.int32()) if found else pa.array([], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, values)],
                                             names=[*batch.schema.names, ids])

    return df.mapInArrow(run, with_fields(df, **{ids: "array<int>"}))


def round_trip(df: DataFrame, ranks: bytes) -> DataFrame:
    """For rows with ``doc_id`` and ``text``: the number of ids, and digests of the ids and of the bytes that
    decoding them gives. The ids themselves never leave the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(ranks)
        decimal = [str(i) for i in range(len(bpe.tokens))]
        for batch in batches:
            sizes, coded, decoded = [], [], []
            for ids in bpe.encode(batch.column("text").to_pylist()):
                sizes.append(len(ids))
                coded.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(coded, pa.string()),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file())
