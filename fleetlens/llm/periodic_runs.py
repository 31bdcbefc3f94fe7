"""Stretches of a text that repeat the same words over and over, found exactly and cut down to one period.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that no neighbouring word
extends. Those of at least ``min_words`` words and ``min_periods`` periods count.

The suffix automaton of a stretch links each of its states to the next shorter suffix that ends in more places. A word's
access recolours the path from its prefix to the root with its position, as in a link-cut tree, and so takes over the
segments that earlier words coloured. A segment of colour e whose longest string has m words says that m words before
position i last ended at e. If i - e <= m, these words are a square of period i - e, and the run around it starts m
+ i - e words before. The links are final before the first access, so segments are kept as stacks on heavy
paths: each access meets O(log n) paths, and O(log n) segments on average.

Only words within a window of words that occurs twice in the text can belong to a run; others are never put into the
automaton. Memory grows with the longest such stretch of a single text, and with nothing else.

Defined results: a NULL text has no words and no runs. Words are parted by ``[\\x20\\x09-\\x0D]+``. Rows, repeated ones
included, are kept as they are, and so are further columns; a column with the name of an added one is an error. Runs
are listed by start, then period. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import with_fields

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _automaton(word_ids: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links, the length of each state's longest string, and the state of every prefix."""
    moves: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for size, word in enumerate(word_ids, 1):
        new = len(link)
        moves.append({})
        length.append(size)
        link.append(0)
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state >= 0:
            target = moves[state][word]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(link)
                moves.append(moves[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(word) == target:
                    moves[state][word] = copy
                    state = link[state]
        prefixes.append(new)
        last = new
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """For each state, the state nearest the root on its heavy path."""
    order = np.argsort(length, kind="stable").tolist()
    weight, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        weight[link[state]] += weight[state]
    for state in order[1:]:
        above = link[state]
        if heavy[above] < 0 or weight[state] > weight[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def squares_to_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal stretch that holds its smallest period at least twice."""
    numbers: dict = {}
    link, length, prefixes = _automaton([numbers.setdefault(w, len(numbers)) for w in words])
    top = _heavy_paths(link, length)
    segments: list[list[tuple[int, int]]] = [[] for _ in link]  # of a path: (longest string, colour), the shortest last
    last_end: dict[tuple[int, int], int] = {}
    for at, state in enumerate(prefixes):
        below = -1  # the colour met last on the path below: a segment can go on across paths
        while state > 0:
            path, size = top[state], length[state]
            stack = segments[path]
            met = []
            while stack and stack[-1][0] <= size:
                met.append(stack.pop())
            if stack and (not met or met[-1][0] < size):
                met.append((size, stack[-1][1]))
            for longest, colour in met:
                period = at - colour
                if longest >= period and colour != below:
                    last_end[at - longest - period + 1, period] = at
            if met:
                below = met[0][1]
            stack.append((size, at))
            state = link[path]
    return [(start, end - start + 1, period) for (start, period), end in last_end.items()]


def repeating_stretches(words: list[bytes], window: int, min_periods: int) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches that can hold runs: every window of a run with ``window`` words occurs again one period
    away. ``window`` is a power of two. Equal hashes of different windows only add stretches."""
    seen = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = 1
    while size < window:
        seen = (seen[:-size] ^ (seen[:-size] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + seen[size:]
        size *= 2
    ordered = np.sort(seen)
    if not (ordered[1:] == ordered[:-1]).any():
        return
    order = np.argsort(seen, kind="stable")
    again = np.flatnonzero(seen[order[1:]] == seen[order[:-1]])
    earlier, later = order[again], order[again + 1]
    starts = np.zeros(len(words) + 1, np.int64)
    starts[1 + earlier] = starts[1 + later] = 1
    counted = np.concatenate([np.zeros(window - 1, np.int64), np.cumsum(starts)])
    covered = np.concatenate([[False], counted[window:] > counted[:-window], [False]])
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    nearest = np.full(len(words), len(words))
    nearest[later] = later - earlier
    for a, b in edges.reshape(-1, 2).tolist():
        if min_periods * nearest[a:b].min() <= b - a:
            yield a, b


def find_runs(words: list[bytes], min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a text, by start, then period."""
    if min_words < 2 or min_periods < 2:
        raise ValueError("a run needs at least two words and two periods")
    # A run without one of its periods is a repeat of at least this many words.
    repeat = min_words - min_words // min_periods
    window = 1 << (repeat.bit_length() - 1)
    if len(words) < min_words:
        return []
    return sorted((a + start, length, period) for a, b in repeating_stretches(words, window, min_periods)
                  for start, length, period in squares_to_runs(words[a:b])
                  if length >= max(min_words, min_periods * period))


def collapse_runs(df: DataFrame, text: str = "text", min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Adds to every row the ``runs`` of its text, the ``n_words`` of it, and ``collapsed``: the words joined by one
    space, without those that a run contains after its first period."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, collapsed = [], [], []
            for t in batch.column(text).cast(pa.binary()).to_pylist():
                words = (t or b"").split()  # bytes are parted at these six characters only
                runs = find_runs(words, min_words, min_periods)
                sizes.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                collapsed.append(b" ".join(words))
            kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int64()), pa.array(found, kind),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=[*batch.schema.names, "n_words", "runs", "collapsed"])

    return df.mapInArrow(run, with_fields(df, n_words="bigint", runs=RUNS, collapsed="string"))


def run_report(docs: DataFrame) -> DataFrame:
    """For rows with ``doc_id`` and ``text``: the number of runs, the one with the most periods (ties: the smallest start,
    then period), and digests of the list of runs and of the collapsed text."""
    longest = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed", longest.alias("most"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
