"""Toxicity scores from a learned lexicon, matched with spelling errors and weighed by context.

1. Words and stems that mark toxic texts are counted in a bounded, hash-chosen sample of labelled rows.
2. The lexicon becomes a trie. A Levenshtein automaton runs over it; its joint states are made on demand, so
   an ordinary word leaves the automaton after a few letters.
3. Every match is weighed by a window of words around it: terms inside quotation marks or after a word that
   reports speech count for less, terms close to others for more.
4. A logistic model over the sums gives the score. It is fitted on the same sample.

Scoring is one narrow stage over whole texts. What it carries is the lexicon (``max_terms``) and six weights.

Defined results: NULL and empty texts have no match and get the score of a text without matches. Without
labels of both kinds the lexicon is empty and all scores are 0. Repeated rows are scored one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import free_name, with_fields
from fleetlens.llm.workers import release

TOKEN = re.compile(r"\w+|[\"“”„«»‹›‘’]")
QUOTES = frozenset("\"“”„«»‹›‘’")
#: Words before a term that announce it as a mention rather than an insult.
REPORTING = frozenset("word words term terms called said says quote quoted wort begriff sagte mot terme dit palabra dijo".split())
WINDOW = 4
SHORTEST_STEM, LONGEST_STEM = 4, 6
#: Terms shorter than this must match exactly.
FUZZY_LENGTH = 5


class TermAutomaton:
    """Words within one edit of a lexicon term, found by a Levenshtein automaton over the lexicon's trie.

    A term that ends in ``*`` is a stem: any ending may follow it, and it must match exactly.
    """

    def __init__(self, terms: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._ends: list[tuple[str, bool] | None] = [None]
        self._fuzzy: list[bool] = [False]  # whether a term below the node allows an edit
        for term in sorted(terms):
            stem, node = term.endswith("*"), 0
            word = term.rstrip("*")
            fuzzy = not stem and len(word) >= FUZZY_LENGTH
            self._fuzzy[0] |= fuzzy
            for c in word:
                if c not in self._next[node]:
                    self._next[node][c] = len(self._next)
                    self._next.append({})
                    self._ends.append(None)
                    self._fuzzy.append(False)
                node = self._next[node][c]
                self._fuzzy[node] |= fuzzy
            self._ends[node] = (term, stem)
        self._start = self._closed({(0, 0)})
        self._moves: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states reached by leaving out a letter of a term."""
        left_out = {(child, 1) for node, edits in states if not edits
                    for child in self._next[node].values() if self._fuzzy[child]}
        return frozenset(states | left_out)

    def _step(self, state: frozenset, c: str) -> frozenset:
        reached: set[tuple[int, int]] = set()
        for node, edits in state:
            if (child := self._next[node].get(c)) is not None and (not edits or self._fuzzy[child]):
                reached.add((child, edits))
            if not edits and self._fuzzy[node]:
                reached.add((node, 1))  # an additional letter
                reached |= {(x, 1) for x in self._next[node].values() if self._fuzzy[x]}  # another letter
        return self._closed(reached)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term closest to ``word`` and the number of edits."""
        state = self._start
        for c in word:
            key = (state, c)
            if (following := self._moves.get(key)) is None:
                following = self._moves[key] = self._step(state, c)
            state = following
            if not state:
                return None
            for node, edits in state:
                if not edits and self._ends[node] and self._ends[node][1]:
                    return self._ends[node][0], 0
        found = [(edits, self._ends[node][0]) for node, edits in state
                 if self._ends[node] and not self._ends[node][1]
                 and (not edits or len(self._ends[node][0]) >= FUZZY_LENGTH)]
        return min(found)[::-1] if found else None


@dataclass
class ToxicityModel:
    terms: dict[str, float]  # weight by term
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    def __init__(self, model: ToxicityModel):
        self.model, self.automaton = model, TermAutomaton(list(model.terms))
        self.harmless: set[str] = set()
        self.hits: dict[str, tuple[str, int]] = {}

    def features(self, text: str | None) -> np.ndarray:
        """1, exact weight, inexact weight, mentions, crowded matches, log of all matches."""
        tokens = TOKEN.findall((text or "").lower())
        if len(self.harmless) > 200_000:  # bounds the memory of a long-lived worker; words are matched anew
            self.harmless.clear()
        for w in set(tokens) - self.harmless:
            if w not in self.hits:
                if hit := self.automaton.match(w):
                    self.hits[w] = hit
                else:
                    self.harmless.add(w)
        out = np.array([1.0, 0, 0, 0, 0, 0])
        at = [] if self.harmless.issuperset(tokens) else [i for i, w in enumerate(tokens) if w in self.hits]
        for k, i in enumerate(at):
            term, edits = self.hits[tokens[i]]
            around = tokens[max(0, i - WINDOW):i]
            quoted = any(w in QUOTES for w in tokens[max(0, i - 2):i]) and any(w in QUOTES for w in tokens[i + 1:i + 3])
            mention = quoted or any(w in REPORTING for w in around)
            weight = self.model.terms[term] * (0.2 if mention else 1.0)
            out[2 if edits else 1] += weight
            out[3] += mention
            out[4] += not mention and k > 0 and i - at[k - 1] <= WINDOW
        out[1:3] = np.minimum(out[1:3], 10)
        out[3:5] = np.minimum(out[3:5], 5)
        out[5] = np.log1p(out[1] + out[2])
        return out

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self.model.weights)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of their ids."""
    ids = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    first = lambda label: ids.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    chosen = first(0).unionByName(first(1))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")


def learn_lexicon(sample: DataFrame, max_terms: int = 2000) -> dict[str, float]:
    """Words and stems found nearly only in toxic texts, each with a weight between 0 and 1.

    A term must stand between several different words, so the rare words of one much copied text don't count.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    stems = lambda w: F.transform(F.sequence(F.lit(SHORTEST_STEM), F.lit(LONGEST_STEM)),
                                  lambda n: F.when(F.length(w) > n, F.concat(F.substr(w, F.lit(1), n), F.lit("*"))))
    rows = sample.select("toxic", words.alias("words")).select("toxic", "words", F.posexplode("words").alias("i", "word"))
    beside = F.xxhash64(F.get("words", F.col("i") - 1), F.get("words", F.col("i") + 1))
    rows = rows.select("toxic", beside.alias("beside"), "word").distinct()
    terms = rows.select("toxic", "word", F.explode(F.concat(F.array("word"), stems(F.col("word")))).alias("term"))
    terms = terms.where(F.length("term") >= 4)
    counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"),
        F.approx_count_distinct("word").alias("forms"))
    kept = counts.where((F.col("bad") >= 5) & (F.col("bad") >= 19 * F.col("good"))).orderBy(
        F.desc("bad"), "term").limit(5 * max_terms).collect()
    least = 0.03 * max((r.bad for r in kept), default=0)
    found = {r.term: r for r in kept if r.bad >= least}
    out: dict[str, float] = {}
    for term, r in found.items():
        word = term.rstrip("*")
        if term.endswith("*"):
            shorter = found.get(word[:-1] + "*")
            longer = [x for t, x in found.items() if len(t) == len(term) + 1 and t.startswith(word) and t.endswith("*")]
            whole = max((x.bad for t, x in found.items() if t.startswith(word) and not t.endswith("*")), default=0)
            # Mostly one form is a word. A stem is the longest start that still has nearly all of the forms.
            if r.forms < 4 or whole >= 0.8 * r.bad or any(x.bad >= 0.9 * r.bad for x in longer) or shorter and r.bad < 0.9 * shorter.bad:
                continue
        out[term] = r.bad / (r.bad + r.good + 1)
    covered = lambda t: not t.endswith("*") and any(t[:n] + "*" in out for n in range(SHORTEST_STEM, LONGEST_STEM + 1))
    best = sorted((t for t in out if not covered(t)), key=lambda t: (-found[t].bad, t))[:max_terms]
    return {t: out[t] for t in best}


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic model, by Newton steps with a small penalty; both classes weigh the same."""
    w, share = np.zeros(x.shape[1]), np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (share * (y - p)) - 1e-3 * w)
    return w


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_terms: int = 2000) -> ToxicityModel:
    """The lexicon and the weights, from labelled rows of ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    sample = labelled_sample(docs, labels, per_class)
    model = ToxicityModel(learn_lexicon(sample, max_terms))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = model.scorer()
        for f in frames:
            yield pd.DataFrame({"x": [scorer.features(t).tolist() for t in f["text"]], "y": f["toxic"]})

    rows = sample.select("text", F.col("toxic").cast("double").alias("toxic")).mapInPandas(
        measure, "x array<double>, y double").toPandas()
    y = rows["y"].to_numpy(float)
    if model.terms and len(set(y)) == 2:
        model.weights = _fit(np.array(rows["x"].tolist()), y)
    else:
        model.weights = np.array([-30.0, 0, 0, 0, 0, 0])
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds a score between 0 and 1 to every row; higher means likelier toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        scorer = model.scorer()
        for batch in batches:
            scores = [scorer.score(t) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, score])

    return df.mapInArrow(run, with_fields(df, **{score: "double"}))


def held_out() -> Column:
    """A third of the documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.7) -> DataFrame:
    """The documents whose score stays below ``most``, by a model learned from those with a label."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, learn(docs, labels), score=score).where(F.col(score) < most).drop(score)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
