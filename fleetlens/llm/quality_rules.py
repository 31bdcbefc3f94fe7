"""Quality rules: a table of thresholds compiled into one Spark projection.

Every statistic is a built-in Spark expression over the text column, so the whole job is one narrow
stage: no shuffle, no Python workers, and a row's cost depends on that row alone.

Defined results: a NULL or empty text has no words, all its counts are 0 and it fails the base rules.
Repeated rows are judged one by one, very long texts as a whole, and an empty table gives an empty one. Columns of the input keep their names and values; the added ones are
named by the caller's ``prefix`` and must not clash with them (a clash raises ``ValueError``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish; running prose always holds some.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in is that for it was on with as be by at this from are or an "
    "der die das und ist nicht von mit den dem ein eine zu auf als auch sich für im "
    "le la les de des du et un une est que qui dans en pour par sur pas au avec "
    "el los las y del se por con una su para no al lo como más es"
).split()


@dataclass(frozen=True)
class Rule:
    """``part`` of ``whole`` must lie within ``least`` and ``most``; a whole of zero passes. With ``langs``, texts that are
    known to be in another language pass too."""

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None
    langs: tuple[str, ...] | None = None


#: Thresholds of the ratios. A text is kept when every rule holds.
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.25),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.02, None, STOP_WORD_LANGUAGES),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", None, 0.5),
)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def _repeated_words(order: Column) -> Column:
    """Words covered by windows that occur twice or more; ``order``: (hash, position) of all windows, sorted."""
    repeated = F.transform(
        F.filter(order, lambda x, i: (x["h"] == F.get(order, i + 1)["h"]) | (x["h"] == F.get(order, i - 1)["h"])),
        lambda x: x["i"])
    # Going through the positions in order, each window adds the words that the one before did not cover.
    return F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(p - s["last"], F.lit(3))).alias("n")),
        lambda s: s["n"])


def text_statistics(df: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Adds word, symbol, line and repetition counts of ``text`` (all ``long``) to every row."""
    out = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")
    if clash := {prefix + c for c in out} & set(df.columns):
        raise ValueError(f"the input already has columns {sorted(clash)}; choose another prefix")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    long = lambda c: c.cast("long")
    lines = F.filter(F.split("body", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    df = df.select(row, body.alias("body")).select("row", "body", _words(F.col("body")).alias("words"),
                                                   lines.alias("lines"))
    words, n = F.col("words"), F.size("words")
    windows = F.when(n >= 4, F.transform(
        F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    stop = sorted({form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())})
    df = df.select(
        "row", windows.alias("windows"),
        long(n).alias("n_words"),
        long(F.length(F.array_join(words, ""))).alias("word_chars"),
        long(F.regexp_count("body", F.lit(SYMBOLS))).alias("n_symbols"),
        long(F.size(F.filter(words, lambda w: w.isin(stop)))).alias("n_stop_words"),
        long(F.size("lines")).alias("n_lines"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    # Most short texts repeat no window: only the others pay for the sort by position.
    order = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = df.select("*", order.alias("order"))
    df = df.select("*", F.coalesce(_repeated_words(F.col("order")), F.lit(0).cast("long")).alias("n_repeat_words"))
    return df.select("row.*", *[F.col(c).alias(prefix + c) for c in out])


def base_failed(prefix: str = "") -> Column:
    """Too short to judge, or more than half of it repeats itself."""
    n = F.col(prefix + "n_words")
    return (n < 50) | (100 * F.col(prefix + "n_repeat_words") > 50 * n)


def passes(rules: tuple[Rule, ...] = RULES, prefix: str = "", lang: Column | None = None) -> Column:
    """The threshold table as one boolean expression over the columns of ``text_statistics``. ``lang``: the language of
    the text; where it is missing or NULL, the rules of all languages hold."""
    verdict = F.lit(True)
    for r in rules:
        part, whole = F.col(prefix + r.part), F.col(prefix + r.whole)
        other = F.lit(False) if r.langs is None or lang is None else F.coalesce(~F.lower(lang).isin(*r.langs), F.lit(False))
        if r.least is not None:
            verdict &= other | (part >= r.least * whole)
        if r.most is not None:
            verdict &= other | (part <= r.most * whole)
    return verdict


def keep_good(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str = "lang") -> DataFrame:
    """The rows whose text passes the base rules and the table, with the columns of the input. Column ``lang`` is used
    where the input has it."""
    known = F.col(f"`{lang}`") if lang in df.columns else None
    prefix = "_q"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    # The row number keeps the optimizer from pushing the verdict below the steps that it is computed from,
    # which would repeat every one of them wherever it is used.
    judged = text_statistics(df, text, prefix).select(
        *[F.col(f"`{c}`") for c in df.columns], (~base_failed(prefix) & passes(rules, prefix, known)).alias(prefix + "kept"),
        F.monotonically_increasing_id().alias(prefix + "row"))
    return judged.where(F.col(prefix + "kept") & (F.col(prefix + "row") >= 0)).drop(prefix + "kept", prefix + "row")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & passes(lang=F.col("lang"))).alias("kept"), "n_stop_words", "n_lines")
