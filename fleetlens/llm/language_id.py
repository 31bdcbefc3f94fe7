"""Language identification by compression.

A language's dictionary is raw text of that language. A text is compressed once with each dictionary, and
the language whose dictionary saves the most bytes wins: shared letter sequences become back references.
When the two best sizes are nearly equal the text is rejected (no language), unless the caller asks for the
best guess.

The dictionaries are learned from a bounded sample (``texts_per_language`` texts, ``dictionary_bytes``
bytes of each language), so they are small at any corpus size and travel with the task. Prediction is one
narrow stage over whole texts.

Defined results: NULL texts and texts without a letter are ``und`` with score 0. Repeated rows get equal results, very long
texts are compressed whole, and an empty table gives an empty one. Equal sizes go to the
language first in alphabetical order. With no labelled text at all every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.frames import with_fields

UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 200,
                       dictionary_bytes: int = 32_768) -> dict[str, bytes]:
    """Raw-content dictionaries by language, from a sample that is the same for the same rows in any order."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", F.xxhash64("text").alias("h"), F.lower(F.substring("text", 1, dictionary_bytes)).alias("text"))
    first = Window.partitionBy("lang").orderBy("h", "text")
    sample = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts_per_language)
    # The texts of a language share its dictionary: few texts give longer parts.
    share = F.greatest(F.lit(200), F.floor(F.lit(dictionary_bytes) / F.count("*").over(Window.partitionBy("lang"))).cast("int"))
    sample = sample.select("lang", "n", F.substring("text", 1, share).alias("text"))
    parts: dict[str, list[str]] = {}
    for r in sample.orderBy("lang", "n").collect():
        parts.setdefault(r.lang, []).append(r.text)
    return {k: "\n".join(dict.fromkeys(v)).encode()[-dictionary_bytes:] for k, v in parts.items()}


def identify(df: DataFrame, dictionaries: dict[str, bytes], text: str = "text", prediction: str = "lang_pred",
             score: str = "score", least_margin: float = 0.0) -> DataFrame:
    """Adds the language of ``text`` and a score between 0 and 1 to every row.

    The score is the share of bytes that the best dictionary saves over the second best, scaled so that a
    clear case is near 1. Rows whose share is below ``least_margin`` get NULL for the language.
    """
    schema = with_fields(df, **{prediction: "string", score: "double"})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(dictionaries)
        coders = [_coder(dictionaries[k]) for k in names]
        for batch in batches:
            found, scores = [], []
            for t in batch.column(text).to_pylist():
                if not names or t is None or not any(map(str.isalpha, t)):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                data = t.lower().encode("utf-8", "surrogatepass")
                sizes = [len(c.compress(data)) for c in coders]
                best = min(range(len(names)), key=sizes.__getitem__)
                rest = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
                margin = (rest - sizes[best]) / rest
                found.append(names[best] if margin >= least_margin else None)
                scores.append(min(1.0, 0.5 + 10 * margin))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, prediction, score])

    return df.mapInArrow(predict, schema)


def _coder(content: bytes) -> zstandard.ZstdCompressor:
    """Matches of three bytes count: the languages differ in short syllables more than in long words."""
    how = zstandard.ZstdCompressionParameters.from_level(
        5, dict_size=len(content), min_match=3, strategy=zstandard.STRATEGY_LAZY2, write_content_size=False)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=known)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = learn_dictionaries(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify(rows, dictionaries).select("doc_id", "held_out", "lang_pred", "score")
