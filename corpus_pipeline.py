"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables)``,
where ``docs`` is what the step before it left and ``tables`` the folder with
the ``labels`` and ``benchmark`` tables.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.llm import decontamination, lines, ngram_join, packing, quality
from salewatch.llm.columns import unused_names
from salewatch.llm.staging import staged, use_small_batches

MIN_SCORE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality model rejects.  Null and empty texts are scored as texts without words."""
    use_small_batches(spark)
    model = quality.train_quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    (score,) = unused_names(docs, "score")
    return quality.score_quality(docs, model, docs.columns, score).where(F.col(score) >= MIN_SCORE).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that three documents or more share; ``n_chars`` follows the text.  Null texts become empty."""
    use_small_batches(spark)
    own = {c: unused_names(docs, f"own_{c}")[0] for c in ("n_lines", "n_dropped") if c in docs.columns}
    kept = lines.without_repeated_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({new: c for c, new in own.items()})
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, where a missing id counts as the smallest.

    Texts without words are nobody's copies.
    """
    # ids may be missing or repeat, so rows go by their content; only equal rows share a key
    (row,) = unused_names(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = ngram_join.similar_documents(keyed.select(F.col(row).alias("doc_id"), "text"), size=5, percent=80)
    found = found.where("n_shingles > 0").groupBy(F.col("doc_id").alias(row), "component_id")
    groups = staged(found.agg(F.count("*").alias("times")), "copy-groups")
    ids = keyed.select(row, "doc_id").distinct()
    first = groups.join(ids, row).groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first"))
    first = staged(first.select(f"first.{row}"), "first-copies")
    repeated = staged(groups.where("times > 1").join(first, row, "left_semi").select(row), "repeated-rows")
    others = staged(groups.join(first, row, "left_anti").select(row).unionByName(repeated), "other-copies")
    once = keyed.join(repeated, row, "left_semi").dropDuplicates([row])
    return keyed.join(others, row, "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none and stay."""
    use_small_batches(spark)
    return decontamination.without_benchmark_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the rest and pack it into sequences of 2048 tokens; a null or empty text is one end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
