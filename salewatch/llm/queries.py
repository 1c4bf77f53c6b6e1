"""Each text operator applied to the whole table it is meant for.

Every function takes a session and a folder of tables and returns a lazy
DataFrame with the operator's result, texts reduced to sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.llm import decontamination, licenses, lines, manifest, mixing, ngram_join, packing, phrases, quality
from salewatch.llm import sharding, warc, whitening
from salewatch.llm.staging import shared_folder, staged
from salewatch.operators.running import running_totals


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _text() -> F.Column:
    return F.coalesce(F.col("text"), F.lit(""))


def web_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as compressed WARC files and list the records read back from them."""
    path = shared_folder(spark, "web-archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(_documents(spark, tables), size=3, percent=90)


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents hold or point to, with the best score of each."""
    return licenses.license_matches(_documents(spark, tables))


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the passages of 13 words and more that an earlier one has, as counts and a digest."""
    kept = phrases.without_repeated_passages(_documents(spark, tables), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which benchmark items, up to a fifth of the words edited."""
    return decontamination.benchmark_matches(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, from a model that never sees the labels of the held-out fifth."""
    docs = _documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = quality.train_quality_model(docs, labels.where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, tables), size=2048, end_id=1)


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents shuffled into 16 shards of equal row counts."""
    rows = _documents(spark, tables).select(
        "doc_id", (F.octet_length(_text()) + 1).cast("long").alias("size"), F.crc32(_text()).alias("text_crc32")
    )
    placed = sharding.shuffled_shards(rows, ["doc_id", "text_crc32", "size"], shards=16)
    return placed.select(
        *["doc_id", "size", "text_crc32"], F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that at least three of them share, as counts and a digest."""
    kept = lines.without_repeated_lines(_documents(spark, tables).select("doc_id", "text"), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix takes from every document, the sources weighing 5, 2 and 1 in turn."""
    docs = _documents(spark, tables)
    named = running_totals(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), ((F.col("place") - 1) % 3 + 1).cast("int"))
    mixed = mixing.mix_sources(docs, named.select("source", weight.alias("weight")), mixing.count_words("text"), ["doc_id"])
    per_document = mixed.groupBy("source", "doc_no", "doc.doc_id", "size", "source_size", "target")
    return per_document.agg(F.sum("length").alias("taken")).select("doc_id", "size", "source_size", "target", "taken", "source")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The eight leading whitened coordinates of every usable embedding, one row each.

    Entries are made whole numbers first, so sums and deviations are exact.  A
    deviation beyond the range of ``long`` is null.
    """
    table = spark.read.parquet(f"{tables}/embeddings.parquet")
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = whitening.of_common_length(
        table.where(whitening.usable("embedding")).select("vec_id", entries.alias("x")), "x"
    )
    vectors = staged(vectors, "embeddings")
    model = whitening.fit_whitening(vectors, "x")
    if model is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    apart = F.zip_with("x", F.lit(model.sums.tolist()), lambda x, s: (x * F.lit(model.n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, y: (total + y * y).cast("decimal(38,0)"))
    explained = F.lit((model.variances / model.total_variance).tolist())
    error = whitening.identity_error(vectors, "x", model)
    measured = vectors.select("vec_id", "x", deviation.try_cast("long").alias("deviation"))
    placed = whitening.whiten(measured, "x", model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(
        *["vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened"],
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A digest of every document and source, one root over all, and what each document's proof leads to.

    Where the checksum of a document's id is even, the proof is tried on a copy
    of its text without line breaks, which it must not vouch for.
    """
    docs = _documents(spark, tables)
    without_breaks = F.replace("text", F.lit("\n"), F.lit(""))
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        *["doc_id", "source", manifest.value_digest([*columns, "text"]).alias("leaf")],
        F.when(altered, manifest.value_digest([*columns, without_breaks])).alias("altered_leaf"),
    )
    numbered = manifest.number_leaves(leaves, "source", ["doc_id", "leaf"])
    log = manifest.append_log(numbered, "leaf")
    # trees are numbered in the order of their sources
    sources = manifest.roots(log).select(F.col("tree").alias("source_no"), F.col("root").alias("subroot"), F.lit(0).alias("all"))
    tops = manifest.number_leaves(sources, "all", ["source_no"])
    top_log = manifest.append_log(tops, "subroot")
    root = manifest.roots(top_log).first()
    upper = manifest.proofs(tops, top_log).select("source_no", "subroot", F.col("before").alias("b"), F.col("after").alias("a"))
    proved = manifest.proofs(numbered, log).join(upper, F.col("tree") == F.col("source_no"))
    proved = proved.withColumns({"before": F.concat("before", "b"), "after": F.concat("after", "a")})
    folded = proved.withColumn("folded_root", manifest.fold(F.coalesce("altered_leaf", "leaf")))
    siblings = F.array_join(F.zip_with("before", "after", lambda before, after: F.concat(before, after)), "")
    return folded.select(
        *["doc_id", "leaf", "subroot", F.lit(root["root"] if root else None).alias("root")],
        *[F.sha2(siblings, 256).alias("proof_sha256"), "folded_root"],
        (F.col("folded_root") == F.lit(root["root"] if root else None)).alias("verified"),
    )
