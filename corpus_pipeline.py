"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of companion tables, and returns documents again; the last one returns
where each document goes. Between stages the documents are written as Parquet and
read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm import decontamination, near_dedup, packing, secret_scan, token_counts, toxicity
from querylens.llm.documents import read_table
from querylens.llm.queries import context_vocabulary
from querylens.session import checkpointed, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose nearest labelled texts are not mostly toxic. Each row is judged by its own text."""
    index = toxicity.fit(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity_of("text", index)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class.

    Rows without an id, or with one that other rows have too, are told apart by
    their texts: different ones are judged each, and of equal ones a single row stays.
    """
    key = F.col("doc_id").cast("bigint")
    repeated = checkpointed(docs.groupBy(key.alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1 or _repeated is null"))
    odd = not repeated.isEmpty()
    if odd:
        docs = docs.join(repeated, key.eqNullSafe(F.col("_repeated")), "left").withColumn(
            "_key", F.when(F.col("_rows").isNull(), key).otherwise(F.xxhash64("doc_id", "text"))).drop("_repeated", "_rows")
    else:
        docs = docs.withColumn("_key", key)
    kept = near_dedup.near_duplicate_classes(docs.select(F.col("_key").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_key"))
    stay = docs.join(kept, "_key", "left_semi")
    return (stay.dropDuplicates(["_key"]) if odd else stay).drop("_key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat benchmark items in less than a twentieth of their words, without those passages."""
    return decontamination.without_passages(docs, read_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    path = work_dir(spark, "secret-ledger")
    secret_scan.scan_unseen(docs).write.parquet(path)
    return secret_scan.redact(docs, spark.read.parquet(path))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack(token_counts.count_tokens(docs, context_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
