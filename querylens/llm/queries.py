"""Named language-data queries over a folder of document tables.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions, applies one operator to the whole table and returns a
compact digest of the operator's output, one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.documents import read_table


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words left in each document once passages of 35 words found elsewhere are gone."""
    from querylens.llm.substring_dedup import remove_repeats

    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of each document: five-word shingles, similarity 0.8 or more."""
    from querylens.llm.near_dedup import near_duplicate_classes

    return near_duplicate_classes(read_table(spark, root, "documents"))


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of 13 words in each document, and whether they make up a twentieth of it."""
    from querylens.llm.decontamination import find_contamination

    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether it is longer than a context of 2,048."""
    from querylens.llm.token_counts import count_tokens

    return count_tokens(read_table(spark, root, "documents"), context_vocabulary()).withColumn("over_limit", F.col("n_tokens") > 2048)


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from a new store."""
    from querylens.llm.token_store import shard_starts, stored_documents, write_store
    from querylens.session import work_dir

    path = work_dir(spark, "token-store")
    write_store(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    read = stored_documents(spark, path).select(
        "part", "shard", "doc_id", "offset", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return read.join(shard_starts(spark, path), ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether base limits and learnt rules keep it."""
    from querylens.llm.quality_rules import learn_rules, verdict
    from querylens.llm.text_statistics import with_statistics
    from querylens.session import checkpointed

    docs = read_table(spark, root, "documents").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counted = checkpointed(with_statistics(docs))
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                          (~failed & verdict(learn_rules(counted.join(labels, "doc_id")))).alias("kept"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by kind, and all spans as kind:start:end."""
    from querylens.llm.secret_scan import scan_unseen, secrets_of
    from querylens.session import work_dir

    docs, path = read_table(spark, root, "documents"), work_dir(spark, "secret-ledger")
    scan_unseen(docs).write.parquet(path)
    found = secrets_of(docs, spark.read.parquet(path))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is good, from its text, its source and its language there."""
    from querylens.llm.site_quality import score_quality
    from querylens.llm.text_statistics import with_statistics
    from querylens.session import checkpointed

    docs = read_table(spark, root, "documents").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    return score_quality(checkpointed(with_statistics(docs, repeats=False)), read_table(spark, root, "labels"))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document in training sequences of 512 to 4,096 tokens."""
    from querylens.llm.packing import pack
    from querylens.llm.token_counts import count_tokens

    return pack(count_tokens(read_table(spark, root, "documents"), context_vocabulary()))


def context_vocabulary() -> str:
    """The tokenizer file by which texts are measured against context lengths."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, learnt from four fifths of the labelled ones."""
    from querylens.llm.toxicity import fit, score_toxicity

    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    index = fit(docs, labels.where(~held_out()))
    return score_toxicity(docs, index).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out() -> Column:
    """Whether a document belongs to the fifth that is kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    from querylens.llm.collocations import collocations

    return collocations(read_table(spark, root, "documents"))


#: Sites and paths to accept or reject, whatever their spelling.
URL_RULES = (
    (True, "org", "/"), (False, "example.org", "/es/"), (False, "example.org", "/en/1"), (True, "com", "/fr/"), (False, "com", "/de/"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to fetch each page: by the longest rule for its site and path, else by how its address is spelled."""
    from querylens.llm.url_filter import judge

    return judge(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", F.when(F.col("accepts"), "allow").otherwise("block").alias("verdict"), "score")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof of each document in a Merkle tree, and whether the document as read still fits them."""
    from querylens.llm.manifest import manifest

    return manifest(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
