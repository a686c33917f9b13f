"""The corpus operators as jobs over a folder of stored tables.

Each job takes the session and the folder that holds ``documents.parquet``
and the other tables, works on the whole table and returns one row per input
row, with digests in place of bulky values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm import (
    alignment, bpe, exact_dedup, mixing, neighbours, secret_scan, sharding, simhash, token_files, toxicity, versions,
)
from stridekit.session import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(column: str | Column) -> Column:
    return F.sha2(column, 256)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and text."""
    out = bpe.encode_documents(_table(spark, data_dir, "documents"), bpe.read_tokenizer())
    return out.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                      _sha256("token_ids").alias("ids_sha256"),
                      _sha256(F.encode("decoded", "UTF-8")).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files under the shared working folder and read them back."""
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), bpe.read_tokenizer(),
                                          work_path(spark, "token-files"))
    return token_files.read_token_files(files)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of sources weighted 5, 2, 1 takes."""
    return mixing.mix_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the mixture of sources in each of 40 shards."""
    return sharding.interleaved_shards(_table(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the plain patterns, and all spans as ``kind:start:end``."""
    found = secret_scan.secret_spans(_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), _sha256(listed(plain)).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    return versions.compare_versions(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", _sha256(F.encode("edited_text", "UTF-8")).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _held_out(id: str = "doc_id") -> Column:
    """One row in five, by its id, is never used to learn from."""
    return F.crc32(F.col(id).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.FactorizationMachine:
    """A model learned from the stored labels of ``docs``, held-out rows excepted."""
    return toxicity.train_on_labels(docs, _table(spark, data_dir, "labels").where(~_held_out()))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with a mark on those never learned from."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.with_toxicity(docs.select("doc_id", "text"), toxicity_model(spark, docs, data_dir)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document: overlap links, and a digest of the aligned groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256("groups"))
    return alignment.align_tokens(_table(spark, data_dir, "documents"), *alignment.read_tokenizers(),
                                  derive={"groups_sha256": digest})


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal one that stays."""
    return exact_dedup.mark_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
