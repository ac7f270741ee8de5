"""The corpus operators applied to the tables of a folder, one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfleet.llm import (
    byte_bpe,
    decontamination,
    host_rules,
    linear_bpe,
    pseudonyms,
    repeated_passages,
    sharding,
    simhash,
    token_alignment,
    token_files,
)
from scanfleet.session import materialize, new_work_dir
from scanfleet.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SHARDS = 16
#: Stands in for a secret that a deployment keeps elsewhere and passes to the operator.
PSEUDONYM_KEY = "replace-me"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and digest both."""
    ranks = vocabulary_path(RANK_FILE)
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), ranks)
    decoded = byte_bpe.decode_texts(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicate group it is in."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages found elsewhere, and what is left."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    cut = repeated_passages.remove_repeated_passages(documents)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of which benchmark items."""
    items = read_table(spark, tables_dir, "benchmark", ["item_id", "text"])
    found = decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]), items
    )
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass the rules."""
    rules = host_rules.Rules()
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    measured = materialize(host_rules.measure_documents(documents, "text", ["doc_id", "source"], rules), "quality")
    verdicts = materialize(host_rules.rejected_hosts(measured, "source", rules), "rejected-hosts")  # so that their size is known
    return host_rules.judge(measured, verdicts, "source", rules).select("doc_id", *host_rules.MEASURES, "base_failed", "kept")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files, and report what the files hold."""
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    token_files.write_token_files(documents, path, vocabulary_path(WORD_VOCABULARY), END_ID)
    back = token_files.read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of sixteen shards of nearly equal size."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return pseudonyms.pseudonymize(documents, PSEUDONYM_KEY, count="n_replaced")


def token_correspondence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens correspond between two vocabularies, and how usual that is."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    vocabularies = vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_MODEL)
    aligned = token_alignment.align_tokens(documents, *vocabularies)
    digest = F.when(F.col("alignment") != "", F.sha2("alignment", 256)).otherwise("")
    return aligned.select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        digest.alias("groups_sha256"),
    )


def linear_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document in linear time, decode the ids, and digest both."""
    vocabulary = vocabulary_path(BYTE_VOCABULARY)
    encoded = linear_bpe.encode_texts(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), vocabulary)
    return linear_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
