"""Clean a corpus for training: filter, deduplicate, decontaminate, pseudonymize, tokenize.

Each stage takes all documents that the one before kept. ``run`` writes every stage's
result and reads it back, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfleet.llm import byte_bpe, decontamination, host_rules, pseudonyms, queries, simhash
from scanfleet.llm.textblocks import column
from scanfleet.session import materialize
from scanfleet.sources.tables import read_table, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or their host's verdict reject."""
    return host_rules.keep_documents(docs, "text", "source", host_rules.Rules())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    items = read_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    names = decontamination.unused_names(docs)
    found = decontamination.find_benchmark_passages(docs, items, names=names)
    return found.where(F.size(names[1]) == 0).select(*map(column, docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(docs, queries.PSEUDONYM_KEY)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, and whether they decode to that text again."""
    ranks = queries.vocabulary_path(queries.RANK_FILE)
    return byte_bpe.encode_texts(docs, ranks, restored="round_trip")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
