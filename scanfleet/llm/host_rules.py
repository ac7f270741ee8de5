"""Quality rules judged per document and per host.

Every text is measured whole. A document fails on its own when it has too few words
or repeats itself too much. Beyond that, all rule failures are counted by host, each
host's failure rate is shrunk towards the rate of all hosts with a beta prior fitted
to the hosts themselves, and hosts whose shrunk rate is still too high take their
remaining documents with them. Small hosts are thus judged mostly by the prior, and
one bad page never condemns a host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfleet.llm.textblocks import TextBlock, byte_set, column, covered, mix, repeated, text_steps, window_hashes
from scanfleet.session import materialize

SYMBOLS = byte_set(b"#*$%&|<>")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; rates are shares of a document's words or characters."""

    repeat_window: int = 8
    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_host_failure_rate: float = 0.8


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measure(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """The measures of each text, over all its words."""
    block = TextBlock(texts)
    texts_of_words = np.repeat(np.arange(len(block)), block.n_words)
    starts = block.windows(window)
    hashes = window_hashes(block.word_hashes(), window)[starts]
    again = repeated(mix(hashes + texts_of_words[starts].astype(np.uint64)))
    inside = covered(starts[again], window, len(texts_of_words))
    return {
        "n_words": block.n_words,
        "word_chars": block.per_text(block.inside & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.per_text(SYMBOLS[block.data]),
        "n_dup_lines": np.fromiter(map(_duplicate_lines, texts), dtype=np.int64, count=len(texts)),
        "n_repeat_words": np.bincount(texts_of_words[inside], minlength=len(block)),
    }


def measure_documents(df: DataFrame, text: str, keep: list[str], rules: Rules) -> DataFrame:
    """The columns ``keep`` and the measures of every row; a null text has no words."""
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(m, T.LongType()) for m in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches, text):
            made = measure(texts, rules.repeat_window)
            arrays = [pa.array(made[m].astype(np.int64)) for m in MEASURES]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *arrays], [*keep, *MEASURES])

    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def base_failed(rules: Rules) -> F.Column:
    """Whether a document fails by itself."""
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeat_percent
    return (F.col("n_words") < rules.min_words) | repeats


def rejected_hosts(measured: DataFrame, host: str, rules: Rules) -> DataFrame:
    """Hosts whose shrunk failure rate is above the limit, with that rate.

    The prior is Beta(a, b) with the mean and variance of the hosts' own rates
    (method of moments, each host weighing the same); equal rates at all hosts give
    the weakest prior, of one document. Rows without a host are not judged by one.
    """
    symbols = F.col("n_symbols") * 100 > F.col("word_chars") * rules.max_symbol_percent
    failed = (base_failed(rules) | symbols).cast("double")
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count("*").alias("documents"), F.sum(failed).alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"))
    spread = F.col("mean") * (1 - F.col("mean"))
    weight = F.when(F.col("variance") > 0, F.greatest(spread / F.col("variance") - 1, F.lit(1.0))).otherwise(1.0)
    shrunk = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))
    return (
        hosts.crossJoin(F.broadcast(prior.withColumn("weight", weight)))  # one row
        .select(host, shrunk.alias("host_failure_rate"))
        .where(F.col("host_failure_rate") > rules.max_host_failure_rate)
    )


def judge(measured: DataFrame, verdicts: DataFrame, host: str, rules: Rules) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows, given the rejected hosts.

    Only rejected hosts are joined back. Spark broadcasts them below its size limit
    and splits the partition of a hot host above it.
    """
    rejected = verdicts.select(F.col(verdicts.columns[0]).alias("rejected_host"))
    return (
        measured.join(rejected, F.col(host) == F.col("rejected_host"), "left")
        .withColumn("base_failed", base_failed(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_host").isNull())
        .drop("rejected_host")
    )


def keep_documents(df: DataFrame, text: str, host: str, rules: Rules) -> DataFrame:
    """The rows of ``df``, unchanged, that neither fail themselves nor come from a rejected host."""
    hosts = df.select(column(host).alias("host"), column(text).alias("text"))
    verdicts = rejected_hosts(measure_documents(hosts, "text", ["host"], rules), "host", rules)
    verdicts = materialize(verdicts, "rejected-hosts")  # so that their size is known before the texts move
    others = F.struct(*(column(c) for c in df.columns if c != text)).alias("others")  # no name clashes in there
    measured = measure_documents(df.select(others, column(text).alias("text")), "text", ["others", "text"], rules)
    kept = judge(measured, verdicts, f"others.`{host}`", rules).where("kept")
    return kept.select(*(F.col("text").alias(text) if c == text else f"others.`{c}`" for c in df.columns))
