"""Document quality rules, with the record of a document's host deciding the doubtful cases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.text import window_hashes, word_hashes
from sheetwise.session import checkpoint_root
from sheetwise.sources.tables import read_table

#: Characters that prose rarely has.
SYMBOLS = b"#*$%&|<>"
#: White space, and the bytes that continue a UTF-8 character.
NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))


def _measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        _, which, counts = np.unique(window_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
        again = counts[which] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i:i + len(again)] |= again
        repeated = int(covered.sum())
    return (
        len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated,
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """``(doc_id, domain, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` of
    ``docs(doc_id, domain, text)``: words, characters in words, symbol characters, lines with
    a word that equal an earlier line, and words inside three-word windows that occur more
    than once.  A null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "domain", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        for batch in batches:
            found = np.array([_measure(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("domain"), *(pa.array(c) for c in found.T.copy())], names)

    kept = docs.select("doc_id", "domain", F.col("text").cast("binary").alias("text"))
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInArrow(measure, f"doc_id {types['doc_id']}, domain {types['domain']}, n_words long, word_chars long, "
                                    "n_symbols long, n_dup_lines long, n_repeat_words long")


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def doubtful() -> Column:
    """Signs of junk that good documents sometimes show too: many symbols, repeated lines, or
    words of an unusual mean length."""
    return (
        (10 * F.col("n_symbols") > F.col("n_words")) | (30 * F.col("n_dup_lines") > F.col("n_words"))
        | (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))
    )


def domain_rates(judged: DataFrame) -> DataFrame:
    """``(domain, n_docs, n_failed, failure_rate)`` of ``judged(domain, failed)``.

    The rate is shrunk towards the corpus: it is the posterior mean under a beta prior fitted
    to all domains by the method of moments, so a domain with few documents is judged mostly
    by what is usual.  Only the sums that fix the prior come to the driver."""
    counts = judged.groupBy("domain").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    n, failed, squares, domains = counts.agg(
        F.sum("n_docs"), F.sum("n_failed"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")), F.count("*"),
    ).first()
    mean = (failed or 0) / (n or 1)
    spread = mean * (1 - mean)
    # Variance between domains: what is left of the variance of their rates after sampling noise.
    between = ((squares or 0) - (n or 0) * mean**2 - (domains - 1) * spread) / max(n or 0, 1)
    strength = min(max(spread / between - 1, 1.0), 1000.0) if between > 0 and spread > 0 else 1000.0
    return counts.withColumn("failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge_quality(spark: SparkSession, docs: DataFrame, domain: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """One row per row of ``docs(doc_id, text, <domain>)``: its measures, ``base_failed``, the
    shrunk ``failure_rate`` of its domain, and ``kept``.

    A document that fails the base rules goes.  One that is only doubtful goes if its domain's
    failure rate is above ``max_failure_rate``: the host's record decides.  A document that
    breaks no rule stays, whatever its host.  A null domain counts as a domain of its own, a
    null text as an empty one, and repeated rows are judged alike.  A domain that holds much
    of the corpus is aggregated map-side, and its join partition can be split."""
    checkpoint_root(spark)
    measures = text_measures(docs.select("doc_id", F.col(domain).alias("domain"), "text")).select(
        "*", base_failed().alias("base_failed"), doubtful().alias("doubtful")).checkpoint()
    rates = domain_rates(measures.select("domain", (F.col("base_failed") | F.col("doubtful")).alias("failed")))
    m, r = measures.alias("m"), rates.alias("r")
    return m.join(r, F.col("m.domain").eqNullSafe(F.col("r.domain")), "left").select(
        "m.*", "r.failure_rate",
        (~F.col("base_failed") & ~(F.col("doubtful") & (F.col("failure_rate") > max_failure_rate))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document, its source standing for its host."""
    return judge_quality(spark, read_table(spark, data_dir, "documents"))
