"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A change is a text with a signed count: +1 for one that was inserted, -1 for one
that was deleted; a revised text is both, its old form deleted and its new one
inserted.  ``TokenTotals.commit_snapshot`` finds them between two states of a
corpus.  A batch of changes is summed up into one row for each source, language
and tokenizer version, and committed under the batch's number.  The totals are
the sums over all committed batches.  Committing a batch again has no effect,
so a failed run can simply be repeated, and batches may come in any order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.storage import saved
from ledgerline.llm.tokens import WordwiseEncoder, vocabulary_file
from ledgerline.session import run_folder, table_path
from ledgerline.sinks.batch_log import BatchLog

KEYS = ["source", "lang", "version"]


#: Most bits in the filter that finds texts which may have changed, as a power of two; 2^29 are 64 MB.
MAX_FILTER_BITS = 29


def _counted(rows: DataFrame, vocabulary: str | None) -> DataFrame:
    """``rows`` with the number of tokens, ``tokens``, in place of ``text``."""
    others = rows.drop("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(vocabulary or vocabulary_file())
        for batch in batches:
            tokens = pa.array([len(encoder.encode(text)) // 4 for text in batch.column(batch.num_columns - 1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens], [*batch.schema.names[:-1], "tokens"])

    return rows.select(*others.columns, "text").mapInArrow(count, StructType([*others.schema, StructField("tokens", LongType())]))


def _summed(counted: DataFrame, vocabulary: str | None) -> DataFrame:
    """(source, lang, version, documents, tokens) sums of (source, lang, sign, tokens)."""
    version = os.path.basename(vocabulary or vocabulary_file())
    return counted.withColumn("version", F.lit(version)).groupBy(*KEYS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )


def token_changes(changes: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(source, lang, version, documents, tokens) sums of ``changes`` (source, lang, text, sign).

    ``version`` is the name of the vocabulary file.  Null texts have no tokens
    but count as documents.  Null sources and languages are groups of their own.
    """
    return _summed(_counted(changes.select("source", "lang", F.col("sign").cast("int").alias("sign"), "text"), vocabulary), vocabulary)


def _perhaps_in(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The ``rows`` whose (digest, sign) is in ``changed``, and at most about one in twenty of the others.

    What changed is sent to all tasks as a bitmap of at least eight bits for
    each digest, of which two are set, so the rows stay where they are.  From
    2^(``MAX_FILTER_BITS`` - 3) digests on, the bitmap grows no further and
    more of the other rows are kept.  Rows of a sign without changes are not read.
    """
    numbers = {r.sign: r["count"] for r in changed.groupBy("sign").count().collect()}
    bits = min(MAX_FILTER_BITS, max(15, (8 * sum(numbers.values())).bit_length()))
    place = F.pmod(F.xxhash64("digest", "sign"), F.lit(1 << bits)) + 1
    # the second bit lies in the same part of the bitmap, so one join finds both
    positions = [F.bitmap_bit_position(place), F.pmod(F.xxhash64("sign", "digest"), F.lit(1 << min(bits, 15)))]
    filled = changed.select(F.bitmap_bucket_number(place).alias("bucket"), F.explode(F.array(*positions)).alias("position")).groupBy("bucket").agg(
        F.bitmap_construct_agg("position").alias("bits")
    )
    found = rows.where(F.col("sign").isin(*numbers)).withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(filled), "bucket")
    for bit in positions:
        byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = found.where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(*rows.columns)


def snapshot_token_changes(old: DataFrame, new: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The changes (source, lang, sign, tokens) from one snapshot to another, each with source, lang and text.

    Texts are compared by digest within their source and language, as often as
    they occur.  Only texts that came, went or moved are counted anew, each
    where it is read: no text is shuffled.  Those that came are looked for in
    the new snapshot and those that went in the old one, so a snapshot without
    any is read only once.  Null texts are the same as empty ones.
    """
    columns = ["source", "lang", F.coalesce("text", F.lit("")).alias("text")]
    both = old.select(*columns, F.lit(-1).alias("sign")).unionByName(new.select(*columns, F.lit(1).alias("sign")))
    both = both.withColumn("digest", F.unhex(F.sha2("text", 256)))
    changed = saved(both.groupBy("source", "lang", "digest").agg(F.sum("sign").alias("sign")).where("sign != 0"), "token-changes")
    texts = _perhaps_in(both.select("digest", "sign", "text"), changed.select("digest", F.signum("sign").cast("int").alias("sign")))
    tokens = _counted(texts.select("digest", "text"), vocabulary).groupBy("digest").agg(F.max("tokens").alias("tokens"))
    return changed.join(tokens, "digest").select("source", "lang", "sign", "tokens")


class TokenTotals:
    """Running totals under ``path``, a folder that all executors share."""

    def __init__(self, path: str):
        self._log = BatchLog(path, "source string, lang string, version string, documents bigint, tokens bigint")

    def commit(self, batch: int, changes: DataFrame, vocabulary: str | None = None) -> None:
        """Add a numbered batch of changes (see ``token_changes``), unless it is committed already."""
        self._log.write(token_changes(changes, vocabulary), batch)

    def commit_snapshot(self, batch: int, old: DataFrame, new: DataFrame, vocabulary: str | None = None) -> None:
        """Add what changed between two snapshots as a numbered batch, unless it is committed already."""
        if not self._log.committed(new.sparkSession, batch):
            self._log.write(_summed(snapshot_token_changes(old, new, vocabulary), vocabulary), batch)

    def totals(self, spark: SparkSession) -> DataFrame:
        """(source, lang, version, documents, tokens); groups without any document left are dropped."""
        sums = self._log.rows(spark).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")

    def by_source(self, spark: SparkSession, batch: int) -> DataFrame:
        """(source, documents, tokens, documents_change, tokens_change): totals, and what one batch changed in them.

        A source that lost all its documents stays, with zeros.
        """
        counts = ("documents", "tokens")
        return self._log.rows(spark).groupBy("source").agg(
            *(F.sum(c).alias(c) for c in counts), *(F.sum(F.when(F.col("batch") == batch, F.col(c)).otherwise(0)).alias(f"{c}_change") for c in counts)
        )


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents, as the first batch of a new rollup."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    rollup = TokenTotals(run_folder(spark, "token-totals"))
    rollup.commit(0, documents.select("source", "lang", "text", F.lit(1).alias("sign")))
    return rollup.totals(spark)
