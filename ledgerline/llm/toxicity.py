"""Toxic documents found by a linear model over character n-grams.

The features of a text are the character n-grams that occur in it, however
often.  Each is scaled by its naive Bayes log-count ratio (how much more
often toxic texts hold it than others), and a logistic regression is trained
on the scaled features (Wang and Manning, "Baselines and Bigrams", 2012).
N-grams are hashed, so the model has a fixed size whatever the vocabulary.

Scoring reads every character of every text, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.llm.storage import saved
from ledgerline.session import table_path

#: Labelled documents that a model is fitted on at most; more are thinned out evenly.
MAX_LABELLED = 20_000
#: N-grams the model keeps: those whose share differs most between toxic and other texts.
FEATURES = 4096
#: Lengths of the n-grams in characters, and the bits of their hashes.
ORDERS = (3, 4, 5)
HASH_BITS = 22


def ngram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of the lower-cased text with a space at both ends, an array for each length."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    rolled = points
    for n in range(2, ORDERS[-1] + 1):
        if len(points) < n:
            return
        rolled = rolled[:-1] * np.uint32(0x01000193) + points[n - 1 :]
        if n in ORDERS:
            yield (rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)


@dataclass
class Model:
    """A fitted model: hashes of the kept n-grams, the weight of each, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float


def _present(texts: list[str | None], hashes: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, which of ``hashes`` occur in it."""
    place = np.full(1 << HASH_BITS, len(hashes), np.int16)
    place[hashes] = np.arange(len(hashes))
    for text in texts:
        found = np.zeros(len(hashes) + 1, bool)
        for grams in ngram_hashes(text):
            found[place[grams]] = True
        yield found[:-1]


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, toxic, other): documents of each class that hold an n-gram, within one task."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            grams = list(ngram_hashes(text))
            if grams:
                counts[toxic][np.unique(np.concatenate(grams))] += 1
    used = np.flatnonzero(counts.sum(0))
    for at in range(0, len(used), 100_000):
        part = used[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[1][part], pa.int64()), pa.array(counts[0][part], pa.int64())], ["hash", "toxic", "other"])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all ids, chosen by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of up to ``MAX_LABELLED`` labelled documents that are not held out.

    A document labelled more than once is toxic if any label says so; of rows
    that share a ``doc_id``, one is taken.  Texts without a label are dropped
    where they are read.
    """
    learnt = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = learnt.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return saved(rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")).select("text", "toxic"), "toxicity-labelled")


def fit(labelled: DataFrame) -> Model:
    """Fit a model on ``labelled`` (text, toxic 0 or 1), which is read twice."""
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return Model(np.empty(0, np.int64), np.empty(0), float(np.log((toxic + 0.5) / (other + 0.5))))
    pooled = (F.col("toxic") + F.col("other") + 1) / (toxic + other + 2)
    apart = F.abs(F.col("toxic") / toxic - F.col("other") / other) / F.sqrt(pooled * (1 - pooled))
    kept = (
        labelled.mapInArrow(_documents_with, "hash long, toxic long, other long")
        .groupBy("hash")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") + F.col("other") > 1)
        .orderBy(apart.desc(), "hash")
        .limit(FEATURES)
        .toPandas()
    )
    hashes = kept["hash"].to_numpy()
    ratio = np.log((kept["toxic"].to_numpy() + 1) / (toxic + 2)) - np.log((kept["other"].to_numpy() + 1) / (other + 2))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(found).tobytes() for found in _present(batch.column("text").to_pylist(), hashes)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("toxic")], ["features", "toxic"])

    # At most MAX_LABELLED rows of FEATURES bits.
    rows = labelled.mapInArrow(sets, "features binary, toxic int").toArrow()
    bits = np.frombuffer(b"".join(rows["features"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    weights, intercept = logistic_regression(bits, ratio, rows["toxic"].to_numpy())
    return Model(hashes, weights * ratio, intercept)


def logistic_regression(bits: np.ndarray, scale: np.ndarray, labels: np.ndarray, steps: int = 300, l2: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression over scaled binary features, by Adam.

    ``bits`` holds the features of each row, eight to a byte.
    """
    row, column = [], []
    for at in range(0, len(bits), 1000):
        r, c = np.nonzero(np.unpackbits(bits[at : at + 1000], axis=1, count=len(scale)))
        row.append((r + at).astype(np.int32))
        column.append(c.astype(np.int16))
    row, column = np.concatenate(row), np.concatenate(column)
    parameters, mean, square = np.zeros((3, len(scale) + 1))
    parameters[-1] = np.log(labels.sum() / (len(labels) - labels.sum()))
    for step in range(1, steps + 1):
        used = np.append(parameters[:-1] * scale, 0)
        margin = np.bincount(row, used[column], len(labels)) + parameters[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        gradient = np.append(np.bincount(column, error[row], len(scale)) * scale, error.sum()) / len(labels)
        gradient[:-1] += l2 * parameters[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        parameters = parameters - 0.02 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return parameters[:-1], float(parameters[-1])


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``out``: how likely each text is toxic, from 0 to 1.

    Null texts score like empty ones.  Every other column and row stays; an
    input column named ``out`` is replaced.
    """
    docs = docs.drop(out)
    at, names = docs.columns.index(text), [*docs.columns, out]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [model.weights[found].sum() for found in _present(batch.column(at).to_pylist(), model.hashes)]
            likely = 1 / (1 + np.exp(-np.clip(np.array(margins, float) + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(likely)], names)

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(out, DoubleType())]))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document under a model learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = score(docs, fit(labelled_documents(docs, labels)), out="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
