"""Passages that occur more than once, removed from documents by super-k-mer partitioning.

A window is ``window_words`` consecutive words of a document.  Its minimiser
is the smallest hash among its runs of ``MINIMISER_WORDS`` words, so equal
windows have equal minimisers.  Consecutive windows that share one (a
super-k-mer) travel as one string to the minimiser's bucket, where sorting the
windows shows exactly which occur more than once.

Three things keep the strings few.  A minimiser that occurs once in the
corpus can have no repeated window, so its string stays at home.  Of texts
that are equal as a whole one takes part, and equal strings are counted before
they travel.  A bucket that many texts share is split by whole windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.storage import saved
from ledgerline.session import table_path

WINDOW_WORDS = 35
MINIMISER_WORDS = 8
#: Super-k-mers in a bucket from which it is split.
BUCKET_STRINGS = 5_000


def minimisers(words: list[bytes], window_words: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Super-k-mers of a text: minimiser, first window and number of windows of each.

    The windows of one share a single occurrence of the minimiser, so equal
    windows are never in the same super-k-mer.
    """
    if len(words) < window_words:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    runs = np.fromiter(map(xxh64_intdigest, words, repeat(1)), np.uint64, len(words))
    length = 1
    while length < MINIMISER_WORDS:  # hashes of twice as many words each time
        runs = (runs[:-length] * np.uint64(0x9E3779B97F4A7C15)) ^ (runs[length:] + np.uint64(length))
        runs ^= runs >> np.uint64(29)
        length *= 2
    smallest, reach, wanted = runs, 1, window_words - MINIMISER_WORDS + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    # The next super-k-mer starts where another run is smallest, or an equal one further on.
    left = runs[: len(smallest) - 1] == smallest[:-1]
    starts = np.flatnonzero(np.append(True, left | (smallest[1:] != smallest[:-1])))
    sizes = np.diff(np.append(starts, len(smallest)))
    return smallest[starts].view(np.int64), starts.astype(np.int32), sizes.astype(np.int32)


def _scan(docs: DataFrame, window_words: int) -> DataFrame:
    """For each document its content key, number of words, hash of all words, and super-k-mers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, kept, found = [], [], []
            for text in batch.column(2).to_pylist():
                words = text.encode().split()
                n_words.append(len(words))
                kept.append(hashlib.sha256(b" ".join(words)).hexdigest())
                found.append(minimisers(words, window_words))
            ends = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([f[i] for f in found]))) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n_words, pa.int64()), pa.array(kept), *lists], names)

    names = ["doc_id", "key", "n_words", "kept_sha256", "minimiser", "start", "size"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return saved(
        docs.mapInArrow(scan, f"doc_id {id_type}, key binary, n_words long, kept_sha256 string, minimiser array<long>, start array<int>, size array<int>"),
        "super-k-mers",
    )


def _strings(window_words: int):
    """Packed strings of the super-k-mers that may hold a repeated window."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, shared in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "shared"))):
                words = text.encode().split()
                for s in shared:
                    first, size, parts = s["start"], s["size"], s["parts"]
                    if parts == 1:
                        rows.append((key, first, s["minimiser"], 0, b" ".join(words[first : first + size + window_words - 1])))
                        continue
                    for at in range(first, first + size):
                        window = b" ".join(words[at : at + window_words])
                        rows.append((key, at, s["minimiser"], xxh64_intdigest(window, 2) % parts, window))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["key", "start", "minimiser", "part", "packed"],
            )

    return pack


def repeated_windows(strings: list[tuple[bytes, int]], window_words: int = WINDOW_WORDS) -> list[list[int]]:
    """For each string of a bucket (string, times it occurs), the words that repeated windows cover.

    A list holds the first word and the one after the last of each stretch.
    """
    windows = []
    for number, (packed, times) in enumerate(strings):
        words = packed.split()
        windows += ((b" ".join(words[i : i + window_words]), number, i, times) for i in range(len(words) - window_words + 1))
    windows.sort()
    found: list[list[int]] = [[] for _ in strings]
    for _, same in groupby(windows, itemgetter(0)):
        same = list(same)
        if len(same) > 1 or same[0][3] > 1:
            for _, number, at, _ in same:
                found[number].append(at)
    stretches = []
    for starts in found:
        stretch: list[int] = []
        for at in sorted(starts):
            if stretch and at <= stretch[-1]:
                stretch[-1] = at + window_words
            else:
                stretch += [at, at + window_words]
        stretches.append(stretch)
    return stretches


def _count(window_words: int):
    """Repeated stretches of each string; rows come sorted by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, bucket in groupby(rows, itemgetter(0, 1)):
            bucket = list(bucket)
            found = [(*row[:3], s) for row, s in zip(bucket, repeated_windows([row[2:] for row in bucket], window_words)) if s]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32())))],
                    ["minimiser", "part", "packed", "stretches"],
                )

    return count


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n_removed, kept text) of texts with repeated stretches."""
    for batch in batches:
        removed, kept = [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            words = text.encode().split()
            covered = np.zeros(len(words) + 1, np.int64)
            for f in found:
                stretches = np.array(f["stretches"]) + f["start"]
                np.add.at(covered, stretches[::2], 1)
                np.add.at(covered, stretches[1::2], -1)
            keep = np.cumsum(covered[:-1]) == 0
            removed.append(len(words) - int(keep.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(keep).tolist()]).decode())
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["key", "n_removed", "kept"])


def _content_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def without_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Texts of ``docs`` (doc_id, text) without the words that repeated windows cover.

    Two tables: each document's (doc_id, key, n_words, kept_sha256), the hash
    being that of all its words; and (key, n_removed, kept) of the texts that
    lose words, ``kept`` being the words left, joined by single spaces.  Words
    are parted by ASCII white space.  Windows are judged on the texts as given,
    within one document too.  Null texts have no words.
    """
    whole = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", _content_key(whole).alias("key"), whole.alias("text"))
    scanned = _scan(keyed, window_words)
    texts = scanned.where(F.col("n_words") >= window_words).groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_words", "minimiser", "start", "size"))
    )
    texts = saved(texts, "distinct-texts")
    each = texts.select("key", "doc_id", F.inline(F.arrays_zip("minimiser", "start", "size")))
    # Written out, so that both sides of the next join are dealt anew and Spark can split a frequent minimiser.
    shared = saved(each.groupBy("minimiser").count().where("count > 1"), "shared-minimisers")
    parts = F.ceil(F.col("count") / BUCKET_STRINGS).cast("int").alias("parts")
    candidates = each.join(shared, "minimiser").groupBy("key", "doc_id").agg(F.collect_list(F.struct("minimiser", "start", "size", parts)).alias("shared"))

    # One document for each distinct text takes part.
    same = keyed["key"].eqNullSafe(candidates["key"]) & keyed["doc_id"].eqNullSafe(candidates["doc_id"])
    taking_part = saved(keyed.join(candidates, same).select(keyed["key"], "text", "shared"), "shared-texts")
    strings = saved(taking_part.mapInArrow(_strings(window_words), "key binary, start int, minimiser long, part long, packed binary"), "shared-strings")
    bucket = ["minimiser", "part"]
    distinct = strings.groupBy(*bucket, "packed").agg(F.count("*").alias("times"))
    found = distinct.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(
        _count(window_words), "minimiser long, part long, packed binary, stretches array<int>"
    )
    places = strings.join(found, [*bucket, "packed"]).groupBy("key").agg(F.collect_list(F.struct("start", "stretches")).alias("found"))
    copied = texts.where("copies > 1").select("key", F.col("n_words").alias("n_removed"), F.lit("").alias("kept"))
    single = taking_part.join(copied, "key", "left_anti").dropDuplicates(["key"]).select("key", "text")
    cut = single.join(places, "key").mapInArrow(_cut, "key binary, n_removed long, kept string")
    return scanned.select("doc_id", "key", "n_words", "kept_sha256"), copied.unionByName(cut)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are removed as repeated, and a digest of the words kept."""
    documents, shorter = without_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    shorter = shorter.select("key", "n_removed", F.sha2("kept", 256).alias("shorter_sha256"))
    return documents.join(shorter, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"), F.coalesce("shorter_sha256", "kept_sha256").alias("kept_sha256")
    )
