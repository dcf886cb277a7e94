"""Near-duplicate documents by SimHash, found through a byte-position index.

A text's fingerprint has 64 bits; similar texts differ in few of them.  Three
differing bits touch at most three of the eight bytes, so two linked
fingerprints agree in at least five byte positions.  Any five of eight
positions contain one of fourteen fixed sets of four (``POSITION_SETS``), so
an index with one list per set and value of its bytes brings every linked pair
together at least once, and unlike ones almost never.  Within a list the
shared bytes of each pair are tallied, pairs with fewer than five dropped, and
the differing bits of the others counted.

Equal fingerprints count once, so lists hold no copies; and each list yields
the links that connect its members, not every pair of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from ledgerline.llm.storage import saved, unused
from ledgerline.operators.graph import components
from ledgerline.session import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Every three of the eight positions lie outside exactly one of these sets of four.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
SHARED_BYTES = 8 - MAX_BITS

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of the text's word shingles, repeats included; 0 without words.

    Words are parted by ASCII white space, and A to Z count as a to z.  A text
    of fewer than ``words`` words is one shingle.
    """
    parts = (text or "").encode().translate(_LOWER).split()
    if not parts:
        return 0
    shingles = list(map(b" ".join, zip(*(parts[i:] for i in range(words))))) or [b" ".join(parts)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):  # a column of 255 bits still fits a byte
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a column ``out``: each text's fingerprint, as a signed 64-bit number.

    An input column named ``out`` is replaced.
    """
    docs = docs.drop(out)
    at, names = docs.columns.index(text), [*docs.columns, out]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, words) for t in batch.column(at).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints.view(np.int64))], names)

    return docs.mapInArrow(hashed, StructType([*docs.schema, StructField(out, LongType())]))


def _connections(keys: np.ndarray, prints: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect the members of each list; rows are sorted by list."""
    leader: dict[int, int] = {}

    def lead(i: int) -> int:
        while (up := leader.get(i, i)) != i:
            leader[i] = leader.get(up, up)
            i = up
        return i

    a, b = [], []
    here = np.arange(len(keys) - 1)
    for apart in range(1, len(keys)):
        here = here[here < len(keys) - apart]
        here = here[keys[here] == keys[here + apart]]
        if not len(here):
            break
        differ = prints[here] ^ prints[here + apart]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        linked = here[(shared >= SHARED_BYTES) & (np.bitwise_count(differ) <= MAX_BITS)]
        for i in linked.tolist():
            one, other = lead(i), lead(i + apart)
            if one != other:
                leader[other] = one
                a.append(i)
                b.append(i + apart)
    return a, b


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b): linked fingerprints of each list, from (key, fingerprint) sorted by key."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def linked(upto: int) -> pa.RecordBatch:
        a, b = _connections(keys[:upto], prints[:upto])
        return pa.RecordBatch.from_arrays([pa.array(prints[a].view(np.int64)), pa.array(prints[b].view(np.int64))], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            done = int(np.searchsorted(keys, keys[-1]))  # the last list may go on
            if done:
                yield linked(done)
                keys, prints = keys[done:], prints[done:]
    yield linked(len(keys))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(a, b) pairs that connect all fingerprints of ``prints`` (distinct, column ``fingerprint``) within ``MAX_BITS`` bits."""

    def key(number: int, positions: tuple[int, ...]) -> Column:
        """The list of these positions that a fingerprint belongs to."""
        whole = F.lit(number).cast("long")
        for position in positions:
            whole = whole * 256 + F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255)
        return whole

    keys = F.explode(F.array(*(key(i, positions) for i, positions in enumerate(POSITION_SETS))))
    lists = prints.select(keys.alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")
    return lists.mapInArrow(_links, "a long, b long")


def near_duplicate_groups(marked: DataFrame) -> DataFrame:
    """(fingerprint, group, first_id) for each fingerprint of ``marked`` (doc_id, fingerprint).

    ``group`` names the fingerprints connected by links, and ``first_id`` is
    the smallest doc_id among them, null if they have none.
    """
    prints = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = components(fingerprint_links(prints.select("fingerprint"))).select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))
    grouped = prints.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    firsts = grouped.groupBy("group").agg(F.min("first_id").alias("first_id"))
    return grouped.drop("first_id").join(firsts, "group").select("fingerprint", "group", "first_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group of ``docs`` (doc_id, text and others): the one with the smallest doc_id.

    Documents without near duplicates stay.  Of repeated rows one stays.
    Texts without words are near duplicates of one another.
    """
    fingerprint, row = unused("fingerprint", docs), unused("row", docs)
    marked = saved(with_fingerprints(docs, out=fingerprint).withColumn(row, F.monotonically_increasing_id()), "near-duplicates")
    slim = marked.select("doc_id", F.col(fingerprint).alias("fingerprint"), F.col(row).alias("row"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    firsts = slim.join(near_duplicate_groups(slim).drop("first_id"), "fingerprint").groupBy("group").agg(F.min_by("row", place).alias(row))
    return marked.join(firsts.select(row), row, "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id reachable from it over near-duplicate links."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    marked = saved(with_fingerprints(docs).drop("text"), "near-duplicates")
    groups = near_duplicate_groups(marked)
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id")
    )
