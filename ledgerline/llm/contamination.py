"""Passages of benchmark items found in training documents through a positional index.

The documents are dealt into shards of about ``SHARD_WORDS`` words.  The index
stores, for each shard and term, the places where the term stands.  A window
of consecutive benchmark words is looked up from its rarest term: that term's
places, less its offset in the window, are where the window could start, and
the lists of the other terms, adjusted in the same way, are intersected with
them from the rarest to the most frequent.  Most windows contain a term that
no document has and are never looked up.

Only terms of the benchmark are indexed: a bitmap of fixed size
(``BITMAP_BITS``) lets through few others, whatever the benchmark's size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from xxhash import xxh64_intdigest

from ledgerline.llm.storage import saved
from ledgerline.session import table_path

WINDOW_WORDS = 10
SHARD_WORDS = 1_000_000
BITMAP_BITS = 1 << 22
#: Words outside the benchmark that a task remembers as such.
REMEMBERED_WORDS = 300_000

#: A to Z become a to z; ASCII characters other than letters and digits part words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The text's words in lower case: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS, whole_short: bool = True) -> DataFrame:
    """(window, words, items): each distinct run of ``window_words`` words, and the item_ids that hold it.

    An item of fewer words is one window if ``whole_short``, else none; an
    item without words has none.
    """

    def windows_of(words: list[bytes]) -> list[list[bytes]]:
        if whole_short and 0 < len(words) < window_words:
            return [words]
        return [words[i : i + window_words] for i in range(len(words) - window_words + 1)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, w) for item, text in zip(*(c.to_pylist() for c in batch.columns)) for w in windows_of(words_of(text))]
            items, words = ([pair[i] for pair in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(words, pa.list_(pa.binary()))], ["item_id", "words"])

    found = items.select(F.col("item_id").cast("string"), "text").mapInArrow(windows, "item_id string, words array<binary>")
    distinct = found.groupBy("words").agg(F.collect_set("item_id").alias("items"))
    return saved(distinct.withColumn("window", F.monotonically_increasing_id()), "benchmark-windows")


class TermNumbers(dict):
    """Number of each term that the bitmap lets through, -1 for other words."""

    def __init__(self, bitmap: np.ndarray):
        self._bitmap = bitmap
        self.terms: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = -1
        if self._bitmap[xxh64_intdigest(word, 42) & (BITMAP_BITS - 1)]:
            number = len(self.terms)
            self.terms.append(word)
        if number >= 0 or len(self) < REMEMBERED_WORDS:
            self[word] = number
        return number


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Index rows of ``docs`` (doc_id, text) over ``terms`` (column ``term``), and a row for each document.

    A row with a ``term`` lists its ``places`` in the shard.  A row without
    one is a document: its ``doc_id``, the place of its first word, and its
    number of words.
    """
    slots = terms.select(F.xxhash64("term").bitwiseAND(BITMAP_BITS - 1).cast("int").alias("slot")).distinct().toPandas()["slot"]
    bitmap = np.zeros(BITMAP_BITS, bool)
    bitmap[slots.to_numpy(np.int64)] = True
    packed = np.packbits(bitmap).tobytes()
    schema = StructType.fromDDL("shard long, term binary, places array<int>, first int, n_words long")
    schema = StructType([*schema, StructField("doc_id", docs.schema["doc_id"].dataType)])

    def shard_rows(shard: int, numbers: TermNumbers, ids: list, found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        n_words = np.array([len(f) for f in found])
        here = np.concatenate(found)
        places = np.argsort(here, kind="stable")
        places = places[np.searchsorted(here[places], 0) :]
        used, starts = np.unique(here[places], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(places)), pa.int32()), pa.array(places, pa.int32()))
        target = to_arrow_schema(schema)
        for rows in (
            {"term": pa.array([numbers.terms[i] for i in used.tolist()], pa.binary()), "places": lists},
            {"first": pa.array(np.cumsum(n_words) - n_words, pa.int32()), "n_words": pa.array(n_words), "doc_id": pa.array(ids, target.field("doc_id").type)},
        ):
            n = len(next(iter(rows.values())))
            rows["shard"] = pa.array(np.full(n, shard))
            yield pa.RecordBatch.from_arrays([rows.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in target], schema=target)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = TermNumbers(np.unpackbits(np.frombuffer(packed, np.uint8)))
        shard, held, ids, found = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                ids.append(doc_id)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= SHARD_WORDS:
                    yield from shard_rows(shard, numbers, ids, found)
                    shard, held, ids, found = shard + 1, 0, [], []
        if ids:
            yield from shard_rows(shard, numbers, ids, found)

    return saved(docs.select("doc_id", "text").mapInArrow(index, schema), "positional-index")


def starts_of(window: list[tuple[int, bytes]], lists: dict[bytes, np.ndarray], slop: int = 0) -> np.ndarray:
    """Where a window starts in a shard: its terms (place in the window, term), rarest first, looked up in ``lists``.

    With ``slop``, the terms after the first may stand that many words off their place.
    """
    starts = np.empty(0, np.int64)
    for number, (place, term) in enumerate(window):
        listed = lists.get(term)
        if listed is None:
            return starts[:0]
        if number == 0:
            starts = listed - place
            continue
        at = np.searchsorted(listed, starts + (place - slop))
        near = listed[np.minimum(at, len(listed) - 1)] - (starts + place)
        starts = starts[(near >= -slop) & (near <= slop)]
        if not len(starts):
            break
    return starts


def benchmark_matches(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 2, whole_short: bool = True) -> DataFrame:
    """What each row of ``docs`` (doc_id, text) shares with the benchmark ``items`` (item_id, text).

    Rows (doc_id, n_words, n_hit, items, near_items): the document's words;
    those inside an exact occurrence of a window; the item_ids, sorted as
    strings, whose windows occur exactly; and those with a proximity match,
    all words of a window within ``slop`` words of their place.  Null and
    empty texts have no words.  Items without id count as hits but are not
    listed.
    """
    windows = benchmark_windows(items, window_words, whole_short)
    terms = windows.select("window", F.posexplode("words").alias("place", "term"))
    index = positional_index(docs, terms)
    counts = index.where("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("n"))
    ranked = terms.join(counts, "term", "left").groupBy("window").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))).alias("terms")
    )
    # The rarest term decides in which shards a window is looked up; one without places, in none.
    rarest = ranked.join(windows.select("window", "items"), "window").withColumn("term", F.col("terms")[0]["term"])
    lookups = index.where("term is not null").select("shard", "term").join(rarest, "term").select(F.col("shard").alias("looked_up"), "terms", "items")
    schema = StructType([index.schema["doc_id"], *StructType.fromDDL("n_words long, n_hit long, items array<string>, near_items array<string>")])

    def search(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        listed = shard.filter(pc.is_valid(shard["term"]))
        lists = {term: places.values.to_numpy().astype(np.int64) for term, places in zip(listed["term"].to_pylist(), listed["places"])}
        documents = shard.filter(pc.is_null(shard["term"])).sort_by("first")
        n_words = documents["n_words"].to_numpy()
        first = np.append(0, np.cumsum(n_words))
        covered = np.zeros(first[-1] + 1, np.int64)
        exact, near = defaultdict(set), defaultdict(set)
        for terms, items in zip(wanted["terms"].to_pylist(), wanted["items"].to_pylist()):
            window = [(t["place"], t["term"]) for t in terms]
            for found, allowed in ((near, slop), (exact, 0)):
                starts = starts_of(window, lists, allowed)
                starts = starts[(starts >= 0) & (starts + len(window) <= first[-1])]
                document = np.searchsorted(first, starts, "right") - 1
                inside = starts + len(window) <= first[document + 1]
                for d in np.unique(document[inside]).tolist():
                    found[d].update(items)
                if not inside.any():
                    break
            else:
                np.add.at(covered, starts[inside], 1)
                np.add.at(covered, starts[inside] + len(window), -1)
        hit = np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))
        every = range(len(n_words))
        return pa.Table.from_arrays(
            [
                documents["doc_id"],
                documents["n_words"],
                pa.array(hit[first[1:]] - hit[first[:-1]]),
                pa.array([sorted(exact[d]) for d in every], pa.list_(pa.string())),
                pa.array([sorted(near[d]) for d in every], pa.list_(pa.string())),
            ],
            names=schema.names,
        )

    return index.groupBy("shard").cogroup(lookups.groupBy("looked_up")).applyInArrow(search, schema)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) without those that hold ``WINDOW_WORDS`` consecutive words of an item.

    Items of fewer words are left out: so short a phrase also occurs by chance.
    Each row is judged by its own text, whatever its ``doc_id``.  Null and empty
    texts stay.
    """
    digest = F.md5(F.coalesce(docs["text"], F.lit("")))
    texts = docs.select(digest.alias("doc_id"), "text")
    found = benchmark_matches(texts, items, slop=0, whole_short=False).where("n_hit > 0").select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(found, digest == found["leak"], "left_anti")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, number of items, and a digest of their ids."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return benchmark_matches(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
