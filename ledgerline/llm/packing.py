"""Documents packed into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and one shorter
piece, which comes first.  Full pieces are sequences of their own.  The
others are packed by the sum-of-squares rule (Csirik et al., "On the
sum-of-squares algorithm for bin packing", 2006): each goes where the sum of
squares of the numbers of open sequences per remaining gap becomes smallest,
so no gap piles up that later pieces cannot fill.  Long pieces go first, and
a new sequence is opened only for a piece that fits nowhere.

The rule needs the pieces one after another, so they are dealt evenly into
groups of about ``GROUP_PIECES``, each packed by one task.  A group leaves at
most a few sequences part-filled, a share that does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.storage import saved, unused
from ledgerline.llm.tokens import WordwiseEncoder, vocabulary_file
from ledgerline.session import table_path

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 20_000
END_OF_TEXT = {"<|endoftext|>": 50256}

#: Texts whose pieces are returned at a time; bounds a task's memory together with the longest text.
ENCODE_ROWS = 256


def token_pieces(
    docs: DataFrame,
    vocabulary: str | None = None,
    end_id: int = 2,
    max_tokens: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
    special_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """Every document's tokens, closed by ``end_id``, in pieces of at most ``max_tokens``.

    ``vocabulary`` is the path of a vocabulary file, by default one in the
    folder that ``TOKENIZER_DIR`` names on the executors.  ``special_tokens``
    gives strings such as ``<|endoftext|>`` within texts their own ids; by
    default they are ordinary text, so that no text can end a document.  Rows (doc_id,
    piece, start, length, ids): ``ids`` holds little-endian unsigned 32-bit
    numbers.  A null text is an empty one, and has ``end_id``
    alone.  Repeated rows give repeated pieces.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(vocabulary or vocabulary_file(), special_tokens)
        for whole in batches:
            for at in range(0, whole.num_rows, ENCODE_ROWS):
                batch = whole.slice(at, ENCODE_ROWS)
                rows, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    packed = encoder.encode(text) + end
                    total = len(packed) // 4
                    cuts = [0, *range(total % max_tokens or max_tokens, total + 1, max_tokens)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        ids.append(packed[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and place of each piece, in the order given; lengths are 1 to ``capacity``.

    A new sequence is opened only when no open one can hold the piece.  Of two
    equally good gaps the smaller is filled.
    """
    # counts[g] sequences have gap g; a filled one counts for nothing, which is worth half a step of the sum.
    counts = np.zeros(capacity + 1)
    counts[0] = -0.5
    # The same where a sequence is open, else minus infinity.
    opened = np.full(capacity + 1, -np.inf)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    used = 0
    for i, size in enumerate(lengths.tolist()):
        change = counts[: capacity - size + 1] - opened[size:]
        rest = int(np.argmin(change))
        if change[rest] == np.inf:
            rest = capacity - size
            number, used = used, used + 1
        else:
            number = waiting[rest + size].pop()
            counts[rest + size] -= 1
            opened[rest + size] = counts[rest + size] or -np.inf
        sequence[i], offset[i] = number, capacity - size - rest
        if rest:
            waiting[rest].append(number)
            counts[rest] += 1
            opened[rest] = counts[rest]
    return sequence, offset


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``max_tokens``) and each one's ``sequence_id`` and ``offset``.

    All other columns are carried along; inputs named as these two are
    replaced.  The pieces of a sequence fill it from 0 without gaps.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "packing")
    number, group_column = F.monotonically_increasing_id(), unused("group", pieces)
    full = pieces.where(F.col("length") >= max_tokens)
    short = pieces.where(F.col("length") < max_tokens)
    groups = max(1, round(short.count() / GROUP_PIECES))

    def place(group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group, [("length", "descending")]))
        sequence, offset = sum_of_squares(group["length"].to_numpy(), max_tokens)
        sequence += group[group_column][0].as_py() << 32
        return group.drop_columns(group_column).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    packed = short.withColumn(group_column, F.pmod(number, F.lit(groups))).groupBy(group_column).applyInArrow(place, schema)
    # Sequences of one full piece are numbered downwards from -1.
    return packed.unionByName(full.withColumns({"sequence_id": -1 - number, "offset": F.lit(0).cast("long")}))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packed token pieces of ``docs`` (doc_id, text), ids included: see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(docs, vocabulary, end_id, max_tokens), max_tokens)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its ids.

    Ids are those that the vocabulary's own tokenizer gives, its end-of-text string within a text included.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = token_pieces(docs, special_tokens=END_OF_TEXT)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
