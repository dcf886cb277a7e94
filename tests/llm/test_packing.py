"""Packed pieces are put together again and compared with the tokenizer's own output."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import packing as P
from ledgerline.llm.tokens import WordwiseEncoder, vocabulary_file

# Invented texts.
ODD = [
    "", None, " ", "  two  spaces ", "a\n b\t c\n\n  d", "x  y  z", "it's we'll  'tis", "naïve \U0001f600 日本 語　x",
    "<|endoftext|> as text<|endoftext|>", "one\x1c two \x1cthree", "word " * 3000, "a" * 9000, " lead", "trail ",
]


def tokenizer():
    t = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def test_wordwise_ids_are_the_ids_of_the_whole_text():
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(" \n\tab'c1.é \x1c ") for _ in range(rng.randrange(60))) for _ in range(500)]
    whole = tokenizer()
    encoder = WordwiseEncoder(vocabulary_file())
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_special_tokens_can_have_their_ids():
    whole = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    encoder = WordwiseEncoder(vocabulary_file(), P.END_OF_TEXT)
    for text in ODD + ["<|endoftext|>", "a <|endoftext|> b", " <|endoftext|><|endoftext|>\n"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_texts_without_spaces_are_not_remembered():
    encoder = WordwiseEncoder(vocabulary_file())
    for i in range(300):
        encoder.encode(f"x {'語' * 50}{i} word{i}")
    assert max(map(len, encoder._words)) <= 32 and len(encoder._words) == 300


def test_sum_of_squares_fills_sequences_without_overlap():
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 1024, 5000))[::-1]
    sequence, offset = P.sum_of_squares(lengths, 1024)
    held = defaultdict(list)
    for s, o, n in zip(sequence, offset, lengths):
        held[s].append((o, n))
    for places in held.values():
        end = 0
        for o, n in sorted(places):
            assert o == end
            end = o + n
        assert end <= 1024
    assert len(held) <= math.ceil(lengths.sum() / 1024) * 1.005


def test_a_piece_goes_where_the_sum_of_squares_is_smallest():
    rng = np.random.default_rng(2)
    capacity, lengths = 12, rng.integers(1, 13, 300)
    sequence, _ = P.sum_of_squares(lengths, capacity)
    gaps = {}
    for size, number in zip(lengths.tolist(), sequence.tolist()):

        def cost(n):
            after = {**gaps, n: gaps.get(n, capacity) - size}
            counts = np.bincount(list(after.values()), minlength=capacity + 1)
            return int((counts[1:capacity] ** 2).sum())

        choices = [n for n, g in gaps.items() if g >= size] or [len(gaps)]
        assert cost(number) == min(map(cost, choices))
        gaps[number] = gaps.get(number, capacity) - size


def test_documents_come_back_from_their_sequences(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (3, ODD[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    pieces = P.pack_documents(docs, max_tokens=64).collect()
    whole, by_doc, by_sequence = tokenizer(), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, _ in rows:
        if doc_id == 3:
            continue
        own = sorted(by_doc[doc_id], key=lambda p: p.piece)
        assert [p.length for p in own[1:]] == [64] * (len(own) - 1)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
    assert len(by_doc[3]) == 2 * len({p.piece for p in by_doc[3]})
    for places in by_sequence.values():
        places.sort(key=lambda p: p.offset)
        assert [p.offset for p in places] == [sum(q.length for q in places[:i]) for i in range(len(places))]
        assert sum(p.length for p in places) <= 64


def test_job_checksums(spark, tmp_path):
    spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in P.packed_sequences(spark, str(tmp_path)).collect()}
    ids = tokenizer().encode("some words", add_special_tokens=False).ids + [2]
    assert got[1].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert got[2].length == 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert P.pack_documents(docs).count() == 0
