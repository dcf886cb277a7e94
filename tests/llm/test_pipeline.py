"""The corpus pipeline on a small made-up corpus: what each stage drops, changes and keeps."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.packing import SEQUENCE_TOKENS

# Invented texts; "grumf" stands for an insult, and the credential is nobody's.
KEY = "AKIA" + "Q7RT2MZ4PLX8WNVB"


def made_up_tables(spark, folder):
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in ("ra", "to", "mi", "ke", "su") for b in ("lan", "dor", "vek", "pim", "sha")]
    passage = " ".join(rng.choices(vocabulary, k=30))
    docs, labels = [], []
    for i in range(300):
        words = rng.choices(vocabulary, k=120)
        toxic = i % 6 == 0
        if toxic:
            for _ in range(5):
                words.insert(rng.randrange(len(words)), "grumf")
        docs.append((i, " ".join(words), "en", f"s{i % 9}", 0))
        labels.append((i, 1, int(toxic)))
    docs += [(300, docs[1][1], "en", "s1", 0), (301, docs[2][1] + " end", "en", "s1", 0)]
    docs += [(302, f"{docs[3][1]} {passage}", "en", "s1", 0), (303, f"{' '.join(rng.choices(vocabulary, k=90))} {KEY} ok", "en", "s1", 0)]
    docs += [(304, None, None, None, None), (305, " ".join(rng.choices(vocabulary, k=5000)), "en", "s2", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages(spark, tmp_path):
    folder = str(tmp_path)
    made_up_tables(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs.write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        ids.append({r.doc_id: r.text for r in docs.collect()})
    everything = set(range(306))
    assert everything - set(ids[0]) == set(range(0, 300, 6))
    assert set(ids[0]) - set(ids[1]) == {300, 301}
    assert set(ids[1]) - set(ids[2]) == {302}
    assert set(ids[2]) == set(ids[3])
    assert {i for i in ids[3] if ids[3][i] != ids[2][i]} == {303}
    assert ids[3][303] == ids[2][303].replace(KEY, "[secret]")
    packed = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {p.doc_id for p in packed} == set(ids[3])
    assert max(p.offset + p.length for p in packed) <= SEQUENCE_TOKENS


def test_run_returns_packed_pieces(spark, tmp_path):
    made_up_tables(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(corpus_pipeline.run(spark, str(tmp_path)).columns)


def test_stages_keep_columns_of_any_name_and_judge_each_row(spark, tmp_path):
    folder = str(tmp_path)
    made_up_tables(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars")
    names = ["_row", "row", "_Fingerprint", "fingerprint", "toxicity", "_toxicity", "group", "_group", "leak", "secrets", "candidates"]
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.substring("text", 1, 20)))
    # a leaking document shares its id with a clean one, another has none
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") == 302, 4).when(F.col("doc_id") != 5, F.col("doc_id")))
    columns = docs.columns
    docs.write.parquet(f"{folder}/0")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, spark.read.parquet(f"{folder}/{i}"), folder)
        assert kept.columns == columns
        kept.write.parquet(f"{folder}/{i + 1}")
    rows = spark.read.parquet(f"{folder}/4").collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == [i for i in range(306) if i % 6 and i not in (5, 300, 301, 302)]
    for r in rows:
        if r.text is not None and r.doc_id != 303:
            assert all(r[name] == name + r.text[:20] for name in names)


def test_no_documents(spark, tmp_path):
    made_up_tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, str(tmp_path)).count() == 0
