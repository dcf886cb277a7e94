from ledgerline.functions.text import split_fields, words


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame(
        [("a b",), ("",), ("   ",), ("a  b ",), (" a",), ("kafka, a\tb",), (None,)], "s string"
    )
    got = [r.w for r in df.select(split_fields("s", " ").alias("w")).collect()]
    assert got == [["a", "b"], [""], [], ["a", "", "b"], ["", "a"], ["kafka,", "a\tb"], None]
    commas = spark.createDataFrame([(",",), ("a,",), (",a",), (",,b,,",)], "s string")
    got = [r.w for r in commas.select(split_fields("s", ",").alias("w")).collect()]
    assert got == [[], ["a"], ["", "a"], ["", "", "b"]]


def test_words_lower_final_sigma(spark):
    df = spark.createDataFrame([("ΟΔΟΣ ΣΑΣ İ",)], "s string")
    assert df.select(words("s").alias("w")).first().w == ["οδος", "σας", "i̇"]


def _java_split(s, d):
    """String.split with a literal one-character delimiter: trailing empty fields dropped."""
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_java_semantics_on_random_strings(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "B", " ", ",", "\t", "é"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = df.select("i", split_fields("s", " ").alias("sp"), split_fields("s", ",").alias("cm")).collect()
    for r in got:
        assert r.sp == _java_split(texts[r.i], " ")
        assert r.cm == _java_split(texts[r.i], ",")
