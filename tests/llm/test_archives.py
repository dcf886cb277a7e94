import random
from hashlib import sha256

from ledgerline.llm import archives as A

SCHEMA = "page_id bigint, url string, html string, payload string"


def expected(rows):
    """Each page's size, digest, record type and original, found by comparing payloads."""
    payloads = [(i, (html or "").encode()) for i, _, html, _ in rows]
    for i, payload in payloads:
        original = min((j for j, other in payloads if other == payload and j is not None), default=None)
        refers = original if len(payload) >= 100 and original != i else None
        yield i, len(payload), sha256(payload).hexdigest(), "response" if refers is None else "revisit", refers


def test_archives_hold_each_payload_once(spark, scratch):
    rng = random.Random(3)
    odd = ["", None, "short", "é" * 50, "é" * 49 + "a", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nContent-Length: 3" * 3, "<p>\r\n\r\n" * 40000, "\n" * 200]
    rows = [(i, rng.choice([None, f"http://example.org/{i} a\r\nb"]), rng.choice([*odd, f"page {i}"]), "mine") for i in range(300)]
    rows += [(None, None, odd[5], "mine"), (None, None, "x" * 120, "mine"), (None, None, "x" * 120, "mine"), rows[7], rows[7]]
    rng.shuffle(rows)
    A.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch)
    records = A.read_archives(spark, scratch)
    key = str
    assert sorted(map(tuple, A.resolved(records).collect()), key=key) == sorted(expected(rows), key=key)

    # the payloads themselves come back, also when files are cut anywhere
    whole = sorted(map(tuple, records.collect()), key=key)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10007")
    try:
        cut = A.read_archives(spark, scratch)
        assert cut.rdd.getNumPartitions() > 100
        assert sorted(map(tuple, cut.collect()), key=key) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    stored = {r[3]: r[4] for r in whole if r[2] == "response"}
    assert sorted((str(r[0]), stored[r[3]]) for r in whole) == sorted((str(i), html or "") for i, _, html, _ in rows)


def test_archives_are_plain_warc_files(spark, scratch):
    rows = [(1, "http://example.org/1", "a" * 100, ""), (2, "http://example.org/2", "a" * 100, "")]
    A.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), scratch)
    text = "".join(r.value for r in spark.read.text(f"{scratch}/pages", wholetext=True).collect()).encode()
    seen = []
    while text:
        head, rest = text.split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        seen.append(fields)
        text = rest[size + 4 :]
    first, second = sorted(seen, key=lambda f: f[b"Page-ID"])
    assert (first[b"WARC-Type"], second[b"WARC-Type"]) == (b"response", b"revisit")
    assert second[b"WARC-Refers-To"] == first[b"WARC-Record-ID"]


def test_no_pages(spark, scratch):
    A.write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert A.resolved(A.read_archives(spark, scratch)).collect() == []
