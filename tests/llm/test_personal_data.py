"""Personal data is compared with the same patterns run by Python on made-up texts."""

import hashlib
import re

from ledgerline.llm import personal_data as P

# Invented texts; the numbers belong to nobody.
TEXTS = [
    "mail a.b+c@ex-ample.co.uk, or x@y.z_d@e.f and foo@bar; no@dots",
    "ip 10.0.0.1 then 1.2.3.4.5.6.7.8 and 256.1.1.1 also 007.08.9.0255 1.2.3x4.5.6.7",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111111111111111111111",
    "call +1 (555) 010-9999. fax +44 20 7946 0958 1234567 +12 +1-2-3-4-5-6-7-8",
    "emoji \U0001f600 and ü before +49 30 1234567 and z@q.org",
    "iban GB82 WEST 1234 5698 7654 32 bank, GB82 WEST 1234 5698 7654 33; ssn 123-45-6789, 000-12-3456",
    "",
    None,
    "a" * 30000 + " " + "1" * 30000 + " " + "1 " * 5000 + "." * 500 + "@" * 50,
]


def luhn(value):
    total = 0
    for i, c in enumerate(reversed(re.sub("[^0-9]", "", value))):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def n_digits(value):
    return len(re.sub("[^0-9]", "", value))


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= n_digits(v) <= 19 and luhn(v)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= n_digits(v) <= 15),
]


def expected(text):
    return [
        (kind, m.start(), m.end())
        for kind, pattern, check in PLAIN
        for m in re.finditer(pattern, text or "")
        if check(m.group())
    ]


def test_fixed_kinds_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, personal_data string")
    short = [i for i, t in enumerate(TEXTS) if len(t or "") < 1000]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in P.find_personal_data(docs).collect()}
    assert sorted(got) == list(range(len(TEXTS)))
    for i in short:
        assert [s for s in got[i] if s[0] in dict.fromkeys(k for k, _, _ in PLAIN)] == expected(TEXTS[i]), TEXTS[i]
    assert any(got[i] for i in short)
    assert got[6] == got[7] == []


def test_checksums_and_context_decide_the_other_kinds(spark):
    docs = spark.createDataFrame([(TEXTS[5],), ("order 123-45-6789",)], "text string")
    first, second = (r.personal_data for r in P.find_personal_data(docs).collect())
    assert [(s.kind, s.start) for s in first if s.kind in ("iban", "ssn")] == [("iban", 5), ("ssn", TEXTS[5].index("123-45"))]
    assert second == []


def test_account_numbers_end_before_the_next_word(spark):
    # The usual specimen numbers of account number formats, in invented sentences.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = {
        f"{german} Please pay": [german],
        "DE89370400440532013000 Thanks": ["DE89370400440532013000"],
        f"within {german} 2 days": [german],
        f"{german} {british} EUR 20": [german, british],
        f"AB12 {german}": [german],
        f"{german}1 and {german[:-1]}": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in P.find_personal_data(docs).collect():
        assert [r.text[s.start : s.end] for s in r.personal_data if s.kind == "iban"] == texts[r.text], r.text


def test_a_naming_word_holds_on_both_sides_and_for_a_whole_list(spark):
    # Invented numbers.
    numbers = [f"{n}-45-6789" for n in range(123, 143)]
    texts = {
        "SSN: 123-45-6789, 234-56-7890": 2,
        "123-45-6789 is my social security number": 1,
        "SSN: " + ", ".join(numbers): 20,
        ", ".join(numbers) + " are social security numbers": 20,
        "Name, SSN\n" + "\n".join(f"Some Person, {n}" for n in numbers): 20,
        "SSN 123-45-6789 on this invoice": 1,
        "SSN 123-45-6789" + " and so on" * 9 + " 234-56-7890": 1,
        "parts 123-45-6789, 234-56-7890": 0,
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in P.find_personal_data(docs).collect():
        assert sum(s.kind == "ssn" for s in r.personal_data) == texts[r.text], r.text


def test_job_digest(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS[:8])] + [(None, TEXTS[0]), (0, TEXTS[0])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = P.personal_data(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            want = ",".join(f"{k}:{a}:{b}" for k, a, b in expected(TEXTS[r.doc_id]))
            assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
            assert r.n_email == sum(k == "email" for k, _, _ in expected(TEXTS[r.doc_id]))
