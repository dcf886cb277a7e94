"""Credentials in texts, judged by who else has them.

Patterns propose credentials: values assigned to a telling name, access key
ids, long hexadecimal strings, and other long mixed strings.  Whether one is
real cannot be told from its looks, but from its spread: documentation examples
are copied into the repositories of many owners, while a live credential stays
with its own.  So the hashes of all values are counted over the whole corpus
by distinct repositories and owners.  Owners alone decide: a live credential may
stand in many repositories of its one owner.

A value that at most ``LIVE_OWNERS`` owners hold is ``live``, unless a word in
it marks a placeholder or it has neither a telling name or prefix nor a random
look; such values are ``weak``.  One that more owners hold is an ``example``.  Long
mixed strings are reported only where their value is a live credential
elsewhere in the corpus: a secret that was pasted without its name.

All steps are DataFrame operations.  Only hashes and positions of values leave
the task that reads a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved
from ledgerline.llm.text_spans import blocks, pattern_spans, running, using
from ledgerline.session import table_path

LIVE_OWNERS = 2

#: Kind, what every text with a match holds, pattern, group of the value, shortest value.
KINDS = [
    ("assign", "(?i)passw|secret|token|api_?key", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", "AKIA", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24}", "[0-9a-f]{24,}", 0, 24),
    ("bare", "[0-9]", "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, 20),
]
BARE = len(KINDS) - 1
#: Kinds whose name or prefix says that the value is a credential, however it looks.
TELLING = {"assign", "access"}


def _credible(value: Column, kind: str) -> Column:
    """No word that marks a placeholder; without a telling name or prefix, also a long value of letters and digits."""
    own = ~value.rlike(r"(?i)example|sample|change|your|xxxx|1234567|(.)\1{5}")
    return own if kind in TELLING else (F.length(value) >= 12) & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & own


def _candidates(text: Column) -> Column:
    """Array of (start, kind, end, from, hash, credible): the match, where its value starts, its hash, and whether it can be a credential."""

    def of_kind(number: int) -> Column:
        name, needs, pattern, part, shortest = KINDS[number]
        spans = F.filter(pattern_spans(text, pattern, needs, part), lambda s: F.length(s["part"]) >= shortest)
        rows = F.transform(
            spans,
            lambda s: F.struct(
                s["start"],
                F.lit(number).alias("kind"),
                s["end"],
                (s["end"] - F.length(s["part"])).alias("from"),
                F.sha2(s["part"], 256).alias("hash"),
                _credible(s["part"], name).alias("credible"),
            ),
        )
        return F.filter(rows, lambda s: s["credible"]) if number == BARE else rows

    return F.concat(*map(of_kind, range(len(KINDS))))


def judged_secrets(found: DataFrame) -> DataFrame:
    """(row, secrets) from ``found`` (row, repository, owner, candidates): the spans of each row with their verdicts.

    ``secrets`` is an array of (start, kind, end, from, verdict) by place.
    Rows without any are left out.  Unknown repositories or owners count as
    one of their own.
    """
    values = found.select("row", "repository", "owner", F.inline("candidates"))
    # Each step sums up before it shuffles, so a value that many share costs no more than others.
    held = values.groupBy("hash", "owner", "repository").agg(F.min("kind").alias("kind"))
    by_owner = held.groupBy("hash", "owner").agg(F.count("*").alias("repositories"), F.min("kind").alias("kind"))
    spread = by_owner.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"), F.min("kind").alias("first_kind"))
    verdict = F.when(F.col("owners") > LIVE_OWNERS, "example").when(F.col("credible"), "live").otherwise("weak")
    judged = values.join(spread, "hash").withColumn("verdict", verdict)
    reported = judged.where((F.col("kind") != BARE) | ((F.col("first_kind") != BARE) & (F.col("verdict") == "live")))
    return reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "from", "verdict", "repositories", "owners"))).alias("secrets"))


def masked_text(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` for each of ``spans`` (from, end; by place); spans that overlap share one.

    The text is cut by blocks of spans first, as a cut looks for its place from the beginning.
    """

    def block(places: Column) -> Column:
        """The text from the end of the span before a block to the end of its last span, masked."""
        start, end = F.get(places, F.lit(0))["upto"], F.get(places, F.size(places) - 1)["end"]

        def piece(own: Column, s: Column) -> Column:
            before = F.substring(own, s["upto"] - start + 1, s["from"] - s["upto"])
            return F.when(s["from"] >= s["upto"], F.concat(before, F.lit(mask))).otherwise("")

        return using(F.substring(text, start + 1, end - start), lambda own: F.array_join(F.transform(places, lambda s: piece(own, s)), ""))

    def whole(ends: Column) -> Column:
        places = F.transform(
            spans, lambda s, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("upto"), s["from"].alias("from"), F.get(ends, i).alias("end"))
        )
        rest = F.substring(text, F.get(ends, F.size(ends) - 1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(using(places, blocks), block), ""), rest)

    return using(running(F.transform(spans, lambda s: s["end"]), F.greatest), whole)


def without_secrets(docs: DataFrame, owner: str = "source", mask: str = "[secret]") -> DataFrame:
    """``docs`` (doc_id, text and others) with the values of live credentials replaced by ``mask``.

    Every row and all other text stays.  A null text stays null, and an
    empty table gives an empty one.
    """
    named = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_doc"))
    marked = saved(named.withColumn("_candidates", _candidates(F.coalesce(F.col("_doc")["text"], F.lit("")))), "secrets")
    found = marked.select(
        F.col("_row").alias("row"), F.col("_doc")["doc_id"].alias("repository"), F.col("_doc")[owner].alias("owner"), F.col("_candidates").alias("candidates")
    )
    live = F.filter("secrets", lambda s: s["verdict"] == "live")
    masked = judged_secrets(found.where(F.size("candidates") > 0)).select(F.col("row").alias("_row"), live.alias("_live"))
    text = F.col("_doc")["text"]

    by_value = F.array_sort("_live", lambda a, b: F.when(a["from"] != b["from"], a["from"] - b["from"]).otherwise(b["end"] - a["end"]))
    cut = using(by_value, lambda spans: masked_text(text, spans, mask))
    clean = F.when(F.size("_live") > 0, cut).otherwise(text)
    return marked.join(masked, "_row", "left").select(*((clean if c == "text" else F.col("_doc")[c]).alias(c) for c in docs.columns))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, all spans, and how many are live or copied examples.

    A document counts as a repository of its own, and its source as the owner.
    ``base_sha256`` is the hash of the ``kind:start:end`` list of the first
    three kinds, so two runs can be compared without exposing positions.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    candidates = _candidates(F.coalesce("text", F.lit(""))).alias("candidates")
    found = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("doc_id").alias("repository"), F.col("source").alias("owner"), candidates), "secrets")
    secrets = judged_secrets(found.where(F.size("candidates") > 0).drop("doc_id"))
    spans = F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType))
    names = F.array(*(F.lit(kind[0]) for kind in KINDS))

    def listed(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def number(wanted: Column, name: str) -> Column:
        return F.size(wanted).cast("bigint").alias(name)

    rows = found.select("row", "doc_id").join(secrets, "row", "left").select("doc_id", spans.alias("secrets"))
    all_spans = F.col("secrets")
    return rows.select(
        "doc_id",
        *(number(F.filter(all_spans, lambda s: s["kind"] == i), f"n_{KINDS[i][0]}") for i in range(BARE)),
        F.sha2(listed(F.filter(all_spans, lambda s: s["kind"] < BARE)), 256).alias("base_sha256"),
        listed(all_spans).alias("spans"),
        number(F.filter(all_spans, lambda s: s["verdict"] == "live"), "n_live"),
        number(F.filter(all_spans, lambda s: s["verdict"] == "example"), "n_example"),
    )
