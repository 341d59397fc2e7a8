"""Secrets in texts, with how widely each is used across the corpus.

Patterns find candidates. Each candidate's hash is then counted over distinct repositories and owners:
a value that several owners have is a copied example, one that a single owner has looks live. Named
patterns are reported either way; long opaque strings only if they look live.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Kind, pattern, group of the secret value, and least length of that value. The kinds' order is that of spans.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("opaque", r"[A-Za-z0-9+/_-]{24,}", 0, 24),
)
#: Opaque strings mix digits, lower and upper case; long words, paths and digests do not.
MIXED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
MASK = "[secret]"


def _matches(text: Column, kind: int, pattern: str, group: int) -> Column:
    """Each match of a pattern: kind, place in order, characters before it since the last, and value."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    each = F.transform(
        F.arrays_zip(whole.alias("whole"), value.alias("value")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), F.get(gaps, i).alias("gap"),
            F.char_length(m["whole"]).alias("length"), m["value"].alias("value"),
        ),
    )
    nothing = F.array().cast("array<struct<kind:int,nth:int,gap:int,length:int,value:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), each).otherwise(nothing)


def _scanned(docs: DataFrame, text_col: str, repository_col: str, owner_col: str, *kept: Column) -> DataFrame:
    """The kept columns with ``row``, ``repository``, ``owner`` and the text's ``matches``; written once,
    so that a row keeps its number."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        *kept, F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.concat(*(_matches(text, k, p, group) for k, (_, p, group, _) in enumerate(PATTERNS))).alias("matches"),
    )
    return materialize(rows, docs.sparkSession, "secret_scan", "rows", fresh=True)


def secret_spans(rows: DataFrame) -> DataFrame:
    """Spans of secrets from ``row``, ``repository``, ``owner`` and ``matches``; ``row`` is a key.

    Returns one row per span: ``row``, ``kind`` (position in ``PATTERNS``), ``start`` and ``end`` (code
    points, the end exclusive), ``repositories`` and ``owners`` (how many have the value; unknown ones
    count as one).
    """
    spark = rows.sparkSession
    found = rows.select("row", "repository", "owner", F.explode("matches").alias("m")).select(
        "row", "repository", "owner", "m.*"
    )
    upto = W.partitionBy("row", "kind").orderBy("nth").rowsBetween(W.unboundedPreceding, 0)
    fits = reduce(
        lambda a, b: a | b, ((F.col("kind") == k) & (F.char_length("value") >= least) for k, (*_, least) in enumerate(PATTERNS))
    )
    found = (
        found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(upto))
        .filter(fits & ((F.col("kind") != 3) | F.col("value").rlike(MIXED)))
        .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", F.sha2("value", 256).alias("hash"),
                "repository", "owner")
    )
    found = materialize(found, spark, "secret_scan", "found", fresh=True)
    used = found.groupBy("hash").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )
    # Written, so that Spark can split the partition of a value that very many texts have.
    used = materialize(used, spark, "secret_scan", "used", fresh=True)
    return (
        found.drop("repository", "owner").join(used, "hash").drop("hash")
        .filter((F.col("kind") != 3) | (F.col("owners") == 1))
    )


def _names(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = F.array(*(F.lit(k) for k, *_ in PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(
    docs: DataFrame, repository_col: str = "source", owner_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find secrets in documents.

    A null text counts as empty. Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the named patterns' spans), ``spans`` (all spans, in order of start and
    kind) and ``n_live`` (spans whose value a single owner has). Other input columns are not read.
    """
    rows = _scanned(docs, text_col, repository_col, owner_col, F.col(id_col).alias("doc_id"))
    spans = secret_spans(rows).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("all"),
        *(F.count_if(F.col("kind") == k).alias(f"n_{name}") for k, (name, *_) in enumerate(PATTERNS[:3])),
        F.count_if(F.col("owners") == 1).alias("n_live"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rows.join(spans, "row", "left").select(
        "doc_id", zero("n_assign"), zero("n_access"), zero("n_hex"),
        F.sha2(F.coalesce(_names(F.filter("all", lambda s: s["kind"] < 3)), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_names(F.col("all")), F.lit("")).alias("spans"), zero("n_live"),
    )


def mask_secrets(
    docs: DataFrame, repository_col: str = "source", owner_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """The documents, all columns kept, with ``MASK`` in place of every secret in their texts."""
    rows = _scanned(docs, text_col, repository_col, owner_col, F.struct("*").alias("doc"))
    spans = secret_spans(rows).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("all"))
    text = F.col("doc")[text_col]
    done = lambda at, out: F.struct(at.cast("long").alias("at"), out.alias("out"))
    part = lambda at, n: F.substring(text, at.cast("int") + 1, n.cast("int"))
    masked = F.aggregate(
        "all", done(F.lit(0), F.lit("")),
        # A span that overlaps the one before adds nothing but its end.
        lambda d, s: F.when(s["start"] < d["at"], done(F.greatest(s["end"], d["at"]), d["out"])).otherwise(
            done(s["end"], F.concat(d["out"], part(d["at"], s["start"] - d["at"]), F.lit(MASK)))
        ),
        lambda d: F.concat(d["out"], part(d["at"], F.char_length(text))),
    )
    # Only texts with a candidate are shuffled.
    some = F.size("matches") > 0
    changed = rows.filter(some).join(spans, "row", "left").withColumn("text", F.coalesce(masked, text))
    both = changed.select("doc", "text").unionByName(rows.filter(~some).select("doc", text.alias("text")))
    return both.select(*(F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
