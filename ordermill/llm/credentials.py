"""Secret scan with linking of credentials that are spread over several parts.

Strong patterns are always reported. Weak candidates, such as an unnamed key, a
login or the address of a service, are common in harmless text. They are
reported only if a part that completes them stands within the same scope, which
an interval join over scope-sized cells finds. Matches of one kind don't
overlap, so a cell holds a bounded number of them however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.shared import saved

SCOPE = 400  # code points between two parts of one credential at most
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
LOGIN = r"""(?i:user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)"""
#: kind, pattern, test that a match must pass, role, and roles that complete a weak match.
KINDS = [
    ("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 12, "secret", ()),
    ("access", r"AKIA[A-Z0-9]{14,}", None, "identifier", ()),
    ("hex", r"[0-9a-f]{16,}", None, "digest", ()),
    ("key", r"[A-Za-z0-9+/]{32,}", lambda m: m.rlike("[0-9]") & m.rlike("[a-z]") & m.rlike("[A-Z]"),
     "weak secret", ("identifier", "weak identifier")),
    ("login", LOGIN, lambda m: F.length(m) >= 8, "weak identifier", ("secret", "weak secret")),
    ("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", None, "endpoint", ("secret", "identifier")),
]


def identity(key: str, text: str) -> Column:
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))


def matches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every accepted match: ``_key``, ``kind``, ``start`` and ``end`` in code points, end exclusive.

    ``_key`` is the document's key with a hash of its text, so that repeated rows give each match once.
    """
    body = F.col("body")

    def found(kind, pattern, test):
        hits = F.regexp_extract_all(body, F.lit(pattern), F.lit(0))
        gaps = F.split(body, pattern, -1)
        rows = F.zip_with(gaps, hits, lambda gap, hit: F.struct(
            F.length(gap).alias("gap"), F.length(hit).alias("width"),
            (test(hit) if test else F.lit(True)).alias("good")))
        return F.struct(F.lit(kind).alias("kind"), F.when(body.rlike(pattern), rows).alias("rows"))

    parts = (docs.select(identity(key, text).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
             .select("_key", F.explode(F.array(*[found(*k[:3]) for k in KINDS])).alias("part"))
             .select("_key", "part.kind", F.posexplode("part.rows").alias("at", "row"))
             .where("row.width is not null")
             .repartition("_key", "kind").dropDuplicates(["_key", "kind", "at"]))
    ends = F.expr("sum(row.gap + row.width) over (partition by _key, kind order by at "
                  "rows between unbounded preceding and current row)")
    return (parts.withColumn("end", ends).where("row.good")
            .select("_key", "kind", (F.col("end") - F.col("row.width")).alias("start"), "end"))


def linked(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The strong matches, and the weak ones with a completing part within ``scope``."""
    role = F.create_map(*[F.lit(x) for k in KINDS for x in (k[0], k[3])])
    needs = F.create_map(*[x for k in KINDS if k[4] for x in (F.lit(k[0]), F.array(*map(F.lit, k[4])))])
    weak = [k[0] for k in KINDS if k[4]]
    cell = lambda place: F.floor(place / scope)
    waiting = spans.where(F.col("kind").isin(weak)).select(
        "*", F.explode(needs[F.col("kind")]).alias("role"),
        F.explode(F.sequence(cell(F.col("start") - scope), cell(F.col("end") + scope))).alias("cell"))
    others = spans.select(F.col("_key").alias("k"), F.col("start").alias("s"), F.col("end").alias("e"),
                          role[F.col("kind")].alias("r"), F.explode(F.sequence(
                              cell(F.col("start")), cell(F.col("end")))).alias("c"))
    apart = (F.col("s") >= F.col("end")) | (F.col("e") <= F.col("start"))
    near = (F.col("s") <= F.col("end") + scope) & (F.col("e") >= F.col("start") - scope)
    complete = waiting.join(others, (F.col("_key") == F.col("k")) & (F.col("cell") == F.col("c"))
                            & (F.col("role") == F.col("r")) & apart & near, "left_semi")
    return spans.where(~F.col("kind").isin(weak)).union(complete.select(spans.columns).distinct())


def secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document: ``key`` and ``spans``, an array of (start, rank, kind, end)
    in order of place and then of kind.

    Offsets count code points. Null and empty texts have no spans. Repeated rows and rows
    with a null key are scanned like any others.
    """
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k[0], i)])
    spans = linked(saved(matches(docs, key, text)), scope).groupBy("_key").agg(F.sort_array(F.collect_list(
        F.struct("start", rank[F.col("kind")].alias("rank"), "kind", "end"))).alias("spans"))
    everyone = docs.select(F.col(key), identity(key, text).alias("_doc"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return everyone.join(spans, F.col("_doc").eqNullSafe(F.col("_key")), "left").select(
        key, F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan all ``documents``: counts of the strong kinds, a digest of their places, and all spans."""
    found = secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    strong = ["assign", "access", "hex"]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in strong],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(strong))), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
