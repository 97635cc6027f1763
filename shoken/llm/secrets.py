"""Secrets by fixed patterns, and credentials whose parts lie together.

Assignments of passwords and tokens, access key ids and long hex strings are reported
wherever they stand. Other strings are weak candidates: a random-looking word may be
a password or a product code, a user name alone is harmless. They are reported only
when complementary parts lie near each other in one text: a secret with an identifier
or an endpoint. The parts are linked by an interval join: each text is cut into
stretches of `reach` characters, and the start of a part meets only the ends of others in
its own and the stretch before it. Parts may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.llm.spans import find_spans, merged, tagged, text_key, with_found, written
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

KINDS = ("assign", "access", "hex")
NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAMES + r"[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]++"
ASSIGNED = "^" + NAMES + r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$"
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"

# Weak parts: who logs in, with what, and where.
IDENTIFIER = r"(?i:(?<![a-z])(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?))[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{3,}+"
SECRET = r"(?i:(?<![a-z])(?:pass|pwd|passphrase|credential|auth))[\"']?\x20*[:=]\x20*[\"']?[^\x20\x09-\x0D\"',;]{4,}+" \
         r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z]|[^A-Z\s]{0,40}[A-Z])" \
         r"(?=[A-Z0-9+/_-]*+[a-z]|[^a-z\s]{0,40}[a-z])[A-Za-z0-9+/_-]{20,}+"
ENDPOINT = r"(?i:(?<![a-z])(?:https?|ftp|jdbc:[a-z]{2,}+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D\"'<>]{3,}+" \
           r"|(?<![a-z])(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9.-]{3,}+)"


def pattern_spans(text: Column) -> list[Column]:
    """Spans of each kind that the fixed patterns find, in the order of KINDS."""
    marked = F.when(text.rlike("[:=]"), text).otherwise("")
    assigned = F.filter(find_spans(marked, ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED, 1)) >= 8)
    return [assigned, find_spans(text, ACCESS, "AKIA"), find_spans(text, HEX)]


def _parts(spans: Column, role: str, weak: bool) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(role).alias("role"), F.lit(weak).alias("weak"), s["start"].alias("start"), s["end"].alias("end")))


def linked_parts(df: DataFrame, body: Column, reach: int) -> DataFrame:
    """Weak identifiers and secrets that lie within `reach` characters of their counterpart: (key, spans)."""
    assign, access, hexes = pattern_spans(body)
    strong = [_parts(assign, "secret", False), _parts(hexes, "secret", False), _parts(access, "identifier", False)]
    # The short test first: few texts get as far as the long one.
    roles = df.where(body.rlike("[:=]|AKIA") & body.rlike(f"{IDENTIFIER}|{ENDPOINT}|{ACCESS}")).select(
        text_key(body).alias("key"), F.flatten(F.array(
            *strong, _parts(find_spans(body, IDENTIFIER), "identifier", True), _parts(find_spans(body, SECRET), "secret", True),
            _parts(find_spans(body, ENDPOINT), "endpoint", False))).alias("parts"))
    both = F.exists("parts", lambda p: p["role"] == "secret") & F.exists("parts", lambda p: p["role"] != "secret")
    parts = roles.where(both).select("key", F.explode("parts").alias("p")).select("key", "p.*").distinct().checkpoint()
    def edge(after: bool, place: str, *shifts: int) -> Column:
        return F.array(*[F.struct(F.lit(after).alias("after"), (F.floor(F.col(place) / reach) + i).alias("stretch")) for i in shifts])

    # A secret after its counterpart starts within reach of the other's end; one before it ends within reach of the other's start.
    secrets = parts.where("role = 'secret'").select(
        "key", F.explode(F.concat(edge(True, "start", 0), edge(False, "end", 0))).alias("edge"), F.struct("start", "end", "weak").alias("secret"))
    others = parts.where("role <> 'secret'").select(
        "key", F.explode(F.concat(edge(True, "end", 0, 1), edge(False, "start", -1, 0))).alias("edge"),
        F.struct("start", "end", "weak", "role").alias("other"))
    gap = F.when(F.col("edge.after"), F.col("secret.start") - F.col("other.end")).otherwise(F.col("other.start") - F.col("secret.end"))
    links = secrets.join(others, ["key", "edge"]).where(gap.between(0, reach))
    rank = len(KINDS)
    hits = F.array(
        F.when(F.col("secret.weak"), F.struct(F.col("secret.start").alias("start"), F.lit(rank).alias("rank"),
                                              F.col("secret.end").alias("end"), F.lit("secret").alias("kind"))),
        F.when(F.col("other.weak"), F.struct(F.col("other.start").alias("start"), F.lit(rank + 1).alias("rank"),
                                             F.col("other.end").alias("end"), F.lit("identifier").alias("kind"))))
    return links.select("key", F.explode(hits).alias("hit")).where("hit is not null").groupBy("key").agg(
        F.collect_set("hit").alias("spans")).checkpoint()


def find_secrets(df: DataFrame, text: str = "text", reach: int = 200) -> DataFrame:
    """Add `assign`, `access`, `hex` (pattern spans) and `secrets` (all tagged spans) to `df`.

    A NULL text counts as empty and has no spans. Linked weak parts have the kinds
    `secret` and `identifier`; those that a pattern span covers whole are not repeated.
    """
    ensure_checkpoint_dir(df.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    out = with_found(df.drop(*KINDS, "secrets"), body, linked_parts(df, body, reach))
    for kind, spans in zip(KINDS, pattern_spans(body)):
        out = out.withColumn(kind, spans)
    base = [tagged(F.col(kind), kind, i) for i, kind in enumerate(KINDS)]
    fresh = F.filter("_found", lambda s: ~F.exists(F.flatten(F.array(*base)), lambda b: (
        (b["start"] <= s["start"]) & (s["end"] <= b["end"]))))
    return out.withColumn("secrets", merged([*base, fresh])).drop("_found")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the pattern spans, and the list of all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    base = merged([tagged(F.col(kind), kind, i) for i, kind in enumerate(KINDS)])
    return found.select("doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
