"""How five corpus filters interact: what each order of them removes, and what only one of them would catch.

The filters fail a text that has fewer than 200 words (A), too few different words (B), too many
capitals (C), a symbol such as # or | (D), or the same text as a document with a smaller id (E).
E is an existential self-join: a document fails if there is a row with the same hash, the same
text and a smaller id. The ids that fail it and those that fail another filter are put together
and counted by the combination of filters that they fail. All orders follow from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.llm.joins import join_groups
from shoken.llm.spans import text_key
from shoken.sources.catalog import ensure_checkpoint_dir
from shoken.sources.tables import read_table

FILTERS = "ABCDE"
BIT = {letter: 1 << i for i, letter in enumerate(FILTERS)}
PART = 1000  # copies of a text that are compared in one place


def failed_rules(text: Column) -> Column:
    """The bits of filters A to D that a text fails."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    few = F.transform(F.array(words), lambda w: F.when(F.size(w) < 200, BIT["A"]).otherwise(0)
                      + F.when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), BIT["B"]).otherwise(0))[0]
    capitals = F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), BIT["C"]).otherwise(0)
    return few + capitals + F.when(text.rlike(r"[#$%&*|]"), BIT["D"]).otherwise(0)


def later_copies(docs: DataFrame) -> DataFrame:
    """Ids of rows (id, text) whose text a row with a smaller id has, too.

    Only texts whose hash occurs again take part, and many copies of one text are dealt over several tasks.
    """
    hashed = docs.where("id is not null").withColumn("hash", text_key(F.col("text")))
    repeated = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").checkpoint()
    parts = F.ceil(F.col("rows") / PART).cast("int")
    copies = join_groups(hashed, repeated, ["hash"], "rows").withColumn("parts", parts)
    earlier = copies.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max("parts").alias("parts")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    later = copies.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    same = (later["hash"] == earlier["hash"]) & (later["part"] == earlier["part"]) & (later["text"] == earlier["text"])
    return later.join(earlier, same & (earlier["first"] < later["id"]), "left_semi").select("id")


def failure_counts(df: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents by part and combination of failed filters: (part, failed, docs, good, toxic).

    `failed` is the sum of the bits of the failed filters. `labels` (id, quality, toxic) may cover
    some documents only. NULL texts and parts count as empty. Ids should be unique: rows that share
    one count as one document, which fails what any of them fails. Rows without id are counted one
    by one and are never later copies.
    """
    ensure_checkpoint_dir(df.sparkSession)
    docs = df.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    rules = docs.select("id", "part", failed_rules(F.col("text")).alias("failed"))
    known = labels.select(F.col(id).cast("long").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    by_id = rules.where("id is not null").unionByName(later_copies(docs).withColumn("failed", F.lit(BIT["E"])), True) \
        .unionByName(known.where("id is not null"), True).groupBy("id").agg(
        F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.bool_or("good").alias("good"), F.bool_or("toxic").alias("toxic"))
    return by_id.drop("id").unionByName(rules.where("id is null").drop("id"), True).where("part is not null").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.coalesce("good", F.lit(False))).alias("good"),
        F.count_if(F.coalesce("toxic", F.lit(False))).alias("toxic"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the rows of `failure_counts`.

    `removed`, `good_lost` and `toxic_lost` count what the step's filter removes, `redundant` what
    it would have if earlier ones had not, `unique_fails` what only this filter fails, `kept` what is left
    after it, and `shapley` what it removes over all orders together.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    bits = F.create_map(*[F.lit(x) for pair in BIT.items() for x in pair])
    own = bits[F.substring("filter_order", F.col("step"), F.lit(1))]
    before = F.aggregate(F.sequence(F.lit(0), F.col("step") - 1), F.lit(0), lambda total, i: total + F.when(
        i > 0, bits[F.substring(F.col("filter_order"), i, F.lit(1))]).otherwise(0))
    steps = steps.withColumn("own", own).withColumn("before", before)
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0
    # A document that fails k filters is removed by each of them in one of k orders.
    turns = F.when(fails, F.col("docs") * F.lit(len(list(permutations(FILTERS)))) / F.bit_count("failed")).otherwise(0)

    def total(condition: Column, of: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"), F.sum(turns).cast("long").alias("shapley"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, one part for each language."""
    counts = failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit_orders(counts.checkpoint())
