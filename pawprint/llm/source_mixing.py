"""Mix the sources of a corpus to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pawprint.llm.storage import stored
from pawprint.tables import read_table

#: The words of a source are first summed in ranges of the seeded hash: 2^63 / 2^51 = 4096 of them.
RANGE_BITS = 51
#: A text with this share of its source's words or more is placed on its own.
LARGE = 1000


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): the words that each source gives to the mix.

    The mix is as large as all sources together. Each source gets its weight's share, but at most
    ``max_epochs`` times its size. What a clamped source cannot take goes to the others by weight,
    which may clamp further ones, until none is above its limit. A null or negative weight counts as 0.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        over = limit <= weight * level
        state = sources.agg(F.sum(F.when(over, limit)), F.sum(F.when(~over, weight)), F.count_if(over)).first()
        if state[2] == clamped or not state[1]:
            return sources.withColumn("target", F.least(limit, weight * level if state[1] else limit).cast("double"))
        clamped, level = state[2], (total - (state[0] or 0.0)) / state[1]


def repetitions(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: how often the mix repeats its texts, and which ones it takes once more.

    ``sized`` has (source, size, place), where ``place`` is a seeded hash of the text. Every text
    is repeated as often as fits whole into the target. The rest is filled in the order of the
    hash: small texts up to a threshold (``until``), then those large ones (``large``) that still fit.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("whole", whole.cast("int"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = stored(plan, "mix-plan")
    texts = sized.where("size > 0").join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    texts = texts.select("source", "size", "place", "source_size", "rest", F.shiftright("place", RANGE_BITS).cast("int").alias("range"), (F.col("size") * LARGE >= F.col("source_size")).alias("is_large"))

    small = texts.where("not is_large")
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = small.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"),
                                                  F.first("source_size").alias("source_size"))
    wanted = F.col("rest") * F.sum("words").over(Window.partitionBy("source")) / F.col("source_size")
    ranges = (ranges.withColumn("wanted", wanted).withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .where("before < wanted").groupBy("source").agg(
                  F.max("range").alias("last_range"), F.max("before").alias("before"), F.first("wanted").alias("wanted")))
    ranges = stored(ranges.withColumnRenamed("source", "s"), "mix-ranges")
    edge = small.join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("last_range")))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place", "size").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size") / 2
    edge = (edge.withColumn("fits", middle <= F.col("wanted")).groupBy("source")
            .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("edge"), F.sum(F.when(F.col("fits"), F.col("size"))).alias("more")))
    edge = (ranges.join(edge, F.col("source").eqNullSafe(F.col("s")), "left")
            .select(F.col("s").alias("source"), F.coalesce("edge", F.col("last_range") * F.lit(1 << RANGE_BITS) - 1).alias("until"),
                    (F.col("before") + F.coalesce("more", F.lit(0))).alias("filled")))

    large = texts.where("is_large").groupBy("source").agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("texts"))
    found = (plan.join(edge.withColumnRenamed("source", "e"), F.col("source").eqNullSafe(F.col("e")), "left")
             .join(large.withColumnRenamed("source", "l"), F.col("source").eqNullSafe(F.col("l")), "left"))
    room = (F.col("rest") - F.coalesce("filled", F.lit(0))).cast("double")
    start = F.struct(room.alias("room"), F.array().cast("array<long>").alias("taken"))
    taken = F.aggregate(F.coalesce("texts", F.array().cast("array<struct<place: long, size: long>>")), start,
                        lambda s, t: F.when(t["size"] <= s["room"], F.struct(
                            (s["room"] - t["size"]).alias("room"), F.array_append(s["taken"], t["place"]).alias("taken")))
                        .otherwise(s), lambda s: s["taken"])
    return stored(found.select("source", "source_size", "target", "whole", F.coalesce("until", F.lit(-1)).alias("until"),
                               taken.alias("large")), "mix-repetitions")


def mix(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3, seed: int = 11, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Say how often a mix of the sources takes each text: ``docs`` with size, source_size, target and repeats.

    These four replace columns of the same names.

    ``weights`` has (source, weight); without it the sources weigh 1, 2, 3 and so on repeating, by
    code point and null last. A null source is a source of its own. Size is the number of words.
    Texts without words are never repeated more than the whole times of their source and add
    nothing. Rows alike in id and text are taken alike, so the choice is the same on every run.
    """
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)).bitwiseAND(F.lit(2 ** 63 - 1))
    others = [c for c in docs.columns if c not in ("size", "source_size", "target", "repeats")]
    docs = docs.select(F.struct(*others).alias("doc"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), place.alias("place"))
    sized = stored(docs.select("source", "size", "place"), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sizes = sizes.withColumn("weight", (turn - 1) % 3 + 1)
    else:
        weights = weights.groupBy(F.col("source").alias("w")).agg(F.max("weight").alias("weight"))
        sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("w")), "left").drop("w")
    plan = repetitions(sized, fill_targets(stored(sizes, "mix-sources"), max_epochs))
    plan = plan.withColumnRenamed("source", "mix_source")
    once_more = F.when(F.col("size") * LARGE >= F.col("source_size"), F.array_contains("large", F.col("place"))).otherwise(
        F.col("place") <= F.col("until"))
    repeats = F.col("whole") + F.when(once_more & (F.col("size") > 0), 1).otherwise(0)
    return docs.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "doc.*", "size", "source_size", "target", repeats.alias("repeats"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each: (doc_id, size, source_size, target, taken)."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
