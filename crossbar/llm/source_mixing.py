"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: the source's target size
divided by its size. Adding these expectations up along the source, from one random offset,
a document is taken once for every whole number its step crosses. Documents lie in the order of a
hash, and of ``OFFSETS`` evenly spread offsets each source has the one whose words come nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossbar.operators.keyed import join_on_keys

OFFSETS = 64
_SLOTS = 1 << 14


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of each source, given ``source`` and ``source_size``.

    Sources in order of code points, null last, take ``weights`` in turn and divide ``share`` of the
    total size by them. No target exceeds ``most`` times the source's size; what is cut off goes to the others
    by weight. One level then holds for all sources that aren't cut off. It is read off the sources
    sorted by the level at which each is cut off. Adds ``target``.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    total = Window.partitionBy()
    by_limit = Window.orderBy("full_at", F.col("source").isNull(), "source")
    rows = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("earlier", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("others", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(total) * share - F.col("earlier")) / F.col("others"))
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(total)
    return rows.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), "limit")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Say how often the mix takes each document.

    All rows and columns stay; ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and ``mix_copies`` are
    added, replacing older columns of these names. Null sources form one source. Null and empty texts have
    size 0. Reruns give the same result, whatever the order of rows; equal rows share their copies in any order.

    A document's place in its source comes from counts per hash slot, so no source,
    however large, has to be sorted in one task.
    """
    added = ["mix_size", "mix_source_size", "mix_target", "mix_copies"]
    slot = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(_SLOTS))
    sized = docs.drop(*added).withColumns({"mix_size": count_words(F.col(text_col)), "_mix_slot": slot})
    counts = sized.groupBy(F.col(source_col).alias("source"), F.col("_mix_slot").alias("slot")).agg(
        F.count("*").alias("n"), F.sum("mix_size").alias("words")
    )
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    starts = join_on_keys(
        counts.select("source", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_mix_first")),
        targets.withColumn("_mix_rate", rate),
        ["source"],
    ).withColumnsRenamed({"source": "_mix_source", "slot": "_mix_at", "source_size": "mix_source_size", "target": "mix_target"})

    own = Window.partitionBy("_mix_source", "_mix_at").orderBy(F.xxhash64(F.col(id_col), F.lit(seed + 1)), F.col(id_col), F.xxhash64(text_col))

    def placed(rows: DataFrame, found: DataFrame) -> DataFrame:
        same = F.col(source_col).eqNullSafe(F.col("_mix_source")) & (F.col("_mix_slot") == F.col("_mix_at"))
        return rows.join(found, same).withColumn("_mix_place", F.col("_mix_first") + F.row_number().over(own))

    def copies(offset: Column) -> Column:
        crossed = F.floor(F.col("_mix_rate") * F.col("_mix_place") + offset) - F.floor(F.col("_mix_rate") * (F.col("_mix_place") - 1) + offset)
        return F.least(crossed, F.ceil("_mix_rate"))

    # What each offset would take, from sizes alone.
    first = F.pmod(F.xxhash64("_mix_source", F.lit(seed + 2)), F.lit(1 << 20)) / (1 << 20) / OFFSETS
    tried = [first + k / OFFSETS for k in range(OFFSETS)]
    sizes = placed(sized.select(*dict.fromkeys([id_col, text_col, source_col, "mix_size", "_mix_slot"])), starts)
    taken = sizes.groupBy("_mix_source").agg(
        F.first("mix_target").alias("target"), *[F.sum(F.col("mix_size") * copies(o)).alias(f"taken_{k}") for k, o in enumerate(tried)]
    )
    misses = F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), o.alias("offset")) for k, o in enumerate(tried)])
    offsets = taken.select("_mix_source", F.array_min(misses)["offset"].alias("_mix_offset"))
    mixed = placed(sized, join_on_keys(starts, offsets, ["_mix_source"])).withColumn("mix_copies", copies(F.col("_mix_offset")).cast("int"))
    return mixed.select(*[c for c in docs.columns if c not in added], *added)


def take_mix(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as it is taken, numbered by ``mix_copy`` from 1."""
    return mixed.where("mix_copies > 0").withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
