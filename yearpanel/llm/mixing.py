"""Mix sources so that each contributes its wanted share of words.

Every row has a place on a line: a hash of its id and text. A source's part of
the mix is everything below a threshold on that line, on top of whole copies
where it must be repeated. To find the thresholds, sizes are summed by source
and stretch of the line; only the stretch that holds a source's threshold is
summed again, in finer steps. No row is sorted, and a budget that grows moves
the threshold up, so that larger mixes contain the smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.storage import saved, shared_folder
from yearpanel.llm.words import free_name

STEP_BITS = 13  # a stretch is cut into 8,192 finer ones
LEVELS = 4

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target`` to sources of ``size`` and ``weight``: shares of the total size by weight.

    No target exceeds ``most_repeats`` times its source. What that leaves over
    goes to the others by weight, until none is above. Weights count to six
    decimals; null and negative ones count as 0. If no source can take more, the
    targets add up to less than the total.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("decimal(18,6)"), F.lit(0)), F.lit(0))
    cap = F.col("size") * most_repeats
    total = sources.agg(F.sum("size")).first()[0] or 0
    per_weight, n_full = 0.0, -1
    while True:
        full = (weight * F.lit(per_weight) >= cap) & (weight > 0)
        found = sources.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if found[0] == n_full or not found[2]:
            break
        n_full, per_weight = found[0], (total - (found[1] or 0)) / float(found[2])
    return sources.withColumn("target", F.when(weight > 0, F.least(weight * F.lit(per_weight), cap.cast("double"))).otherwise(0.0))


def _stretch(level: int) -> Column:
    """Number of the stretch that a row's place lies in, after so many refinements."""
    return F.shiftright("place", STEP_BITS * (LEVELS - level))


def thresholds(rows: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """For each ``source`` the ``threshold`` below which rows of (source, place, size) add up to about ``wanted``.

    The sums of one source fill at most 8,192 rows a level, however many rows it has.
    """
    now = wanted.select("source", F.col("wanted").cast("double").alias("wanted"), F.lit(0).cast("long").alias("stretch"))
    for level in range(1, LEVELS + 1):
        inside = rows.join(now.select("source", "stretch"), "source").where(_stretch(level - 1) == F.col("stretch"))
        sums = inside.groupBy("source", _stretch(level).alias("part")).agg(F.sum("size").alias("size"))
        upto = sums.withColumn("upto", F.expr("sum(size) over (partition by source order by part)"))
        # The first part that reaches beyond what is wanted holds the threshold; if none does, it lies behind them all.
        beyond = upto.join(now.select("source", "wanted"), "source").where("upto > wanted")
        reached = beyond.groupBy("source").agg(F.min(F.struct("part", "upto", "size")).alias("at"))
        before = F.coalesce(F.col("at.upto") - F.col("at.size"), F.lit(0))
        now = saved(
            now.select("source", "wanted", "stretch").join(reached, "source", "left").select(
                "source",
                (F.col("wanted") - before).alias("wanted"),
                F.coalesce("at.part", (F.col("stretch") + 1) * 2**STEP_BITS).alias("stretch"),
                F.col("at.size").alias("size"),
            ),
            folder,
        )
    # What is left is one row, or rows that nothing tells apart: they are taken if that comes nearer.
    nearer = (F.col("size") - F.col("wanted") < F.col("wanted")).cast("long")
    return now.select("source", (F.col("stretch") + F.coalesce(nearer, F.lit(0))).alias("threshold"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    *,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most_repeats: int = 3,
) -> DataFrame:
    """The columns of docs and ``mix``: a struct of ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the row's number of words, and ``copies`` how often the mix
    takes it, 0 to ``most_repeats`` times. ``weights`` holds a ``weight`` for
    each ``source``; sources that it lacks get nothing. By default the sources
    weigh 1, 2, 3, 1, 2, 3 and so on in the order of their names. The mix has as
    many words as docs, if the limit on repeats allows.

    The words taken of a source differ from its target by at most half of one
    row. Rows of one source with equal ids and texts are taken alike. A null
    source is a source of its own and comes last. Null and empty texts have size
    0. The same rows give the same mix, however they are stored. An existing
    column ``mix`` keeps its name; the new one gets underscores in front.
    """
    folder = shared_folder(docs.sparkSession)
    # The name of a source behind a mark, so that null joins like any other.
    named = lambda c: F.coalesce(F.concat(F.lit("0"), F.col(c).cast("string")), F.lit("1"))
    place = F.shiftrightunsigned(F.xxhash64(id, text), 64 - STEP_BITS * LEVELS)
    size = F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
    whole = F.struct(*docs.columns).alias("row")
    rows = saved(docs.select(named(source).alias("source"), place.alias("place"), size.alias("size")), folder)
    sizes = saved(rows.groupBy("source").agg(F.sum("size").alias("size")), folder)
    if weights is None:
        weighted = _weights_by_order(sizes, folder)
    else:
        weighted = sizes.join(weights.groupBy(named("source").alias("source")).agg(F.max("weight").alias("weight")), "source", "left")
    targets = saved(source_targets(weighted, most_repeats), folder)
    times = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    plan = targets.select("source", "size", "target", times.alias("times"), (F.col("target") - times * F.col("size")).alias("wanted"))
    cut = thresholds(rows, plan.select("source", "wanted"), folder)
    threshold = F.when(F.col("wanted") > 0, F.col("threshold")).otherwise(0).alias("threshold")
    plan = saved(plan.join(cut, "source").select("source", F.struct("size", "target", "times", threshold).alias("plan")), folder)

    name = free_name(docs, "mix")
    dealt = docs.select(whole, named(source).alias("source"), place.alias("place"), size.alias("size")).join(plan, "source")
    copies = F.col("plan.times") + (F.col("place") < F.col("plan.threshold")).cast("long")
    mix = F.struct("size", F.col("plan.size").alias("source_size"), F.col("plan.target").alias("target"), copies.alias("copies"))
    return dealt.select(*(F.col("row")[c].alias(c) for c in docs.columns), mix.alias(name))


def _weights_by_order(sizes: DataFrame, folder: str) -> DataFrame:
    """Add the weights 1, 2, 3 in turn by the order of ``source``, counting within ranges and then over them."""
    ranged = saved(sizes.repartitionByRange("source").withColumn("range", F.spark_partition_id()), folder)
    counts = ranged.groupBy("range").agg(F.count("*").alias("n"))
    before = counts.select("range", F.expr("coalesce(sum(n) over (order by range rows between unbounded preceding and 1 preceding), 0)").alias("before"))
    number = F.expr("row_number() over (partition by range order by source)") + F.col("before") - 1
    return ranged.join(before, "range").withColumn("weight", number % 3 + 1).drop("range", "before")


def mixture_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 1, 2 and 3 in turn."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    size, copies = F.col("mix.size"), F.col("mix.copies")
    return mix_sources(docs).select("doc_id", size.alias("size"), "mix.source_size", "mix.target", (size * copies).alias("taken"))
