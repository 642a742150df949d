"""Deal rows out to shards of nearly equal size by a histogram sort.

All rows have a place on a line: the hash of their content, then their id. The
operator looks for the points that cut this line into shards of equal bytes. It
counts the bytes between evenly spaced probes, then puts finer probes only
around the wanted points, until the points are close enough. Only these counts
reach the driver; the rows themselves move once, straight to their shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.storage import saved, shared_folder

PROBE_BITS = 12
PLACE_BITS = 62


@dataclass
class _Search:
    """One point being searched: the wanted bytes below it, and the stretch of the line it lies in."""

    wanted: float
    below: int = 0  # bytes before the stretch
    hash: int | None = None  # set once the point is known to lie among rows of this one hash
    low: int = 0
    bits: int = PLACE_BITS
    done: bool = False


def _place(value: Column | str) -> Column:
    """Where a value lies on a line from 0 to 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(value), 64 - PLACE_BITS)


def splitters(rows: DataFrame, n_shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Points (hash, id) at which to cut rows of ``h``, ``i`` and ``size``, so that shards have nearly equal sizes."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    searches = [_Search(total * k / n_shards) for k in range(1, n_shards)]
    slack = tolerance * total / n_shards
    while open_ones := [s for s in searches if not s.done]:
        found: dict[tuple, list] = {}
        for hash, low, bits in {(s.hash, s.low, s.bits) for s in open_ones}:
            found[hash, low, bits] = []
        conditions = []
        for n, (hash, low, bits) in enumerate(found):
            place = F.col("h") if hash is None else F.col("i")
            inside = F.lit(True) if hash is None else F.col("h") == hash
            inside &= place.between(low, low + 2**bits - 1)
            step = F.shiftrightunsigned(place - low, max(0, bits - PROBE_BITS))
            conditions.append(F.when(inside, F.struct(F.lit(n).alias("n"), step.alias("step"))))
        counted = rows.select(F.coalesce(*conditions).alias("at"), "size").where("at is not null")
        bins = counted.groupBy("at").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).select("at.*", "size", "rows")
        keys = list(found)
        for r in sorted(bins.collect()):
            found[keys[r.n]].append(r)
        for s in open_ones:
            width = max(0, s.bits - PROBE_BITS)
            below = s.below
            base = s.low
            for r in found[s.hash, s.low, s.bits]:
                if below + r["size"] > s.wanted:
                    break
                below += r["size"]
            else:
                s.low, s.done = s.low + 2**s.bits, True
                continue
            before, after = s.wanted - below, below + r["size"] - s.wanted
            s.low, s.below, s.bits = base + r.step * 2**width, below, width
            if r.rows == 1 or min(before, after) <= slack or (not width and s.hash is not None):
                s.low += 2**width * (after < before)  # the nearer end of the stretch
                s.done = True
            elif not width:  # rows of one hash weigh too much to stay together: cut among their ids
                s.hash, s.low, s.bits = s.low, 0, PLACE_BITS
    return [(s.low, 0) if s.hash is None else (s.hash, s.low) for s in searches]


def deal_to_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    id: str = "doc_id",
    text: str = "text",
    tolerance: float = 0.001,
    part_bytes: int = 64 << 20,
) -> DataFrame:
    """The rows of docs with ``shard``, ``slot`` and ``size`` (bytes of the text and one more).

    Shards are nearly equal in size: each cut lies within ``tolerance`` of a
    shard's size from its ideal place, or beside the one row that covers it.
    Rows of equal text share a shard, unless a cut falls among them because
    together they are too large. Slots count from 0 in each shard.

    Null texts have size 1 and ids may be null or repeated: such rows are dealt
    out like others. An empty table gives an empty result. Input columns called
    shard, slot or size are replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    h, i = _place(text), _place(id)
    lean = saved(docs.select(h.alias("h"), i.alias("i"), size.alias("size")), shared_folder(spark))
    cuts = splitters(lean, n_shards, tolerance)

    # Rows of a shard are numbered in parts of bounded size: first within the part, then from the parts' totals.
    n_parts = max(1, -(-(lean.agg(F.sum("size")).first()[0] or 0) // (n_shards * part_bytes)))

    def placed(h: Column, i: Column) -> tuple[Column, Column]:
        shard = sum(((h > a) | ((h == a) & (i >= b))).cast("int") for a, b in cuts) if cuts else F.lit(0)
        return shard, F.pmod(F.xxhash64(h, i), F.lit(n_parts)).cast("int")

    names = [c for c in docs.columns if c.lower() not in ("shard", "slot", "size")]
    shard, part = placed(F.col("h"), F.col("i"))
    totals = lean.select(shard.alias("s"), part.alias("p")).groupBy("s", "p").count()
    before = F.coalesce(F.expr("sum(count) over (partition by s order by p rows between unbounded preceding and 1 preceding)"), F.lit(0))
    totals = totals.select("s", "p", before.alias("before"))
    shard, part = placed(h, i)
    dealt = docs.select(F.struct(*names).alias("row"), F.struct(size.alias("size"), shard.alias("s"), part.alias("p"), h.alias("h"), i.alias("i")).alias("at"))
    dealt = dealt.select("row", "at.*").withColumn("slot", F.expr("row_number() over (partition by s, p order by h, i)"))
    return dealt.join(F.broadcast(totals) if n_shards * n_parts <= 100_000 else totals, ["s", "p"], "left").select(
        *(F.col("row")[c].alias(c) for c in names), "size", F.col("s").alias("shard"), (F.col("slot") + F.col("before") - 1).alias("slot")
    )


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document goes when the corpus is dealt out to 16 shards of equal bytes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return deal_to_shards(docs, 16).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
