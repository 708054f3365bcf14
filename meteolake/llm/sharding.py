"""Dealing rows into shards of bounded size by extendible hashing.

Every row has an address of hash bits. A directory starts with one shard; a
shard over the limit is split on the next address bit, and only such shards
are, until all fit. The leading bits hash the key, so rows with one key stay
together as far as they fit; the bits after them come from the row's place in
the scan, so a key that outgrows a shard is split on like any other.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored

#: Address bits looked at in one pass over the sizes.
STEP = 12
KEY_BITS = 36
ADDRESS_BITS = 60


def shard_directory(sizes: DataFrame, limit_bytes: int) -> DataFrame:
    """Shards as ``depth`` (bits used), ``prefix`` (their value) and ``shard_bytes``.

    ``sizes`` has an ``address`` and a ``bytes`` column. Each pass adds up the
    bytes below every prefix of the next ``STEP`` bits and splits on within the
    prefixes that are still too large, so the driver sees only a yes or no.
    """
    spark = sizes.sparkSession
    leaves = []
    open_at = spark.range(1).select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"))
    for base in range(0, ADDRESS_BITS, STEP):
        rows = sizes.withColumn("prefix", F.shiftright("address", ADDRESS_BITS - base)).join(open_at.select("prefix"), "prefix", "left_semi")
        finest = rows.groupBy(F.shiftright("address", ADDRESS_BITS - base - STEP).alias("fine")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
        )
        levels = (
            finest.select(F.explode(F.sequence(F.lit(0), F.lit(STEP))).alias("level"), "fine", "bytes", "rows")
            .groupBy("level", F.expr(f"shiftright(fine, {STEP} - level)").alias("prefix"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        )
        levels = stored(
            levels.withColumn("split", (F.col("shard_bytes") > limit_bytes) & (F.col("rows") > 1)), "shards"
        )
        parents = levels.filter("split").select((F.col("level") + 1).alias("level"), F.col("prefix").alias("parent"))
        reached = levels.withColumn("parent", F.shiftright("prefix", 1)).join(parents, ["level", "parent"], "left_semi")
        reached = levels.filter("level = 0").select("level", "prefix", "shard_bytes", "split").union(
            reached.select("level", "prefix", "shard_bytes", "split")
        )
        last = base + STEP == ADDRESS_BITS
        leaf = ~F.col("split") | F.lit(last) & (F.col("level") == STEP)
        leaves.append(reached.filter(leaf).select((F.col("level") + base).alias("depth"), "prefix", "shard_bytes"))
        open_at = reached.filter(F.col("split") & (F.col("level") == STEP)).select("prefix")
        if open_at.isEmpty():
            break
    return reduce(DataFrame.union, leaves)


def shard(
    df: DataFrame, key_col: str = "doc_id", size_col: str = "text", limit_bytes: int = 16 << 20
) -> DataFrame:
    """``df`` with the shard of every row: ``shard`` (its address bits as text,
    empty for a single shard) and ``shard_bytes`` (the UTF-8 bytes of
    ``size_col`` in it, at most ``limit_bytes`` unless one row alone has more).

    Null keys hash like any other value, null texts have no bytes, repeated
    rows may part. Existing columns with these two names are replaced. An empty
    table gives an empty table.
    """
    others = [c for c in df.columns if c not in ("shard", "shard_bytes")]
    row = F.xxhash64(F.monotonically_increasing_id())
    address = F.shiftleft(F.shiftrightunsigned(F.xxhash64(key_col), 64 - KEY_BITS), ADDRESS_BITS - KEY_BITS).bitwiseOR(
        F.shiftrightunsigned(row, 64 - ADDRESS_BITS + KEY_BITS)
    )
    size = F.coalesce(F.octet_length(size_col), F.lit(0)).cast("long")
    # Stored, as a second evaluation of ``df`` may deal its rows out in another order.
    addressed = stored(df.select(F.struct(*others).alias("row"), address.alias("shard_address"), size.alias("bytes")), "addressed")
    sizes = addressed.select(F.col("shard_address").alias("address"), "bytes")
    directory = stored(shard_directory(sizes, limit_bytes), "directory")
    found = addressed.withColumns({"shard": F.lit(None).cast("string"), "shard_bytes": F.lit(None).cast("long")})
    for (depth,) in directory.select("depth").distinct().orderBy("depth").collect():
        leaves = directory.filter(F.col("depth") == depth).select(
            F.col("prefix").alias("leaf_prefix"), F.col("shard_bytes").alias("leaf_bytes")
        )
        bits = F.lpad(F.bin("leaf_prefix"), depth, "0") if depth else F.when(F.col("leaf_prefix").isNotNull(), "")
        found = found.join(
            leaves, F.shiftright("shard_address", ADDRESS_BITS - depth) == F.col("leaf_prefix"), "left"
        ).withColumns({"shard": F.coalesce("shard", bits), "shard_bytes": F.coalesce("shard_bytes", "leaf_bytes")})
        found = found.drop("leaf_prefix", "leaf_bytes")
    return found.select("row.*", "shard", "shard_bytes")
