"""Uniform shuffle of rows into shards of exact size.

The rows of each input part are permuted locally; a matrix says how many of
them go to each shard. Drawing its rows from the multivariate hypergeometric
distribution makes the result the same as one global random permutation cut
into equal shards, without sorting all rows together. Inside a shard rows are
permuted again.

Shards take ``rows`` as their law: row counts differ by at most one. Equal
texts and equal ids aren't kept together. A NULL text has no bytes; a NULL
``doc_id`` and repeated rows are placed like any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucherflow.llm.text import let, read_documents, text_of, uniform
from voucherflow.sources import materialize

# Input partitions are taken together to at most PARTS parts, which bounds the matrix.
PARTS = 256
# Parts and shards are each ranked in this many slices of their random order.
SLICES = 64
# Probability further from the mode than this many standard deviations is below 1e-30.
REACH = 12


def hypergeometric(successes: Column, total: Column, draws: Column, *key: Column) -> Column:
    """How many of ``draws`` items, taken without replacement from ``total``,
    are among the ``successes``; repeatable for a key.

    Starting at the mode, each outcome's weight follows from its neighbour's,
    and an outcome replaces the current choice with probability weight / sum
    of the weights so far, which selects it in proportion to its weight.
    """

    def draw(p: Column) -> Column:
        k, n, d, mode = p["k"], p["n"], p["d"], p["mode"]
        low, high = F.greatest(F.lit(0), d - (n - k)), F.least(k, d)
        spread = F.ceil(REACH * F.sqrt(d * (k / n) * (1 - k / n)) + REACH).cast("long")
        up, down = F.least(high - mode, spread), F.least(mode - low, spread)
        steps = F.concat(
            F.when(up > 0, F.sequence(F.lit(1).cast("long"), up)).otherwise(F.array().cast("array<bigint>")),
            F.when(down > 0, F.sequence(F.lit(-1).cast("long"), -down)).otherwise(F.array().cast("array<bigint>")),
        )

        def step(acc: Column, s: Column) -> Column:
            x = mode + s
            near = F.when(F.abs(s) == 1, F.lit(1.0)).otherwise(acc["weight"])
            rise = (k - x + 1).cast("double") * (d - x + 1) / (x * (n - k - d + x).cast("double"))
            fall = (x + 1).cast("double") * (n - k - d + x + 1) / ((k - x) * (d - x).cast("double"))
            weight = near * F.when(s > 0, rise).otherwise(fall)
            total_weight = acc["sum"] + weight
            return F.struct(
                weight.alias("weight"),
                total_weight.alias("sum"),
                F.when(uniform(*key, s) * total_weight < weight, x).otherwise(acc["pick"]).alias("pick"),
            )

        return F.aggregate(steps, F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"), mode.alias("pick")), step, lambda acc: acc["pick"])

    mode = F.floor((draws + 1).cast("double") * (successes + 1) / (total + 2)).cast("long")
    inside = F.greatest(F.lit(0).cast("long"), draws - (total - successes), F.least(mode, successes, draws))
    params = F.struct(successes.alias("k"), total.alias("n"), draws.alias("d"), inside.alias("mode"))
    return F.when(total > 0, let(params, draw)).otherwise(F.lit(0).cast("long"))


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """From (part, n) with at most PARTS rows: per part, the rank in its local
    order at which each shard's rows end."""
    table = sizes.agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts"), F.sum("n").alias("rows"))
    room = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: (F.floor(F.col("rows") / shards) + (s < F.col("rows") % shards).cast("long")).cast("long"),
    )

    def part(acc: Column, p: Column) -> Column:
        def shard(row: Column, s: Column) -> Column:
            free = F.get(acc["room"], s)
            count = hypergeometric(free, row["free"], row["left"], F.lit(seed), p["part"], s)
            return let(
                count,
                lambda c: F.struct(
                    (row["free"] - free).alias("free"), (row["left"] - c).alias("left"), F.concat(row["counts"], F.array(c)).alias("counts")
                ),
            )

        free = F.aggregate(acc["room"], F.lit(0).cast("long"), lambda a, b: a + b)
        first = F.struct(free.alias("free"), p["n"].alias("left"), F.array().cast("array<bigint>").alias("counts"))
        drawn = F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), first, shard, lambda row: row["counts"])
        return let(
            drawn,
            lambda counts: F.struct(
                F.zip_with(acc["room"], counts, lambda a, b: a - b).alias("room"),
                F.concat(acc["matrix"], F.array(F.struct(p["part"].alias("part"), counts.alias("counts")))).alias("matrix"),
            ),
        )

    first = F.struct(room.alias("room"), F.array().cast("array<struct<part:int,counts:array<bigint>>>").alias("matrix"))
    matrix = F.aggregate("parts", first, part, lambda acc: acc["matrix"])
    ends = F.transform(
        F.sequence(F.lit(1), F.lit(shards)),
        lambda s: F.aggregate(F.slice(F.col("row.counts"), F.lit(1), s), F.lit(0).cast("long"), lambda a, b: a + b),
    )
    return table.where("rows > 0").select(F.explode(matrix).alias("row")).select(F.col("row.part").alias("part"), ends.alias("ends"))


def permuted(rows: DataFrame, group: str, order: str, *key: Column) -> DataFrame:
    """Add ``__place``, each row's place from 0 in a random order of its group.

    The order goes by slice first, so no task has to rank a whole group. ``rows``
    are read twice and should be stored; they have at most PARTS groups, or as many
    as there are shards, so the slices' sizes are few.
    """
    cut = rows.withColumn("__key", F.xxhash64(*key, order)).withColumn("__slice", F.pmod("__key", F.lit(SLICES)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = cut.groupBy(group, "__slice").agg(F.count(F.lit(1)).alias("n"))
    slices = slices.select(group, "__slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(group, "__slice").orderBy("__key", order)
    ranked = cut.withColumn("__in", F.row_number().over(inside) - 1).join(F.broadcast(slices), [group, "__slice"])
    return ranked.withColumn("__place", F.col("__before") + F.col("__in")).drop("__key", "__slice", "__in", "__before")


def shuffle_into_shards(spark: SparkSession, rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to slim rows,
    which have no columns of these names."""
    part, order = "__part", "__order"
    stored = materialize(
        spark,
        rows.withColumns({part: F.spark_partition_id() % PARTS, order: F.monotonically_increasing_id()}),
        "sharding",
    )
    matrix = communication_matrix(stored.groupBy(F.col(part).alias("part")).agg(F.count(F.lit(1)).alias("n")), shards, seed)
    matrix = matrix.toDF("__of", "__ends")
    local = permuted(stored, part, order, F.lit(seed), F.lit("local"))
    dealt = (
        local.join(F.broadcast(matrix), local[part] == matrix["__of"])
        .withColumn("shard", F.size(F.filter("__ends", lambda e: e <= F.col("__place"))))
        .drop("__of", "__ends", "__place", part)
    )
    dealt = permuted(materialize(spark, dealt, "sharding"), "shard", order, F.lit(seed), F.lit("shard"))
    return dealt.select(*rows.columns, "shard", F.col("__place").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and place in it."""
    docs = read_documents(spark, data_dir)
    text = text_of(docs)
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(spark, rows, shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
