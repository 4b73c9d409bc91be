"""Uniform shuffle of a table into shards of exact size.

Rows are dealt into cells by a hash of their key. A communication matrix says
how many rows each cell sends to each shard; its entries follow the
multivariate hypergeometric law, so they are distributed exactly as if one
global permutation had been cut into shards. Every cell permutes its rows,
sends them off by those counts, and every shard permutes what it receives.
Only built-in column expressions run, and no step needs a cell or a shard
piece larger than a few thousand rows in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Standard deviations around the mean within which a count is drawn. The mass
#: beyond is far below what a double-precision uniform number can express.
SPREAD = 12


def _uniform(*parts: Column) -> Column:
    """A reproducible number strictly between 0 and 1 for the given values."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double")
    return (bits + 0.5) / F.lit(float(2**53))


def hypergeometric(pool: Column, marked: Column, taken: Column, u: Column) -> Column:
    """How many of ``taken`` items drawn from ``pool`` are among the ``marked`` ones.

    Inverts the distribution function at ``u``. Weights are built up from the
    lower end of the range by the ratio of neighbouring probabilities, so no
    factorials are needed.
    """
    share = marked / F.greatest(pool, F.lit(1))
    mean = taken * share
    spread = F.sqrt(mean * (1 - share)) * SPREAD + SPREAD
    low = F.greatest(F.lit(0), taken - (pool - marked), F.floor(mean - spread)).cast("long")
    high = F.least(taken, marked, F.ceil(mean + spread)).cast("long")
    span = F.sequence(low, F.greatest(low, high))

    def next_weight(weight: Column, k: Column) -> Column:
        up = (marked - k).cast("double") * (taken - k)
        down = (k + 1).cast("double") * (pool - marked - taken + k + 1)
        return F.when(down > 0, weight * up / down).otherwise(F.lit(0.0))

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("total"))
    total = F.aggregate(
        span, start,
        lambda s, k: F.struct(next_weight(s["weight"], k).alias("weight"),
                              (s["total"] + s["weight"]).alias("total")),
        lambda s: s["total"])
    # The goal travels in the state: a lambda evaluates again whatever else it refers to.
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), low.alias("k"),
                     (u * total).alias("goal"))
    # Moves on while the probability of everything up to k is still below u.
    return F.aggregate(
        span, start,
        lambda s, k: F.struct(
            next_weight(s["weight"], k).alias("weight"),
            (s["sum"] + s["weight"]).alias("sum"),
            F.when(s["sum"] + s["weight"] < s["goal"], k + 1).otherwise(s["k"]).alias("k"),
            s["goal"].alias("goal")),
        lambda s: F.least(s["k"], high))


def _deal(groups: Column, capacity: Column, salt: int) -> Column:
    """Split the counts of ``groups`` (key, n) over ``capacity``, one after another.

    Returns an array of (key, n, sent), ``sent`` being the group's row of the
    communication matrix. The groups together must hold what ``capacity`` sums to.
    """
    def row(left: Column, group: Column) -> Column:
        start = F.struct(group["n"].alias("todo"),
                         F.aggregate(left, F.lit(0).cast("long"), lambda a, b: a + b).alias("pool"),
                         F.array().cast("array<bigint>").alias("sent"))

        def one(state: Column, marked: Column) -> Column:
            take = hypergeometric(
                state["pool"], marked, state["todo"],
                _uniform(F.lit(salt), group["key"], F.size(state["sent"])))
            # ``take`` is long; wrapping it in an array evaluates it once.
            return F.aggregate(
                F.array(take), state,
                lambda s, t: F.struct((s["todo"] - t).alias("todo"),
                                      (s["pool"] - marked).alias("pool"),
                                      F.concat(s["sent"], F.array(t)).alias("sent")))

        return F.aggregate(left, start, one, lambda s: s["sent"])

    out_type = "array<struct<key:bigint,n:bigint,sent:array<bigint>>>"
    start = F.struct(capacity.alias("left"), F.array().cast(out_type).alias("out"))

    def add(state: Column, group: Column) -> Column:
        return F.aggregate(
            F.array(row(state["left"], group)), state,
            lambda s, sent: F.struct(
                F.zip_with(s["left"], sent, lambda a, b: a - b).alias("left"),
                F.concat(s["out"], F.array(F.struct(
                    group["key"].alias("key"), group["n"].alias("n"),
                    sent.alias("sent")))).alias("out")))

    return F.aggregate(groups, start, add, lambda s: s["out"])


def communication_matrix(counts: DataFrame, capacity: list[int], seed: int = 0) -> DataFrame:
    """Draw how many rows each cell sends to each shard.

    ``counts`` has ``key`` and ``n`` (both long); ``capacity`` lists the shard
    sizes, which sum to all ``n``. Returns ``key`` and ``sent`` (array<long>).
    Cells are drawn in two steps, first for blocks of cells and then within
    each block, so one task handles about the square root of all cells.
    """
    cells = counts.count()
    side = max(1, math.isqrt(cells))
    blocks = counts.withColumn("block", F.pmod("key", F.lit(side)).cast("long")).groupBy("block").agg(
        F.sum("n").alias("total"),
        F.sort_array(F.collect_list(F.struct("key", "n"))).alias("cells"))
    shares = blocks.agg(F.sort_array(F.collect_list(
        F.struct(F.col("block").alias("key"), F.col("total").alias("n")))).alias("groups"))
    sizes = F.array(*[F.lit(c).cast("long") for c in capacity])
    shares = shares.select(F.inline(_deal(F.col("groups"), sizes, seed * 2 + 1)))
    drawn = blocks.join(shares.select(F.col("key").alias("block"), F.col("sent").alias("share")), "block")
    return (drawn.select(F.inline(_deal(F.col("cells"), F.col("share"), seed * 2 + 2)))
            .select("key", "sent"))


def shuffle_into_shards(rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0,
                        cell_rows: int = 1024) -> DataFrame:
    """Assign every row a ``shard`` (0 to ``shards`` - 1) and a ``slot`` in it.

    Shard sizes differ by at most one row, slots run from 0 without gaps, and
    every order of the rows is equally likely over the seeds. ``key`` should
    tell rows apart: rows that share a key value (or null) fall into one cell.
    Repeated rows are kept, each in a slot of its own. Input columns named
    ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.select(key).count()
    cells = max(1, -(-total // cell_rows))
    pieces = max(1, -(-total // (shards * cell_rows)))
    capacity = [total // shards + (i < total % shards) for i in range(shards)]

    def hashed(salt: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), F.col("key"))

    # Input columns travel as one, so that their names clash with none used here.
    dealt = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{key}`").alias("key")) \
        .withColumn("cell", F.pmod(hashed(1), F.lit(cells)))
    counts = dealt.groupBy(F.col("cell").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    matrix = communication_matrix(counts, capacity, seed).select(
        F.col("key").alias("cell"),
        F.transform(F.sequence(F.lit(1), F.lit(shards)),
                    lambda i: F.aggregate(F.slice("sent", 1, i), F.lit(0).cast("long"),
                                          lambda a, b: a + b)).alias("until"))
    # The cell's own permutation; its first rows go to shard 0, the next to shard 1, ...
    turn = F.row_number().over(Window.partitionBy("cell").orderBy(hashed(2), "key"))
    sent = dealt.withColumn("turn", turn).join(matrix, "cell").select(
        "row", "key", F.size(F.filter("until", lambda end: end < F.col("turn"))).alias("shard"),
        F.pmod(hashed(3), F.lit(pieces)).alias("piece"))
    # Each shard is permuted in pieces; the pieces' sizes give where each begins.
    begins = sent.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "piece",
        (F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")).alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy(hashed(4), "key"))
    return sent.withColumn("place", place).join(begins, ["shard", "piece"]).select(
        "row.*", "shard", (F.col("begin") + F.col("place") - 1).alias("slot"))
