"""A uniform random shuffle of all documents into shards of exact sizes.

Rows lie in blocks.  How many rows of each block go to each shard is drawn
first, from the distribution that a uniform shuffle gives these counts.  The
draws run down a tree: a group of blocks gets its counts, then deals them to its
parts, each by a multivariate hypergeometric draw from the room that is left.
Groups of a level are dealt by different tasks.  Then every block permutes its own
rows and deals them out by its counts, the shards take what they are sent, and
permute it again.  No step sorts or gathers all rows.

Every draw and order comes from hashes of the seed and the block or the row, so a
task that runs again deals alike, and the same rows give the same shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from somnus.session import checkpoint_root

BLOCK_ROWS = 100_000
CELL_ROWS = 50_000
PARTS = 64  # blocks, or groups of blocks, that one group deals to


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(good: Column, bad: Column, picks: Column, key: Column) -> Column:
    """How many of ``picks`` places, taken without return, are among the ``good`` ones; ``key`` seeds the draw.

    Walks from the mode of the distribution up, then down.  The weight of a count
    follows from its neighbour's, and each count replaces the one held with the
    probability of its share in the weights so far.  The walk covers 12 standard
    deviations and 40 counts either way; what lies beyond weighs less than the
    rounding of the sum.
    """
    def draw(p):
        good, bad, picks, key = p["good"], p["bad"], p["picks"], p["key"]
        above = lambda k: (good - k) * (picks - k) / ((k + 1) * (bad - picks + k + 1))  # weight of k + 1 against k
        below = lambda k: k * (bad - picks + k) / ((good - k + 1) * (picks - k + 1))    # weight of k - 1 against k

        def walk(steps, start, move, ratio):
            def visit(at, i):
                total = at["total"] + at["weight"]
                chance = F.shiftrightunsigned(F.xxhash64(key, F.lit(move), i), 11) * F.lit(2.0 ** -53)
                return F.struct((at["k"] + move).alias("k"), (at["weight"] * ratio(at["k"])).alias("weight"),
                                total.alias("total"),
                                F.when(chance * total < at["weight"], at["k"]).otherwise(at["held"]).alias("held"))
            return F.aggregate(steps, start, visit)

        state = lambda k, weight, total, held: F.struct(
            k.alias("k"), weight.alias("weight"), total.alias("total"), held.alias("held"))
        places = F.greatest(good + bad, F.lit(1.0))
        low, high = F.greatest(picks - bad, F.lit(0.0)), F.least(good, picks)
        mode = F.least(high, F.greatest(low, F.floor((picks + 1) * ((good + 1) / (good + bad + 2))).cast("double")))
        spread = F.sqrt(picks * (good / places) * (bad / places) * ((places - picks) / F.greatest(places - 1, F.lit(1.0))))
        steps = F.sequence(F.lit(0).cast("long"), F.ceil(F.least(12 * spread + 40, high - low)).cast("long"))
        return _with(F.struct(mode.alias("mode"), steps.alias("steps")), lambda m: _with(
            walk(m["steps"], state(m["mode"], F.lit(1.0), F.lit(0.0), m["mode"]), 1.0, above),
            lambda up: walk(m["steps"], state(m["mode"] - 1, below(m["mode"]), up["total"], up["held"]), -1.0, below)["held"]))

    numbers = [c.cast("double").alias(n) for c, n in ((good, "good"), (bad, "bad"), (picks, "picks"))]
    return _with(F.struct(*numbers, key.alias("key")), draw).cast("long")


def deal(parts: Column, room: Column, key: Column) -> Column:
    """(block, sent) of every part in turn, drawn from the room that the parts before it left in each shard."""
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)

    def one_part(room, part):
        def one_shard(at, shard):
            free = room[shard]
            take = hypergeometric(free, at["places"] - free, at["left"], F.xxhash64(key, part["block"], shard))
            return _with(take, lambda t: F.struct((at["left"] - t).alias("left"), (at["places"] - free).alias("places"),
                                                  F.concat(at["sent"], F.array(t)).alias("sent")))
        start = F.struct(part["rows"].alias("left"), total(room).alias("places"),
                         F.array().cast("array<bigint>").alias("sent"))
        return F.aggregate(F.sequence(F.lit(0), F.size(room) - 1), start, one_shard)["sent"]

    def next_part(at, part):
        return _with(one_part(at["room"], part), lambda sent: F.struct(
            F.zip_with(at["room"], sent, lambda free, n: free - n).alias("room"),
            F.concat(at["dealt"], F.array(F.struct(part["block"].alias("block"), sent.alias("sent")))).alias("dealt")))

    start = F.struct(room.alias("room"), F.array().cast("array<struct<block: bigint, sent: array<bigint>>>").alias("dealt"))
    return F.aggregate(parts, start, next_part)["dealt"]


def exchange_counts(blocks: DataFrame, n_blocks: int, shards: int, seed: int = 0, parts: int = PARTS) -> DataFrame:
    """(block, sent): rows that each block sends to each shard, drawn as a uniform shuffle would.

    ``blocks`` holds (block, rows) with blocks from 0 to ``n_blocks`` - 1; blocks
    without rows may be missing.  Shard sizes differ by one at most; the first
    shards are the larger ones.
    """
    if n_blocks <= 1:
        size = lambda s: (F.floor(F.col("rows") / shards) + (F.lit(s) < F.col("rows") % shards).cast("long")).cast("long")
        return blocks.select("block", F.array(*map(size, range(shards))).alias("sent"))
    groups = blocks.groupBy(F.floor(F.col("block") / parts).alias("group")).agg(
        F.sum("rows").alias("rows"), F.array_sort(F.collect_list(F.struct("block", "rows"))).alias("parts"))
    room = exchange_counts(groups.select(F.col("group").alias("block"), "rows"), -(-n_blocks // parts), shards, seed, parts)
    return (groups.join(room.select(F.col("block").alias("group"), F.col("sent").alias("room")), "group")
            .select(F.inline(deal(F.col("parts"), F.col("room"), F.xxhash64(F.lit(seed), F.lit(n_blocks))))))


def shuffle_to_shards(docs: DataFrame, shards: int, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
                      block_rows: int = BLOCK_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    Shards are 0 to ``shards`` - 1 and their row counts differ by one at most;
    slots run from 0 without a gap and are the order within the shard.  ``size``
    is the text's UTF-8 bytes plus 8 for the id.  A null text counts as empty.
    Null ids are shuffled like any other; rows with equal id and text may swap
    places, which changes nothing.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    data = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = docs.select(docs[doc_id].alias("doc_id"), (F.octet_length(data) + 8).cast("long").alias("size"),
                       F.crc32(data.cast("binary")).alias("text_crc32"),
                       F.xxhash64(F.lit(seed), docs[doc_id], data).alias("h")).checkpoint()
    n_rows = rows.count()
    blocks = max(shards, -(-n_rows // block_rows))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "h"), F.lit(blocks)))
    counts = rows.groupBy("block").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    sent = exchange_counts(counts, blocks, shards, seed)

    # each block permutes its rows; the first ranks go to shard 0, the next to shard 1, and so on
    local = rows.withColumn("r", F.row_number().over(Window.partitionBy("block").orderBy(
        F.xxhash64(F.lit(2), "h"), "h", "doc_id")) - 1)
    ends = F.transform("sent", lambda _, s: F.aggregate(F.slice("sent", 1, s + 1), F.lit(0).cast("long"), lambda a, b: a + b))
    dealt = (local.join(sent.select("block", ends.alias("ends")), "block")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("r"))))
             .select("doc_id", "size", "text_crc32", "h", "shard")
             .withColumn("again", F.xxhash64(F.lit(3), "h")).checkpoint())

    # each shard permutes what it got: cells of a random order, so that many tasks share a shard
    cells = max(1, -(-n_rows // (shards * cell_rows)))
    dealt = dealt.withColumn("cell", F.pmod(F.xxhash64(F.lit(4), "h"), F.lit(cells)))
    sizes = dealt.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("again", "h", "doc_id")) - 1
    return (dealt.withColumn("place", place).join(starts, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))
