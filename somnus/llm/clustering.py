"""Exact k-means over many vectors, with bounds that spare most distances.

A vector remembers its two nearest centroids, an upper bound of the distance to
the first and a lower bound of the distance to all others.  While the bounds
stay apart, a round costs it nothing.  Otherwise the search starts at the closer
of the two and walks that centroid's neighbours, nearest first, inside a ball
that shrinks as soon as a closer centroid is met.  Bounds only exclude; what is
left is compared by squared distances in whole numbers, so results don't depend
on rounding or on how Spark deals out the rows.

Vectors stand in blocks, one row for a few thousand, next to what is remembered.
A round reads the blocks, writes them anew with the sums of their clusters, and
moves the centroids by these sums; a lost executor repeats its blocks of one round.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from somnus.session import run_folder, ship_package

BLOCK = 8192
SLACK = 1e-9  # relative; far above the rounding of the bounds, which only exclude


class Centroids:
    """Whole-number centroids, and for each the others by distance."""

    def __init__(self, places: np.ndarray, before: Centroids | None = None):
        self.places = places
        self.apart = np.sqrt(np.array([((places - p) ** 2).sum(axis=1) for p in places], float))
        others = self.apart.copy()
        np.fill_diagonal(others, -1)
        self.order = np.argsort(others, axis=1, kind="stable")[:, 1:]
        self.gap = np.take_along_axis(self.apart, self.order[:, :1], 1)[:, 0] if len(places) > 1 else np.array([np.inf])
        moved = np.zeros(len(places)) if before is None else np.sqrt(((places - before.places) ** 2).sum(axis=1))
        self.moved = moved * (1 + SLACK)
        self.others_moved = np.array([np.delete(self.moved, c).max(initial=0) for c in range(len(places))])

    def squared(self, values: np.ndarray, number: np.ndarray) -> np.ndarray:
        difference = values - self.places[number]
        return np.einsum("ij,ij->i", difference, difference)


def nearest(values: np.ndarray, state: tuple[np.ndarray, ...] | None, centroids: Centroids) -> tuple[np.ndarray, ...]:
    """(nearest centroid, second nearest, upper bound, lower bound) of every vector; of equal distances the smaller number.

    ``state`` is what the call for the centroids before returned.
    """
    count = len(centroids.places)
    if state is None:
        state = (np.zeros(len(values), np.int32), np.full(len(values), min(1, count - 1), np.int32),
                 np.full(len(values), np.inf), np.zeros(len(values)))
    near, second, upper, lower = (x.copy() for x in state)
    if count == 1:
        return near, second, upper, lower
    upper += centroids.moved[near]
    lower -= centroids.others_moved[near]

    def unsettled(rows):
        return rows[upper[rows] * (1 + SLACK) >= np.maximum(lower[rows], centroids.gap[near[rows]] / 2) * (1 - SLACK)]

    rows = unsettled(np.arange(len(values)))
    upper[rows] = np.sqrt(centroids.squared(values[rows], near[rows]))
    rows = unsettled(rows)
    first, other = near[rows], second[rows]
    d1, d2 = centroids.squared(values[rows], first), centroids.squared(values[rows], other)
    swap = (d2 < d1) | (d2 == d1) & (other < first)
    first, other = np.where(swap, other, first), np.where(swap, first, other)
    d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
    start, known, radius = first.copy(), other.copy(), np.sqrt(d1)
    left = np.arange(len(rows))
    for neighbour in range(count - 1):
        met = centroids.order[start[left], neighbour]
        inside = centroids.apart[start[left], met] * (1 - SLACK) <= radius[left] + np.sqrt(d2[left])
        left, met = left[inside], met[inside]
        if not len(left):
            break
        at, met = left[met != known[left]], met[met != known[left]]
        d = centroids.squared(values[rows[at]], met)
        best = (d < d1[at]) | (d == d1[at]) & (met < first[at])
        runner_up = ~best & (d < d2[at])
        a, b = at[best], at[runner_up]
        other[a], d2[a], first[a], d1[a] = first[a], d1[a], met[best], d[best]
        other[b], d2[b] = met[runner_up], d[runner_up]
    near[rows], second[rows], upper[rows], lower[rows] = first, other, np.sqrt(d1), np.sqrt(d2)
    return near, second, upper, lower


_STATE = [("near", np.int32), ("second", np.int32), ("upper", np.float64), ("lower", np.float64)]
_PARTS = "parts array<struct<cluster: int, members: long, inertia: long, sums: array<long>>>"


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Rows (ids, whole numbers) of up to ``BLOCK`` vectors."""
    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0)),
                     pa.array([part.column(1).flatten().to_numpy().astype("<i8").tobytes()], pa.binary())],
                    names=["ids", "numbers"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(pack, f"ids array<{kind}>, numbers binary")


def _round(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    """The blocks with every vector's state for these centroids, and members, squared distances and sums of each cluster."""
    width = centroids.places.shape[1]

    def work(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                values = np.frombuffer(row.column("numbers")[0].as_py(), "<i8").reshape(-1, width)
                state = None
                if "near" in row.schema.names:
                    state = tuple(np.frombuffer(row.column(name)[0].as_py(), kind) for name, kind in _STATE)
                state = nearest(values, state, centroids)
                order = np.argsort(state[0], kind="stable")
                clusters, first, members = np.unique(state[0][order], return_index=True, return_counts=True)
                sums = np.add.reduceat(values[order], first)
                inertia = np.add.reduceat(centroids.squared(values, state[0])[order], first)
                parts = [{"cluster": c, "members": m, "inertia": d, "sums": s} for c, m, d, s in zip(
                    clusters.tolist(), members.tolist(), inertia.tolist(), sums.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row.column("ids"), row.column("numbers"),
                     *(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, (_, kind) in zip(state, _STATE)),
                     pa.array([parts], pa.list_(pa.struct([("cluster", pa.int32()), ("members", pa.int64()),
                                                           ("inertia", pa.int64()), ("sums", pa.list_(pa.int64()))])))],
                    names=["ids", "numbers", *(name for name, _ in _STATE), "parts"])

    ids = blocks.schema["ids"].dataType.simpleString()
    return blocks.drop("parts").mapInArrow(
        work, f"ids {ids}, numbers binary, near binary, second binary, upper binary, lower binary, {_PARTS}")


def _totals(blocks: DataFrame, width: int) -> list:
    """A row for each cluster with members: their number, squared distances and componentwise sums."""
    exact = "decimal(38,0)"
    parts = blocks.select(F.explode("parts").alias("p")).select("p.*")
    return parts.groupBy("cluster").agg(
        F.sum("members").alias("members"), F.sum(F.col("inertia").cast(exact)).alias("inertia"),
        F.array(*[F.sum(F.col("sums")[i].cast(exact)) for i in range(width)]).alias("sums")).collect()


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, width: int, scale: int = 1024, seed: int = 0,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    A vector is usable if it has ``width`` components, none null, NaN or
    infinite; others get no row.  Component x counts as floor(scale * x), which
    must stay below 2^27 in size.  The first centroids are the vectors whose ids
    have the smallest SHA-256 behind the seed.  A centroid moves to the floor of
    its members' mean; without members it stays.  Equal vectors are clustered
    alike, a null id is kept, and with fewer vectors than ``clusters`` each
    starts a cluster.  Distances are squared; the hash covers the final
    centroid's components in decimal, joined by commas.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col("x")
    usable = (vectors.select(vectors[vec_id].alias("id"), vectors[embedding].cast("array<double>").alias("x"))
              .where((F.size(x) == width) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))
              .select("id", F.transform(x, lambda c: F.floor(c * scale)).alias("numbers")))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = usable.orderBy(name.asc_nulls_last(), "numbers").limit(clusters).collect()
    kind = usable.schema["id"].dataType.simpleString()
    if not starts:
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    folder = run_folder(spark, "clusters")
    _blocks(usable, width).write.parquet(f"{folder}/start")
    blocks, last = spark.read.parquet(f"{folder}/start"), f"{folder}/start"
    centroids = Centroids(np.array([r["numbers"] for r in starts], np.int64))
    for number in range(rounds + 1):
        _round(blocks, centroids).write.parquet(f"{folder}/{number}")
        _remove(spark, last)
        blocks, last = spark.read.parquet(f"{folder}/{number}"), f"{folder}/{number}"
        totals = _totals(blocks, width)
        places = centroids.places.copy()
        for r in totals:
            places[r["cluster"]] = [int(s) // r["members"] for s in r["sums"]]
        if number == rounds or (places == centroids.places).all():
            break
        centroids = Centroids(places, centroids)

    whole = sum(int(r["inertia"]) for r in totals)
    of_cluster = spark.createDataFrame(
        [(r["cluster"], int(r["inertia"]), whole, sha256(",".join(map(str, centroids.places[r["cluster"]])).encode()).hexdigest())
         for r in totals], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                near = np.frombuffer(batch.column(2)[i].as_py(), np.int32)
                values = np.frombuffer(batch.column(1)[i].as_py(), "<i8").reshape(-1, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i].values, pa.array(near), pa.array(centroids.squared(values, near))],
                    names=["vec_id", "cluster", "distance"])

    return (blocks.select("ids", "numbers", "near").mapInArrow(unpack, f"vec_id {kind}, cluster int, distance long")
            .join(F.broadcast(of_cluster), "cluster")  # a row for each cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
