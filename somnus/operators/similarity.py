"""Near-duplicate detection with banded MinHash over word shingles.

Each text becomes the set of its runs of ``k`` consecutive words (lower-cased,
split on white space; a text of fewer than ``k`` words is one shingle).
Texts with identical shingle sets are collapsed first, so exact copies cost
one signature.  Each shingle is hashed once in the JVM (xxhash64); the
``bands * rows`` MinHash values are then computed per Arrow batch with NumPy
(universal hashing of the 64-bit shingle hashes), which is far cheaper than
that many interpreted higher-order expressions per row; two sets become
candidates when all ``rows`` values of any band agree, which for Jaccard
similarity s happens with probability 1 - (1 - s^rows)^bands.  Candidates
are verified with the exact Jaccard index, so every reported pair is exact;
only pairs that never share a band can be missed.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T


WHITESPACE = re.compile(r"[ \t\n\x0b\f\r]+")


def _shingles_of(text: str, k: int) -> list:
    words = [w for w in WHITESPACE.split(text.lower()) if w]
    if len(words) < k:
        return [" ".join(words)]
    return sorted({" ".join(words[i:i + k]) for i in range(len(words) - k + 1)})


def shingle_sets(df: DataFrame, text_col: str, k: int = 5) -> DataFrame:
    """Add ``shingles``: the sorted distinct k-word shingles of the text (per Arrow batch)."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _shingles_of(t, k) for t in texts])

    return df.withColumn("shingles", shingles(F.col(text_col)))


MERSENNE_61 = (1 << 61) - 1


def _hash_family(n_hashes: int, seed: int = 20240101):
    rng = np.random.default_rng(seed)
    a = rng.integers(1, MERSENNE_61, size=n_hashes, dtype=np.uint64)
    b = rng.integers(0, MERSENNE_61, size=n_hashes, dtype=np.uint64)
    return a, b


def _mod_mersenne(x):
    x = (x & np.uint64(MERSENNE_61)) + (x >> np.uint64(61))
    return np.where(x >= np.uint64(MERSENNE_61), x - np.uint64(MERSENNE_61), x)


def _mulmod(a, x):
    """(a * x) mod 2^61-1 for 61-bit values, exact, using 32-bit limbs."""
    a_lo, a_hi = a & np.uint64(0xFFFFFFFF), a >> np.uint64(32)
    x_lo, x_hi = x & np.uint64(0xFFFFFFFF), x >> np.uint64(32)
    lo = a_lo * x_lo                      # < 2^64
    mid = a_lo * x_hi + a_hi * x_lo       # < 2^62
    hi = a_hi * x_hi                      # < 2^58
    # a*x = hi*2^64 + mid*2^32 + lo, and 2^61 = 1 (mod p)
    mid_lo, mid_hi = mid & np.uint64((1 << 29) - 1), mid >> np.uint64(29)
    total = (_mod_mersenne(lo) + (mid_lo << np.uint64(32)) + mid_hi + (hi << np.uint64(3)))
    return _mod_mersenne(_mod_mersenne(total))


def minhash_signature(shingle_hashes, n_hashes: int):
    """Column of ``n_hashes`` MinHash values from an array of 64-bit shingle hashes."""
    a, b = _hash_family(n_hashes)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        out = []
        for hs in hashes:
            x = _mod_mersenne(np.asarray(hs, dtype=np.int64).view(np.uint64))
            values = _mod_mersenne(_mulmod(a[:, None], x[None, :]) + b[:, None])
            out.append(values.min(axis=1).astype(np.int64))
        return pd.Series(out)

    return signature(shingle_hashes)


def near_duplicate_pairs(df: DataFrame, id_col: str, text_col: str, threshold: float = 0.7,
                         k: int = 5, bands: int = 20, rows: int = 5) -> DataFrame:
    """(id_a, id_b, similarity) with id_a < id_b and exact Jaccard >= threshold."""
    from somnus.session import ship_package, stored
    ship_package(df.sparkSession)
    sets = shingle_sets(df.select(id_col, text_col), text_col, k)
    # shingles go on as 64-bit hashes, and a set is known by two hashes of them
    hashed = sets.select(F.col(id_col).alias("id"),
                         F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s))).alias("shingles"))
    members = stored(hashed.select("id", "shingles", F.xxhash64("shingles").alias("k1"),
                                   F.xxhash64(F.lit(1), "shingles").alias("k2")), "shingles")
    groups = (members.groupBy("k1", "k2").agg(F.min("id").alias("set_id"), F.first("shingles").alias("shingles"))
              .withColumn("sig", minhash_signature(F.col("shingles"), bands * rows)))
    groups = stored(groups, "signatures")  # read by both sides of the band join and by the verification
    member_of = members.join(groups.select("k1", "k2", "set_id"), ["k1", "k2"]).select("id", "set_id")

    band_keys = groups.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows)))).alias("band", "key"))
    a, b = band_keys.alias("a"), band_keys.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                         & (F.col("a.set_id") < F.col("b.set_id")))
                  .select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb")).distinct())
    shingles = groups.select("set_id", "shingles")
    scored = (candidates
              .join(shingles.select(F.col("set_id").alias("sa"), F.col("shingles").alias("xa")), "sa")
              .join(shingles.select(F.col("set_id").alias("sb"), F.col("shingles").alias("xb")), "sb")
              .withColumn("similarity", F.size(F.array_intersect("xa", "xb"))
                          / F.size(F.array_union("xa", "xb")))
              .where(F.col("similarity") >= threshold).select("sa", "sb", "similarity"))
    ma = member_of.select(F.col("set_id").alias("sa"), F.col("id").alias("ia"))
    mb = member_of.select(F.col("set_id").alias("sb"), F.col("id").alias("ib"))
    across = (scored.join(ma, "sa").join(mb, "sb")
              .select(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"),
                      "similarity"))
    m1, m2 = member_of.alias("m1"), member_of.alias("m2")
    same = (m1.join(m2, (F.col("m1.set_id") == F.col("m2.set_id")) & (F.col("m1.id") < F.col("m2.id")))
            .select(F.col("m1.id").alias("id_a"), F.col("m2.id").alias("id_b"),
                    F.lit(1.0).alias("similarity")))
    return across.unionByName(same)
