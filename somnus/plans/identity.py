"""Patients registered more than once, merged into one record per person.

Two records are taken for one person when first name, date of birth and, but
for a typing error, last name agree; without a usable date of birth the phone
must agree instead.  A shared e-mail or phone alone proves nothing: families
share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from somnus.functions.keys import digits_only
from somnus.operators.graph import connected_components
from somnus.operators.sinks import VersionedTable
from somnus.plans.patients import MIN_PHONE_DIGITS
from somnus.session import stored

PLACEHOLDER_BIRTH = "1900-01-01"


def _letters(c):
    return F.regexp_replace(F.lower(c), r"[^\p{L}]", "")


def _spellings(name):
    """The name and every form of it that lacks one letter.

    Two names that differ by a missing, an added, a wrong or a swapped letter have
    one of these in common, so they meet on a key and nobody is compared in pairs.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(name)),
                          lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.array_append(F.when(F.length(name) > 2, without).otherwise(F.array().cast("array<string>")), name))


def person_keys(patients: DataFrame) -> DataFrame:
    """(patient_id, key): records that share a key are one person."""
    born = F.when(F.col("date_of_birth") != F.lit(PLACEHOLDER_BIRTH).cast("date"), F.col("date_of_birth"))
    phone = F.when(F.length(digits_only("phone")) >= MIN_PHONE_DIGITS, digits_only("phone"))
    named = (patients.select("patient_id", _letters("first_name").alias("first"), _letters("last_name").alias("last"),
                             born.alias("born"), phone.alias("phone"))
             .where("first <> '' and last <> ''")
             .select("patient_id", "first", "born", "phone", F.explode(_spellings(F.col("last"))).alias("spelling")))
    by_birth = named.where("born is not null").select("patient_id", F.xxhash64("first", "spelling", "born").alias("key"),
                                                      F.xxhash64(F.lit(1), "born", "spelling", "first").alias("key2"))
    # a phone only links records whose known dates of birth agree: a son may bear his father's name
    home = ["first", "spelling", "phone"]
    reached = named.where("phone is not null")
    agreed = (reached.groupBy(*home).agg(F.min("born").alias("low"), F.max("born").alias("high"),
                                         F.count_if(F.col("born").isNull()).alias("undated"))
              .where("undated > 0 and (low is null or low = high)").select(*home))
    by_phone = reached.join(agreed, home).select("patient_id", F.xxhash64(F.lit(2), *home).alias("key"),
                                                 F.xxhash64(F.lit(3), *reversed(home)).alias("key2"))
    return by_birth.unionByName(by_phone).select("patient_id", F.struct("key", "key2").alias("key"))


def person_of_each(patients: DataFrame) -> DataFrame:
    """(patient_id, person_id) for every record; the person is its smallest patient_id."""
    linked = connected_components(stored(person_keys(patients), "person-keys"), "patient_id", "key")
    return (patients.select("patient_id").distinct().join(linked, "patient_id", "left")
            .select("patient_id", F.coalesce("component", "patient_id").alias("person_id")))


def merged_patients(patients: DataFrame, persons: DataFrame) -> DataFrame:
    """One record per person with the latest known value of each field."""
    recent = F.struct("updated_at", "created_at", "patient_id")
    fields = [c for c in patients.columns if c != "patient_id"]
    return (patients.join(persons, "patient_id").groupBy("person_id")
            .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), recent)).alias(c) for c in fields],
                 F.count_distinct("patient_id").alias("records")))


def merge_duplicate_patients(patients: DataFrame, root: str) -> DataFrame:
    """Publish ``persons`` (one merged record each) and ``patient_persons`` below ``root``; returns the latter.

    ``patients`` holds one row per patient_id, with updated_at and created_at.
    """
    spark = patients.sparkSession
    mapping, merged = VersionedTable(spark, f"{root}/patient_persons"), VersionedTable(spark, f"{root}/persons")
    mapping.replace(person_of_each(patients), skip_empty=False)
    merged.replace(merged_patients(patients, mapping.read()), skip_empty=False)
    return mapping.read()
