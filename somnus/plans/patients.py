"""Patient state: current version, dated version history and linked identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from somnus.functions.keys import digits_only
from somnus.operators.graph import connected_components
from somnus.plans.staging import stg_patients

PATIENT_COLUMNS = ["patient_id", "first_name", "last_name", "date_of_birth", "gender", "email",
                   "phone", "clinic_id", "is_active", "created_at", "updated_at"]
MIN_PHONE_DIGITS = 10


def latest_patients(landing_patients: DataFrame) -> DataFrame:
    """The most recently updated version of every patient, cleaned as in staging.

    All deliveries count, late ones included.  A null updated_at ranks below
    any value; ties go to the later delivery.  ``max_by`` is merged map-side,
    so a patient with very many rows never lands whole in one task.
    """
    cleaned = stg_patients(landing_patients, carry=("received_at",))
    # created_at only breaks ties left by identical update and delivery times
    best = F.max_by(F.struct(*PATIENT_COLUMNS[1:]),
                    F.struct("updated_at", "received_at", "created_at"))
    return (cleaned.groupBy("patient_id").agg(best.alias("v"))
            .select("patient_id", *[F.col(f"v.{c}").alias(c) for c in PATIENT_COLUMNS[1:]]))


def patient_history_scd2(landing_patients: DataFrame) -> DataFrame:
    """One row per (patient, updated_at) version with its validity interval."""
    cleaned = stg_patients(landing_patients.where(F.col("updated_at").isNotNull()),
                           carry=("received_at",))
    tracked = ("clinic_id", "email", "phone", "is_active")
    versions = (cleaned.groupBy("patient_id", "updated_at")
                .agg(F.max_by(F.struct(*tracked), F.col("received_at")).alias("v")))
    w = Window.partitionBy("patient_id").orderBy("updated_at")
    valid_to = F.lead("updated_at").over(w)
    return versions.select(
        "patient_id", F.row_number().over(w).cast("long").alias("version_no"),
        *[F.col(f"v.{c}").alias(c) for c in tracked],
        F.col("updated_at").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"))


def patient_identity_clusters(stg: DataFrame) -> DataFrame:
    """Patient ids linked through a shared e-mail or a shared phone of 10+ digits.

    Links are transitive: a cluster is a connected component of the graph of
    ids and contact values, however long the chain of links; no pairs are
    generated inside a shared value.
    """
    phone_digits = digits_only("phone")
    email_keys = stg.where(F.col("email").isNotNull()).select(
        "patient_id", F.concat(F.lit("e:"), F.col("email")).alias("key"))
    phone_keys = stg.where(F.length(phone_digits) >= MIN_PHONE_DIGITS).select(
        "patient_id", F.concat(F.lit("p:"), phone_digits).alias("key"))
    edges = email_keys.unionByName(phone_keys).distinct()
    labels = connected_components(edges, "patient_id", "key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("patient_id", F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("long")))
