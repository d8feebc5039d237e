"""Role-specific projections of the patient dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from somnus.functions.masking import mask_date, mask_string


def masked_dim_patients(dim_patients: DataFrame, role) -> DataFrame:
    """The dimension as ``role`` sees it: same rows and columns, contact data masked."""
    return dim_patients.withColumns({
        "date_of_birth": mask_date("date_of_birth", role),
        "email_hash": mask_string("email_hash", role),
        "phone_hash": mask_string("phone_hash", role),
    }).select(*dim_patients.columns)


def publish_masked_views(dim_patients: DataFrame, roles) -> dict:
    """Register one temporary view per role, named ``dim_patients_<role>``."""
    names = {}
    for role in roles:
        name = f"dim_patients_{str(role).lower()}"
        masked_dim_patients(dim_patients, role).createOrReplaceTempView(name)
        names[role] = name
    return names
