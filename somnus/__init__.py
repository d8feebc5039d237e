"""Clinic operations analytics on Apache Spark.

Loads the landing exports of a chain of sleep clinics (patients, appointments,
sleep studies, clinician notes, billing and two lookup tables), applies the
incremental load rules, cleans the rows into staging views, builds a star
schema with a clinic-by-month KPI mart, masks personal data per role and runs
the data-quality checks.  Every step is a DataFrame job planned by Catalyst.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
