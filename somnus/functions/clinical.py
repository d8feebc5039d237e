"""Clinical classifications."""

from pyspark.sql import Column, functions as F

# Apnea-hypopnea index bands (events per hour): below 5 normal, below 15 mild,
# below 30 moderate, otherwise severe; a missing score is 'unknown'.
SEVERITY_BANDS = (("normal", 5.0), ("mild", 15.0), ("moderate", 30.0))
SEVERE = "severe"
UNKNOWN = "unknown"

# Appointment types that count as a follow-up visit.
FOLLOW_UP_TYPES = ("follow_up", "cpap_followup")


def severity_category(ahi) -> Column:
    score = F.col(ahi) if isinstance(ahi, str) else ahi
    expr = F.when(score.isNull() | F.isnan(score), F.lit(UNKNOWN))
    for band, upper in SEVERITY_BANDS:
        expr = expr.when(score < upper, F.lit(band))
    return expr.otherwise(F.lit(SEVERE))


def is_follow_up_type(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isin(*FOLLOW_UP_TYPES)
