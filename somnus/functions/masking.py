"""Role-dependent masking of personal data.

Privileged roles see values as stored; every other role (unknown names and a
missing role included) sees a fixed mask for text and null for dates.  This
is a projection applied when publishing a view, not access control.
"""

from pyspark.sql import Column, functions as F

# Roles allowed to see personal data, matched exactly.
PRIVILEGED_ROLES = ("DE_ROLE", "ACCOUNTADMIN", "SYSADMIN")
MASK_TEXT = "****MASKED****"


def is_privileged(role) -> bool:
    return role in PRIVILEGED_ROLES


def mask_string(c, role) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col if is_privileged(role) else F.lit(MASK_TEXT)


def mask_date(c, role) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col if is_privileged(role) else F.lit(None).cast("date")
