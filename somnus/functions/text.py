"""Text normalisation.

``trim`` in Spark SQL removes only the space character (U+0020) from both
ends, which is exactly the cleaning rule of the staging layer: tabs and
newlines at the ends, and any inner text, are kept.
"""

from pyspark.sql import Column, functions as F


def trim_spaces(c) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def lower_trim(c) -> Column:
    return F.lower(trim_spaces(c))


def upper_trim(c) -> Column:
    return F.upper(trim_spaces(c))
