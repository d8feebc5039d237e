"""Detection and redaction of e-mail addresses and phone numbers in free text.

Patterns (Java regular expressions, evaluated inside the JVM):

* e-mail: a run of characters other than blanks and '@', then '@', then such
  a run holding a dot that is not its last character;
* phone: a maximal run of 10 or 11 ASCII digits where consecutive digits are
  separated by at most two of space, '.', '-', '(' and ')'.
"""

from pyspark.sql import Column, functions as F

SEP = r"[ .\-()]"
# Digit run of exactly 10 or 11 digits that cannot be extended on either side.
PHONE_CORE = (r"(?<![0-9]" + SEP + r"{0,2})[0-9](?:" + SEP + r"{0,2}[0-9]){9,10}(?!"
              + SEP + r"{0,2}[0-9])")
# For redaction a directly preceding '+' or '(' belongs to the span.
PHONE_SPAN = r"(?:[+(](?=[0-9]))?" + PHONE_CORE
EMAIL_FIND = r"[^\s@]+@[^\s@]*\.[^\s@]"
# For redaction the whole blank-delimited run holding '@' and a later dot goes.
EMAIL_SPAN = r"(?<!\S)\S*@\S*\.\S*"
REDACTION_MARK = "[REDACTED]"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def has_email(c) -> Column:
    return _col(c).rlike(EMAIL_FIND)


def has_phone(c) -> Column:
    return _col(c).rlike(PHONE_CORE)


def redact(c):
    """(redacted text, number of spans replaced); e-mail spans go first."""
    text = _col(c)
    no_email = F.regexp_replace(text, EMAIL_SPAN, REDACTION_MARK)
    redacted = F.regexp_replace(no_email, PHONE_SPAN, REDACTION_MARK)
    count = (F.regexp_count(text, F.lit(EMAIL_SPAN))
             + F.regexp_count(no_email, F.lit(PHONE_SPAN)))
    return redacted, F.coalesce(count.cast("long"), F.lit(0).cast("long"))
