"""Surrogate keys and one-way hashes of contact details."""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c) -> Column:
    """Lower-case hex MD5 of the UTF-8 natural key; null stays null."""
    return F.md5(_col(c))


def digits_only(c) -> Column:
    """The ASCII digits of a text, in order ('' when there are none)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def hash_email(c) -> Column:
    """SHA-256 hex of an address that staging already trimmed and lower-cased."""
    return F.sha2(_col(c), 256)


def hash_phone(c) -> Column:
    """SHA-256 hex of the phone's digits, so '(555) 010-0000' and '555.010.0000' agree.

    Country codes and extensions stay part of the digits; a phone without
    digits hashes the empty string; a null phone stays null.
    """
    return F.sha2(digits_only(c), 256)
