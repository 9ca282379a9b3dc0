"""Personnel-number normalisation and pseudonymous hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storylens import settings


def normalize_gpn(raw: Column, width: int = settings.GPN_WIDTH) -> Column:
    """Canonical personnel number: trimmed, one trailing '.0' removed, blank as NULL,
    left-padded with zeros to ``width``; longer values stay whole."""
    t = F.regexp_replace(F.trim(raw), r"\.0\z", "")
    t = F.nullif(t, F.lit(""))
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def sha256_hex(value: Column, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text, NULL for NULL.

    An optional secret salt is prepended; unsalted hashes of short numbers can be
    reversed by enumeration, so results are pseudonymous, not anonymous.
    """
    text = value if salt is None else F.concat(F.lit(salt), value)
    return F.sha2(text, 256)


def person_hash(raw_gpn: Column, salt: str | None = None) -> Column:
    """Pseudonymous person key: the hash of the normalised personnel number."""
    return sha256_hex(normalize_gpn(raw_gpn), salt)


def is_identifier_column(name: str) -> bool:
    """Columns that carry a raw personnel number or an email address."""
    return name.lower() in {"gpn", "email", "cp_gpn", "cp_email", "e_mail_address"}
