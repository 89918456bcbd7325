"""Code tables of the source systems and a helper to decode them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

# Label for a code or name that is missing or not recognised.
MISSING = "n/a"
# Label for a flag that is missing or not recognised.
UNKNOWN = "Unknown"

# CRM marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender codes.
CRM_GENDER = {"F": "Female", "M": "Male"}
# ERP gender codes; the ERP also sends the words themselves.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Category maintenance flag, matched exactly.
MAINTENANCE_FLAG = {"Y": "Yes", "N": "No"}
# The same flag where the ERP ships it as words or codes, matched exactly.
MAINTENANCE_WORDS = {"Y": "Yes", "Yes": "Yes", "N": "No", "No": "No"}
# Country codes that stand for a full country name, matched case-sensitively.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Values the gold model documents as allowed.
ALLOWED_MARITAL_STATUS = ("Single", "Married")
ALLOWED_GENDER = ("Male", "Female")
ALLOWED_MAINTENANCE = ("Yes", "No")


def lookup(key: Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map ``key`` through ``mapping``; anything else, NULL included, gives ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == code, label) if expr is None else expr.when(key == code, label)
    return expr.otherwise(F.lit(default))
