"""Pattern and keyword rules of the labelling cascade.

``\\z`` ends a whole-value match, since Java's ``$`` also matches before a final
line break; ``\\s`` and ``\\w`` match ASCII only.  Both rule lists are data: callers may pass their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude within +-90 and longitude within +-180, optional sign and fraction.
LAT = r"[+-]?(90(\.0+)?|[1-8][0-9](\.[0-9]+)?|[0-9](\.[0-9]+)?)"
LON = r"[+-]?(180(\.0+)?|1[0-7][0-9](\.[0-9]+)?|[1-9][0-9](\.[0-9]+)?|[0-9](\.[0-9]+)?)"

# (label, Java regular expression) in the order they are tried.
PATTERN_RULES = [
    # starts with a 3-3-4 digit number, optional country code and separators
    ("phone_number", r"^(\+[0-9]{1,2}\s)?\(?[0-9]{3}\)?[\s.-]?[0-9]{3}[\s.-]?[0-9]{4}"),
    # five digits, optionally a hyphen and four more, as the whole value
    ("zip_code", r"^[0-9]{5}(-[0-9]{4})?\z"),
    # starts with "(lat, lon)" in range
    ("lat_lon_cord", r"^\(" + LAT + r",\s*" + LON + r"\)"),
    # a dotted host with optional scheme and path, or an embedded http(s) URL
    ("website", r"(?i)(^(https?://)?[\w.-]+\.[\w.-][\w.~:/?#\[\]@!$&'()*+,;=-]+\z)"
                r"|(https?://[!-_a-z])"),
]

# (label, exact values, substrings) in the order they are tried; case-sensitive.
KEYWORD_RULES = [
    ("other", ["-"], []),
    ("park_playground", [], ["PARK"]),
    ("business_name", [], ["INC", "LLC"]),
    ("school_name", [], ["SCHOOL", "ACADEMY", "CAMPUS"]),
]


def label_by_pattern(value: Column, rules=PATTERN_RULES) -> Column:
    """Label of the first matching pattern, else NULL (NULL values give NULL)."""
    expr = F.lit(None).cast("string")
    for label, pattern in reversed(rules):
        expr = F.when(value.rlike(pattern), F.lit(label)).otherwise(expr)
    return F.when(value.isNotNull(), expr)


def label_by_keyword(value: Column, rules=KEYWORD_RULES) -> Column:
    """Label of the first keyword rule that holds, else NULL."""
    expr = F.lit(None).cast("string")
    for label, exact, contains in reversed(rules):
        cond = F.lit(False)
        for word in exact:
            cond = cond | (value == F.lit(word))
        for word in contains:
            cond = cond | value.contains(word)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return F.when(value.isNotNull(), expr)


def label_by_rules(value: Column) -> Column:
    """Pattern label, else keyword label, else NULL."""
    return F.coalesce(label_by_pattern(value), label_by_keyword(value))


def _pattern(label: str) -> str:
    return dict(PATTERN_RULES)[label]


def detect_phone(value: Column) -> Column:
    """The value starts with a 3-3-4 digit telephone number."""
    return value.rlike(_pattern("phone_number"))


def detect_zip(value: Column) -> Column:
    """The whole value is a five-digit ZIP code, optionally ZIP+4."""
    return value.rlike(_pattern("zip_code"))


def detect_lat_lon(value: Column) -> Column:
    """The value starts with an in-range ``(latitude, longitude)`` pair."""
    return value.rlike(_pattern("lat_lon_cord"))


def detect_website(value: Column) -> Column:
    """The whole value is a dotted host name, or it contains an http(s) URL."""
    return value.rlike(_pattern("website"))
