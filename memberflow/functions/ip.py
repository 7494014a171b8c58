"""IPv4 text helpers: first octet, Class C test, three-octet prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, after trimming blanks.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def ip_first_octet(ip: Column) -> Column:
    """Text before the first '.', or the whole value when it has none."""
    return F.substring_index(ip, ".", 1)


def octet_value(octet: Column) -> Column:
    """Numeric value of an octet's text, ignoring surrounding blanks; NULL for other text."""
    t = F.trim(octet, F.lit(" \t"))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("decimal(38,0)"))


def is_class_c(ip: Column) -> Column:
    v = octet_value(ip_first_octet(ip))
    return F.coalesce(v.between(192, 223), F.lit(False))


def class_c_label(ip: Column) -> Column:
    """``193.x.x.x`` for a Class C address (first octet 192-223), else NULL."""
    octet = ip_first_octet(ip)
    return F.when(is_class_c(ip), F.concat(octet, F.lit(".x.x.x")))


def ip_prefix_label(ip: Column) -> Column:
    """Text before the third '.', followed by '.x'; NULL for NULL or empty input."""
    return F.when(ip.isNotNull() & (ip != ""), F.concat(F.substring_index(ip, ".", 3), F.lit(".x")))


def ip_class(octet: Column) -> Column:
    """Address class of a first octet: A, B, C, D, E or invalid."""
    v = octet_value(octet)
    return (
        F.when(v.between(0, 127), F.lit("A"))
        .when(v.between(128, 191), F.lit("B"))
        .when(v.between(192, 223), F.lit("C"))
        .when(v.between(224, 239), F.lit("D"))
        .when(v.between(240, 255), F.lit("E"))
        .otherwise(F.lit("invalid"))
    )
