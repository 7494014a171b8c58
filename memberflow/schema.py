"""Member schema, column lists and header normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven member columns in export order.
MEMBER_COLUMNS = [
    "member_id",
    "name",
    "email",
    "joined",
    "ip_address",
    "posts",
    "bday_day",
    "bday_month",
    "bday_year",
    "members_profile_views",
    "referred_by",
]

# Declared type of every member column in the typed master table.
MEMBER_TYPES = {
    "member_id": T.LongType(),
    "name": T.StringType(),
    "email": T.StringType(),
    "joined": T.LongType(),
    "ip_address": T.StringType(),
    "posts": T.IntegerType(),
    "bday_day": T.IntegerType(),
    "bday_month": T.IntegerType(),
    "bday_year": T.IntegerType(),
    "members_profile_views": T.IntegerType(),
    "referred_by": T.LongType(),
}

# Numeric columns in the order their conversion is checked.
NUMERIC_COLUMNS = [
    "member_id",
    "joined",
    "posts",
    "bday_day",
    "bday_month",
    "bday_year",
    "members_profile_views",
    "referred_by",
]


MEMBER_SCHEMA = T.StructType([T.StructField(c, MEMBER_TYPES[c], True) for c in MEMBER_COLUMNS])



def normalize_headers(df: DataFrame, suffix: str = "") -> DataFrame:
    """Trim blanks around every column name, optionally adding a suffix."""
    return df.toDF(*[c.strip() + suffix for c in df.columns])


def cast_by_name(df: DataFrame, schema: T.StructType = MEMBER_SCHEMA) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    Binding is by name, so files whose columns come in another order still
    load correctly.  Missing columns raise an analysis error.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
