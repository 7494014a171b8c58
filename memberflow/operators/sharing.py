"""A copy of the member export that can be shared: pseudonyms for people, the same reports."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.time import epoch_year
from memberflow.schema import MEMBER_COLUMNS

#: Turns in which the halves of an id are changed; four make a sound map, the rest are a margin.
ROUNDS = 8


def with_id_pseudonyms(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Replace each number above 0 in ``columns`` by another one above 0, the same in all of them; all else stays.

    This is a keyed one-to-one map of the numbers below 2^63: each is split into
    a half of 31 and one of 32 bits, and the halves are changed in turn by a
    digest of the other.  Every turn is a projection of its own, as in a single
    expression each digest would be written out once for every later use.
    """
    names, ids = rows.columns, {**{c: F.col(c) for c in columns}, "zero": F.lit(0).cast("long")}
    high, low = {c: f"_high_{c}" for c in ids}, {c: f"_low_{c}" for c in ids}
    rows = rows.withColumns({high[c]: F.shiftright(value, 32) for c, value in ids.items()})
    rows = rows.withColumns({low[c]: value.bitwiseAND(F.lit((1 << 32) - 1)) for c, value in ids.items()})
    for turn in range(ROUNDS):
        changed, other, bits = (high, low, 31) if turn % 2 else (low, high, 32)
        digest = lambda c: F.sha2(F.concat(F.lit(f"{key}{turn}:"), F.col(other[c]).cast("string")), 256)
        number = lambda c: F.conv(F.substring(digest(c), 1, 8), 16, 10).cast("long").bitwiseAND(F.lit((1 << bits) - 1))
        rows = rows.withColumns({changed[c]: F.col(changed[c]).bitwiseXOR(number(c)) for c in ids})
    joined = {c: F.shiftleft(F.col(high[c]), 32).bitwiseOR(F.col(low[c])) for c in ids}
    # The one number that would become 0 takes the place that 0 leaves free.
    new = {c: F.when(joined[c] == 0, joined["zero"]).otherwise(joined[c]) for c in columns}
    rows = rows.withColumns({c: F.when(F.col(c) > 0, new[c]).otherwise(F.col(c)) for c in columns})
    # Passed on by a generator, so that a filter on an id is not moved before the turns, with a copy of them all.
    return rows.select(F.inline(F.array(F.struct(*names))))


def text_pseudonym(key: str, text: Column) -> Column:
    """A text of 64 hexadecimal digits for each text; NULL and empty text stay.

    It is hashed twice, so that no digest can be extended to that of a longer text.
    """
    once = F.sha2(F.concat(F.lit(key), text), 256)
    return F.when(text != "", F.sha2(F.concat(F.lit(key), once), 256)).otherwise(text)


def shareable_members(members: DataFrame, secret: str) -> DataFrame:
    """Every member with pseudonyms for ids, names and the part of the address before the ``@``.

    Equal values get equal pseudonyms and different ones different ones, so the
    member reports come out the same but for referrers' names.  Sign-up times
    are cut to the year and IP addresses to three octets; those with a ``:``
    become ``unknown``.

    The same secret gives the same pseudonyms.  Who knows it can test guesses
    of a name or an id, so keep it away from those who get the copy, and from
    Spark's event logs: plans hold keys derived from it.
    """
    key = {kind: hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest() for kind in ("id", "name", "email")}
    email, ip = F.col("email"), F.col("ip_address")
    user = F.substring_index(email, "@", 1)
    octets = F.substring_index(ip, ".", 3)
    shared = {
        "name": text_pseudonym(key["name"], F.col("name")),
        "email": F.concat(text_pseudonym(key["email"], user), F.substr(email, F.length(user) + 1)),
        "joined": F.unix_date(F.make_date(epoch_year(F.col("joined")), F.lit(1), F.lit(1))).cast("long") * 86400,
        "ip_address": F.when(F.contains(ip, F.lit(":")), F.lit("unknown"))
        .when(octets != ip, F.concat(octets, F.lit(".0")))
        .otherwise(ip),
    }
    rows = members.select(*[shared.get(c, F.col(c)).alias(c) for c in MEMBER_COLUMNS])
    return with_id_pseudonyms(rows, key["id"], ["member_id", "referred_by"])
