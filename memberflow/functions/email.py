"""E-mail repair, domain extraction and provider classification.

The rules work on the stored text: case and blanks are kept, and a
repaired address is accepted without further checks.

* NULL is rejected, as is an address that holds nothing but ``@`` from its
  first ``@`` on (``a@``, ``a@@``, ``@``).
* With two or more ``@``, the last ``@`` and the text between it and the
  previous ``@`` are removed: ``a@j@x.org`` becomes ``a@x.org`` and
  ``a@b@c@x.org`` becomes ``a@b@x.org``.
* With exactly one ``@``, the address is accepted unchanged when a ``.``
  follows the ``@``; otherwise it is rejected, as is text without ``@``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider names for the three brands, matched as substrings of the domain.
BRANDS = [("gmail", "Gmail"), ("yahoo", "Yahoo"), ("hotmail", "Hotmail")]
BIG_PROVIDERS = ["Gmail", "Yahoo", "Hotmail"]
OTHERS = "Others"
REJECTED = "Rejected"


def _at_count(email: Column) -> Column:
    return F.length(email) - F.length(F.replace(email, F.lit("@"), F.lit("")))


def _only_at_tail(email: Column, ats: Column) -> Column:
    """True when everything from the first '@' on is '@' (all '@' sit in that tail)."""
    return (ats > 0) & (F.length(email) - F.instr(email, "@") + 1 == ats)


def repair_email(email: Column) -> Column:
    """The corrected address, or NULL when the address is rejected.

    Written with plain string functions (no regular expression), so the
    rules stay cheap wherever the optimizer inlines them.  With n >= 2
    '@', the text before the (n-1)-th '@' is joined by '@' to the text
    after the last one.
    """
    ats = _at_count(email)
    head = F.call_function("substring_index", email, F.lit("@"), ats - 1)
    after_last = F.substring_index(email, "@", -1)
    return (
        F.when(email.isNull() | _only_at_tail(email, ats), F.lit(None).cast("string"))
        .when(ats >= 2, F.concat(head, F.lit("@"), after_last))
        .when((ats == 1) & (F.instr(after_last, ".") > 0), email)
    )


def email_rejection_reason(email: Column) -> Column:
    """Why an address is rejected: null, only_at, no_at or no_dot; NULL if accepted."""
    ats = _at_count(email)
    return (
        F.when(email.isNull(), F.lit("null"))
        .when(_only_at_tail(email, ats), F.lit("only_at"))
        .when(ats == 0, F.lit("no_at"))
        .when((ats == 1) & (F.instr(F.substring_index(email, "@", -1), ".") == 0), F.lit("no_dot"))
    )


def email_domain(corrected: Column) -> Column:
    """Text after the first ``@`` up to the next ``@`` or the end."""
    return F.when(
        F.instr(corrected, "@") > 0, F.split_part(corrected, F.lit("@"), F.lit(2))
    ).otherwise(corrected)


def email_provider(tld: Column) -> Column:
    """First-match provider class of a domain, case-sensitive.

    Brands outrank suffixes; ``.edu.`` and ``.gov.`` domains are labelled
    with the suffix from the first occurrence, such as ``.edu.au``.
    """
    expr = None
    for needle, label in BRANDS:
        cond = F.instr(tld, needle) > 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    edu, gov = F.instr(tld, ".edu."), F.instr(tld, ".gov.")
    return (
        expr.when(tld.endswith(".edu"), F.lit(".edu"))
        .when(edu > 0, F.substring(tld, edu, F.length(tld)))
        .when(tld.endswith(".gov"), F.lit(".gov"))
        .when(gov > 0, F.substring(tld, gov, F.length(tld)))
        .when(tld.isNotNull(), F.lit(OTHERS))
    )


def provider_class(email: Column) -> Column:
    """Provider of a raw address, or ``Rejected`` when it cannot be repaired."""
    return F.coalesce(email_provider(email_domain(repair_email(email))), F.lit(REJECTED))
