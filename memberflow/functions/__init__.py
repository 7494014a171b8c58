"""Column -> Column functions built from Spark's native expressions."""

from memberflow.functions.birthday import birthday_status, valid_birthday
from memberflow.functions.email import (
    email_domain,
    email_provider,
    email_rejection_reason,
    provider_class,
    repair_email,
)
from memberflow.functions.ip import class_c_label, ip_class, ip_first_octet, ip_prefix_label, octet_value
from memberflow.functions.numbers import strict_integer
from memberflow.functions.time import epoch_month_start, epoch_timestamp, epoch_year, utc_date, utc_wall_clock

__all__ = [
    "birthday_status",
    "valid_birthday",
    "email_domain",
    "email_provider",
    "email_rejection_reason",
    "provider_class",
    "repair_email",
    "class_c_label",
    "ip_class",
    "ip_first_octet",
    "ip_prefix_label",
    "octet_value",
    "strict_integer",
    "epoch_month_start",
    "epoch_timestamp",
    "epoch_year",
    "utc_date",
    "utc_wall_clock",
]
