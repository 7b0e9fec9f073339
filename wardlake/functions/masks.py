"""Column masks that hide protected values from unprivileged users."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, split_part, substring

from wardlake.functions.text import mask_except_last_four

Mask = Callable[[Column], Column]

MASKED_SSN = "***-**-****"


def mask_ssn(_: Column) -> Column:
    """Return a constant mask, which also hides whether the SSN is null."""
    return lit(MASKED_SSN)


def mask_email(email: Column) -> Column:
    """Mask an email address, keeping the local part's first two characters and the domain."""
    local_part, domain = (split_part(email, lit("@"), lit(index)) for index in (1, 2))
    return concat(substring(local_part, 1, 2), lit("***@"), domain)


def mask_phone(phone: Column) -> Column:
    """Mask a phone number, keeping the last four characters."""
    return mask_except_last_four("***-***-", phone)


def mask_name(name: Column) -> Column:
    """Mask a name, keeping the first character."""
    return concat(substring(name, 1, 1), lit("****"))
