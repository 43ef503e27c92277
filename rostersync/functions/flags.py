"""Helpers for the ``userAccountControl`` attribute, a bitmask stored as a decimal string."""

from __future__ import annotations

from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F


class AccountFlag(IntFlag):
    """Known account flags, with their Active Directory values."""

    SCRIPT = 1
    DISABLED = 2
    HOMEDIR_REQUIRED = 8
    PASSWORD_NOT_REQUIRED = 32
    NORMAL_ACCOUNT = 512
    PASSWORD_NEVER_EXPIRES = 65536
    TRUSTED_FOR_DELEGATION = 524288
    PASSWORD_EXPIRED = 8388608


# A new account has no password yet, so it starts disabled.
NEW_ACCOUNT_FLAGS = AccountFlag.NORMAL_ACCOUNT | AccountFlag.DISABLED


def parse_flags(text: Column) -> Column:
    """Parse the bitmask as a bigint. Returns null unless the text is 1 to 18 digits."""
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


def has_flag(flags: Column, flag: AccountFlag) -> Column:
    """Check whether ``flag`` is set. Returns null if ``flags`` is null."""
    return flags.bitwiseAND(flag.value) != 0


def unknown_bits(flags: Column) -> Column:
    """Return the bitmask with all ``AccountFlag`` bits cleared."""
    return flags.bitwiseAND(~sum(flag.value for flag in AccountFlag))
