"""Detect date formats in workbook cells and convert serial dates to text."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta

from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

# IDs of the date and time formats predefined by the OOXML standard.
BUILT_IN_DATE_FORMATS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

# Matches quoted and escaped literals, padding, and bracketed sections other than elapsed-time tokens.
_NON_DATE_TOKEN_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE | re.DOTALL
)
_DATE_TOKEN_PATTERN = re.compile("[ymdhs]", re.IGNORECASE)


def is_date_format(code: str) -> bool:
    return bool(_DATE_TOKEN_PATTERN.search(_NON_DATE_TOKEN_PATTERN.sub("", code)))


def format_serial_date(serial: str, use_1904_epoch: bool) -> str:
    """Format an Excel serial date as a timestamp to the nearest second, or return it unchanged if invalid."""
    try:
        days = float(serial)
        # The 1900 date system includes the nonexistent leap day 29 February 1900.
        epoch = (
            datetime(1904, 1, 1)
            if use_1904_epoch
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))).isoformat(
            " "
        )
    except (OverflowError, ValueError):
        return serial
