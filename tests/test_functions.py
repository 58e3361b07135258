"""Unit tests for column expressions."""

from __future__ import annotations

import hashlib
import math
import uuid
from datetime import date, datetime

import pytest

from sensorloom.functions import text, times
from sensorloom.settings import DayRange
from tests.support.rows import guid

# Falls in a DST gap: the test session's time zone skipped from 00:00 to 01:00 on this date.
DST_GAP_TIME = datetime(2021, 9, 5, 0, 30)


def test_rejects_invalid_window_size_and_date_range():
    with pytest.raises(ValueError, match="at least one minute"):
        times.tumbling_window_start("time", 0)
    with pytest.raises(ValueError, match="before it starts"):
        DayRange(date(2021, 9, 2), date(2021, 9, 1))
