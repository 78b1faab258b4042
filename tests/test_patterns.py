"""The whole-line date and clock patterns agree with the arithmetic rules."""

import re

from tests import brute
from weft.functions.datetime import REAL_CLOCK, REAL_DATE


def _forms(n):
    return {str(n), f"{n:02d}"}


def test_real_date_pattern():
    pattern = re.compile(REAL_DATE)
    for year in (0, 4, 100, 400, 1900, 1996, 2000, 2004, 2013, 2016, 2100, 2400, 9996, 9999):
        for month in range(0, 14):
            for day in range(0, 33):
                for d in _forms(day):
                    for m in _forms(month):
                        text = f"{d}_{m}_{year:04d}"
                        assert bool(pattern.fullmatch(text)) == (brute.real_date(text) is not None), text


def test_real_clock_pattern():
    pattern = re.compile(REAL_CLOCK)
    for h in range(0, 26):
        for mi in (0, 5, 30, 59, 60, 61):
            for s in (0, 9, 59, 60):
                for hh in _forms(h):
                    for mm in _forms(mi):
                        for ss in _forms(s):
                            text = f"{hh}_{mm}_{ss}"
                            assert bool(pattern.fullmatch(text)) == (brute.real_time(text) is not None), text
