"""One standard form per name, and births summed over its spellings."""

import unicodedata

from signalyard.functions.text import standard_form
from signalyard.operators.names import standardized_spellings

COMPOSED, DECOMPOSED = "Zo\u00eb", "Zoe\u0308"


def test_standard_form():
    assert standard_form(None) is None and standard_form("  \t") == ""
    assert standard_form(DECOMPOSED) == standard_form(f" {COMPOSED.lower()}\n") == "ZOË"
    assert standard_form("straße mid  dle") == "STRASSE MID  DLE"
    assert standard_form("\x1fAna") == "\x1fANA"  # a control character, not white space
    # Upper case can take a letter apart, so the result is composed again.
    assert all(unicodedata.is_normalized("NFC", standard_form(chr(c))) for c in range(0x250))


def test_births_and_spellings(spark):
    rows = [
        (2000, COMPOSED, "A", "F", 5), (2000, DECOMPOSED, "A", "F", 6), (2000, f" {COMPOSED.upper()}", "B", "f ", 7),
        (2000, COMPOSED, "B", "f", 1), (2001, COMPOSED, "A", "F", 2), (2000, None, "A", "F", 9), (2000, "", "A", None, 8),
        (2000, " ", "A", None, 1),
    ]
    silver = spark.createDataFrame(rows, "year int, first_name string, county string, sex string, count int")
    got = {(r.year, r.sex, r.first_name): (r.births, r.spellings) for r in standardized_spellings(silver).collect()}
    assert got == {
        (2000, "F", "ZOË"): (19, 3), (2001, "F", "ZOË"): (2, 1), (2000, "F", None): (9, 0), (2000, None, ""): (9, 2),
    }
