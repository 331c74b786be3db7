"""Small hand-built table pairs with one row per edge case.

All names and values are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

LEFT_SCHEMA = "id bigint, name string, amount decimal(9,2), city string"
RIGHT_SCHEMA = "ID bigint, NAME string, AMOUNT decimal(9,2), TOWN string"

# id, left (name, amount) or None, right (name, amount) or None
CASES = [
    (1, ("Al", 10), ("Al", 10)),  # equal
    (2, ("Bo", 20), (" Bo ", 20)),  # padding only
    (3, ("Cy", 30), ("Cy", 31)),  # changed value
    (4, (None, 40), (None, 40)),  # both NULL
    (5, (None, 50), ("", 50)),  # NULL against empty string
    (6, ("Di", 60), None),  # left only
    (7, None, ("Jo", 70)),  # right only
    (9, ("Fa", 90), ("FA", 90)),  # letter case
    (10, ("Gu", 100), ("Gu", 100)),  # differs only in the renamed column
    (11, ("Hy", 110), ("Hy\t", 110)),  # a tab is not trimmed
    (None, ("Io", 0), ("Io", 0)),  # NULL key
]


def edge_pair(spark):
    """The edge-case pair: ``city`` and ``TOWN`` are Oslo except TOWN is Rome for id 10;
    id 8 appears twice on the left and once on the right."""
    left, right = [], []
    for key, lv, rv in CASES:
        if lv is not None:
            left.append((key, lv[0], Decimal(lv[1]), "Oslo"))
        if rv is not None:
            right.append((key, rv[0], Decimal(rv[1]), "Rome" if key == 10 else "Oslo"))
    left += [(8, "Ed", Decimal(80), "Oslo")] * 2
    right += [(8, "Ed", Decimal(80), "Oslo")]
    return spark.createDataFrame(left, LEFT_SCHEMA), spark.createDataFrame(right, RIGHT_SCHEMA)
