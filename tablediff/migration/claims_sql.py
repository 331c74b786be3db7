"""DuckDB SQL stating what the claim-line reconciliation jobs return, for testing them.

Views ``claim_src`` and ``claim_tgt`` hold the tables. Nested values are rendered the way
Spark casts them to text: arrays as ``[a, b]`` and structs as ``{street, city, postcode}``,
with ``null`` for NULL elements and fields.
"""

from __future__ import annotations

# The compared claim columns in upper-cased name order: legacy name, migrated name, kind
# ('s' text, trimmed; 'a' array of text; 'st' claimant struct; 'i' int widened to bigint;
# 'd' double; '' other). The attribute map and the migration timestamp are left out.
CLAIM_COLUMNS = [
    ("cause_code", "Cause_Code", "s"),
    ("claimant", "Claimant", "st"),
    ("claim_id", "Claim_Id", ""),
    ("claim_status", "Claim_Status", "s"),
    ("coverage_codes", "Coverage_Codes", "a"),
    ("currency", "Currency", "s"),
    ("handler_notes", "Handler_Notes", "s"),
    ("id_policy_version", "Id_Policy_Version", ""),
    ("line_no", "Line_No", "i"),
    ("paid_amount", "Paid_Amount", "d"),
    ("reported_ts", "Reported_Ts", ""),
    ("reserve_amount", "Reserve_Amount", ""),
]
# the loss date, a date on the legacy side and a midnight timestamp once migrated
LOSS_DATE = ("loss_date", "Loss_Dt", "t")
CLAIM_COLUMNS_RENAMED = sorted(CLAIM_COLUMNS + [LOSS_DATE], key=lambda c: c[0].upper())
KEY_JOIN = "l.claim_id = r.Claim_Id AND l.line_no = r.Line_No"


def _norm(alias: str, name: str, kind: str) -> str:
    x = f"{alias}.{name}"
    if kind == "s":
        return f"trim({x}, ' ')"
    if kind == "i":
        return f"CAST({x} AS BIGINT)"
    if kind == "t":
        return f"CAST({x} AS TIMESTAMP)"
    return x


def _text(alias: str, name: str, kind: str) -> str:
    x = f"{alias}.{name}"
    if kind == "s":
        return x
    if kind == "d":
        return f"CASE WHEN isnan({x}) THEN 'NaN' ELSE CAST({x} AS VARCHAR) END"
    if kind == "a":
        return f"('[' || array_to_string(list_transform({x}, lambda e: coalesce(e, 'null')), ', ') || ']')"
    if kind == "st":
        fields = " || ', ' || ".join(f"coalesce({x}.{f}, 'null')" for f in ("street", "city", "postcode"))
        return f"CASE WHEN {x} IS NULL THEN NULL ELSE '{{' || {fields} || '}}' END"
    return f"CAST({x} AS VARCHAR)"


def _same(c) -> str:
    return f"({_norm('l', c[0], c[2])} IS NOT DISTINCT FROM {_norm('r', c[1], c[2])})"


def _verdict(c) -> str:
    return f"CASE WHEN {_same(c)} THEN 'SAME' ELSE 'DIFF' END"


def _cells(columns) -> str:
    items = ", ".join(
        f"{{'COL_NM': '{c[0].upper()}', 'VAL_1': {_text('l', c[0], c[2])}, "
        f"'VAL_2': {_text('r', c[1], c[2])}, 'COMP': {_verdict(c)}, 'SAME_TEXT': "
        f"{_text('l', c[0], c[2])} = {_text('r', c[1], c[2])}}}"
        for c in columns
    )
    return f"[{items}]"


_PAIRS = f"FROM claim_src l JOIN claim_tgt r ON {KEY_JOIN}"


def _rows(alias: str, side: int) -> str:
    return ", ".join(f"{_norm(alias, c[side], c[2])} AS {c[0]}" for c in CLAIM_COLUMNS)


_NAMES = ", ".join(c[0] for c in CLAIM_COLUMNS)
_ONE_SIDED = f"""
WITH l AS (SELECT DISTINCT {_rows('l', 0)} FROM claim_src l),
     r AS (SELECT DISTINCT {_rows('r', 1)} FROM claim_tgt r)
SELECT 'Fab' AS src, {_NAMES} FROM (SELECT * FROM l EXCEPT SELECT * FROM r) a
UNION ALL
SELECT 'SAS' AS src, {_NAMES} FROM (SELECT * FROM r EXCEPT SELECT * FROM l) b"""

CLAIM_ONE_SIDED_ROWS = _ONE_SIDED

CLAIM_ONE_SIDED_ROWS_SORTED = _ONE_SIDED + "\nORDER BY claim_id NULLS FIRST, line_no NULLS FIRST, src"

CLAIM_PAIRS_SIDE_BY_SIDE = f"""
SELECT l.claim_id, l.line_no, {', '.join(
    f'l.{c[0]} AS {c[0]}_t1, r.{c[1]} AS {c[1]}_t2, {_verdict(c)} AS {c[0].upper()}_cmp'
    for c in CLAIM_COLUMNS)}
{_PAIRS}"""

CLAIM_CELLS = f"""
SELECT claim_id, line_no, c.COL_NM, c.VAL_1, c.VAL_2, c.COMP FROM (
  SELECT l.claim_id, l.line_no, UNNEST({_cells(CLAIM_COLUMNS)}) AS c {_PAIRS}
) x"""

CLAIM_LOSS_DATE_CELLS = f"""
SELECT claim_id, CAST(line_no AS BIGINT) AS line_no, c.COL_NM, c.VAL_1, c.VAL_2, c.COMP FROM (
  SELECT l.claim_id, l.line_no, UNNEST({_cells([LOSS_DATE])}) AS c {_PAIRS}
) x"""

CLAIM_SAME_CELLS_WITH_OTHER_TEXT = f"""
SELECT claim_id, line_no, c.COL_NM, c.VAL_1, c.VAL_2 FROM (
  SELECT l.claim_id, l.line_no, UNNEST({_cells(CLAIM_COLUMNS_RENAMED)}) AS c {_PAIRS}
) x
WHERE c.COMP = 'SAME' AND c.VAL_1 IS NOT NULL AND c.VAL_2 IS NOT NULL AND NOT c.SAME_TEXT"""

CLAIM_MISMATCH_CELLS = f"""
SELECT claim_id, line_no, c.COL_NM, c.VAL_1, c.VAL_2 FROM (
  SELECT l.claim_id, l.line_no, UNNEST({_cells(CLAIM_COLUMNS_RENAMED)}) AS c {_PAIRS}
) x
WHERE c.COMP = 'DIFF'"""

CLAIM_PAIRS_ON_LOSS_DATE = """
SELECT l.claim_id, CAST(l.line_no AS BIGINT) AS line_no, l.loss_date, r.Loss_Dt AS loss_ts
FROM claim_src l JOIN claim_tgt r
  ON l.claim_id = r.Claim_Id AND l.line_no = r.Line_No AND CAST(l.loss_date AS TIMESTAMP) = r.Loss_Dt"""

CLAIM_FIRST_CLAIM_ROWS_ON_ITS_DATE = """
WITH k AS (SELECT min(claim_id) AS k FROM claim_src),
     d AS (SELECT min(s.loss_date) AS d FROM claim_src s, k WHERE s.claim_id = k.k AND s.line_no = 1)
SELECT 'left' AS side, s.claim_id, CAST(s.line_no AS BIGINT) AS line_no
FROM claim_src s, k, d WHERE s.claim_id = k.k AND s.loss_date = d.d
UNION ALL
SELECT 'right', t.Claim_Id, t.Line_No
FROM claim_tgt t, k, d WHERE t.Claim_Id = k.k AND t.Loss_Dt = CAST(d.d AS TIMESTAMP)"""


_R_ROWS = ", ".join(f"{_norm('l', c[0], c[2])} AS {c[0]}" for c in CLAIM_COLUMNS_RENAMED)
_T_ROWS = ", ".join(f"{_norm('r', c[1], c[2])} AS {c[0]}" for c in CLAIM_COLUMNS_RENAMED)
_PAIR_DIFFS = " + ".join(f"CASE WHEN {_same(c)} THEN 0 ELSE 1 END" for c in CLAIM_COLUMNS_RENAMED)

CLAIM_RECONCILIATION_SCORECARD = f"""
WITH l AS (SELECT {_R_ROWS} FROM claim_src l),
     r AS (SELECT {_T_ROWS} FROM claim_tgt r),
     p AS (SELECT {_PAIR_DIFFS} AS d {_PAIRS})
SELECT (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM l)) AS left_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r)) AS right_distinct,
       (SELECT count(*) FROM (SELECT * FROM l EXCEPT SELECT * FROM r)) AS left_only,
       (SELECT count(*) FROM (SELECT * FROM r EXCEPT SELECT * FROM l)) AS right_only,
       (SELECT count(*) FROM p) AS matched_pairs,
       (SELECT count(*) FROM p WHERE d > 0) AS pairs_with_diff,
       (SELECT coalesce(sum(d), 0) FROM p) AS diff_cells"""

CLAIM_ONE_SIDED_LINE_KEYS = """
SELECT DISTINCT 'left' AS side, claim_id, CAST(line_no AS BIGINT) AS line_no FROM claim_src l
WHERE NOT EXISTS (SELECT 1 FROM claim_tgt r WHERE r.Claim_Id = l.claim_id AND r.Line_No = l.line_no)
UNION ALL
SELECT DISTINCT 'right', Claim_Id, Line_No FROM claim_tgt r
WHERE NOT EXISTS (SELECT 1 FROM claim_src l WHERE r.Claim_Id = l.claim_id AND r.Line_No = l.line_no)"""

CLAIM_CELL_COUNTS_BY_COLUMN = f"""
SELECT c.COL_NM, count(*) FILTER (WHERE c.COMP = 'DIFF') AS diff_cells,
       count(*) FILTER (WHERE c.COMP = 'SAME') AS same_cells
FROM (SELECT UNNEST({_cells(CLAIM_COLUMNS_RENAMED)}) AS c {_PAIRS}) x GROUP BY c.COL_NM"""
