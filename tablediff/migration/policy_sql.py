"""DuckDB SQL stating what the policy reconciliation jobs return, for testing them.

Each constant is one query over views named after the tables (``policy_src``,
``policy_tgt``, ``record_checks``, ``column_renames``). The SQL is written independently of
the Spark jobs: plain ``EXCEPT``, joins, ``UNNEST`` and ``GROUP BY``. DuckDB's ``trim(x, ' ')``
strips U+0020 only, like Spark's ``trim``; doubles are rendered as Spark renders them
(``NaN`` instead of DuckDB's ``nan``; no value in these tables needs exponent notation).
"""

from __future__ import annotations

from tablediff.functions.cells import WHITE_SPACE

# The compared policy columns in upper-cased name order: legacy name, migrated name and
# kind ('s' text, trimmed; 'd' double; 'i' int widened to bigint; '' other).
POLICY_COLUMNS = [
    ("currency", "CURRENCY", "s"),
    ("end_date", "END_DATE", ""),
    ("id_contract", "ID_CONTRACT", ""),
    ("id_policy_version", "ID_POLICY_VERSION", ""),
    ("installments", "INSTALLMENTS", "i"),
    ("insured_name", "INSURED_NAME", "s"),
    ("issue_ts", "ISSUE_TS", ""),
    ("is_renewal", "IS_RENEWAL", ""),
    ("modified_ts", "MODIFIED_TS", ""),
    ("policy_no", "POLICY_NO", "s"),
    ("premium", "PREMIUM", ""),
    ("product_code", "PRODUCT_CODE", "s"),
    ("remarks", "REMARKS", "s"),
    ("risk_score", "RISK_SCORE", "d"),
    ("start_date", "START_DATE", ""),
    ("status", "STATUS", "s"),
    ("sum_insured", "SUM_INSURED", "d"),
]
# the login column under its legacy name, matched once the migrated one is renamed
LOGIN_COLUMN = ("modified_by_login", "MODIFIEDBYLOGIN", "s")
# the policy key: version id, then contract id
KEY_JOIN = "l.id_policy_version = r.ID_POLICY_VERSION AND l.id_contract = r.ID_CONTRACT"


def _norm(alias: str, name: str, kind: str) -> str:
    x = f"{alias}.{name}"
    if kind == "s":
        return f"trim({x}, ' ')"
    if kind == "i":
        return f"CAST({x} AS BIGINT)"
    return x


def _text(alias: str, name: str, kind: str) -> str:
    x = f"{alias}.{name}"
    if kind == "s":
        return x
    if kind == "d":
        return f"CASE WHEN isnan({x}) THEN 'NaN' ELSE CAST({x} AS VARCHAR) END"
    return f"CAST({x} AS VARCHAR)"


def _same(lname: str, rname: str, kind: str) -> str:
    return f"({_norm('l', lname, kind)} IS NOT DISTINCT FROM {_norm('r', rname, kind)})"


def _verdict(lname: str, rname: str, kind: str) -> str:
    return f"CASE WHEN {_same(lname, rname, kind)} THEN 'SAME' ELSE 'DIFF' END"


def _rows(alias: str, side: int, columns) -> str:
    """Normalised columns of one side under the legacy names."""
    return ", ".join(f"{_norm(alias, c[side], c[2])} AS {c[0]}" for c in columns)


def _one_sided(columns, left_filter: str = "", right_filter: str = "") -> str:
    names = ", ".join(c[0] for c in columns)
    return f"""
WITH l AS (SELECT DISTINCT {_rows('l', 0, columns)} FROM policy_src l {left_filter}),
     r AS (SELECT DISTINCT {_rows('r', 1, columns)} FROM policy_tgt r {right_filter})
SELECT 'Fab' AS src, {names} FROM (SELECT * FROM l EXCEPT SELECT * FROM r) a
UNION ALL
SELECT 'SAS' AS src, {names} FROM (SELECT * FROM r EXCEPT SELECT * FROM l) b"""


def _cells(columns, where: str = "") -> str:
    """One struct per compared column of a key-matched pair."""
    items = ", ".join(
        f"{{'COL_NM': '{c[0].upper()}', 'VAL_1': {_text('l', c[0], c[2])}, "
        f"'VAL_2': {_text('r', c[1], c[2])}, 'COMP': {_verdict(c[0], c[1], c[2])}}}"
        for c in columns
    )
    return f"[{items}]"


def _long(columns, lead: str, source: str, only_diff: bool = False) -> str:
    keep = "WHERE c.COMP = 'DIFF'" if only_diff else ""
    return f"""
SELECT {lead}, c.COL_NM, c.VAL_1, c.VAL_2, c.COMP FROM (
  SELECT {lead.replace('x.', 'l.')}, UNNEST({_cells(columns)}) AS c {source}
) x {keep}"""


_PAIRS = f"FROM policy_src l JOIN policy_tgt r ON {KEY_JOIN}"
_KEYS = "x.id_policy_version, x.id_contract"

POLICY_ONE_SIDED_ROWS = _one_sided(POLICY_COLUMNS) + "\nORDER BY id_policy_version NULLS FIRST, src"

POLICY_ONE_SIDED_ROWS_WITHOUT_REMARKS = (
    _one_sided([c for c in POLICY_COLUMNS if c[0] != "remarks"]) + "\nORDER BY id_policy_version NULLS FIRST, src"
)

POLICY_ONE_SIDED_ROWS_RELABELLED = f"""
SELECT src, currency, end_date, id_contract, id_policy_version AS policy_version_id,
       installments, insured_name, issue_ts, is_renewal, modified_ts, policy_no,
       premium AS premium_amount, product_code, remarks, risk_score, start_date, status,
       sum_insured
FROM ({_one_sided(POLICY_COLUMNS)}) d
ORDER BY policy_version_id NULLS FIRST, src"""

POLICY_ONE_SIDED_ROWS_BY_PREMIUM = (
    _one_sided(POLICY_COLUMNS)
    + "\nORDER BY premium DESC NULLS LAST, id_policy_version ASC NULLS FIRST, src"
)

_RENAMED_COLUMNS = sorted(POLICY_COLUMNS + [LOGIN_COLUMN], key=lambda c: c[0].upper())

POLICY_ONE_SIDED_ROWS_RENAMED = _one_sided(_RENAMED_COLUMNS) + "\nORDER BY id_policy_version NULLS FIRST, src"

_NAMES = ", ".join(c[0] for c in POLICY_COLUMNS)

POLICY_LEFT_ONLY_ROWS = f"""
SELECT DISTINCT {_rows('l', 0, POLICY_COLUMNS)} FROM policy_src l
EXCEPT
SELECT DISTINCT {_rows('r', 1, POLICY_COLUMNS)} FROM policy_tgt r"""

POLICY_RIGHT_ONLY_ROWS = f"""
SELECT DISTINCT {_rows('r', 1, POLICY_COLUMNS)} FROM policy_tgt r
EXCEPT
SELECT DISTINCT {_rows('l', 0, POLICY_COLUMNS)} FROM policy_src l"""

POLICY_ROWS_TAGGED = f"""
SELECT 'Fab' AS src, {_rows('l', 0, POLICY_COLUMNS)} FROM policy_src l
UNION ALL
SELECT 'SAS' AS src, {_rows('r', 1, POLICY_COLUMNS)} FROM policy_tgt r"""

_ALL_COMMON = sorted(
    POLICY_COLUMNS + [("channel_name", "CHANNEL_NAME", ""), ("load_tag", "LOAD_TAG", "")],
    key=lambda c: c[0].upper(),
)
POLICY_ROWS_ON_COMMON_COLUMNS = f"""
SELECT 'left' AS side, {', '.join(f'l.{c[0]}' for c in _ALL_COMMON)} FROM policy_src l
UNION ALL
SELECT 'right' AS side, {', '.join(f'CAST(r.{c[1]} AS BIGINT)' if c[2] == 'i' else f'r.{c[1]}' for c in _ALL_COMMON)}
FROM policy_tgt r"""

POLICY_ROW_COUNTS = """
SELECT (SELECT count(*) FROM policy_src) AS row_cnt_1, (SELECT count(*) FROM policy_tgt) AS row_cnt_2"""

POLICY_ONE_SIDED_ROW_COUNT = f"SELECT count(*) AS diff_count FROM ({_one_sided(POLICY_COLUMNS)}) d"

POLICY_ROW_MULTIPLICITY_DIFF = f"""
WITH l AS (SELECT {_rows('l', 0, POLICY_COLUMNS)}, count(*) AS n FROM policy_src l GROUP BY ALL),
     r AS (SELECT {_rows('r', 1, POLICY_COLUMNS)}, count(*) AS n FROM policy_tgt r GROUP BY ALL)
SELECT {', '.join(f'coalesce(l.{c[0]}, r.{c[0]}) AS {c[0]}' for c in POLICY_COLUMNS)},
       coalesce(l.n, 0) AS cnt_1, coalesce(r.n, 0) AS cnt_2
FROM l FULL OUTER JOIN r ON {' AND '.join(f'l.{c[0]} IS NOT DISTINCT FROM r.{c[0]}' for c in POLICY_COLUMNS)}
WHERE coalesce(l.n, 0) <> coalesce(r.n, 0)"""

_RECORD = [c for name in ("premium", "status", "insured_name", "end_date", "remarks")
           for c in POLICY_COLUMNS if c[0] == name]


def _wide(columns) -> str:
    return ", ".join(
        f"l.{c[0]} AS {c[0]}_t1, r.{c[1]} AS {c[1]}_t2, {_verdict(c[0], c[1], c[2])} AS {c[1]}_cmp"
        for c in columns
    )


POLICY_RECORD_PAIRS_SIDE_BY_SIDE = f"""
SELECT l.id_policy_version, l.id_contract, {_wide(_RECORD)} {_PAIRS}"""

POLICY_CHANGED_RECORD_PAIRS = f"""
SELECT l.id_policy_version, l.id_contract, {_wide(_RECORD)} {_PAIRS}
WHERE NOT ({' AND '.join(_same(c[0], c[1], c[2]) for c in _RECORD)})"""

_STATUS_PREMIUM = [c for name in ("status", "premium") for c in POLICY_COLUMNS if c[0] == name]
POLICY_STATUS_PREMIUM_SIDE_BY_SIDE = f"""
SELECT l.id_policy_version, l.id_contract, {_wide(_STATUS_PREMIUM)} {_PAIRS}"""

_REMARKS_PREMIUM = [c for name in ("remarks", "premium") for c in POLICY_COLUMNS if c[0] == name]
POLICY_REMARKS_PREMIUM_CELLS = _long(_REMARKS_PREMIUM, _KEYS, _PAIRS)

POLICY_CELLS = _long(POLICY_COLUMNS, _KEYS, _PAIRS)

POLICY_CELLS_RENAMED = _long(_RENAMED_COLUMNS, _KEYS, _PAIRS)

POLICY_MISMATCH_CELLS = _long(POLICY_COLUMNS, _KEYS, _PAIRS, only_diff=True)

POLICY_MISMATCH_CELL_VALUES = f"""
SELECT id_policy_version, id_contract, COL_NM, VAL_1, VAL_2 FROM ({POLICY_MISMATCH_CELLS}) m"""

POLICY_CELL_COUNTS_BY_COLUMN = f"""
SELECT COL_NM, count(*) FILTER (WHERE COMP = 'DIFF') AS diff_cells,
       count(*) FILTER (WHERE COMP = 'SAME') AS same_cells
FROM ({POLICY_CELLS}) c GROUP BY COL_NM"""

_NULLS = ", ".join(
    f"{{'COL_NM': '{c[0].upper()}', 'ln': l.{c[0]} IS NULL, 'rn': r.{c[1]} IS NULL, "
    f"'same': {_same(c[0], c[1], c[2])}}}"
    for c in POLICY_COLUMNS
)
POLICY_NULL_BREAKDOWN = f"""
SELECT c.COL_NM,
  count(*) FILTER (WHERE c.ln AND c.rn) AS both_null,
  count(*) FILTER (WHERE c.ln AND NOT c.rn) AS left_null,
  count(*) FILTER (WHERE NOT c.ln AND c.rn) AS right_null,
  count(*) FILTER (WHERE NOT c.ln AND NOT c.rn AND c.same) AS same_value,
  count(*) FILTER (WHERE NOT c.ln AND NOT c.rn AND NOT c.same) AS diff_value
FROM (SELECT UNNEST([{_NULLS}]) AS c {_PAIRS}) x GROUP BY c.COL_NM"""

_TRIM_ONLY = ", ".join(
    f"{{'COL_NM': '{c[0].upper()}', 'VAL_1': l.{c[0]}, 'VAL_2': r.{c[1]}, "
    f"'keep': (l.{c[0]} IS DISTINCT FROM r.{c[1]}) AND {_same(c[0], c[1], c[2])}}}"
    for c in POLICY_COLUMNS
    if c[2] == "s"
)
POLICY_PADDING_ONLY_CELLS = f"""
SELECT id_policy_version, id_contract, c.COL_NM, c.VAL_1, c.VAL_2 FROM (
  SELECT l.id_policy_version, l.id_contract, UNNEST([{_TRIM_ONLY}]) AS c {_PAIRS}
) x WHERE c.keep"""

POLICY_MISMATCH_SUMMARY_BY_KEY = f"""
WITH lc AS (SELECT id_policy_version AS k0, id_contract AS k1, count(*) AS n FROM policy_src GROUP BY ALL),
     rc AS (SELECT ID_POLICY_VERSION AS k0, ID_CONTRACT AS k1, count(*) AS n FROM policy_tgt GROUP BY ALL),
     d AS (SELECT id_policy_version AS k0, id_contract AS k1, count(*) AS diff_cells,
                  list_sort(list_distinct(list(COL_NM))) AS cols
           FROM ({POLICY_MISMATCH_CELLS}) m GROUP BY ALL)
SELECT lc.k0 AS id_policy_version, lc.k1 AS id_contract, lc.n * rc.n AS pairs,
       coalesce(d.diff_cells, 0) AS diff_cells, coalesce(d.cols, []) AS diff_columns
FROM lc JOIN rc ON lc.k0 = rc.k0 AND lc.k1 = rc.k1
LEFT JOIN d ON d.k0 = lc.k0 AND d.k1 = lc.k1"""

POLICY_MISMATCHES_BY_PRODUCT_MONTH = f"""
SELECT trim(l.product_code, ' ') AS product_code, strftime(l.start_date, '%Y-%m') AS start_month,
       c.COL_NM, count(*) AS diff_cells
FROM (SELECT l.product_code, l.start_date, UNNEST({_cells(POLICY_COLUMNS)}) AS c {_PAIRS}) l
WHERE c.COMP = 'DIFF'
GROUP BY ALL"""

POLICY_FIRST_MISMATCHES_PER_COLUMN = f"""
SELECT COL_NM, CAST(rn AS INTEGER) AS rn, id_policy_version, id_contract, VAL_1, VAL_2 FROM (
  SELECT *, row_number() OVER (PARTITION BY COL_NM ORDER BY id_policy_version NULLS FIRST,
           id_contract NULLS FIRST, VAL_1 NULLS FIRST, VAL_2 NULLS FIRST) AS rn
  FROM (SELECT DISTINCT id_policy_version, id_contract, COL_NM, VAL_1, VAL_2
        FROM ({POLICY_MISMATCH_CELLS}) m) d
) t WHERE rn <= 5"""

POLICY_MOST_MISMATCHED_COLUMNS = f"""
SELECT CAST(rn AS INTEGER) AS rn, COL_NM, diff_cells FROM (
  SELECT COL_NM, count(*) AS diff_cells,
         row_number() OVER (ORDER BY count(*) DESC, COL_NM) AS rn
  FROM ({POLICY_MISMATCH_CELLS}) m GROUP BY COL_NM
) t WHERE rn <= 3"""

_PAIR_DIFFS = " + ".join(f"CASE WHEN {_same(c[0], c[1], c[2])} THEN 0 ELSE 1 END" for c in POLICY_COLUMNS)
POLICY_RECONCILIATION_SCORECARD = f"""
WITH l AS (SELECT {_rows('l', 0, POLICY_COLUMNS)} FROM policy_src l),
     r AS (SELECT {_rows('r', 1, POLICY_COLUMNS)} FROM policy_tgt r),
     p AS (SELECT {_PAIR_DIFFS} AS d {_PAIRS})
SELECT (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM l)) AS left_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r)) AS right_distinct,
       (SELECT count(*) FROM (SELECT * FROM l EXCEPT SELECT * FROM r)) AS left_only,
       (SELECT count(*) FROM (SELECT * FROM r EXCEPT SELECT * FROM l)) AS right_only,
       (SELECT count(*) FROM p) AS matched_pairs,
       (SELECT count(*) FROM p WHERE d > 0) AS pairs_with_diff,
       (SELECT coalesce(sum(d), 0) FROM p) AS diff_cells"""

POLICY_REPEATED_KEYS = """
SELECT 'left' AS side, id_policy_version, id_contract, count(*) AS row_count,
       count(DISTINCT l) AS distinct_rows
FROM policy_src l GROUP BY id_policy_version, id_contract HAVING count(*) > 1
UNION ALL
SELECT 'right', ID_POLICY_VERSION, ID_CONTRACT, count(*), count(DISTINCT r)
FROM policy_tgt r GROUP BY ID_POLICY_VERSION, ID_CONTRACT HAVING count(*) > 1"""

POLICY_ONE_SIDED_KEYS = """
SELECT DISTINCT 'left' AS side, id_policy_version, id_contract FROM policy_src l
WHERE NOT EXISTS (SELECT 1 FROM policy_tgt r WHERE r.ID_POLICY_VERSION = l.id_policy_version
                  AND r.ID_CONTRACT = l.id_contract)
UNION ALL
SELECT DISTINCT 'right', ID_POLICY_VERSION, ID_CONTRACT FROM policy_tgt r
WHERE NOT EXISTS (SELECT 1 FROM policy_src l WHERE r.ID_POLICY_VERSION = l.id_policy_version
                  AND r.ID_CONTRACT = l.id_contract)"""

POLICY_ONE_SIDED_ROW_KEYS = f"""
SELECT DISTINCT id_policy_version, id_contract FROM ({_one_sided(POLICY_COLUMNS)}) d"""

POLICY_PAIRS_BY_POLICY_NUMBER = """
SELECT l.policy_no, l.id_policy_version AS id_policy_version_1, r.ID_POLICY_VERSION AS id_policy_version_2
FROM policy_src l JOIN policy_tgt r ON l.policy_no = r.POLICY_NO"""

POLICY_FLEET_ACTIVE_ROWS = """
SELECT 'left' AS side, id_policy_version, id_contract, status, premium FROM policy_src
WHERE id_contract = 700000001 AND status = 'ACTIVE'
UNION ALL
SELECT 'right', ID_POLICY_VERSION, ID_CONTRACT, STATUS, PREMIUM FROM policy_tgt
WHERE ID_CONTRACT = 700000001 AND STATUS = 'ACTIVE'"""

POLICY_MISMATCHES_AGAINST_LATEST_LOAD = f"""
SELECT id_policy_version, id_contract, COL_NM, VAL_1, VAL_2 FROM ({_long(
    POLICY_COLUMNS, _KEYS,
    "FROM (SELECT DISTINCT * FROM policy_src) l JOIN (SELECT DISTINCT * FROM policy_tgt t "
    "WHERE ID_POLICY_VERSION IS NOT NULL AND ID_CONTRACT IS NOT NULL AND LOAD_TS = "
    "(SELECT max(LOAD_TS) FROM policy_tgt m WHERE m.ID_POLICY_VERSION = t.ID_POLICY_VERSION "
    "AND m.ID_CONTRACT = t.ID_CONTRACT)) r ON " + KEY_JOIN,
    only_diff=True)}) m"""

POLICY_MISMATCHES_OF_LATE_CHANGES = f"""
SELECT id_policy_version, id_contract, COL_NM, VAL_1, VAL_2 FROM ({_long(
    POLICY_COLUMNS, _KEYS,
    "FROM policy_src l JOIN policy_tgt r ON " + KEY_JOIN
    + " WHERE l.modified_ts >= TIMESTAMP '2025-10-01 00:00:00'",
    only_diff=True)}) m"""

POLICY_MISMATCHES_WITH_BATCH = f"""
SELECT id_policy_version, id_contract, CAST(BATCH_NO AS INTEGER) AS BATCH_NO, COL_NM, VAL_1, VAL_2
FROM ({_long(POLICY_COLUMNS, _KEYS + ', x.BATCH_NO',
             "FROM policy_src l JOIN policy_tgt r ON " + KEY_JOIN, only_diff=True)
             .replace('l.BATCH_NO', 'r.BATCH_NO')}) m"""

_LOOKUP_PAIRS = """FROM record_checks q
  JOIN policy_src l ON l.id_policy_version IS NOT DISTINCT FROM q.id_policy_version
       AND (q.id_contract IS NULL OR l.id_contract = q.id_contract)
  JOIN policy_tgt r ON r.ID_POLICY_VERSION IS NOT DISTINCT FROM q.id_policy_version
       AND (q.id_contract IS NULL OR r.ID_CONTRACT = q.id_contract)"""

POLICY_LOOKUP_CELLS = f"""
SELECT check_id, c.COL_NM, c.VAL_1, c.VAL_2, c.COMP FROM (
  SELECT q.check_id, UNNEST({_cells(POLICY_COLUMNS)}) AS c {_LOOKUP_PAIRS}
) x"""

POLICY_LOOKUP_PREMIUM_STATUS = f"""
SELECT q.check_id, {_wide([c for n in ('premium', 'status') for c in POLICY_COLUMNS if c[0] == n])}
{_LOOKUP_PAIRS}"""

POLICY_LOAD_BATCH_MONITOR = f"""
WITH lk AS (SELECT DISTINCT id_policy_version, id_contract FROM policy_src),
     lr AS (SELECT DISTINCT {_rows('l', 0, POLICY_COLUMNS)} FROM policy_src l),
     rr AS (SELECT r.BATCH_NO, r.ID_POLICY_VERSION AS k0, r.ID_CONTRACT AS k1,
                   {_rows('r', 1, POLICY_COLUMNS)} FROM policy_tgt r)
SELECT CAST(BATCH_NO AS INTEGER) AS BATCH_NO, count(*) AS rows,
  count(*) FILTER (WHERE k0 IS NULL OR k1 IS NULL) AS null_key_rows,
  count(*) FILTER (WHERE k0 IS NOT NULL AND k1 IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM lk WHERE lk.id_policy_version = k0 AND lk.id_contract = k1)) AS unknown_key_rows,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lr WHERE
    {' AND '.join(f'lr.{c[0]} IS NOT DISTINCT FROM rr.{c[0]}' for c in POLICY_COLUMNS)})) AS exact_rows
FROM rr GROUP BY BATCH_NO"""

POLICY_FLEET_SNAPSHOT_COUNTS = """
SELECT 'policy_src_src_t1' AS table_name, count(*) AS row_count FROM policy_src WHERE id_contract = 700000001
UNION ALL
SELECT 'policy_tgt_src_t2', count(*) FROM policy_tgt WHERE ID_CONTRACT = 700000001"""

_CHOSEN = """(SELECT q.id_policy_version AS v, q.id_contract AS c FROM record_checks q
  WHERE EXISTS (SELECT 1 FROM policy_src l WHERE l.id_policy_version = q.id_policy_version AND l.id_contract = q.id_contract)
    AND EXISTS (SELECT 1 FROM policy_tgt r WHERE r.ID_POLICY_VERSION = q.id_policy_version AND r.ID_CONTRACT = q.id_contract)
  ORDER BY q.check_id LIMIT 1)"""

POLICY_CHOSEN_RECORD_SIDE_BY_SIDE = f"""
SELECT {_wide(_RECORD)}
FROM {_CHOSEN} k JOIN policy_src l ON l.id_policy_version = k.v AND l.id_contract = k.c
JOIN policy_tgt r ON r.ID_POLICY_VERSION = k.v AND r.ID_CONTRACT = k.c"""

_CHANNEL = ("channel_name", "CHANNEL_NAME", "s")
_RECORD_LONG = sorted(POLICY_COLUMNS + [LOGIN_COLUMN, _CHANNEL], key=lambda c: (
    "SALES_CHANNEL" if c[0] == "channel_name" else c[0].upper()))
POLICY_CHOSEN_RECORD_CELLS_RENAMED = f"""
SELECT c.COL_NM, c.VAL_1, c.VAL_2, c.COMP FROM (
  SELECT UNNEST({_cells(_RECORD_LONG).replace("'CHANNEL_NAME'", "'SALES_CHANNEL'")}) AS c
  FROM {_CHOSEN} k JOIN policy_src l ON l.id_policy_version = k.v AND l.id_contract = k.c
  JOIN policy_tgt r ON r.ID_POLICY_VERSION = k.v AND r.ID_CONTRACT = k.c
) x"""


POLICY_CHANNEL_LABEL_MAPPING = f"""
WITH c AS (SELECT trim(l.channel_name, ' ') AS channel_1, trim(r.CHANNEL_NAME, ' ') AS channel_2,
                  count(*) AS pairs {_PAIRS} GROUP BY ALL),
     t AS (SELECT channel_1, sum(pairs) AS total,
                  arg_min(channel_2, (-pairs, channel_2)) AS best FROM c GROUP BY channel_1)
SELECT c.channel_1, c.channel_2, c.pairs, c.pairs / t.total AS share,
       c.channel_2 IS NOT DISTINCT FROM t.best AS is_primary
FROM c JOIN t ON c.channel_1 IS NOT DISTINCT FROM t.channel_1"""


POLICY_CHANNEL_MAPPING_EXCEPTIONS = f"""
WITH m AS ({POLICY_CHANNEL_LABEL_MAPPING}),
     rule AS (SELECT channel_1, channel_2 AS expected_channel_2 FROM m WHERE is_primary)
SELECT l.id_policy_version, l.id_contract, trim(l.channel_name, ' ') AS channel_1,
       trim(r.CHANNEL_NAME, ' ') AS channel_2, rule.expected_channel_2
{_PAIRS}
JOIN rule ON trim(l.channel_name, ' ') IS NOT DISTINCT FROM rule.channel_1
WHERE trim(r.CHANNEL_NAME, ' ') IS DISTINCT FROM rule.expected_channel_2"""

_COLUMN_NAMES = ", ".join(c[0] for c in POLICY_COLUMNS)
_ALL_SAME = " AND ".join(_same(*c) for c in POLICY_COLUMNS)

POLICY_PREMIUM_BRIDGE = """
WITH s AS (
  SELECT id_policy_version AS id, trim(product_code, ' ') AS p, trim(currency, ' ') AS c, coalesce(premium, 0) AS a,
         row_number() OVER (PARTITION BY id_policy_version) AS n
  FROM policy_src),
t AS (
  SELECT ID_POLICY_VERSION AS id, trim(PRODUCT_CODE, ' ') AS p, trim(CURRENCY, ' ') AS c, coalesce(PREMIUM, 0) AS a,
         row_number() OVER (PARTITION BY ID_POLICY_VERSION ORDER BY LOAD_TS DESC, PREMIUM DESC NULLS LAST,
           trim(PRODUCT_CODE, ' ') DESC NULLS LAST, trim(CURRENCY, ' ') DESC NULLS LAST) AS n
  FROM policy_tgt),
parts AS (
  SELECT p, c, a, 'old' AS side, CASE WHEN n > 1 THEN 'legacy_repeats'
    WHEN id IN (SELECT id FROM t WHERE id IS NOT NULL) THEN 'changed' ELSE 'lost' END AS part FROM s
  UNION ALL
  SELECT p, c, a, 'new', CASE WHEN id IS NULL THEN 'no_id' WHEN id NOT IN (SELECT id FROM s) THEN 'unknown'
    WHEN n > 1 THEN 'repeats' ELSE 'changed' END FROM t),
signed AS (SELECT *, CASE side WHEN 'old' THEN -a ELSE a END AS v FROM parts)
SELECT p AS product_code, c AS currency,
       coalesce(sum(a) FILTER (side = 'old'), 0) AS legacy_total,
       coalesce(sum(a) FILTER (side = 'new'), 0) AS migrated_total,
       coalesce(sum(v) FILTER (part = 'legacy_repeats'), 0) AS legacy_repeats,
       coalesce(sum(v) FILTER (part = 'lost'), 0) AS lost,
       coalesce(sum(v) FILTER (part = 'no_id'), 0) AS no_id,
       coalesce(sum(v) FILTER (part = 'unknown'), 0) AS unknown,
       coalesce(sum(v) FILTER (part = 'repeats'), 0) AS repeats,
       coalesce(sum(v) FILTER (part = 'changed'), 0) AS changed
FROM signed GROUP BY p, c"""


def _cause(lname: str, rname: str, kind: str) -> str:
    l, r = f"l.{lname}", f"r.{rname}"
    cases = [f"WHEN {r} IS NULL THEN 'LOST'"]
    if kind == "s":
        a, b = f"trim({l}, '{WHITE_SPACE}')", f"trim({r}, '{WHITE_SPACE}')"
        cases.append(f"WHEN {l} IS NULL AND {b} = '' THEN 'EMPTY'")
    cases.append(f"WHEN {l} IS NULL THEN 'INVENTED'")
    if kind == "s":
        cases += [
            f"WHEN {a} = {b} THEN 'SPACE'",
            f"WHEN nfc_normalize({a}) = nfc_normalize({b}) THEN 'FORM'",
            f"WHEN upper(nfc_normalize({a})) = upper(nfc_normalize({b})) THEN 'CASE'",
        ]
    if kind == "d":
        cases.append(f"WHEN {r} = CAST(CAST({l} AS FLOAT) AS DOUBLE) THEN 'PRECISION'")
    return f"CASE {' '.join(cases)} WHEN r.MODIFIED_TS < l.modified_ts THEN 'STALE' ELSE 'VALUE' END"


POLICY_MISMATCH_CAUSES = "SELECT COL_NM, cause, count(*) AS cells FROM (" + " UNION ALL ".join(
    f"SELECT '{c[1]}' AS COL_NM, {_cause(*c)} AS cause FROM policy_src l JOIN policy_tgt r ON {KEY_JOIN} WHERE NOT {_same(*c)}"
    for c in POLICY_COLUMNS
) + ") d GROUP BY COL_NM, cause"


def _latest_rows(where: str) -> str:
    return f"""SELECT DISTINCT {_rows('r', 1, POLICY_COLUMNS)} FROM (
      SELECT * FROM policy_tgt {where}
      QUALIFY ID_POLICY_VERSION IS NULL OR LOAD_TS = max(LOAD_TS) OVER (PARTITION BY ID_POLICY_VERSION)) r"""


POLICY_DIFF_PROGRESS = f"""
WITH l AS (SELECT DISTINCT {_rows('l', 0, POLICY_COLUMNS)} FROM policy_src l),
e AS ({_latest_rows("WHERE LOAD_TS < TIMESTAMP '2025-11-01 00:00:00'")}),
n AS ({_latest_rows("")}),
earlier AS (SELECT 'Fab' AS src, * FROM (SELECT * FROM l EXCEPT SELECT * FROM e) a
  UNION ALL SELECT 'SAS', * FROM (SELECT * FROM e EXCEPT SELECT * FROM l) b),
later AS (SELECT 'Fab' AS src, * FROM (SELECT * FROM l EXCEPT SELECT * FROM n) a
  UNION ALL SELECT 'SAS', * FROM (SELECT * FROM n EXCEPT SELECT * FROM l) b)
SELECT 'RESOLVED' AS status, * EXCLUDE (status) FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later) a
UNION ALL
SELECT 'NEW', * EXCLUDE (status) FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) b"""

_COVERED_DAYS = """SELECT DISTINCT id_contract AS c, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d
  FROM {} WHERE id_contract IS NOT NULL AND start_date <= end_date"""
POLICY_CONTRACT_PERIOD_GAPS = f"""
WITH l AS ({_COVERED_DAYS.format('policy_src')}), r AS ({_COVERED_DAYS.format('policy_tgt')}),
one AS (SELECT 'left' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r) a
  UNION ALL SELECT 'right', * FROM (SELECT * FROM r EXCEPT SELECT * FROM l) b),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY side, c ORDER BY d) AS INTEGER) AS run FROM one)
SELECT side, c AS id_contract, min(d) AS from_date, max(d) AS to_date FROM runs GROUP BY side, c, run"""

CLAIM_LINES_WITHOUT_POLICY = """
SELECT DISTINCT c.Claim_Id AS claim_id, c.Line_No AS line_no, c.Id_Policy_Version AS id_policy_version,
  CASE WHEN c.Id_Policy_Version IS NULL THEN 'NO_POLICY' WHEN s.id_policy_version IS NULL THEN 'UNKNOWN' ELSE 'LOST' END AS reason,
  s.id_contract
FROM claim_tgt c LEFT JOIN policy_src s ON s.id_policy_version = c.Id_Policy_Version
WHERE NOT EXISTS (SELECT 1 FROM policy_tgt t WHERE t.ID_POLICY_VERSION = c.Id_Policy_Version)"""

POLICY_CORRECTIONS = f"""
WITH l AS (SELECT DISTINCT * EXCLUDE (installments), CAST(installments AS BIGINT) AS installments FROM policy_src),
n AS (SELECT ID_POLICY_VERSION AS v, count(*) AS n FROM policy_tgt GROUP BY 1),
good AS (SELECT l.id_policy_version AS v FROM policy_src l JOIN policy_tgt r ON l.id_policy_version = r.ID_POLICY_VERSION WHERE {_ALL_SAME})
SELECT CASE WHEN n.n IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action, coalesce(n.n, 0) AS right_rows, {_COLUMN_NAMES}
FROM l LEFT JOIN n ON l.id_policy_version = n.v
WHERE n.n IS DISTINCT FROM 1 OR l.id_policy_version NOT IN (SELECT v FROM good)
UNION ALL
SELECT 'DELETE', n.n, {", ".join("n.v" if c[0] == "id_policy_version" else "NULL" for c in POLICY_COLUMNS)}
FROM n WHERE v IS NULL OR v NOT IN (SELECT id_policy_version FROM policy_src)"""

_DESCRIPTION = [c for c in POLICY_COLUMNS if c[0] != "id_policy_version"]
_AGREEING = " + ".join(f"CAST(u.{c[0]} IS NOT DISTINCT FROM l.{c[0]} AS BIGINT)" for c in _DESCRIPTION)
POLICY_LOST_IDENTITIES = f"""
WITH l AS (SELECT DISTINCT {_rows('l', 0, POLICY_COLUMNS)} FROM policy_src l),
u AS (SELECT row_number() OVER () AS rid, * FROM (
  SELECT DISTINCT r.ID_POLICY_VERSION AS migrated_id, r.LOAD_TS AS load_ts, {_rows('r', 1, _DESCRIPTION)} FROM policy_tgt r
  WHERE r.ID_POLICY_VERSION IS NULL OR r.ID_POLICY_VERSION NOT IN (SELECT id_policy_version FROM policy_src)) d),
c AS (SELECT u.rid, l.id_policy_version AS suggested_id, {_AGREEING} AS agreeing FROM u JOIN l ON u.policy_no = l.policy_no AND l.policy_no <> ''
  UNION SELECT u.rid, l.id_policy_version, {_AGREEING} FROM u JOIN l ON u.issue_ts = l.issue_ts),
b AS (SELECT * FROM c QUALIFY agreeing = max(agreeing) OVER (PARTITION BY rid))
SELECT DISTINCT u.migrated_id, u.policy_no, u.issue_ts, u.load_ts, b.suggested_id, b.agreeing,
  CASE WHEN b.suggested_id IS NOT NULL
    THEN b.suggested_id IN (SELECT ID_POLICY_VERSION FROM policy_tgt WHERE ID_POLICY_VERSION IS NOT NULL) END AS already_migrated
FROM u LEFT JOIN b ON u.rid = b.rid"""

POLICY_CORRECTION_WORKLIST = f"""
WITH k AS (
  SELECT l.id_policy_version, l.id_contract, min(trim(l.policy_no, ' ')) AS policy_no,
         {" + ".join(f"max(CASE WHEN {_same(*c)} THEN 0 ELSE 1 END)" for c in POLICY_COLUMNS)} AS diff_columns,
         max(abs(l.premium - r.PREMIUM)) AS premium_gap
  FROM policy_src l JOIN policy_tgt r ON {KEY_JOIN} GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY premium_gap DESC NULLS LAST, upper(policy_no) NULLS FIRST, id_policy_version, id_contract) AS position, *
FROM k WHERE diff_columns > 0"""


def _tolerant(own: str, other: str, src: str) -> str:
    """Rows of one side that no row of the other side matches, amounts being equal or a cent apart."""
    names = [c[0] for c in POLICY_COLUMNS]
    near = lambda c, most: f"(a.{c} IS NOT DISTINCT FROM b.{c} OR abs(a.{c} - b.{c}) <= {most})"
    equal = [f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in names if c not in ("premium", "sum_insured")]
    match = " AND ".join([*equal, near("premium", "0.01"), near("sum_insured", "0.01::DOUBLE")])
    return f"SELECT '{src}' AS src, {', '.join(names)} FROM {own} a WHERE NOT EXISTS (SELECT 1 FROM {other} b WHERE {match})"


POLICY_ONE_SIDED_ROWS_TOLERANT = f"""
WITH l AS (SELECT DISTINCT {_rows('l', 0, POLICY_COLUMNS)} FROM policy_src l),
     r AS (SELECT DISTINCT {_rows('r', 1, POLICY_COLUMNS)} FROM policy_tgt r)
{_tolerant('l', 'r', 'Fab')} UNION ALL {_tolerant('r', 'l', 'SAS')}
ORDER BY id_policy_version NULLS FIRST, src"""

# Every day of every contract with the version in force on each side, then runs of equal days.
POLICY_HISTORY_DIFFERENCES = """
WITH l AS (
  SELECT id_contract, d, arg_max({'premium': premium, 'status': status}, place) AS v FROM (
    SELECT id_contract, UNNEST(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS d, premium, trim(status, ' ') AS status,
           row_number() OVER (ORDER BY issue_ts NULLS FIRST, id_policy_version NULLS FIRST, premium NULLS FIRST, trim(status, ' ') NULLS FIRST) AS place
    FROM policy_src WHERE id_contract IS NOT NULL) x GROUP BY ALL),
r AS (
  SELECT id_contract, d, arg_max({'premium': premium, 'status': status}, place) AS v FROM (
    SELECT ID_CONTRACT AS id_contract, UNNEST(generate_series(START_DATE, END_DATE, INTERVAL 1 DAY))::DATE AS d, PREMIUM AS premium, trim(STATUS, ' ') AS status,
           row_number() OVER (ORDER BY ISSUE_TS NULLS FIRST, ID_POLICY_VERSION NULLS FIRST, LOAD_TS, PREMIUM NULLS FIRST, trim(STATUS, ' ') NULLS FIRST) AS place
    FROM policy_tgt WHERE ID_CONTRACT IS NOT NULL) x GROUP BY ALL),
days AS (
  SELECT id_contract, d, l.v.premium AS premium_1, r.v.premium AS premium_2, l.v.status AS status_1, r.v.status AS status_2
  FROM l JOIN r USING (id_contract, d)
  WHERE l.v.premium IS DISTINCT FROM r.v.premium OR l.v.status IS DISTINCT FROM r.v.status),
runs AS (
  SELECT *, d - row_number() OVER (PARTITION BY id_contract, premium_1, premium_2, status_1, status_2 ORDER BY d)::INT AS run FROM days)
SELECT id_contract, min(d) AS from_date, max(d) AS to_date, premium_1, premium_2, status_1, status_2
FROM runs GROUP BY id_contract, premium_1, premium_2, status_1, status_2, run"""

POLICY_COMPARISON_SIZES = f"""
SELECT 'left' AS part, count(*) AS row_count FROM policy_src
UNION ALL SELECT 'right', count(*) FROM policy_tgt
UNION ALL SELECT 'diff', count(*) * {len(POLICY_COLUMNS)} {_PAIRS}"""
