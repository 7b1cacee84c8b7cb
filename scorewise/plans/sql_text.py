"""SQL fragments for the statements kept beside each analysis.

Each analysis module carries a plain SQL statement (DuckDB dialect, over
views named ``accounts``, ``reports`` and ``landed_files``) that states what
the analysis returns; the test suite runs both and compares the rows. These
helpers spell the shared readings once: trimming, number reading, path facts
and right-closed ranges.
"""

from __future__ import annotations

NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def to_double(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN CAST({t} AS DOUBLE) END)"


def to_int(x: str) -> str:
    t = trim(x)
    digits = f"regexp_extract({t}, '^[+-]?(\\d*)', 1)"
    signed = f"regexp_extract({t}, '^([+-]?)', 1) || {digits}"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL}') THEN "
        f"TRY_CAST(CASE WHEN {digits} = '' THEN '0' ELSE {signed} END AS INTEGER) END)"
    )


def is_json(path: str) -> str:
    return f"({path} LIKE '%.json')"


def parent(path: str) -> str:
    return f"string_split({path}, '/')[-2]"


def stem(path: str) -> str:
    return f"regexp_replace(string_split({path}, '/')[-1], '\\.json$', '')"


def number(path: str) -> str:
    s = stem(path)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def range_index(score: str, width: int) -> str:
    raw = f"CAST(ceil({score} / {float(width)}) AS BIGINT) - 1"
    return f"(CASE WHEN isfinite({score}) AND {raw} >= -1 THEN greatest({raw}, 0) END)"


def range_label(b: str, width: int) -> str:
    return f"('[' || CASE WHEN {b} = 0 THEN 0 ELSE {b} * {width} + 1 END || '-' || ({b} + 1) * {width} || ']')"


# Data lines of the report tree with their typed fields.
REPORT_LINES = f"""
SELECT source_path,
       {parent('source_path')} AS account_key,
       {number('source_path')} AS report_number,
       file_modified_at AS landed_at,
       user_uuid,
       report,
       {to_int('report.summary.payment_profiles.cpa.bank.total_number_of_bank_active_accounts')}
           AS number_of_active_accounts,
       {to_double('report.summary.payment_profiles.cpa.bank.total_outstanding_balance_on_bank_active_accounts')}
           AS total_outstanding_balance,
       corrupt_record IS NOT NULL AS is_malformed
FROM reports
WHERE {is_json('source_path')}
"""

# Newest listed report file per account key.
LATEST_FILES = f"""
SELECT account_key, path AS source_path, report_number
FROM (
  SELECT path, {parent('path')} AS account_key, {number('path')} AS report_number
  FROM landed_files
  WHERE path LIKE 'reports/%' AND {is_json('path')}
)
QUALIFY row_number() OVER (
  PARTITION BY account_key
  ORDER BY report_number IS NULL, report_number DESC, path
) = 1
"""

# Account rows from data files.
ACCOUNT_ROWS = f"""
SELECT uuid, account.user.employment_status AS employment_status, account.user.bank_name AS bank_name
FROM accounts
WHERE {is_json('source_path')}
"""


def lines_scores(lines: str) -> str:
    """One row per readable score of the given lines (needs a ``report`` column)."""
    return f"""
SELECT s.* EXCLUDE (e), {to_double('e.score')} AS score
FROM (SELECT *, unnest(report.score_block.delphi) AS e FROM ({lines}) WHERE NOT is_malformed) s
"""


def dense_histogram(scores: str, width: int, groups: tuple[str, ...] = ()) -> str:
    """Dense right-closed histogram of ``score`` in ``scores`` per group."""
    g = ", ".join(groups)
    gsel = f"{g}, " if groups else ""
    gjoin = " AND ".join(f"c.{x} IS NOT DISTINCT FROM t.{x}" for x in groups)
    on = f"{gjoin} AND " if groups else ""
    order = ", ".join(f"t.{x} NULLS FIRST" for x in groups)
    order_by = f"{order}, t.b" if groups else "t.b"
    return f"""
WITH ranged AS (
  SELECT {gsel}{range_index('score', width)} AS b FROM ({scores}) WHERE score IS NOT NULL
), counts AS (
  SELECT {gsel}b, count(*) AS n FROM ranged WHERE b IS NOT NULL GROUP BY ALL
), tops AS (
  SELECT {gsel}max(b) AS top FROM counts GROUP BY ALL
), grid AS (
  SELECT {gsel}unnest(range(0, top + 1)) AS b FROM tops
)
SELECT {', '.join('t.' + x for x in groups) + ', ' if groups else ''}{range_label('t.b', width)} AS score_range,
       CAST(coalesce(c.n, 0) AS BIGINT) AS number_of_elements
FROM grid t LEFT JOIN counts c ON {on}c.b = t.b
ORDER BY {order_by}
"""
