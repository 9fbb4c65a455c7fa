"""Shared DuckDB SQL fragments for the reference SQL of the log jobs.

The reference SQL states what a job returns in a second engine, over the same
raw line tables registered as views ``visit_log``, ``ad_log`` and
``app_log``. Tests run it in DuckDB and compare with the Spark result.
DuckDB's regular expressions are RE2, where ``$`` already means end of text.
"""

from __future__ import annotations


def duck_split(expr: str, sep_regex: str) -> str:
    """Java ``String.split`` in DuckDB: trailing empty fields dropped, ``''`` -> ``['']``."""
    stripped = f"regexp_replace({expr}, '(?:{sep_regex})+$', '')"
    return (
        f"(CASE WHEN {expr} <> '' AND {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '{sep_regex}') END)"
    )


def duck_long(expr: str) -> str:
    """A strictly signed-digits text within the BIGINT range, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


_ACTION_FIELDS = [
    ("date", False),
    ("user_id", True),
    ("session_id", False),
    ("page_id", True),
    ("action_time", False),
    ("search_keyword", False),
    ("click_category_id", True),
    ("click_product_id", True),
    ("order_category_ids", False),
    ("order_product_ids", False),
    ("pay_category_ids", False),
    ("pay_product_ids", False),
    ("city_id", True),
]

_typed = ",\n    ".join(
    (duck_long(f"f[{i + 1}]") if is_long else f"f[{i + 1}]") + f" AS {name}"
    for i, (name, is_long) in enumerate(_ACTION_FIELDS)
)
_int_checks = " AND ".join(f"{name} IS NOT NULL" for name, is_long in _ACTION_FIELDS if is_long)

# CTEs ``parsed_lines`` (every line, typed, with its field count) and ``actions``
# (the valid lines) over the ``visit_log`` view.
ACTIONS_CTE = f"""parsed_lines AS (
  SELECT src_file, line_no, value, len(f) AS n_fields,
    {_typed}
  FROM (SELECT src_file, line_no, value, {duck_split('value', '_')} AS f FROM visit_log)
),
actions AS (
  SELECT * EXCLUDE (n_fields) FROM parsed_lines
  WHERE n_fields >= 13 AND {_int_checks}
)"""

_KIND = (
    "CASE WHEN click_category_id <> -1 THEN 'click' "
    "WHEN order_category_ids <> 'null' THEN 'order' "
    "WHEN pay_category_ids <> 'null' THEN 'pay' END"
)

# ``kinds``: valid actions with their kind; ``contributions``: one row per category id contributed.
CONTRIBUTIONS_CTE = f"""{ACTIONS_CTE},
kinds AS (SELECT *, {_KIND} AS kind FROM actions),
contributions AS (
  SELECT *, unnest(CASE kind
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN {duck_split('order_category_ids', ',')}
      WHEN 'pay' THEN {duck_split('pay_category_ids', ',')}
      ELSE []::VARCHAR[] END) AS category_id
  FROM kinds
)"""

# ``clicks``: valid ad click lines with their five text fields, over the ``ad_log`` view.
AD_CLICKS_CTE = f"""ad_parts AS (
  SELECT src_file, line_no, value, {duck_split('value', '[ \\t\\n\\v\\f\\r]+')} AS f FROM ad_log
),
clicks AS (
  SELECT src_file, line_no, f[1] AS ts, f[2] AS province, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
  FROM ad_parts WHERE len(f) >= 5
)"""
