"""DuckDB SQL queries for the rows the models score and the values they are evaluated against."""

from ledgerloom.sql import STORED_CTE, measures

_HISTORY = "history AS (PARTITION BY company_id ORDER BY fiscal_date_ending)"
_IS_LATEST = "lead(fiscal_date_ending) OVER history IS NULL"

HELD_OUT_REVENUES = f"""
WITH {STORED_CTE}
SELECT company_id, fiscal_date_ending, lag(total_revenue) OVER history AS previous_revenue,
    total_revenue AS actual_revenue
FROM income WHERE total_revenue > 0 WINDOW {_HISTORY}
QUALIFY {_IS_LATEST} AND row_number() OVER history >= 3"""

HELD_OUT_LOSSES = f"""
WITH {STORED_CTE}
SELECT company_id, fiscal_date_ending, lag(net_income < 0) OVER history AS previous_loss,
    net_income < 0 AS is_loss
FROM income WHERE net_income IS NOT NULL WINDOW {_HISTORY}
QUALIFY {_IS_LATEST} AND previous_loss IS NOT NULL"""

REPORTED_CURRENT_RATIOS = f"""
WITH {STORED_CTE}
SELECT company_id, fiscal_date_ending,
    if(total_current_assets > 0 AND total_current_liabilities > 0,
        total_current_assets / total_current_liabilities, NULL) AS actual_ratio
FROM (
    SELECT company_id, fiscal_date_ending,
        {measures("max({}) FILTER (statement_type = 'BALANCE_SHEET')")}
    FROM valued WHERE statement_type IS NOT NULL GROUP BY ALL)"""

CLUSTER_FEATURES = f"""
WITH {STORED_CTE},
latest AS (
    FROM (SELECT company_id, fiscal_date_ending, {measures("avg({})")} FROM valued GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL AND total_revenue > 0 AND total_current_liabilities > 0
    WINDOW {_HISTORY} QUALIFY {_IS_LATEST})
SELECT company_id, fiscal_date_ending,
    (rank() OVER (ORDER BY gross_profit / total_revenue) - 1) / count(*) OVER () AS gross_margin,
    (rank() OVER (ORDER BY operating_income / total_revenue) - 1) / count(*) OVER ()
        AS operating_margin,
    (rank() OVER (ORDER BY net_income / total_revenue) - 1) / count(*) OVER () AS net_margin,
    (rank() OVER (ORDER BY total_current_assets / total_current_liabilities) - 1) / count(*) OVER ()
        AS current_ratio
FROM latest"""
