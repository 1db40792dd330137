"""DuckDB SQL equivalents of the maintenance queries."""

from ledgerloom.sql import FACT_KEY, CSV_LINES_CTE, RESPONSES_CTE, STAGED_CTE

UPSERT_RESTATED_FACTS = f"""
WITH {STAGED_CTE},
winners AS (
    FROM staged WHERE has_company
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY staged_at DESC, row_id DESC) = 1),
merged AS (
    SELECT {FACT_KEY}, coalesce(w.metric_value, f.metric_value) AS metric_value,
        f.metric_value AS previous_value,
        CASE WHEN f.id IS NULL THEN 'inserted'
            WHEN w.row_id IS NULL OR w.metric_value = f.metric_value THEN 'unchanged'
            ELSE 'updated' END AS merge_action
    FROM financial_statements f FULL JOIN winners w USING ({FACT_KEY}))
SELECT * REPLACE (if(merge_action = 'updated', previous_value, NULL) AS previous_value) FROM merged
WHERE COLUMNS(* EXCLUDE (metric_value, previous_value)) IS NOT NULL"""

FACT_VERSION_HISTORY = f"""
WITH {STAGED_CTE},
moments AS (FROM staged QUALIFY row_id = max(row_id) OVER (PARTITION BY {FACT_KEY}, staged_at)),
changes AS (
    FROM moments QUALIFY metric_value IS DISTINCT FROM
        lag(metric_value) OVER (PARTITION BY {FACT_KEY} ORDER BY staged_at))
SELECT {FACT_KEY}, (row_number() OVER history)::INT AS version_number, metric_value,
    staged_at AS valid_from, lead(staged_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY {FACT_KEY} ORDER BY staged_at)"""

REPAIR_FALLBACK_NAMES = f"""
WITH {RESPONSES_CTE},
usable AS (
    FROM overviews WHERE name_type = 'VARCHAR' AND given_name NOT IN ('', ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT id, c.ticker, coalesce(given_name, name) AS name, given_name IS NOT NULL AS repaired
FROM companies c
LEFT JOIN usable u ON u.ticker = c.ticker AND coalesce(name, '') IN ('', c.ticker)"""

MIGRATE_RENAMED_METRIC = """
SELECT * REPLACE (if(outcome = 'renamed', 'totalRevenue', metric_name) AS metric_name) FROM (
    SELECT *, if(EXISTS (
        FROM financial_statements t
        WHERE t.metric_name = 'totalRevenue' AND t.company_id IS NOT DISTINCT FROM f.company_id
          AND t.statement_type IS NOT DISTINCT FROM f.statement_type
          AND t.fiscal_date_ending IS NOT DISTINCT FROM f.fiscal_date_ending
    ), 'conflict', 'renamed') AS outcome
    FROM financial_statements f WHERE metric_name = 'revenueTotal')"""

ARCHIVE_OLD_PERIODS = """
SELECT *, if(
    company_id IS NOT NULL AND statement_type IS NOT NULL AND fiscal_date_ending IS NOT NULL
    AND dense_rank() OVER (
        PARTITION BY company_id, statement_type ORDER BY fiscal_date_ending DESC NULLS LAST) > 3,
    'archive', 'live') AS tier
FROM financial_statements"""

COMPACT_FACT_TABLE = """
SELECT statement_type, year(fiscal_date_ending)::INT AS fiscal_year, count(*) AS facts,
    count(DISTINCT company_id) AS companies, sum(metric_value)::DECIMAL(38, 0) AS value_sum,
    min(id) AS min_id, max(id) AS max_id
FROM financial_statements GROUP BY ALL"""

CONSOLIDATE_CSV_EXPORTS = f"""
WITH {CSV_LINES_CTE},
types AS (
    SELECT metric_name, min(statement_type) AS statement_type FROM expected_fields
    GROUP BY metric_name HAVING count(DISTINCT statement_type) = 1)
SELECT *, count(*) OVER (PARTITION BY ticker, fiscal_date_ending, metric_name) > 1 AS has_conflict
FROM (
    SELECT ticker, fiscal_date_ending, metric_name, metric_value, statement_type,
        count(*) AS line_count, count(DISTINCT file_id) AS file_count
    FROM kept LEFT JOIN types USING (metric_name) GROUP BY ALL)"""
