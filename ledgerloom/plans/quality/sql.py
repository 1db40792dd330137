"""DuckDB SQL reference queries for the data quality audits."""

from ledgerloom.sql import (
    FACT_KEY,
    CSV_LINES_CTE,
    MEASURES,
    RESPONSES_CTE,
    STAGED_CTE,
    STATEMENTS,
    STORED_CTE,
    TICKER_KEY,
    build_latest_measures_query,
    measures,
)

VALIDATE_SCHEMA = f"""
WITH {RESPONSES_CTE},
wanted AS (
    SELECT response_id, report_position, metric_name AS field_name, is_required
    FROM reports JOIN expected_fields ON statement_type = api_function)
SELECT response_id, report_position, field_name, ticker, api_function,
    CASE WHEN e.field_name IS NULL THEN 'missing'
        WHEN w.field_name IS NULL
            THEN if(e.field_name IN ('fiscalDateEnding', 'reportedCurrency'), NULL, 'unexpected')
        WHEN text IS NULL OR text = 'None' THEN if(is_required, 'empty', NULL)
        WHEN number IS NULL THEN 'not_integer' END AS problem
FROM entries e FULL JOIN wanted w USING (response_id, report_position, field_name)
JOIN responses USING (response_id) WHERE problem IS NOT NULL"""

DROPPED_VALUES_AUDIT = f"""
WITH {RESPONSES_CTE}
SELECT *, entries / sum(entries) OVER (PARTITION BY api_function, field_name) * 100 AS share_pct
FROM (
    SELECT api_function, field_name,
        CASE WHEN text IS NULL THEN 'null' WHEN text = 'None' THEN 'none'
            WHEN number IS NOT NULL THEN 'kept'
            WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN 'out_of_range'
            ELSE 'not_integer' END AS verdict,
        count(*) AS entries, count(DISTINCT ticker) AS tickers
    FROM entries JOIN responses USING (response_id)
    WHERE field_name <> 'fiscalDateEnding' GROUP BY ALL)"""

SCHEMA_DRIFT = f"""
WITH {RESPONSES_CTE},
dated AS (
    SELECT DISTINCT response_id, api_function, date_trunc('week', fetched_at)::DATE AS week_start
    FROM reports),
present AS (SELECT DISTINCT dated.*, field_name FROM dated JOIN entries USING (response_id)),
grid AS (
    SELECT api_function, week_start, field_name, responses, count(response_id) AS with_field
    FROM (SELECT api_function, week_start, count(*) AS responses FROM dated GROUP BY ALL)
    JOIN (SELECT DISTINCT api_function, field_name FROM present) USING (api_function)
    LEFT JOIN present USING (api_function, week_start, field_name) GROUP BY ALL)
SELECT *, CASE WHEN with_field > 0 AND lag(with_field) OVER weeks = 0 THEN 'appeared'
    WHEN with_field = 0 AND lag(with_field) OVER weeks > 0 THEN 'vanished' END AS drift
FROM grid WINDOW weeks AS (PARTITION BY api_function, field_name ORDER BY week_start)"""

IGNORED_RESTATEMENTS = f"""
WITH {RESPONSES_CTE}, {STORED_CTE},
latest AS (
    FROM observed QUALIFY row_number() OVER (
        PARTITION BY {TICKER_KEY} ORDER BY fetched_at DESC, response_id DESC, report_position) = 1)
SELECT {TICKER_KEY}, s.metric_value AS stored_value, l.metric_value AS latest_value, response_id,
    (latest_value::HUGEINT - stored_value) / nullif(abs(stored_value::HUGEINT), 0) * 100
        AS change_pct
FROM latest l JOIN stored s USING ({TICKER_KEY}) WHERE s.metric_value <> l.metric_value"""

STAGING_CONSTRAINT_AUDIT = f"""
WITH {STAGED_CTE},
repeats AS (
    SELECT batch_id, count(DISTINCT metric_value) > 1 AS conflicting FROM staged
    GROUP BY batch_id, {FACT_KEY} HAVING count(*) > 1)
FROM (
    SELECT batch_id, count(*) AS staged, count(*) FILTER (fiscal_date_ending IS NULL) AS bad_dates,
        count(*) FILTER (NOT has_company) AS orphans,
        (SELECT count(*) FROM repeats WHERE batch_id = s.batch_id) AS repeated_keys,
        (SELECT count(*) FROM repeats WHERE batch_id = s.batch_id AND conflicting)
            AS conflicting_keys
    FROM staged_rows s GROUP BY batch_id)
WHERE bad_dates + orphans + repeated_keys > 0"""

RENAMED_METRIC_CANDIDATES = f"""
WITH {STAGED_CTE},
unfamiliar AS (FROM staged ANTI JOIN expected_fields USING (statement_type, metric_name)),
known AS (FROM financial_statements SEMI JOIN expected_fields USING (statement_type, metric_name))
SELECT *, row_number() OVER (
    PARTITION BY statement_type, new_name ORDER BY support DESC, old_name) = 1 AS is_best
FROM (
    SELECT statement_type, u.metric_name AS new_name, k.metric_name AS old_name,
        count(DISTINCT (company_id, fiscal_date_ending)) AS support
    FROM unfamiliar u
    JOIN known k USING (company_id, statement_type, fiscal_date_ending, metric_value)
    WHERE metric_value <> 0 AND NOT EXISTS (
        FROM staged s WHERE s.batch_id = u.batch_id AND s.metric_name = k.metric_name
            AND s.fiscal_date_ending = u.fiscal_date_ending)
    GROUP BY ALL)"""

CHECK_BUSINESS_RULES = f"""
WITH {STORED_CTE}
SELECT ticker, fiscal_date_ending, rule_name, total_revenue, gross_profit FROM (
    SELECT *, 'negative_revenue' AS rule_name FROM income WHERE total_revenue < 0
    UNION ALL SELECT *, 'gross_above_revenue' FROM income WHERE gross_profit > total_revenue
) JOIN companies ON company_id = id"""

NET_INCOME_RECONCILIATION = f"""
WITH {STORED_CTE},
net AS (FROM valued WHERE metric_name = 'netIncome')
SELECT company_id, fiscal_date_ending, i.metric_value AS income_value,
    c.metric_value AS cash_flow_value,
    CASE WHEN c.id IS NULL THEN 'income_only' WHEN i.id IS NULL THEN 'cash_flow_only'
        WHEN income_value = cash_flow_value THEN 'equal' ELSE 'different' END AS outcome,
    (cash_flow_value::HUGEINT - income_value)::DECIMAL(38, 0) AS difference,
    difference::DOUBLE / nullif(abs(income_value::DOUBLE), 0) * 100 AS difference_pct
FROM (FROM net WHERE statement_type = 'INCOME_STATEMENT') i
FULL JOIN (FROM net WHERE statement_type = 'CASH_FLOW') c USING (company_id, fiscal_date_ending)"""

PIVOT_MODE_DIFFERENCES = f"""
WITH {STORED_CTE},
copies AS (
    SELECT ticker, fiscal_date_ending,
        list(metric_value) FILTER (metric_name = 'totalRevenue') AS revenues,
        list(metric_value) FILTER (metric_name = 'netIncome') AS incomes
    FROM stored SEMI JOIN valued USING (id) WHERE company_name IS NOT NULL GROUP BY ALL),
margins AS (
    SELECT *,
        coalesce(list_avg(incomes), 0) / coalesce(nullif(list_avg(revenues), 0), 1e-9) * 100
            AS mean_margin_pct,
        greatest(list_max(incomes), 0) / nullif(greatest(list_max(revenues), 0), 0) * 100
            AS max_margin_pct
    FROM copies)
SELECT ticker, fiscal_date_ending,
    CASE WHEN max_margin_pct IS NULL THEN 'period_dropped'
        WHEN list_max(incomes) < 0 THEN 'loss_hidden'
        WHEN list_unique(incomes) > 1 OR list_unique(revenues) > 1 THEN 'copies_differ'
    END AS cause, mean_margin_pct, max_margin_pct
FROM margins WHERE cause IS NOT NULL"""

KPI_RELIABILITY_FLAGS = f"""
WITH {STORED_CTE},
periods AS (
    SELECT company_id, fiscal_date_ending, {measures("avg({})")},
        count(DISTINCT statement_type) FILTER (statement_type IN {STATEMENTS}) AS statements
    FROM valued GROUP BY ALL)
FROM (
    SELECT company_id, fiscal_date_ending, (6 - list_count([{MEASURES}]))::INT AS missing_measures,
        (3 - statements)::INT AS missing_statements, coalesce(total_revenue, 0) = 0 AS zero_revenue,
        coalesce(total_current_liabilities, 0) = 0 AS zero_liabilities,
        lag(coalesce(total_revenue, 0) = 0, 1, false) OVER history AS zero_growth_base,
        (fiscal_date_ending - lag(fiscal_date_ending) OVER history)::INT AS gap_days,
        coalesce(gap_days NOT BETWEEN 350 AND 380, false) AS irregular_gap
    FROM periods WINDOW history AS (PARTITION BY company_id ORDER BY fiscal_date_ending))
WHERE missing_measures + missing_statements > 0
   OR zero_revenue OR zero_liabilities OR zero_growth_base OR irregular_gap"""

METRIC_COVERAGE = """
WITH keyed AS (FROM financial_statements WHERE COLUMNS(* EXCLUDE (metric_value)) IS NOT NULL)
SELECT statement_type, metric_name, count(*) AS facts, count(DISTINCT company_id) AS companies,
    count(metric_value) / (
        SELECT count(DISTINCT (company_id, fiscal_date_ending)) FROM keyed
        WHERE statement_type = k.statement_type) * 100 AS coverage_pct,
    count(*) FILTER (metric_value < 0) AS negatives, min(metric_value) AS min_value,
    median(metric_value::DOUBLE) AS median_value, max(metric_value) AS max_value,
    min(fiscal_date_ending) AS first_period, max(fiscal_date_ending) AS last_period
FROM keyed k GROUP BY statement_type, metric_name"""

EXPORT_DRIFT = f"""
WITH {CSV_LINES_CTE}, {STORED_CTE},
held AS (
    SELECT ticker, fiscal_date_ending, metric_name, list(metric_value) AS held_values
    FROM stored GROUP BY ALL)
SELECT file_id, ticker,
    count(*) FILTER (list_contains(held_values, metric_value)) AS matching_lines,
    count(held_values) - matching_lines AS differing_lines,
    count(*) - count(held_values) AS unstored_lines,
    (SELECT count(DISTINCT fiscal_date_ending) FROM stored WHERE ticker = k.ticker
        AND fiscal_date_ending NOT IN (
            SELECT fiscal_date_ending FROM kept WHERE file_id = k.file_id AND ticker = k.ticker)
    ) AS missing_periods
FROM kept k LEFT JOIN held USING (ticker, fiscal_date_ending, metric_name)
GROUP BY file_id, k.ticker"""

REPORTING_CURRENCIES = f"""
WITH {RESPONSES_CTE}
SELECT ticker, text AS currency, count(DISTINCT fiscal_date_ending) AS periods,
    min(fiscal_date_ending) AS first_period, max(fiscal_date_ending) AS last_period,
    count(*) OVER (PARTITION BY ticker) > 1 AS is_mixed
FROM reports JOIN entries USING (response_id, report_position)
WHERE field_name = 'reportedCurrency' AND text <> 'None' AND fiscal_date_ending IS NOT NULL
GROUP BY ticker, text"""

WATCHLIST_AUDIT = """
WITH listed AS (
    SELECT ticker AS listed_as, unnest([
        if(coalesce(trim(ticker, ' '), '') = '', 'missing', NULL),
        if(count(*) > 1, 'repeated', NULL),
        if(ticker LIKE ' %' OR ticker LIKE '% ', 'padded', NULL),
        if(regexp_matches(ticker, '[a-z]'), 'lower_case', NULL),
        if(regexp_matches(ticker, '[^[:ascii:]]'), 'not_ascii', NULL),
        if(length(ticker) > 10, 'too_long', NULL)]) AS problem,
        count(*) AS entries, min(entry_id) AS first_entry_id,
        upper(trim(ticker, ' ')) AS usual_spelling
    FROM watchlist GROUP BY ticker)
SELECT listed.*, id AS company_id FROM listed LEFT JOIN companies ON ticker = usual_spelling
WHERE problem IS NOT NULL"""

ACCOUNTING_IDENTITY_BREAKS = f"""
WITH {STORED_CTE},
terms(statement_type, total, metric_name, sign) AS (VALUES
    ('INCOME_STATEMENT', 'grossProfit', 'totalRevenue', 1),
    ('INCOME_STATEMENT', 'grossProfit', 'costOfSales', -1),
    ('INCOME_STATEMENT', 'netIncome', 'pretaxResult', 1),
    ('INCOME_STATEMENT', 'netIncome', 'taxCharge', -1),
    ('BALANCE_SHEET', 'bookAssets', 'bookLiabilities', 1),
    ('BALANCE_SHEET', 'bookAssets', 'ownersEquity', 1),
    ('CASH_FLOW', 'netCashChange', 'cashFromOperations', 1),
    ('CASH_FLOW', 'netCashChange', 'capitalSpend', -1),
    ('CASH_FLOW', 'netCashChange', 'cashFromFunding', 1)),
sums AS (
    SELECT company_id, fiscal_date_ending, statement_type, total AS metric_name,
        sum(sign * metric_value::HUGEINT) AS derived, max(abs(metric_value::HUGEINT)) AS largest
    FROM valued JOIN terms t USING (statement_type, metric_name)
    GROUP BY company_id, fiscal_date_ending, statement_type, total
    HAVING count(*) = (SELECT count(*) FROM terms WHERE total = t.total))
SELECT company_id, fiscal_date_ending, statement_type, metric_name,
    metric_value::DECIMAL(38, 0) AS reported, derived::DECIMAL(38, 0) AS derived
FROM sums JOIN valued USING ({FACT_KEY})
WHERE abs(reported - sums.derived)::DOUBLE > 1e-3 * greatest(abs(reported), largest)::DOUBLE"""

_UNPIVOT_METRICS = """UNPIVOT INCLUDE NULLS (figure FOR metric_name IN (
    total_revenue AS totalRevenue, gross_profit AS grossProfit,
    operating_income AS operatingIncome, net_income AS netIncome))"""

QUARTERLY_ANNUAL_RECONCILIATION = f"""
WITH years AS (FROM {build_latest_measures_query("annualReports")} {_UNPIVOT_METRICS}),
quarters AS (
    SELECT *, fiscal_date_ending - lag(fiscal_date_ending) OVER (
        PARTITION BY ticker, metric_name ORDER BY fiscal_date_ending) BETWEEN 80 AND 100 AS follows
    FROM {build_latest_measures_query("quarterlyReports")} {_UNPIVOT_METRICS}),
sums AS (
    SELECT ticker, fiscal_date_ending, metric_name, sum(figure) OVER four AS total FROM quarters
    WINDOW three AS (PARTITION BY ticker, metric_name ORDER BY fiscal_date_ending ROWS 2 PRECEDING),
        four AS (PARTITION BY ticker, metric_name ORDER BY fiscal_date_ending ROWS 3 PRECEDING)
    QUALIFY sum(follows::INT) OVER three = 3 AND count(figure) OVER four = 4)
SELECT ticker, fiscal_date_ending, metric_name, figure AS annual_value,
    total::DECIMAL(38, 0) AS quarters_sum,
    (total - figure)::DOUBLE / nullif(abs(figure::HUGEINT), 0)::DOUBLE * 100 AS gap_pct,
    abs(total - figure) * 100 <= abs(figure::HUGEINT) AS agrees
FROM years JOIN sums USING (ticker, fiscal_date_ending, metric_name) WHERE figure IS NOT NULL"""
