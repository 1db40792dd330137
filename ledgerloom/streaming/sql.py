"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from ledgerloom.sql import (
    FACT_KEY,
    KPIS,
    RESPONSES_CTE,
    STAGED_CTE,
    STORED_CTE,
    TICKER_KEY,
    build_period_kpis_query,
)

STREAM_INGEST_STATEMENTS = f"""
WITH {RESPONSES_CTE}, {STORED_CTE}
SELECT {TICKER_KEY}, metric_value, response_id
FROM observed ANTI JOIN stored USING ({TICKER_KEY}) WHERE recency <= 3
QUALIFY row_number() OVER (PARTITION BY {TICKER_KEY} ORDER BY response_id, report_position) = 1"""

STREAM_KPI_UPDATES = f"""
WITH {STAGED_CTE},
winners AS (
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY staged_at DESC, row_id DESC) = 1)
SELECT company_id, fiscal_date_ending, {KPIS} FROM {build_period_kpis_query("winners")}"""

STREAM_RESPONSE_HEALTH = f"""
WITH {RESPONSES_CTE}
SELECT date_trunc('hour', fetched_at) AS hour_start, api_function, count(*) AS responses,
    count(*) FILTER (r.throttled) AS throttled,
    count(*) FILTER (r.loadable AND NOT r.throttled) AS loadable,
    count(*) FILTER (NOT r.loadable AND NOT r.throttled) AS failed
FROM responses r GROUP BY ALL"""

STREAM_SYNC_STATUS = f"""
WITH {RESPONSES_CTE}
SELECT ticker,
    max(fetched_at) FILTER (loadable AND api_function = 'INCOME_STATEMENT') AS income_at,
    max(fetched_at) FILTER (loadable AND api_function = 'BALANCE_SHEET') AS balance_at,
    max(fetched_at) FILTER (loadable AND api_function = 'CASH_FLOW') AS cash_flow_at,
    if(count(DISTINCT api_function) FILTER (loadable) = 3,
        least(income_at, balance_at, cash_flow_at), NULL) AS synced_through,
    max(fetched_at) AS last_tried_at
FROM responses GROUP BY ticker"""

STREAM_RETRY_MATCHING = f"""
WITH {RESPONSES_CTE}
SELECT f.response_id, f.run_id, f.ticker, f.api_function, r.response_id AS retry_response_id,
    r.fetched_at AS retried_at,
    CASE WHEN r.loadable THEN 'recovered' WHEN NOT r.loadable THEN 'failed' ELSE 'owed' END
        AS outcome
FROM responses f LEFT JOIN responses r
    ON r.attempt = 2 AND r.run_id = f.run_id AND r.ticker = f.ticker
    AND r.api_function = f.api_function
    AND r.fetched_at BETWEEN f.fetched_at AND f.fetched_at + INTERVAL 10 MINUTE
WHERE f.attempt = 1 AND f.throttled
QUALIFY row_number() OVER (PARTITION BY f.response_id ORDER BY r.fetched_at, r.response_id) = 1"""

STREAM_BAD_DATA_ALERTS = f"""
WITH {RESPONSES_CTE},
figures AS (
    SELECT ticker, fiscal_date_ending, response_id, report_position,
        max(metric_value) FILTER (metric_name = 'totalRevenue') AS total_revenue,
        max(metric_value) FILTER (metric_name = 'grossProfit') AS gross_profit
    FROM observed WHERE api_function = 'INCOME_STATEMENT' GROUP BY ALL)
SELECT ticker, fiscal_date_ending, rule_name, response_id, total_revenue, gross_profit FROM (
    SELECT *, 'negative_revenue' AS rule_name FROM figures WHERE total_revenue < 0
    UNION ALL SELECT *, 'gross_above_revenue' FROM figures WHERE gross_profit > total_revenue)
QUALIFY row_number() OVER (
    PARTITION BY ticker, fiscal_date_ending, rule_name ORDER BY response_id, report_position) = 1"""

STREAM_RESTATEMENT_ALERTS = f"""
WITH {STAGED_CTE}
SELECT DISTINCT {FACT_KEY}, s.metric_value AS staged_value, f.metric_value AS stored_value
FROM staged s JOIN financial_statements f USING ({FACT_KEY})
WHERE s.metric_value <> f.metric_value"""

STREAM_MISSED_HEARTBEATS = """
WITH runs AS (SELECT *, if(exit_code = 0, finished_at, NULL) AS heartbeat FROM ingest_runs),
marks AS (
    SELECT account, heartbeat AS silent_since FROM runs WHERE heartbeat IS NOT NULL
    UNION SELECT account, min(started_at) FROM runs GROUP BY account),
silences AS (
    SELECT *, silent_since + INTERVAL 25 HOUR AS overdue_at,
        lead(silent_since) OVER (PARTITION BY account ORDER BY silent_since) AS recovered_at
    FROM marks)
SELECT *, (
    SELECT count(*) FROM runs WHERE account = s.account AND heartbeat IS NULL
      AND started_at >= silent_since AND coalesce(started_at < recovered_at, true)) AS failed_runs
FROM silences s
WHERE overdue_at < coalesce(
    recovered_at, (SELECT max(greatest(started_at, finished_at)) FROM runs))"""
