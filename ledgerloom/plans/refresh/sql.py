"""DuckDB SQL reference queries for the refresh jobs."""

from ledgerloom.plans.loading.sql import INGESTED, REGISTERED
from ledgerloom.plans.reporting.sql import KPI_REPORT_SELECT
from ledgerloom.sql import RESPONSES_CTE, STORED_CTE, TICKER_KEY

STALEST_COMPANIES = "FROM companies ORDER BY last_synced_at NULLS FIRST, ticker LIMIT 8"

REFRESH_ROTATION = """
SELECT ticker, last_synced_at,
    row_number() OVER (ORDER BY last_synced_at NULLS FIRST, ticker) AS queue_position,
    (queue_position - 1) // 8 + 1 AS refresh_day,
    DATE '2025-07-01' - last_synced_at::DATE + refresh_day - 1 AS days_stale
FROM companies"""

MARK_SYNCED = f"""
WITH {RESPONSES_CTE},
complete AS (
    SELECT ticker, max(fetched_at) AS run_end FROM responses WHERE loadable
    GROUP BY run_id, ticker HAVING count(DISTINCT api_function) = 3)
SELECT id, ticker, name, greatest(c.last_synced_at, max(run_end)) AS last_synced_at,
    greatest(c.last_synced_at, max(run_end)) IS DISTINCT FROM c.last_synced_at AS advanced
FROM companies c LEFT JOIN complete USING (ticker) GROUP BY id, ticker, name, c.last_synced_at"""

ROLLING_REFRESH = f"""
WITH {RESPONSES_CTE}, {STORED_CTE},
newest AS (
    FROM responses QUALIFY response_id = max(response_id) OVER (PARTITION BY ticker, api_function)),
gained AS (
    SELECT DISTINCT {TICKER_KEY}
    FROM observed SEMI JOIN newest USING (response_id) ANTI JOIN stored USING ({TICKER_KEY})
    WHERE recency <= 3)
SELECT * REPLACE (
    if(statements_loaded = 3, TIMESTAMP '2025-07-01', last_synced_at) AS last_synced_at)
FROM (
    SELECT ticker,
        (SELECT count(*) FROM newest WHERE ticker = c.ticker AND loadable)::INT
            AS statements_loaded,
        (SELECT count(*) FROM gained WHERE ticker = c.ticker) AS facts_inserted, last_synced_at
    FROM ({STALEST_COMPANIES}) c)"""

MONTHLY_REFRESH = f"""
WITH {INGESTED}, {REGISTERED},
kept AS (
    SELECT ticker, name AS company_name, fiscal_date_ending, metric_name, metric_value
    FROM (SELECT {TICKER_KEY}, metric_value FROM stored UNION ALL FROM gained)
    JOIN registered USING (ticker)
    WHERE ticker <> '' AND name <> '' AND metric_name <> ''
      AND fiscal_date_ending IS NOT NULL AND metric_value IS NOT NULL)
{KPI_REPORT_SELECT}"""
