"""DuckDB reference SQL for the API call queries."""

from ledgerloom.sql import REQUESTS_CTE, RESPONSES_CTE, STATEMENTS

REQUEST_MANIFEST = f"""
WITH calls AS (
    SELECT ticker, min(entry_id) AS first_entry,
        unnest(['OVERVIEW'] || {STATEMENTS}) AS api_function, unnest([0, 1, 2, 3]) AS step
    FROM watchlist WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT ticker, api_function, id AS company_id,
    row_number() OVER (ORDER BY first_entry, step) AS call_number
FROM calls LEFT JOIN companies USING (ticker) WHERE step > 0 OR id IS NULL"""

OUTSTANDING_REQUESTS = f"""
WITH {RESPONSES_CTE}
SELECT ticker, api_function, count(response_id) AS tries, max(fetched_at) AS last_tried_at
FROM (SELECT DISTINCT ticker, unnest({STATEMENTS}) AS api_function FROM watchlist)
LEFT JOIN responses USING (ticker, api_function)
WHERE ticker IS NOT NULL GROUP BY ticker, api_function HAVING bool_or(loadable) IS NOT TRUE"""

CLASSIFY_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, ticker, api_function, loadable, throttled, malformed,
    if(loadable, coalesce(listed, 0), NULL)::INT AS reports,
    CASE WHEN malformed THEN 'Malformed' WHEN NOT loadable THEN coalesce(notice, 'No data') END
        AS skip_reason
FROM responses
LEFT JOIN (SELECT response_id, count(*) AS listed FROM elements GROUP BY ALL) USING (response_id)"""

RESOLVE_RETRIES = f"""
WITH {RESPONSES_CTE}, {REQUESTS_CTE}
SELECT q.run_id, q.ticker, q.api_function, resolution, response_id,
    coalesce(loadable, false) AS loadable
FROM requests q LEFT JOIN responses ON response_id = chosen_id"""

_HISTORY_WINDOW = "PARTITION BY ticker, api_function ORDER BY fetched_at, response_id"

CHANGED_RESPONSES = f"""
WITH {RESPONSES_CTE},
marked AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER ({_HISTORY_WINDOW}) AS starts
    FROM responses WHERE loadable),
numbered AS (SELECT *, sum(starts::INT) OVER ({_HISTORY_WINDOW}) AS island FROM marked)
SELECT min(response_id) FILTER (starts) AS response_id, ticker, api_function,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS responses
FROM numbered GROUP BY ticker, api_function, island"""

FAILURE_STREAKS = f"""
WITH {RESPONSES_CTE},
marked AS (
    SELECT *, loadable IS DISTINCT FROM lag(loadable) OVER ({_HISTORY_WINDOW}) AS starts,
        if(lead(loadable) OVER ({_HISTORY_WINDOW}), lead(fetched_at) OVER ({_HISTORY_WINDOW}), NULL) AS recovery
    FROM responses),
numbered AS (SELECT *, sum(starts::INT) OVER ({_HISTORY_WINDOW}) AS island FROM marked)
SELECT ticker, api_function, min(response_id) FILTER (starts) AS first_response_id,
    min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
    max(recovery) AS recovered_at
FROM numbered WHERE NOT loadable GROUP BY ticker, api_function, island HAVING failures >= 2"""

RUN_SUMMARY = f"""
WITH {RESPONSES_CTE},
complete AS (
    SELECT run_id, ticker FROM responses WHERE loadable
    GROUP BY ALL HAVING count(DISTINCT api_function) = 3)
SELECT run_id, account,
    CASE WHEN exit_code = 0 THEN 'succeeded' WHEN exit_code IS NULL THEN 'unfinished'
        ELSE 'failed' END AS outcome,
    (SELECT count(*) FROM delivered d WHERE d.run_id = r.run_id) AS calls,
    (SELECT count(DISTINCT ticker) FROM delivered d WHERE d.run_id = r.run_id) AS tickers,
    (SELECT count(*) FROM responses d WHERE d.run_id = r.run_id AND d.loadable) AS loadable,
    (SELECT count(*) FROM complete d WHERE d.run_id = r.run_id) AS complete_tickers,
    (SELECT max(o.finished_at) FROM ingest_runs o
        WHERE o.account = r.account AND o.run_id <> r.run_id AND o.exit_code = 0
          AND o.finished_at <= r.started_at) AS last_success_at
FROM ingest_runs r"""

API_QUOTA_USAGE = """
WITH ordered AS (
    SELECT account, fetched_at, fetched_at::DATE AS call_date,
        lag(fetched_at) OVER (PARTITION BY account ORDER BY fetched_at, response_id) AS previous_at,
        row_number() OVER (
            PARTITION BY account, fetched_at::DATE ORDER BY fetched_at, response_id) AS nth
    FROM (SELECT DISTINCT response_id, run_id, fetched_at FROM payloads)
    JOIN ingest_runs USING (run_id))
SELECT account, call_date, count(*) AS calls, greatest(count(*) - 25, 0) AS excess_calls,
    min(fetched_at) FILTER (nth = 26) AS first_excess_at,
    count(*) FILTER (fetched_at < previous_at + INTERVAL 15 SECOND) AS hasty_calls
FROM ordered GROUP BY ALL"""
