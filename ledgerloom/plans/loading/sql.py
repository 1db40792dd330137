"""DuckDB SQL equivalents of the loading queries."""

from ledgerloom.sql import (
    FACT_KEY,
    REQUESTS_CTE,
    RESPONSES_CTE,
    STAGED_CTE,
    STATEMENTS,
    STORED_CTE,
    TICKER_KEY,
    parse_date,
    parse_bigint,
)

# offered: deduplicated facts from the watchlist's responses. gained: those not yet stored.
INGESTED = f"""{RESPONSES_CTE}, {REQUESTS_CTE}, {STORED_CTE},
offered AS (
    SELECT {TICKER_KEY}, metric_value FROM observed
    WHERE recency <= 3 AND ticker IN (SELECT ticker FROM watchlist)
      AND response_id IN (SELECT chosen_id FROM requests)
    QUALIFY row_number() OVER (
        PARTITION BY {TICKER_KEY} ORDER BY response_id, report_position) = 1),
gained AS (FROM offered ANTI JOIN stored USING ({TICKER_KEY}))"""

# registered: all companies after registering the watchlist. Requires RESPONSES_CTE.
REGISTERED = """
registered AS (
    SELECT id, ticker, name, false AS is_new FROM companies
    UNION ALL
    SELECT row_number() OVER (ORDER BY first_entry) + greatest(
            (SELECT coalesce(max(id), 0) FROM companies),
            (SELECT max(company_id) FROM financial_statements)),
        ticker, if(name_type IS NULL, ticker, given_name), true
    FROM (SELECT ticker, min(entry_id) AS first_entry FROM watchlist GROUP BY ticker)
    LEFT JOIN (
        FROM overviews QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY response_id) = 1
    ) USING (ticker)
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies))"""

REGISTER_COMPANIES = f"WITH {RESPONSES_CTE}, {REGISTERED} FROM registered"

SCAN_OVERVIEW_PAYLOADS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, ticker, if(name_type IS NULL, ticker, given_name) AS name,
    name_type IS NULL AS is_fallback
FROM overviews"""

LOOKUP_COMPANY_IDS = """
SELECT DISTINCT ticker, id AS company_id FROM watchlist LEFT JOIN companies USING (ticker)
WHERE ticker IS NOT NULL"""

LATEST_REPORTS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, report_position, ticker, api_function,
    max(text) FILTER (field_name = 'fiscalDateEnding') AS date_text, fiscal_date_ending,
    count(field_name)::INT AS entries
FROM reports LEFT JOIN entries USING (response_id, report_position)
WHERE recency <= 3 GROUP BY ALL"""

INGEST_STATEMENTS = f"""
WITH {INGESTED}
SELECT {TICKER_KEY}, metric_value, false AS is_new FROM stored
WHERE statement_type IS NOT NULL AND fiscal_date_ending IS NOT NULL AND metric_name IS NOT NULL
UNION ALL SELECT *, true FROM gained"""

FIRST_LOAD = f"""
WITH {INGESTED}
SELECT ticker, statement_type, count(metric_name) AS facts,
    count(DISTINCT fiscal_date_ending) AS periods, max(fiscal_date_ending) AS latest_period
FROM (SELECT DISTINCT ticker, unnest({STATEMENTS}) AS statement_type FROM watchlist)
LEFT JOIN offered USING (ticker, statement_type)
WHERE ticker IS NOT NULL GROUP BY ALL"""

RESUME_STOPPED_INGEST = f"""
WITH {INGESTED}
SELECT ticker, statement_type, count(*) AS inserted, sum(metric_value)::DECIMAL(38, 0) AS value_sum
FROM gained GROUP BY ALL"""

BACKFILL_FULL_HISTORY = f"""
WITH {RESPONSES_CTE}
SELECT {FACT_KEY}, metric_value, response_id
FROM (SELECT observed.*, id AS company_id FROM observed JOIN companies USING (ticker))
ANTI JOIN financial_statements USING ({FACT_KEY})
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY response_id, report_position) = 1"""

FLATTEN_REPORTS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, report_position, {TICKER_KEY}, metric_value FROM observed WHERE recency <= 3"""

# The ids assigned to new facts are arbitrary, so this query omits them.
APPENDED_FACTS_WITHOUT_IDS = f"""
WITH {STAGED_CTE}
SELECT {FACT_KEY}, metric_value, row_id
FROM staged ANTI JOIN financial_statements USING ({FACT_KEY}) WHERE has_company
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY row_id) = 1"""

LOAD_COUNTS = f"""
WITH {STAGED_CTE}
SELECT grouping(ticker) = 1 AS is_total, ticker, statement_type,
    count(DISTINCT batch_id) AS batches, count(*) AS staged,
    count(*) FILTER (fiscal_date_ending IS NULL) AS bad_dates,
    count(winner) AS inserted, count(*) - bad_dates - inserted AS skipped
FROM staged_rows JOIN companies ON company_id = id
LEFT JOIN (SELECT row_id AS winner FROM ({APPENDED_FACTS_WITHOUT_IDS})) ON row_id = winner
GROUP BY GROUPING SETS ((ticker, statement_type), ())"""

# Validation result for each of the latest reports. Expects their entries in a ``fields`` table.
_VALIDATION_RESULTS = """
WITH required AS (
    SELECT r.response_id, r.report_position,
        bool_or(text IS NULL OR text = 'None') AS missing,
        bool_or(text <> 'None' AND number IS NULL) AS garbled
    FROM reports r JOIN expected_fields x ON statement_type = api_function AND is_required
    LEFT JOIN fields e ON e.response_id = r.response_id AND e.report_position = r.report_position
        AND field_name = metric_name
    GROUP BY ALL),
figures AS (
    SELECT response_id, report_position,
        max(number) FILTER (field_name = 'totalRevenue') AS revenue,
        max(number) FILTER (field_name = 'grossProfit') AS gross
    FROM fields GROUP BY ALL),
checked AS (
    SELECT *, nullif(concat_ws(',',
        if(fiscal_date_ending IS NULL, 'bad_date', NULL), if(missing, 'missing_field', NULL),
        if(garbled, 'not_integer', NULL), if(revenue < 0, 'negative_revenue', NULL),
        if(gross > revenue, 'gross_above_revenue', NULL)), '') AS reasons
    FROM reports LEFT JOIN required USING (response_id, report_position)
    LEFT JOIN figures USING (response_id, report_position))
SELECT response_id, report_position, ticker, api_function, reasons IS NOT NULL AS quarantined,
    reasons
FROM checked WHERE recency <= 3"""

VALIDATED_INGEST = (
    f"WITH {RESPONSES_CTE}, fields AS (FROM entries) FROM ({_VALIDATION_RESULTS})"
)

QUARANTINE_RECORDS = f"""
WITH {RESPONSES_CTE},
renames(field_name, usual_name) AS (
    VALUES ('revenueTotal', 'totalRevenue'), ('profitGross', 'grossProfit'),
        ('NetIncome', 'netIncome'), ('currentAssetsTotal', 'totalCurrentAssets')),
fields AS (
    SELECT response_id, report_position, coalesce(usual_name, e.field_name) AS field_name, text,
        number
    FROM entries e LEFT JOIN renames USING (field_name)
    QUALIFY row_number() OVER (
        PARTITION BY response_id, report_position, coalesce(usual_name, e.field_name)
        ORDER BY usual_name NULLS FIRST) = 1)
SELECT held.* EXCLUDE (quarantined), NOT again.quarantined AS released
FROM ({VALIDATED_INGEST}) held JOIN ({_VALIDATION_RESULTS}) again USING (response_id, report_position)
WHERE held.quarantined"""

DATABASE_EXTRACT = f"""
WITH {STORED_CTE}
SELECT id, ticker, company_name, statement_type, fiscal_date_ending, metric_name, metric_value
FROM stored"""

DATABASE_LOAD = f"""
WITH {STAGED_CTE}
SELECT company_id, statement_type, count(*) AS facts, count(DISTINCT fiscal_date_ending) AS periods,
    sum(metric_value)::DECIMAL(38, 0) AS value_sum
FROM (
    FROM staged WHERE has_company
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY row_id) = 1)
GROUP BY ALL"""

DATABASE_INGEST = f"""
WITH {INGESTED},
listed AS (
    SELECT ticker, id, min(entry_id) AS first_entry,
        CASE WHEN length(ticker) > 10 THEN 'refused' WHEN id IS NULL THEN 'registered'
            ELSE 'known' END AS outcome
    FROM watchlist LEFT JOIN companies USING (ticker) WHERE ticker IS NOT NULL GROUP BY ticker, id)
SELECT ticker, outcome,
    CASE outcome WHEN 'known' THEN id WHEN 'registered'
        THEN (SELECT coalesce(max(id), 0) FROM companies)
            + row_number() OVER (PARTITION BY outcome ORDER BY first_entry) END AS company_id,
    count(metric_value) AS facts, coalesce(sum(metric_value), 0)::DECIMAL(38, 0) AS value_sum
FROM listed LEFT JOIN (FROM offered WHERE length(ticker) <= 10) USING (ticker)
GROUP BY ticker, outcome, id, first_entry"""

SCREEN_STATEMENT_TOTALS = f"""
WITH {STAGED_CTE},
terms(place, rule, statement_type, metric_name, sign) AS (VALUES
    (1, 'gross_profit', 'INCOME_STATEMENT', 'grossProfit', -1),
    (1, 'gross_profit', 'INCOME_STATEMENT', 'totalRevenue', 1),
    (1, 'gross_profit', 'INCOME_STATEMENT', 'costOfSales', -1),
    (2, 'net_income', 'INCOME_STATEMENT', 'netIncome', -1),
    (2, 'net_income', 'INCOME_STATEMENT', 'pretaxResult', 1),
    (2, 'net_income', 'INCOME_STATEMENT', 'taxCharge', -1),
    (3, 'assets', 'BALANCE_SHEET', 'bookAssets', -1),
    (3, 'assets', 'BALANCE_SHEET', 'bookLiabilities', 1),
    (3, 'assets', 'BALANCE_SHEET', 'ownersEquity', 1),
    (4, 'cash_change', 'CASH_FLOW', 'netCashChange', -1),
    (4, 'cash_change', 'CASH_FLOW', 'cashFromOperations', 1),
    (4, 'cash_change', 'CASH_FLOW', 'capitalSpend', -1),
    (4, 'cash_change', 'CASH_FLOW', 'cashFromFunding', 1)),
counting AS (
    SELECT *, dense_rank() OVER (
        ORDER BY batch_id, company_id, statement_type, fiscal_date_ending) AS statement_no
    FROM staged WHERE has_company
    QUALIFY row_number() OVER (PARTITION BY batch_id, {FACT_KEY} ORDER BY row_id) = 1),
checked AS (
    SELECT statement_no, place, rule, sum(sign * metric_value::HUGEINT) <> 0 AS is_broken
    FROM counting JOIN terms USING (statement_type, metric_name)
    GROUP BY ALL HAVING count(*) = if(place = 4, 4, 3)),
winners AS (
    SELECT statement_no FROM counting ANTI JOIN (FROM checked WHERE is_broken) USING (statement_no)
    ANTI JOIN financial_statements USING ({FACT_KEY})
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY row_id) = 1)
SELECT DISTINCT batch_id, company_id, statement_type, fiscal_date_ending,
    (SELECT count(*) FROM checked WHERE statement_no = c.statement_no)::INT AS rules_checked,
    (SELECT string_agg(rule, ',' ORDER BY place) FROM checked
        WHERE statement_no = c.statement_no AND is_broken) AS broken_rules,
    (SELECT count(*) FROM winners WHERE statement_no = c.statement_no) AS facts_inserted
FROM counting c"""

RELEASE_REVIEWED_REPORTS = f"""
WITH {STORED_CTE},
reviewed AS (
    SELECT *, CASE WHEN decision = 'approve' AND json_valid(report)
        THEN if(json_type(report) = 'OBJECT', report, NULL) END AS document
    FROM quarantined_reports LEFT JOIN quarantine_reviews USING (record_id)
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
fields AS (
    FROM (
        SELECT record_id, e.key AS metric_name, e.value ->> '$' AS text, 0 AS step, e.id AS place
        FROM reviewed, json_each(document) e
        UNION ALL
        SELECT record_id, fix.field_name, fix.new_value, 1, place
        FROM reviewed, unnest(corrections) WITH ORDINALITY AS c(fix, place)
        WHERE document IS NOT NULL AND fix.field_name IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY record_id, metric_name ORDER BY step DESC, place DESC) = 1),
released AS (
    SELECT record_id, ticker, statement_type, {parse_date("text")} AS fiscal_date_ending
    FROM reviewed JOIN fields USING (record_id)
    WHERE metric_name = 'fiscalDateEnding' AND fiscal_date_ending IS NOT NULL),
gained AS (
    SELECT record_id, {parse_bigint("trim(text, ' ')")} AS metric_value
    FROM released JOIN fields USING (record_id) ANTI JOIN stored USING ({TICKER_KEY})
    WHERE metric_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {TICKER_KEY} ORDER BY record_id) = 1)
SELECT record_id, ticker, review_id,
    CASE WHEN record_id IN (SELECT record_id FROM released) THEN 'released'
        WHEN decision = 'approve' THEN 'unloadable' WHEN decision = 'reject' THEN 'rejected'
        ELSE 'pending' END AS outcome,
    count(metric_value) AS facts_inserted,
    coalesce(sum(metric_value), 0)::DECIMAL(38, 0) AS value_sum
FROM reviewed LEFT JOIN gained USING (record_id) GROUP BY record_id, ticker, review_id, decision"""
