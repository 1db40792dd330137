"""Common table expressions shared by the ``sql`` modules next to the queries.

Those modules are DuckDB reference implementations over the input tables, written for clarity rather
than scale. Tests compare the Spark jobs against them; the jobs never run them.
"""

STATEMENTS = "['INCOME_STATEMENT', 'BALANCE_SHEET', 'CASH_FLOW']"
FACT_KEY = "company_id, statement_type, fiscal_date_ending, metric_name"
TICKER_KEY = "ticker, statement_type, fiscal_date_ending, metric_name"
MEASURES = """total_revenue, gross_profit, operating_income, net_income,
    total_current_assets, total_current_liabilities"""
RATIOS = "gross_margin_pct, operating_margin_pct, net_margin_pct, current_ratio"
KPIS = f"{RATIOS}, revenue_yoy_growth_pct"


def parse_date(expr: str) -> str:
    """Return SQL that parses a string expression as a YYYY-MM-DD date, or NULL if invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN TRY_CAST({expr} AS DATE) END"


def parse_bigint(expr: str) -> str:
    """Return SQL that parses a string expression as a 64-bit integer, or NULL if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def measures(agg_template: str) -> str:
    """Return SQL for the six measure columns; ``{}`` in ``agg_template`` stands for the value."""
    metrics = {
        "total_revenue": "totalRevenue",
        "gross_profit": "grossProfit",
        "operating_income": "operatingIncome",
        "net_income": "netIncome",
        "total_current_assets": "totalCurrentAssets",
        "total_current_liabilities": "totalCurrentLiabilities",
    }
    return ", ".join(
        agg_template.format(f"if(metric_name = '{metric}', metric_value, NULL)")
        + f" AS {column}"
        for column, metric in metrics.items()
    )


AVG_MEASURES = measures("coalesce(avg({}), 0)")
MAX_MEASURES = measures("greatest(max({}), 0)")


def build_kpi_columns(
    window_spec: str = "PARTITION BY company_id ORDER BY fiscal_date_ending",
) -> str:
    """Return SQL for the five KPI columns of pivoted rows, with growth over ``window_spec``."""
    revenue = "if(total_revenue = 0, 1e-9, total_revenue::DOUBLE)"
    liabilities = (
        "if(total_current_liabilities = 0, 1e-9, total_current_liabilities::DOUBLE)"
    )
    return f"""
        gross_profit / {revenue} * 100 AS gross_margin_pct,
        operating_income / {revenue} * 100 AS operating_margin_pct,
        net_income / {revenue} * 100 AS net_margin_pct,
        total_current_assets / {liabilities} AS current_ratio,
        ({revenue} / lag({revenue}) OVER ({window_spec}) - 1) * 100 AS revenue_yoy_growth_pct"""


def build_period_kpis_query(fact_table: str) -> str:
    """Build a subquery of average measures and KPIs per company and fiscal date."""
    return f"""(
    SELECT *, {build_kpi_columns()} FROM (
        SELECT company_id, fiscal_date_ending, {AVG_MEASURES} FROM {fact_table}
        WHERE company_id IS NOT NULL AND fiscal_date_ending IS NOT NULL
          AND metric_name IS NOT NULL AND metric_value IS NOT NULL
        GROUP BY ALL))"""


# responses: deduplicated statement responses. reports: their exploded report arrays. entries: the
# report fields (last value per duplicate key). observed: entries with a valid date and integer.
RESPONSES_CTE = f"""
delivered AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS document
    FROM payloads),
top_level AS (
    SELECT response_id, e.key, e.type, e.value FROM delivered, json_each(document) e
    QUALIFY row_number() OVER (PARTITION BY response_id, e.key ORDER BY e.id DESC) = 1),
elements AS (
    SELECT response_id, e.key::INT + 1 AS report_position, e.type, e.value AS report
    FROM (FROM top_level WHERE key = 'annualReports' AND type = 'ARRAY') t, json_each(t.value) e),
responses AS (
    SELECT d.*,
        coalesce(r.type = 'ARRAY' AND stray.response_id IS NULL, false) AS loadable,
        document IS NULL OR (r.key IS NOT NULL AND NOT loadable) AS malformed,
        coalesce(contains(i.value ->> '$', 'API call frequency'), false) AS throttled,
        coalesce(i.value ->> '$', m.value ->> '$') AS notice
    FROM delivered d
    LEFT JOIN (SELECT DISTINCT response_id FROM elements WHERE type <> 'OBJECT') stray
        ON stray.response_id = d.response_id
    LEFT JOIN top_level r ON r.response_id = d.response_id AND r.key = 'annualReports'
    LEFT JOIN top_level i ON i.response_id = d.response_id AND i.key = 'Information'
    LEFT JOIN top_level m ON m.response_id = d.response_id AND m.key = 'Error Message'
    WHERE api_function IN {STATEMENTS}),
overviews AS (
    SELECT d.*, n.type AS name_type, n.value ->> '$' AS given_name
    FROM delivered d LEFT JOIN top_level n ON n.response_id = d.response_id AND n.key = 'Name'
    WHERE api_function = 'OVERVIEW'),
entries AS (
    SELECT response_id, report_position, e.key AS field_name, e.value ->> '$' AS text,
        {parse_bigint("trim(text, ' ')")} AS number
    FROM elements SEMI JOIN (FROM responses WHERE loadable) USING (response_id), json_each(report) e
    QUALIFY row_number() OVER (
        PARTITION BY response_id, report_position, e.key ORDER BY e.id DESC) = 1),
reports AS (
    SELECT response_id, report_position, ticker, api_function, fetched_at,
        {parse_date("text")} AS fiscal_date_ending,
        row_number() OVER (
            PARTITION BY response_id ORDER BY text DESC NULLS LAST, report_position) AS recency
    FROM elements JOIN responses USING (response_id)
    LEFT JOIN (FROM entries WHERE field_name = 'fiscalDateEnding')
        USING (response_id, report_position)
    WHERE loadable),
observed AS (
    SELECT reports.*, api_function AS statement_type, field_name AS metric_name,
        number AS metric_value
    FROM reports JOIN entries USING (response_id, report_position)
    WHERE fiscal_date_ending IS NOT NULL AND number IS NOT NULL)"""

# requests: the response selected per request under the single-retry policy. Requires RESPONSES_CTE.
REQUESTS_CTE = """
requests AS (
    SELECT run_id, ticker, api_function,
        min(response_id) FILTER (attempt = 1) AS first_id,
        min(response_id) FILTER (attempt = 2) AS retry_id,
        CASE WHEN first_id IS NULL THEN 'no_first'
            WHEN NOT arg_min(throttled, response_id) FILTER (attempt = 1) THEN 'first'
            WHEN retry_id IS NOT NULL THEN 'retried' ELSE 'retry_owed' END AS resolution,
        CASE resolution WHEN 'first' THEN first_id WHEN 'retried' THEN retry_id END AS chosen_id
    FROM responses GROUP BY run_id, ticker, api_function)"""

# staged_rows: all staged rows with parsed dates. staged: only the rows with a valid date.
STAGED_CTE = f"""
staged_rows AS (
    SELECT * REPLACE ({parse_date("fiscal_date_ending")} AS fiscal_date_ending),
        company_id IN (SELECT id FROM companies) AS has_company
    FROM staged_facts),
staged AS (FROM staged_rows WHERE fiscal_date_ending IS NOT NULL)"""

# stored: facts joined to companies. valued: non-null facts for pivots. income: pivoted income facts.
STORED_CTE = f"""
stored AS (
    SELECT f.*, ticker, name AS company_name
    FROM financial_statements f JOIN companies c ON company_id = c.id),
valued AS (
    FROM financial_statements
    WHERE company_id IS NOT NULL AND fiscal_date_ending IS NOT NULL
      AND metric_name IS NOT NULL AND metric_value IS NOT NULL),
income AS (
    SELECT company_id, fiscal_date_ending, {measures("max({})")}
    FROM valued WHERE statement_type = 'INCOME_STATEMENT' GROUP BY ALL)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 5)

# lines: every CSV line with its status and fields. kept: valid lines with five non-null fields.
CSV_LINES_CTE = f"""
split_lines AS (
    SELECT line_id, file_id, regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}') AS has_five,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS f
    FROM export_lines),
lines AS (
    SELECT line_id, file_id, f[1] AS ticker, f[2] AS company_name,
        {parse_date("f[3]")} AS fiscal_date_ending, f[4] AS metric_name,
        {parse_bigint("f[5]")} AS metric_value,
        CASE WHEN NOT has_five THEN 'rejected'
            WHEN f = ['ticker', 'company_name', 'fiscal_date_ending', 'metric_name', 'metric_value']
                THEN 'header'
            WHEN (f[3] IS NULL) = (fiscal_date_ending IS NULL)
                AND (f[5] IS NULL) = (metric_value IS NULL) THEN 'ok'
            ELSE 'rejected' END AS line_status
    FROM split_lines),
kept AS (FROM lines WHERE line_status = 'ok' AND COLUMNS(*) IS NOT NULL)"""


def build_latest_measures_query(reports_key: str) -> str:
    """Build a subquery of the latest fetched measures per ticker and date under ``reports_key``."""
    return f"""(
    WITH {RESPONSES_CTE.replace("annualReports", reports_key)}
    FROM (
        SELECT ticker, fiscal_date_ending, fetched_at, response_id, report_position,
            {measures("max({})")}
        FROM observed WHERE statement_type = 'INCOME_STATEMENT' GROUP BY ALL)
    WHERE total_revenue IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_date_ending
        ORDER BY fetched_at DESC, response_id DESC, report_position) = 1)"""
