"""Constants, keys and schemas shared by all jobs."""

INCOME_STATEMENT = "INCOME_STATEMENT"
BALANCE_SHEET = "BALANCE_SHEET"
CASH_FLOW = "CASH_FLOW"
STATEMENT_TYPES = (INCOME_STATEMENT, BALANCE_SHEET, CASH_FLOW)
OVERVIEW = "OVERVIEW"

FACT_KEY = ["company_id", "statement_type", "fiscal_date_ending", "metric_name"]
PERIOD_KEY = ["company_id", "fiscal_date_ending"]
NAMED_PERIOD_KEY = ["ticker", "company_name", "fiscal_date_ending"]
REQUEST_KEY = ["run_id", "ticker", "api_function"]

# The six measures used to compute the KPIs, mapped from column name to provider field name.
MEASURES = {
    "total_revenue": "totalRevenue",
    "gross_profit": "grossProfit",
    "operating_income": "operatingIncome",
    "net_income": "netIncome",
    "total_current_assets": "totalCurrentAssets",
    "total_current_liabilities": "totalCurrentLiabilities",
}

WATCHLIST_SCHEMA = "entry_id BIGINT, ticker STRING"
PAYLOADS_SCHEMA = (
    "response_id BIGINT, run_id BIGINT, ticker STRING, api_function STRING, attempt INT, "
    "fetched_at TIMESTAMP_NTZ, body STRING"
)
INGEST_RUNS_SCHEMA = (
    "run_id BIGINT, account STRING, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, "
    "exit_code INT"
)
COMPANIES_SCHEMA = "id BIGINT, ticker STRING, name STRING, last_synced_at TIMESTAMP_NTZ"
FACT_KEY_SCHEMA = "company_id BIGINT, statement_type STRING, fiscal_date_ending DATE, metric_name STRING"
FACTS_SCHEMA = f"id BIGINT, {FACT_KEY_SCHEMA}, metric_value BIGINT"
STAGED_FACTS_SCHEMA = (
    "row_id BIGINT, batch_id BIGINT, staged_at TIMESTAMP_NTZ, company_id BIGINT, "
    "statement_type STRING, fiscal_date_ending STRING, metric_name STRING, metric_value BIGINT"
)
EXPORT_LINES_SCHEMA = "line_id BIGINT, file_id BIGINT, line_text STRING"
EXPECTED_FIELDS_SCHEMA = (
    "statement_type STRING, metric_name STRING, is_required BOOLEAN"
)
QUARANTINED_REPORTS_SCHEMA = (
    "record_id BIGINT, quarantined_at TIMESTAMP_NTZ, ticker STRING, statement_type STRING, "
    "reason STRING, report STRING"
)
QUARANTINE_REVIEWS_SCHEMA = (
    "review_id BIGINT, record_id BIGINT, reviewed_at TIMESTAMP_NTZ, decision STRING, "
    "corrections ARRAY<STRUCT<field_name:STRING,new_value:STRING>>"
)

LONG_COLUMNS = [
    "ticker",
    "company_name",
    "fiscal_date_ending",
    "metric_name",
    "metric_value",
]
LONG_ROWS_SCHEMA = (
    "ticker STRING, company_name STRING, fiscal_date_ending DATE, metric_name STRING, "
    "metric_value BIGINT"
)

MARGINS = ["gross_margin_pct", "operating_margin_pct", "net_margin_pct"]
RATIOS = [*MARGINS, "current_ratio"]
KPIS = [*RATIOS, "revenue_yoy_growth_pct"]
KPI_SCHEMA = ", ".join(f"{kpi} DOUBLE" for kpi in KPIS)
PERIOD_KPIS_SCHEMA = f"company_id BIGINT, fiscal_date_ending DATE, {KPI_SCHEMA}"
