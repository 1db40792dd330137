"""DuckDB SQL equivalents of the reporting queries."""

from ledgerloom.plans.loading.sql import APPENDED_FACTS_WITHOUT_IDS
from ledgerloom.sql import (
    KPIS,
    CSV_LINES_CTE,
    MAX_MEASURES,
    AVG_MEASURES,
    MEASURES,
    STORED_CTE,
    build_kpi_columns,
    build_latest_measures_query,
    build_period_kpis_query,
)

_UNPIVOT_KPIS = f"UNPIVOT INCLUDE NULLS (kpi_value FOR kpi IN ({KPIS}))"
_PERIOD_LABEL = "strftime(fiscal_date_ending, '%Y-%m-%d')"
_FORMATTED_VALUE = (
    "coalesce(printf('%.2f', kpi_value) || if(kpi = 'current_ratio', '', '%'), 'N/A')"
)
_REPORT_COLUMNS = f"ticker, company_name, {_PERIOD_LABEL} AS period_label, kpi, {_FORMATTED_VALUE} AS formatted"

# wide_max: the max of each measure per period, for periods with positive revenue.
# max_kpis: the wide_max rows with a non-null date, plus their KPIs.
_MAX_PIVOT_CTES = f"""{STORED_CTE},
wide_max AS (
    SELECT ticker, company_name, fiscal_date_ending, {MAX_MEASURES} FROM stored
    GROUP BY ALL HAVING total_revenue > 0),
max_kpis AS (
    SELECT *, {build_kpi_columns("PARTITION BY ticker ORDER BY fiscal_date_ending")}
    FROM wide_max WHERE fiscal_date_ending IS NOT NULL)"""

# The formatted KPI report. Expects a table of long-format rows named ``kept``.
KPI_REPORT_SELECT = f"""
SELECT {_REPORT_COLUMNS} FROM (
    SELECT *, {build_kpi_columns("PARTITION BY ticker ORDER BY fiscal_date_ending, company_name")}
    FROM (SELECT ticker, company_name, fiscal_date_ending, {AVG_MEASURES} FROM kept GROUP BY ALL)
) {_UNPIVOT_KPIS}"""

CSV_KPI_REPORT = f"WITH {CSV_LINES_CTE} {KPI_REPORT_SELECT}"

EXPORT_LONG_CSV = f"""
WITH {STORED_CTE}
SELECT nullif(ticker, '') AS ticker, nullif(company_name, '') AS company_name, fiscal_date_ending,
    nullif(metric_name, '') AS metric_name, metric_value
FROM stored"""

SCAN_LONG_CSV = f"""
WITH {CSV_LINES_CTE}
SELECT line_id, lines.line_status, ok.ticker, ok.company_name, ok.fiscal_date_ending,
    ok.metric_name, ok.metric_value
FROM lines LEFT JOIN (FROM lines WHERE line_status = 'ok') ok USING (line_id)"""

WIDE_STATEMENTS_MEAN = f"""
WITH {CSV_LINES_CTE}
SELECT *, row_number() OVER (ORDER BY ticker, fiscal_date_ending, company_name) AS sort_position
FROM (SELECT ticker, company_name, fiscal_date_ending, {AVG_MEASURES} FROM kept GROUP BY ALL)"""

COMPANY_DIRECTORY = f"""
WITH {CSV_LINES_CTE}
SELECT ticker, row_number() OVER (ORDER BY ticker) AS list_position,
    first(company_name ORDER BY fiscal_date_ending, company_name) || ' (' || ticker || ')'
        AS heading,
    count(DISTINCT fiscal_date_ending) AS periods
FROM kept GROUP BY ticker"""

WIDE_STATEMENTS_MAX = f"WITH {_MAX_PIVOT_CTES} FROM wide_max"

STORED_KPI_REPORT = (
    f"WITH {_MAX_PIVOT_CTES} SELECT {_REPORT_COLUMNS} FROM max_kpis {_UNPIVOT_KPIS}"
)

COMPANY_DRILLDOWN = f"""
WITH {_MAX_PIVOT_CTES} FROM max_kpis WHERE ticker = (SELECT min(ticker) FROM max_kpis)"""

TREND_SERIES = f"""
WITH {_MAX_PIVOT_CTES}
SELECT ticker,
    CASE kpi WHEN 'current_ratio' THEN 'liquidity' WHEN 'revenue_yoy_growth_pct' THEN 'growth'
        ELSE 'margins' END AS chart,
    kpi, fiscal_date_ending, kpi_value
FROM max_kpis {_UNPIVOT_KPIS}"""

FINANCIAL_KPIS = f"""
SELECT ticker, name AS company_name, fiscal_date_ending, {MEASURES}, {KPIS}
FROM {build_period_kpis_query("financial_statements")} JOIN companies ON company_id = id
WHERE name IS NOT NULL"""

KPI_MATRIX = f"""
SELECT ticker, kpi, list_position(string_split('{KPIS}', ', '), kpi) AS kpi_position,
    list({_PERIOD_LABEL} ORDER BY fiscal_date_ending) AS period_labels,
    list({_FORMATTED_VALUE} ORDER BY fiscal_date_ending) AS cells
FROM ({FINANCIAL_KPIS}) {_UNPIVOT_KPIS} GROUP BY ticker, kpi"""

PUBLISH_LATEST_KPIS = f"""
SELECT ticker, name AS company_name, fiscal_date_ending, {KPIS}
FROM {build_period_kpis_query("financial_statements")} JOIN companies ON company_id = id
QUALIFY fiscal_date_ending = max(fiscal_date_ending) OVER (PARTITION BY id)"""

INCREMENTAL_KPI_REFRESH = f"""
WITH {STORED_CTE},
loaded AS (FROM financial_statements UNION ALL BY NAME FROM ({APPENDED_FACTS_WITHOUT_IDS}))
SELECT company_id, fiscal_date_ending, {KPIS}, NOT EXISTS (
    FROM valued v WHERE v.company_id = p.company_id AND v.fiscal_date_ending = p.fiscal_date_ending
) AS is_new
FROM {build_period_kpis_query("loaded")} p"""

PIVOT_ALL_METRICS = f"""
WITH {STORED_CTE}
SELECT ticker, company_name, fiscal_date_ending, metric_name,
    replace(replace(metric_name, ' ', '_'), '-', '_') AS clean_name, avg(metric_value) AS mean_value
FROM stored SEMI JOIN valued USING (id) WHERE company_name IS NOT NULL GROUP BY ALL"""

DATABASE_KPI_REPORT = f"WITH {_MAX_PIVOT_CTES} FROM max_kpis"

SHIP_CSV_EXPORT = f"""
SELECT ticker, company_name, count(*) AS records,
    count(ticker || company_name || fiscal_date_ending || metric_name || metric_value)
        AS complete_records,
    count(DISTINCT fiscal_date_ending) AS periods, sum(metric_value)::DECIMAL(38, 0) AS value_sum
FROM (
    SELECT nullif(ticker, '') AS ticker, nullif(name, '') AS company_name, fiscal_date_ending,
        nullif(metric_name, '') AS metric_name, metric_value
    FROM (FROM financial_statements UNION ALL BY NAME FROM ({APPENDED_FACTS_WITHOUT_IDS}))
    JOIN companies c ON company_id = c.id)
GROUP BY ALL"""


def _trailing_sum(measure: str) -> str:
    is_complete = f"unbroken AND count({measure}) OVER four = 4"
    return f"if({is_complete}, sum({measure}) OVER four, NULL)::DECIMAL(38, 0)"


def _trailing_margin(measure: str) -> str:
    return f"if(trailing_revenue > 0, {_trailing_sum(measure)}::DOUBLE / trailing_revenue * 100, NULL)"


TRAILING_YEAR_KPIS = f"""
WITH quarters AS (
    SELECT *, fiscal_date_ending AS quarter_end FROM {build_latest_measures_query("quarterlyReports")}),
spaced AS (
    SELECT *, quarter_end - lag(quarter_end, 1) OVER history BETWEEN 80 AND 100
        AND lag(quarter_end, 1) OVER history - lag(quarter_end, 2) OVER history BETWEEN 80 AND 100
        AND lag(quarter_end, 2) OVER history - lag(quarter_end, 3) OVER history BETWEEN 80 AND 100
        AS unbroken
    FROM quarters WINDOW history AS (PARTITION BY ticker ORDER BY quarter_end))
SELECT ticker, quarter_end, total_revenue AS quarter_revenue,
    {_trailing_sum("total_revenue")} AS trailing_revenue,
    {_trailing_margin("gross_profit")} AS gross_margin_pct,
    {_trailing_margin("operating_income")} AS operating_margin_pct,
    {_trailing_margin("net_income")} AS net_margin_pct
FROM spaced WINDOW four AS (PARTITION BY ticker ORDER BY quarter_end ROWS 3 PRECEDING)"""
