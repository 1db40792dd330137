"""DuckDB reference SQL for the exact analytics queries."""

from ledgerloom.sql import (
    FACT_KEY,
    AVG_MEASURES,
    RATIOS,
    STAGED_CTE,
    STATEMENTS,
    STORED_CTE,
    measures,
)

PEER_KPI_RANKS = f"""
WITH {STORED_CTE},
periods AS (
    SELECT company_id, fiscal_date_ending, year(fiscal_date_ending)::INT AS fiscal_year,
        {measures("avg({})")}, if(total_revenue > 0, total_revenue, NULL) AS revenue,
        gross_profit / revenue * 100 AS gross_margin_pct,
        operating_income / revenue * 100 AS operating_margin_pct,
        net_income / revenue * 100 AS net_margin_pct,
        total_current_assets / if(total_current_liabilities > 0, total_current_liabilities, NULL)
            AS current_ratio
    FROM valued GROUP BY company_id, fiscal_date_ending)
SELECT company_id, fiscal_date_ending, kpi, fiscal_year, kpi_value, count(*) OVER market AS peers,
    rank() OVER (market ORDER BY kpi_value DESC) AS peer_rank,
    median(kpi_value) OVER market AS peer_median
FROM periods UNPIVOT (kpi_value FOR kpi IN ({RATIOS}))
WINDOW market AS (PARTITION BY kpi, fiscal_year)"""

TOP_REVENUE_GROWTH = f"""
WITH {STORED_CTE},
pairs AS (
    SELECT ticker, fiscal_date_ending, year(fiscal_date_ending)::INT AS fiscal_year,
        total_revenue AS revenue, lag(total_revenue) OVER history AS previous_revenue,
        fiscal_date_ending - lag(fiscal_date_ending) OVER history AS gap,
        (revenue / previous_revenue - 1) * 100 AS growth_pct
    FROM income JOIN companies ON company_id = id WHERE total_revenue IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY fiscal_date_ending))
SELECT fiscal_year, (row_number() OVER (
        PARTITION BY fiscal_year ORDER BY growth_pct DESC, ticker, fiscal_date_ending)
    )::INT AS growth_rank, ticker, fiscal_date_ending, revenue, previous_revenue, growth_pct
FROM pairs WHERE revenue > 0 AND previous_revenue > 0 AND gap BETWEEN 350 AND 380
QUALIFY growth_rank <= 10"""

MARKET_KPI_ROLLUP = f"""
WITH {STORED_CTE},
periods AS (
    SELECT company_id, year(fiscal_date_ending)::INT AS fiscal_year, {AVG_MEASURES},
        CASE WHEN total_revenue < 1e8 THEN 'small' WHEN total_revenue >= 1e10 THEN 'large'
            ELSE 'mid' END AS band
    FROM valued GROUP BY company_id, fiscal_date_ending HAVING total_revenue > 0)
SELECT fiscal_year, coalesce(band, 'all') AS size_band, count(*) AS periods,
    count(DISTINCT company_id) AS companies, count(*) FILTER (net_income < 0) AS loss_periods,
    sum(total_revenue) AS total_revenue,
    sum(gross_profit::DECIMAL(38, 12)) / sum(total_revenue) * 100 AS gross_margin_pct,
    sum(operating_income::DECIMAL(38, 12)) / sum(total_revenue) * 100 AS operating_margin_pct,
    sum(net_income::DECIMAL(38, 12)) / sum(total_revenue) * 100 AS net_margin_pct
FROM periods GROUP BY CUBE (fiscal_year, band) HAVING count(*) > 0"""

THREE_PERIOD_TRENDS = f"""
WITH {STORED_CTE},
windows AS (
    SELECT company_id, fiscal_date_ending,
        fiscal_date_ending - lag(fiscal_date_ending, 2) OVER history AS days,
        total_revenue / lag(total_revenue, 2) OVER history AS multiple,
        sum(coalesce(operating_income, 0)) OVER three / sum(total_revenue) OVER three AS pooled,
        coalesce(total_revenue <= lag(total_revenue) OVER history, true) AS breaks
    FROM income WHERE total_revenue > 0
    WINDOW history AS (PARTITION BY company_id ORDER BY fiscal_date_ending),
        three AS (PARTITION BY company_id ORDER BY fiscal_date_ending ROWS 2 PRECEDING)),
runs AS (
    SELECT *, sum(breaks::INT) OVER (PARTITION BY company_id ORDER BY fiscal_date_ending) AS run
    FROM windows)
SELECT company_id, fiscal_date_ending,
    if(days >= 365, (pow(multiple, 365.25 / days) - 1) * 100, NULL) AS revenue_cagr_pct,
    if(days >= 365, pooled * 100, NULL) AS pooled_operating_margin_pct,
    (row_number() OVER (PARTITION BY company_id, run ORDER BY fiscal_date_ending) - 1)::INT
        AS growth_streak
FROM runs"""

COMMON_SIZE_STATEMENTS = f"""
WITH {STORED_CTE}
SELECT {FACT_KEY}, metric_value,
    metric_value / (
        SELECT max(b.metric_value) FROM valued b
        WHERE b.company_id = f.company_id AND b.fiscal_date_ending = f.fiscal_date_ending
          AND b.metric_value > 0 AND (b.statement_type, b.metric_name) = if(
            f.statement_type = 'BALANCE_SHEET',
            ('BALANCE_SHEET', 'bookAssets'), ('INCOME_STATEMENT', 'totalRevenue'))
    ) * 100 AS share_pct,
    lag(metric_value) OVER (
        PARTITION BY company_id, statement_type, metric_name ORDER BY fiscal_date_ending
    ) AS previous_value,
    (metric_value::HUGEINT - previous_value) / nullif(abs(previous_value::HUGEINT), 0) * 100
        AS change_pct
FROM valued f WHERE statement_type IN {STATEMENTS}"""

POINT_IN_TIME_MARGINS = f"""
WITH {STAGED_CTE},
cutoffs AS (
    SELECT DISTINCT (date_trunc('month', staged_at) + INTERVAL 1 MONTH)::DATE AS as_of
    FROM staged_facts),
known AS (
    FROM staged JOIN cutoffs ON staged_at < as_of WHERE statement_type = 'INCOME_STATEMENT'
    QUALIFY row_number() OVER (
        PARTITION BY as_of, {FACT_KEY} ORDER BY staged_at DESC, row_id DESC) = 1)
SELECT as_of, company_id, fiscal_date_ending, total_revenue, net_income,
    net_income / if(total_revenue = 0, 1e-9, total_revenue::DOUBLE) * 100 AS net_margin_pct
FROM (SELECT as_of, company_id, fiscal_date_ending, {measures("max({})")} FROM known GROUP BY ALL)
WHERE total_revenue IS NOT NULL
QUALIFY fiscal_date_ending = max(fiscal_date_ending) OVER (PARTITION BY as_of, company_id)"""

DUPLICATE_COMPANY_GROUPS = f"""
WITH RECURSIVE {STORED_CTE},
figures AS (FROM income WHERE total_revenue > 0 AND company_id IN (SELECT id FROM companies)),
links AS (
    SELECT DISTINCT a.company_id AS one, b.company_id AS other FROM figures a
    JOIN figures b USING (fiscal_date_ending, total_revenue, operating_income, net_income)),
reach AS (
    SELECT id, id AS member FROM companies
    UNION SELECT id, other FROM reach JOIN links ON member = one)
SELECT id AS company_id, ticker, min(member) AS group_id, count(*) AS group_size
FROM reach JOIN companies USING (id) GROUP BY ALL"""

# None of n values is more than sqrt(n - 1) standard deviations from the mean, so groups of ten or
# fewer have no outliers. The explicit check stops floating-point error from clipping a boundary value.
MARGIN_OUTLIER_LIMITS = f"""
WITH RECURSIVE {STORED_CTE},
clipping AS (
    SELECT year(fiscal_date_ending)::INT AS fiscal_year, count(*) AS periods, 0 AS passes,
        list(net_income / total_revenue * 100) AS margins
    FROM income WHERE total_revenue > 0 AND net_income IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT fiscal_year, periods, passes + 1,
        [x FOR x IN margins IF abs(x - list_avg(margins)) <= 3 * list_stddev_pop(margins)] AS inside
    FROM clipping WHERE len(inside) < len(margins)
        AND len(margins) > 10 AND list_min(margins) < list_max(margins))
SELECT fiscal_year, periods, periods - len(margins) AS outliers, passes AS rounds,
    list_avg(margins) AS mean_pct, mean_pct - 3 * list_stddev_pop(margins) AS lower_pct,
    mean_pct + 3 * list_stddev_pop(margins) AS upper_pct
FROM clipping QUALIFY passes = max(passes) OVER (PARTITION BY fiscal_year)"""
