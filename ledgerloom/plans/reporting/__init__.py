"""Wide-format statements, KPI tables, formatted reports and the CSV export."""
