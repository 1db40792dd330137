"""KPIs compared across companies and over time."""
