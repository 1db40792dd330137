"""Data quality checks for responses, staged batches, stored facts and deployed CSV files."""
