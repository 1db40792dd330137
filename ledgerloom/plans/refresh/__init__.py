"""Scheduled jobs: the daily rolling refresh and the monthly end-to-end run."""
