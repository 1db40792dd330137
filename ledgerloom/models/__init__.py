"""Models trained across all companies. Training runs on Spark; only parameters are collected."""
