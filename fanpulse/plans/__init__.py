"""Batch jobs that compose operators and maintain output tables. Every job is safe to rerun after an interruption."""
