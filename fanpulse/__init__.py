"""Engagement scoring, churn detection and reporting for season-ticket members, on Apache Spark."""

from fanpulse.config import ChurnRule, ScoringModel, ValueModel

__all__ = ["ChurnRule", "ScoringModel", "ValueModel"]
