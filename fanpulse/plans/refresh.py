"""Weekly incremental refresh of a live reporting mart."""

from pyspark.sql import DataFrame

from fanpulse.config import DEFAULT_MODEL, DEFAULT_RULE, ChurnRule, ScoringModel
from fanpulse.operators.reports import plan_dashboard
from fanpulse.plans.fan_dimension import merge_fans
from fanpulse.plans.mart import Mart
from fanpulse.plans.season import next_week, score_week
from fanpulse.sources.inputs import read_input
from fanpulse.sources.tables import FANS, SNAPSHOTS
from fanpulse.workspace import scratch_scope


def open_mart(mart: Mart, data_dir: str) -> None:
    """Register the mart's tables and views, initializing any missing table from ``data_dir``."""
    has_fans = mart.fans.exists()
    has_snapshots = mart.snapshots.exists()
    if has_fans and has_snapshots:
        mart.create_tables()
    else:
        with mart.publication() as txn:
            fans = (
                None
                if has_fans
                else txn.replace(mart.fans, read_input(mart.spark, data_dir, "fans"))
            )
            if not has_snapshots:
                txn.replace(
                    mart.snapshots,
                    mart.priced(
                        read_input(mart.spark, data_dir, "stored_snapshots"), fans
                    ),
                )
    mart.define_views()


def refresh_week(
    mart: Mart,
    fan_updates: DataFrame,
    signals: DataFrame,
    week: int | None = None,
    model: ScoringModel = DEFAULT_MODEL,
    rule: ChurnRule = DEFAULT_RULE,
) -> DataFrame:
    """Atomically publish fan updates and one scored week, and return dashboard metrics by week and plan.

    Upserts the latest record for each fan in ``fan_updates``. ``week`` defaults to the week after the mart's latest;
    passing an existing week rescores it. Earlier weeks are read only for the decline streak lookback and are never
    rewritten. A failure leaves the mart unchanged, so the call is safe to retry.
    """
    week = next_week(mart.snapshots) if week is None else week
    with scratch_scope(mart.spark), mart.publication() as txn:
        fans = txn.replace(mart.fans, merge_fans(mart.fans.read(), fan_updates))
        snapshot = score_week(mart.snapshots, signals, week, model, rule)
        txn.replace_partitions(mart.snapshots, mart.priced(snapshot, fans))
    return plan_dashboard(mart.view(SNAPSHOTS.name), mart.view(FANS.name)).drop(
        "true_positives"
    )
