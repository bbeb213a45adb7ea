from fanpulse import schemas
from fanpulse.operators import history, reports
from fanpulse.plans import reviews
from fanpulse.sources.inputs import read_input
from tests.support import assert_rows


def test_equal_scores_fall_in_middle_bin(frame):
    bins = reports.score_histogram(
        frame(schemas.SNAPSHOTS, [(1, 2, 40.0), (2, 2, 40.0), (3, 1, 99.0)])
    ).collect()
    assert len(bins) == 20
    assert_rows([row for row in bins if row.n_fans], [(11, 40.0, 40.05, 2)])


def test_season_total_row_is_present_for_empty_input(frame):
    tier_counts = reports.with_season_total(
        reports.count_by_tier(frame(schemas.SNAPSHOTS, []))
    )
    assert_rows(tier_counts, [(None, 0, 0, 0, 0, 0, 0)])


def test_short_report_preview_includes_all_rows_in_head_and_tail(frame):
    preview = history.preview_engagement_trend(
        frame(schemas.SNAPSHOTS, [(1, 5, 30.0), (1, 1, 10.0)])
    )
    rows = [(1, 1, 1, 10.0, None), (2, 1, 5, 30.0, 20.0)]
    assert_rows(
        preview, [(section, *row) for section in ("head", "tail") for row in rows]
    )


def test_fan_history_is_returned_regardless_of_risk_status(frame):
    snapshots = frame(
        schemas.SNAPSHOTS, [(1, 1, 10.0), (1, 3, 15.0), (2, 3, 5.0, "Dormant", True)]
    )
    fan_history = history.get_fan_history(
        snapshots, frame(schemas.FANS, [(1,), (2,)]), fan_id=1
    )
    assert_rows(
        fan_history, [(1, 1, 10.0, None, False, False), (1, 3, 15.0, 5.0, False, False)]
    )


def test_screening_accepts_or_quarantines_every_row_unchanged(
    spark, awkward_dir, tmp_path
):
    signals = read_input(spark, awkward_dir, "fan_signals")
    reviews.screen_signals(
        signals, read_input(spark, awkward_dir, "fans"), str(tmp_path)
    )
    accepted = spark.read.parquet(
        str(tmp_path / "signals/status=accepted/verdict=accepted")
    )
    quarantined = spark.read.parquet(str(tmp_path / "signals/status=quarantined"))
    assert quarantined.filter("verdict = 'accepted'").isEmpty()
    assert_rows(accepted.unionByName(quarantined.drop("verdict")), signals)


def test_sanity_report_writes_input_row_counts(spark, frame, tmp_path):
    fans = frame("fan_id long, is_planted_churn int", [(1, 1), (2, 0), (3, None)])
    signals = frame(
        schemas.SIGNALS, [(1, 1, 0.25), (None, 1, 0.5), (9, 1, 1.0), (2, None, 0.0)]
    )
    assert_rows(
        reviews.season_sanity_report(signals, fans, str(tmp_path)),
        [(1, 1, 2, 0.25, 0.75)],
    )
    assert_rows(
        spark.read.csv(str(tmp_path / "input_sizes"), header=True), [("3", "1", "4")]
    )
