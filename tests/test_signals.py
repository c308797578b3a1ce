import pytest

from barflow.plans import signals as S
from tests.conftest import assert_same, sf_dir

CASES = [
    ("scored_outcomes", "SCORED_OUTCOMES_SQL"),
    ("signal_accuracy", "SIGNAL_ACCURACY_SQL"),
    ("signal_confusion", "SIGNAL_CONFUSION_SQL"),
    ("signal_class_report", "SIGNAL_CLASS_REPORT_SQL"),
    ("up_binary_metrics", "UP_BINARY_METRICS_SQL"),
    ("signal_hit_rates", "SIGNAL_HIT_RATES_SQL"),
    ("class_hits", "CLASS_HITS_SQL"),
    ("confidence_report", "CONFIDENCE_REPORT_SQL"),
    ("class_coverage", "CLASS_COVERAGE_SQL"),
    ("recent_signal_report", "RECENT_SIGNAL_REPORT_SQL"),
    ("future_signal_calendar", "FUTURE_SIGNAL_CALENDAR_SQL"),
    ("calibration_curve", "CALIBRATION_CURVE_SQL"),
    ("log_loss", "LOG_LOSS_SQL"),
    ("roc_curve", "ROC_CURVE_SQL"),
    ("pr_curve", "PR_CURVE_SQL"),
    ("ranking_summary", "RANKING_SUMMARY_SQL"),
    ("threshold_sweep", "THRESHOLD_SWEEP_SQL"),
    ("best_threshold", "BEST_THRESHOLD_SQL"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_signal_report_matches_sql(spark, duck, name, sql):
    assert_same(getattr(S, name)(spark, sf_dir()), duck(getattr(S, sql)))
