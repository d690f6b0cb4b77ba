"""Test column profiling, with the large-data thresholds lowered."""

from casemart.operators import skew
from casemart.quality import profile
from tests.support.plans import recording_stages
from tests.support.rows import make_request, requests


def test_profile_counts_are_exact_and_task_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 200, raising=False)
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    special_floats = [0.0, -0.0, 0.0, -0.0, float("nan"), float("nan")]
    rows = [
        make_request(
            case_id, coord_x=x, coord_y=special_floats[case_id % 2], title="None"
        )
        for case_id, x in enumerate([*special_floats, *map(float, range(1, 995))])
    ]
    profile_df = profile.profile_columns(requests(spark, *rows))
    with recording_stages(spark) as stages:
        profile_rows = profile_df.collect()

    counts = {row.column_name: row[2:] for row in profile_rows}
    assert counts["case_id"] == (1000, 0, 1000, 1, 0)
    assert counts["coord_x"] == (1000, 0, 996, 4, 0)
    assert counts["coord_y"] == (1000, 0, 1, 1000, 0)
    assert counts["title"] == (1000, 0, 1, 1000, 1000)
    assert counts["closed_datetime"] == (1000, 1000, 0, 0, 0)
    assert max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) <= 200
