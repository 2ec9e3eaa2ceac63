"""Results that depend on row order or file offsets are unchanged after executor loss."""

import pytest

from pedalpost.queries import files, fleet, geography, reports
from tests.lost_tasks import assert_stable_after_task_loss

QUERIES = [
    files.numbered_lines,
    files.read_languages,
    fleet.bike_routes,
    geography.station_distances,
    reports.language_report_preview,
]


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_stable_after_shuffle_output_loss(cluster, messy_dir, query):
    assert_stable_after_task_loss(query(cluster, messy_dir))
