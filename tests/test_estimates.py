"""Check sketch-based estimates against exact counts."""

import pytest

from tests.support import collect_sorted_rows, run_sql
from wayfold.functions.sql import EDITS, TAGS, cast_edit_time, min_tag_value
from wayfold.reports import estimates
from wayfold.sources.versions import ParquetTable


@pytest.fixture(params=["city_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_users_and_changesets_within_tolerance(spark, data_dir):
    count_exprs = "count(*), count(DISTINCT uid), count(DISTINCT changeset)"
    period_expr = (
        f"if({cast_edit_time('timestamp')} IS NULL, 'unknown', left(timestamp, 4))"
    )
    sql = f"""
    SELECT {period_expr}, {count_exprs} FROM {EDITS} GROUP BY 1 UNION SELECT 'all', {count_exprs} FROM {EDITS}
    """
    result = collect_sorted_rows(estimates.approx_unique_users(spark, data_dir))
    for estimate, exact in zip(
        result, collect_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_merging_saved_sketches_does_not_double_count_users(spark, tmp_path, city_dir):
    baseline = (
        estimates.approx_unique_users(spark, city_dir, tmp_path)
        .filter("period = 'all'")
        .first()
    )
    summaries_df = ParquetTable(spark, tmp_path, estimates.PERIOD_SUMMARY).read()
    merged = (
        estimates.estimate_periods(summaries_df.union(summaries_df))
        .filter("period = 'all'")
        .first()
    )
    assert (merged.elements, merged.users) == (2 * baseline.elements, baseline.users)


@pytest.mark.parametrize("support", [0.002, 0.05])
def test_approx_frequent_tags_within_error_bounds(spark, data_dir, support):
    counts_table = run_sql(
        data_dir, f"SELECT type, key, value, count(*) FROM {TAGS} GROUP BY ALL"
    )
    exact_counts = {row[:3]: row[3] for row in collect_sorted_rows(counts_table)}
    result = collect_sorted_rows(
        estimates.approx_frequent_tags(spark, data_dir, support)
    )
    estimated_counts = {row[:3]: row[3] for row in result}
    threshold = support * sum(exact_counts.values())
    assert {tag for tag, count in exact_counts.items() if count >= threshold} <= set(
        estimated_counts
    )
    for tag, estimate in estimated_counts.items():
        assert exact_counts[tag] >= threshold / 2
        assert abs(estimate - exact_counts[tag]) <= threshold / 8


def test_approx_way_size_quantiles_within_rank_error(spark, data_dir):
    sql = f"""
    SELECT CASE WHEN road IS NOT NULL THEN 'road' WHEN building IS NOT NULL THEN 'building'
        ELSE 'other' END, list(size ORDER BY size)
    FROM (
        SELECT id, count(DISTINCT position) AS size
        FROM way LEFT JOIN way_nodes USING (id) GROUP BY id
    )
    LEFT JOIN {min_tag_value("way_tags", "highway", "road")} USING (id)
    LEFT JOIN {min_tag_value("way_tags", "building", "building")} USING (id) GROUP BY 1
    """
    sizes_by_category = dict(collect_sorted_rows(run_sql(data_dir, sql)))
    result = collect_sorted_rows(estimates.approx_way_size_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (category, p) for category in sizes_by_category for p in (50, 90, 99)
    ]
    for category, percentile, way_count, estimate in result:
        assert way_count == len(sizes_by_category[category])
        ranks = [
            rank
            for rank, size in enumerate(sizes_by_category[category], 1)
            if size == estimate
        ]
        assert (
            min(abs(rank - percentile * way_count / 100) for rank in ranks)
            <= way_count / 10_000 + 1
        )
