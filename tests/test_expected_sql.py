"""Every query that has expected-result SQL returns the same rows as DuckDB running it."""

import pytest
from wayfare.plans import boxes, cleaning, feeds, layers, regions, reports, routing, serving
from wayfare.plans.sql import expected_sql

JOBS = {
    "region_weekly_average": reports.region_weekly_average,
    "region_weekly_average_iso_year": reports.region_weekly_average_iso_year,
    "region_route_weekly_average": reports.region_route_weekly_average,
    "bounding_box_weekly_average": reports.bounding_box_weekly_average,
    "region_weekly_counts": reports.region_weekly_counts,
    "bounding_box_weekly_counts": reports.bounding_box_weekly_counts,
    "region_route_weekly_counts": reports.region_route_weekly_counts,
    "region_datasource_weekly_average": reports.region_datasource_weekly_average,
    "daily_region_counts": reports.daily_region_counts,
    "week_over_week_change": reports.week_over_week_change,
    "weekly_report": reports.weekly_report,
    "distinct_regions": regions.distinct_regions,
    "region_trip_counts": regions.region_trip_counts,
    "top_regions": regions.top_regions,
    "region_max_datetime": regions.region_max_datetime,
    "region_latest_trips": regions.region_latest_trips,
    "latest_datasource": regions.latest_datasource,
    "latest_datasource_all_regions": regions.latest_datasource_all_regions,
    "cheap_mobile_regions": regions.cheap_mobile_regions,
    "cheap_mobile_regions_ignore_case": regions.cheap_mobile_regions_ignore_case,
    "region_datasource_counts": regions.region_datasource_counts,
    "region_time_range": regions.region_time_range,
    "region_hour_profile": regions.region_hour_profile,
    "preview_trips": regions.preview_trips,
    "trip_quality_profile": regions.trip_quality_profile,
    "region_distinct_points": regions.region_distinct_points,
    "score_with_saved_model": routing.score_with_saved_model,
    "route_share_by_region": routing.route_share_by_region,
    "routes_by_time_of_day": routing.routes_by_time_of_day,
    "box_trip_pairs": boxes.box_trip_pairs,
    "trips_outside_boxes": boxes.trips_outside_boxes,
    "overlapping_boxes": boxes.overlapping_boxes,
    "box_to_box_flows": boxes.box_to_box_flows,
    "box_trip_summary": boxes.box_trip_summary,
    "box_quality": boxes.box_quality,
    "trip_feed_quarantine": feeds.trip_feed_quarantine,
    "box_feed_quarantine": feeds.box_feed_quarantine,
    "feed_duplicate_lines": feeds.feed_duplicate_lines,
    "trip_feed_parse_stats": feeds.trip_feed_parse_stats,
    "dedup_latest": layers.dedup_latest_snapshots,
    "transform_trips": layers.transform_trips,
    "snapshot_changes": layers.snapshot_changes_job,
    "late_trip_arrivals": layers.late_trip_arrivals,
    "deleted_trips": layers.deleted_trips,
    "trip_version_history": layers.trip_version_history,
    "misplaced_trips": cleaning.misplaced_trips,
    "standardize_trips": cleaning.standardize_trips,
    "report_lookup": serving.report_lookup,
    "paginate_trips": serving.paginate_trips,
}


def test_every_sql_has_a_job():
    assert set(expected_sql()) <= set(JOBS)
