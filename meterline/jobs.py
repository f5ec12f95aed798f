"""The named jobs by name, for running from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import catalog, integrate, metrics, pipeline, quality, rejected, trips
from meterline.streaming import jobs as streams
from meterline.streaming import raw_ingest, schema_history

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "airport_time_by_month": metrics.airport_time_by_month,
    "airport_time_wide": metrics.airport_time_wide,
    "airport_travel_time": metrics.airport_travel_time,
    "approx_airport_travel_time": metrics.approx_airport_travel_time,
    "approx_distinct_bases": trips.approx_distinct_bases,
    "approx_median_speed": metrics.approx_median_speed,
    "approx_trip_minute_quantiles": metrics.approx_trip_minute_quantiles,
    "assign_trip_zones": integrate.assign_trip_zones,
    "base_monthly_volume": trips.base_monthly_volume,
    "borough_flow_matrix": trips.borough_flow_matrix,
    "build_file_catalog": catalog.build_file_catalog,
    "cab_validation_errors": quality.cab_validation_errors,
    "catalog_describe": catalog.catalog_describe,
    "catalog_for_feed": catalog.catalog_for_feed,
    "catalog_head": catalog.catalog_head,
    "catalog_totals": catalog.catalog_totals,
    "clean_cab_trips": quality.clean_cab_trips,
    "clean_hire_trips": quality.clean_hire_trips,
    "conform_with_user_mapping": pipeline.conform_with_user_mapping,
    "duplicate_trip_report": quality.duplicate_trip_report,
    "errors_by_column": quality.errors_by_column,
    "errors_by_file": quality.errors_by_file,
    "feed_month_quality": quality.feed_month_quality,
    "feed_schema_history": catalog.feed_schema_history,
    "file_row_ordinals": catalog.file_row_ordinals,
    "header_format_report": catalog.header_format_report,
    "header_layout_inventory": catalog.header_layout_inventory,
    "hire_overtakes_cabs": trips.hire_overtakes_cabs,
    "hire_validation_errors": quality.hire_validation_errors,
    "hourly_trip_profile": trips.hourly_trip_profile,
    "integrate_fhv_files": integrate.integrate_fhv_files,
    "integrate_fhvhv_files": integrate.integrate_fhvhv_files,
    "integrate_green_files": integrate.integrate_green_files,
    "integrate_yellow_files": integrate.integrate_yellow_files,
    "integrated_code_values": integrate.integrated_code_values,
    "invalid_values": quality.invalid_values,
    "late_trip_report": quality.late_trip_report,
    "legacy_coordinate_outliers": integrate.legacy_coordinate_outliers,
    "legacy_zone_coverage": integrate.legacy_zone_coverage,
    "metered_below_straight_line": integrate.metered_below_straight_line,
    "missing_zone_share": quality.missing_zone_share,
    "monthly_avg_receipt": metrics.monthly_avg_receipt,
    "monthly_avg_tip": metrics.monthly_avg_tip,
    "monthly_cost_per_minute": metrics.monthly_cost_per_minute,
    "monthly_intra_borough_trips": metrics.monthly_intra_borough_trips,
    "monthly_median_speed": metrics.monthly_median_speed,
    "monthly_metrics_report": metrics.monthly_metrics_report,
    "monthly_series_json": metrics.monthly_series_json,
    "monthly_total_receipts": metrics.monthly_total_receipts,
    "monthly_trip_count": metrics.monthly_trip_count,
    "named_zone_ids": trips.named_zone_ids,
    "parse_raw_lines": catalog.parse_raw_lines,
    "payment_type_mix": trips.payment_type_mix,
    "peak_trips_in_progress": trips.peak_trips_in_progress,
    "ragged_line_report": catalog.ragged_line_report,
    "raw_to_clean_trips": pipeline.raw_to_clean_trips,
    "redo_month_partition": integrate.redo_month_partition,
    "rejected_row_counts": quality.rejected_row_counts,
    "reproject_zone_shapes": integrate.reproject_zone_shapes,
    "return_rejected_lines": rejected.return_rejected_lines,
    "same_borough_trips": trips.same_borough_trips,
    "schema_change_months": catalog.schema_change_months,
    "speed_by_borough_wide": metrics.speed_by_borough_wide,
    "stream_clean_trips": streams.stream_clean_trips,
    "stream_file_catalog": streams.stream_file_catalog,
    "stream_monthly_trip_count": streams.stream_monthly_trip_count,
    "stream_raw_ingest": raw_ingest.stream_raw_ingest,
    "stream_schema_history": schema_history.stream_schema_history,
    "stream_validation_errors": streams.stream_validation_errors,
    "trailing_year_median_speed": metrics.trailing_year_median_speed,
    "trip_measures": trips.trip_measures,
    "unmapped_header_columns": catalog.unmapped_header_columns,
    "validate_integrated_lines": pipeline.validate_integrated_lines,
    "zone_monthly_pickups": trips.zone_monthly_pickups,
    "zone_pair_travel_time": metrics.zone_pair_travel_time,
}


def registry() -> dict[str, Job]:
    return dict(JOBS)
