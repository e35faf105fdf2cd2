"""Run one job over a folder of tables and store its result as Parquet.

    python -m waterline hourly_metrics /warehouse/wq /warehouse/wq/out/hourly
    python -m waterline --list
"""

from __future__ import annotations

import argparse
import sys

from waterline.plans import archive_jobs, ingest_jobs, profile_jobs, publish_jobs, trend_jobs
from waterline.session import build_session
from waterline.streaming import jobs as stream_jobs

JOBS = {
    "archive_scan": archive_jobs.archive_scan,
    "normalize_missing": archive_jobs.normalize_missing_job,
    "clean_samples": archive_jobs.clean_samples,
    "clean_hourly_metrics": archive_jobs.clean_hourly_metrics,
    "time_range_filter": archive_jobs.time_range_filter,
    "lookback_filter": archive_jobs.lookback_filter,
    "hourly_metrics": archive_jobs.hourly_metrics,
    "hourly_metrics_fan_out": archive_jobs.hourly_metrics_fan_out,
    "sampling_time_metrics": archive_jobs.sampling_time_metrics,
    "enrich_sites": archive_jobs.enrich_sites,
    "enrich_methods": archive_jobs.enrich_methods,
    "enrich_geo": archive_jobs.enrich_geo,
    "serving_projection": archive_jobs.serving_projection,
    "orphan_samples": archive_jobs.orphan_samples,
    "stage_counts": archive_jobs.stage_counts_job,
    "range_reprocessing": archive_jobs.range_reprocessing,
    "daily_reprocessing": archive_jobs.daily_reprocessing_job,
    "version_changes": archive_jobs.version_changes,
    "archive_compaction": archive_jobs.archive_compaction,
    "site_trends": trend_jobs.site_trends,
    "methods_in_force": trend_jobs.methods_in_force,
    "serving_view": stream_jobs.serving_view,
    "unreadable_workbooks": ingest_jobs.unreadable_workbooks,
    "archive_combine": archive_jobs.archive_combine,
    "combined_hourly_metrics": archive_jobs.combined_hourly_metrics,
    "stream_decode": archive_jobs.stream_decode,
    "unparseable_messages": archive_jobs.unparseable_messages,
    "parse_sample_dates": archive_jobs.parse_sample_dates,
    "table_shapes": profile_jobs.table_shapes,
    "missing_values": profile_jobs.missing_values,
    "cardinalities": profile_jobs.cardinalities,
    "waterbody_types": profile_jobs.waterbody_types,
    "samples_per_year": profile_jobs.samples_per_year,
    "annual_ph": profile_jobs.annual_ph,
    "elevation_histogram": profile_jobs.elevation_histogram,
    "elevation_ph_pairs": profile_jobs.elevation_ph_pairs,
    "chemistry_histograms": profile_jobs.chemistry_histograms,
    "correlation_matrix": profile_jobs.correlation_matrix,
    "box_statistics": profile_jobs.box_statistics,
    "box_outliers": profile_jobs.box_outliers,
    "approx_box_statistics": profile_jobs.approx_box_statistics,
    "profiling_report": profile_jobs.profiling_report,
    "table_publication": publish_jobs.table_publication,
    "load_verification": publish_jobs.load_verification,
    "stream_monitoring": stream_jobs.stream_monitoring,
    "workbook_ingest": ingest_jobs.workbook_ingest,
    "dimension_load": ingest_jobs.dimension_load,
    "workbook_backfill": ingest_jobs.workbook_backfill,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="waterline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:26s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.tables and args.output):
        parser.error("job, tables and output are required")
    spark = build_session(f"waterline-{args.job}")
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
