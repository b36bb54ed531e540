"""Command-line runner: ``python -m provkit list`` or
``python -m provkit run JOB SOURCE_DIR [--output PATH] [--conf KEY=VALUE ...]``.

``run`` executes one job over ``SOURCE_DIR`` (a folder of ``<table>.parquet`` sources)
and either writes its result as Parquet to a new ``--output`` folder or prints the
first rows.
"""

from __future__ import annotations

import argparse
import sys

from provkit.plans import corpus, customers, log_loads, occupations, people, provenance, students
from provkit.streaming import log_records, word_counts

JOBS = {
    "occupation_table_load": occupations.occupation_table_load_job,
    "high_salary_export": occupations.high_salary_export_job,
    "occupation_subset_copy": occupations.occupation_subset_copy_job,
    "job_salary_join": occupations.job_salary_join_job,
    "create_job_salary_table": occupations.create_job_salary_table_job,
    "occupation_means_by_description": occupations.occupation_means_by_description_job,
    "occupation_quarantine": occupations.occupation_quarantine_job,
    "salary_by_first_name": occupations.salary_by_first_name_job,
    "people_unmatched_codes": occupations.people_unmatched_codes_job,
    "customer_subset_copy": customers.customer_subset_copy_job,
    "customer_json_encode": customers.customer_json_encode_job,
    "long_name_export": people.long_name_export_job,
    "people_partition_export": people.people_partition_export_job,
    "json_preview": people.json_preview_job,
    "people_json_schema": people.people_json_schema_job,
    "student_fees": students.student_fees_job,
    "arts_json_decode": students.arts_json_decode_job,
    "student_line_audit": students.student_line_audit_job,
    "word_count_export": corpus.word_count_export_job,
    "approx_word_frequencies": corpus.approx_word_frequencies_job,
    "approx_distinct_words": corpus.approx_distinct_words_job,
    "input_manifest": corpus.input_manifest_job,
    "word_count_stream": word_counts.word_count_stream_job,
    "log_scan": provenance.log_scan_job,
    "log_repair": provenance.log_repair_job,
    "log_dedup": provenance.log_dedup_job,
    "dataset_access": provenance.dataset_access_job,
    "column_usage": provenance.column_usage_job,
    "dataset_edges": provenance.dataset_edges_job,
    "column_edges": provenance.column_edges_job,
    "run_summary": provenance.run_summary_job,
    "log_sink": provenance.log_sink_job,
    "provenance_records": provenance.provenance_records_job,
    "late_arrivals": provenance.late_arrivals_job,
    "run_retries": provenance.run_retries_job,
    "dataset_last_writers": provenance.dataset_last_writers_job,
    "shared_dataset_readers": provenance.shared_dataset_readers_job,
    "dataset_daily_activity": provenance.dataset_daily_activity_job,
    "read_versions": provenance.read_versions_job,
    "dataset_reach": provenance.dataset_reach_job,
    "log_stream": log_records.log_stream_job,
    "log_increment": log_loads.log_increment_job,
    "overlapping_writers": provenance.overlapping_writers_job,
    "run_sessions": provenance.run_sessions_job,
    "duration_quantiles": provenance.duration_quantiles_job,
    "table_scan": occupations.table_scan_job,
    "load_overwrite": occupations.load_overwrite_job,
    "join_table_text": occupations.join_table_text_job,
    "row_count": occupations.joined_row_count_job,
    "token_total": corpus.token_total_job,
    "json_scan": people.json_scan_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="provkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("source_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], help="Spark setting KEY=VALUE")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:34s} {doc}")
        return 0

    from provkit.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"provkit-{args.job}", master=args.master, conf=conf)
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
