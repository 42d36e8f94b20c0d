"""The named jobs of the library, for the command line and for schedulers.

Each batch job takes (spark, tables_dir) and returns a DataFrame; each streaming
job takes (spark, tables_dir, work_dir) and processes what has arrived.
"""

from __future__ import annotations

from lessonlens.plans import (
    catalog,
    course_demand,
    coview,
    engagement,
    error_traces,
    exam_fairness,
    exams,
    journeys,
    keywords,
    log_patterns,
    logs,
    presence,
    resits,
    subtitle_index,
    transcripts,
    viewing,
)
from lessonlens.sources import ingest
from lessonlens.streaming import keyword_stream, log_stream, view_stream

BATCH_JOBS = {
    "distinct_views": engagement.distinct_views_job,
    "chapters_per_course": engagement.chapters_per_course_job,
    "user_course_points": engagement.user_course_points_job,
    "course_scores": engagement.course_scores_job,
    "course_ranking": engagement.course_ranking_job,
    "course_ranking_report": engagement.course_ranking_report_job,
    "course_ranking_window": engagement.course_ranking_window_job,
    "monthly_course_ranking": engagement.monthly_course_ranking_job,
    "views_of_unknown_chapters": engagement.views_of_unknown_chapters_job,
    "course_completion_bands": engagement.course_completion_bands_job,
    "chapter_reach": engagement.chapter_reach_job,
    "catalog_quality_report": catalog.catalog_quality_report_job,
    "views_quality_report": catalog.views_quality_report_job,
    "join_views_chapters": engagement.join_views_chapters_job,
    "chapters_watched": engagement.chapters_watched_job,
    "join_chapter_totals": engagement.join_chapter_totals_job,
    "completion_ratio": engagement.completion_ratio_job,
    "completion_points": engagement.completion_points_job,
    "sort_descending": engagement.sorted_course_scores_job,
    "daily_views": viewing.daily_views_job,
    "user_engagement_summary": viewing.user_engagement_summary_job,
    "course_viewer_counts": viewing.course_viewer_counts_job,
    "viewing_sessions": viewing.viewing_sessions_job,
    "rewatch_counts": viewing.rewatch_counts_job,
    "course_coview_pairs": viewing.course_coview_pairs_job,
    "course_coview_components": coview.course_coview_components_job,
    "course_pagerank": coview.course_pagerank_job,
    "hot_key_report": viewing.hot_key_report_job,
    "course_completion_funnel": journeys.course_completion_funnel_job,
    "viewer_retention_cohorts": journeys.viewer_retention_cohorts_job,
    "course_completion_times": journeys.course_completion_times_job,
    "course_transitions": journeys.course_transitions_job,
    "chapter_watch_times": presence.chapter_watch_times_job,
    "peak_concurrent_viewers": presence.peak_concurrent_viewers_job,
    "course_bundles": course_demand.course_bundles_job,
    "course_view_forecast": course_demand.course_view_forecast_job,
    "sample_chapter_views": viewing.sample_chapter_views_job,
    "approx_daily_active_viewers": viewing.approx_daily_active_viewers_job,
    "approx_distinct_viewers_per_course": viewing.approx_distinct_viewers_per_course_job,
    "ingest_chapter_views": ingest.ingest_chapter_views_job,
    "clean_subtitle_tokens": keywords.clean_subtitle_tokens_job,
    "word_counts": keywords.word_counts_job,
    "boring_word_matches": keywords.boring_word_matches_job,
    "top_keywords": keywords.top_keywords_job,
    "top_keywords_per_course": keywords.top_keywords_per_course_job,
    "course_keyword_tfidf": keywords.course_keyword_tfidf_job,
    "derive_boring_words": keywords.derive_boring_words_job,
    "approx_top_keywords": keywords.approx_top_keywords_job,
    "subtitle_cue_timing": keywords.subtitle_cue_timing_job,
    "keyword_video_index": subtitle_index.keyword_video_index_job,
    "related_courses": subtitle_index.related_courses_job,
    "video_transcripts": transcripts.video_transcripts_job,
    "strip_non_letters": keywords.stripped_lines_job,
    "lowercase_text": keywords.lowercased_lines_job,
    "drop_blank_lines": keywords.non_blank_lines_job,
    "tokenize_words": keywords.split_tokens_job,
    "remove_stopwords": keywords.remove_boring_job,
    "match_stopwords": keywords.match_boring_job,
    "exam_years": exams.exam_years_job,
    "exam_rows_for_subject": exams.exam_rows_for_subject_job,
    "exam_scores_for_subject": exams.exam_scores_for_subject_job,
    "exam_years_by_subject": exams.exam_years_by_subject_job,
    "first_exam_row": exams.first_exam_row_job,
    "exam_row_count": exams.exam_row_count_job,
    "preview_exam_rows": exams.preview_exam_rows_job,
    "exam_subject_year_stats": exams.exam_subject_year_stats_job,
    "exam_grade_distribution": exams.exam_grade_distribution_job,
    "top_exam_scores": exams.top_exam_scores_job,
    "approx_exam_score_quantiles": exams.approx_exam_score_quantiles_job,
    "duplicate_exam_records": exams.duplicate_exam_records_job,
    "exam_center_pass_rates": exams.exam_center_pass_rates_job,
    "exam_resit_gains": resits.exam_resit_gains_job,
    "exam_grade_mismatches": exam_fairness.exam_grade_mismatches_job,
    "exam_subject_difficulty": exam_fairness.exam_subject_difficulty_job,
    "exam_quality_report": exams.exam_quality_report_job,
    "ingest_exam_results": ingest.ingest_exam_results_job,
    "filter_sql_predicate": exams.filter_sql_predicate_job,
    "filter_column_predicate": exams.filter_column_predicate_job,
    "filter_row_predicate": exams.filter_row_predicate_job,
    "distinct_values": exams.distinct_years_job,
    "log_level_summary": logs.log_level_summary_job,
    "parse_log_lines": logs.parse_log_lines_job,
    "log_malformed_lines": logs.log_malformed_lines_job,
    "log_dates_per_level": logs.log_dates_per_level_job,
    "log_date_counts": logs.log_date_counts_job,
    "log_levels_per_day": logs.log_levels_per_day_job,
    "log_error_traces": error_traces.log_error_traces_job,
    "log_message_patterns": log_patterns.log_message_patterns_job,
    "partition_skew_report": logs.partition_skew_report_job,
    "log_anomaly_scores": logs.log_anomaly_scores_job,
    "group_sizes": logs.group_sizes_job,
    "group_count": logs.group_count_job,
    "cached_reuse": logs.cached_summary_job,
}

STREAM_JOBS = {
    "dedupe_views_stream": view_stream.dedupe_views_stream_job,
    "hourly_views_stream": view_stream.hourly_views_stream_job,
    "course_ranking_stream": view_stream.course_ranking_stream_job,
    "keyword_counts_stream": keyword_stream.keyword_counts_stream_job,
    "log_level_summary_stream": log_stream.log_level_summary_stream_job,
    "log_errors_per_minute": log_stream.log_errors_per_minute_job,
}
