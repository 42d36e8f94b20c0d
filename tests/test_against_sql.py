"""Each exact query against its reference SQL, run by DuckDB over the same tables.

Run on the regular tables and on the odd copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from lessonlens.plans import catalog as C
from lessonlens.plans import engagement as E
from lessonlens.plans import error_traces as T
from lessonlens.plans import exam_fairness as F
from lessonlens.plans import exams as X
from lessonlens.plans import journeys as J
from lessonlens.plans import keywords as K
from lessonlens.plans import log_patterns as M
from lessonlens.plans import logs as G
from lessonlens.plans import presence as P
from lessonlens.plans import resits as R
from lessonlens.plans import subtitle_index as S
from lessonlens.plans import transcripts as D
from lessonlens.plans import viewing as V
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    # (job, reference SQL, ordered)
    (E.distinct_views_job, E.DISTINCT_VIEWS_SQL, False),
    (E.chapters_per_course_job, E.CHAPTERS_PER_COURSE_SQL, False),
    (E.user_course_points_job, E.USER_COURSE_POINTS_SQL, False),
    (E.course_scores_job, E.COURSE_SCORES_SQL, False),
    (E.course_ranking_job, E.COURSE_RANKING_SQL, True),
    (E.course_ranking_report_job, E.COURSE_RANKING_REPORT_SQL, True),
    (E.course_ranking_window_job, E.COURSE_RANKING_WINDOW_SQL, True),
    (E.monthly_course_ranking_job, E.MONTHLY_COURSE_RANKING_SQL, True),
    (E.views_of_unknown_chapters_job, E.VIEWS_OF_UNKNOWN_CHAPTERS_SQL, False),
    (E.course_completion_bands_job, E.COURSE_COMPLETION_BANDS_SQL, False),
    (E.chapter_reach_job, E.CHAPTER_REACH_SQL, False),
    (K.clean_subtitle_tokens_job, K.CLEAN_SUBTITLE_TOKENS_SQL, False),
    (K.word_counts_job, K.WORD_COUNTS_SQL, False),
    (K.boring_word_matches_job, K.BORING_WORD_MATCHES_SQL, False),
    (K.top_keywords_job, K.TOP_KEYWORDS_SQL, True),
    (K.top_keywords_per_course_job, K.TOP_KEYWORDS_PER_COURSE_SQL, False),
    (K.course_keyword_tfidf_job, K.COURSE_KEYWORD_TFIDF_SQL, False),
    (K.derive_boring_words_job, K.DERIVE_BORING_WORDS_SQL, False),
    (X.exam_years_job, X.EXAM_YEARS_SQL, False),
    (X.exam_rows_for_subject_job, X.EXAM_ROWS_FOR_SUBJECT_SQL, False),
    (X.exam_scores_for_subject_job, X.EXAM_SCORES_FOR_SUBJECT_SQL, False),
    (X.exam_years_by_subject_job, X.EXAM_YEARS_BY_SUBJECT_SQL, False),
    (X.exam_row_count_job, X.EXAM_ROW_COUNT_SQL, False),
    (X.preview_exam_rows_job, X.PREVIEW_EXAM_ROWS_SQL, False),
    (X.exam_subject_year_stats_job, X.EXAM_SUBJECT_YEAR_STATS_SQL, False),
    (X.exam_grade_distribution_job, X.EXAM_GRADE_DISTRIBUTION_SQL, False),
    (X.top_exam_scores_job, X.TOP_EXAM_SCORES_SQL, False),
    (X.duplicate_exam_records_job, X.DUPLICATE_EXAM_RECORDS_SQL, False),
    (X.exam_center_pass_rates_job, X.EXAM_CENTER_PASS_RATES_SQL, False),
    (X.exam_quality_report_job, X.EXAM_QUALITY_REPORT_SQL, False),
    (C.views_quality_report_job, C.VIEWS_QUALITY_REPORT_SQL, False),
    (K.subtitle_cue_timing_job, K.SUBTITLE_CUE_TIMING_SQL, False),
    (G.parse_log_lines_job, G.PARSE_LOG_LINES_SQL, False),
    (G.log_malformed_lines_job, G.LOG_MALFORMED_LINES_SQL, False),
    (G.log_level_summary_job, G.LOG_LEVEL_SUMMARY_SQL, False),
    (G.log_dates_per_level_job, G.LOG_DATES_PER_LEVEL_SQL, False),
    (G.log_levels_per_day_job, G.LOG_LEVELS_PER_DAY_SQL, False),
    (G.log_date_counts_job, G.LOG_DATE_COUNTS_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, tables, job, sql, ordered):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)

MORE_CASES = [
    (P.chapter_watch_times_job, P.CHAPTER_WATCH_TIMES_SQL, False),
    (P.peak_concurrent_viewers_job, P.PEAK_CONCURRENT_VIEWERS_SQL, False),
    (F.exam_grade_mismatches_job, F.EXAM_GRADE_MISMATCHES_SQL, False),
    (M.log_message_patterns_job, M.LOG_MESSAGE_PATTERNS_SQL, False),
    (D.video_transcripts_job, D.VIDEO_TRANSCRIPTS_SQL, False),
    (V.daily_views_job, V.DAILY_VIEWS_SQL, False),
    (V.course_viewer_counts_job, V.COURSE_VIEWER_COUNTS_SQL, False),
    (V.user_engagement_summary_job, V.USER_ENGAGEMENT_SUMMARY_SQL, False),
    (V.rewatch_counts_job, V.REWATCH_COUNTS_SQL, False),
    (V.viewing_sessions_job, V.VIEWING_SESSIONS_SQL, False),
    (V.course_coview_pairs_job, V.COURSE_COVIEW_PAIRS_SQL, False),
    (V.hot_key_report_job, V.HOT_KEY_REPORT_SQL, False),
    (C.catalog_quality_report_job, C.CATALOG_QUALITY_REPORT_SQL, False),
    (E.join_views_chapters_job, E.JOIN_VIEWS_CHAPTERS_SQL, False),
    (E.chapters_watched_job, E.CHAPTERS_WATCHED_SQL, False),
    (E.join_chapter_totals_job, E.JOIN_CHAPTER_TOTALS_SQL, False),
    (E.completion_ratio_job, E.COMPLETION_RATIO_SQL, False),
    (E.completion_points_job, E.COMPLETION_POINTS_SQL, False),
    (E.sorted_course_scores_job, E.SORTED_COURSE_SCORES_SQL, True),
    (K.stripped_lines_job, K.STRIPPED_LINES_SQL, False),
    (K.lowercased_lines_job, K.LOWERCASED_LINES_SQL, False),
    (K.non_blank_lines_job, K.NON_BLANK_LINES_SQL, False),
    (K.split_tokens_job, K.SPLIT_TOKENS_SQL, False),
    (K.remove_boring_job, K.REMOVE_BORING_SQL, False),
    (K.match_boring_job, K.MATCH_BORING_SQL, False),
    (X.filter_sql_predicate_job, X.EXAM_ROWS_FOR_SUBJECT_SQL, False),
    (X.filter_column_predicate_job, X.EXAM_ROWS_FOR_SUBJECT_SQL, False),
    (X.filter_row_predicate_job, X.EXAM_ROWS_FOR_SUBJECT_SQL, False),
    (X.distinct_years_job, X.DISTINCT_YEARS_SQL, False),
    (G.group_sizes_job, G.GROUP_SIZES_SQL, False),
    (G.group_count_job, G.GROUP_COUNT_SQL, False),
    (G.cached_summary_job, G.LOG_LEVEL_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_activity_query_matches_sql(spark, request, tables, job, sql, ordered):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)


JOURNEY_AND_INDEX_CASES = [
    (J.course_completion_funnel_job, J.COURSE_COMPLETION_FUNNEL_SQL),
    (J.viewer_retention_cohorts_job, J.VIEWER_RETENTION_COHORTS_SQL),
    (J.course_completion_times_job, J.COURSE_COMPLETION_TIMES_SQL),
    (J.course_transitions_job, J.COURSE_TRANSITIONS_SQL),
    (S.keyword_video_index_job, S.KEYWORD_VIDEO_INDEX_SQL),
    (S.related_courses_job, S.RELATED_COURSES_SQL),
    (T.log_error_traces_job, T.LOG_ERROR_TRACES_SQL),
    (R.exam_resit_gains_job, R.EXAM_RESIT_GAINS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", JOURNEY_AND_INDEX_CASES, ids=[c[0].__name__ for c in JOURNEY_AND_INDEX_CASES])
def test_journey_or_index_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
