"""Calendar fields are UTC whatever the session time zone says."""

from __future__ import annotations

from pyspark.sql import functions as F

from lessonlens.plans import engagement, logs, viewing
from lessonlens.streaming import log_stream

JOBS = [
    viewing.daily_views_job,
    viewing.viewing_sessions_job,
    logs.log_levels_per_day_job,
    engagement.monthly_course_ranking_job,
    engagement.course_ranking_window_job,
    log_stream.log_errors_per_minute_job,
]


def snapshot(df):
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            df = df.withColumn(f.name, F.unix_micros(f.name))
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = [snapshot(job(spark, sf001)) for job in JOBS]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        elsewhere = [snapshot(job(spark, sf001)) for job in JOBS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere
