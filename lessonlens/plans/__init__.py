"""The analytics queries: engagement, keywords, exams, logs, viewing activity, catalog checks and graphs."""
