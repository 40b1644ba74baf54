"""Defaults shared by several jobs. Each can be overridden by a job parameter."""

# Keyword and language filters for the feed.
PHRASES = ("tunewick example",)
LANGUAGES = ("en",)

# Micro-batch interval of the ingest job, and refresh interval of the dashboard.
BATCH_SECONDS = 30
REFRESH_SECONDS = 5

# Slide interval for sliding-window reports.
SLIDE_SECONDS = 300

# Window duration and top-N limit for the dashboard.
WINDOW_MINUTES = 60
CHART_LENGTH = 20
