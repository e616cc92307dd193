"""The catalog pipeline composed from the operators: staging, tagging, dimensions, the activity
fact, model history, raw-feed audits, analyses, the daily extract, task suggestions and forecasts."""
