"""Native Spark expressions: text, URL, calendar and estimate helpers."""
