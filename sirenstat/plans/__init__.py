"""End-to-end reports. Each public report is a function ``(spark, root)``
that reads the raw tables under ``root`` and returns a DataFrame."""
