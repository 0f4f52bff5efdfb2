"""Health check-up analytics on Spark.

functions: column expressions and rule presets; sources: table readers,
scans and type conforming; operators: cleaning, panels, diagnosis rules,
findings, reports, quality checks, estimates, linking and models; plans:
runnable jobs over a table folder, loads and incremental merges; streaming:
Structured Streaming jobs. ``python -m checkup_analytics`` runs the jobs.
"""
