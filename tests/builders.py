"""Small table builders for the tests: named columns, the rest NULL."""

from checkup_analytics.sources.tables import SCHEMAS


def columns(table):
    return [f.split()[0] for f in SCHEMAS[table].split(", ")]


def table(spark, name, rows, defaults=None):
    cols = columns(name)
    full = [tuple({**(defaults or {}), **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])
