"""A visit with a large share of the rows, or with very many periods."""

from checkup_analytics.operators import cleaning, diagnosis
from checkup_analytics.sources.tables import SCHEMAS
from plan_text import plan_text


def test_readings_of_a_hot_visit_are_split(spark):
    # made-up readings, most of them of one visit
    raw = spark.range(200_000).selectExpr(
        "if(id % 4 > 0, 'HOT', 'V' || id % 500) vid", "'c' cid", "'i' || id item_id", "'name' field_comment", "'1' field_results", "'' zcz_xx",
        "'' zcz_sx", "'u' dw", "'0' init_results", "'0' in_factory", "'' || id op_datetime",
    ).repartition(8)
    bookings = spark.range(500).selectExpr("'V' || id vid", "'2018-01-01 08:00:00' yysj").union(spark.sql("SELECT 'HOT', '2018-01-02 08:00:00'"))
    codes = spark.createDataFrame([("result", "0", "normal", 0, 0)], SCHEMAS["code_dict"])
    low = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        out = cleaning.clean_lab_results(raw, bookings, cleaning.CleaningDictionaries.from_code_dict(codes))
        assert len(out.collect()) == 200_000
        assert "skew=true" in plan_text(out)
    finally:
        for key in low:
            spark.conf.unset(key)


def test_pairs_of_a_visit_with_a_thousand_periods(spark):
    # made-up maxima
    maxima = spark.range(1000).selectExpr("'QC' vid", "'p' || id period", "'120' systolic", "if(id < 50, '80', NULL) diastolic")
    pairs = diagnosis.pair_readings(maxima, "systolic", "diastolic")
    assert pairs.count() == 50_000 and pairs.select("period").distinct().count() == 1000
    assert diagnosis.pair_readings(maxima, "systolic", "diastolic", same_period=True).count() == 50
    assert "collect_list" not in plan_text(pairs)
