"""Result-code model quality and the grade progression report against a brute-force walk."""

from pyspark.sql import functions as F

from builders import table
from checkup_analytics.functions.rules import BLOOD_PRESSURE_RANK
from checkup_analytics.operators import models, reports
from checkup_analytics.sources.tables import Tables


def test_code_model_accuracy(spark, sf001):
    lab = Tables(spark, sf001).lab_results
    model = models.train_code_model(lab)
    assert model.held_out_accuracy >= 0.95 and model.train_accuracy >= 0.95
    predicted = models.predict_codes(model, lab)
    assert predicted.count() == lab.filter(F.col("results").isNotNull()).count()
    assert {r[0] for r in predicted.select("predicted_code").distinct().collect()} <= set(models.CODES)
    # accuracy over every coded numeric row, computed independently of the model's own report
    joined = (
        models.labelled(models.reading_features(lab.filter(F.col("results").isNotNull())))
        .filter("is_number = 1")
        .select("id", "results_discrete")
        .dropDuplicates(["id"])
        .join(predicted.dropDuplicates(["id"]), "id")
    )
    acc = joined.agg(F.avg((F.col("predicted_code") == F.col("results_discrete")).cast("double"))).first()[0]
    assert acc >= 0.95


def test_progression_brute_force(spark):
    # made-up bookings and grades
    bookings = table(spark, "bookings", [
        {"vid": "v1", "cid": "a", "yysj": "2017-01-01 08:00:00", "status": "s", "yydjsj": "t"},
        {"vid": "v2", "cid": "a", "yysj": "2018-01-01 08:00:00", "status": "s", "yydjsj": "t"},
        {"vid": "v3", "cid": "a", "yysj": "2018-06-01 08:00:00", "status": "s", "yydjsj": "t"},
        {"vid": "v4", "cid": "a", "yysj": "2019-06-01 08:00:00", "status": "s", "yydjsj": "t"},
        {"vid": "w1", "cid": "b", "yysj": None, "status": "s", "yydjsj": "t"},
        {"vid": "n1", "cid": None, "yysj": "2017-01-01 08:00:00", "status": "s", "yydjsj": "t"},
        {"vid": "n2", "cid": None, "yysj": "2018-01-01 08:00:00", "status": "s", "yydjsj": "t"},
    ])
    bp = spark.createDataFrame([
        ("v1", "2017-01-01", "血压正常"), ("v2", "2018-01-01", "2级高血压（中度）"), ("v2", "2018-01-01", "血压正常"),
        ("v3", "2018-06-01", "1级高血压（轻度）"), ("v4", "2019-06-01", "单纯收缩期高血压"), ("w1", "2016-01-01", "低血压"),
        ("x9", "2016-01-01", "低血压"), ("n1", "2017-01-01", "低血压"), ("n2", "2018-01-01", "血压正常"),
    ], "vid string, period string, diagnose_name string")
    out = {r["vid"]: (r["grade"], r["previous_vid"], r["change"]) for r in reports.blood_pressure_progression(bookings, bp).collect()}
    assert out == {
        "v1": ("血压正常", None, "first"),
        "v2": ("2级高血压（中度）", "v1", "up"),
        "v3": ("1级高血压（轻度）", "v2", "down"),
        "v4": ("单纯收缩期高血压", "v3", "same"),
        "w1": ("低血压", None, "first"),
        "n1": ("低血压", None, "first"),
        "n2": ("血压正常", "n1", "up"),
    }
    assert BLOOD_PRESSURE_RANK["1级高血压（轻度）"] == BLOOD_PRESSURE_RANK["单纯收缩期高血压"]


def test_risk_model(spark, sf001):
    from checkup_analytics.operators import diagnosis, reports
    from checkup_analytics.plans import jobs

    t = Tables(spark, sf001)
    items = models.numeric_items(t.lab_results)
    assert len(items) == len({i.strip() for i in items}) >= 8
    # an item that never occurs gives an all-NULL feature, which training leaves out
    features = models.visit_risk_features(reports.visit_ages(t.bookings), t.bookings, t.exam_results, t.lab_results,
                                          items + ["no such item"])
    labels = models.hypertension_labels(diagnosis.diagnose_blood_pressure(t.exam_results, jobs.rule_tables(t)))
    model = models.train_risk_model(features, labels)
    assert model.held_out_auc > 0.6
    assert f"lab_{len(items)}" not in model.features
    scored = models.score_risk(model, features, labels)
    assert scored.count() == features.count() == t.bookings.filter("yysj is not null").select("vid").distinct().count()
    assert scored.filter("probability < 0 or probability > 1").count() == 0


def test_profile_clusters_cover_the_cohort(spark, sf001):
    from checkup_analytics.operators import findings

    t = Tables(spark, sf001)
    classes = sorted(r[0] for r in t.diagnose_classify.select("first_level_classify").distinct().collect())
    classified = findings.classify_findings(t.findings, t.diagnose_classify)
    indicators = models.class_indicators(classified, t.cohort, classes)
    assigned, profiles = models.profile_clusters(indicators, classes, k=4)
    rows = profiles.collect()
    assert len(rows) == len({r["cluster"] for r in rows}) * len(classes)
    assert sum({r["cluster"]: r["n_visits"] for r in rows}.values()) == indicators.count() == assigned.count()
    # a summary that is NULL has no tokens, so its visit has no classified rows
    members = (t.findings.filter("diagnose_result_comm is not null").join(t.cohort.distinct(), "vid", "left_semi")
               .select("vid").distinct().count())
    assert indicators.count() == members


def test_profile_clusters_of_visits_found_by_a_sorted_join(spark):
    classes = ["heart", "lung"]
    found = spark.range(4000).selectExpr("cast(id % 2000 as string) AS vid", "if(id % 3 = 0, 'heart', 'lung') AS first_level_classify")
    cohort = spark.range(1500).selectExpr("cast(id as string) AS vid")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, profiles = models.profile_clusters(models.class_indicators(found, cohort, classes), classes, k=2)
        assert sum({r["cluster"]: r["n_visits"] for r in profiles.collect()}.values()) == 1500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_progression_carries_the_last_visit_into_the_next_year(spark):
    from checkup_analytics.operators import reports

    # made-up visits of one customer, one of them without a booking time
    times = ["2016-01-05", "2016-09-01", "2018-02-02", "2018-03-03", None]
    bookings = spark.createDataFrame([("c", f"v{i}", t) for i, t in enumerate(times)], "cid string, vid string, yysj string")
    labels = sorted(reports.BLOOD_PRESSURE_RANK, key=reports.BLOOD_PRESSURE_RANK.get)
    grades = [labels[0], labels[1], labels[0], labels[0], labels[2]]
    rows = spark.createDataFrame([(f"v{i}", "p", g) for i, g in enumerate(grades)], "vid string, period string, diagnose_name string")
    out = {r["vid"]: (r["previous_vid"], r["change"]) for r in reports.blood_pressure_progression(bookings, rows).collect()}
    assert out == {"v0": (None, "first"), "v1": ("v0", "up"), "v2": ("v1", "down"), "v3": ("v2", "same"), "v4": ("v3", "up")}
