"""Reports over diagnoses, panels and findings for customers and employers.

Visits are linked to customers and employers through the bookings, over
distinct (vid, value) pairs: a visit booked under two values counts under
each, unbooked visits are left out and a NULL value is a group of its own.
Facts are pre-aggregated per visit before they meet the bookings, so every
join carries at most one row per (visit, key) and a hot visit never reaches
a join or a final aggregate unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkup_analytics.functions.arrays import explode_combinations
from checkup_analytics.functions.dates import month_of
from checkup_analytics.functions.rules import BLOOD_PRESSURE_RANK, CODE_HIGH, CODE_LOW
from checkup_analytics.functions.text import decimal_value, finding_terms, strip_controls
from checkup_analytics.operators.cleaning import clean_registrations


def visit_links(bookings: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct (vid, value) pairs of one bookings column, renamed to alias."""
    return bookings.select("vid", F.col(column).alias(alias)).distinct()


def _null_safe_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on one key where NULL matches NULL."""
    r = right.withColumnRenamed(key, "_key")
    return left.join(r, left[key].eqNullSafe(r["_key"])).drop("_key")


def customer_visit_history(bookings: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per customer: visits, first and last booking time, diagnosis rows of its visits."""
    summary = bookings.groupBy("cid").agg(
        F.countDistinct("vid").alias("n_visits"),
        F.min("yysj").alias("first_booking"),
        F.max("yysj").alias("last_booking"),
    )
    per_visit = diagnoses.groupBy("vid").agg(F.count(F.lit(1)).alias("n"))
    per_customer = (
        visit_links(bookings, "cid", "cid")
        .join(per_visit, "vid")
        .groupBy("cid")
        .agg(F.sum("n").alias("n_diagnoses"))
    )
    return summary.join(per_customer, "cid", "left").select(
        "cid", "n_visits", "first_booking", "last_booking",
        F.coalesce(F.col("n_diagnoses"), F.lit(0)).cast("bigint").alias("n_diagnoses"),
    )


def diagnosis_prevalence_by_period(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows and distinct visits per month and label."""
    per_visit = diagnoses.groupBy(month_of("period").alias("month"), "diagnose_name", "vid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_visit.groupBy("month", "diagnose_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_visits")
    )


def diagnosis_prevalence_by_company(bookings: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Share of each employer's booked visits that carry each diagnosis."""
    companies = visit_links(bookings, "dwdm", "company_code")
    company_visits = companies.groupBy("company_code").agg(F.count(F.lit(1)).alias("company_visits"))
    labelled = diagnoses.select("vid", "diagnose_name").distinct().join(companies, "vid")
    counts = labelled.groupBy("company_code", "diagnose_name").agg(F.count(F.lit(1)).alias("n_visits"))
    return _null_safe_join(counts, company_visits, "company_code").select(
        "company_code", "diagnose_name", "n_visits", "company_visits",
        (F.col("n_visits") / F.col("company_visits")).alias("rate"),
    )


def visit_age_profile(bookings: DataFrame) -> DataFrame:
    """Each booked visit's earliest booking time and its age then.

    Ties take the least known age. A visit without a booking time has neither;
    a later booking never fills in a missing age.
    """
    first = clean_registrations(bookings).groupBy("vid").agg(
        F.min(F.struct(F.col("book_time").isNull().alias("no_time"), "book_time", F.col("age").isNull().alias("no_age"), "age")).alias("first")
    )
    return first.select("vid", F.col("first.book_time").alias("book_time"), F.col("first.age").alias("age"))


def visit_ages(bookings: DataFrame) -> DataFrame:
    """Each booked visit's age at its earliest booking, of visits with a booking time."""
    return visit_age_profile(bookings).filter(F.col("book_time").isNotNull()).drop("book_time")


def bmi_by_age_band(bookings: DataFrame, bmi_rows: DataFrame) -> DataFrame:
    """BMI labels per ten-year age band at the visit."""
    ages = visit_ages(bookings)
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (
        bmi_rows.select("vid", "diagnose_name")
        .join(ages, "vid", "left")
        .groupBy(band.alias("age_band"), "diagnose_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def serology_positive_rate_by_company(bookings: DataFrame, panels: DataFrame) -> DataFrame:
    """Share of each employer's hepatitis B panels that are flagged."""
    per_visit = panels.groupBy("vid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("eval_result").alias("flagged")
    )
    joined = per_visit.join(visit_links(bookings, "dwdm", "company_code"), "vid")
    return joined.groupBy("company_code").agg(
        F.sum("n").cast("bigint").alias("n_panels"), F.sum("flagged").cast("bigint").alias("n_flagged")
    ).withColumn("rate", F.col("n_flagged") / F.col("n_panels"))


def diagnosis_cooccurrence(diagnoses: DataFrame) -> DataFrame:
    """Visits per unordered pair of different labels, name_a < name_b.

    Labels are de-duplicated per visit first; a visit's labels come from the
    fixed diagnosis dictionaries, so its pair list is bounded.
    """
    labels = diagnoses.filter(F.col("diagnose_name").isNotNull()).select("vid", "diagnose_name").distinct()
    per_visit = labels.groupBy("vid").agg(F.array_sort(F.collect_list("diagnose_name")).alias("names"))
    pairs = explode_combinations(per_visit, "names", 2, "p")
    return pairs.groupBy(F.col("p")[0].alias("name_a"), F.col("p")[1].alias("name_b")).agg(
        F.count(F.lit(1)).alias("n_visits")
    )


def top_findings_per_company(bookings: DataFrame, findings: DataFrame, top: int = 5) -> DataFrame:
    """The most frequent findings per employer by visits, ranked 1..top.

    Ties are broken by the term in code-point order. The window runs over the
    aggregated (company, term) counts, not over finding rows.
    """
    terms = findings.select("vid", F.explode(finding_terms("diagnose_result_comm")).alias("token")).distinct()
    counts = (
        terms.join(visit_links(bookings, "dwdm", "company_code"), "vid")
        .groupBy("company_code", "token")
        .agg(F.count(F.lit(1)).alias("n_visits"))
    )
    w = Window.partitionBy("company_code").orderBy(F.col("n_visits").desc(), F.col("token").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("company_code", "rank", "token", "n_visits")


def _customer_labels(bookings: DataFrame, diagnoses: DataFrame, agg: Column, name: str) -> DataFrame:
    per_visit = diagnoses.groupBy("vid", "diagnose_name").agg(agg.alias(name))
    return per_visit.join(visit_links(bookings, "cid", "cid"), "vid")


def latest_diagnoses_per_customer(bookings: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per customer and label: latest period (text order) and visits carrying it."""
    joined = _customer_labels(bookings, diagnoses, F.max("period"), "last")
    return joined.groupBy("cid", "diagnose_name").agg(
        F.max("last").alias("last_period"), F.count(F.lit(1)).alias("n_visits")
    )


def diagnosis_incidence(bookings: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Customers newly diagnosed with each label, per month of their first period."""
    joined = _customer_labels(bookings, diagnoses, F.min("period"), "first")
    first = joined.groupBy("cid", "diagnose_name").agg(F.min("first").alias("first_period"))
    return first.groupBy(month_of("first_period").alias("month"), "diagnose_name").agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def approx_distinct_customers_by_diagnosis(bookings: DataFrame, diagnoses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per label, from mergeable HLL sketches.

    Each task builds one small sketch per label and the sketches are merged,
    so no (label, customer) pair is shuffled. A sketch keeps exact hash
    coupons while a label has few customers, and with 2^lg_k buckets
    (relative error about 1.04 / 2^(lg_k / 2), 0.8% at 14) once it has many.
    """
    labelled = diagnoses.select("vid", "diagnose_name").distinct().join(visit_links(bookings, "cid", "cid"), "vid")
    return labelled.groupBy("diagnose_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cid", lg_k)).cast("double").alias("approx_customers")
    )


def blood_pressure_progression(bookings: DataFrame, bp_rows: DataFrame) -> DataFrame:
    """Each customer's blood-pressure grade per visit and how it changed since
    the previous visit ('first', 'up', 'down' or 'same').

    A visit's grade is its highest-ranked blood-pressure label and its period
    the earliest period of those rows; visits are ordered per customer by
    earliest booking time, then period, then vid. Windows run over the visits of
    one customer and year; the last visit of each year is then carried into the
    customer's next one.
    """
    rank = F.create_map(*[x for k, v in BLOOD_PRESSURE_RANK.items() for x in (F.lit(k), F.lit(v))])
    graded = bp_rows.select("vid", "period", "diagnose_name", rank[F.col("diagnose_name")].alias("rank"))
    per_visit = graded.groupBy("vid").agg(
        F.max(F.struct("rank", "diagnose_name")).alias("g"), F.min("period").alias("period")
    )
    booked = bookings.groupBy("vid", "cid").agg(F.min("yysj").alias("book_time"))
    visits = per_visit.join(booked, "vid").select(
        "cid", "vid", "period", "book_time", F.col("g.diagnose_name").alias("grade"), F.col("g.rank").alias("rank")
    )
    # Unbooked times come last, so their year sorts after all others.
    visits = visits.withColumn("year", F.coalesce(F.substring("book_time", 1, 4), F.lit("\uffff")))
    order = [F.col("book_time").asc_nulls_last(), "period", "vid"]
    visit = F.struct("rank", "grade", "vid")
    in_year = Window.partitionBy("cid", "year").orderBy(*order)
    ordered = visits.select("*", F.lag(visit).over(in_year).alias("previous"), F.lead("vid").over(in_year).isNull().alias("is_last"))
    carried = (
        ordered.filter("is_last")
        .select("cid", "year", F.lag(visit).over(Window.partitionBy("cid").orderBy("year")).alias("carried"))
    )
    same_year = F.col("cid").eqNullSafe(F.col("_cid")) & (F.col("year") == F.col("_year"))
    with_prev = ordered.join(carried.withColumnsRenamed({"cid": "_cid", "year": "_year"}), same_year).withColumn("previous", F.coalesce("previous", "carried")).select(
        "*", F.col("previous.rank").alias("prev_rank"), F.col("previous.grade").alias("previous_grade"), F.col("previous.vid").alias("previous_vid")
    )
    change = (
        F.when(F.col("previous_vid").isNull(), "first")
        .when(F.col("rank") > F.col("prev_rank"), "up")
        .when(F.col("rank") < F.col("prev_rank"), "down")
        .otherwise("same")
    )
    return with_prev.select("cid", "vid", "period", "grade", "previous_vid", "previous_grade", change.alias("change"))


def customer_lab_history(lab: DataFrame) -> DataFrame:
    """A customer's mean value per item, unit and period, beside the one before it.

    Usable numeric readings count once per id. The window runs over the
    aggregated periods of one customer, item and unit, at most one row a day.
    """
    keys = ["cid", "item", "unit_comm"]
    readings = lab.filter((F.col("clean_status") == "0") & F.col("items_name_comm").isNotNull()).select(
        "id", "cid", strip_controls("items_name_comm").alias("item"), "unit_comm", "period", decimal_value("results").alias("value")
    )
    values = readings.filter(F.col("value").isNotNull()).distinct().groupBy(*keys, "period").agg(F.avg("value").alias("value"))
    earlier = Window.partitionBy(*keys).orderBy("period")
    return values.select(
        *keys, "period", "value",
        F.lag("period").over(earlier).alias("previous_period"), F.lag("value").over(earlier).alias("previous_value"),
    )


def next_visits(bookings: DataFrame) -> DataFrame:
    """Each customer's booked visits with the visit that follows, if any (cid, vid, next_vid).

    Visits are ordered by their earliest booking time, then vid. Windows run
    over one customer and year; a year's last visit is followed by the first
    visit of the customer's next year with any.
    """
    visits = (
        bookings.filter(F.col("yysj").isNotNull())
        .groupBy("cid", "vid")
        .agg(F.min("yysj").alias("booked"))
        .withColumn("year", F.substring("booked", 1, 4))
    )
    in_year = Window.partitionBy("cid", "year").orderBy("booked", "vid")
    followed = visits.select("cid", "year", "vid", F.lead("vid").over(in_year).alias("next_in_year"))
    firsts = visits.groupBy("cid", "year").agg(F.min(F.struct("booked", "vid")).alias("first"))
    later = firsts.select("cid", "year", F.lead("first.vid").over(Window.partitionBy("cid").orderBy("year")).alias("next_year"))
    joined = followed.join(
        later.withColumnsRenamed({"cid": "_cid", "year": "_year"}), F.col("cid").eqNullSafe(F.col("_cid")) & (F.col("year") == F.col("_year"))
    )
    return joined.select("cid", "vid", F.coalesce("next_in_year", "next_year").alias("next_vid"))


def diagnosis_persistence(bookings: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per label: customer visits carrying it, those followed by another visit,
    and those whose next visit carries it too."""
    carried = diagnoses.select("vid", "diagnose_name").distinct()
    again = carried.select(F.col("vid").alias("next_vid"), "diagnose_name", F.lit(1).alias("again"))
    visits = next_visits(bookings).join(carried, "vid").join(again, ["next_vid", "diagnose_name"], "left")
    counts = visits.groupBy("diagnose_name").agg(
        F.count(F.lit(1)).alias("n_carried"), F.count("next_vid").alias("n_followed"), F.count("again").alias("n_persisted")
    )
    rate = F.when(F.col("n_followed") > 0, F.col("n_persisted") / F.col("n_followed"))
    return counts.withColumn("persistence_rate", rate)


def visit_checkup_report(
    bookings: DataFrame, lab: DataFrame, exam: DataFrame, findings: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """One row per visit: age, abnormal items, finding terms, diagnoses, greatest severity.

    Each table is first reduced to its distinct facts per visit, so the final
    lists are as long as a visit's different items, terms and labels. Lists are
    in code-point order and empty when there is nothing to report.
    """
    abnormal = (F.col("clean_status") == "0") & F.col("results_discrete").isin(CODE_HIGH, CODE_LOW)
    item = F.when(abnormal, strip_controls("items_name_comm"))
    facts = [
        visit_age_profile(bookings).select("vid", "age"),
        lab.select("vid", F.when(item != "", item).alias("abnormal_item")).distinct(),
        exam.select("vid").distinct(),
        findings.select("vid", F.explode_outer(finding_terms("diagnose_result_comm")).alias("finding")).distinct(),
        diagnoses.select("vid", F.col("diagnose_name").alias("diagnosis"), "severity").distinct(),
    ]
    merged = facts[0]
    for more in facts[1:]:
        merged = merged.unionByName(more, allowMissingColumns=True)

    def listed(column: str) -> Column:
        return F.sort_array(F.collect_set(column))

    return merged.groupBy("vid").agg(
        F.max("age").alias("age"),
        listed("abnormal_item").alias("abnormal_items"),
        listed("finding").alias("findings"),
        listed("diagnosis").alias("diagnoses"),
        F.max("severity").alias("max_severity"),
    )
