"""What happens to customers and readings over time.

Pressures before abnormal results, time until a diagnosis, sequences of
diagnoses and drifting readings. Facts are reduced per visit, day or month
before they are ordered, so no window or list holds more than one customer's
day or one group's months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import month_of
from checkup_analytics.functions.rules import CODE_HIGH, CODE_LOW, DIASTOLIC, SYSTOLIC
from checkup_analytics.functions.text import decimal_value, strip_controls
from checkup_analytics.operators.reports import visit_age_profile, visit_links
from checkup_analytics.session import fresh_location

# Months that a group of readings is judged by, before drift is looked for.
BASE_MONTHS = 12
# How far a month may be off the mean, in standard deviations, without adding to the drift.
DRIFT_SLACK = 0.5
# A group drifts once the sum of what is beyond exceeds this.
DRIFT_LIMIT = 8.0


def measured_pressures(exam: DataFrame) -> DataFrame:
    """(cid, pressure_time, systolic, diastolic) per customer, visit and period with both readings.

    The greatest numbers count, at the time of the latest numeric reading.
    """
    value = decimal_value("results")

    def greatest(item: str) -> Column:
        return F.max(F.when(F.col("item_name_comm") == item, value))

    numeric = exam.filter(F.col("item_name_comm").isin(SYSTOLIC, DIASTOLIC) & value.isNotNull())
    return (
        numeric.groupBy("cid", "vid", "period")
        .agg(F.max("create_time").alias("pressure_time"), greatest(SYSTOLIC).alias("systolic"), greatest(DIASTOLIC).alias("diastolic"))
        .filter("systolic IS NOT NULL AND diastolic IS NOT NULL").drop("vid", "period")
    )


def nearest_prior_pressure(lab: DataFrame, exam: DataFrame) -> DataFrame:
    """Each abnormal lab result with the customer's last blood pressure before it.

    Results and pressures are ordered together by time within one customer
    and day, and the last pressure of all earlier days is carried into the
    day. Times are compared as text. Equal times are not before; among
    pressures of one time the greatest counts.
    """
    abnormal = (F.col("clean_status") == "0") & F.col("results_discrete").isin(CODE_HIGH, CODE_LOW)
    results = lab.filter(abnormal).select("id", "cid", "vid", "items_name_comm", "create_time").distinct()
    found = F.struct("pressure_time", "systolic", "diastolic").alias("pressure")
    pressures = measured_pressures(exam).select("cid", F.col("pressure_time").alias("create_time"), found)
    events = results.unionByName(pressures, allowMissingColumns=True).withColumn("day", F.substring("create_time", 1, 10))

    in_day = Window.partitionBy("cid", "day").orderBy("create_time", F.col("pressure").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("cid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("cid", "day").agg(F.max("pressure").alias("last"))
    carried = days.select(F.col("cid").alias("_cid"), F.col("day").alias("_day"), F.max("last").over(earlier).alias("carried"))
    return (
        events.withColumn("before", F.max("pressure").over(in_day)).filter("pressure IS NULL")
        .join(carried, F.col("cid").eqNullSafe(F.col("_cid")) & F.col("day").eqNullSafe(F.col("_day")))
        .withColumn("before", F.coalesce("before", "carried"))
        .select("id", "cid", "vid", "items_name_comm", "create_time", "before.pressure_time", "before.systolic", "before.diastolic")
    )


def diagnosis_cube(bookings: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Prevalence of each diagnosis by employer, sex, age band and month, with all subtotals.

    grouped_by names the dimensions of a row; the others are NULL. Unknown
    values are groups of their own. Visits are counted once per combination
    of all four dimensions, and only these counts are added up to subtotals.
    """
    known = bookings.groupBy("vid").agg(F.min("dwdm").alias("company_code"), F.min("cust_xb").alias("sex"))
    dimensions = ["company_code", "sex", "age_band", "month"]
    visits = visit_age_profile(bookings).join(known, "vid").select(
        "vid", "company_code", "sex", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), month_of("book_time").alias("month")
    )
    subsets = [[d for i, d in enumerate(dimensions) if bits >> i & 1] for bits in range(1 << len(dimensions))]
    grouped_by = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions)).alias("grouped_by")

    def subtotals(counts: DataFrame, name: str, *more: str) -> DataFrame:
        return counts.groupingSets([[*s, *more] for s in subsets], *dimensions, *more).agg(grouped_by, F.sum("n").alias(name))

    group_visits = subtotals(visits.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("n")), "group_visits")
    labelled = visits.join(diagnoses.select("vid", "diagnose_name").distinct(), "vid")
    n_visits = subtotals(labelled.groupBy(*dimensions, "diagnose_name").agg(F.count(F.lit(1)).alias("n")), "n_visits", "diagnose_name")
    keys = ["grouped_by", *dimensions]
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    return n_visits.alias("a").join(group_visits.alias("b"), same).select(
        *(f"a.{k}" for k in keys), "diagnose_name", "n_visits", "group_visits", (F.col("n_visits") / F.col("group_visits")).alias("rate")
    )


def _dated_visits(bookings: DataFrame) -> DataFrame:
    """(cid, visit): each customer's visits as (booked, vid), in their order, with a valid date."""
    visits = bookings.filter("yysj IS NOT NULL").groupBy("cid", "vid").agg(F.min("yysj").alias("booked"))
    dated = F.col("booked").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}") & F.try_to_date(F.substring("booked", 1, 10), "yyyy-MM-dd").isNotNull()
    return visits.filter(dated).select("cid", "vid", F.struct("booked", "vid").alias("visit"))


def time_to_diagnosis(bookings: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of each diagnosis: the share of customers still free of it after so many days.

    Customers are followed from their first visit, if that doesn't carry the
    diagnosis, to the first one that does or else to their last. Those who
    never have it are not listed for each diagnosis: they are all customers
    followed that long, less the ones who have it at any time.
    """
    visits = _dated_visits(bookings)

    def days(start: str, end: str) -> Column:
        day = [F.to_date(F.substring(F.col(f"{v}.booked"), 1, 10), "yyyy-MM-dd") for v in (end, start)]
        return F.datediff(*day)

    customers = visits.groupBy("cid").agg(F.min("visit").alias("first"), F.max("visit").alias("last")).withColumn("followed", days("first", "last"))
    carried = visits.join(diagnoses.select("vid", "diagnose_name").distinct(), "vid").groupBy("cid", "diagnose_name").agg(F.min("visit").alias("found"))
    ever = (
        carried.withColumnRenamed("cid", "_cid").join(customers, F.col("_cid").eqNullSafe(F.col("cid")))
        .select("diagnose_name", "followed", F.when(F.col("found") != F.col("first"), days("first", "found")).alias("event"))
    )
    # Each row adds to the customers at risk on all days up to its own.
    changes = (
        ever.groupBy("diagnose_name", F.col("followed").alias("days")).agg((-F.count(F.lit(1))).alias("change"), F.lit(0).cast("long").alias("n_events"))
        .unionByName(
            ever.filter("event IS NOT NULL").groupBy("diagnose_name", F.col("event").alias("days"))
            .agg(F.count(F.lit(1)).alias("change"), F.count(F.lit(1)).alias("n_events"))
        )
        .groupBy("diagnose_name", "days").agg(F.sum("change").alias("change"), F.sum("n_events").alias("n_events"))
    )
    # One row a day at most, so one task can add them up.
    everyone = (
        customers.groupBy(F.col("followed").alias("days")).agg(F.count(F.lit(1)).alias("n"))
        .unionByName(changes.select("days", F.lit(0).cast("long").alias("n")).distinct())
        .groupBy("days").agg(F.sum("n").alias("n"))
        .select("days", F.sum("n").over(Window.orderBy(F.desc("days"))).alias("all_at_risk"))
    )
    later = Window.partitionBy("diagnose_name").orderBy(F.desc("days"))
    so_far = Window.partitionBy("diagnose_name").orderBy("days")
    return (
        changes.withColumn("own", F.sum("change").over(later)).filter("n_events > 0").join(everyone, "days")
        .select("diagnose_name", "days", (F.col("all_at_risk") + F.col("own")).alias("n_at_risk"), "n_events")
        .withColumn("free_share", F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(so_far))
    )


def diagnosis_sequences(bookings: DataFrame, diagnoses: DataFrame, min_customers: int = 20, min_percent: float = 1) -> DataFrame:
    """(sequence, n_customers): diagnoses that enough customers have one after the other, at later visits.

    Sequences grow by one name at a time. Of each customer only the earliest
    visit at which a sequence is complete is kept; what a longer one needs
    must follow it. A sequence too few customers have is not continued, as no
    longer one can have more. Every length is written once, so lost tasks
    repeat one step.
    """
    spark = bookings.sparkSession
    visits = bookings.filter("yysj IS NOT NULL").groupBy("cid", "vid").agg(F.min("yysj").alias("booked"))
    least = max(min_customers, -(-visits.agg(F.count_distinct("cid")).first()[0] * min_percent // 100))
    written = fresh_location(spark, "diagnosis-sequences")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{written}/{name}")
        return spark.read.parquet(f"{written}/{name}")

    # Visits, names and sequences are numbers: the rows of a customer's sequences stay short.
    numbered = visits.select("cid", "vid", F.row_number().over(Window.partitionBy("cid").orderBy("booked", "vid")).alias("visit"))
    steps = stored(numbered.join(diagnoses.select("vid", "diagnose_name").distinct(), "vid").select("cid", "visit", "diagnose_name"), "visits")
    number, enough = F.monotonically_increasing_id().alias("number"), F.col("n_customers") >= least
    counted = steps.select("cid", "diagnose_name").distinct().groupBy("diagnose_name").agg(F.count(F.lit(1)).alias("n_customers"))
    names = stored(counted.filter(enough).select("diagnose_name", F.array("diagnose_name").alias("sequence"), "n_customers", number), "names")
    steps = steps.join(names, "diagnose_name").select("cid", "visit", F.col("number").alias("name"))
    following = steps.withColumnsRenamed({"visit": "next", "cid": "_cid"})
    endings = names.select(F.col("number").alias("name"), "diagnose_name")

    current = steps.groupBy("cid", F.col("name").alias("start")).agg(F.min("visit").alias("visit"))
    listed, length = names, 1
    result = names.select("sequence", "n_customers").limit(0)
    while not current.isEmpty():
        length += 1
        grown = current.join(following, (F.col("cid") == F.col("_cid")) & (F.col("next") > F.col("visit")))
        found = stored(grown.groupBy("cid", "start", "name").agg(F.min("next").alias("visit")), f"length={length}/all")
        counted = found.groupBy("start", "name").agg(F.count(F.lit(1)).alias("n_customers")).filter(enough)
        longer = counted.join(listed.select(F.col("number").alias("start"), "sequence"), "start").join(endings, "name")
        listed = stored(
            longer.select("start", "name", F.concat("sequence", F.array("diagnose_name")).alias("sequence"), "n_customers", number), f"length={length}/frequent"
        )
        current = found.join(listed, ["start", "name"]).select("cid", F.col("number").alias("start"), "visit")
        result = result.union(listed.select("sequence", "n_customers"))
    return result


def analyser_drift(lab: DataFrame, bookings: DataFrame) -> DataFrame:
    """Groups of readings (shop, item, unit) whose monthly means have shifted, by cumulative sums.

    The first BASE_MONTHS months give the mean and standard deviation that
    later months are measured by. What a month lies beyond DRIFT_SLACK adds
    to the sum of its side, which never falls below 0; the first month at
    which either passes DRIFT_LIMIT is reported.
    """
    readings = lab.filter((F.col("clean_status") == "0") & F.col("items_name_comm").isNotNull()).select(
        "id", "vid", strip_controls("items_name_comm").alias("item"), "unit_comm", month_of("period").alias("month"), decimal_value("results").alias("value")
    )
    keys = ["shop_no", "item", "unit_comm"]
    # Readings are added up per visit first, so a hot visit meets its booking as one row a month.
    per_visit = (
        readings.filter("value IS NOT NULL AND month IS NOT NULL").distinct().groupBy("vid", "item", "unit_comm", "month")
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    monthly = (
        per_visit.join(visit_links(bookings, "jjzh", "shop_no"), "vid").groupBy(*keys, "month")
        .agg((F.sum("total") / F.sum("n")).alias("mean"))
    )
    by_month = monthly.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("month", "mean"))).alias("months")).filter(F.size("months") > BASE_MONTHS)
    base = F.transform(F.slice("months", 1, BASE_MONTHS), lambda m: m["mean"])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    measured = by_month.withColumn("base_mean", total(base) / BASE_MONTHS).withColumn(
        "base_sd", F.sqrt(total(F.transform(base, lambda x: (x - F.col("base_mean")) * (x - F.col("base_mean")))) / (BASE_MONTHS - 1))
    ).filter(F.col("base_sd") > 1e-9 * F.abs("base_mean"))

    def state(up: Column, down: Column, month: Column, direction: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), month.alias("first_month"), direction.alias("direction"))

    def step(s: Column, m: Column) -> Column:
        z = (m["mean"] - F.col("base_mean")) / F.col("base_sd")
        up, down = F.greatest(F.lit(0.0), s["up"] + z - DRIFT_SLACK), F.greatest(F.lit(0.0), s["down"] - z - DRIFT_SLACK)
        side = F.when(up > DRIFT_LIMIT, "up").when(down > DRIFT_LIMIT, "down")
        return state(up, down, F.coalesce(s["first_month"], F.when(side.isNotNull(), m["month"])), F.coalesce(s["direction"], side))

    nothing = F.lit(None).cast("string")
    later = F.slice("months", F.lit(BASE_MONTHS + 1), F.size("months"))
    drifted = measured.withColumn("drift", F.aggregate(later, state(F.lit(0.0), F.lit(0.0), nothing, nothing), step))
    return drifted.filter("drift.direction IS NOT NULL").select(*keys, "drift.first_month", "drift.direction", "base_mean", "base_sd")
