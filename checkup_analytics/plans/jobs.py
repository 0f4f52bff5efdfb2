"""Runnable jobs over a folder or database of check-up tables.

Each job takes a session and the folder holding the Parquet tables, or
``catalog:<database>`` (streams read folders only), plans the
operators over them and returns the result DataFrame (nothing is collected).
Loading a result into a target is separate (see ``plans.loads``), so the same
plan can be inspected, counted or written.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkup_analytics.operators import (
    anonymity, cleaning, diagnosis, estimates, findings, follow_up, linking, models, panels, quality, reports, suggestions,
)
from checkup_analytics.plans import diagnosis_table, erasure, incremental, lab_intake, loads, profile_history, quantile_store
from checkup_analytics.session import fresh_location
from checkup_analytics.sources.conform import conform_source_types as conform_types
from checkup_analytics.sources.tables import Tables, cached_view, scan_month_range
from checkup_analytics.streaming import queries as streams
from checkup_analytics.streaming.sources import table_stream

log = logging.getLogger(__name__)

# A fixed load time for reproducible registration rows when none is given.
DEFAULT_RUN_TS = "2019-01-01 00:00:00"

# Finding terms watched by default: fatty liver, thyroid nodule, lung nodule,
# raised blood pressure, raised lipids.
DEFAULT_WATCHLIST = ("脂肪肝", "甲状腺结节", "肺结节", "血压偏高", "血脂偏高")


def rule_tables(t: Tables) -> diagnosis.RuleTables:
    """The diagnosis dictionaries and rule tables of a folder, size-checked."""
    return diagnosis.RuleTables.load(t.diagnose_dict, t.test_category, t.code_dict, t.basis_group, t.judgements)


# Cleaning


def clean_registrations(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Registration rows from the bookings table."""
    return cleaning.clean_registrations(Tables(spark, data_dir).bookings, run_ts)


def clean_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lab readings from the raw readings, bookings and dictionaries."""
    t = Tables(spark, data_dir)
    return cleaning.clean_lab_results(t.raw_results, t.bookings, cleaning.CleaningDictionaries.from_code_dict(t.code_dict))


def clean_exam_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned exam readings with a day period, from the raw readings."""
    t = Tables(spark, data_dir)
    return cleaning.clean_exam_results(t.raw_results, t.bookings, cleaning.CleaningDictionaries.from_code_dict(t.code_dict))


def rule_ready_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned raw readings coded and classified for panels and diagnosis rules."""
    return cleaning.rule_ready_results(clean_exam_results(spark, data_dir), cleaning.item_catalogue(Tables(spark, data_dir).lab_results))


# Findings


def classify_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One classified row per finding token."""
    t = Tables(spark, data_dir)
    return findings.classify_findings(t.findings, t.diagnose_classify)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator matrix of the cohort's classified findings."""
    t = Tables(spark, data_dir)
    return findings.cohort_matrix(findings.classify_findings(t.findings, t.diagnose_classify), t.cohort)


def watchlist_matches(spark: SparkSession, data_dir: str, watchlist=DEFAULT_WATCHLIST, seed: str | None = None) -> DataFrame:
    """Watch-list terms found in each finding summary."""
    return findings.watchlist_matches(Tables(spark, data_dir).findings, watchlist, seed)


def finding_cooccurrence(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Visits per set of k co-occurring findings."""
    return findings.finding_cooccurrence(Tables(spark, data_dir).findings, k)


def frequent_finding_sets(spark: SparkSession, data_dir: str, min_visits: int = 100) -> DataFrame:
    """Finding sets of any size present in at least min_visits visits."""
    return findings.frequent_finding_sets(Tables(spark, data_dir).findings, min_visits)


def unclassified_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finding tokens the taxonomy does not know."""
    t = Tables(spark, data_dir)
    return findings.unclassified_tokens(t.findings, t.diagnose_classify)


# Panels


def hepatitis_b_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hepatitis B five-marker panel flag per visit group."""
    return panels.hepatitis_b_panel(Tables(spark, data_dir).lab_results)


def igm_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """IgM antibody panel flag per visit group."""
    return panels.igm_panel(Tables(spark, data_dir).lab_results)


def igm_panel_single_month(spark: SparkSession, data_dir: str, month: str = "201606") -> DataFrame:
    """IgM panel for one month, grouped without the period."""
    return panels.igm_panel_for_month(Tables(spark, data_dir).lab_results, month)


def hepatitis_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hepatitis flag per visit, system, special flag and period."""
    return panels.hepatitis_rollup_from_lab(Tables(spark, data_dir).lab_results)


def panel_screen_by_class(spark: SparkSession, data_dir: str, special_only: bool = False) -> DataFrame:
    """Five-marker pattern test over every lab class of every visit."""
    return panels.panel_screen_by_class(Tables(spark, data_dir).lab_results, special_only)


def panel_screen_month_backfill(spark: SparkSession, data_dir: str, first: str = "201711", last: str = "201802") -> DataFrame:
    """Special-panel pattern screen per month over an inclusive month range."""
    return panels.panel_screen_month_range(Tables(spark, data_dir).lab_results, first, last)


def routine_abnormal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any high or low routine result per visit and lab class."""
    return panels.routine_abnormal_flags(Tables(spark, data_dir).lab_results)


def routine_flags_by_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routine flags with classes from the item table, loaded into a new table."""
    lab = Tables(spark, data_dir).lab_results
    name, location = _fresh_table(spark, "routine_flags")
    loads.load_table(panels.routine_abnormal_flags(lab, panels.item_classes(lab)), name, "create", location)
    return spark.table(name)


def hbv_pattern_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hepatitis B panels per month by five-marker mask."""
    return panels.pattern_distribution(panels.hepatitis_b_masks(Tables(spark, data_dir).lab_results))


# Diagnosis


def diagnose_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-label blood-pressure grade per paired systolic and diastolic reading."""
    t = Tables(spark, data_dir)
    return diagnosis.diagnose_blood_pressure(t.exam_results, rule_tables(t))


def diagnose_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body-mass-index grade per paired weight and height reading."""
    t = Tables(spark, data_dir)
    return diagnosis.diagnose_bmi(t.exam_results, rule_tables(t))


def diagnose_psa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal prostate tumour-marker diagnosis per visit."""
    t = Tables(spark, data_dir)
    return diagnosis.diagnose_psa(t.lab_results, rule_tables(t))


def diagnose_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded finding summaries that name a known diagnosis."""
    t = Tables(spark, data_dir)
    return diagnosis.diagnose_recorded(t.findings, rule_tables(t))


def diagnose_any_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category diagnosis when the category's greatest result code is '2'."""
    t = Tables(spark, data_dir)
    return diagnosis.diagnose_any_abnormal(t.lab_results, rule_tables(t))


def diagnose_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses from accepted combination signatures."""
    t = Tables(spark, data_dir)
    return diagnosis.diagnose_combination(t.lab_results, rule_tables(t))


def diagnose_non_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses from accepted single-item signatures."""
    t = Tables(spark, data_dir)
    return diagnosis.diagnose_non_combination(t.lab_results, rule_tables(t))


def diagnosis_rows(t: Tables) -> DataFrame:
    """All seven diagnosis families over a folder's tables."""
    return diagnosis.diagnosis_fact(t.exam_results, t.lab_results, t.findings, rule_tables(t))


def diagnosis_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven diagnosis families in one table."""
    return diagnosis_rows(Tables(spark, data_dir))


def diagnosis_fact_load(spark: SparkSession, data_dir: str, table: str = "", periods: Sequence[str] = ()) -> DataFrame:
    """All seven families stored by period in a catalog table; rows per family and loaded period.

    With periods, only those are recomputed and replaced. Read the table with
    diagnosis_table.stored_periods.
    """
    t = Tables(spark, data_dir)
    tagged = diagnosis.diagnosis_fact(
        t.exam_results, t.lab_results, t.findings, rule_tables(t), periods=list(periods) or None, family_column=diagnosis_table.FAMILY
    )
    return diagnosis_table.load_periods(tagged, table or _fresh_name("diagnoses"), list(periods) or None)


def diagnosis_fact_refresh(spark: SparkSession, data_dir: str, table: str = "") -> DataFrame:
    """The diagnosis table kept current over monthly arrivals of readings and findings."""
    t = Tables(spark, data_dir)
    return diagnosis_table.refresh_visits(
        t.exam_results, t.lab_results, t.findings, rule_tables(t), table or _fresh_name("diagnosis_refresh")
    )


# Reports over diagnoses, panels and findings


def customer_visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, booking span and diagnosis rows per customer."""
    t = Tables(spark, data_dir)
    return reports.customer_visit_history(t.bookings, diagnosis_rows(t))


def diagnosis_prevalence_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows and visits per month and label."""
    return reports.diagnosis_prevalence_by_period(diagnosis_rows(Tables(spark, data_dir)))


def diagnosis_prevalence_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each employer's visits carrying each diagnosis."""
    t = Tables(spark, data_dir)
    return reports.diagnosis_prevalence_by_company(t.bookings, diagnosis_rows(t))


def bmi_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI labels per ten-year age band."""
    t = Tables(spark, data_dir)
    return reports.bmi_by_age_band(t.bookings, diagnosis.diagnose_bmi(t.exam_results, rule_tables(t)))


def serology_positive_rate_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each employer's hepatitis B panels that are flagged."""
    t = Tables(spark, data_dir)
    return reports.serology_positive_rate_by_company(t.bookings, panels.hepatitis_b_panel(t.lab_results))


def diagnosis_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per pair of different diagnosis labels."""
    return reports.diagnosis_cooccurrence(diagnosis_rows(Tables(spark, data_dir)))


def top_findings_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent findings per employer."""
    t = Tables(spark, data_dir)
    return reports.top_findings_per_company(t.bookings, t.findings)


def latest_diagnoses_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest period and visit count per customer and label."""
    t = Tables(spark, data_dir)
    return reports.latest_diagnoses_per_customer(t.bookings, diagnosis_rows(t))


def diagnosis_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers per month and label."""
    t = Tables(spark, data_dir)
    return reports.diagnosis_incidence(t.bookings, diagnosis_rows(t))


def diagnosis_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each diagnosis is still present at the customer's next visit."""
    t = Tables(spark, data_dir)
    return reports.diagnosis_persistence(t.bookings, diagnosis_rows(t))


def customer_lab_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's numeric lab values over time, beside the value before."""
    return reports.customer_lab_history(Tables(spark, data_dir).lab_results)


def visit_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest booking time and age then, per booked visit."""
    return reports.visit_age_profile(Tables(spark, data_dir).bookings)


def visit_checkup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, abnormal items, findings, diagnoses and greatest severity per visit."""
    t = Tables(spark, data_dir)
    return reports.visit_checkup_report(t.bookings, t.lab_results, t.exam_results, t.findings, diagnosis_rows(t))


def nearest_prior_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each abnormal lab result beside the customer's last blood pressure before it."""
    t = Tables(spark, data_dir)
    return follow_up.nearest_prior_pressure(t.lab_results, t.exam_results)


def diagnosis_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence of each diagnosis by employer, sex, age band and month, with all subtotals."""
    t = Tables(spark, data_dir)
    return follow_up.diagnosis_cube(t.bookings, diagnosis_rows(t))


def time_to_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers stay free of each diagnosis."""
    t = Tables(spark, data_dir)
    return follow_up.time_to_diagnosis(t.bookings, diagnosis_rows(t))


def diagnosis_sequences(spark: SparkSession, data_dir: str, min_customers: int = 20, min_percent: float = 1) -> DataFrame:
    """Diagnoses that often follow each other over customers' visits."""
    t = Tables(spark, data_dir)
    return follow_up.diagnosis_sequences(t.bookings, diagnosis_rows(t), min_customers, min_percent)


def analyser_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab items whose readings at one shop have shifted over time."""
    t = Tables(spark, data_dir)
    return follow_up.analyser_drift(t.lab_results, t.bookings)


def bp_grade_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood-pressure grade per customer visit and its change since the previous visit."""
    t = Tables(spark, data_dir)
    return reports.blood_pressure_progression(t.bookings, diagnosis.diagnose_blood_pressure(t.exam_results, rule_tables(t)))


def result_code_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result codes predicted for every lab row with a reading, by a tree
    trained on the coded rows (held-out accuracy is logged)."""
    lab = Tables(spark, data_dir).lab_results
    model = models.train_code_model(lab)
    log.info("result-code model: held-out accuracy %.4f, training accuracy %.4f", model.held_out_accuracy, model.train_accuracy)
    return models.predict_codes(model, lab)


def hypertension_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypertension probability per booked visit from age, sex, body measures
    and all numeric lab values (held-out AUC is logged)."""
    t = Tables(spark, data_dir)
    lab_items = models.numeric_items(t.lab_results)
    features = models.visit_risk_features(reports.visit_ages(t.bookings), t.bookings, t.exam_results, t.lab_results, lab_items)
    labels = models.hypertension_labels(diagnosis.diagnose_blood_pressure(t.exam_results, rule_tables(t)))
    # Training, the held-out check and scoring each read both: compute them once.
    features = cached_view(features, f"risk_features_{uuid.uuid4().hex[:8]}")
    labels = cached_view(labels, f"risk_labels_{uuid.uuid4().hex[:8]}")
    model = models.train_risk_model(features, labels)
    log.info("hypertension risk model: held-out AUC %.4f", model.held_out_auc)
    return models.score_risk(model, features, labels)


def finding_profile_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """k-means profiles of cohort visits over their finding classes."""
    t = Tables(spark, data_dir)
    classes = sorted(r[0] for r in t.diagnose_classify.select("first_level_classify").distinct().collect())
    classified = findings.classify_findings(t.findings, t.diagnose_classify)
    indicators = models.class_indicators(classified, t.cohort, classes)
    _, profiles = models.profile_clusters(indicators, classes, k)
    return profiles


def approx_distinct_customers_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per label."""
    t = Tables(spark, data_dir)
    return reports.approx_distinct_customers_by_diagnosis(t.bookings, diagnosis_rows(t))


# Data quality


def unmapped_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw item names the cleaner cannot map."""
    return quality.unmapped_item_report(clean_lab_results(spark, data_dir))


def item_name_suggestions(spark: SparkSession, data_dir: str, min_similarity: float = 0.3) -> DataFrame:
    """The standard item that each unmapped raw item name probably means."""
    entries = Tables(spark, data_dir).code_dict.filter(
        "kind = 'item' AND clean_status = 0 AND del_flag = 0 AND code IS NOT NULL AND code_comm IS NOT NULL AND code_comm != ''"
    )
    return suggestions.suggest_items(unmapped_item_report(spark, data_dir).drop("n_visits"), entries, min_similarity)


def dictionary_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary keys listed more than once."""
    t = Tables(spark, data_dir)
    return quality.dictionary_duplicate_keys(t.code_dict, t.diagnose_classify, t.diagnose_dict)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and findings whose visit has no booking."""
    t = Tables(spark, data_dir)
    return quality.orphan_readings(t.bookings, t.frames("raw_results", "lab_results", "exam_results", "findings"))


def registration_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration defects per shop."""
    return quality.registration_quality_report(Tables(spark, data_dir).bookings)


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric lab readings outside their reference range."""
    return quality.out_of_range_readings(Tables(spark, data_dir).lab_results)


def multi_period_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose readings span more than one period."""
    t = Tables(spark, data_dir)
    return quality.multi_period_visits(t.lab_results, t.exam_results)


def text_max_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam groups where text and numeric maxima differ."""
    return quality.text_max_disagreements(Tables(spark, data_dir).exam_results)


# Estimates, samples and linking


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of numeric readings per item."""
    return estimates.approx_reading_percentiles(Tables(spark, data_dir).lab_results)


def approx_top_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finding terms with at least one percent of all occurrences."""
    return estimates.frequent_terms(Tables(spark, data_dir).findings)


def audit_sample_by_month(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Reproducible uniform sample of visits per month."""
    return estimates.audit_sample_by_month(Tables(spark, data_dir).lab_results, fraction, seed)


def customer_identity_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked into persons through shared id cards."""
    return linking.connected_customers(Tables(spark, data_dir).bookings)


# Loads, sinks and sources


def _fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _fresh_table(spark: SparkSession, prefix: str) -> tuple[str, str]:
    name = _fresh_name(prefix)
    return name, fresh_location(spark, name)


def create_target_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations loaded in create mode twice: the second run must fail.

    Returns the target's contents after both runs.
    """
    bookings = Tables(spark, data_dir).bookings
    name, location = _fresh_table(spark, "registrations")
    loads.load_table(cleaning.clean_registrations(bookings, DEFAULT_RUN_TS), name, "create", location)
    try:
        loads.load_table(cleaning.clean_registrations(bookings, "2020-01-01 00:00:00"), name, "create", location)
    except AnalysisException as refused:
        if "ALREADY_EXISTS" not in (refused.getCondition() or ""):
            raise
    else:
        raise RuntimeError(f"create mode replaced existing target {name}")
    return spark.table(name).select("vid", "cid", "department", "age", "clean_status")


def append_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lab readings loaded in create mode, then appended again by name.

    Returns each distinct row with its number of copies in the target.
    """
    cleaned = clean_lab_results(spark, data_dir)
    name, location = _fresh_table(spark, "lab_clean")
    loads.load_table(cleaned, name, "create", location)
    # The second load lists the columns in another order: append matches by name.
    loads.load_table(cleaned.select(*reversed(cleaned.columns)), name, "append", location)
    target = spark.table(name)
    return target.groupBy(*target.columns).agg(F.count(F.lit(1)).alias("copies")).select(
        "vid", "item_id", "item_name", "results", "field_comm", "unit_comm", "clean_status", "copies"
    )


def partitioned_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lab table stored as U+0001-delimited text by period, read back."""
    lab = Tables(spark, data_dir).lab_results
    name, location = _fresh_table(spark, "lab_text")
    return loads.write_partitioned_text(lab, name, location)


# Periods reloaded by default: the unbooked placeholder day and three days.
DEFAULT_RELOAD_PERIODS = ("1970-01-01", "2016-06-15", "2017-12-31", "2018-12-31")


def period_overwrite_reload(spark: SparkSession, data_dir: str, periods=DEFAULT_RELOAD_PERIODS) -> DataFrame:
    """Cleaned exam readings loaded by period, then chosen periods reloaded.

    Returns the target's contents: each period holds one copy of its rows.
    """
    cleaned = clean_exam_results(spark, data_dir)
    location = fresh_location(spark, "exam_clean")
    loads.overwrite_periods(cleaned, location, None)
    reloaded = loads.overwrite_periods(cleaned, location, list(periods))
    for row in reloaded.collect():
        log.info("reloaded period %s: %d rows", row["period"], row["n_rows"])
    target = loads.read_partitioned(spark, location, cleaned.schema)
    return target.select("vid", "item_name", "results", "book_time", "field_comm", "clean_status", "period")


def month_range_scan(spark: SparkSession, data_dir: str, first: str = "201711", last: str = "201802") -> DataFrame:
    """Lab readings of an inclusive month range."""
    return scan_month_range(Tables(spark, data_dir).lab_results, first, last)


def conform_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lab table conformed to warehouse types."""
    return conform_types(Tables(spark, data_dir).lab_results)


# Incremental merges. A run given the catalog table of an earlier one resumes there.


def late_lab_results_merge(spark: SparkSession, data_dir: str, table: str = "") -> DataFrame:
    """Lab readings applied in monthly arrival batches as upserts by id."""
    lab = Tables(spark, data_dir).lab_results
    return incremental.merge_readings_by_id(spark, lab, table or _fresh_name("lab_by_id"))


def panel_mask_incremental_merge(spark: SparkSession, data_dir: str, table: str = "") -> DataFrame:
    """Hepatitis B panel masks maintained over monthly arrival batches."""
    lab = Tables(spark, data_dir).lab_results
    return incremental.merge_panel_masks(spark, lab, table or _fresh_name("panel_masks"))


def lab_intake_by_day(spark: SparkSession, data_dir: str, table: str = "", days: Sequence[str] = ()) -> DataFrame:
    """Raw lab readings loaded or quarantined by day; received, repeated, loaded and quarantined ones per day.

    Good readings go to the given table and bad ones to <table>_quarantine.
    With days, only those are taken in.
    """
    t, loaded = Tables(spark, data_dir), table or _fresh_name("lab_intake")
    dicts = cleaning.CleaningDictionaries.from_code_dict(t.code_dict)
    return lab_intake.take_in(t.raw_results, t.bookings, dicts, loaded, f"{loaded}_quarantine", list(days) or None)


def customer_profile_history(spark: SparkSession, data_dir: str, table: str = "") -> DataFrame:
    """Each customer's employer and membership over time, with the folder's bookings added to the stored history."""
    return profile_history.add_registrations(Tables(spark, data_dir).bookings, table or _fresh_name("profile_history"))


# Ranges of periods reported by default: each year, and all three.
DEFAULT_RANGES = ("2016-01-01:2016-12-31", "2017-01-01:2017-12-31", "2018-01-01:2018-12-31", "2016-01-01:2018-12-31")


def reading_quantile_store(
    spark: SparkSession, data_dir: str, table: str = "", ranges: Sequence[str] = DEFAULT_RANGES
) -> DataFrame:
    """Percentiles of numeric lab readings over ranges of periods, from stored summaries.

    A range is written first:last. Periods that the table lacks are summarised first.
    """
    store = table or _fresh_name("reading_quantiles")
    quantile_store.add_periods(Tables(spark, data_dir).lab_results, store)
    return quantile_store.range_percentiles(spark, store, [tuple(r.split(":", 1)) for r in ranges])


# Privacy


def anonymous_visit_export(spark: SparkSession, data_dir: str, k: int = 10, location: str = "") -> DataFrame:
    """Visits with their diagnoses, written so that each looks like at least k - 1 others."""
    t, location = Tables(spark, data_dir), location or fresh_location(spark, "anonymous_visits")
    anonymity.anonymous_visits(t.bookings, diagnosis_rows(t), k).write.parquet(location)
    export = spark.read.parquet(location)
    least = anonymity.smallest_group(export)
    if least is not None and least < k:
        raise RuntimeError(f"a group in {location} has {least} visits; {k} are needed")
    return export


def customer_erasure(spark: SparkSession, data_dir: str, cids: Sequence[str] = (), location: str = "") -> DataFrame:
    """All customer tables written to a new folder without the given customers; rows removed and kept per table."""
    requested = spark.createDataFrame([(c,) for c in cids], "cid string")
    return erasure.erase_customers(Tables(spark, data_dir), requested, location or fresh_location(spark, "erased"))


# Streams over the table folder (each file of a table arrives once). A run given
# the location of an earlier one goes on from its checkpoint.


def _folders(spark: SparkSession, name: str, location: str) -> streams.StreamFolders:
    return streams.StreamFolders(location or fresh_location(spark, name))


def lab_results_stream_clean(spark: SparkSession, data_dir: str, location: str = "") -> DataFrame:
    """Raw lab readings cleaned as they arrive."""
    t = Tables(spark, data_dir)
    raw = table_stream(spark, data_dir, "raw_results")
    return streams.clean_lab_stream(spark, raw, t.bookings, t.code_dict, _folders(spark, "lab_clean_stream", location))


def panel_flags_stream(spark: SparkSession, data_dir: str, location: str = "") -> DataFrame:
    """Hepatitis B panel flags kept current as lab readings arrive."""
    lab = table_stream(spark, data_dir, "lab_results")
    return streams.panel_flags_stream(spark, lab, _folders(spark, "panel_flags_stream", location))


def blood_pressure_stream(spark: SparkSession, data_dir: str, location: str = "") -> DataFrame:
    """Blood-pressure grades kept current as exam readings arrive."""
    exam = table_stream(spark, data_dir, "exam_results")
    rules = rule_tables(Tables(spark, data_dir))
    return streams.blood_pressure_stream(spark, exam, rules, _folders(spark, "blood_pressure_stream", location))


def registration_stream_dedup(spark: SparkSession, data_dir: str, location: str = "") -> DataFrame:
    """One current booking per visit from a stream of bookings."""
    bookings = table_stream(spark, data_dir, "bookings")
    return streams.registration_stream_dedup(spark, bookings, _folders(spark, "registration_stream", location))


def abnormal_counts_stream(spark: SparkSession, data_dir: str, location: str = "") -> DataFrame:
    """Abnormal lab results per hour and category from a stream."""
    lab = table_stream(spark, data_dir, "lab_results")
    return streams.abnormal_counts_stream(spark, lab, _folders(spark, "abnormal_counts_stream", location))


def overdue_results_stream(spark: SparkSession, data_dir: str, location: str = "", max_wait: str = "4 hours") -> DataFrame:
    """Booked visits whose lab results haven't arrived in time, from streams of both."""
    bookings, raw = (table_stream(spark, data_dir, name) for name in ("bookings", "raw_results"))
    return streams.overdue_results_stream(spark, bookings, raw, _folders(spark, "overdue_results", location), max_wait)
