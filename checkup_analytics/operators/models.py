"""Result-code inference: learn a reading's discrete code from its value and range.

Some lab rows lack a result code. A decision tree trained with Spark ML on
the rows that have one assigns '2' (high), '-2' (low) or '0' (normal) from
features built with column expressions: whether the reading is a number,
where it lies against its reference bounds, and whether its text reads as
positive or negative. Training aggregates split statistics across tasks;
scoring is a per-row model evaluation inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.text import EDGE_CONTROLS, decimal_value
from checkup_analytics.operators.estimates import uniform_draw
from checkup_analytics.session import work_root

# Codes the model assigns, in label-index order: normal, high, low.
CODES = ("0", "2", "-2")

FEATURES = ["is_number", "above_high", "below_low", "has_low", "has_high", "rel_high", "rel_low", "positive_text", "negative_text"]


def reading_features(lab: DataFrame) -> DataFrame:
    """lab with numeric feature columns derived from the reading and its bounds."""
    v, lo, hi = decimal_value("results"), decimal_value("normal_l"), decimal_value("normal_h")

    def flag(c):
        return F.when(c, 1.0).otherwise(0.0)

    return lab.select(
        "*",
        flag(v.isNotNull()).alias("is_number"),
        flag(v > hi).alias("above_high"),
        flag(v < lo).alias("below_low"),
        flag(lo.isNotNull()).alias("has_low"),
        flag(hi.isNotNull()).alias("has_high"),
        F.coalesce(F.try_divide(v - hi, F.abs(hi) + F.lit(1.0)), F.lit(0.0)).alias("rel_high"),
        F.coalesce(F.try_divide(lo - v, F.abs(lo) + F.lit(1.0)), F.lit(0.0)).alias("rel_low"),
        flag(F.col("results").rlike("阳性|\\+")).alias("positive_text"),
        flag(F.col("results").rlike("阴性|^-$|\\(-\\)")).alias("negative_text"),
    )


def labelled(df: DataFrame) -> DataFrame:
    label = F.when(F.col("results_discrete") == CODES[0], 0.0).when(F.col("results_discrete") == CODES[1], 1.0).when(
        F.col("results_discrete") == CODES[2], 2.0
    )
    return df.withColumn("label", label).filter(F.col("label").isNotNull())


def held_out(seed: int = 11, folds: int = 5):
    """True for the held-out fold of ids (one in folds, by a seeded hash of the id)."""
    return uniform_draw(seed, F.col("id")) < F.lit(1.0 / folds)


@dataclass(frozen=True)
class CodeModel:
    model: PipelineModel
    held_out_accuracy: float
    train_accuracy: float


def _accuracy(model: PipelineModel, rows: DataFrame) -> float:
    scored = model.transform(rows).filter(F.col("is_number") == 1.0)
    row = scored.agg(F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def train_code_model(lab: DataFrame, seed: int = 11, max_depth: int = 6) -> CodeModel:
    """Train on labelled rows outside the held-out fold; report accuracy on
    numeric labelled rows of both parts."""
    rows = labelled(reading_features(lab.filter(F.col("results").isNotNull()))).select("id", *FEATURES, "label")
    test = held_out(seed)
    train, check = rows.filter(~test), rows.filter(test)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth, seed=seed),
        ]
    )
    model = pipeline.fit(train)
    return CodeModel(model, _accuracy(model, check), _accuracy(model, train))


def predict_codes(model: CodeModel, lab: DataFrame) -> DataFrame:
    """One prediction per row with a reading (repeats stay): id, predicted_code."""
    scored = model.model.transform(reading_features(lab.filter(F.col("results").isNotNull())))
    code = F.when(F.col("prediction") == 1.0, CODES[1]).when(F.col("prediction") == 2.0, CODES[2]).otherwise(CODES[0])
    return scored.select("id", code.alias("predicted_code"))


# Hypertension risk


# Blood-pressure labels that count as a hypertension grade.
HYPERTENSION_LABELS = ("单纯收缩期高血压", "1级高血压（轻度）", "2级高血压（中度）", "3级高血压（重度）", "高血压")

# Body measures used as risk features (weight, height, waist), never the blood pressure itself.
BODY_MEASURES = {"体重": "weight", "身高": "height", "腰围": "waist"}


def visit_risk_features(ages: DataFrame, bookings: DataFrame, exam: DataFrame, lab: DataFrame, lab_items: list[str]) -> DataFrame:
    """One row per booked visit: age, sex (1 male), body measures, BMI and the
    greatest numeric reading of each listed lab item (NULL when missing)."""
    sex = bookings.groupBy("vid").agg(F.max(F.when(F.col("cust_xb") == "男", 1.0).when(F.col("cust_xb") == "女", 0.0)).alias("sex"))
    item = F.col("item_name_comm")
    body = exam.filter(item.isin(*BODY_MEASURES)).groupBy("vid").agg(
        *[F.max(F.when(item == name, decimal_value("results"))).alias(col) for name, col in BODY_MEASURES.items()]
    )
    body = body.withColumn("bmi", F.try_divide(F.col("weight"), (F.col("height") / 100) * (F.col("height") / 100)))
    lab_item = _item_name()
    labs = lab.filter(lab_item.isin(*lab_items)).groupBy("vid").agg(
        *[F.max(F.when(lab_item == name, decimal_value("results"))).alias(f"lab_{i}") for i, name in enumerate(lab_items)]
    )
    return (
        ages.select("vid", F.col("age").cast("double").alias("age"))
        .join(sex, "vid", "left")
        .join(body, "vid", "left")
        .join(labs, "vid", "left")
    )


def _item_name() -> Column:
    """The standard item name without padding, full-width spaces included."""
    return F.btrim("items_name_comm", F.lit(EDGE_CONTROLS + "\u3000"))


def numeric_items(lab: DataFrame) -> list[str]:
    """All standard item names with numeric readings, without padding, in order."""
    numeric = lab.filter(F.col("items_name_comm").isNotNull() & decimal_value("results").isNotNull())
    return sorted(r["item"] for r in numeric.select(_item_name().alias("item")).distinct().collect())


def hypertension_labels(bp_rows: DataFrame) -> DataFrame:
    """1 for a visit with any hypertension grade, 0 for a visit graded normal or low."""
    return bp_rows.groupBy("vid").agg(
        F.max(F.when(F.col("diagnose_name").isin(*HYPERTENSION_LABELS), 1.0).otherwise(0.0)).alias("label")
    )


@dataclass(frozen=True)
class RiskModel:
    model: PipelineModel
    features: list[str]
    held_out_auc: float


def train_risk_model(features: DataFrame, labels: DataFrame, seed: int = 11) -> RiskModel:
    """Logistic regression on imputed, scaled features; AUC on a held-out fifth of visits."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, StandardScaler

    candidates = [c for c in features.columns if c != "vid"]
    # Features without a single value cannot be imputed; one small aggregate finds them.
    present = features.agg(*[F.count(c).alias(c) for c in candidates]).first()
    names = [c for c in candidates if present[c] > 0]
    filled = [f"{c}_filled" for c in names]
    rows = features.join(labels, "vid").select("vid", *[F.col(c).cast("double") for c in names], "label")
    test = uniform_draw(seed, F.col("vid")) < F.lit(0.2)
    train, check = rows.filter(~test), rows.filter(test)
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=names, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(check).select(F.element_at(vector_to_array("probability"), 2).alias("p"), "label")
    return RiskModel(model, names, binned_auc(scored, "p", "label"))


def binned_auc(scored: DataFrame, score: str, label: str, bins: int = 1000) -> float:
    """Area under the ROC curve from positives and negatives counted per score bin.

    One grouped aggregation; only the per-bin counts (at most bins rows) reach
    the driver. Pairs within one bin count as ties (half), so the error is at
    most the share of pairs that share a bin.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy(b.alias("bin")).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)).alias("neg"),
    ).collect()
    pos_total = sum(r["pos"] for r in counts)
    neg_total = sum(r["neg"] for r in counts)
    if pos_total == 0 or neg_total == 0:
        return float("nan")
    area, neg_below = 0.0, 0
    for r in sorted(counts, key=lambda r: r["bin"]):
        area += r["pos"] * (neg_below + 0.5 * r["neg"])
        neg_below += r["neg"]
    return area / (pos_total * neg_total)


def score_risk(model: RiskModel, features: DataFrame, labels: DataFrame) -> DataFrame:
    """Per visit: hypertension probability, 0/1 prediction and the known label (NULL if ungraded)."""
    scored = model.model.transform(features.select("vid", *[F.col(c).cast("double") for c in model.features]))
    return scored.join(labels, "vid", "left").select(
        "vid",
        F.element_at(vector_to_array("probability"), 2).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
        F.col("label").cast("int").alias("hypertension"),
    )


# Finding profile clusters


def class_indicators(classified: DataFrame, cohort: DataFrame, classes: list[str]) -> DataFrame:
    """Per cohort visit with findings, a 0/1 column per finding class."""
    rows = classified.join(cohort.select("vid").distinct(), "vid", "left_semi")
    cls = F.col("first_level_classify")
    return rows.groupBy("vid").agg(*[F.max(F.when(cls == c, 1.0).otherwise(0.0)).alias(f"c{i}") for i, c in enumerate(classes)])


def profile_clusters(indicators: DataFrame, classes: list[str], k: int = 6, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """k-means over indicator vectors. Returns (visit assignments, cluster profiles).

    The profiles have a row for each cluster and class: the cluster's visits
    and the share of them that have the class.
    """
    from pyspark.ml.clustering import KMeans

    cols = [f"c{i}" for i in range(len(classes))]
    work_root(indicators.sparkSession)  # ensures a checkpoint folder is set
    # k-means reads its input twice side by side in one task, which a sort in the input's own plan doesn't survive.
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(indicators.checkpoint())
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors).select("vid", "cluster", *cols)
    shares = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_visits"), *[F.avg(c).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.col(c).alias("share"), F.lit(name).alias("class")) for c, name in zip(cols, classes)])
    profiles = shares.select(F.col("cluster").cast("int").alias("cluster"), "n_visits", F.inline(pairs)).select("cluster", "n_visits", "class", "share")
    return assigned.select("vid", F.col("cluster").cast("int").alias("cluster")), profiles
