"""Learned jobs over the deliveries: next buying stage and keyword volume anomalies.

Both are plain Spark jobs: features are joins and aggregates, the model
is Spark ML (stage prediction) or per-keyword statistics (anomalies).
Nothing is collected beyond model coefficients and a few scalars.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.values import parse_date, whole_number
from tidemark.plans.packs import intent_rows, lead_rows
from tidemark.session import apply_defaults, stored

INTENT_LOOKBACK_DAYS = 28
SCORE_COLUMNS = ("intent_score", "profile_fit_score", "contact_intent_score", "contact_profile_fit_score")


def _domain(col: F.Column) -> F.Column:
    """A domain compared loosely: trimmed, lower-cased, without 'www.'."""
    return F.regexp_replace(F.lower(F.trim(col)), r"^www\.", "")


def recent_intent(leads: DataFrame, intent: DataFrame, days: int = INTENT_LOOKBACK_DAYS) -> DataFrame:
    """Add ``recent_intent``: the lead account's intent total over the ``days``
    days before the lead's date (matched on the account domain).

    The date range becomes an equi-join: each domain and date that leads have asks for its
    ``days`` preceding days, which meet daily totals per domain. Leads of the same domain
    and date share one sum.
    """
    daily = (
        intent.select(_domain(F.col("crm_account_domain")).alias("_dom"), parse_date(F.col("date_researched")).alias("_day"), F.coalesce(whole_number(F.col("total")), F.lit(0)).alias("_t"))
        .filter(F.col("_dom").isNotNull() & F.col("_day").isNotNull())
        .groupBy("_dom", "_day")
        .agg(F.sum("_t").alias("_t"))
    )
    keyed = leads.withColumns({"_dom": _domain(F.col("crm_account_domain")), "_date": parse_date(F.col("date"))})
    dates = keyed.select("_dom", "_date").filter(F.col("_dom").isNotNull() & F.col("_date").isNotNull()).distinct()
    asks = dates.select("_dom", "_date", F.explode(F.sequence(F.date_sub("_date", days), F.date_sub("_date", 1))).alias("_day"))
    sums = asks.join(daily, ["_dom", "_day"]).groupBy("_dom", "_date").agg(F.sum("_t").alias("recent_intent"))
    joined = keyed.join(sums, ["_dom", "_date"], "left")
    return joined.withColumn("recent_intent", F.coalesce("recent_intent", F.lit(0)).cast("double")).drop("_dom", "_date")


def lead_stage_model(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    """Predict each lead delivery's next buying stage; report held-out accuracy.

    Label: the buying stage of the same lead's next delivered row (file
    modified time, file name, line). Features: the four scores, the
    intent grade and profile fit, the current stage, and the account's
    intent total over the 28 days before the lead's date. Rows split into
    train and test by a hash of the lead id, so a lead never sits on both
    sides; rows without a next delivery are scored only. Output: one row
    per lead row with ``split``, ``next_stage`` (NULL when unknown),
    ``predicted_stage`` and the model's ``test_accuracy``.
    """
    apply_defaults(spark)
    leads = lead_rows(spark, tables_dir, with_position=True).filter(F.col("crm_lead_id").isNotNull())
    order = Window.partitionBy("crm_lead_id").orderBy("modified_at", "file_name", "line_no")
    labelled = leads.withColumn("next_stage", F.lead("buying_stage").over(order))
    featured = recent_intent(labelled, intent_rows(spark, tables_dir))
    featured = featured.withColumns({c: F.coalesce(whole_number(F.col(c)), F.lit(0)).cast("double") for c in SCORE_COLUMNS})
    featured = featured.withColumns(
        {
            "contact_intent_grade": F.coalesce("contact_intent_grade", F.lit("?")),
            "profile_fit": F.coalesce("profile_fit", F.lit("?")),
            "stage_now": F.coalesce("buying_stage", F.lit("?")),
            "split": F.when(F.col("next_stage").isNull(), "score").when((F.abs(F.xxhash64("crm_lead_id")) % 1000) < int(test_share * 1000), "test").otherwise("train"),
        }
    )
    # The indexers, the classifier and the scoring each read the features, which take far longer to make than to read.
    columns = ["crm_lead_id", "file_name", "line_no", "buying_stage", "next_stage", "split", *SCORE_COLUMNS, "recent_intent", "contact_intent_grade", "profile_fit", "stage_now"]
    featured = stored(featured.select(*columns))
    train = featured.filter((F.col("split") == "train") & F.col("next_stage").isNotNull())
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
        for c in ("contact_intent_grade", "profile_fit", "stage_now")
    ]
    label = StringIndexer(inputCol="next_stage", outputCol="label", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*SCORE_COLUMNS, "recent_intent", "contact_intent_grade_ix", "profile_fit_ix", "stage_now_ix"], outputCol="features")
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, family="multinomial")
    label_model = label.fit(train)
    model = Pipeline(stages=[*indexers, label_model, assemble, classifier]).fit(train)
    to_stage = IndexToString(inputCol="prediction", outputCol="predicted_stage", labels=label_model.labels)
    scored = to_stage.transform(model.transform(featured.withColumn("next_stage", F.coalesce("next_stage", F.lit(label_model.labels[0])))))
    scored = scored.withColumn("next_stage", F.when(F.col("split") == "score", None).otherwise(F.col("next_stage")))
    test = scored.filter(F.col("split") == "test")
    accuracy = test.agg(F.avg((F.col("predicted_stage") == F.col("next_stage")).cast("double"))).first()[0]
    return scored.select(
        "crm_lead_id",
        "file_name",
        "line_no",
        "buying_stage",
        "next_stage",
        "predicted_stage",
        "split",
        F.lit(accuracy).cast("double").alias("test_accuracy"),
    )


def intent_volume_anomaly(spark: SparkSession, tables_dir: str, threshold: float = 3.0, min_rows: int = 5) -> DataFrame:
    """Flag keyword-days whose research volume is far above the keyword's normal.

    A keyword's normal is the mean and standard deviation of its daily
    row counts over every day of the data's date range, days without rows
    counting as zero. Those zero days enter through the count of days in
    the range, so no keyword x day grid is built. Output: one row per
    keyword-day with rows, the keyword's mean and deviation, the z-score
    and ``is_anomaly`` (z above ``threshold`` and at least ``min_rows``).
    """
    apply_defaults(spark)
    rows = intent_rows(spark, tables_dir).withColumn("day", parse_date(F.col("date_researched"))).filter(F.col("day").isNotNull())
    daily = rows.groupBy("keyword_researched", "day").agg(F.count(F.lit(1)).alias("rows"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], "keyword_researched string, day date, rows bigint, mean double, stddev double, z_score double, is_anomaly boolean")
    days = (span["last"] - span["first"]).days + 1
    stats = daily.groupBy("keyword_researched").agg(F.sum("rows").alias("_s"), F.sum(F.col("rows") * F.col("rows")).alias("_s2"))
    stats = stats.select(
        "keyword_researched",
        (F.col("_s") / days).alias("mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.col("_s2") / days - (F.col("_s") / days) ** 2)).alias("stddev"),
    )
    scored = daily.join(stats, "keyword_researched").withColumn(
        "z_score", F.when(F.col("stddev") > 0, (F.col("rows") - F.col("mean")) / F.col("stddev")).otherwise(F.lit(0.0))
    )
    return scored.select(
        "keyword_researched",
        "day",
        F.col("rows").cast("bigint"),
        "mean",
        "stddev",
        "z_score",
        ((F.col("z_score") > threshold) & (F.col("rows") >= min_rows)).alias("is_anomaly"),
    )
