"""Enrollment yield: the chance that an offered applicant enrols.

One row per offered application is built from the export (first export row
for categorical fields; mean whole-number SAT/ACT composite and section
scores; scholar flags; number of distinct interests).  A Spark ML pipeline
(indexing, one-hot encoding, missing-value indicators, logistic regression) is trained on
a deterministic hash split of the applications and scores every offered
application.  Gender and race are deliberately not features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import whole_number
from ..functions.text import strip_text
from ..operators.dedupe import keep_first
from ..sources.tables import Tables

CATEGORICAL = ("applicant_type", "degree_level", "offered_waitlist_flag", "domestic")
NUMERIC = ("sat_comp", "sat_erws", "sat_mtss", "act_comp", "merit", "honors", "interests")
HOLDOUT_BUCKETS = 5  # one in five applications (by id hash) is held out for evaluation


def application_features(applications: DataFrame) -> DataFrame:
    """One row per offered application with model features and the enrolment label."""
    rows = applications.dropDuplicates(["export_row"]).filter(F.col("offer_flag") == 1)
    first = keep_first(rows.select("application_id", "student_id", "application_term", "applicant_type",
                                   "degree_level", "offered_waitlist_flag", "citizenship_country",
                                   "enrollment_flag", "export_row"),
                       ["application_id"], [F.col("export_row").asc()]).drop("export_row")
    score = whole_number("score").cast("double")

    def mean_score(test: str, comp: str):
        return F.avg(F.when((F.col("test_id") == test) & (F.col("test_component") == comp), score))

    agg = rows.groupBy("application_id").agg(
        mean_score("SAT I", "COMP").alias("sat_comp"), mean_score("SAT I", "ERWS").alias("sat_erws"),
        mean_score("SAT I", "MTSS").alias("sat_mtss"), mean_score("ACT", "COMP").alias("act_comp"),
        F.max((F.col("merit_scholar_flag") == "Y").cast("double")).alias("merit"),
        F.max((F.col("honors_scholar_flag") == "Y").cast("double")).alias("honors"),
        F.count_distinct(F.lower(strip_text("subject_area_interest"))).cast("double").alias("interests"))
    out = first.join(agg, "application_id")
    # missing scores become 0 with a missing-indicator feature beside them
    out = out.withColumns({**{f"{c}_f": F.coalesce(F.col(c), F.lit(0.0)) for c in NUMERIC},
                           **{f"{c}_na": F.col(c).isNull().cast("double") for c in NUMERIC}})
    domestic = F.when(F.col("citizenship_country").isNull(), "unknown") \
        .when(strip_text("citizenship_country") == "United States", "domestic").otherwise("international")
    return out.withColumn("domestic", domestic).withColumn(
        "label", (F.col("enrollment_flag") == "Y").cast("double"))


def holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64("application_id"), F.lit(HOLDOUT_BUCKETS))
    return df.filter(bucket != 0), df.filter(bucket == 0)


def yield_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC]
                          + [f"{c}_na" for c in NUMERIC], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.05)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def fit_yield_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training split (the held-out fifth is never seen)."""
    return yield_pipeline().fit(holdout(features)[0])


def train_yield_model(features: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on the training split; return the model and its held-out area under the ROC curve."""
    test = holdout(features)[1]
    model = fit_yield_model(features)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    return model, auc


def enrollment_yield_model(applications: DataFrame) -> DataFrame:
    """Every offered application with its enrolment probability and whether it was held out."""
    features = application_features(applications)
    model = fit_yield_model(features)
    bucket = F.pmod(F.xxhash64("application_id"), F.lit(HOLDOUT_BUCKETS))
    scored = model.transform(features)
    return scored.select("application_id", "student_id", "application_term",
                         F.col("label").cast("int").alias("enrolled"),
                         vector_to_array("probability")[1].alias("p_enroll"),
                         (bucket == 0).alias("held_out"))


def enrollment_yield_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_yield_model(Tables(spark, data_dir).applications)
