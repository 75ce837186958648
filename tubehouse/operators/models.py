"""Learned models over landed data: comment spam scores and view growth.

Both train with Spark ML on features computed by Spark expressions, save
the fitted pipeline under a folder the caller names, and score every row
of their input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Labelled threads whose id hashes into this fifth are held out for evaluation.
HOLDOUT_FOLDS = 5
HOLDOUT_FOLD = 0

def holdout(comment_id) -> F.Column:
    return F.pmod(F.xxhash64(comment_id), F.lit(HOLDOUT_FOLDS)) == HOLDOUT_FOLD


def thread_features(threads: DataFrame) -> DataFrame:
    """One row per distinct thread id with its own fields as model inputs (moderation status excluded)."""
    one = threads.where(F.col("comment_id").isNotNull()).groupBy("comment_id").agg(
        F.first("text_original", ignorenulls=True).alias("text"),
        F.first("comment_author", ignorenulls=True).alias("author"),
        F.max("like_count").alias("likes"),
        F.max("reply_count").alias("replies"),
        F.max(F.col("commenter").isNull().cast("int")).alias("no_author_channel"),
        F.first("commenter", ignorenulls=True).alias("commenter"),
        F.max("moderation_status").alias("moderation_status"),
    )
    text = F.coalesce("text", F.lit(""))
    n_chars = F.length(text)
    return one.select(
        "comment_id",
        "moderation_status",
        # The author's channel id joins the words as one token, so repeat offenders are learned.
        F.concat_ws(" ", text, F.concat(F.lit("authorid_"), F.coalesce("commenter", F.lit("none")))).alias("text"),
        F.log1p(n_chars.cast("double")).alias("log_chars"),
        F.log1p(F.coalesce("likes", F.lit(0)).cast("double")).alias("log_likes"),
        F.log1p(F.coalesce("replies", F.lit(0)).cast("double")).alias("log_replies"),
        F.col("no_author_channel").cast("double").alias("no_author_channel"),
        text.rlike(r"https?://").cast("double").alias("has_link"),
        (F.length(F.regexp_replace(text, r"[^!]", "")) / F.greatest(n_chars, F.lit(1))).alias("bang_share"),
        (F.length(F.regexp_replace(text, r"[^A-Z]", "")) / F.greatest(n_chars, F.lit(1))).alias("upper_share"),
        F.length(F.regexp_replace(text, r"[\x{0000}-\x{FFFF}]", "")).cast("double").alias("astral_chars"),
        F.coalesce(F.col("author"), F.lit("")).rlike(r"[0-9]{3,}$").cast("double").alias("author_digits"),
    )


NUMERIC = ["log_chars", "log_likes", "log_replies", "no_author_channel", "has_link", "bang_share",
           "upper_share", "astral_chars", "author_digits"]


def spam_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\s\p{Z}]+|[^\p{L}\p{N}:/._]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
            VectorAssembler(inputCols=["tfidf", *NUMERIC], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.1),
        ]
    )


def train_spam_model(threads: DataFrame, model_dir: str) -> tuple[DataFrame, PipelineModel, float]:
    """Fit on labelled threads outside the held-out fifth; return scores, model and held-out AUC."""
    feats = thread_features(threads)
    label = F.when(F.col("moderation_status") == "likelySpam", 1.0).when(
        F.col("moderation_status") == "published", 0.0
    )
    data = feats.withColumn("label", label).checkpoint()
    labelled = data.where(F.col("label").isNotNull())
    train = labelled.where(~holdout("comment_id"))
    test = labelled.where(holdout("comment_id"))
    model = spam_pipeline().fit(train)
    model.write().overwrite().save(f"{model_dir}/pipeline")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    auc = float(evaluator.evaluate(model.transform(test)))
    scores = model.transform(data).select(
        "comment_id", vector_to_array("probability").getItem(1).alias("spam_score")
    )
    return scores, model, auc


def save_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    rows = [(k, float(v)) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").write.mode("overwrite").parquet(path)


# ----------------------------------------------------------- view growth

def growth_pairs(valid_videos: DataFrame) -> DataFrame:
    """Consecutive valid harvests of each video: views before and after, days between, age at the first."""
    per_harvest = valid_videos.groupBy("video_id", "harvest_id").agg(
        F.first("harvested_at").alias("t"),
        F.max("view_count").alias("views"),
        F.first("published_at").alias("published_at"),
    )
    w = Window.partitionBy("video_id").orderBy("t", "harvest_id")
    nxt = per_harvest.select(
        "video_id", "t", "views", "published_at",
        F.lead("t").over(w).alias("t2"), F.lead("views").over(w).alias("views2"),
    ).where(F.col("t2").isNotNull())
    days = (F.unix_micros("t2") - F.unix_micros("t")) / F.lit(86_400_000_000)
    age = (F.unix_micros("t") - F.unix_micros(F.col("published_at").cast("timestamp"))) / F.lit(86_400_000_000)
    return nxt.select(
        "video_id",
        F.log1p(F.col("views").cast("double")).alias("log_views"),
        F.log1p(F.greatest(age, F.lit(0.0))).alias("log_age_days"),
        days.alias("days"),
        ((F.log1p(F.col("views2").cast("double")) - F.log1p(F.col("views").cast("double"))) / days).alias("rate"),
    ).where(F.col("days") > 0)


def fit_growth(pairs: DataFrame) -> PipelineModel | None:
    """Daily log-growth of views as a linear function of log views and log age; None without pairs."""
    if pairs.limit(1).count() == 0:
        return None
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["log_views", "log_age_days"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="rate", regParam=0.01),
        ]
    )
    return pipe.fit(pairs)


def project_views(latest: DataFrame, model: PipelineModel | None, as_of: F.Column) -> DataFrame:
    """Project each video's latest views to ``as_of`` with the fitted daily growth rate (0 without a model)."""
    days = (F.unix_micros(as_of) - F.unix_micros("harvested_at")) / F.lit(86_400_000_000)
    age = (F.unix_micros("harvested_at") - F.unix_micros(F.col("published_at").cast("timestamp"))) / F.lit(86_400_000_000)
    feats = latest.select(
        "video_id", "harvested_at", "view_count", "harvests",
        F.log1p(F.col("view_count").cast("double")).alias("log_views"),
        F.log1p(F.greatest(age, F.lit(0.0))).alias("log_age_days"),
        days.alias("days_ahead"),
    )
    if model is None:
        scored = feats.withColumn("prediction", F.lit(0.0))
    else:
        scored = model.transform(feats)
    projected = F.expm1(F.col("log_views") + F.greatest(F.col("prediction"), F.lit(0.0)) * F.col("days_ahead"))
    return scored.select(
        "video_id", "harvested_at", "harvests", "view_count", "days_ahead",
        F.col("prediction").alias("daily_log_growth"),
        F.round(projected).cast("bigint").alias("projected_views"),
    )

