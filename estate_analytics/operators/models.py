"""Learned models on the deal and survey tables, trained with Spark ML.

Training is distributed (Spark ML aggregates gradients and tree statistics
across partitions); features are built with DataFrame expressions, so nothing
is collected to the driver but the fitted coefficients.

Each model holds out the rows whose id ends in 0, 1 or 2 (about 30%, fixed by
the id, so the split is repeatable and independent of partitioning) and trains
on the rest; the returned :class:`Fitted` carries the held-out rows for evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.dates import days_between, parse_iso_date
from estate_analytics.functions.keys import fresh_key
from estate_analytics.functions.text import words
from estate_analytics.schemas import ABANDONED, COMPLETED, OPEN_STATUSES
from estate_analytics.sources.layers import stored

HOLDOUT_DIGITS = ("0", "1", "2")
CATEGORY_BUCKETS = 1 << 16
FOLDS = 5
PRIOR_ROWS = 20.0


def is_holdout(id_col: str) -> Column:
    return F.substring(F.col(id_col), -1, 1).isin(*HOLDOUT_DIGITS)


def _category(c: str) -> Column:
    """Case- and space-insensitive category text; "(missing)" for null."""
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("(missing)"))


def _one_home_per_id(homes: DataFrame) -> DataFrame:
    """One feature row per property id (a reused id averages its records)."""
    return homes.groupBy("property_id").agg(
        F.min(_category("property_type")).alias("home_type"),
        F.min(_category("region")).alias("home_region"),
        F.avg("valuation").alias("home_valuation"),
    )


def _one_customer_per_id(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(
        F.min(_category("region")).alias("buyer_region"),
        F.min(_category("source_channel")).alias("buyer_channel"),
    )


def _deal_features(current: DataFrame, homes: DataFrame, customers: DataFrame | None) -> DataFrame:
    h = _one_home_per_id(homes).withColumn("_pid", fresh_key("property_id")).drop("property_id")
    out = current.join(h, current["property_id"] == h["_pid"], "left").drop("_pid")
    if customers is not None:
        c = _one_customer_per_id(customers).withColumn("_cid", fresh_key("customer_id")).drop("customer_id")
        out = out.join(c, out["customer_id"] == c["_cid"], "left").drop("_cid")
    return out.withColumns(
        {
            "solicitor": _category("solicitor_name"),
            "home_type": F.coalesce("home_type", F.lit("(missing)")),
            "home_region": F.coalesce("home_region", F.lit("(missing)")),
            "log_valuation": F.log1p(F.coalesce("home_valuation", F.lit(0.0))),
            "has_valuation": F.col("home_valuation").isNotNull().cast("double"),
            "start_month_of_year": F.month("start_date").cast("string"),
            "start_day": F.unix_date("start_date").cast("double"),
        }
    )


def _with_category_means(rows: DataFrame, categories: list[str]) -> DataFrame:
    """``rows`` with ``<category>_mean``: the mean label of training rows of that category.

    Trees keep every column of every row in memory, so a category takes one column, however
    many values it has. A training row gets the mean of the other folds, never its own label;
    any other row gets that of all. Means of few rows are drawn towards the overall mean.
    Categories are told apart by hash in :data:`CATEGORY_BUCKETS`, which bounds the tables
    joined here. ``rows`` has ``trains`` and, on training rows, ``label``.
    """
    fold = F.when(F.col("trains"), F.pmod(F.xxhash64("transaction_id"), F.lit(FOLDS))).otherwise(FOLDS)
    rows = rows.withColumn("_fold", fold.cast("int"))
    overall = rows.where("trains").agg(F.avg("label").alias("_overall"))
    rows = rows.crossJoin(F.broadcast(overall))
    for c in categories:
        bucket = F.pmod(F.xxhash64(c), F.lit(CATEGORY_BUCKETS))
        sums = rows.where("trains").groupBy(bucket.alias("_bucket"), "_fold").agg(F.sum("label").alias("total"), F.count("label").alias("n"))
        folds = F.explode(F.sequence(F.lit(0), F.lit(FOLDS))).alias("_for")
        others = sums.select("*", folds).where("_fold != _for").groupBy("_bucket", F.col("_for").alias("_fold")).agg(
            F.sum("total").alias("_total"), F.sum("n").alias("_n")
        )
        mean = (F.coalesce("_total", F.lit(0.0)) + PRIOR_ROWS * F.col("_overall")) / (F.coalesce("_n", F.lit(0)) + PRIOR_ROWS)
        rows = (
            rows.withColumn("_bucket", bucket)
            .join(F.broadcast(others), ["_bucket", "_fold"], "left")
            .withColumn(f"{c}_mean", mean)
            .drop("_bucket", "_total", "_n")
        )
    return rows.drop("_fold", "_overall")


@dataclass
class Fitted:
    """A fitted pipeline with its training and held-out rows, and the open deals to score."""

    model: PipelineModel
    train: DataFrame
    holdout: DataFrame
    open_deals: DataFrame | None = None


def _fit_trees(deals: DataFrame, categories: list[str], numeric: list[str], trees: Estimator) -> Fitted:
    """Fit ``trees`` on ``deals``, feature rows that have a ``label`` where the outcome is known.

    Boosting passes over its rows many times, so they are stored first.
    """
    known = F.col("label").isNotNull()
    held = is_holdout("transaction_id")
    used = deals.where(known | F.col("status").isin(*OPEN_STATUSES)).select(
        "transaction_id", "status", "label", *categories, *numeric, F.coalesce(known & ~held, F.lit(False)).alias("trains")
    )
    rows = stored(_with_category_means(stored(used, "deal-features"), categories), "deal-features")
    assembler = VectorAssembler(inputCols=[*(f"{c}_mean" for c in categories), *numeric], outputCol="features")
    train = rows.where("trains")
    model = Pipeline(stages=[assembler, trees]).fit(train)
    return Fitted(model, train, rows.where(known & held), rows.where(F.col("status").isin(*OPEN_STATUSES)).drop("label"))


# ---------------------------------------------------------------- abandonment

ABANDON_CATEGORIES = ["solicitor", "home_type", "home_region"]
ABANDON_NUMERIC = ["log_valuation", "has_valuation", "start_day"]


def fit_abandonment_model(
    current: DataFrame, homes: DataFrame, customers: DataFrame | None = None
) -> Fitted:
    """Gradient-boosted trees of abandonment (1) against completion (0) on closed
    deals. Dear homes, flats and some solicitors lose more deals, and among
    closed deals the recently started ones are more often abandoned (a
    completion takes longer than a withdrawal), so the start date is a feature."""
    closed = F.col("status").isin(ABANDONED, COMPLETED)
    deals = _deal_features(current, homes, None).withColumn("label", F.when(closed, (F.col("status") == ABANDONED).cast("double")))
    return _fit_trees(deals, ABANDON_CATEGORIES, ABANDON_NUMERIC, GBTClassifier(maxIter=40, maxDepth=3, seed=3))


def abandonment_probability(fitted: Fitted, rows: DataFrame) -> DataFrame:
    """``transaction_id, abandon_probability`` (and ``label`` when present)."""
    scored = fitted.model.transform(rows)
    keep = ["transaction_id"] + (["label"] if "label" in rows.columns else [])
    return scored.select(*keep, vector_to_array("probability")[1].alias("abandon_probability"))


def abandonment_risk(
    current: DataFrame, homes: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Every open deal (Started, Under Offer) with its probability of abandonment.

    The model uses the deal and its home only; ``customers`` is accepted so
    callers can pass the buyer table, but it is not joined."""
    fitted = fit_abandonment_model(current, homes, customers)
    return abandonment_probability(fitted, fitted.open_deals)


# ---------------------------------------------------------------- completion time

DAYS_CATEGORIES = ["solicitor", "home_type", "home_region", "start_month_of_year"]
DAYS_NUMERIC = ["log_valuation", "has_valuation", "start_day"]


def fit_completion_days_model(current: DataFrame, homes: DataFrame) -> Fitted:
    """Gradient-boosted trees with absolute loss (a conditional median) of the
    days from start to completion of completed deals."""
    done_on = parse_iso_date("completion_date")
    done = (F.col("status") == COMPLETED) & (done_on >= F.col("start_date"))
    deals = _deal_features(current, homes, None).withColumn("label", F.when(done, days_between(done_on, "start_date").cast("double")))
    trees = GBTRegressor(lossType="absolute", maxIter=40, maxDepth=4, stepSize=0.2, seed=11)
    return _fit_trees(deals, DAYS_CATEGORIES, DAYS_NUMERIC, trees)


def predicted_days(fitted: Fitted, rows: DataFrame) -> DataFrame:
    keep = ["transaction_id"] + (["label"] if "label" in rows.columns else [])
    return fitted.model.transform(rows).select(
        *keep, F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days")
    )


def completion_days(current: DataFrame, homes: DataFrame) -> DataFrame:
    """Every open deal with its predicted days from start to completion."""
    fitted = fit_completion_days_model(current, homes)
    return predicted_days(fitted, fitted.open_deals)


# ---------------------------------------------------------------- comment sentiment

HAS_LETTER = r"\p{L}"


def _comment_rows(csat: DataFrame) -> DataFrame:
    return csat.dropDuplicates().where(F.col("comment").rlike(HAS_LETTER)).withColumn(
        "tokens", words("comment")
    )


def fit_sentiment_model(csat: DataFrame, num_features: int = 1 << 18) -> Fitted:
    """Multinomial logistic regression of the score on TF-IDF of comment words."""
    rows = _comment_rows(csat).where(F.col("score").between(1, 5)).withColumn(
        "label", (F.col("score") - 1).cast("double")
    )
    train, holdout = rows.where(~is_holdout("survey_id")), rows.where(is_holdout("survey_id"))
    stages = [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.01),
    ]
    return Fitted(Pipeline(stages=stages).fit(train), train, holdout)


def predicted_scores(fitted: Fitted, rows: DataFrame) -> DataFrame:
    keep = ["survey_id", "transaction_id"] + (["score"] if "label" in rows.columns else [])
    return fitted.model.transform(rows).select(
        *keep, (F.col("prediction") + 1).cast("int").alias("predicted_score")
    )


def fill_missing_scores(csat: DataFrame) -> DataFrame:
    """Surveys whose score is missing or invalid, with a score predicted from
    the comment text (only where the comment has a letter)."""
    fitted = fit_sentiment_model(csat)
    missing = _comment_rows(csat).where(~F.coalesce(F.col("score").between(1, 5), F.lit(False)))
    return predicted_scores(fitted, missing)
