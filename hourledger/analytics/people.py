"""Employee models: attrition prediction and work profile clustering."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    substring_index,
    transform,
    xxhash64,
    zip_with,
)

from hourledger.operators.keyed import union_all
from hourledger.operators.scd2 import is_active_on, is_open
from hourledger.schemas import EMPLOYEES, Table
from hourledger.session import truncate_lineage, materialize, run_concurrently
from hourledger.sources.folder import Tables
from hourledger.sources.store import publish_table
from hourledger.star import Star

SCORING_DATE = date(2024, 7, 1)
NUM_FOLDS = 5

MEAN_PROFILES = Table("models", "work_profiles")
PROFILES_PER_PARTITION = 500_000
MIN_PARTITIONS = 8


def build_attrition_features(star: Star, day: date) -> DataFrame:
    """Build the ``has_left`` label and point-in-time ``features`` for each employee active on ``day``.

    The features are log-transformed tenure, version count, entries per day and days since the last entry,
    plus a flag for employees with no entries.
    """
    as_of_date = lit(day)
    has_started = col("active_from") <= day
    employment = (
        star.source.read(EMPLOYEES)
        .groupBy("service_number")
        .agg(
            bool_or(is_active_on(day)).alias("is_employed"),
            (~bool_or(is_open())).alias("has_left"),
            F.min("active_from").alias("hired"),
            count_if(has_started).alias("versions"),
        )
        .filter("is_employed")
    )
    prior_dates = star.dates.filter(col("calendar_date") < day)
    activity = (
        star.facts.join(prior_dates, "date_id")
        .groupBy("emp_id")
        .agg(count("*").alias("entries"), F.max("calendar_date").alias("last_entry"))
        .join(star.employees, "emp_id")
        .groupBy("service_number")
        .agg(F.sum("entries").alias("entries"), F.max("last_entry").alias("last_entry"))
    )
    observation_start = greatest(
        "hired", prior_dates.agg(F.min("calendar_date")).scalar()
    )
    features = array(
        log(datediff(as_of_date, "hired") + 90),
        log("versions"),
        log(
            (coalesce("entries", lit(0)) + 1)
            / (datediff(as_of_date, observation_start) + 7)
        ),
        log1p(datediff(as_of_date, coalesce("last_entry", observation_start))),
        isnull("entries").cast("double"),
    )
    return employment.join(activity, "service_number", "left").select(
        "service_number", "has_left", array_to_vector(features).alias("features")
    )


def attrition_risk(
    spark: SparkSession, tables: Tables, day: date = SCORING_DATE
) -> DataFrame:
    """Return each employee's attrition probability from features as of ``day``, along with the actual outcome.

    Predictions are out-of-fold to prevent label leakage: employees are hashed into folds, and each fold is scored
    by a logistic regression trained on the others.
    """
    employees = materialize(
        build_attrition_features(Star.at(spark, tables), day).withColumns(
            {
                "fold": pmod(xxhash64("service_number"), lit(NUM_FOLDS)),
                "label": col("has_left").cast("double"),
            }
        )
    )
    label_counts = employees.groupBy("fold", "has_left").count().collect()

    def score_fold(fold: int) -> DataFrame:
        holdout = employees.filter(col("fold") == fold)
        train_counts = [row for row in label_counts if row.fold != fold]
        num_train = sum(row["count"] for row in train_counts)
        num_positive = sum(row["count"] for row in train_counts if row.has_left)
        if 0 < num_positive < num_train:
            model = LogisticRegression(regParam=0.01).fit(
                employees.filter(col("fold") != fold)
            )
            risk = F.round(_predict_probability(model), 6)
        else:  # fitting needs both classes, so fall back to the smoothed base rate
            risk = lit((num_positive + 1) / (num_train + 2))
        return holdout.select("service_number", "has_left", risk.alias("risk"))

    return union_all(
        run_concurrently(
            spark, *(partial(score_fold, fold) for fold in range(NUM_FOLDS))
        )
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the probability of label 1 directly from the model's coefficients and intercept.

    ``transform`` would send the training summary to the tasks. The summary references the Spark session, which
    is not serializable once any of its jobs has used an ``Observation``.
    """
    features = vector_to_array("features")
    margin = sum(
        features[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-(margin + model.intercept)))


def build_work_profiles(star: Star) -> tuple[DataFrame, list[str]]:
    """Return each employee's ``entries`` and ``profile``, along with the sorted rate-card chapters.

    ``profile`` holds the employee's share of entries per chapter, in the same order as the chapter list.
    """
    points = star.points.withColumn("chapter", substring_index("standard_id", ".", 1))
    chapters = sorted(
        row.chapter for row in points.select("chapter").distinct().collect()
    )
    chapter_counts = map_from_entries(collect_list(struct("chapter", "count")))
    shares = transform(
        lit(chapters).cast("array<string>"),
        lambda chapter: coalesce(col("per_chapter")[chapter], lit(0)) / col("entries"),
    )
    profiles = (
        star.joined(star.amounts, points)
        .groupBy("emp_id", "chapter")
        .count()
        .join(star.employees, "emp_id")
        .groupBy("service_number", "chapter")
        .agg(F.sum("count").alias("count"))
        .groupBy("service_number")
        .agg(F.sum("count").alias("entries"), chapter_counts.alias("per_chapter"))
        .select("service_number", "entries", shares.alias("profile"))
    )
    return profiles, chapters


def work_profile_clusters(
    spark: SparkSession,
    tables: Tables,
    clusters: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster employees by their mix of rate-card chapters using k-means, and write the cluster centroids.

    Returns each employee's cluster and Euclidean distance to its centroid.
    """
    profiles, chapters = build_work_profiles(Star.at(spark, tables))
    profiles = materialize(profiles)
    num_profiles = profiles.count()
    # k-means initialization depends on partitioning and row order, so fix both to make the clusters reproducible.
    repartitioned = profiles.repartition(
        max(num_profiles // PROFILES_PER_PARTITION, MIN_PARTITIONS), "service_number"
    )
    vectors = truncate_lineage(
        repartitioned.sortWithinPartitions("service_number").withColumn(
            "features", array_to_vector("profile")
        )
    )
    if num_profiles:
        clustered = (
            KMeans(k=clusters, seed=1, predictionCol="cluster_no")
            .fit(vectors)
            .transform(vectors)
        )
    else:
        clustered = vectors.withColumn("cluster_no", lit(0))
    centroids = clustered.groupBy("cluster_no").agg(
        count("*").alias("employees"),
        lit(chapters).cast("array<string>").alias("chapters"),
        vector_to_array(Summarizer.mean(col("features"))).alias("mean_profile"),
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(
        publish_table(MEAN_PROFILES, centroids, output_dir), "cluster_no"
    ).select("service_number", "entries", "cluster_no", distance.alias("distance"))
