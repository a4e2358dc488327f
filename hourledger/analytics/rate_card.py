"""Rate-card point classification and rate calibration based on the work log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    unhex,
    upper,
    when,
)

from hourledger.forms import HOURLY_POINT
from hourledger.functions.values import is_blank, is_positive
from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import latest_per_key
from hourledger.operators.quantiles import with_cumulative_weights
from hourledger.schemas import STANDARD_POINTS, WORK_LOG, Table
from hourledger.session import materialize
from hourledger.sources.folder import Tables, TableSource
from hourledger.sources.store import Store
from hourledger.sources.warehouse import open_tables

TRAINING_END = date(2025, 5, 15)
SMOOTHING = 0.1
# Sentinel token added to every text. It counts the examples per point and ensures each text is scored for every point.
START_TOKEN = "^"

WORD_COUNTS = Table(
    "models", "point_words", "word string, point string, examples bigint"
)
POINT_PRIORS = Table(
    "models", "point_priors", "point string, log_prior double, word_cost double"
)


def _get_latest_piece_rates(source: TableSource) -> DataFrame:
    """Return each piecework ``standard_point`` with the ratio of its latest version as ``card_ratio``."""
    points = source.read(STANDARD_POINTS).filter(col("standard_id") != HOURLY_POINT)
    latest_points = latest_per_key(
        points, ["standard_id"], ["active_from", "standard_point_id"]
    )
    return latest_points.selectExpr(
        "standard_id AS standard_point", "ratio AS card_ratio"
    )


def _tokenize_work_text() -> Column:
    """Split ``work_text`` into distinct, case-folded alphabetic tokens and append ``START_TOKEN``."""
    tokens = regexp_extract_all(lower(upper("work_text")), lit(r"\p{L}+"), 0)
    return array_append(sort_array(array_distinct(tokens)), START_TOKEN)


def train_point_model(examples: DataFrame, model_store: Store) -> None:
    """Train multinomial naive Bayes to predict ``logged_point`` from ``work_text`` and publish it as two tables.

    Training is a single counting pass, with no limit on vocabulary size.
    """
    occurrences = examples.select(
        explode(_tokenize_work_text()).alias("word"), col("logged_point").alias("point")
    )
    counts = model_store.replace(
        WORD_COUNTS,
        occurrences.groupBy("word", "point").agg(count("*").alias("examples")),
    )
    vocab_size = counts.agg(count_distinct("word")).scalar()
    log_prior = log(F.sum(when(col("word") == START_TOKEN, col("examples")))).alias(
        "log_prior"
    )
    points = counts.groupBy("point").agg(log_prior, F.sum("examples").alias("words"))
    model_store.replace(
        POINT_PRIORS,
        points.withColumn("word_cost", log(col("words") / SMOOTHING + vocab_size)),
    )
    model_store.publish()


def with_suggested_point(entries: DataFrame, model_store: Store) -> DataFrame:
    """Add ``suggested_point`` and its ``confidence``; both are null if the model had no training examples.

    Each distinct token set is scored once. Every in-vocabulary token subtracts ``word_cost`` from each point's log
    score and adds a smoothed log count for the points it co-occurred with. Out-of-vocabulary tokens are ignored.
    """
    text_key = unhex(sha2(array_join(_tokenize_work_text(), " "), 256)).alias(
        "text_key"
    )
    texts = materialize(
        entries.select("work_text")
        .distinct()
        .select(text_key, _tokenize_work_text().alias("words"))
        .distinct()
    )
    counts_by_word = (
        model_store.read(WORD_COUNTS)
        .groupBy("word")
        .agg(collect_list(struct("point", "examples")).alias("seen"))
    )
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matched_words = lookup_join(
        texts.select("text_key", explode("words").alias("word")),
        counts_by_word,
        ["word"],
    )
    score_terms = (
        matched_words.repartition(num_partitions, "text_key")
        .select("text_key", posexplode("seen"))
        .groupBy("text_key", col("col.point").alias("point"))
        .agg(
            F.sum(log1p(col("col.examples") / SMOOTHING)).alias("earned"),
            expr("count_if(pos = 0) AS firsts"),
        )
        .join(
            broadcast(model_store.read(POINT_PRIORS)), "point"
        )  # one row per rate-card point
    )
    text_window = Window.partitionBy("text_key")
    score = (
        col("log_prior")
        + col("earned")
        - F.sum("firsts").over(text_window) * col("word_cost")
    )
    scored = score_terms.withColumn("score", score).withColumn(
        "lag", F.max("score").over(text_window) - col("score")
    )
    suggestions = scored.groupBy("text_key").agg(
        F.min(when(col("lag") < 1e-9, col("point"))).alias("suggested_point"),
        F.round(1 / F.sum(exp(-col("lag"))), 6).alias("confidence"),
    )
    keyed_entries = entries.select("*", text_key).drop("work_text")
    return lookup_join(
        keyed_entries, materialize(suggestions), ["text_key"], "left"
    ).drop("text_key")


def suggest_standard_point(
    spark: SparkSession,
    tables: Tables,
    training_end: date = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Suggest a rate-card point for piecework from its description.

    Trains on entries with a known point that were received before ``training_end``, saves the model to
    ``model_dir``, and scores all other piecework with the saved model.
    """
    source = open_tables(spark, tables)
    entries = source.read(WORK_LOG).filter(
        is_positive("amount_sheets") & ~is_blank("work_text")
    )
    known_points = _get_latest_piece_rates(source).select(
        "standard_point", col("standard_point").alias("logged_point")
    )
    entries = entries.select("log_id", "received_on", "standard_point", "work_text")
    entries = lookup_join(entries, known_points, ["standard_point"], "left")
    is_training_row = col("logged_point").isNotNull() & (
        col("received_on") < training_end
    )
    model_store = Store.at(spark, model_dir)
    train_point_model(entries.filter(is_training_row), model_store)
    scored = with_suggested_point(
        entries.filter(~is_training_row), model_store.reopen()
    )
    return scored.select("log_id", "logged_point", "suggested_point", "confidence")


def calibrate_rates(
    spark: SparkSession, tables: Tables, min_entries: int = 5
) -> DataFrame:
    """Fit the actual hours per sheet for each point from entries that report both hours and sheets.

    The fit minimizes absolute error, so it is robust to order-of-magnitude typos. The solution is the lower
    median of hours per sheet, weighted by sheet count, and is computed exactly without iteration.
    """
    source = open_tables(spark, tables)
    point_key = ["standard_point"]
    sheets = col("amount_sheets")
    hours = col("amount_hours")
    entry_count = col("count")
    observations = source.read(WORK_LOG).filter(
        is_positive("amount_sheets") & is_positive("amount_hours")
    )
    amount_cols = ["amount_sheets", "amount_hours"]
    counts = observations.groupBy(*point_key, *amount_cols).count()
    observations = materialize(
        lookup_join(
            counts,
            _get_latest_piece_rates(source),
            point_key,
            salt_by=amount_cols,
            probe=observations,
        )
    )
    rates = observations.groupBy(*point_key, (hours / sheets).alias("pace")).agg(
        F.sum(sheets * entry_count).alias("sheets")
    )
    # The tolerance prevents floating-point error from selecting the upper median when the weights split exactly in half.
    reaches_median = col("cumulative") >= col("total") * (0.5 - 1e-13)
    candidates = with_cumulative_weights(rates, point_key, "pace", "sheets").filter(
        reaches_median
    )
    return (
        observations.join(
            materialize(
                candidates.groupBy(*point_key).agg(F.min("pace").alias("fitted_ratio"))
            ),
            point_key,
        )
        .groupBy(
            col("standard_point").alias("standard_id"), "fitted_ratio", "card_ratio"
        )
        .agg(
            F.sum(entry_count).alias("entries"),
            (
                F.sum(F.abs(hours - col("fitted_ratio") * sheets) * entry_count)
                / F.sum(entry_count)
            ).alias("mean_abs_error"),
        )
        .filter(col("entries") >= min_entries)
        .select(
            "standard_id", "entries", "fitted_ratio", "mean_abs_error", "card_ratio"
        )
    )
