"""Graph analysis of the relationships between employees and topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    min_by,
    replace,
    struct,
    when,
)

from hourledger.forms import NO_TOPIC
from hourledger.functions.values import is_blank
from hourledger.operators.components import connected_components
from hourledger.operators.joins import lookup_join
from hourledger.operators.similarity import (
    find_single_edit_edges,
    find_overlapping_sets,
)
from hourledger.schemas import WORK_LOG
from hourledger.session import materialize
from hourledger.sources.folder import Tables
from hourledger.star import Star

# A main topic accounts for at least 1/N of an employee's facts, so each employee has at most N main topics.
MAIN_TOPIC_SHARE_DIVISOR = 4


def _with_component_root(
    df: DataFrame, components: DataFrame, node_col: str
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return materialize(joined.withColumn("root", coalesce("root", node_col)))


def work_teams(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group employees transitively linked by shared main topics into teams, labelled by lowest service number.

    The graph uses topics as nodes, linked by shared employees, to avoid generating all employee pairs for a large topic.
    """
    topic_counts = materialize(
        Star.at(spark, tables).totals("service_number", "topic").drop("hours")
    )
    totals = topic_counts.groupBy("service_number").agg(F.sum("entries").alias("total"))
    is_main_topic = (col("entries") * MAIN_TOPIC_SHARE_DIVISOR >= col("total")) & (
        col("topic") != NO_TOPIC
    )
    employees = materialize(
        lookup_join(topic_counts, totals, ["service_number"])
        .groupBy("service_number")
        .agg(collect_list(when(is_main_topic, col("topic"))).alias("main_topics"))
        .withColumn("topic", array_min("main_topics"))
    )
    edges = employees.select("topic", explode("main_topics").alias("other"))
    members = _with_component_root(
        employees.drop("main_topics"),
        connected_components(edges, "topic", "other"),
        "topic",
    )
    teams = members.groupBy("root").agg(
        F.min("service_number").alias("team"), count("*").alias("team_size")
    )
    return lookup_join(members, teams, ["root"], "left").select(
        "service_number",
        coalesce("team", "service_number").alias("team"),
        coalesce("team_size", lit(1)).alias("team_size"),
    )


def topic_spelling_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group spelling variants of manually entered topics, using the most frequent as the canonical name.

    Spellings are grouped if they are transitively linked by single-character edits, ignoring case and spaces.
    """
    star = Star.at(spark, tables)
    logged_topics = star.source.read(WORK_LOG).select("topic", lit(1).alias("entries"))
    spellings = materialize(
        logged_topics.unionByName(star.topics.select("topic", lit(0).alias("entries")))
        .filter(~is_blank("topic"))
        .groupBy("topic")
        .agg(F.sum("entries").alias("entries"))
        .withColumn("form", replace(lower("topic"), lit(" ")))
    )
    edges = find_single_edit_edges(spellings.select("form").distinct(), "form")
    members = _with_component_root(
        spellings, connected_components(edges, "text", "other"), "form"
    )
    groups = members.groupBy("root").agg(
        min_by("topic", struct(-col("entries"), "topic")).alias("canonical_topic"),
        count("*").alias("group_size"),
    )
    return lookup_join(members, groups, ["root"]).select(
        "topic", "entries", "canonical_topic", "group_size"
    )


def topic_staff_overlap(
    spark: SparkSession, tables: Tables, min_shared: int = 3
) -> DataFrame:
    """Return topic pairs sharing at least ``min_shared`` employees, with the Jaccard similarity of their staff."""
    staff = Star.at(spark, tables).totals("topic", "service_number")
    return find_overlapping_sets(
        staff, "topic", "service_number", min_shared
    ).selectExpr(
        "first AS topic_a",
        "second AS topic_b",
        "shared AS shared_staff",
        "shared / combined AS overlap",
    )
