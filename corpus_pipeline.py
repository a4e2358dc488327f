"""Pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the
last preserve their input columns, regardless of their names. Empty input produces empty output, and texts are
never truncated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from hourledger.llm.chosen_path import drop_near_duplicates
from hourledger.llm.decontamination import drop_contaminated
from hourledger.llm.line_dedup import SpanDedupConfig, remove_duplicate_spans
from hourledger.llm.pieces import encode_pieces
from hourledger.llm.quality import drop_low_quality
from hourledger.llm.queries import PIECE_MODEL, read_table, training_labels
from hourledger.llm.tokenizing import read_tokenizer_file
from hourledger.session import materialize

# Only remove passage-length duplicates. A single repeated line, such as a licence notice, is valid content.
PASSAGE_DEDUP_CONFIG = SpanDedupConfig(min_words=SpanDedupConfig().stretch_words)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is treated as empty, and identical texts get the same result."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest id in each cluster and one row per id.

    Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, then update ``n_chars`` and drop documents left blank.

    Null and empty texts pass through unchanged. Rows with the same id and text get the same result.
    """
    deduped = remove_duplicate_spans(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest")),
        PASSAGE_DEDUP_CONFIG,
    )
    has_removed_spans = size("removed") > 0

    def build_output_column(name: str) -> Column:
        if name == "n_chars":
            return when(
                has_removed_spans, length("text").cast(docs.schema[name].dataType)
            ).otherwise(col("rest")[name])
        return col("text") if name == "text" else col("rest")[name]

    retained_docs = deduped.filter(~has_removed_spans | col("text").rlike(r"\S"))
    return retained_docs.select(
        *(build_output_column(name).alias(name) for name in docs.columns)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with a round-trip check. Null and empty texts produce no tokens."""
    return encode_pieces(docs, read_tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
