"""Queries that run the operators with production settings on a directory of ``<table>.parquet`` corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    every,
    exists,
    length,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from hourledger.llm.chat import ChatTemplate, format_chats
from hourledger.llm.chosen_path import ChosenPathConfig, cluster_near_duplicates
from hourledger.llm.decontamination import find_contamination
from hourledger.llm.line_dedup import SpanDedupConfig, remove_duplicate_spans
from hourledger.llm.pieces import encode_pieces
from hourledger.llm.quality import score_quality
from hourledger.llm.sharding import write_shards
from hourledger.llm.token_frames import read_token_frames, write_token_frames
from hourledger.llm.tokenizing import TextEncoder, read_tokenizer_file
from hourledger.llm.vector_dedup import cluster_near_duplicate_vectors
from hourledger.session import scratch_dir

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, returning the cleaned text and removed spans."""
    config = SpanDedupConfig()
    deduplicated_df = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), config
    )
    return deduplicated_df.select(
        "doc_id",
        exists("removed", lambda span: span["n_words"] >= config.stretch_words).alias(
            "has_repeated_passage"
        ),
        aggregate(
            "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ).alias("removed_chars"),
        "removed",
        "text",
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        ChosenPathConfig(shingle_words=4, threshold=0.8),
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as seekable token files, and read back each document's offset, length and checksum."""
    output_dir = scratch_dir(spark, "tokens")
    encoder = TextEncoder(spark, read_tokenizer_file(WORD_VOCABULARY, tokenizer_dir))
    write_token_frames(
        read_table(spark, data_dir, "documents"), output_dir, encoder, END_OF_DOCUMENT
    )
    tokens_df = read_token_frames(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Return a predicate matching the third of ids whose labels are held out to evaluate the quality filter."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        read_tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.93."""
    return cluster_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, n_shards: int = NUM_SHARDS
) -> DataFrame:
    """Write the corpus in shards, and read back each document with its shard."""
    return write_shards(
        read_table(spark, data_dir, "documents"),
        scratch_dir(spark, "shards"),
        range(n_shards),
    )


def chat_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``conversations``, then hash the turns and loss-bearing text parsed back from each.

    ``in_order`` is true if all turns were allowed, and ``complete`` if the last turn may end a conversation.
    SHA-256 has no partial aggregation, so unlike the formatting step this collects each conversation into one row.
    """
    segments = sort_array(
        collect_list(struct("position", "part", "text", "loss"))
    ).alias("segments")
    validity_flags = every("in_order").alias("in_order"), max_by(
        "may_end", "position"
    ).alias("complete")
    chats_df = (
        format_chats(conversations, template)
        .groupBy("conv_id")
        .agg(segments, *validity_flags)
    )
    formatted_text = array_join("segments.text", "")
    loss_text = array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    chats_df = chats_df.withColumns(
        {
            "turns": template.parsed(formatted_text),
            "trained": template.unescaped(loss_text),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return chats_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted_text).cast("bigint").alias("formatted_chars"),
        "in_order",
        "complete",
    )
