"""Predefined jobs, each applying one text operator to all documents in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverpoint.llm import tables
from coverpoint.llm.boilerplate import remove_boilerplate
from coverpoint.llm.decontamination import flag_contamination
from coverpoint.llm.frames import sanitize_text
from coverpoint.llm.jaccard import jaccard_components
from coverpoint.llm.language import fit_language_model, identify_languages
from coverpoint.llm.packing import pack_sequences
from coverpoint.llm.repeats import remove_repeats
from coverpoint.llm.sharding import shuffle_into_shards
from coverpoint.llm.token_counts import count_tokens
from coverpoint.llm.toxicity import fit_toxicity_model, score_toxicity

TOKEN_LIMIT = 1024
N_SHARDS = 24
_ID_BYTES = 8


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    clustered = jaccard_components(
        tables.read_documents(spark, data_dir), n=4, threshold=0.85
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 1,024 tokens."""
    return count_tokens(
        tables.read_documents(spark, data_dir), tables.tokenizer_path()
    ).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, then label all documents."""
    docs = tables.read_documents(spark, data_dir).withColumn(
        "held_out", tables.is_language_holdout()
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out the manual labels of 20% from training."""
    docs = tables.read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, tables.read_toxicity_training_labels(spark, data_dir)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        tables.is_toxicity_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of a source's documents, and in at least three."""
    cleaned = remove_boilerplate(
        tables.read_documents(spark, data_dir), count_as="n_removed_lines"
    )
    return cleaned.select("doc_id", "source", "text", "n_removed_lines")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with substituted values."""
    flagged = flag_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "matched_tokens", "reparameterized"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and summarize the result per document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(tables.read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position, size and checksum in 24 shuffled shards of equal row count."""
    return shuffle_into_shards(tables.read_documents(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and report the position of each chunk."""
    chunks = pack_sequences(
        tables.read_documents(spark, data_dir),
        tables.tokenizer_path(),
        tables.END_OF_DOCUMENT_ID,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
