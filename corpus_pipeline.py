"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverpoint import llm
from coverpoint.llm import tables
from coverpoint.llm.frames import Workspace


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it classifies as toxic."""
    model = llm.fit_toxicity_model(
        docs, tables.read_toxicity_training_labels(spark, sf_dir)
    )
    return llm.drop_toxic(docs, model)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute `n_chars`. No rows are dropped."""
    cleaned = llm.remove_boilerplate(docs, host="source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates."""
    return llm.drop_near_duplicates(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return llm.drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return llm.pack_sequences(docs, tables.tokenizer_path(), tables.END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    workspace = Workspace(spark, "corpus")
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs
