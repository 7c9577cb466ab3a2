"""Input tables, holdout splits and the tokenizer path for the text jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC32 of `doc_id` as a decimal string, modulo `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def is_language_holdout() -> Column:
    return assign_fold(4) == 2


def is_toxicity_holdout() -> Column:
    return assign_fold(5) == 0


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(
        ~is_toxicity_holdout()
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
