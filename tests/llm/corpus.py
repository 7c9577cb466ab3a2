"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coverpoint.runtime import create_small_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def random_words(
    n: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(n: int, seed: object, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(random_words(n, seed, syllables))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
