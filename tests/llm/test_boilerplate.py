import pytest
from pyspark.sql import functions as F

from coverpoint.llm import remove_boilerplate
from coverpoint.runtime import MAX_BROADCAST_VALUES, create_small_df
from tests.llm.corpus import collect_column


@pytest.mark.parametrize(
    "limits", [{}, {MAX_BROADCAST_VALUES: 0}], ids=["broadcast", "shuffled"]
)
def test_removes_only_lines_repeated_across_pages_of_same_host(
    spark, configure, limits
):
    configure(limits | {"spark.sql.autoBroadcastJoinThreshold": -1})
    # Synthetic pages as (host, input text, expected text).
    pages = [
        ("shop", "Menu\none\n\nhalf\n Menu\r\n", "one\n\nhalf\n"),
        ("shop", "Menu\n\nhalf", "\nhalf"),
        ("shop", "Menu", ""),
        ("shop", "echo\necho\necho\necho\n\nmenu", "echo\necho\necho\necho\n\nmenu"),
        ("blog", "Menu\npost", "Menu\npost"),
    ]
    rows = [
        (i, f"https://{host}.example/{i}", text)
        for i, (host, text, _) in enumerate(pages)
    ]
    docs = create_small_df(spark, rows, "doc_id long, url string, text string")
    cleaned_df = remove_boilerplate(
        docs, F.try_parse_url("url", F.lit("HOST")), 0.5, min_pages=2
    )
    assert cleaned_df.columns == docs.columns
    assert collect_column(cleaned_df, "text") == [expected for *_, expected in pages]
