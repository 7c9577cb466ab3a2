"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest

from coverpoint.llm import drop_contaminated, flag_contamination
from coverpoint.runtime import MAX_BROADCAST_VALUES, create_small_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents_df, random_text

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then meets {} at the old bridge. "
    "How far has {} gone after walking the same {} {} back home?"
).format
BENCHMARK_QUESTION = QUESTION_TEMPLATE("Ann", 12, "km", "Bob", "Ann", 12, "km")
SHORT_QUESTION = "which große river flows through town"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, SHORT_QUESTION),
    (3, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (4, None),
]
# Each case is (passage, matching item IDs, whether its slot values differ from the item's).
CASES = [
    (BENCHMARK_QUESTION, [1], False),
    (BENCHMARK_QUESTION.upper().replace(" ", "!!\n"), [1], False),
    (BENCHMARK_QUESTION.lower(), [1], False),
    (QUESTION_TEMPLATE("Zoë", "3.5", "miles", "Kim", "Zoë", "3.5", "miles"), [1], True),
    (QUESTION_TEMPLATE("Bob", "nine", "m", "Ann", "Bob", "nine", "m"), [1], True),
    (QUESTION_TEMPLATE("Zoë", 7, "km", "Kim", "Zoë", 8, "km"), [], False),
    (QUESTION_TEMPLATE("Zoë", 7, "km", "Zoë", "Zoë", 7, "km"), [], False),
    (QUESTION_TEMPLATE("Ann", 12, "km", "Bob", "Ann", 8, "km"), [1], False),
    (" ".join(BENCHMARK_QUESTION.split()[3:16]), [1], False),
    (" ".join(BENCHMARK_QUESTION.split()[3:15]), [], False),
    (f"{SHORT_QUESTION.upper()} {BENCHMARK_QUESTION}", [1, 2], False),
    (" ".join(map(str, range(40))), [3], False),
    (" ".join(map(str, range(40, 80))), [], False),
]
MEAN_QUESTION = "What is the mean of 12, 15, 18, 22, 27, 31, 36, 40, 44, 52?"
AGE_QUESTION = (
    "Who was older, George Washington, John Adams, Thomas Jefferson or James Madison?"
)


@pytest.fixture
def docs(spark):
    texts = [
        f"{random_text(20, i)} {case[0]} {random_text(i, 0)}"
        for i, case in enumerate(CASES)
    ]
    return make_documents_df(spark, texts)


@pytest.mark.parametrize(
    "limits", [{}, {MAX_BROADCAST_VALUES: 0}], ids=["broadcast", "shuffled"]
)
def test_flags_passages_with_consistent_slot_values(spark, docs, configure, limits):
    configure(limits | {"spark.sql.autoBroadcastJoinThreshold": -1})
    flagged_df = flag_contamination(
        docs, create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )
    assert_rows_equal(
        flagged_df.select("doc_id", "contaminated", "item_ids", "reparameterized"),
        [
            (i, bool(item_ids), item_ids, reparameterized)
            for i, (_, item_ids, reparameterized) in enumerate(CASES)
        ],
    )


def assert_contamination_matches(spark, items, cases):
    """Assert that each case is flagged as expected and only contaminated documents are dropped.

    Each case is (passage, matching item IDs, matched token count, reparameterized).
    """
    docs = make_documents_df(
        spark, [f"{random_text(9, 1)} {case[0]} {random_text(9, 2)}" for case in cases]
    )
    benchmark_df = create_small_df(spark, enumerate(items), "item_id long, text string")
    assert_rows_equal(
        flag_contamination(docs, benchmark_df).drop("text"),
        [(i, bool(case[1]), *case[1:]) for i, case in enumerate(cases)],
    )
    clean_ids = [(i,) for i, case in enumerate(cases) if not case[1]]
    assert_rows_equal(drop_contaminated(docs, benchmark_df).select("doc_id"), clean_ids)


def test_flags_copies_of_items_with_many_numbers_or_names(spark):
    cases = [
        (MEAN_QUESTION, [0], 15, False),
        (f"7. {MEAN_QUESTION} 29.7", [0], 15, False),
        (AGE_QUESTION, [1], 12, False),
        (AGE_QUESTION.lower(), [1], 12, False),
        (AGE_QUESTION.upper(), [1], 12, False),
        ("Compute 17 * 23.", [2], 3, False),
        ("Compute 18 * 23.", [], 0, False),
        ("What is the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10?", [], 0, False),
        (
            "Ask Mary Lee, Tom Smith, Sue Park, Kim Young or James Madison.",
            [],
            0,
            False,
        ),
    ]
    assert_contamination_matches(
        spark, [MEAN_QUESTION, AGE_QUESTION, "Compute 17 * 23."], cases
    )


def test_matches_slot_values_with_different_token_counts(spark):
    gift_template = "{} gives {} {} red apples and {} takes {} from the basket".format
    full_name_question = QUESTION_TEMPLATE(
        "Mary Lee", 12, "km", "Tom Smith", "Mary Lee", 12, "km"
    )
    cases = [
        (full_name_question, [0], 28, True),
        (f"Exercises\n{full_name_question}", [0], 28, True),
        (f"Exercises\n{BENCHMARK_QUESTION}", [0], 28, False),
        (
            QUESTION_TEMPLATE(
                "Dr. Lee", "3/4", "km", "Jean-Luc", "Dr. Lee", "3/4", "km"
            ),
            [0],
            28,
            True,
        ),
        (
            QUESTION_TEMPLATE("Mary Lee", 12, "km", "Tom Smith", "Sue Lee", 12, "km"),
            [0],
            18,
            False,
        ),
        (
            QUESTION_TEMPLATE("Mary Lee", 7, "km", "Tom Smith", "Sue Lee", 7, "km"),
            [],
            0,
            False,
        ),
        (
            QUESTION_TEMPLATE("Mary Lee", 7, "km", "Mary Lee", "Mary Lee", 7, "km"),
            [],
            0,
            False,
        ),
        (gift_template("Ann", "Bob", 9, "Kim", "forty-two"), [1], 17, True),
        (" ".join(full_name_question.split()[:15]), [0], 13, True),
        (" ".join(full_name_question.split()[:14]), [], 0, False),
    ]
    items = [
        BENCHMARK_QUESTION,
        gift_template("Mary Lee", "Tom Smith", "two hundred", "Sue Park", 5),
        "",
        "?!",
    ]
    assert_contamination_matches(spark, items, cases)


def test_empty_benchmark_drops_no_documents(spark, docs):
    assert_rows_equal(
        drop_contaminated(
            docs, create_small_df(spark, [], "item_id long, text string")
        ),
        docs,
    )
