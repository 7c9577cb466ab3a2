import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverpoint.llm import compare_texts, compare_trees, fingerprint_documents
from coverpoint.llm.kernels.merkle import build_tree, diff_trees, root
from tests.llm.corpus import make_documents_df, random_text

PARAGRAPHS = [f"{random_text(6, n)}. {random_text(5, -n)}é!\n" for n in range(1, 200)]
TEXTS = st.text("ab. \n", max_size=12)


@given(old=TEXTS, new=TEXTS)
def test_root_hash_detects_changes_and_diff_covers_all_edits(old, new):
    diff = diff_trees(build_tree(old), build_tree(new))
    assert (root(build_tree(old)) == root(build_tree(new))) == (old == new)

    def get_unchanged_chars(text: str, spans: list[dict]) -> list[str]:
        edited_offsets = {
            i for span in spans for i in range(span["start"], span["end"])
        }
        return sorted(char for i, char in enumerate(text) if i not in edited_offsets)

    common_chars = get_unchanged_chars(old, diff["removed"])
    assert common_chars == get_unchanged_chars(new, diff["added"])
    assert diff["likeness"] * len(old + new) == pytest.approx(2 * len(common_chars))


def test_insertion_preserves_other_section_digests():
    old, new = (
        build_tree("".join(lines)) for lines in (PARAGRAPHS, ["New.\n", *PARAGRAPHS])
    )
    assert (
        len(old[1].digests) > 10 and len(set(old[1].digests) - set(new[1].digests)) <= 1
    )


def test_compare_trees_and_compare_texts_locate_same_edit(spark):
    old = "".join(PARAGRAPHS)
    start = len("".join(PARAGRAPHS[:70]))
    new = f"{old[:start]}Added here. {old[start:]}"
    version_dfs = [
        fingerprint_documents(make_documents_df(spark, [text, None])).alias(name)
        for name, text in (("old", old), ("new", new))
    ]
    joined_df = version_dfs[0].join(version_dfs[1], "doc_id").orderBy("doc_id")
    edited_row, null_row = joined_df.select(
        compare_trees("old.tree", "new.tree"), compare_texts("old.text", "new.text")
    ).collect()
    assert (
        edited_row[0] == edited_row[1]
        and null_row[0] == null_row[1]
        and null_row[0].likeness == 1
    )
    assert (edited_row[0].removed, edited_row[0].added) == ([], [(start, start + 12)])
