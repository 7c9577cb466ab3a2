"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with `doc_id` and `text` columns. Output columns overwrite existing columns
of the same name, and temporary columns never collide with the caller's.
"""

from coverpoint.llm.boilerplate import remove_boilerplate
from coverpoint.llm.decontamination import drop_contaminated, flag_contamination
from coverpoint.llm.fingerprints import (
    compare_texts,
    compare_trees,
    fingerprint_documents,
)
from coverpoint.llm.jaccard import drop_near_duplicates, jaccard_components
from coverpoint.llm.language import fit_language_model, identify_languages
from coverpoint.llm.packing import pack_sequences
from coverpoint.llm.repeats import remove_repeats
from coverpoint.llm.sharding import shuffle_into_shards
from coverpoint.llm.token_counts import count_tokens
from coverpoint.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity

__all__ = [
    "compare_texts",
    "compare_trees",
    "count_tokens",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_toxic",
    "fingerprint_documents",
    "fit_language_model",
    "fit_toxicity_model",
    "flag_contamination",
    "identify_languages",
    "jaccard_components",
    "pack_sequences",
    "remove_boilerplate",
    "remove_repeats",
    "score_toxicity",
    "shuffle_into_shards",
]
