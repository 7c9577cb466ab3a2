"""Detect benchmark items in documents, including copies with different numbers, names or units.

Uses only built-in DataFrame functions. Both sides are normalized to templates, so "Ann runs 5 km"
and "Bob runs 8 miles" both become "<name> runs <number> <unit>", and sliding windows over the
templates are joined by hash. Texts are matched at token level and at value level, where a
multi-token value such as "Mary Lee" or "two hundred" fills a single slot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverpoint.llm.frames import (
    join_doc_results,
    broadcast_if_small,
    document_key,
    unique_column_name,
    intermediates,
    materialize_results,
)

# Matches a word, a number with its separators, or a unit symbol adjacent to a number.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}|[$€£¥](?= ?[0-9])|[$€£¥%°](?<=[0-9] ?.)"
CAPITALIZED_PATTERN = r"^\p{Lu}\p{Ll}"
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % ° percent degree degrees
""".split()
# English words that often start a sentence, so capitalization does not indicate a name.
SENTENCE_OPENERS = """
    an the this that these those there he she it we you they his her its our their my your
    how what when where which who whose why if then so and but or as at by for from in of on to with
    after before each every all some is are was were do does did can will
    find calculate compute determine solve suppose given let
""".split()
# Abbreviations whose trailing period does not end a name.
TITLES = "Mr Mrs Ms Dr Prof St".split()
# Separators allowed within a value: whitespace, or a single character as in "Jean-Luc" or "3/4".
VALUE_SEPARATOR_PATTERN = r"^(?:\s*|[^,;])\z"

_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
# Windows with fewer literal (non-slot) tokens must match verbatim, to avoid false positives.
_MIN_LITERALS = 4


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Flag documents that contain a passage from an item in `benchmark` (item_id, text).

    A passage matches if its matching windows of `window` tokens cover `min_tokens` tokens of the
    item (or 80% of the item, if that is less) and its slots are filled consistently: values
    repeated in the item are repeated in the passage, and distinct names stay distinct. For an
    inconsistent passage only verbatim windows count, and a window with fewer than four literal
    tokens must always match verbatim. A substituted value may have a different number of tokens.
    Punctuation is used only to delimit such values. Spacing is ignored, and all-uppercase and
    all-lowercase copies also match.

    Adds `contaminated`, the sorted `item_ids`, `matched_tokens` for the longest passage, and
    `reparameterized`, which is true if any item matches only with different slot values. All rows
    and other columns are preserved, and duplicate rows get the same result. Null and empty texts
    are clean. A complete copy of an item matches regardless of its length. Items that are null or
    have no tokens match nothing; an item with a null ID flags the document but is omitted from
    `item_ids`. An empty benchmark flags nothing, and empty `docs` gives an empty result.
    """
    return join_doc_results(
        docs,
        _find_contaminated_docs(docs, benchmark, window, min_tokens),
        lambda result: {
            "contaminated": result.isNotNull(),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "matched_tokens": F.coalesce(result["matched_tokens"], F.lit(0)),
            "reparameterized": F.coalesce(result["reparameterized"], F.lit(False)),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the schema unchanged."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = _find_contaminated_docs(
        docs, benchmark, window, min_tokens
    ).select(F.col("key").alias(key_col))
    return docs.join(contaminated_keys, document_key() == F.col(key_col), "left_anti")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Return one row per contaminated document."""
    if not _MIN_LITERALS <= window <= min_tokens:
        raise ValueError(f"window must be between {_MIN_LITERALS} and min_tokens")
    with intermediates(docs.sparkSession, "benchmark") as workspace:
        item_windows, n_values = workspace.store_and_sum(
            _build_benchmark_windows(benchmark, window), "width + 7"
        )
        widths = [
            width for (width,) in item_windows.select("width").distinct().collect()
        ] or [window]
        templates = _build_templates(docs.select(document_key().alias("key"), "text"))
        doc_windows = _windows(
            templates.withColumn("width", F.explode(F.lit(widths))), window
        )
        matches = (
            doc_windows.select("key", "readings", "window", "position", "values")
            .join(broadcast_if_small(item_windows, n_values), "window")
            .where(F.array_contains("readings", F.col("reading")))
        )
        item_matches = (
            _merge_consistent_passages(matches)
            .where(
                F.col("n_covered")
                >= F.least(F.lit(min_tokens), F.col("n_tokens") * 4 / 5)
            )
            .groupBy("key", "item_id")
            .agg(
                F.max("n_covered").alias("n_covered"),
                F.bool_and("changed").alias("changed"),
            )
        )
        results = item_matches.groupBy("key").agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.max("n_covered").alias("matched_tokens"),
            F.bool_or("changed").alias("reparameterized"),
        )
        return materialize_results(results, "contamination", "4 + size(item_ids)")


def _symbols(tokens: Column) -> Column:
    """Replace numbers, names and units with placeholders, and lowercase all other tokens."""

    def normalize_by_shape(token: Column) -> Column:
        is_common = F.lower(token).isin(SENTENCE_OPENERS + NUMBER_WORDS + UNITS)
        first_char = F.ascii(token)
        return (
            F.when(first_char.between(ord("a"), ord("z")), F.lower(token))
            .when(first_char.between(ord("0"), ord("9")), _NUMBER)
            .when(token.rlike(CAPITALIZED_PATTERN) & ~is_common, _NAME)
            .otherwise(F.lower(token))
        )

    def normalize_by_lookup(word: Column) -> Column:
        placeholder = F.when(word.isin(UNITS), _UNIT).otherwise(_NUMBER)
        return F.when(word.isin(UNITS + NUMBER_WORDS), placeholder).otherwise(word)

    return F.transform(F.transform(tokens, normalize_by_shape), normalize_by_lookup)


def _tokenize(texts: DataFrame) -> DataFrame:
    """Add `tokens` and `symbols` for `text`, plus value `starts` if any slots are adjacent."""
    tokens = F.col("tokens")
    symbols = F.col("symbols")
    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
        )
        .withColumn("symbols", _symbols(tokens))
        .withColumn(
            "gaps", F.when(_has_adjacent_slots(symbols), F.split("text", TOKEN_PATTERN))
        )
        .withColumn("starts", _value_starts(tokens, symbols, F.col("gaps")))
        .drop("gaps")
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace `text` with `tokens`, `symbols` and the tokenization levels (`readings`) they cover.

    A text with multi-token values gets a second, value-level row in which each value is merged
    into one token and `starts` holds the original token indices. The token-level row is still
    needed to match copies that end in the middle of a value.
    """
    tokens = F.col("tokens")
    symbols = F.col("symbols")
    starts = F.col("starts")

    def join_value_tokens(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get(starts, i + 1), F.array_size(tokens))
        return F.array_join(F.slice(tokens, start + 1, end - start), " ")

    has_multi_token_values = F.array_size(starts) < F.array_size(tokens)
    levels = F.when(has_multi_token_values, F.lit([["token"], ["value"]])).otherwise(
        F.lit([["token", "value"]])
    )
    is_value_level = F.col("readings")[0] == "value"
    value_symbols = F.transform(starts, lambda start: symbols[start])
    columns = {
        "tokens": F.when(
            is_value_level, F.transform(starts, join_value_tokens)
        ).otherwise(tokens),
        "symbols": F.when(is_value_level, value_symbols).otherwise(symbols),
        "starts": F.when(is_value_level, starts),
    }
    tokenized = _tokenize(texts).drop("text").withColumn("readings", F.explode(levels))
    return tokenized.withColumns(columns)


def _has_adjacent_slots(symbols: Column) -> Column:
    """Return whether any two placeholders are adjacent."""
    return F.array_join(symbols, "").contains("><")


def _value_starts(tokens: Column, symbols: Column, separators: Column) -> Column:
    """Return the indices of tokens that do not continue a multi-token value.

    `separators` holds the text preceding each token.
    """

    def is_continuation(i: Column) -> Column:
        is_joined = separators[i].rlike(VALUE_SEPARATOR_PATTERN) | tokens[i - 1].isin(
            TITLES
        )
        return (
            (i > 0) & _is_slot(symbols[i]) & (symbols[i] == symbols[i - 1]) & is_joined
        )

    indices = F.sequence(F.lit(0), F.array_size(tokens) - 1)
    return F.when(
        separators.isNotNull(), F.filter(indices, lambda i: ~is_continuation(i))
    )


def _windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Explode into sliding windows of `width` tokens, with `position`, `values` and `window` hash.

    The hash is computed from the template, or from the lowercased tokens if the window has too
    few literals.
    """
    last_position = F.array_size("tokens") - F.col("width")
    position = F.col("position")
    literals = F.transform("symbols", lambda symbol: (~_is_slot(symbol)).cast("int"))
    exploded = templates.withColumn("literals", literals).withColumn(
        "position",
        F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
    )
    symbols, literal_flags = (
        [
            F.when(F.col("width") > i, F.get(name, position + i))
            for i in range(max_width)
        ]
        for name in ("symbols", "literals")
    )
    n_literals = sum(F.coalesce(flag, F.lit(0)) for flag in literal_flags)
    values = F.slice("tokens", position + 1, F.col("width"))
    verbatim_hash = F.xxhash64(F.split(F.lower(F.array_join(values, ";")), ";"))
    return exploded.withColumns(
        {
            "window": F.when(
                n_literals >= _MIN_LITERALS, F.xxhash64(*symbols)
            ).otherwise(verbatim_hash),
            "values": values,
        }
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build windows for the original, lowercase and uppercase variants of each item.

    The extra variants are needed because names cannot be detected in single-case text.
    """
    case_variants = F.array_distinct(F.array("text", F.lower("text"), F.upper("text")))
    texts = _tokenize(benchmark.select("item_id", "text")).select(
        "item_id",
        F.col("starts").alias("written_starts"),
        F.explode(case_variants).alias("text"),
    )
    templates = _build_templates(
        texts.distinct().withColumn("form", F.xxhash64("text"))
    )
    width = F.when(
        F.array_size("tokens") > 0, F.least(F.array_size("tokens"), F.lit(window))
    )
    sized_templates = templates.withColumns(
        {"n_tokens": _count_tokens(F.col("tokens")), "width": width}
    )
    offset = F.coalesce(F.get("starts", F.col("position")), F.col("position"))
    n_preceding_values = F.array_size(
        F.filter("written_starts", lambda start: start < offset)
    )
    original_position = F.coalesce(
        F.when(F.col("reading") == "value", n_preceding_values), offset
    )
    return _windows(
        sized_templates.withColumn("reading", F.explode("readings")), window
    ).select(
        "window",
        "width",
        "item_id",
        "form",
        "n_tokens",
        "reading",
        F.col("position").alias("item_position"),
        original_position.alias("written_position"),
        F.col("values").alias("item_values"),
        F.slice("symbols", F.col("position") + 1, F.col("width")).alias("symbols"),
    )


def _is_slot(symbol: Column) -> Column:
    return symbol.isin(_NUMBER, _NAME, _UNIT)


def _count_tokens(values: Column) -> Column:
    return F.regexp_count(F.array_join(values, " "), F.lit("[^ ]+"))


def _trim_boundary_values(slots: Column, bounds: Column) -> Column:
    """Drop slots at a passage boundary whose value is a repeat merged with the surrounding text."""

    def crosses_boundary(slot: Column) -> Column:
        def extends(other: Column) -> Column:
            extends_left = is_first & slot["given"].endswith(
                F.concat(F.lit(" "), other["given"])
            )
            extends_right = is_last & slot["given"].startswith(
                F.concat(other["given"], F.lit(" "))
            )
            return (slot["asked"] == other["asked"]) & (extends_left | extends_right)

        is_first = slot["place"] == bounds["first"]
        is_last = slot["place"] == bounds["last"]
        return (is_first | is_last) & F.exists(slots, extends)

    return F.filter(slots, lambda slot: ~crosses_boundary(slot))


def _merge_consistent_passages(matches: DataFrame) -> DataFrame:
    """Merge windows with the same document-item alignment, and check slot consistency."""

    def align_token(symbol: Column, i: Column) -> Column:
        return F.struct(
            (F.col("item_position") + i).alias("place"),
            symbol.alias("symbol"),
            F.lower(F.col("item_values")[i]).alias("asked"),
            F.lower(F.col("values")[i]).alias("given"),
        )

    def count_distinct(slots: Column, *fields: str) -> Column:
        values = F.transform(
            slots, lambda slot: F.concat_ws(" ", *(slot[f] for f in fields))
        )
        return F.size(F.array_distinct(values))

    is_verbatim = F.lower(F.array_join("values", " ")) == F.lower(
        F.array_join("item_values", " ")
    )
    token_index = F.col("token.place")
    passages = (
        matches.withColumn("shift", F.col("position") - F.col("item_position"))
        .withColumn("is_verbatim", is_verbatim)
        .withColumn("token", F.explode(F.transform("symbols", align_token)))
        .groupBy("key", "item_id", "n_tokens", "reading", "shift", "form")
        .agg(
            F.collect_set("token").alias("covered"),
            F.collect_set(F.when(F.col("is_verbatim"), F.col("token"))).alias(
                "verbatim"
            ),
            F.struct(
                F.min(token_index).alias("first"), F.max(token_index).alias("last")
            ).alias("places"),
            F.min(F.col("position") - F.col("written_position")).alias("written_shift"),
        )
    )
    all_slots = F.filter("covered", lambda token: _is_slot(token["symbol"]))
    passages = passages.withColumn(
        "slots", _trim_boundary_values(all_slots, F.col("places"))
    )
    slots = F.col("slots")
    name_slots = F.filter(slots, lambda token: token["symbol"] == _NAME)
    repeats_match = count_distinct(slots, "asked") == count_distinct(
        slots, "asked", "given"
    )
    is_consistent = repeats_match & (
        count_distinct(name_slots, "asked") == count_distinct(name_slots, "given")
    )
    has_new_values = F.exists(slots, lambda slot: slot["asked"] != slot["given"])
    n_covered = _count_tokens(F.col("covered.asked"))
    n_verbatim = _count_tokens(F.col("verbatim.asked"))
    match_score = F.struct(
        n_covered,
        F.when(is_consistent, n_covered).otherwise(n_verbatim).alias("n_covered"),
        (is_consistent & has_new_values).alias("changed"),
    )
    # Use the case variant with the highest coverage, since the others may miss the item's names.
    alignments = passages.groupBy(
        "key", "item_id", "n_tokens", "reading", "written_shift"
    )
    return alignments.agg(F.max(match_score).alias("best")).select("*", "best.*")
