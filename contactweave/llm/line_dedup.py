"""Remove exact and near-duplicate lines across a corpus using only DataFrame functions.

Lines are normalised to lower-case alphanumeric words, and exact duplicates are dropped before any comparison. Each
distinct line gets a 64-bit SimHash of its distinct words. ``line_search`` joins lines on blocks of that hash to find
all pairs whose fingerprints and lengths are within the thresholds. These candidate pairs are verified by character-level
edit distance. Only the first occurrence in each connected component is kept.
"""

import math
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.text import lower_case
from contactweave.llm.edit_bounds import (
    edit_distance_upper_bound,
    affix_lower_bound_exceeds,
    bind_once,
    lower_bound_exceeds,
)
from contactweave.llm.line_search import LineMatchThresholds, LineSearch
from contactweave.llm.steps import nest_by_key, find_connected_components, stored
from contactweave.operators.columns import union_all, with_column_no_pushdown
from contactweave.operators.grouping import total
from contactweave.scratch import keeping_last_folder
from contactweave.session import settings

# A line is in a dense cluster if a candidate match is this many positions away in its cell. This affects how pairs
# are found, not the result.
CROWD = 2

# Each verification batch shuffles about the total length of the distinct lines, or this many characters if larger.
_LEAST_PASS_LENGTH = 2**26
_SHORT_LINE_BYTES, _LONG_LINE_BYTES = 200, 1200
_AFFIX_LENGTH = 10
_LOOKAHEAD_WORDS = 6
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
# List the most common characters first so they skip the Unicode category lookup.
_SEPARATOR_PATTERN = f"[^[{ascii_lowercase} ]{_WORD_CHAR_PATTERN}]"
_NUM_ACCUMULATORS = 8
_WORDS_PER_BATCH = 8
# collect_list runs over so many keys that Spark would fall back from hash to sort-based aggregation anyway.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}
# The materialised columns are mostly hashes, so Parquet would build a dictionary only to fall back to plain encoding.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}


def drop_duplicate_lines(
    documents: DataFrame, thresholds: LineMatchThresholds = LineMatchThresholds()
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from ``text``, preserving all rows and other columns.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. Lines without a letter or
    digit are always kept, and kept lines are unchanged. Null text stays null, and a document whose lines are all
    removed gets an empty string. Rows with the same id and text count as one document and get the same result.
    There are no restrictions on text length, line length or other column names. Empty input returns no rows.
    """
    with keeping_last_folder(), settings(
        documents.sparkSession, _SORT_AGGREGATE_CONF | _PLAIN_ENCODING_OPTIONS
    ):
        lines = stored(fingerprint_distinct_lines(documents))
        near_duplicates = _find_near_duplicate_lines(
            documents, lines, thresholds
        ).selectExpr("key", "place as lost")
        # A document's lines are spread across partitions, so partial aggregation before the shuffle would not help.
        line_positions = (
            lines.select("key", "place")
            .unionByName(near_duplicates, allowMissingColumns=True)
            .repartition("key")
        )
        positions = F.expr(
            "array_except(collect_list(place), collect_list(lost)) as places"
        )
        retained_positions = stored(line_positions.groupBy("key").agg(positions))

    joined = nest_by_key(documents, _document_surrogate_key()).join(
        retained_positions.hint("shuffle_hash"), "key", "left"
    )
    joined = joined.withColumn("lines", F.split("row.text", "\n"))
    non_word_positions = F.array_compact(
        F.transform(
            "lines", lambda line, pos: F.when(~line.rlike(_WORD_CHAR_PATTERN), pos)
        )
    )
    positions = F.sort_array(
        F.concat(F.coalesce("places", F.array()), non_word_positions)
    )
    deduplicated_text = F.array_join(
        F.transform(positions, lambda pos: F.get("lines", pos)), "\n"
    )
    text = F.when(
        F.array_size("places") == F.array_size("lines"), F.col("row.text")
    ).otherwise(deduplicated_text)
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def fingerprint_distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct normalised line's 64-bit hash (``line``), ``fingerprint``, ``length`` and first occurrence.

    Each distinct word contributes one SimHash vote per bit. Several bit counters are packed into each 64-bit
    accumulator. Longer lines need wider counters, so fewer fit and the bits are covered in two or four passes. Looking
    up a line's accumulators costs more than updating them, so words are added in batches.
    """
    keyed_documents = documents.select(
        "doc_id", _document_surrogate_key().alias("key"), "text"
    )
    raw_lines = keyed_documents.select(
        "doc_id", "key", F.posexplode(F.split("text", "\n")).alias("place", "raw")
    )
    location_cols = ["doc_id", "key", "place"]
    lines = _with_normalized_text(raw_lines).selectExpr(
        *location_cols,
        "xxhash64(wording) as line",
        "length(wording) as length",
        "array_distinct(words) as vocabulary",
    )
    passes = _with_counter_layout(lines, F.size("vocabulary"))
    passes = passes.selectExpr(
        "*", f"explode_outer(sequence(0, width - 1, {_NUM_ACCUMULATORS})) as shift"
    )
    batch_starts = F.when(
        F.col("length") > 0,
        F.sequence(F.lit(0), F.size("vocabulary") - 1, F.lit(_WORDS_PER_BATCH)),
    )
    batches = passes.withColumn("start", F.explode_outer(batch_starts)).filter(
        "start is not null"
    )
    batches = batches.selectExpr(
        "*", f"least(size(vocabulary) - start, {_WORDS_PER_BATCH}) as voters"
    )
    hashes = {
        f"hash_{i}": F.expr(
            f"if({i} < voters, shiftright(xxhash64(get(vocabulary, start + {i})), shift), 0)"
        )
        for i in range(_WORDS_PER_BATCH)
    }
    bit_sums = [
        " + ".join(f"(shiftright({name}, {bit}) & units)" for name in hashes)
        for bit in range(_NUM_ACCUMULATORS)
    ]
    counters = [
        F.sum("voters").alias("n"),
        *[
            F.expr(f"sum({bit_sums[bit]}) as ones_{bit}")
            for bit in range(_NUM_ACCUMULATORS)
        ],
    ]
    votes = (
        batches.withColumns(hashes)
        .groupBy("line", "length", "shift", *location_cols)
        .agg(*counters)
    )
    partial_fingerprints = _with_counter_layout(votes, F.col("n")).withColumn(
        "bits", _majority_bits()
    )
    # Spark sorts by a single numeric key much faster than by two.
    first_occurrences = partial_fingerprints.groupBy("line").agg(
        F.bit_or("bits").alias("fingerprint"),
        F.max("length").alias("length"),
        F.min(_occurrence_sort_key()).alias("first"),
    )
    return first_occurrences.select(
        "line", "fingerprint", "length", *[f"first.{name}" for name in location_cols]
    )


def _with_counter_layout(lines: DataFrame, word_count: Column) -> DataFrame:
    """Add the smallest counter ``width`` that fits ``word_count`` plus a guard bit, and ``units``, a 1 in each counter."""

    def choose_by_word_count(short: int, medium: int, long: int) -> Column:
        return (
            F.when(word_count < 2**7, short)
            .when(word_count < 2**15, medium)
            .otherwise(long)
        )

    low_bit_mask = choose_by_word_count(
        0x0101_0101_0101_0101, 0x0001_0001_0001_0001, 0x0000_0001_0000_0001
    )
    return lines.withColumns(
        {"width": choose_by_word_count(8, 16, 32), "units": low_bit_mask}
    )


def _majority_bits() -> Column:
    """Return the SimHash bits that are set in more than half of the word hashes.

    Subtracting a counter from half the word count borrows from its guard bit if and only if the counter is larger.
    """
    guard_bits = f"(shiftleft(units, width - 1) & {2**63 - 1}L)"
    borrows = [
        f"shiftright(((n div 2) * units + {guard_bits} - ones_{bit}) ^ {guard_bits}, width - 1)"
        for bit in range(_NUM_ACCUMULATORS)
    ]
    return F.expr(
        " | ".join(
            f"shiftleft({borrow} & units, shift + {bit})"
            for bit, borrow in enumerate(borrows)
        )
    )


def _with_normalized_text(lines: DataFrame) -> DataFrame:
    """Add ``wording``, the ``raw`` line normalised to single-spaced lower-case words, and its ``words`` array."""
    spaced = F.regexp_replace(
        lower_case("raw"), f"{_SEPARATOR_PATTERN}[^{_WORD_CHAR_PATTERN}]*", " "
    )
    single_spaced = F.when(
        F.col("spaced").contains("  "), F.regexp_replace("spaced", "  +", " ")
    ).otherwise(F.col("spaced"))
    normalized = (
        lines.withColumn("spaced", spaced)
        .withColumn("wording", F.trim(single_spaced))
        .drop("spaced")
    )
    return normalized.withColumn("words", F.split("wording", " "))


def _document_surrogate_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. A long is far cheaper than a struct."""
    return F.xxhash64("text", "doc_id")


def _occurrence_sort_key() -> Column:
    return F.struct(F.isnull("doc_id"), "doc_id", "key", "place")


def _find_near_duplicate_lines(
    documents: DataFrame, lines: DataFrame, thresholds: LineMatchThresholds
) -> DataFrame:
    """Return the distinct lines that share a connected component with an earlier line.

    To avoid an all-pairs comparison of a line's variants, pairs with both lines in dense clusters are deferred, and
    each line is first compared with two of its neighbours. That connects nearly all variants. Only candidate pairs
    still in different components can change the result, and all of those are verified afterwards.
    """
    search = LineSearch(lines, thresholds)
    nearby_pairs = stored(search.nearby_pairs(lines, CROWD))
    dense_line_ids = stored(_ends(nearby_pairs))
    flagged_lines = stored(
        _select_search_columns(lines).join(
            dense_line_ids.withColumn("group", F.lit(0)), "line", "left"
        )
    )
    candidate_pairs = union_all(map(stored, search.pairs_across_groups(flagged_lines)))

    sampled_pairs = stored(
        _select_two_pairs_per_line(nearby_pairs)
        .union(_select_two_pairs_per_line(candidate_pairs))
        .distinct()
    )
    candidate_lines = stored(
        lines.join(_ends(sampled_pairs).hint("shuffle_hash"), "line", "left_semi")
    )
    normalized_texts = stored(_fetch_normalized_text(documents, candidate_lines))
    components = find_connected_components(
        _verify_pairs(sampled_pairs, normalized_texts, thresholds)
    )
    grouped_lines = stored(
        _apply_group_merges(
            candidate_lines.withColumn("group", F.col("line")), components
        )
    )

    dense_lines = stored(
        _select_search_columns(grouped_lines, "group").join(
            dense_line_ids, "line", "left_semi"
        )
    )
    if not dense_lines.isEmpty():
        candidate_pairs = union_all(
            [candidate_pairs, *map(stored, search.pairs_across_groups(dense_lines))]
        )
    unverified_pairs = candidate_pairs.join(sampled_pairs, ["a", "b"], "left_anti")
    cross_group_pairs = stored(
        _with_group(
            _with_group(unverified_pairs, "a", components), "b", components
        ).filter("group_a != group_b")
    )
    verified_pairs = union_all(
        stored(_verify_pairs(batch, normalized_texts, thresholds))
        for batch in _split_pairs_into_batches(cross_group_pairs, lines)
    )
    merged_components = find_connected_components(
        verified_pairs.selectExpr("group_a as a", "group_b as b")
    )
    grouped_lines = stored(_apply_group_merges(grouped_lines, merged_components))
    first_occurrences = grouped_lines.groupBy("group").agg(
        F.min_by("line", _occurrence_sort_key()).alias("line")
    )
    return grouped_lines.join(first_occurrences, "line", "left_anti")


def _select_search_columns(lines: DataFrame, *more: str) -> DataFrame:
    return lines.select("line", "fingerprint", "length", *more)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(a, b)) as line").distinct()


def _select_two_pairs_per_line(pairs: DataFrame) -> DataFrame:
    directed_edges = pairs.selectExpr("stack(2, a, b, b, a) as (line, other)")
    sampled_ids = F.array(
        *[
            F.min_by("other", F.xxhash64("line", "other", F.lit(seed)))
            for seed in range(2)
        ]
    )
    sampled_edges = (
        directed_edges.groupBy("line")
        .agg(sampled_ids.alias("others"))
        .selectExpr("line", "explode(others) as other")
    )
    return sampled_edges.selectExpr(
        "least(line, other) as a", "greatest(line, other) as b"
    )


def _apply_group_merges(lines: DataFrame, components: DataFrame) -> DataFrame:
    joined = lines.join(components.toDF("group", "merged"), "group", "left")
    return joined.withColumn("group", F.coalesce("merged", "group")).drop("merged")


def _with_group(pairs: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    group_col = f"group_{id_col}"
    return pairs.join(components.toDF(id_col, group_col), id_col, "left").withColumn(
        group_col, F.coalesce(group_col, id_col)
    )


def _split_pairs_into_batches(pairs: DataFrame, lines: DataFrame) -> list[DataFrame]:
    """Split pairs into batches whose text volume is bounded by that of ``lines``, however many pairs a line is in."""
    pair_chars, line_chars = (
        df.agg(total("length")).first()[0] for df in (pairs, lines)
    )
    num_batches = max(
        1, math.ceil(2 * pair_chars / max(line_chars, _LEAST_PASS_LENGTH))
    )
    return [
        pairs.filter(F.pmod(F.xxhash64("a", "b"), num_batches) == batch_id)
        for batch_id in range(num_batches)
    ]


def _fetch_normalized_text(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the normalised text of each line, read from the document in which it first occurs."""
    positions_by_key = lines.groupBy("key").agg(F.collect_list("place").alias("places"))
    texts = documents.select(_document_surrogate_key().alias("key"), "text").join(
        positions_by_key.hint("shuffle_hash"), "key"
    )
    split_texts = texts.select(F.split("text", "\n").alias("lines"), "places")
    raw_lines = split_texts.selectExpr(
        "explode(transform(places, place -> get(lines, place))) as raw"
    )
    return (
        _with_normalized_text(raw_lines)
        .selectExpr("wording", "xxhash64(wording) as line")
        .dropDuplicates(["line"])
    )


def _verify_pairs(
    pairs: DataFrame, normalized_texts: DataFrame, thresholds: LineMatchThresholds
) -> DataFrame:
    """Return the pairs within the allowed edit distance.

    Exact edit distance is quadratic, so cheaper bounds are checked first. Lower bounds reject unrelated lines, and a
    piecewise upper bound accepts most variants. A greedy word alignment provides a second upper bound. The remaining
    pairs need the exact distance, computed after stripping their common prefix and suffix.
    """
    # Force a sort-merge join: near duplicates compress so well that their files wrongly look small enough to broadcast.
    normalized_texts = normalized_texts.hint("merge")
    text_pairs = pairs.join(normalized_texts.toDF("left", "a"), "a").join(
        normalized_texts.toDF("right", "b"), "b"
    )
    left = F.col("left")
    right = F.col("right")
    max_edits = F.col("allowed")
    num_bytes = F.octet_length(left)
    lengths = (F.length(left), F.length(right))

    def is_within_after_trimming(
        prefix_length: Column, suffix_length: Column
    ) -> Column:
        affix_length = F.least(prefix_length + suffix_length, *lengths)
        return _is_within(
            *[
                side.substr(prefix_length + 1, F.length(side) - affix_length)
                for side in (left, right)
            ],
            max_edits,
        )

    def verify_by_words(longer: Column, shorter: Column) -> Column:
        prefix_length = _common_prefix_length(longer, shorter)
        suffix_length = _common_prefix_length(F.reverse(longer), F.reverse(shorter))
        return (_edits_by_words(longer, shorter) <= max_edits) | bind_once(
            is_within_after_trimming, prefix_length, suffix_length
        )

    is_left_longer = lengths[0] > lengths[1]
    sides = F.when(is_left_longer, left).otherwise(right), F.when(
        is_left_longer, right
    ).otherwise(left)
    shares_affix = _shares_prefix_or_suffix(left, right)
    max_gap = F.when(num_bytes > _LONG_LINE_BYTES, num_bytes).otherwise(max_edits)
    is_similar = (
        F.when(
            (num_bytes > _SHORT_LINE_BYTES)
            & ~shares_affix
            & lower_bound_exceeds(left, right, max_edits),
            False,
        )
        .when(
            ((num_bytes > _SHORT_LINE_BYTES) | shares_affix)
            & (edit_distance_upper_bound(left, right, max_gap) <= max_edits),
            True,
        )
        .when(affix_lower_bound_exceeds(left, right, max_edits), False)
        .otherwise(bind_once(verify_by_words, *[F.split(side, " ") for side in sides]))
    )
    text_pairs = text_pairs.withColumn(
        "allowed", thresholds.allowed_edits(F.greatest(*lengths))
    )
    return (
        with_column_no_pushdown(text_pairs, "is_similar", is_similar)
        .filter("is_similar")
        .select(pairs.columns)
    )


def _is_within(left: Column, right: Column, max_edits: Column) -> Column:
    return F.call_function("levenshtein", left, right, max_edits) >= 0


def _shares_prefix_or_suffix(left: Column, right: Column) -> Column:
    affix_length = F.lit(_AFFIX_LENGTH)
    return left.startswith(F.left(right, affix_length)) | left.endswith(
        F.right(right, affix_length)
    )


def _common_prefix_length(words: Column, other_words: Column) -> Column:
    """Return the character length of the common prefix of two word arrays, which must differ."""
    first_mismatch = F.array_position(
        F.zip_with(words, other_words, lambda word, other: word.eqNullSafe(other)),
        False,
    )
    return F.length(
        F.array_join(F.slice(words, 1, first_mismatch.cast("int") - 1), " ")
    )


def _edits_by_words(words: Column, other_words: Column) -> Column:
    """Return an upper bound on edit distance from a greedy word alignment with limited lookahead.

    Each gap between matched words costs the length of its longer side.
    """

    def make_state(next_index: Column, gap: Column, edits: Column) -> Column:
        return F.struct(
            next_index.alias("next"), gap.alias("gap"), edits.alias("edits")
        )

    def align_word(acc: Column, word: Column) -> Column:
        lookahead = [
            F.get(other_words, acc["next"] + offset)
            for offset in range(_LOOKAHEAD_WORDS)
        ]
        result = make_state(acc["next"], acc["gap"] + F.length(word) + 1, acc["edits"])
        for offset in reversed(range(_LOOKAHEAD_WORDS)):
            gap = F.greatest(
                acc["gap"], sum(map(F.length, lookahead[:offset]), F.lit(offset))
            )
            matched = make_state(
                acc["next"] + (offset + 1), F.lit(0), acc["edits"] + gap
            )
            result = F.when(lookahead[offset] == word, matched).otherwise(result)
        return result

    def finish(acc: Column) -> Column:
        remaining_text = F.array_join(
            F.array_prepend(
                F.slice(other_words, acc["next"] + 1, F.size(other_words)), ""
            ),
            " ",
        )
        return acc["edits"] + F.greatest(acc["gap"], F.length(remaining_text))

    return F.aggregate(
        words, make_state(F.lit(0), F.lit(0), F.lit(0)), align_word, finish
    )
