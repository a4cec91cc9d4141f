"""Cheap lower and upper bounds on edit distance that avoid the full quadratic computation for most text pairs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shorter substrings almost always match by chance. The longer lengths skip over passages shared by both texts.
_RUN_LENGTHS = (3, 4, 5, 7, 12, 32, 128)
_SEGMENT_LENGTH = 12
_LOOKAHEAD_GAPS = 3
_SPARE_END, _SPARE_GAP = 8, 24
_PART_BYTES = 200


def lower_bound_exceeds(left: Column, right: Column, max_distance: Column) -> Column:
    """Return true only if the edit distance exceeds ``max_distance``. Detects most unrelated texts.

    One text is split into consecutive substrings (runs). An unedited run must occur in the other text, shifted by
    no more than the allowed edits. Each run missing from that window therefore costs at least one edit, and each
    run uses the shortest candidate length that has no match.

    Only binary values can be sliced in constant time, so the texts use a fixed-width encoding. Pairs containing a
    character beyond 16 bits are inconclusive and return false.
    """

    def has_enough_missing_runs(
        text: Column, other: Column, char_width: Column, band_bytes: Column
    ) -> Column:
        def advance_past_run(start: Column, _: Column) -> Column:
            def size_if_missing(size: Column) -> Column:
                window = other.substr(start, band_bytes + size)
                run = text.substr(start, size)
                return F.when(~window.cast("string").contains(run.cast("string")), size)

            return start + F.coalesce(
                *[size_if_missing(char_width * length) for length in _RUN_LENGTHS]
            )

        end = F.aggregate(
            F.sequence(F.lit(0), band_bytes, char_width), F.lit(1), advance_past_run
        )
        return F.coalesce(end <= F.octet_length(text) + 1, F.lit(False))

    def check_bound(
        left_length: Column, right_length: Column, max_edits: Column
    ) -> Column:
        is_ascii = (
            F.octet_length(left) + F.octet_length(right) == left_length + right_length
        )
        char_width = F.when(is_ascii, 1).otherwise(2)

        def check_encoded(text: Column, other: Column) -> Column:
            is_fixed_width = F.octet_length(text) + F.octet_length(
                other
            ) == char_width * (left_length + right_length)
            # Left-pad by the maximum backward shift so that each search window starts at the same offset as its run.
            padding = F.repeat(
                F.lit("\0"),
                char_width * F.shiftright(max_edits + left_length - right_length, 1),
            ).cast("binary")
            return is_fixed_width & bind_once(
                has_enough_missing_runs,
                text,
                F.concat(padding, other),
                char_width,
                char_width * max_edits,
            )

        encoded_texts = [
            F.when(is_ascii, side.cast("binary")).otherwise(F.encode(side, "UTF-16LE"))
            for side in (left, right)
        ]
        return bind_once(check_encoded, *encoded_texts)

    return bind_once(check_bound, F.length(left), F.length(right), max_distance)


def affix_lower_bound_exceeds(
    left: Column, right: Column, max_distance: Column
) -> Column:
    """Return true only if the edit distance exceeds ``max_distance``. Detects most unrelated prefixes or suffixes.

    Trimming the same number of characters from the same end of both texts never increases their distance. Unrelated
    passages need about two edits per three characters, so comparing 1.5 times ``max_distance`` characters is enough.
    The prefix or suffix is skipped if the texts match at that end.
    """

    def check_bound(
        left_length: Column, right_length: Column, max_edits: Column
    ) -> Column:
        trim_length = (
            F.greatest(left_length, right_length)
            - max_edits
            - F.shiftright(max_edits, 1)
            - _SPARE_END
        )
        probe_length = F.lit(_SEGMENT_LENGTH)

        def exceeds_max_edits(take_affix: Callable[[Column, Column], Column]) -> Column:
            distance = F.levenshtein(
                take_affix(left, left_length - trim_length),
                take_affix(right, right_length - trim_length),
            )
            return (
                take_affix(left, probe_length) != take_affix(right, probe_length)
            ) & (distance > max_edits)

        return exceeds_max_edits(F.left) | exceeds_max_edits(F.right)

    return bind_once(check_bound, F.length(left), F.length(right), max_distance)


def edit_distance_upper_bound(
    left: Column, right: Column, max_gap_bytes: Column
) -> Column:
    """Return an upper bound on the edit distance that is close to exact for similar texts.

    The longer text is split into short segments, each greedily matched in the other text after the previous match.
    Edits are counted only in the gaps between matches, and the lookahead grows with the current gap. Once a gap
    exceeds ``max_gap_bytes`` plus a margin, the bound falls back to the byte length of the longer text.
    """

    def make_state(next_pos: Column, gap: Column, edits: Column) -> Column:
        return F.struct(next_pos.alias("next"), gap.alias("gap"), edits.alias("edits"))

    def compute_alignment_cost(
        text: Column, other: Column, gap_limit: Column
    ) -> Column:
        def align_segment(state: Column, segment: Column) -> Column:
            next_pos = state["next"]
            gap = state["gap"]
            edits = state["edits"]
            gap_bytes = F.octet_length(gap)
            segment_bytes = F.octet_length(segment)
            lookahead = other.substr(
                next_pos, _LOOKAHEAD_GAPS * gap_bytes + segment_bytes
            ).cast("string")

            def close_gap(skipped: Column) -> Column:
                match_end = next_pos + F.octet_length(skipped) + segment_bytes
                return make_state(
                    match_end, F.lit(""), edits + _chunked_edit_distance(gap, skipped)
                )

            return (
                F.when(state.isNull(), None)
                .when(
                    ~lookahead.contains(segment),
                    F.when(
                        gap_bytes <= gap_limit,
                        make_state(next_pos, F.concat(gap, segment), edits),
                    ),
                )
                .when(gap_bytes == 0, make_state(next_pos + segment_bytes, gap, edits))
                .otherwise(
                    bind_once(
                        close_gap, F.left(lookahead, F.instr(lookahead, segment) - 1)
                    )
                )
            )

        def finish(state: Column) -> Column:
            remainder = other.substr(state["next"], F.octet_length(other)).cast(
                "string"
            )
            return state["edits"] + bind_once(
                _chunked_edit_distance, state["gap"], remainder
            )

        segments = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_SEGMENT_LENGTH}}}"), 0)
        return F.coalesce(
            F.aggregate(
                segments,
                make_state(F.lit(1), F.lit(""), F.lit(0)),
                align_segment,
                finish,
            ),
            F.octet_length(text),
        )

    is_left_longer = F.octet_length(left) > F.octet_length(right)
    longer = F.when(is_left_longer, left).otherwise(right)
    shorter = F.when(is_left_longer, right).otherwise(left)
    return bind_once(
        compute_alignment_cost,
        longer,
        shorter.cast("binary"),
        max_gap_bytes + _SPARE_GAP,
    )


def _chunked_edit_distance(text: Column, other: Column) -> Column:
    """Return the exact edit distance for short texts, or the sum over an equal number of parts for longer ones."""

    def sum_part_distances(num_parts: Column) -> Column:
        distances = F.zip_with(
            _split_into_parts(text, num_parts),
            _split_into_parts(other, num_parts),
            lambda x, y: F.levenshtein(x, y),
        )
        return F.aggregate(distances, F.lit(0), lambda acc, x: acc + x)

    shorter_bytes = F.least(F.octet_length(text), F.octet_length(other))
    return F.when(shorter_bytes <= _PART_BYTES, F.levenshtein(text, other)).otherwise(
        bind_once(sum_part_distances, F.ceil(shorter_bytes / _PART_BYTES))
    )


def _split_into_parts(text: Column, num_parts: Column) -> Column:
    def split_evenly(length: Column) -> Column:
        def extract_part(part_number: Column) -> Column:
            start, end = (
                (boundary / num_parts * length).cast("int")
                for boundary in (part_number - 1, part_number)
            )
            return F.substr(text, start + 1, end - start)

        return F.transform(F.sequence(F.lit(1), num_parts), extract_part)

    return bind_once(split_evenly, F.length(text))


def bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Apply ``func(*values)`` so that Spark evaluates each value once instead of once per array element."""
    if not values:
        return func()
    return F.transform(
        F.array(values[0]), lambda value: bind_once(partial(func, value), *values[1:])
    )[0]
