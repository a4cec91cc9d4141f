"""Parse location texts into city, state and country with a sequence tagger trained on structured entries.

Each entry labels the words of its text with the part they belong to and marks the last word of each name. These
tags train a hidden Markov model (HMM) of emission scores and transition probabilities. Out-of-vocabulary words
are scored by their prefix and suffix, so new and misspelled place names can be parsed too.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import is_plain_text, normalize_location_text
from contactweave.functions.text import lower_case
from contactweave.operators import kernels
from contactweave.operators.locations import distinct_locations, location_entries
from contactweave.operators.skew import lookup
from contactweave.schema import LOCATION_FIELDS
from contactweave.scratch import materialise, materialise_for_reuse

PARTS = ("city", "state", "country")
AFFIX_LENGTH = 3

# Part indices cover PARTS followed by "other", for words such as "Greater". A tag is twice the part index, plus
# one for the last word of a name. An extra boundary tag marks the start and end of the text.
_OTHER_PART_INDEX = len(PARTS)
_TAGS = range(2 * (_OTHER_PART_INDEX + 1))
_BOUNDARY_TAG = len(_TAGS)
# Free text omits commas and parts in ways the entries never do, so smoothing keeps every transition possible.
_DROPPED_COMMA_PROBABILITY = 0.1
_UNSEEN_TRANSITION_PROBABILITY = 0.002
# Combined weight of a word's prefix and suffix, as a pseudocount of word occurrences.
_AFFIX_WEIGHT = 0.05
_WORD_PATTERN = r"(,[\s,]*)?[^\s,]*[\p{L}\p{N}][^\s,]*"


@dataclass(frozen=True)
class PartsModel:
    """HMM parameters: per-tag counts for each word and affix, tag priors, and transition log probabilities."""

    words: DataFrame
    affixes: DataFrame
    tag_shares: list[float]
    steps: list[list[list[float]]]


def split_unseen_texts(documents: DataFrame) -> DataFrame:
    """Parse city, state and country from each plain-text location that matches no structured entry."""
    locations = materialise(distinct_locations(documents))
    entries = materialise(
        location_entries(locations).select(*LOCATION_FIELDS).distinct()
    )
    texts = (
        locations.filter(is_plain_text("location"))
        .groupBy(normalize_location_text("location").alias("wording"))
        .agg(
            F.min(F.trim("location")).alias("location_text"),
            F.sum("documents").alias("document_count"),
        )
    )
    known_texts = entries.select(
        normalize_location_text("original_location").alias("wording")
    ).distinct()
    unseen_texts = materialise_for_reuse(
        texts.join(known_texts, "wording", "left_anti").drop("wording")
    )
    return split(train(entries), unseen_texts, "location_text")


def train(entries: DataFrame) -> PartsModel:
    """Train the HMM on deduplicated location entries."""
    tagged = materialise(_tag_words(entries))
    words = materialise_for_reuse(
        tagged.dropna()
        .groupBy("key")
        .agg(_build_per_tag_array("count_if(tag = {tag})").alias("word_counts"))
    )
    vocab_counts = _build_per_tag_array("count_if(word_counts[{tag}] > 0)").alias(
        "counts"
    )
    affixes = materialise_for_reuse(
        words.withColumn("affix", F.explode(_extract_affixes("key")))
        .groupBy("affix")
        .agg(vocab_counts)
    )
    (tag_counts,) = words.agg(vocab_counts).first()
    tag_priors = [(count + 1) / (sum(tag_counts) + len(_TAGS)) for count in tag_counts]
    transition_counts = tagged.groupBy("comma", "tag", "previous").count().collect()
    return PartsModel(
        words,
        affixes,
        tag_priors,
        _compute_transition_log_probs(
            Counter({row[:3]: row[3] for row in transition_counts})
        ),
    )


def split(model: PartsModel, texts: DataFrame, text_col: str) -> DataFrame:
    """Add city, state and country to distinct rows, keeping the original spelling. Missing parts are null.

    ``known_share`` is the fraction of words seen in training with their predicted tag. A text is treated as a
    non-location, with all parts null, if most words tagged as parts share no prefix or suffix with a known place.
    """
    keyed_texts = texts.withColumn("text_id", F.unhex(F.md5(text_col)))
    words = keyed_texts.dropDuplicates(["text_id"]).select(
        "text_id", F.posexplode(_words(text_col)).alias("position", "word")
    )
    with_counts = materialise_for_reuse(
        lookup(words.select("text_id", "position", "word.*"), model.words, "key")
    )
    for affix_index, name in enumerate(["start_counts", "ending_counts"]):
        with_affix = with_counts.withColumn(
            "affix", _extract_affixes("key")[affix_index]
        )
        with_counts = lookup(
            with_affix, model.affixes.toDF("affix", name), "affix"
        ).drop("affix")

    def tag_prob_given_affix(counts_col: str, tag: int) -> Column:
        total = F.coalesce(
            sum(F.col(counts_col)[other_tag] for other_tag in _TAGS), F.lit(0)
        )
        return (
            F.coalesce(F.col(counts_col)[tag], F.lit(0)) + model.tag_shares[tag]
        ) / (total + 1)

    def emission_score(tag: int) -> Column:
        affix_prob = (
            tag_prob_given_affix("start_counts", tag)
            + tag_prob_given_affix("ending_counts", tag)
        ) / 2
        return F.ln(
            F.coalesce(F.col("word_counts")[tag], F.lit(0)) + _AFFIX_WEIGHT * affix_prob
        )

    place_affix_counts = [
        f"array_max(slice({name}, 1, {2 * _OTHER_PART_INDEX}))"
        for name in ("start_counts", "ending_counts")
    ]
    has_place_affix = F.expr(f"greatest({', '.join(place_affix_counts)}, 0) > 0").alias(
        "is_familiar"
    )
    emission_scores = F.array(*map(emission_score, _TAGS)).alias("fit")
    word_features = F.struct(
        "position", "spelling", "comma", "word_counts", has_place_affix, emission_scores
    )
    sequences = with_counts.groupBy("text_id").agg(
        F.sort_array(F.collect_list(word_features)).alias("words")
    )
    transitions = model.steps
    viterbi_udf = F.arrow_udf(
        lambda emissions, commas: kernels.viterbi_decode(
            transitions, emissions, commas
        ),
        "array<int>",
    )
    tagged = sequences.withColumn("tags", viterbi_udf("words.fit", "words.comma"))

    votes = f"zip_with(words, tags, (word, tag) -> if(tag div 2 = {_OTHER_PART_INDEX}, 0, if(word.is_familiar, 1, -1)))"
    with_place_flag = tagged.withColumn(
        "names_place", F.expr(f"aggregate({votes}, 0, (sum, vote) -> sum + vote) >= 0")
    )
    part_template = "zip_with(words, tags, (word, tag) -> if(names_place and tag div 2 = {role}, word.spelling, null))"
    part_exprs = [
        f"nullif(array_join({part_template.format(role=i)}, ' '), '') as {part}"
        for i, part in enumerate(PARTS)
    ]
    known_share_expr = "size(filter(words, (word, i) -> word.word_counts[tags[i]] > 0)) / size(words) as known_share"
    parsed = keyed_texts.join(
        with_place_flag.selectExpr("text_id", *part_exprs, known_share_expr),
        "text_id",
        "left",
    )
    return parsed.drop("text_id").fillna({"known_share": 0.0})


def _tag_words(entries: DataFrame) -> DataFrame:
    """Return one row per word, plus an end-of-text row, with its ``tag`` and the ``previous`` tag.

    Only entries with all three parts are used, since only they identify the "other" words. An entry is also
    skipped if its text lacks the city, or a word right after a comma matches no field. In those cases a field
    is wrong, and a real place name would be mislabeled as "other".
    """
    complete_entries = entries.filter(
        " and ".join(f"{part} != ''" for part in PARTS)
    ).select(
        _words("original_location").alias("words"),
        *[_words(part)["key"].alias(part) for part in PARTS],
    )
    when_clauses = " ".join(
        f"when array_contains({part}, word.key) then {part_index}"
        for part_index, part in enumerate(PARTS)
    )
    return (
        complete_entries.selectExpr(
            "words",
            f"transform(words, word -> case {when_clauses} else {_OTHER_PART_INDEX} end) as roles",
        )
        .filter(f"array_contains(roles, {PARTS.index('city')})")
        .filter(
            f"not array_contains(filter(roles, (role, i) -> words[i].comma = 1), {_OTHER_PART_INDEX})"
        )
        .selectExpr(
            "words",
            "transform(roles, (role, i) -> 2 * role + if(get(roles, i + 1) = role, 0, 1)) as tags",
        )
        .selectExpr("tags", "posexplode(array_append(words, null)) as (position, word)")
        .selectExpr(
            "word.key",
            "nvl(word.comma, 0) as comma",
            f"nvl(get(tags, position), {_BOUNDARY_TAG}) as tag",
            f"nvl(get(tags, position - 1), {_BOUNDARY_TAG}) as previous",
        )
    )


def _compute_transition_log_probs(
    transition_counts: Counter,
) -> list[list[list[float]]]:
    tags = [*_TAGS, _BOUNDARY_TAG]

    def log_prob(comma: int, tag: int, prev_tag: int) -> float:
        # Allow for a comma being omitted, or for the text being truncated at that comma.
        after_comma_count = sum(
            transition_counts[1, next_tag, prev_tag]
            for next_tag in (tags if tag == _BOUNDARY_TAG else [tag])
        )
        smoothed_count = (
            transition_counts[comma, tag, prev_tag]
            + _DROPPED_COMMA_PROBABILITY * after_comma_count
        )
        total = sum(
            transition_counts[with_comma, next_tag, prev_tag]
            for with_comma in (0, 1)
            for next_tag in tags
        )
        return math.log(smoothed_count / (total + 1) + _UNSEEN_TRANSITION_PROBABILITY)

    return [
        [[log_prob(comma, tag, prev_tag) for prev_tag in tags] for tag in tags]
        for comma in (0, 1)
    ]


def _words(text_col: str) -> Column:
    """Tokenize a text into structs of original ``spelling``, lowercase ``key`` and ``comma`` (1 after a comma)."""

    def to_word_struct(token: Column) -> Column:
        spelling = F.regexp_replace(token, r"^[\s,]+", "")
        follows_comma = token.startswith(",").cast("int")
        return F.struct(
            spelling.alias("spelling"),
            lower_case(spelling).alias("key"),
            follows_comma.alias("comma"),
        )

    return F.transform(
        F.regexp_extract_all(text_col, F.lit(_WORD_PATTERN), 0), to_word_struct
    )


def _extract_affixes(word_col: str) -> Column:
    """Return the word's prefix and suffix, marked with ``^`` and ``$`` so that they cannot collide."""
    length = F.lit(AFFIX_LENGTH)
    return F.array(
        F.concat(F.lit("^"), F.left(word_col, length)),
        F.concat(F.lit("$"), F.right(word_col, length)),
    )


def _build_per_tag_array(template: str) -> Column:
    return F.expr(f"array({', '.join(template.format(tag=tag) for tag in _TAGS)})")
