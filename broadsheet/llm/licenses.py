"""Licence scanning with a positional index of rare words, in built-in expressions only.

One pass counts in how many documents each licence word occurs. Every template is then indexed under
its key words of highest inverse document frequency, each with its place in the template. A file looks
up just those of its words: each posting, moved to the word's position, proposes a start for its
template, and the proposals of a template's words are intersected. Where they agree, the key phrases
are verified and the rest of the wording is scored.

Only key words are indexed, and a match must have them all, so the index loses no match. It is as small
as the catalogue and travels inside the plan; the scan itself shuffles nothing.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.evaluation import let, once
from broadsheet.llm.corpus import lower_ascii, text_or_empty
from broadsheet.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

INDEXED_WORDS = 3
# A proposal is one number: the template's, then 32 bits of start. The start is raised, as it may be negative.
_START_BIAS = 1 << 20
# All that parts words, except the space. Java tests listed characters with one lookup, but ranges one after another.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not re.match(f" |{WORD_PATTERN}", chr(code).lower())
)

# From a word to the proposals that it makes if it stands at position 0.
Postings = Mapping[str, list[int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    least_coverage: float = 0.6,
) -> DataFrame:
    """``(doc_id, n_words, matches)`` for every row, with all its matches in order of position.

    A match has ``start``, the template's first word counted from 0; ``template``, an index into
    ``templates``; ``label``; and ``coverage``, the share of the template's word pairs that are there.
    Matches may overlap. Null and empty texts have no words and no matches, and texts of any length are
    scanned whole. Rows are independent, so null ids and repeated rows pass through. No rows give no rows.
    """
    words = docs.select(
        "doc_id", once(_split_words(lower_ascii(text_or_empty()))).alias("words")
    )
    index = build_rare_word_index(
        templates, _count_document_frequencies(words, templates)
    )
    starts = _find_candidate_starts(F.col("words"), index)
    checked = F.transform(
        starts, lambda start: _verify_match(F.col("words"), start, templates)
    )
    matches = F.sort_array(
        F.filter(checked, lambda match: match["coverage"] >= least_coverage)
    )
    return words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        matches.alias("matches"),
    )


def format_labels(matches: Column) -> Column:
    """The distinct labels of ``matches``, sorted and joined by commas."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def build_rare_word_index(
    templates: Sequence[Template], frequencies: Mapping[str, int]
) -> list[Postings]:
    """The postings of each template's rarest key word, then those of its second rarest, and so on.

    The rarest word fixes the start. The others propose every start that the template's slack allows.
    """
    index = [defaultdict(list) for _ in range(INDEXED_WORDS)]
    for number, template in enumerate(templates):
        places = [
            (word, first + step)
            for first, words in template.key_phrases()
            for step, word in enumerate(words)
        ]
        places.sort(key=lambda place: (frequencies.get(place[0], 0), -len(place[0])))
        for rank, postings in enumerate(index):
            word, place = places[rank % len(places)]
            start = (number << 32) + _START_BIAS - place
            slack = template.slack if rank else 0
            postings[word] += range(start - slack, start + slack + 1)
    return index


def _split_words(text: Column) -> Column:
    """Every ``WORD`` of a lower-cased text. Cutting at spaces spares a pattern match for each word."""
    spaced = F.regexp_replace(text, f"[{_SEPARATOR_CHARS}][ {_SEPARATOR_CHARS}]*", " ")
    return F.array_remove(F.split(spaced, " "), "")


def _count_document_frequencies(
    words: DataFrame, templates: Sequence[Template]
) -> dict[str, int]:
    key_words = sorted(
        {
            word
            for template in templates
            for _, phrase in template.key_phrases()
            for word in phrase
        }
    )
    found = words.select(
        F.explode(F.array_intersect("words", F.lit(key_words))).alias("word")
    )
    return dict(found.groupBy("word").count().collect())


def _find_candidate_starts(words: Column, index: list[Postings]) -> Column:
    def proposals(positions: Column, postings: Postings) -> Column:
        lists = F.map_from_arrays(
            F.lit(list(postings)),
            F.lit(list(postings.values())).cast("array<array<long>>"),
        )
        moved = F.transform(
            positions,
            lambda at: F.transform(
                F.try_element_at(lists, words[at]), lambda p: p + at
            ),
        )
        return F.flatten(F.array_compact(moved))

    rare = sorted({word for postings in index for word in postings})
    hits = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1), lambda at: words[at].isin(rare)
    )
    agreed = let(
        hits,
        lambda positions: reduce(
            F.array_intersect, [proposals(positions, p) for p in index]
        ),
    )
    return F.when(F.arrays_overlap(words, F.lit(list(index[0]))), agreed).otherwise(
        F.array().cast("array<long>")
    )


def _verify_match(
    words: Column, proposal: Column, templates: Sequence[Template]
) -> Column:
    """The match at a proposed start, or null if a key phrase is missing there."""
    number = F.shiftright(proposal, 32).cast("int")
    start = (proposal % (1 << 32) - _START_BIAS).cast("int")
    template = F.array(*map(_template_to_literal, templates))[number]
    first = F.greatest(start - template["slack"], F.lit(0))
    passage = F.slice(
        words, first + 1, start + template["length"] + template["slack"] - first
    )

    def match(spaced: Column) -> Column:
        coverage = F.size(
            F.filter(template["pairs"], lambda pair: spaced.contains(pair))
        ) / F.size(template["pairs"])
        found = F.struct(
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            number.alias("template"),
            template["label"].alias("label"),
            coverage.alias("coverage"),
        )
        return F.when(
            F.forall(template["phrases"], lambda phrase: spaced.contains(phrase)), found
        )

    return let(F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" ")), match)


def _template_to_literal(template: Template) -> Column:
    def spaced(phrases: Sequence[Sequence[str]]) -> Column:
        return F.lit([f" {' '.join(phrase)} " for phrase in phrases])

    words = template.words()
    return F.struct(
        F.lit(template.label).alias("label"),
        F.lit(len(words)).alias("length"),
        F.lit(template.slack).alias("slack"),
        spaced([phrase for _, phrase in template.key_phrases()]).alias("phrases"),
        spaced(list(pairwise(words)) or [words]).alias("pairs"),
    )
