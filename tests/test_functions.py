"""Edge-case tests for the column functions. The malformed HTML, XML and JSON inputs are synthetic and intentional."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from broadsheet.functions import dates, text
from broadsheet.functions.html import html_to_text, main_text
from broadsheet.functions.json import (
    add_members,
    is_json,
    parse_member_array,
    parse_object,
    parse_object_array,
    value_json,
    value_to_text,
    value_type,
)
from broadsheet.schemas import TEXT, TIME, build_schema
from tests import brute_force
from tests.awkward import MALFORMED_JSON, NON_OBJECT_JSON, DST_GAP_TIMESTAMP, feed
from tests.helpers import at, collect_dicts

PAIR_SCHEMA = build_schema(id=TEXT, title=TEXT)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, inputs, kind=TEXT):
        arrow_table = pa.table({"value": pa.array(list(inputs), to_arrow_type(kind))})
        df = spark.createDataFrame(arrow_table, build_schema(value=kind))
        return [
            row["result"]
            for row in collect_dicts(
                df.select(column_fn(F.col("value")).alias("result"))
            )
        ]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_results(column_fn, expected, **options):
        assert dict(zip(expected, apply(column_fn, expected, **options))) == expected

    return assert_results


def test_parse_feed_date_preserves_wall_clock_time(check):
    expected = at("2025-05-06T10:00")
    variants = [
        "Tue, 6 May 2025 10:00:00 +0530",
        "xyz,  06  MAY  2025  10:00ut",
        " 2025-05-06 10:00-04:00 ",
    ]
    check(
        dates.parse_feed_date,
        dict.fromkeys(
            [*variants, "2025-05-06t10:00:00 CEST", "6 May 2025 10:00:00.000000Z"],
            expected,
        )
        | {
            "2025-05-06": at("2025-05-06"),
            "29 Feb 2024 23:59:59.5": at("2024-02-29T23:59:59.5"),
            "31 Dec 9999 00:00": at("9999-12-31"),
            DST_GAP_TIMESTAMP: at(DST_GAP_TIMESTAMP),
        },
    )


def test_parse_feed_date_returns_null_for_invalid_input(check):
    out_of_range = [
        "29 Feb 2025 10:00",
        "2025-13-01",
        "2025-05-06T24:00",
        "2025-05-06T10:60",
        "2025-05-06T10:00:60",
    ]
    unsupported = [
        "",
        "2025",
        "2025-5-6",
        "6 May 2025",
        "6 May 25 10:00",
        "2025-05-06Z",
        "2025-05-06T10",
        "today",
    ]
    malformed = [
        "2025-05-06T10:00:00.1234567",
        "2025-05-06T10:00.5",
        "2025-05-06T10:00+05",
        "\t2025-05-06",
    ]
    check(
        dates.parse_feed_date,
        dict.fromkeys([None, "٢٠٢٥-05-06", *out_of_range, *unsupported, *malformed]),
    )


def test_timestamp_functions_ignore_session_time_zone(check):
    check(dates.hour_of, {at(DST_GAP_TIMESTAMP): at("2025-03-09T02:00")}, kind=TIME)
    check(
        dates.iso_text,
        {
            at(DST_GAP_TIMESTAMP): DST_GAP_TIMESTAMP,
            at("2025-01-01"): "2025-01-01T00:00:00.000000",
        },
        kind=TIME,
    )
    check(
        dates.epoch_seconds,
        {at("1969-12-31T23:59:59.999999"): -1, at("1970-01-01T00:00:01.9"): 1},
        kind=TIME,
    )


def test_fold_lowercases_unicode_and_trims_only_spaces(check):
    check(
        text.fold,
        {
            " ÉVA ": "éva",
            "\tA\u00a0": "\ta\u00a0",
            "ΟΔΟΣ": "οδος",
            "İ": "İ".lower(),
            None: None,
        },
    )


def test_url_host(check):
    check(
        text.url_host,
        {
            "HTTP://A.example:80/x": "a.example:80",
            "x://a?b://c": "a",
            "x://": "",
            "a.example": None,
        },
    )


def test_html_to_text_replaces_markup_with_space(check):
    check(
        html_to_text,
        {
            None: "",
            "a<b>b</B>c": "a b c",
            "<!DOCTYPE html><?php x ?>a<!-- > <p> -->b<!-->c": "a b c",
            """<img alt="a > b" title='c > d' x=it's>e""": "e",
            '<SCRIPT>if (1 < 2) "</p>"</script >a<style>p > b {}</style>b<scripts>c': "a b c",
            '<script src="x"/>a<script>never closed': "a",
            "a<template>b<template>c</template>d</template>e</template>f<template/>g": "a e f g",
            "1 < 2 <3 <é> and a <b": "1 < 2 <3 <é> and a <b",
            " a\u00a0\x1c\u3000\r\nb\u200bc ": "a b\u200bc",
        },
    )


def test_trailing_slash_in_unquoted_attribute_does_not_close_tag(check):
    hidden_html = [
        "a<script src=//cdn.example/js/>var x=1;</script>b",
        "a<template id=t/>x</template>b",
        "a<style x=1 />b",
    ]
    check(html_to_text, dict.fromkeys(hidden_html, "a b"))
    body = f"<p>{'x' * 201}</p></article>"
    expected_rules = {
        f"<article data-url=/news/>{body}": "article",
        f"<article data-url='/news/'/>{body}": "fallback",
    }
    check(lambda html: main_text(html)["rule"], expected_rules)


def test_entities_are_decoded_once(check):
    check(
        html_to_text,
        {
            "&lt;b&gt; &amp;lt;": "<b> &lt;",
            "&#8217;&#x1F44D;&#0065;&#150;&bigstar;&copy 1": "’👍A–★© 1",
            "&#0;&#xD800;&#" + "9" * 5000 + ";": "\ufffd" * 3,
            "R&D & &bogus; &#; ?a=1&copy=2&region=3": "R&D & &bogus; &#; ?a=1&copy=2&region=3",
            "&am<b>p;": "&am p;",
        },
    )


def test_large_malformed_pages_are_parsed_without_truncation(apply):
    pages = ["<a " * 200_000, "<i>" * 200_000 + "<p>end" + "</b>" * 200_000]
    assert apply(html_to_text, pages) == [pages[0].strip(), "end"]
    assert [result["main_text"] for result in apply(main_text, pages)] == [None, "end"]


def test_extraction_rules_are_applied_in_priority_order(apply):
    templates = {
        "main": "<main>{}</main>",
        "story-body": "<div class='x story-body__y'>{}</div>",
        "entry-content": "<div CLASS=entry-content>{}</div>",
        "post-content": '<div class="post-content">{}</div>',
        "article-body": '<div class="article-body">{}</div>',
        "article": "<article>{}</article>",
    }
    long_blocks = [
        template.format(f"<p>{'x' * 201}</p>") for template in templates.values()
    ]
    short_blocks = [
        template.format(f"<p>{'x' * 200}</p>") for template in templates.values()
    ]
    pages = [
        "".join(long_blocks[:count] + short_blocks[count:] + long_blocks)
        for count in range(7)
    ]
    assert [result["rule"] for result in apply(main_text, pages)] == [
        "fallback",
        *templates,
    ]


def test_unclosed_paragraphs_repeat_only_when_nested(check):
    page = "<div><p>a <b> b</b><p>c</div>d<p>e"
    check(lambda html: main_text(html)["main_text"], {page: "abc c e"})
    check(
        lambda html: main_text(html, nest_paragraphs=False)["main_text"],
        {page: "ab c e"},
    )


def test_random_html_matches_reference_parser(apply):
    tokens = "<p> </p> <P> <p/> <div> </div> <b> </b> <br> <article> </article> <main> </main> <!--<p>--> &amp;".split()
    tokens += [
        '<p class="post-content">',
        "<div class='a story-body'>",
        "<script>'</p>'</script>",
        " a ",
        "long " * 25,
    ]
    rng = random.Random(3)
    pages = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(2000)]

    assert apply(html_to_text, pages) == [
        brute_force.extract_plain_text(page) for page in pages
    ]
    assert [tuple(result.values()) for result in apply(main_text, pages)] == [
        brute_force.story(page) for page in pages
    ]


def test_parse_object_requires_single_json_object(check):
    check(
        lambda value: parse_object(value, PAIR_SCHEMA),
        dict.fromkeys([None, *MALFORMED_JSON, *NON_OBJECT_JSON])
        | {
            ' {"ID": 1, "x": {"id": 2}, "title": "\\u00e9"}\n': {
                "id": None,
                "title": "é",
            },
            '{"id": 1, "id": 2.5, "title": true}': {"id": "2.5", "title": "true"},
        },
    )
    check(
        is_json,
        dict.fromkeys([None, *MALFORMED_JSON], False)
        | dict.fromkeys(['""', "{}", *NON_OBJECT_JSON], True),
    )


def test_array_parsers_require_single_array_of_objects(check):
    invalid_inputs = [
        "",
        "{}",
        "null",
        "[{}",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
        "[{}, null]",
        '[{}, "{}"]',
        "[[]]",
        '[""]',
    ]
    expected = dict.fromkeys(invalid_inputs) | {"[]": 0, "[{},{}]": 2}
    check(lambda body: F.array_size(parse_object_array(body, PAIR_SCHEMA)), expected)
    check(lambda body: F.array_size(parse_member_array(body)), expected)


def test_json_numbers_preserve_original_formatting(check):
    numbers = [
        "1.10",
        "1e3",
        "-2.50E-03",
        "100000000.5",
        "12345678901234567890.123",
        "9" * 30,
        "-0",
        "7",
    ]
    object_cases = {
        f'{{"title": "a\\": 1.0 \\\\", "n": [0.5], "id" : {number}}}': number
        for number in numbers
    }
    object_cases |= dict.fromkeys(
        f'{{"n": 1.5, {member}}}'
        for member in ['"id": 01.5', '"id": 1.', '"id": -', "2.5: 1"]
    )
    object_cases['{"n": 1.5, "id": ": 1.50"}'] = ": 1.50"
    array_cases = {f"[{body}]": number for body, number in object_cases.items()}

    check(lambda body: parse_object(body, PAIR_SCHEMA)["id"], object_cases)
    check(lambda body: parse_object_array(body, PAIR_SCHEMA)[0]["id"], array_cases)
    check(lambda body: value_to_text(parse_member_array(body)[0]["id"]), array_cases)


def test_parsed_members_preserve_json_type_and_text(apply):
    def map_members(value_fn):
        [members] = apply(
            lambda text: F.transform_values(
                parse_member_array(text)[0], lambda _, v: value_fn(v)
            ),
            [body],
        )
        return dict(members)

    body = r'[{"a": "7", "b": -7e999, "c": "\"{]", "d": {"x": 1.0, "x": "=2"}, "": [], "f": 1, "f": false, "#": null}]'
    expected_types = {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "object",
        "": "array",
        "f": "boolean",
        "#": "null",
    }
    expected_json = [
        '"7"',
        "-7e999",
        r'"\"{]"',
        '{"x":1.0,"x":"=2"}',
        "[]",
        "false",
        "null",
    ]
    assert map_members(value_type) == expected_types
    assert map_members(value_json) == dict(zip(expected_types, expected_json))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.sampled_from(["id", "title", "n", "}"]), st.text()),
        min_size=20,
    )
)
def test_objects_round_trip_through_parse_object_and_add_members(apply, objects):
    bodies = [
        f" {json.dumps(value, indent=1, ensure_ascii=False)}\n" for value in objects
    ]

    assert apply(lambda value: parse_object(value, PAIR_SCHEMA), bodies) == [
        brute_force.pick(o, *PAIR_SCHEMA.names) for o in objects
    ]
    extended = apply(lambda value: add_members(value, n=F.lit(1)), bodies)
    assert [json.loads(value) for value in extended] == [
        value | {"n": 1} for value in objects
    ]
