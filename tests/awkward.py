"""A small snapshot of edge-case test data. All rows are synthetic, and the malformed ones are intentional."""

import json
import random

from tests.helpers import make_article, at, make_message

LONG_TEXT = "word " * 50
# 02:30 on this day does not exist in the time zone of the test session.
DST_GAP_TIMESTAMP = "2025-03-09T02:30:00.000001"

DATES = [
    None,
    "2025-05-01",
    "2025-03-09t02:30:00.5z",
    " Tue, 6 May 2025 10:00:00 +0530 ",
    "06 MAY 2025 23:59 EST",
    "2024-02-29 08:00+02:00",
    "0001-01-01",
]
INVALID_DATES = [
    "",
    "2025",
    "2025-02-30",
    "2025-05-01T24:00",
    "1 Mai 2025 10:00",
    "0000-01-01",
    "2025-05-01\n",
]
SOURCES = ["Alpha", "Alpha", "Alpha", "Beta", "Gamma", "alpha", "Alpha ", "", None]
AUTHORS = [
    "Ann",
    " ANN ",
    "ann\t",
    "Alpha",
    "İpek",
    "ΟΔΥΣΣΕΑΣ",
    "👍",
    "ﬁn",
    "",
    "  ",
    None,
]
CATEGORIES = ["Space", " Space ", "space", "General", "\t", "", " ", None]
TITLES = ["One", " one ", "Two", "Three", "Four", "Sans titre", " SANS TITRE", "", " "]
CONTENTS = [
    LONG_TEXT,
    LONG_TEXT,
    " 12345678901 ",
    " 1234567890 ",
    "👍" * 10,
    "👍" * 11,
    "\t" * 11,
    "",
    None,
]
URLS = (
    ["https://alpha.example/live"] * 3
    + [f"https://alpha.example/{n}" for n in range(6)]
    + [" ", "", None]
)
TIMES = [
    None,
    at(DST_GAP_TIMESTAMP),
    at(DST_GAP_TIMESTAMP, us=999_999),
    *[at("2025-02-01", h=29 * n) for n in range(30)],
]

NON_OBJECT_JSON = ["[]", '[{"id": "x"}]', '"ping"', "42", "null", " true "]
MALFORMED_JSON = [
    "",
    " ",
    "ping",
    '{"id": "cut',
    '{"id": "x"} y',
    '{"id": "x"}{"id": "y"}',
    '{"id": "x"},{"id": "y"}',
]
MALFORMED_JSON += [
    '{"id": "x"}]',
    "{'id': 'x'}",
    '{"id": "x",}',
    '{"n": NaN}',
    '{"id": "a\nb"}',
]

PAGES = [
    f"<ARTICLE><P>{LONG_TEXT}</P><p></p><p>a <b>b</b>&amp;c<!-- > -->d</p></ARTICLE>",
    f"<article><p>teaser</p></article><div class='x post-content'><div><p>{LONG_TEXT}</div><p>two<p>three</div><p>out",
    f'<div id="article-body" title="a > b"><p>no</p></div><main><p>{LONG_TEXT}&lt;b&gt;</p></main>',
    f'<section CLASS="story-body__in"><p>{"x" * 201}</p></section><div class=entry-content><p>{"y" * 200}</p></div>',
    f'<script>"<article><p>{LONG_TEXT}</p></article>"</script>'
    + "".join(f"<p>{n}</p>" for n in range(25)),
    f"<template><template></template><p>hidden</p></template><b class='article-body'><p>{LONG_TEXT}<br>1 < 2</b>",
    "<html><body><div id='app'></div></body></html>",
    "",
    None,
]


def feed(*items: str) -> str:
    body = "".join(f"<item>{item}</item>" for item in items)
    namespaces = 'xmlns:dc="urn:made-up:dc" xmlns:media="urn:made-up:media"'
    return f'<?xml version="1.0" encoding="ISO-8859-1"?><rss {namespaces}><channel><title>T</title>{body}</channel></rss>'


def make_feed_items(site: str, count: int) -> list[str]:
    return [
        f"<title>{site} {n}</title><link>https://{site}.example/{n}</link><description>All about {n}.</description>"
        for n in range(count)
    ]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "feed_sources": [
            {
                "source": name,
                "list_position": position,
                "rss_url": f"https://{name}.example/rss",
            }
            for name, position in [
                ("Beta", 1),
                ("Alpha", 2),
                ("Gamma", 2),
                ("Silent", 4),
            ]
        ],
        "feed_fetches": _make_fetches(),
        "article_pages": _make_downloads(),
        "pages": [{"page_id": n, "html": html} for n, html in enumerate(PAGES)],
        "topic_messages": _make_messages(rng),
        "offset_commits": _make_commits(),
        "bronze_objects": _make_bronze_objects(rng),
        "silver_articles": _make_silver_rows(rng),
        "articles_gold": _make_gold_rows(rng),
        "silver_objects": _make_silver_files(rng),
    }


def _make_record(rng: random.Random, article_id: str | None) -> dict:
    choices = {
        "title": TITLES,
        "author": AUTHORS,
        "category": CATEGORIES,
        "content": CONTENTS,
        "source": SOURCES,
    }
    fields = {name: rng.choice(values) for name, values in choices.items()}
    return make_article(
        article_id, **fields, url=rng.choice(URLS), date=rng.choice(DATES)
    )


def _make_invalid_records() -> list[dict]:
    return [
        make_article(None),
        make_article("s1", title=None),
        make_article(
            "i" * 256, author="👍" * 256, category="c" * 101, source="s" * 101
        ),
        *[make_article(f"d{n}", date=text) for n, text in enumerate(INVALID_DATES)],
    ]


def _make_gold_rows(rng: random.Random) -> list[dict]:
    dates = [
        *TIMES[:8],
        at("1969-12-31T23:59:59.5"),
        at("9999-12-31T23:59"),
        at("10000-01-01"),
    ]
    rows = [_make_record(rng, f"g{n}") for n in range(150)]
    # One connected component forming a long chain: each URL has two titles, and each title has two URLs.
    rows += [
        make_article(
            f"c{n}", title=f"Link {(n + 1) // 2}", url=f"https://chain.example/{n // 2}"
        )
        for n in range(24)
    ]
    rows += [
        make_article(f"u{n}", title="", url="https://untitled.example")
        for n in range(2)
    ]
    rows += [
        make_article("👍" * 255, content="long " * 10_000),
        make_article("", source="Only once"),
    ]
    rows += [make_article("g1 "), make_article("g1 |")]
    return [
        row | {"date": rng.choice(dates), "processed_at": rng.choice(TIMES)}
        for row in rows
    ]


def _make_silver_rows(rng: random.Random) -> list[dict]:
    ids = [f"s{n}" for n in range(25)] + [f"g{n}" for n in range(15)] + ["s1 ", "S1"]
    file_names = [
        "batch_1",
        "batch_2",
        "deep/streaming_0",
        "other",
        "streaming_1",
        "streaming_2",
        "streaming_3",
        "é",
    ]
    files = {
        name: [_make_record(rng, rng.choice(ids)) for _ in range(12)]
        for name in file_names
    }
    files["batch_2"].append(
        make_article("i" * 255, author="👍" * 255, category="c" * 100, title="")
    )
    files["streaming_2"] = (
        _make_invalid_records()
        + files["streaming_2"]
        + [make_article("layer", processing_layer="l" * 101)]
    )
    return [
        {
            "object_key": f"cleaned_news/{name}.json",
            "pos": pos,
            "processing_layer": "silver",
        }
        | record
        | {"processed_at": rng.choice(TIMES[:6])}
        for name, records in files.items()
        for pos, record in enumerate(records)
    ]


def _make_raw_records(rng: random.Random, count: int) -> list[dict]:
    ids = [f"b{n}" for n in range(20)] + ["s1", "s2", "g1"]
    return [
        _make_record(rng, rng.choice(ids)) | {"content": rng.choice(PAGES)}
        for _ in range(count)
    ]


def _make_bronze_objects(rng: random.Random) -> list[dict]:
    nonconforming_records = [
        {},
        {
            "id": 7,
            "title": True,
            "ID": "x",
            "tags": ["a"],
            "image": {"id": "inner"},
            "score": 1.5,
            "n": None,
        },
    ]
    keys = [
        "batch_1.json",
        "batch_9.json",
        "deep/er/streaming_9.json",
        "_hidden",
        "a b+%20é=[1]*.json",
        "../up",
        "/x",
    ]
    keys += ["", "deep", "batch_9.json/inner.json", "é" * 200]
    bodies = {
        f"raw_news/{key}": json.dumps(_make_raw_records(rng, 5), indent=2)
        for key in keys
    }
    bodies |= {
        f"raw_news/broken_{n}.json": text
        for n, text in enumerate(["", "[{}", "[{}] []", "[{}, 1]", "[null]"])
    }
    bodies |= {
        "raw_news/batch_odd.json": json.dumps(
            nonconforming_records + _make_invalid_records(), ensure_ascii=False
        ),
        "raw_news/batch_empty.json": " [ ]\n",
        "raw_news/batch_object.json": '{"error": "slow down"}',
        "raw_news/streaming_1.json": "",
        "archived/raw_news/batch_9.json": json.dumps(_make_raw_records(rng, 2)),
        "archived/raw_news/batch_2.json": json.dumps(_make_raw_records(rng, 3)),
        "archived/raw_news/streaming_2.json": json.dumps(_make_invalid_records()[:2]),
        "archived/raw_news/streaming_3.json": "[]",
        "archived/raw_news/broken_1.json": "[",
        "elsewhere/batch_1.json": json.dumps([make_article("elsewhere")]),
    }
    return [
        {"object_key": key, "written_at": rng.choice(TIMES[1:]), "body": body}
        for key, body in bodies.items()
    ]


def _make_silver_files(rng: random.Random) -> list[dict]:
    extra_fields = {
        "pos": "7",
        "n": 7.5,
        "a.b": None,
        "é": {"x": ["#", "=1", True]},
        "_topic_offset": 1,
        '"': "\x01]",
    }
    timestamp_records = [
        {"processed_at": time, "processing_layer": 1, **extra_fields}
        for time in [*DATES, DST_GAP_TIMESTAMP, "soon", 5]
    ]
    files = [
        file | {"object_key": file["object_key"].replace("raw_", "cleaned_")}
        for file in _make_bronze_objects(rng)
    ]
    return [
        *files,
        {
            "object_key": "cleaned_news/timed.json",
            "written_at": TIMES[1],
            "body": json.dumps(timestamp_records),
        },
    ]


def _make_messages(rng: random.Random) -> list[dict]:
    payloads = [
        *_make_raw_records(rng, 40),
        *[_make_record(rng, f"m{n % 9}") for n in range(20)],
        *_make_invalid_records(),
    ]
    payloads += [
        None,
        " { } ",
        '{"id": 5, "title": false, "nested": {"source": "x"}}',
        *NON_OBJECT_JSON,
        *MALFORMED_JSON,
    ]
    payloads += rng.sample(payloads, 15)
    # The offsets span a block boundary.
    offsets = rng.sample(range(65_470, 65_600), len(payloads))
    rows = [
        make_message(
            rng.choice([0, 0, 1, 7]),
            offset,
            payload,
            key=rng.choice(["Alpha", "Beta", None]),
        )
        | {"sent_at": at(DST_GAP_TIMESTAMP, h=rng.randrange(70), us=rng.randrange(2))}
        for offset, payload in zip(offsets, payloads)
    ]
    return rows + rng.sample(rows, 25)


def _make_commits() -> list[dict]:
    commits = [
        ("bronze-writer", 0, 65_590, 1),
        ("bronze-writer", 0, 65_580, 2),
        ("bronze-writer", 0, 65_500, 2),
        ("bronze-writer", 1, 70_000, 1),
        ("audit-reader", 7, 65_550, 1),
        ("audit-reader", 1, 3, 1),
        ("idle-reader", 99, 1, 1),
    ]
    columns = ("consumer_group", "partition_no", "next_offset")
    return [
        dict(
            zip(columns, commit),
            commit_id=n,
            committed_at=at("2025-05-12", h=commit[-1]),
        )
        for n, commit in enumerate(commits)
    ]


def _make_fetches() -> list[dict]:
    edge_case_items = [
        "",
        "<title> </title><title>second</title><media:title>no</media:title><category/><category>x</category>",
        "<title>\u00a0Café &amp;amp; 👍\n</title><dc:creator>Cy</dc:creator><author>Al</author><pubDate>soon</pubDate>",
        "<link> https://alpha.example/live </link><dc:creator/><author>Al</author><pubDate>2025-05-01</pubDate>",
        "<link>https://alpha.example/live</link><description>lead <b>nested</b> tail</description>",
        "<description><![CDATA[<p>An <item>in</item> CDATA</p>]]><!-- <item/> --> too</description>"
        "<x><title>too deep</title></x>",
        f"<link>https://new.example/1</link><author>{'a' * 256}</author><item><title>inner</title></item>",
        "<link>https://new.example/1</link><title>Later title</title>",
    ]
    responses = [
        ("Alpha", 200, feed(*edge_case_items, *make_feed_items("alpha", 4))),
        ("Gamma", 200, feed(*make_feed_items("gamma", 12))),
        ("Beta", 304, feed(*make_feed_items("alpha", 9))),
        ("Alpha", 200, feed(*make_feed_items("again", 2))),
        ("Retired", 200, feed(*make_feed_items("retired", 2))),
        ("Beta", 503, feed(*make_feed_items("beta", 2))),
        ("Beta", None, None),
        ("Beta", 200, None),
        ("Beta", 200, ""),
        ("Beta", 200, feed()),
        ("Beta", 200, feed(*make_feed_items("beta", 2), "<title>&nbsp;</title>")),
        ("Beta", 200, feed(*make_feed_items("beta", 2))[:-3]),
        (
            "Beta",
            200,
            '<feed xmlns="urn:made-up:atom"><item><title>x</title></item></feed>',
        ),
    ]
    runs = [
        (1, "batch", responses[:1] + responses[2:]),
        (-2, "streaming", responses),
        (3, "batch", responses[5:]),
    ]
    runs += [(-4, "batch", responses[2:4]), (1, "streaming", responses[3:4])]
    rows = [
        {
            "run_id": run_id,
            "run_kind": kind,
            "source": source,
            "http_status": status,
            "body": body,
        }
        for run_id, kind, run_responses in runs
        for source, status, body in run_responses
    ]
    return [
        row | {"fetch_id": 3000 * n, "fetched_at": at(DST_GAP_TIMESTAMP, us=-(n % 3))}
        for n, row in enumerate(rows)
    ]


def _make_downloads() -> list[dict]:
    rows = [
        (f"https://alpha.example/{n}", 0, 200, html) for n, html in enumerate(PAGES)
    ]
    rows += [
        ("https://alpha.example/live", hour, 200, PAGES[n % 4])
        for n, hour in enumerate([0, 6, 30, 30])
    ]
    rows += [
        ("https://alpha.example/live", 40, status, PAGES[0]) for status in (400, None)
    ]
    rows += [
        ("https://alpha.example/6", -1, 200, PAGES[0]),
        ("", 0, 200, PAGES[0]),
        ("HTTP://A.b?c://d", 0, 200, ""),
    ]
    return [
        {
            "page_id": n,
            "url": url,
            "fetched_at": at(DST_GAP_TIMESTAMP, h=hour),
            "http_status": status,
            "html": html,
        }
        for n, (url, hour, status, html) in enumerate(rows)
    ]
