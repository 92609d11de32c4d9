"""Slow, pure Python reference implementations of the plans that cannot be expressed in SQL.

They share no code with the library and use different parsers: DOM-based where the library streams.
Each function named after a plan returns its expected rows, excluding ids and timestamps generated at run time.
"""

import json
import re
from collections import defaultdict
from datetime import datetime
from functools import cache
from html.parser import HTMLParser
from statistics import fmean
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.helpers import read_table

FIELDS = ("id", "title", "author", "date", "category", "content", "source", "url")

table = cache(read_table)


def pick(row: dict, *columns: str, **extra_fields) -> dict:
    return {name: row.get(name) for name in columns} | extra_fields


def group_by(rows, *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def succeeded(row: dict) -> bool:
    return row["http_status"] is not None and row["http_status"] < 400


class Element:
    def __init__(self, tag: str, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def ancestry(self):
        return [self, *self.parent.ancestry()] if self.parent else []

    def below(self):
        for child in (
            [] if self.tag in ("script", "style", "template") else self.children
        ):
            yield child
            if isinstance(child, Element):
                yield from child.below()

    def elements(self):
        return [node for node in self.below() if isinstance(node, Element)]


class Document(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.root = self.open = Element("")
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open.children.append(Element(tag, attrs, self.open))
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        self.open = next(
            (element.parent for element in self.open.ancestry() if element.tag == tag),
            self.open,
        )
        self.handle_comment("")

    def handle_comment(self, data):
        self.open.children.append(Element("!"))

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        children = self.open.children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def extract_plain_text(html: str | None) -> str:
    return " ".join(
        word
        for node in Document(html).root.below()
        if isinstance(node, str)
        for word in node.split()
    )


@cache
def story(html: str | None, nested: bool = True) -> tuple[str, str | None, int]:
    def extract_text(paragraph: Element) -> str:
        text = ""
        for node in paragraph.below():
            if isinstance(node, str):
                text += node.strip()
            elif node.tag == "p" and not nested:
                break
        return text

    def extract_paragraphs(block: Element) -> list[str]:
        return [
            extract_text(element) for element in block.elements() if element.tag == "p"
        ]

    root = Document(html).root
    for rule in (
        "article",
        "article-body",
        "post-content",
        "entry-content",
        "story-body",
        "main",
    ):
        if rule in ("article", "main"):
            blocks = [element for element in root.elements() if element.tag == rule]
        else:
            blocks = [
                element
                for element in root.elements()
                if rule in (element.attributes.get("class") or "")
            ]
        if blocks and len(" ".join(paragraphs := extract_paragraphs(blocks[0]))) > 200:
            return rule, " ".join(paragraphs), len(paragraphs)
    paragraphs = extract_paragraphs(root)[:20]
    return (
        ("fallback", " ".join(paragraphs), len(paragraphs))
        if " ".join(paragraphs)
        else ("none", None, 0)
    )


def parse_feed(body: str | None) -> list[dict] | None:
    def get_child_text(item, tag: str) -> str | None:
        child = next((node for node in item.childNodes if node.nodeName == tag), None)
        text = ""
        for node in child.childNodes if child else []:
            if node.nodeType == node.ELEMENT_NODE:
                break
            text += (
                node.data
                if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
                else ""
            )
        return text.strip() or None

    try:
        items = minidom.parseString(body or "").documentElement.getElementsByTagNameNS(
            None, "item"
        )
    except ExpatError:
        return None
    tags = {
        name: name for name in ("title", "link", "description", "category", "author")
    }
    tags |= {"pub_date": "pubDate", "creator": "dc:creator"}
    return [
        {name: get_child_text(item, tag) for name, tag in tags.items()}
        for item in items
    ]


def parse_date(text: str | None) -> np.datetime64 | None:
    stripped = re.sub(
        r"(?i)^[a-z]{3}, |(?<=\d) ?(z|ut|[a-z]{3,4}|[+-]\d\d:?\d\d)$",
        "",
        (text or "").strip(" "),
    )
    time_formats = ("%H:%M", "%H:%M:%S", "%H:%M:%S.%f")
    for fmt in ["%Y-%m-%d"] + [
        day + time
        for day in ("%Y-%m-%dT", "%Y-%m-%d ", "%d %b %Y ")
        for time in time_formats
    ]:
        try:
            return np.datetime64(datetime.strptime(stripped, fmt), "us")
        except ValueError:
            continue
    return None


def parse_json(text: str | None):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return None


def to_record(value: dict) -> dict:
    return {
        name: (
            v if (v := value.get(name)) is None or isinstance(v, str) else json.dumps(v)
        )
        for name in FIELDS
    }


def is_valid_record(record: dict) -> bool:
    max_lengths = {
        "id": 255,
        "author": 255,
        "category": 100,
        "source": 100,
        "processing_layer": 100,
    }
    return (
        None not in (record.get("id", "new"), record["title"])
        and all(
            len(record.get(name) or "") <= limit for name, limit in max_lengths.items()
        )
        and (record["date"] is None or parse_date(record["date"]) is not None)
    )


def cleaned(record: dict) -> dict:
    return record | {
        "content": extract_plain_text(record["content"]),
        "processing_layer": "silver",
    }


def get_loadable_records(records) -> list[dict]:
    return [
        record | {"date": parse_date(record["date"])}
        for record in records
        if is_valid_record(record)
    ]


@cache
def _parse_feed_items(folder: str) -> list[dict]:
    fetches = [fetch for fetch in table(folder, "feed_fetches") if succeeded(fetch)]
    return [
        f | item | {"pos": pos}
        for f in fetches
        for pos, item in enumerate(parse_feed(f["body"]) or [])
    ]


def _build_articles(folder: str) -> list[dict]:
    pages = sorted(
        filter(succeeded, table(folder, "article_pages")),
        key=lambda p: (p["fetched_at"], p["page_id"]),
    )
    latest_by_url = {page["url"]: page for page in pages}
    articles = []
    for item in _parse_feed_items(folder):
        page = latest_by_url.get(item["link"], {})
        text = story(page.get("html"))[1]
        fields = {
            "title": item["title"] or "Sans titre",
            "author": item["creator"] or item["author"] or item["source"],
            "date": item["pub_date"] or str(item["fetched_at"]),
            "category": item["category"] or "General",
            "description": item["description"] or "",
            "url": item["link"] or "",
            "page_id": page.get("page_id"),
            "content_from": "page" if text else "description",
            "content": text or item["description"] or "",
        }
        articles.append(item | fields)
    return articles


def _select_articles_within_quota(folder: str, run_kind: str) -> list[dict]:
    source_order = {
        row["source"]: row["list_position"] for row in table(folder, "feed_sources")
    }
    candidates = [
        a
        for a in _build_articles(folder)
        if a["run_kind"] == run_kind and a["source"] in source_order and a["pos"] < 10
    ]
    candidates.sort(key=lambda a: (source_order[a["source"]], a["fetch_id"], a["pos"]))
    quota = 20 if run_kind == "streaming" else None
    return [
        a | {"seq": seq}
        for run in group_by(candidates, "run_id").values()
        for seq, a in enumerate(run[:quota])
    ]


def _clean_bronze_files(folder: str, prefix: str) -> list[dict]:
    rows = []
    for file in table(folder, "bronze_objects"):
        values = parse_json(file["body"])
        if (
            file["object_key"].startswith(prefix)
            and isinstance(values, list)
            and {*map(type, values)} == {dict}
        ):
            key = "cleaned_news/" + file["object_key"].removeprefix(prefix)
            rows += [
                cleaned(to_record(value)) | {"object_key": key, "pos": pos}
                for pos, value in enumerate(values)
            ]
    return rows


def clean_messages(folder: str) -> list[dict]:
    messages = sorted(
        table(folder, "topic_messages"),
        key=lambda m: (m["partition_no"], m["msg_offset"]),
    )
    return [
        m | cleaned(to_record(value))
        for m in messages
        if isinstance(value := parse_json(m["msg_value"]), dict)
    ]


def _deduplicate_by_id(rows: list[dict]) -> list[dict]:
    return [group[0] for group in group_by(rows, "id").values()]


def feed_items(folder):
    columns = (
        "fetch_id",
        "pos",
        "source",
        "title",
        "link",
        "pub_date",
        "description",
        "category",
        "creator",
        "author",
    )
    return [pick(item, *columns) for item in _parse_feed_items(folder)]


def feed_item_articles(folder):
    columns = (
        "fetch_id",
        "pos",
        "title",
        "author",
        "date",
        "category",
        "description",
        "source",
        "url",
    )
    return [pick(article, *columns) for article in _build_articles(folder)]


def article_full_text(folder):
    return [
        pick(a, "fetch_id", "pos", "url", "page_id", "content_from", "content")
        for a in _build_articles(folder)
    ]


def feed_fetch_health(folder):
    listed_sources = {row["source"] for row in table(folder, "feed_sources")}
    fetches = sorted(
        table(folder, "feed_fetches"), key=lambda fetch: fetch["fetched_at"]
    )
    metrics = (
        "fetches",
        "no_response",
        "http_errors",
        "malformed",
        "without_items",
        "with_items",
        "items",
    )
    health = {
        source: dict.fromkeys(metrics, 0)
        | {"source": source, "listed": source in listed_sources, "last_good_at": None}
        for source in listed_sources | {fetch["source"] for fetch in fetches}
    }
    for fetch in fetches:
        row = health[fetch["source"]]
        row["fetches"] += 1
        if not succeeded(fetch):
            row["no_response" if fetch["http_status"] is None else "http_errors"] += 1
        elif items := parse_feed(fetch["body"]):
            row["with_items"] += 1
            row["items"] += len(items)
            row["last_good_at"] = fetch["fetched_at"]
        else:
            row["malformed" if items is None else "without_items"] += 1
    return list(health.values())


def feed_run_yield(folder):
    keys = ("run_id", "run_kind", "source")
    listed_sources = {row["source"] for row in table(folder, "feed_sources")}
    items = group_by(_parse_feed_items(folder), *keys)
    selected = group_by(
        _select_articles_within_quota(folder, "batch")
        + _select_articles_within_quota(folder, "streaming"),
        *keys,
    )
    return [
        pick(
            fetches[0],
            *keys,
            fetches=len(fetches),
            items=len(items[key]),
            articles=len(selected[key]),
        )
        for key, fetches in group_by(table(folder, "feed_fetches"), *keys).items()
        if fetches[0]["source"] in listed_sources
    ]


def feed_new_links(folder):
    known_urls = {
        row["url"]
        for name in ("silver_articles", "articles_gold")
        for row in table(folder, name)
    } | {None}
    new_items = sorted(
        (i for i in _parse_feed_items(folder) if i["link"] not in known_urls),
        key=lambda i: (i["fetched_at"], i["fetch_id"]),
    )
    return [
        pick(
            occurrences[0],
            "source",
            "link",
            title=occurrences[0]["title"] or "Sans titre",
            first_seen_at=occurrences[0]["fetched_at"],
            last_seen_at=occurrences[-1]["fetched_at"],
            fetches=len({item["fetch_id"] for item in occurrences}),
        )
        for occurrences in group_by(new_items, "source", "link").values()
    ]


def feed_cap_losses(folder):
    stages = [
        _parse_feed_items(folder),
        [item for item in _parse_feed_items(folder) if item["pos"] < 10],
        _select_articles_within_quota(folder, "batch")
        + _select_articles_within_quota(folder, "streaming"),
    ]
    rows = []
    for feed in table(folder, "feed_sources"):
        links = [
            {item["link"] for item in items if item["source"] == feed["source"]}
            - {None}
            for items in stages
        ]
        n_total, n_within_cap, n_selected = map(len, links)
        losses = {
            "lost_to_quota": n_within_cap - n_selected,
            "lost_to_cap": n_total - n_within_cap,
        }
        rows.append(pick(feed, "source", offered=n_total, taken=n_selected, **losses))
    return rows


def html_to_text(folder):
    texts = [
        pick(page, "page_id", text=extract_plain_text(page["html"]))
        for page in table(folder, "article_pages")
    ]
    return [row | {"chars": len(row["text"])} for row in texts]


def page_main_text(folder):
    pages = filter(succeeded, table(folder, "article_pages"))
    return [
        pick(
            p, "page_id", "url", rule=story(p["html"])[0], main_text=story(p["html"])[1]
        )
        for p in pages
    ]


def web_page_main_text(folder):
    extracted = {
        page["page_id"]: story(page["html"], nested=False)
        for page in table(folder, "pages")
    }
    return [
        {"page_id": page, "main_text": text, "paragraphs": count}
        for page, (_, text, count) in extracted.items()
    ]


def page_selector_usage(folder):
    pages = []
    for page in table(folder, "article_pages"):
        host = (
            re.split("[/?#]", page["url"].partition("://")[2])[0].lower()
            if "://" in page["url"]
            else None
        )
        rule, text, _ = story(page["html"]) if succeeded(page) else ("failed", None, 0)
        pages.append({"host": host, "rule": rule, "text": text})
    pages_by_host = group_by(pages, "host")
    return [
        {
            "host": host,
            "rule": rule,
            "page_count": len(group),
            "share": len(group) / len(pages_by_host[host,]),
        }
        | {"avg_chars": group[0]["text"] and fmean(len(page["text"]) for page in group)}
        for (host, rule), group in group_by(pages, "host", "rule").items()
    ]


def feeds_to_bronze(folder):
    return [
        pick(article, "run_id", *FIELDS[1:], pos=article["seq"])
        for article in _select_articles_within_quota(folder, "batch")
    ]


def feeds_to_topic(folder):
    columns = ("run_id", "seq", "title", "author", "date", "category", "content", "url")
    return [
        pick(article, *columns, msg_key=article["source"])
        for article in _select_articles_within_quota(folder, "streaming")
    ]


def hourly_stream_run(folder):
    rows = get_loadable_records(
        map(cleaned, _select_articles_within_quota(folder, "streaming"))
    )
    return [pick(row, *FIELDS[1:], processed_by="silver") for row in rows]


def daily_batch_run(folder):
    gold = table(folder, "articles_gold") + get_loadable_records(
        map(cleaned, _select_articles_within_quota(folder, "batch"))
    )
    mart = []
    for (source,), rows in group_by(
        [r for r in gold if len((r["content"] or "").strip(" ")) > 10], "source"
    ).items():
        has_valid_date = [
            r["date"] is not None and r["date"] < np.datetime64("10000-01-01")
            for r in rows
        ]
        times = [
            time
            for r, valid in zip(rows, has_valid_date)
            if (time := r["date" if valid else "processed_at"]) is not None
        ]
        date_range = {
            "first_article_date": min(times, default=None),
            "last_article_date": max(times, default=None),
        }
        mart.append({"source": source, "article_count": len(rows)} | date_range)
    return mart


def bronze_to_silver(folder):
    processed_keys = {row["object_key"] for row in table(folder, "silver_articles")}
    return [
        row
        for row in _clean_bronze_files(folder, "raw_news/")
        if row["object_key"] not in processed_keys
    ]


def stream_bronze_to_silver(folder):
    columns = (
        "object_key",
        "pos",
        "id",
        "title",
        "source",
        "date",
        "content",
        "processing_layer",
    )
    return [pick(row, *columns) for row in _clean_bronze_files(folder, "raw_news/")]


def silver_rebuild_from_archive(folder):
    columns = ("object_key", "pos", "id", "content")
    existing_by_key = group_by(
        [pick(row, *columns) for row in table(folder, "silver_articles")],
        "object_key",
        "pos",
    )
    rows = [
        pick(row, *columns) for row in _clean_bronze_files(folder, "archived/raw_news/")
    ]
    matches = [existing_by_key[row["object_key"], row["pos"]] for row in rows]
    return [
        row | {"change": "same" if row in old else "changed" if old else "new"}
        for row, old in zip(rows, matches)
    ]


def batch_and_stream_to_gold(folder):
    batch_rows = [
        row | {"origin": "silver"} for row in table(folder, "silver_articles")
    ]
    batch_rows += [row | {"origin": "bronze"} for row in bronze_to_silver(folder)]
    batch_rows.sort(key=lambda row: (row["object_key"], row["pos"]))
    pending = get_loadable_records(
        batch_rows + [row | {"origin": "topic"} for row in clean_messages(folder)]
    )
    rows = _deduplicate_by_id(
        [row | {"origin": "gold"} for row in table(folder, "articles_gold")] + pending
    )
    return [
        pick(row, "id", "origin", "title", "source", "content", "date") for row in rows
    ]


def overlapping_runs(folder):
    silver = table(folder, "silver_articles") + bronze_to_silver(folder)
    silver.sort(key=lambda row: (row["object_key"], row["pos"]))
    gold = _deduplicate_by_id(
        [row | {"object_key": None} for row in table(folder, "articles_gold")]
        + get_loadable_records(silver)
    )
    silver_by_key = group_by(silver, "object_key")
    gold_by_key = group_by(gold, "object_key")
    rows = []
    for file in table(folder, "bronze_objects"):
        if file["object_key"].startswith("raw_news/"):
            key = (file["object_key"].replace("raw_news/", "cleaned_news/", 1),)
            processed = silver_by_key[key] or parse_json(file["body"]) == []
            counts = {
                "silver_records": len(silver_by_key[key]),
                "gold_rows": len(gold_by_key[key]),
            }
            counts["quarantined"] = sum(
                not is_valid_record(record) for record in silver_by_key[key]
            )
            rows.append(
                pick(
                    file,
                    "object_key",
                    final_key="archived/" * bool(processed) + file["object_key"],
                    **counts,
                )
            )
    return rows


def stream_topic_to_gold(folder):
    existing_ids = {row["id"] for row in table(folder, "articles_gold")}
    rows = [
        row
        for row in _deduplicate_by_id(get_loadable_records(clean_messages(folder)))
        if row["id"] not in existing_ids
    ]
    return [
        pick(row, *FIELDS, "partition_no", "msg_offset", processed_by="silver")
        for row in rows
    ]


def stream_daily_volume(folder):
    rows_by_day = defaultdict(list)
    for row in clean_messages(folder):
        time = row["sent_at"] if row["date"] is None else parse_date(row["date"])
        if (
            all(value is not None for value in (row["id"], row["title"], time))
            and len(row["content"]) > 10
        ):
            rows_by_day[time.astype("datetime64[D]")].append(row)
    return [
        {"published_date": day, "article_count": len({row["id"] for row in rows})}
        | {"active_sources": len({row["source"] for row in rows} - {None})}
        for day, rows in rows_by_day.items()
    ]


def stream_closed_days(folder):
    messages = table(folder, "topic_messages")
    batch_by_offset = {}
    seconds = [
        int(message["sent_at"].astype("datetime64[s]").astype(int))
        for message in messages
    ]
    cutoffs = [
        min(seconds) + (max(seconds) - min(seconds)) * run // 3
        for run in (1, 2)
        if seconds
    ]
    for partition in group_by(
        [m | {"second": s} for m, s in zip(messages, seconds)], "partition_no"
    ).values():
        batch = 0
        for message in sorted(partition, key=lambda message: message["msg_offset"]):
            batch = max(batch, sum(message["second"] > cutoff for cutoff in cutoffs))
            batch_by_offset[message["partition_no"], message["msg_offset"]] = batch
    articles = [
        row
        | {
            "day": row["sent_at"].astype("datetime64[D]"),
            "wave": batch_by_offset[row["partition_no"], row["msg_offset"]],
        }
        for row in clean_messages(folder)
        if row["id"] is not None
    ]
    watermark_day = np.datetime64("0001-01-01")
    for _, batch in sorted(group_by(articles, "wave").items()):
        for row in batch:
            row["late"] = row["day"] < watermark_day
        watermark_day = max(watermark_day, *[row["day"] - 1 for row in batch])
    return [
        {
            "sent_day": day,
            "closed": day < watermark_day,
            "article_count": len({row["id"] for row in rows if not row["late"]}),
            "active_sources": len(
                {row["source"] for row in rows if not row["late"]} - {None}
            ),
            "late_deliveries": sum(row["late"] for row in rows),
        }
        for (day,), rows in group_by(articles, "day").items()
    ]


def silver_files_import(folder):
    rows = []
    for file in table(folder, "silver_objects"):
        records = (
            parse_json(file["body"])
            if file["object_key"].startswith("cleaned_news/")
            else None
        )
        for pos, record in enumerate(
            records
            if isinstance(records, list) and {*map(type, records)} <= {dict}
            else []
        ):
            processed_at = record.pop("processed_at", None)
            layer = record.pop("processing_layer", None)
            extra = {key: value for key, value in record.items() if key not in FIELDS}
            rows.append(
                pick(
                    file,
                    "object_key",
                    pos=pos,
                    **to_record(record),
                    processing_layer=to_record({"id": layer})["id"],
                )
                | {
                    "processed_at": parse_date(str(processed_at)),
                    "extra_count": len(extra),
                }
                | {"extra": json.dumps(extra, sort_keys=True) if extra else None}
            )
    return rows


def silver_files_export(folder):
    def to_export_record(row: dict) -> dict:
        processed_at = (
            None
            if row["processed_at"] is None
            else row["processed_at"].item().isoformat()
        )
        return pick(
            row,
            *FIELDS,
            processed_at=processed_at,
            processing_layer=row["processing_layer"],
        )

    files = group_by(
        sorted(table(folder, "silver_articles"), key=lambda row: row["pos"]),
        "object_key",
    )
    bodies = {
        key: json.dumps([*map(to_export_record, rows)], indent=2, ensure_ascii=False)
        for key, rows in files.items()
    }
    return [
        {"object_key": key, "records": len(files[key,]), "body": body}
        for (key,), body in bodies.items()
    ]


def story_groups(folder):
    gold = table(folder, "articles_gold")
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for row in gold:
        title = row["title"].lower().strip(" ")
        match_keys = [("url", row["url"])] * bool(row["url"]) + [("title", title)] * (
            title not in ("", "sans titre")
        )
        for match_key in match_keys:
            parent[find_root(row["id"])] = find_root(match_key)
    rows = []
    for members in group_by(
        [row | {"story": find_root(row["id"])} for row in gold], "story"
    ).values():
        ids, sources = [row["id"] for row in members], {
            row["source"] for row in members
        } - {None}
        story_summary = {
            "story_id": min(ids),
            "story_size": len(ids),
            "source_count": len(sources),
        }
        rows += [{"id": id} | story_summary for id in ids]
    return rows
