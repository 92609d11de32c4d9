"""Extract the visible text or the main article content from HTML.

Spark's string functions cannot handle nested elements or the roughly 2,000 HTML5 entities, so both
extractors run as Arrow UDFs.
"""

import re
from collections import defaultdict
from functools import partial
from html import unescape
from html.entities import html5

from pyspark.sql import Column

from broadsheet.functions.evaluation import apply_text_udf
from broadsheet.schemas import INT, TEXT, build_schema

# Element names and class attribute substrings that locate the main content, in priority order.
CONTENT_RULES = (
    "article",
    "article-body",
    "post-content",
    "entry-content",
    "story-body",
    "main",
)
CONTENT_ELEMENTS = ("article", "main")
# Blocks up to this length are skipped as teasers. If no block qualifies, fall back to the first paragraphs.
TEASER_CHARS = 200
FALLBACK_PARAGRAPHS = 20

MAIN_TEXT_SCHEMA = build_schema(rule=TEXT, main_text=TEXT, paragraphs=INT)

# The elements of the HTML standard that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
# A slash before the closing bracket is not consumed, unless it ends an unquoted value.
_ATTRIBUTES = (
    r"""(?: [^>=/]++ | /(?!>) | = \s*+ (?: "[^"]*+" | '[^']*+' | [^\s>]*+ ) )*+"""
)
# Splitting on this pattern gives six items per match: the preceding text, then the five capture groups.
_MARKUP = re.compile(
    rf"""<(?:
        (script|style) (?=[\s/>]) {_ATTRIBUTES} > (?: .*? </\1 (?=[\s/>]) [^>]*+ >? | .*+ )
      | (/? [a-z] [^\s/>]*+) ({_ATTRIBUTES}) (/?) >
      | !-- (?: -?> | .*? --> | .*+ )
      | [!?/] [^>]*+ >
      | ([a-z!?/] .*+)
    )""",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++) (?: \s*+ = \s*+ ("[^"]*" | '[^']*' | \S*) )?""", _FLAGS
)
_CONTENT_CLASS = re.compile(
    "|".join(rule for rule in CONTENT_RULES if rule not in CONTENT_ELEMENTS)
)
# A name followed by "=" instead of a semicolon is a URL parameter, not an entity.
_ENTITY = re.compile(
    r"&(?:([a-zA-Z][a-zA-Z0-9]*+(?:;|(?!=)))|#0*([0-9]+);?|#[xX]([0-9a-fA-F]+);?)"
)


def html_to_text(html: Column | str) -> Column:
    """Return the visible text of ``html`` as a single line, or an empty string for null input.

    Tags, comments, declarations and entire script, style and template elements are replaced with a space.
    Entities are then decoded exactly once, so escaped markup is preserved as text.
    """
    return apply_text_udf(_extract_visible_text, TEXT, html)


def main_text(html: Column | str, nest_paragraphs: bool = True) -> Column:
    """Extract ``(rule, main_text, paragraphs)`` from the first block whose paragraph text exceeds ``TEASER_CHARS``.

    With ``nest_paragraphs``, an unclosed paragraph extends to the end of its parent and so duplicates the
    text of the following paragraphs. Otherwise it ends where the next one starts, as in a browser.
    """
    return apply_text_udf(
        partial(_extract_main_content, nest_paragraphs=nest_paragraphs),
        MAIN_TEXT_SCHEMA,
        html,
    )


def _decode_entity(match: re.Match) -> str:
    name, decimal, hexadecimal = match.groups()
    if name:
        return html5.get(name, match[0])
    # Eight digits already exceed the Unicode range, and int() raises on thousands of digits.
    code_point = min(int(decimal[:8]) if decimal else int(hexadecimal, 16), 0x110000)
    return unescape(f"&#{code_point};") or chr(code_point)


def _decode_entities(text: str) -> str:
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


def _tokenize_html(
    html: str,
) -> tuple[list[str], list[str], list[str | None], list[str | None]]:
    """Return the text nodes outside templates, with the name, attributes and closing slash of any tag after each."""
    parts = _MARKUP.split(html)
    if len(parts) > 1 and parts[-2]:
        # Treat an unterminated tag as plain text, as in "a <b".
        parts[-7:] = [f"{parts[-7]}<{parts[-2]}"]
    text_nodes = parts[::6]
    attributes = [*parts[3::6], None]
    slashes = [*parts[4::6], None]
    tags = [tag.lower() if tag else "" for tag in parts[2::6]] + [""]
    if "template" in tags:
        depth = 0
        for i in range(tags.index("template"), len(tags)):
            if depth:
                text_nodes[i] = ""
            if tags[i] == "template" and not slashes[i]:
                depth += 1
            elif tags[i] == "/template" and depth:
                depth -= 1
            if depth:
                tags[i] = ""
    return text_nodes, tags, attributes, slashes


def _extract_visible_text(html: str | None) -> str:
    if html and "<" in html:
        html = " ".join(_tokenize_html(html)[0])
    return " ".join(_decode_entities(html or "").split())


def _match_content_rules(tag: str, attributes: str) -> list[str]:
    rules = [tag] if tag in CONTENT_ELEMENTS else []
    if attributes and _CONTENT_CLASS.search(_decode_entities(attributes)):
        attribute_values = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
        }
        rules += _CONTENT_CLASS.findall(
            _decode_entities(attribute_values.get("class", ""))
        )
    return rules


def _parse_page_structure(
    html: str, nest_paragraphs: bool
) -> tuple[list[str], list[list], dict[str, list]]:
    """Return a page's text nodes, its paragraphs as spans of nodes, and each rule's block as a span of paragraphs.

    A span is ``[start, end]``, where ``end`` is None until the element is closed.
    """
    text_nodes, paragraphs, blocks = [], [], {}
    stack, open_count = [], defaultdict(int)
    for text, tag, attributes, slash in zip(*_tokenize_html(html)):
        if text and open_count["p"]:
            text_nodes.append(_decode_entities(text).strip())
        if tag and tag[0] != "/":
            text_span = [len(text_nodes), None]
            is_flat_paragraph = tag == "p" and not nest_paragraphs
            if is_flat_paragraph and open_count["p"]:
                paragraphs[-1][1], open_count["p"] = len(text_nodes), 0
            if tag == "p":
                paragraphs.append(text_span)
            paragraph_span = [0, 0] if is_flat_paragraph else [len(paragraphs), None]
            for rule in _match_content_rules(tag, attributes):
                blocks.setdefault(rule, paragraph_span)
            stack.append((tag, text_span, paragraph_span))
            open_count[tag] += 1
            if tag not in _VOID_ELEMENTS and not slash:
                continue
        # An end tag closes the innermost open element with that name, along with any unclosed descendants.
        tag_to_close = tag.lstrip("/")
        last_closed_tag = None
        while open_count[tag_to_close] and last_closed_tag != tag_to_close:
            name, text_span, paragraph_span = stack.pop()
            if paragraph_span[1] is None:
                paragraph_span[1] = len(paragraphs)
            if text_span[1] is None:
                text_span[1], last_closed_tag = len(text_nodes), name
                open_count[name] -= 1
    return text_nodes, paragraphs, blocks


def _extract_main_content(
    html: str | None, nest_paragraphs: bool
) -> tuple[str, str | None, int]:
    text_nodes, paragraphs, blocks = _parse_page_structure(html or "", nest_paragraphs)
    candidates = [
        (rule, blocks[rule], TEASER_CHARS) for rule in CONTENT_RULES if rule in blocks
    ]
    for rule, (block_start, block_end), length_threshold in [
        *candidates,
        ("fallback", (0, FALLBACK_PARAGRAPHS), 0),
    ]:
        paragraph_texts = [
            "".join(text_nodes[start:stop])
            for start, stop in paragraphs[block_start:block_end]
        ]
        content = " ".join(paragraph_texts)
        if len(content) > length_threshold:
            return rule, content, len(paragraph_texts)
    return "none", None, 0
