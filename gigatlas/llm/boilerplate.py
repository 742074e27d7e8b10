"""Remove boilerplate lines repeated across a site's pages, using only Spark SQL.

Line frequency is computed per host: a menu on every page of a small site is removed, while a
sentence that many sites happen to share is kept. Lines are counted by 64-bit hash with map-side
aggregation, so neither a huge host nor a line on all its pages causes skew. Page text is never
exploded and regrouped; each page is joined only to the indices of the lines to drop.
"""

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.llm.corpus import dedupe_by_id, sanitised_text
from gigatlas.operators.lookups import join_lookup
from gigatlas.sources.scratch import materialise

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# The next patterns match comments and non-rendered elements, block-level tags, and all other tags.
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title|template)\b.*?(?:</\1\s*>|\z))"
)
# Attributes and closing bracket. A quoted value may contain angle brackets if its quote is closed.
_ATTRIBUTES_PATTERN = r"""(?:(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>|[^<>]*+>)"""
_BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:article|aside|blockquote|br|dd|div|dt|footer|form|h[1-6]|header|hr|li|main|nav"
    rf"|ol|p|pre|section|table|td|th|tr|ul)\b{_ATTRIBUTES_PATTERN}"
)
_TAG_PATTERN = rf"<[a-zA-Z/!?]{_ATTRIBUTES_PATTERN}"
_ENTITY_PATTERN = r"^(#[0-9]{1,7}|#[xX]\p{XDigit}{1,6}|\w{2,32});"
# Named HTML entities, with the HTML 4 names first because Spark map lookups are linear scans.
# Non-breaking spaces map to regular spaces so that otherwise identical lines compare equal.
_ENTITIES = {
    **dict.fromkeys(name2codepoint),
    **{name[:-1]: text for name, text in html5.items() if name.endswith(";")},
    "nbsp": " ",
}
# Kept low because each template covers only part of a site. Article lines are far rarer than this.
MAX_RATIO = 0.05


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user info or port, or null if it has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, leaving invalid ones unchanged."""
    entity_map = F.from_json(F.lit(json.dumps(_ENTITIES)), "map<string, string>")

    def decode_part(part: Column, index: Column) -> Column:
        name = F.regexp_extract(F.left(part, F.lit(33)), _ENTITY_PATTERN, 1)
        code_point = (
            F.when(name.ilike("#x%"), F.conv(F.substring(name, 3, 6), 16, 10))
            .when(name.startswith("#"), F.substring(name, 2, 7))
            .cast("int")
        )
        is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
        char = F.when(
            is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )
        decoded = F.concat(
            F.coalesce(char, entity_map[name]), F.substr(part, F.length(name) + 2)
        )
        return F.when(index == 0, part).otherwise(
            F.coalesce(decoded, F.concat(F.lit("&"), part))
        )

    return F.concat_ws("", F.transform(F.split(text, "&"), decode_part))


def extract_visible_text(html: Column) -> Column:
    """Extract visible text from HTML, with one line per block element."""
    text = F.regexp_replace(
        F.regexp_replace(html, _HIDDEN_CONTENT_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
    )
    text = _decode_entities(F.regexp_replace(text, _TAG_PATTERN, ""))
    return F.concat_ws("\n", F.array_remove(F.split(text, "\n"), ""))


def _line_hashes() -> Column:
    """Hash each trimmed line of ``text``, returning null for blank lines."""

    def hash_line(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    return F.transform(F.split("text", "\n"), hash_line)


def find_boilerplate_lines(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and hash ``key`` of each line found on too many of that host's pages."""
    page_counts = hashed_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    repeated_lines = (
        hashed_pages.select("host", F.explode(F.array_distinct("keys")).alias("key"))
        .dropna()
        .groupBy("host", "key")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    return (
        join_lookup(
            materialise(repeated_lines, "repeated-lines"),
            page_counts,
            ["host"],
            spread_by="key",
        )
        .filter(F.col("count") / F.col("host_pages") > max_ratio)
        .select("host", "key")
    )


def remove_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = 3
) -> DataFrame:
    """Return the ``host`` and cleaned ``text`` of each page (``page_id``, ``url``, ``text``).

    A line is dropped if it appears on strictly more than ``max_ratio`` of its host's pages and on
    at least ``min_pages`` of them; the minimum protects the content of very small sites. Lines are
    trimmed before comparison and counted once per page. Blank lines are always kept.
    ``n_lines`` is the original line count and ``n_dropped`` is the number of lines removed.

    Null text is treated as empty, and pages without a host keep all lines. Null and duplicate ids
    are handled by :func:`~gigatlas.llm.corpus.dedupe_by_id`. Empty input produces empty output.
    Scans the text column twice.
    """
    pages_with_host = pages.select(
        "page_id", extract_host(sanitised_text("url")).alias("host"), sanitised_text()
    )
    deduped_pages = dedupe_by_id(pages_with_host, "page_id")
    hashed_pages = materialise(
        deduped_pages.select("page_id", "host", _line_hashes().alias("keys")),
        "line-keys",
    )

    lines = hashed_pages.select(
        "page_id", "host", F.posexplode("keys").alias("number", "key")
    )
    boilerplate_lines = find_boilerplate_lines(hashed_pages, max_ratio, min_pages)
    dropped_indices = (
        join_lookup(lines, boilerplate_lines, ["host", "key"], spread_by="page_id")
        .groupBy("page_id")
        .agg(F.collect_list("number").alias("dropped"))
    )
    kept_indices_sql = "array_except(sequence(0, size(lines) - 1), dropped)"
    return (
        join_lookup(
            deduped_pages, dropped_indices, ["page_id"], "left", spread_by="page_id"
        )
        .withColumns(
            {"lines": F.split("text", "\n"), "dropped": F.expr("nvl(dropped, array())")}
        )
        .select(
            "page_id",
            "host",
            F.concat_ws(
                "\n", F.expr(f"transform({kept_indices_sql}, number -> lines[number])")
            ).alias("text"),
            F.expr("if(text = '', 0, size(lines)) AS n_lines"),
            F.expr("size(dropped) AS n_dropped"),
        )
    )
