"""Extract tables, rows and cells from HTML. Tables must be properly closed and not nested."""

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    btrim,
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    try_reflect,
    when,
)

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A quoted attribute value may contain ">", so it is matched as a whole.
_ATTRIBUTE_VALUE = r"""=\s*+"[^"]*+"|=\s*+'[^']*+'|="""
_REST_OF_TAG = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+>"
_ANY_TAG = rf"</?[A-Za-z]{_REST_OF_TAG}"
_NON_RENDERED_CONTENT = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
_CLASS_ATTRIBUTE = rf"""(?i)\A(?>[^>=]|{_ATTRIBUTE_VALUE})*?(?<=[\s"'/])class\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
_UNTERMINATED_ENTITY = r"&(?:#[0-9]++|#[xX]\p{XDigit}++|nbsp|amp|lt|gt|quot)(?!;)"

# HTML entity patterns. The JVM decodes the common entities the same way browsers do.
_ENTITY = re.compile(r"&(?:#[0-9]{1,99}|#[xX][0-9a-fA-F]+|#|[A-Za-z0-9]+);?")
_COMMON_ENTITIES = (
    r"amp|lt|gt|quot|nbsp|#(?:3[2-9]|[4-9]\d|160|[1-4]\d{4}|x[aA]0|x[1-9]\p{XDigit}{3})"
)
_UNCOMMON_ENTITY = rf"&(?!(?:{_COMMON_ENTITIES});)[#A-Za-z0-9]"

# Apache Commons Text is part of every Spark distribution.
_ENTITY_DECODER = ("org.apache.commons.text.StringEscapeUtils", "unescapeHtml4")


def _element_pattern(tag: str) -> Column:
    return lit(rf"(?is)<{tag}(?=[\s/>]){_REST_OF_TAG}(.*?)</{tag}\s*>")


def _to_numeric_entities(pages: pa.Array) -> pa.Array:
    def replace_entity(match: re.Match) -> str:
        return "".join(f"&#{ord(character)};" for character in unescape(match[0]))

    normalized_pages = [
        page and _ENTITY.sub(replace_entity, page) for page in pages.to_pylist()
    ]
    return pa.array(normalized_pages, pa.string())


def _normalize_entities(html: Column) -> Column:
    """Normalize entities for :func:`text`. Only pages with uncommon entities are sent to Python."""
    html_to_normalize = when(html.rlike(_UNCOMMON_ENTITY), html)
    return coalesce(arrow_udf(_to_numeric_entities, "string")(html_to_normalize), html)


def tables(html: Column) -> Column:
    """Extract the HTML of each table on a page, in document order."""
    visible_html = regexp_replace(_normalize_entities(html), _NON_RENDERED_CONTENT, "")
    return regexp_extract_all(visible_html, _element_pattern("table"), 0)


def extract_first_table(html: Column, class_name: str) -> Column:
    """Return the HTML of the first table with the given CSS class, or null if there is none."""

    def has_class(table: Column) -> Column:
        classes = split(regexp_extract(table, _CLASS_ATTRIBUTE, 1), r"""[\s"']""")
        return array_contains(classes, class_name)

    return get(F.filter(tables(html), has_class), 0)


def rows(table: Column) -> Column:
    """Extract the inner HTML of each row in a table."""
    return regexp_extract_all(table, _element_pattern("tr"), 1)


def cells(row: Column) -> Column:
    """Extract the inner HTML of each data cell in a row, excluding header cells."""
    return regexp_extract_all(row, _element_pattern("td"), 1)


def text(cell: Column) -> Column:
    """Extract a cell's text by stripping tags, decoding entities and trimming whitespace."""
    stripped = when(cell.contains("<"), regexp_replace(cell, _ANY_TAG, "")).otherwise(
        cell
    )
    # The decoder requires a trailing semicolon, and HTML 4 does not define &apos;.
    terminated = regexp_replace(stripped, _UNTERMINATED_ENTITY, "$0;")
    normalized = replace(terminated, lit("&apos;"), lit("&#39;"))
    decoded = when(
        cell.contains("&"), try_reflect(*map(lit, _ENTITY_DECODER), normalized)
    )
    return btrim(coalesce(decoded, stripped), lit(WHITE_SPACE))


def words(trimmed_text: Column) -> Column:
    """Split trimmed cell text on Unicode whitespace."""
    return split(trimmed_text, r"\p{IsWhite_Space}+")
