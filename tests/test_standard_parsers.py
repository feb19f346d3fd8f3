"""Test Spark payload and page parsing against Python's standard JSON and HTML parsers."""

import json
import random
import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

from tests import samples
from tests.support import assert_same_rows, land, stored_rows, collect_sorted_rows
from wickline.plans.history import history_parse
from wickline.plans.polls import quote_parse
from wickline.plans.register import PAGE_TABLES, html_table_rows


class HtmlTableParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.found: list[list[list[str]]] = []
        self.in_cell = False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.found.append([])
        elif tag == "tr":
            self.found[-1].append([])
        elif tag == "td":
            self.found[-1][-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag != "td"

    def handle_data(self, data):
        if self.in_cell:
            self.found[-1][-1][-1] += data


def generate_corrupted_payloads(valid_payload: str, count: int) -> list[str]:
    """Generate synthetic payloads by replacing a random substring with a random token."""
    rng = random.Random(11)
    tokens = ["", "", "", " ", "\n", "x", "\\", "null", *"{}[],:\"'"]
    starts = (rng.randrange(len(valid_payload) + 1) for _ in range(count))
    return [
        valid_payload[:start]
        + rng.choice(tokens)
        + valid_payload[start + rng.choice([0, 1, 1, 5, 10, 99]) :]
        for start in starts
    ]


def parse_json_object(payload: str) -> dict | None:
    try:
        parsed = json.loads(payload)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def reference_quote_status(payload: str) -> str:
    match parse_json_object(payload):
        case None:
            return "unreadable"
        case {"msgArray": [dict(quote), *_]} if quote:
            size = "0" if quote.get("tv") is None else quote["tv"]
            return "ok" if re.fullmatch(" *[-0-9]+ *", size) else "bad_size"
    return "no_quote"


def test_table_rows_match_stdlib_html_parser(spark, medium_market):
    expected = [
        (name, page["page_id"], table_no, row_no, [cell.strip() for cell in cells])
        for name in PAGE_TABLES
        for page in stored_rows(medium_market, name)
        for table_no, rows in enumerate(HtmlTableParser(page["html"] or "").found)
        for row_no, cells in enumerate(rows)
    ]
    assert_same_rows(html_table_rows(spark, medium_market).collect(), expected)


def test_character_references_match_stdlib_unescape(spark, data):
    code_points = [*range(300), 12288, 0xD800, 0xFFFE, 0x1F600, 9999999, 10**30]
    references = [
        *(
            f"&{name}"
            for name in [*html5, "unknown;", "#;", "#x;", "", "amp;lt;", "notit;"]
        ),
        *(
            template.format(n)
            for n in code_points
            for template in ("&#{};", "&#{}", "&#x{:x};", "&#X{:X}")
        ),
    ]
    cells = [f"R&amp;D {reference}z" for reference in references]
    pages = [
        samples.make_page(n, samples.table([[cell]])) for n, cell in enumerate(cells)
    ]
    land(data, holdings_pages=pages, holiday_pages=[], listing_pages=[])
    actual = collect_sorted_rows(html_table_rows(spark, data), "page_id", "cells")
    assert actual == [(n, [unescape(cell)]) for n, cell in enumerate(cells)]


def test_corrupted_quote_statuses_match_stdlib_json(spark, data):
    suffixes = [
        '],"x":[1',
        '],"body":[{}',
        '],"whole":true}',
        "]}",
        ",{}",
        ',{}]} {"x":[1',
    ]
    payloads = generate_corrupted_payloads(samples.quote_payload(), 20_000)
    payloads += [samples.quote_payload() + suffix for suffix in suffixes]
    land(
        data,
        quote_polls=[samples.make_poll(n, "A", 0, p) for n, p in enumerate(payloads)],
    )
    actual = {
        payloads[n]: status
        for n, status in collect_sorted_rows(
            quote_parse(spark, data), "poll_id", "status"
        )
    }
    assert actual == {payload: reference_quote_status(payload) for payload in payloads}


def test_corrupted_history_row_counts_match_stdlib_json(spark, data):
    payloads = generate_corrupted_payloads(
        json.dumps({"data": [samples.make_history_row(0, 5)] * 2, "n": [1]}), 20_000
    )
    land(
        data,
        history_responses=[
            samples.make_response(n, "A", p) for n, p in enumerate(payloads)
        ],
    )
    row_counts = dict(history_parse(spark, data).groupBy("fetch_id").count().collect())
    for fetch_id, payload in enumerate(payloads):
        assert row_counts.get(fetch_id, 0) == len(
            (parse_json_object(payload) or {}).get("data", [])
        ), payload
