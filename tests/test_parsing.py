"""Test parsing of numbers, dates, JSON payloads and HTML. All malformed input is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from tests import samples
from tests.support import land, collect_sorted_rows
from wickline.functions import markup, text
from wickline.plans.calendar import holiday_parse
from wickline.plans.history import history_parse, history_rejects
from wickline.plans.polls import quote_parse
from wickline.plans.register import html_table_rows, listing_page_audit, top_holdings

PARSER_CASES = {
    text.feed_number: {
        "1,234.50": 1234.5,
        "-3.00": 3.0,
        "+3.00": 3.0,
        "1-2": 102.0,
        " 1.5 ": 1.5,
        "7.": 7.0,
        ".5": 0.5,
        **dict.fromkeys(
            ["-", "--", "X0.00", "", ".", "+", "1.2.3", "1 2", "1+", None], 0.0
        ),
        **dict.fromkeys(
            ["1d", "1e3", "inf", "NaN", "0x1p3", "1_0", "５", "1\n", "\t1"], 0.0
        ),
    },
    text.signed_number: {
        "-1,003.5": -1003.5,
        "+.5": 0.5,
        "X0.00": None,
        "--": None,
        "+-1": None,
    },
    text.whole_number: {
        "007": 7,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "1.0", "+1", "1,000", "", "1\n"]),
    },
    text.exchange_date: {
        "111/12/01": date(2022, 12, 1),
        "113/2/29": date(2024, 2, 29),
        "0/1/1": date(1911, 1, 1),
        **dict.fromkeys(
            ["113/02/30", "113/00/01", "2024/01/02", "113/01/02＊", "113-01-02", ""]
        ),
    },
    markup.text: {
        " <b>a</b>  <I class='x>y'>b</I>\n": "a  b",
        "&nbsp;&#160;\N{IDEOGRAPHIC SPACE}a&emsp;": "a",
        "&amp;lt; &lt;b&gt; &#x41;&#128512;&apos;&quot;": "&lt; <b> A\N{GRINNING FACE}'\"",
        "1 < 2 & 3 &unknown;": "1 < 2 & 3 &unknown;",
        "&nbsp&#65&#x42 &amp c": "AB & c",
        "<span></span>": "",
    },
}


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_text_parsers_return_expected_values(spark, read):
    input_df = spark.range(1).select(
        explode(lit(list(PARSER_CASES[read]))).alias("text")
    )
    assert (
        dict(input_df.select("text", read(col("text"))).collect()) == PARSER_CASES[read]
    )


def test_quote_parse_assigns_status_to_every_payload(spark, data):
    valid_json = samples.quote_payload()
    payloads_by_status = {
        "ok": [
            valid_json,
            f"\n {valid_json} \n",
            '{"msgArray": [{"z": null}]}',
            '{"msgArray": [{"z": "1"}, 5], "damaged": "no", "whole": false}',
            samples.quote_payload(tv=" - "),
        ],
        "unreadable": [
            *(
                None,
                "",
                "null",
                "5",
                "<html>",
                valid_json[:-1],
                f"[{valid_json}]",
                valid_json.replace('"', "'"),
            ),
            *(
                valid_json + suffix
                for suffix in ("x", "}", "]}", valid_json, f",{valid_json}")
            ),
            '{"msgArray": [{"z": NaN}]}',
        ],
        "no_quote": [
            "{}",
            *(
                f'{{"msgArray": {items}}}'
                for items in ("[]", "[{}]", "[null]", '[5, {"z": "1"}]')
            ),
            '{"msgArray": {"z": "1"}}',
            r'{"msgArray": "[{\"z\": \"1\"}]"}',
        ],
        "bad_size": [
            samples.quote_payload(tv=size) for size in ("1,000", "", "1.5", str(2**63))
        ],
    }
    cases = [
        (payload, status)
        for status, payloads in payloads_by_status.items()
        for payload in payloads
    ]
    land(
        data,
        quote_polls=[
            samples.make_poll(n, "a", 0, case[0]) for n, case in enumerate(cases)
        ],
    )
    actual = collect_sorted_rows(quote_parse(spark, data), "poll_id", "status")
    assert [(cases[n][0], status) for n, status in actual] == cases


def test_quote_parse_applies_defaults_and_deduplicates(spark, data):
    polls = [
        samples.make_poll(1, " a1 ", 0, samples.quote_payload(z="8.5")),
        samples.make_poll(2, "A1", 0, '{"msgArray": [{"y": "1,009", "z": "-"}]}'),
        samples.make_poll(3, "A1", 0, samples.quote_payload(tv="x")),
    ]
    parsed_df = quote_parse(spark, land(data, quote_polls=polls * 2))
    assert collect_sorted_rows(
        parsed_df, "poll_id", "stock_code", "trade_time", "tv", "z", "y", "d"
    ) == [
        (1, "A1", "09:00:00", 1, 8.5, 9.0, -0.5),
        (2, "A1", "00:00:00", 0, 0.0, 1009.0, 0.0),
        (3, "A1", None, None, None, None, None),
    ]


def test_invalid_history_rows_and_responses_have_reject_reasons(spark, data, reports):
    row = samples.make_history_row(1, 5, "-0.50")
    rows = [
        [*row, "remark"],
        row[:8],
        [*row[:8], None],
        ["x", "x", *row[2:]],
        [*row[:8], "--"],
    ]
    responses = [rows, [], '{"data": [[', None]
    land(
        data,
        history_responses=[
            samples.make_response(n, "a", r) for n, r in enumerate(responses)
        ],
    )
    assert collect_sorted_rows(
        history_parse(spark, data), "row_no", "status", "tv", "d", "signed_d"
    ) == [
        (1, "ok", 1000, 0.5, -0.5),
        (2, "short", None, None, None),
        (3, "short", None, None, None),
        (4, "bad_date", None, None, None),
        (5, "bad_count", None, None, None),
    ]
    response_rejects_df = history_rejects(spark, data).filter("row_no IS NULL")
    assert collect_sorted_rows(response_rejects_df, "reason") == [
        ("no_data",),
        ("unreadable",),
        ("unreadable",),
    ]
    assert "responses without rows: {'status': 'unreadable', 'count': 2}" in reports()


def test_html_table_rows_handles_markup_variations(spark, data):
    html = (
        "<script>'<table><tr><td>no</td></tr></table>'</script><tr><td>outside</td></tr>"
        "<table></table><TABLE title='a>b'><!-- <tr><td>no</td></tr> --><thead><tr><th>h</th></tr>"
        "</thead><TR class=odd>\n<TD\nalign=it's>\n1\n</TD ><th>h</th><td></td></TR></TABLE>"
    )
    pages = [
        samples.make_page(1, html),
        samples.make_page(2, None),
        samples.make_page(3, "<p>busy</p>"),
    ]
    land(data, holdings_pages=pages, holiday_pages=[], listing_pages=[])
    rows_df = html_table_rows(spark, data)
    assert collect_sorted_rows(rows_df, "table_no", "row_no", "cells") == [
        (1, 0, []),
        (1, 1, ["1", ""]),
    ]


def test_holiday_parse_forward_fills_names_and_keeps_last_name_per_date(spark, data):
    rows = [
        ["1月1日", ""],
        ["undated", "carried"],
        ["a note"],
        ["1月2日 1月3日", ""],
        ["2月30日", "impossible"],
        ["2月7日", "農曆春節前最後交易日"],
        ["02月06日", ""],
        ["2月7日", "renamed"],
    ]
    land(
        data,
        holiday_pages=[samples.make_page(1, samples.table(rows), target_year=2024)],
    )
    assert collect_sorted_rows(
        holiday_parse(spark, data), "cal_date", "holiday_name", "last_session"
    ) == [
        (date(2024, 1, 1), "", False),
        (date(2024, 1, 2), "carried", False),
        (date(2024, 2, 6), "農曆春節前最後交易日", False),
        (date(2024, 2, 7), "renamed", True),
    ]


def test_top_holdings_uses_first_table_with_exact_css_class(spark, data):
    non_matching_attrs = (
        "class=cm-table__table-wide",
        "data-class=cm-table__table",
        'id=" class=x"',
    )
    holdings_html = samples.make_holdings_page(1, "ABCDEFGHIJKL")["html"].replace(
        "<td>B</td>", "<th>B</th>"
    )
    html = (
        "".join(samples.table([["no"]] * 3, attr) for attr in non_matching_attrs)
        + holdings_html
        + holdings_html.lower()
    )
    holdings_df = top_holdings(
        spark, land(data, holdings_pages=[samples.make_page(1, html)])
    )
    assert collect_sorted_rows(holdings_df, "holding_rank", "stock_code") == [
        (1, "A"),
        *enumerate("CDEFGHIJ", start=3),
    ]


def test_listing_section_spans_last_start_marker_to_first_end_marker(spark, data):
    start = ["股票"]
    stock = samples.make_listing("A")
    end = ["特別股"]
    pages = [
        samples.make_register_page(
            1, [start, stock, start, stock, stock[:4], [], end, start, end]
        ),
        samples.make_register_page(2, [stock, stock, end]),
        samples.make_register_page(3, [start, stock]),
        samples.make_register_page(4, [start, ["股票 特別股"]]),
        samples.make_register_page(5, [start, stock, end], mode=1),
        samples.make_page(6, samples.table([start, stock, end]), market_mode=4),
    ]
    assert collect_sorted_rows(
        listing_page_audit(spark, land(data, listing_pages=pages))
    ) == [
        (1, "ok", 3, 7, 1, 2),
        (2, "no_start", 1, 3, 1, 0),
        (3, "no_end", None, None, 0, 0),
        (4, "ok", 2, 2, 0, 0),
        (5, "unknown_mode", None, None, 0, 0),
        (6, "no_table", None, None, 0, 0),
    ]
