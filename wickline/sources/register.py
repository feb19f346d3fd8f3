"""Parse the stock section of securities register pages.

Each page lists stocks, funds and warrants under single-cell headings. The section is extracted with
array functions on the page's DataFrame row, so parsing requires no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from wickline.functions import markup
from wickline.functions.evaluation import evaluate_once
from wickline.sources.payloads import OK

SectionMarkers = Mapping[int, tuple[str, str]]

# The register table's CSS class, and the stock section's start and end headings by market mode.
REGISTER_TABLE_CLASS = "h4"
SECTION_MARKERS: SectionMarkers = {
    2: ("股票", "上市認購(售)權證"),
    4: ("股票", "特別股"),
}

STOCK_ATTRIBUTES = ("stock_name", "market_type", "category")

# Sort order for selecting the latest entry per stock.
PAGE_ORDER = ("fetched_at", "page_id", "row_no")

# Row 0 is the column header. The section starts at row 1 unless a later start heading is found.
_DEFAULT_START_ROW = 1
_MARKET_CELL_INDEX = 3
_CATEGORY_CELL_INDEX = 4


def _find_heading_rows(marker: Column) -> Column:
    def get_row_no_if_match(heading: Column, row_no: Column) -> Column:
        return when((row_no > _DEFAULT_START_ROW) & heading.contains(marker), row_no)

    return array_compact(transform("headings", get_row_no_if_match))


def _parse_entry(cells: Column, row_no: Column) -> Column:
    words = markup.words(get("headings", row_no))
    return struct(
        row_no.alias("row_no"),
        F.slice(words, 1, 2).alias("words"),
        markup.text(get(cells, _MARKET_CELL_INDEX)).alias("market_type"),
        markup.text(get(cells, _CATEGORY_CELL_INDEX)).alias("category"),
    )


def _get_entry_status(entry: Column) -> Column:
    return (
        when(entry["category"].isNull(), "short")
        .when(size(entry["words"]) < 2, "nameless")
        .otherwise(OK)
    )


def parse_stock_sections(
    listing_pages: DataFrame, markers: SectionMarkers = SECTION_MARKERS
) -> DataFrame:
    """Return one row per page with its ``status``, ``start_row``, ``end_row`` and ``entries``."""
    markers_by_mode = create_map(
        *(
            lit(item)
            for mode, pair in markers.items()
            for item in (int(mode), list(pair))
        )
    )
    start_marker, end_marker = (
        markers_by_mode[col("market_mode")][index] for index in (0, 1)
    )
    start, end = col("start_row"), col("end_row")
    table = markup.extract_first_table(col("html"), REGISTER_TABLE_CLASS)
    last_start_row = array_max(
        F.filter(_find_heading_rows(start_marker), lambda row_no: row_no <= end)
    )
    has_default_start = coalesce(
        get("headings", _DEFAULT_START_ROW).contains(start_marker), lit(False)
    )
    status = (
        when(start_marker.isNull(), "unknown_mode")
        .when(col("grid").isNull(), "no_table")
        .when(end.isNull(), "no_end")
        .when((start == _DEFAULT_START_ROW) & ~has_default_start, "no_start")
        .otherwise(OK)
    )
    section_rows = F.slice("grid", start + 2, greatest(end - start - 1, lit(0)))
    entries = transform(
        section_rows, lambda cells, index: _parse_entry(cells, start + 1 + index)
    )
    section = struct(status.alias("status"), start, end, entries.alias("entries"))
    return (
        listing_pages.withColumn("grid", transform(markup.rows(table), markup.cells))
        .withColumn(
            "headings", transform("grid", lambda cells: markup.text(get(cells, 0)))
        )
        .withColumn("end_row", array_min(_find_heading_rows(end_marker)))
        .withColumn(
            "start_row",
            when(end.isNotNull(), coalesce(last_start_row, lit(_DEFAULT_START_ROW))),
        )
        .select("page_id", "fetched_at", evaluate_once(section).alias("section"))
        .select("page_id", "fetched_at", "section.*")
    )


def build_section_audit(sections: DataFrame) -> DataFrame:
    """Return each page's status, section bounds and counts of valid and rejected rows."""
    total_count = coalesce(array_size("entries"), lit(0))
    valid_entries = F.filter("entries", lambda entry: _get_entry_status(entry) == OK)
    valid_count = coalesce(array_size(valid_entries), lit(0))
    return sections.withColumn("stock_rows", valid_count).select(
        "page_id",
        "status",
        "start_row",
        "end_row",
        "stock_rows",
        (total_count - col("stock_rows")).alias("rejected_rows"),
    )


def _explode_entries(sections: DataFrame) -> DataFrame:
    entry = col("entry")
    return sections.select(
        "page_id", "fetched_at", explode("entries").alias("entry")
    ).select(
        "page_id",
        "fetched_at",
        "entry.row_no",
        get(entry["words"], 0).alias("stock_code"),
        get(entry["words"], 1).alias("stock_name"),
        "entry.market_type",
        "entry.category",
        _get_entry_status(entry).alias("reason"),
    )


def listed_stocks(sections: DataFrame) -> DataFrame:
    """Return one row per valid stock entry, without deduplicating stock codes."""
    return _explode_entries(sections).filter(col("reason") == OK).drop("reason")


def get_rejected_entries(sections: DataFrame) -> DataFrame:
    """Return entries with too few cells or no stock name, along with the rejection reason."""
    return _explode_entries(sections).filter(col("reason") != OK)
