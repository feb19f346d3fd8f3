"""Jobs that build the stock master from register pages and the index fund's holdings pages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wickline.operators.holdings import find_membership_changes, with_top_holding_flag
from wickline.operators.latest import STOCK, current_listings, get_latest_per_key
from wickline.operators.listings import build_attribute_history
from wickline.operators.merges import generate_id, merge, with_ordered_ids
from wickline.reporting import report
from wickline.session import cached, repartition_small_scan
from wickline.sources.pages import TOP_HOLDINGS, extract_top_holdings, parse_table_rows
from wickline.sources.register import (
    STOCK_ATTRIBUTES,
    PAGE_ORDER,
    SECTION_MARKERS,
    SectionMarkers,
    listed_stocks,
    get_rejected_entries,
    build_section_audit,
    parse_stock_sections,
)
from wickline.sources.warehouse import Warehouse

PAGE_TABLES = ("holiday_pages", "listing_pages", "holdings_pages")
_ENTRY_ORDER = ("page_id", "row_no")
_LISTING_COLUMNS = (*STOCK_ATTRIBUTES, "is_top_holding")


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text of every table row from all landed pages.

    Useful for inspecting the loaders' input when a site changes its layout.
    """
    store = Warehouse(spark, data_dir)
    pages = (
        store.read(name).select(lit(name).alias("page_table"), "page_id", "html")
        for name in PAGE_TABLES
    )
    return parse_table_rows(repartition_small_scan(reduce(DataFrame.union, pages)))


def top_holdings(
    spark: SparkSession, data_dir: str, *, count: int = TOP_HOLDINGS
) -> DataFrame:
    """Read the index fund's largest holdings from every landed holdings page."""
    return extract_top_holdings(
        Warehouse(spark, data_dir).read("holdings_pages"), count
    )


def holdings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when stocks entered or left the index fund's ten largest holdings.

    Failed fetches and rank-only changes are ignored.
    """
    return find_membership_changes(top_holdings(spark, data_dir))


def stock_list_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    markers: SectionMarkers = SECTION_MARKERS,
) -> DataFrame:
    """Append stocks from register pages to the stock master, flagging the fund's top holdings.

    ``markers`` maps each market mode to its start and end headings. Publishes valid rows to
    ``stock_list`` and, with their source pages, to ``listed_stocks``; rejected rows to
    ``listing_rejects``; and each page's load status to ``loaded_pages``. Pages whose section is
    already loaded are skipped. Returns all rows loaded so far.
    """
    store = Warehouse(spark, data_dir, output_dir)
    pages = store.documents("listing_pages")
    if (loaded_pages := store.find("loaded_pages")) is not None:
        pages = pages.join(
            loaded_pages.filter(col("end_row").isNotNull()), "page_id", "left_anti"
        )
    holdings = extract_top_holdings(store.read("holdings_pages"))
    with cached(
        parse_stock_sections(pages, markers)
    ) as sections, store.publish() as changes:
        listings = with_top_holding_flag(listed_stocks(sections), holdings)
        entries = with_ordered_ids(
            listings, "entry_id", _ENTRY_ORDER, store.last_id("stock_list")
        )
        changes.append("listed_stocks", entries, also_append_to="stock_list")
        changes.append("listing_rejects", get_rejected_entries(sections))
        page_audit = changes.append("loaded_pages", build_section_audit(sections))
    report("pages", page_audit.groupBy("status").count())
    return store.read("listed_stocks").select(
        *_ENTRY_ORDER, "stock_code", *_LISTING_COLUMNS
    )


def stock_list_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert register page entries into the stock master, keeping one row per stock.

    Uses each stock's most recently fetched entry and never deletes a stock. Publishes
    ``stock_list``; ``merge_action`` records the action applied to each stock.
    """
    store = Warehouse(spark, data_dir, output_dir)
    listings = listed_stocks(parse_stock_sections(store.documents("listing_pages")))
    updates = with_top_holding_flag(
        get_latest_per_key(listings, STOCK, PAGE_ORDER),
        extract_top_holdings(store.read("holdings_pages")),
    )
    merged = merge(
        current_listings(store.read("stock_list")), updates, STOCK, _LISTING_COLUMNS
    )
    entry_id = coalesce("entry_id", generate_id(store.last_id("stock_list")))
    with store.publish() as changes:
        written = changes.replace("stock_list", merged.withColumn("entry_id", entry_id))
    report("merged", written.groupBy("merge_action").count())
    return written.drop("entry_id")


def stock_list_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each stock's name, market and category from register fetches.

    A version is valid from its first fetch until the next version's first fetch. A stock's absence
    from a page does not close its current version.
    """
    pages = Warehouse(spark, data_dir).documents("listing_pages")
    return build_attribute_history(listed_stocks(parse_stock_sections(pages)))


def listing_page_audit(
    spark: SparkSession, data_dir: str, *, markers: SectionMarkers = SECTION_MARKERS
) -> DataFrame:
    """Report the section extracted from each register page, to help detect empty loads."""
    pages = Warehouse(spark, data_dir).documents("listing_pages")
    return build_section_audit(parse_stock_sections(pages, markers))
