"""Readers for the four kinds of property release.

Table positions vary between releases, so each table is located by its header text. A reader takes
workbooks with their ``release`` date and returns data rows and validation results in the format of
``layout.pivot_and_validate``. Every data row has the ``date`` of its reporting period.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_filter,
    map_keys,
    posexplode_outer,
    regexp_replace,
    rint,
    size,
    sort_array,
    startswith,
    struct,
    transform,
    transform_values,
    upper,
    when,
    year,
)

from tabulary.functions.dates import extract_quarter
from tabulary.functions.labels import (
    classify,
    normalise_house_type,
    normalise_price_band,
)
from tabulary.functions.text import (
    extract,
    sentence_case,
    squish,
    normalise_spacing,
    title_case,
    trim,
)
from tabulary.operators import grid
from tabulary.operators.joins import join_skewed
from tabulary.operators.layout import (
    layout_error,
    has_invalid_sheet_roles,
    pivot_and_validate,
)
from tabulary.operators.reshape import project, make_struct
from tabulary.sources import Sources

SALES_FOLDER = "property_sales"
PRICES_FOLDER = "property_prices"
STATUS_FOLDER = "property_status"
LAUNCHES_FOLDER = "property_launches"

# Sales: the source sheet of each measure, and the sectors, matched on their first six letters.
SALES_SHEETS = {r"6\.1(?![0-9])": "number", r"6\.3(?![0-9])": "value_rm"}
SECTORS = (
    "Residential",
    "Commercial",
    "Industrial",
    "Agriculture",
    "Development",
    "Others",
    "Total",
)

# Prices: the summary sheet's name prefix, and its statistics in column order.
PRICES_SHEET = "Keseluruhan"
PRICE_MEASURES = (
    "Minimum",
    "25th Percentile",
    "Mean",
    "Median",
    "75th Percentile",
    "Maximum",
)

# Unsold homes: the sheet of each building status, and the measure that each row label maps to.
STATUS_SHEETS = {
    r"TABLE 2\s*\z": "Overhang",
    r"TABLE 4\s*\z": "Under construction",
    r"TABLE 6\s*\z": "Not constructed",
}
UNSOLD_LABELS = (
    ("(?i)^unit", "units_launched"),
    ("(?i)^unsold", "units_unsold"),
    ("(?i)^value", "unsold_value"),
)

# Launches: the number of house type columns before the total, and the measures.
LAUNCH_TYPES = 11
LAUNCH_MEASURES = ("launched", "sold_w3", "sold_w6", "sold_w9", "sold_w12")


def _sheet_prefix_pattern(prefixes: Iterable[str]) -> str:
    """Build a regex matching sheet names by prefix, ignoring case and leading whitespace."""
    return rf"(?iU)^\s*+(?:{'|'.join(prefixes)})"


def _classify_sheet_role(sheet_roles: Mapping[str, str]) -> Column:
    return classify(
        "sheet",
        [
            (_sheet_prefix_pattern([prefix]), role)
            for prefix, role in sheet_roles.items()
        ],
    )


def _with_header(rows: DataFrame, anchor: Column, **extra_fields: Column) -> DataFrame:
    """Add a ``header`` struct with row ``r`` and column ``c`` of the sheet's first anchor cell.

    The struct's ``extra_fields`` are evaluated on the header row and may use its ``anchor`` column.
    """
    header = make_struct(r="r", c="anchor", **extra_fields)
    anchored = rows.withColumn("anchor", anchor)
    return anchored.withColumn(
        "header", grid.first_in_sheet(isnotnull("anchor"), header)
    )


def _find_column_by_text(expected_text: str) -> Column:
    return grid.find_first_column(lambda text: lower(text) == expected_text)


def _label_at_offset(offset: int) -> Column:
    """Return the non-empty text ``offset`` columns right of the anchor, below the header row."""
    return expr(f"if(r > header.r, nullif(texts[header.c + {offset}], ''), NULL)")


def _price_band_errors() -> list[Column]:
    return [
        layout_error(
            "structure",
            "is_figure AND band IS NULL",
            "figures come before any price band",
        ),
        layout_error(
            "structure", "uneven", "a price band has too few or too many rows"
        ),
    ]


def read_sales(sources: Sources, workbooks: DataFrame) -> DataFrame:
    """Read the count and value of sales by price band, quarter and sector.

    A band is labelled on its first row only, and often only the first band has quarter labels.
    """

    def find_columns_by_prefix(prefix: Column) -> Column:
        return grid.find_matching_columns(lambda text: startswith(lower(text), prefix))

    measures = list(SALES_SHEETS.values())
    cells = sources.cells(
        workbooks, SALES_FOLDER, sheets=_sheet_prefix_pattern(SALES_SHEETS)
    )
    rows = grid.group_cells_into_rows(cells, clean=trim)
    rows = _with_header(
        rows.withColumn("measure", _classify_sheet_role(SALES_SHEETS)),
        grid.find_first_column(lambda text: text.rlike(r"(?iU)^price\s+range\z")),
        sectors=transform(
            lit([sector[:6].lower() for sector in SECTORS]), find_columns_by_prefix
        ),
    )
    rows = rows.withColumns(
        {
            "wrong_sheets": has_invalid_sheet_roles("measure", measures),
            "total_row": grid.first_in_sheet(lower(_label_at_offset(0)) == "total"),
            "columns": flatten("header.sectors"),
        }
    )
    in_table = expr("r > header.r AND r < total_row")
    is_figure = col("is_figure")
    rows = rows.withColumn(
        "is_figure", in_table & grid.has_number("columns")
    ).withColumns(
        {
            "band": when(
                is_figure, grid.fill_down(when(is_figure, _label_at_offset(0)))
            ),
            "quarter": when(is_figure, squish(_label_at_offset(1))),
        }
    )
    rows = grid.label_by_position(rows, "band", "quarter")
    rows = rows.withColumn("date", extract_quarter("quarter"))
    first_error = coalesce(
        layout_error(
            "sheet", "wrong_sheets", "tables 6.1 and 6.3 need exactly one sheet each"
        ),
        layout_error("anchor", "header IS NULL", "no cell says 'Price Range'"),
        layout_error(
            "structure",
            "exists(header.sectors, found -> size(found) != 1)",
            "a sector does not have exactly one column",
        ),
        layout_error(
            "structure", "total_row IS NULL", "no 'Total' row closes the price bands"
        ),
        *_price_band_errors(),
        layout_error(
            "structure", "is_figure AND date IS NULL", "a quarter label is unreadable"
        ),
    )
    exploded = rows.withColumn("fault", first_error).selectExpr(
        "*",
        "band AS price_range",
        "posexplode_outer(if(is_figure, columns, NULL)) AS (place, c)",
    )
    exploded = exploded.withColumns(
        {"sector": get(lit(list(SECTORS)), col("place")), "value": grid.number_at("c")}
    )
    return (
        pivot_and_validate(
            exploded, workbooks.columns, ["price_range", "date", "sector"], measures
        )
        .filter("NOT is_figure OR given.value_rm > 0")
        .withColumn("value_rm", rint(col("value_rm") * 1_000_000))
    )


def read_prices(sources: Sources, workbooks: DataFrame) -> DataFrame:
    """Read six house price statistics per state, by column position, for the release year."""
    cells = sources.cells(
        workbooks, PRICES_FOLDER, sheets=_sheet_prefix_pattern([PRICES_SHEET])
    )
    rows = _with_header(
        grid.select_preferred_sheet(grid.group_cells_into_rows(cells, clean=squish)),
        grid.find_first_column(
            lambda text: lower(normalise_spacing(text)) == "country/state"
        ),
    )
    rows = rows.withColumns(
        {
            "state": trim(
                regexp_replace(title_case(_label_at_offset(0)), r"(?U)^Wp\b", "")
            ),
            "is_figure": isnotnull(_label_at_offset(0)),
            "top_row": grid.first_in_sheet(lit(True)),
        }
    )
    # Duplicate states are left for the table's key check, so nothing is pivoted or counted here.
    measures = when(col("is_figure"), lit(list(PRICE_MEASURES)))
    return project(
        rows.filter("is_figure OR r = top_row").select(
            "*", posexplode_outer(measures).alias("place", "measure")
        ),
        *workbooks.columns,
        "is_figure",
        "state",
        "measure",
        date="release",
        year=year("release"),
        house_price=expr("numbers[header.c + 1 + place]"),
        fault=layout_error("anchor", "header IS NULL", "no cell says 'Country/State'"),
    ).filter("NOT is_figure OR house_price IS NOT NULL")


def _cells_with_home_state(
    sources: Sources,
    workbooks: DataFrame,
    folder: str,
    sheet_pattern: str | None = None,
) -> DataFrame:
    """Return the workbooks' cells with their office's uppercase home state as ``home``."""
    home_states = sources.home_states().selectExpr(
        "office_id", "upper(home_state) AS home"
    )
    workbooks_with_state = join_skewed(
        workbooks, home_states, ["office_id"], by=["file_id"], how="left"
    )
    # The cells are shuffled by file downstream anyway, so a sort-merge join shares that shuffle.
    state_by_file = workbooks_with_state.select("file_id", "home").hint("merge")
    return sources.cells(workbooks, folder, sheets=sheet_pattern).join(
        state_by_file, "file_id"
    )


def read_unsold(sources: Sources, workbooks: DataFrame) -> DataFrame:
    """Read the home state's launched and unsold homes by building status, price band and type.

    Each band has one row per measure. Measure labels might appear only in another state's block.
    """
    cells = _cells_with_home_state(
        sources, workbooks, STATUS_FOLDER, _sheet_prefix_pattern(STATUS_SHEETS)
    )
    value_headers = expr(
        "map_filter(texts, (c, text) -> c > anchor + 1 AND text != '')"
    )
    type_headers = map_filter(value_headers, lambda _, text: lower(text) != "total")
    rows = _with_header(
        grid.group_cells_into_rows(cells, clean=squish).withColumn(
            "status", _classify_sheet_role(STATUS_SHEETS)
        ),
        _find_column_by_text("state"),
        has_bands=expr("lower(texts[anchor + 1]) <=> 'price range'"),
        columns=map_keys(value_headers),
        types=transform_values(
            type_headers, lambda _, text: normalise_house_type(text)
        ),
    )
    label = _label_at_offset(0)
    is_heading = ~label.rlike(r"\p{IsLowercase}")
    is_home_heading = is_heading & (label == col("home"))
    in_home_block = grid.fill_down_from_heading(
        is_heading, is_home_heading
    ) & ~is_heading.eqNullSafe(True)
    is_figure = col("is_figure")
    rows = rows.withColumns(
        {
            "wrong_sheets": has_invalid_sheet_roles(
                "status", list(STATUS_SHEETS.values())
            ),
            "home_blocks": count_if(is_home_heading).over(grid.sheet_window()),
            "is_figure": in_home_block & grid.has_number("header.columns"),
            "label": when(~is_heading, label),
            "is_unknown": ~is_heading & isnull(classify(label, UNSOLD_LABELS)),
        }
    ).withColumn(
        "band", when(is_figure, grid.fill_down(when(is_figure, _label_at_offset(1))))
    )
    first_error = coalesce(
        layout_error(
            "sheet", "wrong_sheets", "tables 2, 4 and 6 need exactly one sheet each"
        ),
        layout_error("anchor", "header IS NULL", "no cell says 'State'"),
        layout_error(
            "structure", "NOT header.has_bands", "'Price Range' does not follow 'State'"
        ),
        layout_error("structure", "is_unknown", "a row label names no known measure"),
        layout_error(
            "structure",
            "home_blocks != 1",
            "the home state does not have exactly one block",
        ),
        *_price_band_errors(),
    )
    rows = grid.label_by_position(rows, "band", "label").withColumns(
        {
            "fault": first_error,
            "measure": classify("label", UNSOLD_LABELS),
            "price_range": normalise_price_band("band"),
        }
    )
    detail_row_condition = "is_figure AND lower(price_range) != 'total'"
    exploded = rows.selectExpr(
        "*",
        f"explode_outer(if({detail_row_condition}, header.types, NULL)) AS (c, type)",
    ).withColumns({"is_figure": isnotnull("c"), "value": grid.number_at("c")})
    measures = [measure for _, measure in UNSOLD_LABELS]
    pivoted = pivot_and_validate(
        exploded, workbooks.columns, ["status", "price_range", "type"], measures
    )
    return pivoted.withColumn("date", col("release"))


def _expected_launch_header(sources: Sources) -> DataFrame:
    """Return the expected normalised type headers in order, or no row if a position is missing."""
    entry = struct(col("code").try_cast("int").alias("place"), "code", "label")
    return (
        sources.vocabularies("launch_header")
        .groupBy("vocabulary")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .filter("entries.code = transform(entries, (entry, n) -> string(n + 1))")
        .selectExpr("entries.label AS label", "true AS is_known")
    )


def read_launches(sources: Sources, workbooks: DataFrame) -> DataFrame:
    """Read homes launched and later sold, by launch quarter, district, type and price band.

    The state-level block, total bands and multi-quarter blocks are skipped to avoid double
    counting.
    """

    def normalise_header(text: Column) -> Column:
        return regexp_replace(lower(text), "[^a-z]+", "")

    rows = grid.group_cells_into_rows(
        _cells_with_home_state(sources, workbooks, LAUNCHES_FOLDER), clean=squish
    )
    labelled_columns = grid.find_matching_columns(
        lambda text: normalise_header(text) != ""
    )
    type_columns = F.filter(
        labelled_columns, lambda column: column >= col("anchor") + 4
    )
    # A plain equality would become a second join key and prevent reuse of the join's shuffle.
    is_home_sheet = array_contains(array("home"), upper(squish("sheet")))
    rows = _with_header(
        rows.filter(is_home_sheet),
        _find_column_by_text("state & district"),
        letters=transform(type_columns, lambda c: normalise_header(grid.text_at(c))),
        columns=F.slice(type_columns, 1, LAUNCH_TYPES),
    )
    rows = grid.join_label_lookup(
        rows, col("header.letters"), _expected_launch_header(sources)
    )
    rows = rows.fillna({"is_known": False})
    heading = _label_at_offset(0)
    is_launch_heading = heading.rlike("(?i)^launched (?:with)?in ")
    months = extract(_label_at_offset(2), r"(?i)^within 0*([0-9]+) months\z")
    rows = rows.withColumns(
        {
            "wrong_sheets": size(collect_set("sheet_idx").over(grid.file_window())) > 1,
            "date": grid.fill_down_from_heading(
                is_launch_heading, extract_quarter(heading)
            ),
            "district": grid.fill_down(when(~is_launch_heading, heading)),
            "band": grid.fill_down(_label_at_offset(1)),
            "measure": when(
                lower(_label_at_offset(3)) == "unit launched", "launched"
            ).otherwise(concat(lit("sold_w"), months)),
        }
    )
    is_detail_row = expr(
        "measure IS NOT NULL AND date IS NOT NULL"
        " AND upper(district) != home AND lower(band) != 'total'"
    )
    rows = rows.withColumns(
        {
            "is_figure": is_detail_row
            & col("is_known")
            & grid.has_number("header.columns"),
            "district": title_case("district"),
            "price_range": sentence_case(normalise_price_band("band")),
            "fault": coalesce(
                layout_error(
                    "sheet",
                    "wrong_sheets",
                    "several sheets are named as the home state",
                ),
                layout_error(
                    "anchor", "header IS NULL", "no cell says 'State & District'"
                ),
                layout_error(
                    "structure", "NOT is_known", "the house type headers have changed"
                ),
            ),
        }
    )
    exploded = rows.selectExpr(
        "*", "posexplode_outer(if(is_figure, header.columns, NULL)) AS (place, c)"
    ).withColumn("value", grid.number_at("c"))
    type_lookup = sources.vocabulary("launch_type").selectExpr(
        "code AS label", "label AS type"
    )
    exploded = grid.join_label_lookup(exploded, expr("string(place + 1)"), type_lookup)
    keys = ["date", "district", "type", "price_range"]
    return pivot_and_validate(exploded, workbooks.columns, keys, LAUNCH_MEASURES)
