"""Hand-written synthetic data for one office, with a few rows per job and many edge cases."""

import math
from datetime import date, datetime
from itertools import product

from tabulary.plans.property.tables import LAUNCHES, PRICES, SALES, UNSOLD
from tests import layouts
from tests.damage import NO_BREAK_SPACE
from tests.inputs import InputBuilder, sheet_xml, xlsx_bytes


def build(inputs: InputBuilder) -> str:
    """Write the office's input tables and return their directory."""
    layouts.describe_office(inputs)
    for add_inputs in (
        prices,
        accounts,
        population,
        health,
        society,
        trade,
        housing,
        files,
        drops,
    ):
        add_inputs(inputs)
    return inputs.write()


def prices(inputs):
    inputs.tab(
        "live_cpi_state", "index|date|state|division", "9|2024-01-31|A|01", "x|soon"
    )
    inputs.tab(
        "live_cpi_national", "date|index|date", "|1|ignored", "1/1/2024|-", "1/4/2024|5"
    )
    inputs.tab("live_ppi", "date|index|series")
    dates = (
        date(2009, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 15),
        date(2024, 2, 15),
        None,
    )
    observations = (("abs", 1e-7), (None, math.nan), ("growth_yoy", 3.0))
    for dataset in ("cpi_state", "cpi_national", "cpi_core", "ppi"):
        for day, (series, index) in product(dates, observations):
            dimensions = {
                "dataset": dataset,
                "state": "A",
                "division": "01",
                "date": day,
            }
            inputs.add(
                "price_feed", **dimensions, series=series, index=index, index_sa=2.0
            )


def accounts(inputs):
    inputs.vocabulary(
        "gdp_code", {"e1": "Spending", "e1.1": None, "e12": "Other", "p1.2": "Farms"}
    )
    inputs.vocabulary("gdp_no_sa", {"e1": None})
    observations = [("e1", 1.0), ("e1", 2.0), ("e1.1.01", 4.0), ("p1.2", 3.0)]
    observations += [("e12", None), (None, 1.0)]
    for basis, side in product(("nominal", "real_sa"), ("demand", "supply")):
        for line_no, (code, value) in enumerate(observations):
            dimensions = {
                "basis": basis,
                "side": side,
                "line_no": line_no,
                "date": date(2024, 1, 1),
            }
            code_field = {"type" if side == "demand" else "sector": code}
            inputs.add(
                "gdp_feed", **dimensions, **code_field, series="abs", value=value
            )

    inputs.workbook("gdp_states", "same.xlsx", layouts.per_capita(2024, 200))
    inputs.workbook("gdp_states", "same.xlsx", layouts.per_capita(2024, 300))
    inputs.workbook("gdp_states", "z older.XLS", layouts.per_capita(2022, 100))
    inputs.tab(
        "live_gdp_capita", "State|Year", "WP Alpha|2022", "WP Alpha|2022.0", "|", "|"
    )

    inputs.vocabulary("activity", {"plus: Import Duties": "Import Duties"})
    activity = "Kind of Economic Activity"
    value = "Value RM Million"
    inputs.tab(
        "gdp_state_activity",
        f"Year|Base Year|State|{activity}|Sub {activity}|{value}",
        "2016e|2015|W.P Alpha|Services|SERVICES|n.a",
        "2016e|2015|W.P. Alpha|Services|Services|5",
        "2014p|2015||Construction|Roads|1.5",
        "2014p|2015||Construction|Roads|1.5",
        "||Beta|plus: Import Duties||2",
    )
    inputs.tab(
        "gdp_national_activity",
        f"Year|{activity}|{value}",
        "2016|SERVICES|-",
        "|An Import|2",
    )
    inputs.tab(
        "gdp_state_total", f"Year|Base Year|State|{value}", "2016e|2015=100|WP Alpha|9"
    )
    editions = {"(2010=100) 2003-2008": 4, "(2010=100) 2006-2010": 0, "plain": ".."}
    for name, per_capita in editions.items():
        rows = [
            ["Prices", 2006],
            ["Current", 2004, 1],
            ["Current", "2006", 12, None, per_capita],
        ]
        inputs.workbook(
            "national_accounts", f"{name}.xlsx", {"Data": rows, "Other": rows}
        )


def population(inputs):
    inputs.vocabulary("ethnicity", {"overall": "Total", "other_noncitizen": "Foreign"})
    inputs.vocabulary("district_ethnic", {"Foreign": "Non-citizens"})
    areas = (
        ("national", None),
        ("state", "Alpha"),
        ("state", "W.P. Alpha"),
        ("district", "Alpha"),
    )
    ethnicities = ("overall", "hill_folk", "other_noncitizen", None)
    for (level, state), sex, ethnicity in product(
        areas, ("both", "overall_sex", "male", None), ethnicities
    ):
        dimensions = {
            "area_level": level,
            "state": state,
            "date": date(2021, 1, 1),
            "age": "overall",
        }
        inputs.add(
            "population_feed",
            **dimensions,
            sex=sex,
            ethnicity=ethnicity,
            population=1.5,
        )
    legacy_rows = (
        "1/7/2019|confirmed|0 - 4|1500",
        "1/7/2019|forecast",
        "2020-01-01",
        "mid-year|||7",
    )
    inputs.tab("legacy_population", "Year|Status|Age|Population", *legacy_rows)
    inputs.tab(
        "legacy_district_sex", "Year|District|Gender|Population ('000)", *legacy_rows
    )
    fertility_header = "Country/State|Year|Age-specific Fertility Rate|Fertility rate"
    inputs.tab(
        "fertility",
        fertility_header,
        "|2020.5|Total Fertility Rate|1.7",
        "A|2020|total fertility rate",
    )
    history_rows = [["STATE", "Year", "Sex", "Value ('000 person)"]]
    history_rows += [["WP. Alpha", 2019, "Grand TOTAL", "8"]]
    history_rows += [["Beta", 2019, None, 9], ["Beta", 2020, "Total", 9]]
    inputs.workbook(
        "population_history", "h.xlsx", {"METADATA": [["x"]], "Data": history_rows}
    )

    inputs.vocabulary(
        "census.1", {1: "pop_total_2020", 2: "pop_male_2020", 4: "sex-ratio_2010"}
    )
    census_rows = [["Early ward", 1], ["ALPHA", 9], ["North (x)", None, None, 3]]
    census_rows += [
        [" Ward (old) ", "-", 2],
        ["Ward", 5, 6],
        ["BETA (state)"],
        [*[None] * 4, 7],
    ]
    inputs.workbook(
        "census",
        "c.xlsx",
        {"7.1": [["Title", 2020]] * 7 + census_rows, "7.4": census_rows},
    )


def health(inputs):
    for state, day, admitted in product(
        ("A", None), (date(2023, 5, 1), None), (2, 2, None)
    ):
        inputs.add("bed_feed", state=state, date=day, admitted=admitted)
    admissions_header = "Sector|Sub-sector|State|Year|Admissions"
    inputs.tab(
        "hospital_use",
        admissions_header,
        "Public|Hospital|N/A|2020|1,250",
        "Public |Hospital|A|2020|1",
    )
    public_header = "Year|State|Beds|Government Hospitals|Private beds"
    inputs.tab(
        "hospitals_public",
        public_header,
        "2020|A|-|3|8",
        "2020.0|A|7|4",
        "2021|A|1|1",
        "2020||1",
    )
    inputs.tab(
        "hospitals_private", "State|Year|Beds|Hospitals", "A|2020|9|2", "|2020|1"
    )
    inputs.tab(
        "hospitals_extra", "Year|State|Sector|Number of beds", "2020|A|Public|n.a"
    )
    versions = {
        "a": (
            "from 2024-13-45 to 2024-01-02",
            'vent,hospital,vent\r\n1.5,"A ""B""\nC",2\r\n\r\n3',
        ),
        "b": ("undated", "hospital\nA"),
        "c": ("2024-01-01", None),
    }
    for sha, (message, csv_text) in versions.items():
        inputs.add("bed_versions", sha=sha, message=message, csv_text=csv_text)


def society(inputs):
    cross_tab = [
        [],
        [],
        [],
        [None, " ", "Arts & Crafts", None, "arts crafts"],
        ["Tahun"],
    ]
    cross_tab += [
        [None, "No year", 1],
        ["2019", f"Own{NO_BREAK_SPACE} work", "-", 5, 2, 6, 3],
    ]
    cross_tab += [[None, "Own work", 9], ["Note", "After a note", 1]]
    sheets = {"SEKTOR EKONOMI": cross_tab, "STATUS PEKERJAAN": cross_tab}
    inputs.workbook("graduates", "g.xls", sheets)

    topics = ("income", "poverty", "snapshot")
    areas = (("state", None), ("district", "North"))
    for topic, (level, district), day in product(
        topics, areas, (date(2020, 1, 1), None)
    ):
        for amount in (1, 2):
            dimensions = {
                "area_level": level,
                "state": "Alpha",
                "district": district,
                "date": day,
            }
            measures = {
                "income_mean": amount,
                "expenditure_mean": amount,
                "poverty_relative": 0.5,
            }
            inputs.add("household_feed", topic=topic, **dimensions, **measures)
    income_rows = (
        "2020|North|MEAN|-",
        "2020|North|Mean|4",
        "2014|Alpha|mean|5",
        "2017|North|mean|6",
    )
    inputs.tab("legacy_income", "Year|District|Measure|Household income", *income_rows)
    extra_rows = ("2020|Alpha|North", "|Alpha||3")
    inputs.tab("income_extra", "year|state|district|expenditure_median", *extra_rows)
    inputs.tab(
        "poverty_lines",
        "year|state|pli",
        "2009|Alpha|n.a",
        "2009|Alpha|1",
        "2020|Alpha|2",
    )
    legacy_rows = [
        [],
        [],
        [],
        [None, "2009*", "Change"],
        ["  Unsectioned", 1],
        ["Strata"],
        ["  Towns", 2],
    ]
    legacy_rows += [["State"], ["   Alpha", "3", 4]]
    restated_rows = [[]] * 25 + [["State"], ["Alpha ", 1, "n.a"]]
    inputs.workbook(
        "poverty", "p.xlsx", {"10.9": legacy_rows, "1.16 & 1.17": restated_rows}
    )

    inputs.tab(
        "literacy", "Year|Age group", "2020|15\N{MINUS SIGN}24 \N{EN DASH} x", ""
    )
    member_rows = ("Deputy in Kabinet|Female|2.5", "cabinet|male|3")
    inputs.tab("parliament", "Position|Gender|Number", *member_rows)
    inputs.tab(
        "passengers", "Year|Quarter|Airport|Value", "2020| q4 |Main|007", "1899|Q1||-"
    )
    inputs.tab("sea_cargo", "Date|Year|Quarter|Port", "stale|2020|Q5|Quay")


def trade(inputs):
    inputs.workbook("trade_points", "a.xlsx", layouts.border_trade())
    inputs.workbook("trade_points", "copy of a.xlsx", layouts.border_trade())
    inputs.workbook("trade_points", "Julai 2019.xls", layouts.border_trade(year=None))
    inputs.tab("live_trade_points", "Date|Value (RM mil)", "31/7/2019|n.a")

    inputs.vocabulary(
        "country", {"OLD": "NEW", "NEW": "NEWER", "A": "B", "B": "A", "NA": None}
    )
    inputs.trade(
        *(f"S|imports|5|OLD|2023-0{month}-01|{10**month}" for month in (1, 2, 3, 3))
    )
    inputs.trade(
        "S|imports|05|NEW|1/4/2023|1",
        "S|exports|05|NEW|2023/07/09|-2",
        "S||N/A|NA|###|",
    )
    inputs.trade(
        ["S", "exports", '="7"', "A", "2023-07-01", "4.1E+07"], [' a,"b"\r\n\\'] * 6
    )
    rows = ('S,x,="5",OLD,1', "S,x,05,NEW,", '"S, north",x,,,0', ",x,1,A,1")
    inputs.file("trade_commodity", "a.CSV", layouts.commodity_csv("2023 Mar", *rows))
    inputs.file("trade_commodity", "b.csv", layouts.commodity_csv("June-2023", *rows))
    inputs.file("trade_commodity", "latin.csv", b"\xe9")
    report_rows = [
        ["State name", "Exports of May 2023", "Exports 2023"],
        ["S", "n.a", 1],
    ]
    inputs.workbook(
        "trade_commodity", "c.xlsx", {"Report": report_rows, "Query": report_rows}
    )


def housing(inputs):
    def add_tabs(table, legacy_row, *live_rows):
        inputs.tab(
            table.legacy_tab, [field.headers[-1] for field in table.fields], legacy_row
        )
        inputs.tab(table.live_tab, list(table.headers.values()), *live_rows)

    inputs.workbook(
        "property_sales", "2021 Q2.xls", layouts.sales("Q1 2021", "Q2 2021")
    )
    inputs.workbook(
        "property_sales", "Q32021.xls", layouts.sales("Q2 2021", "q32021", figure=2)
    )
    inputs.workbook("property_sales", "2020 H1.xls", layouts.house_prices())
    legacy_row = "44104.5|Development land|2020|=Old|x|2"
    add_tabs(
        SALES,
        legacy_row,
        "Jul-20|Development|2020.0|=Old|'1|N/A",
        "2020|Total",
        "|Total",
        "soon",
    )
    inputs.workbook("property_prices", "2015-2020.xlsx", layouts.house_prices())
    inputs.workbook("property_prices", "2019.xlsx", {})
    add_tabs(PRICES, "|2020| Gamma-Delta|Mean|1", "|2020.0|Gamma-Delta |Mean|4")
    inputs.workbook("property_status", "Q2 2021.xlsx", layouts.unsold())
    inputs.workbook("property_status", "Q2 2021 again.xlsx", layouts.unsold())
    relabelled_row = "44287|Overhang|1-9|Semi-detacheded|9|5"
    add_tabs(
        UNSOLD, "Dec-20|Overhang|1-9|terraced", relabelled_row, relabelled_row + "|1"
    )
    inputs.workbook("property_launches", "2021Q2.xlsx", layouts.launches(sold=1))
    inputs.workbook("property_launches", "2021Q3.xlsx", layouts.launches(sold="-"))
    add_tabs(LAUNCHES, "2021-04-01|North-East|Type B|9 or less|1|||| |2022 Q1|@desk")


def files(inputs):
    sheet = sheet_xml(
        [[]] * 4 + [["Year", " 15 -\n24", " ", 55], [2016, "-", 1, 2], ["Note", 1]]
    )
    content = xlsx_bytes({"w.p. alpha": sheet, "Metadata": sheet})
    inputs.file("labour", "Employed by age (2015=100) 2016-2023.xlsx", content)
    inputs.file("labour", "by marital status.xlsx", content[:100])
    inputs.file("labour", "~$by age.xlsx", b"")
    manifest = "source1 \tsource2\tdestination\n\nNA\tx/a.csv\traw/\nopen\tppi.csv\nopen\tgone\traw"
    inputs.file("manifest", "sources.tsv", manifest.encode())
    inputs.file("manifest", "unfetched.tsv")
    for name, content in (
        ("x/a.csv", b"old"),
        ("x/a.csv", b"new"),
        ("x/unlisted", b""),
    ):
        inputs.file("landed", name, content)
    inputs.file("landed", "https://storage.open.example/ppi.csv", b"held")
    inputs.file("mirror", "raw/a.csv", b"old")


def drops(inputs):
    gdp_data = {
        "date": [datetime(1969, 12, 31, 23), None],
        "sector": ["p1", "é"],
        "value": [math.nan, 2.5],
    }
    for basis, side in product(("nominal", "real", "real_sa"), ("demand", "supply")):
        inputs.drop("gdp_feed", f"{basis}-{side}.parquet", gdp_data)
    inputs.drop(
        "gdp_feed",
        "real-supply.PARQUET",
        gdp_data | {"type": ["e1", None], "note": [1, 2]},
        2,
    )
    inputs.drop("gdp_feed", "real-demand.parquet", gdp_data | {"value": ["1", "2"]}, 2)
    inputs.drop("gdp_feed", "real-demand.parquet", gdp_data, office_id=2)
    inputs.drop("gdp_feed", "real demand.parquet", gdp_data)
    for day, beds in ((2, 10), (1, 20)):
        dates = [date(2031, day, 9), date(2031, 2, 1), None]
        inputs.drop(
            "bed_feed", "_beds.parquet", {"date": dates, "beds": [beds] * 3}, day
        )
        survey_data = {
            "date": dates,
            "state": ["", None, "Alpha"],
            "gini": [beds / 100, math.inf, None],
        }
        inputs.drop("household_feed", "inequality-state.parquet", survey_data, day)
    inputs.drop("bed_feed", "undated.parquet", {"beds": [1]})
    for content in (
        b"a,b\n1,",
        b"a,b\n1,",
        b"\r\n",
        b"a,b\n1,",
        None,
        None,
        b"caf\xe9",
    ):
        inputs.drop("tabs", ".t.csv", content)
    inputs.drop("tabs", ".keep", b"")
    inputs.drop("census", "blank.xlsx", xlsx_bytes({"A": ""}))
    inputs.drop("census", "a.xlsx", xlsx_bytes({"A": sheet_xml([["x", 1.5]])}))
