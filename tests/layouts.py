"""Sample workbooks in the publishers' layouts. All names and values are synthetic."""

SECTORS = [
    "Residential",
    "Commercial",
    "Industrial",
    "Agricultural",
    "Development\nLand",
    "Others",
]


def border_trade(month="Ogos", year=2024, port=10):
    rows = [
        [None, None, "EKSPORT", None, " Imports"],
        [None, None, month],
        [None, None, year, 2023],
        ["JUMLAH", None, 99, 1, 99],
        ["ALPHA", None, port, 1, 20],
        ["  LAIN-LAIN", None, port, 1, "-"],
        ["BETA", None, 3, 1, 4],
        ["Note: a footnote"],
    ]
    return {"JAD 11": [["other"]], "JAD 1 2": rows}


def per_capita(last_year, figure):
    rows = [
        [None, "JADUAL", 43],
        [None, None, 2001, 2002, 2003],
        [None, "W.P. Alpha", 1, 1, 1],
        [None, "Table ", 44],
        [None, None, f"{last_year - 2}'", f"{last_year - 1}e", f"{last_year}p"],
        [None, "W.P. Alpha", figure, "n.a", figure + 2],
        [None, None, 7, 8, 9],
        [None, "W.P. Alpha", 1, 1, 1],
    ]
    return {"Notes to 44": [["per capita"]], "Jad 43-44": rows}


def commodity_csv(month, *rows):
    header = f"State,Chapter Description,Chapter,Partner,{month} IMPORTS Value"
    return "\r\n".join(["A title", header, *rows, "PEN M'SIA,,99,TOTAL,1"]).encode()


def sales(*quarters, bands=("Low", "+High"), figure=1):
    rows = [["Title"], [None, "PRICE  RANGE", "Quarter", *SECTORS, "Total"]]
    for band in bands:
        for quarter in quarters:
            band_label = band if quarter == quarters[0] else None
            rows.append(
                [None, band_label, quarter if band == bands[0] else None, *[figure] * 7]
            )
    rows += [[None, "Total", None, *[99] * 7], [None, "% change", None, *[5] * 7]]
    return {"6.10": [["other"]], "6.1&6.2": rows, " 6.3 ": [list(row) for row in rows]}


def house_prices():
    rows = [
        ["Country / State"],
        [None, "(RM)"],
        ["WP  GAMMA-DELTA", 1, 2, "3", "n.a", 5, 6, 7],
    ]
    return {"KESELURUHAN (All)": rows}


def unsold(units=5):
    rows = [
        ["State", "Price Range", "Semi - Detach", "Total"],
        ["BETA"],
        ["Units Launched", "RM1 - RM9", 1, 1],
        ["Unsold Units", None, 1, 1],
        ["Value (RM mil)", None, 1, 1],
        ["ALPHA"],
        [None, "RM1 - RM9", 9, 9],
        [None, None, units, units],
        [None, None, "-", 0],
        [None, "Total", 9, 9],
        [None, None, 9, 9],
        [None, None, 9, 9],
    ]
    return {
        name: [list(row) for row in rows] for name in ("TABLE 2", "Table 4 ", "TABLE 6")
    }


LAUNCH_TYPES = [f"Type {letter}" for letter in "ABCDEFGHIJK"]


def launches(sold=4):
    def make_block(heading, units_launched):
        return [
            [heading],
            [None, "RM9 Or Less"],
            [None, None, "Q2 2021", "Unit Launched", units_launched],
            [None, None, "Within 3 Months", "Sold Units", sold],
        ]

    rows = [["STATE &\nDISTRICT", None, None, None, *LAUNCH_TYPES, "Total"], ["ALPHA"]]
    rows += [
        *make_block("LAUNCHED IN Q2 2021", 99),
        ["NORTH-EAST"],
        *make_block("Launched in Q2 2021", 10),
    ]
    return {"ALPHA": rows + make_block("LAUNCHED WITHIN 4 QUARTERS", 99)}


def describe_office(inputs, office_id=1):
    """Add the states these layouts require and, for office 1, the lookup vocabularies."""
    inputs.states(
        "Alpha", "Beta", "W.P. Alpha", without_points=["Beta"], office_id=office_id
    )
    if office_id == 1:
        header_keys = [name.replace(" ", "").lower() for name in LAUNCH_TYPES]
        inputs.vocabulary(
            "launch_header", dict(enumerate([*header_keys, "total"], start=1))
        )
        inputs.vocabulary("launch_type", dict(enumerate(LAUNCH_TYPES, start=1)))
        inputs.vocabulary("month_local", {"julai": "7", "ogos": "8"})
        inputs.vocabulary("point", {"Lain-Lain": "Others"})
