"""The four property layouts. Each reader returns figures by key, or raises ``Broken``."""

import re
from collections import defaultdict

from tests.bruteforce import values as v

SECTORS = (
    "Residential Commercial Industrial Agriculture Development Others Total".split()
)
STATISTICS = "Minimum,25th Percentile,Mean,Median,75th Percentile,Maximum".split(",")
STATUSES = {
    "table 2": "Overhang",
    "table 4": "Under construction",
    "table 6": "Not constructed",
}


class Broken(Exception):
    """A workbook breaks a layout rule; the argument is the verdict."""


class Figures(defaultdict):
    """Values by key and measure, none of which may be given twice."""

    def __init__(self):
        super().__init__(dict)

    def give(self, key, measure, value):
        require(measure not in self[key])
        self[key][measure] = value

    def wide(self, *measures):
        return [(*key, *map(given.get, measures)) for key, given in self.items()]


def require(condition, verdict="structure"):
    if not condition:
        raise Broken(verdict)
    return condition


def only(candidates, verdict="structure"):
    candidates = list(candidates)
    require(len(candidates) == 1, verdict)
    return candidates[0]


def anchor(sheet, words, clean=v.squish):
    return require(sheet.find(lambda text: clean(text).lower() == words), "anchor")


def distinct(texts):
    return [text for at, text in enumerate(texts) if text and text not in texts[:at]]


def banded(rows, band_of, labels):
    """(row, band, label) for rows whose bands carry down and whose labels go by position."""
    bands, band = defaultdict(list), None
    for r in rows:
        band = require(band_of(r) or band)
        bands[band].append(r)
    for band, members in bands.items():
        require(len(members) == len(labels))
        yield from ((r, band, label) for r, label in zip(members, labels))


def _sales_sheet(sheet, top, left, figures, measure):
    header = sheet.texts(top)
    columns = {
        sector: only(
            c for c in header if v.folded(header[c]).startswith(sector[:6].lower())
        )
        for sector in SECTORS
    }
    end = require(
        v.first(r for r in sheet.below(top) if v.folded(sheet.text(r, left)) == "total")
    )
    rows = [r for r in sheet.below(top) if r < end]
    rows = [
        r for r in rows if any(sheet.number(r, c) is not None for c in columns.values())
    ]
    labels = distinct([v.squish(sheet.text(r, left + 1)) for r in rows])
    for r, band, label in banded(rows, lambda r: v.trim(sheet.text(r, left)), labels):
        when = require(v.cell_quarter(label))
        for sector, c in columns.items():
            figures.give((band, when, sector), measure, sheet.number(r, c))


def sales(t, file):
    sheets = [
        only(
            (
                s
                for s in t.sheets(file)
                if re.match(rf"6\.{n}(?![0-9])", v.trim(s.name))
            ),
            "sheet",
        )
        for n in (1, 3)
    ]
    corners = [anchor(sheet, "price range") for sheet in sheets]
    figures = Figures()
    for sheet, corner, measure in zip(sheets, corners, ("count", "millions")):
        _sales_sheet(sheet, *corner, figures, measure)
    return [
        (
            *key,
            given.get("count"),
            given["millions"] and float(round(given["millions"] * 1e6)),
        )
        for key, given in figures.items()
        if "millions" in given
    ]


def prices(t, file):
    named = (
        s for s in t.sheets(file) if v.trim(s.name).lower().startswith("keseluruhan")
    )
    sheet = require(v.first(named), "sheet")
    top, left = anchor(sheet, "country/state", v.tighten)
    return [
        (
            v.trim(re.sub(r"^Wp(?!\w)", "", v.title(label))),
            statistic,
            sheet.number(r, c),
        )
        for r in sheet.below(top)
        if (label := v.squish(sheet.text(r, left)))
        for c, statistic in enumerate(STATISTICS, start=left + 1)
        if sheet.number(r, c) is not None
    ]


def _unsold_sheet(sheet, top, left, home, figures, status):
    require(v.folded(sheet.text(top, left + 1)) == "price range")
    header = {
        c: text for c, text in sheet.texts(top).items() if c > left + 1 and v.trim(text)
    }
    headings, labels, rows = [], [], []
    for r in sheet.below(top):
        text = v.squish(sheet.text(r, left))
        if text and not any(map(str.islower, text)):
            headings.append(text)
            continue
        labels.append(text)
        if headings[-1:] == [home] and any(
            sheet.number(r, c) is not None for c in header
        ):
            rows.append(r)
    require(headings.count(home) == 1)
    measures = [
        require(re.match("unit|unsold|value", x.lower()))[0] for x in distinct(labels)
    ]
    for r, band, measure in banded(
        rows, lambda r: v.squish(sheet.text(r, left + 1)), measures
    ):
        band = v.tighten(band.replace("RM", ""))
        for c, text in header.items():
            if "total" not in (band.lower(), v.folded(text)):
                figures.give(
                    (status, band, v.house_type(text)), measure, sheet.number(r, c)
                )


def unsold(t, file):
    sheets = {
        status: only(
            (s for s in t.sheets(file) if v.trim(s.name).lower() == name), "sheet"
        )
        for name, status in STATUSES.items()
    }
    corners = [anchor(sheet, "state") for sheet in sheets.values()]
    figures = Figures()
    for (status, sheet), corner in zip(sheets.items(), corners):
        _unsold_sheet(
            sheet, *corner, (t.home(file.office_id) or "").upper(), figures, status
        )
    return figures.wide("unit", "unsold", "value")


def launches(t, file):
    home = require(t.home(file.office_id), "sheet").upper()
    sheet = only(
        (s for s in t.sheets(file) if v.squish(s.name).upper() == home), "sheet"
    )
    top, left = anchor(sheet, "state & district")
    header = {
        c: "".join(re.findall("[a-z]", text.lower()))
        for c, text in sheet.texts(top).items()
    }
    header = {c: letters for c, letters in header.items() if letters and c >= left + 4}
    require(
        {str(n): x for n, x in enumerate(header.values(), 1)}
        == t.vocabulary("launch_header")
    )
    types = {
        c: t.vocabulary("launch_type").get(str(n)) for n, c in zip(range(1, 12), header)
    }
    figures, context = Figures(), {}
    for r in sheet.below(top):
        heading, band, time, what = (
            v.squish(sheet.text(r, left + n) or "") for n in range(4)
        )
        if heading.lower().startswith(("launched in ", "launched within ")):
            context["date"] = v.cell_quarter(heading)
        elif heading:
            context["district"] = heading.upper() != home and v.title(heading)
        if band:
            context["band"] = band.lower() != "total" and band
        months = v.digits_in(time.lower(), r"\Awithin (\d+) months\Z")
        measure = "launched" if what.lower() == "unit launched" else months
        has_number = any(sheet.number(r, c) is not None for c in types)
        if (
            measure is not None
            and has_number
            and len(context) == 3
            and all(context.values())
        ):
            price_range = v.sentence(v.tighten(context["band"].replace("RM", "")))
            for c, kind in types.items():
                key = context["date"], context["district"], kind, price_range
                figures.give(key, measure, sheet.number(r, c))
    return figures.wide("launched", 3, 6, 9, 12)
