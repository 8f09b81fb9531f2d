"""Population, health, education, households, gender and transport."""

import re
import unicodedata
from collections import defaultdict

from tests.bruteforce import values as v

TOTAL_LABELS = {
    "sex": ("both", "overall_sex"),
    "age": ("overall", "overall_age"),
    "ethnicity": ("overall", "overall_ethnicity"),
}
HOSPITAL_MEASURES = {"beds": ["Beds", "beds"], "sites": ["Hospitals", "hospitals"]}
HOSPITAL_SECTORS = {
    "Public": ["Government", "public"],
    "Private": ["Private", "private"],
}
CENSUS_MEASURES = (
    "pop sex-ratio households household-size living-quarters total ethnic-group age-group "
    "dependency-ratio"
).split()


def _population_rows(t, *levels):
    return [row for row in t["population_feed"] if row.area_level in levels]


def _breakdown_dimensions(row):
    return [
        name
        for name, labels in TOTAL_LABELS.items()
        if getattr(row, name) not in labels
    ]


def _is_home_state(t, row):
    return row.state is not None and row.state == t.home(row.office_id)


def _gender_label(row):
    return v.title(row.sex) if "sex" in _breakdown_dimensions(row) else "Total"


def _ethnicity_label(t, row):
    return v.first(
        [t.vocabulary("ethnicity").get(row.ethnicity), v.title(row.ethnicity)]
    )


def population_by_state(t):
    totals = (
        row for row in _population_rows(t, "state") if not _breakdown_dimensions(row)
    )
    rows = [
        (row.office_id, row.state, v.year_of(row.date), row.population)
        for row in totals
    ]
    failed_offices = set()
    for file in t.workbooks("population_history"):
        sheets = [
            sheet for sheet in t.sheets(file) if "metadata" not in sheet.name.lower()
        ]
        if len(sheets) != 1:
            failed_offices.add(file.office_id)
            continue
        (sheet,) = sheets
        columns = {v.snake(text): c for c, text in reversed(sheet.texts(0).items())}
        filter_cols = [
            columns[name]
            for name in ("sex", "age_group", "ethnic_group")
            if name in columns
        ]
        for r in sheet.below(0):
            year = v.whole(sheet.number(r, columns.get("year")))
            is_total = all(
                "total" in v.normalize_text(sheet.text(r, c)) for c in filter_cols
            )
            if is_total and year is not None and year < 2020:
                population = sheet.number(r, columns.get("value_000_person"))
                rows.append(
                    (
                        file.office_id,
                        sheet.text(r, columns.get("state")),
                        year,
                        population,
                    )
                )
    for office, state, year, population in rows:
        if office not in failed_offices:
            yield office, state and re.sub(
                rf"W\.?P\.?{v.WHITESPACE_PATTERN}*", "", state
            ), year, population


def population_labelled(t):
    for row in _population_rows(t, "state"):
        nationality = (
            "Non-citizen" if row.ethnicity == "other_noncitizen" else "Citizen"
        )
        nationality = (
            nationality if "ethnicity" in _breakdown_dimensions(row) else "Total"
        )
        is_home = _is_home_state(t, row)
        labels = row.age, _gender_label(row), _ethnicity_label(t, row), nationality
        yield row.office_id, row.state, v.year_of(
            row.date
        ), *labels, row.population, is_home, 2025


def population_national(t):
    for row in _population_rows(t, "national"):
        labels = row.age, _gender_label(row), _ethnicity_label(t, row)
        yield row.office_id, v.year_of(row.date), *labels, row.population, None, 2025
    for line in t.tab("legacy_population"):
        year = v.year_of(v.text_date(line["Year"]))
        population = v.number(line["Population"])
        if year and year < 2020 and line["Status"] != "forecast":
            age = line["Age"] and re.sub(v.WHITESPACE_PATTERN, "", line["Age"])
            labels = age, line["Gender"], line["Ethnic"]
            status = None if line["Status"] == "confirmed" else line["Status"]
            yield line.office, year, *labels, population and population / 1000, status, None


def _district_rows(t, levels, detail, get_label, tab, header):
    for row in _population_rows(t, *levels):
        if _is_home_state(t, row) and _breakdown_dimensions(row) == [detail]:
            district = row.state if row.area_level == "state" else row.district
            yield row.office_id, district, v.year_of(row.date), get_label(
                row
            ), row.population, 2025
    for line in t.tab(tab):
        year = v.year_of(v.text_date(line["Year"]))
        population = v.number(line["Population ('000)"])
        if year != 2020:
            yield line.office, line["District"], year, line[header], population, None


def district_ethnicity(t):
    def get_label(row):
        return t.recode("district_ethnic", _ethnicity_label(t, row))

    return _district_rows(
        t, ["district"], "ethnicity", get_label, "legacy_district_ethnic", "Ethnic"
    )


def district_sex(t):
    return _district_rows(
        t, ["district", "state"], "sex", _gender_label, "legacy_district_sex", "Gender"
    )


def population_total_check(t):
    populations = {}
    for row in t["population_feed"]:
        if None not in (row.date, row.sex, row.age, row.ethnicity, row.population):
            members = (
                getattr(row, name) if name in _breakdown_dimensions(row) else "total"
                for name in TOTAL_LABELS
            )
            key = (
                row.office_id,
                row.area_level,
                row.state,
                row.district,
                row.date,
                *members,
            )
            populations[key] = v.greatest([populations.get(key), row.population])
    for idx, dimension in enumerate(TOTAL_LABELS, start=5):
        members = v.group_by(
            (key for key in populations if key[idx] != "total"),
            lambda key, idx=idx: (*key[:idx], "total", *key[idx + 1 :]),
        )
        for key in members.keys() & populations.keys():
            member_count = len(members[key])
            member_sum = v.sum_non_null(map(populations.get, members[key]))
            if abs(populations[key] - member_sum) > 0.05 * (member_count + 1) + 0.001:
                yield *key, dimension, populations[key], member_count, member_sum


def fertility_rates(t):
    for line in t.tab("fertility"):
        if line["Age-specific Fertility Rate"] == "Total Fertility Rate":
            year_and_rate = v.parse_integer(line["Year"]), v.number(
                line["Fertility rate"]
            )
            yield line.office, line["Country/State"], *year_and_rate


def _clean_census_area(text):
    start, end = text.find("("), text.rfind(")")
    return (
        v.trim(text[:start] + text[end + 1 :] if 0 <= start < end - 2 else text) or None
    )


def census_subdistrict(t):
    measures_by_key = defaultdict(lambda: defaultdict(list))
    for file in t.workbooks("census"):
        states = {state.state.upper() for state in t.states[file.office_id]}
        for sheet in t.sheets(file):
            vocabulary = t.vocabulary(f"census{sheet.name[-2:]}")
            columns = {
                int(c): name.split("_") for c, name in vocabulary.items() if name
            }
            state = district = None
            for r in sheet.below(6):
                area = _clean_census_area(sheet.text(r, 0) or "")
                is_data = any(sheet.number(r, c) is not None for c in columns)
                if area in states:
                    state, district = area, None
                elif area and not is_data:
                    district = area
                for c, (measure, *subgroup, year) in (
                    sorted(columns.items()) if is_data else ()
                ):
                    subgroup = (
                        None if subgroup in ([], ["total"]) else "_".join(subgroup)
                    )
                    area_key = file.file_id, sheet.name, state, district, area
                    key = *area_key, int(year), subgroup, file.office_id
                    measures_by_key[key][measure].append(sheet.number(r, c))
    for key, measures in measures_by_key.items():
        yield *key, *(v.first(measures[measure]) for measure in CENSUS_MEASURES)


def bed_admissions(t):
    rows = (row for row in t["bed_feed"] if row.date and row.state is not None)
    for key, group in v.group_by(
        rows, lambda r: (r.office_id, r.state, r.date.year)
    ).items():
        yield *key, sum(row.admitted or 0 for row in group)


def public_hospital_use(t):
    for line in t.tab("hospital_use"):
        if (line["Sector"], line["Sub-sector"]) == ("Public", "Hospital"):
            state = None if line["State"] in ("-", "N/A") else line["State"]
            counts = (
                v.parse_integer(line[name], 64)
                for name in ("Admissions", "Outpatients")
            )
            yield line.office, v.parse_integer(line["Year"]), state, *counts


def health_facilities(t):
    def get_join_key(line):
        return line.office, v.parse_integer(line["Year"]), line["State"]

    def classify_header(header, categories):
        return v.first(
            name
            for name, keywords in categories.items()
            if any(kw in header for kw in keywords)
        )

    tabs = {
        side: v.group_by(t.tab(f"hospitals_{side}"), get_join_key)
        for side in ("public", "private")
    }
    for key in tabs["public"].keys() & tabs["private"].keys():
        values = defaultdict(list)
        for side, other_side in (("public", "private"), ("private", "public")):
            for idx, header in enumerate(tabs[side][key][0].header):
                if header is not None and header in tabs[other_side][key][0].header:
                    header = f"{header}_{side}"
                header = header or ""
                col_measure = classify_header(header, HOSPITAL_MEASURES)
                col_sector = classify_header(header, HOSPITAL_SECTORS)
                values[col_sector, col_measure] += [
                    v.number(line.at(idx)) for line in tabs[side][key]
                ]
        for sector in ("Public", "Private"):
            counts = v.first(values[sector, "beds"]), v.first(values[sector, "sites"])
            if None not in key and counts != (None, None):
                yield *key, sector, *counts
    for line in t.tab("hospitals_extra"):
        counts = (
            v.number(line[f"Number of {measure}"]) for measure in ("beds", "facilities")
        )
        yield *get_join_key(line), line["Sector"], *counts


def bed_history(t):
    for version in t["bed_versions"]:
        date_match = re.search(r"\d{4}-\d\d-\d\d", version.message, re.A)
        header, *records = v.parse_csv_records(version.csv_text or "") or [[]]
        for record in records if date_match else ():
            record += [None] * len(header)
            get_field = {name: record[header.index(name)] for name in header}.get
            yield (
                *(
                    version.sha,
                    version.office_id,
                    date_match[0],
                    get_field("hospital"),
                    get_field("state"),
                ),
                *(
                    v.parse_integer(get_field("beds_nonicu"), 64),
                    v.number(get_field("util_nonicu")),
                ),
                *(
                    v.parse_integer(get_field("beds_icu"), 64),
                    v.number(get_field("util_icu")),
                ),
                v.parse_integer(get_field("vent"), 64),
            )


stream_bed_history = bed_history


def _graduates(t, sheet_name, clean):
    values_by_key = defaultdict(list)
    for file in t.workbooks("graduates"):
        for sheet in (sheet for sheet in t.sheets(file) if sheet.name == sheet_name):
            groups = [*filter(v.trim, sheet.texts(3).values()), "jumlah"]
            year = None
            for r in sheet.below(4):
                if sheet.text(r, 0) is not None:
                    year = v.whole(sheet.number(r, 0))
                for idx, group in enumerate(groups):
                    name = v.sentence(v.snake(group).replace("_", " "))
                    key = (
                        file.file_id,
                        year,
                        clean(sheet.text(r, 1)),
                        name,
                        file.office_id,
                    )
                    values_by_key[key].append(
                        (sheet.number(r, 2 + 2 * idx), sheet.number(r, 3 + 2 * idx))
                    )
    for key, pairs in values_by_key.items():
        coalesced = tuple(map(v.first, zip(*pairs)))
        if None not in key and coalesced != (None, None):
            yield *key, *coalesced


def graduates_by_sector(t):
    return _graduates(t, "SEKTOR EKONOMI", v.squish)


def graduates_by_status(t):
    return _graduates(t, "STATUS PEKERJAAN", lambda text: text)


def household_income(t):
    feed = v.group_by(
        t["household_feed"],
        lambda r: (
            r.topic,
            r.area_level,
            (r.office_id, v.year_of(r.date), r.state, r.district),
        ),
    )
    extra = v.group_by(
        t.tab("income_extra"),
        lambda x: (x.office, v.parse_integer(x["year"]), x["state"], x["district"]),
    )

    def get_max_value(topic, level, key, column):
        value = v.greatest(
            getattr(row, column) for row in feed.get((topic, level, key), ())
        )
        return None if value is None else float(value)

    def build_row(source, level, key, *incomes):
        extra_cols = (
            "median_disposable_income",
            "mean_disposable_income",
            "expenditure_median",
        )
        extra_values = (
            v.greatest(v.number(line[name]) for line in extra.get(key, ()))
            for name in extra_cols
        )
        expenditure = (
            get_max_value("snapshot", "district", key, "expenditure_mean")
            if key in extra
            else None
        )
        poverty = get_max_value("poverty", level, key, "poverty_relative")
        return key[0], source, *key[1:], *incomes, poverty, *extra_values, expenditure

    main_topics = ("income", "inequality", "poverty")
    for level, key in {
        (level, key) for topic, level, key in feed if topic in main_topics
    }:
        if level in ("state", "district"):
            incomes = (
                get_max_value("income", level, key, f"income_{m}")
                for m in ("mean", "median")
            )
            yield build_row(
                level,
                level,
                key,
                *incomes,
                get_max_value("inequality", level, key, "gini"),
            )
    legacy = v.group_by(
        t.tab("legacy_income"),
        lambda line: (
            line.office,
            v.parse_integer(line["Year"]),
            t.home(line.office),
            line["District"],
        ),
    )
    for key, lines in legacy.items():
        _, year, home_state, district = key
        by_measure = v.group_by(lines, lambda line: (line["Measure"] or "").lower())
        incomes = [
            v.first(v.number(line["Household income"]) for line in by_measure[measure])
            for measure in ("mean", "median")
        ]
        is_legacy_year = year is not None and (year < 2016 or year == 2020)
        if (
            is_legacy_year
            and district not in (None, home_state)
            and incomes != [None, None]
        ):
            yield build_row("legacy", "district", key, *incomes, None)


def _parse_legacy_poverty(sheet):
    section = None
    for r in range(4, 30):
        label = sheet.text(r, 0)
        if not v.trim(label):
            continue
        if not re.search(v.WHITESPACE_PATTERN * 2, label):
            section = v.trim(label)
        for c, header in sheet.texts(3).items():
            year = v.parse_integer(
                "".join(x for x in header if unicodedata.category(x)[0] not in "PS")
            )
            is_area = section not in ("Kumpulan etnik/ Ethnic group", "Strata")
            if c and is_area and None not in (year, sheet.number(r, c)):
                yield year, label, None, sheet.number(
                    r, c
                ), "Poverty Line Income 2005", None


def absolute_poverty(t):
    rows, method = [], "Poverty Line Income 2019"
    for file in t.workbooks("poverty"):
        for sheet in t.sheets(file):
            if sheet.name == "10.9":
                rows += [(file.office_id, *row) for row in _parse_legacy_poverty(sheet)]
            for r in range(26, 42) if sheet.name == "1.16 & 1.17" else ():
                if v.trim(label := sheet.text(r, 0)):
                    rate = sheet.number(r, 2)
                    rows.append((file.office_id, 2016, label, None, rate, method, 2019))
    for r in t["household_feed"]:
        if r.topic == "poverty" and r.date and r.date.year >= 2019:
            area = "National" if r.area_level == "national" else r.state, r.district
            rows.append(
                (r.office_id, r.date.year, *area, r.poverty_absolute, method, 2025)
            )
    poverty_lines = {
        (line.office, v.parse_integer(line["year"]), line["state"]): v.number(
            line["pli"]
        )
        for line in reversed(t.tab("poverty_lines"))
        if line["state"]
    }
    for office, year, state, *rest in rows:
        yield office, year, v.trim(state), *rest, poverty_lines.get(
            (office, year, v.trim(state))
        )


def literacy_rates(t):
    for line in t.tab("literacy"):
        age_group = line["Age group"] and line["Age group"].replace(
            "\N{MINUS SIGN}", "-"
        )
        rate = v.number(line["Literacy rate"])
        yield line.office, v.parse_integer(line["Year"]), age_group, line[
            "Gender"
        ], rate


def decision_makers(t):
    position_keywords = {
        "Dewan Negara": ["Dewan Negara"],
        "Dewan Rakyat": ["Dewan Rakyat"],
        "Cabinet Minister": ["Cabinet", "Kabinet"],
        "Deputy Minister": ["Timbalan", "Deputy"],
    }
    for line in t.tab("parliament"):
        raw_position = line["Position"]
        matches = [
            name
            for name, words in position_keywords.items()
            if any(w in (raw_position or "") for w in words)
        ]
        gender = {"Female": "Women", "Male": "Men"}.get(line["Gender"], line["Gender"])
        count = v.parse_integer(line["Number"], 64)
        yield line.office, v.parse_integer(line["Year"]), v.first(
            [*matches, raw_position]
        ), gender, count


def transport_quarterly(t):
    for dataset in ("passengers", "aircraft", "air_cargo", "sea_cargo"):
        for line in t.tab(dataset):
            year = v.parse_integer(line["Year"])
            quarter = v.normalize_text(line["Quarter"])
            is_valid_period = year in range(1900, 2101) and quarter in (
                "q1",
                "q2",
                "q3",
                "q4",
            )
            period = v.quarter_start(year, quarter[1]) if is_valid_period else None
            location = line["Airport"] or line["Port"]
            yield line.office, dataset, period, location, line["Category"], line[
                "Value"
            ]
