"""Create a randomly corrupted copy of the input tables, simulating manual data entry errors.

Keys stay unique and required columns stay populated; any other value may be nulled, swapped,
duplicated or malformed. All replacement values are synthetic test data.
"""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabulary.sources.schemas import SCHEMAS
from tests.bruteforce.values import group_by

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EDGE_CASE_TEXTS = (
    *(
        " ",
        NO_BREAK_SPACE,
        "\n",
        "-",
        "N/A",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "1,250",
        "+.5",
        "5.",
    ),
    *(
        "2020",
        "2020.0",
        "2020.5",
        " 2021\t",
        "2019e",
        "3000000000",
        "0",
        "-7",
        "'12",
        "=1+1",
    ),
    *(
        "2021-02-30",
        "31/4/2021",
        "1/2/2023",
        "2023/02/15",
        "0000-01-01",
        "sEp-99",
        "44104.9",
    ),
    *(
        "Total",
        "TOTAL",
        "Q3 2021",
        "q12022",
        "2022 q1",
        "state",
        "Price  Range",
        "Unsold",
    ),
    *(
        'say "hi", twice',
        "back\\slash\\",
        "two\r\nlines",
        "élan-vital d'or",
        "(a)",
        "x (ab) y",
    ),
)
EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    0.0,
    -0.0,
    -3.5,
    44.0,
    2021.0,
    1e-7,
    12345678.25,
    2e23,
)
EDGE_CASE_FILE_NAMES = (
    "2020 H1.xls",
    "notes.xlsx",
    "Q2 2021.XLSX",
    "tables 2021q3 (2010=100) 2001-2024.xls",
    "mac 2024.xlsx",
    "~$open.xlsx",
    "export.csv",
)


class DataCorruptor:
    """Corrupts a fraction (about ``rate``) of each table's rows, deterministically per seed."""

    def __init__(self, seed: int, rate: float):
        self.random, self.rate = random.Random(seed), rate

    def copy(self, source_dir: str, target_dir: Path) -> str:
        """Write a corrupted copy of every table and return the output directory."""
        for name in SCHEMAS:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            rows = getattr(self, name, self.feed)(table.to_pylist())
            self.random.shuffle(rows)
            pq.write_table(
                pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
            )
        return str(target_dir)

    def some(self, rows, weight=1.0):
        return [row for row in rows if self.random.random() < self.rate * weight]

    def text(self, value, alternatives):
        value = value or ""
        variants = (
            value.upper(),
            value.lower(),
            f"{NO_BREAK_SPACE}{value} ",
            value.replace(" ", " \n"),
        )
        return self.random.choice(
            self.random.choice([EDGE_CASE_TEXTS, variants, alternatives])
        )

    def lookups(self, rows):
        for row in self.some(
            row for row in rows if row["vocabulary"] != "launch_header"
        ):
            row["label"] = None
        return rows

    def office_states(self, rows):
        for row in self.some(rows, 2):
            flag = self.random.choice(["home", "has_points"])
            row[flag] = not row[flag]
        return rows

    def stored_files(self, rows):
        for row in self.some(rows, 0.5):
            row["name"] = self.random.choice(EDGE_CASE_FILE_NAMES)
        exports = (
            row for row in rows if row["folder"] == "trade_commodity" and row["content"]
        )
        for row in self.some(exports, 10):
            offset = self.random.randrange(len(row["content"]))
            noise = self.random.choice([b'"', b"\n\n", b",", b"\xff", b"\r"])
            row["content"] = row["content"][:offset] + noise + row["content"][offset:]
        return rows

    def sheet_cells(self, rows):
        sheets = list(
            group_by(rows, lambda cell: (cell["file_id"], cell["sheet_idx"])).values()
        )
        for cells in self.some(sheets, 3):
            labels = [cell for cell in cells if cell["text"]] or cells
            for cell in self.random.choices(labels, k=2) + self.random.choices(
                cells, k=2
            ):
                text = self.text(cell["text"], [label["text"] for label in labels])
                replacement = self.random.choice(
                    [(text, None), (None, self.random.choice(EDGE_CASE_NUMBERS))]
                )
                cell["text"], cell["num"] = replacement
            cells.remove(self.random.choice(labels))
        for cells in self.some(sheets):
            axis = self.random.choice("rc")
            shift = self.random.choice([1, 9])
            for cell in cells:
                cell[axis] += shift
                cell["office_id"] = 0
        for cells in self.some(sheets, 0.3):
            cells += [{**cell, "sheet_idx": cell["sheet_idx"] + 50} for cell in cells]
        return [cell for cells in sheets for cell in cells]

    def tab_rows(self, rows):
        tabs = list(
            group_by(rows, lambda line: (line["office_id"], line["tab"])).values()
        )
        for lines in tabs:
            # One bad row fails an office's entire property table, so corrupt those tabs less often.
            for line in self.some(
                lines, 0.2 if lines[0]["tab"].startswith("legacy") else 3
            ):
                fields = line["fields"]
                other_fields = self.random.choice(lines)["fields"]
                index = self.random.randrange(len(fields))
                fields[index] = self.text(fields[index], [*other_fields, "", None])
        for lines in self.some(tabs):
            self.random.choice(lines)["fields"].append("stray")
            header = lines[0]["fields"]
            header[self.random.randrange(len(header))] = header[0]
        for lines in self.some(tabs):
            del lines[self.random.choice([slice(1), slice(1, None), slice(None)])]
        return [line for lines in tabs for line in lines]

    def live_trade(self, rows):
        for row in self.some(rows):
            column = self.random.choice(
                ["type_of_trade", "hs", "country", "month", "trade_values"]
            )
            row[column] = self.text(row[column], ["", self.random.choice(rows)[column]])
        return rows

    def bed_versions(self, rows):
        for row in self.some((row for row in rows if row["csv_text"]), 10):
            offset = self.random.randrange(len(row["csv_text"]))
            noise = self.text("", ['"', ",", "\n"])
            row["csv_text"] = (
                row["csv_text"][:offset] + noise + row["csv_text"][offset:]
            )
        return rows

    def dropped_files(self, rows):
        for row in self.some(rows):
            other_content = self.random.choice(rows)["content"]
            row["content"] = self.random.choice(
                [None, b"", (row["content"] or b"")[:-9], other_content]
            )
        return rows

    def feed(self, rows):
        required = (
            "office_id",
            "dataset",
            "basis",
            "side",
            "line_no",
            "area_level",
            "topic",
        )
        for row in self.some(rows):
            column = self.random.choice([name for name in row if name not in required])
            edge_case = {float: math.nan, date: date(2019, 5, 17), str: "e1.9.x.y"}.get(
                type(row[column])
            )
            row[column] = self.random.choice(
                [None, edge_case, self.random.choice(rows)[column]]
            )
        return rows if "line_no" in rows[0] else rows + self.some(rows)
