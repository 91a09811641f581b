"""Small raw test tables with far more data quality issues than real exports.

All data here is synthetic, including the corrupted text and bytes.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from furrow.sources.layouts import FILE_NAMES, SURVEYS

OTHER_CROPS = "wheat cotton vegetables_and_fruit rice orchards_and_grapes alfalfa pasture_and_hay other_crops"
COLUMNS = {
    **dict.fromkeys(
        SURVEYS, "source_program year_raw ref_period state_raw value_raw load_time"
    ),
    "pesticide_export": (
        f"state_fips_code state_raw compound year_raw units corn soybeans {OTHER_CROPS} load_time"
    ),
    "adoption_export": "file_name attribute_raw state_raw year_raw value_raw table_title",
    "erosion_export": "area_raw erosion_type estimate_type rate_category year_raw estimate_raw",
    "export_files": "file_id folder file_name modified_at file_bytes",
    "reporting_areas": "area_id area_name area_kind state_id",
    "us_states": "state_id state_name farm_region",
}
TYPES = {
    **dict.fromkeys(["file_id", "area_id", "state_id"], pa.int64()),
    **dict.fromkeys(["load_time", "modified_at"], pa.timestamp("us")),
    "file_bytes": pa.binary(),
}

STATES = ["Iowa", "Ohio", "North Dakota"]
DISTRICTS = [
    "O'Pel-Mor County",
    "Île Sélar (Part)",
    "St. Peñiv 2Nd",
    'Say "Hi", Basin',
    "東Öst",
]
EDGE_CASE_LABELS = [
    None,
    "",
    " \t",
    "NA",
    "Other States",
    "Iwoa",
    "Ohi",
    "Io",
    "Île Selar (Part) 1/",
]
EDGE_CASE_YEARS = [
    None,
    "",
    "2005.5",
    "2,005",
    "2005/06",
    "1e99",
    "-5",
    "2.004e3",
    "+2006.",
    "٢٠٠٥",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "(D)",
    " (Z) ",
    "D",
    "(d)",
    "NA",
    "12%",
    "7d",
    "0x1p4",
    "inf",
    "NaN",
    "2_500",
    "٤٢",
    "1e999",
    ".",
    "1e",
    "5\n",
    "0",
    "0",
    "-0",
    "-3.5",
    "1,2",
    "-.5",
    "5.",
    "+1E2",
]
COMPOUND_NAMES = [
    "ATRAZINE",
    "atrazine ",
    "2,4-D",
    'MIX "A"',
    "TWO\nLINES",
    "CR\r\nLF",
    "LONE\rCR",
    "NA",
    "null",
    "BACK\\SLASH\\",
    '"',
    "#HASH",
    "ÉTHER",
    "TAB\tBED",
    "NUL\x00BYTE",
    "",
    None,
]
WHITESPACE_VARIANTS = [" ", "  ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}", "\r\n"]
HOT_YEAR, HOT_STATE = "2007", "Iowa"


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all ten tables as Parquet. Tables not passed in `rows` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            [(column, TYPES.get(column, pa.string())) for column in columns.split()]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write tables with no valid rows. One adoption row is needed because a release must exist."""
    return write_tables(
        folder, adoption_export=[(release_file_name(2024), *[None] * 5)]
    )


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    generator = _DirtyDataGenerator(seed)
    areas = [(name, "state", n) for n, name in enumerate(STATES)]
    areas += [(name, "district", n % 4) for n, name in enumerate(DISTRICTS)]
    areas += [(DISTRICTS[0], "district", 0)]
    return write_tables(
        folder,
        **{name: generator.survey(metric) for name, (_, metric) in SURVEYS.items()},
        pesticide_export=generator.pesticides(),
        adoption_export=generator.adoption(),
        erosion_export=generator.erosion(),
        export_files=generator.files(),
        reporting_areas=[(area_id, *area) for area_id, area in enumerate(areas)],
        us_states=[(n, name, f"Region {n % 2}") for n, name in enumerate(STATES)],
    )


def release_file_name(year: int) -> str:
    return f"biotech-crops-all-tables-{year}.csv"


def encode_delimited_rows(
    rows: list,
    encoding: str = "utf-8",
    delimiter: str = ",",
    line_ending: str = "\n",
    bom: bool = False,
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_ending).writerows(rows)
    return ("\N{BYTE ORDER MARK}" * bom + buffer.getvalue()).encode(
        encoding, errors="replace"
    )


class _DirtyDataGenerator(random.Random):
    def sometimes(self, default, edge_cases: list, probability: float = 0.05):
        return self.choice(edge_cases) if self.random() < probability else default

    def label(self, name: str) -> str | None:
        space = self.choice(WHITESPACE_VARIANTS)
        variant = self.choice(
            [name, name, name.upper(), space + name.lower().replace(" ", space)]
        )
        return self.sometimes(variant, EDGE_CASE_LABELS, 0.03)

    def year(self, year: int) -> str | None:
        return self.sometimes(
            self.choice(["{}", "{}.0", " {}\t"]).format(year), EDGE_CASE_YEARS, 0.03
        )

    def number(self, value: float) -> str | None:
        template = self.choice(["{:.1f}", "{:,.2f}", " {:.3e}"])
        return self.sometimes(template.format(value), EDGE_CASE_NUMBERS)

    def moment(self, year: int) -> datetime | None:
        delay = timedelta(
            days=self.choice([0, 200, 400, 3000]), microseconds=self.randrange(2)
        )
        return self.sometimes(datetime(year, 1, 1) + delay, [None])

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + [(None,) * len(rows[0])]
        self.shuffle(rows)
        return rows

    def survey(self, metric: str) -> list[tuple]:
        def make_row(
            year: int, year_raw: str | None, label: str | None, value: str | None
        ) -> tuple:
            program = self.sometimes("SURVEY", ["CENSUS", " census", None], 0.2)
            period = self.sometimes("YEAR", ["AUG FORECAST", "OCT FORECAST", None], 0.4)
            return program, year_raw, period, label, value, self.moment(year)

        rows = []
        for name in STATES + DISTRICTS:
            baseline = (
                self.uniform(1000, 9000) if metric == "area" else self.uniform(40, 160)
            )
            for year in range(1997, 2024):
                for _ in range(3 if name in STATES else self.choice([0, 1, 1, 1, 2])):
                    value = self.number(
                        baseline * self.gauss(1 + (year - 2000) / 100, 0.05)
                    )
                    rows.append(
                        make_row(year, self.year(year), self.label(name), value)
                    )
        for _ in range(100):
            rows.append(
                make_row(2007, HOT_YEAR, HOT_STATE, self.number(self.uniform(90, 99)))
            )
        rows += [make_row(2007, HOT_YEAR, HOT_STATE, "95")] * 60
        return self.with_repeats(rows + [make_row(2003, "2003", "Zero Acres", "0")])

    def pesticides(self) -> list[tuple]:
        rows = []
        for name in [*STATES, *DISTRICTS, "Zero Acres", "No Survey"]:
            for compound in self.sample(COMPOUND_NAMES, 14):
                for year in self.sample(range(1998, 2023), 9):
                    units = self.sometimes("kg", [None, "", " KG", "lb"])
                    amounts = [
                        (
                            self.number(self.uniform(1, 2000))
                            if self.random() < fill_rate
                            else None
                        )
                        for fill_rate in [0.8, 0.6] + [0.1] * 8
                    ]
                    dimensions = self.label(name), compound, self.year(year), units
                    rows.append(("19", *dimensions, *amounts, self.moment(year)))
        hot_key_row = (
            "19",
            HOT_STATE,
            "2,4-D",
            HOT_YEAR,
            "kg",
            "1.5",
            *[None] * 9,
            datetime(2016, 1, 1),
        )
        return self.with_repeats(rows + [hot_key_row] * (len(rows) // 2))

    def adoption(self) -> list[tuple]:
        national_labels = [
            "U.S.",
            " all\t",
            "Total",
            "non-US",
            "u.s 2/",
            "United States of",
        ]
        descriptors = [
            ("Herbicide-tolerant", "Corn and soy", 1),
            ("Subtotal popcorn", None, 1),
            ("HERBICIDE and insect", " Soybeans", 1),
            ("Bt", "soy", 0),
            ("Stacked", "Corn", 1),
        ]
        rows = []
        for name in [None, "US_West", "Russia", *STATES, *DISTRICTS[:3]]:
            for attribute, title, has_adoption in descriptors:
                midpoint = self.uniform(2003, 2016)
                for release in (2021, 2023, 2025):
                    for year in self.sample(range(1998, 2023), 22):
                        adoption_pct = 95 / (
                            1 + math.exp((midpoint - year) / 2)
                        ) + self.choice([0, 0, 1])
                        label = (
                            self.label(name) if name else self.choice(national_labels)
                        )
                        value = self.number(adoption_pct) if has_adoption else "0"
                        rows.append(
                            (release, attribute, label, self.year(year), value, title)
                        )
        # The all-null row becomes a release with no values.
        rows = [
            (release_file_name(year or 2022), *fields)
            for year, *fields in self.with_repeats(rows)
        ]
        return [*rows, ("zz-notes.csv", "Herbicide", "U.S.", "2005", "1", "Corn")]

    def erosion(self) -> list[tuple]:
        rows = [
            (
                self.label(name),
                self.sometimes("Sheet & RILL", ["Wind", "sheet", None], 0.1),
                self.sometimes("Erosion rate", ["Margin of error", None], 0.1),
                self.sometimes("Subtotal", ["Cultivated", None], 0.1),
                self.year(year),
                self.sometimes(self.number(self.uniform(1, 9)), ["1,250"]),
            )
            for name in STATES + DISTRICTS + ["District of Columbia"]
            for year in list(range(1997, 2023, 5)) * 4
        ]
        hot_key_row = (HOT_STATE, "sheet rill", "erosion rate", "total", "2012", "4.5")
        return self.with_repeats(rows + [hot_key_row] * 160)

    def file(self, header: list[str], rows: list[tuple]) -> bytes:
        column_order = self.sample(range(len(header)), len(header))
        table = [
            [row[i] for i in column_order] for row in [header, *self.sample(rows, 150)]
        ]
        table[5:5] = [[], table[3][:2], [*table[4], "surplus"], [""]]
        encoding, bom = self.choice(
            [("utf-8", False), ("utf-8", True), ("latin-1", False)]
            + [("utf-16le", False), ("utf-16le", True), ("utf-16be", True)]
        )
        table = [[cell and cell.replace("\x00", "") for cell in row] for row in table]
        delimiter = self.choice(",\t;|")
        line_ending = self.choice(["\n", "\r\n"])
        return encode_delimited_rows(table, encoding, delimiter, line_ending, bom)

    def files(self) -> list[tuple]:
        pesticide_file = FILE_NAMES["pesticide_export"]
        erosion_file = FILE_NAMES["erosion_export"]
        files = {}
        for folder, releases in {"a": [2024, 2025], "b": [2022, 2023], "c": []}.items():
            for year in releases:
                header = ["Source", "Attribute", "State", "Year", "Value", "Table"]
                files[folder, release_file_name(year)] = self.file(
                    header, self.adoption()
                )
            header = "State_FIPS_code,State,Compound,Year,Units, corn,SOYBEANS,Soybean,Corn,Year,"
            files[folder, pesticide_file] = self.file(
                header.split(","), self.pesticides()
            )
            header = [
                "Area",
                "Erosion Type",
                "Estimate Type",
                "Rate Category",
                "Year",
                "Estimate",
            ]
            files[folder, erosion_file] = self.file(header, self.erosion())
            for name, (_, metric) in SURVEYS.items():
                header = [
                    "YEAR",
                    self.choice(["Year", "year"]),
                    "Period",
                    "State Name",
                    "VALUE",
                ]
                files[folder, FILE_NAMES[name]] = self.file(header, self.survey(metric))

        survey_csv = "Year,State,Value\n2005,Iowa\N{EAR OF MAIZE}Ø,1\n2006,"
        malformed_files = {
            release_file_name(
                2023
            ): b"Attribute,State,Year,Value,Table\nBt corn,US,2005,1,",
            release_file_name(2024): b"attribute,State, Year\n",
            pesticide_file: b"State_FIPS_code\tState\tCompound\tYear\tUnits\n1\tIowa\tX\t2005\tkg",
            erosion_file: b"",
            FILE_NAMES["corn_area"]: b"\xef\xbb\xbf"
            + survey_csv.encode()
            + b"Oh\xffio,2",
            FILE_NAMES["corn_yield"]: survey_csv.encode("utf-16le")
            + b"\x00\xd8A\x00\x00\xdc,\x007",
            FILE_NAMES["soy_area"]: b"\xfe\xff"
            + survey_csv.encode("utf-16be")
            + b"\xdc\x00\xd8\x00",
            FILE_NAMES["soy_yield"]: b'\r\n\n"Year",State,Value',
            "long.txt": b'a;"b""\nc"\n5" rain;"' + b'x"";\r\n' * 30_000 + b'"\n"NA";\n',
            "mark only.txt": b"\xff\xfe",
        }
        files |= {
            ("broken", name): content for name, content in malformed_files.items()
        }
        files["strays", "notes.txt"] = b"a|b|c;d\n \n"
        return [
            (file_id, folder, name, datetime(2025, 1, 1), content)
            for file_id, ((folder, name), content) in enumerate(files.items())
        ]
