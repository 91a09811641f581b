"""Reference implementation of the file jobs, parsing each file with Python's csv module."""

import csv
import io
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq

from furrow.functions.delimited import NULL_TOKENS

FILE_NAME_PATTERNS = {
    "adoption": r"biotech-crops-all-tables-.*\.csv",
    "pesticide": r"le_usgs_presticide_use\.txt",
    "survey": r"(corn|soy)_(area|yield)_state_2000_2019\.csv",
    "erosion": r"soil_erosion\.csv",
    "other": r".*",
}
REQUIRED_COLUMNS = {
    "adoption": ["Attribute", "State", "Year", "Value", "Table"],
    "pesticide": ["State", "Compound", "Year", "Units"],
    "survey": [
        "Year/year/YEAR",
        "State/state/STATE/State Name/state_name",
        "Value/value/VALUE",
    ],
    "erosion": [
        "Area",
        "Erosion Type",
        "Estimate Type",
        "Rate Category",
        "Year",
        "Estimate",
    ],
    "other": [],
}
BOM_ENCODINGS = {
    b"\xff\xfe": "UTF-16LE",
    b"\xfe\xff": "UTF-16BE",
    b"\xef\xbb\xbf": "UTF-8",
}
DELIMITERS = {"\t": "tab", ";": "semicolon", "|": "pipe", ",": "comma"}


@dataclass
class ParsedFile:
    file_id: int
    folder: str
    file_name: str
    file_bytes: bytes

    @cached_property
    def mark(self) -> bytes:
        return next(
            (bom for bom in BOM_ENCODINGS if self.file_bytes.startswith(bom)), b""
        )

    @cached_property
    def encoding(self) -> str:
        if self.mark or 0 in self.file_bytes:
            return BOM_ENCODINGS.get(self.mark, "UTF-16LE")
        is_valid_utf8 = (
            self.file_bytes.decode(errors="replace").encode() == self.file_bytes
        )
        return "UTF-8" if is_valid_utf8 else "ISO-8859-1"

    @cached_property
    def text(self) -> str:
        return self.file_bytes[len(self.mark) :].decode(self.encoding, errors="replace")

    @cached_property
    def delimiter(self) -> str:
        header_line = self.text.split("\n")[0]
        if header_line.count("\t") >= 3:
            return "\t"
        return "," if "," in header_line else max(",\t;|", key=header_line.count)

    @cached_property
    def table(self) -> list[list[str]]:
        csv.field_size_limit(len(self.text) + 1)
        reader = csv.reader(
            io.StringIO(self.text, newline=""), delimiter=self.delimiter
        )
        return [record for record in reader if record]

    @property
    def header(self) -> list[str]:
        return self.table[0] if self.table else []

    @cached_property
    def records(self) -> list[list[str | None]]:
        num_columns = len(self.header)
        padded = [
            (record + [""] * num_columns)[:num_columns] for record in self.table[1:]
        ]
        return [
            [None if cell in NULL_TOKENS else cell for cell in record]
            for record in padded
        ]

    @cached_property
    def kind(self) -> str:
        return next(
            kind
            for kind, pattern in FILE_NAME_PATTERNS.items()
            if re.fullmatch(pattern, self.file_name)
        )

    @cached_property
    def missing(self) -> str:
        required = [aliases.split("/") for aliases in REQUIRED_COLUMNS[self.kind]]
        return ",".join(
            sorted(names[0] for names in required if not set(names) & set(self.header))
        )

    @cached_property
    def crop_places(self) -> list[int]:
        non_crop_columns = ["State_FIPS_code", *REQUIRED_COLUMNS["pesticide"]]
        return [
            index
            for index, name in enumerate(self.header)
            if name not in non_crop_columns
        ]

    @cached_property
    def status(self) -> str:
        if self.kind == "other":
            return "ignored"
        if self.missing:
            return "missing_columns"
        return (
            "no_crop_columns"
            if self.kind == "pesticide" and not self.crop_places
            else "ok"
        )

    def required_cells(self) -> list[tuple]:
        column_indices = [
            next(
                self.header.index(name)
                for name in aliases.split("/")
                if name in self.header
            )
            for aliases in REQUIRED_COLUMNS[self.kind]
        ]
        return [
            tuple(record[index] for index in column_indices) for record in self.records
        ]


def compute_expected_results(data_dir: str | Path) -> dict[str, list[tuple]]:
    """Return the expected rows for each file job, keyed by job name."""
    columns = ["file_id", "folder", "file_name", "file_bytes"]
    table = pq.read_table(Path(data_dir, "export_files.parquet"), columns=columns)
    files = [ParsedFile(**row) for row in table.to_pylist()]
    results = defaultdict(list)
    for file in files:
        _add_file_results(results, file)
    for folder in {file.folder for file in files}:
        _add_folder_results(
            results, folder, [file for file in files if file.folder == folder]
        )
    return results


def _add_file_results(results: dict[str, list[tuple]], file: ParsedFile) -> None:
    file_id = file.file_id
    row_count = len(file.records)
    is_valid = file.status == "ok"
    results["detect_file_dialects"].append(
        (
            file_id,
            len(file.file_bytes),
            bool(file.mark),
            file.encoding,
            DELIMITERS[file.delimiter],
        )
    )
    results["scan_export_columns"] += [
        (
            file_id,
            index + 1,
            name,
            row_count,
            sum(record[index] is None for record in file.records),
        )
        for index, name in enumerate(file.header)
    ]
    results["validate_export_files"].append(
        (file_id, file.kind, file.status, file.missing)
    )
    results["stream_file_intake"].append(
        (
            file_id,
            file.folder,
            file.file_name,
            file.kind,
            file.status,
            row_count if is_valid else None,
        )
    )
    if is_valid and file.kind == "survey":
        crop, metric = file.file_name.replace("soy", "soybeans").split("_")[:2]
        results["scan_survey_files"] += [
            (file_id, crop, metric, *c) for c in file.required_cells()
        ]
    if is_valid and file.kind == "erosion":
        results["scan_erosion_files"] += [
            (file_id, *cells) for cells in file.required_cells()
        ]
    if is_valid and file.kind == "pesticide":
        results["scan_pesticide_files"] += [
            (file_id, *cells, file.header[index], record[index])
            for cells, record in zip(file.required_cells(), file.records)
            for index in file.crop_places
            if record[index] is not None
        ]


def _add_folder_results(
    results: dict[str, list[tuple]], folder: str, files: list[ParsedFile]
) -> None:
    releases = [file for file in files if file.kind == "adoption"]
    preferred = max(
        releases, key=lambda f: ("s-2024.csv" in f.file_name, f.file_name), default=None
    )
    inputs = [f for f in files if f is preferred or f.kind not in ("adoption", "other")]
    num_missing = 7 - len(inputs)
    num_invalid = sum(file.status != "ok" for file in inputs)
    results["check_raw_folders"].append(
        (
            folder,
            preferred and preferred.file_name,
            num_missing,
            num_invalid,
            num_missing == num_invalid == 0,
        )
    )
    if preferred and preferred.status == "ok":
        rows = [
            (folder, preferred.file_name, *cells)
            for cells in preferred.required_cells()
        ]
        results["scan_preferred_release"] += rows
