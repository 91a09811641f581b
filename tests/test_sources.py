import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from furrow import filesystem
from furrow.jobs import files, ingest
from furrow.operators.columns import create_literal_df
from furrow.plans.cleaning import standardize_survey
from furrow.sources.deliveries import AppendTable, KeyedTable, UpsertTable
from furrow.sources.exports import read_table
from furrow.sources.large_files import detect_dialects, read_delimited
from furrow.sources.layouts import ADOPTION_EXPORT, ADOPTION_RELEASE, SURVEYS
from furrow.sources.plain import load_table, profile_columns
from furrow.sources.stages import PESTICIDE_STAGE, SCHEMAS, StageFolder
from furrow.study import KEY_SCHEMA
from furrow.workspace import (
    materialize,
    new_run_folder,
    scratch_folder,
    get_shared_folder,
)
from tests.awkward_tables import (
    COMPOUND_NAMES,
    encode_delimited_rows,
    release_file_name,
    write_tables,
)
from tests.plain_files import compute_expected_results
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_reference_sql,
)

COUNTS_SCHEMA = "k STRING, n BIGINT"
ENCODINGS = [
    ("utf-8", False),
    ("utf-8", True),
    ("latin-1", False),
    ("utf-16le", False),
    ("utf-16le", True),
    ("utf-16be", True),
]


@pytest.mark.parametrize("note", ['say "a,b;c|d\te"', "two\nlines"])
def test_read_delimited_returns_same_rows_for_all_dialects(spark, tmp_path, note):
    header = ["Year", "year", "a.b `c`", "Note"]
    table = [header, ["1", "NA", " Peña ", note], [], ["2", "", "\\", "n/a"]]
    dialects = [
        (e, bom, d, end)
        for e, bom in ENCODINGS
        for d in ",\t;|"
        for end in ("\n", "\r\n")
    ]
    for index, (encoding, bom, delimiter, line_end) in enumerate(dialects):
        rows = [row[::-1] for row in table] if index % 3 == 1 else table
        content = encode_delimited_rows(rows, encoding, delimiter, line_end, bom)
        (tmp_path / f"part {index:02} é%20.csv").write_bytes(content)
    (tmp_path / "empty.csv").touch()
    result_df = read_delimited(spark, str(tmp_path))
    assert result_df.columns == header
    assert_same_rows(
        result_df,
        [("1", None, " Peña ", note), ("2", None, "\\", None)] * len(dialects),
    )


def test_dialect_detection_scans_entire_file(spark, tmp_path):
    prefix = b"a,b\n" + b'1,"2"\n' * 50_000
    suffixes = {
        "plain": b"",
        "latin": b"\xf1,1\n",
        "broken": b'1,"x\ny"\n',
        "zero": b"\0,1\n",
    }
    for name, suffix in suffixes.items():
        (tmp_path / name).write_bytes(prefix + suffix)
    dialects = detect_dialects(spark, str(tmp_path)).collect()
    assert {
        Path(row.file).name: (row.encoding, row.needs_one_task) for row in dialects
    } == {
        "zero": ("UTF-8", False),
        "plain": ("UTF-8", False),
        "latin": ("ISO-8859-1", False),
        "broken": ("UTF-8", True),
    }


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1001)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "encoding, bom, line_breaks",
    [*[(*pair, True) for pair in ENCODINGS], ("utf-8", False, False)],
)
def test_mixed_line_endings_match_python_csv_reader(
    spark, tmp_path, tiny_splits, encoding, bom, line_breaks
):
    rng = random.Random(encoding)
    # Synthetic cells include unbalanced quotes, a NUL byte and embedded lines resembling records.
    cells = ["", "NA", "é", '5" rain', '5"', '""', '"a;b"', "zero\0byte"]
    multiline_cells = ['"x\n\n1;2;3\r\n"', '";""\n"";"', '"\n;"']
    cells = (
        cells + multiline_cells
        if line_breaks
        else [c for c in cells if c.count('"') % 2 == 0]
    )
    records = [";".join(rng.choices(cells, k=rng.randint(0, 4))) for _ in range(600)]
    header_line = 'a;"b\nb";c' if line_breaks else "a;b;c"
    text = "".join(
        line + rng.choice(["\n", "\r\n"]) for line in [header_line, *records]
    )
    (tmp_path / "x.csv").write_bytes(
        ("\N{BYTE ORDER MARK}" * bom + text).encode(encoding)
    )
    header, *rows = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter=";")
    )

    result_df = read_delimited(spark, f"{tmp_path}/x.csv")
    assert result_df.columns == header
    assert_same_rows(
        result_df,
        [[None if c in ("", "NA") else c for c in [*row, "", ""][:3]] for row in rows],
    )
    assert line_breaks or result_df.rdd.getNumPartitions() > 3


@pytest.mark.parametrize("encoding, bom", [("utf-8", False), *ENCODINGS[3:]])
def test_handles_leading_blank_lines_and_header_only_files(
    spark, tmp_path, encoding, bom
):
    for index, text in enumerate(
        ['\r\n\na,b\r\n1,"x\r\ny"\r\n', "\r\na,b\n2,z", "a,b", "\r\n"]
    ):
        (tmp_path / f"{index}.csv").write_bytes(
            ("\N{BYTE ORDER MARK}" * bom + text).encode(encoding)
        )
    result_df = read_delimited(spark, str(tmp_path))
    assert result_df.columns == ["a", "b"]
    assert_same_rows(result_df, [("1", "x\r\ny"), ("2", "z")])


@pytest.mark.parametrize("encoding", ["utf-16le", "utf-16be"])
def test_utf16_is_not_split_inside_characters(spark, tmp_path, encoding):
    # In UTF-16, both strings contain the line feed byte (0x0A).
    value = chr(0x0A15) + chr(0x0100)
    column_name = chr(0x4E0A) * 3
    content = encode_delimited_rows(
        [["a", column_name, "b"], [value, "1", "2"]], encoding, bom=True
    )
    (tmp_path / "x.csv").write_bytes(content)
    result_df = read_delimited(spark, str(tmp_path))
    assert result_df.columns == ["a", column_name, "b"] and collect_rows(result_df) == [
        (value, "1", "2")
    ]


def test_long_header_is_not_truncated(spark, tmp_path):
    header = [f"{'long ' * 1000}{n}" for n in range(20)]
    (tmp_path / "wide.csv").write_text(",".join(header) + "\n1\n")
    result_df = read_delimited(spark, str(tmp_path))
    assert result_df.columns == header and collect_rows(result_df) == [
        ("1", *[None] * 19)
    ]


def test_reads_export_with_many_part_files(spark, tmp_path):
    for index in range(10_001):
        (tmp_path / f"{index}.csv").write_text(f"n\n{index}\n")
    assert read_delimited(spark, str(tmp_path)).distinct().count() == 10_001


def test_empty_file_is_reported_as_invalid_not_missing(spark, tmp_path):
    office_dir = tmp_path / "office é%20+[1]"
    office_dir.mkdir()
    (office_dir / "soil_erosion.csv").touch()
    (office_dir / "corn_area_state_2000_2019.csv").write_text("Year,State,Value\n")
    validation_df = files.validate_export_files(spark, str(tmp_path)).select(
        "kind", "status"
    )
    assert_same_rows(validation_df, [("erosion", "missing_columns"), ("survey", "ok")])
    readiness_df = files.check_raw_folders(spark, str(tmp_path))
    assert collect_rows(readiness_df.select("n_absent", "n_invalid")) == [(5, 1)]


def test_load_table_infers_narrowest_column_types(spark, tmp_path):
    text = (
        'a.b,gap,huge,none,comma,A.B\n+1,1,9223372036854775808,,"1,2",x\n-2,NA,1,,3,x\n'
    )
    (tmp_path / "plain.csv").write_text(text)
    (tmp_path / "headed.csv").write_text("n\n")
    assert collect_rows(
        profile_columns(load_table(spark, f"{tmp_path}/plain.csv"))
    ) == [
        (1, "a.b", "integer", 2, 0, -1, None),
        (2, "gap", "float", 2, 1, 1, None),
        (3, "huge", "float", 2, 0, 2.0**63, None),
        (4, "none", "float", 2, 2, None, None),
        (5, "comma", "string", 2, 0, None, 2),
        (6, "A.B", "string", 2, 0, None, 1),
    ]
    assert load_table(spark, f"{tmp_path}/headed.csv").dtypes == [("n", "string")]
    with pytest.raises(FileNotFoundError):
        load_table(spark, f"{tmp_path}/absent.csv")


def test_well_formed_columns_use_only_native_casts(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(
        b"year,state,kg\r\n2005,Iowa,1.5E7\r\n\r\n2006,Ohio\r\n"
    )
    df = load_table(spark, f"{tmp_path}/plain.csv")
    assert collect_rows(df) == [(2005, "Iowa", 1.5e7), (2006, "Ohio", None)]
    plan = get_physical_plan(df)
    assert "lambdafunction" not in plan and "RLIKE" not in plan and "regexp" not in plan


def test_single_irregular_value_determines_column_type(spark, tmp_path):
    numeric_cases = {
        "\N{NO-BREAK SPACE}2 ": 2.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1.0e308": 1e308,
        "+7": 7.0,
    }
    string_cases = ["1.0e309", "1.5d", "0x1p4", "Infinity", "é", " "]
    columns = [
        (f"c{index}", "1.5", cell)
        for index, cell in enumerate([*numeric_cases, *string_cases])
    ]
    (tmp_path / "plain.csv").write_bytes(
        "\n".join(map(",".join, zip(*columns))).encode()
    )
    assert collect_rows(load_table(spark, f"{tmp_path}/plain.csv")) == [
        (*[1.5] * len(numeric_cases), *["1.5"] * len(string_cases)),
        (*numeric_cases.values(), *string_cases),
    ]


@pytest.mark.parametrize(
    "years, chosen", [([2023, 2024, 2025], 2024), ([2022, 2023], 2023)]
)
def test_selects_same_release_from_files_and_table(spark, tmp_path, years, chosen):
    rows = [
        (release_file_name(year), "Bt corn", "US", "2005", str(year), None)
        for year in years
    ]
    for name, *cells in rows:
        header = ["Attribute", "State", "Year", "Value", "Table"]
        (tmp_path / name).write_bytes(encode_delimited_rows([header, cells]))
    for folder in str(tmp_path), write_tables(
        tmp_path / "tables", adoption_export=rows
    ):
        assert collect_rows(ingest.ingest_adoption(spark, folder)) == [
            (2005, "corn", None, chosen)
        ]
        assert read_table(spark, folder, ADOPTION_EXPORT).count() == len(years)


def test_read_table_raises_when_no_release_exists(spark, tmp_path):
    folder = write_tables(tmp_path, adoption_export=[("notes.csv", *[None] * 5)])
    with pytest.raises(FileNotFoundError, match="no release"):
        read_table(spark, folder, ADOPTION_RELEASE)


def test_standardize_survey_rejects_unknown_metric():
    with pytest.raises(ValueError, match="'area' or 'yield'"):
        standardize_survey({}, "price")


def test_panel_from_files_matches_panel_from_tables(spark, awkward_data, tmp_path):
    expected = compute_expected_results(awkward_data)

    def to_wide_row(_, state, compound, year, units, crop, value):
        cells = [
            value if crop.strip().lower() == name else None
            for name in ("corn", "soybeans")
        ]
        return None, state, compound, year, units, *cells, *[None] * 9

    surveys = {name: [] for name in SURVEYS}
    for _, crop, metric, year, state, value in expected["scan_survey_files"]:
        name = f"{crop.removesuffix('beans')}_{metric}"
        surveys[name].append((None, year, None, state, value, None))
    tables_dir = write_tables(
        tmp_path / "tables",
        adoption_export=[
            (release_file_name(2024), *row[2:])
            for row in expected["scan_preferred_release"]
        ],
        pesticide_export=[
            to_wide_row(*row) for row in expected["scan_pesticide_files"]
        ],
        erosion_export=[row[1:] for row in expected["scan_erosion_files"]],
        **surveys,
    )
    panel_df = files.build_panel_from_files(spark, awkward_data, f"{tmp_path}/out")
    assert_same_rows(panel_df, run_reference_sql(tables_dir, "collapse_panel"))
    assert len(list(tmp_path.glob("out/*/*/_SUCCESS"))) == 6
    rejected_df = spark.read.csv(f"{tmp_path}/out/{files.REJECTED_FILES}", header=True)
    assert_same_rows(
        rejected_df.select("kind", "status"),
        [
            ("adoption", "missing_columns"),
            ("erosion", "missing_columns"),
            ("pesticide", "no_crop_columns"),
        ],
    )


@pytest.mark.parametrize(
    "job, kind",
    [
        (files.validate_export_files, None),
        (files.scan_survey_files, "survey"),
        (files.scan_pesticide_files, "pesticide"),
        (files.scan_erosion_files, "erosion"),
    ],
)
def test_rejected_files_report_is_written_and_readable(
    spark, medium_data, tmp_path, job, kind
):
    job(spark, medium_data, str(tmp_path))
    report_df = StageFolder(spark, str(tmp_path)).read(files.REJECTED_FILES)
    validation_rows = compute_expected_results(medium_data)["validate_export_files"]
    rejected_rows = [row for row in validation_rows if row[2] not in ("ok", "ignored")]
    assert rejected_rows
    assert_same_rows(
        report_df.select("file_id", "kind", "status", "missing"),
        [(*row[:3], row[3] or None) for row in rejected_rows if kind in (None, row[1])],
    )


def test_folders_without_a_usable_release_are_reported(spark, awkward_data, tmp_path):
    files.scan_preferred_release(spark, awkward_data, str(tmp_path))
    report_df = spark.read.csv(
        f"{tmp_path}/{files.FOLDERS_WITHOUT_RELEASE}", header=True
    )
    assert_same_rows(
        report_df.select("folder", "status"),
        [("broken", "missing_columns"), ("c", "absent"), ("strays", "absent")],
    )


def test_csv_stage_round_trips_losslessly_and_overwrites_previous_output(
    spark, tmp_path
):
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None]
    rows = [
        (2005, "A,B", c, "kg", kg, "corn")
        for c in COMPOUND_NAMES
        if c != ""
        for kg in amounts
    ]
    folder = StageFolder(spark, str(tmp_path))
    for _ in range(2):
        folder.write(
            PESTICIDE_STAGE, create_literal_df(spark, rows, SCHEMAS[PESTICIDE_STAGE])
        )
    assert sorted(map(repr, collect_rows(folder.read(PESTICIDE_STAGE)))) == sorted(
        map(repr, rows)
    )


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "'a' AS k", "IF(id < 8, id, raise_error('stopped')) AS n"
    )


def counts(spark, **counts_by_key):
    return create_literal_df(spark, counts_by_key.items(), COUNTS_SCHEMA)


def test_partially_written_stage_is_not_readable(spark, tmp_path):
    folder = StageFolder(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        folder.write(PESTICIDE_STAGE, make_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        folder.read(PESTICIDE_STAGE)


def test_each_delivery_is_appended_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for delivery, n in [("1/2 [é]*", 1), ("second", 2), ("1/2 [é]*", 3)]:
        table.append(delivery, counts(spark, a=n))
    assert table.deliveries() == ["1/2 [é]*", "second"]
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])

    for delivery in ["second", "second", "unknown"]:
        table.retract(delivery)
    assert not table.append("second", counts(spark, a=4))
    assert_same_rows(table.read(), [("a", 1)])


def test_read_matching_prunes_partitions_for_single_key_delivery(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_SCHEMA)
    keys = [(year, f"s{n}", "corn") for year in (2000, 2001, 2002) for n in range(30)]
    for delivery, rows in {"first": keys, "second": keys, "small": keys[7:8]}.items():
        table.append(delivery, create_literal_df(spark, rows, KEY_SCHEMA))
    matching_df = table.read_matching("small")
    assert collect_rows(matching_df) == [keys[7]] * 2
    assert (len(matching_df.inputFiles()), len(table.read().inputFiles())) == (2, 25)


@pytest.mark.parametrize("max_deltas, superseded", [(0, 3), (1, 2), (9, 0)])
def test_upsert_is_atomic_and_idempotent(spark, tmp_path, max_deltas, superseded):
    table = UpsertTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["k"], {"n": "sum(n)"}, max_deltas
    )
    assert collect_rows(table.read()) == []
    table.merge("one", counts(spark, a=1, b=1))
    with pytest.raises(Exception, match="stopped"):
        table.merge("two", make_failing_df(spark))
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])
    for delivery in ["two", "one", "three", "two", "four"]:
        table.merge(delivery, counts(spark, b=10, c=10))

    assert len(table.superseded()) == superseded
    assert_same_rows(table.read(), [("a", 1), ("b", 31), ("c", 30)])


def test_run_folders_are_unique_and_under_shared_folder(spark):
    assert new_run_folder(spark, "x").startswith(get_shared_folder(spark))
    assert new_run_folder(spark, "x") != new_run_folder(spark, "x")


def test_scratch_folder_cleans_up_only_its_own_files_on_error(spark):
    materialized_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "x") as folder:
        materialized_df.write.parquet(folder)
        raise ZeroDivisionError
    assert not filesystem.exists(spark, folder)
    assert materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
