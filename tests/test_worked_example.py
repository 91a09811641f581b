"""End-to-end tests that run the pipeline on seven small raw files and check hand-computed results.

The files follow the published formats, but their values are synthetic.
"""

from pathlib import Path

import pytest

from furrow.cli import main
from furrow.jobs import files, ingest, panel, relations, trends
from furrow.sources.layouts import FILE_NAMES
from furrow.sources.stages import COLLAPSED_PANEL, StageFolder
from furrow.study import EROSION, INTENSITY, KEY_COLUMNS, YIELD
from tests.awkward_tables import release_file_name
from tests.support import assert_same_rows, collect_rows

# Pipe characters are replaced with tabs when the files are written.
RAW_FILES = {
    release_file_name(2024): """Attribute,State,Year,Value,Table
Herbicide-tolerant only,U.S.,2002,9,GE corn varieties
Herbicide-tolerant only, United States ,2002,11,GE corn varieties
Insect-resistant only,U.S.,2002,20,GE corn varieties
Herbicide and insect stack,total,2003,15,GE corn varieties
Bt only,U.S. 1/,2003.0,35,GE corn varieties
Herbicide-tolerant corn,US,2007,30,
Insect-resistant only,All,2007,40,Corn and soybean summary
Herbicide-tolerant only,U.S.,2002,75,GE soybean varieties
Herbicide-tolerant only,U.S.,2007,91,GE soybean varieties
Herbicide-tolerant only,Iowa,2002,99,GE corn varieties
Stacked gene varieties,U.S.,2002,2,GE corn varieties
Herbicide-tolerant only,U.S.,2002,36,GE cotton varieties
Insect-resistant only,U.S.,2007,(D),GE soybean varieties
Herbicide-tolerant only,U.S.,2020,89,GE corn varieties
""",
    release_file_name(2025): "A later release, which is neither chosen nor valid\n",
    FILE_NAMES[
        "pesticide_export"
    ]: """State_FIPS_code|State|Compound|Year|Units|Corn|Soybeans|Wheat
19|IOWA|ATRAZINE|2002|kg|1,000||5
19|Iowa|GLYPHOSATE|2002|kg|200|400|
38|NORTH  DAKOTA|GLYPHOSATE|2002|kg|100|40|900
19|Iowa|ATRAZINE|2003|kg|(Z)||
19|Iowa|GLYPHOSATE|2007|kg|800|700|
38|North Dakota||2007|kg|300||
19|Iowa|ATRAZINE|1999|kg|50|50|
""",
    FILE_NAMES["corn_area"]: """Year,State,Value
2002,IOWA,"1,000"
2002,IOWA,"3,000"
2002,NORTH DAKOTA,500
2003,IOWA,"2,000"
2007,IOWA,"2,000"
2007, north  dakota ,"1,000"
2007,OHIO,(D)
2007,TEXAS,700
2020,IOWA,900
""",
    FILE_NAMES["corn_yield"]: """YEAR,STATE,VALUE
2002,IOWA,160
2002,NORTH DAKOTA,110
2003,IOWA,150
2007,IOWA,170
2007,NORTH DAKOTA,120
2007,OHIO,150
2020,IOWA,178
""",
    FILE_NAMES["soy_area"]: """year,state_name,value
2002,Iowa,800
2002,North Dakota,400
2007,Iowa,1000
unknown,Iowa,5
""",
    FILE_NAMES["soy_yield"]: """year,Year,State Name,Value
1900,2002,IOWA,48
1900,2002,NORTH DAKOTA,33
1900,2007,IOWA,52
""",
    FILE_NAMES[
        "erosion_export"
    ]: """Area|Erosion Type|Estimate Type|Rate Category|Year|Estimate
Iowa|Sheet and Rill|Erosion Rate|Total|2007|4
Iowa|Sheet and Rill|Erosion Rate|Total|2002.0|5
 North Dakota |SHEET & RILL|Average erosion rate|Total cropland|2002|2
North Dakota|Sheet and Rill|Erosion Rate|Total|2007|1
IOWA|Sheet and Rill|Erosion Rate|Total|2003|9
National|Sheet and Rill|Erosion Rate|Total|2002|9
Iowa|Wind|Erosion Rate|Total|2002|9
Iowa|Sheet and Rill|Margin of Error|Total|2002|9
Iowa|Sheet and Rill|Erosion Rate|Cultivated|2002|9
Iowa|Sheet and Rill|Erosion Rate|Total|1997|9
Iowa|Sheet and Rill|Erosion Rate|Total|2003|1,234
""",
}

CHECKED_COLUMNS = [
    *KEY_COLUMNS,
    "hectares",
    YIELD,
    "ht_pct",
    "ir_pct",
    EROSION,
    INTENSITY,
    "ht_hectares_est",
]
# The first intensity is a mean of two ratios. The ratio of the means would be 1.482632.
EXPECTED_COLLAPSED_ROWS = [
    (2002, "Iowa", "corn", 809.371284, 160, 10, 20, 5, 1.976843, 80.937128),
    (2002, "North Dakota", "corn", 202.342821, 110, 10, 20, 2, 0.494211, 20.234282),
    (2003, "Iowa", "corn", 809.371284, 150, 15, 35, None, None, 121.405693),
    (2007, "Iowa", "corn", 809.371284, 170, 30, 40, 4, 0.988422, 242.811385),
    (2007, "North Dakota", "corn", 404.685642, 120, 30, 40, 1, 0.741316, 121.405693),
    (2002, "Iowa", "soybeans", 323.748514, 48, 75, None, 5, 1.235527, 242.811385),
    (
        2002,
        "North Dakota",
        "soybeans",
        161.874257,
        33,
        75,
        None,
        2,
        0.247105,
        121.405693,
    ),
    (2007, "Iowa", "soybeans", 404.685642, 52, 91, None, 4, 1.729738, 368.263934),
]


def write_raw_folder(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        encoding = "utf-16" if name == FILE_NAMES["erosion_export"] else "utf-8"
        (folder / name).write_text(text.replace("|", "\t"), encoding=encoding)
    return str(folder)


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return write_raw_folder(tmp_path_factory.mktemp("raw [1]"), RAW_FILES)


@pytest.fixture(scope="module", params=["csv", "parquet"])
def built(request, spark, raw, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("built {a}") / "not yet there"
    panel.build_panel(spark, raw, str(out_dir), file_format=request.param)
    return out_dir


def test_collapsed_panel(spark, built):
    collapsed_df = StageFolder.holding(
        spark, f"{built}/analysis", COLLAPSED_PANEL
    ).read(COLLAPSED_PANEL)
    assert_same_rows(
        collapsed_df.select(*CHECKED_COLUMNS), EXPECTED_COLLAPSED_ROWS, 1e-6
    )


@pytest.mark.parametrize("job", [panel.collapse_panel, files.build_panel_from_files])
def test_alternative_jobs_build_collapsed_panel_without_modifying_inputs(
    spark, raw, job
):
    contents_before = {path: path.read_bytes() for path in Path(raw).iterdir()}
    assert_same_rows(
        job(spark, raw).select(*CHECKED_COLUMNS), EXPECTED_COLLAPSED_ROWS, 1e-6
    )
    assert {path: path.read_bytes() for path in Path(raw).iterdir()} == contents_before


def test_audit(spark, built):
    audit_df = panel.audit_panel(spark, f"{built}/processed")
    assert collect_rows(audit_df) == [(9, 14, 0, 0, 0, 1, 8, 14, 0)]


def test_trends_are_sorted_for_plotting(spark, built):
    analysis_dir = f"{built}/analysis"
    assert collect_rows(trends.trend_by_year_crop(spark, analysis_dir)) == [
        (2002, "corn", 10, 20, pytest.approx(1.235527), 135, 3.5),
        (2003, "corn", 15, 35, None, 150, None),
        (2007, "corn", 30, 40, pytest.approx(0.864869), 145, 2.5),
        (2002, "soybeans", 75, None, pytest.approx(0.741316), 40.5, 3.5),
        (2007, "soybeans", 91, None, pytest.approx(1.729738), 52, 4),
    ]
    assert collect_rows(trends.erosion_by_year(spark, analysis_dir)) == [
        (2002, 3.5),
        (2007, 3),
    ]
    trajectory_df = trends.adoption_erosion_path(spark, analysis_dir)
    assert collect_rows(trajectory_df) == [(2002, 20, 3.5), (2007, 40, 2.5)]


def test_correlations(spark, built):
    expected = [
        ("corn", "ir_pct", EROSION, -0.316228, 0.683772, 4),
        ("corn", "ir_pct", INTENSITY, -0.329293, 0.670707, 4),
        ("corn", "ir_pct", YIELD, 0.226214, 0.714451, 5),
        ("corn", "ht_pct", EROSION, -0.316228, 0.683772, 4),
        ("corn", "ht_pct", INTENSITY, -0.329293, 0.670707, 4),
        ("corn", "ht_pct", YIELD, 0.150809, 0.808714, 5),
        ("soybeans", "ht_pct", EROSION, 0.188982, 0.878962, 3),
        ("soybeans", "ht_pct", INTENSITY, 0.755929, 0.454371, 3),
        ("soybeans", "ht_pct", YIELD, 0.662849, 0.538694, 3),
    ]
    assert_same_rows(
        relations.correlation_report(spark, f"{built}/analysis"), expected, 1e-6
    )


def test_analyses_read_plain_csv_and_include_all_years_by_default(spark, raw, tmp_path):
    panel_pdf = (
        panel.build_panel(spark, raw)
        .toPandas()
        .replace({"year": {2002: 1998, 2007: 2022}})
    )
    panel_pdf.to_csv(tmp_path / "panel.csv", index=False)
    panel_pdf.groupby(KEY_COLUMNS).mean().to_csv(tmp_path / "panel_collapsed.csv")
    folder = str(tmp_path)
    assert collect_rows(panel.audit_panel(spark, folder)) == [
        (9, 14, 0, 0, 0, 1, 8, 14, 0)
    ]
    assert collect_rows(trends.erosion_by_year(spark, folder)) == [
        (1998, 3.5),
        (2022, 3),
    ]
    assert collect_rows(trends.erosion_by_year(spark, folder, first_year=2000)) == [
        (2022, 3)
    ]
    assert round(relations.correlation_report(spark, folder).first().r, 6) == -0.316228


def test_erosion_stage_has_header_and_sorted_rows(spark, raw, tmp_path):
    ingest.ingest_erosion(spark, raw, str(tmp_path))
    parts = [
        part.read_text().splitlines() for part in sorted(tmp_path.glob("erosion/*.csv"))
    ]
    assert {part[0] for part in parts} == {f"year,state,{EROSION}"}
    assert [line for part in parts for line in part[1:]] == [
        "2002,Iowa,5.0",
        "2002,North Dakota,2.0",
        "2007,Iowa,4.0",
        "2007,North Dakota,1.0",
    ]


def test_cli_runs_jobs_with_custom_scope(spark, raw, tmp_path, capsys):
    scope_args = ["--first-year", "2007", "--erosion-areas", "Iowa", "Ohio"]
    main(["build_panel_custom_scope", raw, "--out-dir", str(tmp_path), *scope_args])
    assert "North Dakota" in capsys.readouterr().out
    main(["erosion_by_year", str(tmp_path), "--save", f"{tmp_path}/result"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result")) == [(2007, 4.0)]


def test_cli_reports_missing_required_columns(spark, raw, capsys):
    with pytest.raises(SystemExit):
        main(["estimate_history", raw])
    assert "corn_area lacks required columns: load_time" in capsys.readouterr().err


@pytest.mark.parametrize(
    "name, header, message",
    [
        (release_file_name(2024), "Attribute,State,year", "Table.*Value.*Year"),
        (FILE_NAMES["pesticide_export"], "State|Year|Corn|Rice", "Compound.*Units"),
        (
            FILE_NAMES["pesticide_export"],
            "State_FIPS_code|State|Compound|Year|Units",
            "no crop",
        ),
        (FILE_NAMES["soy_area"], "Year,Region,Value", "State Name"),
        (FILE_NAMES["erosion_export"], "", "Area.*Erosion Type.*Year"),
    ],
)
def test_invalid_header_fails_before_any_stage_is_written(
    spark, tmp_path, name, header, message
):
    raw_dir = write_raw_folder(tmp_path, RAW_FILES | {name: header})
    with pytest.raises(ValueError, match=message):
        ingest.materialize_stages(spark, raw_dir, f"{tmp_path}/processed")
    assert not (tmp_path / "processed").exists()


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_adoption,
        ingest.ingest_pesticides,
        ingest.ingest_acreage_yield,
        ingest.ingest_erosion,
    ],
)
def test_missing_input_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path))
