"""Tests for physical plan properties that affect scalability, and for the study scope."""

import re

import pytest

from furrow import Scope
from furrow.jobs import compounds, inputs, relations
from furrow.jobs.panel import audit_panel, build_panel
from furrow.plans import cleaning, intake, panel
from furrow.sources.exports import read_exports
from furrow.sources.layouts import PANEL_INPUTS, PESTICIDE_EXPORT
from furrow.sources.small_files import read_files
from furrow.study import EROSION
from tests.awkward_tables import release_file_name, write_tables
from tests.support import get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def exports(spark, small_data):
    return read_exports(spark, small_data, *PANEL_INPUTS)


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )


def test_clean_pesticides_prunes_columns_and_cleans_once_without_shuffle(exports):
    plan = get_physical_plan(cleaning.clean_pesticides(exports[PESTICIDE_EXPORT]))
    assert get_scanned_columns(plan) == {
        "state_raw",
        "compound",
        "year_raw",
        "units",
        "corn",
        "soybeans",
    }
    assert "Exchange" not in plan
    assert len([node for node in re.split(r"\+- ", plan) if "initcap" in node]) == 1


def test_collapsed_panel_shuffles_large_inputs_once_after_partial_aggregation(exports):
    plan = get_physical_plan(panel.collapsed_panel(exports))
    assert plan.count("FileScan") == len(PANEL_INPUTS)
    assert not {"footnote", "compound", "wheat", "load_time"} & get_scanned_columns(
        plan
    )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(year#\d+, state#\d+, crop#.*\n(.*)", plan
    )
    assert len(shuffle_inputs) == 1 and "partial_" in shuffle_inputs[0]
    assert not re.search("SortMergeJoin|Cartesian|NestedLoop|EvalPython", plan)


def test_correlation_jobs_scan_panel_once(spark, small_data, tmp_path):
    inputs.load_published_panel(spark, small_data, str(tmp_path))
    for job in relations.correlation_report, relations.correlation_matrix:
        assert get_physical_plan(job(spark, str(tmp_path))).count("FileScan") == 1


def test_unskewed_build_skips_checkpoints_and_audit_scans_once(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "checkpoint", lambda _: pytest.fail("a checkpoint")
    )
    build_panel(spark, small_data, str(tmp_path))
    assert (
        get_physical_plan(audit_panel(spark, f"{tmp_path}/processed")).count("FileScan")
        == 1
    )


def test_top_compounds_limits_before_shuffle_and_reuses_exchange(spark, small_data):
    top_df = compounds.top_compounds(spark, small_data)
    top_df.collect()
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(top_df))
    assert "ReusedExchange" in get_physical_plan(top_df)


def test_files_are_parsed_in_jvm_with_file_name_filter_pushdown(spark, small_data):
    plan = get_physical_plan(
        intake.read_erosion_records(
            intake.validate_files(read_files(spark, small_data))
        )
    )
    assert not re.search("Exchange|Python", plan)
    assert "EqualTo(file_name,soil_erosion.csv)" in plan


def test_collapsed_panel_avoids_join_explosion_on_skewed_key(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "'2005' AS Year", "'Iowa' AS State", "'2' AS Value"
    )
    collapsed_df = panel.collapsed_panel(
        {"corn_area": skewed_df, "corn_yield": skewed_df}
    )
    assert collect_rows(
        collapsed_df.select("acres_harvested", "yield_bu_per_acre")
    ) == [(2, 2)]


def test_scope_supports_custom_crop_and_erosion_type(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        corn_area=[(None, "1995", None, "TEXAS", "10", None)],
        adoption_export=[
            (release_file_name(2024), "Herbicide", "US", "1995", "30", "Upland")
        ],
        pesticide_export=[
            (None, "Texas", "X", "1995", "kg", "1", "2", "3", "4", *[None] * 7)
        ],
        erosion_export=[("Texas", "Wind", None, None, "1995", "7")],
    )
    exports = read_exports(spark, data_dir, *PANEL_INPUTS)
    exports |= dict.fromkeys(["cotton_area", "cotton_yield"], exports.pop("corn_area"))
    scope = Scope(
        first_year=1990,
        crop_keywords={"cotton": ["upland"]},
        erosion_keywords={"erosion_type": ["wind"]},
    )
    for build in panel.collapsed_panel, panel.full_panel:
        result_df = build(exports, scope).select(
            "crop", "ht_pct", "pesticide_kg_total", EROSION
        )
        assert collect_rows(result_df) == [("cotton", 30, 4, 7)]


@pytest.mark.parametrize("years", [(2019, 2000), (0, 2019)])
def test_scope_rejects_empty_or_unbounded_year_range(years):
    with pytest.raises(ValueError, match="a study spans"):
        Scope(*years)
