"""Table names, file names and required columns of the seven raw exports."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.columns import locate_columns, select_by_position

# Raw exports by table name.
Exports = Mapping[str, DataFrame]

ADOPTION_EXPORT = "adoption_export"
# The single release of the adoption export used to build the panel.
ADOPTION_RELEASE = "adoption_release"
PESTICIDE_EXPORT = "pesticide_export"
EROSION_EXPORT = "erosion_export"


class Survey(NamedTuple):
    """The crop and metric of a survey export, which can only be derived from its name."""

    crop: str
    metric: str


SURVEYS = {
    "corn_area": Survey("corn", "area"),
    "corn_yield": Survey("corn", "yield"),
    "soy_area": Survey("soybeans", "area"),
    "soy_yield": Survey("soybeans", "yield"),
}
PANEL_INPUTS = (ADOPTION_RELEASE, PESTICIDE_EXPORT, *SURVEYS, EROSION_EXPORT)

# Source file names as delivered, including the upstream "presticide" typo.
FILE_NAMES = {
    ADOPTION_EXPORT: "biotech-crops-all-tables-*.csv",
    PESTICIDE_EXPORT: "le_usgs_presticide_use.txt",
    **{survey: f"{survey}_state_2000_2019.csv" for survey in SURVEYS},
    EROSION_EXPORT: "soil_erosion.csv",
}
# The adoption release that the study is pinned to.
PREFERRED_RELEASE = "biotech-crops-all-tables-2024.csv"


@dataclass(frozen=True)
class Layout:
    """The required columns of an export type, each with its accepted headers in priority order."""

    kind: str
    headers: Mapping[str, Sequence[str]]
    optional: Sequence[str] = ()

    def locate(self, export_df: DataFrame) -> dict[str, int]:
        """Return the positions of the required columns and any optional columns present."""
        columns = export_df.columns
        positions = locate_columns(columns, self.headers, f"the {self.kind} export")
        return positions | {
            name: columns.index(name) for name in self.optional if name in columns
        }

    def bind(self, export_df: DataFrame) -> DataFrame:
        """Select the layout's columns and alias them to their canonical names."""
        return select_by_position(export_df, self.locate(export_df))


# Canonical column names mapped to the publishers' headers.
ADOPTION_LAYOUT = Layout(
    "adoption",
    {
        "attribute_raw": ["Attribute"],
        "state_raw": ["State"],
        "year_raw": ["Year"],
        "value_raw": ["Value"],
        "table_title": ["Table"],
    },
)
PESTICIDE_LAYOUT = Layout(
    "pesticide",
    {
        "state_raw": ["State"],
        "compound": ["Compound"],
        "year_raw": ["Year"],
        "units": ["Units"],
    },
    optional=["load_time"],
)
SURVEY_LAYOUT = Layout(
    "survey",
    {
        "year_raw": ["Year", "year", "YEAR"],
        "state_raw": ["State", "state", "STATE", "State Name", "state_name"],
        "value_raw": ["Value", "value", "VALUE"],
    },
    optional=["ref_period", "load_time"],
)
EROSION_LAYOUT = Layout(
    "erosion",
    {
        "area_raw": ["Area"],
        "erosion_type": ["Erosion Type"],
        "estimate_type": ["Estimate Type"],
        "rate_category": ["Rate Category"],
        "year_raw": ["Year"],
        "estimate_raw": ["Estimate"],
    },
)
# Multiple releases in one table, identified by each row's source file name.
RELEASES_LAYOUT = Layout("adoption", {"file_name": [], **ADOPTION_LAYOUT.headers})
LAYOUTS = (ADOPTION_LAYOUT, PESTICIDE_LAYOUT, SURVEY_LAYOUT, EROSION_LAYOUT)
LAYOUT_BY_EXPORT = {
    ADOPTION_EXPORT: ADOPTION_LAYOUT,
    ADOPTION_RELEASE: ADOPTION_LAYOUT,
    PESTICIDE_EXPORT: PESTICIDE_LAYOUT,
    **dict.fromkeys(SURVEYS, SURVEY_LAYOUT),
    EROSION_EXPORT: EROSION_LAYOUT,
}

# Identifier columns as named in source files and in tables. All other columns are crops.
PESTICIDE_ID_HEADERS = ("State_FIPS_code", "State", "Compound", "Year", "Units")
PESTICIDE_ID_COLUMNS = ("state_fips_code", *PESTICIDE_LAYOUT.headers, "load_time")


def crop_columns(export_df: DataFrame) -> dict[int, str]:
    """Return a pesticide export's crop columns by position. Raise ValueError if there are none."""
    id_columns = {*PESTICIDE_ID_HEADERS, *PESTICIDE_ID_COLUMNS}
    crops = {
        index: name
        for index, name in enumerate(export_df.columns)
        if name not in id_columns
    }
    if not crops:
        raise ValueError("the pesticide export has no crop column")
    return crops


def check_panel_inputs(exports: Exports) -> None:
    """Raise if any of the seven panel inputs is missing a required column."""
    for name in PANEL_INPUTS:
        LAYOUT_BY_EXPORT[name].locate(exports[name])
    crop_columns(exports[PESTICIDE_EXPORT])


def find_surveys(names: Iterable[str]) -> dict[str, Survey]:
    """Return the surveys among `names`. Additional crops use `<crop>_area` and `<crop>_yield`."""
    return {
        name: SURVEYS.get(name) or Survey(*name.rsplit("_", 1))
        for name in names
        if name.endswith(("_area", "_yield"))
    }


def get_survey_names_for_metric(
    metric: str, names: Iterable[str] = SURVEYS
) -> list[str]:
    """Return the names of the surveys that report `metric`."""
    if metric not in ("area", "yield"):
        raise ValueError(f"surveys report 'area' or 'yield', not {metric!r}")
    return [
        name for name, survey in find_surveys(names).items() if survey.metric == metric
    ]


def is_release() -> Column:
    """Return a predicate that checks `file_name` against the adoption release pattern."""
    return F.col("file_name").like(FILE_NAMES[ADOPTION_EXPORT].replace("*", "%"))


def best_release(preferred: str = PREFERRED_RELEASE) -> Column:
    """Aggregate `file_name` to the preferred release, falling back to the latest, or null if none."""
    file_name = F.col("file_name")
    return F.coalesce(
        F.max(F.when(file_name == preferred, file_name)),
        F.max(F.when(is_release(), file_name)),
    )
