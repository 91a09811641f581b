"""Shared study definitions: key columns, measures, units and default scope."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["year", "state", "crop"]
KEY_SCHEMA = "year INT, state STRING, crop STRING"
SERIES_KEY = ["state", "crop"]
CROPS = ("corn", "soybeans")
TRAITS = ("ht", "ir")

EROSION = "erosion_sheet_rill_ton_acre_yr"
INTENSITY = "pesticide_kg_per_ha"
YIELD = "yield_bu_per_acre"

# The panel's non-key columns, in schema order.
MEASURES = [
    "acres_harvested",
    "hectares",
    YIELD,
    "yield_bu_per_ha",
    "ht_pct",
    "ir_pct",
    EROSION,
    "pesticide_kg_total",
    INTENSITY,
    "ht_hectares_est",
    "ir_hectares_est",
]

# Based on the international acre.
HECTARES_PER_ACRE = 0.40468564224

# The 50 states, excluding the District of Columbia and the territories.
US_STATES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)

# Keywords that identify a crop or trait in an adoption export. The first match wins.
CROP_KEYWORDS = {"corn": ["corn"], "soybeans": ["soy"]}
TRAIT_KEYWORDS = {"ht": ["herbicide"], "ir": ["insect", "bt"]}

# Keywords each descriptor column must contain for a row to count as the total sheet-and-rill rate.
EROSION_KEYWORDS = {
    "erosion_type": ["sheet", "rill"],
    "estimate_type": ["erosion", "rate"],
    "rate_category": ["total"],
}

Keywords = Mapping[str, Sequence[str]]

# Jobs load a whole series in one task and broadcast per-year tables, so the range must be bounded.
MAX_STUDY_YEARS = 200


@dataclass(frozen=True)
class Scope:
    """Filters that a study applies to the exports: inclusive year range, areas and keywords.

    `erosion_areas` is a list of names, or a DataFrame with an `area_name` column when there are
    too many to list inline. The keys of `crop_keywords` define the crops in the study.
    """

    first_year: int = 2000
    last_year: int = 2019
    erosion_areas: Sequence[str] | DataFrame = US_STATES
    crop_keywords: Keywords = field(default_factory=CROP_KEYWORDS.copy)
    trait_keywords: Keywords = field(default_factory=TRAIT_KEYWORDS.copy)
    erosion_keywords: Keywords = field(default_factory=EROSION_KEYWORDS.copy)

    def __post_init__(self) -> None:
        if not 1 <= len(self.years) <= MAX_STUDY_YEARS:
            raise ValueError(
                f"a study spans 1 to {MAX_STUDY_YEARS} years, "
                f"not {self.first_year} to {self.last_year}"
            )

    @property
    def years(self) -> range:
        """All years in the study period."""
        return range(self.first_year, self.last_year + 1)

    @property
    def covers_year(self) -> Column:
        """Predicate that is true when a row's `year` is within the study period."""
        return F.expr(f"year >= {self.first_year} AND year <= {self.last_year}")


DEFAULT_SCOPE = Scope()
