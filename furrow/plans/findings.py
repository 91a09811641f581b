"""Compute the study's findings from a single build and publish them as one set."""

from pyspark.sql import DataFrame, Row

from furrow.operators.keys import union_by_name
from furrow.plans import quality, relations, trends
from furrow.plans.build import PanelBuildResult
from furrow.session import map_concurrently
from furrow.sources.stages import StageFolder
from furrow.study import KEY_COLUMNS

AUDIT = "audit_panel"
ANALYSES = {
    "trend_series": trends.chart_series,
    "adoption_intensity_pairs": trends.adoption_intensity_pairs,
    "adoption_erosion_path": trends.adoption_erosion_path,
    "correlation_report": relations.pearson_report,
}
# Identifier columns of the findings and their SQL types.
_LABEL_COLUMN_TYPES = {"crop": "STRING", "year": "INT", "x": "STRING", "y": "STRING"}


def passes(audit: Row) -> bool:
    """Return whether the panel passes its audit. Duplicates before collapsing are expected."""
    null_key_count = sum(audit[f"null_{column}"] for column in KEY_COLUMNS)
    return (
        null_key_count == 0
        and audit.collapsed_rows > 0
        and audit.collapsed_duplicate_rows == 0
    )


def publish_findings(
    build_result: PanelBuildResult, folder: StageFolder
) -> dict[str, DataFrame]:
    """Overwrite the findings in `folder` and return the stored DataFrames by name.

    If the audit fails, only the audit is returned. Analyses from an earlier build are then
    truncated, so that stale results cannot be mistaken for current ones.
    """
    with folder.replacing_set():
        audit = folder.write(AUDIT, quality.audit_panel(build_result.panel))
        if passes(audit.first()):
            names = list(ANALYSES)
            panel = build_result.collapsed
            stored = map_concurrently(
                folder.spark, lambda n: folder.write(n, ANALYSES[n](panel)), names
            )
            return {AUDIT: audit, **dict(zip(names, stored))}
        for name in filter(folder.is_complete, ANALYSES):
            folder.write(name, ANALYSES[name](build_result.collapsed).limit(0))
        return {AUDIT: audit}


def unpivot_findings(findings: dict[str, DataFrame]) -> DataFrame:
    """Unpivot all findings into one long table: (finding, crop, year, x, y, measure, value)."""
    return union_by_name(_unpivot_finding(name, df) for name, df in findings.items())


def _unpivot_finding(name: str, df: DataFrame) -> DataFrame:
    labels = [column for column in df.columns if column in _LABEL_COLUMN_TYPES]
    if "metric" not in df.columns:
        value_exprs = [
            f"double({column}) AS {column}" for column in df.drop(*labels).columns
        ]
        df = df.selectExpr(*labels, *value_exprs).unpivot(
            labels, None, "metric", "value"
        )
    label_exprs = [
        c if c in labels else f"CAST(NULL AS {dtype}) AS {c}"
        for c, dtype in _LABEL_COLUMN_TYPES.items()
    ]
    return df.selectExpr(
        f"'{name}' AS finding", *label_exprs, "metric AS measure", "value"
    )
