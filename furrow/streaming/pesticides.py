"""Streaming jobs that ingest, aggregate and monitor pesticide reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import is_suppressed, parse_year
from furrow.functions.text import clean_label
from furrow.operators.columns import with_computed_columns
from furrow.plans import cleaning
from furrow.sources.deliveries import AppendTable, UpsertTable
from furrow.sources.stages import PESTICIDE_STAGE, SCHEMAS
from furrow.streaming.runner import StreamJob
from furrow.study import CROPS, DEFAULT_SCOPE, KEY_COLUMNS, Scope

_OTHER_CROPS = (
    "wheat",
    "cotton",
    "vegetables_and_fruit",
    "rice",
    "orchards_and_grapes",
    "alfalfa",
    "pasture_and_hay",
    "other_crops",
)


def _build_report_schema(*extra_columns: str) -> str:
    columns = ["state_raw", "compound", "year_raw", "units", *CROPS, *extra_columns]
    return ", ".join(
        [*[f"{column} STRING" for column in columns], "load_time TIMESTAMP_NTZ"]
    )


# REPORT_SCHEMA has the columns needed for cleaning; FULL_REPORT_SCHEMA has all that identify a report.
REPORT_SCHEMA = _build_report_schema()
FULL_REPORT_SCHEMA = _build_report_schema(*_OTHER_CROPS, "state_fips_code")

# A row is late if it is published at least this many calendar years after its crop year.
ALLOWED_LATENESS_YEARS = 2


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, emitting each row in the batch where it first arrives.

    The state store holds a 256-bit digest per distinct row. Values are length-prefixed before
    hashing, so nulls and column boundaries cannot be confused with data.
    """
    string_columns = [F.col(name).cast("string") for name in df.columns]
    length_prefixed = [
        F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-"))
        for c in string_columns
    ]
    digest = F.unhex(F.sha2(F.concat(*length_prefixed), 256))
    return df.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def ingest_job(
    reports: DataFrame, folder: str, scope: Scope = DEFAULT_SCOPE
) -> StreamJob:
    """Build a job that deduplicates and cleans reports, then appends the resulting rows.

    Duplicates can arrive at any time, so the state store keeps one entry for every distinct report
    that could produce an output row.
    """
    table = AppendTable(
        reports.sparkSession, f"{folder}/table", SCHEMAS[PESTICIDE_STAGE]
    )
    in_scope_df = cleaning.with_year(
        reports.dropna("all", subset=list(CROPS)), scope
    ).drop("year")
    cleaned_df = cleaning.clean_pesticides(deduplicate_stream(in_scope_df), scope)
    return StreamJob(folder, cleaned_df, table.append, table.read)


def totals_job(
    reports: DataFrame, folder: str, scope: Scope = DEFAULT_SCOPE
) -> StreamJob:
    """Build a job that upserts running kilogram totals per key. The target table is the only state."""
    table = UpsertTable(
        reports.sparkSession,
        f"{folder}/table",
        "year INT, state STRING, crop STRING, pesticide_kg_total DOUBLE, n_rows BIGINT, "
        "last_load_time TIMESTAMP_NTZ",
        KEY_COLUMNS,
        {
            "pesticide_kg_total": "sum(pesticide_kg_total)",
            "n_rows": "sum(n_rows)",
            "last_load_time": "max(last_load_time)",
        },
    )
    updates_df = cleaning.clean_pesticides(
        reports, scope, keep=["load_time"]
    ).selectExpr(
        *KEY_COLUMNS,
        "pesticide_kg AS pesticide_kg_total",
        "1L AS n_rows",
        "load_time AS last_load_time",
    )
    return StreamJob(folder, updates_df, table.merge, table.read)


def monitor_job(reports: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts total, invalid-key, suppressed and late reports per publication month."""
    metric_conditions = {
        "n_rows": F.lit(True),
        "n_bad_key": F.col("year").isNull() | clean_label("state_raw").isNull(),
        "n_suppressed": F.greatest(*[is_suppressed(crop) for crop in CROPS]),
        "n_late": F.col("year") <= F.year("load_time") - ALLOWED_LATENESS_YEARS,
    }
    table = UpsertTable(
        reports.sparkSession,
        f"{folder}/table",
        ", ".join(
            ["load_month DATE", *[f"{name} BIGINT" for name in metric_conditions]]
        ),
        ["load_month"],
        {name: f"sum({name})" for name in metric_conditions},
        max_deltas=0,
    )
    metrics_df = with_computed_columns(reports, year=parse_year("year_raw")).select(
        F.trunc(F.col("load_time").cast("date"), "month").alias("load_month"),
        *[
            F.zeroifnull(condition.cast("long")).alias(name)
            for name, condition in metric_conditions.items()
        ],
    )
    return StreamJob(folder, metrics_df, table.merge, table.read)
