"""Lines of therapy: the successive regimens used to treat a patient's cancer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_union,
    collect_list,
    collect_set,
    concat,
    datediff,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from martwright.functions.rules import first_matching_label, all_not_null
from martwright.functions.times import to_calendar_date
from martwright.marts.drugs import normalized_ingredient, is_anticancer
from martwright.operators.joins import semi_join
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.storage.tables import Table

LINES_OF_THERAPY = Table(
    "lines_of_therapy",
    """pat_id1 bigint, line_number int, start_date date, end_date date, dosing_days bigint,
    regimen array<string>, start_reason string""",
)

_LINES_SCHEMA = """array<struct<start_date date, end_date date, dosing_days bigint, regimen array<string>,
    start_reason string>>"""


def split_into_lines(
    doses: DataFrame, window_days: int = 28, gap_days: int = 90
) -> DataFrame:
    """Return one row per patient and line of therapy.

    A line's regimen contains every ingredient administered in its first `window_days`. A new line
    starts after a gap of more than `gap_days`, or when an ingredient outside the regimen is given.
    Each line depends on the previous one, so a patient's dosing days are folded in date order.
    The array has at most one element per calendar day, which bounds its size.
    """

    def merge_dosing_day(acc: Column, dosing_day: Column) -> Column:
        line = try_element_at(acc, lit(-1))
        day = dosing_day["day"]
        ingredients = dosing_day["given"]
        is_past_window = datediff(day, line["start_date"]) > window_days
        start_reason = first_matching_label(
            {
                "first": line.isNull(),
                "gap": datediff(day, line["end_date"]) > gap_days,
                "new_drug": is_past_window
                & (size(array_except(ingredients, line["regimen"])) > 0),
            }
        )
        extended_line = (
            line.withField("end_date", day)
            .withField("dosing_days", line["dosing_days"] + 1)
            .withField("regimen", array_union(line["regimen"], ingredients))
        )
        new_line = array(struct(day, day, lit(1), ingredients, start_reason)).cast(
            _LINES_SCHEMA
        )
        updated_lines = array_append(F.slice(acc, 1, size(acc) - 1), extended_line)
        return when(start_reason.isNull(), updated_lines).otherwise(
            concat(acc, new_line)
        )

    lines = aggregate("days", array().cast(_LINES_SCHEMA), merge_dosing_day)
    return (
        doses.withColumn("ingredient", normalized_ingredient())
        .where(all_not_null("pat_id1", "ingredient"))
        .groupBy("pat_id1", to_calendar_date("adm_start_dttm").alias("day"))
        .agg(collect_set("ingredient").alias("given"))
        .groupBy("pat_id1")
        .agg(sort_array(collect_list(struct("day", "given"))).alias("days"))
        .select("pat_id1", posexplode(lines).alias("earlier", "line"))
        .selectExpr("pat_id1", "earlier + 1 AS line_number", "line.*")
        .withColumn("regimen", sort_array("regimen"))
    )


def lines_of_therapy(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    window_days: int = 28,
    gap_days: int = 90,
) -> DataFrame:
    """Publish each non-test patient's lines of anticancer therapy and their regimens."""
    workspace = Workspace.open(spark, source_dir, options)
    doses = workspace.doses.where(is_anticancer(workspace.site.drugs))
    lines = split_into_lines(doses, window_days, gap_days)
    return workspace.store.publish(
        LINES_OF_THERAPY, semi_join(lines, workspace.real_patients, "pat_id1")
    )
