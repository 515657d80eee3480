"""Resumable batch job that builds all three reports from the typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.ranking import rank_top_n
from reeltally.operators.reuse import union_all
from reeltally.operators.scoring import score_directors
from reeltally.plans.reports import mean_score_by_language, total_faces_by_color
from reeltally.sources.inputs import read_movies
from reeltally.sources.outputs import Output

REPORT_SCHEMA = "report string, group_name string, amount double"

# Each report builder returns two columns: the group name and its amount.
REPORTS = {
    "language": lambda movies, cohort: mean_score_by_language(movies, cohort).drop(
        "row_count"
    ),
    "faces": lambda movies, cohort: total_faces_by_color(movies),
    "directors": lambda movies, cohort: rank_top_n(
        score_directors(movies, cohort)
    ).drop("place"),
}


def all_reports_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    reports: Sequence[str] = tuple(REPORTS),
    run_id: str | None = None,
) -> DataFrame:
    """Publish the selected reports (by default language, faces and directors), each to its own directory.

    A new run replaces the previous reports. Restarting an interrupted run with the same ``run_id``,
    such as its scheduled date, skips the completed reports and builds the rest.
    """
    if not reports or set(reports) - set(REPORTS):
        raise ValueError(
            f"Choose reports among {', '.join(REPORTS)}, not {list(reports)}"
        )
    movies = read_movies(spark, input_dir)
    output = Output(spark, output_dir)
    tables = []
    for name in dict.fromkeys(reports):
        report_output = output / name
        current_version = report_output.current()
        if not (run_id and current_version and current_version.label == run_id):
            amounts = REPORTS[name](movies, cohort).toDF("group_name", "amount")
            report_df = amounts.select(
                F.lit(name).alias("report"),
                "group_name",
                F.col("amount").cast("double"),
            )
            report_output.publish_table(name, report_df, run_id)
        tables.append(report_output.read_table(name, REPORT_SCHEMA))
    return union_all(tables)
