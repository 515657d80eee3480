"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from reeltally.operators.cohort import DEFAULT_COHORT
from reeltally.operators.records import parse_movies
from reeltally.operators.scoring import score_directors
from reeltally.plans import file_audits, leaderboards, steps
from reeltally.sources.inputs import read_lines


@pytest.fixture
def final_plan(capsys):
    """Provide a function that runs a query and returns its executed plan without AQE's "Initial Plan" sections."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        plan_lines, skip_depth = [], None
        for line in capsys.readouterr().out.splitlines():
            depth = re.match(r"[ :+-]*", line).end()
            if "== Initial Plan ==" in line and skip_depth is None:
                skip_depth = depth
            elif skip_depth is not None and depth < skip_depth:
                skip_depth = depth if "== Initial Plan ==" in line else None
            if skip_depth is None:
                plan_lines.append(line)
        return "\n".join(plan_lines)

    return get_final_plan


def test_leaderboard_uses_single_pruned_scan_without_joins(
    spark, odd_tables, configure, final_plan
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = final_plan(steps.leading_totals(spark, odd_tables))
    assert plan.count("FileScan") == 1
    assert "EqualTo(color,Color), GreaterThan(num_critic_for_reviews,100)" in plan
    assert "movie_title" not in plan
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Join|Cartesian|Python", plan)


def test_each_line_is_split_once(spark, odd_tables, final_plan):
    plan = final_plan(
        score_directors(parse_movies(read_lines(spark, odd_tables)), DEFAULT_COHORT)
    )
    assert plan.count("split(line_text") == 1


def test_table_text_reconciliation_uses_single_scan(spark, odd_tables, final_plan):
    assert (
        final_plan(file_audits.table_text_reconciliation(spark, odd_tables)).count(
            "FileScan"
        )
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_tables, final_plan):
    plan = final_plan(leaderboards.top_directors_per_language(spark, odd_tables))
    assert re.search(r"WindowGroupLimit .*, Partial", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, odd_tables, final_plan
):
    assert "partial_max(struct(" in final_plan(
        leaderboards.top_directors_distinct_movies(spark, odd_tables)
    )
