"""Director-actor collaboration graph jobs: connected components, PageRank and rating effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.text import distinct_names, name_key
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.graphs import connected_components, page_rank, place_edges
from reeltally.operators.joins import join_lookup
from reeltally.operators.reuse import computed_once, union_all
from reeltally.schema import ACTOR_COLUMNS
from reeltally.sources.inputs import read_movies
from reeltally.sources.scratch import checkpoint, stage

# Shrink each effect toward 0 as if the person had this many additional rows at the global mean rating.
PRIOR_ROWS = 5
ITERATIONS_PER_CHECKPOINT = 2


def collaboration_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group directors and actors into connected components based on shared movies.

    Each component is labeled with its lexicographically smallest name. Linking everyone in a row to
    the first person yields the same components as linking every pair.
    """
    edges = (
        read_movies(spark, input_dir)
        .select(distinct_names("director_name", *ACTOR_COLUMNS).alias("people"))
        .transform(computed_once)
        .selectExpr("get(people, 0) AS a", "explode(people) AS b")
    )
    vertices = stage(connected_components(edges))
    components = vertices.groupBy("label").agg(
        F.min("name").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_lookup(vertices, components, ["label"]).selectExpr(
        "name AS person", "group_name", "group_size"
    )


def collaboration_influence(
    spark: SparkSession, input_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each person's PageRank in the director-actor graph. The values sum to 1."""
    director = name_key("director_name").alias("a")
    actor = F.explode(distinct_names(*ACTOR_COLUMNS)).alias("b")
    edges = read_movies(spark, input_dir).select(director, actor).filter("a != ''")
    return page_rank(edges, iterations).toDF("person", "partners", "influence")


def director_actor_effects(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    iterations: int = 10,
) -> DataFrame:
    """Estimate the separate effects of directors and lead actors on ratings.

    The two sets of effects are fitted alternately, each to the other's residuals. Rows are pre-aggregated
    to one per director-actor pair, and only the effects are exchanged between steps.
    """
    if iterations < 1:
        raise ValueError("The effects need at least one iteration")
    pairs = stage(
        cohort.of(read_movies(spark, input_dir))
        .selectExpr("director_name AS director", "actor_1_name AS actor", "imdb_score")
        .filter("director IS NOT NULL AND actor IS NOT NULL AND imdb_score IS NOT NULL")
        .groupBy("director", "actor")
        .agg(F.count("*").alias("rows"), F.sum("imdb_score").alias("score_sum"))
    )
    global_mean = F.lit(
        pairs.selectExpr("coalesce(sum(score_sum) / sum(rows), 0)").first()[0]
    )
    residual_sum = F.sum(
        F.col("score_sum") - F.col("rows") * (global_mean + F.col("effect"))
    )
    effect_aggs = [
        F.sum("rows").alias("row_count"),
        (residual_sum / (F.sum("rows") + PRIOR_ROWS)).alias("effect"),
    ]

    with (
        place_edges(pairs, "director", "actor") as by_director,
        place_edges(pairs, "actor", "director") as by_actor,
    ):
        with_actor_effects = pairs.withColumn("effect", F.lit(0.0))
        for remaining in reversed(range(iterations)):
            directors = with_actor_effects.groupBy("director").agg(*effect_aggs)
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                directors = checkpoint(directors)
            actors = by_director.join(directors).groupBy("actor").agg(*effect_aggs)
            with_actor_effects = by_actor.join(actors)
        effects = {"director": directors, "actor": checkpoint(actors)}

    adjusted_score = (global_mean + F.col("effect")).alias("adjusted_score")
    return union_all(
        df.select(
            F.lit(credit).alias("credit"),
            F.col(credit).alias("person"),
            "row_count",
            adjusted_score,
        )
        for credit, df in effects.items()
    )
