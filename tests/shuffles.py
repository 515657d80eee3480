"""What a plan sends through its shuffles."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class Shuffle(NamedTuple):
    schema: str
    rows: int


def collect_shuffles(result: DataFrame) -> list[Shuffle]:
    """Run the plan and list its shuffles. One that several readers share counts once."""
    result = result.select("*")
    result.collect()
    return list(_iter_shuffles(result._jdf.queryExecution().executedPlan()))


def _iter_shuffles(node) -> Iterator[Shuffle]:
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from _iter_shuffles(node.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _iter_shuffles(node.plan())
    elif kind == "ShuffleExchangeExec":
        yield Shuffle(
            node.schema().catalogString(),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
    for place in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(place))
