"""Looking at every job that a piece of code runs, those behind staged and stored tables included."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

_observers: dict[SparkSession, Callable[[DataFrame], None]] = {}


def _wrap_with_observer(action: Callable) -> Callable:
    def notify_first(rows: DataFrame, *arguments):
        if observer := _observers.get(rows.sparkSession):
            observer(rows)
        return action(rows, *arguments)

    return notify_first


# Tests run in several threads, so the actions are wrapped once and observers are kept per session.
DataFrame.write = property(_wrap_with_observer(DataFrame.write.fget))
DataFrame.collect, DataFrame.toArrow = _wrap_with_observer(
    DataFrame.collect
), _wrap_with_observer(DataFrame.toArrow)


@contextmanager
def recorded[Finding](
    session: SparkSession, examine: Callable[[DataFrame], Finding]
) -> Iterator[list[Finding]]:
    """What ``examine`` finds in each frame that the session writes or collects inside the block."""
    findings = []
    _observers[session] = lambda rows: findings.append(examine(rows))
    try:
        yield findings
    finally:
        del _observers[session]


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def rows_scanned(rows: DataFrame, folder: str) -> int:
    """Run a frame, and count the rows that it reads from files under a folder."""

    def count(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec":
            is_inside = folder in node.relation().location().rootPaths().toString()
            return is_inside * node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlanExec":
            return count(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return count(node.plan())
        return sum(
            count(node.children().apply(child))
            for child in range(node.children().size())
        )

    plan = rows.select("*")._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return count(plan)
