"""User functions over whole tables: aggregates in mergeable steps, and functions of whole rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Groups whose states a task holds before it hands them on.
HELD_GROUPS = 50_000


@dataclass(frozen=True)
class Steps:
    """A user aggregate. A group's rows may reach it in any pieces, so states must merge in any order.

    start() gives the state of no rows, add(state, rows) takes in some rows of one group as a
    pandas frame, merge(state, state) joins two states, and finish(state) gives the result. A
    state is a tuple with the fields of ``state``, a schema text.
    """

    state: str
    start: Callable[[], tuple]
    add: Callable[[tuple, pd.DataFrame], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], object]


def aggregate_groups(df: DataFrame, by: Sequence[str], columns: Sequence[str], steps: Steps, result: str) -> DataFrame:
    """One row per group: its keys and the user aggregate of ``columns``; ``result`` is 'name type'.

    Each task turns its own rows into one small state per group. Only states are shuffled, so no
    worker ever holds a group. Rows with a missing key form groups of their own.
    """
    fields = StructType.fromDDL(steps.state).fieldNames()
    name = StructType.fromDDL(result).fieldNames()[0]
    keys = df.select(*by).schema

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple] = {}
        for frame in frames:
            for key, rows in frame.groupby("_key", sort=False):
                held[key] = steps.add(held.get(key) or steps.start(), rows.drop(columns="_key"))
            if len(held) > HELD_GROUPS:
                yield pd.DataFrame([(k, *s) for k, s in held.items()], columns=["_key", *fields])
                held.clear()
        yield pd.DataFrame([(k, *s) for k, s in held.items()], columns=["_key", *fields])

    def whole(states: pd.DataFrame) -> pd.DataFrame:
        state = steps.start()
        for one in states[fields].itertuples(index=False, name=None):
            state = steps.merge(state, one)
        return pd.DataFrame({"_key": states["_key"].iloc[:1], name: [steps.finish(state)]})

    keyed = df.select(F.to_json(F.struct(*by), {"ignoreNullFields": "false"}).alias("_key"), *columns)
    states = keyed.mapInPandas(partial, f"_key string, {steps.state}")
    merged = states.groupBy("_key").applyInPandas(whole, f"_key string, {result}")
    return merged.select(F.from_json("_key", keys).alias("_by"), name).select("_by.*", name)


def apply_rows(df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``function`` makes of batches of whole rows, one row for each; ``schema`` declares its columns.

    Rows are never shuffled. A function that returns another number of rows than it got stops the job.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = function(frame)
            if len(out) != len(frame):
                raise ValueError(f"{len(frame)} rows became {len(out)}")
            yield out

    return df.mapInPandas(run, schema)
