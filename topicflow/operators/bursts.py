"""Times in which a class takes an unusually large share of all records.

Each class is either in its usual state, with its overall share p, or in a
burst, with twice the odds. Explaining a window by a share s costs the negative
log-likelihood of its records, and entering a burst costs extra. The cheapest
sequence of states is found by dynamic programming over the windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.workspace import materialize

#: Costs that differ by less are equal; then fewer windows in a burst win.
_SAME = 1e-9


def burst_states(n: np.ndarray, total: np.ndarray, entry_cost: float) -> np.ndarray:
    """Which of the consecutive windows belong to a burst, given the class's records and all records of each."""
    share = n.sum() / max(total.sum(), 1)
    # The usual state's cost minus that of a burst; both logarithms have simple forms for doubled odds.
    gain = n * np.log(2) - total * np.log1p(share)
    # For either state: the best gain so far and the windows spent in bursts for it.
    usual, burst = (0.0, 0), (-np.inf, 0)
    came_from_burst = np.zeros((len(n), 2), bool)

    def better(a: tuple[float, int], b: tuple[float, int]) -> bool:
        return a[0] > b[0] + _SAME or (abs(a[0] - b[0]) <= _SAME and a[1] < b[1])

    for i, value in enumerate(gain):
        entered = (usual[0] - entry_cost, usual[1])
        came_from_burst[i] = better(burst, usual), better(burst, entered)
        usual, before = burst if came_from_burst[i, 0] else usual, burst if came_from_burst[i, 1] else entered
        burst = (before[0] + value, before[1] + 1)
    states = np.zeros(len(n), bool)
    state = better(burst, usual)
    for i in range(len(n) - 1, -1, -1):
        states[i] = state
        state = came_from_burst[i, int(state)]
    return states


def bursts(records: DataFrame, width: str, entry_cost: float) -> DataFrame:
    """One row per predicted class and window of ``width``, from the first window with a record to the last:
    prediction, window_start, n, total, and burst.

    ``records`` has prediction and kafka_ts. A class's windows are handled in one task: their number grows with
    time, not with the records.
    """
    starts = F.unix_seconds(F.window("kafka_ts", width)["start"]).alias("start")
    windows = materialize(records.groupBy(starts, "prediction").agg(F.count("*").alias("n")))
    span = windows.agg(F.min("start").alias("first"), F.max("start").alias("last")).first()
    schema = "prediction DOUBLE, start BIGINT, n BIGINT, total BIGINT, burst BOOLEAN"
    step = F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {width}"))
    every = F.explode(F.sequence(F.lit(span["first"]).cast("bigint"), F.lit(span["last"]).cast("bigint"), step)).alias("start")
    grid = windows.select("prediction").distinct().select("prediction", every)
    totals = windows.groupBy("start").agg(F.sum("n").alias("total"))
    series = grid.join(windows, ["prediction", "start"], "left").join(totals, "start", "left").fillna(0, ["n", "total"])

    def states(of_class: pd.DataFrame) -> pd.DataFrame:
        of_class = of_class.sort_values("start")
        found = burst_states(of_class["n"].to_numpy(), of_class["total"].to_numpy(), entry_cost)
        return of_class.assign(burst=found)[["prediction", "start", "n", "total", "burst"]]

    found = series.groupBy("prediction").applyInPandas(states, schema)
    return found.select("prediction", F.timestamp_seconds("start").alias("window_start"), "n", "total", "burst")
