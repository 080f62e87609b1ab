"""Lasting shifts in the level of a store's sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import id_to_date
from tillsight.plans.groups import per_store

#: A level lasts this many days with sales at least.
LASTING = 30
#: Shuffles that a shift is held against, and how many of them may show one as clear.
SHUFFLES, ALLOWED = 300, 2
#: Values are cut off at so many typical deviations from the median, lest single days pass for a level.
CLIP = 4


def _clearest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the day on which its mean changes most, in standard errors, and by how many."""
    n = rows.shape[1]
    before = np.arange(LASTING, n - LASTING + 1)
    gaps = np.cumsum(rows - rows.mean(axis=1, keepdims=True), axis=1)[:, before - 1]
    errors = np.sqrt(before * (n - before) / n) * np.maximum(rows.std(axis=1, keepdims=True), 1e-12)
    clear = np.abs(gaps) / errors
    return before[clear.argmax(axis=1)], clear.max(axis=1)


def level_shifts(values: np.ndarray) -> list[int]:
    """Positions in a series from which it lastingly lies higher or lower than before.

    The clearest change of the mean counts if the same values in random order
    hardly ever show one as clear; then both parts are searched in turn. A
    series without shifts passes this test by chance in about one of a hundred
    cases, whatever the distribution of its values.
    """
    middle = np.median(values) if len(values) else 0
    spread = 1.4826 * np.median(np.abs(values - middle)) if len(values) else 0
    if spread > 0:
        values = np.clip(values, middle - CLIP * spread, middle + CLIP * spread)
    found, open_ = [], [(0, len(values))]
    while open_:
        start, end = open_.pop()
        part = values[start:end]
        if len(part) < 2 * LASTING or part.std() == 0:
            continue
        (at,), (clear,) = _clearest(part[None])
        shuffled = np.random.default_rng(len(part)).permuted(np.tile(part, (SHUFFLES, 1)), axis=1)
        if (_clearest(shuffled)[1] >= clear).sum() <= ALLOWED:
            found.append(start + int(at))
            open_ += [(start, start + int(at)), (start + int(at), end)]
    return sorted(found)


def sales_level_shifts(daily: DataFrame) -> DataFrame:
    """One row per store and day from which it lastingly sells more or less than before.

    ``before`` and ``after`` are the mean sales of a day from the shift before
    to this one and from this one to the next, ``change_pct`` the change in
    percent (null unless ``before`` is above 0). Days without a real date or
    without sales figures are left out. Each store's days go through one task.
    """
    days = daily.select(per_store(), id_to_date("date_id").alias("day"), F.col("gmv").cast("double").alias("gmv")).where("day is not null and gmv is not null")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["day", "gmv"])
        gmv = rows["gmv"].to_numpy()
        cuts = [0, *level_shifts(gmv), len(gmv)]
        means = [gmv[a:b].mean() for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({"store": rows["store"].iloc[0], "day": rows["day"].to_numpy()[cuts[1:-1]], "before": means[:-1], "after": means[1:]})

    found = days.groupBy("store").applyInPandas(search, "store string, day date, before double, after double")
    return found.withColumn("change_pct", F.when(F.col("before") > 0, 100 * (F.col("after") / F.col("before") - 1)))
