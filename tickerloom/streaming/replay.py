"""Replay recorded tables through an incremental job in their original arrival order."""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.session import run_together
from tickerloom.streaming.runner import Inbox


def split_into_batches(
    df: DataFrame, num_batches: int, arrival_col: Column
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by ``arrival_col``, a non-null numeric column."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_col, quantiles, 1_000)).first()[0]
        or [0] * num_batches
    )
    batches = []
    for lower, upper in pairwise([None, *upper_bounds[:-1], None]):
        batch_df = df if lower is None else df.filter(arrival_col > lower)
        batches.append(
            batch_df if upper is None else batch_df.filter(arrival_col <= upper)
        )
    return batches


def replay(
    tables: Mapping[str, DataFrame],
    inbox: Inbox,
    job: Callable[[Inbox], None],
    num_batches: int = 3,
) -> None:
    """Write the tables to the inbox in batches and run ``job`` after each, as a scheduler would.

    The job stops after processing each batch and resumes from its checkpoint for the next.
    The first column of each input table defines its arrival order.
    """
    batches = {
        name: split_into_batches(df, num_batches, df[0]) for name, df in tables.items()
    }
    for batch_index in range(num_batches):
        run_together(
            inbox.spark,
            [partial(inbox.land, name, batches[name][batch_index]) for name in batches],
        )
        job(inbox)
