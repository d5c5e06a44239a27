"""Incrementally append to the directory from streams of search hits or descriptions.

New rows are deduplicated against the store itself. No watermark is needed, so late rows are never
dropped, and replayed batches or duplicate input files add no rows.
"""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from contextvars import copy_context

from pyspark.sql import DataFrame

from tickerloom import files
from tickerloom.jobs.refresh import report_new_rows
from tickerloom.operators.joins import anti_join, semi_join, splittable_join
from tickerloom.plans import discovery
from tickerloom.plans.answers import (
    as_descriptions,
    as_quotes,
    filter_within_retry_limit,
)
from tickerloom.plans.directory import of_types
from tickerloom.plans.enrichment import (
    added_date_column,
    merge_responses,
    union_responses,
    with_added_date,
)
from tickerloom.schemas import (
    ASSET_TYPES,
    IDENTITY_COLUMNS,
    INSTRUMENT_KEY,
    LISTING_KEY,
)
from tickerloom.settings import DEFAULT_MAX_RETRIES, resolve_asset_types
from tickerloom.sources.tables import Feeds
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.dataset import ParquetStore
from tickerloom.streaming.outbox import Outbox
from tickerloom.streaming.runner import Inbox, process_available_batches
from tickerloom.workspace import temporary_tables


def _pending_instrument_rows(
    feeds: Feeds, store: DirectoryStore, types: Sequence[str], max_retries: int
) -> DataFrame:
    """Return the rows of all valid instruments that have responses but are not yet stored."""
    response_keys_df = (
        of_types(union_responses(feeds, max_retries), types)
        .select(*INSTRUMENT_KEY)
        .distinct()
    )
    candidates_df = discovery.filter_candidates(
        response_keys_df, store.read(types), feeds.symbol_checks
    )
    return store.stage(merge_responses(feeds, candidates_df, max_retries))


@temporary_tables()
def refresh_from_inbox(
    inbox: Inbox,
    feeds: Feeds,
    store: DirectoryStore,
    checkpoint: files.Location,
    types: str | Iterable[str] | None = None,
    run_date: dt.date | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
    choose_hits: Callable[[DataFrame], DataFrame] = lambda hits_df: hits_df,
) -> None:
    """Refresh the directory from new search hits since the last checkpoint, then stop.

    This is the entry point for scheduled runs. Validation results and responses come from the
    current contents of ``feeds``. The feeds and the store are read once per run, and only if there
    are new hits. Each micro-batch then selects its rows from the small set of instruments that are
    missing only a search hit.
    """
    types = resolve_asset_types(types)
    store.recover()
    outbox = Outbox(store, files.join(checkpoint, "outbox"))
    # Batches run on another thread; copy the context so this call cleans up their temporary tables.
    context, pending_df, staged_batch_id = copy_context(), None, 0

    def process_batch(hits_df: DataFrame, batch_id: int) -> None:
        nonlocal pending_df, staged_batch_id
        if batch_id == outbox.last_batch():
            report_new_rows(outbox.complete_last(), types, batch=batch_id)
            return
        if pending_df is None:
            pending_df = context.run(
                _pending_instrument_rows, feeds, store, types, max_retries
            )
            staged_batch_id = batch_id
        matched_df = semi_join(
            pending_df, discovery.symbol_hits(hits_df), INSTRUMENT_KEY
        )
        new_df = anti_join(matched_df, outbox.sent(staged_batch_id), INSTRUMENT_KEY)
        report_new_rows(
            outbox.send(with_added_date(new_df, run_date), batch_id),
            types,
            batch=batch_id,
        )

    process_available_batches(
        choose_hits(inbox.stream("search_hits")), checkpoint, process_batch
    )


def append_identities(
    inbox: Inbox,
    market_quotes: DataFrame,
    store: ParquetStore,
    checkpoint: files.Location,
    run_date: dt.date | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> None:
    """Append each new or renamed listing in the description stream once.

    Markets are looked up in ``market_quotes``. All attempts below the retry limit are included,
    because a lower-numbered attempt may still arrive later in the stream.
    """
    markets_df = (
        as_quotes(filter_within_retry_limit(market_quotes, max_retries))
        .select(*LISTING_KEY, "market")
        .distinct()
    )
    incoming_df = as_descriptions(
        filter_within_retry_limit(inbox.stream("quote_types"), max_retries)
    )
    descriptions_df = of_types(incoming_df, ASSET_TYPES).select(
        *LISTING_KEY, "short_name", "long_name", "underlying_symbol"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings_df = splittable_join(
            batch_df.distinct(), markets_df, LISTING_KEY, "left"
        )
        counts = store.save(
            listings_df.select(*IDENTITY_COLUMNS, added_date_column(run_date))
        )
        report_new_rows(counts, ASSET_TYPES, batch=batch_id)

    process_available_batches(descriptions_df, checkpoint, process_batch)
