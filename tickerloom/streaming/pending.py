"""Refresh the directory from hits, validation results and responses that arrive out of order.

A lower-numbered attempt or a missing profile may arrive late, and the directory is append-only.
A candidate's rows are therefore exposed as provisional until the caller finalizes the crawl with
:meth:`PendingCandidates.settle`.
"""

import datetime as dt
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom import files
from tickerloom.jobs.refresh import report_new_rows
from tickerloom.operators.joins import anti_join, flag_matching, semi_join
from tickerloom.plans.discovery import exclude_stored, symbol_hits
from tickerloom.plans.enrichment import (
    combine_responses,
    first_attempt_responses,
    union_responses,
    with_added_date,
)
from tickerloom.schemas import DIRECTORY, INSTRUMENT_KEY, INT, STRING, schema_of
from tickerloom.settings import DEFAULT_MAX_RETRIES, resolve_asset_types
from tickerloom.sources.tables import RESPONSE_SOURCES, Responses
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.versions import BATCH_ID, BatchTable
from tickerloom.streaming.outbox import Outbox
from tickerloom.streaming.runner import Inbox, process_available_batches
from tickerloom.workspace import materialize, temporary_tables

# A fact is a hit, a passed symbol check or a response; each fills only its own directory columns.
_UNDATED_DIRECTORY_FIELDS = [field for field in DIRECTORY if field.name != "added"]
_FACTS_SCHEMA = StructType(
    [*schema_of(source=STRING, attempt=INT), *_UNDATED_DIRECTORY_FIELDS]
)

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


class PendingCandidates:
    """Tracks one crawl's candidates and all facts received about them, persisted under ``root``.

    Each micro-batch appends only its own distinct facts, so its cost depends only on its size.
    State never expires: candidates are retained until their responses arrive, and responses until
    their hits arrive, regardless of the delay.
    """

    def __init__(
        self,
        store: DirectoryStore,
        root: files.Location,
        types: str | Iterable[str] | None = None,
        max_retries: int = DEFAULT_MAX_RETRIES,
    ):
        self._store = store
        self._types = resolve_asset_types(types)
        self._max_retries = max_retries
        self._facts = BatchTable(
            store.spark, files.join(root, "facts"), _FACTS_SCHEMA, "source"
        )
        self._outbox = Outbox(store, files.join(root, "outbox"))
        self._checkpoint = files.join(root, "checkpoint")

    def catch_up(
        self,
        inbox: Inbox,
        choose_hits: Callable[[DataFrame], DataFrame] = lambda hits_df: hits_df,
    ) -> None:
        """Process the records that have arrived in the five sources since the last call."""
        hits_df = symbol_hits(choose_hits(inbox.stream("search_hits")), self._types)
        valid_checks_df = inbox.stream("symbol_checks").filter("valid")
        fact_dfs = [
            hits_df.selectExpr("'search_hits' AS source", *INSTRUMENT_KEY),
            valid_checks_df.selectExpr("'symbol_checks' AS source", "symbol"),
            union_responses(
                Responses(*map(inbox.stream, RESPONSE_SOURCES)), self._max_retries
            ),
        ]
        process_available_batches(
            _union_by_name(fact_dfs), self._checkpoint, self._take_in
        )

    @temporary_tables()
    def settle(self, run_date: dt.date | None = None) -> dict[str, int]:
        """Save the provisional rows and return counts per type. Other candidates remain pending.

        Any previously interrupted save is completed first.
        """
        self._store.recover()
        counts = self._outbox.complete_last()
        last_batch_id = max(self._facts.batch_ids(), default=None)
        if last_batch_id != self._outbox.last_batch():
            provisional_df = with_added_date(self._answered(self._unsaved()), run_date)
            counts = self._outbox.send(provisional_df, last_batch_id)
        return report_new_rows(counts, self._types)

    def read(self) -> DataFrame:
        """Return all candidates with the directory columns and a ``status`` column.

        Directory rows have the status ``saved`` or ``provisional``. A candidate with no directory
        rows gets one placeholder row with only its type and symbol. Its status is ``unvalidated``
        until it passes a symbol check, and ``unanswered`` after that.
        """
        unsaved_df = self._unsaved()
        provisional_df = self._store.stage(self._answered(unsaved_df))
        saved_df = semi_join(
            self._store.read(self._types), self._outbox.sent(), INSTRUMENT_KEY
        )
        pending_df = anti_join(unsaved_df, provisional_df, INSTRUMENT_KEY).selectExpr(
            *INSTRUMENT_KEY, "IF(valid, 'unanswered', 'unvalidated') AS status"
        )
        return _union_by_name(
            [
                saved_df.withColumn("status", F.lit("saved")),
                provisional_df.withColumn("status", F.lit("provisional")),
                pending_df,
            ]
        )

    def _take_in(self, facts_df: DataFrame, batch_id: int) -> None:
        self._facts.append(facts_df.distinct(), batch_id)

    def _unsaved(self) -> DataFrame:
        """Return the candidates not yet in the store, with a ``valid`` flag."""
        hit_keys_df = (
            self._facts.read(parts=["search_hits"]).select(*INSTRUMENT_KEY).distinct()
        )
        valid_checks_df = self._facts.read(parts=["symbol_checks"])
        unsaved_df = exclude_stored(hit_keys_df, self._store.read(self._types))
        return materialize(
            flag_matching(unsaved_df, valid_checks_df, ["symbol"], "valid"),
            "candidates",
        )

    def _answered(self, unsaved_df: DataFrame) -> DataFrame:
        responses_df = self._facts.read(parts=RESPONSE_SOURCES).drop(BATCH_ID)
        return combine_responses(
            first_attempt_responses(responses_df, unsaved_df.filter("valid"))
        )
