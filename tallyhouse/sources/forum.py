"""Forum data source, backed by either an export or the output of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model.forum import COMMENT_VOTES, POST_VOTES, VOTES
from tallyhouse.model.spec import TableSpec
from tallyhouse.sources.snapshot import Snapshot

_VOTE_FILTERS = {POST_VOTES: "seq IS NULL", COMMENT_VOTES: "seq IS NOT NULL"}


def get_export_name(table: TableSpec) -> str:
    """Return the name of the export file that contains the table's rows."""
    return VOTES.name if table in _VOTE_FILTERS else table.name


class Forum(Snapshot):
    """Snapshot that exposes votes both combined and split by post or comment, however stored."""

    def open(self, table: TableSpec) -> DataFrame:
        if table is VOTES and any(
            self._stored_apart(vote_table) for vote_table in _VOTE_FILTERS
        ):
            return self[COMMENT_VOTES].unionByName(
                self[POST_VOTES], allowMissingColumns=True
            )
        if table in _VOTE_FILTERS and not self._stored_apart(table):
            return (
                super().open(VOTES).filter(_VOTE_FILTERS[table]).select(*table.columns)
            )
        return super().open(table)

    def _stored_apart(self, vote_table: TableSpec) -> bool:
        return self.newest(vote_table, VOTES) is vote_table
