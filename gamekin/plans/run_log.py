"""Publishing run log. Entries are persisted individually so that they survive a failed run."""

from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gamekin.sources.tables import OrcTable

RUN_SCOPE = "run"

_TEXT = pa.string()
_COUNT = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")


class Outcome(NamedTuple):
    """Result for one `scope` (a channel or `RUN_SCOPE`): 'ok', or 'error' with a message.

    `n_published` is the number of rows this run wrote to the target, and `n_served` is the total
    row count for the scope afterwards. Game, candidate and pair counts are set for channels only.
    """

    rundate: str
    scope: str
    status: str
    message: str | None
    started_at: datetime
    ended_at: datetime
    n_published: int
    n_served: int
    n_labelled: int | None = None
    n_candidates: int | None = None
    n_pairs: int | None = None


class RunLog:
    """Outcomes of publishing to `target` for one run date, optionally appended to `log_table`."""

    _SCHEMA = pa.schema(
        zip(Outcome._fields, 4 * [_TEXT] + 2 * [_INSTANT] + 5 * [_COUNT])
    )

    def __init__(self, target: OrcTable, run_date: str, log_table: str | None = None):
        self.target = target
        self.date = run_date
        self._log_table = log_table
        self._started_at = datetime.now(timezone.utc)
        self._outcomes: list[Outcome] = []

    def record(
        self, scope: str, error_message: str | None = None, **counts: int
    ) -> Outcome:
        """Record the outcome of `scope`, including the first line of any `error_message`."""
        n_served = self._served(scope)
        if scope == RUN_SCOPE:
            n_published = sum(outcome.n_published for outcome in self._outcomes)
        else:
            n_published = 0 if error_message else n_served
        status_fields = (
            ("error", error_message.partition("\n")[0])
            if error_message
            else ("ok", None)
        )
        times = self._started_at, max(self._started_at, datetime.now(timezone.utc))
        outcome = Outcome(
            self.date, scope, *status_fields, *times, n_published, n_served, **counts
        )
        self._outcomes.append(outcome)
        if self._log_table:
            OrcTable(self.target.spark, self._log_table).append(
                self._as_rows([outcome])
            )
        return outcome

    def rows(self) -> DataFrame:
        """Return the recorded outcomes as a DataFrame."""
        return self._as_rows(self._outcomes)

    def _served(self, scope: str) -> int:
        if not self.target.exists():
            return 0
        df = self.target.read()
        return (
            df if scope == RUN_SCOPE else df.where(col("devicetype") == scope)
        ).count()

    def _as_rows(self, outcomes: list[Outcome]) -> DataFrame:
        records = [outcome._asdict() for outcome in outcomes]
        return self.target.spark.createDataFrame(
            pa.Table.from_pylist(records, self._SCHEMA)
        )
