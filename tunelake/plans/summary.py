"""Pre-aggregated listen data that a star schema build needs before it assigns surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import grouping

from tunelake import workspace
from tunelake.functions import clock
from tunelake.plans import dimensions as dim
from tunelake.plans.facts import JOIN_KEYS, build_key_lookup


class ListenSummary:
    """User ``activity`` and distinct ``places`` and ``user_agents`` for a set of listens. Independent of the seeds."""

    def __init__(self, listens: DataFrame, keep: workspace.Materializer) -> None:
        location_cols = list(JOIN_KEYS[dim.LOCATION])
        # Deduplicate locations and user agents in one scan. Separate grouping sets avoid their cross product.
        grouped = listens.groupingSets(
            [location_cols, ["userAgent"]], *location_cols, "userAgent"
        )
        distinct_values = keep(
            grouped.agg((grouping("userAgent") == 1).alias("is_place"))
        )
        self.places = distinct_values.filter("is_place").select(location_cols)
        self.user_agents = distinct_values.filter("NOT is_place").select("userAgent")
        self.activity = keep(dim.user_activity(listens, keep))
        self._keep = keep
        self._user_keys: dict[frozenset[str], DataFrame] = {}

    def user_keys(self, users: DataFrame) -> DataFrame:
        """Return the :func:`build_key_lookup` result for these listens, cached per version of the ``users`` table.

        The activity has a row for every day on which a user listened, so the listens don't need to be rescanned.
        """
        dimension_files = frozenset(users.inputFiles())
        if dimension_files not in self._user_keys:
            user_days = self.activity.select(
                "userId", clock.day_of("first_ts").alias("event_day")
            )
            self._user_keys[dimension_files] = self._keep(
                build_key_lookup(dim.USERS, users, user_days)
            )
        return self._user_keys[dimension_files]


class ListenSummaryCache(workspace.ScratchSpace):
    """Cache that shares a summary between jobs in one ``with`` block until listens are loaded or deleted."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        self._by_files: dict[frozenset[str], ListenSummary] = {}

    def of(self, staged_listens: DataFrame) -> ListenSummary:
        """Return the summary of a whole staging table. Its files are immutable, so their paths form the cache key."""
        staged_files = frozenset(staged_listens.inputFiles())
        if staged_files not in self._by_files:
            self._by_files[staged_files] = ListenSummary(
                staged_listens, self.materialize
            )
        return self._by_files[staged_files]
