"""Streaming user tables: profiles, listening sessions, subscription changes and logins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import is_known_user, played_seconds, all_not_null
from tunelake.operators.asof import join_as_of
from tunelake.operators.ordered import hourly, with_previous
from tunelake.operators.sessions import event_spans, merge_spans
from tunelake.plans.subscriptions import level_observations
from tunelake.sources.batches import BatchDataset, collect_distinct_days
from tunelake.streaming.live import LiveTable, collect_days_in_ranges


def _with_day_column(rows: DataFrame, ts_col: str = "ts") -> DataFrame:
    return rows.withColumn("day", clock.day_of(ts_col))


class CurrentUsers(LiveTable):
    """One profile per user, taken from their latest listen. A late or replayed listen never overwrites it.

    Each micro-batch appends one row per user in the batch, without reading existing state.
    """

    PROFILE = ("level", "firstname", "lastname", "gender", "city", "state")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        profile_ddl = ", ".join(f"{name} string" for name in self.PROFILE)
        schema = (
            f"userid long, {profile_ddl}, first_ts timestamp_ntz, last_ts timestamp_ntz"
        )
        latest_cols = ("last_ts", *self.PROFILE)
        self._merge = {
            name: f"max(struct({', '.join(latest_cols)})).{name}"
            for name in latest_cols
        }
        self._merge["first_ts"] = "min(first_ts)"
        self.table = self.open_table(
            "current_users", schema, keys=["userid"], merge=self._merge
        )

    def prepare(self, listens: DataFrame) -> DataFrame:
        ts_cols = (col("ts").alias(name) for name in ("first_ts", "last_ts"))
        return listens.filter(is_known_user() & all_not_null("ts")).select(
            "userid", *self.PROFILE, *ts_cols
        )

    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        agg_exprs = (
            expr(merge_expr).alias(name) for name, merge_expr in self._merge.items()
        )
        self.table.add(batch.groupBy("userid").agg(*agg_exprs), batch_id)


class ListeningSessions(LiveTable):
    """Per-user sessions, split on inactivity longer than ``gap``. A late listen may extend or merge sessions.

    Sessions are partitioned by start date, with a separate partition for the few that last longer than a day.
    This lets a micro-batch find the sessions it may affect without a full table scan.
    """

    _LONG = "long"
    _MEASURES = {"plays": F.sum, "seconds": F.sum}

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, root)
        self._gap = gap
        is_long = col("ended_at") - col("started_at") > lit(clock.DAY)
        partition = when(is_long, self._LONG).otherwise(
            clock.day_of("started_at").cast("string")
        )
        schema = "userid long, started_at timestamp_ntz, ended_at timestamp_ntz, plays long, seconds double"
        self.table = self.open_table(
            "sessions", schema, partition, ["userid", "started_at"]
        )

    def prepare(self, listens: DataFrame) -> DataFrame:
        measures = (lit(1).alias("plays"), played_seconds().alias("seconds"))
        return listens.filter(is_known_user() & all_not_null("ts")).select(
            "userid", "ts", *measures
        )

    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        spans = keep(event_spans(batch, ["userid"], self._gap, self._MEASURES))
        earliest_start = col("started_at") - lit(self._gap + clock.DAY)
        days = collect_days_in_ranges(
            spans, earliest_start, col("ended_at") + lit(self._gap)
        )
        existing = self.table.read(
            {self._LONG, *days}, among=spans.select("userid"), before=batch_id
        )
        merged = merge_spans(
            existing.unionByName(spans), ["userid"], self._gap, self._MEASURES
        )
        self.table.exchange(existing, merged, batch_id)


class LevelChanges(LiveTable):
    """Subscription level changes per user, in event time. A late listen may add, move or retract changes.

    Each micro-batch is merged with the stored observations of the user-days it affects. Outside those days, only
    the first and last observations of the user's adjacent active days matter. Two much smaller state tables hold
    the active days and these boundary observations.
    """

    _USER_DAY = ["userid", "day"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        observation_schema = "userid long, day date, ts timestamp_ntz, level string"
        self._observations = self.open_table(
            "observations", observation_schema, col("day")
        )
        boundary_schema = "userid long, day date, ends array<struct<ts: timestamp_ntz, level: string>>"
        self._day_ends = self.open_table(
            "day_ends", boundary_schema, col("day"), self._USER_DAY
        )
        days_agg = {"days": "flatten(collect_list(days))"}
        self._active_days = self.open_table(
            "active_days", "userid long, days array<date>", None, ["userid"], days_agg
        )
        schema = "userid long, changed_at timestamp_ntz, previous_ts timestamp_ntz, old_level string, new_level string"
        self.table = self.open_table(
            "level_changes",
            schema,
            clock.day_of("changed_at"),
            ["userid", "changed_at"],
        )

    def prepare(self, listens: DataFrame) -> DataFrame:
        return listens.filter(is_known_user() & all_not_null("ts", "level")).select(
            "userid", "ts", "level"
        )

    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        incoming = keep(_with_day_column(level_observations(batch)))
        users = keep(self._days_of_users(incoming, batch_id))
        affected, adjacent = (
            users.select("userid", explode(name).alias("day"))
            for name in ("reopened", "around")
        )
        affected_days, adjacent_days = (
            collect_distinct_days(df.select("day")) for df in (affected, adjacent)
        )

        stored_observations = self._observations.read(
            affected_days, among=affected, before=batch_id
        )
        observations = keep(
            level_observations(incoming.unionByName(stored_observations))
        )
        bounds = self._day_ends.read(
            adjacent_days, among=adjacent, before=batch_id
        ).select("userid", inline("ends"))
        transitions = keep(self._steps(observations, bounds))

        existing = self.table.read(
            affected_days | adjacent_days, among=users.select("userid"), before=batch_id
        )
        invalidated = (
            _with_day_column(existing, "changed_at")
            .join(affected, self._USER_DAY, "left_semi")
            .drop("day")
        )
        stale = invalidated.unionByName(
            existing.join(transitions, ["userid", "changed_at"], "left_semi")
        )
        self.table.exchange(
            stale, transitions.filter(col("old_level") != col("new_level")), batch_id
        )

        observation = struct("ts", "level")
        first_and_last = array_distinct(
            array(F.min(observation), F.max(observation))
        ).alias("ends")
        self._day_ends.add(
            _with_day_column(observations).groupBy(self._USER_DAY).agg(first_and_last),
            batch_id,
        )
        self._active_days.add(
            users.filter(size("new") > 0).withColumnRenamed("new", "days"), batch_id
        )
        self._observations.add(incoming, batch_id)

    def _days_of_users(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return per-user arrays of affected (``reopened``), unseen (``new``) and adjacent active (``around``) days."""
        users = incoming.groupBy("userid").agg(collect_set("day").alias("reopened"))
        stored = self._active_days.read(among=users.select("userid"), before=batch_id)
        active_days = coalesce("days", array().cast("array<date>"))
        previous_days = transform(
            "reopened", lambda day: array_max(F.filter(active_days, lambda x: x < day))
        )
        next_days = transform(
            "reopened", lambda day: array_min(F.filter(active_days, lambda x: x > day))
        )
        adjacent_days = array_except(
            array_compact(concat(previous_days, next_days)), "reopened"
        ).alias("around")
        new_days = array_except("reopened", active_days).alias("new")
        return users.join(stored, "userid", "left").select(
            "userid", "reopened", new_days, adjacent_days
        )

    @staticmethod
    def _steps(
        affected_observations: DataFrame, adjacent_bounds: DataFrame
    ) -> DataFrame:
        """Return level changes on affected days and all transitions from an affected day to an unaffected one.

        The latter are included even when the level is unchanged.
        """
        is_affected = col("reopened")
        timeline = affected_observations.withColumn("reopened", lit(True)).unionByName(
            adjacent_bounds.withColumn("reopened", lit(False))
        )
        return (
            with_previous(timeline, ["userid"], ["ts"], hourly())
            .filter(
                when(is_affected, col("level") != col("previous.level")).otherwise(
                    col("previous.reopened")
                )
            )
            .select("userid", "ts", "previous.ts", "previous.level", "level")
            .toDF("userid", "changed_at", "previous_ts", "old_level", "new_level")
        )


class FirstListenAfterLogin(LiveTable):
    """Each successful login joined to the first listen in its session within ``max_wait``, if there is one yet.

    Either stream may arrive first. A new login is matched against the stored listens that shortly follow it in
    the same session. A new listen can only add or improve matches for that session's logins shortly before it.
    """

    _SESSION = ["userid", "sessionid"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_wait: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, root)
        self._patience = max_wait
        session_ddl = "userid long, sessionid long"
        self._listens = self.open_table(
            "listen_times", f"{session_ddl}, ts timestamp_ntz", clock.day_of("ts")
        )
        login_schema = f"{session_ddl}, login_ts timestamp_ntz, first_listen_ts timestamp_ntz, wait_seconds double"
        self.table = self.open_table(
            "logins",
            login_schema,
            clock.day_of("login_ts"),
            [*self._SESSION, "login_ts"],
        )

    def prepare(self, logins: DataFrame, listens: DataFrame) -> DataFrame:
        def tag_events(events: DataFrame, is_login: bool) -> DataFrame:
            columns = (*self._SESSION, "ts")
            return events.filter(all_not_null(*columns)).select(
                *columns, lit(is_login).alias("is_login")
            )

        return tag_events(logins.filter("success"), True).unionByName(
            tag_events(listens, False)
        )

    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        incoming = keep(batch.distinct())
        new_logins, new_listens = (
            incoming.filter(cond).drop("is_login") for cond in ("is_login", "!is_login")
        )
        ts, max_wait = col("ts"), lit(self._patience)
        stored_listens = self._near(
            self._listens, "ts", new_logins, ts, ts + max_wait, batch_id
        )
        stored_logins = keep(
            self._near(self.table, "login_ts", incoming, ts - max_wait, ts, batch_id)
        )

        def select_stored_times(ts_col: str) -> DataFrame:
            return stored_logins.select(*self._SESSION, col(ts_col).alias("ts"))

        logins = new_logins.unionByName(select_stored_times("login_ts")).distinct()
        listens = new_listens.unionByName(stored_listens).unionByName(
            select_stored_times("first_listen_ts")
        )
        joined = join_as_of(
            logins, listens, self._SESSION, forward=True, within=self._patience
        ).select(
            *self._SESSION,
            ts.alias("login_ts"),
            col("match.ts").alias("first_listen_ts"),
            clock.seconds_between(ts, "match.ts").alias("wait_seconds"),
        )
        self.table.exchange(stored_logins, joined, batch_id)
        self._listens.add(new_listens, batch_id)

    def _near(
        self,
        table: BatchDataset,
        ts_col: str,
        rows: DataFrame,
        start: Column,
        end: Column,
        batch_id: int,
    ) -> DataFrame:
        """Read stored rows for the sessions in ``rows``, between the earliest ``start`` and the latest ``end``.

        Only the day partitions that overlap a row's time range are scanned.
        """
        stored = table.read(
            collect_days_in_ranges(rows, start, end),
            among=rows.select(self._SESSION),
            before=batch_id,
        )
        bounds = rows.agg(
            F.min(start).cast("string"), F.max(end).cast("string")
        ).first()
        return stored.filter(
            col(ts_col).between(*(lit(bound).cast("timestamp_ntz") for bound in bounds))
        )
