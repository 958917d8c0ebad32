"""Incremental refresh of the star schema, producing the same rows as a full rebuild.

Listens are stored once, partitioned by batch and day. The user dimension and the fact table each track their last
processed batch, and every intermediate step is idempotent, so an interrupted run is completed by the next one.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tunelake import schemas, workspace
from tunelake.functions import clock
from tunelake.functions.keys import content_checksum
from tunelake.operators.asof import versions_valid_on
from tunelake.operators.combine import union
from tunelake.plans import dimensions as dim
from tunelake.plans.facts import JOIN_KEYS, fact_streams
from tunelake.plans.star import StarInputs
from tunelake.plans.wide import FACT_TABLE, WIDE_VIEW, build_wide_streams_query
from tunelake.sources import catalog, seeds, sinks
from tunelake.sources.batches import BatchDataset, collect_distinct_days
from tunelake.sources.datasets import stream_dataset
from tunelake.sources.day_table import Progress
from tunelake.sources.files import Day
from tunelake.sources.journal import Journal
from tunelake.sources.staging import to_staging_schema
from tunelake.sources.warehouse import Warehouse

REFRESH_JOB = "refresh"
_LISTENS = "listens"
_SEEDS = "seeds"
_RUN_DATE = "run_date"
_BATCHES_PER_COMPACTION = 24


class IncrementalStar:
    """A star schema in a dedicated warehouse, updated from batches of listens, including late-arriving ones."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        staging_schema = schemas.staging_schema(schemas.LISTENS)
        self.listens = BatchDataset(
            self._spark,
            warehouse.location("applied_listens"),
            staging_schema,
            clock.day_of("ts"),
        )
        self.facts = warehouse.day_table(FACT_TABLE)
        self.dimensions = {
            name: warehouse.replaceable(name) for name in dim.SURROGATE_KEYS
        }
        self._activity = warehouse.day_table("user_activity", "first_ts")

    def add(self, listens: DataFrame, batch_id: int) -> None:
        """Ingest a batch of listens. Batch IDs start at 0, and a previously ingested batch is skipped."""
        self.listens.add(to_staging_schema(listens), batch_id)

    def merge_users(self) -> DataFrame:
        """Merge pending batches into the user dimension and return it."""
        with workspace.ScratchSpace(self._spark) as scratch:
            self._merge_users(self.listens.last_batch() + 1, scratch.materialize)
        return self.dimensions[dim.USERS].read()

    def refresh(
        self, songs: DataFrame, state_codes: DataFrame, run_date: date
    ) -> DataFrame:
        """Update the dimensions, rewrite the stale fact partitions, and return the fact table.

        A change to ``songs`` or ``state_codes`` can affect any listen, so it triggers a rewrite of all partitions.
        """
        inputs = StarInputs(self.listens.read(), songs, state_codes, run_date)
        last_progress = self.facts.last_commit().progress
        target_progress = {
            _LISTENS: self.listens.last_batch() + 1,
            _SEEDS: self._seed_edition(songs, state_codes),
            _RUN_DATE: max(run_date.toordinal(), last_progress.get(_RUN_DATE, 0)),
        }
        with workspace.ScratchSpace(self._spark) as scratch:

            def refresh_dimension(name: str) -> None:
                if name == dim.USERS:
                    self._merge_users(target_progress[_LISTENS], scratch.materialize)
                else:
                    self._update_dimension(name, inputs, last_progress, target_progress)

            workspace.run_in_parallel(
                self._spark, refresh_dimension, dim.SURROGATE_KEYS
            )
            if not target_progress.items() <= last_progress.items():
                self._update_facts(last_progress, target_progress, scratch.materialize)
        self.facts.publish()
        catalog.create_or_alter_view(
            self._spark,
            self._warehouse.name(WIDE_VIEW),
            build_wide_streams_query(self._warehouse.name),
        )
        return self.facts.read()

    def _update_facts(
        self,
        last_progress: Progress,
        target_progress: Progress,
        keep: workspace.Materializer,
    ) -> None:
        stale_days = self._stale_fact_days(last_progress, target_progress)
        facts = fact_streams(
            self.listens.read(stale_days),
            {name: self._warehouse.read(name) for name in dim.SURROGATE_KEYS},
            keep,
        )
        progress = {
            **target_progress,
            dim.LOCATION: self.dimensions[dim.LOCATION].edition(),
        }
        self.facts.create(facts.schema).rewrite(
            stale_days, lambda existing_df: facts, progress
        )

    def _seed_edition(self, songs: DataFrame, state_codes: DataFrame) -> int:
        """Return the seed version, incrementing it if the seed rows have changed since the last refresh."""
        seed_rows = union([songs.select(schemas.SONG_SCHEMA.names), state_codes])
        checksum_record = {
            "content": str(
                seed_rows.agg(content_checksum(*seed_rows.columns)).first()[0]
            )
        }
        journal = Journal(self._spark, self._warehouse.checkpoint("seed_editions"))
        while (
            not (version := journal.last_number())
            or journal.read(version) != checksum_record
        ):
            journal.try_write(version + 1, checksum_record)
        return version

    def _merge_users(self, batch_count: int, keep: workspace.Materializer) -> None:
        """Recompute the history of the users in new batches, reading listens only for those batches' days.

        The dimension's table version is the number of batches it has processed.
        """
        table = self.dimensions[dim.USERS]
        progress = {_LISTENS: batch_count}
        if (processed_batches := table.edition()) == batch_count:
            return table.publish()
        affected_days = self.listens.days(since=processed_batches)
        if processed_batches < 0:
            activity = dim.user_activity(self.listens.read(), keep)
            self._activity.create(activity.schema).rewrite(
                affected_days, lambda existing_df: activity, progress
            )
            return table.replace(
                dim.users_from_activity(self._activity.read()), batch_count
            )

        affected_users = keep(
            self.listens.read(since=processed_batches).select("userId").distinct()
        )

        def filter_to_affected_users(df: DataFrame) -> DataFrame:
            """Materialize the affected users' rows, so later steps don't inherit the join's partitioning by user."""
            return keep(df.join(affected_users, "userId", "left_semi"))

        def replace_user_rows(
            existing_df: DataFrame, recomputed_df: DataFrame
        ) -> DataFrame:
            return recomputed_df.unionByName(
                existing_df.join(affected_users, "userId", "left_anti")
            )

        activity = dim.user_activity(
            filter_to_affected_users(
                self.listens.read(affected_days).select(*dim.OBSERVATION_COLUMNS)
            ),
            keep,
        )
        self._activity.rewrite(
            affected_days,
            lambda existing_df: replace_user_rows(existing_df, activity),
            progress,
        )
        return table.replace(
            replace_user_rows(
                table.read(),
                dim.users_from_activity(
                    filter_to_affected_users(self._activity.read())
                ),
            ),
            batch_count,
        )

    def _update_dimension(
        self,
        name: str,
        inputs: StarInputs,
        last_progress: Progress,
        target_progress: Progress,
    ) -> None:
        """Rebuild a dimension if its dependency (seeds or run date) changed, or else append rows from new listens."""
        table = self.dimensions[name]
        dependency = _RUN_DATE if name == dim.DATETIME else _SEEDS
        if last_progress.get(dependency) != target_progress[dependency]:
            table.replace(inputs.dimension(name))
        elif (
            name in (dim.LOCATION, dim.USER_AGENTS)
            and last_progress[_LISTENS] != target_progress[_LISTENS]
        ):
            incoming_df = replace(
                inputs, listens=self.listens.read(since=last_progress[_LISTENS])
            ).dimension(name)
            existing_df = table.read()
            table.replace(existing_df.unionByName(incoming_df.exceptAll(existing_df)))
        else:
            table.publish()

    def _stale_fact_days(
        self, last_progress: Progress, target_progress: Progress
    ) -> set[Day]:
        """Return the days that have new listens, or whose existing listens now match different dimension rows."""
        processed_batches = last_progress.get(_LISTENS, 0)
        previous_versions = {
            dim.USERS: processed_batches,
            dim.LOCATION: last_progress.get(dim.LOCATION, 0),
        }
        version_expired = any(
            self.dimensions[name].edition(up_to=version) != version
            for name, version in previous_versions.items()
        )
        if last_progress.get(_SEEDS) != target_progress[_SEEDS] or version_expired:
            return self.listens.days()
        new_day_ordinals = range(
            last_progress[_RUN_DATE] + 1, target_progress[_RUN_DATE] + 1
        )
        return (
            self.listens.days(since=processed_batches)
            | {date.fromordinal(ordinal).isoformat() for ordinal in new_day_ordinals}
            | self._days_with_other_user_keys(
                self.listens.read(since=processed_batches), processed_batches
            )
            | self._days_with_other_location_keys(last_progress[dim.LOCATION])
        )

    def _days_with_other_user_keys(
        self, new_listens: DataFrame, previous_version: int
    ) -> set[Day]:
        activity = self._activity.read().join(
            new_listens.select("userId").distinct(), "userId", "left_semi"
        )
        activity = activity.withColumn("day", clock.day_of("first_ts"))

        def get_daily_user_keys(users: DataFrame) -> DataFrame:
            valid_versions = versions_valid_on(
                activity,
                users,
                "userId",
                "day",
                "rowActivationDate",
                "rowExpirationDate",
            )
            return valid_versions.select("day", "userKey")

        old_keys = get_daily_user_keys(
            self.dimensions[dim.USERS].read(previous_version)
        )
        new_keys = get_daily_user_keys(self._warehouse.read(dim.USERS))
        return collect_distinct_days(
            old_keys.exceptAll(new_keys)
            .union(new_keys.exceptAll(old_keys))
            .select("day")
        )

    def _days_with_other_location_keys(self, previous_version: int) -> set[Day]:
        """Return the days whose location keys have changed since ``previous_version``.

        A new location affects existing listens only if it differs from a known location by state name alone.
        """
        old_locations = self.dimensions[dim.LOCATION].read(previous_version)
        join_keys = JOIN_KEYS[dim.LOCATION]
        duplicate_locations = (
            self._warehouse.read(dim.LOCATION)
            .exceptAll(old_locations)
            .join(old_locations, list(join_keys.values()), "left_semi")
        )
        if duplicate_locations.isEmpty():
            return set()
        affected_locations = duplicate_locations.select(*join_keys.values()).toDF(
            *join_keys
        )
        location_days = (
            self.listens.read()
            .select(*join_keys, clock.day_of("ts").alias("day"))
            .distinct()
        )
        return collect_distinct_days(
            location_days.join(affected_locations, list(join_keys), "left_semi").select(
                "day"
            )
        )


def refresh_from_lake(
    warehouse: Warehouse,
    listens_path: str,
    state_codes: DataFrame,
    run_date: date | None = None,
) -> None:
    """Run the incremental counterpart of the hourly job: ingest each new lake file once, then refresh the schema."""
    with warehouse.exclusive():
        model = IncrementalStar(warehouse)
        checkpoint = warehouse.checkpoint(REFRESH_JOB)
        listens_stream = stream_dataset(
            warehouse.spark,
            listens_path,
            schemas.staging_schema(schemas.LISTENS),
            checkpoint,
        )
        sinks.await_streams(
            [sinks.write_batches(listens_stream, model.add, checkpoint)]
        )
        state_lookup = seeds.load_state_codes(warehouse, state_codes)
        model.refresh(
            warehouse.read(seeds.SONGS),
            state_lookup,
            run_date or clock.utc_now().date(),
        )
        model.listens.fold(_BATCHES_PER_COMPACTION)
