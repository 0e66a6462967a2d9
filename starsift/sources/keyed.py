"""A merge-on-read table whose upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.operators.columns import union_all
from starsift.operators.ordering import top_k_per_group
from starsift.sources.releases import ReleaseHistory


class KeyedTable:
    """A table stored as its latest snapshot plus the deltas published since. Supports only one writer at a time."""

    def __init__(
        self,
        history: ReleaseHistory,
        keys: Sequence[str],
        changes_per_snapshot: int = 16,
    ):
        self.history = history
        self.keys = keys
        self.changes_per_snapshot = changes_per_snapshot

    @property
    def output(self) -> str:
        return self.history.output

    def has_batch(self, batch_id: str) -> bool:
        return self.history.is_published(batch_id)

    def replace(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite the table by publishing `df` as a new snapshot."""
        with self.history.publish(batch_id) as release:
            release.write({"snapshot": df})

    def upsert(self, updates_df: DataFrame, batch_id: str) -> None:
        """Insert rows with new keys and replace rows with existing keys, using null-safe key equality."""
        layers = self._layers()
        if not layers or len(layers) > self.changes_per_snapshot:
            self.replace(self._merged([updates_df, *layers]), batch_id)
            return
        with self.history.publish(batch_id) as release:
            release.write({"changes": updates_df})

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        layers = self._layers()
        if not layers:
            raise FileNotFoundError(f"Nothing has been published under {self.output}")
        return self._merged(layers)

    def _layers(self) -> list[DataFrame]:
        """Return the deltas from newest to oldest, followed by their base snapshot."""
        layers = []
        for release in self.history.releases():
            if release.has_table("snapshot"):
                return [*layers, release.table("snapshot")]
            layers.append(release.table("changes"))
        return layers

    def _merged(self, layers: list[DataFrame]) -> DataFrame:
        *deltas, snapshot = layers
        if not deltas:
            return snapshot
        deltas_df = union_all(
            delta.withColumn("_age", lit(age)) for age, delta in enumerate(deltas)
        )
        latest_df = top_k_per_group(deltas_df, self.keys, ["_age"], 1).select(
            *snapshot.columns
        )
        join_condition = [snapshot[key].eqNullSafe(latest_df[key]) for key in self.keys]
        return snapshot.join(latest_df, join_condition, "left_anti").unionByName(
            latest_df
        )
