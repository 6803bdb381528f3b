"""Shared streaming setup: trigger configuration, checkpointing and one store commit per micro-batch."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wearwatch.sources.scratch import cached
from wearwatch.sources.store import Store

# By default, Spark ignores files modified over a week before the newest one, which can exclude copied files.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """A stream's trigger interval and micro-batch size limits.

    Without an ``interval`` such as "1 minute", the stream processes all available data and stops. Each micro-batch
    reads up to ``max_files`` files per source, or ``max_bytes`` if that is unset, and defers the rest. A large
    backlog is therefore processed in batches that fit in the cache, and completed batches survive a restart.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 100 * 2**30

    @property
    def read_options(self) -> dict[str, str]:
        """Reader options for each file source."""
        if self.max_files:
            return {
                "maxFileAge": _UNLIMITED_FILE_AGE,
                "maxFilesPerTrigger": str(self.max_files),
            }
        return {
            "maxFileAge": _UNLIMITED_FILE_AGE,
            "maxBytesPerTrigger": str(self.max_bytes),
        }

    @property
    def trigger(self) -> dict[str, str | bool]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def merge_stream(
    df: DataFrame,
    store: Store,
    merge_fn: Callable[[Store, DataFrame], object],
    trigger_config: TriggerConfig,
    *,
    cache: bool = True,
) -> StreamingQuery:
    """Apply ``merge_fn`` to each micro-batch and commit its changes together to a store opened for this stream.

    The checkpoint is kept inside the store so the two cannot be mismatched. Spark may replay the last batch after
    a restart, so ``merge_fn`` must be idempotent. Disable ``cache`` for a plain scan, which is cheaper to
    recompute than to cache.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) if cache else nullcontext():
            merge_fn(store, batch)
        store.commit()

    writer = (
        df.writeStream.outputMode("update")
        .trigger(**trigger_config.trigger)
        .foreachBatch(process_batch)
    )
    return writer.option("checkpointLocation", f"{store.location}/_checkpoint").start()
