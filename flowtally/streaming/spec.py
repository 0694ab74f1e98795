"""Settings required to start a streaming query: its name, checkpoint location and trigger."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowtally.session import scoped_defaults, get_shuffle_partitions

EVERY_MINUTE = "1 minute"
NO_DELAY = "0 seconds"
UNTIL_DRAINED = "until-drained"
# The maximum number of rows that Spark can print.
MAX_BATCH_ROWS = 2**31 - 17

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Store state on disk rather than on the heap, and upload only each batch's changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use plain renames and only Hadoop's own checksum files, so a commit needs fewer file operations.
_LIGHT_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamSpec:
    """Configuration for one streaming query.

    ``trigger`` is the interval between batches, or ``UNTIL_DRAINED`` to process the input available
    at startup and then stop. Restarting with the same checkpoint resumes the query.
    ``console_rows`` limits the rows printed to the console per batch; by default all are printed.
    ``light_checkpoint`` disables Spark's checkpoint corruption checks in exchange for faster commits,
    and is intended for checkpoints that are discarded after the run.
    """

    name: str
    checkpoint: str
    trigger: str = EVERY_MINUTE
    console_rows: int = MAX_BATCH_ROWS
    light_checkpoint: bool = False

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.queryName(self.name).option(
            "checkpointLocation", self.checkpoint
        )
        if self.trigger == UNTIL_DRAINED:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.trigger)
        with scoped_defaults(spark, self._default_settings(spark)):
            return writer.start()

    def _default_settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the default settings that the query copies from the session at startup.

        Other threads see these settings while it starts, so none may affect an in-progress write.
        """
        settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
            **_ROCKSDB_STATE_CONF,
        }
        return settings | _LIGHT_CHECKPOINT_CONF if self.light_checkpoint else settings
