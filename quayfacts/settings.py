"""Library-specific Spark settings for data locations and partitioning."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class RowLimitSetting(NamedTuple):
    """A row count that can be configured on the session, e.g. with ``--conf <name>=<rows>``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# In an ordered scan, a key is hot if it has more than one core's share of the rows. These settings bound
# that threshold: smaller keys are not worth splitting, and larger ones are split regardless of cluster size.
HOT_KEY_MIN_ROWS = RowLimitSetting("spark.quayfacts.hotKey.minRows", 50_000)
HOT_KEY_MAX_ROWS = RowLimitSetting("spark.quayfacts.hotKey.maxRows", 8_000_000)

# Target number of rows per task when partitioning a large sort or distinct count.
TASK_ROWS = RowLimitSetting("spark.quayfacts.task.rows", 500_000)

# Shipments with more bridge rows than this are expanded across multiple tasks.
LARGE_SHIPMENT_ROWS = RowLimitSetting("spark.quayfacts.largeShipment.rows", 1_000)

# The output directory of ``fact_tables_rebuild``. Jobs reuse the tables there instead of recomputing
# them, provided they were built from exactly the same input files.
FACTS_DIR_CONF_KEY = "spark.quayfacts.factsDir"

# Append a table name to get the config key that overrides that table's name in the export directory.
TABLE_CONF_PREFIX = "spark.quayfacts.table."
