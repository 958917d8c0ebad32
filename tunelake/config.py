"""Broker, lake and table configuration, read from ``TUNELAKE_*`` environment variables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from tunelake import schemas
from tunelake.sources.day_table import DayTable, IcebergDayTable, ParquetDayTable
from tunelake.sources.lake import Lake
from tunelake.sources.topics import Broker, FolderBroker, KafkaBroker
from tunelake.sources.warehouse import Warehouse

ENV_PREFIX = "TUNELAKE_"
KAFKA_SCHEME = "kafka://"
PARQUET, ICEBERG = "parquet", "iceberg"
ICEBERG_CATALOG = "lakehouse"
_ICEBERG_REQUIRED_SETTINGS = (
    "catalog_uri",
    "catalog_name",
    "catalog_client_id",
    "catalog_client_secret",
)


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Job settings, loaded once before Spark starts from ``TUNELAKE_<FIELD>`` environment variables."""

    broker: str = ""
    broker_options: str = field(default="", repr=False)
    lake: str = ""
    lake_format: str = PARQUET
    lake_folders: str = "month,day,hour"
    checkpoints: str = ""
    warehouse: str = ""
    namespace: str = "tunelake"
    raw_namespace: str = "tunelake_raw"
    table: str = schemas.LISTENS
    table_format: str = PARQUET
    catalog_uri: str = ""
    catalog_token_uri: str = ""
    catalog_name: str = ""
    catalog_scope: str = "catalog"
    catalog_client_id: str = ""
    catalog_client_secret: str = field(default="", repr=False)
    catalog_options: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        if self.table_format not in (PARQUET, ICEBERG):
            raise SettingsError(
                f"{ENV_PREFIX}TABLE_FORMAT must be {PARQUET} or {ICEBERG}."
            )

    @classmethod
    def from_env(cls, env: Mapping[str, str]) -> Settings:
        env_values = {
            setting.name: env.get(ENV_PREFIX + setting.name.upper())
            for setting in fields(cls)
        }
        return cls(**{name: value for name, value in env_values.items() if value})

    def require(self, *names: str) -> None:
        """Raise one error listing all missing settings. ``table`` also requires the table format's settings."""
        if "table" in names:
            names += (
                _ICEBERG_REQUIRED_SETTINGS
                if self.table_format == ICEBERG
                else ("warehouse",)
            )
        if missing := [
            ENV_PREFIX + name.upper()
            for name in dict.fromkeys(names)
            if not getattr(self, name)
        ]:
            raise SettingsError(f"This job needs {', '.join(missing)}.")

    def spark_settings(self) -> dict[str, str]:
        """Return the Spark config for the Iceberg REST catalog, if used. The catalog vends storage credentials."""
        if self.table_format != ICEBERG:
            return {}
        uri = self.catalog_uri.rstrip("/")
        catalog_key = f"spark.sql.catalog.{ICEBERG_CATALOG}"
        properties = {
            "type": "rest",
            "uri": uri,
            "oauth2-server-uri": self.catalog_token_uri or f"{uri}/v1/oauth/tokens",
            "warehouse": self.catalog_name,
            "scope": self.catalog_scope,
            "header.X-Iceberg-Access-Delegation": "vended-credentials",
            "credential": f"{self.catalog_client_id}:{self.catalog_client_secret}",
            **dict(parse_qsl(self.catalog_options)),
        }
        return {
            "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
            "spark.redaction.regex": "(?i)secret|password|token|access[.]?key|credential",
            catalog_key: "org.apache.iceberg.spark.SparkCatalog",
            **{f"{catalog_key}.{name}": value for name, value in properties.items()},
        }

    @property
    def table_name(self) -> str:
        name = f"{self.raw_namespace}.{self.table}"
        return f"{ICEBERG_CATALOG}.{name}" if self.table_format == ICEBERG else name

    @property
    def table_checkpoint(self) -> str:
        return f"{self.checkpoints}/tables/{self.raw_namespace}/{self.table}"

    @property
    def upkeep_lease(self) -> str:
        return f"{self.checkpoints}/upkeep/{self.raw_namespace}/{self.table}"

    def raw_location(self, table: str) -> str | None:
        """Return a Parquet table's path in the raw namespace, or None for Iceberg, whose catalog manages locations."""
        return (
            None
            if self.table_format == ICEBERG
            else f"{self.warehouse}/{self.raw_namespace}/tables/{table}"
        )

    def open_broker(self) -> Broker:
        """Return a Kafka broker for ``kafka://host:port[,host:port]``, otherwise a directory-backed broker."""
        options = dict(parse_qsl(self.broker_options))
        if self.broker.startswith(KAFKA_SCHEME):
            return KafkaBroker(self.broker.removeprefix(KAFKA_SCHEME), options)
        return FolderBroker(self.broker, options)

    def open_lake(self, spark: SparkSession) -> Lake:
        partition_cols = tuple(self.lake_folders.split(","))
        return Lake(
            spark,
            self.lake,
            f"{self.checkpoints}/lake",
            self.lake_format,
            partition_cols,
        )

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, f"{self.warehouse}/{self.namespace}", self.namespace)

    def open_table(self, spark: SparkSession) -> DayTable:
        if self.table_format == ICEBERG:
            return IcebergDayTable(spark, self.table_name)
        table = ParquetDayTable(spark, self.table_name, self.raw_location(self.table))
        if table.exists():
            table.publish()
        return table
