"""Pipeline settings, read from the session's ``spark.claimhouse.*`` configuration."""

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import SparkSession

from claimhouse.sinks.database import Database
from claimhouse.storage import create_scratch_folder

PREFIX = "spark.claimhouse."

# Default run date for named queries, fixed so that their results can be compared over time.
QUERY_RUN_DATE = date(2024, 5, 2)


@dataclass(frozen=True)
class Settings:
    """Storage locations and output options for a pipeline run.

    Attributes:
        root: Directory or URI that contains ``inbound``, ``outbound``, ``checkpoint`` and ``reports``.
        run_date: Processing date recorded in the silver layer.
        database: Target database for table loads. If None, only files are written.
        json_lines: Whether inbound files are JSON Lines rather than one JSON document each.
        single_file: Whether to publish bronze, silver and the gold claim rows as one named file each.
        salt: Secret prepended to every identifier before hashing.
        gold_source: The layer that gold is computed from, 'bronze' or 'silver'.
        retention_month: Any date in the month whose retention rate is reported.
    """

    root: str
    run_date: date = field(default_factory=date.today)
    database: Database | None = None
    json_lines: bool = False
    single_file: bool = False
    salt: str = field(default="", repr=False)
    gold_source: str = "bronze"
    retention_month: date = date(2023, 3, 1)

    def __post_init__(self) -> None:
        if self.gold_source not in ("bronze", "silver"):
            raise ValueError(
                f"Gold is computed from 'bronze' or 'silver', not {self.gold_source!r}."
            )

    @property
    def inbound(self) -> str:
        """Path to the landing directory for JSON files."""
        return f"{self.root}/inbound"

    @property
    def incremental_bronze(self) -> str:
        """Path to the incrementally loaded bronze table and its ingestion ledger."""
        return f"{self.root}/incremental"

    @property
    def monthly_bronze(self) -> str:
        """Path to the bronze table partitioned by sale month."""
        return f"{self.root}/bronze_by_month"

    @property
    def record_store(self) -> str:
        """Path to the table of current records that the feed is merged into."""
        return f"{self.root}/records"

    @property
    def claim_figures(self) -> str:
        """Path to the per-policy claim KPIs for the current records."""
        return f"{self.root}/claim_kpis"

    @property
    def retention_months(self) -> tuple[date, date]:
        """A date in the previous month and a date in the reporting month."""
        return (
            self.retention_month.replace(day=1) - timedelta(days=1),
            self.retention_month,
        )

    @classmethod
    def from_session(cls, spark: SparkSession, **defaults: object) -> "Settings":
        """Load settings from the session configuration, using ``defaults`` for any that are not set."""
        conf = {
            key.removeprefix(PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(PREFIX)
        }
        jdbc_options = {
            key.removeprefix("jdbc."): conf.pop(key)
            for key in list(conf)
            if key.startswith("jdbc.")
        }
        if unknown_keys := sorted(conf.keys() - _OPTIONS.keys()):
            raise ValueError(
                f"Unknown settings under {PREFIX}*: {', '.join(unknown_keys)}"
            )
        values = defaults | {
            name: parse(conf[key])
            for key, (name, parse) in _OPTIONS.items()
            if key in conf
        }
        if jdbc_options:
            values["database"] = Database(spark, jdbc_options)
        if "root" not in values:
            raise ValueError(
                f"Set {PREFIX}root to the folder that holds the inbound files."
            )
        return cls(**values)


def query_settings(spark: SparkSession) -> Settings:
    """Load settings for a named query, using a new scratch directory unless a root is configured."""
    return Settings.from_session(
        spark, root=create_scratch_folder(spark, "run"), run_date=QUERY_RUN_DATE
    )


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"Expected true or false, not {text!r}.")
    return text.lower() == "true"


# Spark redacts the value of any key that contains "secret" or "password" in its logs.
_OPTIONS = {
    "root": ("root", str),
    "runDate": ("run_date", date.fromisoformat),
    "jsonLines": ("json_lines", _parse_bool),
    "singleFile": ("single_file", _parse_bool),
    "secretSalt": ("salt", str),
    "goldSource": ("gold_source", str),
    "retentionMonth": (
        "retention_month",
        lambda month: date.fromisoformat(f"{month}-01"),
    ),
}
