"""CDC source table definitions and schemas for all inputs."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column of a source table.

    `title` is the column name used in CSV headers and history tables; the database lowercases
    it. `max_length` is the maximum length of a string column, in characters.
    """

    title: str
    type: str = "string"
    max_length: int | None = None

    @property
    def name(self) -> str:
        return self.title.lower()


@dataclass(frozen=True)
class SourceTable:
    """A source table for change data capture (CDC). Its first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    namespace: str = "public"
    server: str = "crm"

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def topic(self) -> str:
        return f"{self.server}.{self.qualified_name}"


# The two CDC source tables. Column order, types and length limits match the database.
CUSTOMERS = SourceTable(
    "person_churn_history",
    (
        Field("customerID", max_length=20),
        Field("gender", max_length=10),
        Field("SeniorCitizen", "int"),
        Field("Partner", max_length=50),
        Field("Dependents", max_length=50),
        Field("tenure", "int"),
        Field("PhoneService", max_length=50),
        Field("MultipleLines", max_length=50),
        Field("InternetService", max_length=100),
        Field("OnlineSecurity", max_length=100),
        Field("OnlineBackup", max_length=100),
        Field("DeviceProtection", max_length=100),
        Field("TechSupport", max_length=100),
        Field("StreamingTV", max_length=100),
        Field("StreamingMovies", max_length=100),
        Field("Contract", max_length=50),
        Field("PaperlessBilling", max_length=50),
        Field("PaymentMethod", max_length=100),
        Field("MonthlyCharges", "int"),
        Field("TotalCharges", "int"),
        Field("Churn", max_length=10),
    ),
)
IDENTITIES = SourceTable(
    "person_identity",
    (
        Field("id", "bigint"),
        Field("login_date", "date"),
        Field("first_name", max_length=30),
        Field("last_name", max_length=30),
        Field("address", max_length=255),
        Field("active", "boolean"),
    ),
)
CAPTURED_TABLES = (CUSTOMERS, IDENTITIES)
CAPTURED_TOPICS = tuple(table.topic for table in CAPTURED_TABLES)
PREDICTION_TOPIC = f"{CUSTOMERS.name}_predicted"

RECORD_SCHEMA = (
    "record_key binary, record_value binary, topic string, partition_no int, "
    "record_offset bigint, record_ts timestamp, ts_type int"
)
_LABELS_TYPE = "map<string,string>"
_MATCHERS_TYPE = "array<struct<label_name string, op string, operand string>>"
_READINGS_SCHEMA = (
    "target_id bigint, read_ts timestamp, is_bean boolean, raw_name string, "
    f"label_map {_LABELS_TYPE}, reading double"
)

TABLE_SCHEMAS: Mapping[str, str] = {
    "churn_base": CUSTOMERS.schema,
    "churn_live": CUSTOMERS.schema,
    "churn_train": CUSTOMERS.schema,
    "identity_base": IDENTITIES.schema,
    "churn_csv": "file_name string, line_no bigint, line_text string",
    "change_records": RECORD_SCHEMA,
    "metric_samples": (
        f"target_id bigint, metric string, metric_type string, label_map {_LABELS_TYPE}, "
        "reading double, sample_ts timestamp"
    ),
    "scrape_targets": f"target_id bigint, scrape_job string, label_map {_LABELS_TYPE}",
    "raw_readings": _READINGS_SCHEMA,
    "live_readings": _READINGS_SCHEMA,
    "naming_rules": (
        "rule_no bigint, bean_regex string, name_template string, metric_type string, "
        "label_templates array<struct<label_name string, label_value string>>"
    ),
    "alert_rules": (
        f"alert string, shape string, metric string, matchers {_MATCHERS_TYPE}, "
        f"other_metric string, other_matchers {_MATCHERS_TYPE}, by_label string, window_s int, "
        "comparison string, threshold double, for_s int, severity string, summary string, "
        "description string"
    ),
    "container_logs": (
        "file_id bigint, byte_offset bigint, host_name string, agent_id string, "
        "file_path string, raw_line string"
    ),
}
