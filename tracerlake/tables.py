"""The six warehouse tables: columns, required columns, defaults and layout.

Column order is the warehouse's declared order. Loads decode against these
definitions, ``sinks.provision_tables`` creates them, and the not-null checks
read ``required`` from here. No key is declared for any table, so no operator
may assume that a key is unique.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ENVIRONMENTS = ("production", "development", "testing")

# Default kinds for columns the warehouse fills when a load omits them.
NOW = "now"
TRUE = "true"
ENV = "env"


@dataclass(frozen=True)
class TableDef:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ("environment",)
    cluster_by: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


L, S, B, TS = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType()

HCO_DETAILS = TableDef(
    "hco_details",
    (("hco_id", L), ("site_id", L), ("site_name", S), ("zip", S), ("state", S),
     ("city", S), ("address", S), ("organization_type", S),
     ("accreditation_status", S), ("created_at", TS), ("last_updated", TS),
     ("environment", S)),
    required=("hco_id", "site_id", "site_name", "created_at", "last_updated",
              "environment"),
    defaults={"created_at": NOW, "last_updated": NOW, "environment": ENV},
    cluster_by=("environment", "last_updated"),
)

PROGRAMS = TableDef(
    "programs",
    (("program_id", L), ("program_name", S), ("program_description", S),
     ("is_active", B), ("created_at", TS), ("last_updated", TS),
     ("environment", S)),
    required=("program_id", "program_name", "is_active", "created_at",
              "last_updated", "environment"),
    defaults={"is_active": TRUE, "created_at": NOW, "last_updated": NOW,
              "environment": ENV},
    cluster_by=("environment",),
)

TRACER_DETAILS = TableDef(
    "tracer_details",
    (("site_id", L), ("program_id", L), ("tracer_id", L), ("category_name", S),
     ("tracer_name", S), ("tracer_status", S), ("tracer_type", S),
     ("is_locked_system_tracer", B), ("tracer_instructions", S),
     ("updated_by_fullname", S), ("updated_by_email", S), ("created_at", TS),
     ("last_updated", TS), ("environment", S)),
    required=("site_id", "program_id", "tracer_id", "category_name",
              "tracer_name", "tracer_status", "tracer_type",
              "is_locked_system_tracer", "updated_by_fullname",
              "updated_by_email", "created_at", "last_updated", "environment"),
    defaults={"created_at": NOW, "last_updated": NOW, "environment": ENV},
    cluster_by=("environment", "last_updated"),
)

OBSERVATION_HEADERS = TableDef(
    "observation_headers",
    (("tracer_id", L), ("observation_id", L), ("observation_title", S),
     ("contracted_service", S), ("survey_team", S), ("staff_interviewed", S),
     ("medical_staff_involved", S), ("location", S), ("equipment_observed", S),
     ("unique_identifier", S), ("total_completed_observations", L),
     ("observation_note", S), ("observation_status", S), ("department", S),
     ("department_level_2", S), ("department_level_3", S),
     ("observation_date", TS), ("last_updated", TS),
     ("updated_by_fullname", S), ("updated_by_email", S), ("environment", S)),
    required=("tracer_id", "observation_id", "observation_title",
              "total_completed_observations", "observation_status",
              "department", "observation_date", "last_updated",
              "updated_by_fullname", "updated_by_email", "environment"),
    defaults={"environment": ENV},
    partition_by=("environment", "observation_day"),
    cluster_by=("environment", "last_updated"),
)

# The summary and answer tables are declared only by their load schemas, which
# have no required columns; every table carries the tenant column.
OBSERVATION_SUMMARY = TableDef(
    "observation_summary",
    (("site_id", L), ("hco_id", L), ("program_id", L), ("site_name", S),
     ("program_name", S), ("has_active_license", B), ("observations_found", L),
     ("updated_from", TS), ("updated_thru", TS), ("environment", S)),
)

OBSERVATION_DETAILS = TableDef(
    "observation_details",
    (("observation_id", L), ("question_id", L), ("additional_information", S),
     ("multiple_choices", S), ("numerator", L), ("denominator", L),
     ("is_not_applicable", B), ("question_response", S), ("environment", S)),
)

ALL_TABLES = {t.name: t for t in (
    PROGRAMS, HCO_DETAILS, TRACER_DETAILS, OBSERVATION_SUMMARY,
    OBSERVATION_HEADERS, OBSERVATION_DETAILS)}

# Columns a summary page element may carry, in load order.
SUMMARY_LOAD_FIELDS = tuple(OBSERVATION_SUMMARY.names[:-1])
# Columns a details response header element may carry: all but the tenant.
HEADER_LOAD_FIELDS = tuple(OBSERVATION_HEADERS.names[:-1])
# Columns a details response answer element may carry, in load order.
ANSWER_LOAD_FIELDS = tuple(OBSERVATION_DETAILS.names[:-1])

# Header columns the short details load omits, with the values a details
# ingest fills in when an element does not carry them at all.
HEADER_FILL_VALUES = {
    "total_completed_observations": 0,
    "observation_status": "unknown",
    "department": "unknown",
    "updated_by_fullname": "unknown",
    "updated_by_email": "unknown",
}
