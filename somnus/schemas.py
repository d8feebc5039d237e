"""Declared schemas of the landing and raw tables, with their load rules.

The raw layer stores what the loaders receive, typed.  Each table lists its
columns in order, the columns that must not be null, the maximum text length
of each bounded column, and (for incremental sources) the column whose
largest loaded value is the load mark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
L = T.LongType()
F64 = T.DoubleType()
B = T.BooleanType()


def struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class RawTable:
    """How one source lands in the raw layer."""

    name: str
    columns: tuple            # ((name, spark type), ...) as delivered, in order
    not_null: tuple           # columns that must hold a value
    max_length: dict          # column -> maximum length in characters
    mark_column: str | None = None   # incremental sources only
    stamp_column: str = "_ingested_at"
    dropped: tuple = ()       # delivered columns that are not stored
    score_columns: tuple = ()  # floating columns whose NaN becomes null
    temporal_text: dict = field(default_factory=dict)  # column -> type parsed from ISO text

    @property
    def landing_schema(self) -> T.StructType:
        return struct(self.columns)

    @property
    def stored_columns(self) -> list:
        return [(n, self.temporal_text.get(n, t)) for n, t in self.columns if n not in self.dropped]

    @property
    def raw_schema(self) -> T.StructType:
        return struct(self.stored_columns + [(self.stamp_column, TS)])

    @property
    def id_column(self) -> str:
        return self.columns[0][0]


CLINICS = RawTable(
    name="clinics",
    columns=(("clinic_id", S), ("clinic_name", S), ("city", S), ("province", S)),
    not_null=("clinic_id", "clinic_name"),
    max_length={"clinic_id": 10, "clinic_name": 100, "city": 50, "province": 50},
    stamp_column="loaded_at",
)

CLINICIANS = RawTable(
    name="clinicians",
    columns=(("clinician_id", S), ("first_name", S), ("last_name", S), ("specialty", S),
             ("clinic_id", S)),
    not_null=("clinician_id",),
    max_length={"clinician_id": 36, "first_name": 50, "last_name": 50, "specialty": 100,
                "clinic_id": 10},
    stamp_column="loaded_at",
)

PATIENTS = RawTable(
    name="patients",
    columns=(("patient_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", D),
             ("gender", S), ("email", S), ("phone", S), ("clinic_id", S), ("is_active", B),
             ("created_at", TS), ("updated_at", TS)),
    not_null=("patient_id",),
    max_length={"patient_id": 36, "first_name": 50, "last_name": 50, "gender": 10,
                "email": 150, "phone": 30, "clinic_id": 10},
    mark_column="updated_at",
)

APPOINTMENTS = RawTable(
    name="appointments",
    columns=(("appointment_id", S), ("patient_id", S), ("clinic_id", S), ("clinician_id", S),
             ("appointment_date", D), ("appointment_type", S), ("status", S),
             ("duration_minutes", L), ("notes", S), ("created_at", TS)),
    not_null=("appointment_id",),
    max_length={"appointment_id": 36, "patient_id": 36, "clinic_id": 10, "clinician_id": 36,
                "appointment_type": 50, "status": 20},
    mark_column="created_at",
    dropped=("notes",),
)

SLEEP_STUDIES = RawTable(
    name="sleep_studies",
    columns=(("study_id", S), ("patient_id", S), ("clinic_id", S), ("clinician_id", S),
             ("study_date", D), ("study_type", S), ("status", S), ("ahi_score", F64),
             ("odi_score", F64), ("spo2_nadir", F64), ("report_generated_at", TS),
             ("created_at", TS)),
    not_null=("study_id",),
    max_length={"study_id": 36, "patient_id": 36, "clinic_id": 10, "clinician_id": 36,
                "study_type": 30, "status": 20},
    mark_column="created_at",
    score_columns=("ahi_score", "odi_score", "spo2_nadir"),
)

CLINICIAN_NOTES = RawTable(
    name="clinician_notes",
    columns=(("note_id", S), ("patient_id", S), ("clinician_id", S), ("appointment_id", S),
             ("note_date", S), ("note_type", S), ("content", S), ("created_at", TS)),
    not_null=("note_id",),
    max_length={"note_id": 36, "patient_id": 36, "clinician_id": 36, "appointment_id": 36,
                "note_type": 50, "content": 4000},
    mark_column="created_at",
    temporal_text={"note_date": TS},
)

BILLING = RawTable(
    name="billing",
    columns=(("billing_id", S), ("patient_id", S), ("clinic_id", S), ("appointment_id", S),
             ("service_date", D), ("service_code", S), ("service_description", S),
             ("amount", F64), ("insurance_provider", S), ("billing_status", S),
             ("billing_month", S), ("created_at", TS)),
    not_null=("billing_id",),
    max_length={"billing_id": 36, "patient_id": 36, "clinic_id": 10, "appointment_id": 36,
                "service_code": 10, "service_description": 100, "insurance_provider": 100,
                "billing_status": 20, "billing_month": 7},
    score_columns=("amount",),
)

INGESTION_LOG_SCHEMA = struct((
    ("log_id", L), ("source_name", S), ("file_name", S), ("rows_ingested", L),
    ("ingested_at", TS), ("status", S), ("error_message", S)))

# Sources in the order a scheduled run loads them.
INCREMENTAL_SOURCES = (PATIENTS, APPOINTMENTS, SLEEP_STUDIES, CLINICIAN_NOTES)
SCHEDULED_SOURCES = INCREMENTAL_SOURCES + (BILLING,)
LOOKUP_SOURCES = (CLINICS, CLINICIANS)
ALL_SOURCES = LOOKUP_SOURCES + SCHEDULED_SOURCES
BY_NAME = {t.name: t for t in ALL_SOURCES}

DELIVERY_COLUMN = "received_at"
