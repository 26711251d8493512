"""Dataset definitions for the built-in jobs: patients, passengers and students."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twofold.operators.labels import binarize_label, filter_labelled
from twofold.operators.merging import get_latest_records
from twofold.operators.roles import ColumnRoles
from twofold.sources.csv import CsvFormat

# Identifier columns and column roles for each dataset. Identifiers are never used as features.
CARE_SITUATION = "id_patient_care_situation"
PATIENT_IDS = (CARE_SITUATION, "patient_id")
CONDITION_FLAGS = ("a", "b", "c", "d", "e", "f", "z")
OVERFLOW_COLUMN_PREFIX = "unnamed"
PATIENTS = ColumnRoles(
    label="survived_1_year",
    numeric=(
        "diagnosed_condition",
        "patient_age",
        "patient_body_mass_index",
        *CONDITION_FLAGS,
        "number_of_prev_cond",
    ),
    categorical=(
        "treated_with_drugs",
        "patient_smoker",
        "patient_rural_urban",
        "patient_mental_condition",
    ),
    key=(CARE_SITUATION,),
    upper_case=("treated_with_drugs",),
)
# The latest admission record for a care situation is the one that sorts highest by these columns.
ADMISSION_ORDER = ("recorded_at", "record_id")

PASSENGER_IDS = ("passengerid", "name", "ticket", "cabin")
PASSENGERS = ColumnRoles(
    label="survived",
    numeric=("pclass", "age", "sibsp", "parch", "fare"),
    categorical=("sex", "embarked"),
    key=("passengerid",),
)

STUDENTS = ColumnRoles(
    label="target",
    numeric=(
        "application_mode",
        "age_at_enrolment",
        "previous_grade",
        "admission_grade",
        "debtor",
        "fees_up_to_date",
        "units_enrolled",
        "units_approved",
        "mean_grade",
        "unemployment_rate",
    ),
    categorical=("course", "attendance"),
    key=("student_id",),
)

PATIENT_CSV = CsvFormat(encoding="latin1")
PASSENGER_CSV = CsvFormat()
STUDENT_CSV = CsvFormat(separator=";")

# The schema of each CSV export, with columns in file order.
PATIENT_FIELDS = {
    CARE_SITUATION: "bigint",
    "diagnosed_condition": "bigint",
    "patient_id": "bigint",
    "treated_with_drugs": "string",
    "patient_age": "bigint",
    "patient_body_mass_index": "double",
    "patient_smoker": "string",
    "patient_rural_urban": "string",
    "patient_mental_condition": "string",
    **dict.fromkeys(CONDITION_FLAGS, "bigint"),
    "number_of_prev_cond": "bigint",
    "survived_1_year": "bigint",
    "unnamed_18": "double",
    "unnamed_19": "string",
    "unnamed_20": "double",
    "unnamed_21": "double",
}
PASSENGER_FIELDS = {
    "passengerid": "bigint",
    "survived": "bigint",
    "pclass": "bigint",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "bigint",
    "parch": "bigint",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
STUDENT_FIELDS = {
    "course": "string",
    "attendance": "string",
    "application_mode": "bigint",
    "age_at_enrolment": "bigint",
    "previous_grade": "double",
    "admission_grade": "double",
    "debtor": "bigint",
    "fees_up_to_date": "bigint",
    "scholarship": "boolean",
    "units_enrolled": "bigint",
    "units_approved": "bigint",
    "mean_grade": "double",
    "unemployment_rate": "double",
    "target": "string",
}


def with_dropout_label(students: DataFrame) -> DataFrame:
    """Binarize the target column: 1 for an exact match on 'Dropout', otherwise 0."""
    return binarize_label(students, STUDENTS.label, "Dropout", output=STUDENTS.label)


def admissions_with_outcome(admissions: DataFrame, followups: DataFrame) -> DataFrame:
    """Inner join the latest admission for each care situation to its reported one-year outcome.

    Uses the latest follow-up with a valid label. If timestamps tie, a reported death takes priority.
    """
    key, label = [CARE_SITUATION], PATIENTS.label
    outcomes = get_latest_records(
        filter_labelled(followups, label), key, ["reported_at", f"-{label}"]
    )
    return get_latest_records(admissions, key, ADMISSION_ORDER).join(
        outcomes.select(*key, label), key
    )
