"""Small synthetic versions of the ten tables, populated with edge cases.

They cover skewed keys, exact duplicates, ties, NaN, signed zeros, empty and quoted strings, non-BMP
Unicode characters, and all-null columns. Each label can be learned from one of the features.
"""

import csv
import io
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from twofold.datasets import (
    CARE_SITUATION,
    PASSENGER_FIELDS,
    PATIENT_FIELDS,
    STUDENT_FIELDS,
)

NAN = float("nan")
TIMES = [
    datetime(2024, 1, 31, 23, 59, 59),
    datetime(2024, 2, 1),
    datetime(2025, 12, 31),
]
LABELS = [0, 0, 0, 1, 1, 1, 9, None]
VALUE_POOLS = {
    "int": [None, -3, 0, 0, 0, 1, 1, 2, 17, 120],
    "double": [None, NAN, 0.0, -0.0, 1e-7, -2.5, 18.25, 18.25, 31.0, 1e4],
    "boolean": [None, True, False],
    "string": [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "ß",
        "ss",
        "é",
        "it's",
        'x;"y",\nz',
        "${x}\\",
        "NA ",
    ],
    "wide string": [
        "\N{FULLWIDTH TILDE}",
        "\N{MUSICAL SYMBOL G CLEF}",
        "Dropout",
        "Dropout",
        None,
    ],
    "timestamp": [None, *TIMES],
    "array": [None, None, [], [0.5], [0.5, None], [0.5, NAN], [1.0, 0.0], [1.0, -0.0]]
    + [[1 - eighths / 8, eighths / 8] for eighths in range(9)],
}
TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "array": pa.list_(pa.float64()),
}


def write_edge_case_tables(output_dir, seed=0):
    """Write all ten tables to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)

    def generate_table(n_rows, key_col, fields, **pools):
        columns = (
            {key_col: pa.array(rng.sample(range(n_rows), n_rows))} if key_col else {}
        )
        for name, dtype in fields.items():
            dtype = (
                "int" if dtype == "bigint" and "id" not in name.split("_") else dtype
            )
            pool = pools.get(name) or VALUE_POOLS.get(dtype, VALUE_POOLS["int"])
            columns.setdefault(
                name, pa.array(rng.choices(pool, k=n_rows), TYPES[dtype])
            )
        return pa.table(columns)

    def with_predictive_feature(table, feature_col, label_col, positive_label):
        signal = [
            8 * (label == positive_label) + rng.randrange(9)
            for label in table[label_col].to_pylist()
        ]
        col_index = table.column_names.index(feature_col)
        return table.set_column(
            col_index, feature_col, pa.array([None, *signal[1:]], pa.int32())
        )

    situation_ids = [*range(140, 200), *[170] * 30]
    feature_fields = dict(list(PATIENT_FIELDS.items())[:17])
    sparse_pools = {
        "z": [0, None],
        "f": [None],
        "patient_mental_condition": [None],
        "unnamed_18": [NAN],
    }
    patients = generate_table(
        150, CARE_SITUATION, PATIENT_FIELDS, survived_1_year=LABELS, **sparse_pools
    )
    passengers = generate_table(
        150, "passengerid", PASSENGER_FIELDS, survived=[0, 0, 1, 1, None]
    )
    students = generate_table(
        150, "student_id", STUDENT_FIELDS, target=VALUE_POOLS["wide string"]
    )
    tables = {
        "patients": with_predictive_feature(
            patients, "patient_age", "survived_1_year", 1
        ),
        "admissions": generate_table(
            150,
            "record_id",
            feature_fields | {"recorded_at": "timestamp", "received_at": "timestamp"},
            id_patient_care_situation=situation_ids,
            received_at=TIMES,
            patient_smoker=["a", "unseen", None],
            z=[0, 1],
        ),
        "followups": generate_table(
            150,
            None,
            {
                CARE_SITUATION: "bigint",
                "reported_at": "timestamp",
                "survived_1_year": "int",
            },
            id_patient_care_situation=situation_ids,
            survived_1_year=LABELS,
        ),
        "passengers": with_predictive_feature(passengers, "pclass", "survived", 1).take(
            [*range(150), *[0] * 75]
        ),
        "students": with_predictive_feature(
            students, "units_approved", "target", "Dropout"
        ),
        "model_scores": generate_table(
            400,
            "score_id",
            {
                "model_id": "bigint",
                "fold": "int",
                CARE_SITUATION: "bigint",
                "label": "int",
            }
            | {
                "probability": "array",
                "raw_prediction": "array",
                "scored_at": "timestamp",
            },
            model_id=[*range(1, 9), 1, 1, 1, 1],
            fold=range(-1, 5),
            id_patient_care_situation=situation_ids,
            label=LABELS,
            scored_at=TIMES,
        ),
        "model_setups": generate_table(
            7,
            "model_id",
            {"family": "string", "settings": "string"},
            family=["tree", "Tree"],
        ),
    }
    tables["passenger_files"] = _to_csv_file_table(tables["passengers"], ",")
    tables["student_files"] = _to_csv_file_table(
        tables["students"].drop(["student_id"]), ";"
    )
    tables["patient_files"] = _to_csv_file_table(tables["patients"], ",", "latin-1")
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")


def _to_csv_file_table(table, delimiter, encoding=None):
    records = [list(row.values()) for row in table.to_pylist()]
    ragged_rows = [records[0][:3], [], [*records[1], None]]
    contents = [""]
    duplicate_file = (records[50:], "\n")
    for file_rows, line_terminator in (
        ([], "\n"),
        (ragged_rows + records[:50], "\r\n"),
        duplicate_file,
        duplicate_file,
    ):
        buffer = io.StringIO()
        writer = csv.writer(buffer, delimiter=delimiter, lineterminator=line_terminator)
        writer.writerows([table.column_names, *file_rows])
        contents.append(buffer.getvalue())
    return pa.table(
        {
            "file_id": range(len(contents)),
            "file_name": ["an export.csv"] * len(contents),
            "content": [
                text.encode(encoding) if encoding else text for text in contents
            ],
        }
    )
