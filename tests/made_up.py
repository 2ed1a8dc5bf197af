"""Small input tables that cover the edge cases their schemas allow.

All employees, runs and malformed lines are synthetic test data. Most tables are skewed so that one
row or one key accounts for about a third of all rows.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from tabwarden.attrition import CODED_FEATURES, STAFF
from tests.support import Record

NAN = math.nan
START = datetime(2025, 1, 27)
STAFF_COLUMNS = ["employee_number", "attrition", *STAFF.features]

# Strings that differ only in case, whitespace or Unicode normalization, or that could break
# generated SQL. The last two sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    "Sales",
    "sales",
    "Sales ",
    "",
    "Unknown",
    "R&D",
    "it's `a.b`",
    'back\\slash, "${x}"',
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff21",
    "\U0001f600",
]


def make_tables(seed: int = 0) -> dict[str, list[Record]]:
    rng = Random(seed)
    tables = {
        "staff": staff(rng),
        "export_lines": export_lines(rng),
        "live_rows": live_rows(rng),
        "outcomes": outcomes(rng),
        "predictions": predictions(rng),
        "drift_snapshots": drift_snapshots(rng),
        **make_run_history(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def features(rng: Random, shift: int = 0) -> Record:
    row = {name: float(rng.randint(0, 30) + shift) for name in STAFF.numeric}
    row |= {name: rng.choice(TEXTS[: 9 + shift]) for name in STAFF.categorical}
    row |= {name: rng.choice([-1, 2, 3, 10 + shift]) for name in CODED_FEATURES}
    row |= {
        "age": float(rng.randint(16, 63)),
        "daily_rate": rng.choice([0.0, -0.0, -5.5, 102.0, 1499.0, 1e-30, 1e12]),
        "employee_count": 0.1,
        "monthly_income": rng.choice(
            [round(rng.lognormvariate(8.4, 1), 2)] * 12 + [-1.0, 3000.0, 15000.0]
        ),
        "monthly_rate": 4096 + rng.random(),
        "gender": rng.choice(TEXTS[-2:]),
        "over18": "Y",
        "over_time": rng.choice(["Yes", "No"]),
    }
    for name in rng.sample(STAFF.features, rng.choice([0, 0, 4])):
        row[name] = rng.choice([None, NAN]) if name in STAFF.numeric else None
    return row


def staff(rng: Random) -> list[Record]:
    rows = []
    for i in range(300):
        row = {"employee_number": i, "attrition": rng.choice(["Yes", "No", "No", None])}
        missing_values = {
            "hourly_rate": NAN,
            "standard_hours": None,
            "marital_status": None,
        }
        rows.append(row | features(rng) | missing_values | {"work_life_balance": None})
    rows[-1]["standard_hours"] = 80.0
    near_duplicates = [
        rows[i] | {"employee_number": 900 + i, "hourly_rate": None} for i in range(10)
    ]
    return with_skewed_duplicates(rows + near_duplicates)


def live_rows(rng: Random) -> list[Record]:
    rows = []
    for request_id in range(300):
        observed_at = START + timedelta(
            days=rng.randint(0, 70), hours=rng.choice([0, 23])
        )
        row = {
            "request_id": request_id,
            "employee_number": rng.choice([None, *[2000] * 30, *range(2001, 2060)]),
            "site_code": rng.choice([None, "Unknown", "north", "North", "south"]),
            "observed_at": None if rng.random() < 0.05 else observed_at,
            "received_at": observed_at
            + timedelta(hours=rng.choice([-1, 1, 24, 25, 900])),
            **features(rng, shift=3 * (observed_at.month > 2)),
            "years_with_curr_manager": None,
            "education_field": None,
        }
        rows.append(
            row | ({"age": NAN, "job_role": None} if observed_at.month == 3 else {})
        )
    return with_skewed_duplicates(rows)


def outcomes(rng: Random) -> list[Record]:
    return with_skewed_duplicates(
        [
            {
                "outcome_id": outcome_id,
                "employee_number": rng.choice([*[2000] * 30, *range(2001, 2070)]),
                "attrition": rng.choice(["Yes", "No", "No", "yes", None]),
                "known_at": START + timedelta(days=5 * rng.randint(-2, 42)),
            }
            for outcome_id in range(200)
        ]
    )


def predictions(rng: Random) -> list[Record]:
    score_generators = {
        "busy": lambda label: round(rng.betavariate(1 + 4 * label, 5 - 4 * label), 3),
        "crowded": lambda label: 0.5 + 1e-9 * (label + 2 * rng.random()),
        "edgy": lambda label: rng.choice(
            [-0.5, -0.0, 0.0, 0.05, 0.3, 0.7, 1.0, 1.5, NAN, None]
        ),
        "flat": lambda label: 0.25,
        "blind": lambda label: None,
        "one class": lambda label: rng.random(),
    }
    rows = []
    for prediction_id in range(700):
        run_id = rng.choice([*score_generators, "busy", "busy"])
        label = 0 if run_id == "one class" else rng.choice([0, 0, 1])
        rows.append(
            {
                "prediction_id": prediction_id,
                "run_id": run_id,
                "employee_number": rng.choice([None, 5, 5, 5000, rng.randrange(300)]),
                "scored_at": START + timedelta(days=40 * rng.randint(0, 9)),
                "y_true": rng.choice([label] * 20 + [None, 2]),
                "y_pred": rng.choice([label] * 20 + [1 - label] * 3 + [None, -1]),
                "y_prob": score_generators[run_id](label),
            }
        )
    return with_skewed_duplicates(rows)


def make_run_history(rng: Random) -> dict[str, list[Record]]:
    experiment_names = ["busy", "Busy", "never finished", "no f1", "only NaN", "idle"]
    experiments = [
        {"experiment_id": i, "experiment_name": name, "created_at": START}
        for i, name in enumerate(experiment_names)
    ]
    param_choices = {
        "model_type": ["RF", "LR", "lr", "Unknown"],
        "data_version": ["v1", "v2", ""],
        "C": ["1", "1.0"],
        "c": ["lower case"],
        "max_depth": ["None", "3"],
        "metrics.f1": ["0.5", "-1", "None", "5e-1", " 0.9", "0.9\n", ".9"],
        "metrics.accuracy": ["0.75", "1"],
    }
    runs, params, metrics = [], [], []
    for i in range(150):
        run_id = f"{rng.getrandbits(128):032x}"
        experiment_id = [0, 0, 0, 1, 2, 3, 4, 99][i % 8]
        status = rng.choice(["FINISHED"] * 6 + ["finished", "RUNNING"])
        runs.append(
            {
                "run_id": run_id,
                "experiment_id": experiment_id,
                "run_name": rng.choice([None, *TEXTS]),
                "run_status": "FAILED" if experiment_id == 2 else status,
                "started_at": START,
            }
        )
        for key in rng.sample(list(param_choices), rng.randint(0, len(param_choices))):
            value = rng.choice(param_choices[key])
            params.append({"run_id": run_id, "param_key": key, "param_value": value})
        for name in rng.choices(
            ["f1", "f1", "F1", "accuracy", "recall", "test_size"], k=7
        ):
            value = rng.choice(
                [None, NAN, 0.0, 0.25, 0.5, 0.5, 0.75, round(rng.random(), 2)]
            )
            metrics.append(
                {
                    "run_id": rng.choice([run_id] * 30 + ["unknown"]),
                    "metric_name": name.upper() if experiment_id == 3 else name,
                    "metric_value": NAN if experiment_id == 4 else value,
                    "logged_at": START + timedelta(minutes=rng.randint(0, 2)),
                }
            )
    logs = {
        "run_params": with_skewed_duplicates(params),
        "run_metrics": with_skewed_duplicates(metrics),
    }
    return {"experiments": experiments, "runs": runs, **logs}


def drift_snapshots(rng: Random) -> list[Record]:
    def make_check(feature: str | None) -> Record:
        return {
            "check_type": rng.choice(["value_drift"] * 20 + ["Value_drift", None]),
            "feature": feature,
            "test_name": rng.choice(["ks", None]),
            "threshold": rng.choice([0.05] * 10 + [None, None, 0.5, NAN]),
            "score": rng.choice([0.0, 0.01, 0.05] * 5 + [0.3, None, NAN]),
        }

    feature_names = ["age", "age", "Age", "department", None]
    rows = []
    for snapshot_id in range(150):
        checks = [None, *map(make_check, rng.sample(feature_names, len(feature_names)))]
        rows.append(
            {
                "snapshot_id": snapshot_id,
                "run_id": rng.choice("aaaaabcdefgh"),
                "taken_at": START + timedelta(days=rng.randint(0, 20)),
                "feature_names": rng.choice(
                    [None, [], feature_names[:2], feature_names * 4]
                ),
                "checks": rng.choice([checks] * 20 + [None, []]),
            }
        )
    return with_skewed_duplicates(rows)


def make_export_line(rng: Random, header: list[str], **overrides: str) -> str:
    fields = {name: str(rng.randint(1, 50)) for name in header}
    fields["department"] = rng.choice(
        ["Sales", " padded ", '"a, ""b"""', '"NA"', '""', "none"]
    )
    fields["age"] = rng.choice(["-3.25", "007", '"41"', "", "N/A", "nan", "NULL"])
    return ",".join((fields | overrides)[name] for name in header)


def export_lines(rng: Random) -> list[Record]:
    shuffled_columns = rng.sample([*STAFF_COLUMNS, "note"], len(STAFF_COLUMNS) + 1)
    edge_case_values = {
        "education": ["3.0", "3.5", "-0.0", "2147483647", "2147483648", "three"],
        "monthly_income": ["1e3", " 5", "5.", ".5", "+5", "Infinity", "\u0663"],
        "employee_number": ["", "NA", "9223372036854775807", "9223372036854775808"],
        "job_role": ['"open', 'in"side', '"closed"x', "one,more", "\r", "x" * 20_000],
    }
    header = ",".join(STAFF_COLUMNS)
    edge_case_lines = [None, "", "\r", " ", "1,2,3", header] + [
        make_export_line(rng, STAFF_COLUMNS, **{name: text})
        for name, texts in edge_case_values.items()
        for text in texts
    ]

    def make_lines(columns: list[str], n_rows: int) -> list[str]:
        return [
            ",".join(columns),
            *(make_export_line(rng, columns) for _ in range(n_rows)),
        ]

    files = {
        "large.csv": make_lines(STAFF_COLUMNS, 120) + edge_case_lines * 2,
        "shuffled.csv": make_lines(shuffled_columns, 5),
        "windows.csv": [
            f"\ufeff{header}\r",
            make_export_line(rng, STAFF_COLUMNS) + "\r",
        ],
        "quoted.csv": [
            header.replace("age,", '"age",'),
            make_export_line(rng, STAFF_COLUMNS),
        ],
        "repeated name.csv": [
            f"{header},age",
            make_export_line(rng, STAFF_COLUMNS) + ",old",
        ],
        "no target.csv": make_lines(
            [name for name in STAFF_COLUMNS if name != "attrition"], 2
        ),
        "no number.csv": make_lines(STAFF_COLUMNS[1:], 2),
        "misspelt.csv": make_lines(
            [name.replace("gender", "Gender") for name in STAFF_COLUMNS], 2
        ),
        "broken header.csv": [f'{header},"', make_export_line(rng, STAFF_COLUMNS)],
        "null header.csv": [None, make_export_line(rng, STAFF_COLUMNS)],
        "header only.csv": [header, ""],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        *rows,
        {"file_name": "no first line.csv", "line_no": 2, "line_text": header},
    ]


def person(rng: Random, changed: bool = False) -> tuple[Record, str]:
    """Generate features with missing values and an attrition label learnable from three features.

    ``changed`` simulates drift: numeric features shift upward and long commutes increase attrition.
    """
    row = {name: float(rng.randint(0, 9) + 5 * changed) for name in STAFF.numeric}
    row |= dict.fromkeys(STAFF.categorical, "same") | dict.fromkeys(CODED_FEATURES, 1)
    row |= {
        "age": float(rng.randint(18, 60)),
        "over_time": rng.choice(["Yes", "No"]),
        "job_satisfaction": rng.choice([2, 3, 10]),
        "department": rng.choice(TEXTS[: 4 + changed]),
        "hourly_rate": None,
        "marital_status": None,
    }
    logit = (
        4 * (row["over_time"] == "Yes")
        + 4 * (row["job_satisfaction"] == 2)
        - row["age"] / 8
    )
    logit += 1.5 * (row["distance_from_home"] - 9.5) * changed
    has_attrition = rng.random() < 1 / (1 + math.exp(-logit))
    if rng.random() < 0.3:
        missing_feature = rng.choice(STAFF.features)
        row[missing_feature] = NAN if missing_feature in STAFF.numeric else None
    return row, "Yes" if has_attrition else rng.choice(["No"] * 30 + [None])


def make_learnable_tables() -> dict[str, list[Record]]:
    """Generate training data and eight months of production data that drifts after month two."""
    rng = Random(1)
    tables = {"staff": [], "live_rows": [], "outcomes": []}
    for i in range(1000):
        row, attrition = person(rng)
        tables["staff"].append({"employee_number": i, "attrition": attrition, **row})
    for i in range(1600):
        observed_at = datetime(2025, 1 + i % 8, 15)
        row, attrition = person(rng, changed=observed_at.month > 2)
        timestamps = {
            "observed_at": observed_at if i % 101 else None,
            "received_at": observed_at,
        }
        employee_key = {"employee_number": 5000 + i}
        tables["live_rows"].append(
            {"request_id": i, **employee_key, **timestamps, **row}
        )
        outcome = {"attrition": attrition, "known_at": observed_at + timedelta(days=30)}
        tables["outcomes"].append({"outcome_id": i, **employee_key, **outcome})
    return {name: rows + rows[:21] for name, rows in tables.items()}


def with_skewed_duplicates(rows: list[Record]) -> list[Record]:
    """Duplicate a few rows and repeat the first until it makes up about a third of the table."""
    return rows + rows[1:15] + [rows[0]] * (len(rows) // 2)
