"""Default dataset spec, metric thresholds and model configurations for the jobs."""

from __future__ import annotations

from tabwarden.drift.shifts import AddNoise, Multiply, Overwrite
from tabwarden.models.suite import Suite
from tabwarden.spec import DatasetSpec

# The staff extract: its features in table order and its validation rules.
STAFF = DatasetSpec(
    table="staff",
    target="attrition",
    positive_value="Yes",
    key=("employee_number",),
    numeric_columns=(
        "age",
        "daily_rate",
        "distance_from_home",
        "employee_count",
        "hourly_rate",
        "monthly_income",
        "monthly_rate",
        "num_companies_worked",
        "percent_salary_hike",
        "standard_hours",
        "total_working_years",
        "training_times_last_year",
        "years_at_company",
        "years_in_current_role",
        "years_since_last_promotion",
        "years_with_curr_manager",
    ),
    categorical_columns=(
        "business_travel",
        "department",
        "education",
        "education_field",
        "environment_satisfaction",
        "gender",
        "job_involvement",
        "job_level",
        "job_role",
        "job_satisfaction",
        "marital_status",
        "over18",
        "over_time",
        "performance_rating",
        "relationship_satisfaction",
        "stock_option_level",
        "work_life_balance",
    ),
    features_to_drop=("employee_number",),
    test_size=0.2,
    random_state=75,
    expected_columns=(
        "age",
        "attrition",
        "business_travel",
        "department",
        "distance_from_home",
        "employee_number",
        "monthly_income",
        "over_time",
        "total_working_years",
    ),
    target_values=("Yes", "No"),
    ranges={
        "age": (18, 60),
        "daily_rate": (102, 1499),
        "distance_from_home": (1, 29),
        "monthly_income": (1009, 19999),
        "percent_salary_hike": (11, 25),
        "total_working_years": (0, 40),
    },
)

# Categorical features stored as integer codes; the others are strings.
CODED_FEATURES = (
    "education",
    "environment_satisfaction",
    "job_involvement",
    "job_level",
    "job_satisfaction",
    "performance_rating",
    "relationship_satisfaction",
    "stock_option_level",
    "work_life_balance",
)

# Minimum test metrics required to release a model. None reports a metric without enforcing it.
THRESHOLDS = {"accuracy": 0.84, "f1": 0.35, "precision": None, "recall": 0.30}

# Features grouped by source, since they would be lost or withheld together.
FEATURE_GROUPS = {
    "none": (),
    "pay": (
        "daily_rate",
        "hourly_rate",
        "monthly_income",
        "monthly_rate",
        "percent_salary_hike",
    ),
    "survey": (
        "environment_satisfaction",
        "job_involvement",
        "job_satisfaction",
        "relationship_satisfaction",
        "work_life_balance",
    ),
    "personal": ("age", "gender", "marital_status"),
}

# Simulated workforce drift: higher pay, longer commutes, older, more overtime, more staff in Sales.
SIMULATED_SHIFTS = {
    "monthly_income": Multiply(1.15, 1.45),
    "distance_from_home": AddNoise(mean=4.0, deviation=1.5, at_least=1.0),
    "age": Overwrite(0.2, range(45, 61)),
    "over_time": Overwrite(0.3, ["Yes"]),
    "department": Overwrite(0.2, ["Sales"]),
}

# The sixteen model configurations to compare, and the one selected for release.
SUITE = Suite(
    dataset=STAFF.settings(),
    models={
        "RF": {
            "defaults": {"n_estimators": 100, "max_depth": 10, "metrics": THRESHOLDS},
            "configurations": {
                "baseline": {},
                "shallow_trees": {"max_depth": 5},
                "deep_trees": {"max_depth": 16},
                "more_trees": {"n_estimators": 300},
                "balanced_classes": {"class_weight": "balanced"},
                "wide_search_candidate": {
                    "n_estimators": 500,
                    "max_depth": 12,
                    "class_weight": "balanced",
                },
            },
        },
        "LR": {
            "defaults": {"C": 1.0, "max_iter": 500, "metrics": THRESHOLDS},
            "configurations": {
                "baseline": {},
                "stronger_regularization": {"C": 0.5},
                "weaker_regularization": {"C": 2.0},
                "l1_sparse": {"l1_ratio": 1.0, "max_iter": 1000},
                "balanced_classes": {"class_weight": "balanced"},
            },
        },
        "GB": {
            "defaults": {
                "learning_rate": 0.1,
                "n_estimators": 100,
                "max_depth": 3,
                "metrics": THRESHOLDS,
            },
            "configurations": {
                "baseline": {},
                "slower_learning": {"learning_rate": 0.05, "n_estimators": 250},
                "faster_learning": {"learning_rate": 0.2, "n_estimators": 75},
                "deeper_trees": {"max_depth": 5},
                "subsampled": {"subsample": 0.8, "n_estimators": 150},
            },
        },
    },
    scenarios={
        "comparison": {
            "title": "Model comparison",
            "models": {"RF": [], "LR": [], "GB": []},
        },
        "release": {
            "title": "Release gate",
            "defaults": {"save_local_artifacts": True},
            "models": {"LR": ["weaker_regularization"]},
        },
    },
)
