"""Table schemas, column groups and the employee cleaning rule set.

Only this module and the ``plans`` package know employee column names; the
operators take column names as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The 19 record columns of an employee row, in export order.
RECORD_COLUMNS = [
    "Employee_ID",
    "Name",
    "Age",
    "Gender",
    "Department",
    "Job_Title",
    "Years_Experience",
    "Salary",
    "Performance_Score",
    "Satisfaction_Score",
    "Working_Hours",
    "Overtime_Hours",
    "Projects_Completed",
    "Hire_Date",
    "Last_Promotion_Date",
    "Remote_Work_Days",
    "Training_Hours",
    "Absence_Days",
    "Resigned",
]

_RAW_TYPES = {
    "Employee_ID": T.StringType(),
    "Name": T.StringType(),
    "Age": T.DoubleType(),
    "Gender": T.StringType(),
    "Department": T.StringType(),
    "Job_Title": T.StringType(),
    "Years_Experience": T.LongType(),
    "Salary": T.StringType(),
    "Performance_Score": T.DoubleType(),
    "Satisfaction_Score": T.DoubleType(),
    "Working_Hours": T.DoubleType(),
    "Overtime_Hours": T.DoubleType(),
    "Projects_Completed": T.LongType(),
    "Hire_Date": T.StringType(),
    "Last_Promotion_Date": T.StringType(),
    "Remote_Work_Days": T.LongType(),
    "Training_Hours": T.DoubleType(),
    "Absence_Days": T.DoubleType(),
    "Resigned": T.StringType(),
}

_CLEAN_TYPES = dict(
    _RAW_TYPES,
    Salary=T.DoubleType(),
    Hire_Date=T.DateType(),
    Last_Promotion_Date=T.DateType(),
)

# Raw export: feed position, the 19 record columns as the exporter wrote them,
# then the exporting system and the export time.
RAW_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, _RAW_TYPES[c]) for c in RECORD_COLUMNS]
    + [
        T.StructField("source", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

# A raw export without feed metadata, as a headed CSV file carries it.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(c, _RAW_TYPES[c]) for c in RECORD_COLUMNS])

# Cleaned employee table: the 19 record columns, typed.
CLEAN_SCHEMA = T.StructType([T.StructField(c, _CLEAN_TYPES[c]) for c in RECORD_COLUMNS])

FEATURE_COLUMNS = [
    "Tenure_Years",
    "Never_Promoted",
    "Promotion_Waiting_Time",
    "Overtime_Percentage",
    "Age_Group",
    "Total_Workload",
]

FEATURE_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields)
    + [
        T.StructField("Tenure_Years", T.LongType()),
        T.StructField("Never_Promoted", T.BooleanType()),
        T.StructField("Promotion_Waiting_Time", T.LongType()),
        T.StructField("Overtime_Percentage", T.DoubleType()),
        T.StructField("Age_Group", T.StringType()),
        T.StructField("Total_Workload", T.DoubleType()),
    ]
)

PEER_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("Employee_ID", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

RAW_TEXT_COLUMNS = [c for c in RECORD_COLUMNS if isinstance(_RAW_TYPES[c], T.StringType)]
RAW_DOUBLE_COLUMNS = [c for c in RECORD_COLUMNS if isinstance(_RAW_TYPES[c], T.DoubleType)]

# ---------------------------------------------------------------------------
# The employee rule set.
# ---------------------------------------------------------------------------

# Whole raw text values that mean "missing" (the common CSV reader defaults).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

CATEGORY_COLUMNS = ["Department", "Gender", "Resigned"]

# Whole-value recodings applied after stripping and lower-casing.
DEPARTMENT_SYNONYMS = {
    "fin": "finance",
    "support": "customer support",
    "ops": "operations",
    "mktg": "marketing",
    "eng": "engineering",
}
GENDER_SYNONYMS = {"m": "male", "f": "female"}
RESIGNED_SYNONYMS = {"y": "yes", "n": "no", "0": "no", "1": "yes"}

SYNONYMS = {
    "Department": DEPARTMENT_SYNONYMS,
    "Gender": GENDER_SYNONYMS,
    "Resigned": RESIGNED_SYNONYMS,
}

# A missing resignation flag means the employee has not resigned.
RESIGNED_DEFAULT = "no"

# Inclusive bounds outside which a value is impossible and becomes null.
RANGE_BOUNDS = {
    "Age": (18.0, 65.0),
    "Absence_Days": (None, 365.0),
    "Working_Hours": (0.0, None),
    "Training_Hours": (0.0, None),
}

OVERTIME_COLUMN = "Overtime_Hours"
SALARY_COLUMN = "Salary"
DATE_COLUMNS = ["Hire_Date", "Last_Promotion_Date"]
DATE_FORMAT = "yyyy-MM-dd"

# Measures filled with the exact median of the employee's department.
IMPUTED_COLUMNS = [
    "Satisfaction_Score",
    "Performance_Score",
    "Training_Hours",
    "Working_Hours",
    "Absence_Days",
]
IMPUTE_BY = "Department"

KEY = "Employee_ID"
IDENTITY = "Name"
KEY_PREFIX = "EMP"
ORDER = "line_no"

# Features are measured against this date.
AS_OF = dt.date(2026, 8, 1)

# Left-closed age bands [lower, upper) and their labels.
AGE_BANDS = [
    (18.0, 20.0, "<20"),
    (20.0, 30.0, "20s"),
    (30.0, 40.0, "30s"),
    (40.0, 50.0, "40s"),
    (50.0, 65.0, "50s+"),
]

WORKLOAD_COLUMNS = ["Working_Hours", "Overtime_Hours", "Training_Hours"]

# Default subject and cohort of the peer reports.
DEFAULT_SUBJECT = "EMP1076"
DEFAULT_COHORT = "customer support"

# Metrics compared between a subject and their peers, in report order.
PEER_METRICS = [
    "Tenure_Years",
    "Years_Experience",
    "Performance_Score",
    "Working_Hours",
    "Overtime_Hours",
    "Projects_Completed",
    "Remote_Work_Days",
    "Salary",
]
