import os
import tempfile

import pytest

from rosterkit.schema import RAW_SCHEMA
from rosterkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rosterkit-test-checkpoints-")
    session = build_session("local[4]", 4, **{"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="rosterkit-test-")


RAW_FIELDS = RAW_SCHEMA.fieldNames()

# A plain raw row; tests override the fields they exercise.
BASE_RAW = {
    "line_no": 0,
    "Employee_ID": "EMP1001",
    "Name": "Ada Lane",
    "Age": 30.0,
    "Gender": "F",
    "Department": "Finance",
    "Job_Title": "Accountant",
    "Years_Experience": 5,
    "Salary": "50000",
    "Performance_Score": 3.0,
    "Satisfaction_Score": 3.0,
    "Working_Hours": 40.0,
    "Overtime_Hours": 2.0,
    "Projects_Completed": 4,
    "Hire_Date": "2020-01-01",
    "Last_Promotion_Date": "2022-01-01",
    "Remote_Work_Days": 2,
    "Training_Hours": 10.0,
    "Absence_Days": 3.0,
    "Resigned": "No",
    "source": "hris",
    "exported_at": None,
}


def raw_rows(spark, overrides):
    """A raw-export DataFrame from a list of per-row overrides of BASE_RAW."""
    rows = []
    for i, o in enumerate(overrides):
        row = dict(BASE_RAW, line_no=i)
        row.update(o)
        rows.append(tuple(row[f] for f in RAW_FIELDS))
    return spark.createDataFrame(rows, RAW_SCHEMA)
