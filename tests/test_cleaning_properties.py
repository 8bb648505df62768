from conftest import raw_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterkit.plans import cleaning
from rosterkit.schema import IMPUTED_COLUMNS
from rosterkit.sources.raw_export import mark_raw_missing

row = st.fixed_dictionaries(
    {
        "Employee_ID": st.sampled_from(["EMP1001", "EMP1002", " EMP1003", "EMP1000", "emp1001", "EMP0005"]),
        "Name": st.sampled_from(["Ada Lane", "Bo Chen", " Bo Chen", None, "NA"]),
        "Department": st.sampled_from(["FIN", "finance ", "Ops", "HR", None, "\tSupport"]),
        "Working_Hours": st.sampled_from([None, -1.0, 0.0, 38.5, 40.0, 41.5]),
        "Satisfaction_Score": st.sampled_from([None, 1.0, 2.0, 3.0, 5.0]),
        "Absence_Days": st.sampled_from([None, 400.0, 3.0, 365.0]),
        "Resigned": st.sampled_from(["Y", "0", None, "   "]),
    }
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.integers(2, 4))
def test_cleaning_is_unique_stable_and_keeps_present_values(spark, rows, parts):
    raw = mark_raw_missing(raw_rows(spark, rows))
    one = cleaning.CleaningRun(raw.coalesce(1))
    many = cleaning.CleaningRun(raw.repartition(parts))
    try:
        a = sorted(map(tuple, one.resolved().collect()))
        b = sorted(map(tuple, many.resolved().collect()))
        assert a == b
        ids = [r[1] for r in a]
        assert len(ids) == len(set(ids))
        standardized = {r.line_no: r for r in one.standardized.collect()}
        for r in one.resolved().collect():
            before = standardized[r.line_no]
            for c in IMPUTED_COLUMNS:
                if before[c] is not None:
                    assert r[c] == before[c]
    finally:
        one.remove_staged()
        many.remove_staged()
