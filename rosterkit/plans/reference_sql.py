"""Reference SQL (DuckDB dialect) stating what each job returns.

The statements run over views named ``staff_raw``, ``staff_clean`` and
``peer_subjects`` and are written independently of the Spark plans (row-level
window functions, ``count(DISTINCT)``, ``GROUP BY ALL``), so comparing the two
checks the Spark jobs against a second formulation of the same rules.
"""

from __future__ import annotations

from rosterkit import schema as S
from rosterkit.functions.numeric import DECIMAL_NUMBER_PATTERN
from rosterkit.functions.text import EDGE_SPACE_PATTERN


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_q(EDGE_SPACE_PATTERN)}, '', 'g')"


def _recode(expr: str, mapping: dict[str, str]) -> str:
    cases = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"CASE {expr} {cases} ELSE {expr} END"


_TOKENS = ", ".join(_q(t) for t in S.MISSING_TOKENS)


def _raw_select() -> str:
    cols = ["line_no"]
    for c in S.RECORD_COLUMNS:
        if c in S.RAW_TEXT_COLUMNS:
            cols.append(f'CASE WHEN "{c}" IN ({_TOKENS}) THEN NULL ELSE "{c}" END AS "{c}"')
        elif c in S.RAW_DOUBLE_COLUMNS:
            cols.append(f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"')
        else:
            cols.append(f'"{c}"')
    cols += ["source", "exported_at"]
    return "SELECT " + ",\n  ".join(cols) + "\nFROM staff_raw"


def _category(c: str, mapping: dict[str, str]) -> str:
    return _strip(_recode(f"lower({_strip(c)})", mapping))


def _salary(c: str) -> str:
    cleaned = _strip(f"regexp_replace({_strip(c)}, '[$,]', '', 'g')")
    return f"CASE WHEN regexp_matches({cleaned}, {_q(DECIMAL_NUMBER_PATTERN)}) THEN TRY_CAST({cleaned} AS DOUBLE) END"


def _date(c: str) -> str:
    return f"CAST(strptime({_strip(c)}, '%Y-%m-%d') AS DATE)"


def _std_select() -> str:
    exprs = {
        "Employee_ID": _strip("Employee_ID"),
        "Name": _strip("Name"),
        "Age": "CASE WHEN Age >= 18 AND Age <= 65 THEN Age END",
        "Gender": _category("Gender", S.GENDER_SYNONYMS),
        "Department": _category("Department", S.DEPARTMENT_SYNONYMS),
        "Job_Title": _strip("Job_Title"),
        "Years_Experience": "Years_Experience",
        "Salary": _salary("Salary"),
        "Performance_Score": "Performance_Score",
        "Satisfaction_Score": "Satisfaction_Score",
        "Working_Hours": "CASE WHEN Working_Hours < 0 THEN NULL ELSE Working_Hours END",
        "Overtime_Hours": "CASE WHEN Overtime_Hours IS NULL OR Overtime_Hours < 0 THEN 0.0 ELSE Overtime_Hours END",
        "Projects_Completed": "Projects_Completed",
        "Hire_Date": _date("Hire_Date"),
        "Last_Promotion_Date": _date("Last_Promotion_Date"),
        "Remote_Work_Days": "Remote_Work_Days",
        "Training_Hours": "CASE WHEN Training_Hours < 0 THEN NULL ELSE Training_Hours END",
        "Absence_Days": "CASE WHEN Absence_Days > 365 THEN NULL ELSE Absence_Days END",
        "Resigned": f"COALESCE({_category('Resigned', S.RESIGNED_SYNONYMS)}, 'no')",
    }
    return "SELECT line_no,\n  " + ",\n  ".join(f'{exprs[c]} AS "{c}"' for c in S.RECORD_COLUMNS) + "\nFROM raw"


def _imputed_select() -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT Department, {i} AS m, \"{c}\" AS v FROM std WHERE Department IS NOT NULL AND \"{c}\" IS NOT NULL"
        for i, c in enumerate(S.IMPUTED_COLUMNS)
    )
    meds = ", ".join(f'max(CASE WHEN m = {i} THEN median END) AS "med_{i}"' for i in range(len(S.IMPUTED_COLUMNS)))
    fills = ", ".join(
        f'COALESCE(std."{c}", med."med_{i}") AS "{c}"' for i, c in enumerate(S.IMPUTED_COLUMNS)
    )
    return f"""ranked AS (
  SELECT Department, m, v,
    row_number() OVER (PARTITION BY Department, m ORDER BY v) AS rn,
    count(*) OVER (PARTITION BY Department, m) AS n
  FROM ({unions})
), middles AS (
  SELECT Department, m,
    (max(CASE WHEN rn = (n + 1) // 2 THEN v END) + max(CASE WHEN rn = n // 2 + 1 THEN v END)) / 2 AS median
  FROM ranked GROUP BY Department, m
), med AS (
  SELECT Department, {meds} FROM middles GROUP BY Department
), imp AS (
  SELECT std.* REPLACE ({fills})
  FROM std LEFT JOIN med ON std.Department = med.Department
)"""


_NULL_COUNT = " + ".join(f'CAST("{c}" IS NULL AS BIGINT)' for c in S.RECORD_COLUMNS)
_RECORDS = ", ".join(f'"{c}"' for c in S.RECORD_COLUMNS)

_BASE = f"""WITH raw AS (
{_raw_select()}
), std AS (
{_std_select()}
), {_imputed_select()}"""

_CLEANING = (
    _BASE
    + f""", dedup AS (
  SELECT min(line_no) AS line_no, {_RECORDS}, {_NULL_COUNT} AS null_count
  FROM imp GROUP BY ALL
), keys AS (
  SELECT Employee_ID, count(*) AS row_count, min(line_no) AS first_line_no, count(DISTINCT Name) AS distinct_names
  FROM dedup GROUP BY Employee_ID
), classified AS (
  SELECT d.*, k.row_count, k.first_line_no, k.distinct_names,
    CASE WHEN k.row_count = 1 THEN 'keep'
         WHEN k.distinct_names = 1 THEN CASE WHEN row_number() OVER (
              PARTITION BY d.Employee_ID ORDER BY d.null_count, d.line_no) = 1 THEN 'keep' ELSE 'drop' END
         WHEN d.line_no = k.first_line_no THEN 'keep'
         ELSE 'rekey' END AS action
  FROM dedup d JOIN keys k ON d.Employee_ID = k.Employee_ID
), suffixes AS (
  SELECT {_strip('Employee_ID')} AS id FROM raw
), maxsuffix AS (
  SELECT max(CAST(substr(id, 4) AS DECIMAL(38, 0)))::BIGINT AS max_suffix FROM suffixes
  WHERE starts_with(id, 'EMP') AND regexp_matches(substr(id, 4), '^[0-9]+$')
), rekeyed AS (
  SELECT line_no, Employee_ID AS old_id,
    'EMP' || CAST(COALESCE((SELECT max_suffix FROM maxsuffix), 0)
                  + row_number() OVER (ORDER BY first_line_no, line_no) AS VARCHAR) AS new_id
  FROM classified WHERE action = 'rekey'
), final AS (
  SELECT c.line_no, COALESCE(r.new_id, c.Employee_ID) AS Employee_ID,
    {", ".join(f'c."{x}"' for x in S.RECORD_COLUMNS[1:])}
  FROM classified c LEFT JOIN rekeyed r ON c.line_no = r.line_no
  WHERE c.action <> 'drop'
)"""
)

READ_RAW_EXPORT_SQL = f"WITH raw AS (\n{_raw_select()}\n) SELECT * FROM raw"

STANDARDIZED_ROWS_SQL = f"WITH raw AS (\n{_raw_select()}\n), std AS (\n{_std_select()}\n) SELECT * FROM std"

NORMALIZED_CATEGORIES_SQL = f"""WITH raw AS (
{_raw_select()}
) SELECT line_no, lower({_strip('Department')}) AS Department, lower({_strip('Gender')}) AS Gender,
  lower({_strip('Resigned')}) AS Resigned FROM raw"""

RECODED_CATEGORIES_SQL = f"""WITH raw AS (
{_raw_select()}
), n AS (
  SELECT line_no, lower({_strip('Department')}) AS d, lower({_strip('Gender')}) AS g, lower({_strip('Resigned')}) AS r
  FROM raw
) SELECT line_no, {_recode('d', S.DEPARTMENT_SYNONYMS)} AS Department, {_recode('g', S.GENDER_SYNONYMS)} AS Gender,
  {_recode('r', S.RESIGNED_SYNONYMS)} AS Resigned FROM n"""

FILLED_RESIGNED_SQL = f"""WITH raw AS (
{_raw_select()}
) SELECT line_no, COALESCE({_recode(f"lower({_strip('Resigned')})", S.RESIGNED_SYNONYMS)}, 'no') AS Resigned FROM raw"""

STRIPPED_TEXT_SQL = f"""WITH raw AS (
{_raw_select()}
) SELECT line_no, {", ".join(f'{_strip(c)} AS "{c}"' for c in S.RAW_TEXT_COLUMNS)} FROM raw"""

PARSED_SALARY_SQL = f"""WITH raw AS (
{_raw_select()}
) SELECT line_no, {_salary('Salary')} AS Salary FROM raw"""

RANGE_REPAIRED_SQL = f"""WITH raw AS (
{_raw_select()}
) SELECT line_no,
  CASE WHEN Age >= 18 AND Age <= 65 THEN Age END AS Age,
  CASE WHEN Absence_Days > 365 THEN NULL ELSE Absence_Days END AS Absence_Days,
  CASE WHEN Working_Hours < 0 THEN NULL ELSE Working_Hours END AS Working_Hours,
  CASE WHEN Training_Hours < 0 THEN NULL ELSE Training_Hours END AS Training_Hours
FROM raw"""

CLAMPED_OVERTIME_SQL = f"""WITH raw AS (
{_raw_select()}
) SELECT line_no, CASE WHEN Overtime_Hours IS NULL OR Overtime_Hours < 0 THEN 0.0 ELSE Overtime_Hours END
  AS Overtime_Hours FROM raw"""

PARSED_DATES_SQL = f"""WITH raw AS (
{_raw_select()}
) SELECT line_no, {_date('Hire_Date')} AS Hire_Date, {_date('Last_Promotion_Date')} AS Last_Promotion_Date FROM raw"""

DEPARTMENT_SPELLINGS_SQL = f"""WITH raw AS (
{_raw_select()}
) SELECT Department AS raw_department, {_category('Department', S.DEPARTMENT_SYNONYMS)} AS department,
  count(*)::BIGINT AS row_count
FROM raw GROUP BY Department"""

IMPUTED_MEASURES_SQL = (
    _BASE + f"\nSELECT line_no, Department, {', '.join(S.IMPUTED_COLUMNS)} FROM imp"
)

IMPUTATION_MEDIANS_SQL = (
    _BASE
    + "\nSELECT Department, "
    + ", ".join(f'"med_{i}" AS "{c}"' for i, c in enumerate(S.IMPUTED_COLUMNS))
    + " FROM med"
)

ROW_NULL_COUNTS_SQL = _BASE + f"\nSELECT line_no, ({_NULL_COUNT})::BIGINT AS null_count FROM imp"

DISTINCT_ROWS_SQL = _CLEANING + "\nSELECT line_no, Employee_ID FROM dedup"

REPEATED_IDS_SQL = (
    _CLEANING
    + "\nSELECT Employee_ID, row_count::BIGINT AS row_count, first_line_no FROM keys WHERE row_count > 1"
)

ID_CONFLICTS_SQL = (
    _CLEANING
    + """
SELECT Employee_ID, row_count::BIGINT AS row_count, distinct_names::BIGINT AS distinct_names,
  CASE WHEN distinct_names = 1 THEN 'same_person' ELSE 'collision' END AS kind
FROM keys WHERE row_count > 1"""
)

LARGEST_ID_NUMBER_SQL = _CLEANING + "\nSELECT max_suffix FROM maxsuffix"

MOST_COMPLETE_ROWS_SQL = (
    _CLEANING
    + "\nSELECT Employee_ID, line_no FROM classified WHERE row_count > 1 AND distinct_names = 1 AND action = 'keep'"
)

NEW_IDS_SQL = _CLEANING + "\nSELECT line_no, old_id, new_id FROM rekeyed"

RESOLVED_IDS_SQL = _CLEANING + "\nSELECT line_no, Employee_ID FROM final"

CLEANED_TABLE_SQL = _CLEANING + f"\nSELECT {_RECORDS} FROM final"

RECONCILIATION_SQL = (
    _CLEANING
    + """
SELECT (SELECT count(*) FROM raw)::BIGINT AS raw_rows,
  ((SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup))::BIGINT AS copies_dropped,
  (SELECT count(*) FROM classified WHERE action = 'drop')::BIGINT AS reentries_dropped,
  (SELECT count(*) FROM rekeyed)::BIGINT AS rekeyed_rows,
  (SELECT count(*) FROM final)::BIGINT AS cleaned_rows"""
)

_SUMMARY = """SELECT Department, avg(Salary) AS avg_salary, avg(Satisfaction_Score) AS avg_satisfaction,
  avg(Performance_Score) AS avg_performance, count(Employee_ID)::BIGINT AS employee_count
FROM {table} WHERE Department IS NOT NULL GROUP BY Department"""

RAW_DEPARTMENT_SUMMARY_SQL = _CLEANING + "\n" + _SUMMARY.format(table="final")

DEPARTMENT_SUMMARY_SQL = _SUMMARY.format(table="staff_clean")


def _audit_sql() -> str:
    raw_flags = ", ".join(f'"{c}" IS NULL AS "raw_null_{i}"' for i, c in enumerate(S.RECORD_COLUMNS))
    std = _std_select().replace("SELECT line_no,", f"SELECT line_no, {raw_flags},", 1)
    std_flags = ", ".join(f'"{c}" IS NULL AS "std_null_{i}"' for i, c in enumerate(S.RECORD_COLUMNS))
    rows = "\n  UNION ALL ".join(
        f"""SELECT {i} AS pos, {_q(c)} AS column_name,
    count_if("raw_null_{i}")::BIGINT AS missing_raw,
    count_if(NOT "raw_null_{i}" AND "std_null_{i}")::BIGINT AS nulled,
    count_if(("raw_null_{i}" OR "std_null_{i}") AND "{c}" IS NOT NULL)::BIGINT AS filled
  FROM imp"""
        for i, c in enumerate(S.RECORD_COLUMNS)
    )
    imputed = _imputed_select().replace("FROM std LEFT JOIN med", "FROM std2 AS std LEFT JOIN med")
    return f"""WITH raw AS (
{_raw_select()}
), std AS (
{std}
), std2 AS (
  SELECT *, {std_flags} FROM std
), {imputed}
SELECT column_name, missing_raw, nulled, filled FROM ({rows})"""


CLEANING_AUDIT_SQL = _audit_sql()

# --- features and reports over staff_clean ----------------------------------


def _years(expr: str) -> str:
    return f"CAST(floor(date_diff('day', {expr}, DATE '{S.AS_OF.isoformat()}') / 365.25) AS BIGINT)"


_TENURE = _years("Hire_Date")
_WAIT = _years("COALESCE(Last_Promotion_Date, Hire_Date)")
_SHARE = """floor((CASE WHEN Working_Hours + Overtime_Hours > 0
    THEN Overtime_Hours / (Working_Hours + Overtime_Hours) ELSE 0.0 END) * 100.0::DOUBLE) / 100.0::DOUBLE"""
_AGE_GROUP = (
    "CASE "
    + " ".join(f"WHEN Age >= {lo} AND Age < {hi} THEN {_q(label)}" for lo, hi, label in S.AGE_BANDS)
    + " END"
)
_WORKLOAD = " + ".join(f'COALESCE("{c}", 0.0)' for c in S.WORKLOAD_COLUMNS)
_WORKLOAD = f"(0.0 + {_WORKLOAD})"

TENURE_SQL = f"SELECT Employee_ID, {_TENURE} AS Tenure_Years FROM staff_clean"
NEVER_PROMOTED_SQL = "SELECT Employee_ID, Last_Promotion_Date IS NULL AS Never_Promoted FROM staff_clean"
PROMOTION_WAIT_SQL = f"SELECT Employee_ID, {_WAIT} AS Promotion_Waiting_Time FROM staff_clean"
OVERTIME_SHARE_SQL = f"SELECT Employee_ID, CAST({_SHARE} AS DOUBLE) AS Overtime_Percentage FROM staff_clean"
AGE_GROUPS_SQL = f"SELECT Employee_ID, {_AGE_GROUP} AS Age_Group FROM staff_clean"
TOTAL_WORKLOAD_SQL = f"SELECT Employee_ID, {_WORKLOAD} AS Total_Workload FROM staff_clean"

FEATURES_SQL = f"""SELECT {_RECORDS},
  {_TENURE} AS Tenure_Years,
  Last_Promotion_Date IS NULL AS Never_Promoted,
  {_WAIT} AS Promotion_Waiting_Time,
  CAST({_SHARE} AS DOUBLE) AS Overtime_Percentage,
  {_AGE_GROUP} AS Age_Group,
  {_WORKLOAD} AS Total_Workload
FROM staff_clean"""

CLEAN_AND_DERIVE_SQL = (
    _CLEANING
    + f""", staff_clean AS (SELECT {_RECORDS} FROM final)
"""
    + FEATURES_SQL
)

AGE_GROUP_COUNTS_SQL = (
    f"SELECT {_AGE_GROUP} AS Age_Group, count(*)::BIGINT AS employee_count FROM staff_clean GROUP BY 1"
)

MEAN_WAIT_BY_DEPARTMENT_SQL = (
    f"SELECT Department, avg({_WAIT}) AS avg_wait FROM staff_clean WHERE Department IS NOT NULL GROUP BY Department"
)

NEVER_PROMOTED_BY_DEPARTMENT_SQL = """SELECT Department, count(*)::BIGINT AS never_promoted FROM staff_clean
WHERE Department IS NOT NULL AND Last_Promotion_Date IS NULL GROUP BY Department"""

MEAN_HIRE_DATE_BY_DEPARTMENT_SQL = """SELECT Department,
  make_timestamp(CAST(sum(date_diff('day', DATE '1970-01-01', Hire_Date))::HUGEINT * 86400000000
                 // count(Hire_Date) AS BIGINT)) AS mean_hire_date
FROM staff_clean WHERE Department IS NOT NULL GROUP BY Department
ORDER BY mean_hire_date DESC NULLS LAST, Department ASC"""

_COHORT = _q(S.DEFAULT_COHORT)
_SUBJECT = _q(S.DEFAULT_SUBJECT)

COHORT_PROMOTION_WAITS_SQL = (
    f"SELECT Employee_ID, {_WAIT} AS Promotion_Waiting_Time FROM staff_clean WHERE Department = {_COHORT}"
)

COHORT_WAIT_SPREAD_SQL = f"""SELECT count(w)::BIGINT AS wait_count, avg(w) AS wait_mean, stddev_samp(w) AS wait_stddev
FROM (SELECT {_WAIT} AS w FROM staff_clean WHERE Department = {_COHORT})"""

WAIT_SPREAD_BY_DEPARTMENT_SQL = f"""SELECT Department, count(w)::BIGINT AS wait_count, avg(w) AS wait_mean,
  stddev_samp(w) AS wait_stddev
FROM (SELECT Department, {_WAIT} AS w FROM staff_clean WHERE Department IS NOT NULL) GROUP BY Department"""

PEERS_EXCLUDING_SUBJECT_SQL = f"""SELECT Employee_ID, Department FROM staff_clean
WHERE Department = {_COHORT} AND Employee_ID IS DISTINCT FROM {_SUBJECT}"""

SUBJECT_LOOKUP_SQL = f"""SELECT Employee_ID, {_TENURE} AS Tenure_Years, Years_Experience, Performance_Score,
  Working_Hours, Overtime_Hours, Projects_Completed, Remote_Work_Days
FROM staff_clean WHERE Employee_ID = {_SUBJECT}"""

COHORT_MEANS_SQL = f"""SELECT avg({_TENURE}) AS mean_tenure_years, avg(Years_Experience) AS mean_years_experience,
  avg(Performance_Score) AS mean_performance_score, avg(Working_Hours) AS mean_working_hours,
  avg(Overtime_Hours) AS mean_overtime_hours, avg(Projects_Completed) AS mean_projects_completed,
  avg(Remote_Work_Days) AS mean_remote_work_days, avg(Salary) AS mean_salary
FROM staff_clean WHERE Department = {_COHORT} AND Employee_ID IS DISTINCT FROM {_SUBJECT}"""


def _peer_sql(subjects: str, tagged: bool) -> str:
    metric_cols = {m: (_TENURE if m == "Tenure_Years" else f'"{m}"') for m in S.PEER_METRICS}
    base = ", ".join(f"CAST({e} AS DOUBLE) AS \"{m}\"" for m, e in metric_cols.items())
    unpivot = "\n  UNION ALL ".join(
        f"""SELECT s.Employee_ID, {i} AS pos, {_q(m)} AS metric, s."{m}" AS subject_value,
    avg(p."{m}") AS peer_mean, count(p."{m}")::BIGINT AS peer_count
  FROM subj s LEFT JOIN rows p ON p.Department = s.Department AND p.Employee_ID <> s.Employee_ID
  GROUP BY s.Employee_ID, s."{m}\""""
        for i, m in enumerate(S.PEER_METRICS)
    )
    select = (
        "SELECT r.request_id, r.Employee_ID, c.metric, c.subject_value, c.peer_mean, c.peer_count\n"
        "FROM peer_subjects r JOIN compared c ON r.Employee_ID = c.Employee_ID"
        if tagged
        else "SELECT metric, subject_value, peer_mean, peer_count FROM compared"
    )
    return f"""WITH rows AS (
  SELECT Employee_ID, Department, {base} FROM staff_clean
), subj AS (
  SELECT * FROM rows WHERE Employee_ID IN ({subjects})
), compared AS (
  {unpivot}
)
{select}"""


PEER_COMPARISON_SQL = _peer_sql(_SUBJECT, tagged=False)
PEER_COMPARISON_BATCH_SQL = _peer_sql("SELECT Employee_ID FROM peer_subjects", tagged=True)

WRITE_CLEANED_CSV_SQL = f"SELECT {_RECORDS} FROM staff_clean"

UNIQUE_ID_CHECK_SQL = """SELECT sum(n)::BIGINT AS row_count, count(Employee_ID)::BIGINT AS distinct_ids,
  count_if(Employee_ID IS NOT NULL AND n > 1)::BIGINT AS repeated_ids,
  COALESCE(sum(CASE WHEN Employee_ID IS NULL THEN n END), 0)::BIGINT AS null_ids
FROM (SELECT Employee_ID, count(*) AS n FROM staff_clean GROUP BY Employee_ID)"""


def _exported(sql: str, condition: str) -> str:
    """The statement over the raw rows that meet a condition."""
    return sql.replace("FROM staff_raw", f"FROM (SELECT * FROM staff_raw WHERE exported_at {condition})")


_MERGE_CUT = "TIMESTAMP '2026-07-01 00:00:00'"
_RECOGNISED = " AND ".join(
    f'p."{c}" IS NOT DISTINCT FROM n."{c}"' for c in S.RECORD_COLUMNS if c != S.KEY and c not in S.IMPUTED_COLUMNS
)

MERGED_TABLE_SQL = f"""WITH published AS (
{_exported(_CLEANING, '< ' + _MERGE_CUT)}
SELECT {_RECORDS} FROM final
), new_rows AS (
{_exported(_BASE, '>= ' + _MERGE_CUT)}
SELECT line_no, {_RECORDS} FROM imp
), fresh AS (
  SELECT n.* FROM new_rows n
  WHERE NOT (n.Employee_ID IN (SELECT Employee_ID FROM published)
             AND EXISTS (SELECT 1 FROM published p WHERE {_RECOGNISED}))
), together AS (
  SELECT 0 AS is_new, 0 AS line_no, {_RECORDS} FROM published
  UNION ALL SELECT 1, line_no, {_RECORDS} FROM fresh
), dedup AS (
  SELECT min(is_new) AS is_new, min(line_no) AS line_no, {_RECORDS}, {_NULL_COUNT} AS null_count
  FROM together GROUP BY ALL
), placed AS (
  SELECT *, count(*) OVER same_id AS row_count,
    row_number() OVER (PARTITION BY Employee_ID ORDER BY is_new, line_no) AS place,
    row_number() OVER (PARTITION BY Employee_ID ORDER BY null_count, is_new, line_no) AS fullness
  FROM dedup WINDOW same_id AS (PARTITION BY Employee_ID)
), names AS (
  SELECT Employee_ID, count(DISTINCT Name) AS names FROM dedup GROUP BY Employee_ID
), numbered AS (
  SELECT p.*, names.names, CASE WHEN names.names <> 1 AND p.place > 1 THEN 1 ELSE 0 END AS rekeyed
  FROM placed p JOIN names USING (Employee_ID)
), largest AS (
  SELECT max(CAST(substr(Employee_ID, 4) AS BIGINT)) AS n FROM together
  WHERE regexp_matches(Employee_ID, '^EMP[0-9]+$')
)
SELECT CASE WHEN rekeyed = 1
    THEN 'EMP' || CAST((SELECT n FROM largest) + row_number() OVER (PARTITION BY rekeyed ORDER BY line_no) AS VARCHAR)
    ELSE Employee_ID END AS Employee_ID, {", ".join(f'"{c}"' for c in S.RECORD_COLUMNS[1:])}
FROM numbered WHERE names <> 1 OR fullness = 1"""

TRACED_ROWS_SQL = _CLEANING + f""", lines AS (
  SELECT line_no, Employee_ID, min(line_no) OVER (PARTITION BY {_RECORDS}) AS copied FROM imp
), chosen AS (
  SELECT c.line_no, c.action, CASE WHEN c.action = 'drop' THEN
      (SELECT k.line_no FROM classified k WHERE k.Employee_ID = c.Employee_ID AND k.action = 'keep') ELSE c.line_no END AS kept
  FROM classified c
)
SELECT DISTINCT l.line_no, l.Employee_ID AS original_id,
  CASE WHEN l.copied <> l.line_no THEN 'copy'
       ELSE CASE c.action WHEN 'drop' THEN 'reentry' WHEN 'rekey' THEN 'rekeyed' ELSE 'kept' END END AS fate,
  c.kept AS kept_line_no, f.Employee_ID AS final_id
FROM lines l JOIN chosen c ON c.line_no = l.copied JOIN final f ON f.line_no = c.kept"""
