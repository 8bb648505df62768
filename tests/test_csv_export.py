from conftest import raw_rows

from rosterkit.plans import cleaning
from rosterkit.schema import RECORD_COLUMNS
from rosterkit.sources.raw_export import mark_raw_missing

# A made-up export with quoted commas, padding, missing tokens, an exact copy,
# a re-entered person and two people sharing an ID.
HEADER = ",".join(RECORD_COLUMNS)
LINES = [
    'EMP1001,  Ada Lane ,30,F,FIN,"Accountant, Senior",5,"$50,000",3,NA,40,2,4,2020-01-01,,2,10,3,Y',
    "EMP1002,Bo Chen,41,M,Ops,Analyst,9,61000.0,4,3,38.5,-1,6,2015-05-05,2019-01-01,0,,4,No",
    "EMP1002,Cy Diaz,29,M,IT,Engineer,3,70000,,2,44,1,2,2021-02-02,,1,12,1,n",
    "EMP1003,Di Egan,35,f,Support,Agent,6,42000,3,3,41,0,3,2017-07-07,,3,8,2,N/A",
    "EMP1003,Di Egan,35,f,Support,Agent,6,42000,3,3,,0,3,2017-07-07,,3,8,2,N/A",
    "EMP1001,  Ada Lane ,30,F,FIN,\"Accountant, Senior\",5,\"$50,000\",3,NA,40,2,4,2020-01-01,,2,10,3,Y",
]


def _value(text, field):
    if text in ("", "NA", "N/A"):
        return None
    if field in ("Years_Experience", "Projects_Completed", "Remote_Work_Days"):
        return int(text)
    if field in ("Age", "Performance_Score", "Satisfaction_Score", "Working_Hours", "Overtime_Hours",
                 "Training_Hours", "Absence_Days"):
        return float(text)
    return text


def _parse(line):
    import csv

    return next(csv.reader([line]))


def test_csv_export_cleans_like_the_parquet_export(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + "\n".join(LINES) + "\n")
    from_csv = cleaning.clean_csv_export(spark, path, f"{scratch}/from_csv")

    overrides = []
    for i, line in enumerate(LINES):
        values = _parse(line)
        overrides.append({"line_no": i, **{f: _value(v, f) for f, v in zip(RECORD_COLUMNS, values, strict=True)}})
    raw = mark_raw_missing(raw_rows(spark, overrides))
    from_rows = cleaning.clean_to_path(spark, raw, f"{scratch}/from_rows")

    got = sorted(map(tuple, from_csv.collect()))
    assert got == sorted(map(tuple, from_rows.collect()))
    assert len(got) == 4
    names = {r.Employee_ID: r.Name for r in from_csv.collect()}
    assert names["EMP1001"] == "Ada Lane"
    assert names["EMP1002"] == "Bo Chen" and names["EMP1004"] == "Cy Diaz"


def test_first_row_follows_file_order_across_files(spark, scratch):
    import os

    folder = f"{scratch}/exports"
    os.makedirs(folder)
    # Two made-up files; the same ID names a different person in each.
    first = "EMP1001,Ada Lane,30,F,FIN,Accountant,5,50000,3,3,40,2,4,2020-01-01,,2,10,3,N"
    second = "EMP1001,Zed Moor,40,M,IT,Engineer,9,70000,4,4,41,1,5,2019-01-01,,1,12,2,N"
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + first + "\n")
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + second + "\n")
    cleaned = {r.Name: r.Employee_ID for r in cleaning.clean_csv_export(spark, folder, f"{scratch}/out").collect()}
    assert cleaned == {"Ada Lane": "EMP1001", "Zed Moor": "EMP1002"}


def test_csv_rows_are_staged_once_before_they_are_decided_on(spark, scratch, monkeypatch):
    from rosterkit.session import stage

    labels = []
    monkeypatch.setattr(cleaning, "stage", lambda df, label: labels.append(label) or stage(df, label))
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up rows: one without a name, twice, and one with only an ID.
        nameless = LINES[1].replace("Bo Chen", "")
        fh.write("\n".join([HEADER, LINES[1], nameless, nameless, "EMP7" + "," * (len(RECORD_COLUMNS) - 1)]) + "\n")
    cleaned = cleaning.clean_csv_export(spark, path, f"{scratch}/out")
    # The nameless row is another entry of the same person.
    assert {r.Employee_ID: r.Name for r in cleaned.collect()} == {"EMP1002": "Bo Chen", "EMP7": None}
    assert labels == ["standardized", "classified"]


def test_places_in_files_become_numbers_in_the_same_order(spark):
    from rosterkit.sources.raw_export import number_source_order

    places = [("b", 0, 7), ("a", 64, (3 << 33) + 1), ("a", 64, 3 << 33), ("a", 0, (5 << 33) + 2)]
    df = spark.createDataFrame([(p,) for p in places], "place struct<file: string, block: long, row: long>")
    numbered = number_source_order(df.withColumn("was", df["place"]), "place")
    assert dict(numbered.dtypes)["place"] == "bigint"
    assert [tuple(r.was) for r in numbered.orderBy("place").collect()] == sorted(places)
