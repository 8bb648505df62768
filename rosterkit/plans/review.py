"""Lists for people to review: who holds several IDs, what unknown spellings stand for,
which raw cells can't be used, how records changed and how pay differs. None of them
changes a record."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit import schema as S
from rosterkit.functions.numeric import null_outside, parse_decimal_text
from rosterkit.functions.text import EDGE_SPACE_CLASS, strip_edges
from rosterkit.operators.components import connected_components
from rosterkit.operators.selection import select_medians
from rosterkit.operators.similar import similar_pairs
from rosterkit.operators.standardize import map_synonyms, normalize_categories
from rosterkit.plans.cleaning import standardize_columns
from rosterkit.session import stage


def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def one_space(text: Column) -> Column:
    """Text with each run of white space as one space."""
    return F.regexp_replace(text, EDGE_SPACE_CLASS + "+", " ")


def comparable_name(name: Column) -> Column:
    """A name without what spelling doesn't decide: case, white space, Unicode form.

    Spark can't compose characters, so names with any beyond ASCII pass through Python."""
    plain = F.lower(one_space(strip_edges(name)))
    composed = F.pandas_udf(_composed, "string")(F.when(F.length(plain) != F.octet_length(plain), plain))
    return F.coalesce(composed, plain)


def people_with_several_ids(clean: DataFrame) -> DataFrame:
    """Employee IDs whose holders seem to be one person: hired on the same day under
    names that are equal or one slip apart, directly or by a chain of such names."""
    named = clean.select(S.KEY, S.IDENTITY, "Hire_Date", comparable_name(F.col(S.IDENTITY)).alias("compared"))
    named = stage(named.where("Hire_Date is not null and compared != ''"), "names")
    # Equal names are one node, called by the smallest ID.
    node = named.groupBy("Hire_Date", "compared").agg(F.min(S.KEY).alias("node"), F.count(F.lit(1)).alias("ids"))
    nodes = stage(node, "name-nodes")
    pairs = similar_pairs(nodes, "Hire_Date", "compared")
    a, b = (nodes.select("Hire_Date", F.col("compared").alias(x), F.col("node").alias(f"node_{x}")) for x in "ab")
    edges = pairs.join(a, ["Hire_Date", "a"]).join(b, ["Hire_Date", "b"]).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    people = connected_components(edges).withColumnRenamed("component", "person_id")
    # A name that is linked with no other is a person of several IDs only if it has them itself.
    linked = nodes.join(people, "node")
    alone = nodes.where("ids > 1").join(people, "node", "left_anti").withColumn("person_id", F.col("node"))
    counts = linked.groupBy("person_id").agg(F.sum("ids").alias("id_count"))
    names = linked.join(counts, "person_id").select("Hire_Date", "compared", "person_id", "id_count").union(
        alone.select("Hire_Date", "compared", "person_id", F.col("ids").alias("id_count"))
    )
    return named.join(names, ["Hire_Date", "compared"]).select(S.KEY, "person_id", S.IDENTITY, "Hire_Date", "id_count")


def _next_place(text: Column, character: Column, after: Column) -> Column:
    """Where a character occurs next after a position, counted from 1; -1 if nowhere."""
    place = F.instr(F.substring(text, after + 1, F.length(text)), character)
    return F.when(place > 0, after + place).otherwise(-1)


def _abbreviates(short: Column, long: Column) -> Column:
    """Whether the characters of one text occur in a longer one in the same order, the
    first as its first."""
    found = F.aggregate(
        F.split(short, ""), F.lit(0),
        lambda at, c: F.when(at < 0, at).otherwise(_next_place(long, c, at)),
    )
    return (F.length(short) < F.length(long)) & (found > 0)


def propose_synonyms(raw: DataFrame) -> DataFrame:
    """For each department, gender and resignation text that may be a misspelling or an
    abbreviation of a more frequent one, the most frequent of those it may stand for."""
    recoded = raw.transform(normalize_categories, S.CATEGORY_COLUMNS).transform(map_synonyms, S.SYNONYMS)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in S.CATEGORY_COLUMNS))
    counts = recoded.select(F.inline(cells)).where("value != ''").groupBy("column_name", "value")
    counts = stage(counts.agg(F.count(F.lit(1)).alias("row_count")).withColumn("spaced", one_space(F.col("value"))), "spellings")
    others = counts.select("column_name", *(F.col(c).alias(f"other_{c}") for c in ("value", "row_count", "spaced")))

    long = F.length("value") >= 4
    slips = similar_pairs(counts.where(long), "column_name", "spaced")
    slips = slips.union(slips.select("column_name", "b", "a")).toDF("column_name", "spaced", "other_spaced")
    equal = counts.where(long).select("column_name", "spaced", F.col("spaced").alias("other_spaced")).distinct()
    misspelt = counts.where(long).join(slips.union(equal), ["column_name", "spaced"])
    misspelt = misspelt.join(others.where(F.length("other_value") >= 4), ["column_name", "other_spaced"])
    first = F.substring("value", 1, 1)
    short = counts.withColumn("initial", first).join(
        others.withColumn("initial", F.substring("other_value", 1, 1)), ["column_name", "initial"]
    ).where("other_row_count > row_count").where(_abbreviates(F.col("value"), F.col("other_value")))
    columns = ["column_name", "value", "row_count", "other_value", "other_row_count"]
    found = misspelt.select(columns).union(short.select(columns)).where("other_row_count > row_count")
    best = F.min(F.struct((-F.col("other_row_count")).alias("n"), F.col("other_value").alias("value")))
    return found.groupBy("column_name", "value", "row_count").agg(best.alias("best")).select(
        "column_name", "value", F.col("best.value").alias("proposed"), "row_count", (-F.col("best.n")).alias("proposed_count")
    )


def employee_history(raw: DataFrame) -> DataFrame:
    """Each person's record over time: the 19 columns with ``valid_from`` and
    ``valid_to``, null for the latest. A person is an ID with a name.

    A record holds from its export to the person's next one; exports that change nothing
    don't start a new interval. Of several rows of one time, the last line counts."""
    record = F.struct(*S.RECORD_COLUMNS)
    rows = standardize_columns(raw).select(S.KEY, S.IDENTITY, "exported_at", F.struct(S.ORDER, record.alias("record")).alias("row"))
    states = rows.groupBy(S.KEY, S.IDENTITY, "exported_at").agg(F.max("row")["record"].alias("record"))
    person = Window.partitionBy(S.KEY, S.IDENTITY).orderBy("exported_at")
    changed = ~F.lag("record").over(person).eqNullSafe(F.col("record"))
    changes = states.withColumn("changed", changed).where("changed")
    return changes.withColumn("valid_to", F.lead("exported_at").over(person)).select(
        "record.*", F.col("exported_at").alias("valid_from"), "valid_to"
    )


def correction_list(raw: DataFrame) -> DataFrame:
    """Every present cell of the raw export that cleaning can't use, as delivered."""
    entries = []

    def entry(name: str, bad: Column, problem: str, is_text: bool) -> None:
        cell = F.struct(
            F.lit(name).alias("column_name"), F.lit(problem).alias("problem"),
            (F.col(name) if is_text else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None).cast("double") if is_text else F.col(name)).alias("number_value"),
        )
        entries.append(F.when(F.col(name).isNotNull() & bad, cell))

    entry(S.SALARY_COLUMN, parse_decimal_text(F.col(S.SALARY_COLUMN)).isNull(), "unreadable", True)
    for c in S.DATE_COLUMNS:
        text = strip_edges(F.col(c))
        entry(c, ~text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | text.try_cast("date").isNull(), "unreadable", True)
    for c, (low, high) in S.RANGE_BOUNDS.items():
        entry(c, null_outside(F.col(c), low, high).isNull(), "out_of_range", False)
    entry(S.OVERTIME_COLUMN, F.col(S.OVERTIME_COLUMN) < 0, "out_of_range", False)
    listed = raw.select(S.ORDER, "source", S.KEY, F.inline(F.array_compact(F.array(*entries))))
    return listed.dropDuplicates([S.ORDER, "column_name"]).select(
        S.ORDER, "column_name", "source", S.KEY, "problem", "text_value", "number_value"
    )


def pay_gap_report(clean: DataFrame) -> DataFrame:
    """Median pay of women and men and the gap between them, in the company (no
    department) and per department, overall and among people with the same job."""
    paid = clean.where("Salary is not null and Gender in ('female', 'male')")
    dept, title = F.col("Department"), F.col("Job_Title")
    level = lambda name, d, t: F.struct(F.lit(name).alias("level"), d.alias("department"), t.alias("title"))
    none = F.lit(None).cast("string")
    levels = F.array_compact(F.array(
        level("all", none, none), F.when(dept.isNotNull(), level("all", dept, none)),
        F.when(dept.isNotNull() & title.isNotNull(), level("job", dept, title)),
    ))
    rows = paid.select("Salary", "Gender", F.explode(levels).alias("level"))
    rows = rows.select("Salary", F.struct("level.*", "Gender").alias("part"))
    counts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    parts = counts.join(select_medians(rows, "part", "Salary"), "part").select("part.*", "n", "Salary")
    of = lambda gender, c: F.max(F.when(F.col("Gender") == gender, F.col(c)))
    table = parts.groupBy("level", "department", "title").agg(
        F.coalesce(of("female", "n"), F.lit(0)).alias("women_count"), F.coalesce(of("male", "n"), F.lit(0)).alias("men_count"),
        of("female", "Salary").alias("women_median"), of("male", "Salary").alias("men_median"),
    )
    women, men = F.col("women_median"), F.col("men_median")
    table = stage(table.withColumn("pay_gap", F.when(men > 0, (men - women) / men)), "pay-gaps")
    jobs = table.where("level = 'job' and pay_gap is not null")
    jobs = jobs.select(F.explode(F.array(none, F.col("department"))).alias("of"), "pay_gap", "women_count")
    jobs = jobs.groupBy("of").agg((F.sum(F.col("pay_gap") * F.col("women_count")) / F.sum("women_count")).alias("same_job_gap"))
    whole = table.where("level = 'all'")
    return whole.join(jobs, F.col("department").eqNullSafe(F.col("of")), "left").select(
        F.col("department").alias("Department"), "women_count", "men_count", "women_median", "men_median", "pay_gap", "same_job_gap"
    )
