"""Reports over whole tables, and the pipeline from raw documents to shards."""

from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterkit.llm import (
    decontaminate, html, language, line_chunks, mixing, near_duplicates, parity_join, quality, repeated_passages, sharding,
    toxicity,
)

REPORTS = {
    line_chunks.line_report: "doc_id bigint, n_lines bigint, n_removed bigint, text string",
    quality.quality_report: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean",
    near_duplicates.near_duplicate_report: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    decontaminate.contamination_report: "doc_id bigint, doc_start int, item_start int, n_words int, n_equal int",
    html.page_report: "page_id bigint, url string, text string, n_chars bigint",
    toxicity.toxicity_report: "doc_id bigint, held_out boolean, score double, predicted int",
    sharding.shard_report: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    repeated_passages.passage_report: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    mixing.mix_report: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    language.language_report: "doc_id bigint, held_out boolean, lang_pred string, score double",
    parity_join.shingle_link_report: "doc_id bigint, n_shingles bigint, component_id bigint",
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_cover_every_row_with_their_columns(spark, tables_root, report):
    tables = f"{tables_root}/sf0.001"
    found = report(spark, tables)
    kinds = dict(found.dtypes)
    assert {c.split()[0]: kinds.get(c.split()[0]) for c in REPORTS[report].split(",")} == {
        c.split()[0]: c.split()[1] for c in REPORTS[report].split(",")
    }
    if report is not decontaminate.contamination_report:
        name, key = ("pages", "page_id") if report is html.page_report else ("documents", "doc_id")
        rows = spark.read.parquet(f"{tables}/{name}.parquet").select(key)
        assert sorted(found.select(key).collect()) == sorted(rows.collect())


@pytest.mark.parametrize("report", [toxicity.toxicity_report, language.language_report], ids=["toxicity", "language"])
def test_models_never_learn_from_held_out_rows(spark, tables_root, scratch, report):
    tables, held_out = f"{tables_root}/sf0.001", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    # Made-up labels: every held-out row gets a wrong one.
    docs.withColumn("lang", F.when(held_out, "wrong").otherwise(F.col("lang"))).write.parquet(f"{scratch}/documents.parquet")
    labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{scratch}/labels.parquet")
    before, after = (sorted(report(spark, folder).collect()) for folder in (tables, scratch))
    assert before == after
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in before)


def test_pipeline_stages_take_effect_on_what_the_last_one_kept(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    docs = raw = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, function in corpus_pipeline.STAGES[:3]:
        docs = function(spark, docs, tables).persist()
        assert docs.columns == raw.columns
        assert docs.exceptAll(kept[-1] if kept else raw).isEmpty()
        kept.append(docs)
    good = {r.doc_id for r in quality.quality_report(spark, tables).where("kept").collect()}
    assert {r.doc_id for r in kept[0].collect()} == good
    groups = near_duplicates.near_duplicate_groups(kept[0]).where("kept").collect()
    assert sorted(r.doc_id for r in kept[1].collect()) == sorted(r.id for r in groups)
    assert decontaminate.drop_contaminated(kept[2], spark.read.parquet(f"{tables}/benchmark.parquet")).count() == kept[2].count()

    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*raw.columns, "shard", "slot"]
    rows = result.select("doc_id", "shard", "slot").collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in kept[2].collect()}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_pipeline_of_an_empty_table_is_empty(spark, tables_root, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
