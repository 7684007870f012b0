"""Near copies and secrets in tables with repeated rows, missing ids and clashing column names."""

from pyspark.sql import functions as F

from duesight.llm import components, secret_scan, simhash

PLAIN = "every word of this plain sentence is made up for the test"
OTHER = "another invented line that has nothing at all in common with it"


def test_one_row_of_each_group_stays(make_docs):
    docs = make_docs([(7, PLAIN), (3, PLAIN), (3, PLAIN), (None, PLAIN), (3, OTHER), (None, "a third text without any id"), (5, None), (4, "")])
    docs = docs.withColumn("node", F.lit(1)).withColumn("fingerprint", F.lit("x")).withColumn("first", F.col("text"))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert got == sorted([(3, PLAIN), (3, OTHER), (None, "a third text without any id"), (4, "")], key=str)
    assert simhash.keep_one_of_each_group(docs.limit(0)).collect() == []


def test_groups_keep_rows_with_repeated_and_missing_ids(make_docs):
    got = simhash.near_duplicate_groups(make_docs([(3, PLAIN), (3, OTHER), (2, OTHER), (None, PLAIN), (None, "no id here at all")])).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in got), key=str) == sorted([(3, 3), (3, 2), (2, 2), (None, 3), (None, None)], key=str)


def test_secrets_of_repeated_and_missing_ids_are_redacted(spark, make_docs, tmp_path):
    # Made-up credentials.
    texts = [(1, "password=hunter22 end"), (1, "begin password=hunter22"), (None, "token: abcdef12"), (1, "password=hunter22 end"), (2, None)]
    docs = make_docs(texts)
    for clash in ("path", "blob", "spans"):
        docs = docs.withColumn(clash, F.lit("kept"))
    secret_scan.open_ledger(spark, str(tmp_path))
    clean = secret_scan.redacted(docs, secret_scan.scan_delivery(docs, str(tmp_path), "one"))
    assert clean.columns == docs.columns and clean.where("path = 'kept' and spans = 'kept'").count() == 5
    got = sorted(((r["doc_id"], r["text"]) for r in clean.collect()), key=str)
    assert got == sorted([(1, "[SECRET] end"), (1, "begin [SECRET]"), (None, "[SECRET]"), (1, "[SECRET] end"), (2, None)], key=str)


def test_grouping_sends_no_table_through_the_driver(make_docs, monkeypatch):
    """Tables that grow with the texts are never broadcast, however small their files are."""
    plans, write = [], simhash.written

    def noted(df, name):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return write(df, name)

    for module in (simhash, components):
        monkeypatch.setattr(module, "written", noted)
    docs = make_docs([PLAIN, PLAIN, OTHER, None])
    for result in (simhash.near_duplicate_groups(docs), simhash.keep_one_of_each_group(docs),
                   components.connected_components(docs.selectExpr("doc_id as a", "doc_id + 1 as b"))):
        noted(result, "result")
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
