"""What one task reads or holds stays bounded however large the tables are."""

from pyspark.sql import functions as F

from tierhouse.operators import graph
from tierhouse.plans import merges, pipelines, reports
from tierhouse.session import new_run_dir
from tierhouse.sources.tables import Warehouse


def test_export_splits_large_results(spark):
    rows = spark.range(25).select("id", F.concat(F.lit("a\nb"), "id").alias("text")).coalesce(1)
    folder = pipelines.export_csv(rows, new_run_dir(spark, "results") + "/export", rows_per_file=10)
    back = pipelines.read_export(spark, folder, rows.schema)
    assert len(back.inputFiles()) == 3
    assert sorted(back.collect()) == sorted(rows.collect())


def test_a_bucket_is_written_by_one_task(spark):
    wh = Warehouse(spark, new_run_dir(spark, "buckets"), name="one_file_buckets")
    wh.bucketed_table("silver", "state", "id long", buckets=5)
    rows = spark.range(0, 400, 1, 8).select("id", (F.col("id") % 5).cast("int").alias("key_bucket"))
    for _ in range(4):  # older writes are dropped together
        wh.overwrite_buckets("silver", "state", rows)
    files = wh.read("silver", "state").select(F.input_file_name()).distinct().count()
    assert files == 5
    assert sorted(r.id for r in wh.read("silver", "state").collect()) == list(range(400))


def test_a_merge_writes_only_the_rows_of_its_batch(spark):
    wh = Warehouse(spark, new_run_dir(spark, "merges"), name="small_merges")
    order = [("day", "desc", "last")]
    merges.state_table(wh, "silver", "state", "id long, day int, note string", "id", order)
    assert wh.read("silver", "state").count() == 0
    merges.merge_into_state(wh, "silver", "state", spark.range(1000).selectExpr("id", "5 AS day", "'first' AS note"), "id", order)
    best = {n: (5, "first") for n in range(1000)}
    for batch in range(12):
        day = None if batch == 3 else batch
        rows = [(n, day, f"batch {batch}") for n in range(batch, 1000, 100)] + [(None, batch, "no id")]
        merges.merge_into_state(wh, "silver", "state", spark.createDataFrame(rows, "id long, day int, note string"), "id", order)
        for n, *row in rows:
            best[n] = min(best.get(n, (None, "")), tuple(row), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert {r.id: (r.day, r.note) for r in wh.read("silver", "state").collect()} == best
    sizes = [r["count"] for r in wh.read("silver", "state__pieces").groupBy("batch_id").count().collect()]
    assert max(sizes) == 1000 and sizes.count(1000) == 1 and sum(sizes) < 1400


def test_components_of_texts_are_found_over_numbers(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "write_once", lambda df, purpose, f=graph.write_once: written.append((purpose, df.dtypes)) or f(df, purpose))
    nodes = spark.createDataFrame([("b",), ("e",), ("z",), ("z",)], "node string")
    edges = spark.createDataFrame([("c", "b"), ("c", "a"), ("c", "a"), ("e", "f"), ("x", "x"), (None, "a"), ("y", None)], "src string, dst string")
    found = graph.connected_components(nodes, edges).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("c", "a"), ("e", "e"), ("f", "e"), ("z", "z")]
    assert {kind for purpose, types in written if purpose == "edges" for _, kind in types} == {"bigint"}


def test_country_report_deals_lines_out_before_grouping(spark, capsys):
    fact = spark.sql("select date'2024-01-02' as order_date, 1L as customer_key, 'o1' as order_number, 5 as sales_amount "
                     "union all select date'2024-01-02', null, 'o1', 7 union all select date'2024-03-02', 2L, 'o2', null")
    customers = spark.createDataFrame([(1, "Norway"), (2, "Norway")], "customer_key long, country string")
    report = reports.sales_by_country_year(fact, customers)
    report.explain()
    plan = capsys.readouterr().out
    scanned = plan[plan.index("REPARTITION_BY_COL"):]
    assert "Aggregate" not in scanned
    assert sorted(map(tuple, report.collect()), key=str) == [(2024, "Norway", 2, 2, 5), (2024, None, 1, 0, 7)]
