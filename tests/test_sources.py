"""CSV exports and tables: header names, file order and exact text."""

from shoplake.sources import append_csv, read_csv, read_raw_csv, write_csv

# Made-up fields that a careless CSV reader or writer would change.
ODD_TEXT = ["", None, "a\nb", "a\r\nb", "\r", 'say "hi"', '"', "a,b", " padded ", "\\", '\\"', "null", "é", "#x"]


def test_csv_columns_follow_each_files_header(spark, scratch):
    # A made-up export of two files with their columns in different orders.
    with open(f"{scratch}/part-1.csv", "w") as f:
        f.write('name,customer_id,city\n"Rao, Asha",7,\nDev,8,"Old ""Fort"""\n')
    with open(f"{scratch}/part-2.csv", "w") as f:
        f.write('customer_id,city,name\n9,"Two\nlines", Lee \n')
    rows = read_raw_csv(spark, scratch, ("customer_id", "name", "city", "phone")).orderBy("load_seq").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("7", "Rao, Asha", "", ""),
        ("8", "Dev", 'Old "Fort"', ""),
        ("9", " Lee ", "Two\nlines", ""),
    ]


def test_written_csv_reads_back_unchanged(spark, scratch):
    rows = [(i, text, None if text is None else 1) for i, text in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "i int, text string, n int")
    write_csv(df, f"{scratch}/out")
    write_csv(df, f"{scratch}/out")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/out", df.schema).collect())) == rows
    append_csv(df, f"{scratch}/out")
    assert read_csv(spark, f"{scratch}/out", df.schema).count() == 2 * len(rows)


def test_matching_headers_does_not_move_the_rows_of_csv_exports(spark, scratch):
    rows = spark.createDataFrame([("1", "Asha"), ("2", "Ravi")], "customer_id string, name string")
    rows.write.option("header", True).csv(f"{scratch}/customers")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = read_raw_csv(spark, f"{scratch}/customers", ("customer_id", "name"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.name for r in found.collect()) == ["Asha", "Ravi"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
