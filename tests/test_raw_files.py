from row_helpers import assert_same_rows, spark_rows
from tripcast.sources import csv_lines, raw_files


def write_raw_files(spark, data_dir, folder):
    """Write each raw file of the line table as a text file, lines in order."""
    rows = spark.read.parquet(f"{data_dir}/trip_lines.parquet").orderBy("source_file", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r.source_file, []).append(r.line)
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return rows


def test_numbered_lines_round_trip_across_splits(spark, sf001, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    rows = write_raw_files(spark, sf001, folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several splits per file
    try:
        got = spark_rows(raw_files.read_numbered_lines(spark, str(folder)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    # The text reader drops a byte-order mark at the start of a file.
    want = [(r.source_file, r.line_no, r.line[1:] if r.line_no == 1 and r.line.startswith("\ufeff") else r.line)
            for r in rows]
    assert any(r.line.startswith("\ufeff") for r in rows)
    assert_same_rows(got, want)


def test_raw_files_feed_the_line_rules(spark, sf001, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    write_raw_files(spark, sf001, folder)
    from_files = csv_lines.parse_lines(raw_files.read_numbered_lines(spark, str(folder)))
    from_table = csv_lines.parse_lines(spark.read.parquet(f"{sf001}/trip_lines.parquet"))
    assert_same_rows(spark_rows(from_files), spark_rows(from_table))


def test_command_line_ingests_raw_files(spark, sf001, tmp_path):
    from tripcast.__main__ import main
    folder = tmp_path / "raw"
    folder.mkdir()
    write_raw_files(spark, sf001, folder)
    out = str(tmp_path / "out")
    main(["ingest", "--files", str(folder), "--out", out])
    from_table = csv_lines.parse_lines(spark.read.parquet(f"{sf001}/trip_lines.parquet"))
    assert_same_rows(spark_rows(csv_lines.read_ingested_trips(spark, out)), spark_rows(from_table))
