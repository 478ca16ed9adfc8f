"""Test readers and writers. All malformed lines and edge-case IDs are synthetic."""

import csv
from decimal import Decimal
from functools import partial

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from couponworks.plans.outputs import read_coupon_ranking
from couponworks.queries.catalog import get_all_queries
from couponworks.sources import feed, files, inference, logs, schemas, sinks, views
from tests import made_up
from tests.compare import assert_same_rows, parts, collect_rows, read_output_lines

hypothesis_settings = hypothesis.settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
edge_case_texts = st.text(",\"\\'#\n\r\t é券𝒜a0\0\ufeff", min_size=1, max_size=6)


def test_online_csv_maps_columns_by_position(spark, tmp_path):
    path = tmp_path / "online.csv"
    path.write_text(
        'Date,b,c,d,e,f,User_id\n1, 2,null,"","0,85",,7\n\n1,2\n1,2,3,4,5,6,7,8\n'
    )
    log_df = logs.read_online_log(spark, str(path))
    assert log_df.schema == schemas.ONLINE_LOG
    assert collect_rows(log_df) == [
        ("1", " 2", "null", None, "0,85", None, "7"),
        ("1", "2", None, None, None, None, None),
        ("1", "2", "3", "4", "5", "6", "7"),
    ]


def test_offline_csv_maps_columns_by_name_and_keeps_offers_as_strings(spark, tmp_path):
    path = tmp_path / "offline.csv"
    path.write_text(
        "Date,COUPON_ID,Discount_rate,Note\n20160105,07,20:05:00,x\n", "utf-8-sig"
    )
    for multi_line in (False, True):
        log_df = logs.read_offline_log(spark, str(path), multi_line=multi_line)
        assert log_df.columns == ["date_used", "coupon_id", "discount_rate", "Note"]
        assert collect_rows(log_df) == [("20160105", "07", "20:05:00", "x")]


def test_offline_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Coupon_id,Date\n7,20160105\n")
    (tmp_path / "b.csv").write_text("Date,Coupon_id\n20160105,7\n")
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        logs.read_offline_log(spark, str(tmp_path)).collect()


def test_parquet_integer_columns_are_read_as_strings(spark, tmp_path):
    path = str(tmp_path / "offline.parquet")
    made_up.table(spark, [(7, 20160105)], "Coupon_id bigint, Date int").write.parquet(
        path
    )
    log_df = logs.read_offline_log(spark, path)
    assert [row.asDict() for row in log_df.collect()] == [
        {"coupon_id": "7", "date_used": "20160105"}
    ]


def test_schema_inference_scans_all_rows(spark, tmp_path):
    path = tmp_path / "log.csv"
    lines = ["User_id,Coupon_id,Discount_rate,Distance,Date,Long,Blank,Odd"]
    lines += ["1,7,20:05:00,2,20160105,1,,1"] * 3000 + [
        f"+2,null,20:5,2.5,,{10**20},,NaN"
    ]
    path.write_text("\n".join(lines))

    profile_df = inference.describe_csv(spark, str(path)).select(
        "inferred_kind", "filled_count"
    )
    assert [row.inferred_kind for row in profile_df.collect()] == (
        "integer text text decimal integer integer text text".split()
    )
    assert [row.filled_count for row in profile_df.collect()] == [3001] * 4 + [
        3000,
        3001,
        0,
        3001,
    ]
    typed_df = inference.read_csv_inferred(spark, str(path))
    assert typed_df.columns[:5] == [
        "user_id",
        "coupon_id",
        "discount_rate",
        "distance",
        "date_used",
    ]
    assert tuple(typed_df.tail(1)[0]) == (
        2,
        "null",
        "20:5",
        2.5,
        None,
        Decimal(10**20),
        None,
        "NaN",
    )
    split_df = inference.split_columns_by_kind(
        typed_df, ["user_id", "distance", "coupon_id", "absent"]
    )
    non_null = {
        name: value
        for name, value in split_df.first().asDict().items()
        if value is not None
    }
    assert len(split_df.columns) == 12
    assert non_null == {
        "user_id_integer": 1,
        "distance_decimal": 2.0,
        "coupon_id_text": "7",
    }


@hypothesis_settings
@hypothesis.given(st.lists(edge_case_texts, min_size=60, max_size=200))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, values):
    rows = [(value, i, value) for i, value in enumerate([None, "null", *values])]
    df = made_up.table(spark, rows, "merchant_id string, n bigint, last string")
    for save in (sinks.save_csv, sinks.save_single_csv):
        assert_same_rows(
            collect_rows(save(df, str(tmp_path_factory.mktemp("csv")))), rows
        )


@pytest.mark.parametrize("save", [sinks.save_csv, sinks.save_single_csv])
def test_csv_round_trip_preserves_bom_in_first_row(spark, tmp_path, save):
    rows = [("\ufeff7", 1), ("7", None), (None, 3)]
    df = made_up.table(spark, rows, "merchant_id string, n bigint").coalesce(1)
    assert collect_rows(save(df, str(tmp_path))) == rows


@pytest.mark.parametrize(
    "write", [sinks.write_text, sinks.write_csv, sinks.write_single_csv]
)
@pytest.mark.parametrize("n_rows", [0, 100])
def test_writer_returns_output_metrics(spark, tmp_path, write, n_rows):
    df = spark.range(0, n_rows, numPartitions=3).orderBy(F.desc("id"))
    metrics = write(df, str(tmp_path / "out"), totals=[F.sum("id").alias("total")])
    assert (metrics["row_count"], metrics["total"]) == (
        n_rows,
        sum(range(n_rows)) or None,
    )


def test_single_csv_has_one_header_and_overwrites_previous_output(
    spark, settings, tmp_path
):
    df = spark.range(0, 500, numPartitions=6).selectExpr(
        "id AS user_id", "0.5D AS probability"
    )
    with settings({"spark.sql.files.maxRecordsPerFile": "100"}):
        sinks.write_single_csv(df, str(tmp_path))
    assert len(parts(tmp_path)) == 1 and len(read_output_lines(tmp_path)) == 501

    sinks.write_single_csv(df.filter("user_id < 0"), str(tmp_path))
    assert read_output_lines(tmp_path) == ["User_id,Probability"]


@pytest.mark.parametrize(
    "write",
    [
        partial(sinks.write_text, mode="overwrite"),
        sinks.write_csv,
        sinks.write_single_csv,
    ],
)
def test_writer_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for wrong_path in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(3), str(wrong_path))
    assert notes.read_text() == "keep me"


def test_write_text_leaves_lines_unquoted_and_rejects_existing_dir(spark, tmp_path):
    rows = [("a,b", 3), ('"q" ', 2), ("7", 1)]
    df = made_up.table(spark, rows, "coupon_id string, usage_count bigint")
    path = str(tmp_path / "ranking")
    sinks.write_text(df, path)
    assert read_output_lines(path) == ["a,b,3", '"q" ,2', "7,1"]
    assert_same_rows(collect_rows(read_coupon_ranking(spark, path)), rows)
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_text(df, path)


def test_feed_parsing_matches_csv_reader(spark, awkward_dir):
    lines_df = feed.filter_data_lines(
        logs.read_feed(spark, f"{awkward_dir}/online_feed.parquet")
    )
    reasons = set()
    for row in feed.parse_lines(lines_df).collect():
        fields = next(csv.reader([row.raw_line]))
        reasons.add(row.reason)
        assert (row.reason is None) == (len(fields) == 7 and fields[0] != "User_id")
        if row.reason is None:
            assert [row[name] or "" for name in schemas.ONLINE_LOG.names] == fields
    assert reasons == {None, "wrong_field_count", "repeated_header"}


def test_edge_case_feed_line_does_not_corrupt_next_line_or_fail_job(spark, tmp_path):
    clean_row = ("u", "m", "1", "7", "0.9", "20240101", "20240102")
    noncharacter_row = ("u\uffff", *clean_row[1:])
    oversized_line = "x," * 1_000_005
    lines = [
        made_up.HEADER,
        ",".join(noncharacter_row),
        ",".join(clean_row),
        oversized_line,
        f'"x",{oversized_line}',
    ]
    feed_rows = [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    made_up.write_parquet(
        tmp_path / "online_feed.parquet", feed_rows, schemas.ONLINE_FEED
    )
    made_up.write_parquet(tmp_path / "online_log.parquet", [], schemas.ONLINE_LOG)
    expected = {
        "csv_scan_declared": [noncharacter_row, clean_row, ("x",) * 7, ("x",) * 7],
        "stream_ingest_feed": [(1, 2, *noncharacter_row), (1, 3, *clean_row)],
        "stream_feed_quarantine": [
            (*line, "wrong_field_count") for line in feed_rows[3:]
        ],
        "merge_coupon_usage": [("7", 2, 2)],
    }
    for name, rows in expected.items():
        assert_same_rows(
            collect_rows(get_all_queries()[name](spark, str(tmp_path))), rows
        )


def test_large_feed_file_is_unpacked_into_multiple_part_files(
    spark, settings, tmp_path
):
    columns = ("5L AS file_id", "id AS line_no", "'1,2' AS raw_line")
    single_file_df = spark.range(1, 2001).selectExpr(*columns)
    path = tmp_path / "unpacked"
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        feed.unpack_feed(single_file_df.union(single_file_df), str(path))
    assert len(parts(path)) > 1
    assert {part.read_text().splitlines()[0] for part in parts(path)} == {
        made_up.HEADER
    }
    assert logs.read_online_log(spark, str(path)).count() == 1999


def test_run_sql_supports_parameters_and_subqueries(spark):
    statement = "SELECT id FROM numbers WHERE id > (SELECT avg(id) FROM numbers) AND id <> :skip"
    result_df = views.run_sql(
        spark, statement, {"numbers": spark.range(6)}, {"skip": 4}
    )
    assert_same_rows(collect_rows(result_df), [(3,), (5,)])


def test_read_json_record_returns_none_if_missing_or_truncated(spark, tmp_path):
    path = tmp_path / "new" / "record.json"
    assert files.read_json_record(spark, str(path)) is None
    files.write_record(spark, str(path), {"name": "券", "numbers": [1, 0.1]})
    assert files.read_json_record(spark, str(path)) == {
        "name": "券",
        "numbers": [1, 0.1],
    }
    content = path.read_bytes()
    for length in (0, len(content) - 1):
        path.write_bytes(content[:length])
        assert files.read_json_record(spark, str(path)) is None
