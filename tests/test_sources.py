"""Tests for text files, exports, scratch space and versioned outputs."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar.concurrency import run_concurrently
from halfstar.sources.export import FORMAT_OPTIONS, export_table, read_export
from halfstar.sources.filesystem import fingerprint_paths
from halfstar.sources.replay import split_into_deliveries
from halfstar.sources.scratch import (
    LOCAL_SCRATCH_ENV_VAR,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from halfstar.sources.tables import MissingColumnError, read_table, create_small_table
from halfstar.sources.text import (
    parse_item_lines,
    parse_rating_lines,
    read_lines,
    write_lines,
)
from halfstar.sources.versions import VersionedOutput
from tests.support import assert_same_rows, collect_rows


def create_lines_df(spark, lines):
    return create_small_table(spark, zip(lines), "line STRING")


def get_table_folder(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_rating_line_status_reports_first_validation_error(spark):
    # Synthetic, deliberately malformed lines.
    statuses = {
        "": "field_count",
        "1::2::3::4::": "field_count",
        "x::2::9::y": "bad_id",
        "1:::2::3::4": "bad_id",
        "+1::2::3::4": "bad_id",
        "1::2::0::y": "bad_rating",
        "1::2::5.5::4": "bad_rating",
        "1::2::4e0::4": "bad_rating",
        "1::2::3::1504977834000": "bad_ts",
        "1::2::3::4\N{LINE SEPARATOR}": "bad_ts",
    }
    expected = [
        (line, status, None, None, None, None) for line, status in statuses.items()
    ]
    assert_same_rows(parse_rating_lines(create_lines_df(spark, statuses)), expected)


def test_numeric_parsing_ignores_whitespace_and_zero_padding(spark):
    parsed_df = parse_rating_lines(
        create_lines_df(spark, [" 007 ::999999999999999999:: 00.500 ::0"])
    )
    assert collect_rows(parsed_df.drop("line")) == [
        ("ok", 7, 999_999_999_999_999_999, 0.5, 0)
    ]


def test_item_parsing_preserves_quotes_and_spaces(spark):
    parsed_df = parse_item_lines(
        create_lines_df(spark, [' 2 ::"Q" x (1990) :: X', "x::a:::b"])
    )
    assert collect_rows(parsed_df.drop("line")) == [
        (2, '"Q" x (1990) ', " X"),
        (None, "a", ":b"),
    ]


def test_lines_round_trip_through_text_files(spark, tmp_path):
    bom_lines = ["\N{BYTE ORDER MARK}first", "\N{BYTE ORDER MARK}second"]
    lines_df = create_lines_df(spark, [*bom_lines, "", " ", '"', "\N{FILM FRAMES}", ""])
    write_lines(lines_df.coalesce(1), str(tmp_path))
    assert_same_rows(read_lines(spark, str(tmp_path)), lines_df)


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "ratings.dat.gz").write_bytes(
        gzip.compress(b"1::2::3::4\r\n5::6::0.5::7\r\n")
    )
    parsed_df = parse_rating_lines(read_lines(spark, str(tmp_path)))
    assert_same_rows(
        parsed_df.drop("line"), [("ok", 1, 2, 3.0, 4), ("ok", 5, 6, 0.5, 7)]
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "back\\slash",
        "\N{FILM FRAMES}",
    ]
    df = create_small_table(
        spark,
        [(text, index / 7) for index, text in enumerate(texts)],
        "text STRING, x DOUBLE",
    )
    export_table(df, str(tmp_path / "out"), file_format)
    assert_same_rows(
        read_export(spark, str(tmp_path / "out"), df.schema, file_format),
        df,
        tolerance=0,
    )


def test_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_table(spark.range(1), str(tmp_path))


def test_deliveries_contain_every_row_exactly_once(spark, awkward_dir):
    batches = [
        collect_rows(batch)
        for batch in split_into_deliveries(spark, awkward_dir, "rating_feed", 4)
    ]
    assert len(batches) == 4 and all(batches)
    assert_same_rows(sum(batches, []), read_table(spark, awkward_dir, "rating_feed"))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.dat").write_text("1")
    initial_fingerprint = fingerprint_paths(spark, str(tmp_path))
    assert fingerprint_paths(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "a.dat").write_text("12")
    assert fingerprint_paths(spark, str(tmp_path)) != initial_fingerprint


def test_nonstandard_column_names_require_mapping(spark, tmp_path):
    source_df = create_small_table(
        spark,
        [(1, 2, 3.0, 4)],
        "userId BIGINT, movieId BIGINT, rating DOUBLE, TS BIGINT",
    )
    source_df.write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(MissingColumnError, match="no column user_id, item_id"):
        read_table(spark, str(tmp_path), "ratings")
    mapped_df = read_table(
        spark, str(tmp_path), "ratings", {"user_id": "userId", "item_id": "movieId"}
    )
    assert mapped_df.first().asDict() == {
        "user_id": 1,
        "item_id": 2,
        "rating": 3.0,
        "ts": 4,
    }


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    assert get_table_folder(materialize(spark.range(3))).is_relative_to(
        get_checkpoint_folder(spark).removeprefix("file:")
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_checkpoint_dir_falls_back_to_env_var_then_warehouse(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/warehouse/"}
    )
    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, "/given")
    assert get_checkpoint_folder(session) == "/given"
    monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR)
    assert get_checkpoint_folder(session) == "file:/warehouse"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_dir = get_table_folder(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = run_concurrently(
            spark, lambda: get_table_folder(materialize(spark.range(3)))
        )[0]
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_failed_publish_preserves_last_committed_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.latest()
    with output.publish() as version:
        version.write("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), output.publish() as version:
        version.write("a", spark.range(2))
        raise KeyboardInterrupt
    assert output.latest().read("a").count() == 1

    with output.publish(note="third") as version:
        version.write("b", spark.range(3))
    assert (output.latest().notes, list(output.latest().schemas)) == (
        {"note": "third"},
        ["b"],
    )


def test_version_is_rebuilt_only_when_inputs_change(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    build_calls = []
    paths = [
        output.ensure(inputs, build_calls.append).path
        for inputs in ("one", "one", "two")
    ]
    assert len(build_calls) == 2 and paths[0] == paths[1] != paths[2]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    with VersionedOutput(spark, str(tmp_path)).publish() as version:
        stored_df = version.write(
            "t",
            create_small_table(spark, [], "part STRING, x INT"),
            partition_by=["part"],
        )
    assert (stored_df.columns, stored_df.count()) == (["part", "x"], 0)
