"""End-to-end tests that CLI commands run the corresponding jobs."""

import pytest

from halfstar.cli import main
from halfstar.plans.current import CurrentRatings
from halfstar.plans.erasure import TABLES, RatingStore
from halfstar.queries import scoring
from halfstar.queries.index import all_queries, reference_sql
from halfstar.sources.tables import read_table, create_small_table, table_path
from halfstar.sources.text import write_lines
from halfstar.sources.versions import VersionedOutput
from halfstar.streaming.ingest import RatingIngest
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def paths(spark, tiny_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, table_name in (("feed", "rating_feed"), ("requests", "score_requests")):
        read_table(spark, tiny_dir, table_name).write.parquet(str(input_dir / name))
    for name, table_name in (("ratings", "rating_lines"), ("movies", "movie_lines")):
        write_lines(read_table(spark, tiny_dir, table_name), str(input_dir / name))
    scoring.publish_final_model(spark, tiny_dir, str(input_dir / "model"))
    return {path.name: str(path) for path in input_dir.iterdir()}


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_query_exports_to_csv(spark, tiny_dir, tmp_path):
    main(
        [
            "query",
            "rating_distribution",
            tiny_dir,
            "--out",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert (
        next(tmp_path.glob("out/*.csv"))
        .read_text()
        .startswith("rating,n,share,mean_rating\n")
    )


def test_study_applies_options_and_predict_uses_its_model(
    spark, paths, tiny_dir, tmp_path, capsys
):
    main(
        [
            "study",
            paths["ratings"],
            paths["movies"],
            str(tmp_path),
            "--grid",
            "2.25",
            "--holdout-share",
            "0.2",
        ]
    )
    assert "RM+U+G+T" in capsys.readouterr().out
    assert (
        VersionedOutput(spark, f"{tmp_path}/model")
        .latest()
        .read("overall")
        .first()
        .penalty
        == 2.25
    )
    main(
        [
            "predict",
            f"{tmp_path}/model",
            paths["requests"],
            table_path(tiny_dir, "movies"),
            f"{tmp_path}/answers",
        ]
    )
    predictions_df = (
        VersionedOutput(spark, f"{tmp_path}/answers").latest().read("predictions")
    )
    assert (
        predictions_df.filter("fallback IS NOT NULL").count()
        == read_table(spark, tiny_dir, "score_requests").count()
    )


def test_upsert_and_refresh_initialize_from_history(spark, paths, tiny_dir, tmp_path):
    for command in ("upsert", "refresh"):
        main(
            [
                command,
                paths["feed"],
                f"{tmp_path}/{command}",
                "--history",
                table_path(tiny_dir, "ratings"),
            ]
        )
    current_df = CurrentRatings(spark, f"{tmp_path}/upsert").read()
    assert_same_rows(
        current_df, run_sql(reference_sql()["upsert_rating_feed"], tiny_dir)
    )
    user_effects_df = (
        VersionedOutput(spark, f"{tmp_path}/refresh/model")
        .latest()
        .read("user_effects")
    )
    assert_same_rows(
        user_effects_df.select("user_id"), current_df.select("user_id").distinct()
    )


def test_intervals_uses_published_margin_for_known_new_and_anonymous_users(
    spark, tmp_path
):
    requests = [(1, 1, 1, 0), (2, 9, 9, 0), (3, None, 1, None)]
    test_ratings = [(1, 1, 4.0, ts) for ts in range(10)]
    data_dir = write_tables(
        tmp_path,
        ratings=[(1, 1, 3.0, 0)],
        test_ratings=test_ratings,
        score_requests=requests,
    )
    scoring.publish_prediction_intervals(spark, data_dir, f"{tmp_path}/model")
    main(
        [
            "intervals",
            f"{tmp_path}/model",
            table_path(data_dir, "score_requests"),
            f"{tmp_path}/answers",
        ]
    )
    intervals_df = (
        VersionedOutput(spark, f"{tmp_path}/answers").latest().read("intervals")
    )
    assert_same_rows(
        intervals_df.select("request_id", "prediction", "margin"),
        [(n, 3.0, 1.0) for n in (1, 2, 3)],
    )


def test_erase_publishes_remaining_rows_and_reports_previous_version(spark, tmp_path):
    data_dir = write_tables(tmp_path, ratings=[(1, 1, 4.0, 0), (2, 1, 2.0, 0)])
    store = RatingStore(spark, f"{tmp_path}/store")
    store.load(
        {name: read_table(spark, data_dir, name) for name in TABLES},
        read_table(spark, data_dir, "movies"),
    )
    previous_version_path = store.latest().path
    create_small_table(spark, [(1,)], "userId BIGINT").write.parquet(
        f"{tmp_path}/users"
    )
    args = [f"{tmp_path}/users", table_path(data_dir, "movies"), f"{tmp_path}/store"]
    with pytest.raises(SystemExit) as exc_info:
        main(["erase", *args, "--columns", "user_id=userId"])
    assert previous_version_path in exc_info.value.code
    assert_same_rows(store.latest().read("ratings"), [(2, 1, 2.0, 0)])


def test_watch_files_ingests_ratings(spark, paths, tiny_dir, tmp_path):
    main(["watch-files", paths["ratings"], str(tmp_path)])
    expected = run_sql(reference_sql()["stream_ingest_ratings"], tiny_dir)
    assert_same_rows(RatingIngest(spark, str(tmp_path)).result(), expected)


@pytest.mark.parametrize(
    ("command", "inputs", "column"),
    [
        ("watch-effects", ["feed"], "effect"),
        ("watch-trends", ["feed"], "last_day"),
        ("watch-sittings", ["feed"], "start_ts"),
        ("watch-errors", ["model", "feed"], "mean_error"),
        ("watch-requests", ["model", "requests"], "basis"),
        ("watch-outcomes", ["requests", "feed"], "wait_seconds"),
    ],
)
def test_watch_command_processes_backlog_and_prints_result(
    paths, tmp_path, capsys, command, inputs, column
):
    main([command, *(paths[name] for name in inputs), str(tmp_path)])
    stdout = capsys.readouterr().out
    assert column in stdout and "only showing top 20 rows" in stdout
