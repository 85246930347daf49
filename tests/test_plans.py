"""Tests that batch jobs persist the expected outputs, recover from failures and are idempotent."""

import random
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.models.additive import AdditiveModel
from halfstar.models.bias import BiasModel
from halfstar.models.ladder import METHODS
from halfstar.plans import study as study_module
from halfstar.plans.current import CURRENT_RATINGS, CurrentRatings
from halfstar.plans.fold_in import FoldInModel
from halfstar.plans.ledger import (
    VersionedTableStore,
    UpsertTable,
    SumTable,
    distinct_days,
)
from halfstar.plans.onboard import onboard_splits
from halfstar.plans.refresh import IncrementalModel
from halfstar.plans.split import ColdKeyError, check_coverage
from halfstar.plans.study import StudyPipeline
from halfstar.queries import archive, scoring
from halfstar.queries.index import expand_sql, reference_sql
from halfstar.sources import versions
from halfstar.sources.tables import (
    MissingColumnError,
    read_valid_ratings,
    read_table,
    create_small_table,
)
from halfstar.sources.versions import OUTPUT_ROOT_KEY, VersionedOutput
from tests.support import (
    assert_same_rows,
    input_bytes_read,
    get_physical_plan,
    create_ratings_df,
    collect_rows,
    run_sql,
    shuffle_bytes_written,
)

STAGES = ("archive", "split", "profile", "model", "scores")
FIGURES = (
    "rating_distribution",
    "user_mean_histogram",
    "item_effect_histogram",
    "genre_mean_histogram",
    "year_mean_histogram",
    "user_activity_curve",
    "item_popularity_curve",
    "genre_rating_curve",
    "genre_popularity_extremes",
    "sparsity_grid",
)
EVENT_SCHEMA = (
    "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def stop(*_):
    raise SimulatedFailure


def build_archive_sql(query_name):
    """Return a query's reference SQL, rewritten to read the archive's splits instead of the typed tables."""
    return reference_sql()[query_name].replace(
        expand_sql("$tables"), "$lines, $warm_holdout, $split"
    )


def get_committed_versions(spark, folder):
    return {
        stage: [
            version.path
            for version in VersionedOutput(spark, f"{folder}/{stage}").history()
        ]
        for stage in STAGES
    }


@pytest.fixture(scope="module")
def study(spark, tiny_dir, tmp_path_factory):
    """Return a pipeline over shuffled input lines that failed before its last stage, and its committed versions."""
    folder = tmp_path_factory.mktemp("study")
    for name in ("rating_lines", "movie_lines"):
        lines = [
            f"{line}\n" for (line,) in collect_rows(read_table(spark, tiny_dir, name))
        ]
        random.Random(1).shuffle(lines)
        (folder / f"{name}.dat").write_text("".join(lines), encoding="utf-8")
    args = (
        spark,
        f"{folder}/rating_lines.dat",
        f"{folder}/movie_lines.dat",
        f"{folder}/out",
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(study_module, "store_scores", stop)
        StudyPipeline(*args).run()
    return StudyPipeline(*args), get_committed_versions(spark, f"{folder}/out")


def test_failed_study_resumes_without_rerunning_completed_stages(
    spark, tiny_dir, study
):
    pipeline, versions_before = study
    assert [len(versions_before[stage]) for stage in STAGES] == [1, 1, 1, 1, 0]
    scores = collect_rows(pipeline.run())
    assert [row[1] for row in scores] == list(METHODS)
    assert_same_rows(scores, run_sql(reference_sql()["run_rating_study"], tiny_dir))
    versions_after = get_committed_versions(spark, pipeline.folder)
    assert {**versions_after, "scores": []} == versions_before

    assert (
        collect_rows(
            StudyPipeline(
                spark, pipeline.ratings_path, pipeline.items_path, pipeline.folder
            ).run()
        )
        == scores
    )
    assert get_committed_versions(spark, pipeline.folder) == versions_after


def test_study_persists_both_tuning_curves(tiny_dir, study):
    assert_same_rows(
        study[0].model.read("penalty_curve"),
        run_sql(build_archive_sql("tune_lambda"), tiny_dir),
    )
    assert_same_rows(
        study[0].scores.read("genre_penalty_curve"),
        run_sql(build_archive_sql("tune_genre_lambda"), tiny_dir),
    )


def test_study_persists_best_genre_penalty(study):
    curve = collect_rows(study[0].scores.read("genre_penalty_curve"))
    assert collect_rows(study[0].scores.read("best_genre_penalty")) == [
        min(curve, key=lambda point: point[2])
    ]


def test_study_publishes_configured_model_variant(tiny_dir, study):
    pipeline = replace(study[0], grid=(5.0,), basis="consistent", genre_form="shrunk")
    scores = {
        row[:2]: row[2]
        for row in collect_rows(
            run_sql(build_archive_sql("compare_residual_bases"), tiny_dir)
        )
    }
    assert pipeline.run().filter("step = 7").first().rmse == pytest.approx(
        scores["consistent", "shrunk"], abs=1e-9
    )
    assert (
        pipeline.split.path == study[0].split.path
        and pipeline.model.notes["genre_form"] == "shrunk"
    )


def test_split_partition_is_readable_independently(spark, study):
    test_df = spark.read.parquet(f"{study[0].split.path}/sets/split=test")
    assert (
        test_df.columns
        == ["user_id", "item_id", "rating", "ts", "title", "genres", "year"]
        and test_df.count() > 0
    )


def test_archive_records_rejected_lines_and_rebuilds_when_inputs_change(
    spark, tmp_path
):
    # Synthetic, deliberately malformed lines.
    (tmp_path / "r").write_text("1::5::4::0\n1::6::4::0\n1::5::NA::0\n")
    (tmp_path / "m").write_text(
        "5::B::x\n5::B::x\n05::Z::y\n05::Z::y\n05::Z::y\nid::title::genres\n"
    )
    args = (spark, str(tmp_path / "r"), str(tmp_path / "m"), str(tmp_path / "out"))
    version = StudyPipeline(*args).archive
    assert_same_rows(
        version.read("facts"),
        [(1, 5, 4.0, 0, "Z", "y", 1970), (1, 6, 4.0, 0, None, None, 1970)],
    )
    assert_same_rows(version.read("bad_rating_lines"), [("1::5::NA::0", "bad_rating")])
    ignored_lines = [
        ("5::B::x", "repeated_id", 2),
        ("05::Z::y", "repeated_line", 2),
        ("id::title::genres", "bad_id", 1),
    ]
    assert_same_rows(version.read("ignored_item_lines"), ignored_lines)

    (tmp_path / "r").write_text("2::5::1::0\n")
    assert StudyPipeline(*args).archive.read("facts").count() == 1


def test_coverage_check_rejects_holdout_key_missing_from_train(spark):
    schema = "user_id BIGINT, item_id BIGINT, split STRING"
    check_coverage(
        create_small_table(
            spark, [(1, 1, "train"), (1, 1, "test"), (2, 2, "dropped")], schema
        )
    )
    with pytest.raises(ColdKeyError, match="item_id 2"):
        check_coverage(
            create_small_table(spark, [(1, 1, "train"), (1, 2, "validation")], schema)
        )


def test_valid_and_invalid_rating_lines_are_stored_separately(
    spark, awkward_dir, tmp_path
):
    parsed_df = archive.read_ratings(spark, awkward_dir, str(tmp_path))
    version = VersionedOutput(spark, str(tmp_path / "parsed")).latest()
    assert all(path.endswith(".parquet") for path in parsed_df.inputFiles())
    assert_same_rows(
        version.read("ratings"),
        parsed_df.filter("status = 'ok'").drop("line", "status"),
    )
    assert_same_rows(
        version.read("bad_lines"),
        parsed_df.filter("status != 'ok'").select("line", "status"),
    )


def test_stored_validation_score_counts_missing_predictions(
    spark, awkward_dir, tmp_path
):
    predictions = scoring.final_validation(spark, awkward_dir, str(tmp_path))
    assert collect_rows(
        VersionedOutput(spark, str(tmp_path)).latest().read("score")
    ) == [(predictions.count(), 1, None)]


def test_republishing_replaces_entire_model(spark, awkward_dir, tiny_dir, tmp_path):
    scoring.publish_final_model(spark, awkward_dir, str(tmp_path))
    republished = scoring.publish_final_model(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        republished, run_sql(reference_sql()["publish_final_model"], tiny_dir)
    )


def test_new_session_loads_model_published_under_output_root(spark, tiny_dir, tmp_path):
    writer_session = spark.newSession()
    writer_session.conf.set(OUTPUT_ROOT_KEY, str(tmp_path))
    published = collect_rows(scoring.publish_final_model(writer_session, tiny_dir))
    assert_same_rows(
        AdditiveModel.load(
            VersionedOutput(spark.newSession(), f"{tmp_path}/model").latest()
        ).values(),
        published,
    )


def test_onboarding_maps_external_columns_and_classifies_rows(spark, tmp_path):
    expected = [
        ("train", 1, 1, 4.0, 9, "kept"),
        *[("train", 1, 1, 4.0, 9, "superseded")] * 2,
        ("train", 1, 1, 5.0, None, "superseded"),
        ("train", 2, 2, 1.0, None, "kept"),
        ("train", 3, 1, float("nan"), 1, "invalid"),
        ("test", 1, 1, 3.0, 1, "leaked"),
        ("test", 1, 2, 3.0, 1, "kept"),
        ("test", 3, 1, 3.0, 1, "cold"),
        ("validation", 3, 1, 3.0, 1, "leaked"),
        ("validation", 2, 1, None, 1, "invalid"),
    ]
    column_mapping = {"user_id": "userId", "ts": "rated at"}
    paths = []
    for split in ("train", "test", "validation"):
        paths.append(f"{tmp_path}/{split}")
        split_df = create_ratings_df(
            spark, [row[1:5] for row in expected if row[0] == split]
        )
        split_df.withColumnsRenamed(column_mapping).write.parquet(paths[-1])
    output = VersionedOutput(spark, f"{tmp_path}/out")
    with pytest.raises(
        MissingColumnError, match="no column movieId"
    ), output.publish() as version:
        onboard_splits(version, *paths, column_mapping | {"item_id": "movieId"})
    assert not (tmp_path / "out").exists()

    with output.publish() as version:
        classified_df = onboard_splits(version, *paths, column_mapping)
    assert_same_rows(classified_df, expected)
    assert collect_rows(spark.read.parquet(f"{version.path}/sets/split=test")) == [
        (1, 2, 3.0, 1)
    ]


def test_fold_in_matches_ridge_solution_with_fixed_item_factors(
    spark, tiny_dir, tmp_path
):
    model = FoldInModel(spark, str(tmp_path))
    feed = read_table(spark, tiny_dir, "rating_feed")
    model.start(read_table(spark, tiny_dir, "ratings"))
    item_rows = collect_rows(model.values())
    for batch in (feed.filter("event_id % 2 = 0"), feed):
        model.fold_in(batch)
    model_rows = collect_rows(model.values())
    assert_same_rows([row for row in model_rows if row[0] == "item"], item_rows)

    def collect_ratings(table):
        return collect_rows(
            run_sql(
                f"WITH $tables, $feed SELECT user_id, item_id, rating FROM {table}",
                tiny_dir,
            )
        )

    items = {row[1]: row for row in item_rows}
    history = collect_ratings("train")
    mean = np.mean([row[2] for row in history])
    events = [row for row in collect_ratings("feed") if row[1] in items]
    users = {row[1]: row for row in model_rows if row[0] == "user"}
    assert users.keys() == {row[0] for row in events}
    for user, (_, _, n, effect, factors) in users.items():
        user_ratings = [
            (items[item], rating)
            for rater, item, rating in history + events
            if rater == user
        ]
        features = np.array([[1, *item_row[4]] for item_row, _ in user_ratings])
        targets = np.array(
            [rating - mean - item_row[3] for item_row, rating in user_ratings]
        )
        expected = np.linalg.solve(
            features.T @ features + 5 * np.eye(features.shape[1]), features.T @ targets
        )
        assert n == len(user_ratings) and np.allclose(
            [effect, *factors], expected, atol=1e-9
        )
    reloaded = FoldInModel(spark, str(tmp_path)).model()
    assert (
        reloaded.predict_warm(
            read_valid_ratings(spark, tiny_dir, "test_ratings")
        ).count()
        > 0
    )


def test_store_reads_are_consistent_across_compactions(either, tmp_path):
    sum_table = SumTable("sums", "key STRING, n BIGINT", ["key"])
    upsert_table = UpsertTable("best", "key STRING, n BIGINT", ["key"], order="n DESC")
    store = VersionedTableStore(
        either, str(tmp_path), [sum_table, upsert_table], merge_every=2
    )
    assert collect_rows(store.read(sum_table)) == []
    steps = [
        ([("a", 1), ("a", 2), (None, 5), ("z", 1)], [("a", 3), (None, 5), ("z", 1)]),
        ([("a", -3), (None, 1)], [(None, 6), ("z", 1)]),
        ([("b", 4)], [(None, 6), ("z", 1), ("b", 4)]),
        ([("b", 1)], [(None, 6), ("z", 1), ("b", 5)]),
        ([("z", -1)], [(None, 6), ("b", 5)]),
        ([], [(None, 6), ("b", 5)]),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        with store.batch(number=batch_id) as write:
            for table in (sum_table, upsert_table):
                write(table, create_small_table(either, changes, table.schema))
        metadata = store.last_notes()
        assert (metadata["number"], 1 + len(metadata["rests_on"])) == (
            batch_id,
            (batch_id + 1).bit_count(),
        )
        assert_same_rows(store.read(sum_table), expected)
    assert_same_rows(
        store.read(upsert_table), [("a", 2), (None, 5), ("z", 1), ("b", 4)]
    )


def test_read_days_prunes_day_partitions(large, tmp_path):
    table = SumTable("sums", "ts BIGINT, n BIGINT", ["ts"], by_day_of="ts")
    store = VersionedTableStore(large, str(tmp_path), [table], merge_every=2)
    for _ in range(3):
        with store.batch() as write:
            write(
                table,
                create_small_table(
                    large,
                    [(None, 1), *((day * 86_400, 1) for day in range(5))],
                    table.schema,
                ),
            )
    actual = store.read_days(
        table,
        distinct_days(
            create_small_table(large, [(None,), (3 * 86_400 + 7,)], "ts BIGINT")
        ),
    )
    assert_same_rows(actual, [(None, 3), (3 * 86_400, 3)])
    assert {path.split("/")[-2] for path in actual.inputFiles()} == {
        "day_number=-1",
        "day_number=3",
    }


def test_bucketed_table_is_not_shuffled_when_joined_with_batch(large, tmp_path):
    store = VersionedTableStore(large, str(tmp_path), [CURRENT_RATINGS])
    columns = (
        "id AS user_id",
        "hash(id) AS item_id",
        "1D AS rating",
        "id AS ts",
        "0 AS event_id",
    )
    history = large.range(200_000).selectExpr(*columns)
    batch = history.filter("user_id < 10").withColumn("rating", F.lit(2.0))
    for df in (history, batch):
        with store.batch() as write:
            write(CURRENT_RATINGS, df)
    shuffle_bytes_before = shuffle_bytes_written(large)
    assert_same_rows(store.read_matching(CURRENT_RATINGS, batch), batch)
    store.compact()
    assert tuple(
        store.read(CURRENT_RATINGS).selectExpr("count(*)", "sum(rating)").first()
    ) == (200_000, 200_010)
    assert shuffle_bytes_written(large) - shuffle_bytes_before < 20_000


def test_read_matching_uses_one_hash_join_regardless_of_version_count(large, tmp_path):
    store = VersionedTableStore(large, str(tmp_path), [CURRENT_RATINGS])
    for ts in range(3):
        batch = create_small_table(
            large,
            [(user, 1, 2.0, ts, ts) for user in range(40)],
            CURRENT_RATINGS.schema,
        )
        with store.batch() as write:
            write(CURRENT_RATINGS, batch)
    matched_df = store.read_matching(CURRENT_RATINGS, batch.union(batch))
    assert get_physical_plan(matched_df).count("ShuffledHashJoin") == 1
    assert_same_rows(matched_df, batch)


def test_bucket_count_scales_with_table_and_small_lookup_scans_under_ten_percent(
    spark, tmp_path
):
    session = spark.newSession()
    # Spark's input bytes metric does not include Parquet's asynchronous reads.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    store = VersionedTableStore(
        session, str(tmp_path), [CURRENT_RATINGS], bucket_bytes=1 << 20
    )
    columns = (
        "id DIV 9 AS user_id",
        "hash(id) AS item_id",
        "1D AS rating",
        "xxhash64(id) AS ts",
        "id AS event_id",
    )
    with store.batch() as write:
        write(CURRENT_RATINGS, session.range(1_000_000).selectExpr(*columns))
    file_sizes = [
        Path(urlparse(uri).path).stat().st_size
        for uri in store.read(CURRENT_RATINGS).inputFiles()
    ]
    assert len(file_sizes) > 8 and max(file_sizes) < 1.1 * (1 << 20)

    def measure_scan_fraction(batch):
        input_bytes_before = input_bytes_read(spark)
        assert_same_rows(store.read_matching(CURRENT_RATINGS, batch), batch)
        return (input_bytes_read(spark) - input_bytes_before) / sum(file_sizes)

    shuffle_bytes_before = shuffle_bytes_written(spark)
    assert (
        measure_scan_fraction(session.range(7, 1_000_000, 100_000).selectExpr(*columns))
        < 0.1
    )
    assert (
        measure_scan_fraction(session.range(7, 1_000_000, 500).selectExpr(*columns))
        > 0.5
    )
    assert shuffle_bytes_written(spark) - shuffle_bytes_before < 0.02 * sum(file_sizes)


def test_superseded_versions_are_deleted_only_by_their_writer_after_grace_period(
    spark, tmp_path
):
    table = SumTable("sums", "key STRING, n BIGINT", ["key"])
    for grace_seconds, remaining_versions in ((3600, [1, 2, 3]), (0, [1, 2, 3, 7])):
        store = VersionedTableStore(
            spark, str(tmp_path), [table], merge_every=2, grace_seconds=grace_seconds
        )
        for _ in range(2):
            with store.batch() as write:
                write(table, create_small_table(spark, [("a", 1)], table.schema))
        assert (
            sorted(int(path.name[1:]) for path in tmp_path.iterdir())
            == remaining_versions
        )
    assert (
        collect_rows(store.read(table)) == [("a", 4)] and len(store.superseded()) == 3
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upserts_are_order_independent_idempotent_and_atomic(
    spark, tmp_path, monkeypatch, order
):
    history = [(1, 1, 5.0, 10), (2, 2, 1.0, 10), (2, 2, 2.0, 10), (3, 3, 3.0, None)]
    batches = [
        [(7, 1, 1, 1.0, 10), (8, 2, 2, 99.0, 20), (5, 3, 3, 4.0, 0)],
        [(6, 1, 1, 2.0, 10), (9, 2, 2, 4.0, 9)],
    ]
    table = CurrentRatings(spark, str(tmp_path))
    table.add_history(create_ratings_df(spark, history))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(versions, "write_marker", stop)
        table.merge(create_small_table(spark, batches[0], EVENT_SCHEMA))
    assert_same_rows(
        table.read(),
        [(1, 1, 5.0, 10, None), (2, 2, 2.0, 10, None), (3, 3, 3.0, None, None)],
    )
    for index in order:
        table.merge(create_small_table(spark, batches[index], EVENT_SCHEMA))
    assert_same_rows(
        table.read(), [(1, 1, 1.0, 10, 7), (2, 2, 2.0, 10, None), (3, 3, 4.0, 0, 5)]
    )


def test_incremental_refresh_is_idempotent_and_matches_full_refit(spark, tmp_path):
    history = [(1, 1, 5.0, 0), (1, 2, 3.0, 0), (2, 2, 1.0, 0)]
    events = [
        (1, 1, 1, 2.0, 5),
        (1, 1, 1, 2.0, 5),
        (2, 3, 3, 4.5, None),
        (3, 1, 1, 2.0, 5),
    ]
    model = IncrementalModel(spark, str(tmp_path))
    model.start(create_ratings_df(spark, history))
    for batch in (events[:2], [*events, (4, 9, 9, None, 0)], events):
        refreshed = model.apply(create_small_table(spark, batch, EVENT_SCHEMA))
    refit = BiasModel.fit(
        create_ratings_df(spark, history + [event[1:] for event in events[1:]])
    )
    for name, table in refit.tables().items():
        assert_same_rows(refreshed.tables()[name], table)
    assert len(list(VersionedOutput(spark, str(tmp_path / "model")).history())) == 3
