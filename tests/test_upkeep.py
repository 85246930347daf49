"""User erasure removes all of a user's data, and merging duplicate movies preserves every rating. Titles are fictional."""

import pyarrow.parquet as pq
import pytest

from halfstar.plans import erasure
from halfstar.plans.erasure import TABLES, IncompleteErasureError, RatingStore
from halfstar.plans.merge_movies import (
    RatingsMismatchError,
    check_ratings_preserved,
    write_merged_movies,
)
from halfstar.queries import upkeep
from halfstar.queries.index import reference_sql
from halfstar.sources.tables import read_table, create_small_table, table_path
from halfstar.sources.versions import VersionedOutput
from tests.support import assert_same_rows, run_sql, write_tables


def read_records(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_stored_user_ids(store_dir):
    tables = [pq.read_table(path) for path in store_dir.rglob("*.parquet")]
    return {
        user
        for table in tables
        if "user_id" in table.column_names
        for user in table["user_id"].to_pylist()
    }


def test_incremental_erasure_after_failure_matches_rebuild_without_users(
    spark, tiny_dir, tmp_path, monkeypatch
):
    erased_ids = sorted({row["user_id"] for row in read_records(tiny_dir, "ratings")})[
        ::3
    ]
    original = {name: read_records(tiny_dir, name) for name in (*TABLES, "movies")}
    remaining = {
        name: [
            tuple(row.values())
            for row in original[name]
            if row.get("user_id") not in erased_ids
        ]
        for name in original
    }
    model_rows = run_sql(
        reference_sql()["publish_final_model"], write_tables(tmp_path, **remaining)
    ).to_pylist()
    expected = [
        (row["kind"], row["member"], row["n"], None, row["effect"], row["lam"])
        for row in model_rows
    ]
    expected += [
        (
            "table",
            name,
            len(remaining[name]),
            len(original[name]) - len(remaining[name]),
            None,
            None,
        )
        for name in TABLES
    ]

    store_dir = tmp_path / "store"
    movies_df = read_table(spark, tiny_dir, "movies")
    store = RatingStore(spark, str(store_dir))
    store.load({name: read_table(spark, tiny_dir, name) for name in TABLES}, movies_df)
    first_batch_df, second_batch_df = (
        create_small_table(spark, zip([*user_ids, None, -1]), "user_id BIGINT")
        for user_ids in (erased_ids[30:], erased_ids[:50])
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "store_model", lambda *args: 1 / 0)
        store.erase(second_batch_df, movies_df)
    assert store.latest().read("ratings").count() == len(original["ratings"])

    store.erase(first_batch_df, movies_df)
    store.erase(second_batch_df, movies_df)
    assert_same_rows(store.summary(), expected)
    assert_same_rows(store.latest().read("ratings"), remaining["ratings"])
    assert read_stored_user_ids(store_dir) and not read_stored_user_ids(
        store_dir
    ) & set(erased_ids)


def test_erasure_reports_but_does_not_delete_version_from_previous_run(spark, tmp_path):
    ratings = [(1, 1, 4.0, 0), (2, 1, 9.0, 0), (3, 1, 2.0, 0)]
    data_dir = write_tables(tmp_path, ratings=ratings, score_requests=[(1, 3, 1, 0)])
    store_dir = str(tmp_path / "store")
    assert (
        upkeep.erase_users(spark, data_dir, store_dir)
        .filter("kind = 'user'")
        .first()
        .member
        == "1"
    )
    reopened_store = RatingStore(spark, store_dir)
    previous_version = reopened_store.latest()
    with pytest.raises(IncompleteErasureError) as exc_info:
        reopened_store.erase(
            create_small_table(spark, [(1,)], "user_id BIGINT"),
            read_table(spark, data_dir, "movies"),
        )
    assert (
        exc_info.value.folders == [previous_version.path]
        and previous_version.read("ratings").count() == 2
    )
    expected = [
        ("table", name, *((1, 2) if name == "ratings" else (0, 0)), None, None)
        for name in TABLES
    ]
    assert_same_rows(reopened_store.summary(), expected)


def test_merges_duplicate_movies_idempotently(either, tmp_path):
    duplicate_titles = [
        "Café Noir (1999)",
        " café  NOIR(1999) ",
        "Ｃafé Noir （１９９９）",
    ]
    unmerged_titles = [
        "Cafe Noir (1999)",
        "Café Noir (2000)",
        *["Café Noir", "(1999)", "A (1999)\n", "A (19999)", None] * 2,
    ]
    movies = [
        (item, title, None)
        for item, title in enumerate([*duplicate_titles, *unmerged_titles], start=1)
    ]
    ratings = [
        (1, 2, 5.0, 0),
        (1, 3, 4.0, 0),
        (1, 3, 4.0, 0),
        (1, 3, None, None),
        (2, 4, 1.0, 0),
        (2, 99, 1.0, 0),
    ]
    output = VersionedOutput(either, str(tmp_path / "merged"))
    actual_df = upkeep.merge_duplicate_movies(
        either, write_tables(tmp_path, movies=movies, ratings=ratings), output.path
    )
    expected = [
        (1, 1, 3, 0, 3, None, 4 / 8),
        (2, 1, 3, 1, 3, 2 / 6, 4 / 8),
        (3, 1, 3, 2, 3, 2 / 7, 4 / 8),
    ]
    expected += [
        (4, 4, 1, 1, 1, -2 / 6, -2 / 6),
        *((item, item, 1, 0, 0, None, None) for item, _, _ in movies[4:]),
    ]
    assert_same_rows(actual_df, expected)

    merged_version = output.latest()
    remapped_ratings = [
        (user, item if item > 3 else 1, *rest) for user, item, *rest in ratings
    ]
    with output.publish() as rerun_version:
        write_merged_movies(
            rerun_version, merged_version.read("movies"), merged_version.read("ratings")
        )
    for version in (merged_version, rerun_version):
        assert_same_rows(version.read("movies"), [movies[0], *movies[3:]])
        assert_same_rows(version.read("ratings"), remapped_ratings)
    with pytest.raises(RatingsMismatchError):
        check_ratings_preserved(
            merged_version.read("ratings"), merged_version.read("ratings").distinct()
        )
