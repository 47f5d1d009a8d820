from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.model import BIGINT, TEXT
from starloom.operators.constraints import ConstraintError
from starloom.session import configure_session
from starloom.storage.scratch import ScratchDir, get_scratch_root
from starloom.storage.store import ConcurrentWriteError, TableStore
from starloom.table import Partitioning, Table, column
from tests.support import create_df, collect_sorted_rows

NOTES = Table(
    "notes",
    (
        column("id", BIGINT, "The note's number", required=True),
        column("topic", TEXT, required=True),
    ),
    id_column="id",
)
PARTITIONED_NOTES = Table(
    "filed", NOTES.fields, id_column="id", partitioning=Partitioning("drawer", "topic")
)


def notes(store, *rows):
    return create_df(store.spark, "id bigint, topic string", rows)


def publish(store, table, *rows, partitions=None):
    draft = store.draft()
    draft.write(table, notes(store, *rows), partitions)
    return draft.publish()


def test_writes_become_visible_atomically_on_publish(store):
    publish(store, NOTES, (1, "old"))
    draft = store.draft()
    draft.write(NOTES, notes(store, (1, "new")))
    draft.write(PARTITIONED_NOTES, draft.read(NOTES))
    assert collect_sorted_rows(store.snapshot().read(NOTES)) == [(1, "old")]
    assert not store.snapshot().has(PARTITIONED_NOTES)

    draft.publish()
    assert collect_sorted_rows(store.snapshot().read(PARTITIONED_NOTES)) == [(1, "new")]
    assert collect_sorted_rows(store.snapshot(version=1).read(NOTES)) == [(1, "old")]


def test_create_keeps_existing_table_and_drop_ignores_missing_table(store):
    publish(store, NOTES, (1, "kept"))
    draft = store.draft()
    draft.drop(PARTITIONED_NOTES)
    draft.create(NOTES, PARTITIONED_NOTES)
    assert collect_sorted_rows(draft.read(NOTES)) == [(1, "kept")]
    assert draft.read(PARTITIONED_NOTES).dtypes == [
        ("id", "bigint"),
        ("topic", "string"),
    ]

    draft.drop(NOTES)
    with pytest.raises(LookupError):
        draft.publish().read(NOTES)


@pytest.mark.parametrize(
    "rows, message",
    [
        ([(1, "a"), (1, "b")], "notes.id has 1 repeats"),
        ([(None, "a")], "notes.id holds nulls"),
        ([(1, None)], "notes.topic holds nulls"),
    ],
)
def test_constraint_violation_aborts_publish(store, rows, message):
    with pytest.raises(ConstraintError, match=message):
        publish(store, NOTES, *rows)
    assert store.snapshot().version == 0


def test_appending_existing_id_violates_uniqueness(store):
    publish(store, NOTES, (1, "a"))
    draft = store.draft()
    draft.append(NOTES, notes(store, (1, "b")))
    with pytest.raises(ConstraintError):
        draft.publish()


def test_id_uniqueness_is_enforced_across_partitions(store):
    publish(store, PARTITIONED_NOTES, (1, "a"), (2, "b"))
    with pytest.raises(ConstraintError, match="filed.id has 1 repeats"):
        publish(store, PARTITIONED_NOTES, (1, "b"), (2, "b"), partitions=["b"])
    assert store.snapshot().version == 1


def test_catalog_name_resolves_to_latest_published_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "год 2024"))
    store.name_in_catalog({"filed_notes": PARTITIONED_NOTES})
    assert spark.table("filed_notes").dtypes == [("id", "bigint"), ("topic", "string")]
    publish(store, PARTITIONED_NOTES, (1, "a"))
    assert collect_sorted_rows(spark.table("filed_notes")) == [(1, "a")]
    publish(store, PARTITIONED_NOTES, (2, "b"), partitions=["b"])
    store.draft().write(PARTITIONED_NOTES, notes(store, (3, "unpublished")))

    reader_session = spark.newSession()
    assert collect_sorted_rows(reader_session.table("filed_notes")) == [
        (1, "a"),
        (2, "b"),
    ]
    assert (
        reader_session.catalog.listColumns("filed_notes")[0].description
        == "The note's number"
    )


def test_partition_overwrite_leaves_other_partitions_unchanged(store):
    first = publish(store, PARTITIONED_NOTES, (1, "a/b=c"), (2, "b"), (9, "c"))
    assert first.partitions_for(PARTITIONED_NOTES, notes(store, (5, "a/b=c"))) == [
        "a/b=c"
    ]
    second = publish(store, PARTITIONED_NOTES, (3, "b"), partitions=["b", "c"])
    assert collect_sorted_rows(second.read(PARTITIONED_NOTES)) == [
        (1, "a/b=c"),
        (3, "b"),
    ]
    assert second.folders(PARTITIONED_NOTES, ["a/b=c"]) == first.folders(
        PARTITIONED_NOTES, ["a/b=c"]
    )
    assert second.last_id(PARTITIONED_NOTES) == 9
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        publish(store, PARTITIONED_NOTES, (4, "d"), partitions=["b"])


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(store):
    draft = store.draft()
    for note_id, topic in enumerate("aaabb"):
        assert draft.append(PARTITIONED_NOTES, notes(store, (note_id, topic))) == [
            topic
        ]
    fragmented = draft.publish()

    draft = store.draft()
    draft.compact(PARTITIONED_NOTES, max_folders=2)
    compacted = draft.publish()
    assert collect_sorted_rows(
        compacted.read(PARTITIONED_NOTES)
    ) == collect_sorted_rows(fragmented.read(PARTITIONED_NOTES))
    assert len(compacted.folders(PARTITIONED_NOTES, ["a"])) == 1
    assert compacted.folders(PARTITIONED_NOTES, ["b"]) == fragmented.folders(
        PARTITIONED_NOTES, ["b"]
    )
    assert len(store.obsolete_folders(keep_versions=1)) == 3


def test_publishing_stale_draft_raises_concurrent_write_error(store):
    stale_draft = store.draft()
    stale_draft.write(NOTES, notes(store, (1, "slow")))
    publish(store, NOTES, (1, "fast"))
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert collect_sorted_rows(store.snapshot().read(NOTES)) == [(1, "fast")]


def test_saved_draft_resumes_only_from_its_base_version(store):
    draft = store.draft()
    draft.write(NOTES, notes(store, (1, "saved")))
    draft.save("monday")
    new_draft = store.draft()
    assert not new_draft.resume("tuesday")
    assert new_draft.resume("monday") and collect_sorted_rows(
        new_draft.read(NOTES)
    ) == [(1, "saved")]

    publish(store, NOTES, (1, "newer"))
    assert not store.draft().resume("monday")


def test_column_comments_are_stored_in_parquet_metadata(spark, store):
    (folder,) = publish(store, NOTES, (1, "a")).folders(NOTES)
    assert spark.read.parquet(folder).schema["id"].metadata == {
        "comment": "The note's number"
    }


def test_store_path_supports_special_characters(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "год 2024" / "day=1"))
    assert collect_sorted_rows(
        publish(store, PARTITIONED_NOTES, (1, "a")).read(PARTITIONED_NOTES)
    ) == [(1, "a")]


def test_obsolete_folders_are_listed_but_not_removed(store):
    first, second, _ = (publish(store, NOTES, (note_id, "a")) for note_id in range(3))
    store.draft().write(NOTES, notes(store, (7, "still being written")))
    assert store.obsolete_folders(keep_versions=2) == first.folders(NOTES)
    assert store.obsolete_folders(keep_versions=0) == first.folders(
        NOTES
    ) + second.folders(NOTES)
    assert collect_sorted_rows(first.read(NOTES)) == [(0, "a")]


def test_scratch_dir_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with ScratchDir(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_scratch_root_falls_back_to_sql_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///sql"}, sparkContext=context
    )
    assert get_scratch_root(session).startswith("hdfs:///sql/")


def test_configure_session_preserves_user_settings(spark, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        configure_session(spark).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )
