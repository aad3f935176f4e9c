"""Atomic table commits: a failure at any point leaves either the old rows or the new ones.

New files are staged in a hidden sibling directory, with a manifest of the directories or files
that they supersede. A single rename to `.<table>.incoming` commits the change. The superseded paths
then move to `.<table>.retired` and the new files move into the table. Readers get a consistent view
of an interrupted commit, and the next writer finalizes it. Nothing is deleted: retired files are
left to the storage lifecycle policy. A table must have only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from forecourt import filesystem

WHOLE_TABLE = ""
_COMMIT_PLAN_FILE = "_superseded.json"


@dataclass
class StagedChange:
    """The staging `folder` for new files, and the table-relative paths that they supersede."""

    spark: SparkSession
    folder: str
    superseded: set[str] = field(default_factory=set)

    def note(self, name: str, text: str) -> None:
        """Stage a small metadata file. Its name must start with `_` so that readers ignore it."""
        filesystem.write_text(self.spark, f"{self.folder}/{name}", text)
        self.superseded.add(name)


def _hidden_sibling_path(path: str, suffix: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{suffix}"


@contextmanager
def table_transaction(spark: SparkSession, path: str) -> Iterator[StagedChange]:
    """Stage a change to a table, and commit it if the block exits without an exception."""
    finalize_commit(spark, path)
    change_id = uuid.uuid4().hex
    change = StagedChange(spark, _hidden_sibling_path(path, f"staged-{change_id}"))
    yield change
    if not filesystem.exists(spark, path):
        filesystem.move(spark, change.folder, path)
        return
    manifest = {"id": change_id, "paths": sorted(change.superseded)}
    filesystem.write_text(
        spark, f"{change.folder}/{_COMMIT_PLAN_FILE}", json.dumps(manifest)
    )
    filesystem.move(spark, change.folder, _hidden_sibling_path(path, "incoming"))
    finalize_commit(spark, path)


def finalize_commit(spark: SparkSession, path: str) -> None:
    """Finish applying a committed change. Jobs that rewrite a table call this before reading it."""
    incoming_dir = _hidden_sibling_path(path, "incoming")
    retired_dir = _hidden_sibling_path(path, "retired")
    if not filesystem.exists(spark, incoming_dir):
        return
    if manifest_json := filesystem.read_text(
        spark, f"{incoming_dir}/{_COMMIT_PLAN_FILE}"
    ):
        manifest = json.loads(manifest_json)
        for rel_path in manifest["paths"]:
            if filesystem.exists(spark, f"{path}/{rel_path}"):
                filesystem.move(
                    spark,
                    f"{path}/{rel_path}",
                    f"{retired_dir}/{manifest['id']}/{rel_path}",
                )
        # Retire the manifest before moving new files in, so a retry cannot mistake them for old ones.
        filesystem.move(
            spark,
            f"{incoming_dir}/{_COMMIT_PLAN_FILE}",
            f"{retired_dir}/{manifest['id']}.json",
        )
    if filesystem.exists(spark, path):
        _move_contents(spark, incoming_dir, path)
        filesystem.move(spark, incoming_dir, f"{retired_dir}/{uuid.uuid4().hex}")
    else:
        filesystem.move(spark, incoming_dir, path)


def _move_contents(spark: SparkSession, source: str, target: str) -> None:
    existing_names = set(filesystem.list_names(spark, target))
    for name in filesystem.list_names(spark, source):
        if name not in existing_names:
            filesystem.move(spark, f"{source}/{name}", f"{target}/{name}")
        elif filesystem.is_folder(spark, f"{source}/{name}"):
            _move_contents(spark, f"{source}/{name}", f"{target}/{name}")


def list_partition_dirs(
    spark: SparkSession, root: str, depth: int | None = None
) -> list[str]:
    """The innermost folders such as `year=2021/month=3`. A known `depth` saves listing them."""
    partition_dirs = []
    for name in filesystem.list_names(spark, root):
        if "=" in name and not name.startswith("."):
            remaining_depth = depth and depth - 1
            subdirs = (
                []
                if remaining_depth == 0
                else list_partition_dirs(spark, f"{root}/{name}", remaining_depth)
            )
            partition_dirs += [f"{name}/{subdir}" for subdir in subdirs] or [name]
    return partition_dirs


def get_committed_paths(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Return a table's committed data paths, keyed by the base path for partition discovery."""
    incoming_dir = _hidden_sibling_path(path, "incoming")
    if not filesystem.exists(spark, incoming_dir):
        return {path: [path]}
    manifest_json = filesystem.read_text(spark, f"{incoming_dir}/{_COMMIT_PLAN_FILE}")
    superseded = set(json.loads(manifest_json)["paths"]) if manifest_json else set()
    candidate_paths = (
        [] if WHOLE_TABLE in superseded else list_partition_dirs(spark, path)
    )
    partly_superseded = {rel_path.rpartition("/")[0] for rel_path in superseded} & set(
        candidate_paths
    )
    for partition_dir in partly_superseded:
        names = filesystem.list_names(spark, f"{path}/{partition_dir}")
        candidate_paths += [f"{partition_dir}/{name}" for name in names]
    active_paths = [
        f"{path}/{rel_path}"
        for rel_path in candidate_paths
        if rel_path not in superseded | partly_superseded
    ]
    return {
        incoming_dir: [incoming_dir],
        **({path: active_paths} if active_paths else {}),
    }
