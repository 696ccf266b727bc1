"""Staged writes that replace output folders only after the new content is complete.

New content is written to a staging folder under ``_versions``, a hidden sibling of the output. Publishing takes two
renames: the previous output moves under ``_versions`` and the staging folder replaces it. On file systems with atomic
directory renames, such as HDFS and local disks, readers therefore see one run's complete output and never a mix.

Previous versions are retained, and ``restore`` rolls back to one using the same two renames. This module never deletes
them, so configure your own retention policy. Each output supports only one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from itertools import permutations

from tallybook.sources.folders import DONE_MARKER, Folder

VERSIONS_DIR = "_versions"
# Prefix of the marker file written to a CSV export. The suffix is a digest of the part file names and sizes.
CHECKSUM_MARKER = "_SEAL"

# Written to a previous version once its replacement is published. The marker is suffixed with the version name
# because it survives a restore and must not apply the next time that output is backed up.
_REPLACED_MARKER = "_REPLACED"
_VERSION_PREFIX = "until-"
# Matches the entries of a complete or partially written export, including the local file system's .crc files.
_EXPORT_ENTRY_PATTERN = re.compile(
    rf"\.?(part-[0-9]{{5,}}.*|_SUCCESS|_temporary|{DONE_MARKER}|{CHECKSUM_MARKER}.*|{_REPLACED_MARKER}.*)(\.crc)?"
)


class StagingFolder(Folder):
    """An unpublished location that is not yet visible to readers."""


class NoSuchVersionError(ValueError):
    """Raised when the outputs have no previous version in common, or do not share the requested one."""


@contextmanager
def staged(*outputs: Folder) -> Iterator[list[Folder]]:
    """Yield a staging folder for each output. Publish all of them on exit, or none if anything fails.

    Contexts can be nested: a staging folder passed as an output is left for the outer context to publish.
    """
    final_outputs = [
        output for output in outputs if not isinstance(output, StagingFolder)
    ]
    _require_replaceable(final_outputs)
    with ExitStack() as stack:
        staging_folders = {
            output: stack.enter_context(_stage_output(output))
            for output in final_outputs
        }
        yield [staging_folders.get(output, output) for output in outputs]
        _publish(staging_folders)


def resolve_latest_complete(output: Folder) -> Folder:
    """Return the output, or its latest backup if a publish is in progress or was killed between the two renames."""
    if not output.exists():
        for backup in list_previous_versions(output)[-1:]:
            if not (backup / _replaced_marker(backup)).exists():
                return backup
    return output


def list_previous_versions(output: Folder) -> list[Folder]:
    """Return the folders of the output's previous versions, oldest first."""
    versions_folder = _versions_folder(output)
    return [
        versions_folder / name
        for name in versions_folder.names()
        if name.startswith(_VERSION_PREFIX)
    ]


def list_common_versions(*outputs: Folder) -> list[str]:
    """Return the names of the versions in which all outputs were replaced together, oldest first."""
    return sorted(
        set.intersection(
            *(
                {_version_name(backup) for backup in list_previous_versions(output)}
                for output in outputs
            )
        )
    )


def restore(*outputs: Folder, version: str | None = None) -> str:
    """Roll back to a version from ``list_common_versions`` (the latest by default) and return its name.

    No files are copied, and either all outputs change or none do. Their current content becomes the latest version,
    so restoring again undoes the rollback. This also repairs outputs whose writer was killed after publishing only
    some of them.
    """
    _require_replaceable(outputs)
    candidates = [
        name for name in list_common_versions(*outputs) if version in (None, name)
    ]
    if not candidates:
        version_label = f"version {version}" if version else "earlier version"
        raise NoSuchVersionError(
            f"there is no {version_label} of {' and '.join(output.path for output in outputs)}"
        )
    _publish({output: _versions_folder(output) / candidates[-1] for output in outputs})
    return candidates[-1]


def _version_name(backup: Folder) -> str:
    return backup.path.rpartition("/")[2]


def _replaced_marker(backup: Folder) -> str:
    return f"{_REPLACED_MARKER}-{_version_name(backup)}"


def _publish(replacements: dict[Folder, Folder]) -> None:
    version_name = f"{_VERSION_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    backup_moves = [
        (output, _versions_folder(output) / version_name)
        for output in replacements
        if output.exists()
    ]
    with ExitStack() as rollback:
        for source, target in [
            *backup_moves,
            *((replacement, output) for output, replacement in replacements.items()),
        ]:
            source.move_to(target)
            rollback.callback(target.move_to, source)
        rollback.pop_all()
    for output in replacements:
        for backup in list_previous_versions(output)[-1:]:
            backup.write_file(_replaced_marker(backup), b"")
            output.spark.catalog.refreshByPath(output.path)


@contextmanager
def _stage_output(output: Folder) -> Iterator[StagingFolder]:
    with _versions_folder(output).brief_scratch() as temp_folder:
        yield StagingFolder(output.spark, (temp_folder / "draft").path)


def _versions_folder(output: Folder) -> Folder:
    parent, _, name = output.qualified().rpartition("/")
    return Folder(output.spark, f"{parent}/{VERSIONS_DIR}/{name}")


def _require_replaceable(outputs: Sequence[Folder]) -> None:
    """Reject outputs that overlap or contain non-export files, so a wrong path cannot replace unrelated data."""
    for output in outputs:
        if unexpected_names := [
            name for name in output.names() if not _EXPORT_ENTRY_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{output.path} is not an earlier export: it holds {unexpected_names[0]}"
            )
    for output, other in permutations(outputs, 2):
        if output.holds(other):
            raise FileExistsError(f"the output {output.path} overlaps {other.path}")
