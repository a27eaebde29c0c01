"""Atomic, versioned output.

Jobs never overwrite a directory. Each run writes a new numbered version inside the output directory and
commits it by adding a manifest; readers ignore versions without one. A rerun therefore replaces the output
atomically, a failed run leaves the previous output intact, and output from earlier runs is never deleted.
Concurrent writers to one output directory are not supported.
"""

import json
import re
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tripweave import filesystem

MANIFEST_FILENAME = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{10})")

GRACE_PERIOD_SETTING = "spark.tripweave.supersededGraceSeconds"
DEFAULT_GRACE_PERIOD_S = 3600


@dataclass
class _OwnedVersion:
    """A version created by this process, with the time it was first found to be unreferenced."""

    remove: Callable[[], None]
    superseded_at: float | None = None


_last_published: dict[str, int] = {}
_owned_versions: defaultdict[str, dict[int, _OwnedVersion]] = defaultdict(dict)


@dataclass(frozen=True)
class Version:
    """A numbered version of an output directory, with its manifest metadata."""

    number: int
    folder: str
    manifest: dict[str, Any]


def get_version_dir(path: str, version_number: int) -> str:
    """Return the directory of the given version under the output ``path``."""
    return f"{path.rstrip('/')}/v{version_number:010d}"


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    matches = map(_VERSION_NAME_PATTERN.fullmatch, filesystem.list_names(spark, path))
    return [int(match.group(1)) for match in matches if match]


def _get_latest_version_number(spark: SparkSession, path: str) -> int:
    """Return the latest version number, committed or not, or 0. Avoids listing paths this process has published to."""
    number = _last_published.get(path)
    if number is None or not filesystem.exists(spark, get_version_dir(path, number)):
        return max(_list_version_numbers(spark, path), default=0)
    while filesystem.exists(spark, get_version_dir(path, number + 1)):
        number += 1
    return number


def _iter_version_numbers_desc(spark: SparkSession, path: str) -> Iterator[int]:
    latest = _get_latest_version_number(spark, path)
    yield latest
    yield from (
        number
        for number in reversed(_list_version_numbers(spark, path))
        if number < latest
    )


@contextmanager
def publish(spark: SparkSession, path: str, **manifest: Any) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an exception."""
    number = _get_latest_version_number(spark, path) + 1
    version = Version(number, get_version_dir(path, number), manifest)
    _owned_versions[path][number] = _OwnedVersion(
        filesystem.reserve_new_folder(spark, version.folder)
    )
    yield version
    filesystem.write_text(
        spark, f"{version.folder}/{MANIFEST_FILENAME}", json.dumps(manifest)
    )
    _last_published[path] = number


def delete_superseded_versions(
    spark: SparkSession, path: str, active_versions: Collection[int]
) -> None:
    """Delete versions created by this process once they have been out of ``active_versions`` for the grace period.

    This keeps a long-running writer's directory from growing with every write, while the grace period
    (``GRACE_PERIOD_SETTING``) gives readers time to finish.
    """
    now = time.monotonic()
    grace_period_s = float(
        spark.conf.get(GRACE_PERIOD_SETTING, str(DEFAULT_GRACE_PERIOD_S))
    )
    owned = _owned_versions[path]
    for number in owned.keys() - {*active_versions, _last_published.get(path)}:
        if owned[number].superseded_at is None:
            owned[number].superseded_at = now
        if now - owned[number].superseded_at >= grace_period_s:
            owned.pop(number).remove()


def iter_published_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the committed versions of an output directory, newest first."""
    for number in _iter_version_numbers_desc(spark, path):
        folder = get_version_dir(path, number)
        if filesystem.exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
            yield Version(
                number,
                folder,
                json.loads(
                    filesystem.read_text(spark, f"{folder}/{MANIFEST_FILENAME}")
                ),
            )


def get_current_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version of an output directory."""
    for version in iter_published_versions(spark, path):
        return version
    raise FileNotFoundError(f"nothing has been published in {path}")
