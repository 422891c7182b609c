"""List input files and sort them in arrival order."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from wayfold import storage
from wayfold.sources.versions import VersionedFolder

_DELIVERY_NUMBER = re.compile(r"(-?[0-9]{1,19})__")
_HIDDEN = re.compile(r"(^|/)[_.]")


class InputFile(NamedTuple):
    """Input file metadata. When duplicate elements conflict, the lowest `file_id` has priority."""

    file_id: int
    name: str
    path: str
    size: int


def list_files(spark: SparkSession, path: str) -> list[InputFile]:
    """List the file at `path`, or all files under that directory recursively, sorted by `file_id`.

    If every name starts with a unique delivery number, as in ``17__north.osm`` or
    ``17__export/node.csv``, that number is the `file_id`. Otherwise files are numbered from 1 in
    natural sort order, with ``tile_9`` before ``tile_10``. For a directory written by an export
    job, only the current version is listed.
    """
    path = storage.qualify_path(spark, path)
    if (size := storage.file_size(path)) is not None:
        directory, name = path.rsplit("/", 1)
        sizes = {name: size}
    else:
        versioned_dir = VersionedFolder(spark, path)
        directory = (
            versioned_dir.current_path() if versioned_dir.latest().parts else path
        )
        sizes = visible_files(directory)

    file_ids = _parse_delivery_numbers(sizes)
    if len(file_ids) < len(sizes):
        file_ids = {
            name: i for i, name in enumerate(sorted(sizes, key=_natural_sort_key), 1)
        }
    return _build_input_files(directory, sizes, file_ids)


def identify_arrived_files(directory: str, sizes: dict[str, int]) -> list[InputFile]:
    """Assign IDs to newly arrived files by delivery number, falling back to a hash of the name."""
    digests = {
        name: hashlib.blake2b(name.encode(), digest_size=8).digest() for name in sizes
    }
    hashes = {
        name: int.from_bytes(digest, signed=True) for name, digest in digests.items()
    }
    return _build_input_files(directory, sizes, hashes | _parse_delivery_numbers(sizes))


def visible_files(directory: str) -> dict[str, int]:
    """Return file sizes by relative path, skipping marker and checksum files as Spark does."""
    sizes = storage.file_sizes(directory)
    return {name: size for name, size in sizes.items() if not _HIDDEN.search(name)}


def _build_input_files(
    directory: str, sizes: dict[str, int], file_ids: dict[str, int]
) -> list[InputFile]:
    return sorted(
        InputFile(file_ids[name], name, f"{directory}/{name}", sizes[name])
        for name in sizes
    )


def _parse_delivery_numbers(names: Iterable[str]) -> dict[str, int]:
    """Parse numeric prefixes (17 in ``17__north.osm``), keeping only unique 64-bit values."""
    numbers = {
        name: int(match[1]) for name in names if (match := _DELIVERY_NUMBER.match(name))
    }
    counts = Counter(numbers.values())
    return {
        name: n
        for name, n in numbers.items()
        if counts[n] == 1 and -(2**63) <= n < 2**63
    }


def _natural_sort_key(name: str) -> tuple[list[str | int], str]:
    tokens = re.split(r"([0-9]+)", name)
    return [int(token) if i % 2 else token for i, token in enumerate(tokens)], name
