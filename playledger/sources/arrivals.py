"""Detect files delivered since a table's last refresh, using only file listings.

A table's metadata (``notes``) holds a manifest of ingested files: each file's size, modification time and
load date cutoff, if the run set ``loaded_before``. Detecting new files does not read any rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_millis

from playledger.sources.feeds import Feeds
from playledger.sources.folders import Folder, literal_path
from playledger.sources.schemas import LOAD_DATE

FILES_METADATA_KEY = "files"

# Feed -> relative file path -> [size, modification time, exclusive load date cutoff], as stored in JSON.
FileManifest = Mapping[str, Mapping[str, list]]


class DeliveryRefused(ValueError):
    """Raised when a delivered file does not match its feed's schema or has changed since ingestion."""


def list_files(feeds: Feeds, feed_names: Iterable[str]) -> FileManifest:
    """Build a manifest of the named feeds' files, using the load date cutoff of ``feeds``."""
    roots = {
        feed: Folder(feeds.spark, feeds.path(feed)).qualified() for feed in feed_names
    }
    reader = feeds.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listings = (
        reader.load(literal_path(root)).select(
            lit(feed), "path", "length", unix_millis("modificationTime")
        )
        for feed, root in roots.items()
    )
    manifest = {feed: {} for feed in roots}
    cutoff = (feeds.loaded_before or date.max).isoformat()
    for feed, path, size, modified_ms in reduce(DataFrame.union, listings).collect():
        manifest[feed][path.removeprefix(roots[feed]).lstrip("/")] = [
            size,
            modified_ms,
            cutoff,
        ]
    return manifest


@dataclass(frozen=True)
class Arrivals:
    """The difference between a table's ingested files (``applied``) and those now in ``source`` (``offered``)."""

    source: Feeds
    applied: FileManifest
    offered: FileManifest

    @classmethod
    def since(
        cls, metadata: Mapping, feeds: Feeds, feed_names: Iterable[str]
    ) -> "Arrivals":
        """Compare the named feeds' current files with the manifest in a table's ``metadata``."""
        source_manifest = list_files(feeds, feed_names)
        return cls(
            feeds,
            {
                feed: metadata.get(FILES_METADATA_KEY, {}).get(feed, {})
                for feed in source_manifest
            },
            source_manifest,
        )

    @property
    def is_empty(self) -> bool:
        """True if no files are pending ingestion."""
        return not any(map(self._unread, self.offered))

    @cached_property
    def feeds(self) -> Feeds:
        """Feeds restricted to rows not yet ingested. Modified files are reread in full."""
        return replace(
            self.source,
            substitutes={feed: self._unread_rows(feed) for feed in self.offered},
        )

    @property
    def notes(self) -> dict:
        """Table metadata to commit with the new data. Files deleted from the source stay in the manifest."""
        manifest = {feed: dict(files) for feed, files in self.applied.items()}
        for feed, source_files in self.offered.items():
            manifest[feed].update(
                (file, source_files[file]) for file in self._unread(feed)
            )
        return {FILES_METADATA_KEY: manifest}

    def new_files(self, feed: str) -> list[str]:
        """Return the paths of a feed's files that are pending ingestion."""
        return self._paths(feed, self._unread(feed))

    def changed(self, feed: str) -> list[str]:
        """Return a feed's ingested files whose size or modification time has changed."""
        ingested_files = self.applied[feed]
        return [
            file
            for file, entry in self.offered[feed].items()
            if ingested_files.get(file, entry)[:2] != entry[:2]
        ]

    def only_grew(self, feed: str) -> bool:
        """Return whether the feed has been append-only: all ingested data is still available and unchanged."""
        source_files = self.offered[feed]
        still_available = (
            file in source_files and entry[2] <= source_files[file][2]
            for file, entry in self.applied[feed].items()
        )
        return all(still_available) and not self.changed(feed)

    def refuse_changes(self, *feed_names: str) -> None:
        """Raise ``DeliveryRefused`` if an ingested file in any of these feeds has changed."""
        if changed := [
            path
            for feed in feed_names
            for path in self._paths(feed, self.changed(feed))
        ]:
            raise DeliveryRefused(
                f"{changed} changed after being taken in; restore them, or build the table anew"
            )

    def _paths(self, feed: str, files: Iterable[str]) -> list[str]:
        root = self.source.path(feed)
        return [f"{root}/{file}".rstrip("/") for file in sorted(files)]

    def _unread(self, feed: str) -> dict[str, str]:
        """Map each pending file to the load date to resume from, or an empty string to read it in full."""
        pending_files = {}
        for file, entry in self.offered[feed].items():
            ingested_entry = self.applied[feed].get(file)
            previous_cutoff = (
                ingested_entry[2]
                if ingested_entry and ingested_entry[:2] == entry[:2]
                else ""
            )
            if previous_cutoff < entry[2]:
                pending_files[file] = previous_cutoff
        return pending_files

    def _unread_rows(self, feed: str) -> DataFrame:
        files_by_start_date = defaultdict(list)
        for file, start_date in self._unread(feed).items():
            files_by_start_date[start_date].append(file)
        pending_df = self.source.read(
            feed, self._paths(feed, files_by_start_date.pop("", []))
        )
        for start_date, files in files_by_start_date.items():
            partially_ingested_df = self.source.read(feed, self._paths(feed, files))
            pending_df = pending_df.unionByName(
                partially_ingested_df.filter(
                    col(LOAD_DATE) >= date.fromisoformat(start_date)
                )
            )
        return pending_df
