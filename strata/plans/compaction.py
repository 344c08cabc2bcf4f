"""Merging the small files that frequent runs leave in tables into few large ones."""

from __future__ import annotations

from collections.abc import Iterable

from strata.plans.snapshots import TableStore

TARGET_BYTES = 128 << 20


def _compact_part(store: TableStore, table: str, part: str, target: int) -> None:
    """Merge files below half the target size until at most one is left.

    Files that are merged may shrink, as one file needs less room than many; those that
    come out too small are then merged again. Each time at most half as many remain.
    """
    while True:
        entries = store.parts(table)[part]
        sizes = {entry: store.file_sizes(entry) for entry in entries}
        small = {file: size for files in sizes.values() for file, size in files.items() if size < target / 2}
        if len(small) < 2:
            return
        merged = store.read_files(table, [*small]).coalesce(max(1, sum(small.values()) // target))
        folders = store.write(table, merged)
        store.parts(table)[part] = [kept for entry, files in sizes.items()
                                    for kept in ([entry] if files and not files.keys() & small.keys() else sorted(files.keys() - small.keys()))]
        store.add(table, folders, lambda _: part)


def compact_tables(store: TableStore, tables: Iterable[str], target: int = TARGET_BYTES) -> dict[str, tuple[int, int]]:
    """Merge the small files of ``tables`` and commit; returns each table's number of files before and after.

    Each part of a table is left with at most one file below half of
    ``target`` bytes, and its other files are not touched. Readers see the old files or the new
    ones, never both. The merged files stay until :meth:`TableStore.remove_replaced`;
    call it when reads that began before the commit have ended. A run that stops
    half-way changes nothing, and without new rows another one finds nothing to do.
    """
    store.reload()
    counts = {}
    for table in tables:
        before = store.count_files(table)
        for part in [*store.parts(table)]:
            _compact_part(store, table, part, target)
        counts[table] = before, store.count_files(table)
    if any(before != after for before, after in counts.values()):
        store.commit()
    return counts
