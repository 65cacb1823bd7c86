"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Each change is written to new directories and then committed by listing them in a journal entry. Nothing is modified or
deleted in place, so a failed writer leaves at most an orphaned directory.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huddle.runtime import cached, collect_small, create_local_dataframe
from huddle.sources.folders import Journal
from huddle.sources.tables import write_parquet

RANGE_ROWS = 8_000_000

_OUTGROWN_BY = 3
_SPARE_BITS = 3
_NO_ROWS = {"parts": [], "ends": [], "bits": 0}
_NO_TABLE = _NO_ROWS | {"step": 0, "notes": {}}


class VersionedTable:
    """A single-writer table with atomic appends and overwrites.

    A growing table is range-partitioned on an integer ``position``, such as an id, with about ``RANGE_ROWS`` rows per
    range. Each write adds one part to every range it affects, subpartitioned by the ``by`` columns. A part is compacted
    with the newer parts of its range once they total ``_OUTGROWN_BY`` times its size, which keeps both the part count
    and write amplification low. The whole table is repartitioned only when the ranges far exceed their target size.

    ``notes`` holds small JSON metadata that is committed with the data. Each value persists until it is overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        position: Column | None = None,
        by: Sequence[str] = (),
    ):
        self._spark = spark
        self._data = f"{path}/data"
        self._by = list(by)
        self._has_ranges = position is not None
        self._position = F.coalesce(F.lit(position), F.lit(0)).cast("long")
        self._journal = Journal(spark, f"{path}/journal")

    def notes(self) -> dict | None:
        """Return the latest commit metadata, or ``None`` if nothing has been committed yet."""
        entry = self._journal.last()
        return entry and entry["notes"]

    def append(self, rows: DataFrame, highest_as: str | None = None, **notes) -> None:
        """Append rows. ``highest_as`` is the metadata key for the position's high-water mark, once there is one."""
        with cached(rows) if self._has_ranges else nullcontext():
            entry, target_bits = self._extended(self._journal.last() or _NO_TABLE, rows)
        if highest_as and entry["ends"]:
            notes[highest_as] = max(entry["ends"])
        ranges = list(_group_parts_by_range(entry).values())
        if target_bits + _SPARE_BITS <= entry["bits"]:
            entry = self._rewritten(entry | {"bits": target_bits}, ranges)
        elif compaction_groups := list(
            filter(None, map(_select_parts_to_compact, ranges))
        ):
            entry = self._rewritten(entry, compaction_groups)
        self._journal.append(entry | {"notes": entry["notes"] | notes})

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows``."""
        entry, _ = self._extended((self._journal.last() or _NO_TABLE) | _NO_ROWS, rows)
        self._journal.append(entry | {"notes": entry["notes"] | notes})

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the result.

        ``around`` prunes the scan to ranges that contain its positions (one column) or overlap its intervals (two).
        """
        entry = self._journal.last()
        if entry is None:
            raise ValueError(f"there is no table at {self._data} yet")
        ranges = _group_parts_by_range(entry)
        if around is not None and len(ranges) > 1:
            bounds = (
                F.shiftright(around[i].cast("long"), entry["bits"]) for i in (0, -1)
            )
            intervals = collect_small(
                around.select(*bounds).toDF("low", "high").dropna().distinct(), "ranges"
            )
            ranges = {
                n: parts
                for n, parts in ranges.items()
                if any(r["low"] <= n <= r["high"] for r in intervals)
            }
        return self._combine(entry, list(ranges.values()))

    def _extended(self, entry: dict, rows: DataFrame) -> tuple[dict, int]:
        """Write ``rows`` and return the updated entry and the target range width, in bits, for the new table size.

        Widths are powers of two, so ranges can be widened without splitting a part.
        """
        entry = entry | {"schema": rows.schema.jsonValue()}
        if not self._has_ranges:
            return self._with_parts(entry, rows), entry["bits"]
        count, low, high = rows.agg(
            F.count("*"), F.min(self._position), F.max(self._position)
        ).first()
        if not count:
            return entry, entry["bits"]
        table_min = min([low, *entry["ends"]])
        table_max = max([high, *entry["ends"]])
        n_ranges = (
            count + sum(part["rows"] for part in entry["parts"])
        ) // RANGE_ROWS + 1
        target_bits = min(((table_max - table_min) // n_ranges).bit_length(), 63)
        bits = max(entry["bits"], target_bits)
        sizes = [(low >> bits, count)] if low >> bits == high >> bits else None
        return (
            self._with_parts(
                entry | {"ends": [table_min, table_max], "bits": bits}, rows, sizes
            ),
            target_bits,
        )

    def _rewritten(self, entry: dict, ranges: list[list[dict]]) -> dict:
        replaced = {part["folder"] for parts in ranges for part in parts}
        df = self._combine(entry, ranges).repartitionByRange(*self._by, self._position)
        return self._with_parts(
            entry
            | {"parts": [p for p in entry["parts"] if p["folder"] not in replaced]},
            df,
        )

    def _with_parts(
        self, entry: dict, rows: DataFrame, sizes: Iterable | None = None
    ) -> dict:
        """Write ``rows`` as new parts and return the updated entry. ``sizes`` holds (range, row count) pairs, if known.

        Otherwise the counts come from the cache if ``rows`` is cached, or from the new files if not.
        """
        step_dir = f"_step=s{entry['step']:012d}-{uuid.uuid4().hex}"
        bits = entry["bits"]
        with_range_df = rows.withColumn("_range", F.shiftright(self._position, bits))
        write_parquet(with_range_df, f"{self._data}/{step_dir}", ["_range", *self._by])
        if sizes is None:
            written_df = (
                with_range_df
                if rows.is_cached
                else self._scan(entry, [{"folder": step_dir}])
            )
            sizes = map(
                dict.values,
                collect_small(written_df.groupBy("_range").count(), "ranges"),
            )
        new_parts = [
            {"folder": f"{step_dir}/_range={n}", "start": n << bits, "rows": size}
            for n, size in sizes
        ]
        return entry | {"parts": entry["parts"] + new_parts, "step": entry["step"] + 1}

    def _combine(self, entry: dict, ranges: list[list[dict]]) -> DataFrame:
        """Read the rows of ``ranges``, each given as a list of parts from oldest to newest."""
        return self._scan(entry, (part for parts in ranges for part in parts)).drop(
            "_step", "_range"
        )

    def _scan(self, entry: dict, parts: Iterable[dict]) -> DataFrame:
        schema = (
            StructType.fromJson(entry["schema"])
            .toNullable()
            .add("_step", "string")
            .add("_range", "long")
        )
        paths = [f"{self._data}/{part['folder']}" for part in parts]
        reader = self._spark.read.schema(schema).option("basePath", self._data)
        return (
            reader.parquet(*paths).select(*schema.names)
            if paths
            else create_local_dataframe(self._spark, [], schema)
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per non-null key. The position must be a function of the key.

    An upsert writes only the incoming rows. Reads merge them with the base (oldest) part of their range, and a range
    with a single part is a plain scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        position: Column | None = None,
    ):
        super().__init__(spark, path, position)
        self._keys = list(keys)

    def upsert(self, rows: DataFrame, **notes) -> None:
        """Insert rows, replacing any existing row with the same key. Keys must be unique within ``rows``."""
        self.append(rows, **notes)

    def _combine(self, entry: dict, ranges: list[list[dict]]) -> DataFrame:
        single_part_df = super()._combine(
            entry, [parts for parts in ranges if len(parts) == 1]
        )
        ranges_to_merge = [parts for parts in ranges if len(parts) > 1]
        if not ranges_to_merge:
            return single_part_df
        base_df = super()._combine(entry, [parts[:1] for parts in ranges_to_merge])
        changes_df = self._scan(
            entry, (part for parts in ranges_to_merge for part in parts[1:])
        )
        latest_df = changes_df.groupBy(*self._keys).agg(
            F.max_by(F.struct(*base_df.columns), "_step").alias("row")
        )
        unchanged_df = base_df.join(
            changes_df.select(*self._keys), self._keys, "left_anti"
        )
        return single_part_df.unionByName(unchanged_df).unionByName(
            latest_df.select("row.*")
        )


def _group_parts_by_range(entry: dict) -> dict[int, list[dict]]:
    ranges = defaultdict(list)
    for part in entry["parts"]:
        ranges[part["start"] >> entry["bits"]].append(part)
    return ranges


def _select_parts_to_compact(parts: list[dict]) -> list[dict]:
    """Find the oldest write whose successors total at least ``_OUTGROWN_BY`` times its size; return all their parts.

    A widened range can contain several parts from one write. They are sized together, because otherwise a tiny part at
    a former range boundary would trigger a rewrite of the whole range.
    """
    writes = [
        list(group)
        for _, group in groupby(parts, lambda part: part["folder"].partition("/")[0])
    ]
    sizes = [sum(part["rows"] for part in write) for write in writes]
    for i, size in enumerate(sizes):
        if _OUTGROWN_BY * size <= sum(sizes[i + 1 :]):
            return [part for write in writes[i:] for part in write]
    return []
