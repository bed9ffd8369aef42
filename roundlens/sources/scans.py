"""Scans of the decoded telemetry tables.

A *match* is one replay file. The folder scan keeps the files whose recorded
path ends in exactly ``.dem`` (case-sensitive, like a file listing that
filters on the suffix) and takes the match key from the path's base name.
Every other table is read with its declared schema and restricted to the
kept matches with a left-semi join on ``demo_file``; the key list is
broadcast only while its measured size is under a fixed bound (see
``Telemetry``) and joined by shuffle otherwise.

Double columns holding NaN are turned into SQL NULL on read, so later
comparisons and casts follow SQL null semantics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from roundlens.functions.columns import file_basename, nan_to_null
from roundlens.sources import schemas

REPLAY_SUFFIX = ".dem"


class SchemaMismatchError(ValueError):
    """Raised when a stored table's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _check_schema(found: StructType, declared: StructType, path: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(got) != sorted(want):
        raise SchemaMismatchError(
            f"{path}: columns {got} differ from the declared schema {want}"
        )


def read_declared(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema after checking the stored one.

    Only the file footer is read for the check. A missing path raises
    Spark's PATH_NOT_FOUND error.
    """
    _check_schema(spark.read.parquet(path).schema, declared, path)
    df = spark.read.schema(declared).parquet(path)
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, DoubleType)
            else F.col(f.name)
            for f in declared.fields
        ]
    )


def kept_path(path: Column, suffix: str = REPLAY_SUFFIX) -> Column:
    """True when a recorded replay path ends in exactly the replay suffix."""
    return path.endswith(F.lit(suffix))


def match_folder_scan(headers: DataFrame, suffix: str = REPLAY_SUFFIX) -> DataFrame:
    """The replay files a folder scan keeps, with the base name of each path.

    Columns: demo_file, demo_path, base_name, map_name.
    """
    return headers.where(kept_path(F.col("demo_path"), suffix)).select(
        "demo_file",
        "demo_path",
        file_basename(F.col("demo_path")).alias("base_name"),
        "map_name",
    )


# Largest kept-key list (bytes of match keys plus a per-row allowance) that
# is broadcast to every table scan; above it the planner's shuffle join runs.
MAX_BROADCAST_KEY_BYTES = 64 * 1024 * 1024
KEY_ROW_OVERHEAD_BYTES = 32


class UnknownMatchError(LookupError):
    """Raised when a match that was asked for by name has no header row."""


class Telemetry:
    """Lazy access to the telemetry tables of one folder, kept matches only.

    ``table(name)`` returns the declared-schema scan of a table restricted to
    the matches kept by the folder scan; nothing is read until an action runs.

    The restriction is a left-semi join with the kept match keys (one row per
    match). The key list is measured once, with one small aggregate over the
    headers. While it is under ``broadcast_key_bytes`` it is broadcast, so
    every scan, ``player_ticks`` included, is filtered map-side before any
    shuffle. A larger list falls back to the planner's shuffle join, where
    adaptive execution splits skewed matches.

    With ``demo_file`` the tables hold this one match, whatever its path ends
    in. Its key is a plain filter on every table, so it reaches each scan and
    skips the files and row groups of other matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        suffix: str = REPLAY_SUFFIX,
        matches: DataFrame | None = None,
        broadcast_key_bytes: int = MAX_BROADCAST_KEY_BYTES,
        demo_file: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.suffix = suffix
        self.matches = matches
        self.broadcast_key_bytes = broadcast_key_bytes
        self.demo_file = demo_file
        self._cache: dict[str, DataFrame] = {}
        self._keys_fit: bool | None = None

    def raw(self, name: str) -> DataFrame:
        """The whole stored table with its declared schema, all matches (or the one named)."""
        if name not in self._cache:
            rows = read_declared(self.spark, table_path(self.data_dir, name), schemas.TABLES[name])
            if self.demo_file is not None:
                rows = rows.where(F.col("demo_file") == F.lit(self.demo_file))
            self._cache[name] = rows
        return self._cache[name]

    def kept_matches(self) -> DataFrame:
        """match_folder_scan over the stored headers (only ``matches`` when given)."""
        kept = match_folder_scan(self.raw("headers"), self.suffix if self.demo_file is None else "")
        if self.matches is not None:
            kept = kept.join(self.matches.select("demo_file").distinct(), "demo_file", "left_semi")
        return kept

    def kept_keys(self) -> DataFrame:
        return self.kept_matches().select("demo_file")

    def keys_fit_broadcast(self) -> bool:
        """Whether the kept key list is under the broadcast bound (measured once)."""
        if self._keys_fit is None:
            size = self.kept_keys().agg(
                F.coalesce(
                    F.sum(F.octet_length("demo_file") + F.lit(KEY_ROW_OVERHEAD_BYTES)), F.lit(0)
                ).alias("bytes")
            ).first()["bytes"]
            self._keys_fit = size <= self.broadcast_key_bytes
        return self._keys_fit

    def _restricted(self, df: DataFrame) -> DataFrame:
        if self.demo_file is not None:
            return df
        keys = self.kept_keys()
        if self.keys_fit_broadcast():
            keys = F.broadcast(keys)
        return df.join(keys, "demo_file", "left_semi")

    def headers(self) -> DataFrame:
        return self._restricted(self.raw("headers"))

    def table(self, name: str) -> DataFrame:
        """A telemetry table restricted to kept matches (repeated rows kept)."""
        if name == "headers":
            return self.headers()
        return self._restricted(self.raw(name))

    def players(self) -> DataFrame:
        return self.table("players")

    def player_ticks(self) -> DataFrame:
        return self.table("player_ticks")

    def round_starts(self) -> DataFrame:
        return self.table("round_starts")

    def round_ends(self) -> DataFrame:
        return self.table("round_ends")

    def bomb_plants(self) -> DataFrame:
        return self.table("bomb_plants")

    def deaths(self) -> DataFrame:
        return self.table("deaths")


def latest_match(headers: DataFrame) -> str | None:
    """The match recorded last, the lowest key among equal times; None without headers."""
    row = headers.orderBy(F.desc("recorded_at"), "demo_file").select("demo_file").first()
    return None if row is None else row["demo_file"]


def one_match(spark: SparkSession, data_dir: str, demo_file: str | None = None) -> Telemetry:
    """The tables of one match, by default the one recorded last; an unknown name is an error."""
    if demo_file is None:
        # without any header no match has this key, and all tables are empty
        return Telemetry(spark, data_dir, demo_file=latest_match(Telemetry(spark, data_dir).raw("headers")) or "")
    tel = Telemetry(spark, data_dir, demo_file=demo_file)
    if tel.raw("headers").isEmpty():
        raise UnknownMatchError(f"no match named {demo_file!r} in {data_dir}")
    return tel


def tick_scan(tel: Telemetry) -> DataFrame:
    """Per-player tick state of the kept matches, NaN doubles as null."""
    return tel.player_ticks()


def event_scan(tel: Telemetry, kind: str = "player_death") -> DataFrame:
    """One event kind of the kept matches: round_start, round_end, bomb_planted
    or player_death."""
    if kind not in schemas.EVENT_TABLES:
        raise ValueError(f"unknown event kind {kind!r}; expected one of {sorted(schemas.EVENT_TABLES)}")
    return tel.table(schemas.EVENT_TABLES[kind])


def match_info_scan(tel: Telemetry) -> DataFrame:
    """Roster rows of each kept match with the match's map name."""
    maps = tel.kept_matches().select("demo_file", "map_name")
    return tel.players().join(maps, "demo_file", "inner").select(
        "demo_file", "map_name", "steamid", "name", "team_number"
    )
