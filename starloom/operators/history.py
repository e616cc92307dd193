"""Type-2 history: versions with half-open validity intervals ``[valid_from, valid_to)``.

The history is kept as two parts so that a run's cost follows the number
of keys and changes, not the length of the history:

* ``latest`` - one row per key ever seen: its newest version, open
  (``valid_to`` NULL) or closed;
* superseded versions - every older version, only ever appended.

:func:`snapshot_rows` takes ``latest`` and this run's rows and returns the
versions this run supersedes and the next ``latest``.  :func:`replayed_versions`
gives the history of all past runs at once, from each key's observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key, timestamp_text

VERSION_COLUMNS = ["scd_id", "valid_from", "valid_to"]


def version_id(key: Column | str, valid_from: Column | str = "valid_from") -> Column:
    """Hash of the key and the version's start time."""
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return surrogate_key(key, timestamp_text(vf))


def snapshot_rows(latest: DataFrame | None, current: DataFrame, key: str, updated_at: str, as_of: Column,
                  tracked: Sequence[str], present: str | None = None) -> DataFrame:
    """Versions after one snapshot run, told apart by ``part``.

    ``superseded`` rows are versions this run replaced for good.  ``latest``
    rows are the newest versions that it opened or closed, and ``kept`` rows
    those it left alone; both together are the state of the next run.  Per key:

    * no version yet and present now: open one at ``updated_at`` (``as_of`` when NULL);
    * open and present with ``updated_at`` later than its ``valid_from``:
      close it at ``updated_at`` and open a version from there;
    * open and present otherwise: nothing changes, even if other columns did;
    * open and deleted: close it at ``as_of``;
    * closed and present again: reopen at the later of ``updated_at``
      (``as_of`` when NULL) and its last ``valid_to``, so versions never overlap.

    With ``present`` None, ``current`` is the full set of present keys and
    every key missing from it is deleted.  Otherwise ``current`` holds only
    this run's changed keys, and its boolean column ``present`` tells the
    keys still present (true) from those that left (false); keys not in
    ``current`` keep their state.  Either way the run is one join of the
    per-key state with this run's rows, and each joined row gives its versions.
    """
    cols = list(tracked)
    cur = current.select(*cols, (F.lit(True) if present is None else F.col(present)).alias("__present")).alias("c")

    def version(side: str, scd_id: Column, valid_from: Column, valid_to: Column, part: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in cols], scd_id.alias("scd_id"),
                        valid_from.alias("valid_from"), valid_to.cast("timestamp").alias("valid_to"), F.lit(part).alias("part"))

    def opened(start: Column) -> Column:
        return version("c", version_id(F.col(f"c.{key}"), start), start, F.lit(None), "latest")

    cur_upd = F.col(f"c.{updated_at}")
    if latest is None:
        return cur.where("__present").select(F.inline(F.array(opened(F.coalesce(cur_upd, as_of)))))

    joined = latest.select(*cols, *VERSION_COLUMNS).alias("l").join(cur, F.col(f"l.{key}") == F.col(f"c.{key}"), "full_outer")
    in_run = F.col(f"c.{key}").isNotNull()
    has_latest = F.col(f"l.{key}").isNotNull()
    has_current = in_run & F.col("c.__present")
    was_open = has_latest & F.col("l.valid_to").isNull()
    # a NULL updated_at never advances a version (compare as false, not NULL)
    advanced = was_open & has_current & F.coalesce(cur_upd > F.col("l.valid_from"), F.lit(False))
    reopened = has_latest & F.col("l.valid_to").isNotNull() & has_current
    deleted = was_open & (~in_run if present is None else in_run & ~F.col("c.__present"))

    start = F.when(advanced, cur_upd).otherwise(F.greatest(F.coalesce(cur_upd, as_of), F.col("l.valid_to")))
    old_id, old_from, old_to = F.col("l.scd_id"), F.col("l.valid_from"), F.col("l.valid_to")
    replaced = version("l", old_id, old_from, F.when(advanced, cur_upd).otherwise(old_to), "superseded")
    closed = version("l", old_id, old_from, as_of, "latest")
    kept = version("l", old_id, old_from, old_to, "kept")
    newest = F.when(advanced | reopened | (~has_latest & has_current), opened(start)).when(deleted, closed).when(has_latest, kept)
    return joined.select(F.inline(F.array(F.when(advanced | reopened, replaced), newest))).where("part is not null")


def snapshot_step(latest: DataFrame | None, current: DataFrame, key: str, updated_at: str, as_of: Column,
                  tracked: Sequence[str], present: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One snapshot run as ``(superseded, next_latest)``; see :func:`snapshot_rows`."""
    rows = snapshot_rows(latest, current, key, updated_at, as_of, tracked, present)
    return rows.where("part = 'superseded'").drop("part"), rows.where("part != 'superseded'").drop("part")


def snapshot_scd2(history: DataFrame | None, current: DataFrame, key: str, updated_at: str, as_of: Column,
                  tracked: Sequence[str]) -> DataFrame:
    """All versions after one snapshot run over a whole history table (see :func:`snapshot_step`)."""
    if history is None:
        _, nxt = snapshot_step(None, current, key, updated_at, as_of, tracked)
        return nxt
    cols = list(tracked) + VERSION_COLUMNS
    newest = history.groupBy(key).agg(F.max("valid_from").alias("__vf"))
    latest = history.join(newest, (history[key] == newest[key]) & (history["valid_from"] == newest["__vf"]),
                          "left_semi")
    older = history.join(latest.select("scd_id"), "scd_id", "left_anti")
    superseded, nxt = snapshot_step(latest, current, key, updated_at, as_of, tracked)
    return older.select(*cols).unionByName(superseded.select(*cols)).unionByName(nxt.select(*cols))


def replayed_versions(latest: DataFrame | None, observations: DataFrame, key: str, updated_at: str, at: str,
                      tracked: Sequence[str], present: str | None = None) -> DataFrame:
    """Versions after one snapshot run for each time in ``at``, in order, without running them one by one.

    ``observations`` hold at most one row per key and time.  ``present`` names
    a boolean column that is false where the key left; without it, keys never
    leave.  ``latest`` is the state before the first of these runs.  Rules and
    ``part`` are those of :func:`snapshot_rows`; keys without observations are
    left out.  A key's versions depend on its own rows only, so they are sorted
    and folded per key; their number is bounded by the number of runs.
    """
    seen = F.struct(F.col(at).alias("at"), (F.lit(True) if present is None else F.col(present)).alias("here"), *[F.col(c).alias(f"t_{c}") for c in tracked])
    per_key = observations.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_list(seen)).alias("runs"))
    types = {field.name: field.dataType.simpleString() for field in observations.schema}
    version_type = ", ".join([*(f"`{c}`: {types[c]}" for c in tracked), "valid_from: timestamp", "valid_to: timestamp"])

    def version(run: Column, start: Column) -> Column:
        return F.struct(*[run[f"t_{c}"].alias(c) for c in tracked], start.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))

    def step(versions: Column, run: Column) -> Column:
        last, updated = F.get(versions, F.size(versions) - 1), run[f"t_{updated_at}"]
        start, is_open = F.coalesce(updated, run["at"]), last["valid_to"].isNull()

        def closing(end: Column) -> Column:
            return F.concat(F.slice(versions, F.lit(1), F.size(versions) - 1), F.array(last.withField("valid_to", end)))

        return (F.when(F.size(versions) == 0, F.when(run["here"], F.array(version(run, start))).otherwise(versions))
                .when(is_open & ~run["here"], closing(run["at"]))
                .when(is_open & (updated > last["valid_from"]), F.concat(closing(updated), F.array(version(run, updated))))
                .when(~is_open & run["here"], F.concat(versions, F.array(version(run, F.greatest(start, last["valid_to"])))))
                .otherwise(versions))

    before = F.array().cast(f"array<struct<{version_type}>>")
    if latest is not None:
        state = latest.select(F.col(key).alias("key"), F.struct(*tracked, "valid_from", "valid_to").alias("state"))
        per_key = per_key.join(state, "key", "left")
        before = F.when(F.col("state").isNotNull(), F.array("state")).otherwise(before)
    folded = per_key.select(F.aggregate("runs", before, step).alias("versions"))
    placed = folded.select(F.size("versions").alias("n"), F.posexplode("versions").alias("place", "version")).select("version.*", (F.col("place") == F.col("n") - 1).alias("newest"))
    return placed.select(*tracked, version_id(key).alias("scd_id"), "valid_from", "valid_to", F.when(F.col("newest"), "latest").otherwise("superseded").alias("part"))


def close_deleted(history: DataFrame, current: DataFrame, key: str, at: Column) -> DataFrame:
    """Close, at ``at``, open versions whose key is no longer in ``current``."""
    present = current.select(F.col(key).alias("__k")).distinct().withColumn("__present", F.lit(True))
    j = history.join(present, history[key] == F.col("__k"), "left")
    closing = F.col("valid_to").isNull() & F.col("__present").isNull()
    return j.withColumn("valid_to", F.when(closing, at).otherwise(F.col("valid_to"))).drop("__k", "__present")


# Shown in place of an open end in reports.
OPEN_END = "9999-12-31 00:00:00"


def flag_current(history: DataFrame) -> DataFrame:
    """Add ``is_current`` and ``valid_to_display`` (9999-12-31 for an open version)."""
    return history.withColumns({
        "is_current": F.col("valid_to").isNull(),
        "valid_to_display": F.coalesce(F.col("valid_to"), F.to_timestamp(F.lit(OPEN_END))),
    })
