"""Streaming jobs that consume probe results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from linkhealth.functions.statuses import is_dead
from linkhealth.functions.urls import last_segment
from linkhealth.operators.health import compute_daily_verdicts
from linkhealth.operators.matching import HANDLE_KEY
from linkhealth.operators.skew import skew_join
from linkhealth.operators.timelines import with_latest_mark
from linkhealth.sources.folders import Folder
from linkhealth.sources.lookup import bloom_prefilter
from linkhealth.sources.scratch import temporarily_materialize
from linkhealth.sources.tables import VersionedTable
from linkhealth.streaming.job import pre_deduplicate
from linkhealth.streaming.keyed import BUCKET, BucketedStream, KeyedStream, keyed_sink

MIN_STREAK = 2

# A dead probe raises an alert if its handle was observed at most this long before the probe.
ALERT_WINDOW_SECONDS = 168 * 60 * 60


class ShopVoteStream(KeyedStream):
    """Maintains one verdict per shop and day. A late probe may flip the verdict for its day."""

    tables = ("probe_log",)
    result = "verdicts"
    columns = "domain string, run_date date, n_sampled long, n_broken long, needs_repair boolean"
    key = ("run_date", "domain")

    def changes(self, probe_log: DataFrame) -> DataFrame:
        """Compute daily verdicts, using the state store for deduplication and running counts."""
        return compute_daily_verdicts(pre_deduplicate(probe_log))


class DeadStreakStream(BucketedStream):
    """Tracks the URLs whose latest `MIN_STREAK` or more probes were all dead.

    Spark's state store holds each URL's last alive probe, which is all a healthy URL needs.
    A late alive probe can split a streak anywhere, so subsequent dead probes (open probes) are also
    retained. They are stored in a side table, as a single state value could outgrow task memory.
    """

    tables = ("probe_log",)
    result = "streaks"
    columns = f"url string, n_dead long, dead_since timestamp, last_alive timestamp, {BUCKET} int"
    key = (BUCKET, "url")
    bucket_by = "url"

    def __init__(
        self, folder: Folder, name: str | None = None, n_buckets: int | None = None
    ) -> None:
        super().__init__(folder, name, n_buckets)
        columns = f"url string, probe_id long, probedat timestamp, {BUCKET} int"
        self._open_probes = keyed_sink(
            folder / "open_probes", columns, (*self.key, "probe_id")
        )

    def bucketed_tables(self) -> list[VersionedTable]:
        """Return the streaks table and the open probes table."""
        return [self._sink.table, self._open_probes.table]

    def changes(self, probe_log: DataFrame) -> DataFrame:
        """Return the batch's dead probes plus one `last_alive` row per URL with null `probe_id`."""
        last_alive = F.max(when(~is_dead(), _probe_sort_key())).alias("last_alive")
        dead_probes = probe_log.filter(is_dead()).select("url", "probe_id", "probedat")
        return (
            probe_log.groupBy("url")
            .agg(last_alive)
            .unionByName(dead_probes, allowMissingColumns=True)
            .withColumn(BUCKET, self.bucket())
        )

    def store(self, changes: DataFrame) -> None:
        """Recompute the streaks of the batch's URLs.

        Closed probes are deleted last so that a replayed batch can still read them.
        """
        urls = changes.filter(isnull("probe_id")).select("url", "last_alive")
        existing = self._open_probes.table.read_partitions_of(changes)
        incoming = changes.filter(isnotnull("probe_id")).select(existing.columns)
        probes = skew_join(
            bloom_prefilter(existing, urls, "url").union(incoming), urls, "url"
        )

        is_open = coalesce(_probe_sort_key() > col("last_alive"), lit(True))
        is_streak = col("n_dead") >= MIN_STREAK
        with temporarily_materialize(probes.distinct(), self.folder.spark) as probes:
            streaks = probes.groupBy(*self.key).agg(
                count_if(is_open).alias("n_dead"),
                F.min(when(is_open, col("probedat"))).alias("dead_since"),
                F.max("last_alive.probedat").alias("last_alive"),
            )
            self._sink.upsert(
                streaks.filter(is_streak), removed=streaks.filter(~is_streak)
            )
            self._open_probes.upsert(
                probes.filter(is_open), removed=probes.filter(~is_open)
            )


def _probe_sort_key() -> Column:
    """Return the sort key for a URL's probes: probe time, with `probe_id` as the tiebreaker."""
    return struct("probedat", "probe_id")


class DeadAfterCrawlStream(KeyedStream):
    """Alerts on dead probes whose handle the crawler observed in the preceding week.

    Dead probes and observations share one evidence table, partitioned by event type and week.
    Stored events have already been matched with each other, so a batch matches them only against
    its own events of the other type; a batch without probes reads no stored observations. Matching
    uses an as-of join, which avoids a probe-by-observation cross product for hot handles. Only new
    or changed alerts are written.
    """

    tables = ("probe_log", "product_details")
    result = "alerts"
    columns = (
        "probe_id long, url string, probedat timestamp, last_seen timestamp, week long"
    )
    key = ("week", "probe_id")

    def __init__(self, folder: Folder, name: str | None = None) -> None:
        super().__init__(folder, name)
        schema = StructType.fromDDL(
            "domain string, producthandle string, at timestamp, probe_id long, url string, "
            "is_probe boolean, week long"
        )
        self._evidence = VersionedTable(
            folder / "evidence", schema, ("is_probe", "week")
        )

    def changes(self, probe_log: DataFrame, observations: DataFrame) -> DataFrame:
        """Union dead probes and observations into one stream. Observations have no `probe_id`."""
        dead_probes = probe_log.filter(is_dead()).select(
            "domain",
            last_segment(col("url")).alias("producthandle"),
            col("probedat").alias("at"),
            "probe_id",
            "url",
        )
        crawl_events = observations.select(
            *HANDLE_KEY, col("createdat").alias("at")
        ).dropna()
        return pre_deduplicate(
            dead_probes.unionByName(crawl_events, allowMissingColumns=True)
            .filter(col("producthandle") != "")
            .withColumn("is_probe", isnotnull("probe_id"))
            .withColumn("week", floor(unix_seconds("at") / ALERT_WINDOW_SECONDS))
        )

    def store(self, changes: DataFrame) -> None:
        """Upsert new or changed alerts, then append the batch to the evidence table.

        A replayed batch may append duplicate events, which do not affect the alerts.
        """
        spark = self.folder.spark
        new_probes = changes.filter("is_probe")
        observations = changes.filter("NOT is_probe")
        probes = new_probes.unionByName(self._counterparts(observations, other_week=1))
        observations = observations.unionByName(
            self._counterparts(new_probes, other_week=-1)
        )
        with (
            temporarily_materialize(probes.distinct(), spark) as probes,
            temporarily_materialize(
                _build_event_timeline(probes, observations), spark
            ) as timeline,
            temporarily_materialize(
                self._new_alerts(probes, timeline), spark
            ) as alerts,
        ):
            self._sink.upsert(alerts)
        self._evidence.append(changes)

    def read(self) -> DataFrame:
        """Return the alerts as `probe_id, url, probedat, last_seen`."""
        return super().read().drop("week")

    def _counterparts(self, events: DataFrame, other_week: int) -> DataFrame:
        """Read stored events of the other type for the handles in `events`.

        Covers each event's own week and the week at offset `other_week`.
        """
        weeks = explode(array("week", col("week") + other_week)).alias("week")
        lookup_keys = events.select(
            (~col("is_probe")).alias("is_probe"), *HANDLE_KEY, weeks
        )
        stored = self._evidence.read_partitions_of(lookup_keys)
        return bloom_prefilter(stored, lookup_keys, *HANDLE_KEY, "week")

    def _new_alerts(self, probes: DataFrame, timeline: DataFrame) -> DataFrame:
        """Return the alerts that are new or have a later `last_seen` than the stored alert."""
        stored = bloom_prefilter(
            self._sink.table.read_partitions_of(probes), probes, "probe_id"
        )
        return (
            _filter_recently_seen(probes, timeline)
            .join(
                stored.select("probe_id", col("last_seen").alias("held")),
                "probe_id",
                "left",
            )
            .filter("held IS NULL OR held < last_seen")
        )


def _build_event_timeline(probes: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per handle and event time, with `is_marked` set if it was observed then.

    Most observations are outside the window of every dead probe, and the Bloom filter drops nearly
    all of those during the scan.
    """
    candidate_weeks = explode(array(col("week") - 1, "week")).alias("week")
    lookup_keys = probes.select(*HANDLE_KEY, candidate_weeks)
    return (
        probes.unionByName(
            bloom_prefilter(observations, lookup_keys, *HANDLE_KEY, "week")
        )
        .groupBy(*HANDLE_KEY, "at")
        .agg(bool_or(isnull("probe_id")).alias("is_marked"))
    )


def _filter_recently_seen(probes: DataFrame, timeline: DataFrame) -> DataFrame:
    """Keep probes with an observation in the alert window, adding the latest as `last_seen`."""
    age_micros = unix_micros("at") - unix_micros("marked_at")
    return (
        skew_join(probes, with_latest_mark(timeline, HANDLE_KEY), [*HANDLE_KEY, "at"])
        .filter(age_micros <= ALERT_WINDOW_SECONDS * 1_000_000)
        .withColumnsRenamed({"at": "probedat", "marked_at": "last_seen"})
    )
