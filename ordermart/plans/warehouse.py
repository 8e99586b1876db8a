"""Jobs that write: raw ingest, quarantine, versioned star refresh, restart, reports, merge.

Publishing without a table format
---------------------------------
Plain Parquet has no multi-table commit, so a warehouse root holds immutable versions and a
small commit log, all written by Spark itself:

``<root>/versions/v=<id>/<table>/``  one folder per table; the fact is partitioned by month
``<root>/_progress/``                one row per table whose write finished: (version, table_name)
``<root>/_commits/``                 one row per committed version with the folders of its tables;
                                     written last, so a version is published whole or not at all

Readers take the newest committed version and read exactly the folders its commit row lists, so
they see the old star or the new one, never a mix; a failed run leaves no commit row and stays
invisible. A stopped refresh of the same input is resumed by reusing the tables its progress log
lists (the build is deterministic, so they equal a fresh write) and writing the rest. Rejected
rows are written before the fact, to the version's ``quarantine`` folder, and never stop a refresh. ``plans.changes`` writes
only the fact months in which a row changed and lists the untouched month folders of the previous
version in its commit row.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.dimensions import all_statuses
from ordermart.operators.quality import (
    RULE_COL,
    delivery_rejections,
    judge_master,
    judge_orders,
    rejections,
    sorted_deliveries_by_order,
)
from ordermart.plans import reports
from ordermart.plans.star import STAR_TABLES, Star, build, master_dimensions
from ordermart.session import written
from ordermart.sources.raw import RAW_SCHEMAS, RAW_TABLES, Raw, conform, distinct_rows, raw_from_frames

MONTH_COL = "order_month"


# --------------------------------------------------------------------------------------------
# Raw layer jobs
# --------------------------------------------------------------------------------------------


def raw_ingest(spark: SparkSession, source: str, raw_root: str) -> DataFrame:
    """Read the five exports against their schemas, collapse exact repeats, write the raw layer.

    Every table's casts are evaluated (and counted) before the first write, so a value that
    cannot be cast fails the job with nothing written. Returns one row per table with
    rows_read, repeats_dropped and rows_written (read back from the written table).
    """
    frames = {t: conform(t, spark.read.parquet(f"{source.rstrip('/')}/{t}.parquet")) for t in RAW_TABLES}
    rows_read = {}
    for t, df in frames.items():
        # The hash reads every cast column, so a cast failure surfaces here, before any write.
        rows_read[t] = df.agg(
            F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*df.columns)).alias("h")
        ).first()["n"]
    for t, df in frames.items():
        df.distinct().write.mode("overwrite").parquet(f"{raw_root}/{t}")
    out = []
    for t in RAW_TABLES:
        written = spark.read.parquet(f"{raw_root}/{t}").count()
        out.append((t, rows_read[t], rows_read[t] - written, written))
    return spark.createDataFrame(
        out, "table_name string, rows_read bigint, repeats_dropped bigint, rows_written bigint"
    )


def raw_quarantine(raw: Raw, out: str) -> DataFrame:
    """Write the accepted rows of each table and the quarantined rows with their rule.

    Bad rows never stop the job. Each table is judged against the accepted rows already written
    of the tables it refers to. Returns the quarantine as written: (table_name, row_key, rule).
    """
    spark = raw.raw_orders.sparkSession
    rows = distinct_rows(raw)

    def kept(table: str, judged: DataFrame) -> DataFrame:
        accepted = judged.filter(F.col(RULE_COL).isNull()).select(*[c for c, _ in RAW_SCHEMAS[table]])
        accepted.write.mode("overwrite").parquet(f"{out}/accepted/{table}")
        return spark.read.schema(accepted.schema).parquet(f"{out}/accepted/{table}")

    masters = ("raw_customers", "raw_restaurants", "raw_delivery_partners")
    judged = {t: judge_master(t, rows.tables()[t]) for t in masters}
    customers, restaurants, partners = (kept(t, df) for t, df in judged.items())
    judged["raw_orders"] = judge_orders(
        rows.raw_orders, customers.select("customer_id"), restaurants.select("restaurant_id")
    )
    orders = kept("raw_orders", judged["raw_orders"])
    by_order = written(sorted_deliveries_by_order(raw.raw_deliveries, partners.select("partner_id")), "deliveries")
    sound = by_order.filter("_same AND _rank IS NULL").join(orders, "order_id", "left_semi")
    kept("raw_deliveries", sound.withColumn(RULE_COL, F.lit(None)))
    rejected = reduce(DataFrame.unionByName, [rejections(t, df) for t, df in judged.items()])
    rejected = rejected.unionByName(delivery_rejections(by_order, orders.select("order_id")))
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def read_accepted(spark: SparkSession, out: str) -> Raw:
    """The accepted raw tables written by ``raw_quarantine``."""
    return raw_from_frames({t: spark.read.parquet(f"{out}/accepted/{t}") for t in RAW_TABLES})


# --------------------------------------------------------------------------------------------
# Versioned warehouse
# --------------------------------------------------------------------------------------------


class Warehouse:
    """A warehouse root with versioned, atomically published stars (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- logs -----------------------------------------------------------------------------
    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def _append(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            f"{self.root}/{name}"
        )

    def committed(self) -> list[str]:
        log = self._log("_commits")
        return [] if log is None else sorted(r.version for r in log.select("version").distinct().collect())

    def latest(self) -> str | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def finished_tables(self, version: str) -> set[str]:
        log = self._log("_progress")
        if log is None:
            return set()
        return {r.table_name for r in log.filter(F.col("version") == version).select("table_name").collect()}

    def incomplete(self, mark: str) -> str | None:
        """The newest refresh of the input ``mark`` with finished tables but no commit, if any."""
        log = self._log("_progress")
        if log is None:
            return None
        done = set(self.committed())
        started = sorted({r.version for r in log.select("version").distinct().collect()} - done)
        newest_commit = max(done) if done else ""
        started = [v for v in started if v > newest_commit and v.endswith(f"-{mark}")]
        return started[-1] if started else None

    # -- versions -------------------------------------------------------------------------
    def new_version(self, mark: str) -> str:
        """A version name that sorts by time and ends with what the run works on."""
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}-{mark}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/v={version}/{table}"

    def write_tables(self, version: str, tables: dict[str, DataFrame]) -> None:
        """Write tables of a version side by side (the fact by month) and log each as finished.

        The fact is not shuffled by month before writing: every task writes its own rows of
        each month, so a month is written by as many tasks as hold it.
        """

        def write(table: str) -> None:
            writer = tables[table].write
            if table == "fact_order":
                month = F.date_format(F.to_date("order_ts"), "yyyy-MM")
                writer = tables[table].withColumn(MONTH_COL, month).write.partitionBy(MONTH_COL)
            writer.option("compression", "zstd").mode("overwrite").parquet(self.table_path(version, table))

        with ThreadPoolExecutor() as pool:
            list(pool.map(write, tables))
        for table in tables:
            self._append("_progress", [(version, table)], "version string, table_name string")

    def write_table(self, version: str, table: str, df: DataFrame) -> None:
        self.write_tables(version, {table: df})

    def fact_months(self, version: str) -> list[str]:
        """Month folders of a version's own fact write."""
        return sorted(r[0] for r in self.written_fact(version).select(MONTH_COL).distinct().collect())

    def written_fact(self, version: str) -> DataFrame:
        """A version's own fact write; without accepted orders it has no rows and no month."""
        schema = build_schema_only(self.spark).schema.add(MONTH_COL, "string")
        return self.spark.read.schema(schema).parquet(self.table_path(version, "fact_order"))

    def quarantine(self, version: str | None = None) -> DataFrame:
        """The rejected rows of a version (default: the newest): table_name, row_key, rule."""
        path = self.table_path(version or self.latest(), "quarantine")
        return self.spark.read.schema("table_name string, row_key bigint, rule string").parquet(path)

    def commit(self, version: str, fact_paths: list[str] | None = None) -> None:
        """Write the one row that publishes the version, with the folders of every table."""
        folders = {t: [self.table_path(version, t)] for t in STAR_TABLES if t != "fact_order"}
        if fact_paths is None:
            fact_paths = [
                f"{self.table_path(version, 'fact_order')}/{MONTH_COL}={m}" for m in self.fact_months(version)
            ]
        row = (version, dt.datetime.now().isoformat(), folders | {"fact_order": fact_paths})
        self._append("_commits", [row], "version string, committed_at string, folders map<string,array<string>>")

    def manifest(self, version: str) -> dict[str, list[str]]:
        return self._log("_commits").filter(F.col("version") == version).select("folders").first()[0]

    def read(self, version: str | None = None) -> Star:
        """The star of ``version`` (default: the newest committed one)."""
        version = version or self.latest()
        if version is None:
            raise RuntimeError(f"no committed star under {self.root}")
        m = self.manifest(version)
        tables = {t: self.spark.read.parquet(*m[t]) for t in STAR_TABLES if t != "fact_order"}
        fact_paths = m.get("fact_order", [])
        if fact_paths:
            tables["fact_order"] = self.spark.read.parquet(*fact_paths)
        else:
            empty = build_schema_only(self.spark)
            tables["fact_order"] = empty
        return Star(**tables)


def build_schema_only(spark: SparkSession) -> DataFrame:
    from ordermart.plans.star import FACT_COLUMNS

    return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in FACT_COLUMNS))


def publish(wh: Warehouse, raw: Raw, version: str, skip: set[str], given: dict[str, DataFrame] | None = None) -> None:
    """Write the rejected rows and every star table not in ``skip``, then commit.

    The fact takes its keys from the tables in ``given``, where there are any, instead of from the
    written dimensions of those names.

    The entity and city dimensions are written first; rows are judged and the fact is built
    against the written dimensions (so their numbering runs once), and the status dimension is
    read off the written fact's status keys instead of judging the orders a second time.
    """
    fresh = master_dimensions(raw)
    wh.write_tables(version, {t: df for t, df in fresh.items() if t not in skip})
    given = {t: wh.spark.read.parquet(wh.table_path(version, t)) for t in fresh} | (given or {})
    judged = build(raw, given, save=lambda rows: written(rows, "judged"))
    facts = {"quarantine": judged.quarantine, "fact_order": judged.star.fact_order}
    wh.write_tables(version, {t: df for t, df in facts.items() if t not in skip})
    if "dim_order_status" not in skip:
        present = wh.written_fact(version).select("order_status_key").distinct()
        statuses = all_statuses(wh.spark).join(F.broadcast(present), "order_status_key", "left_semi")
        wh.write_table(version, "dim_order_status", statuses.select("order_status_key", "status_name"))
    wh.commit(version)


def _counts(wh: Warehouse) -> DataFrame:
    star = wh.read()
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
            for t, df in star.tables().items()
        ],
    )


def full_refresh(raw: Raw, root: str) -> DataFrame:
    """Rebuild and publish the whole star as a new version; rows read back per table."""
    wh = Warehouse(raw.raw_orders.sparkSession, root)
    publish(wh, raw, wh.new_version(input_mark(raw)), skip=set())
    return _counts(wh)


def input_mark(raw: Raw) -> str:
    """A short name for the content of the raw tables, the same for the same rows in any order."""
    sums = [
        df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in raw.tables().values()
    ]
    return hashlib.sha256(repr([tuple(x) for x in sums]).encode()).hexdigest()[:12]


def resume_refresh(raw: Raw, root: str) -> DataFrame:
    """Finish a stopped refresh of the same rows (or run a fresh one if none is pending)."""
    wh = Warehouse(raw.raw_orders.sparkSession, root)
    mark = input_mark(raw)
    pending = wh.incomplete(mark)
    if pending is None:
        publish(wh, raw, wh.new_version(mark), skip=set())
    else:
        publish(wh, raw, pending, skip=wh.finished_tables(pending))
    return _counts(wh)


def reports_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the ten standard reports on the published star; write each to ``out/<report>``."""
    star = Warehouse(spark, root).read()
    rows = []
    for name, fn in reports.STANDARD_REPORTS.items():
        fn(star).write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}")
        rows.append((name, spark.read.parquet(f"{out.rstrip('/')}/{name}").count()))
    return spark.createDataFrame(rows, "report_name string, rows bigint")


def months_rewritten(spark: SparkSession, root: str) -> list[str]:
    """Fact month folders that the newest version wrote itself (not inherited)."""
    wh = Warehouse(spark, root)
    v = wh.latest()
    return sorted(
        p.rsplit(f"{MONTH_COL}=", 1)[1] for p in wh.manifest(v).get("fact_order", []) if f"v={v}/" in p
    )
