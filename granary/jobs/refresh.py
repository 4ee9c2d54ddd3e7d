"""The warehouse refresh: each snapshot through landing, enrichment, staging,
the history vault and the marts, in arrival order.

This is the incremental run a scheduler would start when a file arrives.
For every load it

1. lands the file into the raw table (its partition is replaced);
2. resolves all pending identifiers into the lookup log;
3. stages what the load touches: its own application rows, and for the registry
   side all matches of the organisations that its rows or the new lookups name
   (long texts are not staged: their satellite reads the landed rows);
4. appends new rows to every hub, link and satellite, each against its
   stored table, so replays append nothing;
5. rewrites the marts.

Independent jobs of one step (the three stages, the sixteen vault tables,
the marts) are submitted concurrently from driver threads, so the cluster
runs them side by side.

Stages are written before the vault is appended to: the application view
reads the project satellite that the same run then extends.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.jobs.enrich import enrich_organizations
from granary.jobs.land import land_snapshots, read_raw
from granary.operators.checks import audit_row_counts
from granary.plans import applications as ap
from granary.plans import labels as lb
from granary.plans import marts as mt
from granary.plans import registry as rg
from granary.plans import vault_models as vm
from granary.sources.sinks import sink_append, sink_replace, stored_table

# A stage that is read from the landed rows, without files of its own.
LANDED_TEXTS = "landed_texts"

HUBS_AND_LINKS = {
    "hub_grant_request": ("stg_pres_grants", vm.hub_grant_request),
    "hub_region": ("stg_pres_grants", vm.hub_region),
    "hub_contest": ("stg_pres_grants", vm.hub_contest),
    "hub_direction": ("stg_pres_grants", vm.hub_direction),
    "hub_organization": ("stg_registry_org_info", vm.hub_organization),
    "link_contest_direction": ("stg_pres_grants", vm.link_contest_direction),
    "link_grant_request_contest_direction": (
        "stg_pres_grants",
        vm.link_grant_request_contest_direction,
    ),
    "link_grant_request_region": ("stg_pres_grants", vm.link_grant_request_region),
    "link_grant_request_organization": (
        "stg_registry_org_info",
        vm.link_grant_request_organization,
    ),
}

SATELLITES = {
    "sat_grant_request_project": (
        "stg_pres_grants",
        lambda stg, target: _project_sat(stg, target),
    ),
    "sat_grant_request_large_attr": (LANDED_TEXTS, vm.sat_grant_request_large_attr),
    "sat_grant_request_result": ("stg_pres_grants", vm.sat_grant_request_result),
    "sat_region": ("stg_pres_grants", vm.sat_region),
    "sat_organization": ("stg_registry_org_info", vm.sat_organization),
    "msat_web_site": ("stg_org_web_site", vm.msat_web_site),
    "lsat_grant_request_organization": (
        "stg_registry_org_info",
        vm.lsat_grant_request_organization,
    ),
}


def _project_sat(stg: DataFrame, target: DataFrame | None) -> DataFrame:
    from granary.operators.vault import load_satellite

    return load_satellite(
        stg,
        target,
        "hub_grant_request_hk",
        "grant_request_project_hashdiff",
        ap.PROJECT_PAYLOAD,
    )


MARTS = [
    "dim_contest",
    "dim_direction",
    "dim_region",
    "dim_organization",
    "dim_audience_categories",
    "fact_grant_request",
    "fact_grant_request_audience",
]

# The vault tables that the marts are built from.
MART_SOURCES = {*HUBS_AND_LINKS, *SATELLITES} - {
    "link_contest_direction",
    "msat_web_site",
    "lsat_grant_request_organization",
}


class Warehouse:
    """Tables of one warehouse, stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None before its first write.

        Schemas are remembered after the first read, so later reads list the
        files without opening their footers again.
        """
        schema = self._schemas.get(name)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(self.path(name))
        df = stored_table(self.spark, self.path(name))
        if df is not None:
            self._schemas[name] = df.schema
        return df

    def append(self, name: str, df: DataFrame) -> None:
        sink_append(df, self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        sink_replace(df, self.path(name))
        return self.read(name)


def _run_all(tasks: dict, pool: ThreadPoolExecutor) -> None:
    """Run independent Spark jobs concurrently from driver threads.

    One pool serves all steps of a load.
    """
    for future in [pool.submit(task) for task in tasks.values()]:
        future.result()


def refresh_load(
    wh: Warehouse,
    snapshot_file: DataFrame,
    registry: DataFrame | None,
    failures: DataFrame | None,
    run_time: str,
    quota: int | None = None,
    pool: ThreadPoolExecutor | None = None,
    new_log: DataFrame | None = None,
    only: Collection[str] | None = None,
) -> None:
    """Take the snapshot files of one load through landing, enrichment, stages and vault.

    ``new_log`` holds lookups that others appended to the log since the last load.
    Without a ``registry`` nothing is looked up.  ``only`` names the vault tables to
    extend, by default all.
    """
    pool = pool or ThreadPoolExecutor(max_workers=8)
    spark = wh.spark
    verdicts = wh.path("raw/verdicts")
    rejected = land_snapshots(snapshot_file, wh.path("raw/pres_grants"), verdicts)
    raw = read_raw(spark, wh.path("raw/pres_grants"), verdicts)
    if registry is None:
        lookups = spark.read.parquet(wh.path("raw/lookup_log")).limit(0)
    else:
        lookups = enrich_organizations(
            spark, raw, wh.path("raw/lookup_log"), registry, failures, run_time, quota
        )
    if new_log is None and not rejected.isEmpty() and lookups.where("resolved_inn IS NOT NULL").isEmpty():
        # Nothing landed and no applicant was resolved: the vault has nothing to add.
        if wh.read("vault/hub_organization") is not None:
            return
    log = spark.read.parquet(wh.path("raw/lookup_log"))

    project = wh.read("vault/sat_grant_request_project")
    arrived = raw.join(
        snapshot_file.select(F.col("source_file").alias("record_source")).distinct(), "record_source", "left_semi"
    ).select(raw.columns)
    if wh.read("vault/hub_organization") is not None:
        new_lookups = lookups if new_log is None else lookups.unionByName(new_log)
        log = rg.touched_lookups(log, arrived, new_lookups)
    matches = rg.registry_matches(raw, log)
    stage_plans = {
        "stg_pres_grants": lambda: ap.stage_without_texts(ap.v_pres_grants(arrived, project)),
        "stg_registry_org_info": lambda: rg.stg_registry_org_info(rg.v_registry_org_info(matches)),
        "stg_org_web_site": lambda: rg.stg_org_web_site(rg.v_org_web_site(matches)),
    }
    loaders = {n: v for n, v in {**HUBS_AND_LINKS, **SATELLITES}.items() if only is None or n in only}
    stage_plans = {n: stage_plans[n] for n in {stage for stage, _ in loaders.values()} - {LANDED_TEXTS}}
    _run_all(
        {n: (lambda n=n, plan=plan: sink_replace(plan(), wh.path(f"stage/{n}"))) for n, plan in stage_plans.items()},
        pool,
    )
    stages = {n: wh.read(f"stage/{n}") for n in stage_plans} | {LANDED_TEXTS: ap.stage_texts(arrived)}

    # Each loader reads its stored table, whose file list is fixed when the
    # plan is built, so appending in the same job never reads its own rows.
    # Plans are built inside the worker threads, so they are built in parallel.
    def append_new_rows(name: str, stage: str, loader) -> None:
        wh.append(f"vault/{name}", loader(stages[stage], wh.read(f"vault/{name}")))

    _run_all(
        {
            name: (lambda name=name, stage=stage, loader=loader: append_new_rows(name, stage, loader))
            for name, (stage, loader) in loaders.items()
        },
        pool,
    )


def publish_marts(
    wh: Warehouse, text_categories: DataFrame, pool: ThreadPoolExecutor | None = None, folder: str = "marts"
) -> None:
    """Rebuild the marts in ``folder`` of the warehouse from the stored vault."""
    pool = pool or ThreadPoolExecutor(max_workers=8)
    v = {n: wh.read(f"vault/{n}") for n in [*HUBS_AND_LINKS, *SATELLITES]}
    marts = {
        "dim_contest": mt.dim_contest(v["hub_contest"]),
        "dim_direction": mt.dim_direction(v["hub_direction"]),
        "dim_region": mt.dim_region(v["hub_region"], v["sat_region"]),
        "dim_organization": mt.dim_organization(v["hub_organization"], v["sat_organization"]),
        "fact_grant_request": mt.fact_grant_request(
            v["hub_grant_request"],
            v["link_grant_request_organization"],
            v["link_grant_request_region"],
            v["link_grant_request_contest_direction"],
            v["sat_grant_request_project"],
            v["sat_grant_request_result"],
        ),
    }
    _run_all(
        {n: (lambda n=n, df=df: sink_replace(df, wh.path(f"{folder}/{n}"))) for n, df in marts.items()},
        pool,
    )
    wh.replace(
        f"{folder}/fact_grant_request_audience",
        mt.fact_grant_request_audience(
            wh.read(f"{folder}/fact_grant_request"),
            v["sat_grant_request_large_attr"],
            text_categories,
        ),
    )


def refresh_warehouse(
    spark: SparkSession,
    snapshot: DataFrame,
    lookup_log: DataFrame,
    registry: DataFrame,
    failures: DataFrame | None,
    labels: DataFrame,
    categories: DataFrame,
    root: str,
    quota: int | None = None,
    marts_every_load: bool = False,
    threads: int = 8,
) -> DataFrame:
    """Refresh the warehouse at ``root`` with every file of ``snapshot``.

    Files are taken in arrival order (``file_time``, then name); each run's
    enrichment is stamped with its file's arrival time.  ``lookup_log`` seeds
    the warehouse's own log.  Marts are rebuilt whole from the vault, so when
    replaying many files they are published once, after the last, unless
    ``marts_every_load`` is set.  Returns the row count of every table.
    """
    wh = Warehouse(spark, root)
    if wh.read("raw/lookup_log") is None:
        sink_append(lookup_log, wh.path("raw/lookup_log"))
    wh.replace("marts/dim_audience_categories", mt.dim_audience_categories(categories))
    text_categories = wh.replace("labels/text_categories", lb.text_categories(labels, categories))
    # One row per snapshot file: the load schedule.
    loads = (
        snapshot.select("source_file", "file_time")
        .distinct()
        .orderBy("file_time", "source_file")
        .collect()
    )
    for i, load in enumerate(loads):
        one_file = snapshot.where(F.col("source_file") == load["source_file"])
        with ThreadPoolExecutor(max_workers=threads) as pool:
            refresh_load(
                wh, one_file, registry, failures, str(load["file_time"]), quota, pool
            )
            if marts_every_load or i == len(loads) - 1:
                publish_marts(wh, text_categories, pool)
    names = [
        "raw/pres_grants",
        "raw/lookup_log",
        *[f"vault/{n}" for n in [*HUBS_AND_LINKS, *SATELLITES]],
        *[f"marts/{n}" for n in MARTS],
    ]
    # If every file was refused, the raw table has no file that could tell its schema.
    stored = {n: read_raw(spark, wh.path(n)) if n == "raw/pres_grants" else wh.read(n) for n in names}
    return audit_row_counts(stored)
