"""The grant warehouse over one folder of input tables.

``GrantWarehouse`` wires the models together: it reads the input tables,
builds each model on demand and materialises the intermediates that many
models read (the project history and the three stages) once per run, as
reliable checkpoints in ``spark.checkpoint.dir``.  The functions at the end
of the module each build one model from ``(spark, folder)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.config import materialize, work_dir
from granary.jobs.applicants import apply_loads
from granary.jobs.identities import link_partners
from granary.jobs.labels import LABEL_TABLES, replace_label_tables
from granary.jobs.labels import load_audience_labels as load_label_files
from granary.jobs.load_drift import compare_loads, store_profiles
from granary.plans import affiliations
from granary.plans import applications as ap
from granary.plans import award_forecast
from granary.plans import labels as lb
from granary.plans import marts as mt
from granary.plans import payments
from granary.plans import registry as rg
from granary.plans import reports
from granary.plans import reused_texts
from granary.plans import timeline
from granary.plans import vault_models as vm
from granary.plans.keywords import category_keywords
from granary.plans.project_history import project_satellite_history
from granary.schemas import BUSINESS_COLUMNS, LENGTH_LIMITS
from granary.sources.sinks import has_table, sink_replace
from granary.sources.tables import read_table
from granary.operators.checks import length_breaches
from granary.operators.picks import latest_per_key
from granary.functions.cleansing import clean_direction, clean_identifier, flag_long_term
from granary.functions.hashing import hash_key

# Run time stamped on label tables and lookup-log rows when none is given.
DEFAULT_RUN_TIME = "2026-01-01 00:00:00"


class GrantWarehouse:
    """All warehouse models over the input tables in ``folder``.

    With ``materialize`` the shared intermediates are checkpointed once; by
    default each model is one lazy plan, in which Spark reuses the shared
    shuffles and prunes what the model does not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        materialize: bool = False,
        tables: dict[str, DataFrame] | None = None,
        landed: DataFrame | None = None,
    ):
        """``tables`` replace input tables by name; ``landed`` holds application rows
        that landing has already cleared of repeats and stamped."""
        self.spark = spark
        self.folder = folder
        self.materialize = materialize
        self.tables = tables or {}
        self.landed = landed

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.folder, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialize else df

    # Inputs -------------------------------------------------------------
    @cached_property
    def snapshot(self) -> DataFrame:
        return self.table("grant_applications") if self.landed is None else self.landed

    @cached_property
    def apps(self) -> DataFrame:
        return ap.application_rows(self.snapshot) if self.landed is None else self.landed

    @cached_property
    def stamped(self) -> DataFrame:
        """Snapshot rows with audit columns and repeats kept, for the
        duplicate-insensitive vault loaders and the project history."""
        return ap.stamped_rows(self.snapshot) if self.landed is None else self.landed

    @cached_property
    def narrow(self) -> GrantWarehouse:
        """The same warehouse over rows without long texts, written once.

        For results that join many hubs, links and satellites: each of them would scan
        the snapshot files again.  Its long-text satellite is empty of texts.
        """
        rows = self.stamped.withColumns({c: F.lit(None).cast("string") for c in ap.LARGE_ATTR_PAYLOAD})
        tables = self.tables | {"lookup_log": self.log}
        return GrantWarehouse(self.spark, self.folder, tables=tables, landed=materialize(rows))

    @cached_property
    def log(self) -> DataFrame:
        return self.table("lookup_log")

    @cached_property
    def labels(self) -> DataFrame:
        return self.table("audience_labels")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("audience_categories")

    # Applications ---------------------------------------------------------
    @cached_property
    def sat_grant_request_project(self) -> DataFrame:
        return self._keep(project_satellite_history(self.stamped))

    @cached_property
    def v_pres_grants(self) -> DataFrame:
        return ap.v_pres_grants(self.apps, self.sat_grant_request_project)

    @cached_property
    def stg_pres_grants(self) -> DataFrame:
        return self._keep(ap.stg_pres_grants(self.v_pres_grants))

    @cached_property
    def stage(self) -> DataFrame:
        """The stage for every consumer that does not read the carried amount."""
        return self._keep(ap.stage_without_carry(self.stamped))

    # Registry --------------------------------------------------------------
    @cached_property
    def match_rows(self) -> DataFrame:
        """The application columns the registry side reads, one row per
        distinct application row."""
        if self.landed is not None:
            return self.landed.select(*rg.MATCH_COLUMNS)
        return ap.application_projection(self.snapshot, rg.MATCH_COLUMNS)

    @cached_property
    def registry_matches(self) -> DataFrame:
        return rg.registry_matches(self.match_rows, self.log, self.snapshot)

    @cached_property
    def v_registry_org_info(self) -> DataFrame:
        return rg.v_registry_org_info(self.registry_matches)

    @cached_property
    def stg_registry_org_info(self) -> DataFrame:
        return self._keep(rg.stg_registry_org_info(self.v_registry_org_info))

    @cached_property
    def v_org_web_site(self) -> DataFrame:
        return rg.v_org_web_site(self.registry_matches)

    @cached_property
    def stg_org_web_site(self) -> DataFrame:
        return rg.stg_org_web_site(self.v_org_web_site)

    @cached_property
    def organization_stages(self) -> tuple[DataFrame, DataFrame]:
        """The registry and the web-site stage with repeats kept, for the vault loaders.

        They read six short columns of the applications and no whole row.
        """
        matches = rg.registry_matches(self.stamped, self.log, self.snapshot)
        return (
            self._keep(rg.stg_registry_org_info(rg.v_registry_org_info(matches))),
            self._keep(rg.stg_org_web_site(rg.v_org_web_site(matches))),
        )

    def stg_registry_by_load(self) -> DataFrame:
        """Registry stage rows marked with the application load they came from."""
        view = rg.v_registry_org_info(self.registry_matches, with_load=True)
        return rg.stg_registry_org_info(view)

    # Vault -----------------------------------------------------------------
    @cached_property
    def hub_grant_request(self) -> DataFrame:
        return vm.hub_grant_request(self.stage)

    @cached_property
    def hub_organization(self) -> DataFrame:
        return vm.hub_organization(self.organization_stages[0])

    @cached_property
    def hub_region(self) -> DataFrame:
        return vm.hub_region(self.stage)

    @cached_property
    def hub_contest(self) -> DataFrame:
        return vm.hub_contest(self.stage)

    @cached_property
    def hub_direction(self) -> DataFrame:
        return vm.hub_direction(self.stage)

    @cached_property
    def link_contest_direction(self) -> DataFrame:
        return vm.link_contest_direction(self.stage)

    @cached_property
    def link_grant_request_contest_direction(self) -> DataFrame:
        return vm.link_grant_request_contest_direction(self.stage)

    @cached_property
    def link_grant_request_region(self) -> DataFrame:
        return vm.link_grant_request_region(self.stage)

    @cached_property
    def link_grant_request_organization(self) -> DataFrame:
        return vm.link_grant_request_organization(self.organization_stages[0])

    @cached_property
    def sat_region(self) -> DataFrame:
        return vm.sat_region(self.stage)

    @cached_property
    def sat_grant_request_large_attr(self) -> DataFrame:
        return vm.sat_grant_request_large_attr(self.stage, reread=self.materialize)

    @cached_property
    def sat_grant_request_result(self) -> DataFrame:
        return vm.sat_grant_request_result(self.stage)

    @cached_property
    def sat_organization(self) -> DataFrame:
        return vm.sat_organization(self.organization_stages[0])

    @cached_property
    def msat_web_site(self) -> DataFrame:
        return vm.msat_web_site(self.organization_stages[1])

    @cached_property
    def lsat_grant_request_organization(self) -> DataFrame:
        return vm.lsat_grant_request_organization(self.organization_stages[0])

    @cached_property
    def lsat_grant_request_organization_closing(self) -> DataFrame:
        return vm.lsat_grant_request_organization_closing(self.stg_registry_by_load())

    # Marts -----------------------------------------------------------------
    @cached_property
    def dim_contest(self) -> DataFrame:
        return mt.dim_contest(self.hub_contest)

    @cached_property
    def dim_direction(self) -> DataFrame:
        return mt.dim_direction(self.hub_direction)

    @cached_property
    def dim_region(self) -> DataFrame:
        return mt.dim_region(self.hub_region, self.sat_region)

    def dim_organization(self, fix_identifiers: bool = False) -> DataFrame:
        return mt.dim_organization(
            self.hub_organization, self.sat_organization, fix_identifiers
        )

    @cached_property
    def dim_audience_categories(self) -> DataFrame:
        return mt.dim_audience_categories(self.categories)

    @cached_property
    def fact_grant_request(self) -> DataFrame:
        return mt.fact_grant_request(
            self.hub_grant_request,
            self.link_grant_request_organization,
            self.link_grant_request_region,
            self.link_grant_request_contest_direction,
            self.sat_grant_request_project,
            self.sat_grant_request_result,
        )

    @cached_property
    def fact_grant_request_audience(self) -> DataFrame:
        return mt.fact_grant_request_audience(
            self.fact_grant_request,
            self.sat_grant_request_large_attr,
            lb.text_categories(self.labels, self.categories),
        )


# Query functions of (spark, folder) ---------------------------------------


def _wh(spark: SparkSession, folder: str) -> GrantWarehouse:
    return GrantWarehouse(spark, folder)


def hub_grant_request(spark: SparkSession, folder: str) -> DataFrame:
    """Hub of grant applications by request number."""
    return _wh(spark, folder).hub_grant_request


def hub_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Hub of applicant organisations by resolved tax number."""
    return _wh(spark, folder).hub_organization


def hub_region(spark: SparkSession, folder: str) -> DataFrame:
    """Hub of regions by territory code."""
    return _wh(spark, folder).hub_region


def hub_contest(spark: SparkSession, folder: str) -> DataFrame:
    """Hub of funding rounds by name and year."""
    return _wh(spark, folder).hub_contest


def hub_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Hub of project themes by cleaned direction."""
    return _wh(spark, folder).hub_direction


def link_contest_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Link of rounds and themes."""
    return _wh(spark, folder).link_contest_direction


def link_grant_request_contest_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Link of applications, rounds and themes."""
    return _wh(spark, folder).link_grant_request_contest_direction


def link_grant_request_region(spark: SparkSession, folder: str) -> DataFrame:
    """Link of applications and regions."""
    return _wh(spark, folder).link_grant_request_region


def link_grant_request_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Link of applications and resolved applicant organisations."""
    return _wh(spark, folder).link_grant_request_organization


def sat_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region satellite history."""
    return _wh(spark, folder).sat_region


def sat_grant_request_large_attr(spark: SparkSession, folder: str) -> DataFrame:
    """Long-text satellite history of applications."""
    return _wh(spark, folder).sat_grant_request_large_attr


def sat_grant_request_result(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome satellite history of applications."""
    return _wh(spark, folder).sat_grant_request_result


def sat_grant_request_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project satellite history, loads applied one at a time."""
    return _wh(spark, folder).sat_grant_request_project


def sat_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation satellite history."""
    return _wh(spark, folder).sat_organization


def msat_web_site(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-active satellite of organisation web sites."""
    return _wh(spark, folder).msat_web_site


def lsat_grant_request_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Effectivity satellite of application-organisation links."""
    return _wh(spark, folder).lsat_grant_request_organization


def lsat_grant_request_organization_closing(spark: SparkSession, folder: str) -> DataFrame:
    """Effectivity satellite with end-dating, loads applied one at a time."""
    return _wh(spark, folder).lsat_grant_request_organization_closing


def v_pres_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed application view after the last load."""
    return _wh(spark, folder).v_pres_grants


def stg_pres_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Application stage with hub keys, link keys and hashdiffs."""
    return _wh(spark, folder).stg_pres_grants


def v_registry_org_info(spark: SparkSession, folder: str) -> DataFrame:
    """Applications joined to matching lookups, with parsed replies."""
    return _wh(spark, folder).v_registry_org_info


def v_org_web_site(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with a web site joined to matching lookups."""
    return _wh(spark, folder).v_org_web_site


def stg_registry_org_info(spark: SparkSession, folder: str) -> DataFrame:
    """Registry stage with organisation keys and hashdiff."""
    return _wh(spark, folder).stg_registry_org_info


def stg_org_web_site(spark: SparkSession, folder: str) -> DataFrame:
    """Web-site stage with keys and the site hashdiff."""
    return _wh(spark, folder).stg_org_web_site


def dim_contest(spark: SparkSession, folder: str) -> DataFrame:
    """Contest dimension."""
    return _wh(spark, folder).dim_contest


def dim_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Direction dimension."""
    return _wh(spark, folder).dim_direction


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region dimension with current attributes."""
    return _wh(spark, folder).dim_region


def dim_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation dimension (its ogrn column holds the INN)."""
    return _wh(spark, folder).dim_organization()


def dim_organization_fixed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation dimension with INN and OGRN under their own names."""
    return _wh(spark, folder).dim_organization(fix_identifiers=True)


def dim_audience_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Audience categories plus the catch-all member."""
    return _wh(spark, folder).dim_audience_categories


def fact_grant_request(spark: SparkSession, folder: str) -> DataFrame:
    """Application fact."""
    return _wh(spark, folder).narrow.fact_grant_request


def fact_grant_request_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Audience fact: amounts split across audience categories."""
    wh = _wh(spark, folder)
    return mt.fact_grant_request_audience(
        wh.narrow.fact_grant_request,
        wh.sat_grant_request_large_attr,
        lb.text_categories(wh.labels, wh.categories),
    )


def dedupe_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with exact repeats inside one file dropped."""
    return read_table(spark, folder, "grant_applications").dropDuplicates()


def validate_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Every breach of the declared length limits, per file and request."""
    raw = read_table(spark, folder, "grant_applications")
    return length_breaches(raw, LENGTH_LIMITS, ["source_file", "req_num"])


def clean_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw directions with their cleaned form, long-term flag and hub key."""
    raw = read_table(spark, folder, "grant_applications")
    counted = raw.groupBy(F.col("direction").alias("raw_direction")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    cleaned = clean_direction("raw_direction")
    return counted.select(
        "raw_direction",
        cleaned.alias("direction"),
        flag_long_term("raw_direction").alias("is_long_term_project"),
        hash_key(cleaned).alias("hub_direction_hk"),
        "n_rows",
    )


def clean_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted tax and registration numbers, cleaned, with usability."""
    raw = read_table(spark, folder, "grant_applications")
    values = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("inn").alias("kind"), F.col("inn").alias("raw_value")),
                F.struct(F.lit("ogrn").alias("kind"), F.col("ogrn").alias("raw_value")),
            )
        ).alias("_v")
    ).select("_v.kind", "_v.raw_value")
    distinct = values.where(F.col("raw_value").isNotNull()).distinct()
    cleaned = clean_identifier("raw_value")
    return distinct.select(
        "kind", "raw_value", cleaned.alias("cleaned"), cleaned.isNotNull().alias("usable")
    )


def current_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Newest snapshot row of every application, by request hash key."""
    raw = read_table(spark, folder, "grant_applications").withColumn(
        "hub_grant_request_hk", hash_key("req_num")
    ).where(F.col("hub_grant_request_hk").isNotNull())
    cols = [*BUSINESS_COLUMNS, "source_file", "file_time"]
    return latest_per_key(
        raw, ["hub_grant_request_hk"], "file_time", [*BUSINESS_COLUMNS, "source_file"], cols
    )


def parse_registry_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Company name and address fields of every stored registry reply."""
    return rg.parse_registry_replies(read_table(spark, folder, "lookup_log"))


def match_applications_to_log(spark: SparkSession, folder: str) -> DataFrame:
    """Application rows paired with matching lookup-log rows."""
    wh = _wh(spark, folder)
    return rg.match_applications_to_log(wh.match_rows, wh.log, wh.snapshot)


def pending_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted identifier pairs that still need a registry lookup."""
    wh = _wh(spark, folder)
    return rg.pending_lookups(wh.snapshot, wh.log)


def pending_lookups_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    """Pending pairs minus those resolved by a successful attempt."""
    wh = _wh(spark, folder)
    return rg.pending_lookups(wh.snapshot, wh.log, skip_resolved=True)


def next_lookup_batch(spark: SparkSession, folder: str, quota: int = rg.DEFAULT_QUOTA) -> DataFrame:
    """Next batch of at most ``quota`` pending pairs, ranked."""
    wh = _wh(spark, folder)
    return rg.next_lookup_batch(rg.pending_lookups(wh.snapshot, wh.log), quota)


def resolve_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Every pending pair resolved against the registry and classified."""
    wh = _wh(spark, folder)
    return rg.resolve_organizations(
        rg.pending_lookups(wh.snapshot, wh.log),
        wh.table("registry_entries"),
        wh.table("registry_failures"),
    )


def parse_audience_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows with their lists parsed into sorted distinct ids."""
    return lb.parsed_labels(read_table(spark, folder, "audience_labels"))


def check_label_references(spark: SparkSession, folder: str) -> DataFrame:
    """Category ids used by labels but missing from the category list."""
    return lb.label_reference_violations(
        read_table(spark, folder, "audience_labels"),
        read_table(spark, folder, "audience_categories"),
    )


def check_label_ids_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Target-group ids on more than one label row."""
    return lb.label_id_repeats(read_table(spark, folder, "audience_labels"))


def check_label_texts_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Target-group texts under more than one id."""
    return lb.label_text_conflicts(read_table(spark, folder, "audience_labels"))


def assign_label_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows numbered 1..N in a fixed order."""
    return lb.assign_label_ids(read_table(spark, folder, "audience_labels"))


def target_group_texts(spark: SparkSession, folder: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Target-group table the label load writes."""
    return lb.target_group_texts(read_table(spark, folder, "audience_labels"), run_time)


def target_group_category_links(
    spark: SparkSession, folder: str, run_time: str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Text-category bridge the label load writes."""
    return lb.target_group_category_links(read_table(spark, folder, "audience_labels"), run_time)


def audience_allocation_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation weight of each labelled text and category."""
    return lb.audience_allocation_weights(
        read_table(spark, folder, "audience_labels"),
        read_table(spark, folder, "audience_categories"),
    )


def seed_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded category list checked against the stored category table."""
    return lb.category_seed_report(
        lb.seed_categories(spark), read_table(spark, folder, "audience_categories")
    )


def land_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Land every snapshot file into a new raw table and read it back.

    The raw table is written under the session's checkpoint folder.
    """
    from granary.jobs.land import land_snapshots, read_raw

    raw_path, verdicts_path = work_dir(spark, "raw_applications"), work_dir(spark, "verdicts")
    land_snapshots(read_table(spark, folder, "grant_applications"), raw_path, verdicts_path)
    return read_raw(spark, raw_path, verdicts_path)


def load_audience_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered label file; one report row for each.

    The label tables are written under the session's checkpoint folder.
    """
    return load_label_files(
        spark,
        read_table(spark, folder, "label_files"),
        read_table(spark, folder, "audience_categories"),
        work_dir(spark, "labels"),
    )


def publish_audience_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Load the label files, rebuild the audience marts from the stored label
    tables, and report money by audience and year."""
    root = work_dir(spark, "audience")
    wh = _wh(spark, folder)
    load_label_files(spark, read_table(spark, folder, "label_files"), wh.categories, root)
    if not has_table(spark, f"{root}/target_groups"):
        replace_label_tables(wh.labels.limit(0), wh.categories, root, DEFAULT_RUN_TIME)
    stored = {name: spark.read.parquet(f"{root}/{name}") for name in LABEL_TABLES}
    text_categories = lb.stored_text_categories(
        stored["target_groups"], stored["target_group_category_links"], stored["audience_categories"]
    )
    sink_replace(mt.dim_audience_categories(stored["audience_categories"]), f"{root}/dim_audience_categories")
    audience_fact = mt.fact_grant_request_audience(
        wh.narrow.fact_grant_request, wh.sat_grant_request_large_attr, text_categories
    )
    sink_replace(audience_fact, f"{root}/fact_grant_request_audience")
    return reports.audience_funding(
        wh.narrow.hub_grant_request,
        wh.narrow.sat_grant_request_project,
        wh.narrow.sat_grant_request_result,
        wh.sat_grant_request_large_attr,
        text_categories,
        spark.read.parquet(f"{root}/dim_audience_categories"),
    )


def grant_results_report(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, success rate and money by round, theme and region."""
    return reports.grant_results(
        current_applications(spark, folder), _wh(spark, folder).sat_grant_request_project
    )


def application_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every application as it was known at each month's end."""
    wh = _wh(spark, folder)
    return reports.status_by_month(
        wh.snapshot, wh.hub_grant_request, wh.sat_grant_request_project, wh.sat_grant_request_result
    )


def reconcile_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose budget a fact table does not count exactly once."""
    wh = _wh(spark, folder)
    fact = materialize(wh.narrow.fact_grant_request)
    audience_fact = mt.fact_grant_request_audience(
        fact, wh.sat_grant_request_large_attr, lb.text_categories(wh.labels, wh.categories)
    )
    return reports.reconcile_facts(
        wh.narrow.hub_grant_request,
        wh.narrow.sat_grant_request_project,
        wh.sat_grant_request_large_attr,
        wh.labels,
        fact,
        audience_fact,
    )


def group_reused_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose long texts are the same or nearly so, in groups."""
    return reused_texts.group_reused_texts(current_applications(spark, folder))


def forecast_awards(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each application is to win, learned from the decided ones."""
    return award_forecast.forecast_awards(current_applications(spark, folder))


def _portfolio(wh: GrantWarehouse) -> DataFrame:
    periods = apply_loads(materialize(wh.stg_registry_by_load()), work_dir(wh.spark, "applicants"))
    return reports.applicant_portfolio(
        periods,
        wh.link_grant_request_organization,
        wh.hub_organization,
        wh.sat_organization,
        wh.sat_grant_request_project,
        wh.sat_grant_request_result,
    )


def applicant_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Every organisation's present applications, after each load has opened and
    closed links in a stored table."""
    return _portfolio(_wh(spark, folder).narrow)


def group_affiliated_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants that share a web site or an address, in groups, with their grants."""
    wh = _wh(spark, folder).narrow
    return affiliations.affiliated_applicants(
        wh.hub_organization, wh.sat_organization, wh.msat_web_site, _portfolio(wh)
    )


def application_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every application's project, outcome and applicant, as periods without change."""
    wh = _wh(spark, folder).narrow
    return timeline.application_timeline(
        wh.stamped,
        wh.log,
        wh.sat_grant_request_project,
        wh.sat_grant_request_result,
        wh.sat_organization,
    )


def plan_grant_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Money to pay by month and audience category, to the cent."""
    wh = _wh(spark, folder)
    return payments.grant_payments(
        wh.narrow.sat_grant_request_project,
        wh.narrow.sat_grant_request_result,
        wh.sat_grant_request_large_attr,
        lb.text_categories(wh.labels, wh.categories),
    )


def monitor_load_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot file compared with all earlier ones, column by column.

    The profiles of the files are written under the session's checkpoint folder.
    """
    snapshot = read_table(spark, folder, "grant_applications")
    return compare_loads(store_profiles(snapshot, work_dir(spark, "profiles")))


def recover_unresolved_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Registry records of unresolved applicants, found by name and address."""
    wh = _wh(spark, folder)
    return reports.recover_applicants(wh.snapshot, wh.log, wh.table("registry_entries"))


def warehouse_replay_agrees(spark: SparkSession, folder: str) -> DataFrame:
    """Every table of a warehouse refreshed load by load, compared with one built at once.

    The warehouse is written under the session's checkpoint folder.
    """
    from granary.jobs.replay import compare_with_one_shot, replay

    wh = _wh(spark, folder)
    stored = replay(wh, work_dir(spark, "replay"))
    return compare_with_one_shot(wh, stored)


def identify_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """The registry organisation behind every applicant and partner.

    Partner links and the lines without one are written under the session's checkpoint folder.
    """
    tables = [read_table(spark, folder, t) for t in ("grant_applications", "partner_lists", "registry_entries")]
    return link_partners(*tables, work_dir(spark, "partners"))


def fill_category_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The category table stored with the words that set each category's texts apart."""
    labels, categories = (read_table(spark, folder, t) for t in ("audience_labels", "audience_categories"))
    path = work_dir(spark, "keywords")
    sink_replace(category_keywords(labels, categories), path)
    return spark.read.parquet(path)


def publish_mart_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The marts released once for each load, with what every release changed.

    The warehouse and its releases are written under the session's checkpoint folder.
    """
    from granary.jobs.releases import release_loads

    return release_loads(_wh(spark, folder), work_dir(spark, "releases"))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse with every snapshot file, load by load.

    The warehouse is written under the session's checkpoint folder; the
    result is the row count of every table.
    """
    from granary.jobs.refresh import refresh_warehouse as refresh

    return refresh(
        spark,
        read_table(spark, folder, "grant_applications"),
        read_table(spark, folder, "lookup_log"),
        read_table(spark, folder, "registry_entries"),
        read_table(spark, folder, "registry_failures"),
        read_table(spark, folder, "audience_labels"),
        read_table(spark, folder, "audience_categories"),
        work_dir(spark, "warehouse"),
    )


def predict_audience_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Audience categories predicted for application texts without a label row."""
    from granary.plans.audience_model import predict_unlabelled_texts

    return predict_unlabelled_texts(
        read_table(spark, folder, "grant_applications"),
        read_table(spark, folder, "audience_labels"),
        read_table(spark, folder, "audience_categories"),
    )
