"""Data Vault jobs: customer, product and sale hubs, the sale link and two satellites, insert-only.

Each table is stored load by load: ``vault/<table>/load_id=<L>`` holds the rows that load L added and is
never changed afterwards.  A load reads only what it brought (its customer extract and the sales received
since the load before) and appends what earlier loads do not hold.  A load counts as stored once its folder
is marked committed, so a stopped run starts again with the load it was working on, whose folder it replaces.
Loads that are missing together are applied in one job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import business_key_hash
from strata.operators import cleaning, vault
from strata.operators.dedup import first_per_key
from strata.plans import audit
from strata.plans.lake import lake_path
from strata.sources import calendar, layers, tables

LOAD = "load_id"
CUSTOMER_ATTRIBUTES = ["nom", "prenom", "email", "ville", "segment"]
LINKED = [("vente_id", "hk_vente"), ("client_id", "hk_client"), ("produit_id", "hk_produit")]
RUN_SCHEMA = "table_name string, lignes long, ajouts long, orphelins long"


@dataclass(frozen=True)
class Span:
    """Consecutive loads that are applied together, with the loads before them.

    ``open_end`` adds what the sales feed delivered after the last load; it has the number ``next_id``.
    """

    before: tuple[calendar.Load, ...]
    loads: tuple[calendar.Load, ...]
    open_end: bool = False

    @property
    def ids(self) -> list[int]:
        return [load.load_id for load in self.loads]

    @property
    def next_id(self) -> int:
        return max([0, *(load.load_id for load in self.before + self.loads)]) + 1

    def extracts(self, spark: SparkSession, root: str) -> DataFrame:
        """Customer extracts of the loads, with the instant each load ran."""
        instants = F.broadcast(calendar.loads_frame(spark, root).select(LOAD, "horodatage"))
        return tables.customer_extracts(spark, root).where(F.col(LOAD).isin(self.ids)).join(instants, LOAD)

    def sales(self, spark: SparkSession, root: str) -> DataFrame:
        """Feed rows received since the load before."""
        rows = tables.sales(spark, root)
        if self.before:
            rows = rows.where(F.col("recu_le") > calendar.instant_literal(self.before[-1].ran_at))
        if not self.open_end:
            rows = rows.where(F.col("recu_le") <= calendar.instant_literal(self.loads[-1].ran_at))
        return rows

    def load_of(self, arrival: str) -> Column:
        """The first load that ran at or after an arrival."""
        found = F.lit(self.next_id)
        for load in reversed(self.loads):
            found = F.when(F.col(arrival) <= calendar.instant_literal(load.ran_at), load.load_id).otherwise(found)
        return found.cast("int").alias(LOAD)


def _customer_hub(spark: SparkSession, root: str, span: Span, stored: DataFrame) -> DataFrame:
    firsts = span.extracts(spark, root).where("client_id is not null").groupBy("client_id").agg(
        F.min(LOAD).alias(LOAD), F.min("horodatage").alias("load_date"))
    rows = firsts.select(business_key_hash("client_id").alias("hk_client"), "client_id", "load_date",
                         F.lit(tables.CUSTOMER_EXTRACTS).alias("record_source"), LOAD)
    return vault.append_new_keys(stored, rows, ["client_id"])


def _append_sales(span: Span, stored: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows about sales that are not stored yet; only a first load brings as many as are stored later."""
    return (vault.append_few_new_keys if span.before or not span.loads else vault.append_new_keys)(stored, rows, keys)


def _sale_hub(spark: SparkSession, root: str, span: Span, stored: DataFrame) -> DataFrame:
    firsts = span.sales(spark, root).groupBy("vente_id").agg(F.min("recu_le").alias("load_date"))
    return _append_sales(span, stored, firsts.select("*", span.load_of("load_date")), ["vente_id"])


def _product_hub(spark: SparkSession, root: str, span: Span, stored: DataFrame) -> DataFrame:
    """A row for each source of a product key: the catalogue, which gives no date, and the first sale."""
    first_id = F.lit(min([*span.ids, span.next_id])).cast("int").alias(LOAD)
    listed = tables.catalogue(spark, root).select(
        "produit_id", F.lit(tables.CATALOGUE).alias("record_source"), F.lit(None).cast("timestamp").alias("load_date"),
        first_id)
    sold = (span.sales(spark, root).where("produit_id is not null").groupBy("produit_id")
            .agg(F.min("recu_le").alias("load_date"))
            .select("produit_id", F.lit(tables.SALES).alias("record_source"), "load_date", span.load_of("load_date")))
    rows = listed.unionByName(sold).select(business_key_hash("produit_id").alias("hk_produit"), "*")
    return vault.append_new_keys(stored, rows, ["produit_id", "record_source"])


def _sale_link(spark: SparkSession, root: str, span: Span, stored: DataFrame) -> DataFrame:
    keys = [key for key, _ in LINKED]
    rows = vault.link_candidates(span.sales(spark, root), keys, F.col("recu_le"))
    return _append_sales(span, stored, rows.select("*", span.load_of("load_date")), keys)


def _sale_satellite(spark: SparkSession, root: str, span: Span, stored: DataFrame) -> DataFrame:
    """Each state of a sale, told by its creation time; its first delivery gives the values."""
    states = first_per_key(span.sales(spark, root).drop("client_id", "produit_id"), ["vente_id", "created_at"],
                           [F.col("recu_le").asc_nulls_last()])
    rows = states.select("vente_id", "created_at", F.col("recu_le").alias("load_date"), "date_vente", "quantite",
                         "montant_total", span.load_of("recu_le"))
    hashed = rows.withColumn("hk_vente", business_key_hash("vente_id"))
    return _append_sales(span, stored, hashed, ["hk_vente", "created_at"]).drop("hk_vente")


def _customer_satellite(spark: SparkSession, root: str, span: Span, stored: DataFrame) -> DataFrame:
    snapshots = cleaning.dedup_customers_per_load(span.extracts(spark, root).drop("horodatage"))
    instants = F.broadcast(calendar.loads_frame(spark, root).select(LOAD, "horodatage"))
    rows = vault.satellite_rows(snapshots.join(instants, LOAD), "client_id", "hk_client", CUSTOMER_ATTRIBUTES,
                                F.col("horodatage"), tables.CUSTOMER_EXTRACTS, extra=[LOAD])
    return vault.changed_rows(stored, rows, "hk_client", LOAD)


@dataclass(frozen=True)
class VaultTable:
    """A stored table: its columns, and the rows that a span of loads adds to what is stored.

    ``derived`` gives the columns that follow from a new row's others.  Hash keys are most of a row's bytes, so
    they are made last, when the rows have come to the tasks that write them.
    """

    name: str
    columns: str
    new_rows: Callable[[SparkSession, str, Span, DataFrame], DataFrame]
    derived: Callable[[], dict[str, Column]] = dict

    @property
    def names(self) -> list[str]:
        return [column.split()[0] for column in self.columns.split(", ")]

    def complete(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(self.derived()).select(*self.names, LOAD)


def _sale_keys() -> dict[str, Column]:
    return {"hk_vente": business_key_hash("vente_id"), "record_source": F.lit(tables.SALES)}


def _link_keys() -> dict[str, Column]:
    return {**vault.link_hash_keys(LINKED, "hk_link"), "record_source": F.lit(tables.SALES)}


HUB_CLIENT = VaultTable("hub_client", "hk_client string, client_id bigint, load_date timestamp, record_source string",
                        _customer_hub)
HUB_PRODUIT = VaultTable("hub_produit", "hk_produit string, produit_id bigint, record_source string, load_date timestamp",
                         _product_hub)
HUB_VENTE = VaultTable("hub_vente", "hk_vente string, vente_id bigint, load_date timestamp, record_source string",
                       _sale_hub, _sale_keys)
LINK_VENTE = VaultTable("link_vente", "hk_link string, hk_vente string, hk_client string, hk_produit string, "
                        "vente_id bigint, client_id bigint, produit_id bigint, load_date timestamp, "
                        "record_source string", _sale_link, _link_keys)
SAT_CLIENT = VaultTable("sat_client", "hk_client string, load_date timestamp, hash_diff string, nom string, "
                        "prenom string, email string, ville string, segment string, record_source string",
                        _customer_satellite)
SAT_VENTE = VaultTable("sat_vente", "hk_vente string, created_at timestamp_ntz, load_date timestamp, "
                       "date_vente timestamp_ntz, quantite int, montant_total decimal(18,2), record_source string",
                       _sale_satellite, _sale_keys)
VAULT_TABLES = (HUB_CLIENT, HUB_PRODUIT, HUB_VENTE, LINK_VENTE, SAT_CLIENT, SAT_VENTE)


def table_path(spark: SparkSession, root: str, table: VaultTable, lake: str | None = None) -> str:
    return lake_path(spark, root, "vault", table.name, lake=lake)


def stored_rows(spark: SparkSession, path: str, table: VaultTable, up_to: int | None = None) -> DataFrame:
    """What loads up to ``up_to`` added to a table, with ``load_id``."""
    if not layers.path_exists(spark, path):
        return spark.createDataFrame([], f"{table.columns}, {LOAD} int")
    rows = spark.read.schema(f"{table.columns}, {LOAD} int").parquet(path)
    return rows if up_to is None else rows.where(F.col(LOAD) <= up_to)


def store_loads(spark: SparkSession, root: str, table: VaultTable, lake: str | None = None,
                up_to: int | None = None) -> Span:
    """Apply the loads that ``table`` lacks; returns the span that begins after the last load stored."""
    path = table_path(spark, root, table, lake)
    loads = tuple(calendar.read_loads(spark, root, up_to=up_to))
    done = set(layers.committed_children(spark, path, f"{LOAD}="))
    first = next((i for i, load in enumerate(loads) if f"{LOAD}={load.load_id}" not in done), len(loads))
    if first < len(loads):
        span = Span(loads[:first], loads[first:])
        earlier = stored_rows(spark, path, table).where(F.col(LOAD) < span.ids[0])
        new = table.new_rows(spark, root, span, earlier)
        # Whole loads come together, and adaptive execution splits the large ones: few files, no hot task.
        arranged = new.hint("rebalance", F.col(LOAD)).sortWithinPartitions(LOAD)
        layers.write_table(table.complete(arranged), path, partition_by=[LOAD])
        for load_id in span.ids:
            layers.commit(spark, f"{path}/{LOAD}={load_id}")
    return Span(loads, (), open_end=True)


def with_latest_sales(spark: SparkSession, root: str, table: VaultTable, lake: str | None) -> DataFrame:
    """A table after every load, and what the feed has delivered since, which the next load will store."""
    rest = store_loads(spark, root, table, lake)
    stored = stored_rows(spark, table_path(spark, root, table, lake), table)
    return stored.unionByName(table.complete(table.new_rows(spark, root, rest, stored)))


def one_row_per_product(rows: DataFrame) -> DataFrame:
    """The product hub from its stored rows: a first sale fills the date that the catalogue lacks."""
    listed = F.bool_or(F.col("record_source") == tables.CATALOGUE)
    return rows.groupBy("hk_produit", "produit_id").agg(
        F.when(listed, tables.CATALOGUE).otherwise(tables.SALES).alias("record_source"),
        F.min("load_date").alias("load_date"), F.min(LOAD).alias(LOAD))


def vault_hub_client(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Customer hub: each customer key with the first load that extracted it."""
    store_loads(spark, root, HUB_CLIENT, lake)
    return stored_rows(spark, table_path(spark, root, HUB_CLIENT, lake), HUB_CLIENT).drop(LOAD)


def vault_hub_vente(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Sale hub: one row per sale key of the feed, first arrival time."""
    return with_latest_sales(spark, root, HUB_VENTE, lake).drop(LOAD)


def vault_hub_produit(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Product hub over the catalogue and the product keys sales refer to."""
    return one_row_per_product(with_latest_sales(spark, root, HUB_PRODUIT, lake)).select(*HUB_PRODUIT.names)


def vault_link_vente(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Link of sale, customer and product: one row per distinct combination."""
    return with_latest_sales(spark, root, LINK_VENTE, lake).drop(LOAD)


def vault_sat_client(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Customer satellite: a customer's attributes whenever they differ from the latest row stored."""
    store_loads(spark, root, SAT_CLIENT, lake)
    return stored_rows(spark, table_path(spark, root, SAT_CLIENT, lake), SAT_CLIENT).drop(LOAD)


def vault_sat_vente(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Each state of a sale, its original and every correction, stored once."""
    return with_latest_sales(spark, root, SAT_VENTE, lake).drop(LOAD)


def _link_orphans(link: DataFrame, hubs: dict[str, DataFrame]) -> DataFrame:
    """Number of link rows whose sale, customer or product is missing from its hub.

    Sales are looked up first.  Customers and products can be very frequent, so links are counted for each
    pair of them before those are looked up.
    """
    known = lambda key: hubs[key].select(key, F.lit(True).alias(f"{key}_connu"))
    counted = (link.select("vente_id", "client_id", "produit_id").join(known("vente_id"), "vente_id", "left")
               .groupBy("client_id", "produit_id", "vente_id_connu").agg(F.count(F.lit(1)).alias("n")))
    looked_up = counted.join(known("client_id"), "client_id", "left").join(known("produit_id"), "produit_id", "left")
    missing = F.col("vente_id_connu").isNull() | F.col("client_id_connu").isNull() | F.col("produit_id_connu").isNull()
    return looked_up.where(missing).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphelins"))


def _satellite_orphans(satellite: DataFrame, hub: DataFrame, key: str) -> DataFrame:
    # As bytes, a hash key takes half the room.
    found, known = (rows.select(F.unhex(key).alias(key)) for rows in (satellite, hub))
    return found.join(known, key, "left_anti").agg(F.count(F.lit(1)).alias("orphelins"))


def vault_run(spark: SparkSession, root: str, load_id: int = 10, lake: str | None = None) -> DataFrame:
    """Bring all six tables to load ``load_id``; per table its rows, those the load added, and orphans.

    Orphans refer to a key that is missing from its hub; they are kept.  A source table without its expected
    columns, or any table that cannot be stored, stops the run, and the next run resumes there.
    """
    audit.enforce_schemas(spark, root)
    calendar.load_info(spark, root, load_id)
    stored = {}
    for table in VAULT_TABLES:
        store_loads(spark, root, table, lake, up_to=load_id)
        stored[table] = stored_rows(spark, table_path(spark, root, table, lake), table, load_id)
    stored[HUB_PRODUIT] = one_row_per_product(stored[HUB_PRODUIT])
    orphans = {
        LINK_VENTE: _link_orphans(stored[LINK_VENTE], {
            "vente_id": stored[HUB_VENTE], "client_id": stored[HUB_CLIENT], "produit_id": stored[HUB_PRODUIT]}),
        SAT_CLIENT: _satellite_orphans(stored[SAT_CLIENT], stored[HUB_CLIENT], "hk_client"),
        SAT_VENTE: _satellite_orphans(stored[SAT_VENTE], stored[HUB_VENTE], "hk_vente"),
    }
    report = []
    for table, rows in stored.items():
        n = rows.agg(F.count(F.lit(1)).alias("lignes"), F.count_if(F.col(LOAD) == load_id).alias("ajouts")).first()
        report.append((table.name, n["lignes"], n["ajouts"], orphans[table].first()[0] if table in orphans else 0))
    return spark.createDataFrame(report, RUN_SCHEMA)
