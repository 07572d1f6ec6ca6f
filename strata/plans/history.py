"""Customer history jobs: the type 2 customer dimension, load after load.

Each load's state of the dimension is written to its own folder
(``dim_client/load_id=<L>``), computed from the state of the load before,
so a merge never overwrites the table it reads and every earlier state stays
readable.  A load whose state is committed is skipped, which
makes the history build restartable at the first unfinished load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import cleaning, scd2
from strata.plans.lake import lake_path
from strata.sources import calendar, layers, tables

SUMMARY_COLUMNS = ["load_id", "nouveaux", "modifies", "inchanges", "rejetes"]


def deduplicated_extract(spark: SparkSession, root: str, load_id: int) -> DataFrame:
    """One load's customer extract, one row per non-NULL customer key."""
    return cleaning.dedup_customers(tables.extract_of_load(spark, root, load_id))


def _state_path(base: str, load_id: int) -> str:
    return f"{base}/dim_client/load_id={load_id}"


def _history_base(spark: SparkSession, root: str, lake: str | None) -> str:
    return lake_path(spark, root, "historique", lake=lake)


def _read_state(spark: SparkSession, base: str, load_id: int) -> DataFrame:
    if load_id <= 0:
        return scd2.empty_dimension(spark)
    return layers.read_table(spark, _state_path(base, load_id))


def _load_done(spark: SparkSession, base: str, load_id: int) -> bool:
    return layers.is_committed(spark, _state_path(base, load_id))


def merge_load(spark: SparkSession, root: str, load: calendar.Load, base: str,
               previous_load_id: int) -> None:
    """Merge one load's extract into the previous state; the new state is committed once checked."""
    previous = _read_state(spark, base, previous_load_id)
    source = deduplicated_extract(spark, root, load.load_id)
    state = scd2.merge(previous, source, load.effective_date)
    target = _state_path(base, load.load_id)
    layers.write_uncommitted(state, target)
    enforce_integrity(scd2.integrity_counts(layers.read_table(spark, target)))
    layers.commit(spark, target)


def backfill_states(spark: SparkSession, root: str, base: str,
                    loads: list[calendar.Load]) -> None:
    """Write the state after each of ``loads`` in one job, from an empty dimension.

    Applying the loads one by one equals replaying each key's deduplicated
    rows in load order: a row opens a version when its tracked attributes
    differ from the key's row in the last load that carried it.  Each
    version is then copied into every state from its opening load on, open
    until the state's load reaches the next version.
    """
    ids = [ld.load_id for ld in loads]
    # Keyless rows are left out of the dimension, as a merge leaves them out.
    extracts = tables.customer_extracts(spark, root).where(
        F.col("load_id").isin(ids) & F.col("client_id").isNotNull())
    deduped = cleaning.dedup_customers_per_load(extracts).join(
        F.broadcast(calendar.loads_frame(spark, root).where(F.col("load_id").isin(ids))),
        "load_id")
    observations = deduped.withColumn("__d", F.col("date_effet"))
    order = [F.col("load_id").asc()]
    by_key = Window.partitionBy("client_id").orderBy(*order)
    spec = scd2.CUSTOMERS
    previous = [F.lag(F.col(c)).over(by_key) for c in spec.tracked]
    marked = observations.withColumn("__opens", (F.row_number().over(by_key) == 1)
                                     | scd2.differs([F.col(c) for c in spec.tracked], previous))
    current_start = F.last(F.when(F.col("__opens"), F.col("date_effet")), ignorenulls=True).over(
        by_key.rowsBetween(Window.unboundedPreceding, -1))
    checked = marked.withColumn("__opens", F.when(F.col("date_effet") < current_start, F.raise_error(F.concat(
        F.lit("effective date before the current version's start for key "),
        F.col("client_id").cast("string"))).cast("boolean")).otherwise(F.col("__opens")))
    opened = checked.where(F.col("__opens"))
    versions = opened.select(
        "client_id", *spec.attributes, F.col("date_effet").alias(scd2.VALID_FROM),
        F.col("load_id").alias("__from_load"),
        F.row_number().over(by_key).cast("int").alias(scd2.VERSION),
        F.lead("load_id").over(by_key).alias("__next_load"),
        F.lead("date_effet").over(by_key).alias("__next_start"))
    states = versions.withColumn("load_id", F.explode(F.filter(
        F.array(*[F.lit(i) for i in ids]), lambda i: i >= F.col("__from_load"))))
    closed = F.col("__next_load").isNotNull() & (F.col("__next_load") <= F.col("load_id"))
    # Hash keys are made last, so that they are not shuffled.
    rows = states.repartition("load_id", "client_id").sortWithinPartitions("load_id").select(
        scd2.version_key("client_id", scd2.VERSION).alias(spec.surrogate), "client_id",
        *spec.attributes, scd2.VALID_FROM,
        F.when(closed, F.date_sub("__next_start", 1)).alias(scd2.VALID_TO),
        (~closed).alias(scd2.IS_CURRENT), scd2.VERSION, "load_id")
    layers.write_table(rows, f"{base}/dim_client", partition_by=["load_id"])
    for load_id in ids:
        state = _state_path(base, load_id)
        if not layers.path_exists(spark, state):
            layers.write_uncommitted(scd2.empty_dimension(spark), state)
    # The last state holds every version; the others are its beginnings.
    enforce_integrity(scd2.integrity_counts(_read_state(spark, base, ids[-1])))
    for load_id in ids:
        layers.commit(spark, _state_path(base, load_id))


def build_history(spark: SparkSession, root: str, up_to: int | None = None,
                  lake: str | None = None) -> str:
    """Apply every load up to ``up_to`` in load order; return the history folder.

    With no state stored yet, every state is written by one backfill job;
    otherwise loads already committed by an earlier (possibly interrupted)
    run are not redone and the others are merged one by one.
    """
    base = _history_base(spark, root, lake)
    loads = calendar.read_loads(spark, root, up_to=up_to)
    if loads and not any(_load_done(spark, base, ld.load_id) for ld in loads):
        backfill_states(spark, root, base, loads)
        return base
    previous = 0
    for load in loads:
        if not _load_done(spark, base, load.load_id):
            merge_load(spark, root, load, base, previous)
        previous = load.load_id
    return base


def dimension_after(spark: SparkSession, root: str, load_id: int | None = None,
                    lake: str | None = None) -> DataFrame:
    """The stored dimension after ``load_id`` (default: the last load)."""
    base = build_history(spark, root, up_to=load_id, lake=lake)
    last = load_id
    if last is None:
        last = calendar.read_loads(spark, root)[-1].load_id
    return _read_state(spark, base, last).select(*scd2.CUSTOMERS.columns)


def scd2_history(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The customer dimension after merging every load's extract in load order."""
    return dimension_after(spark, root, None, lake)


def scd2_merge(spark: SparkSession, root: str, load_id: int = 9,
               lake: str | None = None) -> DataFrame:
    """The whole dimension after merging load ``load_id`` into the loads before it."""
    return dimension_after(spark, root, load_id, lake)


def scd2_initial_load(spark: SparkSession, root: str, load_id: int = 1) -> DataFrame:
    """First load of the dimension from one extract: an open version 1 per customer."""
    load = calendar.load_info(spark, root, load_id)
    return scd2.initial_load(deduplicated_extract(spark, root, load_id), load.effective_date)


def summary_from_states(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Per load: each deduplicated extract classified against the stored state
    of the load before it (one aggregate per load)."""
    per_load = []
    previous = 0
    for load in calendar.read_loads(spark, root):
        classified = scd2.classify(deduplicated_extract(spark, root, load.load_id),
                                   _read_state(spark, base, previous), how="left")
        per_load.append(classified.agg(*scd2.summary_metrics())
                        .select(F.lit(load.load_id).alias("load_id"), "*"))
        previous = load.load_id
    return reduce(lambda a, b: a.unionByName(b), per_load)


def classify_loads(extracts: DataFrame, spec: scd2.DimensionSpec = scd2.CUSTOMERS) -> DataFrame:
    """Status of every key of every load's deduplicated extract, in one pass.

    A key is new in the first load that carries it; in a later load it is
    changed when its tracked attributes differ from its row in the last load
    that carried it, which is what the key's current version holds then.
    """
    deduped = cleaning.dedup_customers_per_load(extracts)
    by_key = Window.partitionBy(spec.key).orderBy("load_id")
    previous = [F.lag(F.col(c)).over(by_key) for c in spec.tracked]
    first = F.row_number().over(by_key) == 1
    status = (F.when(first, F.lit(scd2.NEW))
              .when(scd2.differs([F.col(c) for c in spec.tracked], previous), F.lit(scd2.CHANGED))
              .otherwise(F.lit(scd2.UNCHANGED)))
    return deduped.select("load_id", spec.key, status.alias("statut"))


def scd2_load_summary(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """New, changed and unchanged customers and rejected rows of every load.

    The dimension is built (or found built) first; the counts come from one
    window pass over every load's deduplicated extract, which classifies each
    key exactly as the load's merge did.
    """
    build_history(spark, root, lake=lake)
    extracts = tables.customer_extracts(spark, root)
    counts = classify_loads(extracts).groupBy("load_id").agg(*scd2.summary_metrics())
    keyless = extracts.groupBy("load_id").agg(
        F.count_if(F.col("client_id").isNull()).alias("rejetes"))
    loads = calendar.loads_frame(spark, root).select("load_id")
    return (loads.join(counts, "load_id", "left").join(keyless, "load_id", "left")
            .select(F.col("load_id").cast("int"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["nouveaux", "modifies", "inchanges", "rejetes"]]))


def scd2_change_reason(spark: SparkSession, root: str, load_id: int = 9,
                       lake: str | None = None) -> DataFrame:
    """For customers of load ``load_id`` already in the dimension: changed, and why."""
    before = calendar.read_loads(spark, root, up_to=load_id - 1)
    previous = (dimension_after(spark, root, before[-1].load_id, lake) if before
                else scd2.empty_dimension(spark))
    return scd2.change_reasons(deduplicated_extract(spark, root, load_id), previous)


def scd2_current(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The open version of every customer after all loads."""
    return scd2.current(scd2_history(spark, root, lake))


DEFAULT_AS_OF = dt.date(2024, 3, 15)


def scd2_as_of(spark: SparkSession, root: str, day: dt.date = DEFAULT_AS_OF,
               lake: str | None = None) -> DataFrame:
    """The customer dimension as it stood on ``day``."""
    return scd2.as_of_date(scd2_history(spark, root, lake), day)


# Order in which observations of one customer are replayed: update time, then
# load, then the attribute values (code-point order, NULL first).
REPLAY_ORDER = ["updated_at", "load_id", "email", "ville", "segment", "nom", "prenom"]


def scd2_replay(spark: SparkSession, root: str) -> DataFrame:
    """Customer history rebuilt from every observed extract row, in time order."""
    # Repeated identical observations change nothing in the replay; they are
    # collapsed first (reduced map-side), so a customer repeated very many
    # times does not bring all its copies into one window task.
    observations = (tables.customer_extracts(spark, root)
                    .where(F.col("client_id").isNotNull())
                    .select("client_id", *REPLAY_ORDER)
                    .dropDuplicates(["client_id", *REPLAY_ORDER]))
    order = [F.col(c).asc_nulls_first() for c in REPLAY_ORDER]
    return scd2.replay(observations, order, F.to_date("updated_at"))


def scd2_integrity_check(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Violations of the history rules in the stored dimension, per rule."""
    return scd2.integrity_counts(scd2_history(spark, root, lake))


def enforce_integrity(counts: DataFrame) -> None:
    """Fail when any history rule is violated (reads the five counts)."""
    bad = [(r["regle"], r["violations"]) for r in counts.limit(len(scd2.INTEGRITY_RULES)).collect()
           if r["violations"]]
    if bad:
        raise RuntimeError(f"customer dimension violates history rules: {bad}")


# --- steps of one merge, as their own tables (load 9 by default) -------------

def customer_extract(spark: SparkSession, root: str, load_id: int = 9) -> DataFrame:
    """The key and the five attributes of one load's raw customer extract."""
    return tables.extract_of_load(spark, root, load_id).select(
        "client_id", *scd2.CUSTOMERS.attributes)


def _state_before(spark: SparkSession, root: str, load_id: int, lake: str | None) -> DataFrame:
    before = calendar.read_loads(spark, root, up_to=load_id - 1)
    return (dimension_after(spark, root, before[-1].load_id, lake) if before
            else scd2.empty_dimension(spark))


def scd2_lookup(spark: SparkSession, root: str, load_id: int = 9,
                lake: str | None = None) -> DataFrame:
    """Each deduplicated extract row of a load with its key's current version, if any."""
    cur = scd2.current(_state_before(spark, root, load_id, lake)).select(
        "client_id", F.col("client_key").alias("client_key_courant"),
        F.col("version").alias("version_courante"),
        F.col("date_debut").alias("date_debut_courante"))
    return deduplicated_extract(spark, root, load_id).select(
        "client_id", *scd2.CUSTOMERS.attributes).join(cur, "client_id", "left")


def scd2_new_keys(spark: SparkSession, root: str, load_id: int = 9,
                  lake: str | None = None) -> DataFrame:
    """Deduplicated extract rows of a load whose key has no current version."""
    cur = scd2.current(_state_before(spark, root, load_id, lake)).select("client_id")
    return deduplicated_extract(spark, root, load_id).select(
        "client_id", *scd2.CUSTOMERS.attributes).join(cur, "client_id", "left_anti")


def scd2_matched(spark: SparkSession, root: str, load_id: int = 9,
                 lake: str | None = None) -> DataFrame:
    """Extract rows of a load whose key has a current version, with whether a
    tracked attribute changed and which one first."""
    return scd2.change_reasons(deduplicated_extract(spark, root, load_id),
                               _state_before(spark, root, load_id, lake))


def scd2_closed(spark: SparkSession, root: str, load_id: int = 9,
                lake: str | None = None) -> DataFrame:
    """Versions a load closed: current before it, closed after it."""
    before = scd2.current(_state_before(spark, root, load_id, lake)).select("client_key")
    after = dimension_after(spark, root, load_id, lake)
    return after.where(~F.col(scd2.IS_CURRENT)).join(before, "client_key", "left_semi")


def scd2_next_version(spark: SparkSession, root: str, load_id: int = 9,
                      lake: str | None = None) -> DataFrame:
    """Versions a load opened for keys that already had one (version 2 and up)."""
    before = _state_before(spark, root, load_id, lake).select("client_key")
    after = dimension_after(spark, root, load_id, lake)
    return (after.where(F.col(scd2.IS_CURRENT) & (F.col(scd2.VERSION) > 1))
            .join(before, "client_key", "left_anti"))


def load_diff(spark: SparkSession, root: str, first: int = 8, second: int = 9) -> DataFrame:
    """Customers that appeared, vanished or changed between two loads' extracts,
    with the names of the attributes that differ."""
    names = scd2.CUSTOMERS.attributes
    old = deduplicated_extract(spark, root, first).select(
        "client_id", F.struct(*names).alias("avant"))
    new = deduplicated_extract(spark, root, second).select(
        "client_id", F.struct(*names).alias("apres"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"avant.{n}").eqNullSafe(F.col(f"apres.{n}")), F.lit(n)) for n in names]))
    both = F.col("avant").isNotNull() & F.col("apres").isNotNull()
    compared = old.join(new, "client_id", "full_outer").select(
        "client_id",
        F.when(F.col("avant").isNull(), F.lit("ajout"))
        .when(F.col("apres").isNull(), F.lit("suppression")).otherwise(F.lit("modification")).alias("type"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("colonnes"))
    return compared.where((F.col("type") != "modification") | (F.size("colonnes") > 0))
