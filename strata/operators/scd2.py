"""Type 2 slowly changing dimension, set-based.

A dimension row is one version of a business key: its attributes, the dates
it was valid (``date_debut`` to ``date_fin``, both inclusive, ``date_fin``
NULL while open), whether it is the current version and its number.  The
surrogate key is the SHA-256 of ``"<key>:<version>"``, so it needs no global
counter and is identical on every retry.

A merge is one full outer join of the incoming snapshot with the current
versions, shuffled on the business key (unique on both sides, so no key is
hot).  Each joined row emits one or two output rows through ``inline``:
closing the old version and opening the new one happen in the same plan, so
they land together or not at all.  Closed history passes through untouched.
Replays of many observations per key use windows partitioned by the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.hashing import version_key
from strata.operators.aggregates import side_by_side

VALID_FROM = "date_debut"
VALID_TO = "date_fin"
IS_CURRENT = "est_courant"
VERSION = "version"

NEW = "nouveau"
CHANGED = "modifie"
UNCHANGED = "inchange"


@dataclass(frozen=True)
class DimensionSpec:
    """Names of a dimension's key, surrogate key and attributes.

    Only ``tracked`` attributes open a new version when they change; the
    others are carried by the row that opened the version.
    """

    key: str = "client_id"
    surrogate: str = "client_key"
    attributes: tuple[str, ...] = ("nom", "prenom", "email", "ville", "segment")
    tracked: tuple[str, ...] = ("email", "ville", "segment")
    extra: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, self.key, *self.attributes,
                VALID_FROM, VALID_TO, IS_CURRENT, VERSION]


CUSTOMERS = DimensionSpec()


def _date_literal(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs; NULL equals NULL, NULL against a value differs."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def first_difference(names: Sequence[str], left: Sequence[Column],
                     right: Sequence[Column]) -> Column:
    """Name of the first differing pair, NULL when all are equal."""
    out = F.lit(None).cast("string")
    for name, a, b in reversed(list(zip(names, left, right))):
        out = F.when(~a.eqNullSafe(b), F.lit(name)).otherwise(out)
    return out


def empty_dimension(spark, spec: DimensionSpec = CUSTOMERS,
                    key_type: str = "bigint") -> DataFrame:
    fields = ", ".join(
        [f"{spec.surrogate} string", f"{spec.key} {key_type}"]
        + [f"{a} string" for a in spec.attributes]
        + [f"{VALID_FROM} date", f"{VALID_TO} date", f"{IS_CURRENT} boolean",
           f"{VERSION} int"])
    return spark.createDataFrame([], fields)


def current(dim: DataFrame) -> DataFrame:
    """The open version of each key."""
    return dim.where(F.col(IS_CURRENT))


def as_of_date(dim: DataFrame, day: dt.date | Column) -> DataFrame:
    """The version valid on ``day`` for each key (empty intervals never match)."""
    d = _date_literal(day)
    return dim.where((F.col(VALID_FROM) <= d)
                     & (F.col(VALID_TO).isNull() | (d <= F.col(VALID_TO))))


def initial_load(src: DataFrame, effective_date: dt.date | Column,
                 spec: DimensionSpec = CUSTOMERS) -> DataFrame:
    """One open version 1 per key of a deduplicated snapshot."""
    d = _date_literal(effective_date)
    checked = src.withColumn(
        spec.key, F.when(F.col(spec.key).isNull(),
                         F.raise_error(F.lit("NULL business key in the snapshot")))
        .otherwise(F.col(spec.key)))
    return checked.select(
        version_key(spec.key, F.lit(1)).alias(spec.surrogate), spec.key,
        *spec.attributes, d.alias(VALID_FROM), F.lit(None).cast("date").alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT), F.lit(1).alias(VERSION))


_IN_SRC = "__in_src"
_IN_DIM = "__in_dim"
_CUR = "__cur_"


def classify(src: DataFrame, dim: DataFrame, spec: DimensionSpec = CUSTOMERS,
             how: str = "full_outer") -> DataFrame:
    """Join a deduplicated snapshot with the current versions on the key.

    Returns the snapshot's columns, the current version's columns prefixed
    with ``__cur_``, and ``statut`` (new, changed, unchanged; NULL for keys
    absent from the snapshot) with ``raison``, the first tracked attribute
    that changed.  ``how='left'`` keeps snapshot keys only.
    """
    # Rows per key on each side, counted by windows that share the join's
    # shuffle on the key: a repeated key makes the merge fail.
    cur = current(dim).select(
        *[F.col(c).alias(_CUR + c) for c in spec.columns], F.lit(True).alias(_IN_DIM))
    cur = cur.withColumn("__n_dim", F.count(F.lit(1)).over(Window.partitionBy(_CUR + spec.key)))
    incoming = src.select(spec.key, *spec.attributes, *spec.extra,
                          F.lit(True).alias(_IN_SRC),
                          F.count(F.lit(1)).over(Window.partitionBy(spec.key)).alias("__n_src"))
    joined = incoming.join(cur, incoming[spec.key] == cur[_CUR + spec.key], how)
    key = F.coalesce(incoming[spec.key], F.col(_CUR + spec.key))
    new_vals = [F.col(c) for c in spec.tracked]
    old_vals = [F.col(_CUR + c) for c in spec.tracked]
    in_src = F.col(_IN_SRC).isNotNull()
    in_dim = F.col(_IN_DIM).isNotNull()
    changed = differs(new_vals, old_vals)
    status = (F.when(in_src & ~in_dim, F.lit(NEW))
              .when(in_src & changed, F.lit(CHANGED))
              .when(in_src, F.lit(UNCHANGED)))
    reason = F.when(in_src & in_dim, first_difference(spec.tracked, new_vals, old_vals))
    return joined.select(
        key.alias(spec.key),
        *[incoming[c] for c in spec.attributes], *[incoming[c] for c in spec.extra],
        *[F.col(_CUR + c) for c in spec.columns],
        F.col(_IN_SRC), F.col(_IN_DIM), F.col("__n_src"), F.col("__n_dim"),
        status.alias("statut"), reason.alias("raison"))


def change_reasons(src: DataFrame, dim: DataFrame,
                   spec: DimensionSpec = CUSTOMERS) -> DataFrame:
    """For each snapshot key that has a current version: changed or not, and why."""
    classified = classify(src, dim, spec, how="inner")
    return classified.select(spec.key, (F.col("statut") == F.lit(CHANGED)).alias("change"),
                             "raison")


def merge_classified(classified: DataFrame, closed: DataFrame,
                     effective_date: dt.date | Column,
                     spec: DimensionSpec = CUSTOMERS) -> DataFrame:
    """Dimension after applying a classified snapshot, plus the closed history.

    Fails (inside the job, before anything is committed) when a key has more
    than one current version or appears twice in the snapshot, when the
    snapshot holds a NULL key, or when the effective date is earlier than the
    start of a current version that the snapshot matches.
    """
    d = _date_literal(effective_date)
    in_src = F.col(_IN_SRC).isNotNull()
    in_dim = F.col(_IN_DIM).isNotNull()
    changed = F.col("statut") == F.lit(CHANGED)
    per_key = F.greatest(F.coalesce(F.col("__n_src"), F.lit(0)),
                         F.coalesce(F.col("__n_dim"), F.lit(0)))
    checked = classified.withColumn(
        "__check",
        F.when(F.col(spec.key).isNull(),
               F.raise_error(F.lit("NULL business key in the snapshot")))
        .when(per_key > 1, F.raise_error(F.concat(
            F.lit("several current versions or repeated snapshot rows for key "),
            F.col(spec.key).cast("string"))))
        .when(in_src & in_dim & (d < F.col(_CUR + VALID_FROM)), F.raise_error(F.concat(
            F.lit("effective date before the current version's start for key "),
            F.col(spec.key).cast("string")))))

    kept_or_closed = F.when(in_dim, F.struct(
        F.col(_CUR + spec.surrogate).alias(spec.surrogate),
        F.col(spec.key).alias(spec.key),
        *[F.col(_CUR + a).alias(a) for a in spec.attributes],
        F.col(_CUR + VALID_FROM).alias(VALID_FROM),
        F.when(changed, F.date_sub(d, 1)).otherwise(F.col(_CUR + VALID_TO)).alias(VALID_TO),
        F.when(changed, F.lit(False)).otherwise(F.col(_CUR + IS_CURRENT)).alias(IS_CURRENT),
        F.col(_CUR + VERSION).alias(VERSION)))
    next_version = F.coalesce(F.col(_CUR + VERSION) + 1, F.lit(1))
    opened = F.when(in_src & (~in_dim | changed), F.struct(
        version_key(F.col(spec.key), next_version).alias(spec.surrogate),
        F.col(spec.key).alias(spec.key),
        *[F.col(a).alias(a) for a in spec.attributes],
        d.alias(VALID_FROM),
        F.lit(None).cast("date").alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT),
        next_version.cast("int").alias(VERSION)))
    rows = F.filter(F.array(kept_or_closed, opened), lambda r: r.isNotNull())
    merged = (checked.where(F.col("__check").isNull())
              .select(F.inline(rows)))
    return closed.select(*spec.columns).unionByName(merged.select(*spec.columns))


def merge(dim: DataFrame, src: DataFrame, effective_date: dt.date | Column,
          spec: DimensionSpec = CUSTOMERS) -> DataFrame:
    """Merge a deduplicated snapshot into the dimension (no deletes).

    New keys get version 1 from the effective date ``d``; keys whose tracked
    attributes changed get their current version closed at ``d - 1`` and the
    next version opened at ``d`` with all attributes from the snapshot;
    unchanged keys and keys absent from the snapshot keep their rows.
    Merging the same snapshot again changes nothing.  A key whose versions are
    all closed makes the job fail.
    """
    closed = dim.where(~F.col(IS_CURRENT)).unionByName(_keys_without_current(dim, spec))
    return merge_classified(classify(src, dim, spec), closed, effective_date, spec)


def _keys_without_current(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """No rows, or a failing job when some key of ``dim`` has no current version."""
    per_key = dim.groupBy(spec.key).agg(F.max(IS_CURRENT).alias("__open"))
    failing = per_key.where(F.when(~F.col("__open"), F.raise_error(F.concat(
        F.lit("no current version for key "), F.col(spec.key).cast("string")))).isNotNull())
    types = dict(dim.dtypes)
    return failing.select(*[F.col(c) if c == spec.key else F.lit(None).cast(types[c]).alias(c)
                            for c in dim.columns])


def summary_metrics() -> list[Column]:
    """Counts of new, changed and unchanged snapshot keys over a classified frame."""
    status = F.col("statut")
    return [F.count_if(status == F.lit(NEW)).alias("nouveaux"),
            F.count_if(status == F.lit(CHANGED)).alias("modifies"),
            F.count_if(status == F.lit(UNCHANGED)).alias("inchanges")]


def replay(observations: DataFrame, order_by: Sequence[Column],
           valid_from: Column, spec: DimensionSpec = CUSTOMERS) -> DataFrame:
    """History rebuilt from ordered observations of each key.

    The first observation of a key opens version 1; each later observation
    whose tracked attributes differ from the observation before it opens the
    next version; others are ignored, so untracked attributes come from the
    opening row.  ``valid_from`` is each observation's start date; a version
    ends the day before the next one starts.  Unchanged observations are
    dropped before versions are numbered.
    """
    by_key = Window.partitionBy(spec.key).orderBy(*order_by)
    tracked = [F.col(c) for c in spec.tracked]
    previous = [F.lag(F.col(c)).over(by_key) for c in spec.tracked]
    opens = (F.row_number().over(by_key) == 1) | differs(tracked, previous)
    opened = (observations.withColumn("__opens", opens)
              .where(F.col("__opens"))
              .withColumn(VALID_FROM, valid_from))
    next_start = F.lead(F.col(VALID_FROM)).over(by_key)
    numbered = opened.select(
        spec.key, *spec.attributes, VALID_FROM,
        F.row_number().over(by_key).cast("int").alias(VERSION),
        F.date_sub(next_start, 1).alias(VALID_TO),
        next_start.isNull().alias(IS_CURRENT))
    return numbered.select(version_key(spec.key, VERSION).alias(spec.surrogate),
                           spec.key, *spec.attributes, VALID_FROM, VALID_TO,
                           IS_CURRENT, VERSION)


INTEGRITY_RULES = ["un_courant", "versions_suivies", "fin_adjacente",
                   "courant_ouvert", "cle_unique"]


def integrity_counts(dim: DataFrame, spec: DimensionSpec = CUSTOMERS) -> DataFrame:
    """Violations of the history rules, one row per rule, zeros included.

    * ``un_courant``: keys without exactly one current row;
    * ``versions_suivies``: keys whose versions are not exactly 1..n;
    * ``fin_adjacente``: non-last versions not ending the day before the next starts;
    * ``courant_ouvert``: current rows with an end date, or open rows not current;
    * ``cle_unique``: surrogate keys appearing more than once.

    Per-key figures come from one window pass over the key (a key holds a
    handful of versions), then a single global aggregate.
    """
    by_key = Window.partitionBy(spec.key)
    ordered = by_key.orderBy(VERSION)
    per_row = dim.select(
        spec.key, spec.surrogate, VERSION, VALID_FROM, VALID_TO, IS_CURRENT,
        F.count_if(F.col(IS_CURRENT)).over(by_key).alias("n_current"),
        F.count(F.lit(1)).over(by_key).alias("n_rows"),
        F.min(VERSION).over(by_key).alias("v_min"),
        F.max(VERSION).over(by_key).alias("v_max"),
        F.lead(VALID_FROM).over(ordered).alias("next_start"),
        F.lead(VERSION).over(ordered).alias("next_version"),
        F.row_number().over(ordered).alias("pos"))
    first_of_key = F.col("pos") == 1
    bad_versions = ((F.col("v_min") != 1) | (F.col("v_max") != F.col("n_rows"))
                    | (F.col("next_version").isNotNull()
                       & (F.col("next_version") != F.col(VERSION) + 1)))
    key_bad_versions = F.max(bad_versions.cast("int")).over(by_key) == 1
    flagged = per_row.select(
        first_of_key.alias("first"),
        (F.col("n_current") != 1).alias("bad_current"),
        key_bad_versions.alias("bad_versions"),
        (F.col("next_start").isNotNull()
         & ~F.col(VALID_TO).eqNullSafe(F.date_sub("next_start", 1))).alias("bad_end"),
        (F.col(IS_CURRENT) != F.col(VALID_TO).isNull()).alias("bad_open"))
    key_counts = flagged.agg(
        F.count_if(F.col("first") & F.col("bad_current")).alias("un_courant"),
        F.count_if(F.col("first") & F.col("bad_versions")).alias("versions_suivies"),
        F.count_if(F.col("bad_end")).alias("fin_adjacente"),
        F.count_if(F.coalesce(F.col("bad_open"), F.lit(True))).alias("courant_ouvert"))
    dup_keys = (dim.groupBy(spec.surrogate).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("cle_unique")))
    both = side_by_side(key_counts, dup_keys)
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("regle"), F.col(r).cast("long").alias("violations"))
        for r in INTEGRITY_RULES])))
