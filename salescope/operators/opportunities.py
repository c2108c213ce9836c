"""CRM opportunity lines: typing, status lookup, exclusions and the de-duplication cascade.

The cascade keeps one row per key K = (project, final_customer, product_group)
by six ordered rules; each rule sees only the survivors of the one before and
looks only at keys with several rows and a non-NULL final customer. A rule
"varies" on a column when the key holds more than one distinct non-NULL value,
which is ``min(c) != max(c)``.

The rules are decided from grouped aggregates, never from windows over the
lines, and the lines are read twice in all:

1. One aggregate per (K, status) - a few rows per key, however many lines it
   holds - carries counts and value ranges for each of the four line
   sets rules 1 and 2 can leave (all lines, not canceled, not zero, neither).
   A window over those few rows per key then decides rules 1-3, and a further
   aggregate per (final_customer, product_group) decides rule 4's scope test.
2. The per-key decisions (only keys where a rule fires) are joined onto the
   lines, giving each line its survive-rule-4 flag, and one aggregate per K
   picks the rule 5 / rule 6 survivor as ``min`` over a struct. The join
   spreads the lines of hot keys over many tasks.

Aggregates pre-combine on the map side, so a key that holds a third of all
lines (the unnamed projects of one large customer do) shrinks to one partial
row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope import config
from salescope.config import CleaningRules
from salescope.functions.expressions import status_label, status_priority, status_stage, yes_no
from salescope.operators.joins import spread_left_join

KEY = ["project", "final_customer", "product_group"]
SCOPE = ["final_customer", "product_group"]

OUTPUT_COLUMNS = [
    "opportunity_id", "project", "customer", "final_customer", "product_group", "principal",
    "business_unit", "application", "salesperson", "is_substitute", "is_consultant", "status",
    "status_reason", "sample_status", "kg", "value_usd", "created_at", "expected_close_at",
    "closed_at", "sample_sent_at", "status_label", "priority", "stage",
]


def typed_opportunities(raw: DataFrame) -> DataFrame:
    """Raw lines with the yes/no flags as nullable booleans."""
    return raw.withColumn("is_substitute", yes_no("is_substitute")).withColumn(
        "is_consultant", yes_no("is_consultant")
    )


def with_status(df: DataFrame) -> DataFrame:
    """Priority, stage and English label from the CRM status (exact text match)."""
    return (
        df.withColumn("priority", status_priority("status"))
        .withColumn("stage", status_stage("status"))
        .withColumn("status_label", status_label("status"))
    )


def normalize_project(c: str | Column, unnamed: str = config.DEFAULT_RULES.unnamed_project) -> Column:
    """Upper-case, drop one trailing space, NULL becomes the placeholder."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_replace(F.upper(c), r" \z", ""), F.lit(unnamed))


def exclude(df: DataFrame, rules: CleaningRules = config.DEFAULT_RULES) -> DataFrame:
    """Drop discontinued or missing product groups, substitutes, internal lines and consultants.

    Only lines explicitly marked non-substitute stay; a NULL customer,
    salesperson or consultant flag is kept.
    """
    pg = F.col("product_group")
    keep = pg.isNotNull() & ~pg.rlike(rules.discontinued_pattern)
    if rules.discontinued_groups:
        keep = keep & ~pg.isin(list(rules.discontinued_groups))
    keep = keep & F.col("is_substitute").eqNullSafe(F.lit(False))
    if rules.excluded_customers:
        keep = keep & ~F.coalesce(F.col("customer").isin(list(rules.excluded_customers)), F.lit(False))
    if rules.excluded_salespeople:
        keep = keep & ~F.coalesce(F.col("salesperson").isin(list(rules.excluded_salespeople)), F.lit(False))
    keep = keep & ~F.col("is_consultant").eqNullSafe(F.lit(True))
    return df.where(keep)


def prepare(raw: DataFrame, rules: CleaningRules = config.DEFAULT_RULES) -> DataFrame:
    """Typed lines, normalised project name, exclusions applied, status attached."""
    typed = typed_opportunities(raw).withColumn("project", normalize_project("project", rules.unnamed_project))
    return with_status(exclude(typed, rules))


def _dup_group() -> Column:
    return F.col("final_customer").isNotNull()


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _varies(lo: str | Column, hi: str | Column) -> Column:
    lo = F.col(lo) if isinstance(lo, str) else lo
    hi = F.col(hi) if isinstance(hi, str) else hi
    return _flag(lo != hi)


def _canceled() -> Column:
    return _flag(F.col("status") == F.lit(config.CANCELED))


def _zero() -> Column:
    return _flag(F.col("value_usd") == F.lit(0))


# The four line sets rules 1 and 2 can leave in a key, by (rule 1 fired, rule 2 fired).
_VARIANTS = {
    (False, False): lambda: F.lit(True),
    (True, False): lambda: ~_canceled(),
    (False, True): lambda: ~_zero(),
    (True, True): lambda: ~_canceled() & ~_zero(),
}


def _pick(f1: Column, f2: Column, name: str) -> Column:
    """The column ``{name}_{i}`` of the variant chosen by the two rule flags."""
    return (
        F.when(f1 & f2, F.col(f"{name}_3"))
        .when(f1, F.col(f"{name}_1"))
        .when(f2, F.col(f"{name}_2"))
        .otherwise(F.col(f"{name}_0"))
    )


def rule_decisions(lines: DataFrame) -> DataFrame:
    """Per key where any of rules 1-4 fires: the flags and the values rules 3 and 4 keep.

    Columns: K, ``_f1``, ``_f2``, ``_f3``, ``_best3`` (kept priority), ``_f4``,
    ``_best4`` (kept value).
    """
    aggs = []
    for i, cond in enumerate(_VARIANTS.values()):
        c = cond()
        aggs += [
            F.count_if(c).alias(f"_n_{i}"),
            F.min(F.when(c, F.col("value_usd"))).alias(f"_vlo_{i}"),
            F.max(F.when(c, F.col("value_usd"))).alias(f"_vhi_{i}"),
        ]
    per_class = lines.where(_dup_group()).groupBy(*KEY, "status", "priority").agg(*aggs)

    key = Window.partitionBy(*KEY)
    # Rule 1: status varies among all lines of the key.
    per_class = per_class.withColumn("_f1", (F.sum("_n_0").over(key) > 1) & _varies(
        F.min("status").over(key), F.max("status").over(key)
    ))
    # Rule 2: value varies among the survivors of rule 1.
    n1 = F.when(F.col("_f1"), F.sum("_n_1").over(key)).otherwise(F.sum("_n_0").over(key))
    lo1 = F.when(F.col("_f1"), F.min("_vlo_1").over(key)).otherwise(F.min("_vlo_0").over(key))
    hi1 = F.when(F.col("_f1"), F.max("_vhi_1").over(key)).otherwise(F.max("_vhi_0").over(key))
    per_class = per_class.withColumn("_f2", (n1 > 1) & _varies(lo1, hi1))
    # Survivors of rule 2 in this priority class.
    f1, f2 = F.col("_f1"), F.col("_f2")
    per_class = (
        per_class.withColumn("_m", _pick(f1, f2, "_n"))
        .withColumn("_mlo", _pick(f1, f2, "_vlo"))
        .withColumn("_mhi", _pick(f1, f2, "_vhi"))
    )
    # Rule 3: priority varies among the survivors of rule 2; keep the top priority.
    live_p = F.when(F.col("_m") > 0, F.col("priority"))
    per_class = (
        per_class.withColumn("_n2", F.sum("_m").over(key))
        .withColumn("_p_lo", F.min(live_p).over(key))
        .withColumn("_p_hi", F.max(live_p).over(key))
    )
    f3 = (F.col("_n2") > 1) & _varies("_p_lo", "_p_hi")
    kept3 = ~f3 | _flag(F.col("priority") == F.col("_p_hi"))
    per_key = (
        per_class.withColumn("_f3", f3)
        .groupBy(*KEY)
        .agg(
            F.first("_f1").alias("_f1"),
            F.first("_f2").alias("_f2"),
            F.first("_f3").alias("_f3"),
            F.first("_p_hi").alias("_best3"),
            F.sum(F.when(kept3, F.col("_m")).otherwise(0)).alias("_n3"),
            F.min(F.when(kept3, F.col("_mlo"))).alias("_v3_lo"),
            F.max(F.when(kept3, F.col("_mhi"))).alias("_v3_hi"),
        )
    )
    # Rule 4: value varies across the scope's keys that are still duplicated; keep the key's top value.
    varying_scopes = (
        per_key.where(F.col("_n3") > 1)
        .groupBy(*SCOPE)
        .agg(F.min("_v3_lo").alias("_s_lo"), F.max("_v3_hi").alias("_s_hi"))
        .where(_varies("_s_lo", "_s_hi"))
    )
    # The key's own lowest value never lies below its scope's. Comparing it too lets both sides of the join need
    # the same columns of the grouped lines, so that Spark reads and groups the lines once for both.
    scope_varies = _varies(F.least("_s_lo", "_v3_lo"), "_s_hi")
    return (
        per_key.join(varying_scopes, on=SCOPE, how="left")
        .select(
            *KEY, "_f1", "_f2", "_f3", "_best3",
            ((F.col("_n3") > 1) & scope_varies).alias("_f4"),
            F.col("_v3_hi").alias("_best4"),
        )
        .where(F.col("_f1") | F.col("_f2") | F.col("_f3") | F.col("_f4"))
    )


def flag_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``_s1`` .. ``_s4``: whether each survives rules 1 to 4."""
    joined = spread_left_join(lines, rule_decisions(lines), KEY)
    s1 = ~(_flag(F.col("_f1")) & _canceled())
    s2 = s1 & ~(_flag(F.col("_f2")) & _zero())
    s3 = s2 & (~_flag(F.col("_f3")) | _flag(F.col("priority") == F.col("_best3")))
    s4 = s3 & (~_flag(F.col("_f4")) | _flag(F.col("value_usd") == F.col("_best4")))
    return (
        joined.withColumn("_s1", s1).withColumn("_s2", s2).withColumn("_s3", s3).withColumn("_s4", s4)
        .drop("_f1", "_f2", "_f3", "_best3", "_f4", "_best4")
    )


_EPOCH = "1970-01-01 00:00:00"


def _latest_first(c: str) -> Column:
    """Sort key that puts later timestamps first and NULLs last (no time zone involved)."""
    neg = F.timestamp_diff("MICROSECOND", F.col(c), F.lit(_EPOCH).cast("timestamp_ntz"))
    return F.coalesce(neg, F.lit(2**62))


def rules_5_6(df: DataFrame) -> DataFrame:
    """Rules 5 and 6 as one aggregate per key over the survivors of rule 4 (NULL final customers form keys here).

    Within a key with a final customer the latest rows stay and of those the
    lowest id wins; where all were created at once, and in keys without a final
    customer, the lowest id wins. That is one ``min`` over a struct whose first
    fields are the sort keys and whose remaining fields break ties, so the choice
    is independent of input order and partitioning, and the aggregate
    pre-combines on the map side.
    """
    rest = [c for c in df.columns if c not in KEY and c != "opportunity_id"]
    latest = F.when(_dup_group(), _latest_first("created_at")).alias("_t")
    first = F.min(F.struct(latest, F.col("opportunity_id"), *[F.col(c) for c in rest]))
    picked = df.groupBy(*KEY).agg(first.alias("_row"))
    return picked.select(*KEY, "_row.*").drop("_t")


def clean_opportunities(raw: DataFrame, rules: CleaningRules = config.DEFAULT_RULES) -> DataFrame:
    """One row per (project, final customer, product group) with status label, priority and stage."""
    flagged = flag_lines(prepare(raw, rules))
    survivors = flagged.where(F.col("_s4")).drop("_s1", "_s2", "_s3", "_s4")
    return rules_5_6(survivors).select(*OUTPUT_COLUMNS)


def dedup_rule_counts(raw: DataFrame, rules: CleaningRules = config.DEFAULT_RULES) -> DataFrame:
    """Row counts after exclusions and after each rule, to audit the cleaning.

    Rule 5's survivors are the rule-4 survivors at their key's latest creation
    time when that time varies; rule 6 leaves one row per key with survivors.
    Both follow from the survivors counted per key and creation time, so no key's
    lines come together.
    """
    flagged = flag_lines(prepare(raw, rules))
    per_time = flagged.where(F.col("_s4")).groupBy(*KEY, "created_at").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_time.groupBy(*KEY).agg(
        F.sum("_n").alias("_n"),
        F.max_by("_n", "created_at").alias("_latest"),
        F.min("created_at").alias("_lo"),
        F.max("created_at").alias("_hi"),
    )
    after_rule5 = F.sum(F.when(_dup_group() & _varies("_lo", "_hi"), F.col("_latest")).otherwise(F.col("_n")))

    def stages(df: DataFrame, named: list[tuple[int, str, Column]]) -> DataFrame:
        counts = df.agg(*[c.alias(name) for _, name, c in named])
        pairs = [F.struct(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"),
                          F.col(name).cast("long").alias("n_rows")) for i, name, _ in named]
        return counts.select(F.inline(F.array(*pairs)))

    everything = F.count(F.lit(1))
    return (
        stages(raw, [(0, "raw", everything)])
        .unionByName(stages(flagged, [(1, "exclusions", everything)]
                            + [(i + 1, f"rule{i}", F.count_if(F.col(f"_s{i}"))) for i in range(1, 5)]))
        .unionByName(stages(per_key, [(6, "rule5", F.coalesce(after_rule5, F.lit(0))), (7, "rule6", everything)]))
    )


def status_lookup(raw: DataFrame) -> DataFrame:
    return with_status(raw).select("opportunity_id", "status", "priority", "stage", "status_label")
