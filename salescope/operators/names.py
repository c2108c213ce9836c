"""Display text: shortened customer names, principal aliases and upper-case report tables.

The rule tables are ordered lists of literal replacements. They are gathered
into one sorted array by a scalar subquery (a single tiny aggregate that
Spark evaluates once) and applied with a higher-order ``aggregate`` inside the
projection, so the rules never pass through Python and every row stays in
generated code.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.expressions import label, money, quantity, replace_with_rules, total_label


def noise_rules(name_noise: DataFrame):
    return name_noise.select(F.array_sort(F.collect_list(F.struct("position", "text"))).alias("r")).scalar()


def alias_rules(principal_aliases: DataFrame):
    return principal_aliases.select(
        F.array_sort(F.collect_list(F.struct("position", "from_text", "to_text"))).alias("r")
    ).scalar()


def shorten_names(df: DataFrame, column: str, name_noise: DataFrame, out: str | None = None) -> DataFrame:
    """Upper-case ``column`` and delete each noise text in rule order (no trimming)."""
    out = out or column
    tmp = f"_{column}_rules"
    return (
        df.withColumn(tmp, noise_rules(name_noise))
        .withColumn(out, replace_with_rules(F.upper(F.col(column)), F.col(tmp), "text", None))
        .drop(tmp)
    )


def apply_aliases(df: DataFrame, column: str, principal_aliases: DataFrame, out: str | None = None) -> DataFrame:
    """Upper-case ``column`` and apply the ordered from/to replacements."""
    out = out or column
    tmp = f"_{column}_rules"
    return (
        df.withColumn(tmp, alias_rules(principal_aliases))
        .withColumn(out, replace_with_rules(F.upper(F.col(column)), F.col(tmp), "from_text", "to_text"))
        .drop(tmp)
    )


def shorten_customer_names(ledger: DataFrame, name_noise: DataFrame) -> DataFrame:
    customers = ledger.where(F.col("customer").isNotNull()).select("customer").distinct()
    return shorten_names(customers, "customer", name_noise, out="short_name").select("customer", "short_name")


def alias_principals(principals: DataFrame, principal_aliases: DataFrame) -> DataFrame:
    return apply_aliases(principals.select("principal"), "principal", principal_aliases, out="alias").select(
        "principal", "alias"
    )


def format_values(totals: DataFrame) -> DataFrame:
    """Money and weight display text next to exact sums."""
    return totals.select(
        "customer", "usd", "kg", money("usd").alias("usd_text"), quantity("kg").alias("kg_text")
    )


def display_table(
    df: DataFrame,
    name_noise: DataFrame | None = None,
    principal_aliases: DataFrame | None = None,
    customer_columns: Sequence[str] = ("customer",),
    principal_columns: Sequence[str] = ("principal",),
    money_columns: Sequence[str] = (),
    quantity_columns: Sequence[str] = (),
) -> DataFrame:
    """Every cell as upper-case text; customers shortened, principals aliased, measures formatted.

    In tables with a ``products`` column the customer cell reads "customer: products", and on
    total rows (``is_total`` with ``n_rows``) the first customer column reads "Total (n)".
    """
    out = df
    for c in money_columns:
        if c in out.columns:
            out = out.withColumn(c, money(c))
    for c in quantity_columns:
        if c in out.columns:
            out = out.withColumn(c, quantity(c))
    for c in customer_columns:
        if c in out.columns and name_noise is not None:
            out = shorten_names(out, c, name_noise)
    for c in principal_columns:
        if c in out.columns and principal_aliases is not None:
            out = apply_aliases(out, c, principal_aliases)
    first = next((c for c in customer_columns if c in out.columns), None)
    if first and "products" in out.columns:
        out = out.withColumn(first, F.coalesce(label(first, "products"), F.col(first)))
    if first and "is_total" in out.columns and "n_rows" in out.columns:
        out = out.withColumn(first, F.when(F.col("is_total"), total_label("n_rows")).otherwise(F.col(first)))
    return out.select(*[F.upper(F.col(c).cast("string")).alias(c) for c in df.columns])


def accent_free(name: Column) -> Column:
    """Upper-case text without accents or surrounding spaces, and single spaces inside."""
    plain = {c: b for c in map(chr, range(0xC0, 0x3000)) if len(b := unmarked(c)) == 1 and b != c}
    bare = F.regexp_replace(F.translate(name, "".join(plain), "".join(plain.values())), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.upper(bare), r"(?U)\s+", " "))


def unmarked(text: str) -> str:
    """The text's canonical decomposition without its combining marks."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))


def unmatched_names(checked: DataFrame, known: DataFrame, source: str) -> DataFrame:
    """Names of ``checked`` that no row of ``known`` has exactly, with the known name that was probably meant.

    Both frames hold one column of names. The suggestion equals the name once
    both are freed of accents, case and extra spaces; the lowest if several do.
    """
    names = checked.toDF("name").where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    known = known.toDF("known").where("known IS NOT NULL").distinct()
    missing = names.join(
        known, F.col("name") == F.col("known"), "left_anti"
    ).withColumn("folded", accent_free(F.col("name")))
    meant = known.groupBy(accent_free(F.col("known")).alias("folded")).agg(F.min("known").alias("suggestion"))
    return missing.join(meant, "folded", "left").select(F.lit(source).alias("source"), "name", "n_rows", "suggestion")
