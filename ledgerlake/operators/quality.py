"""Data-quality checks: schema, completeness, NULLs, business rules and the gate.

Row-level checks are single aggregates (``count_if`` per rule or column), so
a whole table is checked in one pass however many rules there are. Lookups
against lookup tables use their distinct keys, so a repeated lookup row
never multiplies the ledger rows being counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.fs import HadoopFs
from ledgerlake.functions.periods import prior_month_key
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.tables import CONTRACT_KEY


class QualityError(RuntimeError):
    """A blocking quality check failed."""


class ValidationError(QualityError):
    """Too many rows were rejected by the quality gate."""


class SchemaError(QualityError):
    """A table's columns or types differ from the declared catalog."""


# ---------------------------------------------------------------- schema

def _type_name(name: str) -> str:
    return name.strip().lower().replace(" ", "")


def schema_problems(actual: T.StructType, declared: Sequence[tuple[str, str]]) -> list[tuple]:
    """``(column, issue, expected_type, actual_type)`` for each difference, names lower case."""
    have = {f.name.lower(): _type_name(f.dataType.simpleString()) for f in actual.fields}
    want = {}
    for name, type_name in declared:
        want.setdefault(name.lower(), _type_name(type_name))
    problems = []
    for name, expected in want.items():
        if name not in have:
            problems.append((name, "missing", expected, None))
        elif have[name] != expected:
            problems.append((name, "type", expected, have[name]))
    for name, found in have.items():
        if name not in want:
            problems.append((name, "extra", None, found))
    return problems


CHECK_SCHEMA_COLUMNS = "table_name string, column_name string, issue string, expected_type string, actual_type string"


def check_schema(spark: SparkSession, subjects: Mapping[str, T.StructType],
                 declared: Mapping[str, Sequence[tuple[str, str]]], block: bool = False) -> DataFrame:
    """Compare each subject's schema with its declared columns; one row per problem.

    ``block`` raises :class:`SchemaError` when any problem is found, before
    the caller writes anything.
    """
    rows = []
    for table, columns in declared.items():
        if table in subjects:
            rows += [(table, *p) for p in schema_problems(subjects[table], columns)]
    if block and rows:
        listed = ", ".join(f"{t}.{c} ({i})" for t, c, i, *_ in rows)
        raise SchemaError(f"schema differs from the catalog: {listed}")
    return spark.createDataFrame(rows, CHECK_SCHEMA_COLUMNS)


# ---------------------------------------------------------------- completeness

def check_row_count(tables: Mapping[str, DataFrame],
                    bounds: Mapping[str, tuple[int | None, int | None]] | None = None) -> DataFrame:
    """Row count of each table against ``(min_rows, max_rows)`` (default ``(1, None)``).

    All counts run as one job: a union of one-row aggregates.
    """
    bounds = bounds or {}
    parts = []
    for name, df in tables.items():
        lo, hi = bounds.get(name, (1, None))
        lo = 1 if lo is None else lo
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(lo).cast("bigint").alias("min_rows"), F.lit(hi).cast("bigint").alias("max_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    passed = (F.col("rows") >= F.col("min_rows")) & (
        F.col("max_rows").isNull() | (F.col("rows") <= F.col("max_rows")))
    return out.withColumn("passed", passed)


# ---------------------------------------------------------------- NULLs

LEDGER_REQUIRED = ("process_month", "account_id", "account_version", "balance_currency_id",
                   "amount_balance", *CONTRACT_KEY, *[f"original_{k}" for k in CONTRACT_KEY])


def check_nulls(df: DataFrame, max_share: Mapping[str, float] | None = None,
                default_share: float = 1.0) -> DataFrame:
    """NULL count and share of every column against its limit, in one aggregate."""
    limits = dict(max_share or {})
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                     F.col(f"_n{i}").alias("nulls"),
                     F.lit(float(limits.get(c, default_share))).alias("max_share"))
            for i, c in enumerate(df.columns)]
    out = totals.select(F.inline(F.array(*rows)))
    share = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).otherwise(F.lit(0.0))
    return (out.withColumn("null_share", share.cast("double"))
            .withColumn("passed", F.col("null_share") <= F.col("max_share"))
            .select("column_name", "rows", "nulls", "null_share", "max_share", "passed"))


def ledger_null_limits(columns: Sequence[str]) -> dict[str, float]:
    """NULL limits of the ledger: none allowed in keys, months, accounts and balances."""
    return {c: (0.0 if c in LEDGER_REQUIRED else 1.0) for c in columns}


# ---------------------------------------------------------------- business rules

LEDGER_RULES = ("known_account", "both_rates", "known_nature", "has_amounts")
KNOWN_NATURES = ("IN", "EX", "OT", "RE", "CA")


def with_rule_results(transactions: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add one boolean column per ledger rule (NULL results count as violations).

    * ``known_account``: the account id and version exist in the chart of accounts;
    * ``both_rates``: rates exist for the balance currency in the process month
      and in the month before;
    * ``known_nature``: the nature is exactly one of IN, EX, OT, RE, CA;
    * ``has_amounts``: both amounts are present.
    """
    acc, pairs = broadcast_if_small(
        accounts.select("account_id", "account_version").distinct().withColumn("_acc", F.lit(True)),
        rates.select("rate_month", "currency_id").distinct())
    cur = pairs.select(F.col("rate_month").alias("_cm"), F.col("currency_id").alias("_cc"),
                       F.lit(True).alias("_cur"))
    pri = pairs.select(F.col("rate_month").alias("_pm"), F.col("currency_id").alias("_pc"),
                       F.lit(True).alias("_pri"))
    flagged = (
        transactions.withColumn("_prior_month", prior_month_key("process_month"))
        .join(acc, ["account_id", "account_version"], "left")
        .join(cur, (F.col("_cm") == F.col("process_month"))
              & (F.col("_cc") == F.col("balance_currency_id")), "left")
        .join(pri, (F.col("_pm") == F.col("_prior_month"))
              & (F.col("_pc") == F.col("balance_currency_id")), "left")
    )
    return (flagged.withColumns({
        "known_account": F.coalesce("_acc", F.lit(False)),
        "both_rates": F.coalesce("_cur", F.lit(False)) & F.coalesce("_pri", F.lit(False)),
        "known_nature": F.coalesce(F.col("transaction_nature").isin(*KNOWN_NATURES), F.lit(False)),
        "has_amounts": F.col("amount_tech").isNotNull() & F.col("amount_balance").isNotNull(),
    }).drop("_acc", "_cm", "_cc", "_cur", "_pm", "_pc", "_pri", "_prior_month"))


def check_rules(flagged: DataFrame, rules: Sequence[str] = LEDGER_RULES) -> DataFrame:
    """Violations per rule over rows carrying one boolean column per rule; one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~F.coalesce(F.col(r), F.lit(False))).alias(f"_v{i}") for i, r in enumerate(rules)]
    totals = flagged.agg(*aggs)
    rows = [F.struct(F.lit(r).alias("rule"), F.col(f"_v{i}").alias("violations"),
                     F.col("_rows").alias("rows")) for i, r in enumerate(rules)]
    return totals.select(F.inline(F.array(*rows)))


def failed_rules(rules: Sequence[str] = LEDGER_RULES) -> Column:
    """Names of the rules a row violates, in rule order (empty when none)."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(F.col(r), F.lit(False)), F.lit(r))
                                     for r in rules]))


def quality_gate(flagged: DataFrame, output_root: str, max_rejected_share: float = 0.5,
                 rules: Sequence[str] = LEDGER_RULES) -> dict:
    """Split rows into validated and rejected tables, stopping past a rejection share.

    Rows are written once, partitioned by validity, into a folder created for
    this call; the row and rejection counts are observed during that write.
    When the rejected share exceeds ``max_rejected_share`` a
    :class:`ValidationError` is raised and neither table is published.
    Otherwise the two partitions replace ``<output_root>/validated`` and
    ``<output_root>/rejected``; a side without rows becomes an empty table. Rejected rows carry ``failed_rules``.
    Returns the row and rejected-row counts and the two table paths.
    """
    spark = flagged.sparkSession
    fs = HadoopFs(spark)
    tagged = (flagged.withColumn("failed_rules", failed_rules(rules)).drop(*rules)
              .withColumn("valid", F.size("failed_rules") == 0))
    observation = Observation("quality_gate")
    observed = tagged.observe(observation, F.count(F.lit(1)).alias("rows"),
                              F.count_if(~F.col("valid")).alias("rejected"))
    staging = f"{output_root.rstrip('/')}/.gate-incoming-{uuid.uuid4().hex[:12]}"
    observed.write.mode("errorifexists").partitionBy("valid").parquet(staging)
    counts = observation.get
    rows, rejected = counts.get("rows", 0), counts.get("rejected", 0)
    share = rejected / rows if rows else 0.0
    if share > max_rejected_share:
        fs.delete_own(staging)
        raise ValidationError(f"{rejected} of {rows} rows rejected ({share:.1%}), "
                              f"more than the allowed {max_rejected_share:.1%}")
    published = {}
    for flag, name in (("true", "validated"), ("false", "rejected")):
        target = f"{output_root.rstrip('/')}/{name}"
        source = f"{staging}/valid={flag}"
        if not fs.exists(source):
            spark.createDataFrame([], tagged.drop("valid").schema).write.parquet(source)
        fs.replace_folder(source, target)
        published[name] = target
    fs.delete_own(staging)
    return {"rows": rows, "rejected_rows": rejected, **published}


# ---------------------------------------------------------------- report

REPORT_COLUMNS = ("check", "subject", "measured", "passed")


def validation_report(schema_report: DataFrame, row_counts: DataFrame, nulls: DataFrame,
                      rule_report: DataFrame, null_table: str = "transaction_data") -> DataFrame:
    """One report of schema, row-count, NULL and rule checks (subjects in lower case)."""
    parts = [
        schema_report.select(F.lit("schema").alias("check"),
                             F.lower(F.concat_ws(".", "table_name", "column_name")).alias("subject"),
                             F.lit(None).cast("bigint").alias("measured"), F.lit(False).alias("passed")),
        row_counts.select(F.lit("row_count").alias("check"), F.lower("table_name").alias("subject"),
                          F.col("rows").alias("measured"), "passed"),
        nulls.select(F.lit("nulls").alias("check"),
                     F.lower(F.concat(F.lit(f"{null_table}."), "column_name")).alias("subject"),
                     F.col("nulls").alias("measured"), "passed"),
        rule_report.select(F.lit("rule").alias("check"), F.lower("rule").alias("subject"),
                           F.col("violations").alias("measured"),
                           (F.col("violations") == 0).alias("passed")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RowCountError(QualityError):
    """A table's row count is outside its bounds."""


class NullCheckError(QualityError):
    """A column holds a larger share of NULLs than allowed."""


class RuleViolationError(QualityError):
    """Rows violate a business rule."""


class QualityErrors(ExceptionGroup):
    """All failed blocking checks of one report, one typed error each."""


_ERROR_OF_CHECK = {"schema": SchemaError, "row_count": RowCountError, "nulls": NullCheckError,
                   "rule": RuleViolationError}


def raise_on_failures(report: DataFrame, blocking: Sequence[str] = ("schema", "row_count", "nulls", "rule")) -> None:
    """Raise :class:`QualityErrors` with one typed error per failed blocking check.

    The report has a row per check, so its failed rows are as few as tables, columns and rules.
    """
    failed = report.where(~F.col("passed") & F.col("check").isin(*blocking))
    rows = failed.select("check", "subject", "measured").collect()
    if rows:
        errors = [_ERROR_OF_CHECK.get(r["check"], QualityError)(
            f"{r['check']} check failed for {r['subject']} (measured {r['measured']})") for r in rows]
        raise QualityErrors(f"{len(rows)} blocking quality checks failed", errors)
