"""Reports on account provisioning status, coverage, and leaver or orphan accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import dn
from rostersync.functions.employment import is_active
from rostersync.functions.flags import AccountFlag, has_flag, parse_flags, unknown_bits
from rostersync.operators import hr
from rostersync.operators.joins import (
    first_per_key,
    flag_matching,
    semi_join,
    skew_join,
    union_all,
)
from rostersync.settings import SyncSettings
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize


def _login_keys(person_san: DataFrame) -> DataFrame:
    return person_san.select("person_id", F.lower("san").alias("login_key"))


def _with_group_count(accounts: DataFrame, group_members: DataFrame) -> DataFrame:
    """Add ``group_count``, the number of groups that have the account's ``dn`` as a member."""
    # Materialize first so that group_members, the largest table, is filtered to these accounts before the shuffle.
    accounts = materialize(accounts.withColumn("member_dn", F.lower("dn")))
    memberships = semi_join(
        group_members.withColumn("member_dn", F.lower("member_dn")),
        accounts,
        "member_dn",
    )
    counts = memberships.groupBy("member_dn").agg(
        F.count_distinct(F.lower("group_dn")).alias("group_count")
    )
    return (
        accounts.join(counts, "member_dn", "left")
        .drop("member_dn")
        .fillna({"group_count": 0})
    )


def account_flags(entries: DataFrame) -> DataFrame:
    """Return ``dn``, ``flags``, one boolean per named flag and ``other_bits`` for each user or computer."""
    accounts = (
        entries.where("is_user")
        .select("dn", parse_flags(F.col("account_control")).alias("flags"))
        .distinct()
    )
    flags = F.col("flags")
    flag_cols = (has_flag(flags, flag).alias(flag.name.lower()) for flag in AccountFlag)
    return accounts.select(
        "dn", "flags", *flag_cols, unknown_bits(flags).alias("other_bits")
    )


def provisioning_status(tables: Tables, settings: SyncSettings) -> DataFrame:
    """Return a ``status`` per person indicating whether they have an account and, if not, why."""
    active = tables.employees.where(is_active(settings.run_date)).distinct()
    person_flags = union_all(
        tables.employees.select("person_id", F.lit(True).alias("employed")),
        hr.flag_eligible(active, tables.eligible_posts).select("person_id", "eligible"),
        flag_matching(
            tables.person_san.distinct(), tables.ad_users, "san", "login_exists"
        ).drop("san"),
        tables.persons.select(
            F.col("id").alias("person_id"), F.lit(True).alias("known")
        ),
    )
    active_employments = F.count("eligible")
    login_count = F.count("login_exists")
    status = (
        F.when(F.bool_or("login_exists"), "has_account")
        .when(login_count > 0, "account_missing")
        .when(F.count("employed") == 0, "never_employed")
        .when(active_employments == 0, "not_active")
        .when(~F.bool_or("eligible"), "post_not_eligible")
        .otherwise("waiting")
    )
    return (
        person_flags.groupBy(F.col("person_id").alias("id"))
        .agg(
            status.alias("status"),
            active_employments.alias("active_employments"),
            login_count.alias("login_count"),
            F.bool_or("known").alias("known"),
        )
        .where("known")
        .drop("known")
    )


def leaver_accounts(
    tables: Tables, entries: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return enabled accounts whose holders are all inactive, with the ``new_flags`` that disable them."""
    employment_status = tables.employees.groupBy("person_id").agg(
        F.bool_or(is_active(settings.run_date)).alias("active"),
        F.max("leave_date").alias("last_leave_date"),
    )
    inactive_logins = (
        skew_join(
            _login_keys(tables.person_san), employment_status, "person_id", "left"
        )
        .groupBy("login_key")
        .agg(
            F.count_if("active").alias("active_holders"),
            F.max("last_leave_date").alias("last_leave_date"),
        )
        .where(F.col("active_holders") == 0)
    )
    flags = parse_flags(F.col("account_control"))
    enabled_accounts = entries.where(
        F.col("is_user") & ~has_flag(flags, AccountFlag.DISABLED)
    )
    new_flags = flags.bitwiseOR(AccountFlag.DISABLED.value).cast("string")
    leavers = skew_join(enabled_accounts, inactive_logins, "login_key").select(
        "dn", "san", "last_leave_date", new_flags.alias("new_flags")
    )
    return _with_group_count(leavers.distinct(), tables.group_members)


def orphan_accounts(
    tables: Tables, entries: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return user accounts, excluding computers, that are not mapped to a person in the HR data."""
    persons = tables.persons.withColumnRenamed("id", "person_id")
    mappings = flag_matching(
        _login_keys(tables.person_san), persons, "person_id", "known"
    )
    logins = mappings.groupBy("login_key").agg(F.bool_or("known").alias("known"))
    reason = F.when(F.col("known").isNull(), "unmapped").when(
        ~F.col("known"), "unknown_person"
    )
    orphans = (
        skew_join(
            entries.where(F.col("is_user") & ~F.col("is_computer")),
            logins,
            "login_key",
            "left",
        )
        .select(
            "dn",
            "san",
            reason.alias("reason"),
            dn.is_under("dn", settings.user_ou).alias("in_user_ou"),
        )
        .where(F.col("reason").isNotNull())
    )
    return _with_group_count(orphans.distinct(), tables.group_members)


def activation_backlog(
    tables: Tables, entries: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return active staff accounts that are still disabled or have no mailbox."""
    active = tables.employees.where(is_active(settings.run_date))
    staff = active.groupBy("person_id").agg(F.min("recept_date").alias("hired_on"))
    holders = first_per_key(
        skew_join(_login_keys(tables.person_san), staff, "person_id"),
        "login_key",
        "person_id",
    )
    checks = {
        "needs_enabling": has_flag(
            parse_flags(F.col("account_control")), AccountFlag.DISABLED
        ).eqNullSafe(True),
        "needs_mailbox": F.coalesce("mail", F.lit("")) == "",
    }
    pending = (
        entries.where("is_user")
        .withColumns(checks)
        .where(F.col("needs_enabling") | F.col("needs_mailbox"))
    )
    return (
        skew_join(pending, holders, "login_key")
        .select("dn", "san", "person_id", "hired_on", *checks)
        .distinct()
    )


def account_coverage(tables: Tables, settings: SyncSettings) -> DataFrame:
    """Compute the share of active staff with an account by department, by post, by both and overall."""
    unit_cols = ["department_id", "post_id"]
    person_cols = ["person_id", "has_account"]
    active = tables.employees.where(is_active(settings.run_date))
    staff = (
        active.select("person_id", "current_department_id", "current_post_id")
        .toDF("person_id", *unit_cols)
        .dropna()
    )
    staff = flag_matching(
        staff, hr.get_account_holder_ids(tables), "person_id", "has_account"
    )
    # Deduplicate per person and grouping key first, so each person counts once per key and the shuffle is not skewed.
    grouping_sets = [
        [*person_cols, *unit_cols],
        [*person_cols, "department_id"],
        [*person_cols, "post_id"],
        person_cols,
    ]
    per_person = staff.groupingSets(grouping_sets, *person_cols, *unit_cols).count()
    # Add a placeholder row with a null person_id so the overall row exists even with no active staff.
    per_person = union_all(per_person, staff.limit(0).agg(F.count("*").alias("count")))
    grain = (
        F.when(F.isnotnull("department_id") & F.isnotnull("post_id"), "both")
        .when(F.isnotnull("department_id"), "department")
        .when(F.isnotnull("post_id"), "post")
        .otherwise("all")
    )
    return (
        per_person.groupBy(*unit_cols)
        .agg(
            F.count("person_id").alias("staff"),
            F.count_if("has_account").alias("with_account"),
        )
        .select(
            grain.alias("grain"),
            "*",
            F.try_divide("with_account", "staff").alias("coverage"),
        )
    )


def provisioning_delay(tables: Tables, entries: DataFrame) -> DataFrame:
    """Summarize the days from hire to first account creation, by hire year.

    Percentiles are exact. They are computed from a histogram with one bucket per day of delay,
    so its size is bounded by the date range.
    """
    hires = hr.filter_eligible(
        tables.employees.dropna(subset=["person_id", "recept_date"]),
        tables.eligible_posts,
    )
    hire_dates = hires.groupBy("person_id").agg(F.min("recept_date").alias("hired_on"))
    accounts = entries.select(
        "login_key", _creation_date(F.col("when_created")).alias("created_on")
    )
    logins = accounts.groupBy("login_key").agg(F.min("created_on").alias("created_on"))
    person_logins = skew_join(_login_keys(tables.person_san), logins, "login_key")
    creation_dates = person_logins.groupBy("person_id").agg(
        F.min("created_on").alias("created_on")
    )
    histogram = (
        hire_dates.join(creation_dates.dropna(), "person_id")
        .groupBy(
            F.year("hired_on").alias("hire_year"),
            F.datediff("created_on", "hired_on").alias("delay"),
        )
        .agg(F.count("*").alias("persons"))
    )

    year_window = Window.partitionBy("hire_year")
    delay = F.col("delay")

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("total"), delay))

    return (
        histogram.withColumn(
            "so_far", F.sum("persons").over(year_window.orderBy(delay))
        )
        .withColumn("total", F.sum("persons").over(year_window))
        .groupBy("hire_year")
        .agg(
            F.sum("persons").alias("person_count"),
            F.sum(F.when(delay <= 7, F.col("persons")).otherwise(0)).alias(
                "within_week"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max(delay).alias("max_days"),
        )
    )


def _creation_date(timestamp: Column) -> Column:
    """The date in a timestamp such as ``20190131094500.0Z``; null if there is no valid one."""
    digits = F.regexp_extract(timestamp, "^[0-9]{8}", 0)
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")
