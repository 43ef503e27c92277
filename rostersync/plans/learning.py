"""Machine learning jobs. Each holds out part of the data from training for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.functions.employment import has_valid_dates
from rostersync.functions.units import kind_of_group
from rostersync.models import early_leavers, eligibility, roles, suggestions
from rostersync.models.owners import OwnerMatcher
from rostersync.operators import membership
from rostersync.operators.joins import anti_join, flag_matching, semi_join
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources.files import write_table
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize, resolve_output_folder


def _is_held_out(id_column: str) -> Column:
    """Return a predicate for the 20% holdout set: records whose id ends in 0 or 5."""
    return F.right(id_column, F.lit(1)).isin("0", "5")


def account_owner_matching(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    set_aside: float = 0.25,
) -> DataFrame:
    """Write the most likely owner of each unmapped account to ``owner_proposals``, with a confidence score.

    Mappings of held-out persons are treated as missing, and ``held_out`` flags their accounts. The
    model is trained by masking a ``set_aside`` fraction of the remaining mappings and predicting them.
    """
    tables = Tables.at(spark, input_dir)
    train_mappings = tables.person_san.where(~_is_held_out("person_id"))
    known_persons = tables.persons.withColumnRenamed("id", "person_id")
    holdout_mappings = semi_join(
        tables.person_san.where(_is_held_out("person_id")), known_persons, "person_id"
    )
    matcher = OwnerMatcher(tables.ad_users, tables.persons)
    owners = matcher.propose(matcher.train(train_mappings, set_aside), train_mappings)

    unmapped = flag_matching(
        anti_join(tables.ad_users, train_mappings, "san"),
        holdout_mappings,
        "san",
        "held_out",
    )
    proposals = unmapped.select(
        F.col("distinguished_name").alias("dn"), "held_out"
    ).join(owners, "dn", "left")
    return write_table(
        proposals, f"{resolve_output_folder(spark, output_dir)}/owner_proposals"
    )


def post_eligibility_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an account eligibility model on post titles, save it as ``eligibility_model`` and score every post."""
    tables = Tables.at(spark, input_dir)
    posts = flag_matching(tables.posts, tables.eligible_posts, "id", "listed")
    posts = posts.withColumn("held_out", _is_held_out("id"))
    model = eligibility.train(posts.where(~F.col("held_out")))
    model.save(f"{resolve_output_folder(spark, output_dir)}/eligibility_model")
    return eligibility.score(model, posts).drop("description")


def early_leaver_model(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
    recent_years: int = 3,
) -> DataFrame:
    """Score hires from the last ``recent_years`` years by their probability of leaving within a year.

    The model is trained on all earlier hires and saved as ``early_leaver_model``.
    """
    tables = Tables.at(spark, input_dir)
    employments = tables.employees.where(has_valid_dates()).distinct()
    is_recent = F.col("recept_date") >= F.add_months(
        F.lit(settings.run_date), -12 * recent_years
    )
    model = early_leavers.train(employments.where(~is_recent), tables, settings)
    model.save(f"{resolve_output_folder(spark, output_dir)}/early_leaver_model")
    return early_leavers.score(model, employments.where(is_recent), tables, settings)


def group_suggestions(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend five manually managed groups for each member and write them to ``suggestions``.

    One sixteenth of the manually granted memberships, sampled by hash, is held out.
    """
    pairs = membership.member_pairs(
        Tables.at(spark, input_dir).group_members
    ).distinct()
    is_sampled = F.sha2(F.concat_ws("|", "group_dn", "member_dn"), 256).startswith("0")
    pairs = materialize(
        pairs.withColumn(
            "held_out", is_sampled & kind_of_group("group_dn", settings).isNull()
        )
    )
    suggested_groups = suggestions.suggest_groups(
        pairs.where(~F.col("held_out")).drop("held_out"), settings
    )
    return write_table(
        suggested_groups, f"{resolve_output_folder(spark, output_dir)}/suggestions"
    )


def role_mining(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Mine and write ``roles``: sets of manually managed groups that could be granted by department and post.

    Returns one row per role, unit and group, with the number of the unit's staff currently in that group.
    Role 1 replaces the most manual grants, so adopt roles in rank order.
    """
    return write_table(
        roles.mine_roles(Tables.at(spark, input_dir), settings),
        f"{resolve_output_folder(spark, output_dir)}/roles",
    )
