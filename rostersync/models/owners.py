"""Match unmapped accounts to persons, allowing for reordered, abbreviated or misspelled names.

Accounts and persons are joined on blocking keys derived from their names. Both sides are first
deduplicated by name, so common names add no extra candidate pairs. An account's full name matches
a person's name exactly, as an abbreviation, or with one typo. Partial matches, such as everything
but the surname, are weaker evidence. A classifier learns how reliable each key is, given how many
persons share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import names, text
from rostersync.functions.spelling import name_words
from rostersync.models.classifier import TokenClassifier
from rostersync.operators.joins import (
    anti_join,
    first_per_key,
    flag_matching,
    semi_join,
    skew_join,
    union_all,
)
from rostersync.operators.name_reports import generate_deletion_variants
from rostersync.sources.workspace import materialize, materialize_all

_JOINED_WORDS_SQL = "array_join(words, '')"


def _keys(names_df: DataFrame, spellings: dict[str, Column]) -> DataFrame:
    """Return ``id``, ``rule`` and the hashed spelling as ``key`` for each rule that gives a non-empty spelling."""
    rules = F.explode(
        F.map_from_arrays(F.lit(list(spellings)), F.array(*spellings.values()))
    ).alias("rule", "spelling")
    spellings_df = names_df.select("id", rules).where(F.col("spelling") != "")
    return spellings_df.select("id", "rule", F.xxhash64("spelling").alias("key"))


def _name_variants(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts by name ``id`` and return one row per name variant, tokenized as ``words``."""
    variants = F.array_distinct(
        F.array_append("readings", F.reverse(F.col("readings")[0]))
    )
    return (
        accounts.select("id", "naming.*")
        .distinct()
        .withColumn("words", F.explode(variants))
    )


def _typo_keys(names_df: DataFrame) -> DataFrame:
    """Return each name's ``letters`` with every join ``key`` needed to match names within one typo.

    Names match if they are equal after deleting at most one letter from each. Most deletion variants
    are unique to one spelling and so match the same names; these are collapsed into a single key.
    """
    distinct_names = (
        names_df.select(F.expr(_JOINED_WORDS_SQL).alias("name"))
        .where(F.length("name") > 1)
        .distinct()
    )
    spellings = materialize(
        distinct_names.withColumn("id", F.monotonically_increasing_id())
    )
    variants = generate_deletion_variants(spellings).select("id", "variant")
    variant_window = Window.partitionBy("variant")
    is_shared = F.min("id").over(variant_window) != F.max("id").over(variant_window)
    shared_variants = materialize(
        variants.withColumn("is_shared", is_shared).where("is_shared")
    )
    has_unique = F.count_if(F.isnull("is_shared")) > F.count("is_shared")
    with_unique_variant = (
        union_all(variants, shared_variants)
        .groupBy("id")
        .agg(has_unique.alias("has_own"))
        .where("has_own")
    )
    keys = skew_join(
        union_all(shared_variants.distinct(), with_unique_variant), spellings, "id"
    )
    key = F.coalesce("variant", F.xxhash64(F.lit("typo"), "name"))
    return materialize(keys.select(F.col("name").alias("letters"), key.alias("key")))


def _full_name_keys(
    names_df: DataFrame, typo_keys: DataFrame, abbreviations: bool
) -> DataFrame:
    """Build join keys for exact, reordered, misspelled and, optionally, abbreviated forms of each name."""
    surname, given, patronymic = (F.get("words", index) for index in range(3))
    spellings = {
        "exact": F.concat(F.lit("="), F.nullif("name", F.lit(""))),
        "letters": F.expr(_JOINED_WORDS_SQL),
    }
    spellings["any order"] = F.when(
        given.isNotNull(), F.array_join(F.sort_array("words"), " ")
    )
    if abbreviations:
        spellings |= {
            "surname": surname,
            "surname, given name": F.concat(surname, given),
            "surname, initial": F.concat(surname, F.left(given, F.lit(1))),
            "surname, initials": F.concat(
                surname, F.left(given, F.lit(1)), F.left(patronymic, F.lit(1))
            ),
            "surname, romanised initials": F.col("initialled"),
        }
    typos = skew_join(
        names_df.select("id", F.expr(_JOINED_WORDS_SQL).alias("letters")),
        typo_keys,
        "letters",
    )
    return _keys(names_df, spellings).union(typos.select("id", F.lit("typo"), "key"))


def _partial_name_keys(names_df: DataFrame) -> DataFrame:
    surname, given, patronymic = (F.get("words", index) for index in range(3))
    parts = {
        "login": [F.nullif("login", F.lit(""))],
        "other patronymic": [surname, given],
        "other given name": [surname, patronymic],
        "other surname": [given, patronymic],
    }
    return _keys(
        names_df,
        {rule: F.concat(F.lit(f"{rule}:"), *words) for rule, words in parts.items()},
    )


class OwnerMatcher:
    """Matches ``ad_users`` to ``persons``, excluding computer accounts (logins ending in ``$``).

    A match requires a score of at least ``min_score``. Partial-name keys shared by more than
    ``1 / min_score`` distinct names are too ambiguous to reach that threshold and are dropped.
    """

    def __init__(
        self, ad_users: DataFrame, persons: DataFrame, min_score: float = 0.1
    ) -> None:
        words = name_words("display_name")
        attribute_words = name_words(F.concat_ws(" ", "sn", "given_name"))
        name_fields = F.struct(
            F.trim("display_name").alias("name"),
            F.lower(text.stem("san")).alias("login"),
            F.array(words, attribute_words).alias("readings"),
        )
        self._min_score = min_score
        self._accounts, self._persons = materialize_all(
            ad_users.where(~F.col("san").endswith("$"))
            .select(
                F.col("distinguished_name").alias("dn"),
                "san",
                name_fields.alias("naming"),
            )
            .withColumn("id", F.unhex(F.md5(F.to_json("naming")))),
            persons.where(~text.is_blank("description")).select(
                F.col("id").alias("person_id"),
                names.display_name("description").alias("name"),
                F.lower(text.stem(names.login_base("description"))).alias("login"),
                F.array_join(name_words(names.login_base("description")), "").alias(
                    "initialled"
                ),
                name_words("description").alias("words"),
            ),
        )
        self._typo_keys = _typo_keys(
            self._persons.select("words").union(
                _name_variants(self._accounts).select("words")
            )
        )

    def _person_keys(self, person_san: DataFrame, account_keys: DataFrame) -> DataFrame:
        """Return ``key``, ``evidence`` and the minimum ``person_id`` per name, for keys in ``account_keys``."""
        persons = flag_matching(self._persons, person_san, "person_id", "mapped")
        name_groups = materialize(
            persons.groupBy("name", "login", "initialled", "words", "mapped").agg(
                F.struct(
                    F.min("person_id").alias("person_id"),
                    F.count("*").alias("persons"),
                    "mapped",
                ).alias("id")
            )
        )
        partial_keys = _partial_name_keys(name_groups).withColumn(
            "is_part", F.lit(True)
        )
        keys = union_all(
            _full_name_keys(name_groups, self._typo_keys, abbreviations=True),
            partial_keys,
        )
        # The merge hint prevents a broadcast: Spark estimates an exploded table's size from its source.
        keys = semi_join(
            keys.select("id.*", "rule", "key", "is_part").hint("merge"),
            account_keys,
            "key",
        )
        keys = materialize(keys.distinct())
        key_columns = ["key", "rule", "mapped"]
        counts = keys.groupBy(*key_columns).agg(
            F.sum("persons").alias("rivals"), F.count("*").alias("names")
        )
        usable_keys = skew_join(keys, counts, key_columns).where(
            F.isnull("is_part") | (F.col("names") * self._min_score <= 1)
        )
        evidence = F.concat_ws(
            "|", "rule", "mapped", F.least(F.ceil(F.log2("rivals")), F.lit(4))
        )
        return usable_keys.select("key", "person_id", evidence.alias("evidence"))

    def _candidates(self, accounts: DataFrame, person_san: DataFrame) -> DataFrame:
        """Return candidate pairs of account name ``id`` and ``person_id``, with match features as ``tokens``."""
        variants = _name_variants(accounts)
        keys = union_all(
            _full_name_keys(variants, self._typo_keys, abbreviations=False),
            _partial_name_keys(variants),
        )
        keys = materialize(keys.drop("rule"))
        matches = skew_join(keys, self._person_keys(person_san, keys), "key")
        return matches.groupBy("id", "person_id").agg(
            F.sort_array(F.collect_set("evidence")).alias("tokens")
        )

    def train(
        self, person_san: DataFrame, holdout_fraction: float = 0.25
    ) -> TokenClassifier:
        """Train on existing person-to-account mappings.

        Whether a person is still unmapped is a strong feature. To reproduce inference conditions,
        the mappings of ``holdout_fraction`` of the persons are held out and their accounts are
        rematched. Set it to roughly the fraction of accounts whose mapping is actually missing.
        """
        is_holdout = (
            F.pmod(F.xxhash64("person_id"), F.lit(1000)) < holdout_fraction * 1000
        )
        accounts = semi_join(self._accounts, person_san.where(is_holdout), "san")
        candidates = skew_join(
            accounts, self._candidates(accounts, person_san.where(~is_holdout)), "id"
        )
        examples = flag_matching(candidates, person_san, ["san", "person_id"], "owns")
        return TokenClassifier.train(examples, "owns", penalty=1.0, buckets=2**14)

    def propose(self, model: TokenClassifier, person_san: DataFrame) -> DataFrame:
        """Return ``dn``, ``person_id`` and ``score`` for each unmapped account's best match meeting ``min_score``."""
        accounts = anti_join(self._accounts, person_san, "san")
        scored = model.score(self._candidates(accounts, person_san))
        best_matches = first_per_key(
            scored.withColumn("doubt", -F.col("score")), "id", ["doubt", "person_id"]
        )
        accepted_matches = best_matches.where(F.col("score") >= self._min_score)
        return skew_join(accounts, accepted_matches, "id").select(
            "dn", "person_id", "score"
        )
