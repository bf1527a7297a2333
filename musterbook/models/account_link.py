"""Record linkage between directory and badge names, to predict owners for accounts without an employee number.

Names are normalized to ``last first`` match keys, and an exact nearest-neighbor join finds each account's closest
badge names. A model trained on accounts with known owners then scores each candidate using edit distance, name
order, middle initial and the number of people who share the name. Sign-in names are excluded from the features
so that they can be used to validate the predictions independently.
"""

from __future__ import annotations

import unicodedata

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.functions.text import folded
from musterbook.models.scoring import Scorer, report_metrics
from musterbook.operators.skew import salted_left_join, lookup_join, semi_join
from musterbook.operators.spelling import closest_matches
from musterbook.plans.identity.sign_ins import recover_account_ids
from musterbook.plans.report.standardize import get_account_owner, unlinked_accounts
from musterbook.session import run_concurrently
from musterbook.storage import Location, scratch, stage

# Maps each lowercase accented Latin letter to its ASCII base letter.
_ACCENT_FOLDING_MAP = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x1F00))
    if letter.islower() and (parts := unicodedata.normalize("NFD", letter))[0].isascii()
}


def predict_owners(
    badges: DataFrame, directory: DataFrame, output_dir: Location
) -> DataFrame:
    """Return the most likely badge holder and its ``match_score`` for each display name of the unlinked accounts.

    Both are null if no badge name is a close match. Writes the model to ``output_dir/model`` and the agreement
    between its predictions and the sign-in names to ``output_dir/quality``.
    """
    with scratch(output_dir.spark) as staging_dir:
        predictions = stage(_match_owners(badges, directory, output_dir, staging_dir))
    report_metrics(
        evaluate_sign_in_agreement(predictions, badges, directory), output_dir
    )
    return predictions


def _match_owners(
    badges: DataFrame, directory: DataFrame, output_dir: Location, staging_dir: Location
) -> DataFrame:
    named_accounts = directory.filter(F.col("displayname").isNotNull())
    grouped_accounts = named_accounts.groupBy(
        "displayname", get_account_owner(F.col("employeeid")).alias("owner")
    )
    display_names, badge_holders = run_concurrently(
        output_dir.spark,
        lambda: stage(
            grouped_accounts.agg(F.count("*").alias("account_rows")),
            staging_dir / "names",
        ),
        lambda: stage(_badge_holder_names(badges), staging_dir / "holders"),
    )
    candidates = stage(
        _generate_candidates(display_names, badge_holders, staging_dir),
        staging_dir / "candidates",
    )

    feature_cols = list(_match_features())
    holder_ids = badge_holders.select(F.col("emplid").alias("owner"))
    labeled_names = stage(
        semi_join(
            display_names.filter(F.col("owner").isNotNull()), holder_ids, ["owner"]
        ),
        staging_dir / "known",
    )
    training_df = (
        salted_left_join(labeled_names, [candidates], "displayname")
        .filter(F.col("emplid").isNotNull())
        .groupBy(*feature_cols, flag(F.col("emplid") == F.col("owner")).alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    scorer = Scorer.train(training_df, [assembler], penalty=0.0001, home=output_dir)

    ranking_key = F.struct(
        "match_score", -F.col("edits"), F.col("initial_agrees"), F.bitwise_not("emplid")
    )
    best_matches = (
        scorer.score(candidates, "match_score")
        .groupBy("displayname")
        .agg(
            F.max_by("emplid", ranking_key).alias("emplid"),
            F.max("match_score").alias("match_score"),
        )
    )
    return (
        display_names.filter(F.col("owner").isNull())
        .drop("owner")
        .join(best_matches, "displayname", "left")
    )


def evaluate_sign_in_agreement(
    predictions: DataFrame, badges: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return one row: the count of unlinked accounts whose sign-in identifies one owner, and the prediction agreement rate."""
    unlinked = unlinked_accounts(directory).filter(F.col("displayname").isNotNull())
    expected_owners = (
        recover_account_ids(badges, unlinked)
        .select("sign_in", F.col("emplid").alias("expected"))
        .dropna()
    )
    account_counts = unlinked.groupBy(
        "displayname", folded("userprincipalname").alias("sign_in")
    ).count()
    evaluation_df = lookup_join(account_counts, expected_owners, ["sign_in"]).filter(
        F.col("expected").isNotNull()
    )
    agreement_count = F.sum(F.col("count") * flag(F.col("emplid") == F.col("expected")))
    return lookup_join(evaluation_df, predictions, ["displayname"]).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("accounts"),
        (agreement_count / F.sum("count")).alias("agreement"),
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, parenthesized text and punctuation other than commas."""
    unaccented = F.translate(
        F.lower(name),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    cleaned = F.regexp_replace(unaccented, r"\([^()]*\)|[\s\p{Z}]+", " ")
    return F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{N}, ]+", ""))


def _name_match_key(last_name: Column, first_name: Column) -> Column:
    """Build a ``last first`` key, removing spaces and commas from each part. Null if either part is null or empty."""
    last_name, first_name = (
        F.translate(part, " ,", "") for part in (last_name, first_name)
    )
    return F.when(
        (last_name != "") & (first_name != ""), F.concat_ws(" ", last_name, first_name)
    )


def _badge_holder_names(badges: DataFrame) -> DataFrame:
    """Return the match key and middle initial for each distinct normalized name of each badge holder."""
    name_cols = (
        normalize_name(F.col(name)).alias(name)
        for name in ("last_name", "first_name", "middle_name")
    )
    badge_holders = (
        badges.filter(F.col("emplid").isNotNull())
        .select("emplid", *name_cols)
        .distinct()
    )
    return badge_holders.select(
        "emplid",
        _name_match_key(F.col("last_name"), F.col("first_name")).alias("target"),
        F.coalesce(F.substring("middle_name", 1, 1), F.lit("")).alias("badge_initial"),
    )


def _parse_display_names(display_names: DataFrame) -> DataFrame:
    """Parse display names into match keys: one for ``Last, First M.``, or one per name order if there is no comma."""
    normalized_df = (
        display_names.select("displayname")
        .distinct()
        .withColumn("words", normalize_name(F.col("displayname")))
    )
    initial_pattern = r"(?<=[^, ]) +(\p{L})(?= |$)"
    extracted_df = normalized_df.select(
        "displayname",
        F.regexp_extract("words", initial_pattern, 1).alias("initial"),
        F.regexp_replace("words", initial_pattern, "").alias("words"),
    )
    has_comma = F.col("words").contains(",")
    name_parts = F.when(has_comma, F.split("words", ",", 2)).otherwise(
        F.split("words", " ", 2)
    )
    last_name_indices = F.when(has_comma, F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), F.lit(1))
    )
    last_name_index = F.col("last_at")
    return extracted_df.select(
        "*", name_parts.alias("parts"), F.explode(last_name_indices).alias("last_at")
    ).select(
        "displayname",
        "initial",
        "last_at",
        has_comma.alias("has_comma"),
        _name_match_key(
            F.get("parts", last_name_index), F.get("parts", 1 - last_name_index)
        ).alias("probe"),
    )


def _generate_candidates(
    display_names: DataFrame, badge_holders: DataFrame, staging_dir: Location
) -> DataFrame:
    """Return the candidate owners for each display name, with their match features.

    People with the same name and middle initial are indistinguishable, so only the smallest ``emplid`` is kept.
    This limits a common name to one candidate per distinct initial.
    """
    name_groups = (
        badge_holders.groupBy("target", "badge_initial")
        .agg(F.min("emplid").alias("emplid"), F.count_distinct("emplid").alias("twins"))
        .withColumn("namesakes", F.sum("twins").over(Window.partitionBy("target")))
    )
    parsed_names, name_groups = run_concurrently(
        staging_dir.spark,
        lambda: stage(_parse_display_names(display_names), staging_dir / "readings"),
        lambda: stage(name_groups, staging_dir / "namesakes"),
    )
    nearest_names = closest_matches(
        parsed_names.select("probe"),
        name_groups.select("target"),
        target=staging_dir / "nearest",
    )
    matches = stage(nearest_names.join(name_groups, "target"), staging_dir / "matches")
    feature_cols = (expr.alias(name) for name, expr in _match_features().items())
    return parsed_names.join(matches, "probe").select(
        "displayname", "emplid", *feature_cols
    )


def _match_features() -> dict[str, Column]:
    both_have_initials = (F.col("initial") != "") & (F.col("badge_initial") != "")
    return {
        "edits": F.col("distance"),
        "edits_in_short_name": F.col("distance") * flag(F.length("probe") < 14),
        "first_name_first": F.col("last_at"),
        "comma_missing": flag(~F.col("has_comma")),
        "initial_agrees": flag(
            both_have_initials & (F.col("initial") == F.col("badge_initial"))
        ),
        "initial_differs": flag(
            both_have_initials & (F.col("initial") != F.col("badge_initial"))
        ),
        "log_twins": F.round(F.log2("twins"), 1),
        "log_namesakes": F.round(F.log2("namesakes"), 1),
    }
