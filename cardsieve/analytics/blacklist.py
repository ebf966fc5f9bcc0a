"""Passport blacklist analytics: affected cards, exposure and fuzzy matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.amounts import sum_amounts
from cardsieve.functions.text import extract_digits
from cardsieve.operators.activity import Activity
from cardsieve.operators.history import get_current_versions
from cardsieve.operators.skew import HotKeys, Lookup, skew_join
from cardsieve.rules.directory import ReferenceData
from cardsieve.session import materialize_and_count

# Sizing for the blocked Bloom filter of blacklisted cards. These values give a false positive
# rate of about 1 in 2,000.
CARDS_PER_WORD = 2
BITS_PER_CARD = 8


def get_blacklisted_cards(
    reference_data: ReferenceData, passports_df: DataFrame
) -> DataFrame:
    """Return the distinct cards with a current owner whose ``passport`` is in ``passports_df``."""
    matched_df = passports_df
    for history_df, join_key in (
        (reference_data.clients, "passport"),
        (reference_data.accounts, "client_id"),
        (reference_data.cards, "account_num"),
    ):
        matched_df = skew_join(
            get_current_versions(history_df),
            matched_df.select(join_key).distinct(),
            [join_key],
            "left_semi",
        )
    return matched_df.select("card").distinct()


def compute_blacklist_exposure(
    activity: Activity, reference_data: ReferenceData
) -> DataFrame:
    """Count and sum successful transactions per passport, before and after it was blacklisted.

    Only blacklisted passports of current clients are included.
    """
    current_passports_df = (
        get_current_versions(reference_data.clients).select("passport").distinct()
    )
    blacklist_df = (
        reference_data.listings.groupBy("passport")
        .agg(expr("min(entry_date) AS listed_on"))
        .join(current_passports_df, "passport")
    )
    cards = skew_join(reference_data.current_owners, blacklist_df, ["passport"])
    cards = Lookup.of(cards.select("card", "passport", "listed_on").distinct(), "card")
    transactions_df = cards.attach(
        activity.timeline.where("succeeded"), activity.hot_cards
    )
    period_filters = {
        "before": "event_date < listed_on",
        "after": "event_date >= listed_on",
    }
    agg_exprs = [
        agg_expr
        for period, condition in period_filters.items()
        for agg_expr in (
            expr(f"count_if({condition}) AS count_{period}"),
            sum_amounts("amt", condition).alias(f"amt_{period}"),
        )
    ]
    return (
        transactions_df.select("passport", "listed_on", "event_date", "amt")
        .unionByName(blacklist_df, allowMissingColumns=True)
        .groupBy("passport", "listed_on")
        .agg(*agg_exprs)
    )


def find_fuzzy_passport_matches(
    reference_data: ReferenceData, passports_df: DataFrame
) -> DataFrame:
    """Find clients whose passport differs from a blacklisted one only by formatting or one digit.

    Each digit string is expanded into blocking keys by replacing one digit with a wildcard or
    inserting one wildcard. Two strings share a key if and only if their edit distance is at most
    one, so an equi-join on the keys finds every match. At most eleven strings share a key.
    """

    def add_digits_column(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return (
            df.distinct()
            .withColumn(output_col, extract_digits(input_col))
            .where(f"{output_col} <> ''")
        )

    def build_blocking_keys(df: DataFrame, digits_col: str) -> DataFrame:
        positions_expr = f"explode(sequence(0, 2 * length({digits_col}))) AS spot"
        pattern_expr = (
            f"overlay({digits_col} PLACING '?' FROM int(spot DIV 2) + 1 FOR spot % 2)"
        )
        exploded_df = (
            df.select(digits_col).distinct().selectExpr(digits_col, positions_expr)
        )
        return exploded_df.selectExpr(
            digits_col, f"xxhash64({pattern_expr}) AS pattern"
        )

    clients_df = get_current_versions(reference_data.clients).selectExpr(
        "client_id", "passport AS passport_num"
    )
    clients_df = add_digits_column(clients_df, "passport_num", "held_digits")
    blacklist_df = passports_df.selectExpr("passport AS listed_passport")
    blacklist_df = add_digits_column(blacklist_df, "listed_passport", "listed_digits")
    matches_df = (
        build_blocking_keys(clients_df, "held_digits")
        .join(build_blocking_keys(blacklist_df, "listed_digits"), "pattern")
        .select("held_digits", "listed_digits")
        .distinct()
        .selectExpr("*", "levenshtein(held_digits, listed_digits, 1) AS distance")
        .where("distance >= 0")
    )
    return (
        skew_join(
            clients_df,
            skew_join(blacklist_df, matches_df, ["listed_digits"]),
            ["held_digits"],
        )
        .where("passport_num <> listed_passport")
        .select("client_id", "passport_num", "listed_passport", "distance")
    )


def prefilter_with_bloom(activity: Activity, cards_df: DataFrame) -> DataFrame:
    """Return all transactions for the cards in ``cards_df``, plus a few false positives.

    The cards are stored in a blocked Bloom filter, a table of 64-bit words. The filter can be
    broadcast even when the card list itself is far too large to broadcast.
    """
    cards_df, card_count = materialize_and_count(cards_df)
    word_expr = f"pmod(xxhash64(card), {card_count // CARDS_PER_WORD + 1}) AS word"
    mask_expr = " | ".join(
        f"shiftleft(1L, hash({seed}, card) & 63)" for seed in range(BITS_PER_CARD)
    )
    bloom_df = cards_df.groupBy(expr(word_expr)).agg(
        expr(f"bit_or({mask_expr}) AS set_bits")
    )
    probe_df = activity.rows.where("card IS NOT NULL").selectExpr(
        "trans_id", "card", word_expr
    )
    candidates_df = Lookup.of(bloom_df, "word").attach(
        probe_df,
        HotKeys(probe_df, ["word"]),
        "left_semi",
        f"({mask_expr}) & ~set_bits = 0",
    )
    return candidates_df.drop("word")
