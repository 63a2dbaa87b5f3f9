"""Linking listings typed by hand to the breweries of the directory."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kegline.functions.text import empty_to_null, normalise_name
from kegline.plans.matching import EDITS, piece_key
from kegline.sources import tables
from kegline.sources.snapshots import latest_snapshot

# Name words that say what kind of business it is rather than which one.
GENERIC_WORDS = ("ales", "beer", "brauhaus", "brewery", "brewhouse", "brewing", "cervejaria", "co", "company", "craft", "taproom")

PLACE = ("city", "state", "country")


@F.pandas_udf(StringType())
def without_marks(texts: pd.Series) -> pd.Series:
    """Texts without accents and other combining marks, composed (NFC)."""
    def bare(text: str | None) -> str | None:
        if text is None or text.isascii():
            return text
        letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
        return unicodedata.normalize("NFC", "".join(letters))

    return texts.map(bare, na_action="ignore")


def _plain(rows: DataFrame, *carried: str) -> DataFrame:
    """Name and place in plain text, NULL where nothing is left, and the name's own words as ``key``."""
    plain = rows.select(*carried, *[empty_to_null(normalise_name(without_marks(c))).alias(c) for c in ("name", *PLACE)])
    own_words = F.filter(F.split("name", " "), lambda w: ~w.isin(*GENERIC_WORDS))
    return plain.withColumn("key", empty_to_null(F.array_join(own_words, " ")))


# By how much a text may be longer than another, and how far a piece of it may have
# moved, if ``EDITS`` edits before and after the piece explain both.
MOVES = [(longer, moved) for moved in range(-EDITS, EDITS + 1) for longer in range(-EDITS, EDITS + 1) if abs(moved) + abs(longer - moved) <= EDITS]


def _pieces(moves: list[tuple[int, int]], prefix: str = "") -> Column:
    """Keys of the pieces of a row's name and of its own words. Two texts within
    ``EDITS`` edits share one if one side allows for all ``MOVES``."""
    keys = []
    for kind in ("name", "key"):
        text = F.col(f"{prefix}{kind}")
        for piece in (piece_key(text, F.length(text) - longer, k, moved) for longer, moved in moves for k in range(EDITS + 1)):
            keys.append(F.when(piece.isNotNull(), F.xxhash64(F.lit(kind), piece)))
    return F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("piece")


def match_listings(listings: DataFrame, directory: DataFrame) -> DataFrame:
    """Link each listing (listing_id, name, city, state, country) to the directory
    record that it means: (listing_id, id, distance, candidates).

    Names are compared in plain text (no accents, case or punctuation), whole and
    without generic words; the smaller number of edits counts, up to two. The city has
    to be the same, and state and country where both sides have one. Of several
    candidates the closest is taken, then the one whose whole name is closest, then the
    smallest id; ``candidates`` counts their ids. Without any, id and distance are NULL.
    Records without an id, and names or cities without letters and digits, match nothing.

    Only texts of one city that share a piece which two edits leave whole are compared,
    and equal ones, on either side, are compared once."""
    typed = _plain(listings, "listing_id").distinct()
    texts = typed.drop("listing_id").distinct()
    known = _plain(directory.where(F.col("id").isNotNull()), "id").distinct()
    theirs = [F.col(c).alias(f"their_{c}") for c in ("name", "key", "state", "country")]
    ours = known.select("city", *theirs).distinct().select("*", _pieces([(0, 0)], "their_"))
    # Size estimates leave out how many pieces a listing has, and how well texts are
    # compressed, so without the hints large tables would be broadcast.
    probes = texts.select("*", _pieces(MOVES)).hint("merge")

    def edits(column: str) -> Column:
        n = F.levenshtein(column, f"their_{column}", EDITS)  # -1 beyond
        return F.when(n >= 0, n)

    agree = [F.coalesce(F.col(c) == F.col(f"their_{c}"), F.lit(True)) for c in ("state", "country")]
    pairs = probes.join(ours, ["city", "piece"]).where(agree[0] & agree[1]).withColumn("distance", F.least(edits("name"), edits("key")))
    pairs = pairs.where("distance is not null").drop("piece").distinct()
    named = known.select("id", F.col("city").alias("_city"), *[F.col(c).alias(f"_{c}") for c in ("name", "state", "country")])
    pairs = pairs.join(named.hint("merge"), (F.col("city") == F.col("_city")) & (F.col("their_name") == F.col("_name"))
                       & F.col("their_state").eqNullSafe(F.col("_state")) & F.col("their_country").eqNullSafe(F.col("_country")))
    best = F.min(F.struct("distance", F.levenshtein("name", "their_name").alias("edits"), "id"))
    found = pairs.groupBy("name", *PLACE).agg(best.alias("best"), F.countDistinct("id").alias("candidates"))
    found = found.select(*[F.col(c).alias(f"_{c}") for c in ("name", *PLACE)], "best", "candidates")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("name", *PLACE)]
    return typed.hint("merge").join(found, same, "left").select(
        "listing_id", "best.id", "best.distance", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


def match_guide_listings(spark: SparkSession, root: str) -> DataFrame:
    """The brewery of the latest snapshot that each guide listing means."""
    return match_listings(tables.read_table(spark, root, "guide_listings"), latest_snapshot(tables.brewery_records(spark, root)))
