"""Operators over records landed from the web catalogue: track search results,
detail records, provider audio features and artist records.

Repeated fetches of one id are collapsed with grouped ``min``/``max`` over a
struct led by the ordering columns. These aggregates combine map-side, so an
id fetched a million times costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.config import AUDIO_COLUMNS, FEATURES
from trackscope.functions.dates import year_from_prefix
from trackscope.functions.text import id_from_href as href_id
from trackscope.functions.text import join_names, to_list_literal
from trackscope.operators.ranks import average_ranks

CANDIDATE_VALUES = ("name", "popularity", "duration_ms")
RECORD_COLUMNS = ("name", "popularity", "duration_ms", "explicit", "artists", "album")
RAW_TRACK_COLUMNS = (
    "id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists", "release_date",
) + AUDIO_COLUMNS


def _pick(order: Sequence[str], values: Sequence[str], fn=F.max) -> Column:
    """The values of the row with the highest (``F.max``) or lowest (``F.min``) ordering columns."""
    return fn(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values]))


def has_id(col: str = "id") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def dedup_candidates_first(payloads: DataFrame, values: Sequence[str] = CANDIDATE_VALUES) -> DataFrame:
    """One candidate per (search_year, id): the record seen first; null and empty ids dropped."""
    first = _pick(["seq"], values, F.min).alias("_r")
    return (
        payloads.where(has_id())
        .groupBy("search_year", "id")
        .agg(first)
        .select("search_year", "id", "_r.seq", *[f"_r.{c}" for c in values])
    )


def dedup_candidates_last(payloads: DataFrame, values: Sequence[str] = CANDIDATE_VALUES) -> DataFrame:
    """One candidate per (search_year, id): the last record's values at the first-seen position.

    ``first_seq`` is the lowest seq of the id within the year (its arrival
    position); ``seq`` and the values come from the highest seq. Empty ids
    are values here; only null ids are dropped.
    """
    return (
        payloads.where(F.col("id").isNotNull())
        .groupBy("search_year", "id")
        .agg(F.min("seq").alias("first_seq"), _pick(["seq"], values).alias("_r"))
        .select("search_year", "id", "first_seq", "_r.seq", *[f"_r.{c}" for c in values])
    )


def filter_release_year(payloads: DataFrame) -> DataFrame:
    """Payloads whose album release date, as given, starts with the searched year."""
    rd = F.col("album.release_date")
    return payloads.where(rd.isNotNull() & rd.startswith(F.col("search_year").cast("string")))


def flatten_tracks(payloads: DataFrame) -> DataFrame:
    """Payload rows in the raw recent-track layout, with defaults for missing values."""
    return payloads.select(
        "seq",
        "id",
        "name",
        F.coalesce(F.col("popularity"), F.lit(0)).cast("int").alias("popularity"),
        F.coalesce(F.col("duration_ms"), F.lit(0)).cast("bigint").alias("duration_ms"),
        F.when(F.col("explicit"), F.lit(1)).otherwise(F.lit(0)).alias("explicit"),
        to_list_literal(F.transform("artists", lambda a: a["name"])).alias("artists"),
        to_list_literal(F.transform("artists", lambda a: a["id"])).alias("id_artists"),
        F.coalesce(F.col("album.release_date"), F.lit("")).alias("release_date"),
    )


def latest_by_id(records: DataFrame, order: Sequence[str] = ("seq",), values: Sequence[str] = AUDIO_COLUMNS, id_col: str = "id") -> DataFrame:
    """One row per id: the values of its latest record by ``order``."""
    return (
        records.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(_pick(order, values).alias("_r"))
        .select(id_col, *[f"_r.{c}" for c in order], *[f"_r.{c}" for c in values])
    )


def id_from_href(fallback: DataFrame) -> DataFrame:
    """Fallback-provider records keyed by the track id recovered from the link; latest seq wins."""
    keyed = fallback.withColumn("id", href_id("href")).where(F.col("id").isNotNull())
    return latest_by_id(keyed).select("id", "seq", *AUDIO_COLUMNS)


def primary_features(audio: DataFrame) -> DataFrame:
    """Primary-provider records: the highest seq per id."""
    return latest_by_id(audio).select("id", "seq", *AUDIO_COLUMNS)


def enrich_features(tracks: DataFrame, records: DataFrame, provider: str = "primary", id_col: str = "id") -> DataFrame:
    """Attach the 12 audio columns by id, keeping tracks without a record (``matched`` false).

    A matched fallback-provider record without a time signature gets 4.
    """
    rec = records.select(F.col("id").alias("_rid"), *AUDIO_COLUMNS)
    joined = tracks.join(rec, tracks[id_col] == rec["_rid"], "left")
    matched = F.col("_rid").isNotNull()
    ts = F.col("time_signature")
    if provider == "fallback":
        ts = F.when(matched, F.coalesce(ts, F.lit(4))).otherwise(ts)
    elif provider != "primary":
        raise ValueError(f"unknown provider {provider!r}")
    return joined.withColumn("matched", matched).withColumn("time_signature", ts).drop("_rid")


def candidate_ids(payloads: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty track ids of the search results."""
    return payloads.where(has_id()).select("id").distinct()


def rank_by_popularity(candidates: DataFrame, limit: int | None = None, ties: Sequence[Column] = ()) -> DataFrame:
    """Rank per search year by popularity descending (null as 0), ties by first_seq.

    With a ``limit`` the rank filter is planned as a window group limit, so
    only each partition's top rows of a year are shuffled; ``ties`` may then
    name orderings that come before first_seq. Without one, the
    rank is the number of candidates with higher popularity in the year (a
    small table per year and popularity value) plus the position by arrival
    within the same popularity, from bucketed prefix sums; a year never sits
    whole in one task.
    """
    pop = F.coalesce(F.col("popularity"), F.lit(0))
    if limit:
        order = Window.partitionBy("search_year").orderBy(F.desc(pop), *ties, F.asc("first_seq"))
        ranked = candidates.withColumn("rank", F.row_number().over(order).cast("int"))
        return ranked.where(F.col("rank") <= limit)
    keyed = candidates.withColumn("_pop", pop)
    counts = keyed.groupBy("search_year", "_pop", "first_seq").agg(F.count(F.lit(1)).alias("cnt"))
    within = average_ranks(counts, ["search_year", "_pop"], "first_seq").select(
        "search_year", "_pop", "first_seq", F.col("rank").alias("_within")
    )
    per_value = counts.groupBy("search_year", "_pop").agg(F.sum("cnt").alias("_n"))
    higher = Window.partitionBy("search_year").orderBy(F.desc("_pop")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_value.withColumn("_above", F.coalesce(F.sum("_n").over(higher), F.lit(0))).drop("_n")
    ranked = keyed.join(within, ["search_year", "_pop", "first_seq"]).join(offsets, ["search_year", "_pop"])
    return ranked.withColumn("rank", (F.col("_above") + F.col("_within")).cast("int")).drop("_pop", "_within", "_above")


def top_n_per_year(payloads: DataFrame, n: int = 50, values: Sequence[str] = CANDIDATE_VALUES) -> DataFrame:
    """The n most popular deduplicated candidates of each search year."""
    return rank_by_popularity(dedup_candidates_last(payloads, values), n)


def latest_details(details: DataFrame, values: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """The latest detail record per id: highest fetched_at, then seq."""
    return latest_by_id(details, ("fetched_at", "seq"), values)


def hydrate_records(
    candidates: DataFrame,
    details: DataFrame,
    max_candidates: int | None = 250,
    values: Sequence[str] = RECORD_COLUMNS,
    top: int | None = None,
) -> DataFrame:
    """Replace candidates of years lacking popularity by their detail records, then re-rank.

    A year needs hydration when any candidate's popularity is null; it keeps
    its ``max_candidates`` earliest candidates (all for None), each replaced as
    a whole by its latest detail record when there is one. Other years are unchanged.

    With ``top`` only that many of each year are returned, and candidates of
    equal popularity are ordered by the one they had before, then by arrival.
    """
    # One flag per search year: bounded by the calendar.
    needs = candidates.groupBy("search_year").agg(F.bool_or(F.col("popularity").isNull()).alias("_needs"))
    flagged = candidates.join(F.broadcast(needs), "search_year")
    first = Window.partitionBy("search_year").orderBy("first_seq")
    kept = flagged.where(F.col("_needs"))
    if max_candidates is not None:
        kept = kept.withColumn("_pos", F.row_number().over(first)).where(F.col("_pos") <= max_candidates).drop("_pos")
    det = latest_details(details, values)
    det = det.select(F.col("id").alias("_did"), *[F.col(c).alias(f"_d_{c}") for c in values])
    hydrated = kept.join(det, kept["id"] == det["_did"], "left")
    found = F.col("_did").isNotNull()
    hydrated = hydrated.select(
        "search_year", "id", "first_seq", "seq",
        *[F.when(found, F.col(f"_d_{c}")).otherwise(F.col(c)).alias(c) for c in values],
        found.alias("hydrated"),
        F.col("popularity").alias("_before"),
    )
    untouched = flagged.where(~F.col("_needs")).select(
        "search_year", "id", "first_seq", "seq", *values, F.lit(False).alias("hydrated"), F.col("popularity").alias("_before")
    )
    every = hydrated.unionByName(untouched)
    before = F.desc(F.coalesce(F.col("_before"), F.lit(0)))
    return (rank_by_popularity(every, top, [before]) if top else rank_by_popularity(every)).drop("_before")


def enrich_inner(payloads: DataFrame, audio: DataFrame, n: int = 50) -> DataFrame:
    """Top tracks of each year with their primary audio features, canonical columns.

    Tracks without a primary record are dropped, so a year may keep fewer
    than n tracks.
    """
    top = top_n_per_year(payloads, n, ("name", "popularity", "duration_ms", "artists", "album"))
    feats = primary_features(audio)
    joined = top.join(feats.drop("seq"), "id", "inner")
    return joined.select(
        "search_year",
        "id",
        join_names("artists").alias("artists"),
        "name",
        F.col("duration_ms").cast("double").alias("duration_ms"),
        F.col("search_year").cast("int").alias("year"),
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
        F.col("popularity").cast("double").alias("popularity"),
        F.col("album.release_date").alias("release_date"),
    )


def fix_popularity(payloads: DataFrame, details: DataFrame) -> DataFrame:
    """Backfill popularity per track id from the latest detail record that has one.

    The looked-up value overwrites the stored one; remaining gaps become 0.
    ``fixed`` marks changed or filled values; ``resolved`` is false when
    neither source has a value.
    """
    stored = (
        payloads.where(has_id())
        .groupBy("id")
        .agg(F.max(F.struct("seq", "popularity")).alias("_s"))
        .select("id", F.col("_s.popularity").alias("stored_popularity"))
    )
    lookup = (
        details.where(F.col("popularity").isNotNull() & F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("fetched_at", "seq", "popularity")).alias("_l"))
        .select(F.col("id").alias("_lid"), F.col("_l.popularity").alias("_lookup"))
    )
    joined = stored.join(lookup, stored["id"] == lookup["_lid"], "left")
    s, lk = F.col("stored_popularity"), F.col("_lookup")
    return joined.select(
        "id",
        s,
        F.coalesce(lk, s, F.lit(0)).cast("bigint").alias("popularity"),
        (lk.isNotNull() & (s.isNull() | (lk != s))).alias("fixed"),
        (lk.isNotNull() | s.isNotNull()).alias("resolved"),
    )


def fixed_count(fixed: DataFrame) -> DataFrame:
    """One row: how many ids had their popularity changed or filled."""
    return fixed.agg(F.count_if("fixed").alias("fixed_rows"))


def unresolved_ids(fixed: DataFrame) -> DataFrame:
    """Ids with no popularity in either source."""
    return fixed.where(~F.col("resolved")).select("id")


def artist_dimension(payloads: DataFrame, artist_records: DataFrame) -> DataFrame:
    """One row per artist id credited on recent tracks, from its latest fetched record or a stub.

    A stub takes the name on the earliest credit (lowest seq, then list
    position), popularity 0, no genres and 0 followers. A fetched record
    replaces the whole stub.
    """
    credits = payloads.select("seq", F.posexplode("artists").alias("pos", "a")).select(
        "seq", "pos", F.col("a.id").alias("id"), F.col("a.name").alias("name")
    )
    stubs = (
        credits.where(has_id())
        .groupBy("id")
        .agg(F.min(F.struct("seq", "pos", "name")).alias("_c"))
        .select("id", F.col("_c.name").alias("stub_name"))
    )
    fetched = latest_by_id(artist_records, ("fetched_at", "seq"), ("name", "popularity", "genres", "followers"))
    fetched = fetched.select(
        F.col("id").alias("_fid"),
        F.col("name").alias("_f_name"),
        F.col("popularity").alias("_f_popularity"),
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("_f_genres"),
        F.col("followers.total").alias("_f_followers"),
    )
    joined = stubs.join(fetched, stubs["id"] == fetched["_fid"], "left")
    got = F.col("_fid").isNotNull()
    return joined.select(
        "id",
        F.when(got, F.col("_f_name")).otherwise(F.col("stub_name")).alias("name"),
        F.when(got, F.col("_f_popularity")).otherwise(F.lit(0)).cast("bigint").alias("popularity"),
        F.when(got, F.col("_f_genres")).otherwise(F.array().cast("array<string>")).alias("genres"),
        F.when(got, F.col("_f_followers")).otherwise(F.lit(0)).cast("bigint").alias("followers"),
        got.alias("fetched"),
    ).orderBy("id")


def union_aligned(left: DataFrame, right: DataFrame, right_year_from: str | None = "release_date") -> DataFrame:
    """Bag union in the left table's columns: right-only columns dropped, left-only ones null.

    The right side's year is derived from the first four characters of
    ``right_year_from`` (0 on failure); ``source`` tells the side.
    """
    if right_year_from:
        right = right.withColumn("year", year_from_prefix(right_year_from))
    cols = left.columns
    right_cols = set(right.columns)
    right_aligned = right.select(
        *[F.col(c).cast(t) if c in right_cols else F.lit(None).cast(t).alias(c) for c, t in left.dtypes]
    )
    right_aligned = right_aligned.select(*[F.col(c).alias(c) for c in cols])
    return left.withColumn("source", F.lit("left")).unionByName(right_aligned.withColumn("source", F.lit("right")))


def union_batches(batches: Sequence[DataFrame], like: DataFrame | None = None) -> DataFrame:
    """Bag union of same-schema batches by column name; no batches gives ``like`` emptied."""
    if not batches:
        if like is None:
            raise ValueError("no batches and no table to take the columns from")
        return like.limit(0)
    return reduce(DataFrame.unionByName, batches)


def recent_quality(candidates: DataFrame, details: DataFrame, primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per search year, the share of candidates that lack popularity, a release date or features.

    ``before`` looks at the candidates' own records, ``after`` at those that
    hydration gives them; each feature provider is looked at alone.
    """
    needs = candidates.groupBy("search_year").agg(F.bool_or(F.col("popularity").isNull()).alias("_needs"))
    latest = latest_details(details, ("popularity", "album")).select(F.col("id").alias("_did"), F.struct("popularity", "album").alias("_detail"))
    rows = candidates.join(F.broadcast(needs), "search_year").join(latest, F.col("id") == F.col("_did"), "left")
    for name, records in (("primary", primary), ("fallback", fallback)):
        complete = records.dropna(subset=list(FEATURES)).select(F.col("id").alias(f"_{name}"))
        rows = rows.join(complete, F.col("id") == F.col(f"_{name}"), "left")
    own = F.struct("popularity", "album")
    rows = rows.withColumns({"_before": own, "_after": F.when(F.col("_needs") & F.col("_did").isNotNull(), F.col("_detail")).otherwise(own)})

    def share(lacking: Column, name: str) -> Column:
        return F.avg(lacking.cast("double")).alias(name)

    def no_date(when: str) -> Column:
        return F.coalesce(F.col(f"{when}.album.release_date"), F.lit("")) == ""

    return rows.groupBy("search_year").agg(
        F.count(F.lit(1)).alias("candidates"),
        share(F.col("_before.popularity").isNull(), "no_popularity_before"), share(F.col("_after.popularity").isNull(), "no_popularity_after"),
        share(no_date("_before"), "no_release_date_before"), share(no_date("_after"), "no_release_date_after"),
        share(F.col("_primary").isNull(), "no_features_primary"), share(F.col("_fallback").isNull(), "no_features_fallback"),
    )


def provider_agreement(primary: DataFrame, fallback: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature, how the fallback provider's values differ from the primary's on the ids that both know.

    ``shift`` is the mean difference in deviations of the primary's values.
    """
    both = primary.alias("p").join(fallback.alias("f"), "id")
    values = [F.struct(F.lit(c).alias("feature"), F.col(f"p.{c}").cast("double").alias("p"), F.col(f"f.{c}").cast("double").alias("f")) for c in features]
    long = both.select(F.explode(F.array(*values)).alias("_v")).select("_v.*")
    known = F.col("p").isNotNull() & F.col("f").isNotNull()
    p, f = F.when(known, F.col("p")), F.when(known, F.col("f"))
    found = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("ids"), F.count(p).alias("compared"), F.avg(f - p).alias("mean_difference"), F.avg(F.abs(f - p)).alias("mean_abs_difference"),
        F.stddev_pop(p).alias("_sp"), F.stddev_pop(f).alias("_sf"), F.covar_pop(p, f).alias("_both"),
    )
    every = both.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    none = F.lit(0).cast("long")
    return every.join(found, "feature", "left").select(
        "feature", F.coalesce("ids", none).alias("ids"), F.coalesce("compared", none).alias("compared"), "mean_difference", "mean_abs_difference",
        F.when(F.col("_sp") > 0, F.col("mean_difference") / F.col("_sp")).alias("shift"),
        F.when((F.col("_sp") > 0) & (F.col("_sf") > 0), F.col("_both") / (F.col("_sp") * F.col("_sf"))).alias("pearson"),
    )
